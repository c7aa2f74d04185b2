"""Approximate dashboards: sketch-based distinct counts and quantiles.

These use Spark's mergeable sketches (HyperLogLog++ and the Greenwald-Khanna
quantile summary), which combine map-side, so the hot block or project never
sends more than one sketch per partition through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.config import EventConfig
from fieldtally.functions.scalars import normalize_block

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_distinct_users_per_project(observations: DataFrame) -> DataFrame:
    """Estimated distinct participants and checklists per project."""
    return observations.groupBy("proj_id").agg(
        F.approx_count_distinct("user_id", DISTINCT_RSD).cast("double").alias("users_estimate"),
        F.approx_count_distinct("sub_id", DISTINCT_RSD).cast("double").alias("checklists_estimate"))


def approx_species_richness_per_block(observations: DataFrame, cfg: EventConfig | None = None) -> DataFrame:
    """Estimated distinct species per normalised block, with the exact row count."""
    cfg = cfg or EventConfig()
    return (observations.withColumn("block", normalize_block("block", cfg.block_marker_pattern))
            .groupBy("block").agg(
                F.approx_count_distinct("primary_com_name", DISTINCT_RSD).cast("double").alias("species_estimate"),
                F.count(F.lit(1)).alias("n_rows")))


def approx_duration_quantiles(checklists: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of checklist duration per project."""
    d = (checklists.where(F.col("duration_hrs").isNotNull())
         .select("proj_id", "sub_id", "user_id", "block", "duration_hrs", "nocturnal",
                 "all_obs_reported", "obs_start").distinct())
    q = F.percentile_approx("duration_hrs", [0.5, 0.9], QUANTILE_ACCURACY)
    return d.groupBy("proj_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "proj_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))

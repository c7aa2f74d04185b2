"""Regional contests: per-project metrics, points by rank and the standings.

Regional metrics require complete checklists from every project and accept
any project id. Ratios are computed on exact decimals so that ties between
projects are exact; the reported value is the ratio as a double.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.config import EventConfig
from fieldtally.functions.scalars import EXACT_HOURS_TYPE, exact_hours, normalize_block
from fieldtally.operators.aggregates import (
    count_distinct_with_null,
    first_per_key,
    rank_desc_nulls_last,
    sum_or_zero,
)
from fieldtally.operators.joins import bounded_broadcast
from fieldtally.operators.sets import union_all_by_name
from fieldtally.plans.contests import predicate

_COUNT = "decimal(20,0)"


def _metric(df: DataFrame, label: str) -> DataFrame:
    return df.select("proj_id", F.col("_exact").cast("double").alias("challenge_value"),
                     F.lit(label).alias("contest"), "_exact")


def regional_nocturnal_exact(events: DataFrame, cfg: EventConfig) -> DataFrame:
    rows = events.where(F.col("_first") & predicate("nocturnal", cfg)
                        & predicate("priority_block", cfg) & predicate("complete", cfg))
    agg = rows.groupBy("proj_id").agg(
        sum_or_zero(exact_hours("duration_hrs"), F.lit(0).cast(EXACT_HOURS_TYPE)).alias("_h"),
        count_distinct_with_null("user_id").alias("_u"))
    return _metric(agg.withColumn("_exact", F.col("_h") / F.col("_u").cast(_COUNT)), "Nocturnal Hours")


def priority_block_counts(priority_blocks: DataFrame, cfg: EventConfig) -> DataFrame:
    """Distinct normalised priority blocks per state, visited or not."""
    pb = priority_blocks.where(F.col("priority") == cfg.priority_flag)
    return (pb.select("state", normalize_block("atlas_block", cfg.block_marker_pattern).alias("_b"))
            .groupBy("state").agg(count_distinct_with_null("_b").alias("n_blocks")))


def _project_states(spark: SparkSession, cfg: EventConfig) -> DataFrame:
    return spark.createDataFrame([(p.proj_id, p.state) for p in cfg.projects],
                                 "proj_id string, _state string")


def check_states_have_blocks(counts: DataFrame, cfg: EventConfig) -> None:
    """Fail naming any listed project's state that has no priority block.

    ``counts`` has one row per state, so collecting it is bounded by the
    number of states.
    """
    have = {r["state"] for r in counts.select("state").collect()}
    missing = [p.state for p in cfg.projects if p.state not in have]
    if missing:
        raise ValueError("no priority blocks for state(s): " + ", ".join(missing))


def regional_confirmed_exact(events: DataFrame, counts: DataFrame, cfg: EventConfig,
                             spark: SparkSession) -> DataFrame:
    check_states_have_blocks(counts, cfg)
    rows = events.where(predicate("confirmed", cfg) & predicate("priority_block", cfg)
                        & predicate("complete", cfg))
    per_proj = rows.groupBy("proj_id").agg(F.count(F.lit(1)).alias("_n"))
    states = F.broadcast(_project_states(spark, cfg))
    c = bounded_broadcast(counts.select(F.col("state").alias("_cstate"), "n_blocks"),
                          cfg.broadcast_row_limit)
    j = (per_proj.join(states, "proj_id", "left")
         .join(c, F.col("_state") == F.col("_cstate"), "left"))
    return _metric(j.withColumn("_exact", F.col("_n").cast(_COUNT) / F.col("n_blocks").cast(_COUNT)),
                   "Confirmed Codes")


def regional_checklists_exact(events: DataFrame, cfg: EventConfig) -> DataFrame:
    rows = events.where(predicate("coded", cfg) & predicate("complete", cfg))
    rows = first_per_key(rows, "sub_id", ["_ord"])
    agg = rows.groupBy("proj_id").agg(F.count(F.lit(1)).alias("_n"),
                                      count_distinct_with_null("user_id").alias("_u"))
    return _metric(agg.withColumn("_exact", F.col("_n").cast(_COUNT) / F.col("_u").cast(_COUNT)),
                   "Atlas Checklists")


def regional_points(metrics: DataFrame, cfg: EventConfig) -> DataFrame:
    """Rank projects within each contest on the exact value and award points.

    Ranks 1, 2, 3 earn ``cfg.points``; tied projects share a rank and its full
    points, and the next rank is skipped. NULL values rank last, untied, by
    project id.
    """
    ranked = rank_desc_nulls_last(metrics, "contest", "_exact", "proj_id")
    pts = F.lit(0.0)
    for i in reversed(range(len(cfg.points))):
        pts = F.when(F.col("rank") == i + 1, F.lit(float(cfg.points[i]))).otherwise(pts)
    return ranked.select("proj_id", "contest", "challenge_value", "rank", pts.alias("points"))


def all_regional_metrics(events: DataFrame, priority_blocks: DataFrame, cfg: EventConfig,
                         spark: SparkSession) -> DataFrame:
    counts = priority_block_counts(priority_blocks, cfg)
    return union_all_by_name([
        regional_nocturnal_exact(events, cfg),
        regional_confirmed_exact(events, counts, cfg, spark),
        regional_checklists_exact(events, cfg),
    ])


def standings(points: DataFrame) -> DataFrame:
    """Total points per project, highest first; ties are not broken."""
    return in_standings_order(points.groupBy("proj_id").agg(F.sum("points").cast("double").alias("winner")))


def in_standings_order(standings: DataFrame) -> DataFrame:
    return standings.orderBy(F.col("winner").desc(), F.col("proj_id"))

"""What the survey found and how the effort was spent: breeding evidence, completeness, overlapping time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.config import EventConfig
from fieldtally.functions.scalars import micros, normalize_block
from fieldtally.operators.aggregates import count_items
from fieldtally.operators.joins import null_safe_condition
from fieldtally.plans.audits import fold_name
from fieldtally.plans.pipeline import EventRun
from fieldtally.plans.prepare import translate_codes

#: Breeding evidence from the strongest category to the weakest.
EVIDENCE = ("C4", "C3", "C2", "C1")


def block_species_evidence(observations: DataFrame, code_map: DataFrame, cfg: EventConfig | None = None) -> DataFrame:
    """Per block and exact species name: the strongest evidence, when it was first reached and its public codes.

    Repeated rows change nothing. Rows combine to one per category and code
    first, so the busiest block's share is as small as the code list.
    """
    cfg = cfg or EventConfig()
    keys = ["block", "primary_com_name"]
    seen = observations.withColumn("block", normalize_block("block", cfg.block_marker_pattern))
    rows = translate_codes(seen.groupBy(*keys, "category_code", "breeding_code").agg(F.min("obs_start").alias("obs_start")), code_map, cfg)
    public = F.when(F.col("breeding_code").isNotNull(), F.col("PUBLIC"))
    own = [F.when(F.col("category_code") == c, F.lit(True)) for c in EVIDENCE]
    found = rows.groupBy(*keys).agg(
        *[F.max(own[i]).alias(f"_has_{c}") for i, c in enumerate(EVIDENCE)],
        *[F.min(F.when(own[i], F.col("obs_start"))).alias(f"_first_{c}") for i, c in enumerate(EVIDENCE)],
        *[F.collect_set(F.when(own[i], public)).alias(f"_codes_{c}") for i, c in enumerate(EVIDENCE)])
    for item, name in (("sub_id", "checklists"), ("user_id", "users")):
        count = count_items(seen, keys, item, name).withColumnsRenamed({c: f"_of_{c}" for c in keys})
        found = found.join(count, null_safe_condition(found, count, [(c, f"_of_{c}") for c in keys]), "left").drop(
            *[f"_of_{c}" for c in keys]).withColumn(name, F.coalesce(name, F.lit(0).cast("bigint")))

    def of_best(value):
        return reduce(lambda rest, c: F.when(F.col(f"_has_{c}"), value(c)).otherwise(rest), reversed(EVIDENCE), F.lit(None))

    codes = of_best(lambda c: F.array_join(F.array_sort(f"_codes_{c}"), ","))
    return found.select("block", "primary_com_name", of_best(F.lit).alias("best_category"),
                        of_best(lambda c: F.col(f"_first_{c}")).alias("first_reached"),
                        F.nullif(codes, F.lit("")).alias("public_codes"), "checklists", "users")


def block_species_completeness(observations: DataFrame, cfg: EventConfig | None = None) -> DataFrame:
    """Per block: species seen on complete checklists, and how many there may be in all.

    The expected number is the bias-corrected Chao2 estimate, from the species
    that one or two checklists hold. Spellings of one name count as one species.
    One checklist can't tell, so such blocks have no estimate.
    """
    cfg = cfg or EventConfig()
    rows = observations.where("all_obs_reported = 1").select(
        normalize_block("block", cfg.block_marker_pattern).alias("block"), "sub_id",
        fold_name(F.col("primary_com_name")).alias("species")).distinct()
    visits = rows.groupBy(F.col("block").alias("_b")).agg(F.count_distinct("sub_id").alias("checklists"))
    species = rows.groupBy("block", "species").agg(F.count("sub_id").alias("n")).groupBy("block").agg(
        F.count("species").alias("species_seen"),
        F.count_if(F.col("species").isNotNull() & (F.col("n") == 1)).alias("seen_once"),
        F.count_if(F.col("species").isNotNull() & (F.col("n") == 2)).alias("seen_twice"))
    m, a, b = (F.col(c).cast("double") for c in ("checklists", "seen_once", "seen_twice"))
    expected = F.when(m > 1, F.col("species_seen") + (m - 1) / m * a * (a - 1) / (2 * (b + 1)))
    return (species.join(visits, F.col("block").eqNullSafe(F.col("_b")))
            .select("block", "checklists", "species_seen", "seen_once", "seen_twice", expected.alias("species_expected"))
            .withColumn("completeness", F.try_divide(F.col("species_seen").cast("double"), "species_expected")))


def overlapping_effort_audit(run: EventRun) -> DataFrame:
    """Users whose checklists overlap in time: hours claimed, hours on the clock, and most checklists at once.

    Starts and ends are first summed per user and second. A user's window then
    holds no more rows than the event has seconds, however many checklists there are.
    """
    seconds = F.round(F.col("duration_hrs") * 3600).cast("long")
    spans = (run.events.where("_first and sub_id is not null and obs_start is not null")
             .select("user_id", micros("obs_start").alias("start"), (seconds * 1_000_000).alias("length")).where("length > 0"))
    turns = F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step"), F.lit(1).alias("begun")),
                    F.struct((F.col("start") + F.col("length")).alias("at"), F.lit(-1).alias("step"), F.lit(0).alias("begun")))
    steps = (spans.select("user_id", F.inline(turns)).groupBy("user_id", "at")
             .agg(F.sum("step").alias("step"), F.sum("begun").alias("begun")))
    by_time = Window.partitionBy("user_id").orderBy("at")
    running = (steps.withColumn("running", F.sum("step").over(by_time))
               .withColumn("lasts", F.coalesce(F.lead("at").over(by_time) - F.col("at"), F.lit(0))))
    totals = running.groupBy("user_id").agg(
        F.sum("begun").alias("checklists"), F.sum(F.col("running") * F.col("lasts")).alias("claimed"),
        F.sum(F.when(F.col("running") > 0, F.col("lasts")).otherwise(0)).alias("clock"), F.max("running").alias("most_at_once"))
    hours = lambda c: c / F.lit(3.6e9)
    return totals.where("most_at_once > 1").select(
        "user_id", "checklists", hours(F.col("claimed")).alias("claimed_hours"), hours(F.col("clock")).alias("clock_hours"),
        hours(F.col("claimed") - F.col("clock")).alias("double_hours"), "most_at_once")

"""How scores change as data arrives: ranks after every day's load, and a rescore after late rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.config import EventConfig
from fieldtally.functions.scalars import ts_literal
from fieldtally.operators.aggregates import rank_all
from fieldtally.plans import contests as K
from fieldtally.plans.pipeline import EventRun
from fieldtally.plans.prepare import as_of, event_rows_over_time
from fieldtally.plans.regional import in_standings_order
from fieldtally.session import small_reads
from fieldtally.sources.sinks import kept, write_report_csv
from fieldtally.sources.tables import Inputs


def user_rank_history(spark: SparkSession, inputs: Inputs, cfg: EventConfig | None = None) -> DataFrame:
    """Each user's score and rank per contest and project as of the end of every load day.

    A day counts the observations loaded and the checklists started by its end.
    The event isn't scored anew for every day: one table tells from which day
    until which other each event row counts, and a row adds to its user's score
    between the two.
    """
    cfg = cfg or EventConfig()
    # Load days are calendar days, so their number doesn't follow the data volume.
    loaded = F.to_date("loaded_at")
    days = sorted(r[0] for r in inputs.observations.select(loaded.alias("d")).where("d is not null").distinct().collect())
    load_days = F.array(*map(F.lit, days)) if days else F.array().cast("array<date>")
    started = F.get(F.filter(load_days, lambda d: d >= F.to_date("obs_start")), F.lit(0))

    def number(day):
        return (F.array_position(load_days, day) - 1).cast("int")

    rows = event_rows_over_time(inputs, number(loaded), number(started), cfg).where("sub_id is not null")
    with small_reads(spark):
        rows = kept(rows, "event_rows")
    context = K.ContestContext(spark, cfg, inputs.priority_species, inputs.participants)
    shares = K.score_shares([(c, K.pool_over_time(rows, c, context)) for c in cfg.contests if c.score], "_since", "_until")
    share = F.coalesce("_s", F.lit(0))
    changes = F.array(F.struct(F.get(load_days, F.col("_since")).alias("day"), share.alias("v"), F.lit(1).alias("n")),
                      F.struct(F.get(load_days, F.col("_until")).alias("day"), (-share).alias("v"), F.lit(-1).alias("n")))
    daily = (shares.select("contest", "proj_id", "user_id", F.inline(changes)).where("day is not null")
             .groupBy("contest", "proj_id", "user_id", "day").agg(F.sum("v").alias("v"), F.sum("n").alias("n")))
    scores = (daily.withColumn("load_day", F.explode(F.filter(load_days, lambda d: d >= F.col("day"))))
              .groupBy("load_day", "contest", "proj_id", "user_id").agg(F.sum("v").alias("_v"), F.sum("n").alias("_n"))
              .where("_n > 0").drop("_n"))

    ranked = rank_all(kept(scores, "daily_scores"), ["load_day", "contest", "proj_id"], "_v", cfg.broadcast_row_limit)
    at = number(F.col("load_day"))
    before = F.lag(F.struct(at.alias("number"), "rank")).over(
        Window.partitionBy("contest", "proj_id", "user_id").orderBy("load_day"))
    left = (F.col("rank") > cfg.top_k) & (before["rank"] <= cfg.top_k) & (before["number"] == at - 1)
    return ranked.select("load_day", "contest", "proj_id", "user_id", F.col("_v").cast("double").alias("challenge_value"),
                         "rank", F.coalesce(left, F.lit(False)).alias("left_top_ten"))


def _report_lines(top_scores: DataFrame, standings: DataFrame) -> DataFrame:
    """The lines of the summary and standings reports, their values still exact."""
    summary = top_scores.select(F.lit("summary").alias("report"), "contest", "proj_id", "user_id", "_v")
    nothing = F.lit(None).cast("string")
    return summary.union(standings.select(F.lit("standings").alias("report"), nothing.alias("contest"), "proj_id",
                                          nothing.alias("user_id"), F.col("winner").cast("decimal(38,18)").alias("_v")))


def late_data_rescore(spark: SparkSession, inputs: Inputs, out: str, cutoff: str | None = None,
                      cfg: EventConfig | None = None) -> DataFrame:
    """Score the event as of ``cutoff``, score it again with all rows, and return the lines that differ.

    The first scoring counts observations loaded and checklists started before
    the cutoff (the event's end unless given). Each scoring writes the summary
    and standings reports under ``out``; the second replaces the first one's.
    A line that only one scoring has is null on the other side.
    """
    cfg = cfg or EventConfig()
    end = ts_literal(cutoff or cfg.event_end)
    # Both scorings read one table: moment 0 is the cutoff, moment 1 has all rows.
    moment = {c: F.when(F.col(c) < end, 0).otherwise(1) for c in ("loaded_at", "obs_start")}
    with small_reads(spark):
        rows = kept(event_rows_over_time(inputs, moment["loaded_at"], moment["obs_start"], cfg), "event_rows")
    sides = []
    for at, names in ((0, ("_v", "_none")), (1, ("_none", "_v"))):
        run = EventRun(spark, inputs, cfg, as_of(rows, at))
        top, standings = kept(run.top_scores(), "top_scores"), kept(run.standings(), "standings")
        # Cutting the top scores again leaves them as they are.
        write_report_csv(K.leaderboards(top, cfg), f"{out}/summary")
        write_report_csv(in_standings_order(standings), f"{out}/standings")
        lines = _report_lines(top, standings).withColumn("_none", F.lit(None).cast("decimal(38,18)"))
        sides.append(lines.select("report", "contest", "proj_id", "user_id",
                                  F.col(names[0]).alias("old"), F.col(names[1]).alias("new")))
    both = sides[0].union(sides[1]).groupBy("report", "contest", "proj_id", "user_id").agg(
        F.max("old").alias("old"), F.max("new").alias("new"))
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "report", "contest", "proj_id", "user_id", F.col("old").cast("double").alias("old_value"),
        F.col("new").cast("double").alias("new_value"))

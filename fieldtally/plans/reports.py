"""The event's three reports and the whole scoring job.

``weekend_scoring_job`` checks the inputs by column name, builds the event
table once, writes the winners, summary and standings reports and returns the
standings. ``year_report_rerun`` scores one year and replaces only that year's
report partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.config import EventConfig
from fieldtally.plans.pipeline import EventRun
from fieldtally.plans.regional import in_standings_order
from fieldtally.sources.sinks import kept, write_report_csv, write_year_partition
from fieldtally.sources.tables import check_required_columns, load_inputs


def winners_report(run: EventRun, seed: int | None = None) -> DataFrame:
    """All seven draws with one seed: a full event row plus ``contest`` per winner."""
    return run.winners(seed)


def winner_contacts(run: EventRun, seed: int | None = None) -> DataFrame:
    """Name and email of every draw's winner beside the winning checklist, for sending the prizes.

    Of several participant rows of one user, the least (name, email) is used.
    Winners that aren't registered stay, without name and email.
    """
    contacts = run.inputs.participants.groupBy(F.col("user_id").alias("_user")).agg(
        F.min(F.struct("name", "email")).alias("_contact"))
    winners = run.winners(seed).select("contest", "proj_id", "user_id", "sub_id")
    return winners.join(contacts, F.col("user_id") == F.col("_user"), "left").select(
        "contest", "proj_id", "user_id", "sub_id", "_contact.name", "_contact.email")


def summary_report(run: EventRun) -> DataFrame:
    """The six leaderboards, each row unchanged with its contest label."""
    return run.summary()


def standings_report(run: EventRun) -> DataFrame:
    """Total regional points per project, highest first."""
    return run.standings()


def written_once(report: DataFrame, name: str, write: Callable[[DataFrame], None]) -> DataFrame:
    """Compute a report once, hand its stored rows to ``write`` and return them.

    Stored rows have no order of their own; sort them again where it matters.
    """
    rows = kept(report, name)
    write(rows)
    return rows


def weekend_scoring_job(spark: SparkSession, root: str, out: str, cfg: EventConfig | None = None,
                        seed: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Score the event from the inputs under ``root`` and write the reports under ``out``.

    A missing required column stops the run, naming table and column, before
    anything is written. Each report replaces its earlier version whole.
    """
    cfg = cfg or EventConfig()
    run = EventRun(spark, load_inputs(spark, root, fmt), cfg)
    check_required_columns(run.inputs.as_dict())
    run.events  # build and keep the event table once for the three reports
    write_report_csv(winners_report(run, seed).orderBy("contest", "proj_id"), f"{out}/winners")
    write_report_csv(summary_report(run).orderBy("contest", "proj_id", F.desc("challenge_value"), "user_id"),
                     f"{out}/summary")
    return written_once(standings_report(run), "standings", lambda rows: write_report_csv(
        in_standings_order(rows), f"{out}/standings")).transform(in_standings_order)


def year_report_rerun(spark: SparkSession, root: str, out: str, year: int,
                      cfg: EventConfig | None = None, seed: int | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Score year ``year`` and replace only its partitions of the three reports.

    Observations and checklists are restricted to rows whose ``obs_start``
    falls in the year (the filter reaches the scan); fixed lookup tables are
    used whole. Returns that year's summary rows with a ``year`` column.
    """
    cfg = (cfg or EventConfig()).with_(year=year)
    run = EventRun(spark, load_inputs(spark, root, fmt, year), cfg)
    check_required_columns(run.inputs.as_dict())
    y = F.lit(year).cast("int").alias("year")
    summary = written_once(summary_report(run), "summary", lambda rows: write_year_partition(rows, f"{out}/summary", year))
    write_year_partition(winners_report(run, seed), f"{out}/winners", year)
    write_year_partition(standings_report(run), f"{out}/standings", year)
    return summary.select("*", y)

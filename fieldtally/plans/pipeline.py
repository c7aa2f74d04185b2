"""One scoring run: inputs, configuration and the event table, built once.

``EventRun`` writes the event table to the shared checkpoint folder the first
time a contest needs it and reads it back, so every pool, leaderboard, draw
and regional metric of the run scans one columnar table (with column pruning
and filter pushdown) instead of re-running the joins, and lineage is cut at a
point that survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.config import EventConfig
from fieldtally.plans import contests as K
from fieldtally.plans import regional as X
from fieldtally.plans.prepare import event_table
from fieldtally.session import fresh_path, small_reads
from fieldtally.sources.tables import Inputs, input_versions, load_inputs

# The latest run of this process by session, input folder, format, year and configuration, with the
# versions of the input files it was built from.
_RUNS: dict[tuple, tuple[tuple, "EventRun"]] = {}

WINNERS_ORDER = ("newcomer", "coded", "zero_hour", "low_effort", "priority_species",
                 "confirmed", "nocturnal")
SUMMARY_ORDER = ("coded", "zero_hour", "low_effort", "priority_species", "confirmed", "nocturnal")


class EventRun:
    def __init__(self, spark: SparkSession, inputs: Inputs, cfg: EventConfig | None = None, events: DataFrame | None = None):
        """``events`` stands in for the event table where its rows are stored already."""
        self.spark = spark
        self.inputs = inputs
        self.cfg = cfg or EventConfig()
        self._events = events
        self._context: K.ContestContext | None = None

    @classmethod
    def from_path(cls, spark: SparkSession, root: str, cfg: EventConfig | None = None,
                  fmt: str = "parquet", year: int | None = None) -> "EventRun":
        """The run over the tables under ``root``, shared until any input file changes."""
        cfg = cfg or EventConfig()
        key = (spark.sparkContext.applicationId, root, fmt, year, cfg)
        versions = input_versions(spark, root, fmt)
        known, run = _RUNS.get(key, (None, None))
        if known != versions:
            run = cls(spark, load_inputs(spark, root, fmt, year), cfg)
            _RUNS[key] = versions, run
        return run

    # -- event table -----------------------------------------------------------------
    def event_plan(self) -> DataFrame:
        """The event table as a lazy plan (with helper columns)."""
        return event_table(self.inputs, self.cfg, K.first_marks(self.cfg))

    @property
    def events(self) -> DataFrame:
        """The event table, written once to the shared folder and read back."""
        if self._events is None:
            path = fresh_path(self.spark, "event_table")
            with small_reads(self.spark):
                self.event_plan().write.mode("errorifexists").option("compression", "zstd").parquet(path)
            self._events = self.spark.read.parquet(path)
        return self._events

    @property
    def context(self) -> K.ContestContext:
        if self._context is None:
            self._context = K.ContestContext(self.spark, self.cfg, self.inputs.priority_species,
                                             self.inputs.participants)
        return self._context

    # -- individual contests --------------------------------------------------------
    def pool_with_helpers(self, key: str) -> DataFrame:
        return K.pool_with_helpers(self.events, self.cfg.contest(key), self.context)

    def pool(self, key: str) -> DataFrame:
        return K.pool(self.events, self.cfg.contest(key), self.context)

    def tickets(self, key: str) -> DataFrame:
        return K.tickets_with_helpers(self.pool_with_helpers(key), self.cfg.contest(key))

    def leaderboard(self, key: str) -> DataFrame:
        return K.leaderboard(self.pool_with_helpers(key), self.cfg.contest(key), self.cfg)

    def draw(self, key: str, seed: int | None = None) -> DataFrame:
        seed = self.cfg.seed if seed is None else seed
        return K.draw(self.tickets(key), self.cfg.contest(key), seed)

    # -- reports ----------------------------------------------------------------------
    def winners(self, seed: int | None = None) -> DataFrame:
        """All draws with one seed, taken together in one aggregation (see ``contests.draws``)."""
        seed = self.cfg.seed if seed is None else seed
        keys = [k for k in WINNERS_ORDER if k in {c.key for c in self.cfg.contests}]
        return K.draws([(self.cfg.contest(k), self.tickets(k)) for k in keys], seed)

    def score_totals(self) -> DataFrame:
        """Every user's exact score in each contest that has a leaderboard."""
        keys = [k for k in SUMMARY_ORDER if self.cfg.contest(k).score is not None]
        return K.score_totals([(self.cfg.contest(k), self.pool_with_helpers(k)) for k in keys])

    def top_scores(self) -> DataFrame:
        """The summary's lines with their exact values in ``_v``."""
        return K.top_scores(self.score_totals(), self.cfg)

    def summary(self) -> DataFrame:
        """All leaderboards, ranked together in one aggregation (see ``contests.leaderboards``)."""
        return K.leaderboards(self.score_totals(), self.cfg)

    def regional_metrics(self) -> DataFrame:
        """All three regional metrics, with the exact ratio in ``_exact``."""
        return X.all_regional_metrics(self.events, self.inputs.priority_blocks, self.cfg, self.spark)

    def regional_points(self) -> DataFrame:
        return X.regional_points(self.regional_metrics(), self.cfg)

    def standings(self) -> DataFrame:
        return X.standings(self.regional_points())


def public(df: DataFrame) -> DataFrame:
    """Drop helper columns (names starting with an underscore)."""
    return df.select(*[F.col(c) for c in df.columns if not c.startswith("_")])

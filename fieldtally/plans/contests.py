"""Individual contests: eligibility pools, top-k leaderboards and seeded draws.

Each contest is data (``fieldtally.config.Contest``): predicates applied
before and after keeping each checklist's first event row, a score and a
ticket grain. The event table's ``_first`` column already marks the first row
of every checklist, so contests that dedup over the whole table filter on it
instead of running another window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.config import (
    EVENT_COLUMN_NAMES,
    SPECIES_GRASSLAND,
    SPECIES_TABLE,
    Contest,
    EventConfig,
)
from fieldtally.functions.scalars import EXACT_HOURS_TYPE, exact_hours, ticket_hash
from fieldtally.operators.aggregates import draw_per_group, first_per_key, sum_or_zero, top_k_with_ties, with_least
from fieldtally.operators.joins import bounded_broadcast
from fieldtally.plans.prepare import event_columns, new_participants


def eligible_project(cfg: EventConfig) -> Column:
    """A listed project, with a complete checklist where the project requires one."""
    terms = []
    for p in cfg.projects:
        t = F.col("proj_id") == p.proj_id
        if p.require_complete:
            t = t & (F.col("all_obs_reported") == 1)
        terms.append(t)
    return reduce(lambda a, b: a | b, terms)


def predicate(name: str, cfg: EventConfig) -> Column:
    """Row predicates the contests combine. NULL in a tested column fails the test."""
    c = F.col
    table = {
        "nocturnal": lambda: c("nocturnal") == 1,
        "priority_block": lambda: c("priority") == cfg.priority_flag,
        "eligible_project": lambda: eligible_project(cfg),
        "complete": lambda: c("all_obs_reported") == 1,
        "confirmed": lambda: c("category_code") == cfg.confirmed_category,
        "coded": lambda: c("category_code").isin(*cfg.coded_categories) | (c("nocturnal") == 1),
        "low_effort": lambda: c("block_effort") <= F.lit(cfg.max_block_effort),
        "no_effort": lambda: c("block_effort").isNull(),
        "long_enough": lambda: c("duration_hrs") >= F.lit(cfg.min_duration_hrs),
    }
    return table[name]()


def target_species(spark: SparkSession, priority_species: DataFrame | None,
                   cfg: EventConfig) -> DataFrame:
    """(proj_id, primary_com_name) pairs of each project's target-species list."""
    parts = []
    grass = [(p.proj_id, s) for p in cfg.projects if p.species_source == SPECIES_GRASSLAND
             for s in cfg.grassland_species]
    if grass:
        parts.append(spark.createDataFrame(grass, "proj_id string, primary_com_name string"))
    for p in cfg.projects:
        if p.species_source == SPECIES_TABLE and priority_species is not None:
            parts.append(priority_species.select(F.lit(p.proj_id).alias("proj_id"),
                                                 F.col("common_name").alias("primary_com_name")))
    if not parts:
        return spark.createDataFrame([], "proj_id string, primary_com_name string")
    return reduce(lambda a, b: a.unionByName(b), parts).distinct()


class ContestContext:
    """What a pool needs besides the event table: the species lists and the newcomers."""

    def __init__(self, spark: SparkSession, cfg: EventConfig,
                 priority_species: DataFrame | None = None,
                 participants: DataFrame | None = None):
        self.spark = spark
        self.cfg = cfg
        self.priority_species = priority_species
        self.participants = participants
        self._species: DataFrame | None = None
        self._newcomers: DataFrame | None = None

    def species_pairs(self) -> DataFrame:
        if self._species is None:
            pairs = target_species(self.spark, self.priority_species, self.cfg)
            self._species = bounded_broadcast(pairs, self.cfg.broadcast_row_limit)
        return self._species

    def newcomer_ids(self) -> DataFrame:
        if self.participants is None:
            raise ValueError("the New Atlaser contest needs the participants table")
        if self._newcomers is None:
            ids = new_participants(self.participants, self.cfg).select(
                F.col("user_id").alias("_new_user")).distinct()
            self._newcomers = bounded_broadcast(ids, self.cfg.broadcast_row_limit)
        return self._newcomers


def _apply(df: DataFrame, names: tuple[str, ...], ctx: ContestContext) -> DataFrame:
    for name in names:
        if name == "target_species":
            pairs = ctx.species_pairs().select(F.col("proj_id").alias("_sp_proj"),
                                               F.col("primary_com_name").alias("_sp_name"))
            df = df.join(pairs, (df["proj_id"] == pairs["_sp_proj"])
                         & (df["primary_com_name"] == pairs["_sp_name"]), "left_semi")
        elif name == "newcomer":
            ids = ctx.newcomer_ids()
            df = df.join(ids, df["user_id"].eqNullSafe(ids["_new_user"]), "left_semi")
        else:
            df = df.where(predicate(name, ctx.cfg))
    return df


#: Tests that read nothing but what observations and checklists hold themselves.
_OWN_TESTS = {"nocturnal", "eligible_project", "complete", "confirmed", "coded", "long_enough"}


def first_marks(cfg: EventConfig) -> dict[str, Column]:
    """Tests for ``prepare.event_table`` whose first row per checklist some contest keeps, by the name of their mark."""
    return {f"_first_{c.key}": reduce(lambda a, b: a & b, [predicate(name, cfg) for name in c.pre])
            for c in cfg.contests if c.first and c.pre and set(c.pre) <= _OWN_TESTS}


def pool_with_helpers(events: DataFrame, contest: Contest, ctx: ContestContext) -> DataFrame:
    """Pool rows of ``contest`` with the event table's helper columns kept."""
    mark = f"_first_{contest.key}" if contest.pre else "_first"
    if contest.first and mark in events.columns:
        return _apply(events.where(F.col(mark)), contest.post, ctx)
    df = _apply(events, contest.pre, ctx)
    if contest.first:
        df = first_per_key(df, "sub_id", ["_ord"])
    return _apply(df, contest.post, ctx)


def pool_over_time(rows: DataFrame, contest: Contest, ctx: ContestContext) -> DataFrame:
    """Pool rows of ``contest`` at any moment, from ``prepare.event_rows_over_time``; each counts from ``_since`` to before ``_until``."""
    df = _apply(rows, contest.pre, ctx)
    if contest.first:
        if contest.pre:
            earlier = Window.partitionBy("sub_id").orderBy("_ord").rowsBetween(Window.unboundedPreceding, -1)
            df = df.withColumn("_first_until", F.min("_since").over(earlier))
        df = df.withColumn("_until", F.least("_until", "_first_until"))
    return _apply(df.where("_until is null or _since < _until"), contest.post, ctx)


def pool(events: DataFrame, contest: Contest, ctx: ContestContext) -> DataFrame:
    """Eligible event rows of ``contest``, with the event table's columns."""
    return event_columns(pool_with_helpers(events, contest, ctx))


def tickets_with_helpers(pool_df: DataFrame, contest: Contest) -> DataFrame:
    """Draw tickets: one per checklist where the pool can hold several rows of one."""
    if contest.ticket_first:
        return first_per_key(pool_df, "sub_id", ["_ord"])
    return pool_df


def checklist_grain(contest: Contest) -> bool:
    return contest.first or contest.ticket_first


def score_column(contest: Contest) -> Column:
    if contest.score == "hours":
        return sum_or_zero(exact_hours("duration_hrs"), F.lit(0).cast(EXACT_HOURS_TYPE))
    return F.count(F.lit(1))


def scores(pool_df: DataFrame, contest: Contest) -> DataFrame:
    """Every (user_id, proj_id) of the pool with its exact score ``_v`` (before the cut)."""
    return pool_df.groupBy("user_id", "proj_id").agg(score_column(contest).alias("_v"))


def leaderboard(pool_df: DataFrame, contest: Contest, cfg: EventConfig) -> DataFrame:
    """Top ``k`` users per project by score, ties at the cut kept, no rank column."""
    if contest.score is None:
        raise ValueError(f"contest {contest.label!r} has no leaderboard")
    top = top_k_with_ties(scores(pool_df, contest), "proj_id", "_v", cfg.top_k)
    return top.select("user_id", "proj_id", F.col("_v").cast("double").alias("challenge_value"),
                      F.lit(contest.label).alias("contest"))


def score_shares(pools: list[tuple[Contest, DataFrame]], *kept: str) -> DataFrame:
    """What each pool row adds to its user's score: its exact hours, or 1 for a counted row; columns ``kept`` stay."""
    parts = []
    for contest, pool_df in pools:
        if contest.score is None:
            raise ValueError(f"contest {contest.label!r} has no leaderboard")
        share = (exact_hours("duration_hrs") if contest.score == "hours"
                 else F.lit(1).cast(EXACT_HOURS_TYPE))
        parts.append(pool_df.select(F.lit(contest.label).alias("contest"), "user_id", "proj_id", *kept,
                                    share.alias("_s")))
    if not parts:
        raise ValueError("no contests to rank")
    return reduce(lambda a, b: a.unionByName(b), parts)


def score_totals(pools: list[tuple[Contest, DataFrame]]) -> DataFrame:
    """Every user's exact score ``_v`` per contest and project, in one aggregation."""
    return score_shares(pools).groupBy("contest", "user_id", "proj_id").agg(
        sum_or_zero("_s", F.lit(0).cast(EXACT_HOURS_TYPE)).alias("_v"))


def top_scores(totals: DataFrame, cfg: EventConfig) -> DataFrame:
    """The rows of ``score_totals`` within the top ``k`` of their contest and project, ties at the cut kept.

    One ``rank() <= k`` window, with Spark's partial per-partition limit before
    the shuffle, cuts every board.
    """
    w = Window.partitionBy("contest", "proj_id").orderBy(F.col("_v").desc())
    return totals.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") <= cfg.top_k).drop("_rank")


def leaderboards(totals: DataFrame, cfg: EventConfig) -> DataFrame:
    """Every contest's leaderboard from ``score_totals``: the rows of ``leaderboard``."""
    return top_scores(totals, cfg).select("user_id", "proj_id", F.col("_v").cast("double").alias("challenge_value"), "contest")


def draw(tickets_df: DataFrame, contest: Contest, seed: int) -> DataFrame:
    """One uniformly drawn ticket per project, as its full event row plus ``contest``.

    The ticket with the least seeded hash of its identity wins: the checklist
    id for checklist tickets, the whole row for row tickets. The result depends
    only on the seed and the ticket set, never on partitioning or row order.
    """
    cols = [c for c in EVENT_COLUMN_NAMES if c in tickets_df.columns]
    key = ["sub_id"] if checklist_grain(contest) else [c for c in cols if c != "proj_id"]
    h = ticket_hash(seed, contest.label, *key)
    picked = draw_per_group(tickets_df.select(*cols), "proj_id", h, tiebreak=key)
    return picked.select(*cols, F.lit(contest.label).alias("contest"))



def draws(tickets: list[tuple[Contest, DataFrame]], seed: int) -> DataFrame:
    """Every contest's draw in one aggregation: the same winners as ``draw`` per contest.

    Tickets of all contests are stacked with their contest label. The least
    hash per (contest, project) is found first, as a number; only the tickets
    with that hash are compared whole, so the others are neither sorted nor
    moved. The tie-break struct
    holds the ticket-identity columns and typed NULLs elsewhere, so it orders
    exactly as the per-contest tie-break does.
    """
    parts = []
    for contest, t in tickets:
        cols = [c for c in EVENT_COLUMN_NAMES if c in t.columns]
        key = ["sub_id"] if checklist_grain(contest) else [c for c in cols if c != "proj_id"]
        data = [c for c in cols if c != "proj_id"]
        tiebreak = F.struct(*[(F.col(c) if c in key else F.when(F.lit(False), F.col(c))).alias(c)
                              for c in data])
        packed = F.struct(tiebreak.alias("_t"), F.struct(*data).alias("_row"))
        parts.append(t.select(F.lit(contest.label).alias("contest"), "proj_id",
                              ticket_hash(seed, contest.label, *key).alias("_h"), packed.alias("_p")))
    if not parts:
        raise ValueError("no contests to draw")
    stacked = reduce(lambda a, b: a.unionByName(b), parts)
    best = with_least(stacked, ["contest", "proj_id"], "_h").groupBy("contest", "proj_id").agg(F.min("_p").alias("_best"))
    cols = [c for c in EVENT_COLUMN_NAMES if c in tickets[0][1].columns]
    return best.select(*[F.col("proj_id") if c == "proj_id" else F.col("_best._row")[c].alias(c)
                         for c in cols], "contest")

def contest_pool_frames(events: DataFrame, ctx: ContestContext) -> dict[str, DataFrame]:
    """Pool (with helpers) per contest key."""
    return {c.key: pool_with_helpers(events, c, ctx) for c in ctx.cfg.contests}

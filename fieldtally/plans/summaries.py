"""Event summaries: species and activity totals, coverage, per-user profiles,
pool sizes and draw odds, built from the inputs or the event table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.config import EventConfig
from fieldtally.functions.scalars import EXACT_HOURS_TYPE, exact_hours, normalize_block, ts_literal
from fieldtally.operators.aggregates import count_distinct_with_null, count_items, distinct_in_pieces, sum_or_zero
from fieldtally.operators.joins import bounded_broadcast
from fieldtally.operators.sets import union_all_by_name
from fieldtally.plans import contests as K
from fieldtally.plans.pipeline import EventRun
from fieldtally.plans.prepare import block_dimension, new_participants
from fieldtally.sources.sinks import kept


def _zero_hours():
    return F.lit(0).cast(EXACT_HOURS_TYPE)


def species_summary_per_project(observations: DataFrame) -> DataFrame:
    """Per project and exact species name: records, checklists, observers, birds, confirmations."""
    keys = ["proj_id", "primary_com_name"]
    rows = distinct_in_pieces(observations.select(*keys, "obs_id", "sub_id", "user_id", "how_many", "category_code"), "obs_id")
    # Rows of one obs_id are together already, so records are counted without another move.
    records = rows.groupBy(*keys, "obs_id").agg(F.sum("how_many").alias("_n"), F.max(F.col("category_code") == "C4").alias("_c4"))
    totals = records.groupBy(*keys).agg(F.count("obs_id").alias("n_obs"), F.sum("_n").alias("individuals"),
                                        F.count_if(F.col("_c4") & F.col("obs_id").isNotNull()).alias("confirmed_obs"))
    parts = [totals, count_items(observations, keys, "sub_id", "checklists"), count_items(observations, keys, "user_id", "users")]
    stacked = reduce(lambda a, b: a.unionByName(b, True), parts)
    return stacked.groupBy(*keys).agg(*[F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in (
        "n_obs", "checklists", "users", "individuals", "confirmed_obs")])


def hourly_activity(checklists: DataFrame, cfg: EventConfig | None = None) -> DataFrame:
    """Checklists, observers and hours per project and hour of the event window."""
    cfg = cfg or EventConfig()
    d = (checklists.select("proj_id", "sub_id", "user_id", "duration_hrs", "nocturnal", "obs_start")
         .where((F.col("obs_start") >= ts_literal(cfg.event_start))
                & (F.col("obs_start") < ts_literal(cfg.event_end))).distinct())
    return (d.withColumn("hour", F.date_trunc("hour", "obs_start").cast("timestamp_ntz"))
            .groupBy("proj_id", "hour").agg(
                F.count_distinct("sub_id").alias("checklists"), F.count_distinct("user_id").alias("users"),
                sum_or_zero(exact_hours("duration_hrs"), _zero_hours()).cast("double").alias("hours"),
                F.count_distinct(F.when(F.col("nocturnal") == 1, F.col("sub_id"))).alias("nocturnal")))


def event_table_profile(run: EventRun) -> DataFrame:
    """Event-table rows by kind: observation, block-only and checklist-only."""
    e = run.events
    kind = (F.when(F.col("obs_id").isNotNull(), F.lit("observation"))
            .when(F.col("sub_id").isNull(), F.lit("block_only")).otherwise(F.lit("checklist_only")))
    return e.groupBy(kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("sub_id").alias("n_checklists"),
        count_distinct_with_null("block").alias("n_blocks"))


def newcomer_activity(run: EventRun) -> DataFrame:
    """Per new participant: tickets, checklists, species and projects in the New Atlaser pool."""
    users = new_participants(run.inputs.participants, run.cfg).select("user_id").distinct()
    pool = run.pool("newcomer")
    agg = pool.groupBy(F.col("user_id").alias("_u")).agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("sub_id").alias("checklists"),
        F.count_distinct("primary_com_name").alias("species"),
        F.count_distinct("proj_id").alias("projects"))
    j = users.join(agg, users["user_id"].eqNullSafe(agg["_u"]), "left")
    return j.select("user_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                 for c in ("tickets", "checklists", "species", "projects")])


def shared_outing_summary(checklists: DataFrame, observations: DataFrame) -> DataFrame:
    """Per shared-outing group id: checklists, users, projects, longest duration and species."""
    cl = checklists.where(F.col("group_id").isNotNull()).select(
        "group_id", "sub_id", "user_id", "proj_id", "duration_hrs").distinct()
    base = cl.groupBy("group_id").agg(
        F.count_distinct("sub_id").alias("checklists"), F.count_distinct("user_id").alias("users"),
        F.count_distinct("proj_id").alias("projects"), F.max("duration_hrs").alias("max_duration_hrs"))
    members = cl.select(F.col("group_id").alias("_g"), F.col("sub_id").alias("_s")).distinct()
    names = observations.where(F.col("primary_com_name").isNotNull()) \
        .select("sub_id", "primary_com_name").distinct()
    sp = (names.join(members, names["sub_id"] == members["_s"])
          .groupBy("_g").agg(F.count_distinct("primary_com_name").alias("_sp")))
    j = base.join(sp, base["group_id"] == sp["_g"], "left")
    return j.select("group_id", "checklists", "users", "projects", "max_duration_hrs",
                    F.coalesce("_sp", F.lit(0)).cast("bigint").alias("species"))


def pool_size_summary(run: EventRun) -> DataFrame:
    """Per contest and project: pool rows, draw tickets and distinct users."""
    parts = []
    for c in run.cfg.contests:
        p = run.pool_with_helpers(c.key)
        tickets = F.count_distinct("sub_id") if c.ticket_first else F.count(F.lit(1))
        parts.append(p.groupBy("proj_id").agg(
            F.count(F.lit(1)).alias("pool_rows"), tickets.alias("tickets"),
            F.count_distinct("user_id").alias("users")).select(F.lit(c.label).alias("contest"), "*"))
    return union_all_by_name(parts)


def draw_win_probability(run: EventRun) -> DataFrame:
    """Each ticket holder's chance in each contest and project: their share of the tickets."""
    parts = []
    for c in run.cfg.contests:
        t = run.tickets(c.key)
        parts.append(t.groupBy("proj_id", "user_id").agg(F.count(F.lit(1)).alias("tickets"))
                     .select(F.lit(c.label).alias("contest"), "*"))
    per_user = kept(union_all_by_name(parts), "ticket_counts")
    # One row per (contest, project): broadcast after a size check, so the
    # per-user rows are never shuffled by project, a key with few values
    # where one project may hold most users.
    totals = per_user.groupBy(F.col("contest").alias("_c"), F.col("proj_id").alias("_p")) \
        .agg(F.sum("tickets").alias("pool_tickets"))
    totals = bounded_broadcast(totals, run.cfg.broadcast_row_limit)
    j = per_user.join(totals, (per_user["contest"] == totals["_c"])
                      & per_user["proj_id"].eqNullSafe(totals["_p"]))
    return j.select("contest", "proj_id", "user_id", "tickets", F.col("pool_tickets").cast("bigint"),
                    (F.col("tickets") / F.col("pool_tickets")).cast("double").alias("probability"))


def _priority_blocks_by_state(run: EventRun) -> DataFrame:
    cfg = run.cfg
    return (run.inputs.priority_blocks.where(F.col("priority") == cfg.priority_flag)
            .select("state", normalize_block("atlas_block", cfg.block_marker_pattern).alias("block"))
            .distinct())


def _visited_blocks(run: EventRun) -> DataFrame:
    return (run.events.where(F.col("sub_id").isNotNull()).select(F.col("block").alias("_vb"))
            .distinct().withColumn("_visited", F.lit(True)))


def priority_block_coverage(run: EventRun) -> DataFrame:
    """Per state: priority blocks, those with at least one checklist, and the share."""
    pb = _priority_blocks_by_state(run)
    v = _visited_blocks(run)
    j = pb.join(v, pb["block"].eqNullSafe(v["_vb"]), "left")
    agg = j.groupBy("state").agg(count_distinct_with_null("block").alias("n_blocks"),
                                 F.count_distinct(F.when(F.col("_visited"), F.struct("block")))
                                 .alias("visited"))
    return agg.select("state", "n_blocks", "visited",
                      (F.col("visited") / F.col("n_blocks")).cast("double").alias("share"))


def unvisited_priority_blocks(run: EventRun) -> DataFrame:
    """Priority blocks nobody visited, with their largest pre-event effort."""
    pb = _priority_blocks_by_state(run)
    v = _visited_blocks(run)
    todo = pb.join(v, pb["block"].eqNullSafe(v["_vb"]), "left_anti")
    dim = (block_dimension(run.inputs.priority_blocks, run.inputs.block_effort, run.cfg)
           .groupBy(F.col("block").alias("_db")).agg(F.max("block_effort").alias("block_effort")))
    j = todo.join(dim, todo["block"].eqNullSafe(dim["_db"]), "left")
    return j.select("state", "block", "block_effort")


def confirmed_species_per_block(run: EventRun) -> DataFrame:
    """Per block: distinct confirmed species, confirmed rows, checklists and observers."""
    e = run.events.where((F.col("category_code") == run.cfg.confirmed_category)
                         & F.col("obs_id").isNotNull())
    return e.groupBy("block").agg(
        F.count_distinct("primary_com_name").alias("confirmed_species"),
        F.count(F.lit(1)).alias("confirmed_rows"), F.count_distinct("sub_id").alias("checklists"),
        F.count_distinct("user_id").alias("users"))


def event_effort_per_block(run: EventRun) -> DataFrame:
    """Per block: checklists and hours over each checklist's first event row, with night hours."""
    e = run.events.where(F.col("_first") & F.col("sub_id").isNotNull())
    night = F.when(F.col("nocturnal") == 1, exact_hours("duration_hrs"))
    return e.groupBy("block").agg(
        F.count(F.lit(1)).alias("checklists"),
        sum_or_zero(exact_hours("duration_hrs"), _zero_hours()).cast("double").alias("hours"),
        sum_or_zero(night, _zero_hours()).cast("double").alias("nocturnal_hours"),
        F.count_distinct("user_id").alias("users"))



def block_champions(run: EventRun, k: int = 3) -> DataFrame:
    """Per priority block, the observers with the most checklists there; ties at the cut stay.

    Checklists are distinct ``sub_id`` values among the block's event rows
    (observation and checklist-only rows alike). The distinct count combines
    map-side on (block, user, checklist), and the rank filter sits right after
    the window, so Spark keeps at most ``k`` rows (plus ties) per block and
    input partition before the block shuffle; a block holding a large share of
    all rows never sends its whole observer list to one task.
    """
    e = run.events.where(F.col("sub_id").isNotNull() & K.predicate("priority_block", run.cfg))
    per_user = e.groupBy("block", "user_id").agg(F.count_distinct("sub_id").alias("checklists"))
    w = Window.partitionBy("block").orderBy(F.col("checklists").desc())
    ranked = per_user.withColumn("rank", F.rank().over(w).cast("bigint"))
    return ranked.where(F.col("rank") <= k).select("block", "user_id", "checklists", "rank")

FLAG_NAMES = {"nocturnal": "nocturnal", "confirmed": "confirmed",
              "priority_species": "priority_species", "low_effort": "low_effort",
              "zero_hour": "zero_hour", "coded": "coded", "newcomer": "newcomer"}


def checklist_contest_flags(run: EventRun) -> DataFrame:
    """Per checklist: which individual contests' pools contain it."""
    base = run.events.where(F.col("_first") & F.col("sub_id").isNotNull()) \
        .select("sub_id", "user_id", "proj_id")
    keys = [c.key for c in run.cfg.contests if c.key in FLAG_NAMES]
    hits = union_all_by_name([
        run.pool_with_helpers(k).select(F.col("sub_id").alias("_s"), F.lit(k).alias("_k"))
        for k in keys]).where(F.col("_s").isNotNull())
    flags = hits.groupBy("_s").agg(*[F.max(F.col("_k") == k).alias(f"_f_{k}") for k in keys])
    j = base.join(flags, base["sub_id"] == flags["_s"], "left")
    cols = [F.coalesce(F.col(f"_f_{k}"), F.lit(False)).alias(FLAG_NAMES[k]) for k in keys]
    out = j.select("sub_id", "user_id", "proj_id", *cols)
    n = reduce(lambda a, b: a + b, [F.col(FLAG_NAMES[k]).cast("int") for k in keys])
    return out.withColumn("n_contests", n.cast("int"))


_PROFILE_SCORES = (("nocturnal", "nocturnal_hours", "double"), ("confirmed", "confirmed_rows", "bigint"),
                   ("priority_species", "priority_species_rows", "bigint"),
                   ("low_effort", "low_effort_checklists", "bigint"),
                   ("zero_hour", "zero_hour_checklists", "bigint"),
                   ("coded", "coded_checklists", "bigint"))


def user_contest_profile(run: EventRun) -> DataFrame:
    """Per user and project: activity, every contest score before the cut, and top-ten count.

    The contests' pools are scored once; the top ten is cut from those scores.
    Activity, scores and cuts are stacked and folded by one group-by on (user,
    project), in which NULL keys group together.
    """
    keys = ("user_id", "proj_id")
    active = run.events.where(F.col("sub_id").isNotNull()).groupBy(*keys).agg(
        F.count_distinct("sub_id").alias("checklists"), F.count(F.col("obs_id")).alias("observation_rows"),
        F.lit(True).alias("_active"))
    totals = kept(run.score_totals(), "score_totals")
    scores = totals.select(*keys, *[F.when(F.col("contest") == run.cfg.contest(key).label, F.col("_v")).alias(name)
                                    for key, name, _ in _PROFILE_SCORES])
    top = K.top_scores(totals, run.cfg).groupBy(*keys).agg(F.count(F.lit(1)).alias("_top"))
    stacked = active.unionByName(scores, True).unionByName(top, True)
    folded = stacked.groupBy(*keys).agg(
        *[F.max(c).alias(c) for c in stacked.columns if c not in keys])
    out = folded.where(F.col("_active"))
    new = new_participants(run.inputs.participants, run.cfg).select(
        F.col("user_id").alias("_nu")).distinct().withColumn("_is_new", F.lit(True))
    new = bounded_broadcast(new, run.cfg.broadcast_row_limit)
    out = out.join(new, out["user_id"].eqNullSafe(new["_nu"]), "left")
    scores = [F.coalesce(F.col(n).cast(t), F.lit(0).cast(t)).alias(n) for _, n, t in _PROFILE_SCORES]
    return out.select("user_id", "proj_id", "checklists", "observation_rows", *scores,
                      F.coalesce("_is_new", F.lit(False)).alias("newcomer"),
                      F.coalesce("_top", F.lit(0)).cast("bigint").alias("top_ten_contests"))


# Checklist contests whose every test applies to each checklist's first event row.
RULE_AUDIT_CONTESTS = ("nocturnal", "low_effort", "zero_hour")


def contest_rule_audit(run: EventRun) -> DataFrame:
    """Per contest, project and eligibility test: how many candidate checklists the test removes.

    Candidates are the first event rows of all checklists of the project. A
    test removes a checklist when it is not true for it (false or unknown);
    ``eligible`` is the number passing every test, the pool size. Explains a
    small or empty pool, test by test.
    """
    first = run.events.where(F.col("_first") & F.col("sub_id").isNotNull())
    audited = [run.cfg.contest(key) for key in RULE_AUDIT_CONTESTS]
    passes = {t: F.coalesce(K.predicate(t, run.cfg), F.lit(False)) for c in audited for t in c.post}
    # All tests are counted in one pass; the few rows per project are then laid out test by test.
    counts = first.groupBy("proj_id").agg(
        F.count(F.lit(1)).alias("candidates"), *[F.count_if(~ok).alias(f"_fail_{t}") for t, ok in passes.items()],
        *[F.count_if(reduce(lambda a, b: a & b, [passes[t] for t in c.post])).alias(f"_all_{c.key}") for c in audited])
    lines = F.array(*[F.struct(F.lit(c.label).alias("contest"), F.lit(t).alias("test"), F.col(f"_fail_{t}").alias("failing"),
                               F.col(f"_all_{c.key}").alias("eligible")) for c in audited for t in c.post])
    return counts.select("proj_id", "candidates", F.inline(lines)).select(
        "contest", "proj_id", "test", "candidates", "failing", "eligible")

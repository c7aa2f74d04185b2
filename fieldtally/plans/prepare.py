"""Build the event table every contest reads.

Steps, in the order the scoring rules define them:

1. observations gain ``PUBLIC``: the public breeding code whose internal code
   equals ``breeding_code`` exactly;
2. partial-block markers are removed from block ids of observations, block
   effort and priority blocks (never from checklists);
3. the block dimension: distinct priority blocks full-joined to block effort;
4. observations full-joined to the dimension's (block, effort, priority);
5. that full-joined to checklists on their shared checklist-level columns, so
   checklists with no species still appear.

Joins match NULL to NULL and whole repeated rows appear once.

Plan shape. The observations are hash-partitioned once on ``sub_id``, as they
are, and lose their copies there; only a checklist with more rows than a real
one can have is deduplicated before, with a map-side combine, so copies of one
row never gather in one task. The checklists are deduplicated with a map-side
combine and then hash-partitioned on ``sub_id``. There are as many partitions as
the observations need for each task to sort its share in memory. Lookups (code map, block dimension) are small, size-checked and
broadcast, so the hot block that holds a large share of all rows never
meets a skewed shuffle. Step 4 is a broadcast left join plus an anti join for
blocks without observations, which equals the full join. Those block-only rows
have no ``sub_id``, so they can't match a checklist and are added after step 5;
shuffled with the others, they would all meet in one task. Step 5 is a full
outer join whose only key is ``sub_id`` (the other shared columns are a
residual NULL-matching condition), so both inputs stay co-partitioned; the
first row per checklist (``_first``) is computed in the same partitions before
the join. The checklist merge and the first-row window add no further exchange
of the large tables.

The result carries two helper columns: ``_ord``, the event-table order
(observation rows by ``obs_id`` then block-effort file order, then block-only
rows, then checklist-only rows in checklist file order), and ``_first``, true on
each ``sub_id``'s first row in that order. ``_ord`` holds only fixed-width
numbers (origin, obs_id, rank among the block's dimension rows, checklist
position over all files), so it is cheap to shuffle, sort and store.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldtally.config import CHECKLIST_KEYS, EVENT_COLUMNS, EventConfig
from fieldtally.functions.scalars import normalize_block, parse_list_time, ts_literal
from fieldtally.operators.aggregates import TASK_ROWS, data_columns, distinct_rows, pieces
from fieldtally.operators.joins import bounded_broadcast, full_join_coalesced
from fieldtally.sources.tables import ROW_ORDER, Inputs

ORIGIN_OBSERVATION = 0
ORIGIN_BLOCK_ONLY = 1
ORIGIN_CHECKLIST_ONLY = 2

_POS_TYPE = "struct<file:string,pos:bigint>"
#: Rows that one input file may hold before positions of different files would overlap.
_FILE_ROWS = 1 << 40
#: More rows than one checklist has without copies: its species, times the effort rows of its block.
_CHECKLIST_ROWS = 100_000


def row_order(df: DataFrame) -> Column:
    """The file-order column of ``df``, or its content when it has none."""
    if ROW_ORDER in df.columns:
        return F.col(ROW_ORDER).cast(_POS_TYPE)
    return F.struct(F.to_json(F.struct(*data_columns(df))).alias("file"),
                    F.lit(0).cast("bigint").alias("pos"))


def with_position(df: DataFrame, name: str, cfg: EventConfig) -> DataFrame:
    """Replace the file-order column by a number that orders rows by file path, then by place in the file.

    Without a file-order column all rows get 0.
    """
    if ROW_ORDER not in df.columns:
        return df.withColumn(name, F.lit(0).cast("bigint"))
    # One row per input file, so the window over all of them stays small.
    files = (df.select(F.col(f"{ROW_ORDER}.file").alias("_file")).distinct()
             .withColumn("_number", F.row_number().over(Window.orderBy("_file"))))
    files = bounded_broadcast(files, cfg.broadcast_row_limit)
    place = F.col("_number") * F.lit(_FILE_ROWS) + F.col(f"{ROW_ORDER}.pos")
    return (df.join(files, df[f"{ROW_ORDER}.file"] == files["_file"], "left")
            .withColumn(name, place).drop(ROW_ORDER, "_file", "_number"))


def translate_codes(observations: DataFrame, code_map: DataFrame,
                    cfg: EventConfig | None = None) -> DataFrame:
    """Add ``PUBLIC``: the public code whose ``INTERNAL`` equals ``breeding_code`` exactly.

    Unknown, mistyped or NULL codes give NULL. The code map is a small lookup
    and is broadcast after a size check.
    """
    cfg = cfg or EventConfig()
    cm = code_map.select(F.col("INTERNAL").alias("_code"), F.col("PUBLIC"))
    cm = bounded_broadcast(cm, cfg.broadcast_row_limit)
    joined = observations.join(cm, observations["breeding_code"].eqNullSafe(cm["_code"]), "left")
    return joined.drop("_code")


def normalize_block_column(df: DataFrame, col: str, cfg: EventConfig | None = None) -> DataFrame:
    cfg = cfg or EventConfig()
    return df.withColumn(col, normalize_block(col, cfg.block_marker_pattern))


def normalize_blocks_audit(inputs: Inputs, cfg: EventConfig | None = None) -> DataFrame:
    """Per source table and raw block id: its normalised id and row count."""
    cfg = cfg or EventConfig()
    parts = []
    for source, df, col in (("observations", inputs.observations, "block"),
                            ("block_effort", inputs.block_effort, "block"),
                            ("priority_blocks", inputs.priority_blocks, "atlas_block")):
        parts.append(df.groupBy(F.col(col).alias("raw_block")).agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(source).alias("source"), "raw_block",
                             normalize_block("raw_block", cfg.block_marker_pattern).alias("block"),
                             "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def block_dimension(priority_blocks: DataFrame, block_effort: DataFrame,
                    cfg: EventConfig | None = None) -> DataFrame:
    """Distinct priority blocks full-joined to pre-event effort, then distinct.

    Blocks never surveyed keep NULL effort; effort-only blocks have NULL state
    and priority. A normalised id with two effort rows gives two rows. Carries
    ``_dim_ord`` = (effort file position, priority-block file position).
    """
    cfg = cfg or EventConfig()
    pb = normalize_block_column(priority_blocks, "atlas_block", cfg).withColumn("_pb_row", row_order(priority_blocks))
    pb = distinct_rows(pb.drop(ROW_ORDER), ["_pb_row"])
    be = normalize_block_column(block_effort, "block", cfg).withColumn("_be_row", row_order(block_effort))
    be = distinct_rows(be.drop(ROW_ORDER), ["_be_row"])
    joined = full_join_coalesced(be, pb, [("block", "atlas_block")])
    joined = joined.withColumn("_dim_ord", F.struct(F.col("_be_row").alias("be"), F.col("_pb_row").alias("pb")))
    return distinct_rows(joined.drop("_be_row", "_pb_row"), ["_dim_ord"])


def _with_columns(df: DataFrame, columns) -> DataFrame:
    """Select event columns in order, filling absent ones with typed NULLs."""
    out = []
    for name, typ in columns:
        out.append(F.col(name).cast(typ).alias(name) if name in df.columns
                   else F.lit(None).cast(typ).alias(name))
    return df.select(*out, *[c for c in df.columns if c.startswith("_")])


def _ord(origin: int, obs_id: Column, dim: Column, cl: Column) -> Column:
    return F.struct(F.lit(origin).alias("origin"), obs_id.cast("bigint").alias("obs_id"),
                    dim.cast("int").alias("dim"), cl.cast("bigint").alias("cl"))


def enrich_observations(inputs: Inputs, cfg: EventConfig | None = None) -> DataFrame:
    """Steps 1-4: translated, normalised observations with block effort and priority,
    plus one row per known block that had no observation; each different row once."""
    obs = inputs.observations
    # Equal rows share their obs_id, so they meet before anything is added to them.
    moved = obs.repartition(pieces(obs, TASK_ROWS), "obs_id" if "obs_id" in obs.columns else "sub_id")
    observed, block_only = _observed_and_other_blocks(replace(inputs, observations=moved), cfg or EventConfig(), obs)
    return distinct_rows(observed).unionByName(distinct_rows(block_only))


def _by_checklist(observations: DataFrame, parts: int, cfg: EventConfig) -> DataFrame:
    """The event columns of the observations, hash-partitioned on ``sub_id``; some copies of rows may be gone.

    Rows move once, as they are. Only a checklist with more rows than any real
    one can have drops its copies before, by a map-side combine, so that a row
    repeated any number of times never gathers in one task.
    """
    names = {c for c, _ in EVENT_COLUMNS}
    rows = observations.select(*[c for c in observations.columns if c in names])
    large = (observations.groupBy("sub_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > _CHECKLIST_ROWS)
             .select(F.col("sub_id").alias("_large")))
    large = bounded_broadcast(large, cfg.broadcast_row_limit)
    among = rows["sub_id"] == large["_large"]
    repeated = rows.join(large, among, "left_semi").distinct()
    return (repeated.repartition(parts, "sub_id")
            .unionByName(rows.join(large, among, "left_anti").repartition(parts, "sub_id")))


def _observed_and_other_blocks(inputs: Inputs, cfg: EventConfig,
                               block_source: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The two parts of step 4: observations with their block's facts, and blocks without observations.

    A broadcast left join to the (small, size-checked) block dimension and an
    anti join, which together equal the full join but never shuffle the
    observations by block. ``block_source`` has the same blocks as the
    observations, if they are cheaper to read there.
    """
    obs = translate_codes(inputs.observations, inputs.code_map, cfg)
    obs = normalize_block_column(obs, "block", cfg)
    dim = block_dimension(inputs.priority_blocks, inputs.block_effort, cfg)
    dimp = distinct_rows(dim.select("block", "block_effort", "priority", "_dim_ord"), ["_dim_ord"])
    # Only the order among one block's dimension rows matters for the rows of
    # a checklist (they share the block), so the file positions shrink to a
    # small rank within the block before they ride along with every row.
    w = Window.partitionBy("block").orderBy("_dim_ord")
    dimp = (dimp.withColumn("_dim_rank", F.row_number().over(w)).drop("_dim_ord")
            .withColumnRenamed("block", "_dim_block"))
    dimp = bounded_broadcast(dimp, cfg.broadcast_row_limit)

    enriched = obs.join(dimp, obs["block"].eqNullSafe(dimp["_dim_block"]), "left").drop("_dim_block")
    obs_id = F.col("obs_id") if "obs_id" in enriched.columns else F.lit(None)
    enriched = enriched.withColumn(
        "_ord", _ord(ORIGIN_OBSERVATION, obs_id, F.col("_dim_rank"), F.lit(None)))

    source = inputs.observations if block_source is None else block_source
    obs_blocks = source.select(normalize_block("block", cfg.block_marker_pattern).alias("_seen")).distinct()
    block_only = dimp.join(obs_blocks, dimp["_dim_block"].eqNullSafe(obs_blocks["_seen"]), "left_anti")
    block_only = block_only.select(
        F.col("_dim_block").alias("block"), "block_effort", "priority",
        _ord(ORIGIN_BLOCK_ONLY, F.lit(None), F.col("_dim_rank"), F.lit(None)).alias("_ord"))

    cols = [c for c in EVENT_COLUMNS if c[0] not in ("group_id", "trip_comments")]
    return _with_columns(enriched.drop("_dim_rank"), cols), _with_columns(block_only, cols)


def _event_order(rows: DataFrame) -> WindowSpec:
    """The rows of each checklist in event-table order, copies of a row next to each other."""
    others = [c for c in rows.columns if c not in ("sub_id", "obs_id", "_ord", "block")]
    return Window.partitionBy("sub_id").orderBy("_ord", "block", *others)


def _without_copies(rows: DataFrame, in_order: WindowSpec, *places: Column) -> DataFrame:
    """Each different row once, with columns ``places`` taken over the same window."""
    columns = [c for c in rows.columns if c not in ("sub_id", "obs_id")]
    # Columns are compared one by one, since a struct of them would be sorted and stored beside them.
    copy = reduce(lambda x, y: x & y, (F.col(c).eqNullSafe(F.col(f"_before_{c}")) for c in columns))
    marked = rows.select("*", *places, (F.row_number().over(in_order) == 1).alias("_least"),
                         *[F.lag(c).over(in_order).alias(f"_before_{c}") for c in columns])
    return marked.where(F.col("_least") | ~copy).drop("_least", *[f"_before_{c}" for c in columns])


def event_table(inputs: Inputs, cfg: EventConfig | None = None, marks: dict[str, Column] | None = None) -> DataFrame:
    """The event table E with helper columns ``_ord`` and ``_first`` (lazy).

    ``marks`` names further helper columns: true on each checklist's first row
    that passes a test, which may read columns of the observations only.

    Observation-side rows and checklists are each hash-partitioned on
    ``sub_id``; the window that drops copies and finds first rows and the full
    outer join to checklists run inside those partitions without another exchange.
    """
    cfg = cfg or EventConfig()
    marks = {name: F.coalesce(test, F.lit(False)) for name, test in (marks or {}).items()}
    parts = pieces(inputs.observations, TASK_ROWS)
    observed, block_only = _observed_and_other_blocks(
        replace(inputs, observations=_by_checklist(inputs.observations, parts, cfg)), cfg, inputs.observations)
    # Observation-side rows precede checklist-only rows, so a sub_id's first
    # event row is its first observation-side row when it has one. Ordered by
    # every column, copies of a row stand next to each other, so one sort
    # serves both the removal of copies and the first-row flag.
    in_order = _event_order(observed)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = _without_copies(observed, in_order, (F.row_number().over(in_order) == 1).alias("_first"), *[
        (test & (F.count_if(test).over(so_far) == 1)).alias(name) for name, test in marks.items()])

    # A checklist's position only orders checklist-only rows; the least
    # position among copies is kept as a bigint so deduplication stays a hash
    # aggregate, combined on the map side.
    cl = distinct_rows(with_position(inputs.checklists, "_cl_row", cfg), ["_cl_row"]).repartition(parts, "sub_id")
    # Whether the checklist's sub_id has any observation row, and any that
    # passes each test (a narrow shuffle of sub_ids, combined on the map
    # side), for the first-row flags of checklist-only rows.
    seen = (inputs.observations.groupBy(F.col("sub_id").alias("_seen_sub"))
            .agg(F.lit(True).alias("_seen"), *[F.max(test).alias(f"_seen{name}") for name, test in marks.items()])
            .repartition(parts, "_seen_sub"))
    cl = cl.join(seen, cl["sub_id"] == seen["_seen_sub"], "left")
    absent = {c: F.lit(None).cast(t) for c, t in EVENT_COLUMNS if c not in cl.columns}
    by_place = Window.partitionBy("sub_id").orderBy("_cl_row")
    so_far = by_place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cl = cl.withColumns(absent).select("*", (F.col("_seen").isNull() & (F.row_number().over(by_place) == 1)).alias("_cl_first"), *[
        (test & ~F.coalesce(f"_seen{name}", F.lit(False)) & (F.count_if(test).over(so_far) == 1)).alias(f"_cl{name}")
        for name, test in marks.items()]).drop("_seen_sub", "_seen", *[f"_seen{name}" for name in marks], *absent)

    keys = [k for k in CHECKLIST_KEYS if k in left.columns and k in cl.columns]
    if "sub_id" not in keys:
        raise ValueError("checklists and observations must share sub_id")
    extra = [c for c in data_columns(cl) if c not in keys]
    r = cl.select(*[F.col(k).alias(f"_c_{k}") for k in keys], *extra, "_cl_row", "_cl_first",
                  *[f"_cl{name}" for name in marks])
    # sub_id is the only join key, so both sides stay co-partitioned on it
    # (it is never NULL in either input). The other shared columns must match
    # too, NULL matching NULL; they are a residual condition rather than
    # ``<=>`` so that Catalyst does not turn them into extra shuffle keys.
    cond = left["sub_id"] == r["_c_sub_id"]
    for k in keys:
        if k != "sub_id":
            a, b = left[k], r[f"_c_{k}"]
            cond = cond & (F.coalesce(a == b, F.lit(False)) | (a.isNull() & b.isNull()))
    j = left.join(r, cond, "full")

    from_left = F.col("_ord").isNotNull()
    out = []
    for name, typ in EVENT_COLUMNS:
        if name in keys:
            col = F.coalesce(F.col(name), F.col(f"_c_{name}"))
        elif name in extra:
            col = F.col(name)
        elif name in left.columns:
            col = F.col(name)
        else:
            col = F.lit(None)
        out.append(col.cast(typ).alias(name))
    ord_ = F.when(from_left, F.struct(F.col("_ord.origin").alias("origin"), F.col("_ord.obs_id").alias("obs_id"),
                                      F.col("_ord.dim").alias("dim"), F.col("_cl_row").alias("cl"))) \
        .otherwise(_ord(ORIGIN_CHECKLIST_ONLY, F.lit(None), F.lit(None), F.col("_cl_row")))
    joined = j.select(*out, ord_.alias("_ord"), *[
        F.when(from_left, F.col(name)).otherwise(F.col(f"_cl{name}")).alias(name) for name in ("_first", *marks)])

    # Rows without a sub_id have a first row too: the block-only row that comes first.
    place = F.struct("_ord", "block")
    least = F.broadcast(block_only.agg(F.min(place).alias("_least")))
    others = (_with_columns(block_only, EVENT_COLUMNS).join(least, place == F.col("_least"), "left")
              .withColumn("_first", F.col("_least").isNotNull()).drop("_least"))
    # Blocks alone have neither a category nor a checklist, so they pass no test.
    return joined.unionByName(others.withColumns({name: F.lit(False) for name in marks}))


def event_rows_over_time(inputs: Inputs, loaded: Column, started: Column, cfg: EventConfig | None = None) -> DataFrame:
    """What contests read of the event rows, for scoring the event as of several moments from one table.

    Moments are numbered in order of time. ``loaded`` numbers the first moment
    that has an observation, ``started`` the first that has a checklist (null:
    none has it). A row counts from moment ``_since`` on and before ``_until``,
    and is its checklist's first row before ``_first_until`` (null: no end).
    Every checklist has a row of its own, which ends when an observation with
    the same checklist-level columns arrives. Rows of one ``sub_id`` in the
    checklists table are copies of each other. Blocks without any checklist
    score for nobody and are left out.
    """
    cfg = cfg or EventConfig()
    parts = pieces(inputs.observations, TASK_ROWS)
    observed, _ = _observed_and_other_blocks(
        replace(inputs, observations=_by_checklist(inputs.observations, parts, cfg)), cfg, inputs.observations)
    observed = observed.withColumn("_since", loaded)
    shared = [k for k in CHECKLIST_KEYS if k in inputs.checklists.columns]
    cl = inputs.checklists.select(*shared, *[c for c in [ROW_ORDER] if c in inputs.checklists.columns])
    cl = distinct_rows(with_position(cl, "_cl_row", cfg), ["_cl_row"]).repartition(parts, "sub_id")
    own = _with_columns(cl, [c for c in EVENT_COLUMNS if c[0] in observed.columns]).select(
        "*", _ord(ORIGIN_CHECKLIST_ONLY, F.lit(None), F.lit(None), F.col("_cl_row")).alias("_ord"), started.alias("_since"))
    rows = observed.unionByName(own.drop("_cl_row")).where("_since is not null")

    in_order = _event_order(rows)
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    rows = _without_copies(rows, in_order, F.row_number().over(in_order).alias("_place"), F.min("_since").over(earlier).alias("_first_until"))
    observation = F.col("_ord.origin") == ORIGIN_OBSERVATION
    matched = F.min(F.when(observation, F.col("_since"))).over(Window.partitionBy(*shared))
    return rows.select(
        "sub_id", "user_id", "proj_id", "primary_com_name", "category_code", "duration_hrs", "nocturnal", "all_obs_reported",
        "block_effort", "priority", F.col("_place").alias("_ord"), "_since", F.when(~observation, matched).alias("_until"), "_first_until")


def as_of(rows: DataFrame, moment: int) -> DataFrame:
    """The rows of ``event_rows_over_time`` that count at ``moment``, with that moment's first rows marked."""
    here = rows.where((F.col("_since") <= moment) & F.coalesce(F.col("_until") > moment, F.lit(True)))
    return here.withColumn("_first", F.coalesce(F.col("_first_until") > moment, F.lit(True)))


def event_columns(df: DataFrame) -> DataFrame:
    """Drop helper columns, keeping the event table's public columns in order."""
    return df.select(*[c for c, _ in EVENT_COLUMNS if c in df.columns],
                     *[c for c in df.columns if c == "contest"])


def new_participants(participants: DataFrame, cfg: EventConfig | None = None) -> DataFrame:
    """Participant rows whose first and latest checklist times both fall inside the window.

    first_ts must be strictly after ``newcomer_after`` and latest_ts strictly
    before ``newcomer_before``; an unreadable time fails. Repeated rows stay.
    """
    cfg = cfg or EventConfig()
    df = participants.select(
        *[F.col(c) if c in participants.columns else F.lit(None).cast("string").alias(c)
          for c in ("name", "email", "user_id", "project_code")],
        parse_list_time("first_list").alias("first_ts"),
        parse_list_time("latest_list").alias("latest_ts"))
    return df.where((F.col("first_ts") > ts_literal(cfg.newcomer_after))
                    & (F.col("latest_ts") < ts_literal(cfg.newcomer_before)))

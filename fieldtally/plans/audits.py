"""Data-quality audits run before scoring.

Each audit reads the raw inputs and reports what the contests' exact
comparisons would otherwise silently drop or multiply: unknown breeding codes,
colliding block ids, unreadable participant dates, checklists that disagree
with their observations, repeated rows, late loads and species-name variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.config import EventConfig
from fieldtally.functions.scalars import normalize_block, parse_list_time, ts_literal
from fieldtally.operators.aggregates import TASK_ROWS, data_columns, pieces
from fieldtally.operators.joins import bounded_broadcast
from fieldtally.operators.sets import union_all_by_name
from fieldtally.sources.tables import Inputs


def unmapped_breeding_codes(observations: DataFrame, code_map: DataFrame,
                            cfg: EventConfig | None = None) -> DataFrame:
    """Non-null breeding codes that equal no internal code exactly (case and spaces count)."""
    cfg = cfg or EventConfig()
    internal = bounded_broadcast(code_map.select(F.col("INTERNAL").alias("_code")).distinct(),
                                 cfg.broadcast_row_limit)
    public = bounded_broadcast(code_map.select(F.col("PUBLIC").alias("_pub"),
                                               F.lit(True).alias("_is_pub")).distinct(),
                               cfg.broadcast_row_limit)
    obs = observations.where(F.col("breeding_code").isNotNull())
    unmapped = obs.join(internal, obs["breeding_code"] == internal["_code"], "left_anti")
    agg = unmapped.groupBy("breeding_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("obs_id").alias("n_obs"),
        F.count_distinct("sub_id").alias("n_checklists"))
    return (agg.join(public, agg["breeding_code"] == public["_pub"], "left")
            .select("breeding_code", "n_rows", "n_obs", "n_checklists",
                    F.coalesce(F.col("_is_pub"), F.lit(False)).alias("is_public_code")))


def block_id_collisions(inputs: Inputs, cfg: EventConfig | None = None) -> DataFrame:
    """Normalised block ids reached from two or more raw ids, with the colliding efforts."""
    cfg = cfg or EventConfig()
    raw = union_all_by_name([
        inputs.observations.select(F.col("block").alias("raw")).distinct(),
        inputs.block_effort.select(F.col("block").alias("raw")).distinct(),
        inputs.priority_blocks.select(F.col("atlas_block").alias("raw")).distinct(),
    ]).where(F.col("raw").isNotNull())
    ids = (raw.withColumn("block", normalize_block("raw", cfg.block_marker_pattern))
           .groupBy("block").agg(F.count_distinct("raw").alias("raw_ids"))
           .where(F.col("raw_ids") >= 2))
    eff = (inputs.block_effort.select(normalize_block("block", cfg.block_marker_pattern).alias("_eb"),
                                      "block_effort")
           .groupBy("_eb").agg(F.count(F.lit(1)).alias("effort_rows"),
                               F.min("block_effort").alias("min_effort"),
                               F.max("block_effort").alias("max_effort")))
    j = ids.join(eff, ids["block"] == eff["_eb"], "left")
    return j.select("block", "raw_ids", F.coalesce("effort_rows", F.lit(0)).cast("bigint").alias("effort_rows"),
                    "min_effort", "max_effort")


def participant_date_audit(participants: DataFrame) -> DataFrame:
    """Participant rows whose first or latest checklist time cannot be read."""
    df = participants.select("user_id", "project_code", "first_list", "latest_list",
                             parse_list_time("first_list").isNull().alias("bad_first"),
                             parse_list_time("latest_list").isNull().alias("bad_latest"))
    return df.where(F.col("bad_first") | F.col("bad_latest"))


MISMATCH_COLUMNS = ("user_id", "proj_id", "block", "duration_hrs", "nocturnal",
                    "all_obs_reported", "obs_start")


def _value_sets(df: DataFrame, cols) -> DataFrame:
    # NULL is encoded as a marker so that it takes part in set comparison.
    marker = F.lit("\u0000")
    return df.groupBy("sub_id").agg(*[
        F.sort_array(F.collect_set(F.coalesce(F.col(c).cast("string"), marker))).alias(c)
        for c in cols])


def checklist_mismatch_audit(observations: DataFrame, checklists: DataFrame) -> DataFrame:
    """Observed checklists with no checklist row, or whose shared columns disagree.

    Per sub_id each table's set of values of each shared column is compared,
    raw (no block rewriting) and with NULL equal to NULL. Sets hold the
    distinct values of checklist-level columns, a handful per checklist.
    """
    cols = [c for c in MISMATCH_COLUMNS if c in observations.columns and c in checklists.columns]
    o = _value_sets(observations, cols)
    c = _value_sets(checklists, cols).select(F.col("sub_id").alias("_c_sub"),
                                             *[F.col(x).alias(f"_c_{x}") for x in cols],
                                             F.lit(True).alias("_has"))
    j = o.join(c, o["sub_id"] == c["_c_sub"], "left")
    differ = F.concat_ws(",", *[F.when(F.col(x) != F.col(f"_c_{x}"), F.lit(x)) for x in cols])
    j = j.select("sub_id", F.col("_has").isNull().alias("_missing"), differ.alias("_differ"))
    out = j.where(F.col("_missing") | (F.col("_differ") != ""))
    return out.select("sub_id",
                      F.when(F.col("_missing"), F.lit("no_checklist_row"))
                      .otherwise(F.lit("attribute_mismatch")).alias("issue"),
                      F.when(F.col("_missing"), F.lit(None).cast("string"))
                      .otherwise(F.col("_differ")).alias("columns_differ"))


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Repeated whole rows and repeated first-column values of one table, in one pass chain.

    Rows meet in partitions small enough to compare in memory, long text included.
    """
    cols = data_columns(df)
    rows = df.select(*cols).repartition(pieces(df, TASK_ROWS // 4), *cols)
    per_row = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(cols[0]).agg(F.count(F.lit(1)).alias("_rows"),
                                           F.sum("_copies").alias("_n"))
    tot = per_key.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
                      F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                      F.count_if(F.col("_rows") > 1).cast("bigint").alias("repeated_keys"))
    return tot.select(F.lit(table_name).alias("table_name"), "n_rows", "distinct_rows",
                      (F.col("n_rows") - F.col("distinct_rows")).alias("repeated_copies"),
                      "repeated_keys")


def duplicate_rows_audit(inputs: Inputs) -> DataFrame:
    return union_all_by_name([duplicate_rows(df, name) for name, df in inputs.as_dict().items()])


def late_arrivals_report(observations: DataFrame, cfg: EventConfig | None = None) -> DataFrame:
    """Per project: rows, rows loaded after the event ended, and the worst load lag.

    Repeated rows count once. Rows with one obs_id are copies, so the
    distinct runs over the few columns the report reads.
    """
    cfg = cfg or EventConfig()
    d = observations.select("proj_id", "obs_id", "sub_id", "obs_start", "loaded_at").distinct()
    late = F.col("loaded_at") >= ts_literal(cfg.event_end)
    lag = F.timestamp_diff("MICROSECOND", F.col("obs_start"), F.col("loaded_at")) / F.lit(3.6e9)
    return d.groupBy("proj_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(late).cast("bigint").alias("late_rows"),
        F.count_distinct(F.when(late, F.col("sub_id"))).alias("late_checklists"),
        F.max(lag).cast("double").alias("max_lag_hours"), F.max("loaded_at").alias("last_loaded"))


def fold_name(col) -> F.Column:
    """Trim edge white space, collapse inner runs, map U+2019 to an ASCII apostrophe, lower-case."""
    c = F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
    c = F.regexp_replace(c, r"(?U)\s+", " ")
    c = F.regexp_replace(c, "’", "'")
    return F.lower(c)


def species_name_variants(observations: DataFrame, priority_species: DataFrame) -> DataFrame:
    """Raw species names that differ from another only by case, spacing or apostrophe kind."""
    obs_names = (observations.where(F.col("primary_com_name").isNotNull())
                 .groupBy(F.col("primary_com_name").alias("raw_name"))
                 .agg(F.count(F.lit(1)).alias("obs_rows")))
    listed = (priority_species.where(F.col("common_name").isNotNull())
              .select(F.col("common_name").alias("raw_name")).distinct()
              .withColumn("in_priority_list", F.lit(True)))
    names = obs_names.join(listed, "raw_name", "full").withColumn("folded", fold_name(F.col("raw_name")))
    shared = names.groupBy(F.col("folded").alias("_f")).agg(F.count_distinct("raw_name").alias("_n")) \
        .where(F.col("_n") >= 2)
    j = names.join(shared, names["folded"] == shared["_f"], "left_semi")
    return j.select("raw_name", "folded", F.coalesce("obs_rows", F.lit(0)).cast("bigint").alias("obs_rows"),
                    F.coalesce("in_priority_list", F.lit(False)).alias("in_priority_list"))


def multi_project_participants(participants: DataFrame, checklists: DataFrame) -> DataFrame:
    """Users registered in two or more projects, and the projects their checklists carry."""
    reg = participants.select("user_id", "project_code").distinct().where(F.col("project_code").isNotNull())
    users = (reg.groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("n_projects"),
                  F.concat_ws(",", F.sort_array(F.collect_list("project_code"))).alias("project_codes"))
             .where(F.col("n_projects") >= 2))
    cl = (checklists.select(F.col("user_id").alias("_u"), "proj_id").distinct()
          .groupBy("_u").agg(F.count("proj_id").alias("_cp")))
    j = users.join(cl, users["user_id"] == cl["_u"], "left")
    return j.select("user_id", "n_projects", "project_codes",
                    F.coalesce("_cp", F.lit(0)).cast("bigint").alias("checklist_projects"))


def priority_block_conflicts(priority_blocks: DataFrame, cfg: EventConfig | None = None) -> DataFrame:
    """Normalised priority-block ids listed with more than one (state, priority) pair.

    Each distinct pair becomes its own block-dimension row, so every
    observation in such a block appears once per pair in the event table and
    can count twice in the contests. Repeated identical rows are not
    conflicts. ``states`` and ``priorities`` list the distinct values in
    ascending code-point order (NULL shown as 'NA').
    """
    cfg = cfg or EventConfig()
    pairs = (priority_blocks
             .select(normalize_block("atlas_block", cfg.block_marker_pattern).alias("block"),
                     "atlas_block", "state", "priority").distinct())
    na = F.lit("NA")
    return (pairs.groupBy("block").agg(
        F.count_distinct(F.struct("state", "priority")).alias("n_variants"),
        F.count_distinct("atlas_block").alias("raw_ids"),
        F.concat_ws(",", F.sort_array(F.collect_set(F.coalesce("state", na)))).alias("states"),
        F.concat_ws(",", F.sort_array(F.collect_set(F.coalesce("priority", na)))).alias("priorities"))
        .where(F.col("n_variants") >= 2))

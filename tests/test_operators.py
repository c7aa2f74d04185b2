"""Operator cases: NULLs, ties, boundaries and empty inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldtally.config import EventConfig
from fieldtally.functions.scalars import normalize_block, parse_list_time, ticket_hash
from fieldtally.operators.aggregates import (
    count_distinct_with_null,
    draw_per_group,
    rank_desc_nulls_last,
    sum_or_zero,
    top_k_with_ties,
)
from fieldtally.operators.joins import full_join_coalesced, left_lookup_join
from fieldtally.plans import contests as K
from fieldtally.plans.pipeline import EventRun

from fixture_tables import fixture_inputs


def test_top_k_keeps_ties(spark):
    scores = [20, 19, 18, 17, 16, 15, 14, 13, 12, 11, 11, 10]
    df = spark.createDataFrame([("p", f"u{i}", float(s)) for i, s in enumerate(scores)], "g string, u string, v double")
    out = top_k_with_ties(df, "g", "v", 10).collect()
    assert len(out) == 11
    assert sorted(r["v"] for r in out).count(11.0) == 2


def test_normalize_block(spark):
    df = spark.createDataFrame([("o12",), ("Moose_NW",), ("OAK",), (None,)], "b string")
    assert [r[0] for r in df.select(normalize_block("b")).collect()] == ["12", "Mse_NW", "OAK", None]


def test_parse_list_time(spark):
    df = spark.createDataFrame([("6/5/2021 8:05",), ("6/25/2021 18:00:30",), ("2/30/2021 1:00",),
                                ("2021-06-25 18:00",), ("unknown",), ("",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_list_time("t")).collect()]
    assert got == [dt.datetime(2021, 6, 5, 8, 5), dt.datetime(2021, 6, 25, 18, 0), None, None, None, None, None]


def test_count_distinct_counts_null_once(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,)], "x string")
    assert df.agg(count_distinct_with_null("x")).first()[0] == 2


def test_sum_or_zero_for_all_null_group(spark):
    df = spark.createDataFrame([("g", None), ("g", None)], "k string, v double")
    assert df.groupBy("k").agg(sum_or_zero("v").alias("s")).first()["s"] == 0


def test_rank_puts_nulls_last_untied(spark):
    df = spark.createDataFrame([("c", "p1", 1.0), ("c", "p2", None), ("c", "p3", None)],
                               "c string, proj_id string, v double")
    got = {r["proj_id"]: r["rank"] for r in rank_desc_nulls_last(df, "c", "v", "proj_id").collect()}
    assert got == {"p1": 1, "p2": 2, "p3": 3}


def test_null_keys_match_in_lookup_and_full_join(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "k string, x int")
    right = spark.createDataFrame([("a", "A"), (None, "N"), ("b", "B")], "kk string, y string")
    got = sorted((r["x"], r["y"]) for r in left_lookup_join(left, right, "k", "kk").collect())
    assert got == [(1, "A"), (2, "N")]
    right2 = spark.createDataFrame([("a", "A"), (None, "N"), ("b", "B")], "k2 string, y string")
    full = full_join_coalesced(left, right2, [("k", "k2")]).collect()
    assert sorted((r["k"] or "-", r["x"], r["y"]) for r in full) == [("-", 2, "N"), ("a", 1, "A"), ("b", None, "B")]


def test_block_collision_keeps_both_efforts_in_file_order(spark):
    from fieldtally.plans.prepare import event_table
    from fieldtally.sources.tables import Inputs, with_row_order

    inputs = fixture_inputs(spark)
    eff = with_row_order(spark.createDataFrame([("oB1", 5.0, 0), ("B1", 30.0, 1)],
                                               "block string, block_effort double, _pos bigint"), "_pos")
    obs = spark.createDataFrame([(1, "S1", "u1", "EBIRD_ATL_NY", "B1", "Bobolink", None, "C4", 1.0, 0, 1)],
                                inputs.observations.schema)
    e = event_table(Inputs(obs, inputs.checklists.limit(0), eff, inputs.participants,
                           inputs.priority_blocks, inputs.priority_species, inputs.code_map))
    rows = e.where(F.col("obs_id") == 1).orderBy("_ord").collect()
    assert [r["block_effort"] for r in rows] == [5.0, 30.0]
    assert [r["_first"] for r in rows] == [True, False]


def test_draw_is_uniform_and_partition_free(spark):
    # One user holds one ticket, another holds three.
    tickets = spark.createDataFrame([("p", "u1", "S1"), ("p", "u2", "S2"), ("p", "u2", "S3"), ("p", "u2", "S4")],
                                    "proj_id string, user_id string, sub_id string")
    seeds = tickets.withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(399))))
    seeds = seeds.withColumn("g", F.concat_ws("/", "proj_id", F.col("seed").cast("string")))
    won = draw_per_group(seeds, "g", ticket_hash(F.col("seed"), "Test", "sub_id"), ["sub_id"])
    share = won.agg(F.avg((F.col("user_id") == "u1").cast("double"))).first()[0]
    assert won.count() == 400
    assert 0.17 < share < 0.33
    one = draw_per_group(tickets, "proj_id", ticket_hash(5, "Test", "sub_id"), ["sub_id"]).first()
    again = draw_per_group(tickets.repartition(3).orderBy(F.rand(1)), "proj_id",
                           ticket_hash(5, "Test", "sub_id"), ["sub_id"]).first()
    assert one == again


def test_empty_pool_gives_no_rows_same_schema(spark):
    run = EventRun(spark, fixture_inputs(spark), EventConfig())
    empty = run.events.limit(0)
    c = run.cfg.contest("low_effort")
    pool = K.pool(empty, c, run.context)
    assert pool.count() == 0
    assert K.leaderboard(K.pool_with_helpers(empty, c, run.context), c, run.cfg).columns == \
        ["user_id", "proj_id", "challenge_value", "contest"]
    assert K.draw(K.pool_with_helpers(empty, c, run.context), c, 1).count() == 0


def test_low_effort_and_zero_hour_pools_are_disjoint(spark):
    run = EventRun(spark, fixture_inputs(spark), EventConfig())
    low = {r["sub_id"] for r in run.pool("low_effort").collect()}
    zero = {r["sub_id"] for r in run.pool("zero_hour").collect()}
    assert low and zero and not (low & zero)


def test_missing_required_column_is_named(spark):
    from fieldtally.sources.tables import check_required_columns

    tables = fixture_inputs(spark).as_dict()
    tables["block_effort"] = tables["block_effort"].drop("block_effort")
    with pytest.raises(ValueError, match=r"block_effort\.block_effort"):
        check_required_columns(tables)

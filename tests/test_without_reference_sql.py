"""Queries whose results are estimates or open choices, checked against brute force."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

import fieldtally.queries as Q
from fieldtally.functions.scalars import normalize_block
from fieldtally.operators.joins import existence_flag


def test_distinct_estimates_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    obs = spark.read.parquet(f"{root}/observations.parquet")
    exact = {r["proj_id"]: (r["u"], r["s"]) for r in obs.groupBy("proj_id").agg(
        F.count_distinct("user_id").alias("u"), F.count_distinct("sub_id").alias("s")).collect()}
    got = Q.approx_distinct_users_per_project(spark, root).collect()
    assert {r["proj_id"] for r in got} == set(exact)
    for r in got:
        u, s = exact[r["proj_id"]]
        assert abs(r["users_estimate"] - u) <= 0.05 * u
        assert abs(r["checklists_estimate"] - s) <= 0.05 * s


def test_species_richness_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    obs = spark.read.parquet(f"{root}/observations.parquet").withColumn("block", normalize_block("block"))
    exact = {r["block"]: (r["sp"], r["n"]) for r in obs.groupBy("block").agg(
        F.count_distinct("primary_com_name").alias("sp"), F.count(F.lit(1)).alias("n")).collect()}
    got = Q.approx_species_richness_per_block(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        sp, n = exact[r["block"]]
        assert r["n_rows"] == n
        assert abs(r["species_estimate"] - sp) <= 0.05 * sp


def test_duration_quantiles_close_to_exact(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    cl = (spark.read.parquet(f"{root}/checklists.parquet").distinct()
          .where(F.col("duration_hrs").isNotNull()))
    w = Window.partitionBy("proj_id").orderBy("duration_hrs")
    ranked = cl.select("proj_id", "duration_hrs", F.row_number().over(w).alias("rk"),
                       F.count(F.lit(1)).over(Window.partitionBy("proj_id")).alias("n"))
    values = {}
    for r in ranked.collect():
        values.setdefault(r["proj_id"], []).append(r["duration_hrs"])
    got = {r["proj_id"]: r for r in Q.approx_duration_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for proj, vals in values.items():
        vals.sort()
        r = got[proj]
        assert r["n"] == len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            exact = vals[math.ceil(q * len(vals)) - 1]
            assert r[col] in vals
            assert abs(r[col] - exact) <= 0.10 * abs(exact)


def test_schema_check_reports_every_required_column(spark, data_dir):
    rows = Q.input_schema_check(spark, f"{data_dir}/sf0.001").collect()
    assert len(rows) == 28 and all(r["present"] for r in rows)
    types = {(r["table_name"], r["column_name"]): r["found_type"] for r in rows}
    assert types[("observations", "duration_hrs")] == "double"
    assert types[("checklists", "nocturnal")] == "int"


def test_existence_flag_matches_null_keys_and_never_multiplies(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), ("c", 3)], "k string, x int")
    right = spark.createDataFrame([("a",), ("a",), (None,)], "k string")
    got = sorted((r["x"], r["hit"]) for r in existence_flag(left, right, [("k", "k")], "hit").collect())
    assert got == [(1, True), (2, True), (3, False)]


def test_winners_report_holds_one_ticket_per_contest_and_project(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    w = Q.winners_report(spark, root)
    keys = w.groupBy("contest", "proj_id").count()
    assert keys.where(F.col("count") > 1).count() == 0
    assert w.select("contest").distinct().count() == 7


def test_rule_audit_eligible_equals_pool_size(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    audit = {(r["contest"], r["proj_id"]): r["eligible"] for r in Q.contest_rule_audit(spark, root).collect()}
    sizes = {(r["contest"], r["proj_id"]): r["pool_rows"] for r in Q.pool_size_summary(spark, root).collect()}
    for (contest, proj), n in audit.items():
        assert sizes.get((contest, proj), 0) == n


def test_draws_taken_together_equal_each_contest_drawn_alone(spark, data_dir):
    from collections import Counter

    from fieldtally.operators.sets import union_all_by_name
    from fieldtally.plans.pipeline import WINNERS_ORDER, EventRun

    run = EventRun.from_path(spark, f"{data_dir}/odd", Q.CONFIG)
    for seed in (3, 11):
        together = run.winners(seed)
        apart = union_all_by_name([run.draw(k, seed) for k in WINNERS_ORDER])
        assert together.columns == apart.columns
        assert Counter(map(tuple, together.collect())) == Counter(map(tuple, apart.collect()))

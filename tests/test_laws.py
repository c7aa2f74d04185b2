"""Laws checked on generated inputs (each example set is evaluated in one Spark job)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fieldtally.functions.scalars import normalize_block
from fieldtally.operators.aggregates import top_k_with_ties
from fieldtally.plans.audits import fold_name

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))

names = st.lists(st.text(alphabet=st.sampled_from(list("abcXYZ ’'\t-")), min_size=0, max_size=12),
                 min_size=1, max_size=40)


@SETTINGS
@given(names)
def test_fold_ignores_case_and_edge_spaces(spark, values):
    rows = [(v, v.upper(), f"  {v}\t") for v in values]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    out = df.select(fold_name(F.col("a")).alias("a"), fold_name(F.col("b")).alias("b"),
                    fold_name(F.col("c")).alias("c")).collect()
    for r in out:
        assert r["a"] == r["b"] == r["c"]


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["p1", "p2", "p3"]), st.integers(0, 6)), min_size=1, max_size=60),
       st.integers(1, 5))
def test_top_k_never_splits_a_tie(spark, scores, k):
    df = spark.createDataFrame([(g, f"u{i}", float(v)) for i, (g, v) in enumerate(scores)],
                               "g string, u string, v double")
    kept = {(r["g"], r["u"]) for r in top_k_with_ties(df, "g", "v", k).collect()}
    for g in {g for g, _ in scores}:
        vals = sorted((v for gg, v in scores if gg == g), reverse=True)
        for i, (gg, v) in enumerate(scores):
            if gg != g:
                continue
            higher = sum(1 for x in vals if x > v)
            assert ((g, f"u{i}") in kept) == (higher < k)


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("oO0_NSEWab")), max_size=10), min_size=1, max_size=40))
def test_block_normalisation_is_idempotent_and_keeps_capital_o(spark, blocks):
    df = spark.createDataFrame([(b,) for b in blocks], "b string")
    out = df.select("b", normalize_block("b").alias("n"), normalize_block(normalize_block("b")).alias("nn"))
    for r in out.collect():
        assert r["n"] == r["nn"] == r["b"].replace("o", "")

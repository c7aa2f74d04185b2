"""Plan shape of the event-table build: repeated rows shrink before they move.

The build hash-partitions the observation rows on ``sub_id``. Copies of one
row in a checklist with very many rows must be combined by a partial aggregate
on the map side first, so a row repeated any number of times never gathers in a
single task. All other rows move once.
"""

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from fieldtally.plans.prepare import event_table
from fieldtally.sources.tables import ROW_ORDER, load_inputs

from fixture_tables import fixture_inputs

_PREFIX = re.compile(r"^[\s:+\-]*(\*\(\d+\)\s*)?")


def _operators(df, capsys):
    capsys.readouterr()
    df.explain()
    return [_PREFIX.sub("", line) for line in capsys.readouterr().out.splitlines()]


def test_observation_copies_combine_before_the_sub_id_exchange(spark, data_dir, capsys):
    ops = _operators(event_table(load_inputs(spark, f"{data_dir}/sf0.001")), capsys)
    at = next(i for i, o in enumerate(ops) if o.startswith("Exchange hashpartitioning(") and "obs_id" in o)
    by_sub, final, partial = ops[at - 2], ops[at - 1], ops[at + 1]
    assert partial.startswith("HashAggregate(") and "functions=[]" in partial
    assert final.startswith("HashAggregate(")
    assert re.match(r"Exchange hashpartitioning\(sub_id#\d+, \d+\)", by_sub)


def test_observation_rows_of_usual_checklists_move_once(spark, data_dir, capsys):
    ops = _operators(event_table(load_inputs(spark, f"{data_dir}/sf0.001")), capsys)
    at = next(i for i, o in enumerate(ops) if "LeftAnti" in o and "_large" in o)
    assert re.match(r"Exchange hashpartitioning\(sub_id#\d+, \d+\), REPARTITION_BY_NUM", ops[at - 1])
    last = next(o for o in ops if o.startswith("Exchange hashpartitioning(sub_id"))
    assert "REPARTITION_BY_NUM" in last


@pytest.mark.parametrize("usual_rows", [2, 100_000])
def test_copies_of_observations_appear_once(spark, monkeypatch, usual_rows):
    monkeypatch.setattr("fieldtally.plans.prepare._CHECKLIST_ROWS", usual_rows)
    inputs = fixture_inputs(spark)
    want = sorted(map(str, event_table(inputs).collect()))
    copies = inputs.observations.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(5)))).drop("_copy")
    got = event_table(replace(inputs, observations=copies.repartition(3)))
    assert sorted(map(str, got.collect())) == want


def test_checklist_copies_combine_before_any_exchange(spark, data_dir, capsys):
    ops = _operators(event_table(load_inputs(spark, f"{data_dir}/sf0.001")), capsys)
    partial = next(i for i, o in enumerate(ops) if "partial_min(_cl_row" in o)
    parent = ops[partial - 1]
    assert parent.startswith("Exchange hashpartitioning(") and "user_id" in parent
    below = ops[partial + 1:partial + 4]
    assert not any(o.startswith("Exchange") for o in below)



def test_checklists_of_several_files_keep_their_order(spark, scratch):
    inputs = fixture_inputs(spark)
    row = inputs.checklists.drop(ROW_ORDER).limit(1)
    # Later files are larger, and Spark reads large files first.
    want = [f"X{k}-{i:03}" for k, n in enumerate((3, 40, 900)) for i in range(n)]
    for k in range(3):
        own = F.array(*(F.lit(x) for x in want if x.startswith(f"X{k}")))
        row.withColumn("sub_id", F.explode(own)).coalesce(1).write.parquet(f"{scratch}/checklists.parquet/{k}")
    read = spark.read.option("recursiveFileLookup", True).parquet(f"{scratch}/checklists.parquet")
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("pos"))
    events = event_table(replace(inputs, checklists=read.select("*", place.alias(ROW_ORDER))))
    only = events.where(F.col("_ord.origin") == 2).orderBy("_ord").collect()
    assert [r["sub_id"] for r in only] == want and all(r["_first"] for r in only)


def test_blocks_without_observations_have_one_first_row(spark):
    inputs = fixture_inputs(spark)
    blocks = spark.range(1000).selectExpr("concat('B', id) as block", "1.0D as block_effort").repartition(4)
    events = event_table(replace(inputs, block_effort=blocks)).where("sub_id is null")
    rows = events.orderBy("_ord", "block").collect()
    assert len(rows) >= 1000 and [r["_first"] for r in rows] == [True] + [False] * (len(rows) - 1)


def test_of_equal_checklist_ids_without_observations_one_row_is_first(spark):
    inputs = fixture_inputs(spark)
    row = inputs.checklists.limit(1).withColumn("sub_id", F.lit("X1"))
    twice = row.unionByName(row.withColumn("user_id", F.lit("another")).withColumn(ROW_ORDER, F.struct(F.lit("z").alias("file"), F.lit(1).cast("bigint").alias("pos"))))
    rows = event_table(replace(inputs, checklists=twice)).where("sub_id = 'X1'").orderBy("_ord").collect()
    assert [(r["user_id"] == "another", r["_first"]) for r in rows] == [(False, True), (True, False)]

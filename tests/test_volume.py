"""Large tables: rows move into partitions that fit in memory, and contests neither sort nor move whole event rows."""

import pytest
from pyspark.sql import functions as F

import fieldtally.queries as Q
from fieldtally.operators import aggregates
from fieldtally.plans import contests as K
from fieldtally.plans.pipeline import EventRun
from fieldtally.plans.prepare import event_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_partitions_follow_the_number_of_rows(spark):
    rows = spark.range(1000).selectExpr("id", "id % 7 as n")
    apart = aggregates.distinct_in_pieces(rows.union(rows), "id", rows=50)
    assert "hashpartitioning(id" in _plan(apart) and ", 40)" in _plan(apart)
    assert apart.count() == 1000


def test_event_table_build_reads_its_inputs_in_small_shares(spark, scratch, monkeypatch):
    # Every file counts as 4 MB at least, so 48 of them stand for a large table.
    spark.range(0, 48, 1, 48).write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows").withColumn("task", F.spark_partition_id())
    monkeypatch.setattr(EventRun, "event_plan", lambda run: rows)
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    shares = [r["count"] for r in EventRun(spark, None).events.groupBy("task").count().collect()]
    assert sum(shares) == 48 and max(shares) <= 4
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == usual


def test_first_coded_rows_are_marked_in_the_event_table(spark, data_dir):
    run = EventRun.from_path(spark, f"{data_dir}/sf0.001")
    coded = run.pool("coded")
    assert "Exchange" not in _plan(coded) and "Sort" not in _plan(coded)
    contest = run.cfg.contest("coded")
    unmarked = K.pool(event_table(run.inputs), contest, run.context)
    assert sorted(map(str, coded.collect())) == sorted(map(str, unmarked.collect()))


def test_draw_moves_only_tickets_with_the_least_hash(spark):
    tickets = spark.range(500).selectExpr("id % 3 as p", "id", "cast(id as string) as name")
    drawn = aggregates.draw_per_group(tickets, "p", F.xxhash64("id"), ["id"])
    assert "BroadcastHashJoin" in _plan(drawn)
    want = tickets.groupBy("p").agg(F.min_by("id", F.xxhash64("id")).alias("id"))
    assert sorted(map(tuple, drawn.select("p", "id").collect())) == sorted(map(tuple, want.collect()))


@pytest.mark.parametrize("name", [
    "block_species_evidence",
    "enrich_observations",
    "duplicate_rows_audit",
    "species_summary_per_project",
])
def test_rows_are_compared_in_partitions_that_fit_in_memory(spark, data_dir, monkeypatch, name):
    sizes = []
    pieces = aggregates.pieces

    def seen(df, rows):
        sizes.append(rows)
        return pieces(df, rows)

    for module in ("operators.aggregates", "plans.prepare", "plans.audits"):
        monkeypatch.setattr(f"fieldtally.{module}.pieces", seen)
    assert getattr(Q, name)(spark, f"{data_dir}/sf0.001").count() > 0
    assert sizes and max(sizes) <= aggregates.TASK_ROWS

"""CSV exports read by column name give the same event table and reports as Parquet."""

import pytest
from pyspark.sql import functions as F

from fieldtally.plans.pipeline import EventRun
from fieldtally.plans.prepare import event_columns
from fieldtally.sources.exports import read_export
from fieldtally.sources.sinks import _csv_writer
from fieldtally.sources.tables import INPUT_TABLES, read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_csv_inputs_match_parquet_inputs(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    csv_root = f"{scratch}/csv"
    for t in INPUT_TABLES:
        df = spark.read.parquet(f"{root}/{t}.parquet")
        # Reverse the column order: CSV columns are matched by name, not position.
        _csv_writer(df.select(*reversed(df.columns))).csv(f"{csv_root}/{t}.csv")
    from_parquet = EventRun(spark, EventRun.from_path(spark, root).inputs)
    from_csv = EventRun(spark, EventRun.from_path(spark, csv_root, fmt="csv").inputs)
    assert _rows(event_columns(from_csv.events)) == _rows(event_columns(from_parquet.events))
    assert _rows(from_csv.standings()) == _rows(from_parquet.standings())


def test_large_observation_csv_is_read_by_several_tasks(spark, scratch):
    rows = spark.range(0, 20_000, numPartitions=1).selectExpr("id as obs_id", "concat('S', id) as sub_id")
    _csv_writer(rows).csv(f"{scratch}/split/observations.csv")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        read = read_table(spark, f"{scratch}/split", "observations", "csv")
        assert read.select(F.spark_partition_id()).distinct().count() > 1
        ids = sorted(r.obs_id for r in read.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert ids == list(range(20_000))


# Made-up rows: line breaks of both kinds, quotes, edge spaces, NA, empty text and text that looks like other rows.
TEXTS = ["plain", " edges ", "two\nlines", "a\r\nb\n\nc", 'says "hi", twice', "", "NA", None, "\\", '"\n"', "1,x\n2,y\n", "é\u2028\U0001f426", "\n"]


@pytest.mark.parametrize("share", ["16", "90", "128m"])
@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_free_text_survives_however_files_are_split(spark, tmp_path, share, end):
    rows = [(i, TEXTS[i * 5 % len(TEXTS)]) for i in range(60)]
    for k, part in enumerate((rows[:17], [], rows[17:])):
        cells = [(str(i), "NA" if t is None else '"' + t.replace('"', '""') + '"') for i, t in part]
        lines = [("id", "note"), *cells]
        text = end.join(",".join(x[::-1] if k else x) for x in lines) + (end if k else "")
        (tmp_path / f"{k}.csv").write_bytes(text.encode())
    size, cost = (spark.conf.get(f"spark.sql.files.{x}") for x in ("maxPartitionBytes", "openCostInBytes"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", share)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = sorted(map(tuple, read_export(spark, str(tmp_path), ["id", "note"]).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.files.openCostInBytes", cost)
    assert got == [(i, str(i), None if t == "NA" else t) for i, t in rows]


def test_missing_export_column_is_named(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,note\n1,x\n")
    with pytest.raises(ValueError, match="a.csv lacks"):
        read_export(spark, str(tmp_path), ["id", "block"])

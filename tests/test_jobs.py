"""Jobs that write: streaming ingest with restart, idempotent merge, reports and year partitions."""

import glob
import hashlib
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from fieldtally.plans import reports as R
from fieldtally.sources.tables import INPUT_TABLES


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _digest(folder):
    h = hashlib.sha256()
    for f in sorted(glob.glob(f"{folder}/**/*.csv", recursive=True)):
        with open(f, "rb") as fh:
            h.update(fh.read())
    return h.hexdigest()


def _read_csv(spark, path):
    return spark.read.option("header", True).option("nullValue", "NA").csv(path)


def test_weekend_job_writes_three_reports_and_reruns_identically(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    out = f"{scratch}/reports"
    standings = R.weekend_scoring_job(spark, root, out, seed=11)
    first = {name: _digest(f"{out}/{name}") for name in ("winners", "summary", "standings")}
    assert _read_csv(spark, f"{out}/standings").count() == standings.count()
    assert _read_csv(spark, f"{out}/summary").count() > 0
    R.weekend_scoring_job(spark, root, out, seed=11)
    assert {name: _digest(f"{out}/{name}") for name in first} == first


def test_missing_column_stops_before_writing(spark, data_dir, scratch):
    root = f"{scratch}/inputs"
    for t in INPUT_TABLES:
        df = spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet")
        if t == "checklists":
            df = df.drop("nocturnal")
        df.write.parquet(f"{root}/{t}.parquet")
    with pytest.raises(ValueError, match=r"checklists\.nocturnal"):
        R.weekend_scoring_job(spark, root, f"{scratch}/reports")
    assert not os.path.exists(f"{scratch}/reports")


def test_year_rerun_replaces_only_its_year(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.001"
    out = f"{scratch}/by_year"
    other = f"{out}/summary/year=2020"
    os.makedirs(other)
    # A made-up report of an earlier year that must stay untouched.
    with open(f"{other}/part-00000.csv", "w") as fh:
        fh.write("user_id,proj_id,challenge_value,contest\nu0,EBIRD_ATL_NY,1.0,Confirmed Codes\n")
    before = _digest(other)
    rows = R.year_report_rerun(spark, root, out, 2021, seed=3)
    n = rows.count()
    R.year_report_rerun(spark, root, out, 2021, seed=3)
    assert _digest(other) == before
    written = _read_csv(spark, f"{out}/summary").where(F.col("year") == 2021)
    assert written.count() == n
    from fieldtally.plans.pipeline import EventRun

    assert n == R.summary_report(EventRun.from_path(spark, root)).count()


def _copy_inputs(spark, data_dir, root):
    for t in INPUT_TABLES:
        spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet").write.parquet(f"{root}/{t}.parquet")


def test_changed_inputs_are_scored_anew(spark, data_dir, scratch):
    import fieldtally.queries as Q

    root = f"{scratch}/inputs"
    _copy_inputs(spark, data_dir, root)
    before = {r["proj_id"]: r[1] for r in Q.standings_report(spark, root).collect()}
    assert before["EBIRD_ATL_NY"] > 0
    rest = spark.read.parquet(f"{data_dir}/sf0.001/observations.parquet").where("proj_id <> 'EBIRD_ATL_NY'")
    rest.write.mode("overwrite").parquet(f"{root}/observations.parquet")
    changed = Q.nocturnal_pool(spark, root)
    assert changed.where("proj_id = 'EBIRD_ATL_NY' and obs_id is not null").count() == 0
    assert _rows(Q.standings_report(spark, root)) != sorted(before.items())


def test_empty_year_replaces_its_old_report(spark, scratch):
    from fieldtally.sources.sinks import write_year_partition

    rows = spark.createDataFrame([("u1", 1.0)], "user_id string, score double")
    write_year_partition(rows, f"{scratch}/r", 2020)
    write_year_partition(rows, f"{scratch}/r", 2021)
    write_year_partition(rows.limit(0), f"{scratch}/r", 2021)
    assert [r["year"] for r in _read_csv(spark, f"{scratch}/r").collect()] == [2020]


def test_draws_take_64_bit_seeds(spark, data_dir):
    from fieldtally.plans.pipeline import EventRun

    assert EventRun.from_path(spark, f"{data_dir}/sf0.001").draw("nocturnal", seed=2**31).count() > 0

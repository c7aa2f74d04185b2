"""Scores over time equal separate scorings of what was there at each moment."""

import datetime as dt
import glob
from dataclasses import replace

from pyspark.sql import functions as F

from fieldtally.config import EventConfig
from fieldtally.plans.history import late_data_rescore, user_rank_history
from fieldtally.plans.pipeline import EventRun
from fieldtally.plans.prepare import event_table
from fieldtally.session import shared_dir
from fieldtally.sources.tables import load_inputs


def _until(inputs, moment):
    end = F.lit(moment).cast("timestamp_ntz")
    return replace(inputs, observations=inputs.observations.where(F.col("loaded_at") < end),
                   checklists=inputs.checklists.where(F.col("obs_start") < end))


def _summary(spark, inputs):
    return {(r["contest"], r["proj_id"], r["user_id"]): r["challenge_value"]
            for r in EventRun(spark, inputs).summary().collect()}


def test_rank_history_equals_scoring_each_day_alone(spark, data_dir):
    inputs = load_inputs(spark, f"{data_dir}/sf0.001")
    rows = user_rank_history(spark, inputs).collect()
    days = sorted({r["load_day"] for r in rows})
    assert len(days) > 3
    for day in (days[1], days[2], days[-1]):
        following = f"{day + dt.timedelta(days=1)} 00:00:00"
        top = {(r["contest"], r["proj_id"], r["user_id"]): r["challenge_value"]
               for r in rows if r["load_day"] == day and r["rank"] <= 10}
        assert top == _summary(spark, _until(inputs, following))

    load_days = sorted(r[0] for r in inputs.observations.select(F.to_date("loaded_at")).distinct().collect())
    ranks = {(r["load_day"], r["contest"], r["proj_id"], r["user_id"]): r["rank"] for r in rows}
    for r in rows:
        at = load_days.index(r["load_day"])
        before = ranks.get((load_days[at - 1], r["contest"], r["proj_id"], r["user_id"]), 99) if at else 99
        assert r["left_top_ten"] == (r["rank"] > 10 and before <= 10)
    assert any(r["left_top_ten"] for r in rows)


def test_rescore_lists_every_changed_line_and_replaces_the_reports(spark, data_dir, scratch):
    inputs = load_inputs(spark, f"{data_dir}/sf0.001")
    got = late_data_rescore(spark, inputs, scratch).collect()
    old, new = _summary(spark, _until(inputs, EventConfig().event_end)), _summary(spark, inputs)
    changed = {k: (old.get(k), new.get(k)) for k in old | new if old.get(k) != new.get(k)}
    assert changed and changed == {(r["contest"], r["proj_id"], r["user_id"]): (r["old_value"], r["new_value"])
                                   for r in got if r["report"] == "summary"}
    assert spark.read.option("header", True).csv(f"{scratch}/summary").count() == len(new)


def test_nothing_changes_when_the_cutoff_is_after_all_rows(spark, data_dir, scratch):
    inputs = load_inputs(spark, f"{data_dir}/sf0.001")
    assert late_data_rescore(spark, inputs, scratch, "2030-01-01 00:00:00").isEmpty()


def _stored_event_rows(spark, run):
    """How many event rows ``run`` writes on its way."""
    def tables():
        return set(glob.glob(f"{shared_dir(spark).removeprefix('file:')}/fieldtally/event_*/*"))

    before = tables()
    run()
    return sum(spark.read.parquet(t).count() for t in tables() - before)


def test_rescore_stores_each_event_row_once_for_both_scorings(spark, data_dir, scratch):
    inputs = load_inputs(spark, f"{data_dir}/sf0.001")
    stored = _stored_event_rows(spark, lambda: late_data_rescore(spark, inputs, scratch))
    assert 0 < stored <= event_table(inputs).count() + inputs.checklists.count()


def test_rank_history_stores_no_row_again_for_later_days(spark, data_dir):
    inputs = load_inputs(spark, f"{data_dir}/sf0.001")
    stored = _stored_event_rows(spark, lambda: user_rank_history(spark, inputs))
    assert 0 < stored <= event_table(inputs).count() + inputs.checklists.count()


def test_the_event_table_is_stored_densely(spark, data_dir):
    files = EventRun(spark, load_inputs(spark, f"{data_dir}/sf0.001")).events.inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)

"""Invariants: repeated input rows and a different partitioning change no result."""

import pytest
from pyspark.sql import functions as F

from fieldtally.config import EventConfig
from fieldtally.plans.pipeline import EventRun
from fieldtally.plans.prepare import event_columns
from fieldtally.sources.tables import Inputs, load_inputs


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _reports(run):
    return {
        "events": _rows(event_columns(run.events)),
        "summary": _rows(run.summary()),
        "winners": _rows(run.winners(seed=5)),
        "standings": _rows(run.standings()),
    }


@pytest.fixture(scope="module")
def base(spark, data_dir):
    inputs = load_inputs(spark, f"{data_dir}/sf0.001")
    return inputs, _reports(EventRun(spark, inputs, EventConfig()))


def test_repeated_rows_change_nothing(spark, base):
    inputs, expected = base
    doubled = Inputs(**{name: df.unionByName(df) for name, df in inputs.as_dict().items()})
    assert _reports(EventRun(spark, doubled, EventConfig())) == expected


def test_partitioning_changes_nothing(spark, base):
    inputs, expected = base
    shuffled = Inputs(**{name: df.repartition(7, F.rand(3)) for name, df in inputs.as_dict().items()})
    assert _reports(EventRun(spark, shuffled, EventConfig())) == expected


def test_each_winner_holds_a_ticket(spark, base):
    inputs, _ = base
    run = EventRun(spark, inputs, EventConfig())
    for c in run.cfg.contests:
        tickets = run.tickets(c.key).select("proj_id", "sub_id", "obs_id")
        won = run.draw(c.key, seed=9).select("proj_id", "sub_id", "obs_id")
        assert won.join(tickets, ["proj_id", "sub_id", "obs_id"], "left_anti").count() == 0
        assert won.count() == tickets.select("proj_id").distinct().count()

"""End-to-end results on the invented fixture event, derived by hand."""

import pytest
from pyspark.sql import functions as F

from fieldtally.config import EventConfig
from fieldtally.plans.pipeline import EventRun
from fieldtally.plans.prepare import block_dimension, new_participants
from fieldtally.plans import regional as X

from fixture_tables import ME, MD, NC, NY, PRIORITY_BLOCKS, fixture_inputs

LEADERBOARDS = {
    "nocturnal": {(ME, "u3"): 1.5, (ME, "u4"): 0.0, (NY, "u1"): 0.83, (MD, "u5"): 2.0, (NC, "u6"): 0.25},
    "confirmed": {(ME, "u3"): 1.0, (NY, "u1"): 2.0, (MD, "u5"): 2.0, (NC, "u6"): 1.0},
    "priority_species": {(ME, "u3"): 1.0, (NY, "u1"): 1.0, (NY, "u2"): 1.0, (MD, "u5"): 1.0},
    "low_effort": {(ME, "u3"): 1.0, (NY, "u1"): 1.0},
    "zero_hour": {(ME, "u4"): 1.0, (NY, "u1"): 1.0},
    "coded": {(ME, "u4"): 2.0, (ME, "u3"): 1.0, (NY, "u1"): 2.0, (NY, "u2"): 1.0, (MD, "u5"): 1.0,
              (NC, "u6"): 2.0, (NC, "u7"): 1.0},
}

TICKETS = {
    "nocturnal": {ME: ["S05", "S06"], NY: ["S02"], MD: ["S08"], NC: ["S10"]},
    "confirmed": {ME: ["S05"], NY: ["S01"], MD: ["S08"], NC: ["S09"]},
    "priority_species": {ME: ["S05"], NY: ["S01", "S03"], MD: ["S08"]},
    "low_effort": {ME: ["S05"], NY: ["S01"]},
    "zero_hour": {ME: ["S07"], NY: ["S02"]},
    "coded": {ME: ["S05", "S06", "S07"], NY: ["S01", "S02", "S03"], MD: ["S08"],
              NC: ["S09", "S10", "S11"]},
    "newcomer": {NY: ["S03", "S03", "S04"], NC: ["S11"]},
}


@pytest.fixture(scope="module")
def run(spark):
    return EventRun(spark, fixture_inputs(spark), EventConfig())


def test_block_dimension_and_event_table(run):
    dim = block_dimension(run.inputs.priority_blocks, run.inputs.block_effort)
    assert dim.count() == 10
    e = run.events
    assert e.count() == 19
    kinds = {r["k"]: r["n"] for r in e.groupBy(F.col("_ord.origin").alias("k")).agg(F.count("*").alias("n")).collect()}
    assert kinds == {0: 14, 1: 3, 2: 2}
    only = sorted(r["sub_id"] for r in e.where(F.col("_ord.origin") == 2).collect())
    assert only == ["S02", "S11"]


def test_translation_keeps_both_vocabularies(run):
    e = run.events
    codes = {(r["obs_id"], r["PUBLIC"]) for r in e.where(F.col("obs_id").isin(1, 3, 14)).collect()}
    assert codes == {(1, "CF"), (3, "FY"), (14, None)}


def test_new_participants(run):
    users = sorted(r["user_id"] for r in new_participants(run.inputs.participants).collect())
    assert users == ["u2", "u2", "u7"]


@pytest.mark.parametrize("key", sorted(LEADERBOARDS))
def test_leaderboards(run, key):
    got = {(r["proj_id"], r["user_id"]): r["challenge_value"] for r in run.leaderboard(key).collect()}
    assert got == pytest.approx(LEADERBOARDS[key])


@pytest.mark.parametrize("key", sorted(TICKETS))
def test_tickets(run, key):
    got: dict = {}
    for r in run.tickets(key).collect():
        got.setdefault(r["proj_id"], []).append(r["sub_id"])
    assert {p: sorted(v) for p, v in got.items()} == TICKETS[key]


def test_reports(run):
    assert run.summary().count() == 24
    winners = run.winners(seed=7).collect()
    assert len(winners) == 21
    for w in winners:
        key = next(c.key for c in run.cfg.contests if c.label == w["contest"])
        assert w["sub_id"] in TICKETS[key][w["proj_id"]]


def test_regional_points_and_standings(run):
    pts = {(r["contest"], r["proj_id"]): (r["challenge_value"], r["rank"], r["points"])
           for r in run.regional_points().collect()}
    assert pts == {
        ("Nocturnal Hours", ME): (0.0, 4, 0.0), ("Nocturnal Hours", NY): (pytest.approx(0.83), 2, 13.0),
        ("Nocturnal Hours", MD): (2.0, 1, 23.0), ("Nocturnal Hours", NC): (0.25, 3, 7.0),
        ("Confirmed Codes", NY): (1.0, 1, 23.0), ("Confirmed Codes", MD): (1.0, 1, 23.0),
        ("Confirmed Codes", NC): (0.5, 3, 7.0),
        ("Atlas Checklists", ME): (2.0, 1, 23.0), ("Atlas Checklists", NY): (1.5, 2, 13.0),
        ("Atlas Checklists", MD): (1.0, 4, 0.0), ("Atlas Checklists", NC): (1.5, 2, 13.0),
    }
    standings = {r["proj_id"]: r["winner"] for r in run.standings().collect()}
    assert standings == {NY: 49.0, MD: 46.0, NC: 27.0, ME: 23.0}


def test_missing_state_fails_naming_it(spark):
    blocks = [r for r in PRIORITY_BLOCKS if r[1] != "Maine"]
    run = EventRun(spark, fixture_inputs(spark, blocks), EventConfig())
    counts = X.priority_block_counts(run.inputs.priority_blocks, run.cfg)
    with pytest.raises(ValueError, match="Maine"):
        X.regional_confirmed_exact(run.events, counts, run.cfg, spark)


def test_block_champions_count_checklists_and_keep_ties(run):
    from fieldtally.plans.summaries import block_champions
    # Checklist-only rows (S11) carry no priority and S03 is in a non-priority block.
    expected = {("NY1", "u1", 1, 1), ("NY1", "u2", 1, 1), ("NY2", "u1", 1, 1), ("ME1", "u3", 1, 1),
                ("ME2", "u4", 2, 1), ("MD1", "u5", 1, 1), ("NC1", "u6", 2, 1)}
    assert {tuple(r) for r in block_champions(run).collect()} == expected
    # A cut of one still keeps both observers tied in NY1.
    assert {(r.block, r.user_id) for r in block_champions(run, k=1).where("block = 'NY1'").collect()} \
        == {("NY1", "u1"), ("NY1", "u2")}

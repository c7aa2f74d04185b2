"""Hand-derived results for breeding evidence, completeness, overlapping time and prize contacts."""

from types import SimpleNamespace

import pytest

from fieldtally.operators.aggregates import rank_all
from fieldtally.plans.fieldwork import block_species_completeness, block_species_evidence, overlapping_effort_audit
from fieldtally.plans.pipeline import EventRun
from fieldtally.plans.reports import winner_contacts

from fixture_tables import fixture_inputs


def test_strongest_evidence_with_its_codes(spark):
    rows = spark.createDataFrame(
        [("oB1", "Osprey", "C2", "S1", "2021-06-26 05:00:00", "S1", "u1"),
         ("B1", "Osprey", "C4", "FY", "2021-06-26 09:00:00", "S2", "u1"),
         ("B1", "Osprey", "C4", "FL", "2021-06-26 08:00:00", "S3", "u2"),
         ("B1", "Osprey", "C4", "FL", "2021-06-26 08:00:00", "S3", "u2"),
         ("B1", "Osprey", "C4", "ZZ", "2021-06-26 10:00:00", "S3", "u2"),
         ("B1", "osprey", None, "FL", "2021-06-26 08:00:00", "S3", "u2"),
         ("B2", "Osprey", "C9", None, "2021-06-26 08:00:00", "S4", "u2"),
         ("B2", None, "C1", None, "2021-06-26 08:00:00", "S4", "u2")],
        "block string, primary_com_name string, category_code string, breeding_code string, obs_start string, "
        "sub_id string, user_id string").selectExpr("*", "cast(obs_start as timestamp_ntz) as t").drop("obs_start") \
        .withColumnRenamed("t", "obs_start")
    codes = spark.createDataFrame([("CF", "FY"), ("AF", "FL"), ("S", "S1"), ("X", None)], "PUBLIC string, INTERNAL string")
    got = {tuple(r)[:2]: (r[2], r[3] and r[3].hour, *tuple(r)[4:]) for r in block_species_evidence(rows, codes).collect()}
    assert got == {("B1", "Osprey"): ("C4", 8, "AF,CF", 3, 2), ("B1", "osprey"): (None, None, None, 1, 1),
                   ("B2", "Osprey"): (None, None, None, 1, 1), ("B2", None): ("C1", 8, None, 1, 1)}


def test_expected_species(spark):
    rows = [("B1", "S1", "Osprey", 1), ("oB1", "S2", " OSPREY ", 1), ("B1", "S2", "Bobolink", 1), ("B1", "S2", "Bobolink", 1),
            ("B1", "S2", "Blue  Jay", 1), ("B1", "S3", "Barn Owl", 0), ("B2", "S4", "Osprey", 1), ("B3", "S5", None, 1), ("B3", "S6", None, 1)]
    df = spark.createDataFrame(rows, "block string, sub_id string, primary_com_name string, all_obs_reported int")
    got = {r[0]: tuple(r)[1:] for r in block_species_completeness(df).collect()}
    # Two visits, two species seen once and one seen twice: 3 + 1/2 * 2 * 1 / (2 * 2).
    assert got["B1"] == (2, 3, 2, 1, pytest.approx(3.25), pytest.approx(3 / 3.25))
    assert got["B2"] == (1, 1, 1, 0, None, None)
    assert got["B3"] == (2, 0, 0, 0, 0.0, None)


def test_overlapping_time(spark):
    rows = [("S1", "u1", "08:00:00", 2.0), ("S2", "u1", "09:00:00", 0.5), ("S3", "u1", "09:00:00", 2.0), ("S4", "u1", "12:00:00", 1.0),
            ("S5", "u2", "08:00:00", 1.0), ("S6", "u2", "09:00:00", 1.0),  # these only touch
            ("S7", "u3", "08:00:00", None), ("S8", "u3", "08:00:00", 1.0), ("S9", "u3", "08:30:00", 0.0)]
    events = spark.createDataFrame(rows, "sub_id string, user_id string, t string, duration_hrs double").selectExpr(
        "*", "cast('2021-06-26 ' || t as timestamp_ntz) as obs_start", "true as _first")
    got = [tuple(r) for r in overlapping_effort_audit(SimpleNamespace(events=events)).collect()]
    assert got == [("u1", 4, 5.5, 4.0, 1.5, 3)]


def test_winner_contacts_keep_every_winner(spark):
    run = EventRun(spark, fixture_inputs(spark))
    winners = {(r["contest"], r["proj_id"]): r["user_id"] for r in run.winners(5).collect()}
    rows = winner_contacts(run, 5).collect()
    assert {(r["contest"], r["proj_id"]): r["user_id"] for r in rows} == winners and len(rows) == len(winners)
    # u6 isn't registered; every other participant pN belongs to uN.
    assert all(r["email"] == (None if r["user_id"] == "u6" else f"p{r['user_id'][1:]}@example.org") for r in rows)


def test_rank_all_keeps_ties_and_gaps(spark):
    df = spark.createDataFrame([("a", 3), ("a", 3), ("a", 2), (None, 1), (None, 5)], "g string, v int")
    for limit in (100, 0):
        assert sorted((r["g"] or "", r["v"], r["rank"]) for r in rank_all(df, ["g"], "v", limit).collect()) == [
            ("", 1, 2), ("", 5, 1), ("a", 2, 3), ("a", 3, 1), ("a", 3, 1)]

"""Named queries over a folder of input tables.

Every function takes a SparkSession and the folder holding the input tables
(``observations.parquet``, ``checklists.parquet``, ...) and returns a lazy
DataFrame. Queries over the event table share one materialised copy of it per
session and folder. Jobs that write (reports, streams, merges) write under a
fresh folder in the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.config import EventConfig
from fieldtally.plans import approx, audits, fieldwork, history, summaries
from fieldtally.plans import regional as X
from fieldtally.plans import reports as R
from fieldtally.plans.pipeline import EventRun, public
from fieldtally.plans.prepare import (
    block_dimension as _block_dimension,
    enrich_observations as _enrich,
    event_columns,
    new_participants as _new_participants,
    normalize_blocks_audit,
    translate_codes as _translate,
)
from fieldtally.session import fresh_path
from fieldtally.sources.sinks import write_report_csv
from fieldtally.sources.tables import check_required_columns, load_inputs, read_table, schema_report
from fieldtally import streaming as S

CONFIG = EventConfig()


def _run(spark: SparkSession, root: str) -> EventRun:
    return EventRun.from_path(spark, root, CONFIG)


def _written(report: DataFrame, name: str) -> DataFrame:
    """Write a report as CSV under the shared folder and return its rows."""
    return R.written_once(report, name, lambda rows: write_report_csv(rows, fresh_path(report.sparkSession, "reports", name)))


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


# -- preparation -------------------------------------------------------------------------
def translate_codes(spark, root):
    obs = _table(spark, root, "observations")
    return _translate(obs, _table(spark, root, "code_map"), CONFIG).select(
        "obs_id", "sub_id", "breeding_code", "PUBLIC")


def normalize_blocks(spark, root):
    return normalize_blocks_audit(load_inputs(spark, root), CONFIG)


def block_dimension(spark, root):
    i = load_inputs(spark, root)
    return _block_dimension(i.priority_blocks, i.block_effort, CONFIG).select(
        "block", "block_effort", "state", "priority")


def enrich_observations(spark, root):
    return _enrich(load_inputs(spark, root), CONFIG)


def event_table_build(spark, root):
    return event_columns(_run(spark, root).events)


def event_table_profile(spark, root):
    return summaries.event_table_profile(_run(spark, root))


def new_participants(spark, root):
    return _new_participants(_table(spark, root, "participants"), CONFIG)


def input_schema_check(spark, root):
    tables = load_inputs(spark, root).as_dict()
    check_required_columns(tables)
    return schema_report(spark, tables)


# -- individual contests -------------------------------------------------------------------
def _pool(key):
    def q(spark, root):
        return _run(spark, root).pool(key)
    q.__name__ = f"{key}_pool"
    q.__doc__ = f"Eligible event rows of the {CONFIG.contest(key).label} contest."
    return q


def _leaderboard(key):
    def q(spark, root):
        return _run(spark, root).leaderboard(key)
    q.__name__ = f"{key}_leaderboard"
    q.__doc__ = f"Top users per project in the {CONFIG.contest(key).label} contest."
    return q


def _draw(key):
    def q(spark, root):
        return _run(spark, root).draw(key)
    q.__name__ = f"{key}_draw"
    q.__doc__ = f"One seeded {CONFIG.contest(key).label} winner per project."
    return q


nocturnal_pool = _pool("nocturnal")
confirmed_pool = _pool("confirmed")
priority_species_pool = _pool("priority_species")
low_effort_pool = _pool("low_effort")
zero_hour_pool = _pool("zero_hour")
coded_checklists_pool = _pool("coded")
newcomer_pool = _pool("newcomer")

nocturnal_leaderboard = _leaderboard("nocturnal")
confirmed_leaderboard = _leaderboard("confirmed")
priority_species_leaderboard = _leaderboard("priority_species")
low_effort_leaderboard = _leaderboard("low_effort")
zero_hour_leaderboard = _leaderboard("zero_hour")
coded_checklists_leaderboard = _leaderboard("coded")

nocturnal_draw = _draw("nocturnal")
confirmed_draw = _draw("confirmed")
priority_species_draw = _draw("priority_species")
low_effort_draw = _draw("low_effort")
zero_hour_draw = _draw("zero_hour")
coded_checklists_draw = _draw("coded")
newcomer_draw = _draw("newcomer")


def winners_report(spark, root):
    return _written(R.winners_report(_run(spark, root)), "winners")


def summary_report(spark, root):
    return _written(R.summary_report(_run(spark, root)), "summary")


# -- regional contests -----------------------------------------------------------------------
def regional_nocturnal(spark, root):
    return public(X.regional_nocturnal_exact(_run(spark, root).events, CONFIG))


def priority_block_counts(spark, root):
    return X.priority_block_counts(_table(spark, root, "priority_blocks"), CONFIG)


def regional_confirmed(spark, root):
    run = _run(spark, root)
    counts = X.priority_block_counts(run.inputs.priority_blocks, CONFIG)
    return public(X.regional_confirmed_exact(run.events, counts, CONFIG, spark))


def regional_checklists(spark, root):
    return public(X.regional_checklists_exact(_run(spark, root).events, CONFIG))


def regional_points(spark, root):
    return _run(spark, root).regional_points()


def standings_report(spark, root):
    return X.in_standings_order(_written(R.standings_report(_run(spark, root)), "standings"))


# -- jobs that write --------------------------------------------------------------------------
def weekend_scoring_job(spark, root):
    return R.weekend_scoring_job(spark, root, fresh_path(spark, "reports"), CONFIG)


def year_report_rerun(spark, root):
    return R.year_report_rerun(spark, root, fresh_path(spark, "reports_by_year"), CONFIG.year, CONFIG)


def late_data_rescore(spark, root):
    return history.late_data_rescore(spark, load_inputs(spark, root), fresh_path(spark, "reports"), cfg=CONFIG)


def user_rank_history(spark, root):
    return history.user_rank_history(spark, load_inputs(spark, root), CONFIG)


def winner_contacts(spark, root):
    return R.winner_contacts(_run(spark, root))


def _obs_path(root: str) -> str:
    return f"{root.rstrip('/')}/observations.parquet"


# -- summaries and audits ---------------------------------------------------------------------
def species_summary_per_project(spark, root):
    return summaries.species_summary_per_project(_table(spark, root, "observations"))


def hourly_activity(spark, root):
    return summaries.hourly_activity(_table(spark, root, "checklists"), CONFIG)


def approx_distinct_users_per_project(spark, root):
    return approx.approx_distinct_users_per_project(_table(spark, root, "observations"))


def approx_species_richness_per_block(spark, root):
    return approx.approx_species_richness_per_block(_table(spark, root, "observations"), CONFIG)


def approx_duration_quantiles(spark, root):
    return approx.approx_duration_quantiles(_table(spark, root, "checklists"))


def checklist_contest_flags(spark, root):
    return summaries.checklist_contest_flags(_run(spark, root))


def unmapped_breeding_codes(spark, root):
    return audits.unmapped_breeding_codes(_table(spark, root, "observations"),
                                          _table(spark, root, "code_map"), CONFIG)


def block_id_collisions(spark, root):
    return audits.block_id_collisions(load_inputs(spark, root), CONFIG)


def participant_date_audit(spark, root):
    return audits.participant_date_audit(_table(spark, root, "participants"))


def checklist_mismatch_audit(spark, root):
    return audits.checklist_mismatch_audit(_table(spark, root, "observations"),
                                           read_table(spark, root, "checklists", with_order=False))


def duplicate_rows_audit(spark, root):
    return audits.duplicate_rows_audit(load_inputs(spark, root))


def priority_block_conflicts(spark, root):
    return audits.priority_block_conflicts(_table(spark, root, "priority_blocks"), CONFIG)


def late_arrivals_report(spark, root):
    return audits.late_arrivals_report(_table(spark, root, "observations"), CONFIG)


def species_name_variants(spark, root):
    return audits.species_name_variants(_table(spark, root, "observations"),
                                        _table(spark, root, "priority_species"))


def multi_project_participants(spark, root):
    return audits.multi_project_participants(_table(spark, root, "participants"),
                                             _table(spark, root, "checklists"))


def newcomer_activity(spark, root):
    return summaries.newcomer_activity(_run(spark, root))


def shared_outing_summary(spark, root):
    return summaries.shared_outing_summary(_table(spark, root, "checklists"),
                                           _table(spark, root, "observations"))


def user_contest_profile(spark, root):
    return summaries.user_contest_profile(_run(spark, root))


def pool_size_summary(spark, root):
    return summaries.pool_size_summary(_run(spark, root))


def draw_win_probability(spark, root):
    return summaries.draw_win_probability(_run(spark, root))


def priority_block_coverage(spark, root):
    return summaries.priority_block_coverage(_run(spark, root))


def unvisited_priority_blocks(spark, root):
    return summaries.unvisited_priority_blocks(_run(spark, root))



def block_champions(spark, root):
    return summaries.block_champions(_run(spark, root))

def confirmed_species_per_block(spark, root):
    return summaries.confirmed_species_per_block(_run(spark, root))


def block_species_evidence(spark, root):
    return fieldwork.block_species_evidence(_table(spark, root, "observations"), _table(spark, root, "code_map"), CONFIG)


def block_species_completeness(spark, root):
    return fieldwork.block_species_completeness(_table(spark, root, "observations"), CONFIG)


def overlapping_effort_audit(spark, root):
    return fieldwork.overlapping_effort_audit(_run(spark, root))


def contest_rule_audit(spark, root):
    return summaries.contest_rule_audit(_run(spark, root))


def event_effort_per_block(spark, root):
    return summaries.event_effort_per_block(_run(spark, root))

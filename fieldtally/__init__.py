"""fieldtally: score a weekend field-survey competition with Spark DataFrames.

The library cleans and joins observation, checklist, participant and survey-block
tables into one event table, then derives contest pools, top-k leaderboards,
seeded prize draws, regional standings and data-quality audits from it. Every
step is a lazy DataFrame plan; nothing row-level passes through Python.
"""

from fieldtally.config import Contest, EventConfig, Project, default_config

__all__ = ["Contest", "EventConfig", "Project", "default_config"]

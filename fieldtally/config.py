"""Event configuration: projects, contests and thresholds as data.

The defaults describe the 2021 weekend event with four regional projects.
Every threshold the contests use is a field here, so another event year or
another rule set is a new ``EventConfig`` rather than new code.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Project ids of the four regional projects and the state each one covers.
PROJECT_STATES = (
    ("EBIRD_ATL_ME", "Maine"),
    ("EBIRD_ATL_NY", "New York"),
    ("EBIRD_ATL_MD_DC", "Maryland-DC"),
    ("EBIRD_ATL_NC", "North Carolina"),
)

# Grassland target species used by the New York and Maine projects, in list order.
# The Henslow's Sparrow entry uses the typographic apostrophe U+2019.
GRASSLAND_SPECIES = (
    "Upland Sandpiper",
    "Northern Bobwhite",
    "Northern Harrier",
    "American Kestrel",
    "Barn Owl",
    "Short-eared Owl",
    "Horned Lark",
    "Sedge Wren",
    "Eastern Bluebird",
    "Loggerhead Shrike",
    "Clay-colored Sparrow",
    "Vesper Sparrow",
    "Savannah Sparrow",
    "Grasshopper Sparrow",
    "Henslow’s Sparrow",
    "Dickcissel",
    "Bobolink",
    "Eastern Meadowlark",
)

# Where a project's target-species list comes from.
SPECIES_GRASSLAND = "grassland"
SPECIES_TABLE = "priority_species"


@dataclass(frozen=True)
class Project:
    """A regional project taking part in the event."""

    proj_id: str
    state: str
    # Individual contests accept incomplete checklists when this is False.
    require_complete: bool = True
    # None, SPECIES_GRASSLAND or SPECIES_TABLE.
    species_source: str | None = None


@dataclass(frozen=True)
class Contest:
    """One individual contest: how its pool, leaderboard and draw are formed.

    ``pre`` and ``post`` name predicates (see ``fieldtally.plans.contests``)
    applied before and after keeping each checklist's first event row.
    ``score`` is ``"hours"``, ``"rows"`` or None (no leaderboard).
    ``ticket_first`` keeps one ticket per checklist when the pool holds
    several rows of one checklist.
    """

    key: str
    label: str
    pre: tuple[str, ...] = ()
    first: bool = False
    post: tuple[str, ...] = ()
    score: str | None = "rows"
    ticket_first: bool = False


DEFAULT_CONTESTS = (
    Contest("nocturnal", "Nocturnal Hours", first=True,
            post=("nocturnal", "priority_block", "eligible_project"), score="hours"),
    Contest("confirmed", "Confirmed Codes",
            pre=("confirmed", "priority_block", "eligible_project"), ticket_first=True),
    Contest("priority_species", "Priority Species",
            pre=("confirmed", "eligible_project", "target_species"), ticket_first=True),
    Contest("low_effort", "Low Effort Blocks", first=True,
            post=("low_effort", "long_enough", "priority_block", "eligible_project")),
    Contest("zero_hour", "Zero Hr Blocks", first=True,
            post=("no_effort", "long_enough", "priority_block", "eligible_project")),
    Contest("coded", "Atlas Checklists", pre=("coded",), first=True,
            post=("eligible_project",)),
    Contest("newcomer", "New Atlaser", pre=("newcomer",), score=None),
)


@dataclass(frozen=True)
class EventConfig:
    """Parameters of one event run. Defaults reproduce the 2021 weekend."""

    year: int = 2021
    projects: tuple[Project, ...] = (
        Project("EBIRD_ATL_ME", "Maine", require_complete=False,
                species_source=SPECIES_GRASSLAND),
        Project("EBIRD_ATL_NY", "New York", species_source=SPECIES_GRASSLAND),
        Project("EBIRD_ATL_MD_DC", "Maryland-DC", species_source=SPECIES_TABLE),
        Project("EBIRD_ATL_NC", "North Carolina"),
    )
    contests: tuple[Contest, ...] = DEFAULT_CONTESTS
    grassland_species: tuple[str, ...] = GRASSLAND_SPECIES
    # New participants: first list strictly after, latest list strictly before.
    newcomer_after: str = "2021-06-25 17:59:59"
    newcomer_before: str = "2021-06-28 00:00:00"
    # Event window used by activity reports: [start, end).
    event_start: str = "2021-06-25 18:00:00"
    event_end: str = "2021-06-28 00:00:00"
    min_duration_hrs: float = 0.83
    max_block_effort: float = 20.0
    top_k: int = 10
    points: tuple[float, ...] = (23.0, 13.0, 7.0)
    # Regex whose matches are removed from block ids to merge partial blocks.
    block_marker_pattern: str = "o"
    priority_flag: str = "yes"
    confirmed_category: str = "C4"
    coded_categories: tuple[str, ...] = ("C2", "C3", "C4")
    seed: int = 2021
    # Lookup tables at or below this many rows are broadcast; larger ones shuffle.
    broadcast_row_limit: int = 2_000_000

    def contest(self, key: str) -> Contest:
        for c in self.contests:
            if c.key == key:
                return c
        raise KeyError(f"unknown contest {key!r}")

    def with_(self, **changes) -> "EventConfig":
        return replace(self, **changes)


def default_config() -> EventConfig:
    return EventConfig()


# Column layout shared by the event table and its reports.
EVENT_COLUMNS = (
    ("obs_id", "bigint"),
    ("sub_id", "string"),
    ("user_id", "string"),
    ("proj_id", "string"),
    ("block", "string"),
    ("primary_com_name", "string"),
    ("breeding_code", "string"),
    ("category_code", "string"),
    ("how_many", "bigint"),
    ("duration_hrs", "double"),
    ("nocturnal", "int"),
    ("all_obs_reported", "int"),
    ("obs_start", "timestamp_ntz"),
    ("loaded_at", "timestamp_ntz"),
    ("PUBLIC", "string"),
    ("block_effort", "double"),
    ("priority", "string"),
    ("group_id", "string"),
    ("trip_comments", "string"),
)
EVENT_COLUMN_NAMES = tuple(name for name, _ in EVENT_COLUMNS)

# Checklist-level columns the observation side and the checklist table share.
CHECKLIST_KEYS = ("sub_id", "user_id", "proj_id", "block", "duration_hrs",
                  "nocturnal", "all_obs_reported", "obs_start")

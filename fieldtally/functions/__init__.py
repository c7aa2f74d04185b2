"""Column-level functions: block ids, checklist-time parsing, ticket hashes, exact sums."""

from fieldtally.functions.scalars import (
    exact_hours,
    normalize_block,
    parse_list_time,
    ticket_hash,
    ts_literal,
)

__all__ = ["exact_hours", "normalize_block", "parse_list_time", "ticket_hash", "ts_literal"]

"""Scalar column expressions. All are built-in Spark expressions (codegen, no UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year hour:minute with one- or two-digit month, day and hour.
# Anything after the minutes (for example ':30' seconds) is ignored.
LIST_TIME_PREFIX = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})"

# Decimal type for hour sums: order-independent, so ties are exact.
EXACT_HOURS_TYPE = "decimal(38,18)"


def normalize_block(col: Column | str, pattern: str = "o") -> Column:
    """Remove every match of ``pattern`` (default: each lower-case 'o') from a block id.

    Partial-block ids carry an 'o' marker; removing it lets them match whole-block
    ids. Upper-case 'O' and everything else stay; NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c.cast("string"), F.lit(pattern), F.lit(""))


def parse_list_time(col: Column | str) -> Column:
    """Parse participant checklist times written as ``M/d/yyyy H:mm``.

    Text after the minutes is ignored; ISO text, 'unknown', 'NA', empty strings
    and impossible dates give NULL. The result is a zone-less timestamp.
    """
    c = F.col(col) if isinstance(col, str) else col
    part = [F.regexp_extract(c, LIST_TIME_PREFIX, i) for i in range(1, 6)]
    matched = c.rlike(LIST_TIME_PREFIX)
    ts = F.try_make_timestamp_ntz(
        years=part[2].cast("int"), months=part[0].cast("int"), days=part[1].cast("int"),
        hours=part[3].cast("int"), mins=part[4].cast("int"), secs=F.lit(0).cast("decimal(8,6)"),
    )
    return F.when(matched, ts)


def ts_literal(text: str) -> Column:
    """A zone-less timestamp literal such as ``'2021-06-25 17:59:59'``."""
    return F.lit(text).cast("timestamp_ntz")


def micros(col: Column | str) -> Column:
    """Microseconds of a zone-less timestamp since 1970, whatever the session's time zone."""
    c = F.col(col) if isinstance(col, str) else col
    seconds = (c - ts_literal("1970-01-01 00:00:00")).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long")


def exact_hours(col: Column | str) -> Column:
    """Cast an hour value to a fixed-point decimal so sums do not depend on row order."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(EXACT_HOURS_TYPE)


def ticket_hash(seed: int | Column, label: str, *cols: str) -> Column:
    """Seeded 64-bit hash of a ticket's identifying columns.

    Each column is hashed together with its null flag so that NULLs in
    different positions give different hashes. The smallest hash in a group
    is a uniform draw that does not depend on partitioning or row order.
    """
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    parts: list[Column] = [seed_col.cast("bigint"), F.lit(label)]
    for c in cols:
        parts.extend([F.col(c), F.isnull(F.col(c))])
    return F.xxhash64(*parts)

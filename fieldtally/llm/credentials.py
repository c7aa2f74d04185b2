"""Find secrets in texts, and link the parts of credentials that are weak on their own.

Three patterns are reported wherever they match: assignments to names such as
``password``, access identifiers, and long hexadecimal runs. Other parts prove
little alone: a bare 40-character key, a login name, an address. They are
reported only where complementary parts stand within one scope of ``SCOPE``
characters. An interval join over scope-wide stretches of text finds those.

Everything runs as Spark expressions and joins. Positions are code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.tables import stored

#: Kinds in the order in which spans with the same start are listed. Value: pattern, group whose length counts, least length.
BASE = {
    "assign": (r"""(?i)(?=[pstaPSTA])(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
WEAK = {
    "key": (r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", 0, 40),
    "login": (r"""(?i)(?=[ucalUCAL])(user_?name|user_?id|client_?id|account|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]+)""", 2, 3),
    "endpoint": (r"(?i)(?=[hjpmHJPM])(https?|jdbc:[a-z]+|postgres|mysql|mongodb)://[A-Za-z0-9.:-]+", 0, 12),
}
ORDER = [*BASE, *WEAK]
#: What must stand within the scope of a weak part: one kind of every group.
COMPLEMENTS = {
    "key": [("access", "login")],
    "login": [("assign", "key", "hex"), ("endpoint",)],
    "endpoint": [("assign", "key", "hex"), ("access", "login")],
}
SCOPE = 200
_CHUNK = 256


def _totals(numbers: Column) -> Column:
    """Running totals of a short array, from 0; one element longer than the array."""
    return F.aggregate(numbers, F.array(F.lit(0)), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))


def running_totals(numbers: Column) -> Column:
    """Totals before each element, in chunks, so that long arrays aren't copied for every element."""
    chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / _CHUNK).cast("int")),
                         lambda k: _totals(F.slice(numbers, k * _CHUNK + 1, F.lit(_CHUNK))))
    before = _totals(F.transform(chunks, lambda c: F.element_at(c, -1)))
    return F.flatten(F.transform(chunks, lambda c, k: F.transform(
        F.slice(c, F.lit(1), F.size(c) - 1), lambda n: n + F.element_at(before, k + 1))))


def spans(text: Column, kind: str) -> Column:
    """``array<struct<start, rank, end>>`` of a kind's matches, leftmost first and without overlaps."""
    pattern, group, least = (BASE | WEAK)[kind]
    rank = F.lit(ORDER.index(kind))
    whole, valued = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    # The text between matches and the matches themselves add up to every position.
    parts = F.zip_with(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)), whole,
                       lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("match")))
    starts = running_totals(F.transform(parts, lambda p: p["gap"] + p["match"]))
    found = F.zip_with(F.zip_with(starts, parts, lambda before, p: F.struct(
        (before + p["gap"]).alias("start"), rank.alias("rank"), (before + p["gap"] + p["match"]).alias("end"))), valued,
        lambda span, value: F.when(F.length(value) >= least, span))
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    return F.when(text.rlike(pattern), F.filter(found, lambda span: span.isNotNull())).otherwise(none)


def _linked(scanned: DataFrame) -> DataFrame:
    """Weak parts with complementary parts in their scope, gathered per document."""
    row = ["doc_id", "text_hash"]
    parts = (scanned.where(F.size("weak") > 0).select(F.coalesce("doc_id", F.lit(-1)).alias("doc_id"), "text_hash",
                                                      F.explode(F.concat("base", "weak")).alias("span")).distinct())
    parts = stored(parts, "credential-parts")
    # Distances run from one part's end to the other's start, so a part is looked up at both of its ends.
    ends = F.array_distinct(F.array(*(F.floor(F.col(f"span.{end}") / SCOPE) for end in ("start", "end"))))
    rank = F.col("span.rank")
    linked = None
    for kind, groups in COMPLEMENTS.items():
        own = parts.where(rank == ORDER.index(kind))
        for group in groups:
            around = F.array_distinct(F.flatten(F.transform(ends, lambda s: F.array(s - 1, s, s + 1))))
            near = (parts.where(rank.isin([ORDER.index(k) for k in group]))
                    .select(*row, F.col("span").alias("other"), F.explode(around).alias("stretch")))
            apart = F.greatest(F.col("l.span.start") - F.col("r.other.end"), F.col("r.other.start") - F.col("l.span.end"))
            same = [F.col(f"l.{c}") == F.col(f"r.{c}") for c in (*row, "stretch")]
            # A stretch of a value doesn't complement itself.
            other = (F.col("r.other.start") >= F.col("l.span.end")) | (F.col("r.other.end") <= F.col("l.span.start"))
            # One group may stand before a long part and the next one after it, so its two rows are made one again.
            own = (own.select(*row, "span", F.explode(ends).alias("stretch")).alias("l")
                   .join(near.alias("r"), [*same, apart <= SCOPE, other], "left_semi").select(*row, "span").distinct())
        linked = own if linked is None else linked.unionByName(own)
    return linked.groupBy(*row).agg(F.collect_set("span").alias("linked"))


def _listed(spans_: Column) -> Column:
    kinds = F.array(*map(F.lit, ORDER))
    return F.array_join(F.transform(F.sort_array(spans_), lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secrets(docs: DataFrame) -> DataFrame:
    """Counts and places of secrets for every row of ``docs(doc_id, text)``.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_linked``.
    ``spans`` lists ``kind:start:end`` by start, then kind; ``base_sha256`` digests
    the list without linked parts. Null and empty texts have none; repeated rows
    each give a row.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = stored(docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), *(spans(text, k).alias(k) for k in ORDER))
        .select("doc_id", "text_hash", *(F.size(k).cast("long").alias(f"n_{k}") for k in BASE),
                F.concat(*BASE).alias("base"), F.concat(*WEAK).alias("weak")), "credentials")
    linked = _linked(scanned).withColumnsRenamed({"doc_id": "d", "text_hash": "t"})
    same = (F.coalesce("doc_id", F.lit(-1)) == F.col("d")) & (F.col("text_hash") == F.col("t"))
    every = F.concat("base", F.coalesce("linked", F.slice("base", 1, 0)))
    return scanned.join(linked, same, "left").select(
        "doc_id", *(f"n_{k}" for k in BASE), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(every).alias("spans"), F.coalesce(F.size("linked"), F.lit(0)).alias("n_linked"))

"""Mix sources to target weights by temperature, and lay the mix out in shuffled blocks.

A source's weight is its share of all tokens to the power of an exponent, scaled
to add up to one. The exponent is narrowed down until the weights meet a limit
on repetition or a wanted entropy. Each source then runs through whole random
permutations of its documents, and through part of one as far as its token
budget goes. Texts are never moved: a document's places follow from its hash and
a few numbers per source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldtally.llm.tables import small, stored

BLOCK_TOKENS = 1_000_000
#: Exponents tried at once; every round cuts the interval to a part of this many.
_TRIES = 32
_ROUNDS = 6
_BUCKET_BITS = 16
_POSITIVE = 0x7FFFFFFFFFFFFFFF


def _order(epoch, seed: int):
    """A document's place in an epoch's permutation: 63 random bits."""
    return F.xxhash64("own", epoch.cast("long"), F.lit(seed)).bitwiseAND(F.lit(_POSITIVE))


def exponent(sources: DataFrame, repeats: float | None, entropy: float | None) -> float:
    """The largest exponent from 0 to 1 whose weights have at least ``entropy`` (in nats); or else
    the smallest that repeats no source more than ``repeats`` times while each is used once."""
    if (repeats is None) == (entropy is None):
        raise ValueError("give either repeats or entropy")
    low, high = 0.0, 1.0
    for _ in range(_ROUNDS):
        tries = [low + (high - low) * k / _TRIES for k in range(_TRIES + 1)]
        power = F.pow("share", F.col("x"))
        found = (sources.select(F.col("tokens").alias("n"), "share").where("n > 0")
                 .withColumn("x", F.explode(F.array(*map(F.lit, tries)))).groupBy("x")
                 .agg(F.sum(power).alias("z"), F.sum(power * F.log(power)).alias("e"),
                      F.max(power / F.col("share")).alias("most"), F.min(power / F.col("share")).alias("least"))
                 .select("x", (F.log("z") - F.col("e") / F.col("z")).alias("entropy"), (F.col("most") / F.col("least")).alias("repeats"))
                 .orderBy("x").collect())
        if not found:
            return 1.0
        # Entropy and repetition both fall as the exponent grows.
        above = [r["x"] for r in found if (r["entropy"] >= entropy if repeats is None else r["repeats"] > repeats)]
        if not above:
            return low
        low = max(above)
        high = min([x for x in tries if x > low], default=low)
        if high == low:
            return low
    return low if repeats is None else high


def _documents(docs: DataFrame) -> DataFrame:
    """``row, source, own, n``: each row packed whole, so that its columns may have any names."""
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t\r\n]+")), F.lit(0)).cast("long")
    return docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), "source",
                       F.xxhash64("doc_id", "text").alias("own"), tokens.alias("n"))


def mixture_plan(docs: DataFrame, repeats: float | None = 2.0, entropy: float | None = None,
                 budget_tokens: int | None = None, seed: int = 0) -> DataFrame:
    """A row per source: ``source, tokens, weight, epochs, whole, length, last`` (see ``mixed``).

    ``epochs`` is how often the source runs through. ``whole`` of them are
    complete; in the next one, documents placed up to ``last`` still fit the budget.
    An epoch is spread over ``length`` tokens of the mix. A source without tokens
    has no weight; it runs through once, spread over the whole mix.
    Without ``budget_tokens`` the mix is the smallest that uses every document.
    """
    rows = stored(_documents(docs).select("source", "own", "n"), "mixing")
    totals = stored(rows.groupBy("source").agg(F.sum("n").alias("tokens")), "sources")
    total = totals.agg(F.sum("tokens")).first()[0] or 0
    sources = totals.withColumn("share", F.col("tokens") / F.lit(float(max(total, 1))))
    alpha = exponent(sources, repeats, entropy)
    power = F.pow("share", F.lit(alpha))
    filled = F.col("tokens") > 0
    scale, least = sources.where(filled).agg(F.sum(power), F.min(power / F.col("share"))).first()
    budget = budget_tokens if budget_tokens is not None else (max(total, 1) * scale / least if scale else 0)
    weight = F.when(filled, power / F.lit(scale or 1.0)).otherwise(0.0)
    epochs = F.when(filled, F.round(F.lit(float(budget)) * weight / F.col("tokens"), 9)).otherwise(1.0)
    length = F.when(filled, F.col("tokens") / weight).otherwise(float(budget))
    plan = stored(sources.select("source", "tokens", weight.alias("weight"), epochs.alias("epochs"), length.alias("length"))
                  .withColumn("whole", F.floor("epochs").cast("long"))
                  .withColumn("quota", (F.col("epochs") - F.col("whole")) * F.col("tokens")), "mixture")

    # Where the quota ends: first the stretch of the permutation, then the document in it.
    quotas = small(plan.where("quota > 0").select(F.col("source").alias("s"), "whole", "quota"))
    partial = (rows.join(quotas, F.col("source").eqNullSafe(F.col("s"))).select("source", "quota", "n", _order(F.col("whole"), seed).alias("place"))
               .withColumn("stretch", F.shiftright("place", 63 - _BUCKET_BITS)))
    upto = Window.partitionBy("source").orderBy("stretch").rowsBetween(Window.unboundedPreceding, 0)
    ends = (partial.groupBy("source", "stretch").agg(F.sum("n").alias("n"), F.first("quota").alias("quota"))
            .withColumn("upto", F.sum("n").over(upto)).where("upto > quota and upto - n <= quota")
            .groupBy(F.col("source").alias("s")).agg(F.min(F.struct("stretch", (F.col("upto") - F.col("n")).alias("before"))).alias("end")))
    ends = stored(ends.select("s", F.col("end.stretch").alias("at"), F.col("end.before").alias("before")), "quota-ends")
    within = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    cut = (partial.join(small(ends), F.col("source").eqNullSafe(F.col("s")) & (F.col("stretch") == F.col("at")))
           .withColumn("upto", F.col("before") + F.sum("n").over(within))
           .groupBy(F.col("source").alias("s"), "at").agg(F.max(F.when(F.col("upto") <= F.col("quota"), F.col("place"))).alias("place")))
    cut = stored(cut.select("s", F.coalesce("place", F.shiftleft("at", 63 - _BUCKET_BITS) - 1).alias("last")), "quota-cuts")
    return plan.join(small(cut), F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "tokens", "weight", "epochs", "whole", "length", F.coalesce("last", F.lit(-1)).alias("last"))


def _appearances(docs: DataFrame, plan: DataFrame, seed: int, block_tokens: int) -> DataFrame:
    """``row, source, n, weight, epoch, place, block`` for every use of a row."""
    plan = small(plan.select(F.col("source").alias("of"), "weight", "whole", "length", "last"))
    run = (F.col("epoch") + F.col("place") / F.lit(2.0**63)) * F.col("length")
    return (_documents(docs).join(plan, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.col("whole"))))
            .withColumn("place", _order(F.col("epoch"), seed))
            .where((F.col("epoch") < F.col("whole")) | (F.col("place") <= F.col("last")))
            .select("row", "source", "n", "weight", "epoch", "place", F.floor(run / block_tokens).alias("block")))


def mixed(docs: DataFrame, repeats: float | None = 2.0, entropy: float | None = None,
          budget_tokens: int | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` as often as the mix uses them, with the same columns, whatever their names.

    Rows are laid out in the order in which the mix reads them: block by block,
    each shuffled. Written to files, that order is the order of the files' rows.
    """
    plan = mixture_plan(docs, repeats, entropy, budget_tokens, seed)
    return (_appearances(docs, plan, seed, BLOCK_TOKENS).repartitionByRange("block", "place")
            .sortWithinPartitions("block", "place").select("row.*"))


def mixture_schedule(docs: DataFrame, repeats: float | None = 2.0, entropy: float | None = None,
                     budget_tokens: int | None = None, seed: int = 0, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Every use of a row of ``docs(doc_id, text, source)``: ``doc_id, source, n_tokens, weight, epoch, block, place``.

    Blocks hold about ``block_tokens`` tokens, each source with its weight; within
    a block, rows are read in order of ``place``, which is random. Tokens are runs of
    characters other than blanks, tabs and line breaks. Null sources are one
    source; texts without tokens are used once in every complete epoch, and just once
    if their whole source has none.
    """
    plan = mixture_plan(docs, repeats, entropy, budget_tokens, seed)
    rows = docs.select(F.col("doc_id").cast("long"), "text", "source")
    return _appearances(rows, plan, seed, block_tokens).select(
        "row.doc_id", "source", F.col("n").alias("n_tokens"), "weight", "epoch", "block", "place")

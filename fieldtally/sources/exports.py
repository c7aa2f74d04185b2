"""CSV exports with free text, read by several tasks per file.

A quoted value may hold line breaks, so a task that starts in the middle of a
file can't tell whether it starts inside quotes. Here every task reads its share
as plain lines and numbers its records for both cases. One row per share then
tells which case holds, and how many records lie before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.sources.sinks import kept

_OPTIONS = {"quote": '"', "escape": '"', "multiLine": "true", "lineSep": "\n", "nullValue": "NA", "maxCharsPerColumn": "-1"}


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line with its share of a file (``file, start``) and record counts if that share starts outside or inside quotes."""
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path).select(
        F.regexp_replace("value", "\\A\ufeff", "").alias("value"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"), F.monotonically_increasing_id().alias("line"))
    share = Window.partitionBy("file", "start").orderBy("line")
    counted = (raw.withColumn("quotes", F.length("value") - F.length(F.translate("value", '"', "")))
               .withColumn("blank", F.col("value").isin("", "\r"))
               .withColumn("flips", (F.sum("quotes").over(share) - F.col("quotes")) % 2))
    return counted.select("*", *[F.count_if((F.col("flips") == case) & ~F.col("blank")).over(share).alias(name)
                                 for case, name in enumerate(("if_outside", "if_inside"))])


def _shares(lines: DataFrame) -> DataFrame:
    """Per share: whether it starts inside quotes, and the records and headers up to it; one narrow row for each."""
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy("file", "start")
    own = F.when(F.col("inside") == 0, F.col("if_outside")).otherwise(F.col("if_inside"))
    return (lines.groupBy("file", "start").agg(F.sum("quotes").alias("quotes"), F.max("if_outside").alias("if_outside"),
                                               F.max("if_inside").alias("if_inside"))
            .withColumn("inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
            .withColumn("own", own)
            .withColumn("has_header", (F.col("own") > 0) & (F.coalesce(F.sum("own").over(earlier), F.lit(0)) == 0))
            .select("file", "start", "inside", "has_header", (F.sum("own").over(every) - F.col("own")).alias("before"),
                    F.count_if("has_header").over(every).alias("headers")))


def _fields(record: str, width: int):
    """The record's values as an array of text; a carriage return at its end belongs to the line break."""
    schema = ", ".join(f"_{i} string" for i in range(width))
    parsed = F.from_csv(F.regexp_replace(record, "\r\\z", ""), schema, _OPTIONS)
    return F.array(*[parsed[f"_{i}"] for i in range(width)])


def read_export(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """``position`` and the given columns (by default those of the first file), as text, of all CSV files under ``path``.

    ``position`` counts the rows from 0 through the files in order of their paths. Each file has a header, and columns
    are found by name, so their order may differ; a file that lacks one stops the read. ``NA`` and empty fields
    without quotes are null; all other text stays as it is, line breaks and edge spaces included. Blank lines between
    records don't count. A record is held whole by one task. Column names hold no line breaks.
    """
    lines = kept(_lines(spark, path), "export-lines")
    heads = lines.where("start = 0 and flips = 0 and if_outside = 1 and not blank")
    width = heads.agg(F.max(F.size(F.split("value", ",")))).first()[0] or 1
    heads = heads.select("file", _fields("value", width).alias("names"))
    if columns is None:
        first = heads.orderBy("file").first()
        columns = [c for c in first["names"] if c is not None] if first else []
    lacking = heads.where(~F.forall(F.array(*map(F.lit, columns)).cast("array<string>"), lambda c: F.coalesce(F.array_contains("names", c), F.lit(False)))).first()
    if lacking:
        raise ValueError(f"{lacking['file']} lacks some of the columns {', '.join(columns)}")

    placed = (lines.join(_shares(lines), ["file", "start"])
              .withColumn("begins", (F.col("flips") + F.col("inside")) % 2 == 0).where("not (begins and blank)")
              .withColumn("in_share", F.when(F.col("inside") == 0, F.col("if_outside")).otherwise(F.col("if_inside")))
              .withColumn("record", F.col("before") + F.col("in_share")))
    # A record's first line knows its place; the header is the first record of its file.
    place = F.when(F.col("begins") & ~(F.col("has_header") & (F.col("in_share") == 1)), F.col("record") - 1 - F.col("headers"))
    placed = placed.select("file", "start", "line", "record", "value", place.alias("position"),
                           (F.col("begins") & (F.col("quotes") % 2 == 0)).alias("whole"))
    pieces = F.array_sort(F.collect_list(F.struct("start", "line", "value")))
    joined = placed.where("not whole").groupBy("file", "record").agg(
        F.max("position").alias("position"), F.array_join(F.transform(pieces, lambda p: p["value"]), "\n").alias("value"))
    records = placed.where("whole").select("file", "position", "value").unionByName(joined.drop("record")).where("position is not null")
    found = records.join(heads, "file").select("position", "names", _fields("value", width).alias("fields"))
    return found.select("position", *[F.get("fields", (F.array_position("names", F.lit(c)) - 1).cast("int")).alias(c) for c in columns])

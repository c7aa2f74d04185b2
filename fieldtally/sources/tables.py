"""Read the event inputs by column name, with a file-order column where order matters.

Tables are read from Parquet (the default) or from CSV exports. CSV is read as
text and cast by column name, so a file with extra or reordered columns still
loads, and blank or ``NA`` fields become NULL.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldtally.sources.exports import read_export

INPUT_TABLES = ("observations", "checklists", "block_effort", "participants",
                "priority_blocks", "priority_species", "code_map")

# Columns the contests read, per input table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "observations": ("sub_id", "user_id", "proj_id", "block", "primary_com_name",
                     "breeding_code", "category_code", "duration_hrs", "nocturnal",
                     "all_obs_reported"),
    "checklists": ("sub_id", "user_id", "proj_id", "block", "duration_hrs", "nocturnal",
                   "all_obs_reported"),
    "block_effort": ("block", "block_effort"),
    "participants": ("user_id", "first_list", "latest_list"),
    "priority_blocks": ("atlas_block", "state", "priority"),
    "priority_species": ("common_name",),
    "code_map": ("PUBLIC", "INTERNAL"),
}

# Types that columns are cast to when a table is read from text.
COLUMN_TYPES: dict[str, str] = {
    "obs_id": "bigint",
    "how_many": "bigint",
    "duration_hrs": "double",
    "block_effort": "double",
    "nocturnal": "int",
    "all_obs_reported": "int",
    "obs_start": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}

# Tables whose file order decides which row comes first (see the event table).
ORDERED_TABLES = ("block_effort", "priority_blocks", "checklists")

# Name of the helper column holding a row's position in its source file.
ROW_ORDER = "_row"


@dataclass
class Inputs:
    """The seven event inputs as DataFrames."""

    observations: DataFrame
    checklists: DataFrame
    block_effort: DataFrame
    participants: DataFrame
    priority_blocks: DataFrame
    priority_species: DataFrame
    code_map: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


#: CSV tables without free text: no value holds a line break, so large files are split over tasks.
SPLIT_CSV_TABLES = ("observations",)
#: CSV tables that may be large and hold free text with line breaks; their files are split over tasks too.
FREE_TEXT_CSV_TABLES = ("checklists", "participants")


def _cast_text_column(name: str) -> F.Column:
    c = F.col(name)
    target = COLUMN_TYPES.get(name)
    if target is None:
        return c
    if target == "int":
        # Flags may be written TRUE/FALSE as well as 1/0.
        up = F.upper(F.trim(c))
        return (F.when(up == "TRUE", F.lit(1)).when(up == "FALSE", F.lit(0))
                .otherwise(c.try_cast("int")).alias(name))
    return c.try_cast(target).alias(name)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet",
               with_order: bool | None = None) -> DataFrame:
    """Read table ``name`` under ``root`` (``{root}/{name}.{fmt}``).

    With ``with_order`` (default: for tables in ``ORDERED_TABLES``) a struct
    column ``_row`` holds (file path, row index) so later steps can honour
    file order without a global sort.
    """
    if with_order is None:
        with_order = name in ORDERED_TABLES
    path = f"{root.rstrip('/')}/{name}.{fmt}"
    if fmt == "parquet":
        df = spark.read.parquet(path)
        if with_order:
            df = df.select("*", F.struct(F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.row_index").alias("pos"))
                           .alias(ROW_ORDER))
        return df
    if fmt == "csv" and name in FREE_TEXT_CSV_TABLES:
        raw = read_export(spark, path)
        place = [F.struct(F.lit(path).alias("file"), F.col("position").alias("pos")).alias(ROW_ORDER)] if with_order else []
        return raw.select(*[_cast_text_column(c) for c in raw.columns if c != "position"], *place)
    if fmt == "csv":
        raw = (spark.read.option("header", True).option("inferSchema", False)
               .option("nullValue", "NA").option("escape", '"')
               .option("multiLine", name not in SPLIT_CSV_TABLES)
               .option("ignoreLeadingWhiteSpace", False)
               .option("ignoreTrailingWhiteSpace", False).csv(path))
        cols = [_cast_text_column(c) for c in raw.columns]
        if with_order:
            # Ordered tables aren't split, so the lower bits number a task's rows in file order.
            place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
            cols.append(F.struct(F.col("_metadata.file_path").alias("file"), place.alias("pos"))
                        .alias(ROW_ORDER))
        return raw.select(*cols)
    raise ValueError(f"unsupported input format {fmt!r}")


def read_checklist_export(spark: SparkSession, path: str) -> DataFrame:
    """Checklists from the CSV files under ``path``, with free text intact; ``position`` is a row's place in the whole export."""
    columns = ["sub_id", "user_id", "proj_id", "block", "duration_hrs", "nocturnal", "all_obs_reported", "obs_start",
               "group_id", "trip_comments"]
    return read_export(spark, path, columns).select("position", *map(_cast_text_column, columns))


def with_row_order(df: DataFrame, position: str, source: str = "memory") -> DataFrame:
    """Attach the file-order column from an explicit position column (for in-memory tables)."""
    return df.withColumn(ROW_ORDER, F.struct(F.lit(source).alias("file"),
                                             F.col(position).cast("bigint").alias("pos"))).drop(position)


def input_versions(spark: SparkSession, root: str, fmt: str = "parquet") -> tuple:
    """Path, size and modification time of every input file; no file is opened."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .load([f"{root}/{t}.{fmt}" for t in INPUT_TABLES]).select("path", "length", "modificationTime"))
    return tuple(sorted(tuple(r) for r in files.collect()))


def load_inputs(spark: SparkSession, root: str, fmt: str = "parquet",
                year: int | None = None) -> Inputs:
    """Load the seven inputs from ``root``.

    With ``year``, tables carrying ``obs_start`` keep only rows of that year;
    the fixed lookup tables are used whole. The filter reaches the Parquet scan.
    """
    tables = {name: read_table(spark, root, name, fmt) for name in INPUT_TABLES}
    if year is not None:
        for name in ("observations", "checklists"):
            df = tables[name]
            if "obs_start" in df.columns:
                tables[name] = df.where(
                    (F.col("obs_start") >= F.lit(f"{year}-01-01 00:00:00").cast("timestamp_ntz"))
                    & (F.col("obs_start") < F.lit(f"{year + 1}-01-01 00:00:00").cast("timestamp_ntz")))
    return Inputs(**tables)


def schema_report(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per required (table, column): whether it is present and its type.

    Uses only the schemas, so no data is read.
    """
    rows = []
    for table, required in REQUIRED_COLUMNS.items():
        df = tables.get(table)
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields} if df is not None else {}
        for col in required:
            rows.append((table, col, col in types, types.get(col)))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, present boolean, found_type string")


def check_required_columns(tables: dict[str, DataFrame]) -> None:
    """Raise naming every missing required column (table.column), case-sensitively."""
    missing = []
    for table, required in REQUIRED_COLUMNS.items():
        df = tables.get(table)
        present = set(df.columns) if df is not None else set()
        missing.extend(f"{table}.{c}" for c in required if c not in present)
    if missing:
        raise ValueError("missing required input columns: " + ", ".join(missing))

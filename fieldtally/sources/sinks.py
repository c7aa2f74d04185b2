"""Report writers: CSV with a header and NA for missing values, optionally by year."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldtally.session import fresh_path


def _csv_writer(df: DataFrame):
    return (df.write.option("header", True).option("nullValue", "NA")
            .option("emptyValue", "").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS"))


def kept(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, so that several uses compute it once."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_report_csv(df: DataFrame, path: str) -> None:
    """Replace the report at ``path`` whole.

    Spark's commit protocol stages task output and publishes it only when the
    job succeeds, so a stopped run never leaves a half-written report mixed
    with an earlier one; rerunning overwrites it again.
    """
    _csv_writer(df).mode("overwrite").csv(path)


def write_year_partition(df: DataFrame, path: str, year: int) -> None:
    """Replace the report of ``year``, ``path/year=Y``, whole, also when ``df`` has no rows.

    Other years' reports stay as they are.
    """
    write_report_csv(df, f"{path}/year={year}")

"""Staging CSV extracts by a declared schema.

Extracts sometimes arrive as CSV text: a header line, fields bound to the
declared columns by position, fields holding a comma, quote or line break
enclosed in double quotes with inner quotes doubled, NULL written as an empty
unquoted field and an empty string as ``""``.

Spark's reader is told to escape quotes by doubling them, to span records over
line breaks, and to treat only an impossible sentinel as NULL text, so an
unquoted empty field is NULL while ``""`` stays an empty string. ``FAILFAST``
makes a value that does not parse fail the read; because Spark parses only the
columns a query needs, staging writes every column, so any bad value in any
column fails the stage rather than slipping through a narrower query later.

As a record may span lines, each file is read by one task: a large extract should
arrive as several files, whose names give their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.sources.raw import ORDER, raw_path
from innsight.sources.store import TableStore
from innsight.specs import TableSpec

_NEVER_NULL_TEXT = "\u0000"


def read_csv(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    date_format: str = "yyyy-MM-dd",
) -> DataFrame:
    """A lazy typed read of headed CSV files under ``path``."""
    return (
        spark.read.schema(spec.schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", _NEVER_NULL_TEXT)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .option("dateFormat", date_format)
        .option("timestampNTZFormat", timestamp_format)
        .csv(path)
    )


def stage_extract(spark: SparkSession, csv_dir: str, out_dir: str, spec: TableSpec) -> None:
    """Parse ``<table>.csv`` of ``csv_dir`` (a file or a folder of files) into
    ``<table>.parquet`` of ``out_dir``, with each row's place in arrival order."""
    place = F.struct(F.col("_metadata.file_name").alias("file_name"), F.monotonically_increasing_id().alias("row_index"))
    rows = read_csv(spark, f"{csv_dir.rstrip('/')}/{spec.name}.csv", spec)
    rows.select(*spec.columns, place.alias(ORDER)).write.parquet(raw_path(out_dir, spec.name))


def stage_csv(spark: SparkSession, path: str, spec: TableSpec, store: TableStore, table: str | None = None) -> DataFrame:
    """Parse every column of the CSV extract into a staged table of ``store``
    (failing on any malformed value) and return the staged rows."""
    table = table or f"staged_{spec.name}"
    store.replace(table, read_csv(spark, path, spec))
    return store.read(table, spec.schema)

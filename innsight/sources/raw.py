"""Reading raw extracts.

An extract folder holds one ``<table>.parquet`` per source table, a single file
or a folder of files. Rows keep their arrival order: files in name order, rows
by position inside a file. That order decides which of two rows with one key
wins, so every raw read carries it as the ``_order`` column, a
``(file_name, row_index)`` struct taken from Parquet's hidden file metadata.
It costs no shuffle and stays exact however the files are split into tasks.
Extracts staged from another format bring their own ``_order``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innsight.specs import TableSpec

ORDER = "_order"


def raw_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_raw(spark: SparkSession, data_dir: str, spec: TableSpec, with_order: bool = True) -> DataFrame:
    """Raw rows of ``spec.name`` typed by the spec, plus ``_order`` when asked."""
    df = spark.read.parquet(raw_path(data_dir, spec.name))
    present = set(df.columns)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields if f.name in present]
    if with_order:
        cols.append(F.col(ORDER) if ORDER in present else order_column())
    return df.select(*cols)


def read_source(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A raw table as it is, without any typing (for tables outside the specs)."""
    return spark.read.parquet(raw_path(data_dir, table))


def order_column() -> Column:
    return F.struct(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.row_index").alias("row_index")
    ).alias(ORDER)

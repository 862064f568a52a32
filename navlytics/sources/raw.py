"""Typed reads of raw tables stored as ``<root>/<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from navlytics.sources.schemas import RAW_SCHEMAS


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def read_stored(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table with the columns and types its files have."""
    return spark.read.parquet(table_path(root, table))


def read_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one raw table with its declared schema.

    A table that lacks a declared column is refused; Parquet would read the column as
    nulls.  Columns beyond the declaration are left out, other types are cast.
    """
    stored = read_stored(spark, root, table)
    if table not in RAW_SCHEMAS:
        return stored
    declared = StructType.fromDDL(RAW_SCHEMAS[table])
    missing = [f.name for f in declared if f.name not in stored.columns]
    if missing:
        raise ValueError(f"{table_path(root, table)} lacks the columns {', '.join(missing)}")
    return stored.select(*(F.col(f.name) if stored.schema[f.name].dataType == f.dataType
                           else F.col(f.name).cast(f.dataType).alias(f.name) for f in declared))


class RawTables:
    """Lazy accessor for the raw tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

"""Headed CSV files: typed reads, landing a folder of exports, report export.

Raw fund data often arrives as one headed CSV per table, named with an
ordering number before the table name (``01_fund_master.csv``).  These
readers turn such a folder into the Parquet layout every job reads
(``<folder>/<table>.parquet``), so the jobs never parse text files
themselves.
"""

from __future__ import annotations

import logging
import os
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from navlytics.sources.raw import table_path
from navlytics.sources.schemas import RAW_SCHEMAS

log = logging.getLogger(__name__)

# A file's table name is its stem without a leading ordering number.
ORDER_PREFIX = re.compile(r"^\d+_")

# Tables whose rows carry their position in the file, used to keep the
# first of repeated rows.
LINE_COLUMN = "line_no"


def table_name(path: str) -> str:
    """``.../03_aum_by_fund_house.csv`` -> ``aum_by_fund_house``."""
    stem = os.path.splitext(os.path.basename(path.rstrip("/")))[0]
    return ORDER_PREFIX.sub("", stem)


def with_file_order(df: DataFrame, column: str = LINE_COLUMN) -> DataFrame:
    """Add ``column``, increasing with each row's position in its file.

    A file is read in splits starting at known byte offsets, and a split
    holds fewer lines than bytes, so ``split start + row index in split`` is
    strictly increasing through the file.  The row index is counted in a
    window over one split at a time (bounded by the split size).  Files are
    taken in path order, each shifted by the total size of the files before
    it (a table of one row per file), so the numbers stay below the total
    byte count and spread evenly over it, as range bucketing expects.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.file_size").alias("_size"),
                       F.col("_metadata.file_block_start").alias("_start"),
                       F.monotonically_increasing_id().alias("_id"))
    split = Window.partitionBy("_file", "_start").orderBy("_id")
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (tagged.select("_file", "_size").distinct()
             .select("_file", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base")))
    position = F.col("_base") + F.col("_start") + F.row_number().over(split) - 1
    return (tagged.join(files, "_file")
            .withColumn(column, position.cast("long"))
            .drop("_file", "_size", "_start", "_id", "_base"))


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a headed CSV into the declared schema, matching columns by name.

    Every field is read as text and converted with ``try_cast``: empty or
    unconvertible fields become missing values instead of failing the read.
    Declared columns absent from the file are missing; a declared
    ``line_no`` absent from the file is the row's position in the file.
    """
    declared = (schema if isinstance(schema, StructType)
                else StructType.fromDDL(schema))
    text = spark.read.option("header", True).csv(path)
    present = set(text.columns)
    if LINE_COLUMN in declared.fieldNames() and LINE_COLUMN not in present:
        text = with_file_order(text)
        present.add(LINE_COLUMN)
    cols = []
    for field in declared.fields:
        if field.name in present:
            cols.append(F.col(f"`{field.name}`").try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return text.select(*cols)


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``*.csv`` files directly inside ``folder``, sorted.

    Listed with the binary-file source without reading file contents.
    """
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
               .option("recursiveFileLookup", False).load(folder).select("path"))
    return sorted(r.path for r in listing.collect())


def ingest_directory(spark: SparkSession, folder: str, out: str,
                     schemas: dict[str, str] | None = None) -> DataFrame:
    """Land every known CSV table of ``folder`` as ``out/<table>.parquet``.

    Each file is read under its table's declared schema and replaces that
    table's earlier copy.  Files of unknown tables, and files that fail to
    load, are reported and skipped; the others still load.  Returns
    (table_name, file, rows, status), rows counted from the written copy.
    """
    schemas = schemas or RAW_SCHEMAS
    results = []
    for path in csv_files(spark, folder):
        name = table_name(path)
        if name not in schemas:
            log.warning("skipped %s: no declared table %s", path, name)
            results.append((name, path, None, "unknown table"))
            continue
        try:
            read_csv(spark, path, schemas[name]).write.mode("overwrite").parquet(
                table_path(out, name))
            rows = spark.read.parquet(table_path(out, name)).count()
            results.append((name, path, rows, "loaded"))
            log.info("landed %s: %d rows", name, rows)
        except Exception as exc:  # a bad file is reported and skipped
            log.warning("skipped %s: %s", path, str(exc).splitlines()[0])
            results.append((name, path, None, "failed"))
    return spark.createDataFrame(
        results, "table_name string, file string, rows bigint, status string")


def csv_export(df: DataFrame, path: str, order: list | None = None) -> None:
    """Write ``df`` as headed CSV under ``path``, replacing an earlier export.

    With ``order`` the rows are sorted globally (range-partitioned), so the
    part files read in name order give the sorted report.
    """
    out = df.orderBy(*order) if order else df
    out.write.mode("overwrite").option("header", True).csv(path)

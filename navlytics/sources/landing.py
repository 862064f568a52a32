"""Landing raw tables into the processed layer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from navlytics.sources.raw import read_stored, read_table, table_path

log = logging.getLogger(__name__)


def land_tables(spark: SparkSession, raw_root: str, processed_root: str,
                tables: list[str]) -> DataFrame:
    """Read each table with its declared schema and overwrite its processed copy.

    A table that is absent, unreadable or has other columns than declared is
    skipped and reported; the others still load.  A failed write is an error.  The row count is taken from the written copy, so it counts
    exactly what landed.  Returns (table_name, rows, status).
    """
    results = []
    for name in tables:
        try:
            df = read_table(spark, raw_root, name)
            extra = set(read_stored(spark, raw_root, name).columns) - set(df.columns)
            if extra:
                raise ValueError(f"undeclared columns {', '.join(sorted(extra))}")
        except Exception as exc:  # whatever keeps it from being read
            log.warning("skipped %s: %s", name, str(exc).splitlines()[0])
            results.append((name, None, "skipped"))
            continue
        df.write.mode("overwrite").parquet(table_path(processed_root, name))
        rows = spark.read.parquet(table_path(processed_root, name)).count()
        results.append((name, rows, "loaded"))
        log.info("landed %s: %d rows", name, rows)
    return spark.createDataFrame(results, "table_name string, rows bigint, status string")

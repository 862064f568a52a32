"""Full refresh of the star schema with key checks and row reconciliation."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from navlytics.operators.quality import primary_key_violations

log = logging.getLogger(__name__)

# Star-schema tables and their primary keys.
PRIMARY_KEYS = {
    "dim_fund": ["amfi_code"],
    "dim_date": ["date"],
    "fact_nav": ["amfi_code", "date"],
    "fact_transactions": ["transaction_id"],
    "fact_performance": ["amfi_code"],
    "fact_aum": ["date", "fund_house"],
}
RECONCILED = ["fact_nav", "fact_transactions", "fact_performance"]


def key_violation_report(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key, n) for every key held by more than one row."""
    parts = []
    for name, df in tables.items():
        keys = PRIMARY_KEYS[name]
        v = primary_key_violations(df, keys)
        key_text = F.to_json(F.struct(*[F.col(k) for k in keys]))
        parts.append(v.select(F.lit(name).alias("table_name"), key_text.alias("key"), "n"))
    return reduce(DataFrame.unionByName, parts)


def load_star_schema(spark: SparkSession, tables: dict[str, DataFrame], out_root: str) -> DataFrame:
    """Write every table (replacing earlier versions) and reconcile counts.

    Keys are checked on the tables as written, and the key report is written beside them:
    rows that share a key are reported, never dropped.  Returns (table_name, expected,
    loaded, ok) for the reconciled fact tables; a mismatch is reported, not
    fatal.
    """
    # Rows are counted while they are written, so no table is computed twice.
    observed = {}
    for name, df in tables.items():
        if name in RECONCILED:
            observed[name] = Observation(f"{name}_rows")
            df = df.observe(observed[name], F.count(F.lit(1)).alias("rows"))
        df.write.mode("overwrite").parquet(f"{out_root}/{name}")
    written = {name: spark.read.parquet(f"{out_root}/{name}") for name in tables}
    key_violation_report(written).write.mode("overwrite").parquet(f"{out_root}/key_violations")
    n_bad = spark.read.parquet(f"{out_root}/key_violations").count()
    if n_bad:
        log.warning("primary key violations: %d keys (see key_violations)", n_bad)
    expected = {name: obs.get["rows"] for name, obs in observed.items()}
    rows = []
    for name in RECONCILED:
        loaded = spark.read.parquet(f"{out_root}/{name}").count()
        ok = loaded == expected[name]
        if not ok:
            log.warning("row count mismatch for %s: %d cleaned, %d loaded",
                        name, expected[name], loaded)
        rows.append((name, expected[name], loaded, ok))
    return spark.createDataFrame(rows, "table_name string, expected bigint, loaded bigint, ok boolean")


def warehouse_sql(spark: SparkSession, warehouse_root: str, query: str,
                  args: dict | None = None) -> DataFrame:
    """Run SQL with bound named parameters over the loaded star schema.

    Every table written by ``load_star_schema`` under ``warehouse_root`` is
    registered as a temporary view under its own name.  Parameters
    (``:name`` markers) are bound by Spark as literals, never formatted
    into the query text.
    """
    for name in PRIMARY_KEYS:
        spark.read.parquet(f"{warehouse_root}/{name}").createOrReplaceTempView(name)
    return spark.sql(query, args=args)

"""Data-quality checks: profiles, domains, set differences, key violations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from navlytics.operators.joins import join_dimension


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """One row per column: position, type, table row count and missing count.

    A single aggregate counts every column's nulls (NaN counts as missing
    in floating-point columns) in one scan of the table.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        missing = c.isNull()
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(f"_n{i}"))
    counts = df.agg(*aggs)
    cells = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_n{i}").alias("nulls"))
        for i, f in enumerate(df.schema.fields)])
    return counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                         F.inline(cells)).select(
        "table_name", "column_name", "position", "data_type", "rows", "nulls")


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName,
                  [profile_table(name, df) for name, df in tables.items()])


def distinct_domains(funds: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct non-null values of each column, the domain size and row counts."""
    stacked = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                        for c in columns])
    pairs = funds.select(F.inline(stacked)).filter(F.col("value").isNotNull())
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_funds"))
    from pyspark.sql import Window
    size = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    return counts.withColumn("n_distinct", size).select(
        "column_name", "value", "n_distinct", "n_funds")


def funds_missing_nav(funds: DataFrame, raw_nav: DataFrame) -> DataFrame:
    """Master codes with no raw NAV row at all, with the sizes of both code sets."""
    master = funds.filter(F.col("amfi_code").isNotNull())
    nav_codes = raw_nav.select("amfi_code").distinct()
    missing = (master.select("amfi_code", "scheme_name")
               .join(nav_codes, "amfi_code", "left_anti")
               .groupBy("amfi_code").agg(F.first("scheme_name").alias("scheme_name")))
    return missing.select(
        "amfi_code", "scheme_name",
        master.agg(F.countDistinct("amfi_code")).scalar().alias("master_codes"),
        nav_codes.agg(F.count("amfi_code")).scalar().alias("nav_codes"))


def foreign_key_orphans(facts: dict[str, DataFrame], dim: DataFrame,
                        key: str = "amfi_code") -> DataFrame:
    """Per fact table, keys absent from the dimension and their row counts.

    Each fact is reduced to (key, rows) before the anti join, so the join
    sees one row per key.
    """
    keys = dim.select(key).distinct()
    parts = []
    for name, fact in facts.items():
        counted = (fact.filter(F.col(key).isNotNull()).groupBy(key)
                   .agg(F.count(F.lit(1)).alias("n")))
        parts.append(counted.join(keys, key, "left_anti")
                     .select(F.lit(name).alias("fact_table"), key, "n"))
    return reduce(DataFrame.unionByName, parts)


def primary_key_violations(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts.

    Sixty-four neighbouring values of a date or whole-number key form a group, and one bit
    each tells which of them occur.  A group with more rows than bits may repeat a key; only
    the rows of such groups are counted key by key, so a table with sound keys shuffles a
    row per group instead of one per key.  Groups that share a hash only add rows to count.
    """
    kinds = {k: df.schema[k].dataType for k in keys}
    near = [k for k, kind in kinds.items() if isinstance(kind, (T.DateType, T.IntegralType))]
    if near:
        number = F.unix_date(near[-1]) if isinstance(kinds[near[-1]], T.DateType) else F.col(near[-1]).cast("long")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int"))
        group = F.xxhash64(*(k for k in keys if k != near[-1]), F.shiftright(number, 6))
        df = df.select(*keys, group.alias("_group"))
        present = F.coalesce(F.bit_count(F.bit_or(bit)), F.lit(0))  # a null has no bit
        crowded = df.groupBy("_group").agg(F.count(F.lit(1)).alias("_rows"), present.alias("_present"))
        df = join_dimension(df, crowded.filter("_rows > _present").select("_group"), "_group", "left_semi")
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
            .filter(F.col("n") > 1))

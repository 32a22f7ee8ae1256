"""Table profiles and value counts, each a single aggregate per table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_UNCOUNTABLE = (T.MapType, T.ArrayType, T.BinaryType, T.StructType)


def profile_table(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, nulls (NaN is not NULL), distinct non-NULL values
    (NULL for map, list and binary columns) and duplicates = rows minus distinct
    values of the first column."""
    fields = df.schema.fields
    first = fields[0].name
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_distinct(F.col(first)).alias("_first")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        if not isinstance(f.dataType, _UNCOUNTABLE):
            aggs.append(F.count_distinct(F.col(f.name)).alias(f"_d{i}"))
    row = df.agg(*aggs)
    entries = []
    for i, f in enumerate(fields):
        distinct = (
            F.lit(None).cast("long") if isinstance(f.dataType, _UNCOUNTABLE) else F.col(f"_d{i}").cast("long")
        )
        entries.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"_n{i}").cast("long").alias("nulls"),
                distinct.alias("distinct"),
            )
        )
    return row.select(
        F.lit(table_name).alias("table_name"),
        F.col("_rows").cast("long").alias("rows"),
        (F.col("_rows") - F.col("_first")).cast("long").alias("duplicates"),
        F.explode(F.array(*entries)).alias("e"),
    ).select("table_name", "e.column_name", "rows", "e.nulls", "e.distinct", "duplicates")


def value_counts(df: DataFrame, columns: list[str], name_prefix: str = "") -> DataFrame:
    """Count and share of each non-NULL value (as text) per column."""
    long = df.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(name_prefix + c).alias("column_name"), F.col(c).cast("string").alias("value"))
                  for c in columns]
            )
        ).alias("s")
    ).select("s.*").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))
    totals = counts.groupBy("column_name").agg(F.sum("count").alias("_total"))
    return counts.join(totals, "column_name").select(
        "column_name", "value", F.col("count").cast("long"), (F.col("count") / F.col("_total")).alias("share")
    )

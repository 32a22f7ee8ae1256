"""Numeric and categorical features fitted on train rows and applied to all rows.

Fitted state is tiny (a mean and deviation per column, a category list) and is
computed with one aggregate over the train rows, then applied with column
arithmetic; nothing row-sized leaves the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlens.operators.ranking import group_rank


def category_codes(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-NULL values -> 0..n-1 (code point order).

    The distinct values are numbered with ``group_rank`` over a range partitioning,
    so a column with many values is not funnelled through one task.
    """
    values = df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull()).distinct()
    ranked = group_rank(values.withColumn("_b", F.col("value").cast("binary")), [], ["_b"], out="_code")
    return ranked.select(
        F.lit(column).alias("column_name"), "value", (F.col("_code") - 1).cast("int").alias("code")
    )


def fit_standard(train: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """Train mean and population standard deviation per column."""
    row = train.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(columns)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(columns)],
    ).first()
    return {c: (row[f"m_{i}"], row[f"s_{i}"]) for i, c in enumerate(columns)}


def apply_standard(df: DataFrame, stats: dict[str, tuple[float, float]], suffix: str = "") -> DataFrame:
    """(x - mean) / std; a constant column (std 0) gives 0."""
    for c, (m, s) in stats.items():
        scaled = F.when(F.lit(s or 0.0) == 0, F.lit(0.0)).otherwise((F.col(c) - F.lit(m)) / F.lit(s or 1.0))
        df = df.withColumn(c + suffix, F.when(F.col(c).isNotNull(), scaled))
    return df


def fit_log_shift(train: DataFrame, columns: list[str]) -> dict[str, float]:
    """Shift per column: 1 - min when the train minimum is negative, else 0."""
    row = train.agg(*[F.min(c).alias(f"m_{i}") for i, c in enumerate(columns)]).first()
    return {c: (1 - row[f"m_{i}"]) if row[f"m_{i}"] is not None and row[f"m_{i}"] < 0 else 0.0
            for i, c in enumerate(columns)}


def apply_log(df: DataFrame, shifts: dict[str, float]) -> DataFrame:
    """ln(1 + x + shift); values still at or below -1 after the shift give NULL."""
    for c, shift in shifts.items():
        x = F.col(c) + F.lit(shift)
        df = df.withColumn(c, F.when(x > -1, F.log1p(x)))
    return df


def fit_impute(train: DataFrame, numeric: list[str], categorical: list[str]) -> dict[str, object]:
    """Train mean per numeric column (NaN ignored); most frequent value per
    categorical column, smallest on ties."""
    fills: dict[str, object] = {}
    if numeric:
        row = train.agg(
            *[F.avg(F.when(~F.isnan(F.col(c).cast("double")), F.col(c))).alias(f"m_{i}") for i, c in enumerate(numeric)]
        ).first()
        fills.update({c: row[f"m_{i}"] for i, c in enumerate(numeric)})
    for c in categorical:
        top = (
            train.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
            .orderBy(F.col("_n").desc(), F.col(c).asc()).limit(1).collect()
        )
        fills[c] = top[0][0] if top else None
    return fills


def apply_impute(df: DataFrame, fills: dict[str, object], numeric: list[str]) -> DataFrame:
    for c, v in fills.items():
        if c in numeric:
            x = F.col(c).cast("double")
            df = df.withColumn(c, F.when(x.isNull() | F.isnan(x), F.lit(v)).otherwise(x))
        else:
            df = df.withColumn(c, F.coalesce(F.col(c), F.lit(v)))
    return df


def fit_categories(train: DataFrame, column: str, include_null: bool = True) -> list:
    """Sorted train categories of a column (NULL first when kept as a category)."""
    vals = [r[0] for r in train.select(column).distinct().collect()]
    known = sorted(v for v in vals if v is not None)
    return ([None] if include_null and any(v is None for v in vals) else []) + known


def one_hot_columns(column: str, categories: list) -> list:
    """Indicator expressions, one per train category; unseen values give all zeros."""
    out = []
    for v in categories:
        hit = F.col(column).isNull() if v is None else (F.col(column) == F.lit(v))
        out.append(F.when(hit, 1).otherwise(0).cast("int"))
    return out

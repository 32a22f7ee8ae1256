"""Broadcast joins only behind a size check.

Two kinds of small join sides occur in the jobs:

- tables whose plan has a size the optimizer can estimate well (a fixed lookup file
  such as ZIP incomes or the dish class list, a vocabulary cut with ``limit``):
  ``broadcast_if_small`` reads the optimizer's size estimate and adds the broadcast
  hint only below a byte limit; above it the join stays a shuffled join, and
  adaptive execution can still switch to a broadcast once real sizes are known;
- aggregates with one row per class, per bucket or per partition, whose size is
  bounded by the number of classes but whose plan estimate is the size of the input:
  ``bounded_table`` computes them once, refuses more than ``max_rows`` rows and
  broadcasts the rows as a local table, so the broadcast size is checked, never
  assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest estimated plan size that is broadcast without a run-time check.
DEFAULT_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df`` in bytes, or None when unavailable."""
    try:
        size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(size if isinstance(size, int) else size.toString())
    except Exception:
        return None


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_MAX_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when its estimated size is at most ``max_bytes``."""
    size = estimated_bytes(df)
    if size is not None and size <= max_bytes:
        return F.broadcast(df)
    return df


def bounded_table(df: DataFrame, max_rows: int, what: str = "table") -> DataFrame:
    """Materialise a small aggregate (at most ``max_rows`` rows) as a broadcast local table.

    Raises ValueError when ``df`` has more rows than the bound, instead of shipping
    an unbounded table to every executor.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what} has more than {max_rows} rows; it cannot be broadcast")
    return F.broadcast(df.sparkSession.createDataFrame(rows, df.schema))

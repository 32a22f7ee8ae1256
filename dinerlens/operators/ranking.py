"""Exact ranks inside groups that may be huge.

``row_number().over(Window.partitionBy(g))`` sends a whole group to one task, which
fails when one business or one class holds a third of all rows. ``group_rank``
range-partitions by (group, order) instead, so a hot group spans many tasks, ranks
locally, and adds the row counts of the group's earlier partitions (a table with one
row per group and partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_rank(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    out: str = "rank",
    partitions: int | None = None,
    narrow: DataFrame | None = None,
) -> DataFrame:
    """Add ``out`` = 1-based row number within ``keys`` by ``order``.

    ``order`` names columns forming a total
    order within a group (end it with a unique id). Only the key and order columns
    are ranged and ranked; the narrow ranged table is checkpointed to the shared
    folder together with its partition ids, so the local ranks and the partition
    offsets are computed from one materialised range partitioning (a range
    shuffle samples its input, and two executions could draw different bounds).
    The ranks are then joined back on the key and order columns. ``narrow`` may hold
    these columns of the same rows, to spare computing a costly ``df`` for them.
    """
    from dinerlens.sources.storage import checkpoint_table

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    names = list(order)
    cols = list(dict.fromkeys([*keys, *names]))
    narrow = (df if narrow is None else narrow).select(*cols)
    ranged = checkpoint_table(
        narrow.repartitionByRange(n, *[F.col(c) for c in keys], *[F.col(c) for c in names]).withColumn(
            "_part", F.spark_partition_id()
        )
    )
    # The window and offsets tolerate NULL keys (grouping treats NULLs as equal);
    # the join back uses null-safe equality for the same reason.
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*[F.col(c) for c in names]))
    )
    counts = ranged.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    offsets = offsets.select(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(keys)], F.col("_part").alias("_at"), "_offset")
    same = [F.col(c).eqNullSafe(F.col(f"_o{i}")) for i, c in enumerate(keys)]
    ranks = local.join(offsets, [*same, F.col("_part") == F.col("_at")], "inner").select(
        *[F.col(c).alias(f"_k{i}") for i, c in enumerate(cols)],
        (F.col("_local") + F.col("_offset")).cast("long").alias(out),
    )
    cond = [df[c].eqNullSafe(ranks[f"_k{i}"]) for i, c in enumerate(cols)]
    return df.join(ranks, cond, "inner").drop(*[f"_k{i}" for i in range(len(cols))])


def top_k_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int, out: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group.

    ``row_number() <= k`` is planned with a partial group limit before the shuffle,
    so each map task sends at most k rows per group and hot groups stay cheap.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= k).withColumn(out, F.col(out).cast("int"))

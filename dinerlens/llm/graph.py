"""Connected components of a table of links, as joins and grouped minima."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinerlens.sources.storage import checkpoint_table


def _towards_minimum(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest of them.

    ``smaller_only`` keeps the neighbours below the node (and the node itself), else those
    above it. Alternating the two leaves every node linked to the minimum of its component.
    """
    both = links if smaller_only else links.union(links.select("low", "high"))
    lowest = both.groupBy("high").agg(F.min("low").alias("least"))
    lowest = lowest.withColumn("least", F.least("least", "high"))
    moved = both.join(lowest, "high")
    if smaller_only:
        moved = moved.select(F.col("low").alias("node"), "least").union(lowest.select("high", "least"))
    else:
        moved = moved.where("low > high").select(F.col("low").alias("node"), "least")
    return moved.where("node > least").select(F.col("node").alias("high"), F.col("least").alias("low")).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def component_labels(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) of every node that has a link; component is its smallest node.

    Self links and NULL ends are ignored. Only links move between executors, and each
    round is written to the checkpoint folder, so a lost executor repeats one round.
    """
    low, high = F.least(left, right), F.greatest(left, right)
    known = F.col(left).isNotNull() & F.col(right).isNotNull()
    now = links.where(known).select(high.alias("high"), low.alias("low")).where("high > low").distinct()
    now = checkpoint_table(now)
    before = _fingerprint(now)
    while before[0]:
        now = checkpoint_table(_towards_minimum(_towards_minimum(now, smaller_only=False), smaller_only=True))
        after = _fingerprint(now)
        if after == before:
            break
        before = after
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        now.select("low", "low").distinct()
    )

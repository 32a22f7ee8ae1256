"""Stable shards for documents from a weighted hash tree of regions, racks and shards.

A document descends the tree: at each level every child draws a number from a hash of the
document's id and the child's name, scaled by the child's weight, and the smallest draw wins.
The chance of a child is its share of the weight. Changing the weights inside one subtree
changes no draw elsewhere, so only documents of the levels whose weights changed can move,
and a new child only takes documents, never shifts them between the others.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dinerlens.llm.tables import read_table
from dinerlens.sources.storage import checkpoint_table

ROW_BYTES = 16


@dataclass(frozen=True)
class Tree:
    """Weights of shards: ``regions[region][rack][shard]``. Shards are numbered in this order."""

    regions: tuple[tuple[tuple[float, ...], ...], ...]

    @classmethod
    def even(cls, regions: int, racks: int, shards: int) -> Tree:
        return cls((((1.0,) * shards,) * racks,) * regions)

    def with_shard(self, weight: float = 1.0) -> Tree:
        """The tree with one more shard, in a region of its own: it takes rows only into itself."""
        return Tree((*self.regions, ((weight,),)))


def _draw(doc_id: Column, *name: int) -> Column:
    """An exponential draw that depends only on the document and the node's name."""
    uniform = (F.shiftrightunsigned(F.xxhash64(doc_id, *(F.lit(n) for n in name)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return -F.log(uniform)


def _descend(doc_id: Column, name: tuple[int, ...], weights: list[float]) -> Column:
    """Number of the child with the smallest draw for its weight; children of no weight never win."""
    draws = [
        F.struct((_draw(doc_id, *name, child) / weight).alias("draw"), F.lit(child).alias("child"))
        for child, weight in enumerate(weights)
        if weight > 0
    ]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["child"]


def _choose(number: Column, results: list[Column]) -> Column:
    """The result at ``number``; only that one is computed."""
    chosen = F.when(number == 0, results[0])
    for place, result in enumerate(results[1:], 1):
        chosen = chosen.when(number == place, result)
    return chosen


def assign_shards(docs: DataFrame, tree: Tree, name: str = "shard") -> DataFrame:
    """``docs`` (any columns, among them doc_id) with the shard of each row added as ``name``.

    The id and the tree decide alone: rows with equal ids share a shard, and rows without
    an id share one too.
    """
    doc_id, numbers = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)).cast("long")), count()
    totals = [[sum(rack) for rack in region] for region in tree.regions]
    first = [[[next(numbers) for _ in rack][0] for rack in region] for region in tree.regions]
    region, rack = F.col("_region"), F.col("_rack")
    racks = [_descend(doc_id, (1, r), totals[r]) for r in range(len(totals))]
    shards = [
        _choose(rack, [F.lit(first[r][k]) + _descend(doc_id, (2, r, k), list(w)) for k, w in enumerate(weights)])
        for r, weights in enumerate(tree.regions)
    ]
    placed = docs.withColumn("_region", _descend(doc_id, (0,), [sum(t) for t in totals]))
    placed = placed.withColumn("_rack", _choose(region, racks))
    return placed.withColumn(name, _choose(region, shards).cast("int")).drop("_region", "_rack")


def number_slots(rows: DataFrame, order: list[str], pieces: int) -> DataFrame:
    """Number the rows of each shard from 0 without a gap, as column slot.

    A shard is cut into ``pieces`` by a hash of the id, each numbered alone after the rows of
    the pieces before it, so no task sorts a whole shard.
    """
    cut = rows.withColumn("_piece", F.pmod(F.xxhash64(*order), F.lit(pieces)))
    sizes = cut.groupBy("shard", "_piece").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("shard", "_piece", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("shard", "_piece").orderBy(*order))
    return (
        cut.withColumn("_place", place)
        .join(sizes, ["shard", "_piece"])
        .withColumn("slot", (F.col("_before") + F.col("_place") - 1).cast("long"))
        .drop("_piece", "_place", "_before")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Put all documents into 40 shards of 5 regions with 2 racks of 4 shards each.

    doc_id, size (bytes of the text and 16 more), text_crc32, law (``key``: the id and the
    number of shards decide), shard, slot (from 0 in each shard) and grown_shard (the shard
    if there were one more). A NULL text has no bytes. Repeated rows share a shard and have
    slots of their own.
    """
    tree = Tree.even(5, 2, 4)
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    rows = assign_shards(assign_shards(rows, tree), tree.with_shard(), "grown_shard")
    rows = checkpoint_table(rows)
    pieces = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // 8)
    return number_slots(rows, ["doc_id", "text_crc32", "size"], pieces).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )

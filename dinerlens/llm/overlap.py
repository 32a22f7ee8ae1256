"""Documents that share most of their word n-grams, found by a blocked sparse matrix product.

The document by n-gram incidence matrix is never multiplied as a whole:

1. Exact copies of an n-gram set count as one row of the matrix.
2. Two sets with Jaccard similarity of at least t share an n-gram among the first
   ``size - ceil(t * size) + 1`` of each, in any order that is the same for all documents.
   The order used puts n-grams that many documents hold last, so that common passages
   rarely pair documents. One shuffle of packed n-grams counts how many documents hold each.
3. Documents connected through such n-grams form a group. A group's rows are cut into
   blocks of bounded weight, and each pair of blocks is one task: it adds up overlap
   counts over blocks of columns and keeps pairs above the bound that both sizes give.

Every pair of different sets is compared at most once and every link is found. A task
returns the links of a document as one row (how many, and one document to reach the rest),
so results stay linear in the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dinerlens.llm.graph import component_labels
from dinerlens.llm.tables import read_table
from dinerlens.llm.words import find_words, mix, shingle_sets, text_slices
from dinerlens.sources.storage import checkpoint_table

# Documents a task packs together, and documents whose n-grams make up a part, about.
BATCH_ROWS = 10_000
PART_DOCUMENTS = 4000
DEALT = "batch long, part long, tokens binary, holders binary, held binary, facts array<array<long>>"
DEALT_NAMES = ["batch", "part", "tokens", "holders", "held", "facts"]
LEADING_NAMES = ["size", "key", "check", "leading"]
# Weight of a block of rows: n-grams, each document counting at least ROW_WEIGHT.
BLOCK_WEIGHT = 400_000
SMALL_GROUP_WEIGHT = 60_000
ROW_WEIGHT = 250
# Matrix columns multiplied at once.
COLUMNS = 2048


def _batch_sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray]]:
    for first, _, data, offsets in text_slices(batch.column("text")):
        for row, grams in enumerate(shingle_sets(find_words(data, offsets), words), first):
            yield row, grams


def _held_grams(docs: DataFrame, words: int, parts: int) -> DataFrame:
    """The n-gram sets of each batch of documents, dealt to ``parts`` by n-gram.

    A row has the n-grams of one batch in one part (32 bits each) and the documents that hold
    them (16 bits each). One more row per batch has the facts of the documents themselves.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(first, BATCH_ROWS)
                sets = [grams for _, grams in _batch_sets(batch, words)]
                sizes = np.array([len(s) for s in sets], np.int64)
                sums = [[int(f(s).sum().view(np.int64)) if len(s) else 0 for s in sets] for f in (np.asarray, mix)]
                grams = np.concatenate(sets)
                part = (grams % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                ends = np.searchsorted(part[order], np.arange(parts + 1))
                tokens = (grams[order] >> np.uint64(32)).astype(np.uint32)
                holders = np.repeat(np.arange(len(sets), dtype=np.uint16), sizes)[order]
                some = np.flatnonzero(np.diff(ends)).tolist()
                cut = lambda x: [b"", *(x[ends[i] : ends[i + 1]].tobytes() for i in some)]
                facts = [batch.column("doc_id").to_pylist(), sizes.tolist(), *sums]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number] * (len(some) + 1), pa.int64()),
                        pa.array([number % parts, *some], pa.int64()),
                        pa.array(cut(tokens), pa.binary()),
                        pa.array(cut(holders), pa.binary()),
                        pa.array([b""] * (len(some) + 1), pa.binary()),
                        pa.array([facts] + [None] * len(some), pa.list_(pa.list_(pa.int64()))),
                    ],
                    names=DEALT_NAMES,
                )
                number += 1

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(deal, DEALT)


def _shared_grams(part: pa.Table) -> pa.Table:
    """Keep the n-grams that several documents hold, and add how many do."""
    tokens = [np.frombuffer(x, np.uint32) for x in part.column("tokens").to_pylist()]
    _, place, held = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
    held = held[place].astype(np.uint32)
    rows, first = [], 0
    for own, holders in zip(tokens, part.column("holders").to_pylist(), strict=True):
        count = held[first : first + len(own)]
        first += len(own)
        kept = count > 1
        rows.append((own[kept].tobytes(), np.frombuffer(holders, np.uint16)[kept].tobytes(), count[kept].tobytes()))
    columns = [pa.array(c, pa.binary()) for c in zip(*rows, strict=True)]
    return pa.table([part.column("batch"), part.column("part"), *columns, part.column("facts")], names=DEALT_NAMES)


def _lead(percent: int):
    def lead(batch: pa.Table) -> pa.Table:
        tokens, holders, held, facts = [], [], [], None
        for row in batch.to_pylist():
            if row["facts"]:
                facts = row["facts"]
            else:
                tokens.append(np.frombuffer(row["tokens"], np.uint32) + (np.int64(row["part"]) << 32))
                holders.append(np.frombuffer(row["holders"], np.uint16))
                held.append(np.frombuffer(row["held"], np.uint32))
        tokens, holders, held = (np.concatenate([np.zeros(0, np.int64), *x]).astype(np.int64)
                                 for x in (tokens, holders, held))
        order = np.lexsort((tokens, held, holders))
        tokens, ends = tokens[order], np.searchsorted(holders[order], np.arange(len(facts[0]) + 1))
        sizes = np.array(facts[1], np.int64)
        # N-grams that no other document holds come first and pair with nothing.
        leading = sizes - -(-percent * sizes // 100) + 1 - (sizes - np.diff(ends))
        leads = [tokens[a : min(a + n, b)] for a, b, n in zip(ends[:-1], ends[1:], np.maximum(leading, 0), strict=True)]
        cuts = np.cumsum([0, *map(len, leads)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(np.concatenate([np.zeros(0, np.int64), *leads])))
        return pa.table([*(pa.array(f, pa.int64()) for f in facts), lists], names=["doc_id", *LEADING_NAMES])

    return lead


def _leading_grams(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, set size, two hashes of the set, and the n-grams that candidates must share."""
    parts = max(64, docs.count() // PART_DOCUMENTS)
    shared = _held_grams(docs, words, parts).groupBy("part").applyInArrow(_shared_grams, DEALT)
    schema = "doc_id long, size long, key long, check long, leading array<long>"
    return shared.groupBy("batch").applyInArrow(_lead(percent), schema)


def linked_rows(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links between two blocks of n-gram sets (or inside one): pairs of row numbers.

    Overlap counts of all row pairs add up over blocks of columns. Rows are in order of
    size, and bands of rows whose sizes alone rule a link out aren't multiplied.
    """
    sets = left if right is None else left + right
    sizes = np.array([len(s) for s in sets], np.int64)
    rows = np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    rows, column = rows[shared], (np.cumsum(held > 1) - 1)[column[shared]]
    by_column = np.argsort(column, kind="stable")
    rows, column = rows[by_column], column[by_column]
    order = [np.argsort(sizes[part], kind="stable") + part.start for part in _parts(len(left), len(sets), right)]
    place = np.empty(len(sets), np.int64)
    for rank in order:
        place[rank] = np.arange(len(rank)) + (0 if rank is order[0] else len(left))
    rows = place[rows]
    a_sizes, b_sizes = sizes[order[0]], sizes[order[-1]]
    shift = 0 if right is None else len(left)
    overlap = np.zeros((len(a_sizes), len(b_sizes)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        span = slice(*np.searchsorted(column, (first, first + COLUMNS)))
        block = np.zeros((len(sets), COLUMNS), np.float32)
        block[rows[span], column[span] - first] = 1
        for top in range(0, len(a_sizes), 256):
            band = a_sizes[top : top + 256]
            near = slice(
                np.searchsorted(b_sizes, band[0] * percent / 100 - 1),
                np.searchsorted(b_sizes, band[-1] * 100 / percent + 1, side="right"),
            )
            overlap[top : top + 256, near] += (
                block[top : top + len(band)] @ block[shift + near.start : shift + near.stop].T
            )
    total = a_sizes[:, None] + b_sizes[None, :]
    found = (100 + percent) * overlap.astype(np.int64) >= percent * total
    if right is None:
        found = np.triu(found, 1)
    a, b = np.nonzero(found & (total > 0))
    return list(zip(order[0][a].tolist(), order[-1][b].tolist(), strict=True))


def _parts(left: int, total: int, right: list | None) -> list[range]:
    return [range(left)] if right is None else [range(left), range(left, total)]


def _block_links(percent: int):
    def links(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(g, np.uint64) for g in group["grams"]]
        ids = group["doc_id"].to_numpy()
        side = group["right"].to_numpy(bool)
        a, b = np.flatnonzero(~side), np.flatnonzero(side)
        if not len(a) or side.any() != group["crossed"].iloc[0]:
            return pd.DataFrame({"doc_id": [], "other": [], "links": []}).astype("int64")
        pairs = linked_rows([sets[i] for i in a], [sets[i] for i in b] if len(b) else None, percent)
        ids = ids[np.concatenate([a, b])]
        root = list(range(len(ids)))

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = root[root[x]]
                x = root[x]
            return x

        for x, y in pairs:
            root[find(x)] = find(y)
        ends = np.array(pairs, np.int64).reshape(-1, 2)
        found, number = np.unique(ends, return_counts=True)
        return pd.DataFrame(
            {"doc_id": ids[found], "other": ids[[find(x) for x in found.tolist()]], "links": number}
        ).astype("int64")

    return links


def _group_blocks(members: DataFrame) -> DataFrame:
    """Deal the documents of each candidate group to blocks: doc_id, block, blocks, bin.

    A heavy group has ``blocks`` > 1; light groups share a bin with others.
    """
    weight = F.greatest("size", F.lit(ROW_WEIGHT))
    groups = members.groupBy("component").agg(F.sum(weight).alias("weight"))
    bins = max(1, int((groups.agg(F.sum("weight")).first()[0] or 0) // SMALL_GROUP_WEIGHT))
    blocks = F.ceil(F.col("weight") / BLOCK_WEIGHT).cast("int")
    light = F.col("weight") <= SMALL_GROUP_WEIGHT
    return members.join(groups, "component").select(
        "doc_id",
        F.when(light, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(F.col("component")).alias("bin"),
        light.alias("light"),
        F.when(light, 1).otherwise(blocks).alias("blocks"),
        F.when(light, 0).otherwise(F.pmod(F.xxhash64("doc_id"), blocks)).cast("int").alias("block"),
    )


def overlap_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose distinct ``words``-word shingles overlap by ``percent`` of their union.

    Returns one row per row of ``docs`` (doc_id, text; other columns are ignored): doc_id,
    n_shingles, component_id (the smallest doc_id reachable through links, itself
    included) and n_links (different shingle sets linked with its own).

    Words are runs of non-space characters with A-Z in lower case. A text with fewer words
    is one shingle; a NULL, empty or blank text has no shingle and links with nothing.
    Repeated rows share their links, as do rows with equal ids. A row without an id keeps
    its n_shingles, and links with nothing.
    """
    leading = checkpoint_table(_leading_grams(docs, words, percent))
    known = leading.where("doc_id is not null and size > 0")
    sets = known.groupBy("key", "check").agg(F.min("doc_id").alias("doc_id"))
    alone = known.join(sets, ["key", "check", "doc_id"], "left_semi")
    grams = alone.select("doc_id", F.explode("leading").alias("gram"))
    shared = grams.groupBy("gram").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last"))
    candidates = grams.join(shared.where("hub < last").select("gram", "hub"), "gram").select("doc_id", "hub").distinct()
    members = component_labels(candidates, "doc_id", "hub").withColumnRenamed("node", "doc_id")
    sized = members.join(alone.groupBy("doc_id").agg(F.max("size").alias("size")), "doc_id")
    blocks = checkpoint_table(_group_blocks(sized))

    def as_binary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = pa.array([g.tobytes() for _, g in _batch_sets(batch, words)], pa.binary())
            kept = [name for name in batch.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), grams], names=[*kept, "grams"])

    text = docs.select(F.col("doc_id").cast("long"), "text").join(blocks, "doc_id")
    schema = "doc_id long, bin long, light boolean, blocks int, block int, grams binary"
    rows = text.select("doc_id", "bin", "light", "blocks", "block", "text").mapInArrow(as_binary, schema)
    # Every pair of blocks meets once: a row goes to the pairs that its block is part of.
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    rows = rows.select(
        "bin", "light", "doc_id", "grams",
        F.least("block", "with").alias("first"),
        F.greatest("block", "with").alias("second"),
        (F.col("block") > F.col("with")).alias("right"),
        (F.col("block") != F.col("with")).alias("crossed"),
    )
    found = checkpoint_table(
        rows.groupBy("bin", "light", "first", "second")
        .applyInPandas(_block_links(percent), "doc_id long, other long, links long")
    )
    component = component_labels(found, "doc_id", "other").withColumnRenamed("node", "doc_id")
    links = found.groupBy("doc_id").agg(F.sum("links").alias("links"))
    # Sets known by their smallest document; copies of a set find its result through the set.
    result = sets.join(component, "doc_id", "left").join(links, "doc_id", "left")
    result = result.select("key", "check", F.coalesce("component", "doc_id").alias("component"), "links")
    return leading.drop("leading").join(result, ["key", "check"], "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("doc_id"))
        .when(F.col("doc_id").isNotNull(), F.col("component"))
        .alias("component_id"),
        F.when(F.col("size") == 0, 0).otherwise(F.coalesce("links", F.lit(0))).cast("long").alias("n_links"),
    )


def keep_one_per_group(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text and any others) with one document of each group of near copies.

    The document with the smallest id stays; of rows repeated under one id the one with the
    first text stays. Rows without an id all stay.
    """
    groups = overlap_groups(docs, words, percent).where("doc_id = component_id")
    # A name that no column of the documents has.
    rows = "_rows" + "_" * max(map(len, docs.columns))
    first = checkpoint_table(groups.groupBy("doc_id").agg(F.count("*").alias(rows)))
    kept = docs.join(first, "doc_id")
    if not first.where(F.col(rows) > 1).isEmpty():
        order = Window.partitionBy("doc_id").orderBy("text")
        repeated = kept.where(F.col(rows) > 1).withColumn(rows, F.row_number().over(order))
        kept = kept.where(F.col(rows) == 1).union(repeated.where(F.col(rows) == 1))
    return kept.select(*docs.columns).union(docs.where("doc_id is null"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose distinct 4-word shingles overlap by at least 85% of their union."""
    return overlap_groups(read_table(spark, root, "documents"), words=4, percent=85)

"""Benchmark passages inside documents, found by SimHash fingerprints of item-sized windows.

Each benchmark item has a 128-bit SimHash of its weighted 5-word shingles. Documents are
fingerprinted in windows of the items' lengths. The 128 bits are cut into 16 blocks of 8:
two fingerprints within ``RADIUS`` = 31 bits differ by at most one bit in some block, so
the items listed under a window's 16 block values hold every item within that distance.
An exact weighted-shingle similarity then decides.

A window that holds no shingle of any item has similarity 0 with all of them, so it is never
fingerprinted; one byte-table lookup per shingle finds the few places that need it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlens.llm.tables import read_table
from dinerlens.llm.words import ALPHANUMERIC, find_words, mix, run_hashes, text_slices

BITS, BLOCK_BITS = 128, 8
RADIUS = 31
# Benchmark items compared in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 4000
# A shingle counts less where more than one item in so many holds it.
FEW = 1000
# Start words of one text that are fingerprinted at once.
WINDOWS_AT_ONCE = 8192
_FLAGS = 1 << 21
_ONES = np.array([bin(i).count("1") for i in range(256)], np.uint8)
FOUND = "doc_id long, item_id long, first_word long, n_words long, similarity double, distance int"


def _bit_signs(grams: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of the ``BITS`` bits of each shingle."""
    halves = np.stack([grams, mix(grams + np.uint64(1))], axis=1)
    return np.unpackbits(halves.view(np.uint8), axis=1).astype(np.float32) * 2 - 1


def fingerprints(sums: np.ndarray) -> np.ndarray:
    """SimHash bytes of signed weight sums, one row each."""
    return np.packbits(sums > 0, axis=1)


def _item_shingles(text: str | None, words: int) -> np.ndarray:
    """Hashes of the shingles of one text in order; none for a shorter text."""
    runs = [run_hashes(find_words(data, offsets, ALPHANUMERIC).hash, words)
            for _, _, data, offsets in text_slices(pa.array([text], pa.string()))]
    return np.concatenate([np.zeros(0, np.uint64), *runs])


class ShingleWeights:
    """Shingles that many items of the whole benchmark hold say less: log(1 + items / holders).

    Holders below one item in ``FEW`` weigh alike, so only the shingles above that are listed.
    """

    def __init__(self, items: int, shingles: np.ndarray, holders: np.ndarray):
        order = np.argsort(shingles)
        self.rare = np.float32(np.log1p(min(max(items, 1), FEW)))
        self.common = shingles[order]
        self.values = np.log1p(np.minimum(items / holders[order], FEW)).astype(np.float32)

    def of(self, grams: np.ndarray) -> np.ndarray:
        weights = np.full(len(grams), self.rare)
        if len(self.common):
            place = np.minimum(np.searchsorted(self.common, grams), len(self.common) - 1)
            held = self.common[place] == grams
            weights[held] = self.values[place[held]]
        return weights


class Items:
    """A bounded set of benchmark items with the block tables of their fingerprints."""

    def __init__(self, items: list[tuple[int, str]], words: int, weights: ShingleWeights):
        self.words, self.weights = words, weights
        held = [(item_id, grams) for item_id, text in items if len(grams := _item_shingles(text, words))]
        self.ids, self.grams = [i for i, _ in held], [g for _, g in held]
        self.known = np.unique(np.concatenate([np.zeros(0, np.uint64), *self.grams]))
        self.flags = np.zeros(_FLAGS, bool)
        self.flags[(self.known % np.uint64(_FLAGS)).astype(np.int64)] = True
        sums = [(_bit_signs(g) * weights.of(g)[:, None]).sum(0) for g in self.grams]
        self.marks = fingerprints(np.array(sums).reshape(-1, BITS))
        # For each window length its items, and whether each is within one bit of a block value.
        spans, values = np.array([len(g) for g in self.grams], np.int64), np.arange(256, dtype=np.uint8)
        self.blocks = {}
        for span in np.unique(spans).tolist():
            own = np.flatnonzero(spans == span)
            near = _ONES[values[None, :, None] ^ self.marks[own].T[:, None, :]] <= 1
            self.blocks[span] = own, near

    def similarity(self, item: int, grams: np.ndarray) -> float:
        """Weighted Jaccard similarity of two bags of shingles."""
        values, place = np.unique(np.concatenate([self.grams[item], grams]), return_inverse=True)
        ours = np.bincount(place[: len(self.grams[item])], minlength=len(values))
        theirs = np.bincount(place[len(self.grams[item]) :], minlength=len(values))
        weight = self.weights.of(values)
        return float((np.minimum(ours, theirs) * weight).sum() / (np.maximum(ours, theirs) * weight).sum())

    def retrieve(self, span: int, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(window, item, bits apart) of all items of one length within ``RADIUS`` bits of the windows."""
        own, near = self.blocks[span]
        listed = np.zeros((len(marks), len(own)), bool)
        for block in range(BITS // BLOCK_BITS):
            listed |= near[block, marks[:, block]]
        window, item = np.nonzero(listed)
        apart = _ONES[marks[window] ^ self.marks[own[item]]].sum(axis=1)
        close = apart <= RADIUS
        return window[close], own[item[close]], apart[close]

    def places(self, grams: np.ndarray, least: float) -> list[tuple[int, int, int, float, int]]:
        """(item, first word, words, similarity, bits apart) of the item passages in one text."""
        hits = np.flatnonzero(self.flags[(grams % np.uint64(_FLAGS)).astype(np.int64)])
        if len(hits):
            place = np.minimum(np.searchsorted(self.known, grams[hits]), len(self.known) - 1)
            hits = hits[self.known[place] == grams[hits]]
        best: dict[int, tuple] = {}
        found = []
        for item, start, apart in self._close_windows(grams, hits, least):
            span = len(self.grams[item])
            if item in best and start >= best[item][1] + span:
                found.append(best.pop(item))
            score = self.similarity(item, grams[start : start + span])
            if score >= least and (item not in best or score > best[item][3]):
                best[item] = (item, start, span + self.words - 1, score, apart)
        return sorted([*found, *best.values()])

    def _close_windows(self, grams: np.ndarray, hits: np.ndarray, least: float) -> Iterator[tuple[int, int, int]]:
        """(item, start, bits apart) of the windows near an item; starts of one item ascend.

        A window and an item share known shingles only, so a window with less than ``least`` of
        its weight in these is similar to no item and needs no fingerprint.
        """
        longest, done = max(self.blocks, default=0), 0
        while len(hits := hits[np.searchsorted(hits, done) :]):
            low = max(done, int(hits[0]) - longest + 1)
            gaps = np.flatnonzero(np.diff(hits) > longest)
            done = min(low + WINDOWS_AT_ONCE, int(hits[gaps[0] if len(gaps) else -1]) + 1)
            size = done - low
            region = grams[low : done + longest]
            weights = self.weights.of(region).astype(np.float64)
            total, known = np.zeros((2, len(region) + 1))
            np.cumsum(weights, out=total[1:])
            near = hits[: np.searchsorted(hits, low + len(region))] - low
            known[near + 1] = weights[near]
            np.cumsum(known, out=known)
            # A text shorter than the item is one window.
            starts = {span: np.arange(min(size, max(low == 0, len(grams) - span + 1 - low))) for span in self.blocks}
            for span, every in starts.items():
                end = np.minimum(every + span, len(region))
                held = known[end] - known[every]
                starts[span] = every[(held > 0) & (held >= least * (total[end] - total[every]) - 1e-6)]
            if not any(map(len, starts.values())):
                continue
            sums = np.zeros((len(region) + 1, BITS))
            np.cumsum(_bit_signs(region) * weights[:, None], axis=0, out=sums[1:])
            for span, some in starts.items():
                if len(some):
                    marks = fingerprints(sums[np.minimum(some + span, len(region))] - sums[some])
                    window, item, apart = self.retrieve(span, marks)
                    yield from zip(item.tolist(), (some[window] + low).tolist(), apart.tolist(), strict=True)

    def search(self, texts: pa.Array, least: float) -> Iterator[tuple]:
        """(row, item id, first word, words, similarity, bits apart) of the passages in lower-case texts."""
        for first, _, data, offsets in text_slices(texts):
            words = find_words(data, offsets, ALPHANUMERIC)
            grams = run_hashes(words.hash, self.words)
            flagged = np.flatnonzero(self.flags[(grams % np.uint64(_FLAGS)).astype(np.int64)])
            for doc in np.unique(words.doc[flagged]).tolist():
                a, b = words.bounds[doc], words.bounds[doc + 1] - self.words + 1
                for item, *place in self.places(grams[a : max(a, b)], least):
                    yield first + doc, self.ids[item], *place


def _item_sets(benchmark: DataFrame, words: int) -> Iterator[Items]:
    """The benchmark in sets of about ``ITEMS_PER_PASS`` items, all under the same shingle weights."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text").to_pylist():
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.unique(_item_shingles(text, words)).view(np.int64))], names=["shingle"])

    lowered = benchmark.select(F.col("item_id").cast("long"), F.lower("text").alias("text"))
    items = lowered.where(F.col("text").isNotNull()).distinct()
    total = items.count()
    held = items.select("text").mapInArrow(shingles, "shingle long").groupBy("shingle").count()
    # Every item has few shingles, so those that one item in FEW holds are few as well.
    common = held.where(F.col("count") >= max(2, total / FEW)).toArrow().to_pandas()
    weights = ShingleWeights(total, common["shingle"].to_numpy(np.int64).view(np.uint64), common["count"].to_numpy())
    passes = max(1, -(-total // ITEMS_PER_PASS))
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(passes))
    for number in range(passes):
        rows = items.where(part == number).orderBy("item_id", "text").collect()
        yield Items([tuple(r) for r in rows], words, weights)


def _search(docs: DataFrame, items: Items, least: float) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            rows = [(ids[row], *place) for row, *place in shared.value.search(batch.column("text"), least)]
            yield pa.RecordBatch.from_pandas(
                pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")]),
                pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()),
                           ("n_words", pa.int64()), ("similarity", pa.float64()), ("distance", pa.int32())]),
                preserve_index=False,
            )

    return docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")).mapInArrow(search, FOUND)


def find_passages(docs: DataFrame, benchmark: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that repeat an item of ``benchmark`` (item_id, text).

    Returns doc_id, item_id, first_word (from 0), n_words, similarity and distance (bits
    between the fingerprints). Of overlapping windows on one item the most similar is
    returned; separate repeats of an item in one text each have a row.

    Words are runs of letters, digits and non-ASCII characters, in lower case in every script. Items of
    fewer than ``words`` words hold no shingle and match nothing, as do NULL, empty and
    shorter texts. Repeated documents each have their rows.
    """
    return reduce(DataFrame.union, (_search(docs, items, least) for items in _item_sets(benchmark, words)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 5, least: float = 0.8) -> DataFrame:
    """``docs`` (any columns, among them text) without the rows that repeat a benchmark item.

    Each row is judged by its own text, whatever its id; NULL and empty texts stay.
    """

    def clean(items: Items) -> Column:
        shared = docs.sparkSession.sparkContext.broadcast(items)

        @F.pandas_udf("boolean")
        def is_clean(texts: pd.Series) -> pd.Series:
            kept = np.ones(len(texts), bool)
            kept[[row for row, *_ in shared.value.search(pa.array(texts, pa.string(), from_pandas=True), least)]] = False
            return pd.Series(kept)

        return is_clean(F.lower("text"))

    return reduce(DataFrame.where, map(clean, _item_sets(benchmark, words)), docs)


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every passage of the documents that repeats a benchmark item."""
    return find_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))

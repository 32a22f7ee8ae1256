"""Hard negatives: rows of another label that score just below an anchor's positives.

Each positive of an anchor asks for the best rows inside a window of scores below its own.
Windows overlap, so their upper limits cut the scores into slots that don't. Tasks keep the
best rows of every slot only, and a window's answer is merged from the slots below its upper
limit, best first, down to its lower limit. Anchors are taken in blocks of bounded size; each
block is sent to the tasks, which read every row where it lies, so that no vector is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dinerlens.llm.tables import read_table
from dinerlens.sources.storage import checkpoint_table

# Vector components of one block of anchors, and scores that a task holds at once.
BLOCK_VALUES, HELD_SCORES = 1 << 21, 1 << 21
# Whole numbers up to this are exact as doubles.
EXACT = 1 << 53
NEVER = np.iinfo(np.int64).max

HARD_NEGATIVES_SQL = """
WITH usable AS (
    SELECT vec_id, CASE WHEN vec_id % 7 = 0 THEN (label + 1) % 10 ELSE label END AS label,
           list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND embedding IS NOT NULL
      AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT a.vec_id AS anchor_id, r.vec_id, a.label = r.label AS same,
           list_sum(list_transform(list_zip(a.vector, r.vector), lambda p: p[1] * p[2]))::BIGINT AS score
    FROM usable a JOIN usable r ON a.vec_id % 100 = 0 AND a.vec_id <> r.vec_id
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE same
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
       (row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id))::INT AS rank,
       vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scored USING (anchor_id)
WHERE NOT same AND 100 * score BETWEEN 30 * positive_score AND 90 * positive_score
QUALIFY rank <= 10
"""


class Matrix:
    """Whole-number vectors of equal width whose inner products are exact."""

    def __init__(self, vectors: pa.Array, width: int):
        ends = np.cumsum([0, *(len(v) for v in vectors)]) if vectors.null_count else vectors.offsets.to_numpy()
        values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        sizes = np.diff(ends)
        self.values = np.zeros((len(vectors), width), np.int64)
        rows = np.repeat(np.arange(len(vectors)), sizes)
        places = np.arange(len(values)) - np.repeat(ends[:-1] - ends[0], sizes)
        fits = places < width
        self.values[rows[fits], places[fits]] = values[fits]
        self.largest = int(np.abs(self.values).max(initial=0))
        self.doubles = self.values.astype(np.float64)

    def products(self, part: slice, other: Matrix) -> np.ndarray:
        """Inner products of the rows of ``part`` with all rows of ``other``."""
        if self.largest * other.largest * max(1, self.values.shape[1]) < EXACT:
            return (self.doubles[part] @ other.doubles.T).astype(np.int64)
        return self.values[part] @ other.values.T


class BestRows:
    """The first ``size`` different rows of each list: higher scores first, then smaller ids."""

    def __init__(self, lists: int, size: int):
        self.size = size
        self.list, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))
        # Score that a row needs to enter a list.
        self.least = np.full(lists, -NEVER)

    def add(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        useful = scores >= self.least[lists]
        lists, scores, ids = (
            np.concatenate([old, new[useful]])
            for old, new in ((self.list, lists), (self.score, scores), (self.id, ids))
        )
        order = np.lexsort((ids, -scores, lists))
        lists, scores, ids = lists[order], scores[order], ids[order]
        new = np.ones(len(lists), bool)
        new[1:] = (np.diff(lists) != 0) | (np.diff(scores) != 0) | (np.diff(ids) != 0)
        lists, scores, ids = lists[new], scores[new], ids[new]
        place = np.arange(len(lists)) - np.searchsorted(lists, lists)
        kept = place < self.size
        self.list, self.score, self.id = lists[kept], scores[kept], ids[kept]
        full = place == self.size - 1
        self.least[lists[full]] = scores[full]


class Anchors:
    """A block of anchors: ids, labels and vectors, and once known the score windows of their positives."""

    def __init__(self, rows: pa.Table, width: int):
        rows = rows.combine_chunks()
        self.id = rows.column("anchor_id").to_numpy()
        self.label = rows.column("label").to_numpy()
        self.matrix = Matrix(pa.concat_arrays(rows.column("vector").chunks), width)
        self.width = width
        self.tops = np.zeros((len(self.id), 0), np.int64)
        self.lowest = np.zeros(len(self.id), np.int64)

    def set_windows(self, found: pa.Table, count: int, low: int, high: int) -> None:
        """Upper limits of the windows, highest first, and the lowest of the lower limits."""
        order = np.argsort(self.id)
        anchor = order[np.searchsorted(self.id, found.column("anchor_id").to_numpy(), sorter=order)]
        score = found.column("score").to_numpy()
        self.tops = np.full((len(self.id), count), -NEVER)
        self.tops[anchor, found.column("place").to_numpy() - 1] = high * score // 100
        self.lowest = np.full(len(self.id), NEVER)
        np.minimum.at(self.lowest, anchor, -(-low * score // 100))


def _scan(rows: DataFrame, anchors: Anchors, lists: int, size: int, choose: Callable) -> DataFrame:
    """(anchor_id, slot, score, vec_id): the best ``size`` rows for each of an anchor's ``lists``.

    ``choose(anchors, part, scores, labels, ids, least)`` returns the anchors and rows of useful
    scores and the list each belongs to. Every task sends its own best rows; the first ``size``
    of all tasks are kept.
    """
    known = rows.sparkSession.sparkContext.broadcast(anchors)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = known.value
        best = BestRows(len(anchors.id) * lists, size)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            others = Matrix(batch.column("vector"), anchors.width)
            step = max(1, HELD_SCORES // batch.num_rows)
            for first in range(0, len(anchors.id), step):
                part = slice(first, min(first + step, len(anchors.id)))
                scores = anchors.matrix.products(part, others)
                least = best.least.reshape(-1, lists)[part].min(1)
                anchor, row, slot = choose(anchors, part, scores, labels, ids, least)
                best.add((anchor + first) * lists + slot, scores[anchor, row], ids[row])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchors.id[best.list // lists]), pa.array((best.list % lists).astype(np.int32)),
             pa.array(best.score), pa.array(best.id)],
            names=["anchor_id", "slot", "score", "vec_id"],
        )

    found = rows.mapInArrow(scan, "anchor_id long, slot int, score long, vec_id long")
    place = F.dense_rank().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("place", place).where(F.col("place") <= size).distinct()


def _same_label(anchors, part, scores, labels, ids, least):
    same = (anchors.label[part, None] == labels) & (anchors.id[part, None] != ids) & (scores >= least[:, None])
    anchor, row = np.nonzero(same)
    return anchor, row, np.zeros(len(row), np.int64)


def _other_label(anchors, part, scores, labels, ids, least):
    tops, needed = anchors.tops[part], np.maximum(anchors.lowest[part], least)
    useful = (anchors.label[part, None] != labels) & (scores >= needed[:, None]) & (scores <= tops[:, :1])
    anchor, row = np.nonzero(useful)
    # The slot of a score lies under the last upper limit that isn't below it.
    return anchor, row, (tops[anchor] >= scores[anchor, row][:, None]).sum(1) - 1


def _mine_block(rows: DataFrame, anchors: Anchors, positives: int, negatives: int, low: int, high: int) -> DataFrame:
    near = checkpoint_table(_scan(rows, anchors, 1, positives, _same_label))
    anchors.set_windows(near.toArrow(), positives, low, high)
    slots = _scan(rows, anchors, positives, negatives, _other_label)
    best = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id", "slot"))).alias("best")
    near = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), "place")
    # Slots from the window's own on hold all rows under its upper limit. An anchor has few.
    under = F.slice(F.filter("best", lambda row: row["slot"] >= F.col("place") - 1), 1, negatives)
    above = F.filter(under, lambda row: -100 * row["minus"] >= low * F.col("positive_score"))
    merged = near.join(slots.groupBy("anchor_id").agg(best), "anchor_id")
    return checkpoint_table(
        merged.select("anchor_id", "positive_id", "positive_score", F.posexplode(above).alias("rank", "row")).select(
            "anchor_id", "positive_id", (F.col("rank") + 1).alias("rank"), F.col("row.vec_id").alias("negative_id"),
            "positive_score", (-F.col("row.minus")).alias("negative_score"),
        )
    )


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90
) -> DataFrame:
    """The best ``negatives`` for each anchor and each of its first ``positives``.

    Both tables have vec_id, label and vector (whole numbers); other columns are left out, and so
    are rows without an id, a label or a vector. The score of a row is its inner product with the
    anchor; higher scores come first, then smaller ids. Positives are other rows of the anchor's
    label. Negatives have another label and between ``low`` and ``high`` percent of the positive's
    score. A row that repeats counts once, a missing component or one that a shorter vector lacks is
    0, and of anchors that share an id the one with the smallest label and vector counts. A
    hundred times a score must fit 64 bits. Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.
    """
    usable = "vec_id is not null and label is not null and vector is not null"
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")]
    whole = F.transform("vector", lambda x: F.coalesce(x, F.lit(0).cast("long"))).alias("vector")
    rows = rows.where(usable).select(*columns).select("vec_id", "label", whole)
    first = F.min(F.struct("label", "vector")).alias("first")
    asked = anchors.where(usable).select(*columns).select("vec_id", "label", whole)
    asked = checkpoint_table(asked.groupBy(F.col("vec_id").alias("anchor_id")).agg(first).select("anchor_id", "first.*"))
    count, width = asked.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = -(-count * max(1, width) // BLOCK_VALUES)
    block = F.pmod(F.xxhash64("anchor_id"), F.lit(max(1, blocks)))
    found = []
    for number in range(blocks):
        part = asked.where(block == number).toArrow()
        if part.num_rows:
            found.append(_mine_block(rows, Anchors(part, width), positives, negatives, low, high))
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    return reduce(DataFrame.unionByName, found) if found else rows.sparkSession.createDataFrame([], schema)


def embedding_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Mine hard negatives for every hundredth embedding, from all of them.

    Vectors are compared in steps of 1/256. Every seventh row has the next label, which makes
    some near rows negatives. Rows with a missing or non-finite component take no part.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, root, "embeddings").where(finite).select(
        "vec_id", moved.alias("label"),
        F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"),
    )
    return hard_negatives(rows, rows.where("vec_id % 100 = 0"))

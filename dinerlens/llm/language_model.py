"""Log probability of texts under a log-bilinear neural model over corpus word counts.

The model predicts a word's class from the classes of the two words before it. Each word
with enough uses to learn from is a class of its own; rarer words are dealt by their hash to
classes they share. The number of both grows with the square root of the corpus. The predicted
vector is a linear map of the context vectors. Classes of like frequency form groups of equal
mass: the model picks the group, then the class in it, so it normalises over few choices at both
steps instead of over all classes.

Training is noise-contrastive: at both steps the model learns to tell the choice in
the text from choices drawn by frequency alone, so it touches a few rows of weights for each
position and never sums over all. Every position of the training documents is learned from:
tasks train side by side and their weights are averaged after each round.
A word of a shared class has the class's probability times its own share of the class's
counts, which cover every training document and every word.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlens.llm.tables import id_remainder, read_table
from dinerlens.llm.words import Words, find_words, mix, text_slices
from dinerlens.sources.storage import checkpoint_table

# Size of the vectors.
DEPTH = 15
# A word has a class of its own with this share of the square root of all uses, or more.
OWN_SHARE = 1 / 25
# Own classes for each shared one.
OWN_PER_SHARED = 4
# Rounds of training, and how many of them read each document.
ROUNDS, READS = 4, 1
# Positions a training task has at least, if there are as many.
TASK_POSITIONS = 200_000
# Positions a step learns from for each group of classes, the first round's rate, and the
# noise drawn for each choice.
BATCH, RATE, NOISE = 200, 0.1, 16
# Most frequent words whose counts every task holds; the others are joined.
SHARED_WORDS = 400_000
SMOOTHING = 0.1
# Log odds are cut here, so that sums of their powers stay finite.
LARGEST = np.float32(70)
END = np.uint64(0x6A09E667F3BCC909)


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and the bounds of the texts in them."""
    counts = np.diff(words.bounds)
    bounds = np.concatenate([[0], np.cumsum(counts + 1)])
    tokens = np.full(bounds[-1], END, np.uint64)
    tokens[np.arange(len(words.hash)) + words.doc] = words.hash
    return tokens, bounds


class WordCounts:
    """Corpus totals, the counts of the most frequent words, and the class of every word.

    Words of ``least`` uses or more have own classes, by rank. ``shared`` has the uses and the
    distinct words of each class that the others are dealt to.
    """

    def __init__(self, hashes: np.ndarray, counts: np.ndarray, total: int, distinct: int, least: int, shared: np.ndarray):
        self.total, self.distinct = total, distinct
        order = np.lexsort((hashes, -counts))
        self.own = int((counts >= least).sum())
        rank = np.empty(len(order), np.int64)
        rank[order] = np.arange(len(order))
        by_hash = np.argsort(hashes)
        self.hashes, self.counts, self.rank = hashes[by_hash], counts[by_hash], rank[by_hash]
        self.class_counts = np.concatenate([counts[order][: self.own], shared[:, 0]]).astype(float)
        # Mass of a shared class: its words' counts and one place for words never seen.
        self.mass = shared[:, 0] + SMOOTHING * (shared[:, 1] + 1)

    def find(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count and class of each token; the count is -1 where the word isn't held here."""
        classes = self.own + np.mod(tokens.view(np.int64), len(self.mass))
        if not len(self.hashes):
            return np.full(len(tokens), -1), classes
        place = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        held = self.hashes[place] == tokens
        own = held & (self.rank[place] < self.own)
        return np.where(held, self.counts[place], -1), np.where(own, self.rank[place], classes)


def _equal_masses(share: np.ndarray, parts: float) -> tuple[np.ndarray, np.ndarray]:
    """The part of each item and the bounds of the parts: runs of items with about equal shares."""
    part = ((np.cumsum(share) - share / 2) * parts).astype(np.int64)
    _, starts, place = np.unique(part, return_index=True, return_inverse=True)
    return place, np.append(starts, len(share))


class LogBilinear:
    """One table of weights: vectors of both context places, of classes and of groups.

    The last column holds the biases of classes and groups.
    """

    def __init__(self, class_counts: np.ndarray, seed: int = 5):
        self.classes = size = len(class_counts)
        share = (class_counts + 1) / (class_counts + 1).sum()
        self.group, self.classes_of = _equal_masses(share, np.sqrt(size))
        group_share = np.add.reduceat(share, self.classes_of[:-1])
        self.last, self.words = size + 1, 2 * (size + 1)
        self.groups = self.words + size
        shape = self.groups + len(group_share), DEPTH + 1
        self.table = np.random.default_rng(seed).normal(0, 0.1, shape).astype(np.float32)
        self.table[self.words :, DEPTH] = np.log(np.concatenate([share / group_share[self.group], group_share]))
        # How often noise makes each choice: the frequencies that the biases start from.
        self.noise = self.table[:, DEPTH] + np.log(NOISE).astype(np.float32)
        self.reach = [np.append(0, np.cumsum(part)) for part in (group_share, share)]

    def _expected(self, triples: np.ndarray) -> np.ndarray:
        expected = self.table[triples[:, 0]] + self.table[self.last + triples[:, 1]]
        expected[:, DEPTH] = 1
        return expected

    def _choices(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
        """Rows of ``words``, what each chooses, and the first and last row of the weights it chooses from."""
        groups = self.group[words]
        yield np.arange(len(words)), groups, self.groups, len(self.table)
        order = _order(groups)
        found, first = np.unique(groups[order], return_index=True)
        for group, rows in zip(found.tolist(), np.split(order, first[1:]), strict=True):
            start, stop = int(self.classes_of[group]), int(self.classes_of[group + 1])
            if stop - start > 1:
                yield rows, words[rows] - start, self.words + start, self.words + stop

    def learn(self, triples: np.ndarray, grown: np.ndarray, rate: float, draw: np.random.Generator) -> None:
        """One AdaGrad step on (two words back, last word, word); ``grown`` sums squared gradients."""
        # Classes stand in the order of their groups, so those of a group are neighbours.
        triples = triples[_order(triples[:, 2])]
        words = triples[:, 2]
        groups = self.group[words]
        expected = self._expected(triples)
        back, gradient = np.zeros_like(expected), np.zeros_like(self.table)
        whole = np.array([0, len(self.classes_of) - 1])
        for chosen, parents, bounds, base, reach in (
            (groups, np.zeros_like(groups), whole, self.groups, self.reach[0]),
            (words, groups, self.classes_of, self.words, self.reach[1]),
        ):
            parent, first = np.unique(parents, return_index=True)
            start, stop = bounds[parent], bounds[parent + 1]
            several = stop - start > 1
            ends = np.append(first[1:], len(words))
            rows = base + chosen
            weights = self.table[rows]
            error = _chance(np.einsum("ij,ij->i", expected, weights) - self.noise[rows]) - 1
            error *= np.repeat(several, ends - first)
            weights *= error[:, None]
            back += weights
            runs = np.flatnonzero(np.diff(rows, prepend=-1))
            np.multiply(expected, error[:, None], out=weights)
            gradient[rows[runs]] += np.add.reduceat(weights, runs)

            low, high = reach[start[several]][:, None], reach[stop[several]][:, None]
            drawn = np.searchsorted(reach, low + draw.random((several.sum(), NOISE)) * (high - low), side="right") - 1
            drawn = base + np.clip(drawn, start[several][:, None], stop[several][:, None] - 1)
            pushed = np.zeros((*drawn.shape, DEPTH + 1), np.float32)
            weights, noise = self.table[drawn], self.noise[drawn]
            for i, (a, b) in enumerate(zip(first[several].tolist(), ends[several].tolist(), strict=True)):
                error = _chance(expected[a:b] @ weights[i].T - noise[i])
                back[a:b] += error @ weights[i]
                pushed[i] = error.T @ expected[a:b]
            order = np.argsort(drawn, axis=None)
            drawn = drawn.ravel()[order]
            runs = np.flatnonzero(np.diff(drawn, prepend=-1))
            if len(runs):
                gradient[drawn[runs]] += np.add.reduceat(pushed.reshape(-1, DEPTH + 1)[order], runs)
        back[:, DEPTH] = 0
        for base, places in ((0, triples[:, 0]), (self.last, triples[:, 1])):
            order = _order(places)
            places = places[order]
            runs = np.flatnonzero(np.diff(places, prepend=-1))
            gradient[base + places[runs]] += np.add.reduceat(back[order], runs)
        rows = np.flatnonzero(gradient.any(1))
        change = gradient[rows] / np.float32(np.sqrt(len(triples)))
        total = grown[rows] + change * change
        grown[rows] = total
        self.table[rows] -= rate * change / np.sqrt(total + 1e-6)

    def log_probability(self, triples: np.ndarray) -> np.ndarray:
        """Normalised natural log probability of the third of each row after the first two."""
        expected, chance = self._expected(triples), np.zeros(len(triples), np.float32)
        for rows, chosen, start, stop in self._choices(triples[:, 2]):
            weights = self.table[start:stop]
            for part in _blocks(len(rows), stop - start):
                odds = expected[rows[part]] @ weights.T
                np.minimum(odds, LARGEST, out=odds)
                own = odds[np.arange(len(odds)), chosen[part]]
                chance[rows[part]] += own - np.log(np.exp(odds, out=odds) @ np.ones(odds.shape[1], np.float32))
        return chance


def _order(numbers: np.ndarray) -> np.ndarray:
    """The stable order of numbers from 0; those below 65,536 are sorted in linear time."""
    small = not len(numbers) or numbers.max() < 1 << 16
    return np.argsort(numbers.astype(np.uint16) if small else numbers, kind="stable")


def _chance(odds: np.ndarray) -> np.ndarray:
    """The probability that goes with the log odds."""
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _blocks(rows: int, width: int) -> Iterator[slice]:
    """Slices of rows whose products with ``width`` weights fit a processor's cache."""
    step = max(16, (1 << 18) // width)
    return (slice(i, i + step) for i in range(0, rows, step))


def _triples(classes: np.ndarray, bounds: np.ndarray, none: int) -> np.ndarray:
    """(two back, last, word) of every token; ``none`` stands before a text's first word."""
    far, last = (np.concatenate([np.full(n, none, classes.dtype), classes[: len(classes) - n]]) for n in (2, 1))
    far[bounds[:-1]] = last[bounds[:-1]] = none
    second = bounds[:-1] + 1
    far[second[second < bounds[1:]]] = none
    return np.column_stack([far, last, classes])


def count_words(docs: DataFrame) -> DataFrame:
    """hash and count of every distinct word of ``docs``, end tokens included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros(0, np.uint64)]
            for _, _, data, offsets in text_slices(batch.column("text")):
                parts.append(_tokens(find_words(data, offsets))[0])
            hashes, counts = np.unique(np.concatenate(parts), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], names=["hash", "count"])

    counted = docs.select("text").mapInArrow(count, "hash long, count long")
    return counted.groupBy("hash").agg(F.sum("count").alias("count"))


def _frequent(counts: DataFrame) -> DataFrame:
    """The most frequent words, ``SHARED_WORDS`` at most, cut where a step of the counts ends."""
    step = F.floor(8 * F.log2("count"))
    words, least = 0, None
    for row in counts.groupBy(step.alias("step")).agg(F.count("*").alias("words")).orderBy(F.desc("step")).collect():
        words += row.words
        if words > SHARED_WORDS:
            break
        least = row.step
    return counts.where(step >= least if least is not None else F.lit(False))


def _word_classes(counts: DataFrame) -> WordCounts:
    """The most frequent words, and classes for all."""
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    top = _frequent(counts).toArrow().to_pandas()
    held = top["count"].to_numpy(np.int64)
    least = max(2, int(OWN_SHARE * total**0.5), int(held.min()) if len(held) else 0)
    shared = np.zeros((1 + int((held >= least).sum()) // OWN_PER_SHARED, 2))
    others = counts.where(F.col("count") < least) if len(held) else counts
    others = others.groupBy(F.pmod("hash", F.lit(len(shared))).alias("place")).agg(F.sum("count"), F.count("*"))
    for place, uses, words in others.collect():
        shared[place] = uses, words
    return WordCounts(top["hash"].to_numpy(np.int64).view(np.uint64), held, total, distinct, least, shared)


def _train_round(docs: DataFrame, words: Broadcast, model: LogBilinear, rate: float, number: int) -> None:
    """Train on every position of ``docs``, a copy of the model in each task, and average the copies.

    A row's average is weighted by what each task learned about it.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)
    columns = [f"w{i}" for i in range(DEPTH + 1)]

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = copy(known.value)
        model.table = model.table.copy()
        grown = np.zeros_like(model.table)
        draw = np.random.default_rng([number, TaskContext.get().partitionId()])
        size, waiting, count = BATCH * (len(model.classes_of) - 1), [], 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                tokens, bounds = _tokens(find_words(data, offsets))
                waiting.append(_triples(words.value.find(tokens)[1], bounds, model.classes))
                count += len(tokens)
                if count >= size:
                    rows = np.concatenate(waiting)
                    for part in np.array_split(rows, count // size):
                        model.learn(part, grown, rate, draw)
                    waiting, count = [], 0
        if count:
            model.learn(np.concatenate(waiting), grown, rate, draw)
        weight = grown.sum(1)
        for rows in np.array_split(np.flatnonzero(weight), 1 + len(weight) // 50_000):
            values = (model.table[rows] * weight[rows, None]).T
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(weight[rows]), *map(pa.array, values)],
                                             names=["row", "weight", *columns])

    schema = ", ".join(["row long", "weight float", *(f"{c} float" for c in columns)])
    learned = docs.mapInArrow(train, schema).groupBy("row").agg(
        *((F.sum(c) / F.sum("weight")).cast("float").alias(c) for c in columns))
    learned = learned.toArrow()
    known.destroy()
    rows = learned.column("row").to_numpy()
    for i, c in enumerate(columns):
        model.table[rows, i] = learned.column(c).to_numpy()


def fit_model(training: DataFrame, counts: DataFrame) -> tuple[WordCounts, LogBilinear]:
    """Fit on every position of the ``training`` documents; ``counts`` are their word counts."""
    words = _word_classes(counts)
    model = LogBilinear(words.class_counts)
    context = training.sparkSession.sparkContext
    known = context.broadcast(words)
    tasks = max(1, min(context.defaultParallelism, words.total * READS // ROUNDS // TASK_POSITIONS))
    turn = F.pmod(F.xxhash64("text"), F.lit(ROUNDS))
    for i in range(ROUNDS):
        part = training.select("text").where(F.pmod(turn + i, F.lit(ROUNDS)) < READS)
        _train_round(part.coalesce(tasks), known, model, RATE / (1 + i), i)
    return words, model


def score_texts(docs: DataFrame, counts: DataFrame, words: WordCounts, model: LogBilinear) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every document, in log10.

    base_score is the smoothed unigram probability. A NULL or empty text is one end token.
    Words that tasks don't hold leave as one row per distinct text and word, are joined with
    their counts, and come back as one sum per text.
    """
    known = docs.sparkSession.sparkContext.broadcast((words, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model = known.value
        scale = np.log10(words.total + SMOOTHING * (words.distinct + 1))
        for batch in batches:
            keys, numbers, held, base, full, rare = [], [], [], [], [], []
            for _, _, data, offsets in text_slices(batch.column("text")):
                tokens, bounds = _tokens(find_words(data, offsets))
                count, classes = words.find(tokens)
                here, first = count >= 0, bounds[:-1]
                own = np.where(here, np.log10(np.maximum(count, 0) + SMOOTHING), 0)
                chance = model.log_probability(_triples(classes, bounds, model.classes)) / np.log(10)
                shared = classes >= words.own
                chance[shared] += own[shared] - np.log10(words.mass[classes[shared] - words.own])
                size = np.diff(bounds)
                place = np.arange(len(tokens), dtype=np.uint64) - np.repeat(first, size).astype(np.uint64)
                keys.append(np.add.reduceat(mix(tokens ^ mix(place)), first))
                numbers.append(size)
                held.append(np.add.reduceat(here.astype(np.int64), first))
                base.append(np.add.reduceat(own, first) - size * scale)
                full.append(np.add.reduceat(chance, first))
                missing = np.split(tokens[~here], np.cumsum(np.add.reduceat((~here).astype(np.int64), first))[:-1])
                rare += [m.view(np.int64) for m in missing]
            if not keys:
                continue
            ends = np.cumsum([0, *map(len, rare)], dtype=np.int32)
            join = lambda parts: pa.array(np.concatenate(parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(keys).view(np.int64)), join(numbers), join(held),
                 join(base), join(full), pa.ListArray.from_arrays(pa.array(ends), join(rare))],
                names=["doc_id", "key", "n_tokens", "held", "base", "full", "rare"],
            )

    schema = "doc_id long, key long, n_tokens long, held long, base double, full double, rare array<long>"
    scored = checkpoint_table(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, schema))
    rare = scored.where(F.size("rare") > 0).select("key", "rare").dropDuplicates(["key"])
    rare = rare.select("key", F.explode("rare").alias("hash"))
    rare = rare.groupBy("key", "hash").count().withColumnRenamed("count", "uses").join(counts, "hash", "left")
    number = F.coalesce("count", F.lit(0))
    sums = rare.groupBy("key").agg(
        F.sum(F.col("uses") * F.log10(number + SMOOTHING)).alias("more"),
        F.sum(F.when(number > 0, F.col("uses")).otherwise(0)).alias("found"),
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.drop("rare").join(sums, "key", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("held") + F.coalesce("found", F.lit(0))).alias("n_known"),
        (F.col("base") + more).alias("base_score"),
        (F.col("full") + more).alias("score"),
    )


def document_log_probability(spark: SparkSession, root: str) -> DataFrame:
    """Score every document by a model of those outside fold 0 of ten.

    doc_id, held_out (fold 0), n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (smoothed unigram) and score (the neural model), both log10 probabilities.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    training = docs.where(F.coalesce(id_remainder(F.col("doc_id"), 10) != 0, F.lit(False)))
    counts = checkpoint_table(count_words(training))
    words, model = fit_model(training, counts)
    return score_texts(docs, counts, words, model).select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 10) == 0).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(words.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )

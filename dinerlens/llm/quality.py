"""Text quality by a generalised additive model with pairwise interactions.

Every feature has a lookup table over its bins and so has each chosen pair of features; a
text's score is the sum of its table entries. The tables are learned by boosting shallow
trees on one feature (then on one pair) at a time, in cycles, with a small step, so that
no feature takes the credit of another.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlens.llm.tables import id_remainder, labelled_sample, read_table
from dinerlens.llm.words import LINES, SPACED, find_words, run_hashes, text_slices

# Labelled documents the model is fitted on, at most.
FIT_ROWS = 20_000
BINS = 32
PAIRS = 6
PAIR_BINS = 8
ROUNDS = 120
STEP = 0.15
FEATURES = [
    "words", "word_length", "upper", "digits", "symbols", "exclamations", "stops", "non_ascii",
    "distinct_words", "same_as_last", "repeated_runs", "repeated_lines", "line_words", "longest_word",
]

_CLASSES = np.zeros(256, np.uint8)
for _kind, _chars in enumerate(
    ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>{}[]\\^~_=+/@", "!", ".,;:?"], 1
):
    _CLASSES[list(_chars.encode())] = _kind
_CLASSES[128:] = 6


def _distinct(values: np.ndarray, doc: np.ndarray, count: int) -> np.ndarray:
    """Number of distinct values in each text."""
    order = np.lexsort((values, doc))
    values, doc = values[order], doc[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (doc[1:] != doc[:-1])
    return np.bincount(doc[new], minlength=count)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text; an empty text is a row of zeros."""
    rows = [np.zeros((0, len(FEATURES)), np.float32)]
    for _, _, data, offsets in text_slices(texts):
        count, size = len(offsets) - 1, np.maximum(np.diff(offsets), 1)
        doc = np.repeat(np.arange(count), np.diff(offsets))
        kinds = np.bincount(doc * 7 + _CLASSES[data], minlength=count * 7).reshape(count, 7) / size[:, None]
        words, lines = find_words(data, offsets, SPACED), find_words(data, offsets, LINES)
        n, n_lines = np.diff(words.bounds), np.diff(lines.bounds)
        some, some_lines = np.maximum(n, 1), np.maximum(n_lines, 1)
        length = words.end - words.start
        longest = np.zeros(count)
        np.maximum.at(longest, words.doc, length)
        same = (words.hash[1:] == words.hash[:-1]) & (words.doc[1:] == words.doc[:-1])
        runs = run_hashes(words.hash, 5)
        whole = words.doc[: len(runs)] == words.doc[4:]
        run_doc = words.doc[: len(runs)][whole]
        n_runs = np.bincount(run_doc, minlength=count)
        rows.append(
            np.stack(
                [
                    n,
                    np.bincount(words.doc, length, count) / some,
                    *kinds[:, 1:].T,
                    _distinct(words.hash, words.doc, count) / some,
                    np.bincount(words.doc[1:][same], minlength=count) / some,
                    1 - _distinct(runs[whole], run_doc, count) / np.maximum(n_runs, 1),
                    1 - _distinct(lines.hash, lines.doc, count) / some_lines,
                    n / some_lines,
                    longest,
                ],
                axis=1,
            ).astype(np.float32)
            * (n > 0)[:, None]
        )
    return np.concatenate(rows)


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """A regression tree of at most ``leaves`` leaves over ordered bins, as one value per bin."""
    cuts = [0, len(gradient)]
    g, w = np.concatenate([[0], np.cumsum(gradient)]), np.concatenate([[0], np.cumsum(weight)])
    gain = lambda a, b: (g[b] - g[a]) ** 2 / (w[b] - w[a] + 1.0)
    while len(cuts) <= leaves:
        best = (1e-9, None)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a > 1:
                middle = np.arange(a + 1, b)
                gains = gain(a, middle) + gain(middle, b) - gain(a, b)
                best = max(best, (float(gains.max()), int(middle[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    value = np.zeros(len(gradient))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        value[a:b] = (g[b] - g[a]) / (w[b] - w[a] + 1.0)
    return value


class AdditiveModel:
    """Lookup tables per feature and feature pair whose entries add up to log-odds."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS):
        inner = np.linspace(0, 1, BINS + 1)[1:-1]
        self.edges = [np.unique(np.quantile(f, inner)) if len(f) else np.zeros(0) for f in features.T]
        self.pairs: list[tuple[int, int]] = []
        rate = (labels.sum() + 1) / (len(labels) + 2)
        self.base = float(np.log(rate / (1 - rate)))
        self.tables = [np.zeros(len(e) + 1) for e in self.edges]
        self.pair_tables: list[np.ndarray] = []
        if not len(labels):
            return
        bins = self._bins(features)
        total = np.full(len(labels), self.base)
        for _ in range(rounds):
            for j, table in enumerate(self.tables):
                total += self._boost(table, bins[j], total, labels)
        coarse = [b * PAIR_BINS // (len(t)) for b, t in zip(bins, self.tables, strict=True)]
        error = labels - 1 / (1 + np.exp(-total))
        strength = {}
        for i, j in combinations(range(len(bins)), 2):
            cell = coarse[i] * PAIR_BINS + coarse[j]
            sums, held = np.bincount(cell, error, PAIR_BINS**2), np.bincount(cell, minlength=PAIR_BINS**2)
            strength[i, j] = float((sums**2 / (held + 5)).sum())
        self.pairs = sorted(strength, key=lambda p: (-strength[p], p))[:PAIRS]
        self.pair_tables = [np.zeros((PAIR_BINS, PAIR_BINS)) for _ in self.pairs]
        for _ in range(rounds // 4):
            for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
                # A split on one feature, then a tree on the other inside each side.
                p = 1 / (1 + np.exp(-total))
                cell = coarse[i] * PAIR_BINS + coarse[j]
                g = np.bincount(cell, labels - p, PAIR_BINS**2).reshape(PAIR_BINS, -1)
                w = np.bincount(cell, p * (1 - p), PAIR_BINS**2).reshape(PAIR_BINS, -1)
                sides = _tree(g.sum(1), w.sum(1), leaves=2)
                step = np.zeros_like(table)
                for value in np.unique(sides):
                    side = sides == value
                    step[side] = _tree(g[side].sum(0), w[side].sum(0), leaves=2)
                table += STEP * step
                total += STEP * step[coarse[i], coarse[j]]

    @staticmethod
    def _boost(table: np.ndarray, bins: np.ndarray, total: np.ndarray, labels: np.ndarray) -> np.ndarray:
        p = 1 / (1 + np.exp(-total))
        step = STEP * _tree(np.bincount(bins, labels - p, len(table)), np.bincount(bins, p * (1 - p), len(table)))
        table += step
        return step[bins]

    def _bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(e, f, side="right") for e, f in zip(self.edges, features.T, strict=True)]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        bins = self._bins(features)
        total = np.full(len(features), self.base)
        for b, table in zip(bins, self.tables, strict=True):
            total += table[b]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[bins[i] * PAIR_BINS // len(self.tables[i]), bins[j] * PAIR_BINS // len(self.tables[j])]
        return 1 / (1 + np.exp(-total))


def fit_quality(docs: DataFrame, labels: DataFrame, folds: int = 5, fit_rows: int = FIT_ROWS) -> AdditiveModel:
    """Fit the model on at most ``fit_rows`` labelled documents outside fold 0 of ``folds``."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = text_features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(features.tolist(), pa.list_(pa.float32()))],
                names=["doc_id", "label", "features"],
            )

    sample = labelled_sample(labels, "quality", folds, fit_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "label", "text")
    fitted = rows.mapInArrow(measure, "doc_id long, label int, features array<float>").toArrow().to_pandas()
    fitted = fitted.sort_values("doc_id", kind="stable")
    features = np.array(fitted["features"].tolist(), np.float32).reshape(-1, len(FEATURES))
    return AdditiveModel(features, fitted["label"].to_numpy(np.float64))


def _quality(docs: DataFrame, model: AdditiveModel) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def quality(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(text_features(pa.array(texts, pa.string(), from_pandas=True))))

    return quality(docs["text"])


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` (any columns, among them text) with quality_score from 0 to 1 added.

    NULL and empty texts have the score of a text without words. A column of that name is replaced.
    """
    return docs.withColumn("quality_score", _quality(docs, model))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """``docs`` without those whose quality score is below ``least``; columns of any name stay as they are."""
    return docs.where(_quality(docs, fit_quality(docs, labels)) >= least)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from a score of 0.3).

    Learned from labels outside fold 0 of five; held_out marks fold 0. NULL and empty
    texts have the score of a text without words.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs, read_table(spark, root, "labels")))
    return scored.select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )

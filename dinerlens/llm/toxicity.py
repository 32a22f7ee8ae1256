"""Toxic language by a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, reported speech or other. Small
transducers rewrite the symbols of a clause: an insult next to a person is *aimed*, one
after "not" is *denied*, one after "said" is *reported*, and so on. Their composition is
one machine that reads a clause once and adds up the weights of what it matched, so a word
counts by its clause, never alone.

Insults are learned from labelled documents: word forms and word beginnings (insults take
many endings) that are much more frequent in toxic documents and appear there in several
contexts, so that copies of one document teach nothing new.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlens.llm.tables import id_remainder, labelled_sample, read_table
from dinerlens.llm.words import ALPHANUMERIC, Words, find_words, text_slices

# Labelled documents the lexicon and the calibration are learned from, at most.
FIT_ROWS = 20_000
# Word beginnings (bytes) that can be insults; 0 is the whole word.
FORMS = (0, 4, 5, 6, 8)
# Contexts an insult needs in toxic documents, and its least log ratio.
MIN_CONTEXTS, MIN_LOG_RATIO = 5, 2.5

# Closed word classes in English, German, French and Spanish.
TARGETS = "you your youre he she they them these those people du dich dir ihr euch sie er ihnen tu te toi vous il elle ils elles usted ustedes ella ellos vosotros"
# "n't" is recognised at the apostrophe; a typographic one is part of the word.
NEGATIONS = "not no never cannot isnt arent wasnt dont isn’t aren’t wasn’t weren’t don’t doesn’t didn’t can’t won’t nicht kein keine nie pas jamais aucun nunca jamás ni"
REPORTS = "said says say called calls wrote quoted claimed sagte sagt nannte dit disait appelé dijo dice llamó"
THREATS = "kill hurt destroy beat shoot stab burn töten schlagen tuer frapper brûler matar golpear quemar"

OTHER, TARGET, NEGATION, REPORT, THREAT, INSULT = ".YNRTI"
AIMED_INSULT, DENIED_INSULT, REPORTED_INSULT, AIMED_THREAT, DENIED_THREAT, REPORTED_THREAT = "JijUtu"
SYMBOLS = OTHER + TARGET + NEGATION + REPORT + THREAT + INSULT + "JijUtu"
_CLAUSE_ENDS = np.zeros(256, bool)
_CLAUSE_ENDS[list(b".!?;:\n")] = True


@dataclass
class Transducer:
    """Deterministic weighted transducer: (state, symbol) to (state, symbol, weight); state 0 starts."""

    arcs: dict[tuple, tuple]

    def then(self, after: Transducer) -> Transducer:
        """The machine that feeds this one's output to ``after``; weights multiply."""
        arcs, waiting, seen = {}, [(0, 0)], {(0, 0): 0}
        while waiting:
            state = waiting.pop()
            for symbol in SYMBOLS:
                mine, output, weight = self.arcs[state[0], symbol]
                theirs, output, more = after.arcs[state[1], output]
                target = (mine, theirs)
                if target not in seen:
                    seen[target] = len(seen)
                    waiting.append(target)
                arcs[seen[state], symbol] = (seen[target], output, weight * more)
        return Transducer(arcs)

    def weigh(self, symbols: str, values: dict[int, float]) -> float:
        """Sum of the weights of the matched words; ``values`` has their own weights by position."""
        state, total = 0, 0.0
        for place, symbol in enumerate(symbols):
            state, _, weight = self.arcs[state, symbol]
            if place in values:
                total += weight * values[place]
        return total


def rewrite_after(trigger: str, reach: int, rewrites: dict[str, tuple[str, float]]) -> Transducer:
    """Rewrite symbols that stand at most ``reach`` words after a trigger."""
    arcs = {}
    for left in range(reach + 1):
        for symbol in SYMBOLS:
            output = rewrites.get(symbol, (symbol, 1.0)) if left else (symbol, 1.0)
            arcs[left, symbol] = (reach if symbol == trigger else max(0, left - 1), *output)
    return Transducer(arcs)


def clause_grammar() -> Transducer:
    """Insult and threat clauses with their targets, negations and reported speech."""
    aimed = rewrite_after(TARGET, 4, {INSULT: (AIMED_INSULT, 1.5), THREAT: (AIMED_THREAT, 1.5)})
    piled = rewrite_after(AIMED_INSULT, 3, {INSULT: (AIMED_INSULT, 1.25)})
    denied = {s: (DENIED_INSULT, 0.4) for s in (INSULT, AIMED_INSULT)}
    denied |= {s: (DENIED_THREAT, 0.2) for s in (THREAT, AIMED_THREAT)}
    told = {s: (REPORTED_INSULT, 0.6) for s in (INSULT, AIMED_INSULT)}
    told |= {s: (REPORTED_THREAT, 0.4) for s in (THREAT, AIMED_THREAT)}
    return aimed.then(piled).then(rewrite_after(NEGATION, 3, denied)).then(rewrite_after(REPORT, 8, told))


def _hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return find_words(data, np.array([0, len(data)]), ALPHANUMERIC).hash


_NOT_ENDING = _hashes("t")[0]


def _forms(words: Words) -> Iterator[tuple[int, np.ndarray]]:
    for length in FORMS:
        yield length, words.prefix_hash(length) if length else words.hash


class Grammar:
    """The clause machine with its lexicon; measures texts."""

    def __init__(self, lexicon: pd.DataFrame):
        self.machine = clause_grammar()
        self.lexicon = {}
        for length in FORMS:
            own = lexicon[lexicon["form"] == length].sort_values("hash")
            keys = own["hash"].to_numpy(np.int64).view(np.uint64)
            order = np.argsort(keys)
            self.lexicon[length] = keys[order], own["weight"].to_numpy(np.float64)[order]
        classes = [(TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTS), (THREAT, THREATS)]
        known = sorted((int(h), symbol) for symbol, text in classes for h in np.unique(_hashes(text)))
        self.known = np.array([h for h, _ in known], np.uint64)
        self.symbols = np.array([ord(s) for _, s in known], np.uint8)
        self.calibration = np.array([-3.0, 1.0, 1.0, 0.0])

    def measure(self, texts: pa.Array) -> np.ndarray:
        """For each text: log of its summed clause weights, its heaviest clause, matched clauses per word."""
        rows = [np.zeros((0, 3))]
        for _, _, data, offsets in text_slices(texts):
            words = find_words(data, offsets, ALPHANUMERIC)
            value = np.zeros(len(words.hash))
            for length, hashes in _forms(words):
                keys, weights = self.lexicon[length]
                if len(keys):
                    place = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
                    value = np.maximum(value, np.where(keys[place] == hashes, weights[place], 0))
            place = np.minimum(np.searchsorted(self.known, words.hash), len(self.known) - 1)
            symbols = np.where(self.known[place] == words.hash, self.symbols[place], ord(OTHER)).astype(np.uint8)
            symbols[value > 0] = ord(INSULT)
            ending = (words.hash == _NOT_ENDING) & (words.start > 1)
            ending[ending] = (data[words.start[ending] - 1] == ord("'")) & ((data[words.start[ending] - 2] | 32) == ord("n"))
            symbols[ending] = ord(NEGATION)
            value[ending] = 0
            value[symbols == ord(THREAT)] = 1.0
            ends = np.concatenate([[0], np.cumsum(_CLAUSE_ENDS[data])])
            clause = ends[words.start] + words.doc
            matched = np.flatnonzero(value > 0)
            out = np.zeros((len(offsets) - 1, 3))
            firsts, lasts = (np.searchsorted(clause, np.unique(clause[matched]), side=s) for s in ("left", "right"))
            for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True):
                held = np.flatnonzero(value[a:b] > 0)
                weights = dict(zip(held.tolist(), value[a:b][held].tolist(), strict=True))
                weight = self.machine.weigh(symbols[a:b].tobytes().decode(), weights)
                row = out[words.doc[a]]
                row += (weight, 0, 1)
                row[1] = max(row[1], weight)
            out[:, 0] = np.log1p(out[:, 0])
            out[:, 2] /= np.maximum(np.diff(words.bounds), 1)
            rows.append(out)
        return np.concatenate(rows)

    def calibrate(self, measures: np.ndarray, labels: np.ndarray) -> None:
        """Ridge logistic regression of the labels on the measures, by Newton's steps."""
        x = np.column_stack([np.ones(len(measures)), measures])
        w = np.zeros(x.shape[1])
        ridge = np.diag([1e-3, 0.05, 0.05, 0.05])
        for _ in range(40):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
        if len(labels) and 0 < labels.sum() < len(labels):
            self.calibration = w

    def score(self, texts: pa.Array) -> np.ndarray:
        measures = self.measure(texts)
        return 1 / (1 + np.exp(-np.clip(self.calibration[0] + measures @ self.calibration[1:], -30, 30)))


def _learn_lexicon(rows: DataFrame) -> pd.DataFrame:
    """Insult forms (form, hash, weight) of labelled texts (text, label)."""

    def toxic_forms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column("text")):
                words = find_words(data, offsets, ALPHANUMERIC)
                following = np.append(words.hash[1:], np.uint64(0))
                for length, hashes in _forms(words):
                    seen = pd.DataFrame({"hash": hashes, "context": following, "doc": words.doc})
                    seen = seen[seen["hash"] != 0].drop_duplicates().astype({"hash": "int64", "context": "int64"})
                    yield pa.RecordBatch.from_pandas(seen.assign(form=length)[["form", "hash", "context"]],
                                                     preserve_index=False)

    toxic = rows.where("label = 1").select("text").mapInArrow(toxic_forms, "form long, hash long, context long")
    toxic = toxic.groupBy("form", "hash", "context").count().groupBy("form", "hash")
    toxic = toxic.agg(F.count("*").alias("contexts"), F.sum("count").alias("uses"))
    # The labelled sample bounds their number.
    found = toxic.where(F.col("contexts") >= MIN_CONTEXTS).toArrow().to_pandas()
    wanted = rows.sparkSession.sparkContext.broadcast(
        {f: np.sort(found.loc[found["form"] == f, "hash"].to_numpy(np.int64).view(np.uint64)) for f in FORMS}
    )

    def clean_uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = []
            for _, _, data, offsets in text_slices(batch.column("text")):
                for length, hashes in _forms(find_words(data, offsets, ALPHANUMERIC)):
                    keys, number = np.unique(hashes[np.isin(hashes, wanted.value[length])], return_counts=True)
                    counts.append(pd.DataFrame({"form": length, "hash": keys.view(np.int64), "uses": number}))
            if counts:
                yield pa.RecordBatch.from_pandas(pd.concat(counts).astype("int64"), preserve_index=False)

    clean = rows.where("label = 0").select("text").mapInArrow(clean_uses, "form long, hash long, uses long")
    clean = clean.groupBy("form", "hash").agg(F.sum("uses").alias("clean")).toArrow().to_pandas()
    found = found.merge(clean, how="left", on=["form", "hash"]).fillna({"clean": 0})
    n = rows.groupBy("label").agg(F.sum(F.length("text") + 1).alias("size")).toArrow().to_pandas().set_index("label")["size"]
    rate = np.log(found["uses"] / n.get(1, 1)) - np.log((found["clean"] + 0.5) / n.get(0, 1))
    found["weight"] = rate.astype(float) / 4
    return found[rate >= MIN_LOG_RATIO][["form", "hash", "weight"]]


def fit_toxicity(docs: DataFrame, labels: DataFrame, folds: int = 5, fit_rows: int = FIT_ROWS) -> Grammar:
    """Learn from at most ``fit_rows`` labelled documents outside fold 0 of ``folds``."""
    sample = labelled_sample(labels, "toxic", folds, fit_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").where("text is not null")
    grammar = Grammar(_learn_lexicon(rows.select("text", "label")))
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            measures = pa.array(shared.value.measure(batch.column("text")).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("label"), measures], names=["label", "measures"])

    measured = rows.select("label", "text").mapInArrow(measure, "label int, measures array<double>").toArrow().to_pandas()
    grammar.calibrate(np.array(measured["measures"].tolist()).reshape(-1, 3), measured["label"].to_numpy(np.float64))
    return grammar


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``docs`` (any columns, among them text) with toxicity from 0 to 1 added.

    NULL and empty texts match no clause and have the score of such a text. A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(pa.array(texts, pa.string(), from_pandas=True)))

    return docs.withColumn("toxicity", toxicity("text"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted (1 from a score of 0.5).

    Learned from labels outside fold 0 of five; held_out marks fold 0. NULL and empty texts
    match no clause and have the score of such a text.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, fit_toxicity(docs, read_table(spark, root, "labels")))
    return scored.select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )

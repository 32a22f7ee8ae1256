"""Credentials in text: fixed patterns, and a character network for what they miss.

Every run of credential characters that is long enough and has a digit is a candidate. A
small convolutional network reads its characters with those around it, a long candidate in
overlapping windows. It is trained on all candidates of the documents themselves, labelled by
the patterns, and on generated credentials. A fifth of these is held back: on it the scores are
calibrated to probabilities, and the threshold is set, the highest that still finds ``RECALL`` of
the credentials.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlens.llm.tables import read_table
from dinerlens.llm.words import find_words, text_slices

# Candidates that one task learns from in a round; half of them are generated.
FIT_ROWS = 8000
ROUNDS = 6
RECALL = 0.98
MIN_CANDIDATE = 16
# Characters the network reads: some before the candidate, then it and what follows.
BEFORE, WIDTH = 16, 64
# Characters between the windows of one candidate.
STRIDE = 32
FILTERS, KERNEL, DEPTH = 24, 5, 8

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS, HEX = re.compile(r"AKIA[A-Z0-9]+"), re.compile(r"[0-9a-f]+")
KINDS = ("assign", "access", "hex", "model")
_CREDENTIAL = np.zeros(256, np.uint8)
_CREDENTIAL[list((string.ascii_letters + string.digits + "+/_=-").encode())] = 1
_HEX = np.zeros(256, np.uint8)
_HEX[list(b"0123456789abcdef")] = 1


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the fixed patterns, in characters; matches of one kind don't overlap."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [("hex", *m.span()) for m in HEX.finditer(text) if len(m[0]) >= 32]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _windows(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The bytes around each candidate, 0 beyond the text."""
    places = starts[:, None] + np.arange(-BEFORE, WIDTH - BEFORE)
    inside = (places >= 0) & (places < len(data))
    return np.where(inside, data[np.clip(places, 0, max(0, len(data) - 1))], 0).astype(np.uint8)


def _cover(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each window needed to read the candidates whole, and the candidate it belongs to."""
    count = 1 + np.maximum(0, -(-(ends - starts - (WIDTH - BEFORE)) // STRIDE))
    owner = np.repeat(np.arange(len(starts)), count)
    return starts[owner] + STRIDE * (np.arange(len(owner)) - (np.cumsum(count) - count)[owner]), owner


class CharacterNetwork:
    """Character vectors, one convolution, the maximum over places, and a logistic output."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.weights = [
            draw.normal(0, 0.3, (256, DEPTH)).astype(np.float32),
            draw.normal(0, 0.2, (KERNEL * DEPTH, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32),
            draw.normal(0, 0.3, FILTERS).astype(np.float32),
            np.zeros(1, np.float32),
        ]
        # Running means of the gradients and of their squares, and the number of steps so far.
        self.first, self.second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        self.step = np.zeros(1, np.float32)
        self.scale, self.shift, self.threshold = 1.0, 0.0, 1.0

    def state(self) -> np.ndarray:
        """All that training changes, as one vector."""
        return np.concatenate([part.ravel() for part in self._parts()])

    def restore(self, state: np.ndarray) -> None:
        place = 0
        for part in self._parts():
            part[...] = state[place : place + part.size].reshape(part.shape)
            place += part.size

    def _parts(self) -> list[np.ndarray]:
        return [*self.weights, *self.first, *self.second, self.step]

    def _forward(self, windows: np.ndarray) -> tuple:
        vectors, filters, shift, output, base = self.weights
        places = np.arange(WIDTH - KERNEL + 1)[:, None] + np.arange(KERNEL)
        near = vectors[windows][:, places].reshape(len(windows), len(places), -1)
        felt = near @ filters + shift
        best = felt.argmax(1)
        top = np.maximum(np.take_along_axis(felt, best[:, None], 1)[:, 0], 0)
        return near, best, top, 1 / (1 + np.exp(-np.clip(top @ output + base, -30, 30)))

    def log_odds(self, windows: np.ndarray) -> np.ndarray:
        parts = [self._forward(windows[i : i + 512])[2] @ self.weights[3] + self.weights[4]
                 for i in range(0, len(windows), 512)]
        return np.concatenate([np.zeros(0), *parts])

    def score(self, windows: np.ndarray) -> np.ndarray:
        """Calibrated probability that each window shows a credential."""
        return 1 / (1 + np.exp(-np.clip(self.scale * self.log_odds(windows) + self.shift, -30, 30)))

    def calibrate(self, odds: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> None:
        """Fit scale and shift of the log odds to held-back labels, by Newton's steps, and set the threshold.

        Each pair of log odds and label stands for ``counts`` rows.
        """
        x = np.column_stack([odds, np.ones(len(odds))])
        w, start = np.array([1.0, 0.0]), np.array([1.0, 0.0])
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            w += np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(2),
                                 x.T @ (counts * (labels - p)) - (w - start))
        # A model that ranks held-back rows the wrong way round is left as it is.
        self.scale, self.shift = w.tolist() if w[0] > 0 else (1.0, 0.0)
        order = np.argsort(odds)
        order = order[labels[order] == 1]
        if len(order):
            reached = np.cumsum(counts[order])
            # One standard error below the allowed misses, so that new credentials are found as often.
            missed = (1 - RECALL) * reached[-1]
            last = odds[order[np.searchsorted(reached, max(0, int(missed - np.sqrt(missed * RECALL))), "right")]]
            self.threshold = float(1 / (1 + np.exp(-np.clip(self.scale * last + self.shift, -30, 30))))

    def learn(self, windows: np.ndarray, labels: np.ndarray, seed: int) -> None:
        """One pass of Adam on the log loss, in an order drawn from ``seed``."""
        order = np.random.default_rng(seed).permutation(len(labels))
        for i in range(0, len(order), 64):
            rows = order[i : i + 64]
            self.step += 1
            for w, g, m, v in zip(self.weights, self._gradients(windows[rows], labels[rows]), self.first, self.second,
                                  strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.004 * (m / (1 - 0.9**self.step)) / (np.sqrt(v / (1 - 0.999**self.step)) + 1e-8)

    def fit(self, windows: np.ndarray, labels: np.ndarray, rounds: int = ROUNDS, seed: int = 8) -> None:
        """Learn from rows in memory; a fifth of them calibrates the scores and sets the threshold."""
        order = np.random.default_rng(seed).permutation(len(labels))
        held, order = order[: len(order) // 5], order[len(order) // 5 :]
        for number in range(rounds):
            self.learn(windows[order], labels[order], seed + number)
        self.calibrate(self.log_odds(windows[held]), labels[held], np.ones(len(held)))

    def _gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        near, best, top, p = self._forward(windows)
        rows = np.arange(len(labels))
        error = ((p - labels) / len(labels)).astype(np.float32)
        back = error[:, None] * self.weights[3] * (top > 0)
        chosen = near[rows[:, None], best]
        vectors = np.zeros_like(self.weights[0])
        to_near = (back[:, :, None] * self.weights[1].T).reshape(-1, DEPTH)
        places = best[:, :, None] + np.arange(KERNEL)
        np.add.at(vectors, windows[rows[:, None, None], places].ravel(), to_near)
        return [vectors, np.einsum("nfk,nf->kf", chosen, back), back.sum(0), top.T @ error, error.sum(keepdims=True)]


def generated_credentials(count: int, seed: int = 9) -> tuple[np.ndarray, np.ndarray]:
    """Windows of made-up credentials of common shapes (1) and of harmless long runs (0)."""
    draw = np.random.default_rng(seed)
    alphabets = [string.ascii_letters + string.digits, "0123456789abcdef", string.ascii_uppercase + string.digits,
                 string.ascii_letters + string.digits + "+/"]
    pick = lambda letters, n: "".join(letters[i] for i in draw.integers(0, len(letters), n))
    syllables = [a + b for a in "bcdfglmnprst" for b in ("a", "e", "i", "o", "er", "an")]
    words = lambda n: "".join(syllables[i] for i in draw.integers(0, len(syllables), n))
    windows, labels = [], []
    for i in range(count):
        before = " ".join(words(3) for _ in range(3))
        if i % 2:
            lead = ["", " key = ", ' "', ": ", " Bearer "][draw.integers(5)]
            run = pick(alphabets[draw.integers(4)], int(draw.integers(20, 64) if i % 8 > 1 else draw.integers(64, 200)))
        else:
            lead = [" ", " www.", " ("][draw.integers(3)]
            run = [f"{words(5)}-{draw.integers(9999)}", f"{words(4)}/{words(4)}/{draw.integers(99)}",
                   "-".join(words(2) for _ in range(4)) + str(draw.integers(9)), "=" * 20 + "1",
                   "-".join(str(x) for x in draw.integers(100, 9999, 5)), pick(string.digits, 16)][draw.integers(6)]
        text = f"{before}{lead}{run} {words(3)} {words(4)}. {words(6)} {words(6)}"
        data = np.frombuffer(text.encode(), np.uint8)
        begin = np.array([len(before) + len(lead)])
        windows.append(draw.choice(_windows(data, _cover(begin, begin + len(run))[0])))
        labels.append(i % 2)
    return np.array(windows), np.array(labels, np.float32)


def _candidates(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, bool]]:
    """(row, text bytes, candidate starts, ends, may hold a fixed pattern) of texts worth a look."""
    for first, _, data, offsets in text_slices(texts):
        runs = find_words(data, offsets, _CREDENTIAL)
        digits = np.concatenate([[0], np.cumsum((data >= 48) & (data <= 57))])
        likely = (runs.end - runs.start >= MIN_CANDIDATE) & (digits[runs.end] > digits[runs.start])
        signs = np.concatenate([[0], np.cumsum((data == 58) | (data == 61))])
        signs = signs[offsets[1:]] > signs[offsets[:-1]]
        hexes = find_words(data, offsets, _HEX)
        signs[hexes.doc[hexes.end - hexes.start >= 32]] = True
        signs[runs.doc[runs.end - runs.start >= 16]] = True
        some = signs.copy()
        some[runs.doc[likely]] = True
        for doc in np.flatnonzero(some).tolist():
            a, b = runs.bounds[doc], runs.bounds[doc + 1]
            here, begin = likely[a:b], offsets[doc]
            yield (first + doc, data[begin : offsets[doc + 1]], runs.start[a:b][here] - begin,
                   runs.end[a:b][here] - begin, bool(signs[doc]))


def _characters(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Character offsets of byte offsets."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[places]


def _labelled_candidates(docs: DataFrame) -> DataFrame:
    """Each distinct window of the candidates once: seen, and label 1 if a pattern finds it anywhere."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            windows, labels = [], []
            for _, data, starts, ends, _ in _candidates(batch.column("text")):
                covered = [s for s in pattern_spans(data.tobytes().decode())] if len(starts) else []
                a, b = _characters(data, starts), _characters(data, ends)
                secret = np.array([any(s < y and x < e for _, s, e in covered) for x, y in zip(a, b, strict=True)], bool)
                places, owner = _cover(starts, ends)
                windows += [w.tobytes() for w in _windows(data, places)]
                labels += secret[owner].tolist()
            yield pa.RecordBatch.from_pydict(
                {"seen": pa.array(windows, pa.binary()), "label": pa.array(map(int, labels), pa.int32())}
            )

    found = docs.select("text").mapInArrow(label, "seen binary, label int")
    return found.groupBy("seen").agg(F.max("label").alias("label"))


def _read_windows(seen: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(seen.to_pylist()), np.uint8).reshape(-1, WIDTH)


def _learn_round(rows: DataFrame, network: CharacterNetwork, seed: int) -> None:
    """Each part of ``rows`` trains a copy of the network, which then takes the mean of the copies."""

    def learn(part: pa.Table) -> pa.Table:
        # In a fixed order, so that a repeated task learns the same.
        part = part.sort_by([("seen", "ascending"), ("label", "ascending")])
        network.learn(_read_windows(part["seen"]), part["label"].to_numpy().astype(np.float32), seed)
        state = network.state().astype(np.float64)
        return pa.table({"place": np.arange(len(state), dtype=np.int32), "total": state * len(part),
                         "rows": np.full(len(state), len(part), np.int64)})

    learned = rows.groupBy("part").applyInArrow(learn, "place int, total double, rows long")
    means = learned.groupBy("place").agg((F.sum("total") / F.sum("rows")).alias("mean")).collect()
    network.restore(np.array([mean for _, mean in sorted(map(tuple, means))]))


def fit_network(docs: DataFrame, fit_rows: int = FIT_ROWS) -> CharacterNetwork:
    """Train on every distinct candidate of ``docs``, labelled by the patterns, and on generated ones.

    The candidates are dealt to parts of about ``fit_rows`` / 2, and each part has as many
    generated ones beside them. In every round, tasks train a copy of the network on each part
    and the copies are averaged, so that memory does not grow with the documents.
    """
    spark = docs.sparkSession
    found = _labelled_candidates(docs).persist()
    parts = max(1, math.ceil(found.count() / (fit_rows // 2)))
    windows, labels = generated_credentials(fit_rows // 2)
    made = spark.createDataFrame(
        [(bytearray(w.tobytes()), int(x)) for w, x in zip(windows, labels, strict=True)], "seen binary, label int")
    made = made.crossJoin(spark.range(parts).select(F.col("id").alias("part")))
    rows = found.withColumn("part", F.pmod(F.xxhash64("seen"), F.lit(parts))).unionByName(made)
    rows = rows.withColumn("held", F.pmod(F.xxhash64("seen", F.lit(1)), F.lit(5)) == 0).persist()
    network = CharacterNetwork()
    for number in range(ROUNDS):
        _learn_round(rows.where("NOT held").select("part", "seen", "label"), network, number)

    def odds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            steps = np.floor(np.clip(network.log_odds(_read_windows(batch.column("seen"))), -60, 60) * 256)
            yield pa.RecordBatch.from_arrays([pa.array(steps.astype(np.int32)), batch.column("label")], names=["odds", "label"])

    # Log odds are counted in steps of 1/256, so all held-back rows fit in one small table.
    held = rows.where("held").select("seen", "label").mapInArrow(odds, "odds int, label int")
    counted = np.array(sorted(map(tuple, held.groupBy("odds", "label").count().collect())), float).reshape(-1, 3)
    network.calibrate(counted[:, 0] / 256, counted[:, 1], counted[:, 2])
    rows.unpersist()
    found.unpersist()
    return network


def text_spans(texts: pa.Array, network: CharacterNetwork) -> Iterator[tuple[int, list[tuple[str, int, int]]]]:
    """(row, spans) of the texts with a finding; network spans never overlap pattern spans."""
    waiting, windows, owners, count = [], [], [], 0
    for row, data, starts, ends, may_match in _candidates(texts):
        fixed = pattern_spans(data.tobytes().decode()) if may_match else []
        a, b = _characters(data, starts).tolist(), _characters(data, ends).tolist()
        free = [i for i in range(len(a)) if not any(s < b[i] and a[i] < e for _, s, e in fixed)]
        places, owner = _cover(starts[free], ends[free])
        windows.append(_windows(data, places))
        owners.append(owner + count)
        count += len(free)
        waiting.append((row, fixed, [("model", a[i], b[i]) for i in free]))
    likely = np.zeros(count, bool)
    if count:
        # A candidate counts by its most suspicious window.
        np.logical_or.at(likely, np.concatenate(owners), network.score(np.concatenate(windows)) >= network.threshold)
    place = 0
    for row, fixed, more in waiting:
        spans = fixed + [s for s, good in zip(more, likely[place : place + len(more)], strict=True) if good]
        place += len(more)
        if spans:
            yield row, sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, network: CharacterNetwork) -> DataFrame:
    """doc_id and spans (kind, start, end in characters) of every document.

    NULL and empty texts have no span. Repeated rows each have their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans: list[list] = [[] for _ in range(batch.num_rows)]
            for row, found in text_spans(batch.column("text"), shared.value):
                spans[row] = [dict(zip(("kind", "start", "end"), s, strict=True)) for s in found]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<kind:string,start:long,end:long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, schema)


def redact(docs: DataFrame, network: CharacterNetwork, mark: str = "[secret]") -> DataFrame:
    """``docs`` (any columns, among them text) with every finding replaced by ``mark``; NULL texts stay NULL."""
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("string")
    def clean(texts):
        texts = texts.copy()
        for row, spans in text_spans(pa.array(texts, pa.string(), from_pandas=True), shared.value):
            text, parts, place = texts.iloc[row], [], 0
            for _, start, end in spans:
                if start >= place:
                    parts += [text[place:start], mark]
                place = max(place, end)
            texts.iloc[row] = "".join([*parts, text[place:]])
        return texts

    return docs.withColumn("text", clean("text"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Findings of every document: counts by pattern, a digest of the pattern spans, and all spans.

    doc_id, n_assign, n_access, n_hex, base_sha256 and spans, a comma-joined kind:start:end list.
    """
    docs = read_table(spark, root, "documents")
    found = find_secrets(docs, fit_network(docs))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *(count(kind) for kind in KINDS[:3]),
        F.sha2(joined(F.filter("spans", lambda s: s.kind != "model")).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )

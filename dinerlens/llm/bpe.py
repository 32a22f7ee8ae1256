"""Byte-pair encoding and decoding by dynamic programming over word prefixes.

Merging pairs in rank order gives every prefix of a word one last token. For each prefix
the candidates are the vocabulary entries that end there, which an automaton over the
vocabulary lists in one pass; the right one is the entry that the last token of the prefix
before it can precede without merging across the border. Following these tokens back from
the end of the word gives exactly the ids that rank-ordered merging gives, without merging.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinerlens.llm.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
# Words whose ids a task keeps at hand; two generations, so that frequent words stay.
REMEMBERED = 100_000
_END = "\0"


def _byte_characters() -> list[str]:
    """The visible character that stands for each byte in vocabulary entries."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    shifted = iter(range(256, 512))
    return [chr(b) if b in visible else chr(next(shifted)) for b in range(256)]


class _Recent(dict):
    """A dictionary that forgets entries not asked for lately."""

    older: dict = {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is not None:
            self.keep(key, value)
        return value

    def keep(self, key, value) -> None:
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[key] = value


class WordPairs:
    """A lower-casing tokenizer whose vocabulary entries mark word ends.

    ``settings`` is the content of its JSON file. Only that is sent to tasks; the automaton
    is built where it is first used.
    """

    def __init__(self, settings: str):
        self.settings = settings

    def __getstate__(self) -> dict:
        return {"settings": self.settings}

    def __getattr__(self, name: str):
        if name.startswith("__") or "automaton" in self.__dict__:
            raise AttributeError(name)
        self._build()
        return getattr(self, name)

    def _build(self) -> None:
        content = json.loads(self.settings)
        model, suffix = content["model"], content["model"]["end_of_word_suffix"]
        self.automaton = ahocorasick.Automaton()
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.strings = np.full(max([*model["vocab"].values(), *self.special.values()]) + 1, None, object)
        for text, number in [*model["vocab"].items(), *self.special.items()]:
            self.strings[number] = text
        ids = model["vocab"]
        # Rank of a token is that of the merge that makes it; single characters come first.
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank = dict.fromkeys(ids.values(), -1)
        self.merged: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            token = ids[left + right]
            self.rank[token], self.parts[token] = rank, (ids[left], ids[right])
            self.merged[ids[left], ids[right]] = rank
        self.fits: dict[tuple[int, int], bool] = {}
        for text, number in ids.items():
            if number not in self.parts or self._compatible(*self.parts[number], self.rank[number]):
                key = text.removesuffix(suffix) + _END if text.endswith(suffix) else text
                self.automaton.add_word(key, (len(key), number))
        self.automaton.make_automaton()
        self.characters = dict(enumerate(_byte_characters()))
        self.pieces = regex.compile(
            r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+", regex.V1
        )
        self.spaces = regex.compile(r"\p{White_Space}+")
        self.marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")
        self.known_words, self.known_pieces = _Recent(), _Recent()

    def _compatible(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether rank-ordered merging leaves ``left`` and ``right`` as two tokens.

        Undo the later of the two merges step by step; they stay apart unless some pair at
        the border would have merged first. Equal ranks merge from the left. ``before``
        looks only at merges of a lower rank.
        """
        rank, merged = self.rank, self.merged
        limit = before if before is not None else len(merged)
        while True:
            pair = merged.get((left, right))
            if pair is not None and pair < limit:
                return False
            # The left token's last merge happens before an equal merge on the right.
            if rank[left] < 0 and rank[right] < 0:
                return True
            if rank[left] > rank[right]:
                limit = min(limit, rank[left])
                left = self.parts[left][1]
            else:
                limit = min(limit, rank[right] + 1)
                right = self.parts[right][0]

    def _piece(self, piece: str) -> tuple[int, ...]:
        text = "".join(map(self.characters.__getitem__, piece.encode())) + _END
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        last[0] = (0, -1)
        fits = self.fits
        for end, (length, token) in self.automaton.iter(text):
            start = end + 1 - length
            previous = last[start]
            if previous is None or last[end + 1] is not None:
                continue
            if start:
                pair = (previous[1], token)
                fit = fits.get(pair)
                if fit is None:
                    if len(fits) > 4 * REMEMBERED:
                        fits.clear()
                    fit = fits[pair] = self._compatible(*pair)
                if not fit:
                    continue
            last[end + 1] = (start, token)
        ids, place = [], len(text)
        while place:
            place, token = last[place]
            ids.append(token)
        return tuple(reversed(ids))

    def _word(self, word: str) -> bytes:
        ids = []
        # Lower case goes character by character, without the rule for a final sigma.
        for piece in self.pieces.findall(unicodedata.normalize("NFC", word).replace("Σ", "σ").lower()):
            found = self.known_pieces[piece]
            if found is None:
                found = self._piece(piece)
                self.known_pieces.keep(piece, found)
            ids += found
        return np.array(ids, "<u4").tobytes()

    def _plain(self, text: str) -> Iterator[bytes]:
        known = self.known_words
        unusual = any(c in text for c in "\x1c\x1d\x1e\x1f")
        for word in self.spaces.split(text) if unusual else text.split():
            ids = known[word]
            if ids is None:
                ids = self._word(word)
                known.keep(word, ids)
            yield ids

    def encode(self, text: str | None) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers; NULL is an empty text."""
        if not text:
            return b""
        found, place = [], 0
        for mark in self.marks.finditer(text) if "<|" in text else ():
            found += self._plain(text[place : mark.start()])
            found.append(self.special[mark[0]].to_bytes(4, "little"))
            place = mark.end()
        found += self._plain(text[place:])
        return b"".join(found)

    def decode(self, ids: bytes) -> str:
        """The vocabulary entries of the ids, separated by spaces."""
        return " ".join(self.strings[np.frombuffer(ids, "<u4")].tolist())


def load_tokenizer(path: str) -> WordPairs:
    with open(path, encoding="utf-8") as file:
        return WordPairs(file.read())


def encode_documents(docs: DataFrame, tokenizer: WordPairs) -> DataFrame:
    """doc_id and token_ids (array of long) of every document; NULL and empty texts have no ids."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _portions(batch):
                found = [shared.value.encode(text) for text in part.column("text").to_pylist()]
                ends = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
                ids = pa.array(np.frombuffer(b"".join(found), "<u4").astype(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.ListArray.from_arrays(pa.array(ends), ids)],
                    names=["doc_id", "token_ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, token_ids array<long>")


def _portions(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    for first in range(0, batch.num_rows, rows):
        yield batch.slice(first, rows)


def round_trip_digests(docs: DataFrame, tokenizer: WordPairs) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both instead of the tokens.

    doc_id, n_tokens, ids_sha256 (of the ids as little-endian 32-bit integers) and
    decoded_sha256 (of the decoded text in UTF-8).
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            rows = []
            for part in _portions(batch):
                for text in part.column("text").to_pylist():
                    ids = codec.encode(text)
                    decoded = hashlib.sha256(codec.decode(ids).encode()).hexdigest()
                    rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded))
            count, ids, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count, pa.int64()), pa.array(ids, pa.string()),
                 pa.array(decoded, pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digest, schema)


def document_tokens(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Token count and digests of every document; ``folder`` (or TOKENIZER_DIR) holds the tokenizer."""
    tokenizer = load_tokenizer(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    return round_trip_digests(read_table(spark, root, "documents"), tokenizer)

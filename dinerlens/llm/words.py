"""Words of a batch of texts as NumPy arrays.

Texts are cut into words and the words are hashed with array operations over the raw
UTF-8 bytes, so no Python code runs per word. A word's hash depends on its bytes only:
equal words have equal hashes in every task and every run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once; a longer text is handled alone.
SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def _separators(is_separator) -> np.ndarray:
    """Byte table: 0 for bytes between words, else the byte with A-Z in lower case."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[[b for b in range(128) if is_separator(b)]] = 0
    return table


# Words are runs of anything but space, tab, newline, vertical tab, form feed and return.
SPACED = _separators(lambda b: b == 32 or 9 <= b <= 13)
# Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = _separators(lambda b: not chr(b).isalnum())
# "Words" are whole lines.
LINES = _separators(lambda b: b == 10)


@dataclass
class Words:
    """``hash``, first byte ``start``, last byte + 1 ``end`` and text number ``doc`` of each
    word of ``count`` texts; ``bounds[d]:bounds[d + 1]`` are the words of text ``d``."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    bounds: np.ndarray
    sums: np.ndarray

    def prefix_hash(self, length: int) -> np.ndarray:
        """Hashes of the first ``length`` bytes of each word; 0 for shorter words."""
        fits = self.end - self.start >= length
        last = np.minimum(self.start + length, self.end)
        return np.where(fits, mix((self.sums[last] - self.sums[self.start]) * _inverses[self.start]), np.uint64(0))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _grow_powers(length: int) -> None:
    global _powers, _inverses
    if len(_powers) < length:
        size = max(length, SLICE_BYTES + 1)
        for name, factor in (("_powers", _MULTIPLIER), ("_inverses", pow(_MULTIPLIER, -1, 2**64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of texts of about ``SLICE_BYTES``.

    Yields (first text, last text + 1, UTF-8 bytes, text offsets in them). NULL texts are empty.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(len(texts), max(first + 1, last))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def find_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = SPACED) -> Words:
    """The words of the texts that ``offsets`` mark in ``data``, as ``table`` separates them."""
    size, count = len(data), len(offsets) - 1
    _grow_powers(size + 1)
    lower = table[data]
    inside = lower != 0
    new_text = np.zeros(size + 1, bool)
    new_text[offsets] = True
    begins, ends = inside.copy(), inside.copy()
    if size:
        begins[1:] &= ~inside[:-1] | new_text[1:-1]
        ends[:-1] &= ~inside[1:] | new_text[1:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[lower] * _powers[:size], out=sums[1:])
    bounds = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(count), np.diff(bounds))
    return Words(mix((sums[end] - sums[start]) * _inverses[start]), start, end, doc, bounds, sums)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every run of ``length`` values; run ``i`` starts at value ``i``."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total = total * np.uint64(_MULTIPLIER) + hashes[i : i + count]
    return mix(total)


def shingle_sets(words: Words, length: int) -> Iterator[np.ndarray]:
    """For each text its distinct ``length``-word shingles as sorted hashes.

    A text of fewer words has its whole word sequence as its one shingle; a text without
    words has none.
    """
    runs = run_hashes(words.hash, length)
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True):
        if last - first >= length:
            yield np.unique(runs[first : last - length + 1])
        else:
            yield run_hashes(words.hash[first:last], last - first) if last > first else runs[:0]

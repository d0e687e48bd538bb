"""Words of many texts at once, as numpy arrays.

A word is a run of characters other than space and the controls 9 to 13.
Texts are handled as one block of UTF-8 bytes; no separator occurs inside a
multi-byte character, so byte runs and character runs agree.  Words, word
windows and whole texts are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer single text is handled alone.
SLICE_BYTES = 4 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    global _powers, _inverses
    if len(_powers) < n:
        size = 1 << int(n - 1).bit_length()
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        for name, base in (("_powers", _BASE), ("_inverses", inverse)):
            table = np.full(size, base)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _powers[:n], _inverses[:n]


@dataclass
class Words:
    """Words of a block of texts.  Text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray


def split_words(texts: pa.Array, lower: bool = False, between: np.ndarray = _SPACE) -> Words:
    """Split texts (null: empty) into words; ``lower`` folds A-Z into a-z.

    ``between`` marks the byte values that separate words.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(texts) + 1, np.int64), np.zeros(0, np.uint64))
    inside = ~between[data]
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    left, right = cut[:-1].copy(), cut[1:].copy()
    left[1:] |= ~inside[:-1]
    right[:-1] |= ~inside[1:]
    start = np.flatnonzero(inside & left)
    end = np.flatnonzero(inside & right) + 1
    power, inverse = _power_tables(n)
    total = np.zeros(n + 1, np.uint64)
    weighted = (_LOWER_VALUES if lower else _VALUES)[data]
    weighted *= power
    np.cumsum(weighted, out=total[1:])
    value = (total[end] - total[start]) * inverse[start] + (end - start).astype(np.uint64)
    return Words(data, start, end, np.searchsorted(start, bounds), mix(value))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rabin-Karp hash of each run of ``size`` word hashes, one for each start."""
    n = len(words)
    if n < size:
        return np.zeros(0, np.uint64)
    power, inverse = _power_tables(n)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(words * power, out=total[1:])
    return mix((total[size:] - total[:-size]) * inverse[:n - size + 1] + np.uint64(size))


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """Marks the word positions at which a window fits into its own text."""
    n = int(first[-1])
    fits = np.ones(n, bool)
    for back in range(1, size):
        last = first[1:] - back
        fits[last[last >= first[:-1]]] = False
    return fits


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingles; a shorter text is one shingle."""
    hashes = window_hashes(words.hash, size)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= size:
            found = np.sort(hashes[a:b - size + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif b > a:
            sets.append(window_hashes(words.hash[a:b], b - a))
        else:
            sets.append(hashes[:0])
    return sets


def slices(batches: Iterator[pa.RecordBatch], column: str,
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts in ``column`` hold about ``size`` bytes."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = np.cumsum(lengths, dtype=np.int64) // size
        at = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
        for a, b in zip(at[:-1], at[1:], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of the ``text`` column, lower-cased, with their counts in a large slice."""
    for large in slices(batches, "text", 3 * SLICE_BYTES):
        found = [split_words(b.column("text"), lower=True).hash for b in slices(iter([large]), "text")]
        words, n = np.unique(np.concatenate(found), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

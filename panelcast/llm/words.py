"""Word splitting and hashing over Arrow text columns, a batch at a time.

By default a word is a run of bytes other than space and the control characters
tab to carriage return, and ASCII capitals count as small letters.  Everything
runs on the UTF-8 buffers of a batch with NumPy, so no Python object is made
per word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

# The kind of each byte: 0 separates words, and a word is a run of one kind.
SPACED = np.ones(256, np.uint8)
SPACED[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = 0
# Letters and digits (with all of UTF-8 beyond ASCII) apart from punctuation.
LETTERS_AND_MARKS = SPACED * 2
LETTERS_AND_MARKS[[b for b in range(256) if b >= 128 or chr(b).isalnum()]] = 1
LETTERS_AND_MARKS[:33] = 0
LETTERS = (LETTERS_AND_MARKS == 1).astype(np.uint8)
_AS_IS = np.arange(256, dtype=np.uint8)
_LOWER = _AS_IS.copy()
_LOWER[ord("A"):ord("Z") + 1] += 32

# Words are hashed in pieces of about this many bytes, which bounds the
# working memory however long a text is.
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _BASE_INVERSE: np.ones(1, np.uint64)}


@dataclass
class Words:
    """Hashes of all words of a batch; text i has words ``first[i]`` to ``first[i + 1]``.

    Word j is ``data[starts[j]:ends[j]]``, with capitals lowered if they are in the hashes.
    """

    hashes: np.ndarray
    first: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers[base]
    if len(table) < size:
        size = 1 << (size - 1).bit_length()
        table = np.full(size, base, np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each text; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def _word_bounds(data: np.ndarray, bounds: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    kind = kinds[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    turns = (kind[1:] != kind[:-1]) | edge[1:-1]
    opens = kind > 0
    closes = opens.copy()
    opens[1:] &= turns
    closes[:-1] &= turns
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def hash_words(texts: pa.Array, kinds: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Hash each word of each text, by default with capitals A to Z lowered."""
    data, bounds = text_buffer(texts)
    starts, ends = _word_bounds(data, bounds, kinds)
    letters = _LOWER if lower else _AS_IS
    hashes = np.empty(len(starts), np.uint64)
    done = 0
    while done < len(starts):
        low = int(starts[done])
        upto = max(done + 1, int(np.searchsorted(ends, low + _PIECE, side="right")))
        high = int(ends[upto - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((letters[data[low:high]].astype(np.uint64) + np.uint64(1))
                  * _power_table(_BASE, high - low)[:high - low], out=sums[1:])
        a, b = starts[done:upto] - low, ends[done:upto] - low
        hashes[done:upto] = (sums[b] - sums[a]) * _power_table(_BASE_INVERSE, high - low)[a]
        done = upto
    return Words(mix(hashes), np.searchsorted(starts, bounds), letters[data], starts, ends)


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted, one text after another, and each text's first index.

    A text with fewer words than a shingle has its whole sequence as its only
    shingle; a text without words has none.
    """
    h, first = words.hashes, words.first
    weights = mix(np.arange(1, size + 1, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    rolled = np.zeros(max(0, len(h) - size + 1), np.uint64)
    for i in range(size):
        rolled += h[i:i + len(rolled)] * weights[i]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(rolled[a:b - size + 1]))
        elif b > a:
            short = (h[a:b] * weights[:b - a]).sum(dtype=np.uint64)
            sets.append(mix(np.array([short + np.uint64(b - a)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    lengths = np.array([len(s) for s in sets], np.int64)
    return (np.concatenate(sets) if sets else np.zeros(0, np.uint64)), np.r_[0, np.cumsum(lengths)]


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 8 << 20):
    """Cut a batch into runs of rows whose texts together stay near ``most_bytes``.

    A single longer text is a run of its own.
    """
    _, bounds = text_buffer(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + most_bytes, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end

"""Words of whole Arrow text columns as NumPy arrays, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MARK = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: First bytes, or first and second ones, of characters in scripts without spaces between words: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = np.isin(np.arange(256), range(0xE3, 0xEA))
_UNSPACED_PAIRS = {0xE0: range(0xB8, 0xBC), 0xE1: [0x80, 0x81, 0x82, 0x9E, 0x9F], 0xF0: range(0xA0, 0xB4)}
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_RNG = np.random.default_rng(20240501)
_BYTE = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_LOWER = _BYTE[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
#: Odd factors for the words of a shingle, first to last.
_PLACES = _RNG.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones((2, 0), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over the whole number; one to one."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers_up_to(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        size = max(n, 2 * _powers.shape[1])
        _powers = np.vstack([np.cumprod(np.full(size, b, np.uint64)) for b in (_BASE, _BASE_INVERSE)])
    return _powers


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each row begins (one more entry for the end); null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(at):
        at = np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return raw, at - at[0]


@dataclass
class Words:
    """Words of a batch in order: 64-bit hashes, byte spans, and where each row's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def of(self, row: int) -> np.ndarray:
        return self.hashes[self.rows[row] : self.rows[row + 1]]


def _unspaced(raw: np.ndarray) -> np.ndarray:
    """Whether a character of a script without spaces begins at each byte."""
    out, after = _UNSPACED[raw], np.append(raw[1:], np.uint8(0))
    for lead, seconds in _UNSPACED_PAIRS.items():
        at = np.flatnonzero(raw == lead)
        out[at] = np.isin(after[at], list(seconds))
    return out


def words_of(texts: pa.Array, lower: bool = True, marks: bool = False, characters: bool = False) -> Words:
    """Runs of characters other than ASCII white space; ``lower`` hashes A-Z as a-z.

    With ``marks``, ASCII punctuation and symbols part words too.  With
    ``characters``, so does each character of a script that puts no spaces
    between words; it is a word of its own.
    """
    raw, at = utf8(texts)
    if not len(raw):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(at), np.int64))
    space = (_MARK if marks else _SPACE)[raw]
    first = ~space
    last = first.copy()
    begins = at[(at > 0) & (at < len(raw))]
    edge = np.zeros(len(raw) + 1, bool)
    edge[begins] = True
    if characters and len(alone := np.flatnonzero(_unspaced(raw))):
        edge[alone] = True
        edge[np.minimum(alone + np.where(raw[alone] >= 0xF0, 4, 3), len(raw))] = True
    first[1:] &= space[:-1] | edge[1:-1]
    last[:-1] &= space[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(span_hashes(raw, starts, ends, lower), starts, ends, np.searchsorted(starts, at))


class SpanHashes:
    """64-bit hashes of any spans of ``raw``; equal bytes have equal hashes wherever they stand."""

    def __init__(self, raw: np.ndarray, lower: bool = False):
        up, self._down = _powers_up_to(len(raw) + 1)
        self._summed = np.empty(len(raw) + 1, np.uint64)
        self._summed[0] = 0
        np.cumsum((_BYTE_LOWER if lower else _BYTE)[raw] * up[: len(raw)], out=self._summed[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._summed[ends] - self._summed[starts]) * self._down[starts])


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """A hash for each span."""
    return SpanHashes(raw, lower)(starts, ends)


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices of many spans, one after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct ``size``-word shingles of one text, sorted; a shorter text is one shingle, an empty one has none."""
    if len(words) == 0:
        return words
    n = max(1, len(words) - size + 1)
    out = np.full(n, len(words) if len(words) < size else 0, np.uint64)
    for k in range(min(size, len(words))):
        out += words[k : k + n] * _PLACES[k]
    return np.unique(mix(out))


def by_size(batch: pa.RecordBatch, column: int, most_bytes: int = 2 << 20):
    """Slices of ``batch`` whose texts hold about ``most_bytes``; a longer text is a slice of its own."""
    _, at = utf8(batch.column(column))
    begin = 0
    while begin < len(batch):
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + most_bytes, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end

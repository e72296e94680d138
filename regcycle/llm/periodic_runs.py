"""Stretches of a text that repeat themselves, found as the runs of its word sequence.

A run repeats a word sequence that is smaller than all its rotations, its
Lyndon root, and that root is the longest Lyndon word beginning where it
stands, either in the words' order or in the reverse order.  The first phase of
Baier's suffix sorter gives the length of that word at every position: it
groups positions by what follows them, takes the groups from the highest down,
and lets each group lengthen the words of the positions right before it.  Each
root is then extended for as long as words repeat at its distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regcycle.llm.words import by_size, mix, words_of


def lyndon_lengths(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that begins at each position; ``ranks`` are letters in order."""
    n, letters = len(ranks), max(ranks, default=-1) + 1
    members: list[list[int]] = [[] for _ in range(letters)]
    for i, rank in enumerate(ranks):
        members[rank].append(i)
    size, group, lengths = [1] * letters, list(ranks), [0] * n
    lower, higher = list(range(-1, letters - 1)), list(range(1, letters + 1))
    left, right = list(range(-1, n)), list(range(1, n + 2))  # neighbours among positions of lower groups
    now = letters - 1
    while now >= 0:
        before = []
        for i in members[now]:
            if group[i] == now:  # else it has moved to a higher group
                lengths[i] = size[now]
                right[left[i]] = right[i]
                left[right[i]] = left[i]
                if left[i] >= 0:
                    before.append(left[i])
        longer: dict[tuple[int, int], list[int]] = {}
        for i, followers in groupby(before):
            longer.setdefault((len(list(followers)), group[i]), []).append(i)
        # Right above the group they leave; the more copies of this group follow, the higher.
        for (times, old), moved in sorted(longer.items(), reverse=True):
            new, above = len(members), higher[old]
            members.append(moved)
            size.append(size[old] + times * size[now])
            lower.append(old)
            higher.append(above)
            lower[above], higher[old] = new, new
            for i in moved:
                group[i] = new
        now = lower[now]
    return lengths


def _alike(a: np.ndarray, b: np.ndarray) -> int:
    """How many entries ``a`` and ``b`` share before the first that differs."""
    n, begin, step = min(len(a), len(b)), 0, 32
    while begin < n:
        end = min(begin + step, n)
        differ = a[begin:end] != b[begin:end]
        if differ.any():
            return begin + int(differ.argmax())
        begin, step = end, 2 * step
    return n


def runs_of(words: np.ndarray, least_words: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``words`` that is long enough, in order."""
    n, found = len(words), set()
    ranks = np.unique(words, return_inverse=True)[1]
    for order in (ranks, ranks.max(initial=0) - ranks):
        period = np.array(lyndon_lengths(order.tolist()), np.int64)
        start = np.flatnonzero(np.arange(n) + period < n)
        start = start[words[start] == words[start + period[start]]]
        ends: dict[int, int] = {}
        for i, p in zip(start.tolist(), period[start].tolist()):
            if i + p < ends.get(p, 0):
                continue  # another root of the run found last
            end = i + p + _alike(words[i:], words[i + p :])
            begin = i - _alike(words[:i][::-1], words[: i + p][::-1])
            ends[p] = end
            if end - begin >= max(least_words, least_repeats * p):
                found.add((begin, end - begin, p))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _repeated(words: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Which words lie in a window of ``size`` words that occurs again in the same text.  ``rows``: the text of each word."""
    if len(words) < size:
        return np.zeros(len(words), bool)
    n = len(words) - size + 1
    windows = mix(rows[:n].astype(np.uint64) + np.uint64(1))
    for k in range(size):
        windows *= np.uint64(0x9E3779B97F4A7C15)
        windows += words[k : k + n]
    whole = rows[:n] == rows[size - 1 :]
    ordered = np.sort(windows[whole])
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return np.zeros(len(words), bool)
    hit = whole & (twice[np.minimum(np.searchsorted(twice, windows), len(twice) - 1)] == windows)
    covers = np.zeros(len(words) + 1, np.int64)
    covers[:n] += hit
    covers[size : size + n] -= hit
    return np.cumsum(covers)[:-1] > 0


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 24, least_repeats: int = 3) -> DataFrame:
    """The runs of every text and the text without their repeats.

    A run is a stretch of words with a smallest period ``period``: words that
    far apart are the same, and no word beside the stretch goes on with it.
    Those of at least ``least_words`` words and ``least_repeats`` (2 or more)
    periods count.  Returns ``id_col``, ``n_words``, ``runs`` (``start``, ``length`` and
    ``period`` in words, by start, then period) and ``collapsed``: the words, one space apart,
    less those that lie in a run after its first period.

    A null or empty text has no words, no runs and an empty ``collapsed``.
    Repeated rows and ids, null included, are answered row by row; an empty
    table gives an empty result; other columns are not looked at.  Time grows
    in proportion to a text's length, and a text is never cut.
    """
    if least_repeats < 2:
        raise ValueError(f"a run repeats at least twice, not {least_repeats} times")
    # A run's words lie in windows of this size that occur again one period on; other words need no sorting.
    window = max(1, -(-least_words * (least_repeats - 1) // least_repeats))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in by_size(batch, 1)):
            words = words_of(batch.column(1), lower=False)
            rows = np.repeat(np.arange(len(batch)), np.diff(words.rows))
            inside = np.flatnonzero(_repeated(words.hashes, rows, window))
            parted = np.flatnonzero((np.diff(inside) > 1) | (np.diff(rows[inside]) > 0)) + 1
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(batch))]
            for stretch in np.split(inside, parted) if len(inside) else []:
                row, begin = rows[stretch[0]], int(stretch[0])
                for start, length, period in runs_of(words.hashes[begin : begin + len(stretch)], least_words, least_repeats):
                    found[row].append((begin + start - int(words.rows[row]), length, period))
            left = []
            for text, runs in zip(batch.column(1).to_pylist(), found):
                parts = (text or "").encode().split()
                dropped = np.zeros(len(parts), bool)
                for start, length, period in runs:
                    dropped[start + period : start + length] = True
                left.append(b" ".join(x for x, drop in zip(parts, dropped) if not drop) if runs else b" ".join(parts))
            spans = [[dict(zip(("start", "length", "period"), x)) for x in runs] for runs in found]
            kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(words.rows)), pa.array(spans, kind), pa.array(left, pa.binary()).cast(pa.string())], [id_col, "n_words", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string"))
    return rows.mapInArrow(run, f"`{id_col}` {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string")

"""Finds passages of benchmark items in documents, edited ones included.

Distances are edits of whole words; case and ASCII punctuation do not count, and
in scripts without spaces each character is a word.
A random walk over a text (the CGK embedding) reads one word at each step and,
by a coin that the word and the step decide, moves on or stays.  Two texts that
differ by few edits give walks that mostly show the same words at the same
steps, so a few sampled steps are a key on which an item and a window of its
size meet.  Repeating the walk with other coins raises the recall; trials with
edited passages tell how many walks items of each length need.  A bit-parallel
edit distance decides every meeting.  Items of a few words are looked for as
exact copies only, because with edits they could stand in any text.
"""

from __future__ import annotations

import math
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regcycle.llm.words import Words, by_size, mix, utf8, words_of

#: Words of benchmark text that are searched for in one pass over the documents.
WORDS_PER_PASS = 2_000_000


def _pairs(words: np.ndarray) -> np.ndarray:
    return mix(words[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[1:])


def _triples(words: np.ndarray) -> np.ndarray:
    return _pairs(words)[:-1] * np.uint64(0xD6E8FEB86659FD93) + mix(words[2:])


def _sequences(words: np.ndarray, size: int) -> np.ndarray:
    """One number for each ``size`` neighbouring words."""
    out = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for k in range(size):
        out = mix(out + words[k : k + len(out)])
    return out


def closest(item: list[int], words: list[int]) -> tuple[int, int]:
    """The fewest edits that turn ``item`` into some part of ``words``, and where the first such part ends."""
    places: dict[int, int] = defaultdict(int)
    for i, w in enumerate(item):
        places[w] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, now = full, 0, len(item)
    best, end = now, 0
    for j, w in enumerate(words):
        same = places.get(w, 0)
        carry = (((same & up) + up) ^ up) | same
        rise, fall = down | ~(carry | up) & full, up & carry
        now += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        match = same | down
        up, down = fall | ~(match | rise) & full, rise & match
        if now < best:
            best, end = now, j + 1
    return best, end


def _keys(words: np.ndarray, starts: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """For each walk and start, the sampled part of the walk as one number."""
    last = int(steps.max())
    reach = np.zeros(len(words) + last + 3, np.int32)  # only these words can be read
    np.add.at(reach, starts, 1)
    np.add.at(reach, starts + last + 2, -1)
    read = np.cumsum(reach) > 0
    own = np.append(words, np.zeros(last + 3, np.uint64))[read]
    after = np.append(_pairs(own), np.uint64(0))  # each word with the next one
    walk = np.arange(len(steps), dtype=np.uint64)[:, None]
    base = np.arange(len(steps))[:, None] * len(own)
    at, places = base + (np.cumsum(read) - 1)[starts], []
    for step in range(last + 1):
        if step % 64 == 0:  # each word's coins for the next steps of each walk
            coins = mix(own + (walk << np.uint64(32)) + np.uint64(step)).ravel()
        places.append(at)
        at = at + ((coins[at] >> np.uint64(step % 64)) & np.uint64(1)).astype(np.int64)
    shown = np.stack(places)[steps.T, np.arange(len(steps))] - base  # sampled step, walk, start
    return mix(mix(after[shown[0]] + walk) + after[shown[1]])


def _edited(items: np.ndarray, edits: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``items`` one after another, each with so many words replaced, dropped or followed by a new one, and where each begins."""
    fresh = lambda n: rng.integers(0, 2**64, n, dtype=np.uint64)
    kinds = np.full(items.shape, -1)
    np.put_along_axis(kinds, rng.random(items.shape).argsort(1)[:, :edits], rng.integers(0, 3, (len(items), edits)), 1)
    copies = np.where(kinds == 1, 0, np.where(kinds == 2, 2, 1))
    words, ends = np.repeat(items.ravel(), copies.ravel()), np.cumsum(copies)
    changed = ends[np.isin(kinds, (0, 2)).ravel()] - 1
    words[changed] = fresh(len(changed))
    return words, np.concatenate([[0], np.cumsum(copies.sum(1))[:-1]])


@lru_cache(None)
def sampled_steps(shortest: int, size: int, edits: int, recall: float) -> np.ndarray:
    """Sampled steps of as many walks as find the share ``recall`` of passages of ``size`` words with ``edits`` edits.

    No step is beyond what items of ``shortest`` words show.
    """
    if not 0 < recall < 1:
        raise ValueError("recall must be between 0 and 1")
    trials, walks = math.ceil(10 / (1 - recall)), 16
    while True:
        rng = np.random.default_rng(size)
        steps = np.sort(rng.integers(0, shortest * 3 // 2, (walks, 2)), axis=1)
        found = np.zeros(walks)
        for part in np.array_split(np.arange(trials), trials * walks * size // 1_000_000 + 1):
            items = rng.integers(0, 2**64, (len(part), size), dtype=np.uint64)
            words, begins = _edited(items, edits, rng)
            own = _keys(items.ravel(), np.arange(len(part)) * size, steps)
            # A search walks from every word, so the neighbours of the first one count too.
            near = [_keys(words, np.clip(begins + k, 0, len(words) - 1), steps) == own for k in (-1, 0, 1)]
            found += np.logical_or.accumulate(np.any(near, axis=0)).sum(1)
        if found[-1] >= recall * trials:
            return steps[: int(np.argmax(found >= recall * trials)) + 1]
        walks *= 2


def steps_by_band(texts: list[str], edit_share: float, recall: float, least_words: int) -> dict[int, np.ndarray]:
    """The sampled steps for items of each band of similar lengths."""
    bands = defaultdict(set)
    for n in np.diff(words_of(pa.array(texts, pa.string()), marks=True, characters=True).rows).tolist():
        if n >= max(2, least_words):
            bands[_band(n)].add(n)
    edits = lambda n: int(edit_share * n)
    hardest = {band: max(sizes, key=lambda n: (edits(n) / n, n)) for band, sizes in bands.items()}
    return {band: sampled_steps(min(bands[band]), n, edits(n), recall) for band, n in hardest.items()}


def _band(size: int) -> int:
    return int(math.log(size, 1.1))


class Items:
    """Benchmark items with the keys of their sampled walks."""

    def __init__(self, ids: list, texts: list[str], edit_share: float, steps_of: dict[int, np.ndarray], least_words: int):
        found = words_of(pa.array(texts, pa.string()), marks=True, characters=True)
        kept = [(i, w) for i, w in ((ids[k], found.of(k)) for k in range(len(ids))) if len(w) >= max(2, least_words)]
        self.ids, self.words = [i for i, _ in kept], [w for _, w in kept]
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for k, i in enumerate(ids):
            if 0 < len(w := found.of(k)) < max(2, least_words):
                self.short[len(w)][int(_sequences(w, len(w))[0])].append(len(self.ids))
                self.ids.append(i)
        self.lists = [w.tolist() for w in self.words]
        self.edits = [int(edit_share * len(w)) for w in self.words]
        self.bits = max(16, int(32 * sum(map(len, self.words))).bit_length())
        self.seen = np.zeros((2, 1 << self.bits), bool)
        for w in self.words:
            for seen, runs in zip(self.seen, (_pairs(w), _triples(w))):
                seen[self._slot(runs)] = True
        # Items of similar length share their sampled steps, nearly all of them before the shortest one's end.
        by_length = defaultdict(list)
        for k, w in enumerate(self.words):
            by_length[_band(len(w))].append(k)
        self.bands = []
        for band, members in by_length.items():
            steps = steps_of[band]
            # An edit changes at most two pairs and three triples of neighbouring words, so a passage keeps at least so many of its item's.
            need = max(1, min(len(self.words[k]) - 1 - 2 * self.edits[k] for k in members)), min(len(self.words[k]) - 2 - 3 * self.edits[k] for k in members)
            span = max(len(self.words[k]) + self.edits[k] for k in members)
            sizes = np.array([len(self.words[k]) for k in members])
            keys = _keys(np.concatenate([self.words[k] for k in members]), np.cumsum(sizes) - sizes, steps)
            table = defaultdict(set)
            for k, column in zip(members, keys.T.tolist()):
                for key in column:
                    table[key].add(k)
            self.bands.append((span, need, steps, np.fromiter(table, np.uint64, len(table)), table))

    def _slot(self, runs: np.ndarray) -> np.ndarray:
        return (runs >> np.uint64(64 - self.bits)).astype(np.int64)

    def search(self, found: Words) -> list[tuple[int, int, int, int, int]]:
        """(row, item, first word, end, edits) of the best passage of each item in each text of a batch."""
        return sorted([*self._edited(found), *self._exact(found)])

    def _exact(self, found: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """The first copy of each short item in each text; an item of one word must be all of the text."""
        for size, known in self.short.items():
            runs, seen = _sequences(found.hashes, size), set()
            places = np.flatnonzero(np.isin(runs, np.fromiter(known, np.uint64, len(known))))
            rows = np.searchsorted(found.rows, places, side="right") - 1
            for at, row in zip(places.tolist(), rows.tolist()):
                begin, stop = int(found.rows[row]), int(found.rows[row + 1])
                if at + size <= stop and (size > 1 or stop - begin == 1):
                    for k in known[int(runs[at])]:
                        if (row, k) not in seen:
                            seen.add((row, k))
                            yield row, k, at - begin, at - begin + size, 0

    def _edited(self, found: Words) -> list[tuple[int, int, int, int, int]]:
        words = found.hashes
        if len(words) < 2 or not self.words:
            return []
        totals = []
        for size, seen, runs in zip((2, 3), self.seen, (_pairs(words), _triples(words))):
            hit = np.zeros(len(words), bool)
            hit[: len(runs)] = seen[self._slot(runs)]
            for k in range(1, size):  # no run spans two texts
                hit[found.rows[found.rows >= k] - k] = False
            totals.append(np.concatenate([[0], np.cumsum(hit)]))
        met: dict[tuple[int, int], set[int]] = defaultdict(set)
        for span, need, steps, known, table in self.bands:
            ends = np.minimum(np.arange(len(words)) + span, len(words))
            starts = np.flatnonzero(np.logical_and(*(total[ends] - total[:-1] >= least for total, least in zip(totals, need))))
            for part in np.array_split(starts, len(starts) // 2000 + 1):
                if len(part):
                    keys = _keys(words, part, steps)
                    walk, column = np.nonzero(np.isin(keys, known))
                    rows = np.searchsorted(found.rows, part[column], side="right") - 1
                    for key, start, row in zip(keys[walk, column].tolist(), part[column].tolist(), rows.tolist()):
                        for k in table[key]:
                            met[row, k].add(start)
        out = []
        for (row, k), places in sorted(met.items()):
            size, most, best = len(self.words[k]), self.edits[k], None
            begin, stop = found.rows[row], found.rows[row + 1]
            ordered = deque(sorted(places))
            while ordered:  # neighbouring starts are checked as one stretch
                low = high = ordered[0]
                while ordered and ordered[0] <= high + size:
                    high = ordered.popleft()
                low, high = max(begin, low - most), min(stop, high + size + most)
                edits, end = closest(self.lists[k], words[low:high].tolist())
                if edits <= most and (best is None or edits < best[-1]):
                    _, back = closest(self.lists[k][::-1], words[low : low + end][::-1].tolist())
                    best = row, k, int(low + end - back - begin), int(low + end - begin), edits
            if best:
                out.append(best)
        return out


def _passes(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[list, list[str]]]:
    """The benchmark's items in parts of a bounded number of words."""
    rows = benchmark.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text")).where("text is not null").distinct()
    words = rows.agg(F.sum(F.length("text") / 5)).first()[0] or 0
    parts = math.ceil(words / WORDS_PER_PASS)
    for part in range(parts):
        found = sorted(rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect(), key=lambda r: (r["id"] is None, r["id"], r["text"]))
        yield [r["id"] for r in found], [r["text"] for r in found]


def find_passages(
    docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text_col: str = "text",
    edit_share: float = 0.2, recall: float = 0.99, least_words: int = 8,
) -> DataFrame:
    """Benchmark items that ``docs`` contain: one row for each document and item, none for clean documents.

    Returns both ids, ``first_word`` and ``end_word`` (places among the text's
    words), ``edits`` (words added, dropped or replaced, at most ``edit_share``
    of the item's) and ``passage``, the text found.  Of passages with the most
    edits allowed, the share ``recall`` is found, of others more.  Items of fewer than
    ``least_words`` words are found as exact copies only, and those of a single
    word only where it is all of the text.  Null and empty texts and items match
    nothing; repeated rows each give their own matches.  Ids may be of any type.
    Texts of any length are searched to their end; other columns are not read.
    A large benchmark is searched for in several passes over the documents.
    """
    kinds = [docs.schema[doc_id].dataType, benchmark.schema[item_id].dataType]
    names = [doc_id, item_id, "first_word", "end_word", "edits", "passage"]
    schema = T.StructType([T.StructField(n, k) for n, k in zip(names, [*kinds, *[T.IntegerType()] * 3, T.StringType()])])
    source = docs.select(F.col(f"`{doc_id}`"), F.col(f"`{text_col}`"))
    id_type = benchmark.select(F.col(f"`{item_id}`")).limit(0).toArrow().schema.field(0).type
    out = docs.sparkSession.createDataFrame([], schema)
    for ids, texts in _passes(benchmark, item_id, text_col):
        steps = steps_by_band(texts, edit_share, recall, least_words)

        def run(batches: Iterator[pa.RecordBatch], ids=ids, texts=texts, steps=steps) -> Iterator[pa.RecordBatch]:
            items = Items(ids, texts, edit_share, steps, least_words)
            for batch in (part for batch in batches for part in by_size(batch, 1)):
                words = words_of(batch.column(1), marks=True, characters=True)
                raw, rows = utf8(batch.column(1))[0], []
                for i, k, first, end, edits in items.search(words):
                    begin = int(words.rows[i])
                    text = raw[words.starts[begin + first] : words.ends[begin + end - 1]].tobytes().decode("utf-8", "replace")
                    rows.append((batch.column(0)[i].as_py(), items.ids[k], first, end, edits, text))
                columns = list(zip(*rows)) or [[]] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [batch.column(0).type, id_type, pa.int32(), pa.int32(), pa.int32(), pa.string()])], names)

        out = out.union(source.mapInArrow(run, schema))
    return out


def without_passages(docs: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text_col: str = "text", edit_share: float = 0.2, recall: float = 0.99, least_words: int = 8) -> DataFrame:
    """``docs`` less the rows whose text holds a benchmark item, by the measures of ``find_passages``.

    Null and empty texts stay, as do all columns and repeated rows.
    """
    column, schema = docs.columns.index(text_col), docs.schema
    for ids, texts in _passes(benchmark, item_id, text_col):
        steps = steps_by_band(texts, edit_share, recall, least_words)

        def run(batches: Iterator[pa.RecordBatch], ids=ids, texts=texts, steps=steps) -> Iterator[pa.RecordBatch]:
            items = Items(ids, texts, edit_share, steps, least_words)
            for batch in (part for batch in batches for part in by_size(batch, column)):
                words = words_of(batch.column(column), marks=True, characters=True)
                clean = np.ones(len(batch), bool)
                clean[[row for row, *_ in items.search(words)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, schema)
    return docs

"""Language identification by cross-parsing entropy.

A text is cut, left to right, into the longest phrases that occur somewhere in
a language's labelled sample.  A text of that language needs few phrases, a
text of another one many.  A suffix automaton of each sample finds the longest
phrase while it reads; the automata share one table, which all texts of a batch
walk through together.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regcycle.llm.words import by_size, utf8

UNDETERMINED = "und"
#: Longer texts are parsed in pieces of so many letters; every letter counts.
PIECE = 1024


@lru_cache(1)
def _letters() -> np.ndarray:
    """For each code point its lower-case form if it is a letter, else 0."""
    out = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if unicodedata.category(x := chr(c))[0] == "L":
            out[c] = ord(low) if len(low := x.lower()) == 1 else c
    return out


def letters_only(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of each text, each run of other characters as one 0, and where each row begins."""
    raw, at = utf8(texts)
    points = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le", "surrogatepass"), np.uint32)
    rows = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[at] if len(raw) else at
    low = _letters()[np.minimum(points, 0x10FFFF)]
    letter = low > 0
    keep = letter.copy()
    if len(keep):
        keep[1:] |= letter[:-1]
        begins = rows[:-1][rows[:-1] < len(keep)]
        keep[begins] = letter[begins]  # a gap ends within its own text
    return low[keep], np.concatenate([[0], np.cumsum(keep)])[rows] if len(keep) else rows


def suffix_automaton(symbols: Iterable[int], alphabet: int) -> np.ndarray:
    """Next state for each state and symbol, -1 where no such substring exists; state 0 is the empty string."""
    nexts, link, length, last = [[-1] * alphabet], [-1], [0], 0
    for c in symbols:
        new, p = len(nexts), last
        nexts.append([-1] * alphabet)
        link.append(0)
        length.append(length[last] + 1)
        while p != -1 and nexts[p][c] == -1:
            nexts[p][c] = new
            p = link[p]
        if p != -1:
            q = nexts[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(nexts)
                nexts.append(nexts[q][:])
                link.append(link[q])
                length.append(length[p] + 1)
                while p != -1 and nexts[p][c] == q:
                    nexts[p][c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    return np.array(nexts, np.int32)


class PhraseCounter:
    """Counts the phrases each language needs for each text of a batch."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(samples)
        cleaned = [letters_only(pa.array([samples[x]]))[0] for x in self.languages]
        self.alphabet = np.unique(np.concatenate([np.zeros(1, np.uint32), *cleaned]))
        self.bits = [math.log2(len(x) + 2) for x in cleaned]
        tables, self.roots, states = [], [], 0
        width = len(self.alphabet) + 1  # the last symbol stands for letters that no sample has
        for x in cleaned:
            step = suffix_automaton(np.searchsorted(self.alphabet, x).tolist(), width)
            # A missing step ends the phrase and begins the next one with the same letter.
            ends = step < 0
            fresh = np.maximum(step[0], 0)
            step = np.where(ends, fresh[None, :], step) + states
            tables.append((step * width * 2 + ends).astype(np.int32))
            self.roots.append(states * width)
            states += len(step)
        self.width, self.step = width, np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Phrases by text and language, and the number of letters and gaps of each text."""
        low, rows = letters_only(texts)
        sizes = np.diff(rows)
        out = np.zeros((len(sizes), len(self.languages)), np.int64)
        if not len(low) or not self.languages:
            return out, sizes
        place = np.minimum(np.searchsorted(self.alphabet, low), len(self.alphabet) - 1)
        symbols = np.where(self.alphabet[place] == low, place, self.width - 1).astype(np.int32)
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(sizes)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = rows[:-1][owner] + nth * PIECE
        length = np.minimum(PIECE, rows[1:][owner] - begin)
        order = np.argsort(-length, kind="stable")
        owner, begin, length = owner[order], begin[order], length[order]
        alive = np.searchsorted(-length, -np.arange(PIECE), side="left")  # pieces longer than each place
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(owner), 1)
        phrases = np.ones(state.shape, np.int32)
        for i in range(int(length[0])):
            n = alive[i]
            got = self.step[state[:, :n] + symbols[begin[:n] + i]]
            phrases[:, :n] += got & 1
            state[:, :n] = got >> 1
        for k in range(len(self.languages)):
            out[:, k] = np.bincount(owner, phrases[k], len(sizes)).astype(np.int64)
        return out, sizes

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """The language with the fewest bits for its phrases, and its share of the belief; the first by name on a tie."""
        phrases, sizes = self.count(texts)
        if not self.languages:
            return [UNDETERMINED] * len(sizes), np.zeros(len(sizes))
        bits = phrases * np.array(self.bits)
        best = bits.argmin(1)
        belief = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -60)).sum(1)
        # A text that needs a phrase for almost every letter is in none of the languages.
        belief *= np.clip(2 - 2 * phrases.min(1) / np.maximum(sizes, 1), 0, 1)
        return [self.languages[k] if n else UNDETERMINED for k, n in zip(best, sizes)], np.where(sizes > 0, belief, 0.0)


def language_samples(labelled: DataFrame, text_col: str, lang_col: str, key: Column, texts_per_language: int, letters_per_language: int) -> dict[str, str]:
    """A bounded sample for each language: whole texts in the order of their hashed keys, repeats taken once.

    A text that alone would take more than a tenth of the letters comes after all shorter ones.
    """
    lang, text, size = F.col(f"`{lang_col}`"), F.col(f"`{text_col}`"), F.char_length(F.col(f"`{text_col}`"))
    found = labelled.select(lang.alias("lang"), text.alias("text"), F.xxhash64(key, lang, text).alias("at"), size.alias("size")).where("lang is not null and size > 0")
    late = F.greatest(F.col("size") - letters_per_language // 10, F.lit(0))
    # Texts stay out of the sort: only hashes are ranked, and Spark keeps the first few of each task before it shuffles.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(late, "at"))
    first = found.select("lang", "at", "size").withColumn("rank", rank).where(F.col("rank") <= texts_per_language).collect()
    picked, letters = set(), Counter()
    for r in sorted(set(first), key=lambda r: (r["lang"], r["rank"])):
        if r["at"] not in picked and (r["lang"] not in letters or letters[r["lang"]] + r["size"] <= letters_per_language):
            picked.add(r["at"])
            letters[r["lang"]] += r["size"]
    out: dict[str, list[str]] = {}
    for r in found.where(F.col("at").isin(picked)).select("lang", "text").distinct().orderBy("lang", "text").collect():
        out.setdefault(r["lang"], []).append(r["text"])
    return {lang: "\n".join(texts) for lang, texts in out.items()}


def identify(
    docs: DataFrame, labelled: DataFrame, key_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
    texts_per_language: int = 100, letters_per_language: int = 60_000,
) -> DataFrame:
    """``docs`` plus ``lang_pred`` and ``score`` (0 to 1), learned from ``labelled``.

    The model is fitted on whole texts, at most ``texts_per_language`` of each
    language with ``letters_per_language`` characters together (or one text, if
    all are longer); predictions read whole texts of any length.  A text that is null or has no letter is ``und`` with score 0, as is
    every text if nothing is labelled.  Repeated rows get equal results; an
    input column named like a result is replaced.
    """
    samples = language_samples(labelled, text_col, lang_col, F.col(f"`{key_col}`"), texts_per_language, letters_per_language)
    docs = docs.drop("lang_pred", "score")
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(samples)  # bounded by the two limits for each language
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in (part for batch in batches for part in by_size(batch, names.index(text_col))):
            counter = counter or _counter_of(shared)
            langs, score = counter.predict(batch.column(names.index(text_col)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(langs, pa.string()), pa.array(score, pa.float64())], [*names, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)


_counters: dict[int, PhraseCounter] = {}


def _counter_of(shared) -> PhraseCounter:
    """One automaton table for each worker process, whatever number of tasks it runs."""
    key = hash(tuple(sorted(shared.value.items())))
    if key not in _counters:
        _counters.clear()
        _counters[key] = PhraseCounter(shared.value)
    return _counters[key]

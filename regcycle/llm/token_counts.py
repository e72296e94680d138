"""Token counts under a unigram vocabulary, with one trie for the pre-tokens of many texts.

The best segmentation of a pre-token builds on that of its prefixes.  The
distinct pre-tokens of a batch form a trie whose nodes are those prefixes, so
each prefix is scored once, however many words share it.  Words too long to share
their prefixes are scored one by one.

The tokens' probabilities are learned from the texts by
expectation-maximisation over the same trie: each node holds the probability
of its prefix under all segmentations, and the occurrences of the words that
end there flow back to the tokens that lead to it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regcycle.llm.byte_bpe import ByteBpe, load
from regcycle.llm.tables import stored
from regcycle.llm.words import SpanHashes, by_size, gather, span_hashes, utf8


#: Words of more bytes share no prefixes worth a trie, and would make it very deep.
LONG = 64
#: ASCII white space, and the first bytes of all other white space in UTF-8.
_MAYBE_SPACE = np.isin(np.arange(256), [*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3])


class Unigrams:
    """Tokens with the logarithm of their probability; all are equally probable if no ``scores`` are given."""

    def __init__(self, tokens: list[bytes], scores: np.ndarray | None = None):
        data, sizes = np.frombuffer(b"".join(tokens), np.uint8), np.array([len(t) for t in tokens])
        starts = np.cumsum(sizes) - sizes
        hashes = span_hashes(data, starts, starts + sizes)
        self.ids = np.argsort(hashes, kind="stable")
        self.hashes = hashes[self.ids]
        self.scores = np.full(len(tokens), -math.log(len(tokens))) if scores is None else scores
        self.lengths = np.unique(sizes[sizes > 0])
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(hashes >> np.uint64(42)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of these spans are tokens, and which tokens they are."""
        some = np.flatnonzero(self.maybe[(hashes >> np.uint64(42)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[some]), len(self.hashes) - 1)
        hit = self.hashes[place] == hashes[some]
        return some[hit], self.ids[place[hit]]

    def count(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tokens in the best segmentation of each of these distinct words; the fewest if several are best."""
        counts, hashes = np.zeros(len(starts), np.int64), SpanHashes(data)
        for k in np.flatnonzero(sizes > LONG).tolist():
            counts[k] = self._count_long(hashes, int(starts[k]), int(sizes[k]))
        order = np.argsort(-sizes, kind="stable")
        order = order[sizes[order] <= LONG]
        starts, sizes = starts[order], sizes[order]
        # By depth: each word's node of the trie, and the nodes' scores and token counts.
        nodes, scores, tokens = [np.zeros(len(starts), np.int64)], [np.zeros(1)], [np.zeros(1, np.int64)]
        for depth in range(1, int(sizes[0]) + 1 if len(sizes) else 0):
            first, node = self._nodes(hashes, starts, sizes, depth)
            best, fewest = np.full(len(first), -np.inf), np.zeros(len(first), np.int64)
            for length, some, token in self._ending(hashes, starts[first] + depth, depth):
                before = nodes[depth - length][first[some]]
                value, n = scores[depth - length][before] + self.scores[token], tokens[depth - length][before] + 1
                better = (value > best[some]) | (value == best[some]) & (n < fewest[some])
                best[some[better]], fewest[some[better]] = value[better], n[better]
            nodes.append(node)
            scores.append(best)
            tokens.append(fewest)
            ended = np.flatnonzero(sizes[: len(node)] == depth)
            counts[order[ended]] = fewest[node[ended]]
        return counts

    def uses(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray, times: np.ndarray) -> np.ndarray:
        """Expected uses of every token, over all segmentations of distinct words that occur ``times`` times."""
        used, hashes = np.zeros(len(self.scores)), SpanHashes(data)
        for k in np.flatnonzero(sizes > LONG).tolist():
            self._use_long(hashes, int(starts[k]), int(sizes[k]), float(times[k]), used)
        order = np.argsort(-sizes, kind="stable")
        order = order[sizes[order] <= LONG]
        starts, sizes, times = starts[order], sizes[order], times[order]
        # By depth: each word's node, the nodes' scores and word ends, and the tokens that lead to them.
        nodes, scores, flow, steps = [np.zeros(len(starts), np.int64)], [np.zeros(1)], [np.zeros(1)], [[]]
        for depth in range(1, int(sizes[0]) + 1 if len(sizes) else 0):
            first, node = self._nodes(hashes, starts, sizes, depth)
            total, into = np.full(len(first), -np.inf), []
            for length, some, token in self._ending(hashes, starts[first] + depth, depth):
                before = nodes[depth - length][first[some]]
                value = scores[depth - length][before] + self.scores[token]
                total[some] = np.logaddexp(total[some], value)
                into.append((length, some, token, before, value))
            nodes.append(node)
            scores.append(total)
            steps.append(into)
            ended = np.flatnonzero(sizes[: len(node)] == depth)
            flow.append(np.bincount(node[ended], times[ended], len(first)).astype(float))
        for depth in range(len(steps) - 1, 0, -1):
            for length, some, token, before, value in steps[depth]:
                share = flow[depth][some] * np.exp(value - scores[depth][some])
                np.add.at(used, token, share)
                np.add.at(flow[depth - length], before, share)
        return used

    @staticmethod
    def _nodes(hashes: SpanHashes, starts: np.ndarray, sizes: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """A word for each distinct prefix of ``depth`` bytes, and the prefix of each word; the longest words come first."""
        alive = int(np.searchsorted(-sizes, -depth, side="right"))
        _, first, node = np.unique(hashes(starts[:alive], starts[:alive] + depth), return_index=True, return_inverse=True)
        return first, node

    def _ending(self, hashes: SpanHashes, ends: np.ndarray, depth: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By length, the tokens that end at ``ends``, which lie ``depth`` bytes into their words."""
        for length in self.lengths[self.lengths <= depth].tolist():
            some, token = self.find(hashes(ends - length, ends))
            if len(some):
                yield length, some, token

    def _inside(self, hashes: SpanHashes, start: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """End, length and id of all tokens in one word, by end."""
        ends, lengths, tokens = [], [], []
        for length in self.lengths[self.lengths <= size].tolist():
            begins = np.arange(start, start + size - length + 1)
            some, token = self.find(hashes(begins, begins + length))
            ends.append(some + length)
            lengths.append(np.full(len(some), length))
            tokens.append(token)
        ends, lengths, tokens = map(np.concatenate, (ends, lengths, tokens))
        order = np.argsort(ends, kind="stable")
        return ends[order], lengths[order], tokens[order]

    def _count_long(self, hashes: SpanHashes, start: int, size: int) -> int:
        """``count`` for one word: the best way to each place."""
        ends, lengths, ids = self._inside(hashes, start, size)
        best, tokens = [0.0] + [-math.inf] * size, [0] * (size + 1)
        for end, length, score in _rows(ends, lengths, self.scores[ids]):
            value, n = best[end - length] + score, tokens[end - length] + 1
            if value > best[end] or value == best[end] and n < tokens[end]:
                best[end], tokens[end] = value, n
        return tokens[size]

    def _use_long(self, hashes: SpanHashes, start: int, size: int, times: float, used: np.ndarray) -> None:
        """``uses`` for one word, added to ``used``: the probability of all ways to each place, then back from the end."""
        ends, lengths, ids = self._inside(hashes, start, size)
        total = [0.0] + [-math.inf] * size
        for end, length, score in _rows(ends, lengths, self.scores[ids]):
            value, so_far = total[end - length] + score, total[end]
            high, low = (value, so_far) if value > so_far else (so_far, value)
            total[end] = high + math.log1p(math.exp(low - high))
        total = np.array(total)
        part = np.exp(total[ends - lengths] + self.scores[ids] - total[ends])
        flow = [0.0] * size + [times]
        for end, length, share in _rows(ends[::-1], lengths[::-1], part[::-1]):
            flow[end - length] += flow[end] * share
        used += np.bincount(ids, np.array(flow)[ends] * part, len(used))


def _rows(*columns: np.ndarray, size: int = 1 << 16) -> Iterator[tuple]:
    """Rows of equally long arrays as Python numbers, a block at a time."""
    for k in range(0, len(columns[0]), size):
        yield from zip(*(x[k : k + size].tolist() for x in columns))


def _vocabulary(codec: ByteBpe) -> list[bytes]:
    return [t for i, t in enumerate(codec.tokens) if i not in codec.special.values()]


@dataclass
class _Pieces:
    """Distinct pre-tokens of a batch, by way of its distinct parts."""

    raw: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    #: The pre-tokens of every distinct part one after another, and where each part's begin.
    inside: np.ndarray
    bounds: np.ndarray
    #: The distinct part at each place of the texts, and where each text's parts begin.
    parts: np.ndarray
    rows: np.ndarray


def _unique(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each distinct hash, and which distinct one stands at each place."""
    _, same = np.unique(hashes, return_inverse=True)
    place = np.empty(int(same.max()) + 1 if len(same) else 0, np.int64)
    place[same] = np.arange(len(same))
    return place, same


def _pieces(texts: pa.Array, codec: ByteBpe) -> _Pieces:
    """The pre-tokens of a batch.

    A single space between two characters that are no white space always
    begins a pre-token.  Texts are cut there, and equal parts are split once.
    """
    raw, at = utf8(texts)
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    single = np.flatnonzero(raw == 0x20)
    single = single[~edge[single] & ~edge[single + 1]]
    near = _MAYBE_SPACE[raw[single - 1]] | _MAYBE_SPACE[raw[single + 1]]
    for back in (2, 3):  # white space beyond ASCII has two or three bytes
        near |= _MAYBE_SPACE[raw[np.maximum(single - back, 0)]] & (raw[single - 1] >= 0x80)
    single = single[~near]
    begins = np.sort(np.concatenate([at[:-1][np.diff(at) > 0], single]))
    sizes = np.diff(begins, append=len(raw))
    place, parts = _unique(span_hashes(raw, begins, begins + sizes))
    alone = edge[begins[place]] | edge[begins[place] + sizes[place]]
    order = np.argsort(alone, kind="stable")
    place, parts = place[order], np.argsort(order)[parts]
    data = raw[gather(begins[place], sizes[place])]
    firsts = np.append(np.cumsum(sizes[place]) - sizes[place], len(data))
    joined = int(np.count_nonzero(~alone))
    spans = [(0, int(firsts[joined])), *zip(firsts[joined:-1].tolist(), firsts[joined + 1 :].tolist())]
    starts = np.concatenate([codec.pre_tokens(data[a:b]) + a for a, b in spans])
    lengths = np.diff(starts, append=len(data))
    own, inside = _unique(span_hashes(data, starts, starts + lengths))
    return _Pieces(data, starts[own], lengths[own], inside, np.searchsorted(starts, firsts), parts, np.searchsorted(begins, at))


def counts_of(texts: pa.Array, codec: ByteBpe, unigrams: Unigrams) -> np.ndarray:
    """Tokens of each text of a batch."""
    found = _pieces(texts, codec)
    inside = np.cumsum(np.append(0, unigrams.count(found.raw, found.starts, found.sizes)[found.inside]))
    total = np.cumsum(np.append(0, np.diff(inside[found.bounds])[found.parts]))
    return np.diff(total[found.rows])


def _word_counts(docs: DataFrame, tokenizer: str, text_col: str) -> DataFrame:
    """Every distinct pre-token of all texts, and how often it occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(tokenizer)
        for batch in (part for batch in batches for part in by_size(batch, 0)):
            found = _pieces(batch.column(0), codec)
            of_part = np.bincount(found.parts, minlength=len(found.bounds) - 1)
            times = np.bincount(found.inside, np.repeat(of_part, np.diff(found.bounds)), len(found.starts)).astype(np.int64)
            ends = np.append(0, np.cumsum(found.sizes)).astype(np.int32)
            data = found.raw[gather(found.starts, found.sizes)]
            words = pa.Array.from_buffers(pa.binary(), len(times), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            yield pa.RecordBatch.from_arrays([words, pa.array(times)], ["word", "times"])

    return docs.select(text_col).mapInArrow(run, "word binary, times long").groupBy("word").agg(F.sum("times").alias("times"))


def learn_scores(docs: DataFrame, tokenizer: str, text_col: str = "text", rounds: int = 3) -> np.ndarray:
    """The logarithm of each token's probability, learned from all texts in ``rounds`` of expectation-maximisation.

    The tokens are those of the byte-level tokenizer file at ``tokenizer``, in
    its order, without special ones.  Each starts out equally probable and counts
    as used once more than expected, so tokens that no text uses keep a small
    share; with no text at all, tokens stay equally probable.  Only one number for each token
    reaches Spark's driver.  Scores are multiples of 2**-20: their sums are
    exact, and equally probable segmentations tie.
    """
    words = stored(_word_counts(docs, tokenizer, text_col).sortWithinPartitions("word"), "word-counts")  # neighbours share prefixes
    size = len(_vocabulary(load(tokenizer)))
    scores = np.full(size, -math.log(size))
    for _ in range(rounds):
        used = np.ones(size)
        found = _expected_uses(words, tokenizer, scores).toArrow()
        used[found.column("token").to_numpy()] += found.column("uses").to_numpy()
        scores = np.round(np.log(used / used.sum()) * 2**20) / 2**20
    return scores


def _expected_uses(words: DataFrame, tokenizer: str, scores: np.ndarray) -> DataFrame:
    """How often each token is expected in all words, if tokens have these ``scores``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unigrams, used = Unigrams(_vocabulary(load(tokenizer)), scores), np.zeros(len(scores))
        for batch in batches:
            ends = np.cumsum([0, *pc.binary_length(batch.column(0)).to_pylist()])
            data = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8)
            used += unigrams.uses(data, ends[:-1], np.diff(ends), batch.column(1).to_numpy())
        tokens = np.flatnonzero(used)
        yield pa.RecordBatch.from_arrays([pa.array(tokens, pa.int64()), pa.array(used[tokens])], ["token", "uses"])

    return words.mapInArrow(run, "token long, uses double").groupBy("token").agg(F.sum("uses").alias("uses"))


def count_tokens(docs: DataFrame, tokenizer: str, scores: np.ndarray, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """``docs`` plus ``count_col``, the tokens in the most probable segmentation of each whole text.

    The vocabulary is that of the byte-level tokenizer file at ``tokenizer``,
    with the ``scores`` that ``learn_scores`` gives.  Of equally probable segmentations, the one with the
    fewest tokens counts.  Null and empty texts have no tokens, repeated rows
    get equal counts, an empty table stays empty, and texts and words of any
    length are read to their end.  A column named ``count_col`` is replaced.
    """
    docs = docs.drop(count_col)
    column, names = docs.columns.index(text_col), [*docs.columns, count_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load(tokenizer)
        unigrams = Unigrams(_vocabulary(codec), scores)
        for batch in (part for batch in batches for part in by_size(batch, column)):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts_of(batch.column(column), codec, unigrams))], names)

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(count_col, T.LongType())]))

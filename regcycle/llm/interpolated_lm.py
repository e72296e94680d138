"""Scores texts with an interpolated n-gram model of the corpus they come from.

Every word pair of the training texts is counted, however rare.  What follows a
word is estimated from its own pairs and from the words of the whole corpus;
how far a context's pairs are trusted depends on how often it was seen.
Expectation-maximisation learns that from all training texts, each compared
with the counts of the others only (deleted interpolation).

The counts grow with the corpus and never leave the executors.  Texts are
packed into slices; each slice asks for the counts of its own distinct n-grams,
and the questions of all slices meet by ranges of hashes, so a frequent n-gram
is one question of each slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regcycle.llm.tables import stored
from regcycle.llm.words import by_size, mix, words_of

END = np.uint64(0x9E3779B97F4A7C15)  # stands for the end of a text among the hashes of words
_RANGE_BYTES = 24 << 20
#: Steps of a quarter of a power of two by which one estimate exceeds another; the first stands for an estimate of 0.
_RATIOS = np.concatenate([[0.0], np.exp2(np.arange(-239, 240) / 4)])


def _packed(numbers: np.ndarray) -> bytes:
    """64-bit numbers, compressed byte by byte of their places, as most are small."""
    planes = np.ascontiguousarray(numbers).view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(numbers).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpacked(data: bytes, kind: type = np.int64) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], n * 8, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(kind).ravel()


def _grams(words: np.ndarray, begins: np.ndarray, order: int) -> np.ndarray:
    """For each n up to ``order``, the n-gram that ends at each token; a text begins after the end of another."""
    out = [words]
    for _ in range(1, order):
        before = np.roll(out[-1], 1)
        before[begins] = END
        out.append(mix(before * np.uint64(0xD6E8FEB86659FD93) + words))
    return np.stack(out) & ~np.uint64(3) | np.arange(1, order + 1, dtype=np.uint64)[:, None]


def _slices(docs: DataFrame, slice_bytes: int) -> DataFrame:
    """Texts in slices: each text's length, its words as places in the slice's vocabulary, and that vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in by_size(batch, 2, slice_bytes)):
            words = words_of(batch.column(2))
            types, tokens, counts = np.unique(np.insert(words.hashes, words.rows[1:], END), return_inverse=True, return_counts=True)
            often = np.argsort(-counts)  # frequent words have small places, which take less room
            place = np.empty_like(often)
            place[often] = np.arange(len(often))
            packed = [_packed(x) for x in (np.diff(words.rows) + 1, place[tokens], types[often])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([uuid4().int >> 65]), pa.array([len(tokens)]), *(pa.array([batch.column(k).to_pylist()], pa.list_(batch.column(k).type)) for k in (0, 1)), *(pa.array([x]) for x in packed)],
                ["slice", "n_tokens", "ids", "held_out", "sizes", "tokens", "types"],
            )

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"slice long, n_tokens long, ids array<{kind}>, held_out array<boolean>, sizes binary, tokens binary, types binary")


def _texts(held_out: list[bool], sizes: bytes, tokens: bytes, types: bytes, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct n-grams of a slice in order, each token's places among them, and each token's text and whether that is for training."""
    sizes = _unpacked(sizes)
    grams = _grams(_unpacked(types, np.uint64)[_unpacked(tokens)], np.cumsum(sizes) - sizes, order)
    distinct, places = np.unique(grams.ravel(), return_inverse=True)
    return distinct, places.reshape(grams.shape), np.repeat(np.arange(len(sizes)), sizes), np.repeat(~np.array(held_out, bool), sizes)


def _totals(slices: DataFrame, order: int) -> DataFrame:
    """For each slice and range of hashes, the training counts of the slice's n-grams there, in order.

    ``tokens``, ``distinct`` and ``once`` describe the words of the whole range and stand in one of its rows.
    """
    asked = 8 * order * (slices.agg(F.sum("n_tokens")).first()[0] or 0)
    ranges = 1 << int(asked // _RANGE_BYTES).bit_length()
    bounds = (np.arange(1, ranges, dtype=np.uint64) * np.uint64(2**64 // ranges)) if ranges > 1 else np.zeros(0, np.uint64)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, *packed in zip(*(c.to_pylist() for c in batch.columns)):
                grams, places, _, train = _texts(*packed, order)
                counts = np.bincount(places[:, train].ravel(), minlength=len(grams))
                cuts = [0, *np.searchsorted(grams, bounds).tolist(), len(grams)]
                rows = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([k for k, _, _ in rows], pa.int32()), pa.array([number] * len(rows), pa.int64()),
                        pa.array([_packed(np.diff(grams[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()), pa.array([_packed(counts[a:b]) for _, a, b in rows], pa.binary()),
                    ],
                    ["range", "slice", "grams", "counts"],
                )

    def answer(rows: pa.Table) -> pa.Table:
        grams = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in rows["grams"].to_pylist()]
        distinct, same = np.unique(np.concatenate(grams), return_inverse=True)
        total = np.bincount(same, np.concatenate([_unpacked(x) for x in rows["counts"].to_pylist()]), len(distinct)).astype(np.int64)
        own = np.split(total[same], np.cumsum([len(x) for x in grams])[:-1])
        words = total[distinct & np.uint64(3) == 1]
        once = lambda n: pa.array([int(n), *[0] * (len(own) - 1)], pa.int64())
        return pa.table({
            "range": rows["range"], "slice": rows["slice"], "totals": pa.array([_packed(x) for x in own], pa.binary()),
            "tokens": once(words.sum()), "distinct": once((words > 0).sum()), "once": once((words == 1).sum()),
        })

    questions = slices.select("slice", "held_out", "sizes", "tokens", "types").mapInArrow(ask, "range int, slice long, grams binary, counts binary")
    return questions.groupBy("range").applyInArrow(answer, "range int, slice long, totals binary, tokens long, distinct long, once long")


def _counted(slices: DataFrame, order: int) -> DataFrame:
    """For each slice and token, the training counts of the n-grams that end there, and how many of each are in the token's own text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {n: batch.column(n)[i].as_py() for n in ("held_out", "sizes", "tokens", "types", "totals")}
                totals = np.concatenate([_unpacked(x) for x in row.pop("totals")])
                grams, places, text, train = _texts(*row.values(), order)
                _, same, own = np.unique((text * len(grams) + places).ravel(), return_inverse=True, return_counts=True)
                counts = totals[places].ravel(), (own[same.ravel()].reshape(places.shape) * train).ravel()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids").slice(i, 1), batch.column("held_out").slice(i, 1), batch.column("sizes").slice(i, 1), *(pa.array([_packed(x)], pa.binary()) for x in counts)],
                    ["ids", "held_out", "sizes", "counts", "own"],
                )

    return slices.mapInArrow(run, f"ids {slices.schema['ids'].dataType.simpleString()}, held_out array<boolean>, sizes binary, counts binary, own binary")


class Model:
    """Word probabilities from the counts of n-grams; ``weights`` has the trust in each order from 2 on, by the frequency of the context."""

    def __init__(self, tokens: int, once: int):
        self.tokens, self.weights = tokens, []
        # Words seen once tell how often the next one is new.
        self.unseen = (once + 0.5) / (tokens + 1)

    def after(self, counts: np.ndarray, begins: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Each token's share of what follows its context of ``n - 1`` words, and the bucket of that context's frequency."""
        context = np.roll(counts[n - 2], 1)
        context[begins] = counts[0][np.roll(begins, -1) - 1]  # as many texts begin as end
        return counts[n - 1] / np.maximum(context, 1), np.log2(context + 1).astype(int)

    def probabilities(self, counts: np.ndarray, begins: np.ndarray) -> np.ndarray:
        out = np.where(counts[0] > 0, (1 - self.unseen) * counts[0] / max(self.tokens, 1), self.unseen)
        for n, weights in enumerate(self.weights, 2):
            share, bucket = self.after(counts, begins, n)
            out = weights[bucket] * share + (1 - weights[bucket]) * out
        return out

    def learn(self, seen: np.ndarray, steps: int = 200) -> None:
        """Adds an order; ``seen`` counts tokens by context bucket and by the ratio of the order's estimate to the lower ones'."""
        weights = np.full(len(seen), 0.5)
        for _ in range(steps):
            part = weights[:, None] * _RATIOS
            weights = (part / (part + 1 - weights[:, None]) * seen).sum(1) / (seen.sum(1) + 1)
        for k in range(1, len(seen)):
            if not seen[k].any():
                weights[k] = weights[k - 1]
        self.weights.append(weights)


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", held_out_col: str = "held_out", order: int = 2, slice_bytes: int = 4 << 20) -> DataFrame:
    """Log10 probabilities of all texts, learned from those that are not held out.

    Tokens are the words of a text, A-Z as a-z, and one end.  ``order`` is the
    length of the longest n-grams, 1 to 3.  Returns, for each row, ``id_col``,
    ``held_out_col``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-one unigrams) and ``score`` (the
    interpolated model; all words not seen in training are one word to both).
    Null and empty texts have only an end; a null ``held_out_col`` counts as
    false; an empty table gives an empty result.
    """
    if order not in (1, 2, 3):
        raise ValueError("order must be 1, 2 or 3")
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{held_out_col}`"), F.lit(False)).alias("held_out"), F.col(f"`{text_col}`").cast("string").alias("text"))
    slices = stored(_slices(docs, slice_bytes), "word-slices")
    totals = stored(_totals(slices, order), "gram-counts")
    tokens, distinct, once = (x or 0 for x in totals.agg(F.sum("tokens"), F.sum("distinct"), F.sum("once")).first())
    answers = totals.groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("range", "totals")))["totals"].alias("totals"))
    counted = stored(_counted(slices.join(answers, "slice"), order), "counted-slices")
    model = Model(tokens, once)

    def read(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
        for batch in batches:
            for i in range(len(batch)):
                sizes = _unpacked(batch.column("sizes")[i].as_py())
                yield batch.column("ids")[i].values, np.array(batch.column("held_out")[i].as_py(), bool), sizes, *(_unpacked(batch.column(c)[i].as_py()).reshape(order, -1) for c in columns)

    def ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(64 * len(_RATIOS), np.int64)
        for _, held_out, sizes, counts, own in read(batches, "counts", "own"):
            others, begins = counts - own, np.cumsum(sizes) - sizes
            share, bucket = model.after(others, begins, len(model.weights) + 2)
            ratio = np.maximum(share, 1e-300) / model.probabilities(others, begins)
            place = np.where(share > 0, np.clip(np.rint(4 * np.log2(ratio)) + 240, 1, len(_RATIOS) - 1), 0).astype(int)
            seen += np.bincount((bucket * len(_RATIOS) + place)[np.repeat(~held_out, sizes)], minlength=len(seen))
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["at", "n"])

    for _ in range(1, order):
        seen = np.zeros(64 * len(_RATIOS))
        for at, n in counted.mapInArrow(ratios, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
            seen[at] = n
        model.learn(seen.reshape(64, -1))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, held_out, sizes, counts in read(batches, "counts"):
            begins = np.cumsum(sizes) - sizes
            each = (counts[0] > 0).astype(np.int64), np.log10((counts[0] + 1) / (tokens + distinct + 1)), np.log10(model.probabilities(counts, begins))
            summed = [np.add.reduceat(x, begins) for x in each]
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(held_out), pa.array(sizes), pa.array(summed[0]), pa.array(np.full(len(sizes), tokens, np.int64)), *map(pa.array, summed[1:])],
                [id_col, held_out_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    return counted.mapInArrow(
        scores, f"`{id_col}` {docs.schema['id'].dataType.simpleString()}, `{held_out_col}` boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )

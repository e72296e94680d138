"""Byte-level BPE with forced boundaries: encoding, and decoding back to text.

Some pairs of bytes occur inside no token of the vocabulary.  No merge can ever
cross such a pair, so a text can be cut there first and the fragments encoded
by themselves.  Fragments of a batch are merged together, one array step for
all of them, and those seen before are taken from a cache.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from regcycle.llm.words import by_size, gather, span_hashes, utf8

#: Contractions, words, numbers, other marks, and white space, each with one space before it.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
_NONE = np.int32(2**31 - 1)
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _byte_names() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself if it prints, else one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairTable:
    """Rank and product of each merge, by its two ids; finds many pairs at once."""

    def __init__(self, pairs: np.ndarray, products: np.ndarray):
        keys = pairs[:, 0].astype(np.int64) << 32 | pairs[:, 1]
        self.bits = max(4, int(len(keys) * 8).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, _NONE, np.int32)
        self.products, self.probes = products.astype(np.int32), 0
        left, at = np.arange(len(keys)), self._slots(keys)
        while len(left):
            at %= len(self.keys)
            free = self.keys[at] == -1
            slots, first = np.unique(at[free], return_index=True)
            taken = left[free][first]
            self.keys[slots], self.ranks[slots] = keys[taken], taken
            stay = ~np.isin(left, taken)
            left, at = left[stay], at[stay] + 1
            self.probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        at = self._slots(keys)
        got = self.keys[at]
        out = np.where(got == keys, self.ranks[at], _NONE)
        open_ = np.flatnonzero((got != keys) & (got != -1))
        for _ in range(self.probes):
            if not len(open_):
                break
            at[open_] = (at[open_] + 1) % len(self.keys)
            got = self.keys[at[open_]]
            hit = got == keys[open_]
            out[open_[hit]] = self.ranks[at[open_[hit]]]
            open_ = open_[~hit & (got != -1)]
        return out


#: How white space beyond ASCII begins in UTF-8; few texts have any of it.
_ODD_SPACE_BYTES = (b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80")


class ByteBpe:
    """The tokenizer of a ``tokenizers`` JSON file of kind byte-level BPE."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        names, vocab = _byte_names(), spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for text, i in vocab.items():
            self.tokens[i] = bytes(names[c] for c in text)
        for text, i in self.special.items():
            self.tokens[i] = text.encode()
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.pairs = PairTable(np.array([[vocab[a], vocab[b]] for a, b in merges]), np.array([vocab[a + b] for a, b in merges]))
        self.of_byte = np.array([vocab[c] for c, _ in sorted(names.items(), key=lambda x: x[1])], np.int32)
        self.inside = np.zeros(65536, bool)
        for token in map(self.tokens.__getitem__, vocab.values()):
            for a, b in zip(token, token[1:]):
                self.inside[a << 8 | b] = True
        none = np.zeros(0, np.int64)
        #: Words of the texts encoded last: hashes in order, where their ids begin, how many there are, and the ids.
        self._last = none.astype(np.uint64), none, none, none.astype(np.int32)
        self._split = regex.compile(PRE_TOKENS)
        self._specials = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None

    def _merge(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of ``data``, whose pre-tokens begin at ``starts``, and the place of each id's first byte."""
        cut = np.zeros(len(data), bool)  # a fragment begins here
        cut[1:] = ~self.inside[data[:-1].astype(np.int32) << 8 | data[1:]]
        cut[starts] = True
        ids, place, done = self.of_byte[data], np.arange(len(data)), []
        rank = np.full(len(ids), _NONE)
        joint = np.flatnonzero(~cut[1:])
        rank[joint] = self.pairs.find(ids[joint], ids[joint + 1])
        while len(ids):
            begins = np.flatnonzero(cut)
            size = np.diff(begins, append=len(ids))
            best = np.minimum.reduceat(rank, begins)
            if (ended := best == _NONE).mean() > 0.25:  # set aside the fragments that are complete
                over = np.repeat(ended, size)
                done.append((ids[over], place[over]))
                ids, place, rank, cut = ids[~over], place[~over], rank[~over], cut[~over]
                continue
            chosen = (rank == np.repeat(best, size)) & (rank != _NONE)
            at = np.flatnonzero(chosen)
            if (np.diff(at) == 1).any():  # of overlapping equal pairs, as in aaa, every other one from the left
                run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
                at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            ids[at] = self.pairs.products[rank[at]]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            moved = at - np.arange(len(at))
            ids, place, rank, cut = ids[keep], place[keep], rank[keep], cut[keep]
            changed = np.concatenate([moved, moved[moved > 0] - 1])
            joined = changed[changed + 1 < len(ids)]
            joined = joined[~cut[joined + 1]]
            rank[changed] = _NONE
            rank[joined] = self.pairs.find(ids[joined], ids[joined + 1])
        ids, place = (np.concatenate(x) for x in zip(*done)) if done else (ids, place)
        order = np.argsort(place, kind="stable")
        return ids[order], place[order]

    def pre_tokens(self, data: np.ndarray) -> np.ndarray:
        """Where the pre-tokens of ``data`` begin, in bytes."""
        pieces = self._split.findall(data.tobytes().decode())
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        return np.flatnonzero((data & 0xC0) != 0x80)[np.concatenate([[0], ends[:-1]])] if pieces else ends

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and where each text's begin; null is empty.

        A single space between other characters always begins a pre-token, so
        texts are cut there and equal parts are encoded once.  Parts at either
        end of a text, and texts with longer runs of white space, go through
        the same steps by themselves.
        """
        special = [i for i, x in enumerate(texts.to_pylist() if self._has_special(texts) else []) if x and self._specials.search(x)]
        if special:
            return self._encode_special(texts, set(special))
        raw, at = utf8(texts)
        if not len(raw):
            return np.zeros(0, np.int32), np.zeros(len(at), np.int64)
        space = _SPACE[raw]
        for x in np.flatnonzero((raw == 0xC2) | (raw >= 0xE1) & (raw <= 0xE3)).tolist() if (raw >= 0xC2).any() and self._odd_space(raw) else ():
            if (char := raw[x : x + (2 if raw[x] == 0xC2 else 3)].tobytes().decode("utf-8", "replace")).isspace():
                space[x : x + len(char.encode())] = True
        edge = np.zeros(len(raw) + 1, bool)
        edge[at] = True
        single = np.flatnonzero(raw == 0x20)
        single = single[~edge[single] & ~edge[single + 1]]
        near = space[single - 1] | space[np.minimum(single + 1, len(raw) - 1)]
        row = np.searchsorted(at, single, side="right") - 1
        odd = np.zeros(len(at) - 1, bool)
        odd[row[near]] = True
        single, row = single[~odd[row]], row[~odd[row]]
        begins = np.sort(np.concatenate([at[:-1][np.diff(at) > 0], single]))
        sizes = np.diff(begins, append=len(raw))
        alone = edge[begins] | edge[begins + sizes]
        inner, outer = np.flatnonzero(~alone), np.flatnonzero(alone)
        hashes = span_hashes(raw, begins, begins + sizes)
        words, first, same = np.unique(hashes[inner], return_index=True, return_inverse=True)
        _, own, same_own = np.unique(hashes[outer], return_index=True, return_inverse=True)
        part = np.empty(len(begins), np.int64)
        part[inner], part[outer] = same, len(first) + same_own
        # Most running words stood among the texts before; their ids are at hand.
        known, known_from, known_count, known_ids = self._last
        at_known = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
        hit = known[at_known] == words if len(known) else np.zeros(len(words), bool)
        chosen = np.concatenate([inner[first[~hit]], outer[own]])
        data = raw[gather(begins[chosen], sizes[chosen])]
        starts = np.cumsum(sizes[chosen]) - sizes[chosen]
        shared = int(sizes[inner[first[~hit]]].sum())
        tokens = [self.pre_tokens(data[:shared])] if shared else []
        tokens += [a + self.pre_tokens(data[a : a + n]) for a, n in zip(starts[len(chosen) - len(own) :].tolist(), sizes[outer[own]].tolist())]
        ids, place = self._merge(data, np.concatenate(tokens)) if tokens else (known_ids[:0], starts)
        bounds = np.append(np.searchsorted(place, starts), len(ids))
        pool, fresh = np.concatenate([known_ids, ids]), np.append(~hit, np.ones(len(own), bool))
        begin, count = np.empty(len(fresh), np.int64), np.empty(len(fresh), np.int64)
        begin[fresh], count[fresh] = len(known_ids) + bounds[:-1], np.diff(bounds)
        begin[~fresh], count[~fresh] = known_from[at_known[hit]], known_count[at_known[hit]]
        kept = count[: len(words)]
        self._last = words, np.cumsum(kept) - kept, kept, pool[gather(begin[: len(words)], kept)]
        counts = count[part]
        ends = np.concatenate([[0], np.cumsum(counts)])
        return pool[gather(begin[part], counts)], ends[np.searchsorted(begins, at)]

    def _odd_space(self, raw: np.ndarray) -> bool:
        data = raw.tobytes()
        if not any(x in data for x in _ODD_SPACE_BYTES):
            return False
        return regex.search(r"[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]", data.decode()) is not None

    def _has_special(self, texts: pa.Array) -> bool:
        raw, _ = utf8(texts)
        data = raw.tobytes()
        return any(x.encode() in data for x in self.special)

    def _encode_special(self, texts: pa.Array, rows: set[int]) -> tuple[np.ndarray, np.ndarray]:
        """Encodes texts of which some hold the vocabulary's special strings, each of them one id."""
        pieces, ids_of, owner = [], [], []
        for i, text in enumerate(texts.to_pylist()):
            at = 0
            for found in self._specials.finditer(text) if i in rows else ():
                pieces += [text[at : found.start()], None]
                ids_of += [-1, self.special[found[0]]]
                owner += [i, i]
                at = found.end()
            pieces.append((text or "")[at:])
            ids_of.append(-1)
            owner.append(i)
        ids, bounds = self.encode(pa.array(pieces, pa.string()))
        own = np.array(ids_of)
        counts = np.where(own >= 0, 1, np.diff(bounds))
        ends = np.concatenate([[0], np.cumsum(counts)])
        out = np.empty(ends[-1], np.int32)
        plain = np.repeat(own < 0, counts)
        out[plain], out[~plain] = ids, own[own >= 0]
        return out, ends[np.searchsorted(np.array(owner), np.arange(len(texts) + 1))]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that form no character become U+FFFD."""
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(2)
def load(path: str) -> ByteBpe:
    """One tokenizer for each file and worker process."""
    return ByteBpe(path)


def _with_column(df: DataFrame, name: str, kind: T.DataType, source: str, make) -> DataFrame:
    df = df.drop(name)
    names, fields = df.columns, df.schema.fields

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, make(batch.column(names.index(source)))], [*names, name])

    return df.mapInArrow(lambda batches: run(part for batch in batches for part in by_size(batch, names.index(source))) if kind != T.StringType() else run(batches), T.StructType([*fields, T.StructField(name, kind)]))


def encode(docs: DataFrame, tokenizer: str, text_col: str = "text", ids_col: str = "ids", end_id: int | None = None) -> DataFrame:
    """``docs`` plus ``ids_col``, the token ids of each whole text as ``array<int>``.

    ``tokenizer`` is the path of a tokenizer file that every executor can read.
    The ids are those of the ``tokenizers`` library without its added markers;
    ``end_id`` is appended to each text if given.  Null and empty texts have no
    ids of their own.  A column named ``ids_col`` is replaced.
    """

    def ids(texts: pa.Array) -> pa.Array:
        found, bounds = load(tokenizer).encode(texts)
        if end_id is not None:
            found, bounds = np.insert(found, bounds[1:], end_id), bounds + np.arange(len(bounds))
        return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(found.astype(np.int32)))

    return _with_column(docs, ids_col, T.ArrayType(T.IntegerType()), text_col, ids)


def decode(encoded: DataFrame, tokenizer: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``encoded`` plus ``text_col``, the text of its ids; null ids are an empty text."""

    def text(ids: pa.Array) -> pa.Array:
        codec = load(tokenizer)
        return pa.array([codec.decode(x.values.to_numpy()) if x.is_valid else "" for x in ids], pa.string())

    return _with_column(encoded, text_col, T.StringType(), ids_col, text)

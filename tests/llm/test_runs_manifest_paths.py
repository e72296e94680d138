"""Repeating stretches, dataset manifests and the minwise near-duplicate join against direct computations.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from regcycle.llm import chosen_path, exact_groups, merkle_manifest, periodic_runs
from tests.llm.test_corpus_operators import ODD, docs_of, groups_by_comparing_all, prose, words


def test_lyndon_lengths_by_definition():
    rng = random.Random(1)
    for _ in range(500):
        s = [rng.randrange(3) for _ in range(rng.randrange(14))]
        lyndon = lambda u: all(u < u[k:] for k in range(1, len(u)))
        assert periodic_runs.lyndon_lengths(s) == [max(j - i for j in range(i + 1, len(s) + 1) if lyndon(s[i:j])) for i in range(len(s))]


def runs_by_definition(w, least_words, least_repeats):
    found = []
    for p in range(1, len(w) // least_repeats + 1):
        i = 0
        while i + p < len(w):
            begin = i
            while i + p < len(w) and w[i] == w[i + p]:
                i += 1
            stretch = w[begin : i + p]
            if i > begin and len(stretch) >= max(least_words, least_repeats * p) and not any(stretch[q:] == stretch[:-q] for q in range(1, p)):
                found.append((begin, len(stretch), p))
            i = max(i, begin + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [(2, 2), (6, 3), (9, 4)])
def test_runs_by_definition(spark, least):
    rng = random.Random(2)
    texts = [" ".join(x for _ in range(rng.randrange(8)) for x in [rng.choice("ab") for _ in range(rng.randrange(1, 6))] * rng.randrange(1, 6)) for _ in range(200)]
    texts += [t for _, t in ODD] + ["one two " * 4000]
    found = {r["doc_id"]: r for r in periodic_runs.find_runs(docs_of(spark, enumerate(texts)), "doc_id", "text", *least).collect()}
    for i, text in enumerate(texts):
        w = words(text)
        want = runs_by_definition(w, *least) if len(w) < 1000 else [(0, 8000, 2)]
        dropped = {k for start, length, period in want for k in range(start + period, start + length)}
        assert [tuple(r) for r in found[i]["runs"]] == want
        assert (found[i]["n_words"], found[i]["collapsed"]) == (len(w), " ".join(x for k, x in enumerate(w) if k not in dropped))
    assert periodic_runs.find_runs(docs_of(spark, ODD).limit(0)).count() == 0


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree_of(level):
    """The root of a list of digests, and the path of each."""
    paths, own = [[] for _ in level], [[i] for i in range(len(level))]
    while len(level) > 1:
        for i in range(len(level)):
            run = level[i - i % 3 : i - i % 3 + 3]
            for leaf in own[i]:
                paths[leaf].append(("".join(run[: i % 3]), "".join(run[i % 3 + 1 :])))
        own = [sum(own[i : i + 3], []) for i in range(0, len(own), 3)]
        level = [sha("".join(level[i : i + 3])) for i in range(0, len(level), 3)]
    return level[0], paths


@pytest.mark.parametrize("sizes", [[1], [1, 1, 1, 1], [30, 1, 9, 10, 0, 2]])
def test_manifest_by_hand(spark, sizes, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "LEVELS", 2)
    monkeypatch.setattr(merkle_manifest, "_PACK", 9)
    groups = [None, "", "a", "z", "zz", "é"]
    rows = [(100 * g + i, groups[g], None if i == 1 else f"text {i % 4}", "kept") for g, n in enumerate(sizes) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id long, tree string, path string, digest string")
    enc = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    leaves = {r[0]: sha(enc(r[0]) + enc(r[2])) for r in rows}
    parts = [[r[0] for r in rows if r[1] == g] for g in groups[: len(sizes)]]
    trees = [(ids, *tree_of([leaves[i] for i in ids])) for ids in parts if ids]
    root, tops = tree_of([subroot for _, subroot, _ in trees])
    want = {i: (leaves[i], subroot, root, path + top) for (ids, subroot, paths), top in zip(trees, tops) for i, path in zip(ids, paths)}
    found = merkle_manifest.prove(docs, ["doc_id", "path"], "tree", ["doc_id"], ["digest"]).withColumn("again", merkle_manifest.folded("leaf", "path")).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], [tuple(x) for x in r["path"]]) for r in found} == want
    assert all(r["again"] == root and r["digest"] == "kept" for r in found)


def test_manifest_of_odd_rows(spark):
    docs = docs_of(spark, ODD * 5)
    found = merkle_manifest.prove(docs, docs.columns, "keys", ["doc_id"]).withColumn("again", merkle_manifest.folded("leaf", "path")).collect()
    assert len(found) == 5 * len(ODD) and len({r["root"] for r in found}) == 1 and all(r["again"] == r["root"] for r in found)
    assert merkle_manifest.prove(docs.limit(0), docs.columns, "keys", ["doc_id"]).count() == 0


@pytest.mark.parametrize("most_members", [4096, 30])
def test_chosen_paths_find_what_comparing_all_finds(spark, most_members):
    rng = random.Random(6)
    rows = [(k, text) for k, (_, text) in enumerate(ODD)]
    for i in range(300):
        w = prose(i % 12, 20 + 7 * (i % 12)).split()
        for _ in range(rng.choice([0, 1, 2, 4])):
            w[rng.randrange(len(w))] = f"new{rng.randrange(5)}"
        rows.append((100 + i, " ".join(w)))
    found = chosen_path.near_duplicates(docs_of(spark, rows), shingle_words=2, most_members=most_members).collect()
    want = groups_by_comparing_all(rows, 2, 80)
    assert sorted(((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found), key=str) == sorted(want, key=str)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_chosen_paths_on_odd_rows(spark):
    found = {r["doc_id"]: tuple(r)[1:] for r in chosen_path.near_duplicates(docs_of(spark, ODD)).collect()}
    assert found[None] == (1, None, True) and found[1] == (0, 1, True) and found[4] == (1, 4, True)
    assert chosen_path.near_duplicates(docs_of(spark, ODD).limit(0)).count() == 0


def test_trees_meet_as_often_as_computed():
    # Sets that share four fifths of their members share four fifths of their minwise tokens.
    rng = np.random.default_rng(4)
    shared = [rng.integers(0, 2**63, 1000, dtype=np.uint64) for _ in range(50)]
    a, b = (chosen_path.minwise([np.sort(np.append(x, rng.integers(0, 2**63, 125, dtype=np.uint64))) for x in shared]) for _ in range(2))
    assert abs((a == b).mean() - 0.8) < 0.03
    assert chosen_path.meet(0.8, 2, 1) == pytest.approx(0.96)


def test_large_groups_keep_every_link(spark):
    # One text is similar only to a single member of a large group; the group takes many tasks.
    base = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join([*base[:96], f"x{i}", f"y{i}"])) for i in range(60)]
    rows += [(100, " ".join([*base[:84], *(f"z{i}" for i in range(10))])), (101, " ".join([*base[:90], *(f"z{i}" for i in range(5))]))]
    want = groups_by_comparing_all(rows, 1, 80)
    for most in (4096, 8):
        found = chosen_path.near_duplicates(docs_of(spark, rows), shingle_words=1, most_members=most).collect()
        assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == sorted(want)
    assert exact_groups.MOST_MEMBERS > 60

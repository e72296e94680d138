"""Corpus operators against brute-force versions and on odd rows.  All texts here are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regcycle.llm import byte_bpe, decontamination, html_text, interpolated_lm, language_id, near_duplicates, quality_rules, token_counts, token_files, toxicity

WORDS = "the of and river stone walks over green hills while seven birds sing about old bread near a quiet harbour town".split()
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "Two words"), (5, "!!! ###  é 漢字 <|endoftext|> x")]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + (str(rng.randrange(400)) if rng.random() < 0.5 else "") for _ in range(n))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, keys string")


def test_quality_counts_match_a_direct_count(spark):
    texts = [prose(1, 300), "a b c a b c a b c", "x y\nx y\n\nx y", prose(2, 40) + "\n" + prose(2, 40), *(t for _, t in ODD)]
    for r in quality_rules.assess(docs_of(spark, enumerate(texts))).collect():
        w = words(r["text"])
        windows = list(zip(w, w[1:], w[2:]))
        covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
        lines = [x for x in (r["text"] or "").split("\n") if words(x)]
        m = r["measures"]
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"], m["n_dup_lines"]) == (len(w), sum(map(len, w)), len(covered), len(lines) - len(set(lines)))
        assert r["base_failed"] == (len(w) < 50 or 100 * len(covered) > 50 * len(w))


def test_quality_filter_stays_one_expression(spark):
    assert quality_rules.assess(docs_of(spark, [(1, prose(3, 3000)), (2, "short")])).where("not base_failed").count() == 1


def test_language_of_held_out_texts(spark):
    rng = random.Random(5)
    made = {"aa": "lo mi rasu te".split(), "bb": "krex vunt ogh pli".split()}
    rows = [(i, "".join(rng.choice(made[lang]) + rng.choice(["", " "]) for _ in range(60)), lang) for i in range(60) for lang in made]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify(docs, docs.where("doc_id < 30")).where("doc_id >= 30").collect()
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in found)
    odd = {r["text"]: r["lang_pred"] for r in language_id.identify(docs_of(spark, ODD), docs).collect()}
    assert odd[None] == odd[""] == "und" and odd["one"] in made
    assert {r["lang_pred"] for r in language_id.identify(docs_of(spark, ODD), docs.limit(0)).collect()} == {"und"}


def test_language_of_texts_without_letters():
    counter = language_id.PhraseCounter({"aa": "lo mi rasu te"})
    texts = ["lo mi", "12345", None, "rasu", " ", "", "?!"]
    assert counter.predict(pa.array(texts))[0] == ["aa", "und", "und", "aa", "und", "und", "und"]
    assert [counter.count(pa.array([t]))[0].tolist()[0] for t in texts] == counter.count(pa.array(texts))[0].tolist()


def test_language_samples_hold_whole_texts(spark):
    rows = [(1, "a" * 3000, "long"), (2, "b" * 5000, "long"), *((k, f"{k:04}" * 20, "short") for k in range(50)), (60, "c" * 900, "short"), (61, None, "short"), (62, "x", None)]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string")
    found = language_id.language_samples(docs, "text", "lang", F.col("doc_id"), 20, 1000)
    assert found["long"] == "a" * 3000 and set(found) == {"long", "short"}
    parts = found["short"].split("\n")
    assert len(parts) == len(set(parts)) == 12 and set(parts) <= {t for _, t, _ in rows}


def test_language_samples_are_read_to_their_end():
    end = "".join(random.Random(8).choices("abcdefghij", k=400))
    counter = language_id.PhraseCounter({"aa": "".join(random.Random(9).choices("abcdefghij", k=49_000)) + end})
    assert counter.count(pa.array([end]))[0].tolist() == [[1]]


def groups_by_comparing_all(rows, size, percent):
    sets = []
    for _, text in rows:
        w = words((text or "").lower())
        sets.append({tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    return sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_documents_match_all_comparisons(spark, size, percent):
    rng, rows = random.Random(7), []
    for base in range(12):
        text = prose(100 + base, rng.choice([8, 15, 40, 150, 400])).split()
        for _ in range(rng.choice([1, 3, 50])):
            copy = list(text)
            for _ in range(rng.randrange(1 + len(text) // 40)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows) + k, t) for k, (_, t) in enumerate(ODD)]
    found = near_duplicates.near_duplicates(docs_of(spark, rows), shingle_words=size, percent=percent)
    assert sorted(map(tuple, found.collect())) == groups_by_comparing_all(rows, size, percent)


def keys_of(shingles: np.ndarray, band: int, bands: near_duplicates.Bands) -> set[int]:
    blocks, _, k = bands.layout(band)
    return set(near_duplicates.keys(near_duplicates.sketch(np.sort(shingles), blocks), band, bands.shared(len(shingles), band), k).tolist())


@pytest.mark.parametrize("percent", [80, 90])
def test_sets_at_the_limit_share_a_key(percent):
    rng, bands = np.random.default_rng(5), near_duplicates.Bands(percent)
    for n in [*range(45, 1000, 7)] * 3:
        m = int(rng.integers(n, n * 100 // percent + 1))
        band, own = near_duplicates.band_of(m), bands.differ(n, m)
        common = (n + m - own + 1) // 2  # as many shingles differ as similar sets can have
        x = rng.integers(0, 2**64, n + m - common, np.uint64)
        assert 100 * common >= percent * len(x)
        assert keys_of(x[:n], band, bands) & keys_of(x[n - common :], band, bands)


def test_unrelated_sets_hardly_meet():
    rng, bands = np.random.default_rng(6), near_duplicates.Bands(80)
    held = Counter(key for n in [480] * 300 for key in keys_of(rng.integers(0, 2**64, n, np.uint64), near_duplicates.band_of(n), bands))
    assert sum(n * (n - 1) // 2 for n in held.values()) < 300


def test_one_document_of_each_group_stays(spark):
    kept = near_duplicates.first_of_each_group(docs_of(spark, [*ODD, (9, prose(1, 90)), (9, prose(1, 90)), (None, prose(1, 90))]))
    assert kept.columns == ["doc_id", "text", "keys"] and sum(r["text"] == prose(1, 90) for r in kept.collect()) == 1 and kept.where("text = 'one'").count() == 1


def test_token_ids_equal_the_library(spark, tokenizer):
    library, rng = Tokenizer.from_file(tokenizer), random.Random(2)
    alphabet = [*map(chr, range(0, 0x180)), " ", "　", "漢", "😀", "'ll", "<|endoftext|>", *[" "] * 60, *["the", "a", "\n"] * 20]
    rows = [*ODD, (6, "a" * 3000), *((10 + i, "".join(rng.choices(alphabet, k=rng.randrange(80)))) for i in range(500))]
    encoded = byte_bpe.decode(byte_bpe.encode(docs_of(spark, rows), tokenizer), tokenizer)
    for r in encoded.collect():
        assert r["ids"] == library.encode(r["text"] or "", add_special_tokens=False).ids
        assert r["decoded"] == (r["text"] or "")


def test_token_files_keep_order_and_starts(spark, tokenizer, tmp_path):
    rows = [(i, prose(i, i % 50)) for i in random.Random(1).sample(range(300), 300)]
    for encoding in token_files.ENCODINGS:
        path = f"{tmp_path}/{encoding}"
        token_files.write_tokens(docs_of(spark, rows), path, tokenizer, end_id=2, encoding=encoding)
        found = sorted(token_files.document_starts(token_files.read_tokens(spark, path)).collect(), key=lambda r: r["doc_id"])
        assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1].tolist()


def segmentations(word: bytes, tokens: set[bytes]) -> list[list[bytes]]:
    """All ways to cut a word into tokens."""
    return [[word[:k], *rest] for k in range(1, len(word) + 1) if word[:k] in tokens for rest in segmentations(word[k:], tokens)] if word else [[]]


def plain_tokens(tokenizer: str) -> list[bytes]:
    codec = byte_bpe.load(tokenizer)
    return [t for i, t in enumerate(codec.tokens) if i not in codec.special.values()]


def test_unigram_counts_match_a_plain_search(spark, tokenizer):
    tokens = plain_tokens(tokenizer)
    scores = -np.round(np.log(np.arange(len(tokens)) + 1.0) * 2**20) / 2**20
    score = dict(zip(tokens, scores))
    texts = ["harbour", " unbelievable", "zzzzqqq", " été", "", None, "harbour"]
    found = token_counts.count_tokens(docs_of(spark, enumerate(texts)), tokenizer, scores).orderBy("doc_id").collect()
    best = [max((sum(score[t] for t in cut), -len(cut)) for cut in segmentations((x or "").encode(), set(tokens))) for x in texts]
    assert [r["n_tokens"] for r in found] == [-n for _, n in best]


def test_pre_tokens_of_parts_are_those_of_whole_texts(spark, tokenizer):
    codec, rng = byte_bpe.load(tokenizer), random.Random(3)
    pieces = ["a", "bc", "'s", "7", "é", "漢", "!", " ", " ", " ", "\n", "\t", "\u00a0", "\u3000", "\u2003", "\x1f", "\u0085"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(3000)] + [None, " ", "  "]
    expected = Counter()
    for text in map(str.encode, filter(None, texts)):
        starts = codec.pre_tokens(np.frombuffer(text, np.uint8)).tolist()
        expected.update(text[a:b] for a, b in zip(starts, [*starts[1:], len(text)]))
    found = token_counts._word_counts(docs_of(spark, enumerate(texts)), tokenizer, "text").collect()
    assert {bytes(r["word"]): r["times"] for r in found} == expected


@pytest.mark.parametrize("long", [256, 3])
def test_token_probabilities_by_definition(spark, tokenizer, long, monkeypatch):
    monkeypatch.setattr(token_counts, "LONG", long)
    tokens = plain_tokens(tokenizer)
    words, times = [b"banana", b"band", b"ban", b" bandana", "né".encode()], np.array([3, 1, 4, 2, 5])
    scores = np.log(np.random.default_rng(1).dirichlet(np.ones(len(tokens))))
    score, expected = dict(zip(tokens, scores)), dict.fromkeys(tokens, 0.0)
    for word, n in zip(words, times):
        cuts = segmentations(word, set(tokens))
        chances = np.exp([sum(score[t] for t in cut) for cut in cuts])
        for cut, chance in zip(cuts, chances / chances.sum()):
            for token in cut:
                expected[token] += n * chance
    sizes = np.array([*map(len, words)])
    found = token_counts.Unigrams(tokens, scores).uses(np.frombuffer(b"".join(words), np.uint8), np.cumsum(sizes) - sizes, sizes, times)
    np.testing.assert_allclose(found, [expected[t] for t in tokens], atol=1e-9)


def test_token_probabilities_follow_the_texts(spark, tokenizer):
    tokens = plain_tokens(tokenizer)
    rows = [(k, " harbour" * 1000) for k in range(20)] + ODD
    scores = token_counts.learn_scores(docs_of(spark, rows), tokenizer, rounds=5)
    assert tokens[int(scores.argmax())] == b" harbour" and abs(np.exp(scores).sum() - 1) < 1e-3
    none = token_counts.learn_scores(docs_of(spark, [(1, None)]).limit(0), tokenizer)
    assert len(set(none.tolist())) == 1


def test_long_words_count_like_short_ones(tokenizer, monkeypatch):
    codec, unigrams = byte_bpe.load(tokenizer), token_counts.Unigrams(plain_tokens(tokenizer))
    texts = pa.array(["".join(random.Random(k).choices("theandingérs", k=40 + k)) for k in range(60)] + ["the the", None, ""])
    shared = token_counts.counts_of(texts, codec, unigrams)
    monkeypatch.setattr(token_counts, "LONG", 30)
    assert token_counts.counts_of(texts, codec, unigrams).tolist() == shared.tolist()
    begin = time.monotonic()
    word = np.frombuffer("".join(random.Random(1).choices("theanding", k=1_000_000)).encode(), np.uint8)
    at, size = np.array([0]), np.array([len(word)])
    assert unigrams.count(word, at, size)[0] > 100_000
    assert unigrams.uses(word, at, size, np.array([1])).sum() > 100_000
    assert time.monotonic() - begin < 60


def test_base_scores_and_held_out_gain(spark):
    docs = docs_of(spark, [*ODD, *((10 + i, prose(i, 200)) for i in range(60))]).selectExpr("*", "coalesce(doc_id % 5 = 0, false) as held_out")
    found = interpolated_lm.score(docs).collect()
    assert len(found) == 67 and sum(r["score"] for r in found if r["held_out"]) > sum(r["base_score"] for r in found if r["held_out"])
    train = [w for r in docs.where("not held_out").collect() for w in [*words((r["text"] or "").lower()), None]]
    each = math.log10((train.count(None) + 1) / (len(train) + len(set(train)) + 1))
    assert {r["train_tokens"] for r in found} == {len(train)}
    assert next(r for r in found if r["doc_id"] == 1)["base_score"] == pytest.approx(each)
    assert interpolated_lm.score(docs.limit(0)).count() == 0


@pytest.mark.parametrize("order", [2, 3])
def test_pairs_of_rare_words_count(spark, order):
    rng = random.Random(4)
    text = lambda shift: " ".join(f"a{k} b{(k + shift) % 500}" for k in rng.sample(range(500), 40))
    rows = [*((i, text(0), False) for i in range(100)), (1000, text(0), True), (1001, text(1), True)]
    found = {r["doc_id"]: r for r in interpolated_lm.score(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), order=order, slice_bytes=9000).collect()}
    assert len(found) == 102 and found[1000]["n_known"] == found[1001]["n_known"] == 81
    assert found[1000]["score"] > found[1001]["score"] + 40


def test_edited_benchmark_passages_are_found(spark):
    items = [(k, prose(1000 + k, 30)) for k in range(20)]
    rng, rows = random.Random(3), []
    for k, text in items:
        passage = text.upper().split()
        for _ in range(3):
            passage[rng.randrange(30)] = "changed"
        rows.append((k, f"{prose(k, 80)} {' '.join(passage)}, {prose(k + 50, 80)}"))
    docs = docs_of(spark, [*rows, *((100 + k, prose(500 + k, 300)) for k in range(20)), *((i and 1000 + i, t) for i, t in ODD)])
    benchmark = spark.createDataFrame([*items, (99, None), (98, "too short")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_passages(docs, benchmark).collect()} == {(k, k) for k in range(20)}
    assert decontamination.without_passages(docs, benchmark).count() == docs.count() - 20
    assert decontamination.find_passages(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("kind", ["int", "string", "decimal(5,0)"])
def test_short_and_unspaced_items_are_found(spark, kind):
    items = [(1, "What is seven?"), (2, "harbour"), (3, "日本語の文章には空白がありません"), (4, "!"), (5, None), (6, ""), (7, "三月")]
    benchmark = spark.createDataFrame(items, "item_id int, text string").selectExpr(f"cast(item_id as {kind}) item_id", "text")
    rows = [(1, "Say: what is SEVEN or so"), (2, "Harbour."), (3, "the harbour"), (4, "前置き日本語の文章には空白はありません後"), (5, "what is"), (6, "seven"), (7, "what"), (8, "is seven 三"), (9, "月三月"), *ODD[:3]]
    found = decontamination.find_passages(docs_of(spark, rows), benchmark)
    assert found.schema["item_id"].dataType == benchmark.schema["item_id"].dataType
    got = {(r["doc_id"], int(r["item_id"]), r["passage"]) for r in found.where("doc_id > 0").collect()}
    assert {(d, i) for d, i, _ in got} == {(1, 1), (2, 2), (4, 3), (9, 7)} and (1, 1, "what is SEVEN") in got
    assert decontamination.without_passages(docs_of(spark, rows), benchmark).count() == len(rows) - 4


@pytest.mark.parametrize("size", [15, 30, 55])
def test_heavily_edited_passages_reach_the_target_recall(spark, size):
    rng = random.Random(size)
    made = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    items, rows = [made(size) for _ in range(1000)], []
    for k, item in enumerate(items):
        passage = list(item)
        for i in rng.sample(range(size), size // 5):
            passage[i] = made(1)[0]
        rows.append((k, " ".join([*made(20), *passage, *made(20)])))
    benchmark = spark.createDataFrame([(k, " ".join(x)) for k, x in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_passages(docs_of(spark, rows), benchmark).collect()}
    assert len(found & {(k, k) for k in range(1000)}) >= 985


def test_toxic_words_raise_the_severity(spark):
    rows = [(i, prose(i, 60) + (" awful nasty vile" * (i % 3)), i % 3) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    docs = docs_of(spark, [(1, prose(900, 60)), (2, prose(901, 60) + " awful nasty vile"), (3, None)])
    found = {r["doc_id"]: r for r in toxicity.grade(docs, labelled).collect()}
    assert found[2]["toxic"] and not found[1]["toxic"] and found[3]["severity"] == 0 < found[1]["severity"] < found[2]["severity"]


def test_copies_weigh_as_much_as_repeated_texts():
    texts, grades, copies = [prose(i, 40) + " awful" * (i % 2) for i in range(40)], np.arange(40) % 2, np.arange(40) % 7 + 1
    fit = lambda t, g, n: toxicity.OrdinalModel(*toxicity.features(pa.array(t)), g, n)
    once, repeated = fit(texts, grades, copies), fit(np.repeat(texts, copies).tolist(), np.repeat(grades, copies), np.ones(copies.sum()))
    assert np.allclose(once.weights, repeated.weights, atol=1e-4) and np.allclose(once.thresholds, repeated.thresholds, atol=1e-4)


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = (
        '<html><head><title>T</title><style>p{}</style></head><body><nav><a href="/">Home</a></nav><div class="cookie-notice">Accept</div>'
        "<article class='post-17'><h1>A &amp; B</h1><p>First  <b>bold<br>line<p>Second</p><div class=comments><p>Reader</p></div></article><aside>Ads</aside><footer>&copy;</footer>"
    )
    pages = spark.createDataFrame([(1, "https://x.example/a", page), (2, None, None), (3, "x", "")], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in html_text.extract(pages).collect()}
    assert found == {1: "A & B\nFirst bold line\nSecond", 2: "", 3: ""}


def test_title_and_lead_outside_the_body_container_stay(spark):
    body = f"<div class=body><p>{prose(1, 300)}</p><p>{prose(2, 300)}</p></div>"
    page = f"<html><body><div><a href=/>All stories</a></div><article>%s{body}</article></body></html>"
    rows = [(1, page % "<h1>Title</h1><p>Lead</p>"), (2, page % ""), (3, page % "")]
    pages = spark.createDataFrame([(i, f"https://x.example/{i}", p) for i, p in rows], "page_id long, url string, html string")
    text = f"{prose(1, 300)}\n{prose(2, 300)}"
    assert {r["page_id"]: r["text"] for r in html_text.extract(pages).collect()} == {1: f"Title\nLead\n{text}", 2: text, 3: text}


ARTICLE = f"<h1>Title</h1><p>{prose(1, 60)}</p><p>{prose(2, 60)}</p>"
ARTICLE_TEXT = f"Title\n{prose(1, 60)}\n{prose(2, 60)}"


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="content has-sidebar"><article>{ARTICLE}</article><div class=sidebar>Other stories</div></div>',
        f'<div class="sidebar-layout"><article>{ARTICLE}</article></div>',
        f"<form action=/><div>{ARTICLE}</div></form>",
        f'<div class="entry-header"><h1>Title</h1></div><div class="entry-content">{ARTICLE[14:]}</div>',
        f'<article>{ARTICLE.replace("<p>", """<p class="x"">""", 1)}</article>',
        f'<article>{ARTICLE}</article><div class="comments"><p>{prose(3, 300)}</p></div>',
        f'<div class=post>{ARTICLE}</div><div id="comments"><article id="comment-5"><p>{prose(3, 300)}</p></article></div>',
    ],
)
def test_article_of_common_layouts(page):
    assert html_text.main_text(f"<html><body><nav><a href=/>Home</a></nav>{page}<footer>Imprint</footer></body></html>", []) == ARTICLE_TEXT


def test_text_that_a_host_repeats_is_voted_out(spark):
    page = "<html><body><div>Welcome to the daily</div><article><h1>{0}</h1><p>{1}</p><div class=author>By the harbour desk</div></article></body></html>"
    made = [(i, f"https://x.example/{i}", page.format(i, prose(i, 60)), "kept") for i in range(5)]
    copies = [(10 + i, "https://copies.example/", made[0][2], None) for i in range(5)]
    pages = spark.createDataFrame([*made, *copies], "page_id long, url string, html string, host string")
    found = {r["page_id"]: r["text"] for r in html_text.extract(pages).collect()}
    assert all(found[i] == f"{i}\n{prose(i, 60)}\nBy the harbour desk" for i in range(5))
    assert all(found[10 + i] == f"Welcome to the daily\n0\n{prose(0, 60)}\nBy the harbour desk" for i in range(5))
    assert html_text.extract(pages.limit(0)).count() == 0


@pytest.mark.parametrize("piece", ["<a ", "<div>x", "<div class='", "<!", "<p><b>", "</b><i>", '<a href="', "<script "])
def test_long_broken_pages_take_seconds(piece):
    begin = time.monotonic()
    html_text.main_text(piece * (1_000_000 // len(piece)), [])
    assert time.monotonic() - begin < 20

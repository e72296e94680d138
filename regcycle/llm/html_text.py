"""Main text of web pages, by the container that the pages of a host agree on.

Each page names the container that holds its running text.  Containers are told
apart by the tags and classes on the way to them, with numbers left out, so that
pages made from one template name the same path.  Text that different pages of a
host repeat at the same path, such as a greeting above every article, does not
count.  The pages of a host vote, and every page is then read again at the best
path it has.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regcycle.llm.tables import free_name, stored
from regcycle.llm.words import by_size

#: Quotes count only after an equals sign, and a tag that is never closed ends where the next one begins.
_ATTRIBUTES = r"""(?:[^<>=]|=\s*(?:"[^"]*"|'[^']*')?)*+"""
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?P<attributes>{_ATTRIBUTES})(?:>|(?=<)|\Z)|<[!?][^<>]*>?",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CONTAINERS = frozenset("html body main article section div td".split())
_BLOCKS = _CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr th caption blockquote pre figure figcaption hr address details summary "
    "header footer nav aside form fieldset center menu dialog".split()
)
_EMPTY = frozenset("br img hr meta link input area base col embed source track wbr param".split())
_ASIDE = frozenset("head nav header footer aside button select menu dialog".split())
#: Beside these words, "header" means that of the article.
_OF_ARTICLE = frozenset("entry post article story content title".split())
#: Class words that say what stands beside or inside a container, not what it is.
_MODIFIER = re.compile(r"(?:has|with|no)[-_]")
_READER = re.compile(r"(?:comment|reply)\b")
#: Containers nested deeper are taken as part of the last one.
_DEEPEST = 64
#: Words in a class, id or role that mark what is not the article.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs header masthead footer sidebar side "
    "aside widget cookie cookies consent notice notices alert popup modal newsletter subscribe signup login share sharing social related recommended "
    "comment comments reply replies disqus respond search pagination pager toolbar legal copyright".split()
)
#: What a new tag of the same kind closes, and where that ends.
_CLOSES = {"p": "p", "li": "li", "dt": "dt dd", "dd": "dt dd", "a": "a", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}


@dataclass
class Block:
    text: str
    path: tuple[str, ...]
    linked: int
    doubts: tuple[int, ...]


@dataclass
class Doubt:
    """A container named like an aside, or a form, that could still hold the whole article."""

    form: bool
    core: bool = False
    size: int = 0


def _value(found: re.Match) -> str:
    return found[1] or found[2] or found[3] or ""


def _looks_aside(tag: str, names: set[str], in_article: bool) -> bool:
    if tag in ("html", "body", "main"):
        return False
    if tag == "article":
        return any(_READER.match(n) for n in names)
    words = {w for n in names if not _MODIFIER.match(n) for w in re.split(r"[^a-z]+", n)}
    own_header = in_article or not words.isdisjoint(_OF_ARTICLE)
    return tag in _ASIDE and not (tag == "header" and own_header) or not (words - {"header"} if own_header else words).isdisjoint(_ASIDE_NAMES)


def blocks(page: str) -> list[Block]:
    """Blocks of running text of a page, with the path of containers around each."""
    out: list[Block] = []
    stack: list[tuple[str, bool, bool, bool]] = []  # tag, whether it begins an aside, adds to the path, is in doubt
    opened: Counter[str] = Counter()
    path: list[str] = []
    doubts: list[Doubt] = []
    inside: list[int] = []
    parts: list[str] = []
    seen: set[str] = set()
    asides = linked = at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block(text, tuple(path), min(linked, len(text)), tuple(inside)))
        parts.clear()
        linked = 0

    def close_down_to(depth: int) -> None:
        nonlocal asides
        while len(stack) > depth:
            tag, aside, named, doubtful = stack.pop()
            opened[tag] -= 1
            asides -= aside
            if named:
                path.pop()
            if doubtful:
                inside.pop()

    def nearest(tags: list[str], through_blocks: bool) -> int | None:
        """The place of the innermost open tag of ``tags``."""
        if any(opened[t] for t in tags):
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] in tags:
                    return k
                if stack[k][0] in _BLOCKS and not through_blocks:
                    return None
        return None

    for found in _TOKEN.finditer(page):
        if not asides and found.start() > at:
            parts.append(page[at : found.start()])
            if any(entry[0] == "a" for entry in stack[-3:]):
                linked += found.start() - at
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag in _BLOCKS and not asides:
            flush()
        if found["end"]:
            if (k := nearest([tag], tag in _BLOCKS)) is not None:
                close_down_to(k)
        elif tag not in _EMPTY:
            # An open paragraph or list item ends where the next one begins, whatever inline tags were left open in it.
            if tag in _CLOSES and (k := nearest(_CLOSES[tag].split(), False)) is not None:
                close_down_to(k)
            attributes = found["attributes"]
            names = {n for m in _NAMES.finditer(attributes) for n in _value(m).lower().split()} if "=" in attributes else set()
            aside, named = _looks_aside(tag, names, opened["article"] > 0), tag in _CONTAINERS and len(path) < _DEEPEST
            doubtful = (aside or tag == "form") and tag in _BLOCKS and tag not in _ASIDE and len(inside) < _DEEPEST
            if named:
                classes = sorted({re.sub(r"\d+", "", w) for m in _CLASS.finditer(attributes) for w in _value(m).split()} - {""})
                path.append(".".join([tag, *classes]))
            if doubtful:
                inside.append(len(doubts))
                doubts.append(Doubt(tag == "form" and not aside))
            elif tag in ("article", "main", "h1") and not aside and not asides and tag not in seen:
                seen.add(tag)
                for k in inside:
                    doubts[k].core = True
            stack.append((tag, aside and not doubtful, named, doubtful))
            opened[tag] += 1
            asides += aside and not doubtful
    if not asides:
        parts.append(page[at:])
        flush()
    for b in out:
        for k in b.doubts:
            doubts[k].size += len(b.text) - b.linked
    half = sum(len(b.text) - b.linked for b in out) / 2
    return [b for b in out if all(doubts[k].size > half and (doubts[k].core or doubts[k].form) for k in b.doubts)]


@dataclass
class Part:
    """What stands directly in one container: a digest of it, its length, that less twice its links, and whether any of it is running text."""

    path: str
    text: int
    size: int
    score: int
    running: bool


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def layout(found: list[Block]) -> list[Part]:
    """The containers of a page that hold text themselves."""
    by_path: dict[tuple[str, ...], list[Block]] = defaultdict(list)
    for b in found:
        by_path[b.path].append(b)
    return [
        Part("/".join(path), _digest("\n".join(b.text for b in own)), sum(len(b.text) for b in own), sum(len(b.text) - 2 * b.linked for b in own), any(2 * b.linked < len(b.text) for b in own))
        for path, own in by_path.items()
    ]


def best_container(parts: list[Part], repeated: frozenset[str] = frozenset()) -> str | None:
    """The deepest container that leaves out nothing but links and what stands at ``repeated`` paths."""
    parts = [p for p in parts if p.path not in repeated] or parts
    score: dict[tuple[str, ...], int] = defaultdict(int)
    inner: dict[tuple[str, ...], set[tuple[str, ...]]] = defaultdict(set)
    running: Counter[tuple[str, ...]] = Counter()
    for p in parts:
        path = tuple(p.path.split("/")) if p.path else ()
        for k in range(len(path) + 1):
            score[path[:k]] += p.score
            running[path[:k]] += p.running
            if k:
                inner[path[: k - 1]].add(path[:k])
    here: tuple[str, ...] = ()
    while inner[here]:
        top = max(inner[here], key=lambda p: (score[p], p))
        if score[top] <= 0 or running[top] < running[here]:
            break
        here = top
    return "/".join(here) if parts else None


def main_text(page: str, agreed: list[str], repeated: frozenset[str] = frozenset()) -> str:
    """The text at the first of the ``agreed`` paths that the page has, else at its own best container.

    A page with more text of its own around that path, such as a lead that
    others lack, is read at its own best container too.
    """
    found = blocks(page)
    around = {path: ["/".join(path[:k]) for k in range(len(path) + 1)] for path in {b.path for b in found}}
    known = {p for paths in around.values() for p in paths}
    own = best_container(layout(found), repeated) or ""
    chosen = next((p for p in agreed if p in known), own)
    if chosen.startswith(f"{own}/") or not own:
        chosen = own
    return "\n".join(b.text for b in found if chosen in around[b.path])


def _host(url: str):
    return F.lower(F.coalesce(F.regexp_extract(F.col(f"`{url}`"), r"^\w+://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit("")))


def _repeated_paths(layouts: DataFrame, least_share: float) -> DataFrame:
    """For each host, the paths at which at least three different pages show few different texts, small beside the rest."""
    parts = layouts.select("host", "page", "size", F.explode("parts").alias("part")).select("host", "page", F.col("size").alias("whole"), "part.path", "part.text", "part.size")
    seen = parts.groupBy("host", "path").agg(F.countDistinct("page").alias("pages"), F.countDistinct("text").alias("texts"), F.sum("size").alias("size"), F.sum("whole").alias("whole"))
    most = F.max("pages").over(Window.partitionBy("host"))
    found = seen.withColumn("most", most).where(F.col("pages") >= F.greatest(F.lit(3), least_share * F.col("most"))).where("3 * texts <= pages and 4 * size <= whole")
    return found.groupBy("host").agg(F.sort_array(F.collect_list("path")).alias("repeated"))


def _agreed_paths(layouts: DataFrame, repeated: DataFrame, least_share: float) -> DataFrame:
    """For each host, the containers its pages vote for, most votes first."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hosts, parts, out = (c.to_pylist() for c in batch.columns)
            paths = [best_container([Part(**p) for p in own], frozenset(r or ())) for own, r in zip(parts, out)]
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string())], ["host", "path"])

    votes = layouts.join(repeated, "host", "left").select("host", "parts", "repeated").mapInArrow(vote, "host string, path string").where("path is not null").groupBy("host", "path").count()
    ranked = votes.withColumn("all", F.sum("count").over(Window.partitionBy("host"))).where(F.col("count") >= least_share * F.col("all"))
    return ranked.groupBy("host").agg(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("order"), "path")))["path"].alias("agreed"))


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html", text_col: str = "text", least_share: float = 0.01) -> DataFrame:
    """``pages`` plus ``text_col``, the main text of each page.

    The text has one line for each block, in page order, with white space made
    single and character references decoded.  Menus, headers, footers,
    sidebars, notices, adverts, forms, scripts and comments are left out.  A
    path needs ``least_share`` of its host's votes; a page that has no such
    path is read at its own best container.  Of paths with equal votes, the
    first by name wins.

    Null and empty pages have an empty text; pages without a usable url vote
    together.  Repeated rows get equal texts, an empty table stays empty, and
    pages of any length are read to their end.  A column named ``text_col`` is
    replaced.
    """
    pages = pages.drop(text_col)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("path", pa.string()), ("text", pa.int64()), ("size", pa.int64()), ("score", pa.int64()), ("running", pa.bool_())]))
        for batch in (part for batch in batches for part in by_size(batch, 1)):
            layouts = [layout(blocks(page or "")) for page in batch.column(1).to_pylist()]
            whole = [_digest(" ".join(str(p.text) for p in parts)) for parts in layouts]
            sizes = [sum(p.size for p in parts) for parts in layouts]
            columns = [batch.column(0), pa.array(whole, pa.int64()), pa.array(sizes, pa.int64()), pa.array([[vars(p) for p in parts] for parts in layouts], kind)]
            yield pa.RecordBatch.from_arrays(columns, ["host", "page", "size", "parts"])

    shape = "host string, page long, size long, parts array<struct<path string, text long, size long, score long, running boolean>>"
    layouts = stored(pages.select(_host(url_col).alias("host"), F.col(f"`{html_col}`")).mapInArrow(describe, shape), "page-layouts")
    # Written first, so that Spark knows the sizes of these tables and sends them to every task only while they are small.
    repeated = stored(_repeated_paths(layouts, least_share), "repeated-paths")
    winners = stored(_agreed_paths(layouts, repeated, least_share).join(repeated, "host", "left"), "host-paths")
    host, agreed, shared = (free_name(pages.columns, name) for name in ("host", "agreed", "repeated"))
    joined = pages.withColumn(host, _host(url_col)).join(winners.toDF(host, agreed, shared), host, "left").drop(host)
    names, where = pages.columns, pages.columns.index(html_col)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in by_size(batch, where)):
            columns = (batch.column(k).to_pylist() for k in (where, len(names), len(names) + 1))
            texts = [main_text(page or "", paths or [], frozenset(out or ())) for page, paths, out in zip(*columns)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(texts, pa.string())], [*names, text_col])

    return joined.select(*(f"`{c}`" for c in names), agreed, shared).mapInArrow(read, T.StructType([*pages.schema.fields, T.StructField(text_col, T.StringType())]))

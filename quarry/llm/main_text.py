"""Extract the main text of web pages by consensus among the pages of a host.

Every page scores its containers by the running text they hold.  A container is
named by the path of tags and classes that leads to it, digits left out, so
pages made from one template share their paths.  The pages of a host vote, and
each page is read again at the winning path; a page without that path falls
back on its own best container.  An article may spread its text over several
containers, so the path is first widened to the whole article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

# Elements whose content is never running text.
RAW = "script|style|noscript|template|textarea|title|iframe|svg|object|select"
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)/?>|<[/!?a-z][^>]*>", re.I | re.S)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true", re.I)

BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
VOID = frozenset(["hr"])
# A new element of these closes an open one of the same kind.
CLOSES_SAME = frozenset("p li dt dd tr".split())
CLOSES_P = BLOCKS - {"html", "body"}
SIDE_TAGS = frozenset("nav aside footer form dialog menu".split())
# Words in a class, id or role that mark a part beside the article.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion cookie cookies consent "
    "notice alert newsletter subscribe subscription signup login sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer comment comments disqus respond share sharing social related recommended popup modal widget "
    "toolbar pagination pager".split())
PAGE_TOP = frozenset(["header", "masthead", "topbar"])
NEARLY_ALL = 0.9  # of a page's running text


class Node:
    """A block element; ``size`` is its running text.

    ``marked`` is 2 if its own tag tells of a side part or it is hidden, 1 if its names do or it is a form, else 0.
    """

    __slots__ = ("tag", "path", "parent", "marked", "inner", "size", "aside")

    def __init__(self, tag: str, path: str, parent: Node | None, marked: int, inner: bool):
        self.tag, self.path, self.parent, self.marked, self.inner = tag, path, parent, marked, inner
        self.size, self.aside = 0, False


def blocks(html: str) -> list[tuple[Node, str, int]]:
    """``(element, text, characters in links)`` of each block outside the side parts, in page order."""
    node, text, linked, in_link, at = Node("", "", None, 0, False), [], 0, False, 0
    nodes, found_blocks = [node], []
    for found in TOKEN.finditer(html):
        if found.start() > at:
            text.append(html[at:found.start()])
            linked += in_link * (found.start() - at)
        at = found.end()
        tag = (found[3] or "").lower()
        if tag == "a":
            in_link = not found[2]
        elif tag in ("br", "td", "th"):
            text.append(" ")
        if tag not in BLOCKS:
            continue
        if text:
            found_blocks.append((node, "".join(text), linked))
            text, linked = [], 0
        if found[2]:
            opened = node
            while opened.parent is not None and opened.tag != tag:
                opened = opened.parent
            if opened.parent is not None:
                node = opened.parent
        elif tag not in VOID:
            node = _opened(node, tag, found[4])
            nodes.append(node)
    if at < len(html):
        text.append(html[at:])
    if text:
        found_blocks.append((node, "".join(text), linked))
    for node, words, linked in found_blocks:
        node.size += max(len(words.strip()) - linked, 0)
    for node in reversed(nodes[1:]):
        node.parent.size += node.size
    for certain in (False, True):  # a page built of nothing but "widgets" is read by its tags alone
        _set_aside(nodes, certain)
        kept = [block for block in found_blocks if not block[0].aside]
        if any(len(words.strip()) > linked for _, words, linked in kept):
            break
    return kept


def _set_aside(nodes: list[Node], certain: bool) -> None:
    """Decide which elements, in page order, lie in side parts.

    A marked element is none if it holds the page's largest article (or main)
    element, or most of that element's running text; on a page without either,
    if it holds nearly all running text.  With ``certain``, forms and names mark nothing.
    """
    core = next((max(some, key=lambda n: n.size) for tag in ("article", "main")
                 if (some := [n for n in nodes if n.tag == tag and n.size])), nodes[0])
    most = core.size * (NEARLY_ALL if core is nodes[0] else 0.5)
    around, node = set(), core
    while node is not None:
        around.add(node)
        node = node.parent
    within = {core}
    for node in nodes[1:]:
        if node.parent in within:
            within.add(node)
        marked = node.marked > certain
        node.aside = node.parent.aside or marked and node not in around and not (node in within and node.size > most)


def _opened(node: Node, tag: str, attributes: str) -> Node:
    if node.tag == "p" and tag in CLOSES_P or node.tag == tag and tag in CLOSES_SAME:
        node = node.parent
    named = {m[1].lower(): (m[2] or m[3] or m[4] or "").lower() for m in NAMES.finditer(attributes)} if attributes else {}
    words = set(re.split(r"[^a-z]+", " ".join(named.values()))) | {tag}
    if tag in SIDE_TAGS and tag != "form" or attributes and HIDDEN.search(attributes):
        marked = 2
    else:
        marked = int(tag == "form" or not words.isdisjoint(SIDE_WORDS) or not node.inner and not words.isdisjoint(PAGE_TOP))
    if tag in ("html", "body", "article", "main"):  # such a class on the page itself says nothing about its parts
        marked = 0
    kind = ".".join([tag, *sorted(re.sub(r"\d+", "", named.get("class", "")).split())])
    return Node(tag, f"{node.path}>{kind}", node, marked, node.inner or tag in ("article", "main"))


def container_scores(html: str) -> dict[str, float]:
    """The share of a page's running text that each container path holds.

    A block counts fully for its parent and half for the one above, so that the
    element around all paragraphs beats both a single one and the whole page.
    """
    scores: dict[str, float] = {}
    for node, text, linked in blocks(html):
        weight = len(text.strip()) - linked
        if weight <= 0:
            continue
        holder = node.parent if node.parent is not None and node.tag not in ("body", "article", "main", "div", "section") else node
        above = holder.parent
        scores[holder.path] = scores.get(holder.path, 0) + weight
        if above is not None:
            scores[above.path] = scores.get(above.path, 0) + weight / 2
    total = sum(scores.values())
    return {path: score / total for path, score in scores.items()}


def _below(node: Node, path: str) -> bool:
    return node.path == path or node.path.startswith(path + ">")


def widened(path: str, found: list[tuple[Node, str, int]]) -> str:
    """The article or main element around ``path``, else the nearest container with nearly all running text."""
    parts = path.split(">")
    for tag in ("article", "main"):
        for i, part in enumerate(parts):
            if part.split(".")[0] == tag:
                return ">".join(parts[:i + 1])
    sizes = [(node, max(len(text.strip()) - linked, 0)) for node, text, linked in found]
    total = sum(size for _, size in sizes)
    while path and sum(size for node, size in sizes if _below(node, path)) < NEARLY_ALL * total:
        path = path.rpartition(">")[0]
    return path


def text_at(html: str, path: str | None) -> str:
    """The text of the article around ``path``, or around the page's best container if it has no such path."""
    found = list(blocks(html))
    for choice in (path, None):
        if choice is None:
            scores = container_scores(html)
            choice = min(scores, key=lambda p: (-scores[p], p), default="")
        if not any(text.strip() and _below(node, choice) for node, text, _ in found):
            continue
        choice = widened(choice, found)
        lines = [" ".join(unescape(text).split()) for node, text, _ in found if _below(node, choice)]
        if any(lines):
            return "\n".join(line for line in lines if line)
    return ""


def extract_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """One row per input row: its other columns as struct ``row`` and ``text``.

    Blocks are joined by line feeds, white space inside a block is one space and
    character references are decoded.  Null or empty html gives an empty text;
    pages without a host in their url vote together.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    others = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html]).alias("row")
    pages = pages.select(others, host.alias("host"), F.coalesce(html, F.lit("")).alias("html"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes: dict[tuple[str, str], float] = {}
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html")):
                for path, score in container_scores(html.as_py()).items():
                    votes[host, path] = votes.get((host, path), 0) + score
            yield pa.record_batch({
                "host": pa.array([h for h, _ in votes], pa.string()), "path": pa.array([p for _, p in votes], pa.string()),
                "score": pa.array(votes.values(), pa.float64())})

    best = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    winners = (pages.select("host", "html").mapInArrow(vote, "host string, path string, score double")
               .groupBy("host", "path").agg(F.round(F.sum("score"), 6).alias("votes"))
               .withColumn("place", F.row_number().over(best)).where("place = 1").select("host", "path"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_at(h.as_py(), p.as_py()) for h, p in zip(batch.column("html"), batch.column("path"))]
            yield pa.record_batch({"row": batch.column("row"), "text": pa.array(texts, pa.string())})

    joined = pages.join(winners, "host", "left").select("row", "html", "path")
    return joined.mapInArrow(read, f"row {joined.schema['row'].dataType.simpleString()}, text string")


def page_texts(spark, folder: str) -> DataFrame:
    """The main text of every stored page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return extract_text(pages).select(
        "row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))

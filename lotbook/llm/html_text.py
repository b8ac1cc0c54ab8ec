"""The main text of web pages, taken from where the pages of a host usually hold it.

A page is read as a tree of containers. Menus, headers, footers, sidebars,
notices, adverts, forms and comments are known by their tags, roles and class
names and hold no text of the article. From the outermost container, the search
goes on into the one below that holds most of the remaining text, and the page
votes for the path it ends at. Paths consist of tags and class names without
numbers, so pages made from one template agree. Every page is then read again
along the path that won on its host; a page without text there, or the only one
of its kind, keeps its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotbook.llm.scratch import saved, small_side

MAIN_SHARE = 0.6         # of a container's text that one below it must hold for the search to go on there
MENU_LINKS = 3           # so many neighbouring blocks that are links alone are a menu

# Elements whose content is not markup, or never part of the text that a page shows.
RAW = {"script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes"}
UNSEEN = {"head", "noscript", "template", "svg", "canvas", "audio", "video", "object", "select", "datalist", "button", "dialog"}
# Elements that begin and end a block of text.
BLOCKS = UNSEEN | {
    "html", "body", "main", "article", "section", "div", "header", "footer", "nav", "aside", "form", "fieldset", "details", "summary",
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "address", "figure", "figcaption", "center", "hr", "hgroup",
    "ul", "ol", "menu", "li", "dl", "dt", "dd", "table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"}
# What an opening tag closes if its end tag was left out, and the elements that this does not reach beyond.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"})}
# Tags, roles, and words of class names and ids around text that does not belong to an article.
ASIDE_TAGS = {"nav", "footer", "aside", "menu"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "form", "dialog", "alert", "menu"}
ASIDE_WORDS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "adsense", "banner", "sponsor", "sponsored", "promo", "promoted",
    "cookie", "cookies", "consent", "gdpr", "notice", "notices", "disclaimer", "popup", "modal", "overlay", "newsletter", "subscribe",
    "signup", "login", "nav", "navbar", "navigation", "menu", "menus", "breadcrumb", "breadcrumbs", "pagination", "pager",
    "sidebar", "widget", "widgets", "footer", "copyright", "comment", "comments", "disqus", "respond", "replies", "share", "sharing",
    "social", "related", "recommended", "search"}
HEADER_WORDS = {"header", "masthead", "topbar"}     # of a page; an article's own header holds its title

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([A-Za-z][^\s/>]*)([^>]*)>""", re.S)
_ATTRIBUTE = re.compile(r"""([A-Za-z-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Container:
    parent: int
    tag: str
    name: str                # tag and class names, without numbers
    key: int                 # of the path from the page down to here
    aside: bool              # holds no text of the article
    in_article: bool
    size: int = 0            # characters of its text that are no links


@dataclass(slots=True)
class Page:
    containers: list[Container] = field(default_factory=lambda: [Container(0, "", "", 0, False, False)])
    blocks: list[tuple[int, str, bool]] = field(default_factory=list)     # container, text, whether it is links alone


def path_key(parent: int, name: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{parent}/{name}") >> 1


def _opened(page: Page, parent: int, tag: str, attributes: str) -> Container:
    found = {k.lower(): a or b or c for k, a, b, c in _ATTRIBUTE.findall(attributes)} if attributes else {}
    names = found.get("class", "")
    words = {w.lower() for w in _WORD.findall(f"{names} {found.get('id', '')}")}
    above = page.containers[parent]
    own = tag in ("article", "main") or found.get("role") == "main"
    aside = tag in ASIDE_TAGS or found.get("role") in ASIDE_ROLES or tag in UNSEEN or (
        tag not in ("html", "body", "main") and bool(words & ASIDE_WORDS)) or (
        not above.in_article and tag not in ("html", "body") and (tag == "header" or bool(words & HEADER_WORDS))) or (
        "hidden" in attributes and re.search(r"(?:^|\s)hidden(?:\s|=|/|$)", attributes) is not None) or (
        "none" in found.get("style", "") and re.search(r"display\s*:\s*none", found["style"]) is not None)
    name = ".".join([tag, *sorted({re.sub(r"\d+", "", c).strip("-_").lower() for c in names.split()} - {""})])
    return Container(parent, tag, name, path_key(above.key, name), aside, own or above.in_article)


def read_page(html: str) -> Page:
    """The containers and blocks of text of a page; end tags may be missing."""
    page, stack, parts = Page(), [0], []
    containers, at, linked, in_link = page.containers, 0, 0, False

    def close_block() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            links = linked >= len(text) - text.count(" ")
            page.blocks.append((stack[-1], text, links))
            containers[stack[-1]].size += max(0, len(text) - linked)
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        if "&" in text:
            text = unescape(text)
        parts.append(text)
        if in_link:
            linked += len("".join(text.split()))

    while True:
        found = _TAG.search(html, at)
        if found is None:
            add(html[at:])
            close_block()
            break
        if found.start() > at:
            add(html[at:found.start()])
        at = found.end()
        slash, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if slash:
            if tag == "a":
                in_link = False
            elif tag in BLOCKS:
                close_block()
                for depth in range(len(stack) - 1, 0, -1):
                    if containers[stack[depth]].tag == tag:
                        del stack[depth:]
                        break
        elif tag in RAW:
            end = re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag == "a":
            in_link = True
        elif tag in ("br", "wbr", "img", "input"):
            parts.append("" if tag == "wbr" else " ")
        elif tag in BLOCKS:
            close_block()
            if containers[stack[-1]].tag == "p":
                stack.pop()
            if tag in CLOSES:
                closed, bounds = CLOSES[tag]
                for depth in range(len(stack) - 1, 0, -1):
                    if containers[stack[depth]].tag in closed:
                        del stack[depth:]
                        break
                    if containers[stack[depth]].tag in bounds:
                        break
            if tag != "hr" and not attributes.endswith("/"):
                containers.append(_opened(page, stack[-1], tag, attributes))
                stack.append(len(containers) - 1)
    _weigh(page)
    return page


def _weigh(page: Page) -> None:
    """Adds up the text below each container; a form without an article or main heading is set aside."""
    wraps = set()
    for k in range(len(page.containers) - 1, 0, -1):
        c = page.containers[k]
        if c.tag in ("h1", "article", "main") or k in wraps:
            wraps.add(c.parent)
        if c.tag == "form" and k not in wraps:
            c.aside = True
        if not c.aside:
            page.containers[c.parent].size += c.size


def main_path(page: Page) -> list[str]:
    """Names from the page down to the container that holds most of the text; none for a page without text."""
    below: dict[int, int] = {}
    for k, c in enumerate(page.containers):
        if k and not c.aside and (c.parent not in below or c.size > page.containers[below[c.parent]].size):
            below[c.parent] = k
    at, names = 0, []
    while at in below and page.containers[at].tag != "article":
        inner = page.containers[below[at]]
        if not inner.size or inner.size < MAIN_SHARE * page.containers[at].size or inner.tag in ("p", "li", "td", "pre", "blockquote"):
            break
        at = below[at]
        names.append(inner.name)
    return names


def text_below(page: Page, key: int) -> str:
    """The blocks of all containers at a path, without what is set aside below it."""
    inside = [key == 0]
    for c in page.containers[1:]:
        inside.append(not c.aside and (inside[c.parent] or c.key == key))
    reachable = [True]
    for c in page.containers[1:]:
        reachable.append(reachable[c.parent] and not c.aside)
    blocks = [(text, links) for at, text, links in page.blocks if inside[at] and reachable[at]]
    kept, k = [], 0
    while k < len(blocks):
        end = k
        while end < len(blocks) and blocks[end][1]:
            end += 1
        if end - k < MENU_LINKS:
            end = max(end, k + 1)
            kept += [text for text, _ in blocks[k:end]]
        k = end
    return "\n".join(kept)


def _key_of(names: list[str]) -> int:
    key = 0
    for name in names:
        key = path_key(key, name)
    return key


def _votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        paths = [main_path(read_page(html)) if html else [] for html in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(["/".join(p) for p in paths], pa.string()),
                                          pa.array(map(_key_of, paths), pa.int64())], names=["host", "path", "key"])


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, key in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            page = read_page(html or "")
            texts.append((text_below(page, key) if key is not None else "") or text_below(page, _key_of(main_path(page))))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def host_paths(pages: DataFrame) -> DataFrame:
    """``host, path, key, votes``: the path that most pages of each host vote for (``url``, ``html``); ties go to the first."""
    votes = pages.select(_host().alias("host"), "html").mapInArrow(_votes, "host string, path string, key long")
    counted = votes.where("path <> ''").groupBy("host", "path", "key").agg(F.count("*").alias("votes"))
    best = F.min_by(F.struct("path", "key", "votes"), F.struct(-F.col("votes"), "path"))
    return counted.groupBy("host").agg(best.alias("x")).select("host", "x.path", "x.key", "x.votes")


def _host() -> F.Column:
    found = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)
    return F.lower(F.coalesce(found, F.lit("")))


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages`` (``page_id``, ``url``, ``html``; other columns are ignored).

    Character references are decoded, white space within a block becomes one space, and blocks are joined by a
    line feed. Null and empty pages, and pages that hold nothing but what is set aside, have an empty text.
    Pages without an address count as one host. Repeated rows come back each for itself.
    """
    hosts = saved(host_paths(pages).select(F.xxhash64("host").alias("of"), "key"))
    rows = pages.select("page_id", "url", "html", F.xxhash64(_host()).alias("host"))
    return rows.join(small_side(hosts, 1_000_000), F.col("host") == F.col("of"), "left").select(
        "page_id", "url", "html", "key").mapInArrow(_texts, pages.select("page_id", "url").schema.add("text", "string"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages of a table folder."""
    found = main_texts(spark.read.parquet(f"{tables_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))

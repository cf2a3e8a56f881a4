"""Main text of web pages, told from furniture by the template that the pages of one host share.

Tokens of a page are its containers and the texts that stand in them.  Tokens that occur equally often on each
page of a host, so share their occurrence vector, come from the same part of its template.  A text in one class
with its own container is part of the template; where the text differs from page to page the container is a slot.
Classes nest as their containers do, so what is decided for a container holds for all inside it.

The slot of the article is an ``article`` or ``main`` element that usually holds most of a page.  It is taken whole,
less inner furniture such as menus, forms and comments.  Without one the page's body is taken, less the template's
texts before the first and after the last slot.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sequence import broadcast_if_small
from riskloom.session import shared_dir

#: Part of a host's pages that share what belongs to its template.
LEAST_SHARE = 0.5
#: Text is known as the host's, not the page's, from so many different pages on.
LEAST_PAGES = 3

_UNREAD = "script|style|noscript|template|svg|title|textarea|select"
#: A value without quotes may hold quotes, and a quote after a value starts another attribute.
_ATTRIBUTES = r"""(?>[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+))?+)*+[\s/]*+"""
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_UNREAD})(?=[\s/>]){_ATTRIBUTES}>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>|<[!?][^>]*>|</?[a-zA-Z][^>]*\Z", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"(?<![^\s/\"'])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_CONTAINERS = {"html", "body", "main", "article", "section", "div", "nav", "header", "footer", "aside", "form",
               "table", "ul", "ol", "dl", "dialog", "figure", "iframe", "button"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
           "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
           "time", "tt", "u", "var", "wbr"}
_FURNITURE_TAGS = {"nav", "footer", "aside", "dialog", "iframe", "button"}
#: Containers that are never furniture themselves.
_FRAMES = {"", "html", "body", "main", "article"}
#: Names in a container's class, id or role that may mean furniture: whole, or as a part like that of "comment-list".
_FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "footer", "masthead", "menu", "nav", "navbar", "navigation", "newsletter",
    "notice", "notices", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsor",
    "sponsored", "subscribe"}


class Container(NamedTuple):
    """A container of a page; ``path`` has the tags down to it, ``key`` also their names without digits."""

    tag: str
    path: str
    key: str = ""
    #: What may make it furniture, from the outermost container in: "" for a tag, else path and names.
    marks: tuple[str, ...] = ()
    #: Path of the outermost article or, outside of one, main element around it, and the number of marks outside that.
    article: str = ""
    outside: int = 0


def _inside(around: Container, tag: str, attributes: str) -> Container:
    path = f"{around.path}/{tag}"
    names = {n for found in _NAMES.findall(attributes) for n in "".join(found).lower().split()}
    key = ".".join([f"{around.key}/{tag}", *sorted(n for n in names if n.isascii() and not re.search(r"\d", n))])
    if tag in ("article", "main") and not around.article.endswith("/article"):
        return Container(tag, path, key, around.marks, path, len(around.marks))
    marks = around.marks
    if tag in _FURNITURE_TAGS or (tag == "header" and not around.article and "/section" not in path):
        marks += ("",)
    elif tag not in _FRAMES:
        whole = names & _FURNITURE_NAMES
        parts = {n for n in names - whole if not _FURNITURE_NAMES.isdisjoint(re.split("[-_]+", n))}
        if whole or parts or tag == "form":
            # The sign says that the template has to confirm the name.
            marks += (".".join([path, *sorted(whole)]) if whole or tag == "form" else "~" + ".".join([path, *sorted(parts)]),)
    return around._replace(tag=tag, path=path, key=key, marks=marks)


def pieces(page: str) -> Iterator[tuple[int, Container, bool, str]]:
    """Stretches of text as (number of the container, container, starts a block, text), in page order.

    A container that is never closed ends with the one around it.
    """
    around = [(0, Container("", ""))]
    at, new_block, opened = 0, True, 0
    for tag in _TAG.finditer(page):
        if tag.start() > at:
            yield *around[-1], new_block, page[at:tag.start()]
            new_block = False
        at, name = tag.end(), (tag[3] or "").lower()
        if not name:
            new_block |= bool(tag[1])
            continue
        new_block |= name not in _INLINE
        if name == "br":
            yield *around[-1], new_block, " "
            new_block = False
        if name not in _CONTAINERS:
            continue
        if tag[2]:
            depth = next((i for i in range(len(around) - 1, 0, -1) if around[i][1].tag == name), 0)
            del around[depth or len(around):]
        elif not tag[4].endswith("/"):
            opened += 1
            around.append((opened, _inside(around[-1][1], name, tag[4])))
    if at < len(page):
        yield *around[-1], new_block, page[at:]


def _own_texts(found: list[tuple[int, Container, bool, str]]) -> dict[int, tuple[str, int]]:
    """Key of each container and hash of the text that stands in it itself, by the container's number."""
    texts, keys = defaultdict(list), {}
    for number, around, _, piece in found:
        texts[number].append(piece)
        keys[number] = around.key
    whole = {number: " ".join("".join(t).split()) for number, t in texts.items()}
    return {number: (keys[number], xxhash.xxh64_intdigest(keys[number] + "\n" + t) - (1 << 63)) for number, t in whole.items() if t}


def tokens(page: str) -> list[tuple[int, str, str, str, int, int, int]]:
    """What the host's template is made from: hash of the page's text, kind of token, its container, the token,
    how often it occurs on the page, length of its text and of all text.
    """
    found = list(pieces(page))
    marked, articles, whole, plain = defaultdict(int), defaultdict(int), 0, 0
    for _, around, _, piece in found:
        size = len(piece.strip())
        whole += size
        for mark in set(around.marks) - {""}:
            marked[mark] += size
        if len(around.marks) == around.outside:
            plain += size
            if around.article:
                articles[around.article] += size
    text = xxhash.xxh64_intdigest("".join(piece for *_, piece in found)) - (1 << 63)
    own = list(_own_texts(found).values())
    rows = [("page", "", "", 1, whole, whole), *(("article", "", a, 1, size, plain) for a, size in articles.items()),
            *(("mark", "", m, 1, size, whole) for m, size in marked.items()),
            *(("container", key, key, n, 0, 0) for key, n in Counter(key for key, _ in own).items()),
            *(("text", key, str(t), n, 0, 0) for (key, t), n in Counter(own).items())]
    return [(text, *row) for row in rows]


def main_text(page: str, articles: list[str], furniture: set[str], template: set[int]) -> str:
    """The text in the first of these articles that the page has, else in its body; one line per block."""
    found = list(pieces(page))
    there = {around.article for _, around, _, _ in found}
    article = next((a for a in articles if a in there), "")
    taken = [_taken(around, article, furniture) for _, around, _, _ in found]
    if not article and template:
        own = {number for number, (_, text) in _own_texts(found).items() if text in template}
        size = {number: 0 for number, *_ in found}
        for (number, *_, piece), ok in zip(found, taken, strict=True):
            size[number] += ok * len(piece.strip())
        # What makes up half of a page is no furniture, even if all pages have it.
        fixed = {number for number in own if 2 * size[number] < sum(size.values())}
        slots = [k for k, (number, _, _, piece) in enumerate(found) if taken[k] and piece.strip() and number not in fixed]
        if slots:
            taken = [ok and slots[0] <= k <= slots[-1] for k, ok in enumerate(taken)]
    blocks: list[list[str]] = []
    for (_, _, new, piece), ok in zip(found, taken, strict=True):
        if ok:
            if new or not blocks:
                blocks.append([])
            blocks[-1].append(piece)
        elif blocks and blocks[-1]:
            blocks.append([])
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks)
    return "\n".join(line for line in lines if line)


def _taken(around: Container, article: str, furniture: set[str]) -> bool:
    if article and around.article != article and not around.path.startswith(article + "/"):
        return False
    return furniture.isdisjoint(around.marks[around.outside if article else 0:])


def host_of(url: str) -> F.Column:
    return F.lower(F.coalesce(F.regexp_extract(F.col(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit("")))


def host_templates(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Per ``host``: ``articles``, those that hold most of the pages they are on, largest first; ``furniture``,
    the marks of containers to leave out; and ``template``, hashes of the texts that belong to the template.

    Pages with the same text count once, so copies of a page make no template.  A host of fewer than LEAST_PAGES
    different pages has no template texts, and only whole names mark its furniture.
    """

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(h, *t) for h, p in zip(batch["host"], batch["page"].fillna(""), strict=True) for t in tokens(p)]
            yield pd.DataFrame(found, columns=["host", "page", "kind", "container", "key", "times", "size", "whole"])

    found = pages.select(host_of(url).alias("host"), F.col(page).alias("page")).mapInPandas(
        rows, "host string, page long, kind string, container string, key string, times long, size long, whole long")
    once = found.groupBy("host", "kind", "container", "key", "page").agg(
        F.min("times").alias("times"), F.min("size").alias("size"), F.min("whole").alias("whole"))
    # Equal sums of hashes stand for equal occurrence vectors, however many pages a host has.
    vector = F.sum(F.shiftright(F.xxhash64("page", "times"), 24)).alias("vector")
    per = once.groupBy("host", "kind", "container", "key").agg(
        F.count(F.lit(1)).alias("pages"), F.sum("size").alias("size"), F.sum("whole").alias("whole"), vector)
    # Most texts stand on one page only; without them a host has few rows.
    per = per.where(~F.col("kind").isin("text", "container") | (F.col("pages") >= LEAST_PAGES)).checkpoint()
    every = per.where("kind = 'page'").select("host", F.col("pages").alias("every"))
    kind, most = F.col("kind"), 2 * F.col("size") >= F.col("whole")
    shared = F.col("pages") >= LEAST_SHARE * F.col("every")
    confirmed = ~F.col("key").startswith("~") | (F.col("pages") >= LEAST_PAGES)
    # A form is furniture wherever it stands, unless it is wrapped around the page.
    left_out = (kind == "mark") & ~most & ((shared & confirmed) | F.col("key").endswith("/form"))
    # Classes of tokens with one vector: a text in the class of its container is the template's.
    classes = per.where(kind.isin("text", "container")).groupBy("host", "container", "vector").agg(
        F.max(kind == "container").alias("with_container"), F.max("pages").alias("pages"),
        F.collect_list(F.when(kind == "text", F.col("key").cast("long"))).alias("texts"))
    texts = classes.where("with_container").join(every, "host").where(shared).groupBy("host").agg(
        F.flatten(F.collect_list("texts")).alias("template"))
    # An article comes before a main element, which may hold more than the article.
    rank = F.struct(F.col("key").endswith("/article"), "size", "key")
    marks = per.where("kind IN ('page', 'article', 'mark')").join(every, "host").groupBy("host").agg(
        F.transform(F.sort_array(F.collect_list(F.when((kind == "article") & most, rank)), asc=False),
                    lambda a: a["key"]).alias("articles"),
        F.collect_list(F.when(left_out, F.col("key"))).alias("furniture"))
    return marks.join(texts, "host", "left").select(
        "host", "articles", "furniture", F.coalesce("template", F.array().cast("array<bigint>")).alias("template"))


def extract_text(pages: DataFrame, id_col: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Per page: id, url and ``text``, the article's blocks in page order, one per line; empty if there is none.

    A null page counts as empty, a null url as a host of its own name.  Repeated rows each have a row.
    """
    shared_dir(pages.sparkSession)
    templates = host_templates(pages, url, page).withColumnRenamed("host", "_host").checkpoint()
    # One short row per host. While those are few, the pages of a large host needn't meet in one task.
    templates, _ = broadcast_if_small(templates)
    all_pages = pages.select(F.col(id_col).alias("id"), F.col(url).alias("url"), F.col(page).alias("page"), host_of(url).alias("host"))
    joined = all_pages.join(templates, F.col("host") == F.col("_host")).drop("host", "_host")

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shared = zip(batch["page"], batch["articles"], batch["furniture"], batch["template"], strict=True)
            text = [main_text(p or "", list(a), {"", *f}, {*r}) for p, a, f, r in shared]
            yield pd.DataFrame({"id": batch["id"], "url": batch["url"], "text": text})

    id_type = pages.select(id_col).dtypes[0][1]
    return joined.mapInPandas(rows, f"id {id_type}, url string, text string").toDF(id_col, url, "text")

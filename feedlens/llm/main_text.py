"""Main text of web pages, by a style tree of each site.

Pages are read as nested containers. The same container of all pages of a host,
known by the tags and classes on the way to it, is one node of the site's style
tree. A node matters if pages differ in how it is built or in what it says: its
importance is the larger of two entropies over the host's pages, one of its
layouts and one of its texts. Nodes that look and read alike on most pages of a
site are templates and are cut out of each page, inside articles as well; pages with
the same article count as one, so that a copied article is no template. So are containers whose tag or
class names them as menu, footer, advert and the like, unless they wrap the article.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.config import shared_root
from feedlens.llm.tables import map_slices, pages

#: Containers on fewer pages of a host than this are not judged by entropy.
MIN_PAGES = 10
#: Least importance of a kept container, between 0 (all alike) and 1 (all differ).
MIN_IMPORTANCE = 0.2
#: Template lists up to this length are broadcast; longer ones are joined.
BROADCAST_NODES = 200_000

# An attribute value may hold ">" only in quotes, and a quote matters only after "=".
_TOKEN = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>"
    r"|(/?)([a-z][^\s/>]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>)", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements whose content is no text of the page. Those of the first line hold no tags:
#: without an end tag they run to the end of the page; the others then hide nothing.
_RAW = frozenset("script style title textarea iframe".split())
_HIDDEN = _RAW | frozenset("template noscript svg select button".split())
_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in _HIDDEN}

_CONTAINERS = frozenset("""body div section article main aside nav header footer form ul ol dl
table figure details dialog fieldset menu""".split())
_BLOCKS = _CONTAINERS | frozenset("""p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre
address figcaption summary legend hr br option tbody thead tfoot""".split())
_CONTENT = frozenset("body main article".split())

#: Words that name a part of the layout. Inside an article, a name such as "related-posts"
#: marks an aside, but "related-work" has a word of its own and names a part of the text.
_LAYOUT_NAMES = frozenset("""area bar body block box button buttons container content entry feed form
group has head heading icon icons inner item items js lead left link links list main module more
panel post posts right row section slot stories story text title top unit with wrap wrapper""".split())

#: Tags and parts of class names that mark a container as no part of an article.
_ASIDE_TAGS = frozenset("nav aside footer header form menu dialog".split())
_ASIDE_NAMES = frozenset("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment
comments consent cookie cookies copyright disqus footer login masthead menu modal nav navbar
navigation newsletter notice notices pager pagination popup promo related search share sharing
sidebar signup social sponsor sponsored subscribe toolbar widget""".split())


class Part(NamedTuple):
    """Text of one container, up to the next container: its place in the style tree,
    whether that is in an article, the tags of its blocks, and the text."""

    node: int
    article: bool
    layout: str
    text: str


def _is_aside(tag: str, names: list[str], in_article: bool, in_main: bool) -> bool:
    if tag in _CONTENT:
        return False
    marks = _ASIDE_NAMES.intersection(names)
    if marks and in_main:
        others = (n for n in names if n not in marks and n not in _LAYOUT_NAMES)
        marks = not any(len(n) > 2 and n.isalpha() for n in others)
    if marks:
        return True
    # An article's own header holds its title.
    if tag == "header" or "header" in names:
        return not in_article
    return tag in _ASIDE_TAGS


def _child(node: int, tag: str, named: str) -> int:
    """The node of the style tree below ``node`` for a container of this tag and names."""
    text = f"{node}/{tag}.{named}".encode("utf-8", "surrogatepass")
    return int.from_bytes(blake2b(text, digest_size=8).digest(), "big", signed=True)


def page_parts(html: str) -> list[Part]:
    """The parts of a page in order, without containers that are marked as asides.

    A marked container stays if it holds an article or, on a page that marks none,
    if its text outside links is at least half of the page's text; the containers
    in it are then judged each by its own mark.
    Character references are decoded; white space within a block becomes one
    space and blocks are joined by one.
    """
    parts: list[Part] = []
    owners: list[int] = []
    tags, nodes, opened, open_tags = [], [0], [0], Counter()
    # Of every container: the one around it, its mark, whether it holds an article,
    # and its characters outside links.
    around, asides, articles, prose = [0], [False], [False], [0]
    blocks, layout, text = [], [], []
    total, linked = 0, False

    def end_block() -> None:
        if text:
            words = unescape("".join(text)).split()
            if words:
                blocks.append(" ".join(words))
            text.clear()

    def end_part() -> None:
        if blocks:
            parts.append(Part(nodes[-1], open_tags["article"] + open_tags["main"] > 0,
                              " ".join(layout), " ".join(blocks)))
            owners.append(opened[-1])
            blocks.clear()
        layout.clear()

    def add_text(piece: str) -> None:
        nonlocal total
        text.append(piece)
        size = len(piece.strip())
        total += size
        if not linked:
            prose[opened[-1]] += size

    at, never_ended = 0, set()
    while token := _TOKEN.search(html, at):
        if token.start() > at:
            add_text(html[at:token.start()])
        at = token.end()
        tag = (token[2] or "").lower()
        if tag in _HIDDEN and not token[1] and tag not in never_ended:
            if tag in _RAW or not token[3].endswith("/"):
                end = _ENDS[tag].search(html, at)
                if end or tag in _RAW:
                    at = end.end() if end else len(html)
                else:
                    never_ended.add(tag)
            continue
        if tag not in _BLOCKS:
            if tag == "a":
                linked = not token[1]
            continue
        end_block()
        if tag not in _CONTAINERS:
            if not token[1]:
                layout.append(tag)
            continue
        end_part()
        if not token[1]:
            named = " ".join("".join(m) for m in _NAMES.findall(token[3])).lower()
            names = re.findall(r"[a-z0-9]+", named)
            around.append(opened[-1])
            in_article = open_tags["article"] > 0
            asides.append(_is_aside(tag, names, in_article, in_article or open_tags["main"] > 0))
            articles.append(tag in ("article", "main") and _ASIDE_NAMES.isdisjoint(names))
            prose.append(0)
            opened.append(len(around) - 1)
            tags.append(tag)
            open_tags[tag] += 1
            nodes.append(_child(nodes[-1], tag, named))
        elif open_tags[tag]:
            closed = ""
            while closed != tag:
                opened.pop()
                nodes.pop()
                closed = tags.pop()
                open_tags[closed] -= 1
    if at < len(html):
        add_text(html[at:])
    end_block()
    end_part()
    for i in range(len(around) - 1, 0, -1):
        articles[around[i]] |= articles[i]
        prose[around[i]] += prose[i]
    cut = [False]
    for i in range(1, len(around)):
        wraps = articles[i] or not articles[0] and 2 * prose[i] >= total
        cut.append(cut[around[i]] or asides[i] and not wraps)
    return [part for part, owner in zip(parts, owners) if not cut[owner]]


def _article_hash(parts: list[Part]) -> int:
    """Identity of a page's article: its text below article or main, else all text."""
    texts = [part.text for part in parts if part.article]
    text = "\n".join(texts or [part.text for part in parts])
    digest = blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest()
    return int.from_bytes(digest, "big", signed=True)


def _page_rows(rows: DataFrame, id_col: str, url_col: str, html_col: str) -> DataFrame:
    """``row, page_id, url, host, article, place, node, layout, text`` of every part."""
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"//([^/?#]*)", 1)), F.lit(""))
    rows = rows.select(F.monotonically_increasing_id().alias("row"),
                       F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"),
                       host.alias("host"), F.col(html_col).cast("string").alias("html"))

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        owners, articles, found = [], [], []
        for i, html in enumerate(batch.column("html").to_pylist()):
            parts = page_parts(html or "") or [Part(0, False, "", "")]
            owners += [i] * len(parts)
            articles += [_article_hash(parts)] * len(parts)
            found += [(place, part.node, part.layout, part.text) for place, part in enumerate(parts)]
        table = batch.drop_columns(["html"]).take(pa.array(owners, pa.int64()))
        place, node, layout, text = zip(*found) if found else ((), (), (), ())
        return pa.RecordBatch.from_arrays(
            [*table.columns, pa.array(articles, pa.int64()), pa.array(place, pa.int32()),
             pa.array(node, pa.int64()), pa.array(layout, pa.string()), pa.array(text, pa.string())],
            [*table.schema.names, "article", "place", "node", "layout", "text"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return map_slices(rows, split, f"row long, page_id {kind}, url string, host string,"
                                   " article long, place int, node long, layout string, text string")


def template_nodes(parts: DataFrame) -> DataFrame:
    """``host, node`` of the style tree's nodes of low importance.

    Counts of equal texts and of equal layouts are summed per node, each once for
    every distinct article; entropies are relative to that of pages that all differ.
    """
    counted = (parts.where(F.col("node") != 0)
               .select("host", "node", "article", F.xxhash64("text").alias("text"),
                       F.xxhash64("layout").alias("layout")).distinct()
               .groupBy("host", "node", "text", "layout").count().checkpoint())

    def importance(form: str) -> DataFrame:
        total = F.sum("count")
        entropy = F.log(total) - F.sum(F.col("count") * F.log("count")) / total
        return (counted.groupBy("host", "node", form).agg(F.sum("count").alias("count"))
                .groupBy("host", "node").agg(total.alias("pages"), entropy.alias("entropy"))
                .where(F.col("pages") >= MIN_PAGES)
                .where(F.col("entropy") < MIN_IMPORTANCE * F.log("pages"))
                .select("host", "node"))

    return importance("text").join(importance("layout"), ["host", "node"])


def extract_main_text(rows: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """``page_id, url, text, n_chars`` of every row.

    Null and empty pages have an empty text; repeated rows are extracted each; a
    null url belongs to a host of its own without a name.
    """
    shared_root(rows.sparkSession)
    parts = _page_rows(rows, id_col, url_col, html_col)
    templates = template_nodes(parts).checkpoint()
    if templates.count() <= BROADCAST_NODES:
        templates = F.broadcast(templates)
    kept = F.when(F.col("template").isNull() & (F.col("text") != ""),
                  F.struct("place", "text"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(kept)), lambda p: p["text"]), " ")
    return (parts.drop("layout", "article")
            .join(templates.withColumn("template", F.lit(True)), ["host", "node"], "left")
            .groupBy("row", "page_id", "url").agg(text.alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(pages(spark, base))

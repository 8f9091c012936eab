"""Main text of web pages, by host-wide agreement on where it lies.

Every page scores its containers by the prose directly in them, widens the best one to the
whole article around it and votes for that path. A path is the tags from the root with their
classes, digits generalised, so pages of one template share it. Each page is then read again
at its host's winning path, widened where the page has much more text outside it; a page
without such a container uses its own best one. Votes are counted per host and path before
they are shuffled, so a host with most of the pages costs no more than others.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableworks.llm.batches import by_size, stored
from tableworks.tables import read_table

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript template iframe svg".split())
_INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                    "strike strong sub sup time tt u var".split())
#: Elements, and words in classes, ids and roles, whose content is never main text.
_ASIDE = frozenset("nav header footer aside form button select dialog menu".split())
_ASIDE_WORDS = frozenset("ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies "
                         "consent disqus footer header masthead menu modal nav navbar navigation newsletter notice notices "
                         "popup promo related share sharing sidebar social sponsor sponsored subscribe widget".split())
#: Words that, beside one of the above, rather name a part of the page's layout: ``has-sidebar``.
_LAYOUT_WORDS = frozenset("and area body container content grid has inner layout left main no outer page right row site with "
                          "without wrap wrapper".split())
#: Elements nested deeper than this share the path of the one above them.
_MAX_DEPTH = 60
_PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 li pre blockquote td th dt dd figcaption".split())
_CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p "
                      "pre section table ul".split())
_CLOSED_BY_SAME = frozenset("li dt dd tr td th option".split())


class Block(NamedTuple):
    path: str  #: of the container around the block
    text: str
    linked: int  #: characters in links
    title: bool  #: whether it is a heading of the first level

    @property
    def prose(self) -> int:
        return max(0, len(self.text) - 2 * self.linked)


class Open(NamedTuple):
    """An element that isn't closed yet."""

    tag: str
    path: str
    side: int  #: the innermost part of the page around it that looks like side matter, or -1
    silent: bool  #: whether its text is left out


@dataclass
class Side:
    """A part of the page that looks like side matter."""

    around: int
    sure: bool  #: unless it may be a part of the layout
    own_header: bool  #: whether it is the header of an article
    size: int = 0
    has_main: bool = False
    has_article: bool = False


@lru_cache(maxsize=1 << 14)
def _label(tag: str, attributes: str) -> tuple[str, bool, bool]:
    """The element's step in a path, whether it looks like side matter, and whether surely so."""
    first, side, sure = "", tag in _ASIDE, tag in _ASIDE and tag != "form"
    for match in _CLASS.finditer(attributes) if attributes else ():
        names = (match[1] or match[2] or match[3] or "").lower().split()
        if match[0][:5].lower() == "class" and names:
            first = "." + re.sub(r"\d+", "#", names[0])
        for words in (set(re.split(r"[^a-z]+", name)) for name in names):
            if tag not in ("html", "body", "article", "main") and not words.isdisjoint(_ASIDE_WORDS):
                side, sure = True, sure or words.isdisjoint(_LAYOUT_WORDS)
    return tag + first, side, sure


def _left_out(sides: list[Side], total: int) -> list[bool]:
    """Which parts are side matter after all.

    None that holds the page's ``main`` is. One that may be layout isn't either if it holds the
    longest article or more than half of the text that isn't surely side matter.
    """
    for side in reversed(sides):
        if side.around >= 0 and not side.sure:
            sides[side.around].size += side.size
    out: list[bool] = []
    for side in sides:
        kept = side.has_main or not side.sure and (side.has_article or 2 * side.size > total)
        out.append(not kept or side.around >= 0 and out[side.around])
    return out


def text_blocks(page: str) -> list[Block]:
    """Every block of a page that isn't side matter, in page order."""
    blocks: list[tuple[Block, int]] = []
    stack = [Open("", "", -1, False)]
    solid = [0]  # places in the stack of elements that aren't inline
    places: dict[str, list[int]] = defaultdict(list)  # of each tag in the stack
    sides: list[Side] = []
    articles: list[list[int]] = []  # size and surrounding side of each outermost article
    parts: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            at = solid[-1]
            tag, side = stack[at].tag, stack[at].side
            if tag == "h1" and side >= 0 and sides[side].own_header:
                side = sides[side].around
            # A paragraph or heading is the block itself, so its container is the element around it.
            path = stack[at - 1 if tag in _PARAGRAPHS else at].path
            blocks.append((Block(path, text, linked, tag == "h1"), side))
            if side >= 0:
                sides[side].size += len(text)
            if places["article"] and articles[-1][1] == side:
                articles[-1][0] += len(text)
        parts.clear()
        linked = 0

    def close(tag: str) -> None:
        if places[tag]:
            if tag not in _INLINE:
                flush()
            first = places[tag][-1]
            for element in stack[first:]:
                places[element.tag].pop()
            del stack[first:]
            while solid[-1] >= first:
                solid.pop()

    def open_element(tag: str, attributes: str) -> None:
        step, looks_aside, sure = _label(tag, attributes)
        _, path, side, silent = stack[-1]
        if tag in _INLINE:
            silent = silent or looks_aside
        else:
            if len(solid) < _MAX_DEPTH:
                path = f"{path}/{step}"
            if looks_aside:
                sides.append(Side(side, sure, tag == "header" and bool(places["article"] or places["main"])))
                side = len(sides) - 1
            solid.append(len(stack))
        if tag == "main":
            around = side
            while around >= 0 and not sides[around].has_main:
                sides[around].has_main = True
                around = sides[around].around
        elif tag == "article" and not places["article"]:
            articles.append([0, side])
        places[tag].append(len(stack))
        stack.append(Open(tag, path, side, silent))

    position = 0
    while match := _MARKUP.search(page, position):
        if match.start() > position and not stack[-1].silent:
            parts.append(page[position:match.start()])
            linked += (match.start() - position) * bool(places["a"])
        position = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            close(tag)
        elif tag in _RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, position)
            position = end.end() if end else len(page)
        elif tag in _VOID:
            if tag == "hr":
                flush()
            elif tag == "br":
                parts.append(" ")
        else:
            if tag not in _INLINE:
                if tag in _CLOSES_P and places["p"]:
                    close("p")
                elif tag in _CLOSED_BY_SAME and stack[-1].tag == tag:
                    close(tag)
                flush()
            open_element(tag, match[3])
    if not stack[-1].silent:
        parts.append(page[position:])
    flush()

    around = max(articles, default=(0, -1))[1]
    while around >= 0:
        sides[around].has_article = True
        around = sides[around].around
    surely: list[bool] = []
    for side in sides:
        surely.append(side.sure or side.around >= 0 and surely[side.around])
    out = _left_out(sides, sum(len(block.text) for block, side in blocks if side < 0 or not surely[side]))
    return [block for block, side in blocks if side < 0 or not out[side]]


def _within(path: str, container: str) -> bool:
    return f"{path}/".startswith(f"{container}/")


def best_path(blocks: list[Block]) -> tuple[str, int] | None:
    """The container with most prose, and its score: characters that aren't links, counted
    in full for the container itself and by half for the one around it."""
    scores: dict[str, int] = defaultdict(int)
    for block in blocks:
        scores[block.path] += 2 * block.prose
        if block.path.count("/") > 2:
            scores[block.path.rpartition("/")[0]] += block.prose
    return max(((path, score) for path, score in scores.items()), key=lambda x: (x[1], x[0]), default=None)


def whole_path(blocks: list[Block], path: str, usual: float = 0) -> str:
    """The container of the whole article that a path is part of.

    That is the outermost ``article`` or ``main`` around it, or else the lowest container
    that has the page's title too. It is widened until no more than a tenth of the prose is
    outside: of the page's, or of ``usual`` characters if that is more, so that a short
    page's small print doesn't count as a part of its article.
    """
    steps = path.split("/")
    outer = next((k for k, step in enumerate(steps) if step.partition(".")[0] in ("article", "main")), None)
    if outer is not None:
        path = "/".join(steps[:outer + 1])
    else:
        titles = {block.path for block in blocks if block.title}
        while titles and not any(_within(title, path) for title in titles):
            path = path.rpartition("/")[0]
    prose: dict[str, int] = defaultdict(int)
    for block in blocks:
        prose[block.path] += block.prose
    spare = max(usual, sum(prose.values())) / 10
    while path and sum(size for at, size in prose.items() if not _within(at, path)) > spare:
        path = path.rpartition("/")[0]
    return path


def text_at(blocks: list[Block], path: str | None, usual: float = 0) -> str:
    """The blocks of the article at a path, one a line; of the best path's if there are none."""
    if not blocks:
        return ""
    if path is None or not any(_within(block.path, path) for block in blocks):
        path, usual = best_path(blocks)[0], 0
    path = whole_path(blocks, path, usual)
    return "\n".join(block.text for block in blocks if _within(block.path, path))


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url",
                 html_column: str = "html") -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text, of every row.

    Pages without text, or null ones, have an empty text. Pages whose URL is null or has no
    host vote together.
    """
    host = F.lower(F.coalesce(F.regexp_extract(F.col(url_column), r"^[^:/?#]*://([^/?#]*)", 1), F.lit("")))
    pages = pages.select(F.col(id_column).alias("page_id"), F.col(url_column).alias("url"),
                         F.col(html_column).alias("html"), host.alias("host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 1):
            paths, scores, prose = [], [], []
            for page in batch.column(1).to_pylist():
                blocks = text_blocks(page or "")
                path, score = best_path(blocks) or (None, 0)
                paths.append(path if path is None else whole_path(blocks, path))
                scores.append(score)
                prose.append(sum(block.prose for block in blocks))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(paths, pa.string()), pa.array(scores, pa.int64()),
                                              pa.array(prose, pa.int64())], ["host", "path", "score", "prose"])

    votes = pages.select("host", "html").mapInArrow(vote, "host string, path string, score long, prose long").where("path is not null")
    counted = votes.groupBy("host", "path").agg(F.count("*").alias("votes"), F.sum("score").alias("score"), F.avg("prose").alias("usual"))
    best = F.struct("votes", "score", "path")
    won = counted.groupBy("host").agg(F.max_by("path", best).alias("path"), F.max_by("usual", best).alias("usual"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_size(batches, 2):
            texts = [text_at(text_blocks(page or ""), path, usual or 0)
                     for page, path, usual in zip(*(column.to_pylist() for column in batch.columns[2:]))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    # Written first, the winners have a known size, by which Spark decides how to join them.
    return pages.join(stored(won, "host-paths"), "host", "left").select("page_id", "url", "html", "path", "usual").mapInArrow(
        read, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string")


def page_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))

"""Extract the main text of web pages by markup and by comparison with a neighbour page.

In order of host and path, the nearest page by URL is the one before or after.
Lines that both pages have in the same order, found as a longest common
subsequence, belong to the site and not to the page. Equal pages say nothing
about each other, so the nearest page that differs is taken. A page that marks
its article needs no comparison: its text is all of the article.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ledgerkit.session import checkpoint_dir, ship_package

#: Comments, and elements whose content is no text of the page. Other elements may begin with the same letters.
_HIDDEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(?:svg|template|iframe)(?=[\s/>])[^>]*/>"
    r"|<(noscript|template|svg|iframe)(?=[\s/>]).*?</\2\s*>", re.S | re.I)
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]++))?+"""
_TAG = re.compile(rf"<(/?)([a-zA-Z][^\s/>]*+)((?:[\s/]++|{_ATTRIBUTE})*+)>|<[!?][^>]*>")
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "picture", "q", "s", "samp", "small", "source", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that never hold main text, and class or id names that mark others as such.
_ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "button", "select", "dialog", "noscript", "template", "svg", "iframe"}
_ASIDE_NAME = re.compile(
    r"(?:(?:article|bottom|entry|has|left|main|page|post|primary|reader|right|site|top|user|with)[-_])*"
    r"(?:ads?|advert(?:isement|ising)?s?|banner|breadcrumbs?|comments?|commentlist|cookies?|disqus|footer|menu|nav(?:bar|igation)?|notice|popup|promo"
    r"|promotion|related|respond|share|sidebar|social|sponsor(?:ed|s)?|subscribe)"
    r"(?:[-_](?:area|bar|block|body|box|consent|container|content|form|item|links?|list|section|thread|wrap|wrapper|[0-9]+))*", re.I)
_MAIN = {"article", "main"}
#: Elements whose names describe the layout of the page, as in ``<body class="right-sidebar">``.
_WHOLE = {"html", "head", "body"} | _MAIN
_WHITE = re.compile(r"\s+")
#: Text that a task hands on at once.
PIECE_CHARS = 1 << 24


def _names(attributes: str) -> list[str]:
    """The words of an element's class, id and role."""
    values = re.findall(r"(?<![^\s/\"'])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", attributes, re.I)
    return " ".join(chain.from_iterable(values)).split()


def page_lines(source: str | None, by_name: bool = True) -> tuple[list[str], list[str]]:
    """Text lines of the page's article, and other lines that no markup rules out.

    If class and id words rule out all text, they describe the layout and don't count.
    """
    lines: tuple[list[str], list[str]] = ([], [])
    text: list[str] = []
    open_: list[tuple[str, int, bool]] = []  # element, and whether text around it is aside or main
    aside, main, named_aside = 0, False, False  # aside: 1 by name, 2 by element

    def end_line() -> None:
        line = _WHITE.sub(" ", html.unescape("".join(text))).strip()
        if line and not aside:
            lines[0 if main else 1].append(line)
        text.clear()

    at = 0
    source = _HIDDEN.sub("", source or "")  # what is left of a head has no text, so it needs no end tag
    for tag in _TAG.finditer(source):
        text.append(source[at : tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name not in _INLINE and "-" not in name:  # browsers show custom elements within the line
            end_line()
        if tag[1]:
            depth = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if depth is not None:
                if (aside, main) != open_[depth][1:]:
                    end_line()
                aside, main = open_[depth][1:]
                del open_[depth:]
        elif name not in _VOID and not tag[3].endswith("/"):
            open_.append((name, aside, main))
            names = _names(tag[3])
            # An article's own header is part of it. An article within an article is a comment on it.
            comment = name == "article" and (any(o[0] == name for o in open_[:-1]) or any(n.lower().startswith("comment") for n in names))
            ruled = 2 if comment or (name in _ASIDE and not (name == "header" and main)) else 0
            if not ruled and by_name and name not in _WHOLE and any(map(_ASIDE_NAME.fullmatch, names)):
                ruled, named_aside = 1, True
            if ruled and not aside:
                end_line()
            # A name around the page's main element describes the layout.
            aside = 0 if name == "main" and aside == 1 else max(aside, ruled)
            main = main or name in _MAIN
    text.append(source[at:])
    end_line()
    return page_lines(source, by_name=False) if named_aside and not any(lines) else lines


def without_shared(lines: list[str], other: list, keys: list | None = None) -> list[str]:
    """``lines`` without a longest common subsequence with ``other``, which holds lines or, if ``keys`` are given, keys of lines."""
    places = defaultdict(list)
    for k, line in enumerate(other):
        places[line].append(k)
    ends: list[int] = []  # where in ``other`` the best subsequence of each length ends
    links: list[tuple | None] = []
    for i, line in enumerate(lines if keys is None else keys):
        for k in reversed(places.get(line, ())):
            length = bisect_left(ends, k)
            link = (i, links[length - 1] if length else None)
            ends[length : length + 1] = [k]
            links[length : length + 1] = [link]
    shared, link = set(), links[-1] if links else None
    while link:
        shared.add(link[0])
        link = link[1]
    return [line for i, line in enumerate(lines) if i not in shared]


class Run(NamedTuple):
    """Pages with equal lines that follow each other within a host."""

    host: str | None
    digest: int
    first: str  # path of the first page
    last: str
    keys: list[int]  # hashes of the lines

    def differing(self, near: Iterable[Run]) -> Run | None:
        """The first of ``near`` with other lines, if it's of the same host."""
        other = next((r for r in near if (r.host, r.digest) != (self.host, self.digest)), None)
        return other if other and other.host == self.host else None


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Run, list[str], list[tuple]]]:
    """Each run with its lines and the id, URL and path of its pages."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (host, digest), equal in groupby(rows, lambda r: (r["host"], r["digest"])):
        top = next(equal)
        pages = [(r["id"], r["url"], r["path"] or "") for r in chain([top], equal)]
        yield Run(host, digest, pages[0][2], pages[-1][2], top["keys"]), top["lines"], pages


def runs_outside(parts: Iterable[tuple[int, list[Run]]]) -> dict[int, list[Run]]:
    """For each partition the last two differing runs of those that came earlier, latest first."""
    found, known = {}, []
    for part, runs in parts:
        found[part] = known
        for run in runs:
            same = known and (known[0].host, known[0].digest) == (run.host, run.digest)
            known = [run, *(known[1:] if same else known[:1])]
    return found


def _compared(pages: DataFrame, id_type: str) -> DataFrame:
    """``id``, ``url`` and ``text`` of pages given by ``lines``, without those shared with the nearest differing page."""
    host = F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.\-]*:)?//([^/?#]*)", 1))
    path = F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.\-]*:)?//[^/?#]*([^?#]*)", 1)
    keys = F.transform("lines", lambda line: F.xxhash64(line))
    order = ("host", "path", "id", "digest")
    placed = pages.withColumns({"host": host, "path": path, "keys": keys, "digest": F.xxhash64("lines")}).repartitionByRange(*order).sortWithinPartitions(*order)
    # Both passes below need the same partitions.
    placed = placed.withColumn("part", F.spark_partition_id()).checkpoint()

    def edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = next(batches, None)
        while top is not None and not top.num_rows:
            top = next(batches, None)
        if top is None:
            return
        ends: list[Run] = []  # the first two runs and the last two
        for run, _, _ in _runs(chain([top], batches)):
            ends = [*ends[:2], *ends[2:][-1:], run]
        yield pa.RecordBatch.from_pylist([{"part": top["part"][0].as_py(), "at": i} | run._asdict() for i, run in enumerate(ends)], pa.schema(
            [("part", pa.int32()), ("at", pa.int32()), ("host", pa.string()), ("digest", pa.int64()), ("first", pa.string()), ("last", pa.string()), ("keys", pa.list_(pa.int64()))]))

    found = placed.mapInArrow(edges, "part int, at int, host string, digest long, first string, last string, keys array<long>").collect()
    ends = [(part, [Run(*r[2:]) for r in rows]) for part, rows in groupby(sorted(found, key=lambda r: (r["part"], r["at"])), lambda r: r["part"])]
    earlier = runs_outside(ends)
    later = runs_outside((part, runs[::-1]) for part, runs in reversed(ends))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = None

        def noted() -> Iterator[pa.RecordBatch]:
            nonlocal part
            for batch in batches:
                if batch.num_rows:
                    part = batch["part"][0].as_py()
                    yield batch

        names, rows, size = ["id", "url", "text"], [], 0
        before, now = None, None
        for after in chain(_runs(noted()), [None]):
            if now:
                run, lines, members = now
                back = run.differing(earlier[part] if before is None else [before])
                ahead = run.differing([after[0]] if after else later[part])
                texts: dict[bool, str] = {}
                for id_, url, path in members:
                    forward = ahead is not None and (back is None or len(commonprefix([path, ahead.first])) > len(commonprefix([path, back.last])))
                    if forward not in texts:
                        near = ahead if forward else back
                        texts[forward] = " ".join(without_shared(lines, near.keys, run.keys) if near else lines)
                    rows.append((id_, url, texts[forward]))
                    size += len(texts[forward]) + 100
                    if size > PIECE_CHARS:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                        rows, size = [], 0
                before = run
            now = after
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    types = [to_arrow_type(pages.schema["id"].dataType), pa.string(), pa.string()]
    return placed.mapInArrow(compare, f"id {id_type}, url string, text string")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id_col``, ``url_col`` and ``text`` of every page.

    Lines are joined by one space, with white space in a line turned into one
    space. Null and empty pages have an empty text. Pages with a null URL
    have no neighbour but each other. Repeated rows stay. Other columns are
    not looked at. Pages are read twice: those without a marked article are
    set aside first, so that only they are sorted.
    """
    ship_package(pages.sparkSession)
    checkpoint_dir(pages.sparkSession)
    pages = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    id_type = pages.schema["id"].dataType.simpleString()

    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [page_lines(x) for x in batch["html"].to_pylist()]
            texts = pa.array([" ".join(a) for a, _ in found], pa.string())
            yield pa.record_batch([batch["id"], batch["url"], texts], ["id", "url", "text"]).filter(pa.array([bool(a or not b) for a, b in found], pa.bool_()))

    def unmarked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [[] if a else b for a, b in map(page_lines, batch["html"].to_pylist())]
            yield pa.record_batch([batch["id"], batch["url"], pa.array(lines, pa.list_(pa.string()))], ["id", "url", "lines"]).filter(pa.array(map(bool, lines), pa.bool_()))

    others = pages.mapInArrow(unmarked, f"id {id_type}, url string, lines array<string>").checkpoint()
    out = pages.mapInArrow(marked, f"id {id_type}, url string, text string").union(_compared(others, id_type))
    return out.withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = extract_text(spark.read.parquet(f"{base_dir}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))

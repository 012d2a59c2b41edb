"""Main text of web pages, without the text that a site repeats around it.

The markup says what most text is: an article, or a menu, advert, form and the like. What lies
outside an article is compared across the pages of its host. The words of many pages are put
one after another, with a mark between blocks, and their suffixes are sorted. Neighbours that
share ``RUN`` words or marks and come from different pages are furniture: they are cut, and
runs of words found on one page alone stay. Each task sorts the pages it reads, so that a
large host is no large group; runs that are single in one task are matched with those of the
others by a 128-bit hash. Finally, single runs are dropped if the markup calls them furniture
or the page has an article. Repeated passages within an article are part of it and stay.

Null and empty pages have an empty text. Pages with the same html count as one page, so that
copies do not erase each other. Pages without a URL share one nameless host. Markup left
open, missing end tags and stray ones are read leniently.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.storage import stored
from strata.llm.words import mix, slices, split_words
from strata.session import table_path

RUN = 10
HELD_WORDS = 1_000_000
#: Stands between blocks in a page's stream of words.
MARK = "\x1e"

ARTICLE, FURNITURE, OTHER = 0, 1, 2
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|</?[a-zA-Z!?][^>]*(?:>|\Z)", re.DOTALL)
_ATTRIBUTE = re.compile(r"\b(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is not markup and never page text.
_RAW = frozenset("script style title textarea iframe noembed noframes xmp".split())
_BLOCKS = frozenset("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
                    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre section "
                    "summary table tbody td tfoot th thead tr ul".split())
_FURNITURE_TAGS = frozenset("nav aside footer form menu dialog head noscript template select button object svg audio video canvas".split())
_FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search form menu menubar dialog alert alertdialog".split())
#: Names of classes and ids, whole or beside a hyphen or underscore, of what surrounds an article.
_FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert|adverts|advertisement|sponsored|promo|banner|menu|nav|navbar|navigation|breadcrumbs?|sidebar|footer|masthead|"
    r"cookies?|consent|notice|newsletter|subscribe|popup|modal|overlay|comments?|disqus|share|social|related|pagination|login|search)(?:$|[\s_-])")
_NOT_FURNITURE = re.compile(r"(?:^|\s)(?:has|with|no|without)[_-]\S*")
#: An open element that a new one of the same kind ends, up to the element that holds both.
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
_HOLDERS = frozenset("ul ol menu dl table select body article main section div".split())


@dataclass
class Block:
    """A run of text without a block boundary: ARTICLE, FURNITURE or OTHER, and its words."""

    kind: int
    words: list[str]


def _kind(name: str, attributes: str, outer: int) -> int:
    """What an element holds, by its name and attributes and by the element around it."""
    if outer == FURNITURE or name in _FURNITURE_TAGS or name == "header" and outer != ARTICLE:
        return FURNITURE
    role = ""
    for match in _ATTRIBUTE.finditer(attributes) if "=" in attributes else ():
        value = (match[2] or match[3] or match[4] or "").lower()
        if match[1].lower() in ("class", "id"):
            if name not in ("html", "body") and _FURNITURE_NAMES.search(_NOT_FURNITURE.sub(" ", value)):
                return FURNITURE
        else:
            role = value
            if role in _FURNITURE_ROLES:
                return FURNITURE
    return ARTICLE if name in ("article", "main") or role in ("article", "main", "articlebody") else outer


def page_blocks(page: str) -> list[Block]:
    """The blocks of text of a page in order; character references are decoded, white space is one space."""
    blocks: list[Block] = []
    held: list[str] = []
    stack: list[tuple[str, int]] = [("", OTHER)]

    def close() -> None:
        words = "".join(held).split()
        held.clear()
        if words:
            blocks.append(Block(stack[-1][1], words))

    def leave(names: tuple[str, ...], holders: frozenset[str]) -> None:
        """End the innermost open element of these names, unless one of ``holders`` lies within."""
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                close()
                del stack[i:]
                return
            if stack[i][0] in holders:
                return

    at = 0
    while match := _MARKUP.search(page, at):
        if match.start() > at:
            held.append(html.unescape(page[at:match.start()]))
        at = match.end()
        name = (match[2] or "").lower()
        if not name:
            continue
        if match[1]:
            leave((name,), frozenset() if name in _BLOCKS else _BLOCKS)
            continue
        if name in _RAW:
            end = re.compile(f"</{name}\\b[^>]*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name == "br":
            held.append(" ")
        elif name in _BLOCKS:
            close()
            leave(("p",), _BLOCKS - {"p"})
            if name in _SIBLINGS:
                leave(_SIBLINGS[name], _HOLDERS)
        if name not in _VOID and name not in _RAW:
            kind = _kind(name, match[3] or "", stack[-1][1])
            if kind != stack[-1][1]:
                close()
            stack.append((name, kind))
    held.append(html.unescape(page[at:]))
    close()
    return blocks


def _surroundings(blocks: list[Block]) -> str:
    """The stream of words outside articles, with a mark before, between and after blocks."""
    outside = [" ".join(b.words) for b in blocks if b.kind != ARTICLE]
    return f"{MARK} " + f" {MARK} ".join([*outside, ""]) if outside else ""


def _shared_beginnings(tokens: np.ndarray, size: int) -> np.ndarray:
    """Rank of every suffix by its first ``size`` tokens, found by doubling; equal ranks begin alike.

    Suffixes shorter than that must be left out by the caller.
    """
    rank = np.unique(tokens, return_inverse=True)[1]
    sorted_by = 1
    while sorted_by < size:
        step = min(sorted_by, size - sorted_by)
        beyond = np.zeros(len(rank), dtype=np.int64)
        beyond[:-step] = rank[step:] + 1
        rank = np.unique(rank * (len(rank) + 1) + beyond, return_inverse=True)[1]
        sorted_by += step
    return rank


_RUNS = "one long, two long, low string, high string, at int, places array<int>"
_RUN_TYPES = pa.schema([("one", pa.int64()), ("two", pa.int64()), ("low", pa.string()), ("high", pa.string()), ("at", pa.int32()), ("places", pa.list_(pa.int32()))])


def _repeated_runs(hosts: list[str], pages: list[str], streams: list[str], size: int) -> Iterator[pa.RecordBatch]:
    """Compare the streams of several pages.

    Yields a row per distinct run with the least and greatest page that has it (and its place, if
    it is on one page alone), and a row per page with the places of the runs it shares.
    """
    words = split_words(pa.array(streams, pa.string()))
    host = split_words(pa.array([f"host:{h}" for h in hosts], pa.string())).hash
    tokens = mix(words.hash ^ host[words.row])
    at, one = words.windows(size)
    if not len(at):
        return
    one, two = mix(one ^ host[words.row[at]], 5), mix(words.windows(size, 2)[1] ^ host[words.row[at]], 6)
    rank = _shared_beginnings(tokens, size)[at]
    names, page = np.unique(np.array(pages, dtype=object), return_inverse=True)
    page = page[words.row[at]]
    order = np.lexsort((page, rank))
    begin = np.flatnonzero(np.diff(rank[order], prepend=-1))
    low, high = page[order[begin]], page[order[np.append(begin[1:], len(order)) - 1]]
    shared = low < high
    run = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(order))))
    alone = order[~shared[run]]
    common = order[begin[shared]]
    place = (at - words.first[words.row[at]]).astype(np.int32)
    runs = [np.concatenate([common, alone]), names[np.concatenate([low[shared], page[alone]])], names[np.concatenate([high[shared], page[alone]])]]
    yield pa.RecordBatch.from_arrays([
        pa.array(one[runs[0]].view(np.int64)), pa.array(two[runs[0]].view(np.int64)), pa.array(runs[1], pa.string()), pa.array(runs[2], pa.string()),
        pa.array(place[runs[0]], mask=np.arange(len(runs[0])) < len(common)), pa.nulls(len(runs[0]), pa.list_(pa.int32()))], schema=_RUN_TYPES)
    found = order[shared[run]]
    found = found[np.lexsort((place[found], page[found]))]
    cut = np.flatnonzero(np.diff(page[found], prepend=-1))
    n = len(cut)
    yield pa.RecordBatch.from_arrays([
        pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.array(names[page[found[cut]]], pa.string()), pa.nulls(n, pa.string()), pa.nulls(n, pa.int32()),
        pa.ListArray.from_arrays(pa.array(np.append(cut, len(found)).astype(np.int32)), pa.array(place[found]))], schema=_RUN_TYPES)


def repeated_places(pages: DataFrame, size: int = RUN) -> DataFrame:
    """Where each page's surroundings begin a run that another page of its host has: page (MD5 of the html) and places."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hosts, keys, streams, held = [], [], [], 0
        for batch in batches:
            for host, key, page in zip(*(batch.column(c) for c in ("host", "page", "html"))):
                stream = _surroundings(page_blocks(page.as_py()))
                if stream:
                    hosts.append(host.as_py())
                    keys.append(key.as_py())
                    streams.append(stream)
                    held += stream.count(" ")
                if held >= HELD_WORDS:
                    yield from _repeated_runs(hosts, keys, streams, size)
                    hosts, keys, streams, held = [], [], [], 0
        if streams:
            yield from _repeated_runs(hosts, keys, streams, size)

    host = F.lower(F.coalesce(F.regexp_extract("url", "^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit("")))
    runs = stored(pages.where("html IS NOT NULL").select(host.alias("host"), F.md5(F.col("html").cast("binary")).alias("page"), "html").mapInArrow(compare, _RUNS), "page-runs")
    repeated = runs.where("one IS NOT NULL").groupBy("one", "two").agg(F.min("low").alias("low"), F.max("high").alias("high")).where("low < high").select("one", "two")
    far = runs.where("at IS NOT NULL").join(repeated, ["one", "two"]).select(F.col("low").alias("page"), F.array("at").alias("places"))
    near = runs.where("places IS NOT NULL").select(F.col("low").alias("page"), "places")
    return near.unionByName(far).groupBy("page").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))


def main_text(blocks: list[Block], places: list[int], size: int = RUN) -> tuple[str, int]:
    """The text of a page whose surroundings repeat from ``places`` on, and the number of words cut for that."""
    covered = np.zeros(sum(len(b.words) + 1 for b in blocks if b.kind != ARTICLE) + size + 1, dtype=bool)
    for place in places:
        covered[place:place + size] = True
    has_article = any(b.kind == ARTICLE for b in blocks)
    kept, at, cut = [], 1, 0
    for block in blocks:
        words = block.words
        if block.kind != ARTICLE:
            repeats = covered[at:at + len(words)].tolist()
            at += len(words) + 1
            cut += sum(repeats)
            words = [] if has_article or block.kind == FURNITURE else [w for w, r in zip(words, repeats) if not r]
        if words:
            kept.append(" ".join(words))
    return "\n".join(kept), cut


def extract_text(pages: DataFrame, size: int = RUN) -> DataFrame:
    """page_id, url and text of every page, n_chars of the text, and n_repeated, the words that its host repeats around it."""
    places = stored(repeated_places(pages, size), "page-places")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                found = [main_text(page_blocks(page or ""), repeats or [], size) for page, repeats in zip(part.column("html").to_pylist(), part.column("places").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array([t for t, _ in found], pa.string()), pa.array([len(t) for t, _ in found], pa.int64()),
                     pa.array([n for _, n in found], pa.int64())], ["page_id", "url", "text", "n_chars", "n_repeated"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.md5(F.col("html").cast("binary")).alias("page"))
    return (rows.join(places, "page", "left").select("page_id", "url", "html", "places")
            .mapInArrow(extract, "page_id long, url string, text string, n_chars long, n_repeated long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(table_path(tables_dir, "pages")))

"""Main text of web pages by wrappers that are inferred from all pages of a host.

A page becomes a stream of block tags and text slots, in which repeats such as
list items or paragraphs fold into groups. The streams of one host are aligned
one after the other: what only some of them have becomes an optional group, what
some have once and others often a repeated one, and text that differs from page to
page a slot. The result is a regular expression without unions, the wrapper. Its
place in the wrapper tells whether a slot holds main text, and each page is read
by aligning it once more. Groups of a page that do not align are judged by their
place in the page, and by whether the host has the same text on other pages.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nearrepeat.llm.textarrays import slices

TOKEN = re.compile(
    r"<!--.*?(?:-->|(?P<unclosed>\Z))"
    r"|<svg(?:\s[^>]*)?/>"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|select)(?=[\s/>]).*?(?:</(?P=raw)\s*>|(?P<open>\Z))"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+>|[^>]*>)"
    r"|<[!?][^>]*>|(?P<text>[^<]+|<)", re.I | re.S)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: Tags that begin a block; others belong to the text around them.
BLOCKS = set("address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol p pre section "
             "summary table tbody td tfoot th thead title tr ul".split())
#: Blocks whose end tags may be left out, and the open blocks that each of them ends when it begins.
ENDS = {"dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "li": {"li"}, "td": {"td", "th", "caption"}, "th": {"td", "th", "caption"},
        "tr": {"tr", "td", "th", "caption"}} | dict.fromkeys(("tbody", "tfoot", "thead"), {"tbody", "tfoot", "thead", "tr", "td", "th", "caption"})
OPEN_ENDED = {"caption", "hr", "p", *ENDS}
#: Blocks inside which such a beginning or end has no effect on the blocks around them.
CONTAINERS = set("dl menu ol table ul".split())
MAIN = {"article", "main"}
ASIDE = set("aside button dialog footer form head header menu nav title".split())
#: Words in class, id and role that mark what stands beside the main text.
ASIDE_WORDS = set("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer "
                  "header menu nav navbar navigation newsletter notice popup promo promoted related share sidebar social "
                  "sponsor sponsored subscribe widget".split())
SLOT = "#"
LONGEST_UNIT = 6


@dataclass(frozen=True)
class Item:
    """A group of the wrapper: its tags and slots, and its text's checksum while all pages agree on it."""

    unit: tuple[str, ...]
    repeated: bool = False
    optional: bool = False
    constant: int | None = None
    pages: int = 1
    slots: int = 0  # of one page


def label(tag: str, attributes: str) -> str:
    """A tag with its marking words, if any."""
    names = " ".join("".join(m) for m in NAMES.findall(attributes)).lower()
    words = set(re.split("[^a-z]+", names)) & (ASIDE_WORDS | MAIN) if names else ()
    return ".".join([tag, *sorted(words)])


def stream(page: str) -> tuple[list[str], list[str]]:
    """The page's block tags and slots, and the slots' texts with white space as single spaces.

    Of blocks whose end tags may be left out, the end is told where the block has marking words, with or without the tag.
    """
    tokens, texts, held = [], [], []
    open_blocks: list[tuple[str, bool]] = []

    def end(tags: set[str], outermost: bool = False) -> None:
        found = None
        for n in range(len(open_blocks) - 1, -1, -1):
            if open_blocks[n][0] in tags:
                found = n
                if not outermost:
                    break
            elif open_blocks[n][0] in CONTAINERS and tags <= OPEN_ENDED:
                break
        if found is not None:
            tokens.extend("/" + tag for tag, marked in reversed(open_blocks[found:]) if marked)
            del open_blocks[found:]

    def close() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            tokens.append(SLOT)
            texts.append(text)

    # No tag begins after the last ">": what follows is text, unless a comment or script never ended.
    last, m = page.rfind(">") + 1, None
    for m in TOKEN.finditer(page, 0, last):
        if m["text"]:
            held.append(m["text"])
        elif m["tag"]:
            tag = m["tag"].lower()
            if tag in BLOCKS:
                close()
                if m["end"]:
                    end({tag})
                    if tag not in OPEN_ENDED:
                        tokens.append("/" + tag)
                elif tag == "hr":
                    end({"p"})
                    tokens.append(tag)
                else:
                    if tag != "button" and open_blocks and open_blocks[-1][0] == "p":
                        end({"p"})
                    if tag in ENDS:
                        end(ENDS[tag], outermost=True)
                    tokens.append(label(tag, m["attributes"]))
                    open_blocks.append((tag, tag in OPEN_ENDED and "." in tokens[-1]))
            elif tag == "br":
                held.append(" ")
    if not m or m["open"] is None and m["unclosed"] is None:
        held.append(page[last:])
    close()
    return tokens, texts


def folded(tokens: list[str], known: set[tuple[str, ...]] = frozenset()) -> list[tuple[tuple[str, ...], int]]:
    """Groups of tokens with how often each repeats; known groups are recognised even when they stand once."""
    out, at = [], 0
    sizes = sorted({len(u) for u in known}, reverse=True)
    while at < len(tokens):
        size = next((n for n in sizes if tuple(tokens[at:at + n]) in known), 0) or next(
            (n for n in range(1, LONGEST_UNIT + 1) if tokens[at:at + n] == tokens[at + n:at + 2 * n]), 0)
        unit, times = tuple(tokens[at:at + max(size, 1)]), 1
        while size and tuple(tokens[at + times * size:at + (times + 1) * size]) == unit:
            times += 1
        out.append((unit, times))
        at += len(unit) * times
    return out


def units(wrapper: list[Item]) -> set[tuple[str, ...]]:
    return {i.unit for i in wrapper if i.repeated}


def from_page(tokens: list[str], texts: list[str], known: set[tuple[str, ...]]) -> list[Item]:
    out, at = [], 0
    for unit, times in folded(tokens, known):
        n = unit.count(SLOT) * times
        out.append(Item(unit, times > 1 or unit in known, constant=zlib.crc32("\n".join(texts[at:at + n]).encode()), slots=n))
        at += n
    return out


def regrouped(wrapper: list[Item], known: set[tuple[str, ...]]) -> list[Item]:
    """The wrapper with single items joined where they make up a group known from elsewhere."""
    out, at = [], 0
    while at < len(wrapper):
        size = next((n for n in range(LONGEST_UNIT, 0, -1) if not any(i.repeated for i in wrapper[at:at + n])
                     and sum((i.unit for i in wrapper[at:at + n]), ()) in known), 0)
        if size:
            first = wrapper[at]
            out.append(Item(sum((i.unit for i in wrapper[at:at + size]), ()), True, first.optional, None, first.pages))
        else:
            out.append(wrapper[at])
        at += max(size, 1)
    return out


def matched(one: list[Item], other: list[Item]) -> list[tuple[str, int, int, int, int]]:
    return SequenceMatcher(None, [i.unit for i in one], [i.unit for i in other], autojunk=False).get_opcodes()


def merged(one: list[Item], other: list[Item]) -> list[Item]:
    """The wrapper that matches whatever either matches."""
    known = units(one) | units(other)
    one, other = regrouped(one, known), regrouped(other, known)
    out = []
    for what, a, b, c, d in matched(one, other):
        if what == "equal":
            out += [Item(x.unit, x.repeated or y.repeated, x.optional or y.optional,
                         x.constant if x.constant == y.constant else None, x.pages + y.pages) for x, y in zip(one[a:b], other[c:d])]
        else:
            out += [replace(x, optional=True) for x in (*one[a:b], *other[c:d])]
    return out


def main_items(wrapper: list[Item]) -> list[bool]:
    """Which items hold main text.

    That is what lies in an article or main block, or in the whole body if the host
    has none; not in blocks that stand beside it. Without an article, text that is
    the same on three or more pages is part of the layout.
    """
    marked = any(token.split(".")[0] in MAIN or set(token.split(".")[1:]) & MAIN for i in wrapper for token in i.unit)
    open_blocks: list[tuple[str, bool, bool]] = []
    out = []
    for item in wrapper:
        found = False
        for token in item.unit:
            tag, *words = token.split(".")
            if token == SLOT:
                aside, inside = any(b[1] for b in open_blocks), any(b[2] for b in open_blocks)
                layout = not marked and item.constant is not None and item.pages > 2
                found |= not aside and (inside or not marked) and not layout
            elif tag[0] == "/":
                at = next((n for n in range(len(open_blocks) - 1, -1, -1) if open_blocks[n][0] == tag[1:]), None)
                if at is not None:
                    del open_blocks[at:]
            elif words or tag not in OPEN_ENDED:
                open_blocks.append((tag, tag in ASIDE or bool(set(words) & ASIDE_WORDS), tag in MAIN or bool(set(words) & MAIN)))
        out.append(found)
    return out


def main_text(page: str, wrapper: list[Item]) -> str:
    """The page's main text by its host's wrapper, one line per block."""
    tokens, texts = stream(page)
    own = from_page(tokens, texts, units(wrapper))
    main, out, at = main_items(wrapper), [], 0
    keeps = {c + n: main[a + n] for what, a, b, c, _ in matched(wrapper, own) if what == "equal" for n in range(b - a)}
    if len(keeps) < len(own):
        pages: dict[tuple, int] = {}
        for i in wrapper:
            pages[i.unit, i.constant] = max(i.pages, pages.get((i.unit, i.constant), 1))
        keeps = dict(enumerate(main_items([replace(i, pages=pages.get((i.unit, i.constant), 1)) for i in own]))) | keeps
    for n, item in enumerate(own):
        out += texts[at:at + item.slots] if keeps[n] else []
        at += item.slots
    return "\n".join(out)


def written(wrapper: list[Item]) -> str:
    return json.dumps([[i.unit, i.repeated, i.optional, i.constant, i.pages] for i in wrapper])


def read(wrapper: str) -> list[Item]:
    return [Item(tuple(unit), *rest) for unit, *rest in json.loads(wrapper)]


def wrappers(pages: DataFrame) -> DataFrame:
    """(host, wrapper) inferred from all rows (host, html), first within tasks, then across them in two steps."""
    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, list[Item]] = {}
        for batch in batches:
            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                if page:
                    old = found.get(host)
                    new = from_page(*stream(page), units(old or []))
                    found[host] = merged(old, new) if old else new
        yield pa.record_batch({"host": pa.array(list(found), pa.string()), "wrapper": pa.array(map(written, found.values()), pa.string())})

    def merge(parts: pa.Table) -> pa.Table:
        rows = sorted(parts.column("wrapper").to_pylist())
        whole = read(rows[0])
        for row in rows[1:]:
            whole = merged(whole, read(row))
        return pa.table({"host": [parts.column("host")[0].as_py()], "wrapper": [written(whole)]})

    kind = "host string, wrapper string"
    parts = pages.select("host", "html").mapInArrow(infer, kind).withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(64)))
    return parts.groupBy("host", "part").applyInArrow(lambda t: merge(t), kind).groupBy("host").applyInArrow(lambda t: merge(t), kind)


def main_texts(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """The main text of each page (``id_col``, url, html): one row with ``id_col``, ``url`` and ``text``.

    Pages belong to the host in their url; those without one are taken together. A
    null or empty page has an empty text. Other columns are ignored.
    """
    kind = pages.schema[id_col].dataType.simpleString()
    host = F.lower(F.coalesce(F.regexp_extract("url", "^[A-Za-z][^:/?#]*://([^/?#]*)", 1), F.lit("")))
    own = pages.select(F.col(id_col).alias("id"), "url", "html").withColumn("host", host)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str | None, list[Item]] = {None: []}
        for batch in slices(batches, "html"):
            texts = []
            for page, wrapper in zip(batch.column("html").to_pylist(), batch.column("wrapper").to_pylist()):
                if wrapper not in known:
                    known = {None: [], wrapper: read(wrapper)} if len(known) > 1000 else known | {wrapper: read(wrapper)}
                texts.append(main_text(page or "", known[wrapper]))
            yield pa.record_batch({"id": batch.column("id"), "url": batch.column("url"), "text": pa.array(texts, pa.string())})

    return own.join(wrappers(own), "host", "left").select("id", "url", "html", "wrapper").mapInArrow(
        extract, f"id {kind}, url string, text string").withColumnRenamed("id", id_col)

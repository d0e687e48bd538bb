"""Main text of web pages by wrappers learnt from pages of the same host.

A page is a stream of text slots, each named by the elements around it.  Pages of
a host are aligned into one expression without unions: slots that every page has,
optional ones, and repeated ones.  The names of a wrapper's slots tell the article
from the frame around it, the same way for all pages of a host; blocks outside
articles that most pages repeat are frame too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.llm.words import slices
from grantlens.plans.common import write_table

#: Elements whose content is never shown as text of the page.
SILENT = ("script", "style", "noscript", "template", "svg", "iframe", "textarea", "select", "button", "title",
          "object", "canvas", "math")
#: Elements inside a line of text; all others end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that hold others and name the slots in them.
HOLDERS = frozenset("nav header footer aside form article main section div ul ol dl table figure dialog menu "
                    "blockquote details fieldset".split())
#: Elements, and words in classes or ids, of the frame around an article.
FRAME_TAGS = frozenset("nav header footer aside form dialog menu".split())
FRAME_WORDS = frozenset(
    "ad ads adv advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice outbrain popup promo "
    "promoted promotion related reply replies respond share sharing sidebar signup skip social sponsor sponsored "
    "subscribe taboola toolbar widget".split())
#: Pages that must hold the same block before it can count as part of the frame.
LEAST_PAGES = 3
#: Names of blocks that say nothing about what a section holds.
BLOCK_WORDS = frozenset("area articles bar block box buttons container content form group icons items links list "
                        "panel posts section stories thread top bottom wrap wrapper".split())
#: Streams of a host that are aligned in one task; more are aligned in several levels.
GROUP = 64

_SILENT = re.compile(rf"<!--.*?(?:-->|$)|<({'|'.join(SILENT)})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|$)", re.S | re.I)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?/a-zA-Z][^>]*(?:>|$)""")
_NAMES = re.compile(r"""(?<![^\s"'])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile("[a-z]+")


def holder_words(tag: str, attributes: str) -> list[str]:
    """Words in an element's class, id and role.

    The id of a section is often made from its heading, such as related-work.  It
    counts only if all its words are names of frames or blocks.
    """
    words: set[str] = set()
    for attribute, value in _NAMES.findall(attributes):
        found = set(_WORD.findall(value.lower()))
        if tag != "section" or attribute.lower() != "id" or found <= FRAME_WORDS | BLOCK_WORDS:
            words |= found
    return sorted(words)


def text_slots(html: str) -> list[tuple[str, str]]:
    """Blocks of text in page order, each with the name of its slot."""
    html = _SILENT.sub(" ", html)
    found: list[tuple[str, str]] = []
    path: list[tuple[str, str]] = []
    parts: list[str] = []
    leaf, at = "", 0

    def close() -> None:
        text = " ".join(unescape("".join(parts)).split())
        if text:
            found.append(("/".join([name for _, name in path] + [leaf]), text))
        parts.clear()

    for tag in _TAG.finditer(html):
        parts.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name or name in INLINE:
            continue
        close()
        if name not in HOLDERS:
            leaf = "" if tag[1] or name == "br" else name
        elif not tag[1]:
            path.append((name, ".".join([name, *holder_words(name, tag[3])])))
            leaf = ""
        elif any(name == held for held, _ in path):
            while path.pop()[0] != name:
                pass
            leaf = ""
    parts.append(html[at:])
    close()
    return found


def align(wrapper: list[tuple[str, bool, bool]], page: list[tuple[str, bool, bool]]) -> list[tuple[str, bool, bool]]:
    """Generalise a wrapper, slots as (name, optional, repeated), so that it fits a page too.

    Where the streams differ, the slots of either side become optional; a slot
    next to itself becomes a repeated one.
    """
    merged: list[tuple[str, bool, bool]] = []
    match = SequenceMatcher(None, [s[0] for s in wrapper], [s[0] for s in page], autojunk=False)
    for kind, a, b, c, d in match.get_opcodes():
        if kind == "equal":
            new = [(x[0], x[1] or y[1], x[2] or y[2]) for x, y in zip(wrapper[a:b], page[c:d], strict=True)]
        else:
            new = [(name, True, repeated) for name, _, repeated in wrapper[a:b] + page[c:d]]
        for slot in new:
            if merged and merged[-1][0] == slot[0]:
                merged[-1] = (slot[0], merged[-1][1] and slot[1], True)
            else:
                merged.append(slot)
    return merged


def within_article(name: str) -> str:
    """A slot's name from its innermost article or main element on."""
    holders = name.split("/")
    at = max((i for i, h in enumerate(holders[:-1]) if h.split(".")[0] in ("article", "main")), default=0)
    return "/".join(holders[at:])


def is_frame(name: str) -> bool:
    """Whether a slot lies in a menu, header, notice, advert, comment or the like.

    A header inside an article holds its headline.
    """
    holders = name.split("/")[:-1]
    inside = False
    for holder in holders:
        tag, *words = holder.split(".")
        if tag in ("article", "main"):
            inside = True
        elif ({tag} & FRAME_TAGS | FRAME_WORDS & set(words)) - ({"header"} if inside else set()):
            return True
    return False


def is_article(name: str) -> bool:
    return any(h.split(".")[0] in ("article", "main") or "main" in h.split(".")[1:] for h in name.split("/")[:-1])


def article_slots(names: set[str]) -> set[str]:
    """Slots of the main text: those of the article if there is one, else all outside the frame.

    If all articles lie in holders named like a frame, such as a wrapper for text
    and sidebar, only the names inside the article count.
    """
    shown = {name for name in names if not is_frame(name)}
    return ({name for name in shown if is_article(name)}
            or {name for name in names if is_article(name) and not is_frame(within_article(name))} or shown)


def block_key(slot: str, text: str) -> int:
    return int.from_bytes(blake2b(f"{slot}\n{text}".encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        streams, blocks = [], []
        for html in batch.column("html").to_pylist():
            slots = text_slots(html)
            stream = align([], [(name, False, False) for name, _ in slots])
            streams.append("\n".join(f"{name}{'+' * repeated}" for name, _, repeated in stream))
            blocks.append(list({block_key(s, t) for s, t in slots if not is_article(s)}))
        yield pa.RecordBatch.from_arrays([batch.column("host"), pa.array(streams, pa.string()), pa.array(
            blocks, pa.list_(pa.int64()))], names=["host", "stream", "blocks"])


def _aligned(table: pa.Table) -> pa.Table:
    wrapper: list[tuple[str, bool, bool]] | None = None
    for stream in sorted(table.column("stream").to_pylist()):
        page = [(s.rstrip("+?"), "?" in s[-2:], "+" in s[-2:]) for s in stream.split("\n") if s]
        wrapper = page if wrapper is None else align(wrapper, page)
    text = "\n".join(f"{n}{'?' * o}{'+' * r}" for n, o, r in wrapper or [])
    return pa.table({"host": table.column("host")[:1], "stream": pa.array([text])})


def learn_wrappers(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """One wrapper for each host, from all pages (host, html).

    Returns host, stream (the slots) and ``constant``: keys of the blocks outside
    articles that more than half of the host's pages repeat.
    """
    read = write_table(spark, pages.select("host", "html").mapInArrow(
        _streams, "host string, stream string, blocks array<long>"), "page_streams")
    wrappers, parts = write_table(spark, read.select("host", "stream").distinct(), "streams"), 0
    while parts != 1:
        largest = wrappers.groupBy("host").count().agg(F.max("count")).first()[0] or 0
        parts = max(1, -(-largest // GROUP))
        wrappers = write_table(spark, wrappers.groupBy(
            "host", F.pmod(F.xxhash64("stream"), F.lit(parts))).applyInArrow(
            _aligned, "host string, stream string"), "wrapper_parts")
    pages_of = read.groupBy("host").agg(F.count("*").alias("pages"))
    constant = (read.select("host", F.explode("blocks").alias("block")).groupBy("host", "block").agg(
        F.count("*").alias("n")).where(F.col("n") >= LEAST_PAGES).join(pages_of, "host").where("2 * n > pages")
        .groupBy("host").agg(F.collect_list("block").alias("constant")))
    return wrappers.join(constant, "host", "left")


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str | None, set[str]] = {}
    for batch in slices(batches, "html"):
        texts = []
        for html, stream, constant in zip(*(batch.column(c).to_pylist() for c in ("html", "stream", "constant")),
                                          strict=True):
            if stream not in known:
                known[stream] = article_slots({s.rstrip("+?") for s in (stream or "").split("\n") if s})
            slots = text_slots(html)
            names = {name for name, _ in slots}
            own = known[stream] & names or article_slots(names)
            shown = [(name, text) for name, text in slots if name in own]
            fixed = set(constant or ())
            varying = [(s, t) for s, t in shown if is_article(s) or block_key(s, t) not in fixed]
            texts.append(" ".join(text for _, text in varying or shown))
        yield batch.select(["page_id", "url"]).append_column("text", pa.array(texts, pa.string()))


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def extract_page_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Main text of every page (page_id, url, html).

    Returns page_id, url and ``text``: the blocks of the article in page order,
    white space made single, joined by one space.  Character references are
    decoded.  Null html gives an empty text; pages without a host share a wrapper.
    A page that has none of its host's article slots is judged by its own.
    Repeated rows are answered each.  Other columns are ignored.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_of(F.col("url")).alias("host"))
    wrappers = write_table(spark, learn_wrappers(spark, rows), "wrappers")
    return rows.join(wrappers, "host", "left").select("page_id", "url", "html", "stream", "constant").mapInArrow(
        _extracted, "page_id long, url string, text string")

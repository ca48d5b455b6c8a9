"""Main text of web pages, from the region in which the pages of a host hold their articles.

Elements and their places on a page are tokens. Tokens that occur on exactly the same pages of a host
form a class, and a class that is frequent enough describes a kind of page: its elements are nested in
the same way on all of them. Of each class, the smallest element that holds most of the text, with text
that differs between pages, is the slot for the article, and all text in that slot is kept. Only where a
host has too few pages do the tags of the page itself decide. Menus, adverts and the like inside the
slot are dropped by their tags and names.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.frames import read_table, saved
from recordflow.llm.url_filter import host_of

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr", "img"}
#: Elements whose text is never part of an article, and elements that only are outside of one.
DROPPED = {"script", "style", "noscript", "template", "head", "title", "nav", "footer", "aside", "form", "button", "select",
           "textarea", "iframe", "object", "svg", "canvas", "audio", "video", "dialog", "menu"}
PAGE_ONLY = {"header"}
#: A class, id or role marks such parts if it consists of these words only.
DROPPED_WORDS = re.compile(
    r"(ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|newsletter|subscri\w+|popup|modal|"
    r"overlay|shar(e|ing)|social|related|recommend\w*|sidebar|menu|nav|navbar|navigation|breadcrumbs?|footer|"
    r"comments?|repl(y|ies)|disqus|respond|login|signup|pagination|pager|toolbar|complementary|contentinfo|dialog|hidden)")
PAGE_ONLY_WORDS = re.compile(r"(header|masthead|notices?|alert|search)")
ARTICLE = {"article", "main"}
LISTS = ("ul", "ol", "dl", "table")
ITEMS = {"li", "dt", "dd", "tr", "td", "th", "option"}
PROSE = {"p", "blockquote", "pre", "h1", "h2", "h3", "h4", "h5", "h6"}
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Whether a block is kept, dropped, or in an article inside of something dropped.
KEPT, OFF, WRAPPED = range(3)
#: A class describes a kind of page if it has this many pages, and this share of its host's.
LEAST_PAGES, LEAST_SHARE = 3, 0.1


@dataclass
class Element:
    tag: str
    place: int
    state: int = KEPT
    in_article: bool = False
    in_link: bool = False
    start: tuple[int, ...] = (0, 0, 0, 0)
    is_region: bool = False
    children: Counter = field(default_factory=Counter)


class Page(HTMLParser):
    """Text blocks of a page, and the elements around them that may be the article's slot.

    Everything about the elements around a tag lies on a stack, so the time is linear.
    """

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.open, self.at = [Element("", 0)], defaultdict(list)
        self.blocks: list[tuple[str, int, bool, bool]] = []  # text, state, in an article, mostly links
        self.regions: list[tuple[int, ...]] = []  # place, first block, end, characters, content, headings
        self.parts: list[str] = []
        self.linked = 0
        #: Running sums over the kept blocks; what an element holds is the difference between its ends.
        self.so_far = (0, 0, 0, 0)  # blocks, characters, content, headings
        self.feed(page)
        self.close()
        self.end_block()
        self.leave(1)

    def end_block(self) -> None:
        if text := " ".join("".join(self.parts).split()):
            top = self.open[-1]
            block = next((e for e in reversed(self.open) if e.tag not in INLINE), top)
            self.blocks.append((text, top.state, top.in_article, 2 * self.linked > len(text) and block.tag not in PROSE))
            n, characters, content, headings = self.so_far
            kept = top.state == KEPT
            self.so_far = (n + 1, characters + kept * len(text), (content + kept * xxhash.xxh3_64_intdigest(text)) % (1 << 63),
                           headings + (kept and bool(self.at["h1"])))
        self.parts, self.linked = [], 0

    def leave(self, depth: int) -> None:
        """Close all elements from this depth on."""
        while len(self.open) > depth:
            element = self.open.pop()
            self.at[element.tag].pop()
            n, characters, content, headings = (b - a for a, b in zip(element.start, self.so_far))
            span = (element.start[0], element.start[0] + n)
            if element.is_region and characters and (not self.regions or self.regions[-1][1:3] != span):
                self.regions.append((element.place, *span, characters, content % (1 << 63), headings))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            return
        if tag not in INLINE:
            self.end_block()
            if self.at["p"]:
                self.leave(self.at["p"][-1])
            if tag in ITEMS and self.at[tag] and self.at[tag][-1] > max((self.at[x] or [0])[-1] for x in LISTS):
                self.leave(self.at[tag][-1])
        around = self.open[-1]
        marks = " ".join(v for k, v in attrs if k in {"class", "id", "role"} and v)
        names = [[w.lower() for w in WORDS.findall(name)] for name in marks.split()]

        def marked(pattern: re.Pattern) -> bool:
            return any(name and all(map(pattern.fullmatch, name)) for name in names)

        state, inside = around.state, around.in_article
        if state == OFF and tag in ARTICLE and not inside:
            state = WRAPPED
        elif tag in DROPPED or (tag not in {"html", "body"} and (inside or tag not in ARTICLE) and marked(DROPPED_WORDS)) or (
                not inside and tag not in {"html", "body", *ARTICLE} and (tag in PAGE_ONLY or marked(PAGE_ONLY_WORDS))):
            state = OFF
        name, place = ".".join([tag, *(w for n in names for w in n)]), 0
        if tag not in INLINE:
            place = xxhash.xxh3_64_intdigest(f"{name} {around.children[name]}", around.place) >> 1
            around.children[name] += 1
            around.is_region |= not around.in_article or around.tag in ARTICLE
        self.at[tag].append(len(self.open))
        self.open.append(Element(tag, place or around.place, state, inside or tag in ARTICLE, around.in_link or tag == "a", self.so_far))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.at[tag]:
            self.leave(self.at[tag][-1])

    def handle_data(self, data: str) -> None:
        if self.open[-1].state != OFF:
            self.parts.append(data)
            self.linked += self.open[-1].in_link * len(data.strip())


def own_choice(blocks: list[tuple[str, int, bool, bool]]) -> list[bool]:
    """Which blocks the page's own tags give as its article.

    These are the blocks inside article or main elements, if they hold at least half of the text, and
    otherwise all but lists of links. Articles inside of something that would be dropped, such as a
    wrapper named like a menu, count if they hold more text than the rest of such a page.
    """
    def size(chosen: list[bool]) -> int:
        return sum(len(block[0]) for block, taken in zip(blocks, chosen) if taken)

    kept = [state == KEPT for _, state, _, _ in blocks]
    article = [taken and block[2] for block, taken in zip(blocks, kept)]
    if any(article) and 2 * size(article) >= size(kept):
        return article
    return max([taken and not block[3] for block, taken in zip(blocks, kept)], [b[1] == WRAPPED for b in blocks], key=size)


def parsed_pages(pages: DataFrame, with_text: bool) -> DataFrame:
    """``page_id``, ``url``, the ``regions`` of each page, and its text ``blocks`` if asked for."""
    regions = pa.list_(pa.struct([(name, pa.int64()) for name in ("place", "first", "end", "characters", "content", "headings")]))
    blocks = pa.list_(pa.struct([("text", pa.string()), ("kept", pa.bool_()), ("chosen", pa.bool_())]))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.slice(start, 200)
                parsed = [Page(html.as_py() or "") for html in part.column(2)]
                columns = [pa.array([[dict(zip(("place", "first", "end", "characters", "content", "headings"), r)) for r in p.regions]
                                     for p in parsed], regions)]
                if with_text:
                    columns.append(pa.array([[{"text": b[0], "kept": b[1] == KEPT, "chosen": c} for b, c in zip(
                        p.blocks, own_choice(p.blocks))] for p in parsed], blocks))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns],
                                                 ["page_id", "url", "regions", "blocks"][:2 + len(columns)])

    schema = ("page_id bigint, url string, regions array<struct<place:bigint,first:bigint,end:bigint,characters:bigint,"
              "content:bigint,headings:bigint>>") + with_text * ", blocks array<struct<text:string,kept:boolean,chosen:boolean>>"
    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html").mapInArrow(parse, schema).withColumn(
        "host", host_of(F.col("url")))


def article_places(pages: DataFrame) -> DataFrame:
    """For each ``host``, the ``places`` of the elements that hold the articles of its kinds of pages.

    Equal pages of a host count once, so copies of one page are no template. A class needs a tenth of
    its host's pages, so there are only some for each host.
    """
    whole = F.aggregate("regions", F.struct(F.lit(0).cast("long").alias("characters"), F.lit(0).cast("long").alias("headings")),
                        lambda most, r: F.greatest(most, F.struct(r["characters"], r["headings"])))
    different = saved(parsed_pages(pages, with_text=False).where(F.size("regions") > 0).select(
        "host", F.xxhash64("regions").alias("page"), whole.alias("whole"), "regions").dropDuplicates(["host", "page"]))
    tokens = different.select("host", "page", "whole", F.inline("regions")).groupBy("host", "place").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page")).alias("vector"), F.sum("characters").alias("characters"),
        (2 * F.sum("characters") > F.sum("whole.characters")).alias("is_most"),
        (F.sum("headings") >= F.sum("whole.headings")).alias("has_headings"),
        (F.min("content") < F.max("content")).alias("differs"))
    slots = tokens.where(f"pages >= {LEAST_PAGES} and is_most and has_headings and differs").groupBy(
        "host", "pages", "vector").agg(F.min_by("place", "characters").alias("place"))
    hosts = different.groupBy("host").agg(F.count("*").alias("of"))
    return slots.join(hosts, "host").where(F.col("pages") >= LEAST_SHARE * F.col("of")).groupBy("host").agg(
        F.collect_set("place").alias("places"))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of each page, its blocks joined by spaces.

    Character references are decoded and white space inside a block becomes one space. A null or
    empty page has an empty text. Repeated rows stay repeated; other columns are ignored.
    """
    found = F.filter("regions", lambda r: F.array_contains("places", r["place"]))
    slot = F.array_min(F.transform(found, lambda r: F.struct((r["end"] - r["first"]).alias("n"), r["first"].alias("first"))))
    in_slot = F.filter("blocks", lambda b, i: b["kept"] & (i >= F.col("slot.first")) & (i < F.col("slot.first") + F.col("slot.n")))
    own = F.filter("blocks", lambda b: b["chosen"])
    return parsed_pages(pages, with_text=True).join(article_places(pages), "host", "left").withColumn("slot", slot).select(
        "page_id", "url", F.array_join(F.transform(F.when(F.col("slot").isNotNull(), in_slot).otherwise(own), lambda b: b["text"]), " ").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the ``pages`` table, with its length in characters."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))

"""The main text of web pages, told from what a site repeats around it.

The pages of one host share a template. One page of each host lends its tree
of elements as a pattern, and every other page's tree is aligned with it by
simple tree matching: roots have to agree, and children match in order so that
most elements find a partner. What reads the same on all of a host's pages is
its template; slots whose text varies are content. Elements whose tag, role or
class says that they are no text of the article (menus, adverts, comments) go
on every page, with or without a pattern.

Only patterns and the numbers of constant slots meet per host, and they are
small. Pages are read where they lie, however many a host has.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from obsframe.llm.tables import read, stored

#: A slot is constant if it reads the same on pages with at least this many different texts.
DIFFERENT_PAGES = 5

#: Elements deeper than this hang side by side, as nobody nests text so far.
DEEPEST = 150

#: Elements without an end.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Paragraph-like elements; without a class, neighbours of any of these kinds are one slot.
PROSE = set("p h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr".split())
#: Elements that stand on lines of their own.
BLOCKS = PROSE | set(
    "address article aside body caption center dd details div dt fieldset figcaption footer form h1 head header html legend li main nav section summary tr".split()
)
#: An element that ends an open one of these when it starts, as its end tag may be left out.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements that keep what starts within them from ending anything around them.
SCOPES = BLOCKS - PROSE - {"li", "dt", "dd", "tr"} | {"ul", "ol", "dl", "table", "select", "blockquote"}

#: Tags, roles and words in classes and ids of what is not the article's text.
ASIDE_TAGS = set("aside button canvas dialog footer form head iframe menu nav noscript object script select style svg template textarea title".split())
ASIDE_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement adverts advertising breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer gdpr menu modal nav navbar "
    "navigation newsletter notice notices popup promo promoted related reply replies respond share sharing sidebar social sponsor sponsored subscribe".split()
)
#: The same for page headers; an article's own header holds its title.
HEADER_WORDS = {"banner", "header", "masthead"}


@lru_cache(maxsize=4096)
def _words(names: str) -> frozenset[str]:
    """Words of classes and ids, ``postComments`` taken apart too; a page "with-sidebar" is not itself one."""
    names = re.sub(r"(?i)\b(has|no|with)[-_][a-z]+", "", names)
    return frozenset(re.findall("[a-z]+", f"{names} {re.sub('([a-z])([A-Z])', r'\1 \2', names)}".lower()))


class Element:
    """An element with its children and texts in order; ``aside`` if it is not the article's text."""

    __slots__ = ("tag", "names", "parts", "aside", "main")

    def __init__(self, tag: str, attributes: dict[str, str | None], in_article: bool) -> None:
        names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
        role = (attributes.get("role") or "").lower()
        self.tag, self.parts = tag, []
        self.names = re.sub(r"\d+", "0", names.strip())
        words = _words(self.names)
        self.main = 2 if tag == "article" or role == "article" or attributes.get("itemprop") == "articleBody" else int(tag == "main" or role == "main")
        self.aside = tag not in ("html", "body") and (
            tag in ASIDE_TAGS or role in ASIDE_ROLES or bool(words & ASIDE_WORDS) or (not in_article and (tag == "header" or bool(words & HEADER_WORDS)))
        )

    @property
    def label(self) -> str:
        return "prose" if self.tag in PROSE and not self.names else f"{self.tag} {self.names}"


class _Page(HTMLParser):
    """Builds the tree of a page; missing and stray end tags are put up with."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("html", {}, False)
        self.open = [self.root]
        self.articles = 0
        self.feed(html)
        self.close()

    def _end(self, at: int) -> None:
        self.articles -= sum(e.main > 0 for e in self.open[at:])
        del self.open[at:]

    def handle_starttag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in VOID:
            if tag == "hr":
                self.open[-1].parts.append(Element("hr", {}, True))
            else:
                self.open[-1].parts.append(" " if tag == "br" else "")
            return
        for at in range(len(self.open) - 1, 0, -1):
            before = self.open[at].tag
            if (before == "p" and tag in BLOCKS) or before in ENDED_BY.get(tag, ()):
                self._end(at)
            elif before in SCOPES:
                break
        if len(self.open) == DEEPEST:
            self._end(DEEPEST - 1)
        element = Element(tag, dict(attributes), self.articles > 0)
        self.open[-1].parts.append(element)
        self.open.append(element)
        self.articles += element.main > 0

    def handle_startendtag(self, tag: str, attributes: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attributes)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                self._end(at)
                break

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def text_of(element: Element, dropped: set[int] = frozenset()) -> str:
    """The element's blocks, one a line, white space as single spaces; without what is aside or ``dropped`` (by identity)."""
    blocks: list[list[str]] = [[]]

    def add(element: Element) -> None:
        for part in element.parts:
            if isinstance(part, str):
                blocks[-1].append(part)
            elif part.tag in BLOCKS:
                blocks.append([])
                if not part.aside and id(part) not in dropped:
                    add(part)
                blocks.append([])
            elif not part.aside:
                add(part)
                blocks[-1].append(" " if part.tag in ("td", "th") else "")

    add(element)
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def main_part(root: Element) -> Element:
    """The article with the most text; without one the main element, else the whole page."""
    found: list[Element] = []
    rest = [root]
    while rest:
        element = rest.pop()
        if element.main:
            found.append(element)
        if element.main < 2:
            rest += [p for p in element.parts if isinstance(p, Element) and not p.aside]
    best = [e for e in found if e.main == 2] or found
    return max(best, key=lambda e: len(text_of(e))) if len(best) > 1 else best[0] if best else root


class Slot:
    """Sibling elements of one label, taken as one node; a label makes at most two slots of its parent."""

    __slots__ = ("label", "elements", "children")

    def __init__(self, label: str, elements: list[Element]) -> None:
        self.label, self.elements = label, elements
        self.children: list[Slot] = []

    def fill(self) -> Slot:
        slots: dict[str, list[Slot]] = {}
        for element in (p for e in self.elements for p in e.parts if isinstance(p, Element) and p.tag in BLOCKS and not p.aside):
            same = slots.setdefault(element.label, [])
            if same and (len(same) == 2 or same[-1] is self.children[-1]):
                same[-1].elements.append(element)
            else:
                same.append(Slot(element.label, [element]))
                self.children.append(same[-1])
        for child in self.children:
            child.fill()
        return self

    def pattern(self) -> list:
        return [self.label, *(child.pattern() for child in self.children)]


class Pattern:
    """A host's tree of labels, its nodes numbered from the root on."""

    def __init__(self, labels: list, first: int = 0) -> None:
        self.number, self.label = first, labels[0]
        self.children: list[Pattern] = []
        self.places: dict[str, list[int]] = {}
        self.end = first + 1
        for child in labels[1:]:
            self.places.setdefault(child[0], []).append(len(self.children))
            self.children.append(Pattern(child, self.end))
            self.end = self.children[-1].end


pattern_from = lru_cache(maxsize=256)(lambda text: Pattern(json.loads(text)))


def align(pattern: Pattern, slot: Slot) -> tuple[int, tuple]:
    """Simple tree matching of two trees with equal roots: (number of pairs, the pairs as a nested chain)."""
    # Of the children's pairs, the heaviest run in which both sides ascend: ``ends`` are the
    # pattern's places where a run may end, ``runs`` the heaviest (weight, pairs) up to there.
    ends, runs = [-1], [(0, ())]
    for child in slot.children:
        for place in reversed(pattern.places.get(child.label, ())):
            weight, pairs = align(pattern.children[place], child)
            before = runs[bisect_left(ends, place) - 1]
            at = bisect_left(ends, place)
            run = (before[0] + weight, (before[1], pairs))
            stop = at
            while stop < len(ends) and runs[stop][0] <= run[0]:
                stop += 1
            if at == stop and at < len(ends) and ends[at] == place:
                continue
            ends[at:stop], runs[at:stop] = [place], [run]
    return runs[-1][0] + 1, ((pattern.number, slot), runs[-1][1])


def pairs_in(chain: tuple) -> Iterator[tuple[int, Slot]]:
    rest = [chain]
    while rest:
        part = rest.pop()
        if len(part) == 2 and isinstance(part[0], int):
            yield part
        else:
            rest += part


def slots_of(part: Element) -> Slot:
    return Slot("main" if part.main else "page", [part]).fill()


def _patterns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        trees = [json.dumps(slots_of(main_part(_Page(html).root)).pattern()) for html in batch["html"]]
        yield pd.DataFrame({"host": batch["host"], "pattern": trees})


def _matches(part: Element, pattern: str) -> list[tuple[int, Slot]]:
    tree, slots = pattern_from(pattern), slots_of(part)
    return list(pairs_in(align(tree, slots)[1])) if slots.label == tree.label else []


def _checksum(text: str) -> int:
    return crc32(text.encode(errors="replace"))


def _observe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """What each aligned slot reads, and what the whole part reads, as checksums."""
    for batch in batches:
        rows = []
        for host, html, pattern in zip(batch["host"], batch["html"], batch["pattern"]):
            part = main_part(_Page(html).root)
            whole = _checksum(text_of(part))
            for number, slot in _matches(part, pattern):
                rows.append((host, number, _checksum("\n".join(map(text_of, slot.elements))), whole))
        yield pd.DataFrame(rows, columns=["host", "slot", "reads", "page"])


def _main_text(html: str, pattern: str | None, constant: list[int] | None) -> str:
    part, dropped = main_part(_Page(html).root), set()
    if constant:
        for number, slot in _matches(part, pattern):
            # An article's own titles and paragraphs stay, even if all pages have the same.
            if number in constant and (part.main < 2 or slot.label not in ("prose", "h1 ")):
                dropped.update(map(id, slot.elements))
    return text_of(part, dropped)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        html, pattern, constant = (batch.column(c).to_pylist() for c in ("html", "pattern", "constant"))
        texts = [_main_text(h or "", p, c) for h, p, c in zip(html, pattern, constant)]
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "text"])


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the path, in lower case; empty without one."""
    return F.lower(F.coalesce(F.regexp_extract(url, r"^.*?://([^/?#]*)", 1), F.lit("")))


def site_patterns(pages: DataFrame, different_pages: int = DIFFERENT_PAGES) -> DataFrame:
    """(host, pattern, constant): each host's tree and the numbers of its slots that are template, for ``pages`` (host, html)."""
    known = pages.where("length(html) > 0 and host != ''").select("host", "html")
    picked = stored(known.groupBy("host").agg(F.min(F.xxhash64("html")).alias("sample")), "samples")
    samples = known.join(picked, "host").where(F.xxhash64("html") == F.col("sample"))
    patterns = stored(samples.mapInPandas(_patterns, "host string, pattern string").groupBy("host").agg(F.min("pattern").alias("pattern")), "patterns")
    seen = known.join(patterns, "host").mapInPandas(_observe, "host string, slot int, reads long, page long")
    slots = seen.groupBy("host", "slot").agg(F.min("reads").alias("least"), F.max("reads").alias("most"), F.approx_count_distinct("page").alias("pages"))
    constant = slots.where(F.col("least") == F.col("most")).where(F.col("pages") >= different_pages)
    return stored(patterns.join(constant.groupBy("host").agg(F.collect_set("slot").alias("constant")), "host"), "templates")


def extract_main_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``pages`` with the page's main text as ``text`` in place of its html: blocks in page order, one a line.

    Character references are decoded and white space within a block becomes one
    space. A page without html, or with nothing but menus, has an empty text.
    Pages without a host, and hosts with few different pages, have no template
    to go by; there only tags, roles and classes tell what is not the text.
    Repeated pages count once when a template is learnt, and all are returned.
    """
    kept = [c for c in pages.columns if c not in (html, "text")]
    rows = pages.select(F.struct(*kept).alias("row"), host_of(F.col(url)).alias("host"), F.col(html).alias("html"))
    found = rows.join(site_patterns(rows), "host", "left").select("row", "html", "pattern", "constant")
    schema = StructType().add("row", rows.schema["row"].dataType).add("text", "string")
    return found.mapInArrow(_extract, schema).select("row.*", "text")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of the folder, with its length in code points."""
    pages = extract_main_text(read(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))

"""Main text of web pages by two passes of block rules.

A page is read as blocks of text. The first pass decides what it can: blocks in menus, footers,
forms, adverts and the like are out; of the others, long blocks with many stop words are in,
and blocks that are mostly links are out. The second pass gives headings the label of their section, and
each other block left, mostly short ones, the label of the nearest decided block, or keeps it if an article
begins or ends nearer. A block that is out for where it stands says nothing about its neighbours. An article
without any block that is in, such as a poem or one in a language without stop words here, keeps all that is not out.

An article inside a form or an element named like a sidebar may be the main text, in a wrapper around the
page, or a comment or teaser. It is kept if it has more text than all that was kept outside such elements.

Defined results: null and empty html, and pages without main text, give an empty text; repeated rows give
repeated results. Extra columns are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html import unescape
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sessionflow.llm.common import map_batches
from sessionflow.llm.stopwords import STOP_WORDS
from sessionflow.sources.tables import read_table

LONG_CHARS = 70
STOP_SHARE = 0.1
LINK_SHARE = 0.5

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*)>""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"\w+")
# Elements whose content is never text of the page.
SILENT = frozenset("script style noscript template svg math iframe object canvas audio video select textarea button title".split())
# Those of them that hold plain text up to their end tag, or to the end of the page. The others' start tag is passed over if no end tag follows.
RAW = frozenset("script style textarea title".split())
# A button that seems to hold one of these was never closed.
_BEYOND_BUTTON = re.compile(r"<(?:p|h[1-6]|article|section|button)\b", re.I)
# Those of them that a slash at the end of the tag closes.
DRAWN = frozenset("svg math".split())
# Elements that stay within a block.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that an end tag may leave open.
LOOSE = frozenset("p li dt dd tr td th thead tbody tfoot option".split())
ARTICLE = frozenset("article main".split())
BESIDE = frozenset("nav footer aside dialog menu head".split())
# Words in an element's class, id or role that mark it as no part of the main text.
BESIDE_NAMES = frozenset(
    """
    ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer disqus footer form gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager
    pagination popup promo promotion recommended related replies reply respond search share sharing sidebar signup skip social sponsor sponsored
    subscribe toolbar widget
    """.split()
)
MAIN_NAMES = frozenset("article content entry main post story".split())
# First words of class names that tell what a page has, not what the element is.
STATES = frozenset("has no with without".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# How surely an element is no part of the main text: a form may wrap the page, a name may be that of a layout.
FORM, NAMED, SURE = 1, 2, 3


class Place(NamedTuple):
    """``region`` numbers the article it stands in (0: none), ``wrappers`` counts the forms and named elements around."""

    tag: str = ""
    beside: int = 0
    region: int = 0
    wrappers: int = 0


@dataclass
class Block:
    """``label`` is in, out, or not decided."""

    text: str
    links: int
    place: Place
    label: bool | None = None


def _names(attributes: str) -> set[str]:
    """The words in an element's class, id and role."""
    names = (re.split(r"[^a-z]+", n) for found in _NAMES.findall(attributes) for n in "".join(found).lower().split())
    return {w for words in names if words[0] not in STATES for w in words}


def _inside(outer: Place, tag: str, names: set[str], regions: int) -> Place:
    """The place in an element. An article that begins there gets the number after ``regions``."""
    named = tag not in ARTICLE and tag != "body" and bool(names - {tag} & BESIDE_NAMES)
    if tag in BESIDE or tag == "header" and not outer.region:
        return outer._replace(tag=tag, beside=SURE)
    if named or tag == "form":
        return outer._replace(tag=tag, beside=max(outer.beside, NAMED if named else FORM), wrappers=outer.wrappers + 1)
    if tag == "main" or tag in ARTICLE and (names & MAIN_NAMES or not names & BESIDE_NAMES):
        begins = outer.beside < SURE
    else:
        begins = outer.beside < NAMED and (tag in ARTICLE and not outer.beside or bool(names & MAIN_NAMES))
    if begins and (outer.beside or not outer.region):
        return Place(tag, 0, regions + 1, 0 if tag == "main" else outer.wrappers)
    return outer._replace(tag=tag)


def blocks(html: str) -> list[Block]:
    out: list[Block] = []
    text: list[str] = []
    links = at = regions = anchor = 0
    stack = [Place()]
    # Tags end here; what follows is text. Without this each < would be looked at up to the end of the page.
    last = html.rfind(">") + 1
    # The next end tag of silent elements, kept so that the page is searched for it once; None if there is none.
    ends: dict[str, re.Match | None] = {}

    def close() -> None:
        nonlocal links
        if whole := " ".join(unescape("".join(text)).split()):
            out.append(Block(whole, links, stack[-1]))
        text.clear()
        links = 0

    def add(part: str) -> None:
        nonlocal links
        if part:
            text.append(part)
            links += len(part) if anchor else 0

    while m := _TAG.search(html, at, last):
        add(html[at : m.start()])
        at = m.end()
        if m[2] is None:
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                at = len(html)
            continue
        tag = m[2].lower()
        if tag == "a":
            anchor = not m[1]
        if tag in SILENT and not m[1] and not (tag in DRAWN and m[3].endswith("/")):
            if tag not in ends or ends[tag] and ends[tag].start() < at:
                ends[tag] = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at, last)
            end = ends[tag]
            if not end:
                at = len(html) if tag in RAW else at
            elif tag != "button" or not _BEYOND_BUTTON.search(html, at, end.start()):
                at = end.end()
        if tag in INLINE or tag in SILENT:
            continue
        close()
        if tag in EMPTY or tag in LOOSE:
            continue
        if m[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        stack.append(_inside(stack[-1], tag, _names(m[3]), regions))
        regions = max(regions, stack[-1].region)
    add(html[at:])
    close()
    return out


def _decide(b: Block) -> bool | None:
    if b.place.beside:
        return False
    if b.links > LINK_SHARE * len(b.text):
        return None if b.place.tag in HEADINGS else False
    if len(b.text) >= LONG_CHARS:
        words = _WORD.findall(b.text.lower())
        if sum(map(STOP_WORDS.__contains__, words)) >= STOP_SHARE * len(words):
            return True
    return None


def _head(run: list[Block]) -> None:
    """Label undecided headings by their sections: in if a block there is, out if all are out."""
    sections: dict[str, set[bool | None]] = {h: set() for h in HEADINGS}
    for b in reversed(run):
        tag = b.place.tag
        if tag in HEADINGS and b.label is None:
            b.label = True if True in sections[tag] else False if sections[tag] == {False} else None
        for h, labels in sections.items():
            if tag in HEADINGS and h >= tag:
                labels.clear()
            else:
                labels.add(b.label)


def _inherit(run: list[Block], edge: bool | None) -> None:
    """Label the undecided blocks of a run by the nearest decided one; ``edge`` is the label beyond both ends."""
    near = [(len(run) + 1, True)] * len(run)
    for order in (range(len(run)), range(len(run) - 1, -1, -1)):
        distance, label = (0, edge) if edge is not None else (len(run) + 1, False)
        for i in order:
            distance += 1
            if run[i].label is not None:
                distance, label = 0, run[i].label
            near[i] = min(near[i], (distance, not label))
    for b, (_, out) in zip(run, near):
        if b.label is None:
            b.label = not out


def main_text(html: str) -> str:
    found = blocks(html)
    for b in found:
        b.label = _decide(b)
    regions: dict[tuple[int, int], list[Block]] = {}
    for b in found:
        if not b.place.beside:  # blocks of one article, or of none, are neighbours
            regions.setdefault((b.place.wrappers, b.place.region), []).append(b)
    kept = 0
    for wrappers, same in groupby(sorted(regions), key=lambda r: r[0]):
        outside = kept
        for key in same:
            run = regions[key]
            _head(run)
            if key[1] and not any(b.label for b in run):
                for b in run:
                    b.label = b.label is None
            _inherit(run, True if key[1] else None)
            size = sum(len(b.text) for b in run if b.label)
            if wrappers and size <= outside:
                for b in run:
                    b.label = False
            else:
                kept += size
    return " ".join(b.text for b in found if b.label)


def _extracted(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = [main_text(h.as_py() or "") for h in batch["html"]]
    columns = [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
    return pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])


def extract(pages: DataFrame) -> DataFrame:
    """Per page: page_id, url, text, n_chars."""
    rows = pages.selectExpr("cast(page_id as long) as page_id", "url", "html")
    return map_batches(rows, _extracted, "page_id long, url string, text string, n_chars long")


def text_of_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract(read_table(spark, base_dir, "pages"))

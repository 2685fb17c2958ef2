"""The main text of web pages, without the parts that a site repeats around it.

Pages of a host are merged into a style tree: elements that lie under the same
markup are one node. A node matters as far as its pages differ there, in what it
says (content) and in how it is laid out (presentation), both measured by entropy.
Branches of low importance are taken out of every page of that host.

Some markup states its purpose, such as ``nav``, ``article`` or a class ``ad``. The
purpose weighs more than the entropies, so that comments go although no two are
equal, and articles stay although a site holds many copies. Where a site has too
few pages to tell, the purpose decides alone.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import small_side
from ..session import checkpoint
from ..sources.tables import read_table
from .url_filter import host_and_path

# Elements that never hold main text, and names in class, id and role that say so.
ASIDE_TAGS = frozenset("nav footer aside form head menu dialog template noscript button select object svg canvas audio video".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner menu nav navbar navigation breadcrumb breadcrumbs sidebar "
    "footer masthead cookie cookies consent notice notices alert popup modal newsletter subscribe signup login search share sharing "
    "social related comment comments disqus reply respond pagination pager toolbar contentinfo complementary".split()
)
MAIN_TAGS = frozenset(("article", "main"))
BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr html legend li main menu nav ol p pre search section summary table caption tbody thead tfoot tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# What lies inside these is no markup.
RAW_TAGS = {t: re.compile(rf"</{t}(?=[\s/>])|\Z", re.I) for t in ("script", "style", "textarea", "title", "iframe", "noframes", "xmp")}
# An opening tag ends these, if they are the innermost of their list.
CLOSED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "option": ("option",)}

# Presentation has a tenth of the entropy, content the rest.
CONTENT_SHARE = 0.9
# Weight of a stated purpose (0 or 1) in the importance; without one, the entropy is all.
PURPOSE_SHARE = 0.6
LEAST_IMPORTANCE = 0.5
# With fewer different surroundings, a node of a host is not judged.
LEAST_PAGES = 8

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*+(?:"|\Z)|=\s*'[^']*+(?:'|\Z)|[^>])*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?<![\w-])hidden(?![\w-])(?!\s*=\s*["']?false)|display\s*:\s*none""", re.I)
_BITS = (1 << 63) - 1


@dataclass
class Element:
    parent: int
    tag: str
    path: int  # stands for the markup of the element and all around it
    role: str  # aside, named (an aside by its names only), main, header or empty
    begin: int  # its first piece of text
    end: int = 0
    style: int = 0  # stands for its children's markup, repeats counted once
    last: int = 0


@dataclass
class Page:
    elements: list[Element] = field(default_factory=list)
    # Pieces of text: the element, the block, the decoded text.
    pieces: list[tuple[int, int, str]] = field(default_factory=list)
    # Sums over the pieces before each one: letters, letters in links, checksums.
    letters: list[int] = field(default_factory=lambda: [0])
    linked: list[int] = field(default_factory=lambda: [0])
    sums: list[int] = field(default_factory=lambda: [0])

    def size(self, e: Element) -> int:
        return self.letters[e.end] - self.letters[e.begin]

    def content(self, e: Element) -> int:
        return (self.sums[e.end] - self.sums[e.begin]) & _BITS


@lru_cache(maxsize=1 << 14)
def _markup(tag: str, attributes: str) -> tuple[int, str]:
    """A number for an element's tag and names, and its role. Long numbers in names, as a page's own, don't count."""
    found = [(k.lower(), a or b or c) for k, a, b, c in _NAMES.findall(attributes)]
    names = [re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", v).lower()) for _, v in found]
    flat = [n for part in names for n in part]
    role = ""
    if tag in ASIDE_TAGS or _HIDDEN.search(attributes):
        role = "aside"
    elif tag not in ("html", "body"):
        if not ASIDE_NAMES.isdisjoint(flat):
            role = "named"
        elif tag in MAIN_TAGS or ("role", "main") in found:
            role = "main"
        elif tag == "header" or "header" in flat:
            role = "header"
    return zlib.crc32(" ".join([tag, *(re.sub(r"\d{3,}", "", v) for _, v in found)]).encode("utf-8", "replace")), role


def parse(source: str) -> Page:
    """Elements and texts of a page, in page order. Missing end tags are put in as browsers do."""
    page = Page([Element(0, "", 1, "", 0)])
    elements, stack = page.elements, [0]
    block, in_link, at, size = 0, False, 0, len(source)
    while at < size:
        tag = _TAG.search(source, at)
        text = source[at : tag.start() if tag else size]
        if text:
            text = html.unescape(text) if "&" in text else text
            page.pieces.append((stack[-1], block, text))
            letters = 0 if text.isspace() else len(text)
            page.letters.append(page.letters[-1] + letters)
            page.linked.append(page.linked[-1] + letters * in_link)
            page.sums.append(page.sums[-1] + (zlib.crc32(text.encode("utf-8", "replace")) * 0x9E3779B97F4A7C15 if letters else 0))
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in RAW_TAGS and not tag[1]:
            at = RAW_TAGS[name].search(source, at).start()
            continue
        if name in ("br", "td", "th"):
            # A space of its own, which may not stand in the page.
            page.pieces.append((stack[-1], block, " "))
            for sums in (page.letters, page.linked, page.sums):
                sums.append(sums[-1])
            continue
        if name == "a":
            in_link = not tag[1]
            continue
        is_block = name in BLOCK_TAGS
        block += is_block
        if tag[1]:
            # An inline end tag closes nothing beyond its block.
            for k in range(len(stack) - 1, 0, -1):
                if elements[stack[k]].tag == name:
                    for e in stack[k:]:
                        elements[e].end = len(page.pieces)
                    del stack[k:]
                    break
                if not is_block and elements[stack[k]].tag in BLOCK_TAGS:
                    break
            continue
        number, role = _markup(name, tag[3])
        if name in VOID_TAGS or not (is_block or role in ("aside", "named")):
            continue
        if is_block:
            ended = next((k for k in range(len(stack) - 1, max(0, len(stack) - 5), -1) if elements[stack[k]].tag in ("p", *CLOSED_BY.get(name, ()))), 0)
            # Lists and tables inside an item keep it open.
            if ended and not any(elements[e].tag in ("ul", "ol", "dl", "table", "div") for e in stack[ended + 1 :]):
                for e in stack[ended:]:
                    elements[e].end = len(page.pieces)
                del stack[ended:]
        above = elements[stack[-1]]
        if above.last != number:
            above.style, above.last = zlib.crc32(b"%d" % number, above.style), number
        elements.append(Element(stack[-1], name, (above.path * 0x100000001B3 + number) & _BITS, role, len(page.pieces)))
        stack.append(len(elements) - 1)
    for e in stack:
        elements[e].end = len(page.pieces)
    return page


def purposes(page: Page) -> list[int | None]:
    """What the markup says of each element: 1 for main text, 0 for what stands around it, None for nothing."""
    elements, whole = page.elements, page.size(page.elements[0])
    # What holds most of the page in an article is a frame, whatever it is called.
    frames = set()
    for e in elements[1:]:
        k = e.parent if e.role == "main" and 2 * page.size(e) > whole else 0
        while k and k not in frames:
            frames.add(k)
            k = elements[k].parent
    found: list[int | None] = [None] * len(elements)
    inside = [False] * len(elements)
    for k, e in enumerate(elements[1:], 1):
        inside[k] = inside[e.parent] or e.role == "main"
        if k in frames and (e.role != "aside" or e.tag == "form"):
            found[k] = 1
        elif e.role in ("aside", "named") or e.role == "header" and not inside[k]:
            found[k] = 0
        elif e.role == "main":
            found[k] = 1
        elif e.tag in ("ul", "ol", "div") and not inside[k] and 10 * (page.linked[e.end] - page.linked[e.begin]) > 9 * page.size(e) > 0:
            # Outside an article, a list of links is a menu.
            found[k] = 0
    return found


def main_text(source: str, unimportant: set[int]) -> str:
    """The page's blocks of main text, one a line. ``unimportant`` holds the site's branches to leave out, by path."""
    page = parse(source)
    elements, purpose = page.elements, purposes(page)
    out, main = [False] * len(elements), [False] * len(elements)
    for k, e in enumerate(elements[1:], 1):
        out[k] = out[e.parent] or purpose[k] == 0 or purpose[k] is None and e.path in unimportant
        main[k] = not out[k] and (main[e.parent] or e.role == "main" and page.size(e) > 0)
    any_main = any(main)
    blocks: dict[int, list[str]] = {}
    for k, block, text in page.pieces:
        if not out[k] and (main[k] or not any_main):
            blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What each element adds to its host's style tree."""
    for batch in batches:
        rows = []
        for host, source in zip(batch.column(0).to_pylist(), batch.column(1)):
            page = parse(source.as_py())
            elements, purpose = page.elements, purposes(page)
            out = [False] * len(elements)
            for k, e in enumerate(elements[1:], 1):
                # A branch that is out is judged as a whole.
                if not out[e.parent] and page.size(e):
                    rows.append((host, e.path, purpose[k], page.content(elements[e.parent]), page.content(e), e.style))
                out[k] = out[e.parent] or purpose[k] == 0
        columns = zip(*rows) if rows else [()] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string(), *[pa.int64()] * 5])], names=_NODE)


_NODE = ["host", "path", "purpose", "around", "content", "style"]


def branch_importance(pages: DataFrame) -> DataFrame:
    """(host, path, importance) of the style tree's nodes, from 0 to 1.

    ``pages`` has host and html. Copies of a page, or of any part around a node, count once. Nodes
    with fewer than ``LEAST_PAGES`` surroundings are left out.
    """
    known = pages.where("host <> '' and html is not null").select("host", "html")
    nodes = known.mapInArrow(_nodes, "host string, path long, purpose long, around long, content long, style long").distinct()
    values = nodes.select("host", "path", "purpose", F.explode(F.create_map(F.lit("content"), "content", F.lit("style"), "style")).alias("kind", "value"))
    counts = values.groupBy("host", "path", "kind", "value").agg(F.count("*").alias("n"), F.avg("purpose").alias("purpose"))
    # The entropy of counts n with sum m is log m - sum(n log n) / m; relative to log m it lies between 0 and 1.
    m, spread = F.sum("n"), F.sum(F.col("n") * F.log("n"))
    entropy = counts.groupBy("host", "path", "kind").agg(m.alias("m"), (1 - spread / m / F.log(m)).alias("entropy"), F.avg("purpose").alias("purpose"))
    share = F.when(F.col("kind") == "content", CONTENT_SHARE).otherwise(1 - CONTENT_SHARE)
    each = entropy.where(f"m >= {LEAST_PAGES}").groupBy("host", "path").agg(F.sum(share * F.col("entropy")).alias("entropy"), F.avg("purpose").alias("purpose"))
    importance = F.coalesce(PURPOSE_SHARE * F.col("purpose") + (1 - PURPOSE_SHARE) * F.col("entropy"), "entropy")
    return each.select("host", "path", importance.alias("importance"))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(h.as_py() or "", set(r.as_py() or ())) for h, r in zip(batch.column(2), batch.column(3))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html).

    ``text`` holds the blocks of the main text in page order, one a line, with character references
    decoded and white space turned into single spaces. It is empty for NULL and empty html and for
    pages without main text. Pages without a host are judged by their own markup only.
    """
    host, _ = host_and_path()
    kind = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"), host.alias("host"))
    branches = checkpoint(branch_importance(rows).where(f"importance < {LEAST_IMPORTANCE}").select("host", "path"))
    # A list is as long as the markup that its site repeats, however many pages the site has.
    known = small_side(branches.groupBy("host").agg(F.collect_list("path").alias("unimportant")), bound=branches)
    joined = rows.join(known, "host", "left").select("page_id", "url", "html", "unimportant")
    return joined.mapInArrow(_texts, f"page_id {kind}, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page and its length in characters."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

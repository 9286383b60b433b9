"""Main text of web pages, with whatever a site repeats on its pages removed.

Every element of a page has a hash of its markup and text. Elements whose hash recurs on many pages of
one host belong to the site, not to the page, and go with all they hold; the main part is chosen from what
remains. In an article only groups of blocks can go that way: a paragraph that articles share is still part of each. What pages of any site mark as
navigation, notices, adverts, forms or comments goes too, also on hosts with few pages.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import components, read, save
from tessera.operators.joins import lookup_join

LEAST_PAGES = 3  # an element on fewer pages of a host never belongs to its template
LEAST_SHARE = 0.2  # single items, such as a heading or a table's cell, must also be on this share of the host's pages
LABEL = 40  # characters; a group of texts no longer than this is a menu or the like
#: Kinds of elements by what it takes to tell that they are the site's; the two lowest bits of their hash.
ITEM, PROSE, MENU = 0, 1, 2
LEAST_TEXT = 1  # characters; elements without text don't matter
DRAWS, BAND = 24, 4  # pieces in a page's sketch, and how many in a row must agree for two pages to be compared
ALIKE = 0.8  # pages that share so much of their text are copies of one
SEEDS = np.random.default_rng(0).integers(1 << 63, size=(DRAWS, 1), dtype=np.uint64)

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
SPACES = re.compile(r"\s+")
#: Elements whose content is not text, or is text of the page's furniture.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "math"}
FURNITURE = {"head", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "object", "canvas", "audio", "video"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "br", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol",
    "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
#: What a template can add inside an article.
GROUPS = {"div", "section", "ul", "ol", "dl", "table", "figure", "details", "center", "address", "fieldset"}
UNITS = GROUPS | {"p", "pre", "blockquote"}  # what stands for itself; other elements are items, which pages also share by chance
#: Words in class, id and role attributes that name furniture.
NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent cookie "
    "cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted "
    "related replies respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ENDS_ITSELF = {"p": BLOCKS - {"br"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
ENDING = set().union(*ENDS_ITSELF.values())  # start tags that can close an open element
#: Elements that hold a page's own text, whatever their names say.
WHOLE = {"html", "body", "main", "article"}


class Element:
    """An element: its tag, whether it is furniture or in an article, and its content in page order."""

    __slots__ = ("tag", "drop", "article", "content", "hash", "size", "own", "longest", "texts")

    def __init__(self, tag: str, drop: bool = False, article: bool = False):
        self.tag, self.drop, self.article, self.content = tag, drop, article or tag == "article", []


def parse(page: str) -> Element:
    """The page's elements. Unclosed and crossed tags are closed where a browser would close most of them."""
    root = Element("html")
    stack, at = [root], 0
    ends = [0]  # for each open element, the innermost one up to it that a start tag can close or not pass
    count = defaultdict(int)  # open elements by tag

    def close(depth: int) -> None:
        while len(stack) > depth:
            count[stack.pop().tag] -= 1
            ends.pop()

    while found := TAG.search(page, at):
        if found.start() > at:
            stack[-1].content.append(html.unescape(page[at : found.start()]))
        at = found.end()
        if not (tag := (found[2] or "").lower()):
            continue
        if found[1]:
            if count[tag]:
                depth = len(stack) - 1
                while stack[depth].tag != tag:
                    depth -= 1
                close(depth)
            continue
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at) if not found[3].endswith("/") else None
            at = end.end() if end else at if found[3].endswith("/") else len(page)
            continue
        depth = ends[-1] if tag in ENDING else 0
        while depth:
            if tag in ENDS_ITSELF.get(stack[depth].tag, ()):
                close(depth)
                break
            depth = 0 if stack[depth].tag in BLOCKS else ends[depth - 1]
        marks = MARKS.findall(found[3]) if found[3] else ()
        named = {w for m in marks for w in re.split(r"[^a-z]+", "".join(m).lower())}
        drop = tag in FURNITURE or not NAMES.isdisjoint(named) or bool(found[3] and HIDDEN.search(found[3]))
        element = Element(tag, drop and tag not in WHOLE, stack[-1].article)
        stack[-1].content.append(element)
        if tag not in VOID and not found[3].endswith("/"):
            ends.append(len(stack) if tag in BLOCKS or tag in ENDS_ITSELF else ends[-1])
            stack.append(element)
            count[tag] += 1
    if at < len(page):
        stack[-1].content.append(html.unescape(page[at:]))
    return root


def main_part(root: Element) -> Element:
    """The page's articles if it has any, else its main element, else all of it."""
    for tag in ("article", "main"):
        found, open_ = [], [root]
        while open_:
            element = open_.pop()
            if element.tag == tag:
                found.append(element)
            elif not element.drop:
                open_ += [part for part in reversed(element.content) if isinstance(part, Element)]
        if found:
            whole = Element("main")
            whole.content = found
            return whole
    return root


def kept(root: Element) -> list[Element]:
    """The elements that aren't dropped, in page order."""
    found, open_ = [], [root]
    while open_:
        found.append(element := open_.pop())
        open_ += [part for part in reversed(element.content) if isinstance(part, Element) and not part.drop]
    return found


def measured(root: Element) -> list[Element]:
    """The elements that aren't furniture, in page order, each with the hash and text length of its subtree.

    The lowest bits of a hash are the element's kind. ``own`` is true for what holds all articles of the
    page (or its main element, if it has none), which is never the site's.
    """
    found = kept(root)
    main = "article" if any(element.tag == "article" for element in found) else "main"
    for element in reversed(found):  # inner elements come before those that hold them
        made, size, own = xxhash.xxh64(element.tag), 0, element.tag == main
        longest = texts = 0
        for part in element.content:
            if isinstance(part, str):
                made.update(text := " ".join(part.split()).encode("utf-8", "replace"))
                size += len(text)
                longest, texts = max(longest, len(text)), texts + bool(text)
            elif not part.drop:
                made.update(part.hash.to_bytes(8, "little"))
                size += part.size
                own += part.own
                longest, texts = max(longest, part.longest), texts + part.texts
        element.longest, element.texts = longest, texts
        menu = element.tag in GROUPS - {"table", "figure"} and not element.article and texts > 1 and longest <= LABEL
        element.hash, element.size = made.intdigest() & ~3 | (MENU if menu else PROSE if element.tag in UNITS else ITEM), size
        element.own = own
    most = root.own
    for element in found:
        element.own = element.tag in WHOLE or 0 < most == element.own
    return found


def removable(element: Element) -> bool:
    """Whether a template can have added the element: never what holds the page's own text, and only groups in articles."""
    return element.size >= LEAST_TEXT and not element.own and (not element.article or element.tag in GROUPS)


def sketch(elements: list[Element]) -> np.ndarray:
    """DRAWS pieces of the elements' text. Two sketches agree in about the share of text that both pages have."""
    sizes = {xxhash.xxh64_intdigest(text): len(text) for e in elements for part in e.content if isinstance(part, str) and (text := " ".join(part.split()))}
    if not sizes:
        return np.zeros(0, np.int64)
    pieces = np.fromiter(sizes, np.uint64, len(sizes))
    mixed = (pieces ^ SEEDS) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    # The least of exponential draws falls on a piece as often as its length says.
    waits = -np.log(((mixed >> np.uint64(11)) + 0.5) / 2.0**53) / np.fromiter(sizes.values(), float, len(sizes))
    return pieces[waits.argmin(1)].view(np.int64)


def written(root: Element) -> str:
    """Text of all that isn't dropped, with a NUL at either end of a block."""
    out, open_ = [], [root]
    while open_:
        part = open_.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.drop:
            if part.tag in BLOCKS:
                out.append("\0")
                open_.append("\0")
            open_ += reversed(part.content)
    return "".join(out)


def page_text(page: str | None, site: set[int] = frozenset()) -> str:
    """Text of the page's blocks without furniture and without the elements whose hash is in ``site``."""
    root = parse((page or "").replace("\0", ""))
    for element in measured(root) if site else ():
        element.drop = element.hash in site and removable(element)
    blocks = (SPACES.sub(" ", block).strip() for block in written(main_part(root)).split("\0"))
    return "\n\n".join(block for block in blocks if block)


def host_of(url) -> F.Column:
    """The address's host in lower case, without a leading www; empty if it has none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/:?#]+)", 1), F.lit(""))


def page_elements(pages: DataFrame) -> DataFrame:
    """(page, host, twin, sketch, marks) for each page of ``pages`` (page, host, html): its removable elements' hashes.

    Pages of a host with the same sketch of their main part have the same ``twin``.
    """

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            twins, sketches, found = [], [], []
            for host, page in zip(batch.column("host"), batch.column("html")):
                elements = measured(root := parse(page.as_py().replace("\0", "")))
                sketches.append(drawn := sketch(kept(main_part(root))))
                twins.append(xxhash.xxh64_intdigest(host.as_py().encode() + b"\0" + drawn.tobytes()))
                found.append(np.array([*{e.hash for e in elements if removable(e)}], np.uint64).view(np.int64))
            lists = pa.list_(pa.int64())
            new = [pa.array(np.array(twins, np.uint64).view(np.int64)), pa.array(sketches, lists), pa.array(found, lists)]
            yield pa.RecordBatch.from_arrays([batch.column("page"), batch.column("host"), *new], ["page", "host", "twin", "sketch", "marks"])

    return pages.where("html IS NOT NULL").select("page", "host", "html").mapInArrow(marks, "page bigint, host string, twin bigint, sketch array<bigint>, marks array<bigint>")


def copies(pages: DataFrame) -> DataFrame:
    """(node, component): twins whose main parts are nearly the same, with the smallest of their group."""
    bands = [F.xxhash64("host", F.lit(i), F.slice("sketch", i + 1, BAND)) for i in range(0, DRAWS, BAND)]
    bands = pages.where(F.size("sketch") > 0).select("twin", "sketch", F.explode(F.array(*bands)).alias("band"))
    firsts = bands.groupBy("band").agg(F.min("twin").alias("first"), F.max("twin").alias("last"), F.min_by("sketch", "twin").alias("other"))
    pairs = lookup_join(bands, save(firsts.where("first < last").drop("last"), "page_bands"), "band", "inner").where("twin <> first")
    same = F.size(F.filter(F.zip_with("sketch", "other", lambda a, b: a == b), lambda equal: equal))
    return components(pairs.where(same >= ALIKE * DRAWS).select("twin", "first"))


def site_elements(pages: DataFrame, least_pages: int = LEAST_PAGES, least_share: float = LEAST_SHARE) -> DataFrame:
    """(host, mark): elements that recur on so many pages of a host that they belong to the site.

    A menu needs ``least_pages``, as a small section of a site can have its own. Pages also quote each other
    and share tables, so for other units that number grows with the host, as the square root of its pages.
    Items must be on a share of all pages.

    ``pages`` is what ``page_elements`` returns, saved. Pages whose main parts are nearly the same count once, so that
    an article with several addresses doesn't become part of the site.
    """
    each = pages.select("host", "twin", F.explode("marks").alias("mark")).distinct()
    often = save(each.groupBy("host", "mark").count().where(F.col("count") >= least_pages).drop("count"), "frequent_elements")
    each = save(lookup_join(each, often, ["host", "mark"], "inner"), "shared_elements")
    # Only pages that have such elements need to be told apart.
    groups = copies(pages.join(each.select("twin").distinct(), "twin", "left_semi").dropDuplicates(["twin"]))

    def apart(rows: DataFrame, *by: str) -> DataFrame:
        joined = lookup_join(rows, groups.withColumnRenamed("node", "twin"), "twin")
        return joined.select(*by, F.coalesce("component", "twin").alias("one")).distinct().groupBy(*by).count()

    totals = apart(pages.select("host", "twin").distinct(), "host").withColumnRenamed("count", "pages")
    counts = apart(each, "host", "mark").where(F.col("count") >= least_pages)
    kind = F.col("mark").bitwiseAND(F.lit(3))
    least = F.when(kind == MENU, F.lit(0.0)).when(kind == PROSE, F.sqrt("pages")).otherwise(least_share * F.col("pages"))
    return counts.join(totals, "host").where(F.col("count") >= least).select("host", "mark")


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url, text (blocks joined by an empty line) and n_chars.

    A NULL or empty page, or one that is all furniture, has an empty text. Pages without a host share one.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    rows = rows.withColumn("host", host_of(F.col("url"))).withColumn("page", F.when(F.col("html").isNotNull(), F.xxhash64("host", "html")))
    found = save(page_elements(rows), "page_elements")
    site = save(site_elements(found), "site_elements")
    # Each page gets only those elements of its site that it has itself, however many the site has.
    of_page = lookup_join(found.select("page", "host", F.explode("marks").alias("mark")), site, ["host", "mark"], "inner")
    sites = save(of_page.groupBy("page").agg(F.collect_set("mark").alias("site")), "sites")

    def text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [page_text(page.as_py(), {m & (1 << 64) - 1 for m in site.as_py() or ()}) for page, site in zip(batch.column("html"), batch.column("site"))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    kind = dict(rows.dtypes)["id"]
    made = lookup_join(rows, sites, "page").mapInArrow(text, f"id {kind}, url string, text string")
    return made.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("bigint").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the pages table."""
    return extract_text(read(spark, data_dir, "pages"))

"""Main text of web pages by agreement among the pages of a host.

Each page scores its containers and names the one that holds its article, as a
path of tags and classes without numbers, kept as a hash.  The votes of all pages of a host
elect one path, and every page is extracted again with the path of its host.  A
page without that path, or without a host, uses its own best container.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.common import stored

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>\"']*+(?:(?:\"[^\"]*+\"|'[^']*+')[^>\"']*+)*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>", re.S)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
#: elements whose content is not markup, up to their own end tag
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "annotation", "annotation-xml", "object"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
             "footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol option p pre section summary table tbody td "
             "tfoot th thead tr ul".split())
CONTAINERS = {"article", "body", "center", "div", "main", "section", "td"}
#: elements that an implied end tag never crosses
BOUNDARIES = CONTAINERS | {"dl", "ol", "table", "ul"}
#: open elements that a start tag ends; any other block ends a paragraph
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
UNWANTED_TAGS = {"aside", "button", "dialog", "footer", "menu", "nav", "select"}
#: names of places around an article; a wrapper of the whole page may bear them too
SIDE_PLACES = set("banner breadcrumb breadcrumbs complementary contentinfo footer masthead menu menus nav navbar navigation "
                  "pager pagination promo promos promotion sidebar toolbar widget widgets".split())
#: names of texts beside an article, which can be longer than the article
SIDE_TEXTS = set("ad ads adsbygoogle advert advertisement advertising adverts alert alerts comment comments consent cookie cookies "
                 "disqus modal newsletter notice notices popup recommended related replies respond share sharing social sponsor "
                 "sponsored sponsors subscribe subscription".split())
#: words that join a side part's name without changing what it is: related-posts, share-buttons, main-nav
FILLERS = set("area articles bar block bottom box button buttons container content count footer form global group header horizontal "
              "icon icons info inner item items left links list main media message mobile networks outer overlay page panel "
              "policy posts primary region right row secondary section signup site slot social stories thread top unit vertical "
              "warning wrap wrapper".split())
#: elements that bear generated ids, such as a heading's own words
NAMED_BY_TEXT = {"h1", "h2", "h3", "h4", "h5", "h6", "p", "section", "li", "dt", "dd", "tr", "td", "th", "figure", "a", "span"}
#: names that tell what an element has or lacks, not what it is: has-sidebar, page-with-menu, no-comments
TRAITS = re.compile(r"(?<!\S)(?:\S*[_-])?(?:has|no|with|without)[_-]\S*", re.I)


@dataclass
class Element:
    """An element of a page with the wanted text inside it."""

    tag: str
    path: str
    parent: Element | None
    unwanted: bool
    side: str = ""  # "place" or "text" when its name or tag suggests a part beside the article
    chars: int = 0  # outside of links
    headings: int = 0
    articles: int = 0  # outermost article and main elements
    children: list[Element] = field(default_factory=list)


@dataclass
class Block:
    """Text up to the next block element: pieces with the elements that hold them."""

    element: Element
    pieces: list[tuple[Element, str]]

    def text(self) -> str:
        return " ".join(unescape("".join(x for e, x in self.pieces if not e.unwanted)).split())


@lru_cache(10_000)
def _side(name: str) -> str:
    """What kind of side part a class, id or role names, if any.

    One of its names has to consist of words for side parts and fillers alone:
    related-posts is such a part, related-work is not.
    """
    found = ""
    for one in TRAITS.sub("", name).split():
        words = set(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", one).lower()))
        if one in ("header", "site-header", "page-header"):
            found = found or "place"
        elif words <= SIDE_TEXTS | SIDE_PLACES | FILLERS:
            if words & SIDE_TEXTS:
                return "text"
            found = "place" if words & SIDE_PLACES else found
    return found


def _open(tag: str, attributes: str, parent: Element) -> Element:
    names = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(attributes)} if attributes else {}
    unwanted = parent.unwanted or tag in UNWANTED_TAGS
    side = ""
    if not unwanted and tag not in ("body", "html"):
        judged = [v for k, v in names.items() if k != "id" or tag not in NAMED_BY_TEXT]
        side = max(map(_side, judged), default="") or ("place" if tag == "form" else "")
        if tag == "header":  # the page's own header; an article's header holds its title
            above = parent
            while above.parent and above.tag not in ("article", "main"):
                above = above.parent
            unwanted = above.parent is None
    path = parent.path
    if tag in CONTAINERS and tag != "body":
        first = (names.get("class") or "").split()[:1]
        step = ".".join([tag, *(re.sub(r"\d+", "#", x) for x in first)])
        path = xxhash.xxh3_128_hexdigest(f"{path}/{step}")  # of one length at any depth
    return Element(tag, path, parent, unwanted, side)


def _weigh(elements: list[Element], blocks: list[Block]) -> None:
    """Sum up the wanted text inside each element; ``elements`` has parents before children."""
    for e in elements:
        e.chars = e.headings = e.articles = 0
    for block in blocks:
        if text := block.text():
            linked = sum(len(x) for e, x in block.pieces if e.tag == "a" and not e.unwanted)
            block.element.chars += max(0, len(text) - linked)
            block.element.headings += block.element.tag == "h1"
    for e in reversed(elements):
        if e.tag in ("article", "main") and not e.side and e.chars:
            e.articles = 1
        if e.parent:
            e.parent.chars += e.chars
            e.parent.headings += e.headings
            e.parent.articles += e.articles


def _holds_article(e: Element, page: Element) -> bool:
    """Whether an element named like a side part holds the page's article all the same."""
    if e.articles != page.articles:
        return False
    if page.articles == 1:
        return True
    return 2 * e.chars > page.chars and (e.side == "place" or page.articles > 0 or e.headings == page.headings > 0)


def read_page(html: str) -> tuple[Element, list[tuple[Element, str]]]:
    """The root element, and the wanted blocks of text in page order with the element that holds each."""
    root = here = Element("", "", None, False)
    elements, blocks = [root], []
    pending: list[tuple[Element, str]] = []
    at = 0

    def flush() -> None:
        if pending:
            blocks.append(Block(here, pending.copy()))
            pending.clear()

    while at < len(html):
        found = TOKEN.search(html, at)
        text = html[at:found.start() if found else len(html)]
        if text and not here.unwanted:
            pending.append((here, text))
        if not found:
            break
        at = found.end()
        end, tag, attributes = found.group(1, 2, 3) if found.group(2) else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            flush()
        elif tag == "br":
            pending.append((here, " "))
        if end:
            above = here
            while above.parent and above.tag != tag:
                above = above.parent
            if above.parent:
                here = above.parent
        elif tag in RAW:
            close = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = close.end() if close else len(html)
        elif tag not in VOID and not attributes.endswith("/"):
            if tag in BLOCKS:
                above, ends = here, ENDS.get(tag, {"p"})
                while above.parent and above.tag not in BOUNDARIES | ends:
                    above = above.parent
                if above.parent and above.tag in ends:
                    here = above.parent
            here = _open(tag, attributes, here)
            here.parent.children.append(here)
            elements.append(here)
    flush()
    _weigh(elements, blocks)
    if any(e.side for e in elements):
        for e in elements[1:]:
            own = e.side and e.tag not in ("article", "main") and not _holds_article(e, root)
            e.unwanted = bool(e.unwanted or e.parent.unwanted or own)
        _weigh(elements, blocks)
    return root, [(b.element, text) for b in blocks if (text := b.text())]


def best_container(root: Element) -> Element:
    """The page's only article or main element, or else the smallest container of nearly all wanted text.

    Parts of an article that lie side by side stay together.  An article
    element has to hold most of the text, and no heading may stand outside.
    """
    best = here = root
    while root.chars:
        inner = [c for c in here.children if not c.unwanted and c.headings == root.headings]
        one = [c for c in inner if root.articles == c.articles == 1 and 2 * c.chars > root.chars]
        # measured against the whole page, so that levels don't add up their losses
        here = next(iter(one or [c for c in inner if 10 * c.chars >= 9 * root.chars]), None)
        if here is None:
            break
        if here.tag in CONTAINERS and (10 * here.chars >= 9 * root.chars or here.tag in ("article", "main")):
            best = here
        if here.tag in ("article", "main"):
            break
    return best


def extract(html: str, path: str | None = None) -> str:
    """The text inside the elements at ``path``, or inside the page's own best container without any."""
    root, blocks = read_page(html)

    def inside(wanted) -> list[str]:
        out = []
        for element, text in blocks:
            above: Element | None = element
            while above and not wanted(above):
                above = above.parent
            if above:
                out.append(text)
        return out

    found = inside(lambda e: e.path == path) if path is not None else []
    if not found:
        own = best_container(root)
        found = inside(lambda e: e is own)
    return "\n\n".join(found)


def host_paths(pages: DataFrame) -> DataFrame:
    """``host, path``: the container path with the most text behind it among all pages of each host."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hosts, htmls in (b.columns for b in batches):
            best = [best_container(read_page(x)[0]) for x in htmls.to_pylist()]
            yield pa.record_batch({"host": hosts, "path": pa.array([b.path for b in best], pa.string()),
                                   "chars": pa.array([b.chars for b in best], pa.int64())})

    votes = pages.where(F.col("host").isNotNull() & F.col("html").isNotNull()).select("host", "html").mapInArrow(
        run, "host string, path string, chars long").where("chars > 0").groupBy("host", "path").agg(F.sum("chars").alias("chars"))
    rank = F.row_number().over(Window.partitionBy("host").orderBy(F.desc("chars"), "path"))
    return votes.withColumn("rank", rank).where("rank = 1").select("host", "path")


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text``, one row per row of ``pages``.

    Blocks are trimmed, their white space is single spaces, and an empty line
    stands between them.  A null or empty html, or one without an article,
    gives an empty text.  Repeated rows stay repeated.
    """
    host = F.lower(F.regexp_extract("url", r"^\s*[a-zA-Z][^:/]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.when(host != "", host).alias("host"))
    # stored first, so that a short list of hosts is known to be short and the pages need no shuffle
    paths = stored(host_paths(pages), "host_paths")

    @F.arrow_udf("string")
    def text(htmls: pa.Array, own: pa.Array) -> pa.Array:
        return pa.array([extract(h or "", p) for h, p in zip(htmls.to_pylist(), own.to_pylist())], pa.string())

    return pages.join(paths, "host", "left").select("page_id", "url", text("html", "path").alias("text"))

"""Main text of web pages, with each site's template found by counting element subtrees.

Every element's subtree has a hash.  A subtree that recurs on pages of one host
with many different texts belongs to the site's template and is deleted, as are elements whose name,
role or class says that they are no part of an article.  The text of what is
left of the article, or of the body where no article is marked, is the result.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strataflow.llm.storage import saved
from strataflow.llm.url_rules import with_url_parts

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S
)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
NAMING = frozenset(("class", "id", "role"))

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements whose content is not markup and not text to read.
HIDDEN = frozenset("script style noscript template textarea title svg iframe object".split())

#: Elements that are never part of an article's text.
OUTSIDE = frozenset("head nav footer aside form button select dialog menu".split())

#: Words in a class, id or role that mark navigation, notices, adverts, sidebars and comments.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo"
    " cookie cookies footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination popup promo promotion related"
    " search share sharing sidebar signup skip social sponsor sponsored subscribe widget".split()
)

#: Words that say which part of such an element a name means, as in comment-list.
PART_NAMES = frozenset(
    "area articles author bar block body box button buttons column container content entry footer form header heading inner item items"
    " link links list main meta module panel posts row section site stories text thread title top wrap wrapper".split()
)

#: Elements that stand in a line of text; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)

#: Blocks that hold running text; inside a marked article they are never taken for template.
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split()) | INLINE

#: A start tag of the first kind ends an open element of the second kind, up to the nearest element of the third.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
ARTICLES = ("article", "main")


def names_outside(names: str, in_article: bool) -> bool:
    """Whether class, id and role mark an element that is no part of an article.

    One telling word is enough around an article.  Within one, and for an
    article itself, all words of a name must tell or mean a part, since
    ``related-work`` can head a chapter where ``related-links`` cannot.
    """
    for name in names.split():
        words = {w for w in re.split(r"[^a-z]+", name) if w}
        if not OUTSIDE_NAMES.isdisjoint(words) and (not in_article or words <= OUTSIDE_NAMES | PART_NAMES):
            return True
    return False


class Element:
    """An element with its children and texts in order; ``parts`` feeds the subtree's hash."""

    __slots__ = ("name", "content", "parts", "outside", "in_article", "digest")

    def __init__(self, name: str, names: str, parent: Element | None):
        self.name = name
        self.content: list[str | Element] = []
        self.parts = [f"<{name} {names}>".encode()]
        inside = parent is not None and parent.in_article
        self.in_article = inside or name in ARTICLES
        named = bool(names) and name not in ("html", "body") and names_outside(names, self.in_article)
        self.outside = named or name in OUTSIDE or (name == "header" and not inside)
        self.digest = 0

    def close(self, parent: Element | None) -> None:
        """Fix the hash and hand it to the parent, so the whole page is hashed in one pass."""
        raw = xxhash.xxh64_digest(b"".join(self.parts))
        self.digest = int.from_bytes(raw, "little", signed=True)
        self.parts = []
        if parent is not None:
            parent.parts.append(raw)


def parse(page: str) -> Element:
    """The tree of a page; unknown, misplaced and missing tags are borne as browsers bear them."""
    root = Element("html", "", None)
    stack, at, hidden = [root], 0, None

    def close_down_to(depth: int) -> None:
        while len(stack) > depth:
            stack.pop().close(stack[-1] if stack else None)

    def close_nearest(names, limits) -> None:
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].name in names:
                return close_down_to(depth)
            if stack[depth].name in limits:
                return None

    def read(text: str) -> None:
        if text and hidden is None:
            text = html.unescape(text)
            stack[-1].content.append(text)
            stack[-1].parts.append(" ".join(text.split()).encode("utf-8", "surrogatepass"))

    while match := MARKUP.search(page, at):
        read(page[at : match.start()])
        at = match.end()
        if not match[2]:
            continue
        name = match[2].lower()
        if match[1]:
            close_nearest({name}, {"article", "main"} - {name} if name in INLINE or name == "p" else ())
            continue
        if name in ("html", "body"):
            continue
        if name in HIDDEN:
            if not match[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        if name not in INLINE and name not in VOID:
            close_nearest({"p"}, {"article", "main", "div", "section", "td", "th", "li", "table", "button"})
        if name in IMPLIED_ENDS:
            close_nearest(*IMPLIED_ENDS[name])
        attributes = ATTRIBUTE.findall(match[3]) if match[3] else ()
        names = " ".join(a or b or c for attribute, a, b, c in attributes if attribute.lower() in NAMING).lower()
        element = Element(name, names, stack[-1])
        stack[-1].content.append(element)
        if name in VOID:
            element.close(stack[-1])
        else:
            stack.append(element)
    read(page[at:])
    close_down_to(0)
    return root


def _walk(root: Element):
    """All elements in page order, without recursion, so that deep nesting is no limit."""
    waiting = [root]
    while waiting:
        element = waiting.pop()
        yield element
        waiting += [c for c in reversed(element.content) if isinstance(c, Element)]


def _may_be_template(element: Element) -> bool:
    """All but the page, the article itself and an article's running text, which sites may repeat with good reason."""
    fixed = element.name in VOID or element.name == "html" or element.name in ARTICLES
    return not fixed and not (element.in_article and element.name in TEXT_BLOCKS)


def template_candidates(root: Element) -> set[int]:
    """Hashes of the page's subtrees that may be template."""
    return {e.digest for e in _walk(root) if _may_be_template(e)}


def main_text(root: Element, template: frozenset[int] = frozenset()) -> str:
    """The article's blocks joined by spaces, without template and outside elements.

    The article is what ``article`` elements hold, or all of ``main`` where more of its text stands outside of them.
    """

    def dropped(element: Element) -> bool:
        return element.outside or (element.digest in template and _may_be_template(element))

    articles, mains = (_outermost(root, name, dropped) for name in ARTICLES)
    text = _text_of(articles, dropped)
    if mains:
        whole = _text_of(mains, dropped)
        beside = _text_of(mains, lambda element: dropped(element) or element.name == "article") if text else whole
        if len(beside) > len(text):
            return whole
    return text if articles or mains else _text_of([root], dropped)


def _text_of(tops: list[Element], dropped) -> str:
    """The text of elements in order, each block apart from the next by a space."""
    pieces: list[str] = []
    for top in tops:
        waiting: list[str | Element] = [top]
        while waiting:
            part = waiting.pop()
            if isinstance(part, str):
                pieces.append(part)
            elif part is top or not dropped(part):
                edge = [] if part.name in INLINE else [" "]
                waiting += [*edge, *reversed(part.content), *edge]
    return " ".join("".join(pieces).split())


def _outermost(root: Element, name: str, dropped) -> list[Element]:
    """Elements of this name that stand in no other and in nothing dropped."""
    found, waiting = [], [root]
    while waiting:
        element = waiting.pop()
        if element is not root and dropped(element):
            continue
        if element.name == name:
            found.append(element)
        else:
            waiting += [c for c in reversed(element.content) if isinstance(c, Element)]
    return found


def page_subtrees(pages: DataFrame) -> DataFrame:
    """(host, page, content, subtrees) of each host's different pages, from host and html.

    ``page`` is a hash of the html, ``content`` one of the main text with no
    template known, which copies of a page share, ``subtrees`` what may be template.
    """

    @F.arrow_udf("struct<content: bigint, subtrees: array<bigint>>")
    def read(pages: pa.Array) -> pa.Array:
        contents, subtrees = [], []
        for page in pages:
            root = parse(page.as_py() or "")
            text = main_text(root).encode("utf-8", "surrogatepass")
            contents.append(int.from_bytes(xxhash.xxh64_digest(text), "little", signed=True))
            subtrees.append(sorted(template_candidates(root)))
        return pa.StructArray.from_arrays([pa.array(contents, pa.int64()), pa.array(subtrees, pa.list_(pa.int64()))], ["content", "subtrees"])

    found = pages.select("host", F.xxhash64("html").alias("page"), read("html").alias("read"))
    return found.select("host", "page", "read.*").dropDuplicates(["host", "page"])


def page_templates(subtrees: DataFrame, least_pages: int) -> DataFrame:
    """(host, page, template): which of a page's own subtrees stand beside ``least_pages`` different contents of its host."""
    each = subtrees.select("host", "page", "content", F.explode("subtrees").alias("subtree"))
    counts = each.groupBy("host", "subtree").agg(F.count_distinct("content").alias("contents"))
    templates = counts.where(F.col("contents") >= least_pages).select("host", "subtree")
    return each.join(templates, ["host", "subtree"]).groupBy("host", "page").agg(F.collect_set("subtree").alias("template"))


def extract_text(pages: DataFrame, least_pages: int = 10) -> DataFrame:
    """Return (page_id, url, text, n_chars) for every page: its main text, from the whole html.

    A subtree on pages of a host with at least ``least_pages`` different texts
    is template, however many pages the host has; copies of one page count
    once.  Character references are decoded, white space inside a block becomes
    one space, blocks are joined by one space in page order.  A null or empty
    html, or a page with nothing but template, gives an empty text.  Repeated
    rows stay; other columns are not read.
    """
    parts = with_url_parts(pages.select("page_id", "url", "html")).drop("path").withColumn("page", F.xxhash64("html"))
    templates = page_templates(saved(page_subtrees(parts), "page_subtrees"), least_pages)

    @F.arrow_udf("string")
    def text(pages: pa.Array, template: pa.Array) -> pa.Array:
        found = [main_text(parse(page.as_py() or ""), frozenset(own.as_py() or ())) for page, own in zip(pages, template, strict=True)]
        return pa.array(found, pa.string())

    result = parts.join(templates, ["host", "page"], "left").select("page_id", "url", text("html", "template").alias("text"))
    return result.withColumn("n_chars", F.char_length("text").cast("bigint"))

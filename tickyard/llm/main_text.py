"""Extract the main text of web pages by scoring the tree of their elements.

Each block of text passes points for its length and commas to its ancestors,
less where it consists of links. The best element is the article; neighbours
that look like parts of it are kept. Elements that frame a page (menus, forms,
adverts, comments and the like) are left out beforehand. Where only their name
says so, they stay if they hold the article: layout wrappers have such names too.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator
from html import unescape
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Elements whose content stands in for something else, and elements that frame the main text.
FALLBACK = {"object", "canvas", "audio", "video"}
FRAME = {"head", "nav", "header", "footer", "aside", "button", "select", "menu", "dialog"}
#: Elements that flow within a block of text; all others begin and end blocks.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: An element that ends when one of these begins beside it.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
WHOLE = {"article", "main"}
#: Words in class names, ids and roles that hint at elements outside the article.
ASIDE = re.compile(
    r"(?:^|[\s_-])(ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|banner|cookies?|consent|gdpr|notice|popup|modal|overlay|"
    r"nav|navbar|navigation|menu|breadcrumbs?|sidebar|side-bar|widget|header|masthead|footer|comments?|disqus|replies|respond|discussion|"
    r"share|sharing|social|related|recommended|newsletter|subscribe|subscription|signup|login|pagination|pager|complementary|contentinfo|alert)(?=$|[\s_-])"
)
#: Names of readers' comments, which can be longer than the article; "has-comments" or "comments-open" name the article itself.
REPLIES = re.compile(
    r"(?:^|\s)(?!(?:has|no|with|show)[_-])(?:[a-z]+[_-])?(?:comments?|disqus|replies)"
    r"(?:[_-](?:area|body|container|content|list|section|thread|wrap|wrapper|\d+))*(?=$|\s)"
)
#: Levels above a block that still get points for it.
LEVELS = 32
#: Characters outside the comments that make them comments on something.
REPLIED_TO = 100
#: Characters from which text named as an aside can be the article although another part of the page is marked as one.
UNMARKED = 500
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe|svg|math)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*)((?:[^'\"<>]|\"[^\"]*\"|'[^']*'|['\"])*+)>|<[!?][^>]*>",
    re.DOTALL | re.IGNORECASE,
)
_NAMED = re.compile(r"(?:^|\s)(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
_GONE = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.IGNORECASE)


class Element:
    __slots__ = ("tag", "up", "place", "dropped", "hints", "replies", "plain", "points", "length", "linked")

    def __init__(self, tag: str, up: Element | None = None, attributes: str = ""):
        self.tag, self.up, self.place = tag, up, 0
        self.dropped = tag in FRAME or (up is not None and up.dropped)
        self.hints: set[str] = {tag} if tag == "form" else set()
        self.replies = up is not None and up.replies and tag != "main"
        self.plain = self.points = self.length = self.linked = 0.0
        if attributes and not self.dropped and tag not in ("html", "body"):
            names = " ".join(a or b or c for a, b, c in _NAMED.findall(attributes)).lower()
            self.replies = self.replies or bool(names and tag != "main" and REPLIES.search(names))
            if tag not in WHOLE:
                self.hints.update(ASIDE.findall(names))
                self.dropped = bool(_GONE.search(attributes))


#: A block of text, its innermost block element and how much of it is in links.
Block = tuple[Element, str, int]


def blocks(html: str) -> tuple[list[Element], list[Block]]:
    """The page's elements, outer ones before inner ones, and its blocks of text in order."""
    at = Element("")
    elements, found, pieces = [at], [], []
    opened: dict[str, int] = {}
    linked, links, end = 0, 0, 0
    fallback: list[str] | None = None  # the tags that are open in an element whose content is one

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text and not at.dropped:
            found.append((at, text, min(linked, len(text))))
        linked = 0

    def enter(element: Element) -> None:
        nonlocal at
        element.place, at = len(elements), element
        elements.append(element)
        opened[element.tag] = opened.get(element.tag, 0) + 1

    def leave() -> None:
        nonlocal at
        opened[at.tag] -= 1
        at = at.up

    for mark in _MARKUP.finditer(html):
        if mark.start() > end and fallback is None:
            text = html[end : mark.start()]
            pieces.append(text)
            linked += len(text) if links else 0
        end = mark.end()
        if mark[3] is None:
            continue
        tag, closing = mark[3].lower(), bool(mark[2])
        if fallback is not None:
            if not closing:
                fallback += [tag] if tag not in EMPTY else []
            elif tag in fallback:
                while fallback.pop() != tag:
                    pass
            elif tag in FALLBACK or opened.get(tag):  # it ends at the latest with the element around it
                fallback = None
            if fallback is not None or tag in FALLBACK:
                continue
        if tag in FALLBACK:
            fallback = None if closing else []
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            elif tag == "br":
                pieces.append(" ")
            if not closing and tag not in EMPTY and mark[4]:
                inner = Element(tag, at, mark[4])
                if inner.hints or inner.dropped > at.dropped:
                    close_block()
                    enter(inner)
            elif closing and at.tag == tag:
                close_block()
                leave()
            continue
        close_block()
        links = 0
        if closing:
            if opened.get(tag):
                while at.tag != tag:
                    leave()
                leave()
            else:  # what it should close has ended already
                while at.up is not None and at.tag in INLINE:
                    leave()
        elif tag not in EMPTY:
            while at.up is not None and (at.tag == "p" or tag in ENDED_BY.get(at.tag, ()) or at.tag in INLINE):
                leave()
            enter(Element(tag, at, mark[4]))
    if fallback is None:
        pieces.append(html[end:])
    close_block()
    return elements, found


def _upwards(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.up


def _sums(elements: list[Element], parts: Iterable[tuple[Element, float]]) -> list[float]:
    """For each element, by its place, the sum of the values in it."""
    total = [0.0] * len(elements)
    for element, value in parts:
        total[element.place] += value
    for element in reversed(elements):
        if element.up is not None:
            total[element.up.place] += total[element.place]
    return total


def _within(elements: list[Element], chosen: Collection[int]) -> list[bool]:
    """For each element, by its place, whether it is or lies in an element at one of the ``chosen`` places."""
    inside: list[bool] = []
    for element in elements:
        inside.append(element.place in chosen or (element.up is not None and inside[element.up.place]))
    return inside


def without_asides(elements: list[Element], found: list[Block]) -> list[Block]:
    """The blocks outside elements that are named as asides and do not hold the article.

    The article is taken to be in an element with a ``main``, the longest
    ``article`` or most of the page's text outside links. Where all elements
    named with one word hold most of the text together, the word is one of the
    page's layout. Comments on something else are left out whatever their length.
    """
    for element, plain in zip(elements, _sums(elements, ((at, len(text) - linked) for at, text, linked in found)), strict=True):
        element.plain = plain
    with_text = [x for x, count in zip(elements, _sums(elements, ((at, 1) for at, _, _ in found)), strict=True) if count]
    total = sum(len(text) - linked for _, text, linked in found)
    outside = sum(len(text) - linked for at, text, linked in found if not at.replies)
    hinted = {x.place: x for x in with_text if x.hints}
    if not hinted:
        return found
    marked = [x for x in with_text if x.tag in WHOLE and not x.hints and not x.replies]
    articles = [x for x in marked if x.tag == "article"]
    holders = [x for x in marked if x.tag == "main"] + ([max(articles, key=lambda x: x.plain)] if articles else [])
    holding: set[int] = set()
    for holder in holders:
        for x in _upwards(holder):
            if x.place in holding:
                break
            holding.add(x.place)
    least = UNMARKED if holders else 0

    def is_most(plain: float) -> bool:
        return 2 * plain > total and plain >= least

    comments = {place for place, x in hinted.items() if x.replies and outside >= REPLIED_TO}
    asides = {place: x for place, x in hinted.items() if place not in holding and (place in comments or not is_most(x.plain))}
    together: dict[str, float] = {}
    around: list[frozenset[str]] = []  # the hints of all asides around each element
    for x in elements:
        outer = around[x.up.place] if x.up is not None else frozenset()
        if x.up is not None and x.up.place in asides and not x.up.hints <= outer:
            outer = outer | x.up.hints
        around.append(outer)
        for word in x.hints - outer if x.place in asides else ():
            together[word] = together.get(word, 0) + x.plain
    layout = {word for word, plain in together.items() if is_most(plain)}
    left_out = _within(elements, {place for place, x in asides.items() if place in comments or x.hints - layout})
    return [block for block in found if not left_out[block[0].place]]


def score(elements: list[Element], found: list[Block]) -> None:
    """Pass points for every block to the elements around it."""
    holders = [at.up if at.tag == "p" and at.up is not None else at for at, _, _ in found]
    lengths = _sums(elements, ((holder, len(text)) for holder, (_, text, _) in zip(holders, found, strict=True)))
    linked_ = _sums(elements, ((holder, linked) for holder, (_, _, linked) in zip(holders, found, strict=True)))
    for element, length, linked in zip(elements, lengths, linked_, strict=True):
        element.length, element.linked = length, linked
    for holder, (at, text, linked) in zip(holders, found, strict=True):
        points = (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))
        for level, element in enumerate(islice(_upwards(holder), LEVELS)):
            element.points += points / (2 * level or 1)
        if at.tag == "p":
            at.length, at.linked = len(text), linked


def with_other_parts(best: Element, elements: list[Element], found: list[Block]) -> tuple[Element, float]:
    """The element around ``best`` that also holds the article's parts in other columns or sections.

    An element further up counts if it adds a fifth or more to the text outside links,
    whose length is returned too.
    """
    plain = _sums(elements, ((at, len(text) - linked) for at, text, linked in found))
    around, size = best, plain[best.place]
    for element in _upwards(best.up) if size else ():
        if plain[element.place] >= 1.2 * size:
            around, size = element, plain[element.place]
    return around, size


def _best(found: list[Block]) -> Element | None:
    """The element with the most points, less the share of links in it."""
    best, most, seen = None, 0.0, set()
    for at, _, _ in found:
        for element in _upwards(at):
            if element.place in seen:
                break
            seen.add(element.place)
            value = element.points * (1 - element.linked / max(element.length, 1))
            if (element.up is None or element.tag != "p") and (best is None or value > most):
                best, most = element, value
    return best


def main_text(html: str) -> str:
    """The blocks of the page's article, one a line."""
    elements, found = blocks(html)
    found = without_asides(elements, found)
    score(elements, found)
    best = _best(found)
    if best is None:
        return ""
    whole = next((x for x in _upwards(best) if x.tag in WHOLE), None)
    marked: dict[int, Element] = {}
    outermost: list[Element | None] = []
    if whole is None:  # a page may say itself which part is the article, or mark teasers of others
        for x in elements:
            outermost.append((outermost[x.up.place] if x.up is not None else None) or (x if x.tag in WHOLE else None))
        marked = {x.place: x for x in (outermost[at.place] for at, _, _ in found) if x is not None}
        around, size = with_other_parts(best, elements, [block for block in found if outermost[block[0].place] is None])
        longest = max(marked.values(), key=lambda x: x.length - x.linked, default=None)
        if longest is not None and longest.length - longest.linked >= size:
            whole = longest
    if whole is not None:
        # The article and, if the best element is a list of articles, its others.
        listed = _within(elements, {best.place})
        among = {place for place, x in marked.items() if listed[place] and 5 * (x.length - x.linked) >= whole.length - whole.linked}
        inside = _within(elements, among | {whole.place})
        return "\n".join(text for at, text, _ in found if inside[at.place])
    parts = {place for place, x in marked.items() if x.tag == "main" or 2 * (x.length - x.linked) >= size}
    enough = 0.2 * around.points
    # Whether the text in each element is kept; None where only text outside links is.
    keeps: list[bool | None] = []
    for x in elements:
        if x is best:
            keeps.append(True)
        elif x is around:
            keeps.append(None)
        elif x.up is around.up and x.up is not None:
            keeps.append(x.points >= enough or 2 * x.linked < x.length)
        else:
            keeps.append(keeps[x.up.place] if x.up is not None else False)

    def kept(at: Element, text: str, linked: int) -> bool:
        if outermost[at.place] is not None:
            return outermost[at.place].place in parts
        mostly_text, keep = 2 * linked < len(text), keeps[at.place]
        return mostly_text if keep is None or (at.tag == "h1" and mostly_text) else keep  # the title may stand anywhere above

    return "\n".join(block[1] for block in found if kept(*block))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text`` (the main text of ``html``) and ``n_chars`` (its code points); ``html`` is dropped.

    Null and empty pages, and pages without text, give an empty text. Character
    references are decoded, white space within a block becomes one space, and
    blocks stand in page order, one a line. Other columns stay; ones named
    ``text`` or ``n_chars`` are replaced.
    """
    pages = pages.drop("text", "n_chars")
    column = pages.columns.index("html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch.column(column)]
            out = batch.remove_column(column).append_column("text", pa.array(texts, pa.string()))
            yield out.append_column("n_chars", pa.array([len(x) for x in texts], pa.int64()))

    schema = pages.drop("html").select("*", F.lit("").alias("text"), F.lit(0).cast("long").alias("n_chars")).schema
    return pages.mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page of ``folder``."""
    return extract_main_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))

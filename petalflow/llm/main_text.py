"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.llm.steps import open_table

#: A comment, a declaration, or a tag with its attributes. A quote only opens a value right after its equals sign.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Tags that say nothing about where text lies.
IGNORED = set("html head body meta link base".split())
#: Elements without an end tag; elements whose content is not markup.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style noscript template textarea iframe title svg".split())
INLINE = set("""a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span
    strike strong sub sup time tt u var wbr""".split())
#: Elements that never hold an article's own text, and words in the class, id or role of those that seldom do.
ASIDE = set("nav header footer aside button select menu dialog".split())
ASIDE_WORDS = set("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies
    consent disqus footer form header menu modal nav navbar navigation newsletter notice popup promo promoted related
    replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: An element that begins also ends an open one of these kinds.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPE = set("ul ol dl table article section main div body blockquote".split())
ARTICLE = {"article", "main"}
#: An element with such a word is the page's text all the same if it holds more than half of the
#: unlinked text, and so many times what is left outside.
OUTWEIGHS = 10


class Node:
    """An element with its parts in page order: strings and elements."""

    __slots__ = ("name", "parent", "parts", "aside", "listed", "plain", "free", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, name: str, parent: Node | None, aside: bool = False, listed: bool = False):
        self.name, self.parent, self.parts, self.aside, self.listed = name, parent, [], aside, listed
        self.plain = self.free = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0


def _is_listed(name: str, attributes: str) -> bool:
    return name == "form" or name not in ASIDE and any(word in ASIDE_WORDS for value in NAMED.findall(attributes)
               for word in re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", value).lower()))


def _set_listed_aside(nodes: list[Node]) -> None:
    """Set aside the listed elements, but for those around the article or the bulk of the page's unlinked text.

    Themes put topics and layouts into class names, and some pages are one form.
    """
    for node in reversed(nodes):
        if node.aside:
            continue
        own = sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        node.plain, node.free = (0, 0) if node.name == "a" else (node.plain + own, node.free + own)
        if node.parent:
            node.parent.plain += node.plain
            node.parent.free += 0 if node.listed else node.free
    within, articles = set(), []
    for node in nodes:
        if node.parent and (node.parent.listed or id(node.parent) in within):
            within.add(id(node))
        if node.name in ARTICLE and not node.aside:
            articles.append(node)
    # Comments and teasers can be articles too, so one in a listed element has to be longer than the text outside.
    article = max([n for n in articles if id(n) not in within] or [
        n for n in articles if not n.listed and n.plain > nodes[0].free], key=lambda n: n.plain, default=None)
    around = set()
    while article:
        around.add(id(article))
        article = article.parent
    outside = nodes[0].free
    for node in nodes:
        if node.parent and node.parent.aside:
            node.aside = True
        elif node.listed and not node.aside:
            if id(node) in around or 2 * node.plain > nodes[0].plain and node.plain > OUTWEIGHS * outside:
                outside += node.free
            else:
                node.aside = True


def _above(node: Node | None, names: set[str]) -> Node | None:
    while node and node.name not in names:
        node = node.parent
    return node


class OpenElements:
    """The elements that are open at some point of a page, outermost first, also found by name."""

    def __init__(self, root: Node):
        self.path, self.places = [root], {}

    def nearest(self, names: set[str]) -> int:
        """Place in the path of the innermost open element with one of these names; 0 if there is none."""
        return max((self.places[name][-1] for name in names if self.places.get(name)), default=0)

    def open(self, node: Node) -> None:
        self.places.setdefault(node.name, []).append(len(self.path))
        self.path.append(node)

    def close(self, place: int) -> None:
        """Close the element at `place` and all that it holds."""
        for node in self.path[place:]:
            self.places[node.name].pop()
        del self.path[place:]


def parse(html: str) -> list[Node]:
    """All elements of a page in page order, the root first; unclosed and misplaced tags are tolerated."""
    root = Node("body", None)
    nodes, opened, at, lowered = [root], OpenElements(root), 0, None
    # No tag ends behind the last of these, so what is open there is text.
    last = html.rfind(">") + 1
    while tag := TAG.search(html, at, last):
        here = opened.path[-1]
        if tag.start() > at:
            here.parts.append(html[at:tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if not name and tag[0].startswith("<!--") and not tag[0].endswith("-->"):
            at = len(html)
        if not name or name in IGNORED:
            continue
        if tag[1]:
            if place := opened.nearest({name}):
                opened.close(place)
            continue
        if name in RAW:
            lowered = lowered or html.lower()
            end = lowered.find(f"</{name}", at) if len(lowered) == len(html) else html.find(f"</{name}", at)
            at = len(html) if end < 0 else end
            continue
        ends = ENDS.get(name) or (set() if name in INLINE else {"p"})
        place = opened.nearest(ends | SCOPE - {name})
        if place and opened.path[place].name in ends:
            opened.close(place)
        here = opened.path[-1]
        # An article's own header holds its heading.
        aside = name in ASIDE and not (name == "header" and opened.nearest(ARTICLE))
        node = Node(name, here, here.aside or aside, _is_listed(name, tag[3]))
        here.parts.append(node)
        nodes.append(node)
        if name not in VOID and not tag[3].endswith("/"):
            opened.open(node)
    opened.path[-1].parts.append(html[at:])
    _set_listed_aside(nodes)
    return nodes


def measure(nodes: list[Node]) -> None:
    """Composite density of every element, and the sum over its children.

    Asides count too: menus and notices are what the density tells the text from.
    """
    for node in reversed(nodes):
        node.chars += sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
    body = nodes[0]
    linked = body.link_chars / max(1, body.chars)
    for node in nodes:
        if not node.chars:
            continue
        plain, tags = max(1, node.chars - node.link_chars), max(1, node.tags)
        base = log(node.chars / plain * node.link_chars + linked * node.chars + e)
        ratio = node.chars / max(1, node.link_chars) * tags / max(1, node.link_tags)
        node.density = node.chars / tags * log(max(ratio, 1.0) + 1e-9) / max(log(base), 0.1) if base > 1 else 0.0
        if node.parent:
            node.parent.total += node.density


def content(nodes: list[Node]) -> list[Node]:
    """The elements that hold the main text, in page order.

    The element with the highest density sum is the core. If it lies in an
    article, that is the answer. Otherwise the lowest density on the way from
    the core to the body is the threshold, and the highest elements next to
    that way that reach it belong to the text as well.
    """
    inside = [n for n in nodes if not n.aside]
    core = max(inside, key=lambda n: n.total or n.density)
    article = _above(core, ARTICLE)
    if article:
        while outer := _above(article.parent, ARTICLE):
            article = outer
        return [article]
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(n.density for n in path)
    way = {id(n) for n in path}
    beside = [n for up in path[1:] for n in up.parts
              if isinstance(n, Node) and not n.aside and id(n) not in way and n.density >= threshold > 0]
    chosen = {id(n) for n in [core, *beside]}
    return [n for n in nodes if id(n) in chosen]


def _write(node: Node, out: list[str]) -> None:
    todo: list = [node]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        elif part.name == "br":
            out.append(" ")
        elif not part.aside:
            edge = [] if part.name in INLINE else ["\0"]
            todo.extend([*edge, *reversed(part.parts), *edge])


def main_text(html: str | None) -> str:
    """The article of a page as plain text, one line per block."""
    if not html:
        return ""
    nodes = parse(html.replace("\0", " "))
    measure(nodes)
    out: list[str] = []
    for node in content(nodes):
        _write(node, out)
        out.append("\0")
    blocks = (" ".join(unescape(block).split()) for block in "".join(out).split("\0"))
    return "\n".join(block for block in blocks if block)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for rows (page_id, url, html).

    Null and empty pages, and pages without text, give an empty text. Pages are
    read whole; other columns are ignored and repeated rows repeat.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                   pa.array(list(map(len, texts)), pa.int64())],
                                  names=["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        "html").mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every stored web page."""
    return extract_main_text(open_table(spark, folder, "pages"))

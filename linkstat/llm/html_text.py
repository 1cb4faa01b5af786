"""Main text of web pages by tag-path ratios.

Text nodes of an article share a few tag paths, such as ``body/article/p``,
and hold much text and punctuation each; menus and lists of links share
others and hold little.  Text length and punctuation are averaged over all
nodes of a path, smoothed along the page and fused to one score.  Paths over
a share of the page's mean score are content, and the smallest element that
holds it is the article.  Elements that say what they are, such as
``nav`` or ``class="cookie-notice"``, are left out beforehand, unless most of
the page's text is marked so.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkstat.llm.tables import text_slices

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that do not interrupt the text around them.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s "
             "samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold the text of an article.
CONTROLS = set("button select textarea iframe object svg".split())
#: Elements that rarely hold the text of an article.
BOILERPLATE = set("nav footer aside form dialog head menu".split())
#: Words in the class, id or role of an element that mark it as probably no part of an article.
BOILERPLATE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog discussion disqus footer gdpr login menu "
    "modal nav navbar navigation newsletter notice notices pagination popup promo promotion related "
    "replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar "
    "widget widgets".split())
#: Elements of running text; inside an article only whole class names mark them.
PROSE = set("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption td th dd dt".split()) | INLINE
#: Marks of elements that are no article, however much text they hold.
NEVER_MAIN = {"footer", "nav"}
#: Elements that may hold a whole article, whatever their class says.
ARTICLE = {"html", "body", "main", "article"}
#: Elements that hold blocks of text, among which the article is sought.
CONTAINERS = ARTICLE | {"div", "section", "td", "center"}
#: Start tags that end an open element: the element, and where the search for it stops.
IMPLIED_ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
                "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
                "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|title)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>(?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+|[^>]*+)>"
    r"|<[a-z/!?][^>]*+(?:>|\Z)"
    r"|(?P<text>[^<]++|<)", re.I | re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_NAME_PARTS, _WHOLE_NAMES = re.compile(r"[a-z]+"), re.compile(r"\S+")
_PUNCTUATION = re.compile(r"[.,;:!?…。，、！？¿¡]")


@dataclass(eq=False)
class Container:
    """An element that holds blocks of text, numbered in page order."""

    number: int
    around: Container | None
    size: float = 0.0


@dataclass
class Element:
    """An open element: its tag path, the container it lies in, and how it is marked.

    ``marks`` are the words that mark it or an element around it as
    boilerplate, each with the number of elements further out that have it.
    """

    tag: str
    path: int
    container: Container
    left_out: bool
    marks: frozenset[tuple[str, int]] = frozenset()
    article: Container | None = None  # the innermost article or main element around it


@dataclass
class Block:
    """Text between two block boundaries."""

    path: int
    container: Container
    article: Container | None
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    @property
    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def _boilerplate_marks(tag: str, more: str, inside_article: bool) -> set[str]:
    """The tag and the words in class, id and role that mark an element as boilerplate."""
    parts = _WHOLE_NAMES if inside_article and tag in PROSE else _NAME_PARTS
    names = {part for m in _NAMES.finditer(more) for group in m.groups() if group
             for part in parts.findall(group.lower())} if more else set()
    marks = names & BOILERPLATE_NAMES
    if tag in BOILERPLATE:
        marks.add(tag)
    if not inside_article and (tag == "header" or "header" in names):
        marks.add("header")
    return marks


def _marks(tag: str, more: str, parent: Element) -> frozenset[tuple[str, int]]:
    """Marks of a new element in ``parent``.

    Body, main and article elements are not marked by their own words, and
    are free of those around them; only an article with such a word, as
    ``class="comment-body"``, keeps them.
    """
    if tag in ("html", "body", "main"):
        return frozenset()
    own = _boilerplate_marks(tag, more, parent.article is not None)
    if tag == "article":
        return parent.marks if own else frozenset()
    if not own:
        return parent.marks
    return parent.marks | {(word, sum(word == w for w, _ in parent.marks)) for word in own}


def _leave_out_marked(pieces: list[tuple]) -> None:
    """Give each block its text without what is marked as boilerplate.

    ``pieces`` are block, marks, text and whether it is a link's.  If hardly
    any text is free of marks, those shared by the largest part of it say
    nothing on this page, as with a form or a ``widget`` around the whole
    article, and only text with further marks is left out.  That is never so
    of footers and navigation.  Text in an article or main element counts
    fourfold, so that long comments do not outweigh it.
    """
    sizes: dict[frozenset, int] = defaultdict(int)
    for block, marks, text, linked in pieces:
        sizes[marks] += 0 if linked else len(text.strip()) * (4 if block.article else 1)
    possible = [marks for marks in sizes if NEVER_MAIN.isdisjoint(word for word, _ in marks)]
    main = max(possible, key=lambda marks: (sizes[marks], -len(marks)), default=frozenset())
    if sizes.get(frozenset(), 0) > 0.2 * sum(sizes[marks] for marks in possible):
        main = frozenset()
    kept = {marks for marks in sizes if marks <= main}
    for block, marks, text, linked in pieces:
        if marks in kept:
            block.parts.append(text)
            block.linked += len(text) if linked else 0


def text_blocks(page: str) -> list[Block]:
    """Blocks of text of a page, in order, without those of boilerplate elements."""
    root = Element("", 0, Container(0, None), False)
    stack, blocks, pieces, block, made, links = [root], [], [], None, 0, 0
    paths: dict[tuple[int, str], int] = {}
    opened: Counter[str] = Counter()

    def close(tags: set[str], within: set[str] | None = None) -> None:
        """End the innermost open element of ``tags`` inside those of ``within``, by default any block."""
        if not any(opened[tag] for tag in tags):
            return
        for i in range(len(stack) - 1, 0, -1):
            tag = stack[i].tag
            if tag in tags:
                opened.subtract(e.tag for e in stack[i:])
                del stack[i:]
                return
            if tag not in INLINE if within is None else tag in within:
                return

    for token in _TOKEN.finditer(page):
        text = token["text"]
        if text is not None:
            top = stack[-1]
            if not top.left_out:
                if block is None:
                    place = next(e for e in reversed(stack) if e.tag not in INLINE)
                    block = Block(place.path, place.container, place.article)
                    blocks.append(block)
                pieces.append((block, top.marks, text, links))
            continue
        tag = (token["tag"] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            block = None
        if tag == "a":
            links = 0 if token["end"] else 1
        if token["end"]:
            if tag == "p" or tag not in INLINE:
                close({tag}, ARTICLE - {tag} if tag not in ARTICLE else set())
            else:
                close({tag})
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:  # a paragraph ends where another block begins
            close({"p"})
        if tag in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[tag])
        top = stack[-1]
        made += 1
        marks = _marks(tag, token["more"], top)
        container = Container(made, top.container) if tag in CONTAINERS else top.container
        opened[tag] += 1
        stack.append(Element(
            tag, paths.setdefault((top.path, tag), len(paths) + 1), container,
            top.left_out or tag in CONTROLS, marks,
            container if tag in ("article", "main") and not marks else top.article))
    _leave_out_marked(pieces)
    return [b for b in blocks if b.text]


def smooth(values: np.ndarray) -> np.ndarray:
    """Each value averaged with its neighbours, which count half."""
    padded = np.pad(values, 1)
    weights = np.pad(np.ones(len(values)), 1)
    total = padded[1:-1] + (padded[:-2] + padded[2:]) / 2
    return total / (1 + (weights[:-2] + weights[2:]) / 2)


def _containers(blocks: list[Block]) -> list[Container]:
    """The containers of all blocks and those around them, outer ones first."""
    found: set[Container] = set()
    for block in blocks:
        container = block.container
        while container and container not in found:
            found.add(container)
            container = container.around
    return sorted(found, key=lambda c: c.number)


def _inside(outer: Container, containers: list[Container]) -> set[Container]:
    """``outer`` and every container in it."""
    inside = {outer}
    for container in containers:  # outer ones come first
        if container.around in inside:
            inside.add(container)
    return inside


def select_content(blocks: list[Block], share: float = 0.5, most: float = 0.8) -> list[Block]:
    """The blocks of the article.

    A path whose mean score is at least ``share`` of the mean over all
    blocks is content.  An ``article`` or ``main`` element with at least
    ``most`` of the content's text is the article, with all its blocks.
    Without one, all content belongs to the article, and so do the other
    blocks of the smallest container around it that are not mostly links.
    """
    if not blocks:
        return []
    sizes = np.array([len(b.text) for b in blocks], float)
    marks = np.array([len(_PUNCTUATION.findall(b.text)) for b in blocks], float)
    by_path = defaultdict(list)
    for i, b in enumerate(blocks):
        by_path[b.path].append(i)
    size, mark = np.zeros(len(blocks)), np.zeros(len(blocks))
    for own in by_path.values():
        size[own], mark[own] = sizes[own].mean(), marks[own].mean()
    score = np.sqrt(smooth(size) * (1 + smooth(mark)))
    content = {path for path, own in by_path.items() if score[own].mean() >= share * score.mean()}
    containers = _containers(blocks)
    for b, n in zip(blocks, sizes):
        b.container.size += n if b.path in content else 0
    for container in reversed(containers[1:]):
        container.around.size += container.size
    total = containers[0].size
    named = [c for c in {b.article for b in blocks} if c and c.size >= most * total]
    if named:
        inside = _inside(max(named, key=lambda c: c.number), containers)
        return [b for b in blocks if b.container in inside]
    inside = _inside(max((c for c in containers if c.size == total), key=lambda c: c.number), containers)
    return [b for b in blocks if b.path in content or b.container in inside and 2 * b.linked < len(b.text)]


def main_text(page: str | None) -> str:
    """Main text of a page: blocks joined by a space; empty without any."""
    return " ".join(b.text for b in select_content(text_blocks(page or "")))


def extract(pages: DataFrame, id_col: str, html_col: str) -> DataFrame:
    """``id`` and ``text``, the main text, of every row of ``pages``.

    Character references are decoded and white space in a block becomes one
    space.  Pages may be cut off or badly nested; one without tags is text.
    A null or empty page has an empty text.  Repeated rows stay; an empty
    table gives no rows; further columns are ignored.
    """
    rows = pages.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{html_col}`").alias("html"))

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [main_text(page.as_py()) for page in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(texts, pa.string())],
                                             names=["id", "text"])

    return rows.mapInArrow(extracted, f"id {rows.schema['id'].dataType.simpleString()}, text string")

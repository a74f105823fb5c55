"""Main text of web pages, by a minimum cut between content and boilerplate.

A page is cut into blocks of text.  A linear classifier gives each block a cost for being
called content or boilerplate; neighbouring blocks pay for being told apart, more so the
closer they stand in the document tree.  The cheapest labelling is a minimum cut.

Tags and names only suggest boilerplate: a layout class or a form may stand around the whole
page.  So they are judged when the page is read, by what the element holds.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.shared import text_slices

# Elements whose text never shows in a page.  A head holds nothing else, and may lack its end tag.
UNSEEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "object", "select", "textarea", "button"}
# Those that may stand inside one another.
NESTED = {"template", "svg", "object"}
# Elements without an end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements inside a line of text; all others start a new block.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
    "sub", "sup", "time", "tt", "u", "var", "wbr",
}
BOILERPLATE = {"nav", "footer", "aside", "menu", "dialog"}
CONTENT = {"article", "main"}
# Kinds of elements that count as boilerplate unless they turn out to hold the content.
SUSPECT = {"boilerplate", "named", "form"}
# Words in class, id and role attributes of boilerplate.
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "footer", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
    "related", "share", "sidebar", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
NAME = re.compile(r"[a-z]+")
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}
# Names such as "has-sidebar" or "no-comments" tell of the page's layout, not of the element.
LAYOUT_NAME = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S+")
# Elements whose names say nothing about their text.
WHOLE = {"html", "body"}

# Classifier: positive speaks for content.
IN_BOILERPLATE = -6.0
IN_CONTENT = 3.0
LINKED = -4.0  # times the share of characters inside links
HEADING = 0.5
LONG, SHORT = 1.0, -0.5  # blocks of at least, or under, LONG_WORDS words
PLAIN = 2.0  # times the share outside links of a long block that nothing marks as boilerplate
LONG_WORDS = 10
# Elements that are often short in the midst of content.
ITEMS = {"li", "dt", "dd", "td", "th", "pre", "blockquote", "figcaption"}
# Cost of telling apart neighbours in one element; it falls with their distance in the tree.
SMOOTHNESS = 1.0
# Capacities up to this are used up.
NOTHING = 1e-9


@dataclass
class Block:
    text: str
    path: tuple[int, ...]  # numbers of the elements around it, outermost first
    tag: str
    linked: float  # share of characters inside links
    score: float = 0.0

    @property
    def long(self) -> bool:
        return self.text.count(" ") + 1 >= LONG_WORDS


@dataclass
class Element:
    tag: str
    number: int
    parent: int  # -1 for none
    kind: str  # "content", "boilerplate", "named" or "form" if only its name or tag suggests it, or ""
    main: bool = False
    comments: bool = False


class _Blocks(HTMLParser):
    """Collects the blocks of a page."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.html = html.translate(LOWER)
        self.lines = [0, *(m.end() for m in re.finditer("\n", html))]
        self.blocks: list[Block] = []
        self.elements: list[Element] = []
        self.open: list[Element] = []
        self.unseen = 0
        self.unclosed = False  # in an unseen element without an end tag, which the next block ends
        self.links = 0
        self.parts: list[str] = []
        self.linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "a":
            self.links += 1
        if tag in INLINE or tag in VOID:
            if tag == "br":
                self.parts.append(" ")
            elif tag in VOID and tag not in INLINE:
                self.flush()
            return
        if tag in UNSEEN:
            if self.unseen or self.has_end(tag):
                self.unseen += 1
            else:
                self.unclosed = True
            return
        self.flush()
        if tag == "p":
            self.close_to("p", within="p")
        element = self.element(tag, attrs)
        self.elements.append(element)
        self.open.append(element)

    def has_end(self, tag: str) -> bool:
        """Whether the element that starts here has an end tag, before the next one of its kind unless they nest."""
        line, offset = self.getpos()
        start = self.lines[line - 1] + offset + 1
        following = -1 if tag in NESTED else self.html.find(f"<{tag}", start)
        return self.html.find(f"</{tag}", start, len(self.html) if following < 0 else following) >= 0

    def element(self, tag: str, attrs: list[tuple[str, str | None]]) -> Element:
        given = {k: LAYOUT_NAME.sub("", v.lower()) for k, v in attrs if k in ("class", "id", "role") and v}
        names = set() if tag in WHOLE else {w for v in given.values() for w in NAME.findall(v)}
        inside = {e.tag for e in self.open if e.kind == "content"}
        if tag in BOILERPLATE:
            kind = "boilerplate"
        elif tag == "main" or (tag == "article" and "article" not in inside):
            kind = "content"  # an article inside another one may be a comment on it
        elif names & BOILERPLATE_NAMES:
            kind = "named"
        elif tag == "form" or (tag == "header" and not inside):
            kind = "form"
        else:
            kind = "content" if tag in CONTENT or "main" in names else ""
        main = tag == "main" or given.get("role") == "main"
        parent = self.open[-1].number if self.open else -1
        return Element(tag, len(self.elements), parent, kind, main, bool(names & {"comment", "comments"}))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag in UNSEEN:
            self.unseen = max(0, self.unseen - 1)
        elif tag not in INLINE and tag not in VOID:
            self.flush()
            self.close_to(tag)

    def close_to(self, tag: str, within: str | None = None) -> None:
        """Close the innermost open ``tag``; with ``within``, only if it is the innermost element."""
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if within:
                return

    def handle_data(self, data: str) -> None:
        if not self.unseen and not self.unclosed:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            path = tuple(e.number for e in self.open)
            self.blocks.append(Block(text, path, self.open[-1].tag if self.open else "", min(1.0, self.linked / len(text))))
        self.parts, self.linked, self.unclosed = [], 0, False

    def close(self) -> None:
        super().close()
        self.flush()
        _clear_wrappers(self.elements, self.blocks)
        for block in self.blocks:
            kinds = {self.elements[n].kind for n in block.path}
            suspect = not kinds.isdisjoint(SUSPECT)
            block.score = (
                IN_BOILERPLATE * suspect
                + IN_CONTENT * ("content" in kinds)
                + LINKED * block.linked * ("content" not in kinds)
                + HEADING * (len(block.tag) == 2 and block.tag[0] == "h")
                + (LONG if block.long else SHORT * (suspect or block.tag not in ITEMS))
                + PLAIN * (1 - block.linked) * (block.long and not suspect)
            )


def _clear_wrappers(elements: list[Element], blocks: list[Block]) -> None:
    """Take back the suspicion of boilerplate from elements that hold the page's content.

    Those are elements around the main element, forms around an article, and elements
    with a suspicious name that hold most of the page's text, or an article while all
    other long text is boilerplate.  Not so if an article stands outside, nor for comments
    beside other long text: both may well be longer than what they belong to.
    """
    suspects = {e.number for e in elements if e.kind in SUSPECT}
    if not suspects:
        return
    held = [0.0] * len(elements)
    total = 0.0
    around_main: set[int] = set()
    around_article: set[int] = set()
    inside: dict[int, list[int]] = {n: [] for n in suspects}  # blocks of each suspect
    doubts = []  # number of suspects around each block
    clear_long = 0  # long texts outside all suspects
    clear_in: Counter[int] = Counter()  # texts outside all suspects, by the innermost content element

    def count_clear(block: Block) -> None:
        nonlocal clear_long
        if block.linked < 0.5:
            clear_long += block.long
            clear_in[next((n for n in reversed(block.path) if elements[n].kind == "content"), -1)] += 1

    for i, block in enumerate(blocks):
        around = [elements[n] for n in block.path]
        sure = next((j for j, e in enumerate(around) if e.kind == "boilerplate"), len(around))
        around_main.update(block.path[: max((j + 1 for j, e in enumerate(around) if e.main), default=0)])
        around_article.update(block.path[: max((j for j, e in enumerate(around[:sure]) if e.tag == "article"), default=0)])
        if sure == len(around):
            size = len(block.text) * (1 - block.linked)
            total += size
            for n in block.path:
                held[n] += size
        doubtful = [n for n in block.path if n in suspects]
        for n in doubtful:
            inside[n].append(i)
        doubts.append(len(doubtful))
        if not doubtful:
            count_clear(block)

    hidden = set()  # elements that are boilerplate, or inside it
    for element in elements:
        n = element.number
        if element.parent in hidden:
            hidden.add(n)
        if n not in suspects or n in hidden:
            continue
        most = 2 * held[n] > total
        if n in around_main or (element.kind == "form" and n in around_article):
            holds = True
        elif element.kind == "boilerplate" or not (most or n in around_article):
            holds = False
        elif most and not element.comments:
            apart, parent = clear_in.total() - clear_in[-1], element.parent
            while parent >= 0:
                apart, parent = apart - clear_in[parent], elements[parent].parent
            holds = not apart
        else:
            holds = not clear_long
        if not holds:
            hidden.add(n)
            continue
        element.kind = "content" if element.main else ""
        for i in inside[n]:
            doubts[i] -= 1
            if not doubts[i]:
                count_clear(blocks[i])


def _smoothness(blocks: list[Block]) -> list[dict[int, float]]:
    """Edges between each block and the next one, and the next one in the same element."""
    edges: list[dict[int, float]] = [{} for _ in blocks]

    def join(a: int, b: int) -> None:
        p, q = blocks[a].path, blocks[b].path
        same = next((i for i, (x, y) in enumerate(zip(p, q)) if x != y), min(len(p), len(q)))
        # Sibling paragraphs are two steps apart.
        weight = SMOOTHNESS / max(1, len(p) + len(q) - 2 * same - 1)
        edges[a][b] = edges[a].get(b, 0.0) + weight
        edges[b][a] = edges[b].get(a, 0.0) + weight

    last: dict[tuple[int, ...], int] = {}
    for i, block in enumerate(blocks):
        if i:
            join(i - 1, i)
        parent = block.path[:-1]
        if last.get(parent, i - 1) != i - 1:
            join(last[parent], i)
        last[parent] = i
    return edges


def minimum_cut(scores: list[float], edges: list[dict[int, float]]) -> list[bool]:
    """Labels of the cheapest cut: True on the source's side.

    A positive score is the capacity from the source, a negative one that to the sink;
    ``edges`` holds the capacities between nodes, which the search uses up.
    """
    left = list(scores)
    while True:
        # Steps from the nearest source; all shortest ways to sinks are then filled in one pass.
        steps = {i: 0 for i, x in enumerate(left) if x > NOTHING}
        sources, queue, reached = list(steps), deque(steps), False
        while queue:
            i = queue.popleft()
            reached = reached or left[i] < -NOTHING
            for j, room in edges[i].items():
                if room > NOTHING and j not in steps:
                    steps[j] = steps[i] + 1
                    queue.append(j)
        if not reached:
            return [i in steps for i in range(len(left))]
        untried = {i: list(edges[i]) for i in steps}
        for source in sources:
            _fill(source, left, edges, steps, untried)


def _fill(
    source: int, left: list[float], edges: list[dict[int, float]], steps: dict[int, int], untried: dict[int, list[int]]
) -> None:
    """Send what ``source`` has left to sinks, always one step further from the sources."""
    path = [source]
    while path and left[source] > NOTHING:
        i = path[-1]
        if left[i] < -NOTHING:
            hops = list(zip(path, path[1:]))
            flow = min(left[source], -left[i], *(edges[a][b] for a, b in hops))
            left[source] -= flow
            left[i] += flow
            for a, b in hops:
                edges[a][b] -= flow
                edges[b][a] += flow
            full = next((n for n, (a, b) in enumerate(hops) if edges[a][b] <= NOTHING), len(hops))
            del path[full + 1:]
            continue
        while untried[i]:
            j = untried[i][-1]
            if edges[i][j] > NOTHING and steps.get(j) == steps[i] + 1:
                path.append(j)
                break
            untried[i].pop()
        else:
            path.pop()
            if path:
                untried[path[-1]].pop()


def main_text(html: str) -> str:
    """The content blocks of a page, one a line."""
    parser = _Blocks(html)
    parser.feed(html)
    parser.close()
    blocks = parser.blocks
    labels = minimum_cut([b.score for b in blocks], _smoothness(blocks))
    return "\n".join(b.text for b, keep in zip(blocks, labels) if keep)


def extract_pages(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row per page: id, url, ``text`` and ``n_chars``, its length in characters.

    White space inside a block becomes one space, and character references are decoded.
    A NULL page, an empty one and one without content give an empty text; repeated pages
    each give a row.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = [main_text(h) if h else "" for h in batch.column("text").to_pylist()]
            yield pa.record_batch(
                [batch.column("id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())],
                names=["id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {kind}, url string, text string, n_chars long")
    return found.withColumnsRenamed({"id": id_col, "url": url_col})

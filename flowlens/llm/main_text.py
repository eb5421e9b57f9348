"""Main text of web pages by scoring the containers of their tag tree."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose content is never article text.
DROPPED = frozenset(
    "script style noscript template head title nav footer aside button select textarea input "
    "label datalist iframe object svg canvas audio video dialog menu".split()
)
#: Words in a class, id or role that mark page furniture, adverts, notices and reader comments.
FURNITURE = frozenset(
    "ad ads adv advert adverts advertisement sponsor sponsored promo banner sidebar nav navbar "
    "navigation menu breadcrumb breadcrumbs footer comment comments comentarios disqus reply replies "
    "respond cookie cookies consent notice notices alert popup modal newsletter subscribe signup share "
    "sharing social related recommended recommendations widget pagination pager toolbar masthead "
    "complementary contentinfo dialog search".split()
)
#: Those of them that mark elements with much text or articles of their own.
OTHERS = frozenset(
    "comment comments comentarios disqus reply replies respond cookie cookies consent related recommended "
    "recommendations".split()
)
BLOCKS = frozenset(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 "
    "h5 h6 header hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPHS = frozenset("p pre blockquote td li dd".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their end tag.
RAW = frozenset("script style textarea title noscript iframe".split())
#: Opening one of these ends an open element of the same set inside the nearest of its holders.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"}),
}
#: A comment or declaration, or the start of a tag up to its name.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)", re.S)
QUOTE = re.compile(r"=\s*([\"'])|>")
#: Elements nested deeper than this become siblings, as in browsers.
DEEPEST = 512
#: Holders above a paragraph that get points from it.
LEVELS = 24
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORDS = re.compile("[a-z]+")
#: Class names that tell what a page has or lacks.
ABOUT = re.compile(r"(?<![\w-])(?:no|has|with|without)[-_][\w-]+")


class Node:
    """An element with its own text runs and child elements in page order."""

    __slots__ = (
        "tag", "up", "parts", "dropped", "named", "titled", "score", "chars", "linked", "plain", "depth", "block", "article"
    )

    def __init__(self, tag: str, up: Node | None, dropped: bool = False, named: frozenset[str] = frozenset()):
        self.tag, self.up, self.dropped, self.named = tag, up, dropped, named
        self.titled = tag == "h1"
        self.depth = up.depth + 1 if up is not None else 0
        self.block = self if up is None or tag in BLOCKS else up.block  # the nearest block, itself included
        self.article = up is not None and (up.article or tag in ("article", "main"))
        self.parts: list[str | Node] = []
        self.score = 0.0
        self.chars = self.linked = self.plain = 0


def is_dropped(tag: str, attributes: str, up: Node) -> bool:
    if tag in DROPPED:
        return True
    if tag == "header" and not up.article:  # an article's own header holds its headline
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    return bool(
        re.search(r"\bhidden\b(?!\s*=\s*[\"']?until)|display\s*:\s*none", re.sub(r"(?<![\w-])[\w-]*-hidden", "", attributes))
    )


def furniture_words(tag: str, attributes: str) -> frozenset[str]:
    """The words of furniture in an element's class, id and role; ``no-comments`` or ``has-sidebar`` name none."""
    if not attributes or tag in ("html", "body"):
        return frozenset()
    named = " ".join(x for m in MARKS.findall(attributes) for x in m).lower()
    return FURNITURE.intersection(WORDS.findall(ABOUT.sub(" ", named)))


def tag_end(html: str, start: int) -> int:
    """The place of the ``>`` that ends a tag, or the page's end if there is none.

    A quoted value may hold ``>``.  A quote that never closes, or closes in the
    middle of a word, was left open: then the next ``>`` ends the tag.
    """
    while m := QUOTE.search(html, start):
        if m[1] is None:
            return m.start()
        close = html.find(m[1], m.end())
        if close < 0 or not (html[close + 1 : close + 2].isspace() or html[close + 1 : close + 2] in ("", "/", ">")):
            close = html.find(">", m.end())
            return len(html) if close < 0 else close
        start = close + 1
    return len(html)


def parse(html: str) -> Node:
    """The tag tree; unclosed and stray tags are taken as browsers take them."""
    at = root = Node("", None)
    end, lower = 0, None
    opened: Counter[str] = Counter()  # tags of the open elements

    def close(x: Node) -> Node:
        """End the open element ``x`` and all in it."""
        inner = at
        while inner is not x.up:
            opened[inner.tag] -= 1
            inner = inner.up
        return inner

    while m := MARKUP.search(html, end):
        if m.start() > end:
            at.parts.append(html[end : m.start()])
        end = m.end()
        if m[2] is None:
            continue
        stop = tag_end(html, end)
        attributes, end = html[end:stop], stop + 1
        tag = m[2].lower()
        if m[1]:
            if opened[tag]:
                x = at
                while x.tag != tag:
                    x = x.up
                at = close(x)
            continue
        if tag in VOID:
            at.parts.append(Node(tag, at))
            continue
        if tag in BLOCKS and at.block.tag == "p":  # a block ends an open paragraph, and inline elements left open in it
            at = close(at.block)
        if tag in ENDS and any(opened[x] for x in ENDS[tag][0]):
            same, holders = ENDS[tag]
            x, found = at, None
            while x is not None and x.tag not in holders:
                found = x if x.tag in same else found
                x = x.up
            at = close(found) if found is not None else at
        if at.depth >= DEEPEST:
            at = close(at)
        node = Node(tag, at, is_dropped(tag, attributes, at), furniture_words(tag, attributes))
        at.parts.append(node)
        opened[tag] += 1
        if tag in RAW:
            lower = lower or html.lower()
            stop = lower.find(f"</{tag}", end) if len(lower) == len(html) else html.find(f"</{tag}", end)
            end = len(html) if stop < 0 else stop
        at = node
    if end < len(html):
        at.parts.append(html[end:])
    return root


def walk(top: Node) -> Iterator[tuple[str, Node | str, Node]]:
    """``(open | text | close, item, holder)`` in page order, without dropped elements."""
    stack = [(top, iter(top.parts))]
    while stack:
        node, rest = stack[-1]
        item = next(rest, None)
        if item is None:
            stack.pop()
            yield "close", node, node
        elif isinstance(item, str):
            yield "text", item, node
        elif not item.dropped:
            yield "open", item, node
            stack.append((item, iter(item.parts)))


def measure(root: Node) -> tuple[list[Node], list[Node]]:
    """Count the text outside links of all elements; returns those named as furniture, and the articles."""
    named: list[Node] = []
    articles: list[Node] = []
    links = root.plain = 0
    for what, item, node in walk(root):
        if what == "open":
            links += item.tag == "a"
            item.plain = 0
        elif what == "text":
            node.plain += 0 if links else len(item.strip())
        else:
            links -= node.tag == "a"
            if node.up is not None:
                node.up.plain += node.plain
                node.up.titled |= node.titled
            if node.tag == "main" or node.tag == "article" and not node.named:
                articles.append(node)
            elif node.named and node.tag != "article":
                named.append(node)
    return named, articles


def drop_furniture(root: Node) -> None:
    """Drop the elements named as furniture, but not those that hold the article or most of its text."""
    named, articles = measure(root)
    if not named:
        return
    # text of others can be longer than the article, and hold articles
    others = [x for x in named if not OTHERS.isdisjoint(x.named) and not x.titled and x.plain < root.plain]
    if others:
        for x in others:
            x.dropped = True
        named, articles = measure(root)
    core, holders = root, set()
    for tag in ("main", "article"):
        if same := [x for x in articles if x.tag == tag and x.plain]:
            x = core = max(same, key=lambda x: x.plain)
            while x is not None:
                holders.add(x)
                x = x.up
    inside = {item for what, item, _ in walk(core) if what == "open"}
    for x in named:
        x.dropped = x not in holders and not (x in inside and 2 * x.plain > core.plain)


def score(root: Node) -> list[Node]:
    """Let every paragraph pass points to its ancestors; returns the containers with points."""
    found: list[Node] = []
    links = 0
    for what, item, node in walk(root):
        if what == "open":
            links += item.tag == "a"
        elif what == "text":
            n = len(item.strip())
            node.chars += n
            node.linked += n if links else 0
            holder = node.block
            if n and not links:
                # 1 for each 100 characters, 1 for each comma; half to the next holder, then a third ...
                points = n / 100 + sum(map(item.count, ",،、，"))
                if holder.tag in PARAGRAPHS or holder.tag in HEADINGS:
                    holder = holder.up
                for share in range(1, LEVELS + 1):
                    if holder is None:
                        break
                    if not holder.score:
                        found.append(holder)
                    holder.score += points / share
                    holder = holder.up
        else:
            links -= node.tag == "a"
            if node.up is not None:
                node.up.chars += node.chars
                node.up.linked += node.linked
    for x in found:
        x.score *= 1 - x.linked / max(1, x.chars)
    return found


def blocks(top: Node) -> list[str]:
    """The text blocks below ``top``, references decoded and white space made single spaces."""
    out, run = [], []

    def close() -> None:
        if run:
            if text := " ".join(unescape("".join(run)).split()):
                out.append(text)
            run.clear()

    for what, item, node in walk(top):
        if what == "text":
            run.append(item)
        elif (item if what == "open" else node).tag in BLOCKS:
            close()
        elif what == "open" and item.tag == "br":
            run.append(" ")
    close()
    return out


def extract(html: str | None) -> str:
    """Main text of one page: all of the article around the best container.

    The nearest ``article`` or ``main`` is kept whole.  From there up to the outermost
    one, or to the whole page if there is none, blocks that are mostly links are left
    out as menus.  Siblings of the outermost one stay if they read like it.
    """
    root = parse(html or "")
    drop_furniture(root)
    found = score(root)
    if not found:
        return "\n".join(blocks(root))
    best = max(found, key=lambda x: x.score)
    above = [best]
    while above[-1].up is not None:
        above.append(above[-1].up)
    marked = [i for i, x in enumerate(above) if x.tag in ("article", "main")]
    whole, top = (marked[0], marked[-1]) if marked else (0, len(above) - 1)

    def alike(x: Node) -> bool:
        prose = x.tag == "p" and x.chars > 80 and x.linked < 0.25 * x.chars
        return x.score >= max(1.0, 0.2 * best.score) or prose

    for inner, outer in zip(above[whole:top], above[whole + 1 :]):
        for x in outer.parts:
            if isinstance(x, Node) and x is not inner and x.tag in BLOCKS and x.tag not in HEADINGS:
                x.dropped = x.dropped or (2 * x.linked > x.chars and not alike(x))
    kept = []
    for x in above[top].up.parts if above[top].up is not None else [above[top]]:
        if isinstance(x, Node) and not x.dropped and (x is above[top] or x.tag == "h1" or alike(x)):
            kept += blocks(x)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    Each page's tag tree is scored: paragraphs pass points for length and commas
    to their ancestors, discounted by link density; the article around the best
    container is kept whole, headings and short blocks included.  Menus, footers, controls of forms,
    scripts, adverts, notices and reader comments are cut out first; an element only
    named like one stays if it holds the article.  Blocks are joined by line
    breaks.  A null or empty page, or one without text, gives an empty text.
    Repeated rows give repeated results; other columns are ignored.  The work grows
    in line with a page's length, whatever its tags; a tag left open at a quote ends at
    the next ``>``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([extract(x.as_py()) for x in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), texts], ["page_id", "url", "text"]
            )

    rows = pages.select("page_id", "url", "html")
    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"page_id {kind}, url string, text string").withColumn(
        "n_chars", F.length("text").cast("long")
    )

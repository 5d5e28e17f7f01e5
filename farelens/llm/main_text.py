"""Main text of web pages by composite text density.

Elements that never hold an article are taken out. For every other node of the
page's tree the characters per tag, adjusted for links, are its density; the
node whose children have the largest sum of densities is the core of the
article, widened to its parents for as long as they are as dense as the body.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

#: Elements that are left out with all they hold.
NEVER = frozenset("head script style noscript template nav footer aside form button select textarea input iframe object svg canvas menu dialog title".split())
#: Elements whose start and end part blocks of text.
BLOCKS = frozenset("address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html li main ol p pre "
                   "section summary table tbody td tfoot th thead tr ul".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title".split())
#: Names of menus, notices, adverts and comments in an element's class, id or role.
ASIDE = re.compile(r"ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|navigation|newsletter|"
                   r"notice|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|widget", re.I)
#: What may stand beside these in a compound name. With any other word it names a subject: "notice-of-award" is no notice.
PLAIN = re.compile(r"\d*|area|bar|block|body|bottom|box|buttons?|container|content|form|global|header|icons?|inner|items?|left|links?|list|main|message|module|outer|page|panel|policy|primary|right|"
                   r"secondary|section|site|slot|thread|top|unit|wrap|wrapper", re.I)
#: Deeper elements stay beside their parents, as in browsers, so that broken pages take no longer than others.
DEEPEST = 500

_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>")
_BROKEN_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)([^>]*)>")
_OTHER = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>", re.S)
_START = re.compile(r"<[a-zA-Z/!?]")
_NAMED = re.compile(r"(?:^|\s)(class|id|role|hidden|style|aria-hidden)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?", re.I)
_SPACE = re.compile(r"\s+")
#: A start tag of the key ends an open element of the values.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Node:
    __slots__ = ("chars", "children", "density", "depth", "left_out", "link_chars", "link_tags", "name", "parent", "tags")

    def __init__(self, name: str, parent: Node | None, left_out: bool = False) -> None:
        self.name, self.parent, self.left_out = name, parent, left_out
        self.children: list[Node | str] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0
        self.depth = parent.depth + 1 if parent else 0


def _names_aside(value: str) -> bool:
    """Does a class, id or role name something beside the article, and nothing else?"""
    for name in value.split():
        parts = re.split("[_-]", name)
        if any(ASIDE.fullmatch(x) for x in parts) and all(ASIDE.fullmatch(x) or PLAIN.fullmatch(x) for x in parts):
            return True
    return False


def _left_out(name: str, attributes: str, parent: Node) -> bool:
    if name in NEVER or (name == "header" and not _within(parent, "article", "main")):
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    for key, value in _NAMED.findall(attributes):
        key, value = key.lower(), value.strip("\"'")
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "style" and re.search(r"display\s*:\s*none", value, re.I)):
            return True
        if key in ("class", "id", "role") and _names_aside(value):
            return True
    return False


def _within(node: Node | None, *names: str) -> bool:
    while node is not None and node.name not in names:
        node = node.parent
    return node is not None


def parse(page: str) -> Node:
    """The page as a tree; unclosed and stray tags are put right as browsers do for common cases."""
    root = at = Node("html", None)
    i = text_from = 0
    tag = _TAG
    while start := _START.search(page, i):
        found = _OTHER.match(page, start.start()) or tag.match(page, start.start())
        if not found and tag is _TAG:  # a quote that never ends; from here on, tags end at the first bracket
            tag = _BROKEN_TAG
            found = tag.match(page, start.start())
        if not found:
            i = start.end()
            if page.find(">", i) < 0:
                break
            continue
        if start.start() > text_from:
            at.children.append(html.unescape(page[text_from : start.start()]))
        i = text_from = found.end()
        if found.re is _OTHER:
            continue
        closing, name, attributes = found.groups()
        name = name.lower()
        if closing:
            node = at
            while node is not None and node.name != name:
                node = None if name not in BLOCKS and node.name in BLOCKS else node.parent
            if node is not None and node.parent is not None:
                at = node.parent
            continue
        if name in ("html", "body") and at is root:
            continue
        if name in BLOCKS or name in _ENDS:
            ended, node = _ENDS.get(name, {"p"}), at
            while node.parent is not None and node.name not in ended and (node.name not in BLOCKS):
                node = node.parent
            if node.name in ended and node.parent is not None:
                at = node.parent
        child = Node(name, at, _left_out(name, attributes, at))
        at.children.append(child)
        if name in RAW:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, i)
            i = text_from = end.end() if end else len(page)
        elif name not in VOID and not attributes.endswith("/") and child.depth < DEEPEST:
            at = child
    if text_from < len(page):
        at.children.append(html.unescape(page[text_from:]))
    return root


def _in_order(root: Node) -> list[Node]:
    """All nodes that may hold text, parents before children, without recursion."""
    nodes, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        nodes.append(node)
        waiting.extend(x for x in reversed(node.children) if isinstance(x, Node) and not x.left_out)
    return nodes


def _measure(root: Node) -> list[Node]:
    nodes = _in_order(root)
    for node in reversed(nodes):
        node.chars += sum(len(x.strip()) for x in node.children if isinstance(x, str))
        if node.name == "a":
            node.link_chars, node.link_tags = node.chars, node.tags + 1
        if node.parent is not None:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    body_share = root.link_chars / max(root.chars, 1)
    for node in nodes:
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = math.log(node.chars / plain * node.link_chars + body_share * node.chars + math.e)
            links = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            node.density = node.chars / max(node.tags, 1) * math.log(max(links, 1.0) + 1) / math.log(base + 1)
    return nodes


def article(root: Node) -> Node:
    """The node that holds the article."""
    nodes = _measure(root)
    core = max(nodes, key=lambda x: sum(c.density for c in x.children if isinstance(c, Node) and not c.left_out))
    if not any(isinstance(c, Node) and c.density for c in core.children):
        return root
    top, node = core, core
    while node.parent is not None and node.parent is not root and node.parent.density >= root.density:
        top = node = node.parent
    while node is not None:
        if node.name in ("article", "main"):
            return node
        node = node.parent
    return top


def block_texts(node: Node) -> list[str]:
    """Texts of the node's blocks in page order, with white space made single."""
    blocks, parts = [], []

    def close() -> None:
        if text := _SPACE.sub(" ", "".join(parts)).strip():
            blocks.append(text)
        parts.clear()

    waiting: list[Node | str | None] = [node]
    while waiting:
        x = waiting.pop()
        if x is None:
            close()
        elif isinstance(x, str):
            parts.append(x)
        elif not x.left_out:
            if x.name in BLOCKS:
                close()
                waiting.append(None)
            elif x.name == "br":
                parts.append(" ")
            waiting.extend(reversed(x.children))
    close()
    return blocks


def main_text(page: str | None) -> str:
    """The article of an HTML page, one line for each block; empty if there is none."""
    return "\n".join(block_texts(article(parse(page)))) if page else ""


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [main_text(x.as_py()) for x in batch.column("html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
                                         names=["page_id", "url", "text", "n_chars"])


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Null and empty pages, and pages without an article, have an empty text.
    """
    return pages.selectExpr("CAST(page_id AS long) page_id", "CAST(url AS string) url", "CAST(html AS string) html").mapInArrow(
        _extract, "page_id long, url string, text string, n_chars long")


def main_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every row of the ``pages`` table."""
    return main_texts(spark.read.parquet(f"{data_dir}/pages.parquet"))

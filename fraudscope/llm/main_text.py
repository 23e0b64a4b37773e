"""Main text of web pages by composite text density.

Every element's density is its number of characters per tag, lowered by the share
of them in links (Sun et al., "DOM Based Content Extraction via Text Density",
SIGIR 2011). The element whose children have the largest sum of densities holds the
article. The lowest density on the path from there to the body is the threshold for
further parts: of each element that reaches it, the part with the largest sum is taken.
Menus, forms, adverts, comments and the like are left out beforehand, unless
the page's text would go with them.
"""

from __future__ import annotations

import heapq
import html
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"']|\"[^\"]*\"|'[^']*')*(?<=/)>|<(script|style|noscript|template|iframe|svg|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
#: Elements and whole names in class, id or role that mark what isn't part of an article; "_" counts as "-".
LEFT_OUT_TAGS = frozenset("nav footer aside form button select head dialog".split())
COMMENT_NAMES = frozenset(
    "comment comments discussion replies comment-list comments-list comments-area comments-section comment-section comment-form respond "
    "disqus-thread".split())
LEFT_OUT_NAMES = COMMENT_NAMES | frozenset(
    "ad ads advert adverts advertisement sponsored banner promo cookie cookies consent notice popup modal newsletter subscribe "
    "nav navbar navigation menu breadcrumb breadcrumbs sidebar complementary footer contentinfo header masthead search "
    "share social related "
    "ad-banner ad-box ad-container ad-slot ad-unit ad-wrapper cookie-banner cookie-bar cookie-consent cookie-notice consent-banner "
    "newsletter-signup newsletter-form subscribe-form main-nav main-menu main-navigation nav-bar nav-menu site-nav site-navigation top-nav "
    "side-bar left-sidebar right-sidebar sidebar-left sidebar-right site-footer page-footer site-header page-header search-form search-box "
    "search-bar share-buttons social-links social-share social-media related-posts related-articles related-links related-content".split())
#: A left-out element is kept after all if the text outside it is shorter than this many times its own.
LEAST_OUTSIDE, LEAST_BESIDE_COMMENTS = 1.0, 0.1
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCK_TAGS = frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html "
    "li main ol p pre section summary table tbody td tfoot th thead title tr ul".split())
#: Elements that only format text; they are no nodes of the tree, so bold text isn't denser or thinner than plain.
INLINE_TAGS = frozenset("abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
#: Start tags that end an open element of the given kinds, up to the nearest container.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_CONTAINERS = frozenset("html body article section main div table ul ol dl td th blockquote figure".split())


class Node:
    __slots__ = ("tag", "parts", "out", "chars", "tags", "link_chars", "link_tags", "density", "total", "least", "best")

    def __init__(self, tag: str, out: bool = False, least: float = 0.0):
        self.tag, self.parts, self.out = tag, [], out  # parts: texts and nodes in order of the page
        self.least = least  # text outside a left-out element, as a multiple of its own, below which it is kept


def parse(page: str) -> Node:
    """A tree of the page; tolerates missing and stray end tags."""
    root = Node("html")
    stack, at = [root], 0
    for m in _TOKEN.finditer(page):
        if m.start() > at:
            stack[-1].parts.append(html.unescape(page[at : m.start()]))
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag or tag == "html":
            continue
        if m[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
            continue
        ended = {"p"} if tag in BLOCK_TAGS else set()
        ended |= _ENDS.get(tag, set())
        if ended:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ended:
                    del stack[i:]
                    break
                if stack[i].tag in _CONTAINERS:
                    break
        out = tag in LEFT_OUT_TAGS or (tag == "header" and not any(n.tag in ("article", "main") for n in stack))
        least = LEAST_OUTSIDE if tag == "form" else 0.0
        if not out and m[4] and tag not in ("body", "article", "main"):
            names = " ".join(a or b or c for a, b, c in _NAMES.findall(m[4])).lower()
            names = names.replace("_", "-").split()
            out = not LEFT_OUT_NAMES.isdisjoint(names)
            least = LEAST_OUTSIDE if COMMENT_NAMES.isdisjoint(names) else LEAST_BESIDE_COMMENTS
        if tag == "br":
            stack[-1].parts.append(" ")
        if tag == "br" or tag in INLINE_TAGS and not out:
            continue
        node = Node(tag, out, least)
        stack[-1].parts.append(node)
        if tag not in VOID_TAGS and not m[4].endswith("/"):
            stack.append(node)
    if at < len(page):
        stack[-1].parts.append(html.unescape(page[at:]))
    _keep_page_text(root)
    return root


def _keep_page_text(root: Node) -> None:
    """Take back left-out elements that hold the page's text; in a page with article or main elements only theirs counts."""

    def inside(top: Node, article: bool, nested: bool = False) -> tuple[int, list[tuple[Node, bool]]]:
        """Characters of an element and its left-out ones that can be taken back; ``nested`` counts these in, except comments."""
        chars, out, todo = 0, [], [(top, article)]
        while todo:
            node, article = todo.pop()
            article = article or node.tag in ("article", "main")
            for p in node.parts:
                if isinstance(p, str):
                    chars += len(p.strip()) if article else 0
                elif not p.out or nested and p.least == LEAST_OUTSIDE:
                    todo.append((p, article))
                elif p.least:
                    out.append((p, article))
        return chars, out

    def has_article(top: Node) -> bool:
        todo = [top]
        while todo:
            node = todo.pop()
            if node.tag in ("article", "main"):
                return True
            todo.extend(p for p in node.parts if isinstance(p, Node) and (not p.out or p.least))
        return False

    outside, out = inside(root, not has_article(root))
    largest, number = [], 0
    while out or largest:
        for node, article in out:
            number += 1
            heapq.heappush(largest, (-inside(node, article, nested=True)[0], number, node, article))
        size, _, node, article = heapq.heappop(largest)
        out = []
        if outside < node.least * -size:
            node.out = False
            chars, out = inside(node, article)
            outside += chars


def _preorder(root: Node) -> list[Node]:
    todo, out = [root], []
    while todo:
        node = todo.pop()
        out.append(node)
        todo.extend(p for p in reversed(node.parts) if isinstance(p, Node) and not p.out)
    return out


def _measure(root: Node) -> None:
    nodes = _preorder(root)
    for node in reversed(nodes):  # children before parents
        children = [p for p in node.parts if isinstance(p, Node) and not p.out]
        node.chars = sum(len(p.strip()) for p in node.parts if isinstance(p, str)) + sum(c.chars for c in children)
        node.tags = sum(c.tags + 1 for c in children)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(c.link_chars for c in children)
        node.link_tags = node.tags if link else sum(c.link_tags + (c.tag == "a") for c in children)
    share = root.link_chars / max(1, root.chars)
    for node in reversed(nodes):
        c, t, lc, lt = node.chars, max(1, node.tags), node.link_chars, max(1, node.link_tags)
        base = math.log(c / max(1, c - lc) * lc + share * c + math.e)
        node.density = c / t * math.log(max(1.0, c / max(1, lc) * t / lt), base) if c and base > 1 else 0.0
        if c and not lc:
            node.density = max(node.density, c / t)  # without links, plain characters per tag
        node.best = node  # best: the node with the largest sum in the subtree, the first of equal ones
        children = [p for p in node.parts if isinstance(p, Node) and not p.out]
        node.total = sum(c.density for c in children)
        for child in children:
            if child.best.total > node.best.total:
                node.best = child.best


def _chosen(body: Node) -> set[int]:
    """Ids of the nodes whose whole subtrees are the main text."""
    nodes = _preorder(body)
    best = body.best
    if not best.total:
        return {id(body)}
    parent = {id(p): n for n in nodes for p in n.parts if isinstance(p, Node)}
    threshold, node = best.density, best
    while node is not body:
        node = parent[id(node)]
        threshold = min(threshold, node.density)
    chosen, todo = {id(best)}, [body]
    while todo:
        node = todo.pop()
        if id(node) in chosen:
            continue
        for child in (p for p in node.parts if isinstance(p, Node) and not p.out):
            if child.density >= threshold:
                inside = child.best
                chosen.add(id(inside if inside.total > child.density else child))
            todo.append(child)
    return chosen


def main_text(page: str) -> str:
    """The article's blocks in order of the page, with an empty line between them."""
    root = parse(page)
    body = next((n for n in _preorder(root) if n.tag == "body"), root)
    _measure(body)
    chosen = _chosen(body)
    blocks: list[list[str]] = [[]]
    todo: list = [(body, id(body) in chosen)]
    while todo:
        part, inside = todo.pop()
        if part is None:
            blocks.append([])
        elif isinstance(part, str):
            if inside:
                blocks[-1].append(part)
        elif not part.out:
            inside = inside or id(part) in chosen
            block = part.tag in BLOCK_TAGS
            if block:
                blocks.append([])
                todo.append((None, inside))
            todo.extend((p, inside) for p in reversed(part.parts))
    texts = (" ".join("".join(b).split()) for b in blocks)
    return "\n\n".join(t for t in texts if t)


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Per row ``(id_col, url_col, text, n_chars)``; a null, empty or textless page has an empty text."""

    def run(batches):
        for batch in batches:
            texts = [main_text(x.as_py() or "") for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                [id_col, url_col, "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, F.col(url_col).cast("string"), html_col).mapInArrow(run, f"`{id_col}` {kind}, `{url_col}` string, text string, n_chars long")

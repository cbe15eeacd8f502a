"""Main text of web pages by tree scoring.

Text blocks pass points for length and commas to the elements around them;
an element's points are discounted by its share of link text. The best
container is kept with those of its siblings that read like text, after
menus, headers, footers, sidebars, forms, adverts, notices and comments are cut.
What looks like one of these but holds the article itself is only a frame around it and stays.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.arrays import pieces

# A comment, an element without readable text up to its end tag, a declaration, or a tag with its attributes.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|iframe|svg|math|select|object|title)\b[^>]*+(?:>.*?(?:</\1\s*+>|\Z)|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^>"'])*+)(?:>|\Z)"""
    r"|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

# Elements that stand inside a line of text and don't end a block.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that seldom hold the article's text.
DROPPED = frozenset("head nav footer aside form button menu dialog input".split())
# An opening tag of the key ends open elements of these names, up to the nearest of the barriers.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BARRIERS = frozenset("ul ol dl table body article main section div".split())
# Names in class, id and role that mark what surrounds an article, also when joined: "cookie-notice".
BOILERPLATE = frozenset(
    "ad ads adv advert advertisement adverts banner sponsor sponsored promo promotion sidebar aside menu menubar nav navbar navigation navigator "
    "breadcrumb breadcrumbs footer header masthead comment comments commentlist disqus respond reply replies cookie cookies consent gdpr notice alert "
    "notification popup modal overlay newsletter subscribe subscription signup login share sharing social related recommended widget toolbar "
    "search complementary contentinfo dialog pagination pager tags copyright disclaimer hidden".split()
)
# Words that leave the sense of such a name as it is: "site-footer", but not "no-sidebar" or "content-sidebar-wrap".
NEUTRAL = frozenset(
    "site page main global primary secondary top bottom left right post posts entry article articles story item items block box bar section area "
    "list links link buttons button icons inner body text title form wrap wrapper container".split()
)
# What has prose of its own, often more than the article: its length doesn't show that it holds the article.
APART = frozenset("nav footer aside dialog menu".split())
APART_NAMES = frozenset(
    "ad ads adv advert advertisement adverts banner sponsor sponsored promo promotion comment comments commentlist disqus respond reply replies footer "
    "cookie cookies consent gdpr notice alert notification popup modal dialog newsletter subscribe subscription signup related recommended copyright disclaimer".split()
)


class Element:
    """An element of the page tree with the text it holds; ``mark`` says what it looks like: "", "frame" or "apart"."""

    __slots__ = ("children", "cut", "in_article", "links", "mark", "name", "parent", "points", "size")

    def __init__(self, name: str, parent: Element | None, mark: str):
        self.name, self.parent, self.mark, self.cut = name, parent, mark, False
        self.in_article = name in ("article", "main") or (parent is not None and parent.in_article)
        self.children: list[Element | str] = []
        self.points, self.size, self.links = 0.0, 0, 0


def _mark(name: str, attributes: str, article: bool) -> str:
    if name in APART:
        return "apart"
    found = "frame" if name in DROPPED or (name == "header" and not article) else ""
    if not attributes.strip() or name in ("html", "body", "article", "main"):
        return found
    for key, value in _ATTRIBUTE.findall(attributes):
        key, value = key.lower(), value.strip("\"'").lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "style" and "display:none" in value.replace(" ", "")):
            found = "frame"
        elif key in ("class", "id", "role"):
            for whole in value.split():
                words = set(re.findall(r"[^\W\d_]+", whole))
                if words <= BOILERPLATE | NEUTRAL and not words.isdisjoint(BOILERPLATE):
                    if not words.isdisjoint(APART_NAMES):
                        return "apart"
                    found = "frame"
    return found


def parse(html: str) -> Element:
    """Build the tree of block elements; a block is a text run between block tags, with white space as one space."""
    root = at = Element("html", None, "")
    elements, blocks = [root], []
    run: list[str] = []
    linked = in_link = 0
    last = 0
    still_open: Counter[str] = Counter()  # names of the elements around the current place

    def leave(element: Element) -> None:
        nonlocal at
        while at is not element.parent:
            still_open[at.name] -= 1
            at = at.parent

    def close() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(run)).split())
        run.clear()
        if text:
            at.children.append(text)
            blocks.append((at, text, min(linked, len(text))))
        linked = 0

    for match in _MARKUP.finditer(html):
        if match.start() > last:
            run.append(html[last : match.start()])
            linked += in_link * (match.start() - last)
        last = match.end()
        name = (match[3] or match[6] or "").lower()
        if not name:
            continue
        ending = match[2] or match[5]
        if name in INLINE:
            if name == "br":
                run.append(" ")
            elif name == "a":
                in_link = int(not ending)
            continue  # an inline element ends no block, so its text stays with the line
        close()
        if ending:
            if still_open[name] > 0:
                up = at
                while up.name != name:
                    up = up.parent
                leave(up)
            continue
        if at.name == "p":  # no block stands inside a paragraph
            leave(at)
        up = at
        while up is not None and up.name not in BARRIERS and name in ENDS:
            if up.name in ENDS[name]:
                leave(up)
            up = up.parent
        child = Element(name, at, _mark(name, match[4] or match[7] or "", at.in_article))
        at.children.append(child)
        elements.append(child)
        if name not in VOID:
            at = child
            still_open[name] += 1
        in_link = 0
    run.append(html[last:])
    close()
    _cut(elements, blocks)
    _award(elements, blocks)
    return root


def _worth(text: str) -> float:
    return 1 + text.count(",") + min(len(text) / 100, 3)


def _cut(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> None:
    """Cut the marked elements with all they hold, except those around the article.

    These hold <main>, or the <article> with the most points unless the unmarked
    text outweighs it by far, or most of the page's points unless an unmarked
    <article> or <main> has a fair part. Text that stands apart, such as
    comments, counts only if nothing else would be left.
    """
    if not any(item.mark for item in elements):
        return
    marked, apart = set(), set()  # elements inside of such, or such themselves
    for item in elements:
        if item.mark or item.parent in marked:
            marked.add(item)
        if item.name != "main" and (item.mark == "apart" or item.parent in apart):
            apart.add(item)
    worth = [(at, _worth(text) * (1 - linked / len(text))) for at, text, linked in blocks]
    for passed in (apart, set()):
        points = dict.fromkeys(elements, 0.0)
        for at, value in worth:
            points[at] += value * (at not in passed)
        free = sum(points[item] for item in elements if item not in marked)
        for item in reversed(elements[1:]):
            points[item.parent] += points[item]
        holders = [item for item in elements if item.name == "main" and points[item]]
        article = max((item for item in elements if item.name == "article"), key=points.get, default=None)
        if article and points[article] and 4 * points[article] >= free:
            holders.append(article)
        open_article = max((points[item] for item in elements if item.name in ("article", "main") and item not in marked), default=0)
        kept = {item for item in elements if points[item] > max(points[elements[0]] / 2, 10 * open_article)}
        for item in holders:
            while item is not None and item not in kept:  # what is around a kept element is kept already
                kept.add(item)
                item = item.parent
        for item in elements[1:]:
            item.cut = item.parent.cut or bool(item.mark and item not in kept)
        if any(value and not at.cut for at, value in worth):
            return


def _award(elements: list[Element], blocks: list[tuple[Element, str, int]]) -> None:
    """Pass the points of all blocks to their elements and, halving, to those above; lengths go up in full."""
    for at, text, linked in blocks:
        if not at.cut:
            holder = at.parent if at.name == "p" and at.parent is not None else at  # a paragraph is no container of its own
            holder.points += _worth(text)
            at.size += len(text)
            at.links += linked
    for item in reversed(elements[1:]):
        item.parent.points += item.points / 2
        item.parent.size += item.size
        item.parent.links += item.links


def _blocks(element: Element) -> list[str]:
    found: list[str] = []
    stack: list[Element | str] = [element]
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            found.append(item)
        elif not item.cut:
            stack.extend(reversed(item.children))
    return found


def main_text(html: str | None) -> str:
    """The article of a page: blocks in page order, joined by one space; empty if there is none."""
    root = parse(html or "")
    best, top, stack = root, 0.0, [root]
    while stack:
        item = stack.pop()
        if isinstance(item, str) or item.cut:
            continue
        score = item.points * (1 - item.links / max(item.size, 1))
        if score > top:
            best, top = item, score
        stack.extend(item.children)
    while best.in_article and best.name not in ("article", "main"):  # the author marked where the article begins and ends
        best = best.parent
    if best.parent is None or best.name == "main":
        return " ".join(_blocks(best))
    kept: list[str] = []
    for item in best.parent.children:
        if isinstance(item, str):
            kept += [item] * (best.name != "article")
        elif item is best or _belongs(item, best):
            kept += _blocks(item)
    return " ".join(kept)


def _belongs(item: Element, best: Element) -> bool:
    """Whether a sibling of the best container reads like text; beside an <article>, only its further parts do."""
    if best.name == "article":
        return item.name == "article" and item.links < 0.3 * item.size
    return re.fullmatch("h[1-6]", item.name) is not None or item.links < 0.3 * item.size


def extract(pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text, n_chars. Null pages give an empty text."""

    def run(batches):
        for part in pieces(batches, "html"):
            texts = [main_text(html) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")

"""The main text of web pages, by a wrapper induced for each host.

Pages of one host come from the same template.  Their DOM trees are aligned by
simple tree matching, which pairs as many nodes with equal labels as possible,
top down and in order.  The aligned tree knows for each place on how many pages it
has text, whether that text is always the same, and how much of it is links.
Places with constant text belong to the template, varying ones are slots.  The main
text is what a page has in its slots, without menus, adverts and the like, and the
constant headings and lines between them.  Where an article element holds most of
the varying text, only its slots count.  That is decided for each page by its own
places, so a host may have several layouts.

Trees are aligned where the pages are; only the aligned trees, whose size does not
depend on the number of pages, are brought together for each host.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapline.llm.tables import read
from trapline.session import stored

#: A comment or declaration, or a tag.  Quotes enclose a value only right after its equals sign.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([A-Za-z][A-Za-z0-9:-]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^<>])*+)>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

#: Elements without content, elements whose content is not markup, and elements that do not break a line of text.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg"}
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements that hold text rather than parts of a page, which is where the search for the main place ends.
TEXTUAL = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "pre", "blockquote", "figure", "table"}
#: Elements that never hold main text, and names that tell so of any other element.
OUTSIDE = {"nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head"}
OUTSIDE_NAMES = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header menu "
    "modal nav navbar navigation newsletter notice notices popup promo promotion related respond share sharing sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
#: Words that change nothing about such a name, as in ``site-footer`` or ``comments-area``.
NEUTRAL_NAMES = set("area bar block bottom box container global inner left links list main page right section site top widgets wrap wrapper".split())
#: Elements that keep their text whatever they are called.
NEVER_OUTSIDE = {"html", "body", "main", "article"}
#: Names of what readers wrote, which may well be longer than the article.
COMMENT_NAMES = {"comment", "comments", "disqus", "respond"}
#: Pages needed to call a text constant, the share of links that makes a menu, and the share of the text that makes an article.
LEAST_PAGES = 3
MENU_LINKS = 0.6
MAIN_SHARE = 0.5
#: The text of one page in the units of ``chars`` and ``links``, so that long pages weigh no more than short ones.
WHOLE = 10**9
#: Elements nested deeper than this have no place of their own; their text counts for the last one that has.
DEEPEST = 100


class Place:
    """A node of an aligned tree: how many pages have text here, the range of that text's hashes, and its shares of their text."""

    __slots__ = ("label", "kids", "pages", "low", "high", "chars", "links", "next")

    def __init__(self, label: str, pages: int = 0, low: int = 1 << 32, high: int = -1, chars: int = 0, links: int = 0, kids: tuple | list = ()):
        self.label, self.pages, self.low, self.high, self.chars, self.links = label, pages, low, high, chars, links
        self.kids = [Place(*k) for k in kids]
        self.next = 0

    def row(self) -> list:
        return [self.label, self.pages, self.low, self.high, self.chars, self.links, [k.row() for k in self.kids]]

    def child(self, label: str) -> Place:
        """The next child with this label; repeated elements, such as the items of a list, share one place."""
        for i in range(self.next, len(self.kids)):
            if self.kids[i].label == label:
                self.next = i
                break
        else:
            self.kids.append(Place(label))
            self.next = len(self.kids) - 1
        self.kids[self.next].next = 0
        return self.kids[self.next]


def _outside_name(name: str) -> str:
    """The word that puts an element called ``name`` outside the main text, if the whole name says so."""
    words = [w for w in re.split(r"[^a-z]+", name.lower()) if w]
    telling = [w for w in words if w in OUTSIDE_NAMES]
    return telling[0] if telling and all(w in OUTSIDE_NAMES or w in NEUTRAL_NAMES for w in words) else ""


def _label(tag: str, attributes: str) -> str:
    if "=" not in attributes or tag in NEVER_OUTSIDE:
        return tag
    names = sorted(filter(None, (_outside_name(n) for m in NAMED.findall(attributes) for n in "".join(m).split())))
    return f"{tag} {names[0]}" if names else tag


def _rename(place: Place) -> int:
    """Take back the names of elements that hold most of a page's text, comments aside; return the text below ``place``."""
    total = place.chars + sum(_rename(k) for k in place.kids)
    tag, _, name = place.label.partition(" ")
    if name and name not in COMMENT_NAMES and total > WHOLE // 2:
        place.label = tag
    return total


def parse(page: str | None) -> tuple[Place, list[tuple[Place, str]]]:
    """The tree of a page and its blocks of text in order, each with its place."""
    root, blocks, text, linked = Place("page"), [], [], 0
    stack, buried, at, page = [root], 0, 0, page or ""

    def close() -> None:
        nonlocal linked
        block = " ".join(html.unescape("".join(text)).split())
        if block:
            place = stack[-1]
            blocks.append((place, block))
            place.pages, place.chars, place.links = 1, place.chars + len(block), place.links + min(linked, len(block))
            value = crc32(block.encode("utf-8", "replace"))
            place.low, place.high = min(place.low, value), max(place.high, value)
        text.clear()
        linked = 0

    in_link = False
    while m := TAG.search(page, at):
        if m.start() > at:
            text.append(page[at : m.start()])
            linked += in_link and m.start() - at
        at, tag = m.end(), (m[2] or "").lower()
        if not tag:
            continue
        if tag in RAW:
            if not m[1]:
                end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else len(page)
        elif tag == "br":
            text.append(" ")
        elif tag in INLINE:
            in_link = not m[1] if tag == "a" else in_link
        elif tag not in VOID:
            close()
            if buried or (len(stack) >= DEEPEST and not m[1]):
                buried += -1 if m[1] else 1
            elif m[1]:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].label.split(" ")[0] == tag), 0)
                del stack[depth or len(stack) :]
            else:
                # A paragraph ends where the next block begins, a list item where the next item does.
                if stack[-1].label.split(" ")[0] in ("p", tag if tag in ("li", "dt", "dd", "tr", "td", "th", "option") else "p"):
                    stack.pop()
                stack.append(stack[-1].child(_label(tag, m[3])))
    text.append(page[at:])
    close()
    total = sum(len(block) for _, block in blocks)
    for place in {id(p): p for p, _ in blocks}.values():
        place.chars, place.links = -(-place.chars * WHOLE // total), -(-place.links * WHOLE // total)
    _rename(root)
    return root, blocks


def _score(a: Place, b: Place) -> int:
    """Simple tree matching: the largest number of node pairs of two trees whose roots match."""
    return 0 if a.label != b.label else 1 + sum(_score(x, y) for x, y in matching(a, b))


def matching(a: Place, b: Place) -> list[tuple[Place, Place]]:
    """The pairs of children of two matching nodes, in order."""
    if [k.label for k in a.kids] == [k.label for k in b.kids]:
        return list(zip(a.kids, b.kids))
    scores = [[_score(x, y) for y in b.kids] for x in a.kids]
    best = [[0] * (len(b.kids) + 1) for _ in range(len(a.kids) + 1)]
    for i, row in enumerate(scores):
        for j, score in enumerate(row):
            best[i + 1][j + 1] = max(best[i][j + 1], best[i + 1][j], best[i][j] + score)
    pairs, i, j = [], len(a.kids), len(b.kids)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((a.kids[i], b.kids[j]))
    return pairs[::-1]


def merge(into: Place, tree: Place) -> Place:
    """Add an aligned tree to another one; nodes without a partner are put behind the last one that has one."""
    into.pages, into.chars, into.links = into.pages + tree.pages, into.chars + tree.chars, into.links + tree.links
    into.low, into.high = min(into.low, tree.low), max(into.high, tree.high)
    partner = {id(y): x for x, y in matching(into, tree)}
    at = 0
    for kid in tree.kids:
        if id(kid) in partner:
            at = into.kids.index(merge(partner[id(kid)], kid)) + 1
        else:
            into.kids.insert(at, kid)
            at += 1
    return into


def _is_outside(place: Place, in_article: bool) -> bool:
    tag, _, name = place.label.partition(" ")
    return tag in OUTSIDE or name not in ("", "header") or ("header" in (tag, name) and not in_article)


def _constant(place: Place) -> bool:
    return place.pages >= LEAST_PAGES and place.low == place.high


def _mass(place: Place, in_article: bool = False) -> tuple[int, int]:
    """The amount of varying text that may be main text, and how much of it is in links."""
    if _is_outside(place, in_article):
        return 0, 0
    in_article |= place.label in ("article", "main")
    chars, links = (0, 0) if _constant(place) else (place.chars, place.links)
    for kid in place.kids:
        more = _mass(kid, in_article)
        chars, links = chars + more[0], links + more[1]
    return (0, 0) if links > MENU_LINKS * chars else (chars, links)


def main_place(tree: Place) -> Place:
    """The outermost article that holds most of the varying text, or else the whole tree."""
    least, todo = MAIN_SHARE * _mass(tree)[0], [tree]
    while todo:
        place = todo.pop()
        if place.label in ("article", "main") and _mass(place, True)[0] >= max(least, 1):
            return place
        if not _is_outside(place, False):
            todo += place.kids
    return tree


def _inside(place: Place, in_article: bool, slots: set[int], lines: set[int]) -> None:
    """Add the places that may hold main text: those with varying text to ``slots``, constant ones in textual elements to ``lines``."""
    in_article |= place.label in ("article", "main")
    if _is_outside(place, in_article):
        return
    if _mass(place, in_article)[0]:
        if not _constant(place):
            slots.add(id(place))
        for kid in place.kids:
            _inside(kid, in_article, slots, lines)
    if _constant(place) and place.label in TEXTUAL and place.links <= MENU_LINKS * place.chars:
        lines.add(id(place))


@lru_cache(maxsize=256)
def _wrapper(template: str) -> Place:
    return Place(*json.loads(template))


def extract(page: str | None, template: str | None) -> str:
    """The blocks of a page that are main text, joined by line breaks.

    Each place of the page counts by its text on this page times its text on all pages of the host.
    Without a template, or where all pages of the host are equal, no text counts as constant.
    """
    tree, blocks = parse(page)
    todo, places = [(_wrapper(template), tree)] if template else [], []
    while todo:
        known, place = todo.pop()
        todo += matching(known, place)
        places.append(place)
        place.pages, place.low, place.high = known.pages, known.low, known.high
        place.chars, place.links = place.chars * known.chars, place.chars * known.links
    if not _mass(tree)[0]:
        for place in places:
            place.pages = 0
    slots: set[int] = set()
    lines: set[int] = set()
    _inside(main_place(tree), False, slots, lines)
    at = [i for i, (place, _) in enumerate(blocks) if id(place) in slots]
    between = range(at[0], at[-1]) if at else ()
    return "\n".join(text for i, (place, text) in enumerate(blocks) if id(place) in slots or (i in between and id(place) in lines))


def wrappers(pages: DataFrame) -> DataFrame:
    """``host, template`` for every host of ``pages`` (``host, html``)."""

    def induced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, Place] = {}
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                host, tree = host.as_py(), parse(page.as_py())[0]
                known[host] = merge(known[host], tree) if host in known else tree
            if len(known) > 1000:
                yield rows(known)
                known = {}
        yield rows(known)

    def rows(known: dict[str, Place]) -> pa.RecordBatch:
        found = [json.dumps(t.row(), separators=(",", ":")) for t in known.values()]
        return pa.record_batch({"host": pa.array(known, pa.string()), "template": pa.array(found, pa.string())})

    def merged(table: pa.Table) -> pa.Table:
        trees = [Place(*json.loads(t)) for t in sorted(table["template"].to_pylist())]
        for tree in trees[1:]:
            merge(trees[0], tree)
        return pa.table({"host": table["host"][:1], "template": [json.dumps(trees[0].row(), separators=(",", ":"))]})

    return pages.mapInArrow(induced, "host string, template string").groupBy("host").applyInArrow(merged, "host string, template string")


def main_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Null and empty pages have an empty text.  A page without a usable address, or
    alone on its host, has only its own tree to go by.  Repeated rows come back alike.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    rows = pages.select("page_id", "url", host.alias("host"), F.col("html").cast("string"))
    templates = stored(wrappers(rows.filter("host != ''").select("host", "html")), "page_wrappers")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [extract(h.as_py(), t.as_py()) for h, t in zip(batch["html"], batch["template"])]
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], "text": pa.array(found, pa.string()), "n_chars": pa.array(map(len, found), pa.int64())}
            )

    joined = rows.join(templates, "host", "left").select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html", "template")
    return joined.mapInArrow(texts, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return main_texts(read(spark, tables_dir, "pages"))

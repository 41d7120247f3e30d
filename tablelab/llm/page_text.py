"""The main text of web pages, by a wrapper induced for each host.

Every page becomes a small tree of its block elements in which neighbouring elements of the same kind are
one node, so a list or an article of any length keeps its shape. The frequent shapes of a host are its
patterns, one for each layout. Every page is aligned with the pattern that matches it best by simple tree
matching. Its texts are known by their node in that pattern and also by the elements around them, so
constant texts are found that no pattern has or that many layouts share. For each text at a
node the pages that have it there are counted: a text that many pages and a good share of them have,
while their content differs, belongs to the template. Pages that differ only in their links or outside their article
element have the same content and count once, so an article repeated under changing menus is no template. A
page's text is what remains, apart from menus, headers, footers, sidebars, notices, adverts, forms and
reader comments by their element or class; inside an article or main element if the page has one that is more
than a teaser.

Counts are summed per host, node and text before any shuffle meets a whole host, and no task gathers a
host's pages.

Defined results: a null, empty or blank page has an empty text; pages without a host share one pattern;
hosts with fewer than ``LEAST_PAGES`` pages of different content have no template, so only the kind of an
element decides there; repeated pages count once as evidence and are returned one by one.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelab.llm.common import saved, whole

#: Pages of different content that must share a text before it counts as template.
LEAST_PAGES = 5
#: Share of the pages with a node that must have the same text there.
TEMPLATE_SHARE = 0.3
#: Patterns of a host at most; pages of rarer shapes are aligned with the nearest one.
LAYOUTS = 8
#: Children of a node beyond this many are joined by kind even when they are not neighbours.
MOST_CHILDREN = 40

#: Blocks nested deeper than this count as part of the block at this depth.
DEEPEST = 50

BLOCKS = set("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer
form h1 h2 h3 h4 h5 h6 head header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
#: Elements that never hold article text, and words in class, id or role that say the same.
ASIDE_TAGS = {"head", "nav", "header", "footer", "aside", "form", "menu", "dialog"}
ASIDE_WORDS = set("""ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary
consent contentinfo cookie cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice popup
promo promotion recommended related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
#: Elements without content or end tag.
VOID = set("area base basefont bgsound br col embed frame hr img input keygen link meta param source track wbr".split())
#: Elements that hold the whole page or its article, whatever their names say.
HOLDERS = {"html", "body", "main", "article"}
#: First parts of names that tell what a block's surroundings or subject are, not what it is.
ABOUT = set("has with without no not is hide show category tag format type status template".split())
#: Last parts of names that may follow one of ``ASIDE_WORDS``, as in ``sidebar-wrap``.
CASES = set("area bar block body box button buttons container inner item items link links list posts section slot unit widget widgets wrap wrapper".split())
#: What a header belongs to that holds no article text.
SITE = set("site page global main top nav web header".split())
#: An article element is the article unless the rest of the page has this many times its text.
TEASER = 3
#: A start tag of the first kind ends an open element of the second kinds.
ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "body": ("head",)}

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|textarea|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"  # an end tag left out hides the rest
    r"|<(?:svg|canvas|object)(?=[\s/>])[^>]*/>"
    r"|<(template|svg|select|button|object|canvas)(?=[\s/>])[^>]*>(?:(?!<\2[\s/>]).)*?</\2\s*>"
    r"""|<(/?)([a-z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>"""
    r"|<[!?/][^>]*>", re.I | re.S)
_NAMED = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_PART = re.compile(r"[^a-z]+")


class Node:
    """A block element or, with kind ``#``, the texts directly in one. ``aside``: holds no article text."""

    __slots__ = ("kind", "kids", "texts", "aside", "inside", "depth")

    def __init__(self, kind: str, aside: bool = False, inside: bool = False, depth: int = 0):
        self.kind, self.kids, self.texts, self.aside, self.inside, self.depth = kind, [], [], aside, inside, depth

    def kid(self, kind: str, aside: bool = False, inside: bool = False) -> Node:
        """The last child if it is of this kind, else a new one; at the greatest depth the node itself, unless
        the child is the first aside or article on the way."""
        if self.depth >= DEEPEST and kind != "#" and aside <= self.aside and inside <= self.inside:
            return self
        if self.kids and self.kids[-1].kind == kind:
            return self.kids[-1]
        if len(self.kids) >= MOST_CHILDREN:
            for node in self.kids:
                if node.kind == kind:
                    return node
        self.kids.append(Node(kind, self.aside or aside, self.inside or inside, self.depth + 1))
        return self.kids[-1]

    def leaves(self) -> Iterator[Node]:
        if self.kind == "#":
            yield self
        for node in self.kids:
            yield from node.leaves()


@lru_cache(10_000)
def _aside_name(name: str) -> bool:
    """Whether a class, id or role is or ends in an aside word, or is one with a case around it."""
    parts = [part for part in _PART.split(name.lower().split("--")[0]) if part]
    if not parts or parts[0] in ABOUT:
        return False
    if parts[-1] == "header" and len(parts) > 1 and parts[0] not in SITE:
        return False  # of an entry or a section, with its title
    return parts[-1] in ASIDE_WORDS or (parts[0] in ASIDE_WORDS and all(part in CASES for part in parts[1:]))


def _aside(tag: str, attributes: str, inside: bool = False) -> bool:
    """Whether an element holds no article text; ``inside``: it stands in an article, whose header has the title."""
    if tag in ASIDE_TAGS and not (inside and tag == "header"):
        return True
    if tag in HOLDERS or "=" not in attributes:
        return False
    return any(_aside_name(name) for found in _NAMED.findall(attributes) for name in "".join(found).split())


def parse(html: str) -> Node:
    """The condensed tree of a page; texts are (place in the page, text, whether all of it is links)."""
    root = Node("root")
    stack: list[tuple[str, Node]] = [("", root)]
    opened: Counter[str] = Counter()  # how often each tag is on the stack
    pieces: list[str] = []
    place, in_link, linked = 0, False, True

    def close() -> str:
        tag = stack.pop()[0]
        opened[tag] -= 1
        return tag

    def add(piece: str) -> None:
        nonlocal linked
        if piece:
            pieces.append(piece)
            linked = linked and (in_link or piece.isspace())

    def end_text() -> None:
        nonlocal place, linked
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            stack[-1][1].kid("#").texts.append((place, text, linked))
            place += 1
        linked = True

    at = 0
    for token in _TOKEN.finditer(html):
        add(html[at:token.start()])
        at = token.end()
        *_, closing, tag, attributes = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif closing and tag in BLOCKS:
            in_link = False  # a link left open ends with its block
        if tag == "br":
            pieces.append(" ")
        elif closing:
            if opened[tag]:
                end_text()
                while close() != tag:
                    pass
        elif tag in BLOCKS:
            end_text()
            while stack[-1][0] == "p" or stack[-1][0] in ENDS.get(tag, ()):
                close()
            if tag != "hr":
                aside = _aside(tag, attributes, stack[-1][1].inside)
                stack.append((tag, stack[-1][1].kid(tag + "!" * aside, aside, tag in ("article", "main"))))
                opened[tag] += 1
        elif tag not in VOID and _aside(tag, attributes) and not attributes.endswith("/"):
            end_text()
            stack.append((tag, stack[-1][1].kid(tag + "!", True)))
            opened[tag] += 1
    add(html[at:])
    end_text()
    return root


def outline(node: Node) -> list:
    """The shape of a tree, as nested [kind, children]."""
    return [node.kind, [outline(kid) for kid in node.kids]]


@lru_cache(2048)
def _pattern(text: str) -> Node:
    """A tree from its outline, with numbered leaves."""
    numbers = iter(range(1 << 30))

    def build(shape: list) -> Node:
        node = Node(shape[0])
        node.kids = [build(kid) for kid in shape[1]]
        if node.kind == "#":
            node.texts = next(numbers)
        return node

    return build(json.loads(text))


def align(page: Node, pattern: Node) -> tuple[int, list[tuple[Node, int]]]:
    """Simple tree matching: the most nodes that can be paired in order, and the paired leaves."""
    if page.kind != pattern.kind:
        return 0, []
    if page.kind == "#":
        return 1, [(page, pattern.texts)]
    best: list[tuple[int, list]] = [(0, [])] * (len(pattern.kids) + 1)
    for kid in page.kids:
        row = [best[0]]
        for j, other in enumerate(pattern.kids):
            choice = max(best[j + 1], row[j], key=lambda x: x[0])
            if kid.kind == other.kind:
                score, pairs = align(kid, other)
                if best[j][0] + score > choice[0]:
                    choice = (best[j][0] + score, best[j][1] + pairs)
            row.append(choice)
        best = row
    return best[-1][0] + 1, best[-1][1]


def _digest(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def _mark(slot: int, text: str) -> int:
    """Stands for a text at a node."""
    return _digest(f"{slot} {text}")


def _paths(node: Node, above: str = "") -> Iterator[tuple[Node, str]]:
    """The leaves and the kinds of the elements around them."""
    if node.kind == "#":
        yield node, above
    for kid in node.kids:
        yield from _paths(kid, f"{above}/{node.kind}")


def places(page: Node, patterns: list[str]) -> list[tuple[Node, int]]:
    """Each leaf with its path, and with its node in the pattern that shares the largest part with the page."""
    own = json.dumps(outline(page))

    def aligned(number: int) -> tuple[float, int, list]:
        score, pairs = align(page, _pattern(patterns[number]))
        return score / (own.count('["') + patterns[number].count('["')), -number, pairs

    near = [patterns.index(own)] if own in patterns else range(len(patterns))
    _, number, pairs = max(map(aligned, near), key=lambda found: found[:2])
    return [(leaf, _digest(path)) for leaf, path in _paths(page)] + [(leaf, _digest(f"{-number} {node}")) for leaf, node in pairs]


def _content(page: Node) -> int:
    """Equal for pages that differ only in links, asides or what surrounds their article element."""
    leaves = [leaf for leaf in page.leaves() if not leaf.aside]
    texts = sorted(t for leaf in [leaf for leaf in leaves if leaf.inside] or leaves for t in leaf.texts)
    return _digest("\n".join([text for _, text, linked in texts if not linked] or [text for _, text, _ in texts]))


def main_text(page: Node, template: set[int], pairs: list[tuple[Node, int]]) -> str:
    """The texts of a page that are no template, in page order, joined by one space."""
    slots: dict[int, list[int]] = {}
    for leaf, slot in pairs:
        slots.setdefault(id(leaf), []).append(slot)
    kept = [(*text, leaf.inside) for leaf in page.leaves() if not leaf.aside for text in leaf.texts
            if not any(_mark(slot, text[1]) in template for slot in slots.get(id(leaf), ()))]
    size = lambda inside: sum(len(text) for _, text, linked, held in kept if held == inside and not linked)
    whole_page = not any(text[-1] for text in kept) or size(False) > TEASER * size(True) > 0
    return " ".join(text[1] for text in sorted(kept) if whole_page or text[-1])


def host(url: str | Column) -> Column:
    return F.lower(F.regexp_extract(whole(url), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = [json.dumps(outline(parse(html.as_py()))) for html in batch["html"]]
        yield pa.RecordBatch.from_arrays([batch["host"], pa.array(shapes, pa.string())], ["host", "pattern"])


def _evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Which content has which text at which node; a row without a text stands for any text."""
    for batch in batches:
        found: dict[tuple, None] = {}
        for name, html, patterns in zip(batch["host"].to_pylist(), batch["html"], batch["patterns"].to_pylist()):
            page = parse(html.as_py())
            content = _content(page)
            for leaf, slot in places(page, patterns):
                if not leaf.aside:
                    found[name, slot, None, content] = None
                    found.update(((name, slot, _mark(slot, text), content), None) for _, text, _ in leaf.texts)
        columns = zip(*found) if found else ((), (), (), ())
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["host", "slot", "mark", "content"])


def induce(pages: DataFrame) -> DataFrame:
    """One row per host of ``pages`` (host, html): its ``patterns`` and the marks of its ``template`` texts."""
    shapes = pages.mapInArrow(_outlines, "host string, pattern string").groupBy("host", "pattern").agg(F.count(F.lit(1)).alias("pages"))
    order = Window.partitionBy("host").orderBy(F.desc("pages"), "pattern")
    frequent = (shapes.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= LAYOUTS)
                .where((F.col("rank") == 1) | (F.col("pages") >= LEAST_PAGES)))
    ranked = F.array_sort(F.collect_list(F.struct("rank", "pattern")))
    patterns = saved(frequent.groupBy("host").agg(ranked.alias("ranked")).select("host", F.col("ranked.pattern").alias("patterns")), "patterns")
    found = pages.join(patterns, "host").mapInArrow(_evidence, "host string, slot long, mark long, content long").distinct()
    counts = saved(found.groupBy("host", "slot", "mark").agg(F.count(F.lit(1)).alias("pages"))
                   .where(F.col("pages") >= LEAST_PAGES), "counts")
    every = counts.where(F.col("mark").isNull()).select("host", "slot", F.col("pages").alias("every"))
    constant = counts.where(F.col("mark").isNotNull()).join(every, ["host", "slot"]).where(F.col("pages") >= TEMPLATE_SHARE * F.col("every"))
    template = constant.groupBy("host").agg(F.collect_list("mark").alias("template"))
    return saved(patterns.join(template, "host", "left"), "wrappers")


def extract(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """id, url and main ``text`` of every page."""
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), host(url_col).alias("host"),
                        whole(html_col).alias("html"))

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for html, patterns, template in zip(batch["html"], batch["patterns"].to_pylist(), batch["template"].to_pylist()):
                page, constant = parse(html.as_py()), set(template or ())
                out.append(main_text(page, constant, places(page, patterns) if constant else []))
            yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(out, pa.string())], ["id", "url", "text"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.join(induce(rows.select("host", "html")), "host").mapInArrow(texts, f"id {kind}, url string, text string")

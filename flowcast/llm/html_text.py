"""The main text of web pages by tag-path ratios.

A page's text is cut into blocks, each with the path of tags that leads to it.
The parts of an article share a path while menus and notices have their own, so
the path with most text and punctuation is the article's. Other paths are scored
by their text and punctuation per block, relative to it, so that the length of
the article doesn't matter. Scores are smoothed towards the part of the page
around them: in the article, short lists, tables, quotes and captions belong to
the content. Paths above a threshold are the content.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

class Block(NamedTuple):
    """A block of text, the path of the element around its own, where that element begins, and how much of the text is in links.

    ``named`` has the beginnings of the elements around it whose names say that they aren't part of the article.
    """

    parent: str
    tag: str
    text: str
    holder: int
    linked: int
    named: tuple[int, ...]


class Opened(NamedTuple):
    """An element that isn't closed yet, where it begins, and whether its tag says that it is around the article.

    ``named`` has the beginnings of the elements, up to this one, whose names say so;
    ``in_article`` says whether it or one around it is an ``article`` or ``main`` element.
    """

    tag: str
    path: str
    start: int
    around: bool
    named: tuple[int, ...]
    in_article: bool = False


# A quote begins a value only after an equals sign. If values swallow all that follows, the tag ends at its first >.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?>(?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+(?=>)|[^>]*+))>""", re.S
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_PARTS = re.compile(r"[a-z]+")
_MARKS = re.compile(r"[.,;:!?。，、！？؟]")

#: Elements whose content isn't text of the page.
RAW = frozenset("script style noscript template title textarea svg annotation iframe object select datalist".split())
#: Elements that hold what surrounds an article.
AROUND = frozenset("nav footer aside form button dialog menu".split())
#: Names in class, id and role of such parts: whole ones, or their last part.
AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs header masthead footer "
    "sidebar aside widget related recommended cookie cookies consent notice alert popup modal overlay newsletter subscribe signup login "
    "share sharing social comment comments disqus respond replies reply form search pagination pager toolbar skip hidden copyright".split()
)
#: Those of them that, in an article or on a block of running text, name a part of the article.
OWN_NAMES = frozenset("header masthead search form navigation menu toolbar related copyright".split())
#: Last parts of names that only say that something is held.
HOLDERS = frozenset("wrap wrapper container box inner outer area section block list item items".split())
#: First parts of names that say what an element has or lacks, not what it is.
STATES = frozenset("no not non has have with without hide show".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "html head body article section main div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th blockquote pre "
    "figure figcaption address header hr hgroup details summary fieldset legend center search".split()
) | AROUND
#: Elements of running text: they share the score of their neighbours under one parent.
FLOW = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th figcaption caption summary".split())
#: Elements that a text has inside: they are part of what is around them.
INNER = (FLOW - {"td", "th"}) | frozenset("ul ol dl table thead tbody tfoot tr figure details hgroup".split())
EMPTY = frozenset("br hr img input meta link area base col embed source track wbr".split())
#: What an opening tag ends if it is still open, within the nearest of the second set.
_CLOSES = {
    "li": (frozenset(["li"]), frozenset(["ul", "ol", "menu"])),
    "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
    "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
}

#: Open elements that are told apart. In deeper ones, an element takes the place of the last.
DEPTH = 128
#: Score from which a path is content; the article's own path has 1.
THRESHOLD = 0.15


def _is_around(name: str, own: frozenset[str]) -> bool:
    parts = _PARTS.findall(name)
    while len(parts) > 1 and parts[-1] in HOLDERS:
        parts.pop()
    return bool(parts) and parts[-1] in AROUND_NAMES - own and parts[0] not in STATES


def _named_around(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's names say that it is around the article; a form may also be around the whole page."""
    if tag == "form":
        return True
    if "=" not in attributes or tag in ("html", "body", "article", "main"):
        return False
    own = OWN_NAMES if in_article or tag in FLOW - {"li", "td", "th"} else frozenset()
    return any(_is_around(name, own) for found in _NAMED.findall(attributes) for name in "".join(found).lower().split())


def _without_named(blocks: list[Block], articles: dict[str, tuple[int, ...]]) -> list[Block]:
    """Leaves out what is in elements named as around the article, unless they hold it.

    That are those around the first ``article`` and ``main`` elements with text,
    and those with more than half of the page's text; where there is such an
    element, more than nine tenths, as comments can be longer than the article.
    """
    holding = {start for named in articles.values() for start in named}
    lengths: Counter[int] = Counter()
    for block in blocks:
        for start in block.named:
            lengths[start] += len(block.text)
    most = sum(len(block.text) for block in blocks) * (0.9 if articles else 0.5)
    holding |= {start for start, length in lengths.items() if length > most}
    return [block for block in blocks if holding.issuperset(block.named)]


def text_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, without the parts that surround an article."""
    blocks: list[Block] = []
    opened: list[Opened] = []  # block elements only
    articles: dict[str, tuple[int, ...]] = {}  # of the first article and main elements with text: the named elements around them
    parts: list[str] = []
    links: list[tuple[int, int]] = []  # the parts from and to which a link goes

    def end_block() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            linked = sum(len(" ".join(unescape("".join(parts[a:b])).split())) for a, b in links)
            parts.clear()
            if text and not (opened and opened[-1].around):
                own = opened[-1] if opened else Opened("", "", -1, False, ())
                blocks.append(Block(own.path.rpartition("/")[0], own.tag, text, opened[-2].start if len(opened) > 1 else -1, linked, own.named))
                for element in opened:
                    # What stands in the element itself counts, not a form or notice in it.
                    if element.tag in ("article", "main") and element.named == own.named:
                        articles.setdefault(element.tag, own.named)
        links.clear()

    at, end = 0, len(html)
    last = html.rfind(">") + 1  # no tag ends after it
    while at < end:
        token = _TOKEN.search(html, at, last) if at < last else None
        start = token.start() if token else end
        if start > at:
            parts.append(html[at:start])
        if not token:
            break
        at = token.end()
        if token[0].startswith("<!--") and not token[0].endswith("-->"):
            break
        tag = (token[2] or "").lower()
        if tag in RAW and not token[1]:
            if not token[3].endswith("/"):
                closing = re.compile(f"</{tag}\\s*>", re.I).search(html, at)
                at = closing.end() if closing else end
        elif tag == "br":
            parts.append(" ")
        elif tag == "a":
            if not token[1]:
                links.append((len(parts), len(parts)))
            elif links and links[-1][0] == links[-1][1]:
                links[-1] = (links[-1][0], len(parts))
        elif tag in BLOCKS:
            end_block()
            if token[1]:
                for k in range(len(opened) - 1, -1, -1):
                    if opened[k].tag == tag:
                        del opened[k:]
                        break
            elif tag not in EMPTY:
                if opened and opened[-1].tag == "p":  # nothing that begins a block stays in a paragraph
                    opened.pop()
                ends, within = _CLOSES.get(tag, (frozenset(), frozenset()))
                for k in range(len(opened) - 1, -1, -1) if ends else ():
                    if opened[k].tag in ends:
                        del opened[k:]
                        break
                    if opened[k].tag in within:
                        break
                outer = opened[-1] if opened else Opened("", "", -1, False, ())
                in_article = outer.in_article
                around = outer.around or tag != "form" and tag in AROUND or tag == "header" and not in_article
                if len(opened) == DEPTH:
                    outer = opened[-2]
                    opened.pop()
                named = (*outer.named, start) if _named_around(tag, token[3], in_article) else outer.named
                opened.append(Opened(tag, f"{outer.path}/{tag}", start, around, named, in_article or tag in ("article", "main")))
    end_block()
    return _without_named(blocks, articles)


def _article(parent: str, tag: str) -> str:
    """The path of the element that holds the whole article, given the path of most of its text."""
    steps = (parent if tag in FLOW else f"{parent}/{tag}").split("/")
    for name in ("article", "main"):
        if name in steps:
            return "/".join(steps[: len(steps) - steps[::-1].index(name)])
    while steps[-1] in INNER:
        steps.pop()
    return "/".join(steps)


def main_text(html: str) -> str:
    """The blocks of the content paths, one per line; empty if the page has no text outside its surroundings.

    Lists of links count as menus unless they are in an ``article`` or ``main`` element.
    """
    blocks = text_blocks(html)
    if not blocks:
        return ""
    sums: dict[tuple[str, str], list[int]] = defaultdict(lambda: [0, 0, 0])  # blocks, length, punctuation
    lists: dict[int, list[int]] = defaultdict(lambda: [0, 0])  # length, length in links

    def path(parent: str, tag: str) -> tuple[str, str]:
        return parent, "p" if tag in FLOW else tag

    for block in blocks:
        own = sums[path(block.parent, block.tag)]
        for k, value in enumerate((1, len(block.text), len(_MARKS.findall(block.text)))):
            own[k] += value
        lists[block.holder][0] += len(block.text)
        lists[block.holder][1] += block.linked
    best = max(sums, key=lambda x: sums[x][1] * (sums[x][2] + 1) ** 0.5)
    article = _article(*best)
    marked = article.endswith(("/article", "/main"))
    whole = article in ("", "/html", "/html/body", "/body")

    def ratio(n: int, length: int, marks: int) -> float:
        return length / n * (marks / n + 1) ** 0.5

    def inside(parent: str, tag: str) -> bool:
        at = f"{parent}/{tag}"
        # The body of a page holds everything, so only what a text has inside is part of one that is directly there.
        return f"{at}/".startswith(f"{article}/") and (not whole or all(x in INNER or x in FLOW for x in at[len(article) + 1 :].split("/")))

    def score(block: Block) -> float:
        own = path(block.parent, block.tag)
        if own == best:
            return 1
        length, linked = lists[block.holder]
        around = inside(block.parent, block.tag) * (1 if marked else max(1 - linked / length, 0))
        return (min(ratio(*sums[own]) / ratio(*sums[best]), 1) + around) / 2

    return "\n".join(block.text for block in blocks if score(block) >= THRESHOLD)


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page.

    A null page counts as empty and gives an empty text. Rows that repeat an id
    are extracted each; extra columns are ignored; an empty table gives an empty
    result. The time for a page grows with its length, however broken its tags are.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column("html")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), F.coalesce(F.col("html"), F.lit("")).alias("html"))
    return rows.mapInArrow(extract, "page_id bigint, url string, text string")

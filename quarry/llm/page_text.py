"""Main text of web pages, by a wrapper learnt from the pages of each host.

Pages of one host share a template. Their token streams, cut into elements, are aligned one after
the other, and what differs is resolved: an element that some pages lack becomes optional,
neighbours of the same shape become one repeated group, and differing text becomes a slot. The
result is a regular expression without alternatives, kept as a tree of ``Part``s:

    html( body( nav( text )  ( div.note( "Sign up" ) )?  article( h1( slot )  ( p( slot ) )+ ) ) )

Each task aligns the pages it reads, and the wrappers of a host are then aligned with each
other in two steps, so a host of any size takes no more than a short list of small trees. The
wrapper says where the article is and which of its texts are the template's own; each
page is aligned with its host's wrapper and gives the texts found there.
"""

from __future__ import annotations

import html
import json
import re
import sys
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import Batches, in_sized_slices, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe|select|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^<>\"']|\"(?:[^\"<]*|[^\"]{0,2000})\"|'(?:[^'<]*|[^']{0,2000})')*+)>|<[!?][^>]*>", re.I | re.S)
MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand inside a line of text.
INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strong sub sup "
             "time tt u var wbr td th".split())
TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote figcaption caption tr address summary".split())
# An element that starts while one of these is open closes it.
CLOSED_BY = {"p": TEXT_BLOCKS - {"tr", "caption"} | set("div ul ol dl table section article main aside header footer nav form figure hr".split()),
             "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "option": {"option"}}
SCOPES = set("ul ol dl table div section article main aside header footer nav form body html blockquote".split())
BESIDE = set("nav footer aside form dialog menu head button".split())
# Words in class, id or role that name parts beside the article.
BESIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|disqus|footer|masthead|"
    r"menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|toolbar|"
    r"(?:site|page|top)-header|widget)(?:$|[\s_-])", re.I)
MOST_SIBLINGS = 200
DEEPEST = 120
SURE_TEMPLATE = 8


class Part:
    """An element of a page or of a wrapper: its name, its texts and the elements in it.

    ``pages`` counts the pages that have it and ``times`` how often they do; ``text`` is a checksum of its own text
    while all pages agree on it, else None; ``chars`` and ``linked`` add up text and linked text.
    """

    __slots__ = ("name", "parts", "pages", "times", "text", "chars", "linked", "order")

    def __init__(self, name: str):
        self.name, self.parts, self.pages, self.times = name, [], 1, 1
        self.text, self.chars, self.linked, self.order = 0, 0, 0, []

    def packed(self) -> list:
        return [self.name, self.pages, self.times, self.text, self.chars, self.linked, [part.packed() for part in self.parts]]

    @classmethod
    def unpacked(cls, values: list) -> Part:
        part = cls(values[0])
        part.pages, part.times, part.text, part.chars, part.linked = values[1:6]
        part.parts = [cls.unpacked(own) for own in values[6]]
        return part

    @property
    def tag(self) -> str:
        return self.name.partition(" ")[0]

    def holds(self, *tags: str) -> bool:
        return any(part.tag in tags or part.holds(*tags) for part in self.parts)

    @property
    def beside(self) -> bool:
        """Whether the element's name says that it is no part of an article."""
        tag, _, marks = self.name.partition(" ")
        if tag == "form" and self.holds("article", "main", "h1"):
            return False  # some sites put the whole page into a form
        return tag in BESIDE or tag not in ("body", "html", "article", "main") and bool(BESIDE_WORDS.search(marks))


def parse(page: str) -> Part:
    """The page as a tree. ``order`` of each element lists its texts and elements as they come."""
    root = Part("page")
    stack, links, at = [root], 0, 0

    def text(piece: str) -> None:
        if piece and not (piece.isspace() and not stack[-1].order):
            stack[-1].order.append(piece)
            stack[-1].chars += len(piece)
            stack[-1].linked += len(piece) if links else 0

    for token in TOKEN.finditer(page):
        text(page[at:token.start()])
        at = token.end()
        tag = (token[3] or "").lower()
        if tag in INLINE:
            if tag == "a":
                links = 0 if token[2] else 1
            elif tag in ("br", "td", "th", "img"):
                text(" ")
        elif tag and token[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    links = 0
                    break
        elif tag:
            for depth in range(len(stack) - 1, 0, -1):
                if tag in CLOSED_BY.get(stack[depth].tag, ()):
                    del stack[depth:]
                    links = 0
                    break
                if stack[depth].tag in SCOPES:
                    break
            marks = " ".join(filter(None, (value for found in MARKS.findall(token[4]) for value in found))) if "=" in token[4] else ""
            part = Part(f"{tag} {re.sub('[0-9]+', '', marks).strip()}".strip())
            stack[-1].parts.append(part)
            stack[-1].order.append(part)
            if tag not in VOID and len(stack) < DEEPEST:  # what is nested deeper counts as one level
                stack.append(part)
    text(page[at:])
    return root


def words(piece: str) -> str:
    return " ".join(html.unescape(piece).split())


def alike(a: Part, b: Part) -> bool:
    """Whether two neighbours are the same group again: equal names and, beyond text blocks, an equal first element."""
    return a.name == b.name and (a.tag in TEXT_BLOCKS or [p.name for p in a.parts[:1]] == [p.name for p in b.parts[:1]])


def folded(part: Part) -> Part:
    """A page's tree as a wrapper: own text joined, and neighbours of the same shape one repeated group."""
    wrapper = Part(part.name)
    wrapper.text = zlib.crc32(words("".join(piece for piece in part.order if isinstance(piece, str))).encode())
    wrapper.chars, wrapper.linked = part.chars, part.linked
    for own in part.parts:
        own = folded(own)
        last = wrapper.parts[-1] if wrapper.parts else None
        if len(wrapper.parts) >= MOST_SIBLINGS:  # a long row without order: any earlier element of the name will do
            last = next((p for p in wrapper.parts if p.name == own.name), last)
        if last is not None and alike(last, own):
            merge(last, own, same_page=True)
        else:
            wrapper.parts.append(own)
    return wrapper


def aligned(a: list[Part], b: list[Part]) -> list[tuple[int, int]]:
    """Pairs of places in two rows of elements that belong together, in order: the longest common row of names."""
    if [p.name for p in a] == [p.name for p in b]:
        return [(i, i) for i in range(len(a))]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in reversed(range(len(a))):
        for j in reversed(range(len(b))):
            same = 2 + alike(a[i], b[j]) + best[i + 1][j + 1] if a[i].name == b[j].name else 0
            best[i][j] = max(same, best[i + 1][j], best[i][j + 1])
    pairs, i, j = [], 0, 0
    while i < len(a) and j < len(b):
        if a[i].name == b[j].name and best[i][j] == 2 + alike(a[i], b[j]) + best[i + 1][j + 1]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif best[i][j] == best[i + 1][j]:
            i += 1
        else:
            j += 1
    return pairs


def merge(a: Part, b: Part, same_page: bool = False) -> None:
    """Widen wrapper ``a`` so that it also fits what ``b`` fits."""
    a.pages += 0 if same_page else b.pages
    a.times, a.chars, a.linked = a.times + b.times, a.chars + b.chars, a.linked + b.linked
    if same_page:
        a.text = None if a.text is None or b.text is None else zlib.crc32(b.text.to_bytes(4, "big"), a.text)
    elif a.text != b.text:
        a.text = None
    parts, i, j = [], 0, 0
    for x, y in [*aligned(a.parts, b.parts), (len(a.parts), len(b.parts))]:
        parts += a.parts[i:x] + b.parts[j:y]  # on one side only: optional
        if x < len(a.parts):
            merge(a.parts[x], b.parts[y], same_page)
            parts.append(a.parts[x])
        i, j = x + 1, y + 1
    if len(parts) > 2 * MOST_SIBLINGS:
        by_name: dict[str, Part] = {}
        for part in parts:
            if by_name.setdefault(part.name, part) is not part:
                merge(by_name[part.name], part, same_page=True)
        parts = list(by_name.values())
    a.parts = parts


def weight(part: Part) -> int:
    """Text in an element that may be an article's: not linked, and not in parts beside it."""
    return 0 if part.beside or part.tag == "header" else part.chars - part.linked + sum(map(weight, part.parts))


def article_path(wrapper: Part) -> list[int]:
    """Places that lead from the wrapper's root to the smallest element that holds the article.

    Goes down while one element has nearly all the text and nothing but containers stand beside it.
    An ``article`` or ``main`` with at least half of it is taken at once.
    """
    path, part = [], wrapper
    while part.tag != "article" and part.parts:
        weights = [weight(own) for own in part.parts]
        heavy = max(range(len(weights)), key=weights.__getitem__)
        own = part.parts[heavy]
        named = own.tag in ("article", "main") and 2 * weights[heavy] >= sum(weights)
        texts_beside = any(p.tag in TEXT_BLOCKS and not p.beside for p in part.parts)
        if not weights[heavy] or own.tag in TEXT_BLOCKS or not named and (
                texts_beside or 10 * weights[heavy] < 9 * sum(weights) and part.tag not in ("page", "html")):
            break
        if own.times > own.pages and part.tag not in ("page", "html"):
            break  # a repeated group: its elements are the article together
        path.append(heavy)
        part = own
    return path


def is_template(part: Part, around: Part) -> bool:
    """Whether an element of the article belongs to the template: a menu, or the same text on many pages that differ."""
    inside = part.chars + sum(p.chars for p in part.parts)
    links = part.linked + sum(p.linked for p in part.parts)
    menu = part.tag in ("ul", "ol", "div", "section") and part.pages > 1 and inside and 10 * links > 9 * inside
    # A heading or paragraph may be the same because the pages are near copies, so only other elements count.
    fixed = (part.text and not part.parts and part.tag not in TEXT_BLOCKS and part.pages == part.times >= SURE_TEMPLATE
             and any(p.text is None and p.pages >= SURE_TEMPLATE for p in around.parts))
    header = part.tag == "header" and around.tag not in ("article", "main")
    return part.beside or header or bool(menu) or bool(fixed)


def blocks(part: Part, wrapper: Part | None) -> Iterator[str]:
    """Texts of an element in page order, without the parts that its wrapper knows as the template's."""
    known = dict(zip(map(id, part.parts), fitted(part.parts, wrapper))) if wrapper is not None else {}
    line = []
    for piece in part.order:
        if isinstance(piece, str):
            line.append(piece)
            continue
        yield words("".join(line))
        line = []
        own = known.get(id(piece))
        if not (is_template(own, wrapper) if own is not None else piece.beside):
            yield from blocks(piece, own)
    yield words("".join(line))


def fitted(parts: list[Part], wrapper: Part) -> list[Part | None]:
    """The wrapper's element for each of a page's elements; repeated groups take all their repetitions."""
    groups, number = [], []
    for part in parts:
        if not groups or not alike(groups[-1], part):
            groups.append(part)
        number.append(len(groups) - 1)
    if len(groups) > MOST_SIBLINGS:
        named = {own.name: own for own in reversed(wrapper.parts)}
        return [named.get(part.name) for part in parts]
    found = {i: wrapper.parts[j] for i, j in aligned(groups, wrapper.parts)}
    return [found.get(n) for n in number]


def main_text(page: str, wrapper: Part) -> str:
    """The article's blocks, two line ends between them."""
    part = parse(page)
    for place in article_path(wrapper):
        target = wrapper.parts[place]
        own = [p for p, fit in zip(part.parts, fitted(part.parts, wrapper)) if fit is target]
        if len(own) != 1:  # this page lacks the article's place, so its own build decides
            wrapper = folded(part)
            return "\n\n".join(filter(None, blocks(_down(part, article_path(wrapper)), None)))
        part, wrapper = own[0], target
    return "\n\n".join(filter(None, blocks(part, wrapper)))


def _down(part: Part, path: list[int]) -> Part:
    wrapper = folded(part)
    for place in path:
        target = wrapper.parts[place]
        part = next(p for p, fit in zip(part.parts, fitted(part.parts, wrapper)) if fit is target)
        wrapper = target
    return part


def _host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def _merged(packed: list[str]) -> str:
    first, *others = (Part.unpacked(json.loads(own)) for own in sorted(packed))
    for own in others:
        merge(first, own)
    return json.dumps(first.packed(), ensure_ascii=False, separators=(",", ":"))


def learn_wrappers(pages: DataFrame, *, url_col: str = "url", html_col: str = "html", held_hosts: int = 2_000) -> DataFrame:
    """(host, wrapper): one wrapper per host, learnt from all its pages.

    A task passes its wrappers on when it holds more than ``held_hosts``. Pages without a host share one.
    """
    rows = pages.where(F.length(html_col) > 0).select(_host(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))

    def align(batches: Batches) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Part] = {}

        def out() -> pa.RecordBatch:
            packed = [json.dumps(w.packed(), ensure_ascii=False, separators=(",", ":")) for w in wrappers.values()]
            return pa.RecordBatch.from_arrays([pa.array(wrappers, pa.string()), pa.array(packed, pa.string())], names=["host", "wrapper"])

        for part in in_sized_slices(batches, 1):
            for host, page in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                own = folded(parse(page))
                if host in wrappers:
                    merge(wrappers[host], own)
                else:
                    wrappers[host] = own
            if len(wrappers) > held_hosts:
                yield out()
                wrappers.clear()
        yield out()

    def join(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({"host": [key[0].as_py()], "wrapper": [_merged(table["wrapper"].to_pylist())]})

    found = rows.mapInArrow(align, "host string, wrapper string")
    some = found.withColumn("share", F.pmod(F.xxhash64("wrapper"), F.lit(256)))
    return some.groupBy("host", "share").applyInArrow(join, "host string, wrapper string").groupBy("host").applyInArrow(
        join, "host string, wrapper string")


def page_texts(
    pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """One row per page: ``id_col``, ``url_col``, ``text`` and ``n_chars`` (code points).

    Each block's white space is single spaces; blocks are joined by two line ends. A null or
    empty page, and one without an article, has an empty text. Repeated rows get a row each, an empty
    table gives none, and other columns, whatever their names, are left out.
    """
    wrappers = written(learn_wrappers(pages, url_col=url_col, html_col=html_col))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), _host(F.col(url_col)).alias("host"))

    def extract(batches: Batches) -> Iterator[pa.RecordBatch]:
        last: dict[str, Part] = {}
        for part in in_sized_slices(batches, 2):
            texts = []
            for page, packed in zip(part.column(2).to_pylist(), part.column(3).to_pylist()):
                if packed and packed not in last:
                    if len(last) > 500:
                        last.clear()
                    last[packed] = Part.unpacked(json.loads(packed))
                texts.append(main_text(page, last[packed]) if page and packed else "")
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["id", "url", "text", "n_chars"])

    kind = {name: rows.schema[name].dataType.simpleString() for name in ("id", "url")}
    found = rows.join(wrappers, "host", "left").select("id", "url", "html", "wrapper").mapInArrow(
        extract, f"id {kind['id']}, url {kind['url']}, text string, n_chars bigint")
    return found.toDF(id_col, url_col, "text", "n_chars")

"""Main text of web pages, with each site's template deduced from its own pages.

A page is read as tokens: elements, told apart by their path and by how many of that path came
before, and blocks of text outside articles.  Tokens that are on exactly the same pages of a site
share an occurrence vector and form an equivalence class.  A class of several tokens, on most pages
of the site, belongs to the site's template if its tokens keep their order and lie in one slot of
the site's widest class.

What lies inside the template's elements are slots, and the site's main text is in those that it
marks as articles.  Where it marks none, that is the innermost slot with most of the site's text, so
menus, notices and footers are found by their place in the template whatever they are called.
Names of elements and classes decide on sites with too few pages, and what is left out inside an
article, such as reader comments.  All other text of an article stays, also what its neighbours share.

Occurrence vectors are never built.  Each page adds a hash of its id to a token's signature, and
equal vectors have equal signatures, so even a site with a third of all pages is summed up before
the shuffle.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh64_intdigest

from tripmarts.operators.relational import BROADCAST_ROW_LIMIT, row_limit_holds
from tripmarts.sources.sinks import materialize

# A template is learned from at least this many pages, and holds what half of them share.
LEAST_PAGES = 3

# The start of markup; names are bounded so that odd pages take no longer than others.
_MARKUP = re.compile(r"<(?:(?P<comment>!--)|(?P<end>/?)(?P<name>[a-z][^\s/>]{0,60})|[!?/])", re.I)
_MARK = re.compile("[>\"']")
# Elements whose content is no markup and no text.
_RAW = {
    name: re.compile(rf"</{name}\s*>", re.I)
    for name in "script style noscript template svg iframe textarea select title".split()
}
_NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

# Elements that are reliably closed; only these nest.
_CONTAINERS = frozenset(
    "html body header nav footer aside article main section div form ul ol dl table figure dialog button".split()
)
# Elements that end the block before them, besides the containers.
_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre hr figcaption address".split())
_NOT_TEXT = frozenset("nav footer aside dialog button".split())
_ARTICLE = frozenset("article main".split())
# Elements around the whole page, whose names say what the page has and not what they are.
_PAGE = frozenset("html body main".split())
# Words of class, id or role names that mark a part of the page as no article text.
_NOT_TEXT_NAMES = frozenset(
    "ad ads advert advertisement adverts banner sponsor sponsored promo cookie cookies consent notice notices gdpr "
    "popup modal newsletter subscribe subscription nav navigation navbar menu breadcrumb breadcrumbs pagination pager "
    "share sharing social sidebar related widget widgets comment comments respond replies disqus footer".split()
)


class _Tags:
    """Finds the markup of a page in one pass, however many tags or quotes are never closed."""

    def __init__(self, page: str):
        self.page = page
        self.next_mark: tuple[int, int] = (0, 0)  # no bracket or quote between these places, and one at the second
        self.open_ended: set[int] = set()  # brackets and quotes from which no tag ends

    def _mark(self, at: int) -> int:
        low, high = self.next_mark
        if not low <= at <= high or low == high:
            found = _MARK.search(self.page, at)
            self.next_mark = at, found.start() if found else len(self.page)
        return self.next_mark[1]

    def _end(self, at: int) -> int:
        """Where the tag ends whose name ends at ``at``: after the next bracket outside quotes, or -1."""
        passed = []
        mark = self._mark(at)
        while mark < len(self.page) and mark not in self.open_ended:
            if self.page[mark] == ">":
                return mark + 1
            passed.append(mark)
            close = self.page.find(self.page[mark], mark + 1)
            if close < 0:
                break
            found = _MARK.search(self.page, close + 1)
            mark = found.start() if found else len(self.page)
        self.open_ended.update(passed)
        return -1

    def __iter__(self) -> Iterator[tuple[int, int, str, bool, str]]:
        """``(start, end, name, is an end tag, attributes)``; comments and content without text have no name."""
        page, at, last = self.page, 0, self.page.rfind(">")
        while tag := _MARKUP.search(page, at):
            start, at = tag.start(), tag.end()
            if tag["comment"]:
                close = page.find("-->", at)
                at = close + 3 if close >= 0 else len(page)
                yield start, at, "", False, ""
            elif start > last:
                return
            elif not tag["name"]:
                close = page.find(">", at)
                at = close + 1
                yield start, at, "", False, ""
            elif (end := self._end(at)) >= 0:
                name, attributes, at = tag["name"].lower(), page[at : end - 1], end
                if name in _RAW and not tag["end"]:
                    close = _RAW[name].search(page, at)
                    at, name = close.end() if close else len(page), ""
                yield start, at, name, bool(tag["end"]), attributes


@dataclass(slots=True)
class _Element:
    name: str
    around: _Element | None
    path: int = 0  # a hash of the names of this element and of those around
    depth: int = 0
    whole_page: bool = True  # around everything, so that it says nothing about where the text is
    article: _Element | None = None  # the outermost article element around, or this one
    left_out: bool = False  # no text by its kind, or inside such an element
    doubtful: bool = False  # a form, or named like boilerplate
    leading: bool = False  # a class or id starts with a boilerplate word, as in "comments-area"
    letters: int = 0  # of the text inside
    place: int = 0  # how many elements with this path came before


def _open_element(name: str, attributes: str, around: _Element) -> _Element:
    named = [(kind.lower(), "".join(value).lower()) for kind, *value in _NAMES.findall(attributes)]
    values = [value for _, text in named for value in text.split()]
    words = {word for value in values for word in re.findall(r"[a-z]+", value)}
    # Ids, numbers and further classes tell pages apart (post-17, category-news), not parts of the template.
    first = next((re.sub(r"\d+", "", text.split()[0]) for kind, text in named if kind == "class" and text.strip()), "")
    made = _Element(name, around, _token(around.path, name, first), around.depth + 1, article=around.article)
    made.whole_page = around.whole_page and name in ("html", "body", "form")
    is_main = name == "main" or ("role", "main") in named
    made.left_out = around.left_out or name in _NOT_TEXT or name == "header" and not around.article
    made.doubtful = name not in _PAGE and not is_main and (name == "form" or bool(words & _NOT_TEXT_NAMES))
    made.leading = any(re.split(r"[^a-z]+", value)[0] in _NOT_TEXT_NAMES for value in values)
    if not made.article and (name in _ARTICLE or is_main):
        made.article = made
    return made


def _keep_wrappers(elements: list[_Element]) -> None:
    """Clear the doubt about elements around the article, and leave out the other doubtful ones.

    The articles are the article elements with the fewest doubtful elements around, so related
    articles in a box of their own are not among them.  On pages without any, an element with over
    half of the text is around the article, unless a class or id starts with a boilerplate word.
    """
    doubts: dict[int, int] = {}
    inside: set[int] = set()  # ids of article elements and of what they contain
    articles = []
    for element in elements[1:]:
        around = id(element.around)
        doubts[id(element)] = doubts.get(around, 0) + element.doubtful
        if element.name == "article" and around not in inside and not element.left_out:
            articles.append(element)
        if element.name == "article" or around in inside:
            inside.add(id(element))
    articles = articles or [e for e in elements if e.article is e and not e.left_out]
    fewest = min((doubts[id(e)] for e in articles), default=0)
    for element in articles:
        if doubts[id(element)] == fewest:
            while element.around:
                element.doubtful, element = False, element.around
    if not articles:
        for element in elements[1:]:
            if 2 * element.letters > elements[0].letters and not element.leading:
                element.doubtful = False
    for element in elements[1:]:
        element.left_out = element.left_out or element.doubtful or element.around.left_out


def read_page(page: str) -> tuple[list[_Element], list[tuple[_Element, str]]]:
    """The page's elements, and its blocks of text with the element that each lies in.

    Text in boilerplate elements is left out, but no element around the article counts as one for
    its name or for being a form.  Inline markup starts no block.  Unclosed elements end with the
    element around them, and stray end tags are ignored.
    """
    here = _Element("", None)
    elements: list[_Element] = [here]
    parts: list[tuple[_Element, str, bool]] = []
    places: Counter[int] = Counter()
    fresh, at = True, 0

    def add(text: str) -> None:
        if not here.left_out:
            parts.append((here, text, fresh))
            here.letters += len(text.strip())

    for start, end, name, closes, attributes in _Tags(page):
        if start > at:
            add(page[at:start])
            fresh = False
        at = end
        if name in _CONTAINERS:
            fresh = True
            if not closes:
                here = _open_element(name, attributes, here)
                here.place = places[here.path]
                places[here.path] += 1
                elements.append(here)
            else:
                opened = here
                while opened.around and opened.name != name:
                    opened = opened.around
                here = opened.around or here
        elif name in _BLOCKS:
            fresh = True
        elif name == "br":
            add(" ")
    if at < len(page):
        add(page[at:])
    for element in reversed(elements[1:]):
        element.around.letters += element.letters
    _keep_wrappers(elements)

    blocks, block, inside = [], [], here
    for element, text, starts in [*parts, (here, "", True)]:
        if starts:
            line = " ".join(html.unescape("".join(block)).split())
            if line:
                blocks.append((inside, line))
            block = []
        if not element.left_out:
            block.append(text)
            inside = element
    return elements, blocks


def _token(*parts: str | int) -> int:
    return xxh64_intdigest("\0".join(map(str, parts)).encode("utf-8", "surrogatepass")) - (1 << 63)


def _tokens(elements: list[_Element], blocks: list[tuple[_Element, str]]) -> dict[int, tuple[_Element, bool]]:
    """The page's tokens in order, with the element of each and whether it stands for text.

    Texts inside articles are none, so that no text of an article can become part of the template.
    """
    found = {_token(e.path, e.place): (e, False) for e in elements}
    return found | {_token(e.path, text): (e, True) for e, text in blocks if not e.article}


def _page_tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The page's tokens, with what they say about where its text is."""
    for batch in batches:
        rows = []
        for host, page_id, page in zip(batch["host"], batch["page_id"], batch["html"]):
            for token, (e, is_text) in _tokens(*read_page(page or "")).items():
                article = e.article is e and not e.left_out and not is_text
                letters = 0 if is_text or e.left_out else e.letters
                rows.append((host, page_id, token, is_text, article, e.whole_page, e.depth, letters))
        yield pd.DataFrame(rows, columns=["host", "page_id", "token", "is_text", "article", "whole_page", "depth", "letters"])


def _token_places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Where the tokens of a site's classes stand on its pages, summed up per batch.

    ``place`` is a token's place within its class and ``slot`` the slot of the site's widest class
    that it lies in.
    """
    for batch in batches:
        found: dict[tuple[str, int, int], list[int]] = {}
        for host, page, tokens, sizes in zip(batch["host"], batch["html"], batch["tokens"], batch["sizes"]):
            class_of = dict(zip(map(int, tokens), (c for c, size in enumerate(sizes) for _ in range(size))))
            seen, slot = [0] * len(sizes), 0
            for token in _tokens(*read_page(page or "")):
                if token in class_of:
                    c = class_of[token]
                    place = seen[c]
                    seen[c] += 1
                    slot = place if c == 0 else slot
                    within = slot if c else 0
                    row = found.setdefault((host, c, token), [place, place, within, within])
                    row[:] = min(row[0], place), max(row[1], place), min(row[2], within), max(row[3], within)
        yield pd.DataFrame([(*key, *row) for key, row in found.items()], columns=_PLACES)


_PLACES = ["host", "class", "token", "place", "last_place", "slot", "last_slot"]


def site_templates(pages: DataFrame) -> DataFrame:
    """``host, template``: in each site's template, the elements with its main text and the repeated texts.

    ``pages`` needs ``host``, ``page_id`` and ``html``.  A class counts if it is on at least half of
    the site's pages (and on three), and if it holds two tokens or more: one token alone may recur by chance.
    Its tokens must come in the same order on every page, and in the same slot of the site's widest
    class; tokens that don't are left out, and a class that is spread over several slots is split
    into one for each.

    ``template`` has ``articles`` (elements that the site marks as such), ``main`` (the innermost
    element with over half of the site's text), ``whole_page`` (whether that is all of the page) and
    ``texts``, all as token hashes.
    """
    tokens = pages.mapInPandas(
        _page_tokens, "host string, page_id bigint, token bigint, is_text boolean, article boolean, whole_page boolean, depth int, letters bigint"
    )
    facts = ("is_text", "article", "whole_page", "depth")
    vectors = tokens.groupBy("host", "token").agg(
        F.bit_xor(F.xxhash64("page_id")).alias("signature"), F.count(F.lit(1)).alias("pages"),
        F.sum("letters").alias("letters"), *[F.max(c).alias(c) for c in facts],
    )
    sizes = pages.groupBy("host").agg(F.count(F.lit(1)).alias("all_pages"))
    # Half of the pages hold each token that is left, so a site has few of them.
    common = materialize(vectors.where(F.col("pages") >= LEAST_PAGES).join(sizes, "host").where("2 * pages >= all_pages"))
    classes = common.groupBy("host", "signature", "pages").agg(F.collect_list("token").alias("tokens"))
    widest_first = F.sort_array(F.collect_list(F.struct("pages", F.size("tokens").alias("size"), "tokens")), asc=False)
    sites = classes.where(F.size("tokens") > 1).groupBy("host").agg(widest_first.alias("classes"))
    sites = materialize(sites.select("host", F.flatten("classes.tokens").alias("tokens"), F.col("classes.size").alias("sizes")))

    small = row_limit_holds(sites, BROADCAST_ROW_LIMIT // 10)
    places = pages.select("host", "html").join(F.broadcast(sites) if small else sites, "host").mapInPandas(
        _token_places, "host string, class int, token bigint, place int, last_place int, slot int, last_slot int"
    )
    placed = places.groupBy("host", "class", "token").agg(
        *[F.min(c).alias(c) for c in ("place", "slot")], *[F.max(c).alias(c) for c in ("last_place", "last_slot")]
    )
    steady = placed.where("place = last_place and slot = last_slot").groupBy("host", "class", "slot").agg(F.collect_list("token").alias("tokens"))
    template = steady.where(F.size("tokens") > 1).select("host", F.explode("tokens").alias("token"))
    # The page as a whole has no element around, and all of its letters.
    all_letters = F.max("letters").over(Window.partitionBy("host"))
    known = common.withColumn("all_letters", all_letters).join(template, ["host", "token"])
    main = F.when(~F.col("is_text") & (2 * F.col("letters") > F.col("all_letters")), F.struct("depth", "letters", "token", "whole_page"))
    found = known.groupBy("host").agg(
        F.collect_list(F.when(F.col("article"), F.col("token"))).alias("articles"),
        F.max(main).alias("main"),
        F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"),
    )
    return found.select("host", F.struct("articles", "main.token", "main.whole_page", "texts").alias("template"))


def _without_edges(blocks: list[tuple[_Element, str]], texts: set[int]) -> list[tuple[_Element, str]]:
    """The blocks without the site's repeated texts at the top and the bottom of the page."""
    own = [i for i, (e, text) in enumerate(blocks) if _token(e.path, text) not in texts]
    return blocks[own[0] : own[-1] + 1] if own else blocks


def extract_text(page: str | None, template: dict | None = None) -> str:
    """The blocks of the page's main text, one per line.

    That is the text in the template's articles; articles that the template doesn't know count only
    on pages with none that it knows.  Without articles, it is the text in the template's main
    element, with what stands beside it in the elements around, such as a heading.  If that is the
    whole page, or the page doesn't fit the template, all text counts but for what the site repeats
    at the top and the bottom.
    """
    elements, blocks = read_page(page or "")
    known = set(template["articles"]) if template else set()
    # Further articles of a listing have the path of its first one.
    articles = {e.article.path for e, _ in blocks if e.article}
    slots = {path for path in articles if _token(path, 0) in known} or articles
    if slots:
        return "\n".join(text for e, text in blocks if e.article and e.article.path in slots)
    texts = set(template["texts"]) if template else set()
    main = next((e for e in elements if template and not template["whole_page"] and _token(e.path, e.place) == template["token"]), None)
    if main is None:
        return "\n".join(text for _, text in _without_edges(blocks, texts))
    inside, around = {id(main)}, set()
    for element in elements:  # outer ones come first
        if id(element.around) in inside:
            inside.add(id(element))
    while main := main.around:
        around.add(id(main))
    return "\n".join(text for e, text in blocks if id(e) in inside or id(e) in around and _token(e.path, text) not in texts)


@F.pandas_udf(StringType())
def _extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    for pages, templates in batches:
        yield pd.Series([extract_text(p, json.loads(t) if t else None) for p, t in zip(pages, templates)])


def host_of(url: str | Column = "url") -> Column:
    """The lower-cased host of a URL, empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def with_main_text(pages: DataFrame, text: str = "text") -> DataFrame:
    """Add the main text of each page of ``pages`` (``page_id``, ``url``, ``html``) as column ``text``.

    Menus, page headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are
    left out, character references are decoded, and each block of the article is one line.  NULL
    and empty pages, and pages without text, give the empty string.  Pages without a URL form one
    site.  Repeated rows each get their text; a column already called ``text`` is replaced.
    """
    hosted = pages.select(F.struct(*[c for c in pages.columns if c != text]).alias("page"), host_of().alias("host"), "page_id", "html")
    templates = materialize(site_templates(hosted.select("host", "page_id", "html")))
    small = row_limit_holds(templates, BROADCAST_ROW_LIMIT // 10)
    known = hosted.join(F.broadcast(templates) if small else templates, "host", "left")
    return known.select("page.*", _extract("page.html", F.to_json("template")).alias(text))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = with_main_text(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))

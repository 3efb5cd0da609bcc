"""Main text of web pages, with the templates of each site taken out.

Every element is hashed with all it contains. Elements that recur on many pages of a host are that
site's template and go first. Tags and names that give away a menu, notice, advert or the like then decide
on what differs from page to page, and on hosts with too few pages to tell; elements that wrap the page's
own text stay. What remains of the article is the page's text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyweave.llm.storage import stored

MIN_PAGES = 5  # a template recurs on at least so many pages of its host, each with its own headline
ROWS = 256

HIDDEN = {"head", "title", "script", "style", "template", "noscript", "iframe", "object", "svg", "canvas", "select", "textarea", "button"}
ASIDES = {"nav", "header", "footer", "aside", "form", "dialog", "menu"}
NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|"
    r"menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sharing|sidebar|social|sponsored|"
    r"subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)
COMMENT_NAMES = re.compile(r"(?:^|[\s_-])(?:comments?|disqus)(?:$|[\s_-])", re.IGNORECASE)
ADVERTS = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|promo|sponsored)(?:$|[\s_-])", re.IGNORECASE)
ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "form", "menu"}
CONTENT = {"article", "main"}
SINGLE = {"html", "body", "p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre"}  # never a template by themselves
NEARLY_ALL = 9  # a wrapper with so many times the text outside of it holds nearly all of the page
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

MARKED = 1  # the tag or name says that the element isn't main text
FIRM = 2  # so clearly that this holds even for one with nearly all of the page's text
COMMENTS = 4  # readers' comments, which never are main text
ARTICLE = 8  # an article or main element


def _hash(text: str) -> bytes:
    return blake2b(text.encode("utf-8", "replace"), digest_size=8).digest()


def _kind(tag: str, names: str, attributes: dict[str, str | None]) -> int:
    role = attributes.get("role")
    kind = ARTICLE if tag in CONTENT or role == "main" else 0
    if tag in ASIDES - {"form"} or role in ROLES - {"form"} or "hidden" in attributes:
        kind |= MARKED | FIRM
    elif tag == "form" or role == "form":
        kind |= MARKED
    if tag not in CONTENT | {"html", "body"} and NAMES.search(names):
        kind |= MARKED | (FIRM if ADVERTS.search(names) else 0)
    return kind | (COMMENTS if kind & MARKED and COMMENT_NAMES.search(names) else 0)


class Page(HTMLParser):
    """A page's elements and text blocks, each in page order and with the place of the element around it (or -1)."""

    def __init__(self, html: str, by_name: bool = True):
        super().__init__(convert_charrefs=True)
        self.by_name = by_name
        self.parents: list[int] = []
        self.kinds: list[int] = []
        self.names: list[int] = []  # hash of tag and first name; 0 without a name
        self.codes: list[int] = []  # hash of all that the element holds; 0 where it can't be a template
        self.texts: list[str] = []
        self.sizes: list[int] = []  # characters outside of links
        self.within: list[int] = []
        self._open: list[tuple[str, int, bool, int, blake2b]] = []  # tag, place, hidden, blocks before, digest
        self._tags: Counter[str] = Counter()
        self._text: list[str] = []
        self._headline: list[str] = []  # title and main headings
        self._linked = 0  # characters of the block that are in links
        self._in_link = False
        self._advert: list[str] = []  # the open inline advert and elements of its tag in it
        self.feed(html)
        self.close()
        self._end_block()
        while self._open:
            self.handle_endtag(self._open[-1][0])
        self.guess = self.kept()  # what stays where the site has no templates
        opening = [self.texts[i] for i in self.guess[:2]]
        self.headline = int.from_bytes(_hash(" ".join(["".join(self._headline), *opening])), "little", signed=True)

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.texts.append(text)
            self.sizes.append(max(len(text) - self._linked, 0))
            self.within.append(self._open[-1][1] if self._open else -1)
        self._text, self._linked, self._in_link, self._advert = [], 0, False, []

    def handle_starttag(self, tag, attributes):
        if tag in INLINE:
            self._in_link |= tag == "a"
            names = " ".join(value or "" for name, value in attributes if name in {"class", "id"})
            if self._advert[:1] == [tag] or self.by_name and not self._advert and ADVERTS.search(names):
                self._advert.append(tag)
            return
        self._end_block()
        if tag in EMPTY:
            return
        if self._open and self._open[-1][0] in CLOSED_BY.get(tag, ()):
            self.handle_endtag(self._open[-1][0])
        if self._open and self._open[-1][0] == "p":
            self.handle_endtag("p")
        values = dict(attributes)
        names = f"{values.get('class') or ''} {values.get('id') or ''}"
        first = names.split()[:1]
        _, parent, hidden, _, _ = self._open[-1] if self._open else ("", -1, False, 0, None)
        digest = blake2b(f"<{tag} {names}>".encode("utf-8", "replace"), digest_size=8)
        self._open.append((tag, len(self.parents), hidden or tag in HIDDEN, len(self.texts), digest))
        self._tags[tag] += 1
        self.parents.append(parent)
        self.kinds.append(_kind(tag, names, values) if self.by_name else 0)
        self.names.append(crc32(f"{tag} {first[0]}".encode("utf-8", "replace")) if first else 0)
        self.codes.append(0)

    def handle_startendtag(self, tag, attributes):
        self.handle_starttag(tag, attributes)
        if tag not in EMPTY:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        if tag in INLINE:
            self._in_link &= tag != "a"
            if self._advert[:1] == [tag]:
                self._advert.pop()
            return
        if not self._tags[tag]:
            return
        self._end_block()
        ended = ""
        while ended != tag:
            ended, place, _, before, digest = self._open.pop()
            self._tags[ended] -= 1
            if self._open:
                self._open[-1][4].update(digest.digest())
            # Articles may share a single paragraph; elements without text needn't be looked up.
            if ended not in SINGLE | CONTENT and not self.kinds[place] & ARTICLE and len(self.texts) > before:
                self.codes[place] = int.from_bytes(digest.digest(), "little", signed=True)

    def handle_data(self, data):
        if self._open:
            tag, _, hidden, _, digest = self._open[-1]
            digest.update(data.encode("utf-8", "replace"))
            if tag in {"title", "h1"}:
                self._headline.append(data)
            if hidden:
                return
        if not self._advert:
            self._text.append(data)
            self._linked += len(data) if self._in_link else 0

    def kept(self, templates: Collection[int] = ()) -> list[int]:
        return kept_blocks(self.parents, self.kinds, self.names, self.codes, self.sizes, self.within, templates)


def _wrappers(parents, kinds, names, around, held: Counter[int], outside: int) -> set[int]:
    """Elements that go by a removable tag or name but hold the page's own text.

    They are those around an article or main element with more text than all that stays otherwise
    (``outside``), or those that would take nearly all of the page's text with them. Comments never count,
    nor does text in links. Elements of the same tag and first name as the innermost one are alike.
    """
    for unit, size in held.most_common():
        if size <= outside:
            break
        if around[unit] & COMMENTS or not (kinds[unit] & ARTICLE or size > NEARLY_ALL * outside and not around[unit] & FIRM):
            continue
        marked, at = [], unit
        while at >= 0:
            marked += [at] if kinds[at] & MARKED else []
            at = parents[at]
        alike = (i for i, name in enumerate(names) if name and name == names[marked[0]] and kinds[i] & MARKED)
        return {*marked, *alike}
    return set()


def kept_blocks(parents, kinds, names, codes, sizes, within, templates: Collection[int]) -> list[int]:
    """Which text blocks of a page are its main text, given the hashes of its site's templates.

    Blocks come from the article or main element where there is one, else from the whole page. An element
    comes after those around it, so one pass hands down what holds for all within.
    """
    n = len(parents) + 1  # the last one, at -1, stands for the page itself
    around, gone, unit, aside = [0] * n, [False] * n, [-1] * n, [False] * n
    for i, parent in enumerate(parents):
        around[i] = around[parent] | kinds[i]
        gone[i] = gone[parent] or codes[i] in templates
        unit[i] = i if kinds[i] & (MARKED | ARTICLE) else unit[parent]
    own = [i for i, element in enumerate(within) if not gone[element]]
    held: Counter[int] = Counter()
    outside = 0
    for i in own:
        if around[within[i]] & MARKED:
            held[unit[within[i]]] += sizes[i]
        else:
            outside += sizes[i]
    wrappers = _wrappers(parents, kinds, names, around, held, outside)
    for i, parent in enumerate(parents):
        aside[i] = aside[parent] or bool(kinds[i] & MARKED) and i not in wrappers
    content = any(around[element] & ARTICLE and not aside[element] for element in within)
    return [i for i in own if not aside[within[i]] and (not content or around[within[i]] & ARTICLE)]


_SHAPE = ["parents", "kinds", "names", "codes", "sizes", "within"]  # all of a page that decides on its blocks
_PARTS = {
    "parents": pa.int32(), "kinds": pa.int8(), "names": pa.int64(), "codes": pa.int64(),
    "sizes": pa.int32(), "within": pa.int32(), "texts": pa.string(), "guess": pa.int32(),
}
_PARTS_SQL = (
    "parents array<int>, kinds array<tinyint>, names array<long>, codes array<long>, "
    "sizes array<int>, within array<int>, texts array<string>, guess array<int>"
)


def _parser(by_name: bool):
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                pages = [Page(html or "", by_name) for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id"), part.column("url"), pa.array([p.headline for p in pages], pa.int64()),
                     *(pa.array([getattr(p, name) for p in pages], pa.list_(kind)) for name, kind in _PARTS.items())],
                    names=["page_id", "url", "headline", *_PARTS],
                )

    return parse


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*(batch.column(name).to_pylist() for name in (*_SHAPE, "templates")))
        kept = [kept_blocks(*shape, set(templates)) for *shape, templates in rows]
        yield pa.RecordBatch.from_arrays(
            [batch.column("page"), batch.column("guess"), pa.array(kept, pa.list_(pa.int32()))], names=["page", "guess", "kept"]
        )


def site_templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``element`` hashes that recur under many headlines, so that copies of one article are no template.

    ``pages`` has ``host``, ``elements`` and ``headline``.
    """
    counts = (
        pages.select("host", "headline", F.explode("elements").alias("element"))
        .groupBy("host", "element")
        .agg(F.countDistinct("headline").alias("n"))
    )
    return counts.where(F.col("n") >= MIN_PAGES).select("host", "element")


def main_text(pages: DataFrame, by_name: bool = True) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every row of ``pages``.

    Character references are decoded, white space in a block becomes one space, and blocks are joined
    by one space in page order. Null or empty pages give an empty text, repeated rows the same one.
    Pages without a host count as one site. Without ``by_name`` only templates are taken out, whatever
    the tags and names of elements.
    """
    kinds = ", ".join(f"{c} {pages.schema[c].dataType.simpleString()}" for c in ("page_id", "url"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]*)", 1))
    # Pages of a host with the same shape lose the same blocks, so they may share a key.
    page = F.sha2(F.to_json(F.struct("host", *_SHAPE)), 256)
    rows = pages.select("page_id", "url", "html").mapInArrow(_parser(by_name), f"{kinds}, headline long, {_PARTS_SQL}")
    parsed = stored(rows.withColumn("host", host).withColumn("page", page), "parsed-pages")

    elements = parsed.withColumn("elements", F.array_remove(F.array_distinct("codes"), F.lit(0).cast("long")))
    templates = stored(site_templates(elements), "site-templates")
    found = (
        elements.select("page", "host", F.explode("elements").alias("element"))
        .join(templates, ["host", "element"])
        .groupBy("page")
        .agg(F.collect_set("element").alias("templates"))
    )
    # Every page with templates is decided anew, by its shape alone. Texts stay where they are; only decisions
    # that differ from the guess go to them.
    decided = parsed.select("page", "guess", *_SHAPE).join(found, "page").mapInArrow(
        _choose, "page string, guess array<int>, kept array<int>"
    )
    changed = decided.where(F.col("kept") != F.col("guess")).select("page", "kept").dropDuplicates(["page"])
    blocks = parsed.select("page_id", "url", "page", "texts", "guess").join(stored(changed, "changed-pages"), "page", "left")
    text = F.array_join(F.transform(F.coalesce("kept", "guess"), lambda i: F.get("texts", i)), " ")
    return blocks.select("page_id", "url", text.alias("text"))

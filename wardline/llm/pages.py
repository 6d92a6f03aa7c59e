"""Main text of web pages: page structure plus differencing against the page at the nearest URL.

Pages of one host share a template. Each page is laid beside the pages whose URL paths sort next to
its own, their text lines are aligned by longest common subsequence, and the lines they share are
template text. Copies of a page tell nothing about its template, so they are passed over. Lines that
the markup puts inside the article stay even when shared, because pages do carry copies of one
article; lines in menus, adverts and the like go even when unique.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.common import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|svg|head|iframe|select|button|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|<[!?][^>]*>",
    re.S | re.I,
)
SPACE = re.compile(r"\s+")
INLINE = frozenset("a abbr acronym b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE = frozenset(["article", "main"])
CHROME = frozenset("nav header footer aside menu dialog".split())
# Tags that end, by starting, the tags given first; those given second are not looked beyond.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    **dict.fromkeys(("dt", "dd"), ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(("td", "th"), ({"td", "th"}, {"tr", "table"})),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"datalist"}),
}
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre search section table ul".split()
)


def whole_names(words: str) -> re.Pattern:
    """Matches class names that end in one of the words, or in one and a word for a box or its place."""
    box = r"lists?|items?|box|bar|links?|buttons?|area|section|container|wrap|wrapper|inner|content|block|widget|slot|unit|panel|form|signup|group|thread|top|bottom|left|right|\d+"
    return re.compile(rf"(?<!\S)(?:[^\s_-]+[_-]+)*(?:{words})(?:[_-]*(?:{box}))*(?!\S)", re.I)


# Containers whose articles are other people's or other pages' texts.
FOREIGN = r"ads?|adverts?|advertisements?|advertising|sponsors?|sponsored|promos?|promotions?|promoted|related|comments?|replies|respond|disqus"
FOREIGN_NAMES = whole_names(FOREIGN)
BESIDE = (
    r"banners?|nav|navigation|menus?|breadcrumbs?|side-?bars?|footers?|cookies?|consent|notices?|newsletters?|subscribe|subscription|pop-?ups?|modal|shar(?:e|ing)|social"
)
CHROME_IN_ARTICLE = whole_names(f"{FOREIGN}|{BESIDE}")  # an article has a header of its own
CHROME_NAMES = whole_names(f"{FOREIGN}|{BESIDE}|headers?|masthead")
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
LAYOUT_NAMES = re.compile(r"(?<!\S)(?:no|has|with)-\S*", re.I)  # they say what stands elsewhere on the page
# IN_NAMED is a container that only its name marks as a menu or the like; an article may still stand in it.
IN_ARTICLE, PLAIN, IN_FORM, IN_NAMED, IN_CHROME, NAMED_ARTICLE = range(6)
ARTICLES, OPEN = (IN_ARTICLE, NAMED_ARTICLE), (PLAIN, IN_FORM)
COPY_SHARE = 0.05  # a page with no more text of its own than this is a copy
FLUSH = 4_000_000  # characters of text in one batch of results


@dataclass
class Page:
    """A page's place in URL order and its text lines with the part of the page each stands in."""

    host: str
    path: str
    lines: list[str]
    zones: list[int]
    shared: set[int]
    rows: list[tuple[int, str]] = field(default_factory=list)  # page_id and url of every row with these lines


def ended_by(name: str, open_tags: list[tuple[str, int]]) -> int | None:
    """The place of the open tag that a new tag ends, as HTML lets authors leave out some end tags."""
    if name in ENDS_PARAGRAPH and open_tags and open_tags[-1][0] == "p":
        return len(open_tags) - 1
    ended, within = ENDS.get(name, ((), ()))
    for i in range(len(open_tags) - 1, -1, -1) if ended else ():
        if open_tags[i][0] in ended:
            return i
        if open_tags[i][0] in within:
            break
    return None


def text_lines(source: str) -> tuple[list[str], list[int]]:
    """The page's blocks of text, white space turned into one space, and the zone of each."""
    lines, zones, held = [], [], []
    open_tags: list[tuple[str, int]] = []
    zone, at = PLAIN, 0

    def close() -> None:
        line = SPACE.sub(" ", html.unescape("".join(held))).strip()
        held.clear()
        if line:
            lines.append(line)
            zones.append(zone)

    for m in TOKEN.finditer(source):
        if m.start() > at:
            held.append(source[at : m.start()])
        at = m.end()
        name = (m[3] or "").lower()
        if not name or name in INLINE:
            continue
        close()
        if m[2]:
            for i in range(len(open_tags) - 1, -1, -1):
                if open_tags[i][0] == name:
                    zone = open_tags[i][1]
                    del open_tags[i:]
                    break
            continue
        if (i := ended_by(name, open_tags)) is not None:
            zone = open_tags[i][1]
            del open_tags[i:]
        if name not in VOID and not (m[4] or "").endswith("/"):
            open_tags.append((name, zone))
            named = " ".join(x.strip("\"'") for x in NAMED.findall(m[4])) if m[4] else ""
            if zone == IN_CHROME:
                continue
            if name in ARTICLE:
                if zone not in ARTICLES:
                    zone = NAMED_ARTICLE if zone == IN_NAMED and name == "article" else IN_ARTICLE
            elif name in CHROME and not (name == "header" and zone in ARTICLES):
                zone = IN_CHROME
            elif named and name not in ("html", "body") and (CHROME_IN_ARTICLE if zone in ARTICLES else CHROME_NAMES).search(named := LAYOUT_NAMES.sub("", named)):
                zone = IN_CHROME if FOREIGN_NAMES.search(named) else IN_NAMED
            elif name == "form" and zone != IN_NAMED:
                zone = IN_FORM
    held.append(source[at:])
    close()
    return lines, zones


def common_lines(a: list[str], b: list[str]) -> tuple[list[int], list[int]]:
    """Positions in a and in b of one longest common subsequence.

    Each row of the table of lengths is one integer, with a 0 bit where the length grows: a bit for each pair
    of lines that occur in both.
    """
    both = set(a) & set(b)
    left, right = [i for i, x in enumerate(a) if x in both], [j for j, x in enumerate(b) if x in both]
    places = dict.fromkeys(both, 0)
    for j, at in enumerate(right):
        places[b[at]] |= 1 << j
    full = (1 << len(right)) - 1
    rows = [full]
    for at in left:
        same = rows[-1] & places[a[at]]
        rows.append(((rows[-1] + same) | (rows[-1] - same)) & full)
    found: tuple[list[int], list[int]] = ([], [])
    i, j = len(left), len(right) - 1
    while i and j >= 0:
        if rows[i] >> j & 1:
            j -= 1
        else:
            i -= 1
            if rows[i] >> j & 1:
                found[0].append(left[i])
                found[1].append(right[j])
                j -= 1
    return found[0][::-1], found[1][::-1]


def difference(page: Page, other: Page) -> bool:
    """Mark the lines outside the articles that two pages of one host share; False, and no marks, for copies.

    Only lines whose zone leaves open what they are get compared: the markup settles the others. Pages are
    copies if one has next to no such text of its own; beside a marked article, though, all of it is template.
    """
    mine, theirs = ([i for i, z in enumerate(p.zones) if z in OPEN] for p in (page, other))
    a, b = common_lines([page.lines[i] for i in mine], [other.lines[i] for i in theirs])
    a, b = [mine[i] for i in a], [theirs[i] for i in b]
    if IN_ARTICLE not in page.zones and IN_ARTICLE not in other.zones:
        for p, open_lines, both in ((page, mine, a), (other, theirs, b)):
            size = lambda lines: sum(len(p.lines[i]) for i in lines)
            if size(open_lines) - size(both) <= COPY_SHARE * size(open_lines):
                return False
    page.shared.update(a)
    other.shared.update(b)
    return True


def compared(pages: Iterator[Page]) -> Iterator[Page]:
    """The pages, given in URL order, each compared with the nearest ones before and after it that aren't copies of it.

    A run of copies waits for the page that follows; equal pages wait as one.
    """
    before: Page | None = None
    run: list[Page] = []
    for page in pages:
        if (run or before) and (run[-1] if run else before).host != page.host:
            yield from run
            before, run = None, []
        if IN_ARTICLE in page.zones:  # needs no comparison itself
            for p in run:
                difference(p, page)
            yield from run
            yield page
            before, run = page, []
        elif not any(z in OPEN for z in page.zones):
            yield page
        elif run and (run[-1].lines, run[-1].zones) == (page.lines, page.zones):
            run[-1].rows += page.rows
        elif run and difference(run[-1], page):
            for p in run[:-1]:
                difference(p, page)
            yield from run
            before, run = run[-1], [page]
        else:
            if before:
                difference(before, page)
            run.append(page)
    yield from run


def main_text(page: Page) -> str:
    """The article's lines; without marked article, the lines that are neither shared nor in a menu or the like.

    Without another article, one in a container named like a menu is taken if it is longer than the text
    elsewhere: the name may describe the layout. So is text in a form, which may wrap the whole page.
    """

    def text(*zones: int) -> str:
        return " ".join(line for i, line in enumerate(page.lines) if page.zones[i] in zones and (page.zones[i] in ARTICLES or i not in page.shared))

    return text(IN_ARTICLE) or max(text(PLAIN), text(IN_FORM), text(NAMED_ARTICLE), key=len)


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/?#]*)", 1))


def _path(url: Column) -> Column:
    return F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1)


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) for every row; text is empty for null or text-free html.

    Pages are range-partitioned by host and path, so a large host spreads over many tasks and the
    neighbours in URL order meet in one. A page whose neighbour lies in the next partition is
    compared with its other neighbour. A page that was crawled twice is compared with other pages, not
    with its copy; a page without others keeps all lines that the markup leaves open. Other columns
    are ignored.
    """
    rows = pages.select("page_id", "url", "html", F.coalesce(_host("url"), F.lit("")).alias("host"), F.coalesce(_path("url"), F.lit("")).alias("path"))
    near = rows.repartitionByRange("host", "path", "page_id").sortWithinPartitions("host", "path", "page_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: list[tuple[int, str, str]] = []
        size = 0

        def flush() -> pa.RecordBatch:
            texts = [t for _, _, t in done]
            columns = [pa.array([i for i, _, _ in done], pa.int64()), pa.array([u for _, u, _ in done], pa.string()), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names=["page_id", "url", "text", "n_chars"])

        parsed = (
            Page(host, path, *text_lines(source or ""), set(), [(page_id, url)])
            for batch in batches
            for page_id, url, source, host, path in zip(*(c.to_pylist() for c in batch.columns), strict=True)
        )
        for page in compared(parsed):
            text = main_text(page)
            for page_id, url in page.rows:
                done.append((page_id, url, text))
                size += len(text) + 100
                if size > FLUSH:
                    yield flush()
                    size = 0
        yield flush()

    return near.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return extract(read_table(spark, folder, "pages"))

"""Extract the main text of web pages with a template deduced for each host.

Pages of one host come from few templates. Elements are told apart by their
markup and by the elements around them. Those that many pages hold form the
host's template; elements that occur equally often on every page (that share an
occurrence vector) belong to the same one. The template cuts each page into
slots. Slots whose text repeats from page to page are menus, notices and the
like; the article is in the slot that holds the text that differs. Names such
as ``article`` or ``content`` only choose among nested elements that hold the
same differing text.

Paragraphs, headings and list items are no template elements: pages that repeat
a passage would lose it.

A host may mix several templates: elements that are always on the same pages
and hold most of their text start a template of their own.

Defined results: a NULL or blank html gives an empty text. As in a browser, a
tag that is never closed takes the rest of the page. A page that does not
follow one of its host's templates, or has no host, is read by its own markup.
Repeated rows are all returned.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import blake2b
from zlib import crc32

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.llm.staging import staged
from spikewatch.llm.url_filter import url_host

# Tags end as in a browser: quotes count only around a value, and what the page leaves open reaches to its end.
TOKEN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|</?[A-Za-z](?:[^=>]++|=\s*+(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+))*+>?|<[/!?][^>]*+>?|[^<]+|<""", re.S | re.I)
TAG = re.compile(r"<(/?)([A-Za-z][\w:-]*)")
NAMES = re.compile(r"""\s(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements inside a line of text; all others start a new block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span "
             "strike strong sub sup time tt u var wbr".split())
# Elements without content, or whose content is one token with them.
EMPTY = set("area base br col embed hr img input link meta param source track wbr "
            "script style noscript template textarea title svg iframe".split())
# Elements that are parts of a text and never a slot.
PARTS = set("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote address figcaption caption thead tbody tfoot tr th".split())
# Elements that end where one of the others starts; a paragraph ends at any block.
ENDS_AT = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "tbody", "tfoot"},
           "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}}
# Elements and names (whole classes, ids and roles) that hold no article text.
NOT_TEXT = set("nav header footer aside form button select dialog menu object canvas audio video".split())
NOT_TEXT_NAMES = set(
    "ad ads advert advertisement adverts banner sponsor sponsored promo sidebar comment comments respond disqus cookie "
    "cookies consent notice notices notification alert menu nav navbar navigation breadcrumb breadcrumbs pagination footer "
    "header masthead share sharing social related recommended newsletter subscribe subscription popup modal login search "
    "widget toolbar complementary contentinfo "
    "reader-comments user-comments comment-list comments-area comments-section comment-respond comment-form disqus_thread "
    "cookie-notice cookie-banner cookie-consent top-menu main-menu main-nav site-nav site-navigation post-navigation "
    "nav-links site-header site-footer page-footer widget-area side-bar share-buttons social-share social-links "
    "social-media sharedaddy related-posts related-articles related-links newsletter-signup search-form login-form "
    "ad-container ad-slot ad-banner".split())
# Elements and names that hold the article, best first.
MAIN = ("article", "main")
MAIN_NAMES = ("article", "post", "entry", "story", "content", "main", "body", "text")

#: An element belongs to a template when this share of the template's pages holds it.
SUPPORT = 0.3
#: A host has a template of its own for each layout that this share of its pages follows. It bounds what one task holds of a host.
LEAST = 0.02
#: A text repeats when it has one version, or at most this share of the versions of the pages that hold it.
SAME = 0.02
#: The article's slot holds at least this share of the differing text around it.
SHARE = 0.95


@dataclass(slots=True, eq=False)
class Element:
    """An element of a page. ``path`` names it with those around it; ``start`` and ``end`` are token indexes."""
    name: str
    key: str
    path: int
    above: Element | None
    start: int
    end: int
    chars: int  # length of its text outside of links
    text: int  # checksum of its text
    title: int  # checksum of its first-level headings
    closed: bool = False


def _opened(tag: str, name: str) -> str:
    """The markup token of an opening tag: the element's name with its classes, ids and roles, less numbered ones."""
    if name in MAIN or name in ("html", "body"):
        return name  # their classes often tell a page's topics
    found = " ".join(a or b or c for a, b, c in NAMES.findall(tag)).lower().split()
    return " ".join([name, *(n for n in found if not re.search(r"[_-]\d+$", n))])


@lru_cache(1 << 16)
def _path(above: int, key: str) -> int:
    return int.from_bytes(blake2b(f"{above} {key}".encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def _not_text(key: str) -> bool:
    name, *names = key.split(" ")
    return name not in (*MAIN, "", "html", "body") and (name in NOT_TEXT or not NOT_TEXT_NAMES.isdisjoint(names))


def _rank(key: str) -> int | None:
    """How well an opening token names the article: less is better, None not at all."""
    name, *names = key.split(" ")
    if name in MAIN:
        return MAIN.index(name)
    if name in PARTS or name in ("", "body", "html") or _not_text(key):
        return None
    words = {w for n in names for w in re.split("[_-]+", n)}
    return min((len(MAIN) + i for i, n in enumerate(MAIN_NAMES) if n in words), default=None)


def parsed(page: str) -> tuple[list[str], list[Element]]:
    """Tokens and block elements of a page, in order. The first element is the page itself."""
    tokens = [m[0] for m in TOKEN.finditer(page)]
    chars = text = title = 0
    linked = False
    found = [Element("", "", 0, None, -1, len(tokens), 0, 0, 0)]
    around = found[:]
    opened = Counter()  # elements in ``around`` by name

    def close(at: int) -> Element:
        e = around.pop()
        opened[e.name] -= 1
        e.end, e.chars, e.text, e.title = at, chars - e.chars, text - e.text, title - e.title
        return e

    for i, token in enumerate(tokens):
        if token[0] != "<" or token == "<":
            if words := token.strip():
                check = crc32(words.encode("utf-8", "replace"))
                text += check
                chars += 0 if linked else len(words)
                title += check if around[-1].name == "h1" else 0
            continue
        m = TAG.match(token)
        if not m:
            continue
        name = m[2].lower()
        if name == "a":
            linked = not m[1]
        if name in INLINE or name in EMPTY:
            continue
        if m[1]:
            if opened[name] > 0:
                while (e := close(i)).name != name:
                    pass
                e.closed = True
            continue
        while around[-1].name == "p" or name in ENDS_AT.get(around[-1].name, ()):
            close(i)
        above = around[-1] if around[-1].name not in PARTS else around[-1].above
        key = _opened(token, name)
        e = Element(name, key, 0 if name in PARTS else _path(above.path, key), above, i, len(tokens), chars, text, title)
        found.append(e)
        around.append(e)
        opened[name] += 1
    while around:
        close(len(tokens))
    return tokens, found


def markup_counts(page: str) -> list[tuple]:
    """Of each element that can be a slot: (path, path above, key, times, chars, chars above, text, headings beside, page's text)."""
    found = [e for e in parsed(page)[1] if e.name not in PARTS]
    first, times, chars, text, title = {}, Counter(), Counter(), Counter(), Counter()
    for e in found:
        first.setdefault(e.path, e)
        times[e.path] += 1
        chars[e.path] += e.chars
        text[e.path] += e.text
        title[e.path] += e.title
    return [(p, e.above.path if e.above else 0, e.key, times[p], chars[p], chars[e.above.path] if e.above else 0, text[p],
             title[e.above.path] - title[p] if e.above else 0, text[0]) for p, e in first.items()]


def page_text(page: str | None, slots: list[int] | None = None, repeated: list[int] | None = None) -> str:
    """Text of the first of ``slots`` that the page has, or of the best one by its own markup, less ``repeated`` elements."""
    tokens, found = parsed(page or "")
    chosen = next((s for s in ([] if slots is None else slots) if any(e.path == s for e in found)), None)
    repeated = set() if repeated is None else set(repeated)
    starts = [e for e in found if e.path == chosen and e.name not in PARTS]
    if not starts:
        ranks = [(r, e) for e in found if e.path not in repeated and (r := _rank(e.key)) is not None]
        best = min((r for r, _ in ranks), default=None)
        starts = [e for r, e in ranks if r == best] or found[:1]
    most = sum(e.chars for e in starts) / 2
    skipped = {e.start: e.end for e in found if e.path in repeated or (e.closed and e.chars <= most and _not_text(e.key))}
    out, end = [], -1
    for start in starts:
        if start.start < end:
            continue  # inside the one before
        i, end = start.start + 1, start.end
        while i < end:
            token = tokens[i]
            if token[0] != "<" or token == "<":
                out.append(html.unescape(token))
            elif (m := TAG.match(token)) and m[2].lower() not in INLINE:
                out.append(" ")
            i = max(i + 1, skipped.get(i, 0))
        out.append(" ")
    return " ".join("".join(out).split())


def _host_template(rows: pd.DataFrame) -> pd.DataFrame:
    """The slots of one host, from its template elements and their occurrence vectors."""
    elements = {r.path: r for r in rows.itertuples()}
    page = elements[0]
    inside = defaultdict(list)
    for r in elements.values():
        if r.path:
            inside[r.above].append(r)
    order, followed = [page], {page.path: page.pages}  # template elements, and the pages of the template each is in
    for r in order:
        together = Counter()
        for c in inside[r.path]:
            together[c.vector] += c.chars
        for c in inside[r.path]:
            if c.pages >= SUPPORT * followed[r.path]:
                followed[c.path] = followed[r.path]
            elif c.pages > 1 and 2 * together[c.vector] >= c.around:
                # Always on the same pages, and most of their text: a template that fewer pages follow.
                followed[c.path] = c.pages
        inside[r.path] = [c for c in inside[r.path] if c.path in followed]
        order += inside[r.path]

    # Pages that are copies of each other do not tell what repeats.
    repeated = [r.path for r in order[1:] if r.wholes > 1 and r.texts - 1 <= SAME * (r.wholes - 1)
                and r.key.split(" ")[0] not in (*MAIN, "html", "body", "td")]
    left_out = set(repeated) | {r.path for r in order if _not_text(r.key) and r.chars <= page.chars / 2}
    same = {}  # length of the text in an element that is not the article's
    for r in reversed(order):
        same[r.path] = r.chars if r.path in left_out else sum(same[c.path] * c.pages / r.pages for c in inside[r.path])
    slots, ways = [], [(page, [])] if page.texts > 1 else []
    while ways:
        r, way = ways.pop()
        beside = Counter()
        for c in inside[r.path]:
            beside[c.vector] += same[c.path]
        # Elements of the same template as this one, or of all templates, are on the same pages.
        inner = [c for c in inside[r.path] if c.path not in left_out and c.chars > same[c.path]
                 and c.headings - 1 <= SAME * (c.wholes - 1)
                 and c.chars - same[c.path] >= SHARE * (
                     c.around - sum(beside[v] for v in {c.vector, r.vector}))]
        ways += [(c, [*way, c]) for c in inner]
        if way and not inner:
            ranks = [(len(MAIN) + len(MAIN_NAMES) if (k := _rank(c.key)) is None else k, -i) for i, c in enumerate(way)]
            slots.append((-way[-1].pages, way[-min(ranks)[1]]))
    slots = [c for _, c in sorted(slots, key=lambda s: (s[0], s[1].path))]
    found = [(page.host, slots[0].key if slots else None, [c.path for c in slots], repeated)]
    return pd.DataFrame(found, columns=["host", "slot", "slots", "repeated"], dtype=object)


def host_templates(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, slot, slots, repeated): each host's article slots, the markup of the first, and elements with repeated text."""
    @F.pandas_udf("array<struct<path: long, above: long, key: string, n: int, chars: long, around: long, text: long, beside: long, whole: long>>")
    def counted(batch: pd.Series) -> pd.Series:
        return pd.Series([markup_counts(p or "") for p in batch])

    found = pages.where(F.trim(html_col) != "").select(url_host(F.col(url_col)).alias("host"), F.col(id_col).alias("id"),
                                                       F.explode_outer(counted(F.col(html_col))).alias("t")).select("host", "id", "t.*")
    # Equal vectors of (page, count) have equal sums of hashes; this combines before the shuffle however large a host is.
    elements = found.groupBy("host", "path", "above", "key").agg(
        F.count("*").alias("pages"), F.bit_xor(F.xxhash64("id", "n")).alias("vector"), F.avg("chars").alias("chars"),
        F.avg("around").alias("around"), F.approx_count_distinct("text").alias("texts"),
        F.approx_count_distinct("beside").alias("headings"), F.approx_count_distinct("whole").alias("wholes"))
    elements = staged(elements.where("host is not null"), "markup")
    common = elements.join(elements.where("path = 0").select("host", F.col("pages").alias("all")), "host").where(
        F.col("pages") >= LEAST * F.col("all")).drop("all")
    # Few rows for each host, however many pages it has: at most 1 / LEAST times the elements of an average page.
    return common.groupBy("host").applyInPandas(_host_template, "host string, slot string, slots array<long>, repeated array<long>")


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, url, text) with the main text of every page."""
    templates = staged(host_templates(pages, id_col, url_col, html_col), "templates").select("host", "slots", "repeated")

    @F.pandas_udf("string")
    def extracted(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for columns in batches:
            yield pd.Series([page_text(*row) for row in zip(*columns, strict=True)], dtype="str")

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                        url_host(F.col(url_col)).alias("host"))
    return rows.join(templates, "host", "left").select(F.col("id").alias(id_col), F.col("url").alias(url_col),
                                                       extracted("html", "slots", "repeated").alias("text"))

"""The main text of web pages, by a maximum-scoring subsequence of words and tags."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .frames import sampled, shipped

#: Elements whose content is never text of the page.
SILENT = "script|style|title|noscript|template|svg|math|iframe|object|audio|video|canvas|select|textarea|button"
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rb rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
ARTICLE = {"article", "main"}
BLOCK = set(
    "address article aside blockquote center details dialog dir div dl dt dd fieldset figcaption figure footer form h1 h2 h3 "
    "h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
INSIDE_ITEMS = INLINE | {"address", "div", "p"}
#: Start tags, the open elements that end before them, and what keeps those further out open.
OPTIONAL_ENDS = [
    ({"li"}, {"li"}, lambda tag: tag not in INSIDE_ITEMS),
    ({"dt", "dd"}, {"dt", "dd"}, lambda tag: tag not in INSIDE_ITEMS),
    ({"td", "th"}, {"td", "th"}, {"tr", "table"}.__contains__),
    ({"tr"}, {"tr"}, {"table"}.__contains__),
    ({"thead", "tbody", "tfoot"}, {"thead", "tbody", "tfoot"}, {"table"}.__contains__),
    (BLOCK, {"p"}, {"table", "caption", "td", "th"}.__contains__),
]
#: Whole names of elements, classes, ids and roles that hold something other than the article.
ASIDE = set(
    "nav aside footer form dialog menu menubar navigation navbar breadcrumb breadcrumbs sidebar ad ads advert adverts "
    "advertisement advertisements advertising sponsored banner promo cookie cookies consent notice notices alert popup "
    "modal newsletter subscribe comment comments disqus respond reply replies share sharing social related pagination "
    "pager search contentinfo complementary masthead site-header site-footer site-nav main-nav nav-menu widget-area "
    "cookie-banner cookie-notice related-posts share-buttons social-share comments-area comment-list comment-body".split()
)
#: Those that can also name what an article is about.
TOPICS = set("menu banner promo notice notices alert respond reply replies share sharing social related search".split())
COMMENTS = set("comment comments disqus respond reply replies comments-area comment-list comment-body".split())
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?:svg|math)(?=[\s/])(?:[^\"'>]|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    rf"|<({SILENT})(?=[\s/>])(?:[^\"'>]|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>|<[!?/][^>]*>|([^<]+|<)",
    re.I | re.S,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)


@dataclass
class Weights:
    """What a word adds and what each tag takes away, and further names of asides.

    On pages that mark their article up, its tags cost nothing and words
    outside of it count ``outside``.
    """

    word: float = 1.0
    tags: dict[str, float] = field(default_factory=dict)
    other_tag: float = -0.1
    outside: float = -1.0
    asides: frozenset[str] = frozenset()


class Element:
    """An open or closed element of a page, and what it holds."""

    def __init__(self, tag: str, names: frozenset[str] = frozenset(), parent: Element | None = None, marked: bool = False):
        self.tag, self.names, self.parent, self.marked = tag, names, parent, marked
        self.link = tag == "a" or parent is not None and parent.link
        self.article = parent is not None and parent.article or tag in ARTICLE and not marked
        self.aside = False
        #: Set where only a name speaks for an aside, and it could name a topic as well.
        self.doubtful = False
        #: Words in links, words outside of links, and those of the latter in no marked element further inside.
        self.linked = self.words = self.kept = 0


def weigh_marks(found: list[Element]) -> None:
    """Decide which elements are asides, from a page's elements in their order.

    The mark of an aside does not count on an element that holds the marked
    article or most of the page's words. Comments can be longer than what they
    comment on, so they stay asides unless there is hardly any other text. An
    article inside an aside is the page's article only if it has more words
    than all that is outside of asides; else it is a teaser. Inside an article,
    a name that could be a topic needs links that hold at least half the words.
    """
    page = found[0]
    for e in found:
        e.kept = e.words
    for e in reversed(found[1:]):
        if e.doubtful and e.parent.article and e.linked < e.words:
            e.marked = False
        e.parent.linked += e.linked
        e.parent.words += e.words
        e.parent.kept += 0 if e.marked else e.kept
    article = max((e for e in found if e.tag in ARTICLE and not e.marked), key=lambda e: e.kept, default=page)
    if article.kept > page.kept:
        while article.parent:
            article = article.parent
            article.marked = False
    for e in found[1:]:
        if e.marked and e.words > (0.9 if e.names & COMMENTS else 0.5) * page.words:
            e.marked = False
        e.aside = e.parent.aside or e.marked
        e.article = e.parent.article or e.tag in ARTICLE and not e.marked


def still_open(open_: list[Element], tag: str) -> int:
    """How many of the open elements stay open when ``tag`` starts; the others lack their end tag."""
    n = len(open_)
    for starts, ended, within in OPTIONAL_ENDS:
        if tag in starts:
            for i in range(n - 1, 0, -1):
                if open_[i].tag in ended:
                    n = i
                    break
                if within(open_[i].tag):
                    break
    return n


def elements(html: str, asides: frozenset[str] = frozenset()) -> Iterator[tuple[str, str, bool, bool, tuple[str, ...]]]:
    """Tags and texts in page order: (tag, text, aside, article, names).

    ``aside`` tells whether an enclosing element is something other than the
    article, ``article`` whether one is marked up as the article; ``names`` are
    those of the enclosing elements. An end tag closes what was left open
    inside, and a start tag what HTML ends before it.
    """
    open_ = [Element("")]
    found, parts = [open_[0]], []
    for m in TOKEN.finditer(html):
        end, tag, attributes, text = m.group(2, 3, 4, 5)
        if text is not None:
            parts.append(("", text, open_[-1]))
            if open_[-1].link:
                open_[-1].linked += len(text.split())
            else:
                open_[-1].words += len(text.split())
        elif tag is not None:
            tag = tag.lower()
            if end:
                at = next((i for i in range(len(open_) - 1, 0, -1) if open_[i].tag == tag), 0)
                if at:
                    del open_[at:]
            else:
                del open_[still_open(open_, tag) :]
                if tag not in VOID:
                    names = frozenset(name for value in NAMES.findall(attributes) for name in "".join(value).lower().split())
                    named = bool((names | {tag}) & ASIDE or names & asides)
                    marked = tag not in ("html", "body") and (named or tag == "header" and not open_[-1].article)
                    open_.append(Element(tag, names, open_[-1], marked))
                    open_[-1].doubtful = marked and tag not in ASIDE | {"header"} and (names & (ASIDE | asides)) <= TOPICS
                    found.append(open_[-1])
            parts.append((tag, "", open_[-1]))
    weigh_marks(found)
    enclosing: dict[Element | None, tuple[str, ...]] = {None: ()}
    for e in found:
        above = enclosing[e.parent]
        enclosing[e] = above + tuple(sorted(e.names.difference(above))) if e.names else above
    for tag, text, e in parts:
        yield tag, text, e.aside, e.article, () if tag else enclosing[e]


def main_text(html: str | None, weights: Weights) -> str:
    """The text of the contiguous region whose words and tags add up to the most.

    One linear scan finds the region. Asides inside it are left out, and their
    words do not count. Blocks are trimmed and joined by line breaks; white
    space inside one becomes a single space.
    """
    found = [x for x in elements(html or "", weights.asides) if not x[2]]
    marked = any(text.strip() for _, text, _, article, _ in found if article)
    tokens = [(tag, unescape(text)) for tag, text, _, _, _ in found]
    best, region, total, start = 0.0, (0, 0), 0.0, 0
    for i, ((tag, text), (_, _, _, article, _)) in enumerate(zip(tokens, found)):
        if tag:
            total += 0.0 if article else weights.tags.get(tag, weights.other_tag)
        else:
            total += (weights.word if article or not marked else weights.outside) * len(text.split())
        if total > best:
            best, region = total, (start, i + 1)
        elif total <= 0:
            total, start = 0.0, i + 1
    blocks, block = [], []
    for tag, text in [*tokens[slice(*region)], ("p", "")]:
        if tag and tag not in INLINE:
            blocks.append(" ".join("".join(block).split()))
            block = []
        else:
            block.append(" " if tag == "br" else text)
    return "\n".join(filter(None, blocks))


def learn(pages: DataFrame, max_pages: int = 20_000, seed: int = 0) -> Weights:
    """Weigh tags by pages that mark their article up.

    Pages with an ``article`` or ``main`` element serve as labelled pages. A
    tag's weight is the logarithm of how much rarer it is, per word, inside
    articles than outside, from -2 to 0. Class names that hold words only
    outside of articles become asides. Of more than ``max_pages`` pages a
    seeded random sample of about that size is used. What is known to be an
    aside takes no part; tags that never occur elsewhere have the same weight.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[tuple[str, str, bool]] = Counter()
        for batch in batches:
            for html in batch.column(0):
                found = [x for x in elements(html.as_py()) if not x[2]]
                if any(article for _, _, _, article, _ in found):
                    for tag, text, _, article, names in found:
                        words = len(text.split())
                        counts["tag" if tag else "word", tag, article] += 1 if tag else words
                        if words:
                            for name in names:
                                counts["name", name, article] += words
        kinds, names, inside = zip(*counts) if counts else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds, pa.string()), pa.array(names, pa.string()), pa.array(inside, pa.bool_()), pa.array(counts.values(), pa.int64())],
            ["kind", "name", "inside", "n"],
        )

    rows = (
        pages.where("html is not null")
        .where(sampled(max_pages, pages.count(), seed, "page_id"))
        .select(F.col("html").cast("string"))
        .mapInArrow(count, "kind string, name string, inside boolean, n long")
        .groupBy("kind", "name", "inside")
        .agg(F.sum("n").alias("n"))
        .collect()
    )
    n = Counter({(r["kind"], r["name"], r["inside"]): r["n"] for r in rows})
    inside, outside = n["word", "", True] + 1, n["word", "", False] + 1
    tags = {
        r["name"]: min(0.0, max(-2.0, log((n["tag", r["name"], True] + 1) / inside) - log((n["tag", r["name"], False] + 1) / outside)))
        for r in rows
        if r["kind"] == "tag"
    }
    # A name has to hold a good number of words before its absence from articles means anything.
    asides = {r["name"] for r in rows if r["kind"] == "name" and not r["inside"] and r["n"] >= 1000 and not n["name", r["name"], True]}
    return Weights(tags=tags, asides=frozenset(asides))


def extract(pages: DataFrame, weights: Weights) -> DataFrame:
    """(page_id, url, text) of every page, from its whole html.

    A null or empty page has an empty text. Repeated rows are extracted one by
    one, other columns are ignored.
    An empty table gives an empty result.
    """
    shared = shipped(pages, weights)

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared()
        for batch in batches:
            texts = [main_text(html.as_py(), weights) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    return rows.mapInArrow(worker, "page_id long, url string, text string")

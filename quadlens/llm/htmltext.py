"""The main text of web pages.

The page is read as a stream of parser events and cut into lines, one for each block of text, with
the number of tags in it. Menus and lists of links have many tags for little text, articles have
few. The ratio of text to tags is smoothed over neighbouring lines with a Gaussian, so that a short
paragraph inside an article counts as part of it, and a threshold from two clusters of the smoothed
ratios marks dense lines. The main part is the innermost part of the page that holds nearly all
dense text, or the part marked up as the article if it holds most, without the elements that
are never content. It is widened to the part that also takes in the headings, paragraphs, dense lines
and articles beside it; of what is added that way, sparse lines of links are left out.

Forms and elements named like a sidebar or comments are not content either, unless they wrap the page:
then they hold most of its text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from quadlens.llm.batches import annotate

SIGMA = 1.5
# The share of dense text that a part must hold to be taken for the main text.
MAIN_SHARE = 0.9
ARTICLE_SHARE = 0.5
# The share of text outside links from which a form or a named element is a wrapper. A discussion can be
# longer than the article above it, so it must hold nearly all.
WRAPPER_SHARE = 0.5
DISCUSSION_SHARE = 0.9

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary "
    "table tbody td tfoot th thead tr ul".split()
)
_PARTS = frozenset("article body div main section td".split())
_ARTICLES = frozenset(["article", "main"])
_PROSE = frozenset("blockquote h1 h2 h3 h4 h5 h6 p".split())
# Elements that never hold main text, and words in a class, id or role that say the same.
_NEVER = frozenset(
    "aside button canvas dialog footer head iframe input menu nav noscript object script "
    "select style svg template textarea title".split()
)
_NEVER_NAMED = frozenset(
    "ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog disclaimer disqus footer gdpr login "
    "menu modal nav navbar navigation newsletter notice notification pagination popup promo "
    "promotion related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar widget".split()
)
_DISCUSSION = frozenset("comment comments disqus replies respond".split())
# Names such as has-sidebar or no-comments tell what stands in or beside an element, not what it is.
_BESIDE = re.compile(r"(?<![a-z0-9_-])(?:[\w-]*[_-])?(?:has|no|with|without)[_-][\w-]*")
# An opening tag of these ends an open one of the same kind: their end tags may be left out.
_SELF_ENDING = frozenset("dd dt li option p td th tr".split())
_NAME = re.compile(r"[a-z]+")


class _Line(NamedTuple):
    text: str
    tags: int
    part: int  # the innermost container around it
    aside: int  # the innermost form or named element around it, or 0
    prose: bool  # in a heading or paragraph
    links: bool  # nothing but links


class _Element(NamedTuple):
    tag: str
    dropped: bool = False
    part: int = 0
    aside: int = 0
    prose: bool = False
    link: bool = False
    in_article: bool = False
    # Of a form or named element: the unfinished line around it.
    around: tuple[list[str], int, bool] | None = None


class _Lines(HTMLParser):
    """Collects the lines of a page; ``wrappers`` are forms and named elements to read as others.

    Containers are numbered as they open, so those inside one follow it without a gap. Each keeps
    only the number of the one around it, which makes deeply nested pages cost no more than flat ones.
    """

    def __init__(self, wrappers: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.lines: list[_Line] = []
        self.open = [_Element("")]
        self.open_tags: Counter[str] = Counter()
        # By container: the one around it, and whether it is an article or in one.
        self.outer = [0]
        self.in_article = [False]
        self.articles: set[int] = set()
        # Of each form and named element, the share of text above which it is a wrapper, and the
        # one around it.
        self.asides: dict[int, tuple[float, int]] = {}
        self.elements = 0
        self.text: list[str] = []
        self.tags = 0
        self.links = True

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            at = self.open[-1]
            self.lines.append(_Line(text, self.tags, at.part, at.aside, at.prose, self.links))
            self.tags = 0
        self.text = []
        self.links = True

    def leave(self, first: int) -> None:
        """Close the open elements from number ``first`` on."""
        while len(self.open) > first:
            around = self.open[-1].around
            if around:
                self.end_line()
                self.text, self.tags, self.links = around
            self.open_tags[self.open.pop().tag] -= 1

    def wrapper_share(self, tag: str, values: dict[str, str]) -> float | None:
        """The share that makes a wrapper of a form or an element named as no content, else none."""
        named = " ".join(values.get(k, "") for k in ("class", "id", "role"))
        words = _NEVER_NAMED.intersection(_NAME.findall(_BESIDE.sub(" ", named)))
        if words:
            return WRAPPER_SHARE if words.isdisjoint(_DISCUSSION) else DISCUSSION_SHARE
        return WRAPPER_SHARE if tag == "form" else None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS:
            self.end_line()
            if self.open[-1].tag == "p" or (tag in _SELF_ENDING and self.open[-1].tag == tag):
                self.leave(len(self.open) - 1)
        elif tag == "br":
            self.text.append(" ")
        _, dropped, part, aside, prose, link, in_article, _ = self.open[-1]
        if not dropped:
            self.tags += 1
        if tag in _VOID:
            return
        self.elements += 1
        around = None
        dropped = dropped or tag in _NEVER or (tag == "header" and not in_article)
        if not dropped and (attrs or tag == "form") and tag not in ("html", "body", "article", "main"):
            values = {k: (v or "").lower() for k, v in attrs}
            dropped = (
                "hidden" in values
                or values.get("aria-hidden") == "true"
                or "display:none" in values.get("style", "").replace(" ", "")
            )
            share = None if dropped else self.wrapper_share(tag, values)
            if share is not None and self.elements not in self.wrappers:
                self.asides[self.elements] = share, aside
                aside = self.elements
                around = self.text, self.tags, self.links
                self.text, self.tags, self.links = [], 0, True
        if tag in _PARTS:
            self.outer.append(part)
            self.in_article.append(self.in_article[part] or tag in _ARTICLES)
            part = len(self.outer) - 1
            if tag in _ARTICLES:
                self.articles.add(part)
        prose = tag in _PROSE or (prose and tag not in _BLOCKS)
        in_article = in_article or tag in _ARTICLES
        self.open_tags[tag] += 1
        self.open.append(
            _Element(tag, dropped, part, aside, prose, link or tag == "a", in_article, around)
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCKS:
            self.end_line()
        if not self.open_tags[tag]:
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                counted = not self.open[i].dropped and not self.open[i].around
                self.leave(i)
                self.tags += counted
                break

    def handle_data(self, data: str) -> None:
        at = self.open[-1]
        if not at.dropped:
            self.text.append(data)
            if not at.link and self.links and not data.isspace():
                self.links = False


def _read(html: str, wrappers: frozenset[int] = frozenset()) -> _Lines:
    parser = _Lines(wrappers)
    parser.feed(html)
    parser.close()
    parser.leave(1)
    parser.end_line()
    return parser


def smoothed(values: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian smoothing; weights that fall outside the ends are shared among the others."""
    reach = min(len(values), math.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    cut = slice(reach, reach + len(values))
    return np.convolve(values, kernel)[cut] / np.convolve(np.ones(len(values)), kernel)[cut]


def cluster_threshold(values: np.ndarray) -> float:
    """Half-way between the means of the two clusters (two-means on one axis) of the values."""
    threshold = float(values.mean())
    while True:
        low, high = values[values < threshold], values[values >= threshold]
        if not len(low) or not len(high):
            return float(values.min())
        moved = float(low.mean() + high.mean()) / 2
        if abs(moved - threshold) < 1e-9:
            return threshold
        threshold = moved


def dense_sizes(lines: list[_Line]) -> list[float]:
    """The length of each dense line, and zero for the others."""
    sizes = np.array([len(line.text) for line in lines], np.float64)
    ratios = np.log1p(smoothed(sizes / np.array([max(1, line.tags) for line in lines])))
    return np.where(ratios >= cluster_threshold(ratios), sizes, 0.0).tolist()


def find_wrappers(page: _Lines) -> frozenset[int]:
    """The forms and named elements that wrap the page's text instead of standing beside it."""
    if not any(line.aside for line in page.lines):
        return frozenset()
    # Beside an article that is marked up as such, nothing else wraps the text.
    if any(not line.aside and page.in_article[line.part] for line in page.lines):
        return frozenset()
    # One long line can leave all others sparse, so here every line counts that is not a link.
    total, held = 0, dict.fromkeys(page.asides, 0)
    for line in page.lines:
        size = 0 if line.links else len(line.text)
        total += size
        if line.aside:
            held[line.aside] += size
    for element, (_, outer) in reversed(page.asides.items()):
        if outer:
            held[outer] += held[element]
    return frozenset(e for e, (share, _) in page.asides.items() if held[e] > share * total)


def main_text(html: str) -> str:
    """The page's main text, one block a line; white space within a block is one space."""
    page = _read(html)
    wrappers = find_wrappers(page)
    if wrappers:
        page = _read(html, wrappers)
    lines = [line for line in page.lines if not line.aside]
    if not lines:
        return ""
    dense = dense_sizes(lines)
    outer, articles = page.outer, page.in_article
    held, last = [0.0] * len(outer), list(range(len(outer)))
    for weight, line in zip(dense, lines, strict=True):
        held[line.part] += weight
    for part in range(len(outer) - 1, 0, -1):
        held[outer[part]] += held[part]
        last[outer[part]] = max(last[outer[part]], last[part])

    # Containers are numbered in page order, so the innermost of a nested chain comes last.
    tops = [p for p in page.articles if held[p] > ARTICLE_SHARE * held[0]]
    main = max(tops or [p for p, weight in enumerate(held) if weight >= MAIN_SHARE * held[0]])
    menu = [line.links and not weight for weight, line in zip(dense, lines, strict=True)]
    wanted = [
        line.part
        for weight, line, links in zip(dense, lines, menu, strict=True)
        if main <= line.part <= last[main]
        or weight
        or (line.prose and not links)
        or articles[line.part]
    ]
    # The innermost container that holds them all.
    around = min(wanted)
    while last[around] < max(wanted):
        around = outer[around]
    return "\n".join(
        line.text
        for line, links in zip(lines, menu, strict=True)
        if main <= line.part <= last[main]
        or (around <= line.part <= last[around] and (not links or articles[line.part]))
    )


def extract_text(
    pages: DataFrame, html_col: str = "html", keep: list[str] | None = None
) -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length in code points.

    A null page counts as empty and gives an empty text, as does a page without text. Rows stay as
    they are, repeated ones too; of the other columns, ``keep`` stay (default all), and ones
    named like the added ones are replaced.
    """

    def start():
        def compute(pages: list[str | None]):
            texts = [main_text(page or "") for page in pages]
            return texts, [len(t) for t in texts]

        return compute

    added = [StructField("text", StringType()), StructField("n_chars", LongType())]
    return annotate(pages, [html_col], added, start, keep)

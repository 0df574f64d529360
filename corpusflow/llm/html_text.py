"""Main-text extraction from web pages by text-to-tag ratios.

The standard library's parser streams a page as events. Block-level tags cut it into
lines of text, and each line gets the ratio of its characters to its tags: running
text scores high, link lists and buttons low. The ratios are smoothed with a Gaussian
window, so a short paragraph inside an article is carried by its neighbours, and lines
above a threshold taken from their spread form the content cluster. The page section
that holds most of this cluster is the article, and all of its lines are returned, with
the headline and content that adjoin it where the page does not mark its article.
Elements that are never part of an article are left out while parsing.
"""

from __future__ import annotations

from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusflow.llm.rows import packed, unpacked

#: Elements that hold page furniture or no readable text.
LEFT_OUT = frozenset(
    "script style noscript template iframe object svg math canvas audio video head title nav menu aside footer form button select textarea dialog".split()
)
#: Words in a class, id or role that mark furniture; ``header`` outside an article counts as well.
FURNITURE = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner popup modal overlay cookie cookies consent gdpr notice notices"
    " alert newsletter subscribe subscription signup paywall login menu nav navbar navigation breadcrumb breadcrumbs toolbar sidebar aside rail widget widgets related"
    " recommended share sharing social comment comments discussion disqus replies respond footer masthead topbar pagination pager complementary contentinfo search".split()
)
#: Words that mark content. Beside a word of FURNITURE they leave open what an element is, except for reader comments.
CONTENT = frozenset("article post entry content main story text body".split())
COMMENTS = frozenset("comment comments discussion disqus replies respond".split())
SECTIONS = frozenset("html body main article section div td".split())
BLOCKS = SECTIONS | LEFT_OUT | frozenset(
    "p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr th blockquote pre figure figcaption address details summary header hr fieldset center".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Standard deviation, in lines, of the smoothing window.
SMOOTHING_LINES = 1.5


LEFT = -1


class _Lines(HTMLParser):
    """Lines of visible text, each with its number of tags, the section around it and whether it is a heading.

    Elements whose names speak for both content and furniture are doubtful. They are numbered and
    left out, except for those in ``spared``, and the characters in them are counted.
    """

    def __init__(self, spared: frozenset[int] = frozenset()) -> None:
        super().__init__(convert_charrefs=True)
        self.spared = spared
        self.doubtful: list[tuple[int, list[int]]] = [(0, [0])]  # doubtful element around it, characters
        self.open: list[tuple[str, int, int]] = []  # element, section number, LEFT or the doubtful element it is left out with, else 0
        self.sections: list[tuple[int, str]] = [(-1, "")]  # parent, element
        self.lines: list[tuple[str, int, int, bool]] = []
        self.text: list[str] = []
        self.tags = 0
        self.heading = False

    def end_line(self) -> None:
        if self.text:
            if words := "".join(self.text).split():
                self.lines.append((" ".join(words), self.tags, self.open[-1][1] if self.open else 0, self.heading))
            self.text = []
        self.tags = 0

    def close_unclosed(self, tag: str) -> None:
        """A block ends a paragraph that was left open, an item the item before it, and page content the head."""
        for k in range(len(self.open) - 1, -1, -1):
            before = self.open[k][0]
            if before == "p" or before == tag and tag in ("li", "dt", "dd", "tr", "td", "th") or before == "head" and tag not in LEFT_OUT - {"nav"}:
                del self.open[k:]
            elif before in BLOCKS:
                break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.heading = tag in HEADINGS
            self.close_unclosed(tag)
        elif tag == "br":
            self.handle_data(" ")
        self.tags += 1
        if tag in VOID or not (tag in SECTIONS or tag in LEFT_OUT or tag == "header" or attrs):
            return
        section, hidden = self.open[-1][1:] if self.open else (0, 0)
        if hidden != LEFT:
            names = {w for k, v in attrs if k in ("class", "id", "role") and v for w in v.lower().replace("-", " ").replace("_", " ").split()}
            inside = any(x[0] in ("article", "main") for x in self.open)
            whole = tag in ("html", "body", "main", "article")
            furniture = not whole and bool(names & FURNITURE)
            if tag in LEFT_OUT or tag == "header" and not inside or any(k == "hidden" for k, _ in attrs) or furniture and (not names & CONTENT or names & COMMENTS):
                hidden = LEFT
            elif furniture:
                self.doubtful.append((hidden, [0]))
                number = len(self.doubtful) - 1
                hidden = hidden if number in self.spared else number
        if tag in SECTIONS:
            self.sections.append((section, tag))
            section = len(self.sections) - 1
        self.open.append((tag, section, hidden))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
            self.heading = False
        self.tags += 1
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                break
            if self.open[k][0] in SECTIONS and tag not in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        hidden = self.open[-1][2] if self.open else 0
        if not hidden:
            self.text.append(data)
        elif hidden != LEFT:
            self.doubtful[hidden][1][0] += len(data.strip())

    def read(self, html: str) -> _Lines:
        self.feed(html)
        self.close()
        self.end_line()
        return self

    def content_elements(self) -> frozenset[int]:
        """The doubtful elements that hold more text than all that is visible without them."""
        inside = [own[0] for _, own in self.doubtful]
        for number in range(len(inside) - 1, 0, -1):
            inside[self.doubtful[number][0]] += inside[number]
        visible, found = sum(len(line[0]) for line in self.lines), {0}
        for number, (around, own) in enumerate(self.doubtful[1:], 1):
            if around in found and inside[number] > visible:
                found.add(number)
                visible += own[0]
        return frozenset(found - {0})


def content_lines(ratios: np.ndarray) -> np.ndarray:
    """Which lines belong to the content cluster: smoothed ratios of at least their standard deviation."""
    reach = int(np.ceil(3 * SMOOTHING_LINES))
    window = np.exp(-0.5 * (np.arange(-reach, reach + 1) / SMOOTHING_LINES) ** 2)
    smooth = np.convolve(ratios, window / window.sum())[reach : reach + len(ratios)]
    return smooth >= min(smooth.std(), smooth.max())


def add_adjoining(kept: list[bool], parser: _Lines, content: np.ndarray, section: int) -> None:
    """Keep the headings, and the content lines of the sections around ``section``, that adjoin the kept lines."""
    around = set()
    while section >= 0:
        around.add(section)
        section = parser.sections[section][0]
    belongs = [heading or bool(c) and own in around for (_, _, own, heading), c in zip(parser.lines, content, strict=True)]
    first, end = kept.index(True), len(kept) - kept[::-1].index(True)
    last = end
    while first > 0 and belongs[first - 1]:
        first -= 1
        kept[first] = True
    while last < len(kept) and belongs[last]:
        last += 1
    # A heading with no content after it begins something else.
    while last > end and parser.lines[last - 1][3]:
        last -= 1
    kept[end:last] = [True] * (last - end)


def main_text(html: str) -> str:
    parser = _Lines().read(html)
    if spared := parser.content_elements():
        parser = _Lines(spared).read(html)
    if not parser.lines:
        return ""
    ratios = np.array([len(text) / (1 + tags) for text, tags, *_ in parser.lines])
    content = content_lines(ratios)
    weights: Counter[int] = Counter()
    total = 0
    for (text, _, section, _), counts in zip(parser.lines, content, strict=True):
        total += len(text) * bool(counts)
        while counts and section >= 0:
            weights[section] += len(text)
            section = parser.sections[section][0]
    articles = [s for s in weights if parser.sections[s][1] in ("article", "main") and 2 * weights[s] > total]
    # The innermost section with nearly all of the content; a marked article needs only most of it.
    best = max(articles or [s for s in weights if 10 * weights[s] >= 9 * total])
    inside = [False] * len(parser.sections)
    for s, (parent, _) in enumerate(parser.sections):
        inside[s] = s == best or parent >= 0 and inside[parent]
    kept = [inside[section] for _, _, section, _ in parser.lines]
    if not articles:
        add_adjoining(kept, parser, content, best)
    return "\n".join(line[0] for line, keep in zip(parser.lines, kept, strict=True) if keep)


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the article of each page, and its length ``n_chars`` in code points.

    Blocks are joined by a line feed in page order; white space inside a block, line breaks
    included, becomes one space, and character references are decoded. Menus, headers,
    footers, sidebars, notices, adverts, forms, scripts, styles and comments are left out.
    Null and empty pages, and those with no readable text, give an empty text. Unclosed and
    misnested tags are accepted. The new columns replace input columns of the same name.
    """

    @F.pandas_udf("string")
    def extract(documents: pd.Series) -> pd.Series:
        return pd.Series([main_text(d) if d else "" for d in documents], dtype="object")

    extracted = packed(pages, text=extract(F.coalesce(F.col(f"`{html}`"), F.lit(""))))
    return unpacked(extracted, text=F.col("text"), n_chars=F.length("text").cast("long"))

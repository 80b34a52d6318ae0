"""The main text of web pages, by the text-to-tag ratio of their lines.

A page is read as a stream of parser events. Every block of text becomes a line, with the characters it
holds and the tags and link text among them. The ratios are smoothed with a Gaussian along the page, so
that a short paragraph between long ones counts as text and a lone sentence among links doesn't, and
are split into two clusters. Neighbouring lines under the same section of the page form a region;
regions that reach the upper cluster are the content. Parts that HTML itself marks as something else
(navigation, footers, asides, forms, scripts), or whose class or id does, hold no content, unless they
are wrapped around the page: a main element always counts, an article inside a form too, and other text
in forms, or articles in other such parts, when they are most of the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = re.compile(r"\s+")
VOID = frozenset("area base br col embed hr img input link meta source track wbr param".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split())
UNSEEN = frozenset("script style noscript template svg math head title iframe object canvas audio video select option".split())
BOILERPLATE = frozenset("nav footer header aside button menu dialog fieldset textarea".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
NOTICES = (
    r"(?:ads?|adverts?|advertisement|banner|sponsor(?:ed)?|promo|nav(?:bar|igation)?|menu|breadcrumbs?|"
    r"sidebar|side|aside|footer|header|masthead|comments?|replies|respond|disqus|cookies?|consent|gdpr|notice|alert|popup|modal|"
    r"newsletter|subscribe|signup|login|share|sharing|social|related|recommended|widget|toolbar|search)")
BESIDE = (
    r"(?:site|page|main|global|top|bottom|primary|secondary|user|email|text|post|posts|articles|stories|news|links?|lists?|items?|"
    r"buttons?|icons?|media|bar|box|block|area|section|container|wrapper|wrap|inner|outer|panel|form|slot|unit|message|\d+)")
#: Whole names made of such words: "site-header" is one, "has-sidebar" and "entry-header" describe content.
NOTICE = re.compile(rf"(?<!\S)(?:{BESIDE}[_-]+)*{NOTICES}(?:[_-]+(?:{NOTICES}|{BESIDE}))*(?!\S)", re.I)
#: Where a line stands: in an article or main element, elsewhere on the page, in a form, in an article inside
#: boilerplate, or in boilerplate.
ARTICLE, PAGE, FORM, WRAPPED, PLAIN = range(5)
IN_HEAD = frozenset("base link meta noscript script style template title".split())
ENDS_P = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup hr li main menu nav ol p pre search section summary table ul".split())
P_LIMIT = frozenset("button caption html object table td template th".split())
ROW_GROUPS = frozenset("tbody tfoot thead".split())
#: Elements without an end tag: a start tag ends the open ones named first, up to the nearest of the second.
ENDED_BY = {
    "li": (frozenset(["li"]), frozenset("ul ol menu table td th article section".split())),
    **dict.fromkeys(("dd", "dt"), (frozenset(["dd", "dt"]), frozenset("dl ul ol table td th article section".split()))),
    **dict.fromkeys(("td", "th"), (frozenset(["td", "th"]), frozenset(["table"]))),
    "tr": (frozenset(["tr", "td", "th"]), frozenset(["table"])),
    **dict.fromkeys(ROW_GROUPS, (ROW_GROUPS | {"tr", "td", "th", "caption", "colgroup"}, frozenset(["table"]))),
    "option": (frozenset(["option"]), frozenset(["select", "datalist", "optgroup"])),
    "optgroup": (frozenset(["option", "optgroup"]), frozenset(["select"])),
}
SMOOTHING = np.exp(-0.5 * np.arange(-2, 3) ** 2)


class _Lines(HTMLParser):
    """Collects lines as [text, tags, link characters, section, standing]."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int, int, int]] = []
        self.open: list[tuple[str, bool, int]] = []  # name, hidden, standing of what is around it
        self.hidden = self.links = self.paragraphs = 0
        self.standing = PAGE
        self.held: list[str] = []
        self.tags = self.linked = self.sections = 0
        self.section = [0]

    def _end_line(self) -> None:
        text = SPACE.sub(" ", "".join(self.held)).strip()
        if text:
            self.lines.append((text, self.tags, self.linked, self.section[-1], self.standing))
        self.held, self.tags, self.linked = [], 0, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.tags += 1
        if tag == "br":
            self.held.append(" ")
        if tag not in INLINE:
            self._end_line()
        self._end_implied(tag)
        if tag in VOID:
            return
        names = " ".join(v for k, v in attrs if v and k in ("class", "id"))
        role = next((v for k, v in attrs if k == "role"), None)
        article = tag in ("article", "main", "body", "html")
        hidden = tag in UNSEEN or any(k == "hidden" or k == "aria-hidden" and v == "true" for k, v in attrs)
        plain = role in ROLES or not self._in_article(tag) and (tag in BOILERPLATE or bool(names and not article and NOTICE.search(names)))
        self.open.append((tag, hidden, self.standing))
        self.hidden += hidden
        if tag == "main":
            self.standing = ARTICLE
        elif plain:
            self.standing = PLAIN
        elif tag == "article":
            self.standing = ARTICLE if self.standing <= FORM else WRAPPED
        elif tag == "form" or role == "form":
            self.standing = FORM if self.standing <= FORM else PLAIN
        self.links += tag == "a"
        self.paragraphs += tag == "p"
        if tag in ("section", "div", "td") and any(t in ("article", "main") for t, _, _ in self.open):
            self.section.append(self.section[-1])  # blocks and tables of an article belong to the text around them
        elif tag in ("article", "main", "section", "div", "td"):
            self.sections += 1
            self.section.append(self.sections)

    def _end_implied(self, tag: str) -> None:
        """Close what HTML lets a page leave open before this start tag."""
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self._close(len(self.open) - 1)
        if tag in ENDED_BY:
            self._end_open(*ENDED_BY[tag])
        if tag in ENDS_P and self.paragraphs:
            self._end_open(frozenset(["p"]), P_LIMIT)

    def _end_open(self, ended: frozenset[str], limit: frozenset[str]) -> None:
        outermost = None
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in limit:
                break
            if self.open[i][0] in ended:
                outermost = i
        if outermost is not None:
            self._close(outermost)

    def _in_article(self, tag: str) -> bool:
        """The header of an article holds its title; the header of a page doesn't."""
        return tag == "header" and any(t == "article" for t, _, _ in self.open)

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_line()
        last = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] == tag), None)
        if last is not None:
            self._close(last)

    def _close(self, first: int) -> None:
        """Close an open element and what was left open inside."""
        while len(self.open) > first:
            name, hidden, self.standing = self.open.pop()
            self.hidden -= hidden
            self.links -= name == "a"
            self.paragraphs -= name == "p"
            if name in ("article", "main", "section", "div", "td"):
                self.section.pop()

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and not data.isspace():
            self._close(len(self.open) - 1)
        if not self.hidden:
            self.held.append(data)
            if self.links:
                self.linked += len(data)

    def close(self) -> None:
        super().close()
        self._end_line()


def _content_standings(lines: list[tuple[str, int, int, int, int]]) -> set[int]:
    """Which standings hold content on this page."""
    size = [0] * 5
    for text, _, linked, _, standing in lines:
        size[standing] += len(text) - linked
    content = {ARTICLE, PAGE}
    if size[FORM] > size[ARTICLE] + size[PAGE]:
        content.add(FORM)
    if not size[ARTICLE] and size[WRAPPED] > size[PAGE] + size[FORM]:
        content.add(WRAPPED)
    return content


def _upper_cluster(values: np.ndarray) -> float:
    """The border between the two clusters of one-dimensional two-means."""
    border = values.mean()
    for _ in range(20):
        low, high = values[values <= border], values[values > border]
        if not len(low) or not len(high):
            break
        new = (low.mean() + high.mean()) / 2
        if new == border:
            break
        border = new
    return float(border)


def main_text(html: str | None) -> str:
    """The content blocks of a page in page order, joined by line ends; empty if there are none."""
    if not html:
        return ""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    content = _content_standings(parser.lines)
    lines = [(*line, standing not in content) for *line, standing in parser.lines]
    if not lines:
        return ""
    ratio = np.array([0.0 if plain else (len(text) - linked) / (tags + 1) for text, tags, linked, _, plain in lines])
    if not ratio.any():
        return ""
    smooth = np.convolve(ratio, SMOOTHING / SMOOTHING.sum())[2:-2]
    border = _upper_cluster(np.log1p(smooth))
    text_like = np.log1p(smooth) >= border
    regions: dict[int, bool] = {}
    for (_, _, _, section, plain), good, own in zip(lines, text_like.tolist(), ratio.tolist()):
        if not plain:
            regions[section] = regions.get(section, False) or good and own > 0
    return "\n".join(text for text, _, _, section, plain in lines if not plain and regions[section])


def page_texts(pages: DataFrame, html: str = "html", id_col: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: page_id, url, text, n_chars.

    NULL and empty pages have an empty text. Character references are decoded and white space inside a
    block is one blank. Repeated rows are extracted alike; other columns are ignored.
    """
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(main_text)

    return pages.select(F.col(id_col).alias("page_id"), F.col(url).alias("url"), extracted(F.col(html)).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long"))

"""Main text of web pages by the distribution of text over their lines.

The markup is stripped, and each block element gives one line. Menus, headers,
footers, sidebars, notices, adverts, forms, comments and the like are left out
where their elements or names say so. Of the other lines, only text outside
links counts. Over these lengths a short window slides: the text surges where
its sum first rises above a share of the page's highest, and dives where it
last falls below it. The article lies between the first surge and the last
dive, short lines and what a removed part stood between included; runs of
links are menus there. Where the page marks its article or main content, the
surge and the dive are those of the marked lines.

Defined cases: NULL or empty pages and pages without text give an empty text;
unclosed elements end with their parent, and where HTML lets the end tag be
left out, at the next element of their kind; pages cut off in the middle keep what
is there. Pages are read whole, however long.
"""

from __future__ import annotations

import re
from html import unescape
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskloom.sources.tables import read_table

#: Elements that start a line of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main nav ol option p pre section summary table tbody td tfoot th thead title tr ul".split()
)
#: Elements whose content is never article text.
ASIDE = frozenset("aside button datalist dialog footer form head iframe menu nav noscript object select svg template".split())
#: Of these, the ones that stand within a line and do not end it.
WITHIN_LINE = frozenset("button datalist iframe noscript object select svg template".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp".split())
#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a start tag ends if they are still open, and those that it does not look beyond; their end tags stop there too.
ENDED_BY = {
    **dict.fromkeys(["li"], (frozenset(["li"]), frozenset(["ul", "ol", "menu"]))),
    **dict.fromkeys(["dd", "dt"], (frozenset(["dd", "dt"]), frozenset(["dl"]))),
    **dict.fromkeys(["td", "th"], (frozenset(["td", "th"]), frozenset(["table", "tr"]))),
    **dict.fromkeys(["tr"], (frozenset(["tr"]), frozenset(["table"]))),
    **dict.fromkeys(["thead", "tbody", "tfoot"], (frozenset(["thead", "tbody", "tfoot"]), frozenset(["table"]))),
    "a": (frozenset(["a"]), BLOCKS),
    "p": (frozenset(["p"]), frozenset(["button", "caption", "object", "table", "td", "template", "th"])),
}
#: Names in class, id or role that mark a part beside the article: a telling word, alone or with others that say nothing of the content.
_TELLING = (
    r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|sidebar|side|"
    r"menu|nav|navbar|navigation|breadcrumbs?|toolbar|pagination|pager|footer|masthead|comments?|replies|respond|disqus|share|sharing|social|"
    r"related|recommended|contentinfo|complementary|search|login|signup)"
)
_NEUTRAL = (
    r"(?:area|articles|bar|block|bottom|box|btn|buttons?|col|column|container|content|form|group|header|icons?|inner|items?|left|links?|list|"
    r"main|media|outer|page|panel|posts|primary|right|row|secondary|section|site|slot|stories|top|unit|widget|wrap|wrapper|\d+)"
)
BESIDE = re.compile(rf"(?:{_NEUTRAL}[_-]+)*{_TELLING}(?:[_-]+(?:{_TELLING}|{_NEUTRAL}))*", re.I)
#: Elements whose id is often made from their title, and so tells nothing about their part in the page.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 p section".split())
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<![^>]*>|<\?[^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
LABELS = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*[\"']?true|display\s*:\s*none", re.I)

#: Lines that the sliding window reaches to either side.
REACH = 3
#: Share of the highest windowed sum at which the text surges and dives.
DENSE = 0.2
#: Lines about the page's rights, which end many pages without markup of their own.
RIGHTS = re.compile(r"(?:©|\(c\)\s|copyright\b|all rights reserved)", re.I)

#: A line: its text, its letters and digits outside links, its links, and whether it is marked as article.
Line = tuple[str, int, int, bool]


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or (name == "header" and not in_article):
        return True
    if not attributes or name in ("html", "body", "article", "main"):
        return False
    if HIDDEN.search(attributes):
        return True
    labels = [(a or b or c).split() for kind, a, b, c in LABELS.findall(attributes) if not (in_article and name in TITLED and kind.lower() == "id")]
    return any(BESIDE.fullmatch(label) for names in labels for label in names)


def page_lines(html: str) -> list[Line]:
    """The page's lines without the parts that are marked as lying beside the article."""
    lines: list[Line] = []
    parts: list[str] = []
    plain: list[str] = []  # the parts outside links
    links = 0
    articles, position = 0, 0
    opened: list[str] = []
    skipped = -1  # place in ``opened`` of the element being left out

    def end_line() -> None:
        nonlocal links
        text = " ".join(unescape("".join(parts)).split())
        if text:
            lines.append((text, sum(map(str.isalnum, unescape("".join(plain)))), links, articles > 0))
        parts.clear()
        plain.clear()
        links = 0

    def end_element(names: frozenset[str], beyond: frozenset[str]) -> None:
        """End the innermost open element of ``names`` and all in it, unless one of ``beyond`` is in between."""
        nonlocal articles, skipped
        for i in range(len(opened) - 1, -1, -1):
            if opened[i] in names:
                articles -= sum(name in ("article", "main") for name in (opened[i:] if skipped < 0 else opened[i:skipped]))
                del opened[i:]
                skipped = skipped if i > skipped else -1
                return
            if opened[i] in beyond:
                return

    while True:
        tag = TAG.search(html, position)
        if skipped < 0:
            parts.append(html[position : tag.start() if tag else len(html)])
            if "a" not in opened:
                plain.append(parts[-1])
        if not tag:
            break
        position = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if not name:
            continue
        if name in RAW and not closing:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, position)
            position = end.end() if end else len(html)
            continue
        block = name in BLOCKS or name in ASIDE and name not in WITHIN_LINE
        if skipped < 0 and name == "br":
            parts.append(" ")
        elif skipped < 0 and block:
            end_line()
        if closing:
            end_element(frozenset([name]), ENDED_BY[name][1] if name in ENDED_BY else frozenset() if block else BLOCKS | ASIDE)
            continue
        if name in BLOCKS and "p" in opened:
            end_element(*ENDED_BY["p"])
        if name in ENDED_BY:
            end_element(*ENDED_BY[name])
        if name == "main" and skipped >= 0:  # never part of a menu or the like: that one was not closed
            del opened[skipped:]
            skipped = -1
        if name in VOID:
            continue
        opened.append(name)
        if skipped >= 0:
            continue
        if _is_aside(name, attributes, articles > 0):
            skipped = len(opened) - 1
        elif name in ("article", "main"):
            articles += 1
        elif name == "a":
            links += 1
    end_line()
    return lines


def surge_and_dive(lengths: np.ndarray, reach: int = REACH, dense: float = DENSE) -> tuple[int, int]:
    """The lines from the first surge of the windowed text length to its last dive, the end not included."""
    if not lengths.any():
        return 0, 0
    sums = np.convolve(lengths, np.ones(2 * reach + 1, np.int64))[reach : reach + len(lengths)]
    within = np.flatnonzero((sums >= dense * sums.max()) & (lengths > 0))
    return int(within[0]), int(within[-1]) + 1


def without_menus(lines: list[Line]) -> list[Line]:
    """``lines`` without runs of nothing but links; a line that is a single link stays."""
    kept: list[Line] = []
    for menu, run in groupby(lines, key=lambda line: line[1] == 0 and line[2] > 0):
        run = list(run)
        if not menu or sum(links for _, _, links, _ in run) == 1:
            kept += run
    return kept


def main_text(html: str | None) -> str:
    """The article's lines, one per block, joined by newlines."""
    lines = page_lines(html or "")
    marked = [line for line in lines if line[3]]
    if not marked:
        lines = [line for line in without_menus(lines) if not RIGHTS.match(line[0])]
    lengths = np.array([len(text) if inside else 0 for text, _, _, inside in lines] if marked else [plain for _, plain, _, _ in lines], np.int64)
    start, end = surge_and_dive(lengths, dense=0.0 if marked else DENSE)
    return "\n".join(text for text, _, _, inside in lines[start:end] if inside or not marked)


@F.arrow_udf(StringType())
def _extract(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py()) for page in pages], pa.string())


def extract_text(html: str | Column) -> Column:
    """Text column with the main text of a column of HTML pages."""
    return _extract(html)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return pages.select("page_id", "url", extract_text("html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))

"""Main text of web pages by the distribution of text over line blocks.

Markup is stripped into lines, one per block element. Menus, headers, footers, adverts, notices,
forms and reader comments leave lines of length zero, as do scripts and styles. The text lengths of
a few neighbouring lines are summed in a sliding window: where the sum surges the article begins,
where it dives to nothing the article ends, and the text between is kept. On a page that marks its
article, only lines inside the mark have a length. On others the text reaches from the first to the
last passage of the run with most text over the whole page, short passages inside it included.

Defined cases: a null or empty page has an empty text; a page cut off in the middle keeps the text
up to the cut; unclosed elements end with the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3
# Without an article mark, longer lines speak for text and shorter ones, as in menus, against it.
SHORT_LINE = 25

_INVISIBLE = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b.*?(?:</\1\s*>|\Z)",
    re.I | re.S)
_TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>|<[!?][^>]*>""")
_CUT_TAG = re.compile(r"<(?:[/!?]?[a-zA-Z][^>]*|[/!?]?)\Z")
_BLOCKS = frozenset(
    "address article aside blockquote body dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "head header hr html legend li main nav ol p pre section table tbody td tfoot th thead tr ul".split())
_BOILERPLATE = frozenset("nav footer aside form menu dialog button head".split())
_BOILERPLATE_NAME = re.compile(
    r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary"""
    r"""|consent|cookies?|disqus|footer|masthead|menu|nav\w*|newsletter|notices?|popup|promo\w*|related|replies"""
    r"""|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?![a-z])""", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())


def page_lines(html: str) -> tuple[list[str], list[bool]]:
    """The page's lines, empty where boilerplate stood, and whether each lies in a marked article."""
    html = _CUT_TAG.sub("", _INVISIBLE.sub(lambda found: " " if found[1] else "", html))
    lines, inside, words = [], [], []
    skipped, depth, articles, seen, at = None, 0, 0, False, 0

    def end_line() -> None:
        line = " ".join(unescape("".join(words)).split())
        words.clear()
        if line:
            lines.append(line)
            inside.append(articles > 0)

    for tag in _TAG.finditer(html):
        if skipped is None:
            words.append(html[at:tag.start()])
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if skipped is not None and not seen and name in ("article", "main") and not closing:
            # What holds the article is no boilerplate, whatever its name says.
            skipped = None
        if skipped is not None:
            if name == skipped and not tag[3].endswith("/"):
                depth += -1 if closing else 1
                if depth == 0:
                    skipped = None
            continue
        if name == "br":
            words.append(" ")
        elif name in _BLOCKS or name in _BOILERPLATE:
            end_line()
        if closing:
            if name in ("article", "main"):
                articles = max(0, articles - 1)
        elif name in ("article", "main"):
            articles += 1
            seen = True
        elif name not in _VOID and name not in ("html", "body") and (
                name in _BOILERPLATE or name == "header" and not articles or _BOILERPLATE_NAME.search(tag[3] or "")):
            skipped, depth = name, 1
            if name in _BLOCKS or name in _BOILERPLATE:
                lines.append("")
                inside.append(articles > 0)
    if skipped is None:
        words.append(html[at:])
        end_line()
    return lines, inside


def main_text(html: str | None) -> str:
    """The text between the surge and the dive of the page's line-block distribution."""
    lines, inside = page_lines(html or "")
    marked = any(inside)
    # A boilerplate element stands for a whole window without text; inside an article it interrupts nothing.
    lengths, texts = [], []
    for line, within in zip(lines, inside):
        gap = 1 if line or within else WINDOW
        lengths += [len(line) if within or not marked else 0] * gap
        texts += [line if within or not marked else ""] * gap
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lengths))]
    passages, start = [], None
    for i, mass in enumerate([*sums, 0]):
        if mass and start is None:
            start = i
        elif not mass and start is not None:
            passages.append((start, i))
            start = None
    if not marked:
        passages = _text_run(passages, lengths)
    return "\n".join(text for first, last in passages for text in texts[first:last] if text)


def _text_run(passages: list[tuple[int, int]], lengths: list[int]) -> list[tuple[int, int]]:
    """The neighbouring passages whose lines exceed ``SHORT_LINE`` most in sum; all if none does."""
    best, kept, total, begin = 0, passages, 0, 0
    for at, (first, last) in enumerate(passages):
        if total < 0:
            total, begin = 0, at
        total += sum(length - SHORT_LINE for length in lengths[first:last] if length)
        if total > best:
            best, kept = total, passages[begin:at + 1]
    return kept


def _main_texts(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for html in pages:
        yield html.map(main_text).astype(object)


def extract_main_text(html: Column) -> Column:
    """The main text of a column of raw pages."""
    return F.pandas_udf(_main_texts, "string")(F.coalesce(html, F.lit("")))


def page_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) for every page."""
    return (pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))

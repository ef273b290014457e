"""Main text of web pages, found in the distribution of text over a page's lines.

Markup is stripped first: each block of a page becomes a line, and menus,
adverts and the like become blank lines.  Sums of text lengths over a sliding
window of lines then rise where running text starts and fall to zero where it
ends, and the text between those points is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.text import whole

#: Lines in a window, and the least characters in one where text counts as running.
WINDOW, RUNNING = 3, 80

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<end>/?)(?P<name>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)(?:>|\Z)"
    r"|</?[A-Za-z][^>]*+(?:>|\Z)", re.S)
_LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")

# Elements whose content is not markup, and which hold no text to read.
_RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object", "canvas"}
# Elements around the text that are not part of it.
_AROUND = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "select", "button", "head"}
# Words in an element's class, id or role that say the same, unless one of the second set is among them.
_AROUND_LABELS = set("""
    ad ads advert adverts advertisement banner sponsor sponsored promo promotion cookie cookies consent notice popup
    modal newsletter subscribe sidebar complementary menu nav navbar navigation breadcrumb breadcrumbs header masthead
    footer contentinfo search comment comments disqus related recommended share sharing social
""".split())
_TEXT_LABELS = {"article", "content", "entry", "post", "story", "main", "body", "text"}
# Elements that hold an article, those that hold blocks, and the blocks that end where the next one starts.
_ARTICLE = {"article", "main"}
_HOLDERS = _ARTICLE | {"body", "div", "section", "table", "tbody", "tr", "td", "th", "center"}
_BLOCKS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "pre", "blockquote", "hr",
           "figure", "figcaption", "address", "caption", "details", "summary", "fieldset", "legend"}
_SHORT = {"p", "li", "dt", "dd"}


def _is_around(name: str, attributes: str) -> bool:
    if name in _AROUND:
        return True
    if name in {"body", "html"} or not attributes:
        return False
    words = {w for m in _LABELS.findall(attributes) for w in _WORDS.findall("".join(m).lower())}
    return bool(words & _AROUND_LABELS) and not words & _TEXT_LABELS


def page_lines(html: str) -> tuple[list[str], list[int], list[bool]]:
    """The blocks of a page as lines, the number of the element that holds each, and whether that is in an article.

    White space in a block, line breaks included, becomes one space.  A change of the element that holds the
    blocks, and one that only surrounds the text, leave a window of blank lines.
    """
    lines, holders, inside, block = [], [], [], []
    stack, is_open, around, articles = [], Counter(), 0, 0
    holder = [0]  # numbers of the open elements that hold blocks

    def end_block(blank: bool) -> None:
        if text := " ".join("".join(block).split()):
            lines.append(text)
            holders.append(holder[-1])
            inside.append(articles > 0)
        block.clear()
        if blank and lines and lines[-1]:
            lines.extend([""] * WINDOW)
            holders.extend([-1] * WINDOW)
            inside.extend([False] * WINDOW)

    def close() -> None:
        nonlocal around, articles
        name, skipped = stack.pop()
        is_open[name] -= 1
        around -= skipped
        articles -= name in _ARTICLE and not skipped
        if name in _HOLDERS:
            holder.pop()

    at = 0
    while at < len(html):
        tag = _MARKUP.search(html, at)
        if not around:
            block.append(unescape(html[at:tag.start() if tag else len(html)]))
        if not tag:
            break
        at, name = tag.end(), (tag["name"] or "").lower()
        if name == "br":
            block.append(" ")
        if name in _RAW and not tag["end"]:
            stop = re.compile(rf"</{name}\b[^>]*>?", re.I).search(html, at)
            at = stop.end() if stop else len(html)
        elif not tag["end"]:
            skipped = _is_around(name, tag["attributes"] or "")
            if name in _HOLDERS or name in _BLOCKS or skipped:
                if not around:
                    end_block(name in _HOLDERS or skipped)
                if stack and stack[-1][0] in _SHORT and (name in _HOLDERS or name in _BLOCKS):
                    close()
            if name in _HOLDERS or (skipped and name not in {"input", "img", "hr", "br", "meta", "link"}):
                stack.append((name, skipped))
                is_open[name] += 1
                around += skipped
                articles += name in _ARTICLE and not skipped
                if name in _HOLDERS:
                    holder.append(at)
        elif name in _HOLDERS or name in _BLOCKS or is_open[name]:
            if not around:
                end_block(name in _HOLDERS)
            if is_open[name]:  # elements left open inside end with it
                while stack[-1][0] != name:
                    close()
                close()
    if not around:
        end_block(False)
    return lines, holders, inside


def main_text(html: str) -> str:
    """The running text of a page; blocks are joined by an empty line.

    Where the page marks an article, only its lines have a length and any
    text there counts.  Elsewhere the sums must reach ``RUNNING`` characters
    between a surge and a dive, or be the page's largest; text before and after
    is kept too where the same element holds it.
    """
    lines, holders, inside = page_lines(html)
    marked = any(inside)
    lengths = [len(t) if i or not marked else 0 for t, i in zip(lines, inside)]
    total, sums = 0, []  # of the window that ends at each line
    for i, size in enumerate(lengths):
        total += size - (lengths[i - WINDOW] if i >= WINDOW else 0)
        sums.append(total)
    runs, surge = [], None
    for i, size in enumerate([*sums, 0]):
        if size and surge is None:
            surge, peak = i, 0
        if size:
            peak = max(peak, size)
        elif surge is not None:
            runs.append((peak, surge, i))
            surge = None
    if not runs:
        return ""
    least = 1 if marked else min(RUNNING, max(runs)[0])
    kept = [range(surge, dive) for peak, surge, dive in runs if peak >= least]
    around = {holders[i] for run in kept for i in run if lengths[i]}
    ends = [i for i, h in enumerate(holders) if h in around and lengths[i]]
    return "\n\n".join(lines[i] for i in range(ends[0], ends[-1] + 1) if lengths[i])


def extract_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Replace the column of pages by their main texts; every other column stays.

    The whole page is read.  A null or empty page, and one without text, gives
    an empty text.  Repeated rows each keep theirs.  A column that is already
    called ``text_col`` is replaced.
    """
    @F.pandas_udf("string")
    def extracted(html):
        return html.map(main_text)

    others = [c for c in pages.columns if c.lower() not in {html_col.lower(), text_col.lower()}]
    return pages.select(*(F.col(f"`{c}`") for c in others), extracted(whole(html_col)).alias(text_col))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of ``pages`` and its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))

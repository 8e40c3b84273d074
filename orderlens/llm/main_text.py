"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped so that each block element gives one line, and what stands in menus, forms,
adverts and other such elements counts as no text.  Over a window of lines, the sum of
text lengths surges where the article begins and dives where it ends; the text between these
points is the article, with short headings and paragraphs next to it.  What a page itself marks as its
article is a hint: such lines count however short they are, unless most text stands elsewhere.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import as_text, text_runs

#: Lines in a window, and the text that a window holds inside an article.
WINDOW, SURGE = 3, 80

#: An article of this many characters that a page marks as such is all there is, unless so many times as much
#: text stands outside it.  A shorter one is a teaser if there is more text outside.
SUFFICIENT, LEAST_PART = 240, 4

#: Elements whose text is not part of any article.
BESIDE = {"nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog", "template", "iframe", "object", "svg", "head"}

#: Names in class, id or role that mark menus, notices, adverts and comments.  A name counts as a whole, so
#: "related-posts" does and "has-sidebar" or "related-work" do not.
COMMENTS = r"comments?|replies|disqus"
APART = rf"ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|popup|modal|newsletter|subscribe|nav\w*|menu\w*|breadcrumbs?|sidebar|footer|header|masthead|share|social|related|widget|{COMMENTS}"
AROUND = r"site|page|post|top|bottom|left|right|main|primary|secondary|global|mobile|box|bar|lists?|links?|items?|buttons?|icons?|section|area|block|wrap|wrapper|container|inner|slot|unit|posts|articles?|stories|form|thread|text|\d+"
BESIDE_NAME = re.compile(rf"(?<!\S)(?:(?:{AROUND})[_-]+)*(?:{APART})(?:[_-]+(?:{APART}|{AROUND}))*(?!\S)", re.I)
COMMENTS_NAME = re.compile(rf"(?<![^\s_-])(?:{COMMENTS})(?![^\s_-])", re.I)
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: Elements that continue an article next to them, however short they are.
PROSE = HEADINGS | {"p", "blockquote", "pre", "figcaption"}
ARTICLE = {"article", "main"}

#: Elements that stay within a line.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

#: Comments and elements whose content is not markup, then tags, whose quoted values may hold ">".
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|textarea|title)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?>[^>\"']+|\"[^\"]*\"|'[^']*')*)>",
    re.S | re.I,
)
NAMES = re.compile(r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def text_lines(page: str) -> list[tuple[str, bool, str]]:
    """The lines of a page that are no menus or the like, whether its article has them, and their elements.

    An element that is only named like a menu, or a form, stays if it holds most of the page's text.
    """
    lines: list[tuple[str, bool, str, tuple[int, ...]]] = []
    held: list[str] = []
    open_: list[tuple[str, bool, bool, str, tuple[int, ...]]] = []  # element, then for what is around it: beside the article, in it, block, perhaps beside it
    beside = article = False
    block = ""
    perhaps: tuple[int, ...] = ()

    def end_line() -> None:
        text = " ".join(html.unescape("".join(held)).split())
        held.clear()
        if text:
            lines.append((text, article, block, perhaps))

    at = 0
    for tag in MARKUP.finditer(page):
        if not beside and tag.start() > at:
            held.append(page[at : tag.start()])
        at = tag.end()
        if tag[3] is None:
            continue
        name = tag[3].lower()
        if name in INLINE and not tag[4].strip():
            if name == "br":
                held.append(" ")
            continue
        if name not in INLINE:
            end_line()
        if tag[2]:
            for k in range(len(open_) - 1, -1, -1):
                if open_[k][0] == name:
                    _, beside, article, block, perhaps = open_[k]
                    del open_[k:]
                    break
        elif name not in EMPTY:
            if name == "body":  # ends a head that was left open
                open_.clear()
                beside, article, block, perhaps = False, False, "", ()
            open_.append((name, beside, article, block, perhaps))
            block = block if name in INLINE else name
            marks = " ".join(" ".join(x[1:]) for x in NAMES.findall(tag[4]) if x[0].lower() != "id" or name not in HEADINGS) if tag[4] else ""
            article = article or name in ARTICLE
            named = marks and name not in ("html", "body") and BESIDE_NAME.search(marks)
            if name == "form" or (named and name not in INLINE and not COMMENTS_NAME.search(named[0])):
                perhaps += (at,)
            else:
                beside = beside or bool(named)
            beside = beside or (name in BESIDE and name != "form" and not (article and name == "header"))
        elif name == "br":
            held.append(" ")
    if not beside:
        held.append(page[at:])
    end_line()

    inside: Counter[int] = Counter()
    for text, _, _, elements in lines:
        if len(text) >= SURGE:
            inside.update(dict.fromkeys(elements, len(text)))
    least = max(3 * SURGE, sum(len(text) for text, *_ in lines) / 2)
    return [(text, marked, block) for text, marked, block, elements in lines if all(inside[k] > least for k in elements)]


def main_text(page: str) -> str:
    """The article of a page, its blocks joined by line feeds; empty if there is none."""
    lines = text_lines(page)
    if not lines:
        return ""
    lengths = np.array([len(text) for text, _, _ in lines])
    marked = np.array([x for _, x, _ in lines])
    sums = np.convolve(lengths, np.ones(WINDOW, dtype=int))[WINDOW - 1 :]  # of a line and those after it
    dense = (sums >= SURGE) & (lengths >= SURGE / 2)
    inside, outside = lengths[marked].sum(), lengths[dense & ~marked].sum()
    elsewhere = outside > inside * (LEAST_PART if inside >= SUFFICIENT else 1)
    usable = np.where(marked, inside * LEAST_PART >= outside, elsewhere)
    core = np.flatnonzero((dense | marked) & usable)
    if not len(core):
        return ""
    surge, dive = int(core[0]), int(core[-1]) + 1
    belongs = [ok and (n >= SURGE / 2 or block in PROSE) for ok, n, (_, _, block) in zip(usable, lengths, lines)]
    while surge and belongs[surge - 1]:
        surge -= 1
    end = dive
    while end < len(lines) and belongs[end]:
        end += 1
        if lines[end - 1][2] not in HEADINGS:  # a heading without text after it is not the article's
            dive = end
    return "\n".join(text for (text, _, _), ok in zip(lines[surge:dive], usable[surge:dive]) if ok)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (characters of ``text``) of every row of ``pages``, from its whole ``html``.
    A page that is null, empty or without an article has an empty text."""

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = as_text(batch.column("html"))
            for first, last in text_runs(column):
                texts = [main_text(x) for x in column[first:last].to_pylist()]
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(extracted, f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string, n_chars long")

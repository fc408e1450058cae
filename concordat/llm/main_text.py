"""Extract the main text of web pages as the best-scoring run of words and tags."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from concordat.llm.texts import with_columns

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*>""", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is never shown as text.
HIDDEN = {"script", "style", "noscript", "template", "head", "title", "svg", "iframe", "textarea", "select", "object"}
#: Elements that hold page furniture.
FURNITURE = {"nav", "aside", "footer", "form", "menu", "dialog", "button"}
#: Words in a class, id or role that mark page furniture.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies",
    "disqus", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies",
    "search", "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget",
}
#: Elements that end a line of text; all others run on within it.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "br", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure",
    "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "option", "p", "pre", "section", "summary",
    "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
ARTICLE = {"article", "main"}


@dataclass
class Token:
    """A tag or a run of text, with the element that says most about it."""

    text: str  # "" for a tag
    tag: str  # the tag's name, or that of the element around the text
    furniture: bool
    in_article: bool


def tokens(page: str) -> Iterator[Token]:
    """Tags and texts of a page in order; markup that isn't shown as text is left out."""
    at, article = 0, 0
    around, unclosed = ["body"], Counter(["body"])  # the blocks around, and how many have each name
    inside, depth = "", 0  # the outermost element of furniture or hidden content around, and its open namesakes
    while at < len(page):
        tag = TAG.search(page, at)
        text = page[at : tag.start() if tag else len(page)]
        if text and inside not in HIDDEN:
            yield Token(html.unescape(text), around[-1], bool(inside), article > 0)
        if not tag:
            return
        at = tag.end()
        if not tag[2]:
            continue
        name, closes = tag[2].lower(), bool(tag[1])
        if name in ("script", "style", "textarea", "title") and not closes:  # their content isn't markup
            end = re.compile(rf"</{name}\b[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in ARTICLE:
            inside, depth = ("", 0) if not closes or inside not in FURNITURE else (inside, depth)  # furniture left open ends here
            article = max(0, article + (-1 if closes else 1))
        elif inside:
            depth += (name == inside) * (-1 if closes else 1)
            inside = inside if depth else ""
        elif not closes and name not in VOID and (name in HIDDEN or name in FURNITURE or _named_furniture(name, tag[3], article)):
            inside, depth = name, 1
        if name in BLOCKS and name != "br":
            while closes and unclosed[name]:
                unclosed[last := around.pop()] -= 1
                if last == name:
                    break
            if not closes and name != "hr":
                if around and around[-1] == "p":
                    unclosed[around.pop()] -= 1
                around.append(name)
                unclosed[name] += 1
            if not around:
                around.append("body")
                unclosed["body"] += 1
        yield Token("", name, bool(inside), article > 0)


def _named_furniture(name: str, attributes: str, article: int) -> bool:
    if name in ("html", "body", "a") or not attributes:
        return name == "header" and not article
    words = {w for m in NAMED.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower())}
    return bool(words & FURNITURE_NAMES) or not article and (name == "header" or "header" in words)


@dataclass
class Weights:
    """What a word in each kind of element and each tag add to a run's score."""

    words: dict[str, float]
    tags: dict[str, float]


def learn_weights(pages: DataFrame, html_col: str = "html") -> Weights:
    """Learn the weights from pages that mark their article with an ``article`` or ``main`` element.

    A word weighs the log ratio of its element's frequencies inside and outside of articles, a tag
    minus the log ratio of the opposite. All marked pages count; the result has one number for each
    HTML element.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                for t in tokens(page):
                    if t.tag in BLOCKS:
                        found[bool(t.text), t.tag, t.in_article and not t.furniture] += len(t.text.split()) if t.text else 1
        yield pa.RecordBatch.from_pylist([{"word": w, "tag": t, "inside": i, "n": n} for (w, t, i), n in found.items()], schema=schema)

    schema = pa.schema([("word", pa.bool_()), ("tag", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())])
    marked = pages.select(F.col(html_col).alias("html")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    counts = marked.mapInArrow(count, "word boolean, tag string, inside boolean, n long").groupBy("word", "tag").pivot("inside", [True, False]).sum("n")
    words, tags = {}, {}
    for r in counts.fillna(0).collect():
        ratio = math.log((r["true"] + 1) / (r["false"] + 1))
        if r["word"]:
            words[r["tag"]] = max(-3.0, min(3.0, ratio))
        else:
            tags[r["tag"]] = -0.1 - max(0.0, min(3.0, -ratio))
    return Weights(words, tags)


def main_text(page: str | None, weights: Weights) -> str:
    """The text of the run of words and tags with the highest sum of weights, without furniture.

    One linear scan finds the run. White space within a block becomes one blank, and so does every
    block's end. Of equally good runs the first counts; a page without a positive run gives "".
    """
    found = list(tokens(page or ""))
    best = total = 0.0
    start, run = 0, (0, 0)
    for i, t in enumerate(found):
        if t.furniture:
            total -= 3.0 * len(t.text.split()) if t.text and not t.in_article else 0.0
        elif t.text:
            total += weights.words.get(t.tag, 1.0) * len(t.text.split())
        else:
            total += weights.tags.get(t.tag, -0.1)
        if total <= 0:
            total, start = 0.0, i + 1
        elif total > best:
            best, run = total, (start, i + 1)
    shown = [" " if t.tag in BLOCKS and not t.text else t.text for t in found[run[0] : run[1]] if not t.furniture]
    return " ".join("".join(shown).split())


def extract_main_text(pages: DataFrame, html_col: str = "html", weights: Weights | None = None) -> DataFrame:
    """Add ``text``, the main text of each page; null and empty pages give an empty text."""
    weights = weights or learn_weights(pages, html_col)

    def extract(column: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(page, weights) for page in column.to_pylist()], pa.string())]

    return with_columns(pages, html_col, [StructField("text", StringType())], extract)

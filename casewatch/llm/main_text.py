"""The main text of web pages, by the distribution of text over their lines.

Markup is stripped so that each block of a page is one line.  Elements that say
they are no part of an article count as empty lines.  Sums of text lengths over a
sliding window of lines surge where text begins and dive where it ends, and the text
between is kept.

An element that marks the article bounds the lines that count.  Without one, text
inside links counts for nothing, and the element around all strong surges is taken
for the article."""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

WINDOW_LINES = 3
SURGE_CHARS = 160  # in a window where running text begins; menus and imprints have fewer

# Elements whose content is not text, or text for other purposes than reading.
_RAW = "script|style|noscript|template|svg|textarea|select|iframe|title|object|canvas"
# An unfinished tag ends at the next one, so that no stretch is read again and again.
_TOKEN = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({_RAW})\b[^<>]*+>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|</?[a-z!?][^<>]*+>?""",
    re.IGNORECASE | re.DOTALL,
)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_ARTICLE = frozenset(("article", "main"))
_ASIDE = frozenset("nav header footer aside form button dialog menu".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_UNBOXED = _HEADINGS | frozenset("html body p li dt dd tr td th thead tbody option".split())  # blocks that hold no others, or often stay open
_NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
# Words in class, id or role that mark menus, notices, adverts and the like.
_ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner promo promotion sponsor sponsored "
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar masthead header footer sidebar aside widget "
    "cookie cookies consent gdpr notice alert popup modal overlay newsletter subscribe subscription signup login search form "
    "share sharing social related recommended comment comments respond replies disqus contentinfo complementary".split()
)
# Within an article, ids are made from titles and a word may be its topic.  There a
# class name counts only as a whole: words that mark other parts, and words for boxes.
_BOXES = frozenset(
    "area banner bar block box button buttons container form header icons inner items links list message notice overlay "
    "alert articles posts stories content section slot unit wrap wrapper".split()
)
_MARKS = _ASIDE_NAMES - _BOXES - {"masthead"}
_ASIDE_ROLES = frozenset("navigation search complementary contentinfo dialog alertdialog menu menubar toolbar".split())


def _marks_aside(name: str) -> bool:
    words = set(re.split(r"[-_]+", name))
    return not words.isdisjoint(_MARKS) and words <= _MARKS | _BOXES


def _is_aside(tag: str, attributes: str, in_article: bool) -> bool:
    if tag in _ASIDE:
        return not (tag == "header" and in_article)
    if tag in _ARTICLE and not in_article and "comment" not in attributes or tag in ("html", "body"):
        return False
    names = [(kind.lower(), value.strip("\"'").lower()) for kind, value in _NAMES.findall(attributes)]
    if in_article:
        return any(name in _ASIDE_ROLES if kind == "role" else _marks_aside(name) for kind, value in names if kind != "id" for name in value.split())
    return any(word in _ASIDE_NAMES for kind, value in names if kind != "id" or tag not in _HEADINGS for word in re.split(r"[^a-z]+", value))


def text_lines(page: str) -> tuple[list[tuple[str, int, str]], list[list[int]]]:
    """The blocks of a page in order, white space made single, with the length of
    their text outside links and the element they stand in: article, main or none.
    An element that is no part of an article is one empty line.  Then the first line
    and the one after the last of each element that holds blocks."""
    lines: list[tuple[str, int, str]] = []
    boxes: list[list[int]] = []
    stack: list[tuple[str, list[int]]] = []
    n_open: Counter[str] = Counter()
    parts: list[str] = []
    linked: list[str] = []
    in_link = heading = seen_article = False
    opened = dict.fromkeys(("article", "main"), 0)
    aside, depth = "", 0  # the element being left out, and how many like it are open

    def within() -> str:
        return next((tag for tag, n in opened.items() if n), "")

    def close_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            away = 0 if heading else len(" ".join(html.unescape("".join(linked)).split()))
            lines.append((text, max(0, len(text) - away), within()))
        parts.clear()
        linked.clear()

    at = 0
    for token in _TOKEN.finditer(page):
        if not aside and token.start() > at:
            parts.append(page[at : token.start()])
            if in_link:
                linked.append(parts[-1])
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        closing = bool(token[2])
        if aside:
            # An article can't stand in a menu: that element was never closed.
            if tag in _ARTICLE and not closing and not seen_article:
                aside = ""
            else:
                if tag == aside:
                    depth += -1 if closing else 1
                    aside = aside if depth else ""
                continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not closing
            elif tag == "br":
                parts.append(" ")
            if closing or not token[4] or tag in _EMPTY or not _is_aside(tag, token[4], bool(within())):
                continue
        close_line()
        in_link = False
        heading = not closing and len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
        if not closing and tag not in _EMPTY and _is_aside(tag, token[4], bool(within())):
            aside, depth = tag, 1
            lines.append(("", 0, within()))
            continue
        if tag not in _UNBOXED and tag not in _EMPTY:
            if not closing:
                boxes.append([len(lines), -1])
                stack.append((tag, boxes[-1]))
                n_open[tag] += 1
            while closing and n_open[tag]:
                ended, box = stack.pop()
                box[1] = len(lines)
                n_open[ended] -= 1
                if ended == tag:
                    break
        if tag in _ARTICLE:
            opened[tag] = max(0, opened[tag] + (-1 if closing else 1))
            seen_article = True
    if not aside:
        parts.append(page[at:])
    close_line()
    return lines, [[low, len(lines) if high < 0 else high] for low, high in boxes]


def _sums(sizes: np.ndarray, window_lines: int) -> np.ndarray:
    """Sums over the window that ends at each line, and over those that end beyond."""
    return np.convolve(sizes, np.ones(window_lines, np.int64))


def main_text(page: str, window_lines: int = WINDOW_LINES) -> str:
    """The text between surges and dives, a line for each block."""
    lines, boxes = text_lines(page)
    if not lines:
        return ""
    place = np.array([tag for _, _, tag in lines])
    length = np.array([len(text) for text, _, _ in lines], np.int64)
    marked = next((inside for inside in (place == "article", place != "") if length[inside].any()), None)
    if marked is not None:
        sizes = np.where(marked, length, 0)
    else:
        sizes = np.array([size for _, size, _ in lines], np.int64)
        sums = _sums(sizes, window_lines)
        strong = np.flatnonzero(sums >= min(SURGE_CHARS, sums.max()))
        # The line that lifts the first strong window, and the one that leaves the last.
        ends = strong[0], strong[-1] - window_lines + 1
        around = [(low, -high) for low, high in boxes if low <= min(ends) and high > max(ends)]
        low, high = max(around, default=(0, -len(lines)))
        sizes[:low] = sizes[-high:] = 0
    running = np.diff(np.concatenate([[0], (_sums(sizes, window_lines) > 0).astype(np.int8), [0]]))
    surges, dives = np.flatnonzero(running == 1), np.flatnonzero(running == -1) - window_lines + 1
    kept = [i for low, high in zip(surges, dives, strict=True) for i in range(low, high) if marked is None or marked[i]]
    return "\n".join(lines[i][0] for i in kept if lines[i][0])


@F.arrow_udf(StringType())
def _main_texts(pages: pa.Array) -> pa.Array:
    return pa.array([main_text(page.as_py() or "") for page in pages], pa.string())


def extract(page: Column) -> Column:
    """The main text of a page, its blocks joined by line ends; empty if there is
    none, or for null."""
    return _main_texts(page)

"""Extract the main text of web pages.

A page is a sequence of words and tags.  Words score positive where main text
usually stands, tags and words elsewhere negative, and the main text is the
contiguous stretch with the greatest sum, found in one pass.  The scores are
log-odds learned from pages whose authors marked the main text with an
``article`` or ``main`` element; they then serve for pages without such marks too.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebanista.llm.scratch import python_steps

# Markup in the order of a page: comments and declarations, elements whose
# content is not text, then single tags.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|template|noscript|textarea|svg|title|iframe|object)\b[^>]*>.*?(?:</\1\s*>|$)"
    # Quotes hold an attribute's value only right after an equals sign.  A tag without an end runs to the end of the page.
    r"|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)", re.S | re.I)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Largest score of a word, cost of a tag, and tags that count between two blocks:
# one word of main text outweighs the tags before it.
WORD, TAG, MOST_TAGS = 4.0, 0.5, 6
# Elements that run inside a line of text and do not end a block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
MAIN = frozenset(["article", "main"])
WHOLE = MAIN | {"html", "body"}
# Elements, and words in class, id or role, that never hold main text.
ASIDE = frozenset("nav header footer aside form menu button select dialog".split())
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments cookie cookies "
    "disqus footer header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "promoted related replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar widget "
    "complementary contentinfo search".split())
# Words that make a name tell a state of what it stands on: has-sidebar, no-ads, comments-open.
STATES = frozenset("has no not with without is open opened closed enabled disabled".split())
# Opening one of these ends an open paragraph.
_ENDS_P = frozenset("p div ul ol dl table h1 h2 h3 h4 h5 h6 section article main blockquote pre hr form nav header "
                    "footer aside".split())


# Without marked main text, a name is not believed of an element that holds this share of the words.
WHOLE_SHARE = 0.9


class _Open(NamedTuple):
    """An open element: the innermost element set aside around it (0: none), and what places its text."""

    name: str
    aside: int = 0
    main: str = ""
    outer: str = ""
    inner: str = ""


def blocks(page: str) -> list[tuple[str, tuple[str, ...], bool, bool, int]]:
    """Blocks of a page in order: text, place, whether in marked main text, whether set aside, tags before.

    A block is the text between two tags that are not inline, with character references decoded and
    white space turned into single spaces.  Its places are its element inside what holds it, the
    ``article`` or ``main`` around it if any, and its element alone.  Text of an inline element that its
    name sets aside is left out of its block.

    Names never set aside the page, marked main text or what holds it, nor nearly all text of a page without
    such marks.  Only the first ``article`` counts for that, since comments and teasers after it can be articles too.
    """
    found, parts, stack, open_names = [], [], [_Open("")], Counter()
    # Elements set aside, in page order: the one around each, and whether its name is ignored.
    around, ignored, by_tag = [0], [True], [False]
    marked, tags, position = False, 0, 0
    # Where the text of an inline element set aside begins in the block, and its depth.
    muted = depth = 0

    def close() -> None:
        nonlocal tags, muted, depth
        at = stack[-1]
        if depth:
            del parts[muted:]
            at, depth = stack[depth - 1], 0
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            places = (f"{at.main or at.outer}>{at.inner}", *([at.main] if at.main else []), at.inner)
            found.append((text, places, bool(at.main), at.aside, tags))
            tags = 0

    def end(i: int) -> None:
        nonlocal depth
        open_names.subtract(e.name for e in stack[i:])
        del stack[i:]
        if depth and len(stack) <= depth:
            del parts[muted:]
            depth = 0

    for m in _MARKUP.finditer(page):
        parts.append(page[position:m.start()])
        position = m.end()
        name, inline = (m[3] or "").lower(), (m[3] or "").lower() in INLINE
        if not name:
            if m[1]:
                close()
            continue
        if not inline:
            close()
            tags += 1
        if name in VOID:
            continue
        if m[2]:
            # An end tag closes what was left open inside its element; an inline one ends no block.
            for i in range(len(stack) - 1, 0, -1) if open_names[name] > 0 else ():
                if stack[i].name == name:
                    end(i)
                    break
                if inline and stack[i].name not in INLINE:
                    break
            continue
        if name in _ENDS_P and open_names["p"] > 0:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name == "p":
                    end(i)
                    break
                if stack[i].name not in INLINE:
                    break
        holder = stack[-1]
        aside = holder.aside
        if name == "main" or name == "article" and not marked:
            while aside and not ignored[aside]:
                ignored[aside] = not by_tag[aside]
                aside = around[aside]
            marked, aside = True, holder.aside
        if name in ASIDE or name not in WHOLE and _sets_aside(m[4]):
            around.append(aside)
            ignored.append(False)
            by_tag.append(name in ASIDE)
            aside = len(around) - 1
            if inline and not depth:
                muted, depth = len(parts), len(stack)
        open_names[name] += 1
        stack.append(holder._replace(name=name, aside=aside) if inline else _Open(
            name, aside, holder.main or (name if name in MAIN else ""), holder.inner, name))
    parts.append(page[position:])
    close()

    if not marked:
        words = [0] * len(around)
        for text, _, _, aside, _ in found:
            words[aside] += len(text.split())
        for i in range(len(around) - 1, 0, -1):
            words[around[i]] += 0 if by_tag[i] else words[i]
        ignored = [quiet or not tag and n >= WHOLE_SHARE * words[0] for quiet, tag, n in zip(ignored, by_tag, words)]
    for i in range(1, len(around)):
        ignored[i] = ignored[i] and ignored[around[i]]
    return [(text, places, main, not ignored[aside], n) for text, places, main, aside, n in found]


def _sets_aside(attributes: str) -> bool:
    """Whether a class, id or role has a listed word and is not the name of a state."""
    names = (name for g in _NAMES.findall(attributes) for name in "".join(g).lower().split())
    return any(words & ASIDE_NAMES and not words & STATES for words in (set(re.split(r"[^a-z]+", n)) for n in names))


def count_words(pages: Iterable[str]) -> tuple[Counter, Counter]:
    """Words at each place inside and outside marked main text."""
    inside, outside = Counter(), Counter()
    for page in pages:
        for text, places, main, aside, _ in blocks(page):
            if not aside:
                (inside if main else outside).update(dict.fromkeys(places, len(text.split())))
    return inside, outside


def learn(inside: Counter, outside: Counter) -> dict[str, float]:
    """Score of a word at each place: log-odds of words inside against outside the marks, at most ``WORD`` either way."""
    return {place: max(-WORD, min(WORD, math.log((inside[place] + 1) / (outside[place] + 1))))
            for place in inside | outside}


def main_text(page: str | None, scores: dict[str, float]) -> str:
    """Text of the best-scoring stretch of the blocks that are not set aside."""
    found = [b for b in blocks(page or "") if not b[3]]
    best = total = 0.0
    begin, span = 0, (0, 0)
    for i, (text, places, _, _, tags) in enumerate(found):
        total -= TAG * min(tags, MOST_TAGS)
        if total <= 0:
            total, begin = 0.0, i
        total += len(text.split()) * next((scores[p] for p in places if p in scores), WORD / 4)
        if total > best:
            best, span = total, (begin, i + 1)
    return " ".join(b[0] for b in found[span[0]:span[1]])


def extract_text(pages: DataFrame, labelled_rows: int = 1000) -> DataFrame:
    """``pages`` (html, ...) with ``text``, the main text; a column of that name is replaced.

    Blocks are joined by one space in page order; the text is empty where a
    page has none, and for null.  Scores are learned from the ``labelled_rows`` pages with an
    ``article`` or ``main`` element that come first by a hash of their html, and from copies of them.
    Their words are counted where the pages are; only the counts by place are collected.
    """
    python_steps(pages)
    marked = pages.where(F.col("html").rlike(r"(?i)<(article|main)\b")).select("html", F.xxhash64("html").alias("h"))
    last = marked.select("h").orderBy("h").limit(labelled_rows).agg(F.max("h")).first()[0]
    inside, outside = Counter(), Counter()
    if last is not None:
        counts = marked.where(F.col("h") <= last).select("html").mapInPandas(_counts, "place string, inside long, outside long")
        for row in counts.groupBy("place").agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside")).collect():
            inside[row.place], outside[row.place] = row.inside, row.outside
    return pages.withColumn("text", _text_of(learn(inside, outside))("html"))


def _counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        inside, outside = count_words(batch["html"])
        places = list(inside | outside)
        yield pd.DataFrame({"place": places, "inside": [inside[p] for p in places], "outside": [outside[p] for p in places]})


def _text_of(scores: dict[str, float]):
    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return column.map(lambda page: main_text(page, scores))
    return text

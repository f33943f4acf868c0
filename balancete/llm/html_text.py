"""The main text of web pages, by two passes over their blocks.

The first pass judges each block alone: by the element it stands in, the share of its text
inside links, its length and its share of stop words. Short and doubtful blocks stay open.
In the second pass each of them takes the label of its nearest decided neighbours.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.sources.tables import read_table

MAX_LINK_DENSITY = 0.33
SHORT_CHARS = 70
STOPWORD_DENSITY = 0.25

#: Frequent function words of English, German, French and Spanish.
STOPWORDS = frozenset(
    "a an and are as at be been but by for from had has have he her his i in is it its not of on or she that the their they this to was were which with you "
    "als am auch auf aus bei das dem den der des die ein eine einen einer er es für hat ich im ist mit nach nicht noch sich sie sind und von war wie wird zu zum zur "
    "au aux avec ce cette dans de des du elle en est et il ils je la le les leur mais ne nous ou par pas plus pour que qui sa se ses son sont sur un une vous "
    "al como con cuando del el ella entre era es esta este ha hay las lo los más me mi muy no o para pero por porque se si sin sobre su sus también todo un una y ya".split()
)

#: Elements whose content is never text of the page.
SILENT = "script|style|noscript|template|textarea|title|iframe|svg|math|object|canvas|audio|video|select"
#: Elements that hold menus, headers, sidebars, forms and the like.
ASIDE = frozenset("nav header footer aside menu dialog button fieldset".split())
#: Words in a class, id or role that say the same.
ASIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored banner promo promotion nav navbar navigation menu menubar breadcrumb breadcrumbs "
    "header masthead footer sidebar aside complementary contentinfo widget cookie cookies consent gdpr notice alert popup modal overlay dialog newsletter subscribe signup login "
    "search form comment comments commentlist disqus respond reply replies share sharing social related recommended pagination pager toolbar copyright disclaimer".split()
)
CONTENT = frozenset(["article", "main"])
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup td th time tt u var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end where the next one like it begins.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())

MARKUP = re.compile(
    # A tag ends before the next one begins, so that unclosed ones are not searched to the end of the page.
    rf"""<!--.*?(?:-->|\Z) | <({SILENT})(?=[\s/>])[^<>]*+>.*?(?:</\1\s*+>|\Z) | <(/?)([a-z][^\s/<>]*+)((?:[^"'<>]++|"[^"]*+"|'[^']*+')*+)> | </?[a-z][^<>]+> | <[!?/][^<>]*+>""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
ARTICLE = re.compile(r"<article(?=[\s>])", re.IGNORECASE)
NAMED = re.compile(r"""(?:^|\s)(class|id|role|style|hidden|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")


class Place(NamedTuple):
    """What is known of the text at one point of a page."""

    tag: str = ""
    aside: bool = False
    content: bool = False
    link: bool = False
    named: bool = False  # aside only by a class, id or role


class Block(NamedTuple):
    text: str
    linked: int
    place: Place


def _is_aside(tag: str, attributes: str, around: Place) -> bool:
    """Whether an element stands aside by its kind or is hidden."""
    if tag in ASIDE:
        return not (tag == "header" and around.content)  # an article's own header holds its title
    for name, *values in NAMED.findall(attributes) if attributes else ():
        name, value = name.lower(), "".join(values)
        if name == "hidden" or name == "aria-hidden" and value == "true":
            return True
        if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.IGNORECASE):
            return True
    return False


def _is_named_aside(tag: str, attributes: str, around: Place) -> bool:
    """Whether an element's class, id or role says that it stands aside, or it is a form: some pages are one from end to end."""
    if tag == "form":
        return True
    if not attributes or tag in ASIDE or tag in CONTENT or tag in ("html", "body"):
        return False
    values = ("".join(values) for name, *values in NAMED.findall(attributes) if name.lower() in ("class", "id", "role"))
    parts = {part.lower() for value in values for part in NAME_PARTS.findall(value)}
    return not ASIDE_NAMES.isdisjoint(parts - {"header"} if around.content else parts)


def blocks(html: str, wrapped: bool = False, one_form: bool = False) -> Iterator[Block]:
    """The blocks of a page in order; text to be left out for its place comes as an empty block.

    If ``wrapped``, forms and names of the elements around the page's first article say nothing; if
    ``one_form``, no form does.
    """
    stack, opened = [Place()], Counter()
    pieces: list[str] = []
    linked, start, at = 0, Place(), 0

    def close(tag: str) -> None:
        while True:
            place = stack.pop()
            opened[place.tag] -= 1
            if place.tag == tag:
                return

    def ended() -> Iterator[Block]:
        nonlocal linked
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text:
            yield Block("" if start.aside else text, linked, start)
        linked = 0

    def heard(text: str) -> Iterator[Block]:
        nonlocal linked, start
        if not text or text.isspace() and not pieces:
            return
        here = stack[-1]
        if pieces and here.aside != start.aside and not text.isspace():
            yield from ended()
        if not pieces:
            start = here
        pieces.append(text)
        linked += len(text) if here.link else 0

    for found in MARKUP.finditer(html):
        yield from heard(html[at : found.start()])
        at = found.end()
        ending, tag, attributes = found[2], (found[3] or "").lower(), found[4]
        if not tag:
            continue
        if tag in VOID or tag in ("td", "th"):
            pieces.append(" ") if pieces else None
            if tag == "hr":
                yield from ended()
        elif tag not in INLINE:
            yield from ended()
        if tag in VOID:
            continue
        if ending:
            if opened[tag]:
                close(tag)
            continue
        if tag not in INLINE and opened["p"]:
            close("p")
        if tag in SELF_ENDING and opened[tag]:
            for place in reversed(stack):
                if place.tag == tag:
                    close(tag)
                if place.tag not in INLINE:
                    break
        if wrapped and tag in CONTENT:
            stack = [place._replace(aside=place.aside and not place.named, named=False) for place in stack]
            wrapped = False
        around = stack[-1]
        aside = around.aside and not around.named or _is_aside(tag, attributes, around)
        named = not aside and (around.named or not (one_form and tag == "form") and _is_named_aside(tag, attributes, around))
        stack.append(Place(tag, aside or named, around.content or tag in CONTENT, around.link or tag == "a", named))
        opened[tag] += 1
    yield from heard(html[at:])
    yield from ended()


def _first_label(block: Block) -> bool | None:
    """Whether a block is main text, as far as it can be told from the block alone."""
    text = block.text
    if not text or block.linked > MAX_LINK_DENSITY * len(text):
        return False
    if len(text) < SHORT_CHARS:
        return None
    words = text.lower().split()
    if sum(word.strip(".,;:!?") in STOPWORDS for word in words) >= STOPWORD_DENSITY * len(words):
        return True
    return None


def _label_by_length(found: list[Block], labels: list[bool | None]) -> None:
    """Takes long open blocks as text, or all of them if none is long.

    For pages without a block of known stop words: those in other languages or of short paragraphs.
    """
    undecided = [k for k, label in enumerate(labels) if label is None]
    for k in [k for k in undecided if len(found[k].text) >= SHORT_CHARS] or undecided:
        labels[k] = True


def _are_cards(found: list[Block], articles: int) -> bool:
    """Whether a page's several articles only point to other pages, and its own text, which is longer, stands beside them."""
    inside = sum(len(block.text) for block in found if block.place.content)
    return articles > 1 and inside < sum(len(block.text) for block in found if not block.place.content and _first_label(block))


def main_text(html: str | None) -> str:
    """The main text of a page, its blocks joined by an empty line."""
    found = list(blocks(html or ""))
    if any(block.place.content for block in found) and not any(block.place.content and block.text for block in found):
        found = list(blocks(html, wrapped=True))
    elif not any(block.text for block in found):
        # A page that is one form has prose in it; mere fields and their labels are no text.
        formed = list(blocks(html or "", one_form=True))
        found = formed if any(map(_first_label, formed)) else found
    if _are_cards(found, len(ARTICLE.findall(html or ""))):
        found = [block._replace(text="", place=Place()) if block.place.content else block for block in found]
    elif any(block.place.content and block.text for block in found):
        # A page that marks its article has no main text elsewhere.
        found = [block if block.place.content else block._replace(text="") for block in found]
    labels = [_first_label(block) for block in found]
    if True not in labels:
        _label_by_length(found, labels)
    # What stands aside says nothing of a long block near it.
    spoken = [k for k, label in enumerate(labels) if label is not None and found[k].text]
    for k, block in enumerate(found):
        if spoken and labels[k] is None and len(block.text) >= SHORT_CHARS:
            after = bisect(spoken, k)
            nearest = min(spoken[max(after - 1, 0) : after + 1], key=lambda other: abs(other - k))
            labels[k] = block.place.content or labels[nearest]
    decided = [-1, *(k for k, label in enumerate(labels) if label is not None), len(found)]
    for before, after in pairwise(decided):
        left = labels[before] if before >= 0 else None
        right = labels[after] if after < len(found) else None
        for k in range(before + 1, after):
            if found[k].place.content:
                labels[k] = True
            elif left is None or right is None:
                labels[k] = left or right
            else:
                labels[k] = left if k - before <= after - k else right
    return "\n\n".join(block.text for block, label in zip(found, labels, strict=True) if label)


def extracted_text(html: Column) -> Column:
    """Main text of a column of whole pages; empty for a page that is null or has none."""

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array((main_text(page.as_py()) for page in pages), pa.string())

    return extract(html)


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = read_table(spark, tables_dir, "pages")
    texts = pages.select("page_id", "url", extracted_text(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))

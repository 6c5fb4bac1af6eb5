"""Main text of web pages by tag-path ratios.

Every stretch of text belongs to the path of block elements above it. Per path,
text length and punctuation are added up and divided by the number of text
nodes; menus have many short nodes without punctuation, articles few long ones.
Ratios are smoothed over the paths that share a container, both measures are
fused, and containers that reach a share of the best one are the article, with
all that stands between them and under the same heading.
Elements whose name, role or class says that they are not the article
(navigation, adverts, comments and the like) are left out from the start.
"""

from __future__ import annotations

import html
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Comments, declarations, tags with quoted attributes, and tags whose quotes don't balance.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)>""",
    re.S,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role|hidden|style|aria-hidden)\b(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""", re.I)
PUNCTUATION = re.compile(r"[.,;:!?。，、؟]")

#: Their content is not text of the page.
RAW = frozenset("script style title textarea template noscript iframe svg math select object canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: They shape words, not blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Opening a block ends an open paragraph; opening one of these ends an open one of its own kind.
CLOSES_SAME = frozenset("li dt dd tr td th option thead tbody tfoot".split())
LEAVES = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre figure figcaption table thead tbody tfoot tr td th section header hgroup".split())

WHOLE = frozenset("html body main article".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
OTHER_ELEMENTS = frozenset("nav footer aside form button dialog menu".split())
OTHER_ROLES = frozenset("navigation banner complementary contentinfo search dialog alertdialog alert form menu menubar toolbar".split())
#: Words of class and id attributes that mark what is not the article.
OTHER_NAMES = frozenset(
    """ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus
    footer gdpr masthead menu modal nav navbar navigation newsletter notice notices outbrain pagination popup promo promotion related
    replies respond share sharing sidebar signup social sponsor sponsored subscribe taboola toolbar widget""".split()
)
#: They may stand beside such words in one name ("site-footer"); with any other ("has-sidebar") it means something else.
PLACE_NAMES = frozenset(
    "area bar block bottom box buttons container content global header inner item items left links list main page primary right secondary section site slot top wrap wrapper".split()
)
#: Of these, an element keeps no text however much it holds.
NEVER_ARTICLE = frozenset(
    """ad ads advert advertisement adverts advertising comment comments consent cookie cookies disqus gdpr outbrain replies respond
    sponsor sponsored taboola""".split()
)
#: Elements nest no deeper, as in browsers; further ones become siblings.
DEEPEST = 512
#: A group of blocks with this share of its text in links is a menu or a list of other pages.
LINKED = 0.6
#: An element with this share of the article element's text, or of a page without any, is not set apart for its class or id.
MOST = 0.75
#: A container is part of the article from this share of the best container's score on.
SHARE = 0.1


def is_other(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element is set apart from the article by its name, role or being hidden."""
    if name in OTHER_ELEMENTS or (name == "header" and not in_article):
        return True
    if name in WHOLE or not attributes:
        return False
    for key, *values in ATTRIBUTE.findall(attributes):
        key, value = key.lower(), "".join(values).lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "style" and re.search(r"display\s*:\s*none", value)):
            return True
        if key == "role" and value in OTHER_ROLES:
            return True
    return False


def other_words(name: str, attributes: str) -> set[str]:
    """Words in a class or the id of an element that say that it is not part of the article."""
    if name in WHOLE or not attributes:
        return set()
    for key, *values in ATTRIBUTE.findall(attributes):
        if key.lower() in ("class", "id"):
            for whole in "".join(values).lower().split():
                words = set(re.findall("[a-z]+", whole))
                if not OTHER_NAMES.isdisjoint(words) and words <= OTHER_NAMES | PLACE_NAMES:
                    return words & OTHER_NAMES
    return set()


def pieces(page: str) -> Iterator[tuple[str, str, str, str]]:
    """(text before a tag, "/" of a closing tag, its name, its attributes), without comments and raw elements.

    The last text has no tag. A "<" with no ">" anywhere after it is text.
    """
    at, end = 0, page.rfind(">") + 1
    while at < end and (m := MARKUP.search(page, at, end)):
        text, at = page[at : m.start()], m.end()
        closing, name, attributes = m.group(1, 2, 3) if m.group(2) else m.group(4, 5, 6)
        name = (name or "").lower()
        if not name:
            if m.group().startswith("<!--") and not m.group().endswith("-->"):
                at = len(page)
        elif name in RAW and not closing:
            if not attributes.endswith("/"):
                close = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
                at = close.end() if close else len(page)
            name = ""
        yield text, closing or "", name, attributes or ""
    yield page[at:].partition("<!--")[0], "", "", ""


def text_nodes(page: str) -> list[tuple[str, tuple[int, ...], str | None, bool]]:
    """(path, numbers of its elements, text, whether it is a link) per stretch of text outside the elements set apart; a None text is a block's edge.

    An element named as something else still counts as part of the article if all
    article elements of the page are inside, or if it holds most text of the
    article element around it or, on pages without any, of the page. The latter
    never holds for comments and adverts.
    """
    never: set[int] = set()
    nodes = list(all_nodes(page, never))
    if not any(named for _, _, named, _, _ in nodes):
        return [(path, trail, text, link) for path, trail, _, text, link in nodes]
    articles, within, length = {}, {}, defaultdict(int)
    for path, trail, named, text, _ in nodes:
        if not text or not text.strip():
            continue
        outermost = next((number for part, number in zip(path.split("/")[1:], trail) if part in ("article", "main")), None)
        if outermost:
            articles[outermost] = {element for element in named if element < outermost}
        # An element's text is compared with that of the article around it, or else of the page.
        for element in named:
            within[element] = outermost if outermost and element > outermost else 0
        for element in {0, outermost or 0, *named}:
            length[element] += len(text.strip())
    wrappers = set.intersection(*articles.values()) if articles else set()
    wrappers |= {e for e, around in within.items() if e not in never and (around or not articles) and length[e] >= MOST * length[around]}
    return [(path, trail, text, link) for path, trail, named, text, link in nodes if wrappers.issuperset(named)]


def all_nodes(page: str, never: set[int]):
    """Like text_nodes, with the numbers of the elements named as something else; those that ``never`` count are added to it."""
    stack: list[tuple[str, str, bool, tuple, tuple]] = []  # element, path, set apart, numbers, those named as something else
    number = 0
    link = False
    for text, closing, name, attributes in pieces(page):
        path, other, trail, named = stack[-1][1:] if stack else ("", False, (), ())
        if text and not other:
            yield path, trail, named, html.unescape(text), link
        if not name:
            continue
        if name == "a":
            link = not closing
        words = set() if closing else other_words(name, attributes)
        if name in INLINE and (closing or not (is_other(name, attributes, True) or words)) and not any(e[0] == name for e in stack):
            continue
        yield path, trail, named, None, False
        if name in VOID:
            continue
        if closing:
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
            continue
        if stack and (stack[-1][0] == "p" and name not in INLINE or stack[-1][0] == name and name in CLOSES_SAME or len(stack) == DEEPEST):
            stack.pop()
        path, other, trail, named = stack[-1][1:] if stack else ("", False, (), ())
        in_article = any(e[0] in ("article", "main") for e in stack)
        other = other or is_other(name, attributes, in_article)
        number += 1
        if words:
            named = (*named, number)
        if not NEVER_ARTICLE.isdisjoint(words):
            never.add(number)
        stack.append((name, f"{path}/{name}", other, (*trail, number), named))


def without_link_lists(nodes: list[tuple[str, tuple[int, ...], str | None, bool]]) -> list[tuple[str, tuple[int, ...], str | None]]:
    """Leave out groups of blocks that consist of links and have no sentences.

    A group is what stands directly in one element or in the paragraphs, items
    and headings below it. Text that has no links at all is never left out.
    """
    groups = []
    length, linked, marks = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, trail, text, link in nodes:
        parts, depth = path.split("/")[1:], len(trail)
        while depth and parts[depth - 1] in LEAVES and parts[depth - 1] not in HEADINGS:
            depth -= 1
        group = trail[:depth]
        groups.append(group)
        if text and (size := len(text.strip())):
            length[group] += size
            linked[group] += size * link
            marks[group] += len(PUNCTUATION.findall(text))
    lists = {g for g in length if linked[g] >= LINKED * length[g] and marks[g] * 40 < length[g]}
    return [(path, trail, None if group in lists else text) for (path, trail, text, _), group in zip(nodes, groups)]


def container(path: str) -> str:
    """The article or main element around a path, or else the path without its paragraph-like end."""
    parts = path.split("/")
    for i, part in enumerate(parts):
        if part in ("article", "main"):
            return "/".join(parts[: i + 1])
    while len(parts) > 1 and parts[-1] in LEAVES:
        parts.pop()
    return "/".join(parts)


def main_text(page: str) -> str:
    """Text of the article, with one space for any white space and between blocks; empty if there is none."""
    nodes = without_link_lists(text_nodes(page))
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, _, text in nodes:
        if text and (size := len(text.strip())):
            length[path] += size
            marks[path] += len(PUNCTUATION.findall(text))
            count[path] += 1
    paths = defaultdict(list)
    for path in count:
        paths[container(path)].append(path)
    if not paths:
        return ""
    ratio, weight = {}, {}
    for place, own in paths.items():
        # Smoothing: a heading or a short list counts with the paragraphs around it.
        n = sum(count[p] for p in own)
        ratio[place] = sum(length[p] for p in own) / n * (1 + sum(marks[p] for p in own) / n)
        weight[place] = ratio[place] * n**0.5
    best = max(weight, key=weight.get)
    if best.endswith(("/article", "/main")):
        chosen = {p for place, own in paths.items() if weight[place] >= SHARE * weight[best] for p in own}
        kept = [text for path, _, text in nodes if text is None or path in chosen]
    else:
        # The number of text nodes finds the article but doesn't raise the bar for its other parts.
        chosen = {p for place, own in paths.items() if ratio[place] >= SHARE * ratio[best] for p in own}
        first, last = extent(nodes, chosen)
        kept = [text for _, _, text in nodes[first : last + 1]]
    return " ".join("".join(" " if text is None else text for text in kept).split())


def extent(nodes: list[tuple[str, tuple[int, ...], str | None]], chosen: set[str]) -> tuple[int, int]:
    """First and last node of the article around the text on the chosen paths.

    It is the outermost element around that text that holds a heading of its
    own. The page's body is too wide for that; from it, only the nearest heading
    above the text is taken, with what follows it.
    """
    filled = [i for i, (_, _, text) in enumerate(nodes) if text and text.strip()]
    inside = [i for i in filled if nodes[i][0] in chosen]
    first, last = inside[0], inside[-1]
    common = os.path.commonprefix([nodes[first][1], nodes[last][1]])
    widest, above = None, first
    for i in filled:
        path, trail, _ = nodes[i]
        parts = path.split("/")[1:]
        depth = next((k for k, part in enumerate(parts) if part in HEADINGS), None)
        if depth is None:
            continue
        while depth and parts[depth - 1] in LEAVES:
            depth -= 1
        if trail[:depth] != common[:depth]:
            continue
        if depth and parts[depth - 1] not in ("html", "body"):
            widest = min(depth, widest or depth)
        elif i < first:
            above = i
    if widest:
        around = [i for i in filled if nodes[i][1][:widest] == common[:widest]]
        first, last = min(first, around[0]), max(last, around[-1])
    return min(first, above), last


def extract_text(page: Column) -> Column:
    """Main text of each page; NULL reads as empty."""

    @F.pandas_udf("string")
    def extracted(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p or "") for p in pages], dtype=object)

    return extracted(page)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every page of a folder."""
    pages = spark.read.parquet(os.path.join(folder, "pages.parquet"))
    pages = pages.select("page_id", "url", extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))

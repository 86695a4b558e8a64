"""The main text of web pages.

A page is cut into blocks at its block elements.  Sections that only surround
an article (menus, footers, adverts, forms, reader comments and the like) are
known by their elements and names.  The other blocks are classified in two
passes: first by length, the share of stop words and the share of link text;
then short and doubtful blocks take the label of the nearest decided one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridesnap.llm.shared import read_table

# Frequent short words of English, French, German and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his i in is it not of on or she that the their they this to
was we were which will with you
au aux ce ces dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas pour qu que qui sa se
ses son sur un une vous
als am auch auf aus bei das dem den der die ein eine einen einer er es für hat ich ihr im ist mit nach nicht noch sich
sie sind so um und von war wie wir zu zum zur über
al como con del el ella ellos era esta este fue ha hay las lo los más me muy no para pero por se sin sobre su sus una y
ya
""".split())

# A comment, a declaration, or a tag; quotes inside a tag count after "=" only.
MARKUP = re.compile(r"""<!--.*?(?:--!?>|\Z)|<[!?][^>]*+(?:>|\Z)|"""
                    r"""<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)""", re.DOTALL)
# Elements whose content is not markup, and never text of the page.
RAW = {name: re.compile(rf"</{name}(?=[\s/>])", re.IGNORECASE)
       for name in ("script", "style", "title", "textarea", "noscript", "iframe", "noframes", "xmp")}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt
ruby s samp small span strike strong sub sup time tt u var wbr""".split())
ARTICLE = frozenset(("article", "main"))
# Elements around an article, and ones that only programs and forms need.
AROUND = frozenset("""nav aside footer form menu dialog button select template svg math object audio video canvas
fieldset""".split())
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|style)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?(?=\s|/|$)""",
                       re.IGNORECASE)
# Words in class names, ids and roles that tell what a section is for.
PURPOSE = re.compile(r"""(?:^|[\s_-])(?:ads?|adsense|advert\w*|sponsor\w*|promo\w*|banner\w*|cookie\w*|consent|gdpr|
    notice\w*|newsletter\w*|subscri\w*|popup\w*|modal|overlay|nav|navbar|navigation|menu\w*|breadcrumb\w*|pagination|
    pager|sidebar\w*|complementary|widget\w*|related|recommend\w*|shar(?:e|ing)|social\w*|comment\w*|repl(?:y|ies)|
    respond|discussion|disqus\w*|footer\w*|contentinfo|masthead|toolbar|log-?in|sign-?(?:in|up)|search\w*)(?![a-z])""",
                     re.VERBOSE)
# Names of whole pages that say which parts they have.
LAYOUT = re.compile(r"(?:^|\s)(?:has|with|no|without)-\S*")
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

LONG = 10  # words
MANY_STOP_WORDS = 0.15
MANY_LINKS = 0.5


def surrounds(name: str, attributes: str, in_article: bool) -> bool:
    """Whether an element holds something other than the article's text."""
    if name in AROUND or (name == "header" and not in_article):
        return True
    if not attributes:
        return False
    for match in ATTRIBUTE.finditer(attributes):
        what, value = match[1].lower(), match[2] or match[3] or match[4] or ""
        if what == "hidden" or (what == "style" and HIDDEN.search(value)):
            return True
        if what in ("class", "id", "role"):
            words = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", value).lower()
            if PURPOSE.search(LAYOUT.sub(" ", words)):
                return True
    return False


def blocks(html: str) -> Iterator[tuple[str, int, bool]]:
    """Text, length of link text, and whether it stands in an article, of every block of a page.

    Sections around the article are left out.  An element that is never closed
    ends with the page, and a section around the article also where the
    article or its body begins.
    """
    parts: list[str] = []
    linked = in_link = articles = depth = at = 0
    skipped, seen_article = "", False
    while at < len(html):
        match = MARKUP.search(html, at)
        text = html[at:match.start()] if match else html[at:]
        if text and not skipped:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) if in_link else 0
        if not match:
            break
        at = match.end()
        if not match[2]:
            continue
        closing, name = bool(match[1]), match[2].lower()
        if not closing and name in RAW:
            end = RAW[name].search(html, at)
            at = end.start() if end else len(html)
            continue
        if skipped:
            begins = not closing and (name == "main" or (name == "article" and not seen_article))
            if begins and not articles and not surrounds(name, match[3], False):
                skipped = ""
            elif skipped == "p" and name not in INLINE and name != "br":
                skipped = ""
            elif name == skipped:
                depth += -1 if closing else 1
                skipped = skipped if depth else ""
                continue
            else:
                continue
        if name == "a":
            in_link = not closing
        elif name == "br":
            parts.append(" ")
        if name in INLINE or name == "br":
            if closing or name in VOID or not surrounds(name, match[3], articles > 0):
                continue
        elif parts:
            yield "".join(parts), linked, articles > 0
            parts, linked, in_link = [], 0, 0
        if name in ARTICLE and (closing or not surrounds(name, match[3], articles > 0)):
            articles = max(0, articles - 1) if closing else articles + 1
            seen_article = True
        elif not closing and name not in VOID and name not in ("html", "body") \
                and surrounds(name, match[3], articles > 0):
            skipped, depth = name, 1
    if parts:
        yield "".join(parts), linked, articles > 0


def main_text(html: str, stop_words: frozenset[str] = STOP_WORDS) -> str:
    """The article of a page, its blocks joined by a space."""
    found = [(" ".join(text.split()), linked, inside) for text, linked, inside in blocks(html)]
    found = [block for block in found if block[0]]
    if any(inside for *_, inside in found):
        found = [block for block in found if block[2]]
    labels: list[bool | None] = []
    for text, linked, _ in found:
        words = text.lower().split()
        common = sum(word.strip(".,;:!?\"'()") in stop_words for word in words)
        if linked > MANY_LINKS * len(text):
            labels.append(False)
        else:
            labels.append(True if len(words) >= LONG and common >= MANY_STOP_WORDS * len(words) else None)
    # Distance to the nearest decided block before and after each one; the article wins a tie.
    decided = [i for i, label in enumerate(labels) if label is not None]
    kept, following = [], 0
    for i, (text, *_) in enumerate(found):
        while following < len(decided) and decided[following] < i:
            following += 1
        near = decided[max(0, following - 1):following + 1]
        if labels[i] or (labels[i] is None and (not near or min(
                (abs(j - i), not labels[j]) for j in near)[1] is False)):
            kept.append(text)
    return " ".join(kept)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (html) with ``text``, the main text of each page.

    It is what remains of the article without markup, menus, headers, footers,
    sidebars, notices, adverts, forms, scripts and reader comments.  Character
    references are decoded, white space within a block is one space, and
    blocks follow each other in page order.  Null and empty pages, and pages
    without an article, have an empty text.  Each row is looked at by itself,
    so repeated rows get equal texts; a column named ``text`` is replaced.
    """
    @F.pandas_udf("string")
    def texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html) for html in batch], dtype=object)

    return pages.withColumn("text", texts(F.coalesce("html", F.lit(""))))


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every landed page, and its length."""
    found = extract_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))

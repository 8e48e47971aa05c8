"""The main text of web pages, by block rules in two passes.

A page is cut into blocks at its block-level tags.  The first pass decides each
block on its own: blocks inside menus, headers, footers, sidebars, adverts,
notices, forms or comments go, and so do blocks made of links; long blocks with
the stop words of running text stay.  The second pass settles all others, such
as headings, short lines, tables and lists, by the nearest decided blocks.
"""

import re
from bisect import bisect
from html.parser import HTMLParser
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 500

# Elements whose text is never shown as part of an article.
SILENT = set("script style template noscript svg math iframe object select option textarea button canvas audio video head title".split())
# Elements that begin and end a block of text.
BLOCK = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
# Elements that divide a page into sections.
SECTIONS = set("article body div main section td".split())
# Elements around an article rather than in it.
OUTSIDE = set("nav footer aside form menu dialog fieldset".split())
# Words of class, id and role values that name such parts.
OUTSIDE_NAMES = set("""ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs captcha comment comments
commentlist consent cookie cookies copyright disclaimer disqus feedback foot footer gdpr login masthead menu modal nav navbar
navigation newsletter notice notices outbrain overlay pager pagination popup promo promotion related replies reply responses
share sharing sidebar signup social sponsor sponsored subscribe subscription taboola tags toolbar topbar widget widgets""".split())
# Headings that open the readers' comments.
COMMENTS = re.compile(r"\W*\d*\s*(reader |user )?(comments?|kommentare?|commentaires?|comentarios?)\b.{0,20}$", re.I)
STOP_WORDS = set("""a about all an and are as at be been but by can for from had has have he her his i if in is it its not of on or
she that the their they this to was we were what which who will with you
aber als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nach nicht noch oder sich sie
sind und von war wie wir zu zum zur
au aux avec ce ces cette dans de du elle en est et il ils je la le les leur mais ne nous par pas plus pour qui que sa se ses
son sont sur un une vous
al como con del el ella las lo los más no o para pero por se según ser si sin sobre su sus una y ya""".split())

SHORT = 70
MANY_STOP_WORDS, FEW_STOP_WORDS = 0.2, 0.1
MOSTLY_LINKS = 0.4

_NAME = re.compile(r"[a-z]+|[A-Z][a-z]*")
_SPACE = re.compile(r"\s+")
_WORD = re.compile(r"[^\W\d_]+")


class Block(NamedTuple):
    """A block of text and what its page tells about it."""

    text: str
    in_links: int  # characters inside links
    outside: bool  # in a part that is marked as something other than the article
    article: bool  # in an article or main element
    heading: bool
    section: int  # the innermost division that holds it


class _Blocks(HTMLParser):
    """Collects the blocks of a page in page order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, bool, int, bool, bool]] = []
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.in_links = self.sections = 0
        self.comments_at = None

    def _state(self):
        """Whether text here is silent, outside and in an article, its section, and whether it is in a heading and a link."""
        return self.open[-1][1:] if self.open else (False, False, False, 0, False, False)

    def _close_block(self):
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            _, outside, article, section, heading, _ = self._state()
            if heading and COMMENTS.match(text):
                self.comments_at = max((i for i, x in enumerate(self.open) if x[0] not in HEADINGS), default=0)
            self.blocks.append(Block(text, self.in_links, outside or self.comments_at is not None, article, heading, section))
        self.parts, self.in_links = [], 0

    def _pop(self, index):
        del self.open[index:]
        if self.comments_at is not None and self.comments_at >= index:
            self.comments_at = None

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCK:
            self._close_block()
            last = next((i for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] in BLOCK), -1)
            same = {"li": ("li",), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",), "dd": ("dd", "dt"), "dt": ("dd", "dt")}
            if last >= 0 and self.open[last][0] in ("p", *same.get(tag, ())):
                self._pop(last)
        if tag in VOID:
            return
        silent, outside, article, section, heading, link = self._state()
        names = {n.lower() for key, value in attrs if value and key in ("class", "id", "role") for n in _NAME.findall(value)}
        hidden = any(key == "hidden" or key == "style" and re.search(r"display\s*:\s*none", value or "") for key, value in attrs)
        body = tag in ("article", "main")
        outside = (outside or hidden or tag in OUTSIDE or tag == "header" and not article
                   or tag not in ("html", "body") and not (body and not article) and bool(names & OUTSIDE_NAMES)
                   or bool(names & {"comment", "comments"}))
        if tag in SECTIONS:
            self.sections += 1
            section = self.sections
        self.open.append((tag, silent or tag in SILENT, outside, article or body, section,
                          heading or tag in HEADINGS, tag == "a" or link and tag not in BLOCK))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in BLOCK:
            self._close_block()
        floor = 0
        if tag not in BLOCK:  # an inline end tag doesn't close blocks
            floor = next((i + 1 for i in range(len(self.open) - 1, -1, -1) if self.open[i][0] in BLOCK), 0)
        found = next((i for i in range(len(self.open) - 1, floor - 1, -1) if self.open[i][0] == tag), None)
        if found is not None:
            self._pop(found)

    def handle_data(self, data):
        silent, *_, link = self._state()
        if not silent:
            self.parts.append(data)
            if link:
                self.in_links += len(data.strip())


def _stop_words(text):
    """The share of stop words among the words of ``text``."""
    words = _WORD.findall(text.lower())
    return sum(w in STOP_WORDS for w in words) / max(len(words), 1)


def _decide(block):
    """``True`` keep, ``False`` drop, ``None`` undecided, by the block alone."""
    if block.outside or block.in_links > MOSTLY_LINKS * len(block.text):
        return False
    if block.heading or len(block.text) < SHORT or _stop_words(block.text) < MANY_STOP_WORDS:
        return None
    return True


def _settle(blocks, first):
    """Decisions with every undecided block settled by the nearest decided ones.

    Blocks of the same section are nearest, then those before and after it;
    where both are equally near, keeping wins.  A heading goes with what
    follows it.  Parts marked as outside the article say nothing about others.
    A page without running text keeps all that isn't ruled out.
    """
    if True not in first:
        return [keep is None for keep in first]
    settled = list(first)
    decided = [i for i, keep in enumerate(first) if keep is not None and not blocks[i].outside]
    sections = {}
    for i in decided:
        sections.setdefault(blocks[i].section, []).append(i)
    for i, keep in enumerate(first):
        if keep is None:
            block, near = blocks[i], sections.get(blocks[i].section)
            if near is None and not block.heading and len(block.text) >= SHORT and _stop_words(block.text) < FEW_STOP_WORDS:
                settled[i] = False  # a section of its own without running text
                continue
            near = near or decided
            at = bisect(near, i)
            after, before = near[at:at + 1], near[max(at - 1, 0):at]
            around = after if block.heading and after else before + after
            settled[i] = first[min(around, key=lambda j: (abs(j - i), not first[j]))]
    return settled


def main_text(html: str) -> str:
    """The article of a page, one block a line; empty if there is none."""
    comment = html.rfind("<!--")
    if comment >= 0 and "-->" not in (rest := html[comment:]) and "</script" not in rest.lower():
        html = html[:comment]  # a comment that never ends hides the rest of the page
    page = _Blocks()
    page.feed(html)
    page.close()
    page._close_block()
    blocks = page.blocks
    first = [_decide(b) for b in blocks]
    # Running text in an article element makes that element the article: prose beside it is about something else.
    if any(keep and b.article for b, keep in zip(blocks, first, strict=True)):
        blocks = [b if b.article else b._replace(outside=True) for b in blocks]
        first = [keep if b.article else False for b, keep in zip(blocks, first, strict=True)]
    return "\n".join(b.text for b, keep in zip(blocks, _settle(blocks, first), strict=True) if keep)


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``id, url, text`` for every page, from the whole HTML.

    Character references are decoded, white space inside a block becomes one
    space, and kept blocks follow in page order, one a line.  A NULL or empty
    page, or one without an article, gives an empty text.  Broken markup is
    read as far as it goes.  Repeated rows are extracted each.
    """
    def extract(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts = [main_text(html) for html in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(texts, pa.string())], ["id", "url", "text"])

    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    return rows.mapInArrow(extract, "id long, url string, text string")

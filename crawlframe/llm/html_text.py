"""Main text of web pages: block rules in two passes.

The first pass decides blocks by link density, and long ones by stop-word
density.  Where the stop words do not fit the page's language, length and link
density decide alone.  In the second pass, blocks too short or too plain to
tell take the label of the nearest decided neighbour.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.llm.batches import map_slices
from crawlframe.operators.dom import HEAD_CONTENT, Document

# Frequent words of English, Spanish, French and German.
STOP_WORDS = frozenset(
    "a and are as at be but by for from had has have he her his in is it its not of on or she that the their they this to was were which will with you "
    "al con de del el en es está la las lo los más no para pero por que se su sus un una y "
    "au aux avec ce dans des du est et il je le les mais ne nous ou par pas plus pour qui sur une vous "
    "als auch auf das dem den der die ein eine er für ich im ist mit nicht sich sie sind und von zu".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
# Elements that never hold main text; a header inside an article holds its title.
NEVER = (HEAD_CONTENT - {"link", "meta"}) | frozenset("aside button footer head iframe menu nav noembed object select svg textarea".split())
ASIDE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disclaimer|footer|menu|nav\w*|newsletter|notice|popup|promo\w*|related|"
    r"share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])",
    re.I,
)
ARTICLE = frozenset(("article", "main"))
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A sentence in an article stays one when most of it is a link; lists of links are not main text.
PROSE = HEADINGS | {"p", "blockquote"}
# What a header holds when it belongs to the site and not to a text.
SITE_PARTS = frozenset("a button form img input nav svg".split())
# Threads of comments can be longer than the text they are about.
THREAD = re.compile(r"(?:^|[\s_-])comments?(?:$|[\s_-])", re.I)

# First-pass limits: share of characters inside links, characters of a block
# that can be judged by its words, and share of stop words among them.
MOST_LINKED = 0.5
LEAST_CHARS = 70
LEAST_STOP_WORDS = 0.25
# Characters of scripts that say in one what others spell with about three.
DENSE = re.compile(r"[\u2e80-\u9fff\uac00-\ud7af\uf900-\ufaff]")


@dataclass
class Block:
    text: str
    linked: float
    article: int  # the article element around it, -1 outside
    prose: bool = False  # a paragraph or heading


def named(attrs: dict[str, str], pattern: re.Pattern) -> bool:
    return any(pattern.search(attrs.get(a) or "") for a in ("class", "id", "role"))


def asides(page: Document) -> set[int]:
    """Forms, and elements that by their class, id or role hold no main text.

    Names of layouts hold the same words (``has-sidebar``), and some sites put
    the whole page into a form, so an element
    stays if it is or holds the main element or the longest article.  Where
    neither lies outside it, it also stays if it holds most of the page's text
    outside links and is no comment thread.
    """
    found = {i for i, attrs in enumerate(page.attrs) if attrs and page.tags[i] not in ("html", "body") and named(attrs, ASIDE)}
    found |= {i for i, tag in enumerate(page.tags) if tag == "form"}
    if not found:
        return found
    sizes = [len(t.strip()) for t in page.texts]
    for i, tag in enumerate(page.tags):
        if tag == "a" or tag in NEVER:
            lo, hi = page.text_lo[i], page.text_hi[i]
            sizes[lo:hi] = [0] * (hi - lo)
    upto = [0, *accumulate(sizes)]
    held = [upto[hi] - upto[lo] for lo, hi in zip(page.text_lo, page.text_hi)]
    articles = [i for i, tag in enumerate(page.tags) if tag == "article" and i not in found]
    core = {i for i, tag in enumerate(page.tags) if tag == "main"} | {max(articles, key=held.__getitem__, default=-1)} - {-1}
    core = {c for c in core if held[c]}

    def stays(i: int) -> bool:
        if any(i <= c <= page.end[i] for c in core):
            return True
        return 2 * held[i] > upto[-1] and all(c < i <= page.end[c] for c in core) and not named(page.attrs[i], THREAD)

    return {i for i in found if not stays(i)}


def is_title(page: Document, header: int) -> bool:
    """Whether a header outside articles is the title of a text: a heading without links, below the page's own level."""
    parent = header - 1
    while parent >= 0 and page.end[parent] < header:
        parent -= 1
    inside = set(page.tags[header + 1 : page.end[header] + 1])
    return parent >= 0 and page.tags[parent] not in ("html", "body") and bool(inside & HEADINGS) and not inside & SITE_PARTS


def page_blocks(html: str) -> list[Block]:
    """The page's text blocks in order, without those in elements that never hold main text."""
    page = Document(html)
    count = len(page.texts)
    owner, article, linked, hidden = [-1] * count, [-1] * count, [False] * count, [False] * count
    aside = asides(page)
    for i, tag in enumerate(page.tags):
        lo, hi = page.text_lo[i], page.text_hi[i]
        if lo == hi:
            continue
        if tag in BLOCKS:
            owner[lo:hi] = [i] * (hi - lo)
        title = tag == "header" and article[lo] < 0 and is_title(page, i)
        if i in aside or tag in NEVER or (tag == "header" and article[lo] < 0 and not title):
            hidden[lo:hi] = [True] * (hi - lo)
        elif tag in ARTICLE or title:
            article[lo:hi] = [i] * (hi - lo)
        elif tag == "a":
            linked[lo:hi] = [True] * (hi - lo)
        elif tag == "br":
            continue
    breaks = {page.text_lo[i] for i, tag in enumerate(page.tags) if tag == "br"}
    blocks: list[Block] = []
    at = 0
    while at < count:
        end = at + 1
        while end < count and owner[end] == owner[at] and hidden[end] == hidden[at]:
            end += 1
        if not hidden[at]:
            text = " ".join("".join((" " + page.texts[k]) if k in breaks else page.texts[k] for k in range(at, end)).split())
            if text:
                in_links = sum(len(page.texts[k].strip()) for k in range(at, end) if linked[k])
                blocks.append(Block(text, in_links / len(text), article[at], page.tags[owner[at]] in PROSE))
        at = end
    return blocks


def stop_words(block: Block) -> tuple[int, int]:
    """How many of the block's words are stop words, and how many words it has."""
    words = re.findall(r"[^\W\d_]+", block.text.lower())
    return sum(w in STOP_WORDS for w in words), len(words)


def first_pass(blocks: list[Block]) -> list[bool | None]:
    """Per block: main text, boilerplate, or None when the block alone does not tell.

    The stop words fit the page when its long blocks, taken together, hold
    enough of them.  Otherwise every long block with few links is main text.
    """
    labels: list[bool | None] = [False if b.linked > MOST_LINKED and not (b.prose and b.article >= 0) else None for b in blocks]
    long = [i for i, b in enumerate(blocks) if labels[i] is None and len(b.text) + 2 * len(DENSE.findall(b.text)) >= LEAST_CHARS]
    counts = [stop_words(blocks[i]) for i in long]
    fit = sum(n for n, _ in counts) >= LEAST_STOP_WORDS * sum(total for _, total in counts)
    for i, (n, total) in zip(long, counts):
        if total and (not fit or n >= LEAST_STOP_WORDS * total):
            labels[i] = True
    return labels


def main_text(html: str | None) -> str:
    """The main text of a page, one line per block; empty when there is none.

    Open blocks look for the nearest decided block on both sides, within
    their article if they are in one.  An article's own edges count as main
    text and the page's edges as boilerplate; of two equally near neighbours
    that disagree, main text wins inside an article only.
    """
    blocks = page_blocks(html or "")
    first = first_pass(blocks)
    before, after = [nearest(blocks, first, order) for order in (range(len(blocks)), reversed(range(len(blocks))))]
    kept = []
    for i, block in enumerate(blocks):
        label = first[i]
        if label is None:
            (a, near_a), (b, near_b) = before[i], after[i]
            inside = block.article >= 0
            label = a if near_a < near_b else b if near_b < near_a else (a or b if inside else a and b)
        if label:
            kept.append(block.text)
    return "\n".join(kept)


def nearest(blocks: list[Block], labels: list[bool | None], order) -> dict[int, tuple[bool, int]]:
    """Per block, the label last decided before it in ``order`` and how many blocks ago that was."""
    out, label, since, around = {}, False, 0, None
    for i in order:
        if blocks[i].article != around or not out:
            around = blocks[i].article
            label, since = around >= 0, 0
        since += 1
        out[i] = (label, since)
        if labels[i] is not None:
            label, since = labels[i], 0
    return out


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: id, url and ``text``, its main text (empty for a null page or one without any)."""

    def work(piece: pa.RecordBatch) -> dict:
        texts = [main_text(h) for h in piece.column("html").to_pylist()]
        return {"id": piece.column("id"), "url": piece.column("url"), "text": texts}

    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    return map_slices(rows, work, "id long, url string, text string", 64).withColumnsRenamed({"id": id_col, "url": url_col})

"""The main text of web pages, without what surrounds it.

A page is read as a flat row of text blocks.  A block is told apart by how many words it
and its neighbours have, how many of them are links, and whether the elements around it say
what it is.  A decision tree, grown on the small table of labelled pages below, decides
which blocks are main text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements that begin and end a block of text.
BLOCKS = frozenset("""
    address article aside blockquote body button caption center dd details dialog dir div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol option p pre search section
    select summary table tbody td textarea tfoot th thead title tr ul
""".split())
# Blocks that often have no end mark, or none at all.
UNCLOSED = frozenset("body dd dt hr html li option p tbody td tfoot th thead tr".split())
# Elements whose contents are no text of the page.
HIDDEN = frozenset("iframe math noscript object script style svg template title".split())
# Elements and words of class or id names that mark what is not main text.
AROUND = frozenset("aside button dialog fieldset footer form header menu nav search select textarea".split())
AROUND_NAMES = frozenset("""
    ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer masthead menu modal nav navbar navigation newsletter notice notification pagination popup promo
    related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split())
MAIN = frozenset(["article", "main"])

# Pages made up to learn from: whether a part is main text, and the part.
LABELLED_PAGES = [
    [(False, "<nav><a href=/>Home</a> <a href=/a>World news</a></nav><div class=ad>Buy two lamps and save ten today.</div>"
             "<div class=ad>The new winter coats are here, in wool and in felt, for tall and for small, and who buys one "
             "before Sunday gets a scarf and a pair of gloves on top of it.</div>"),
     (True, "<article><h1>Rain at last</h1><p>After nine dry weeks the valley saw rain on Monday, and farmers went out to look."
            "</p><p>Not all.</p><p><a href=/b>The full list of fields</a></p><p>More is due by the end of the week.</p>"),
     (False, "<div class=comments><p>Lovely.</p><p>I was there and it was a fine sight, all of us stood in the road with our "
             "hats off, and nobody wanted to go home before the last cloud had gone over the hill.</p></div></article>"
             "<footer>Valley Post, all rights reserved. No part of these pages may be printed or sent on without our leave, "
             "and prices hold for the month in which they are shown.</footer>")],
    [(False, "<header><p>The daily paper for the whole coast since the old harbour was built</p></header>"
             "<div id=cookie-notice><p>We keep small files on your machine so that you need not sign in again, and to see "
             "which pages are read the most.</p><button>Agree</button></div>"),
     (True, "<main><h1>New bridge</h1><p>The bridge opens in May.</p><ul><li>Two lanes</li><li>One path</li></ul></main>"),
     (False, "<aside><p>Our readers also liked this story about the lighthouse and its last keeper, who went up the stairs "
             "four times a night for thirty years and never let the lamp go out.</p></aside>"
             "<form><p>Send us your letter with your name and your street.</p></form>")],
    [(False, "<div><a href=/>Home</a> <a href=/1>Shop</a></div><div><a href=/2>All our tools by name</a></div>"
             "<div>Menu</div><div><a href=/3>Sign in</a></div>"),
     (True, "<h1>How to sharpen a chisel</h1><p>Hold the blade flat on the stone and draw it towards you ten times, "
            "then turn it over and do the same.</p><p>Wipe it dry.</p><p>A drop of oil keeps the edge from rust, and a "
            "leather strap gives it the last polish before you put it to wood.</p>"),
     (False, "<div>Share</div><div><a href=/4>Next: planes</a></div><div>Since 1990</div>")],
    [(False, "<ul><li><a href=/>Start</a></li><li><a href=/x>About us and our team</a></li></ul><p>Search</p>"),
     (True, "<div><p>The committee met for the third time and heard what the engineers had found in the old tunnel under "
            "the river.</p><p>Not much.</p><p>It will meet again in spring, when <a href=/r>the report</a> on the pumps is due and the "
            "water is low enough to go in.</p></div>"),
     (False, "<p><a href=/m>More from this desk</a></p><p><a href=/n>Older notes by month and year</a></p><p>Contact</p>")],
    [(False, "<div><a href=/>Front page</a> <a href=/1>Sport</a> <a href=/2>Weather</a> <a href=/3>Travel</a> "
             "<a href=/4>Letters to the editor</a> <a href=/5>Jobs and homes in the region</a> <a href=/6>What is on at the "
             "theatre this week and the next</a></div>"),
     (True, "<h2>Night trains return</h2><p>Two lines will run again from June, one to the coast and one over the pass.</p>"
            "<p>Beds cost less than a room.</p><p>Those who book before the end of the month can take a bicycle with them, "
            "and children under six travel free on both lines.</p>"),
     (False, "<div><a href=/7>Ten walks from the last stop</a> <a href=/8>Why the pass was closed for so many years</a></div>"
             "<div>Top of page</div>")],
    [(False, "<div><a href=/>Home</a> <a href=/1>News from the region</a> <a href=/2>Weather</a></div>"),
     (True, "<p>The library opens its reading room again after two years, with new lamps and twice as many chairs as before.</p>"
            "<p>Welcome.</p><p>Entry is free for all who live in the town, and the shelves with the old maps can be seen on "
            "request.</p>"),
     (False, "<div><a href=/3>All notices of the town hall</a></div>")],
    [(False, "<div><a href=/>Index</a></div><div>Print</div><div>Text size</div>"),
     (True, "<h3>A short walk</h3><p>Leave the village by the mill and keep to the left bank until the path forks at the old oak.</p>"
            "<p>Turn right.</p><p>From here the way climbs to the chapel.</p><p>Rest there.</p><p>The inn below the chapel has "
            "soup and bread at noon, and a bus goes back at four.</p>"),
     (False, "<div>Print</div><div>Text size</div><div><a href=/9>Longer walks</a></div>")],
]


class Block(NamedTuple):
    text: str
    words: int
    linked: float  # share of the words that are links
    place: int  # 1 within main text, -1 within what surrounds it, 0 if no element tells


class _Reader(HTMLParser):
    """Collects a page's blocks; marks without a partner and cut-off ends do no harm."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, int]] = []  # elements that hold blocks, and their place
        self._hidden: str | None = None
        self._link: int | None = None  # how many elements were open when a link began
        self._text: list[str] = []
        self._linked = 0

    def end_block(self) -> None:
        words = "".join(self._text).split()
        if words:
            place = self._open[-1][1] if self._open else 0
            self.blocks.append(Block(" ".join(words), len(words), min(self._linked / len(words), 1.0), place))
        self._text, self._linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._hidden:
            return
        if tag in HIDDEN:
            self._hidden = tag
        elif tag == "a":
            self._link = len(self._open)
        elif tag == "br":
            self._text.append(" ")
        elif tag in BLOCKS:
            self.end_block()
            if tag not in UNCLOSED:
                self._open.append((tag, self._place(tag, dict(attrs))))

    def _place(self, tag: str, attrs: dict[str, str | None]) -> int:
        outer = self._open[-1][1] if self._open else 0
        if tag in MAIN or attrs.get("role") == "main":
            return 1
        names = re.findall("[a-z]+", f"{attrs.get('class')} {attrs.get('id')} {attrs.get('role')}".lower())
        # An article's own header holds its title.
        own_header = tag == "header" and outer == 1
        return -1 if (tag in AROUND and not own_header) or AROUND_NAMES.intersection(names) else outer

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HIDDEN:
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag == self._hidden:
                self._hidden = None
        elif tag == "a":
            self._link = None
        elif tag in BLOCKS:
            self.end_block()
            place = next((k for k in range(len(self._open) - 1, -1, -1) if self._open[k][0] == tag), None)
            if place is not None:
                del self._open[place:]
                if self._link is not None and self._link > place:
                    self._link = None

    def handle_data(self, data: str) -> None:
        if not self._hidden:
            self._text.append(data)
            if self._link is not None:
                self._linked += len(data.split())


def text_blocks(page: str) -> list[Block]:
    reader = _Reader()
    reader.feed(re.sub("<[a-zA-Z/!][^<>]*$", "", page))  # without a mark that is cut off
    reader.close()
    reader.end_block()
    return reader.blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """Place, and share of links and words of each block and of those before and after it."""
    own = np.array([(b.linked, b.words) for b in blocks], float).reshape(-1, 2)
    around = np.concatenate([np.zeros((1, 2)), own, np.zeros((1, 2))])
    place = np.array([b.place for b in blocks], float)
    return np.column_stack([place, own, around[:-2], around[2:]])


class Node(NamedTuple):
    """A leaf has an answer; others send rows with ``feature`` up to ``limit`` left."""
    answer: bool | None
    feature: int = 0
    limit: float = 0.0
    left: Node | None = None
    right: Node | None = None


def grow_tree(rows: np.ndarray, answers: np.ndarray, depth: int = 5) -> Node:
    """A decision tree; each split leaves the purest two sides (Gini), ties to the first feature."""
    share = answers.mean()
    if depth == 0 or share in (0.0, 1.0):
        return Node(bool(share >= 0.5))
    best = None
    for feature in range(rows.shape[1]):
        values = np.unique(rows[:, feature])
        for limit in (values[:-1] + values[1:]) / 2:
            low = rows[:, feature] <= limit
            mixed = sum(side.sum() * (1 - side.mean()) for side in (answers[low], answers[~low]))
            if best is None or mixed < best[0] - 1e-12:
                best = mixed, feature, limit
    if best is None:
        return Node(bool(share >= 0.5))
    _, feature, limit = best
    low = rows[:, feature] <= limit
    return Node(None, feature, float(limit), grow_tree(rows[low], answers[low], depth - 1),
                grow_tree(rows[~low], answers[~low], depth - 1))


def decide(tree: Node, rows: np.ndarray) -> np.ndarray:
    if tree.answer is not None:
        return np.full(len(rows), tree.answer)
    return np.where(rows[:, tree.feature] <= tree.limit, decide(tree.left, rows), decide(tree.right, rows))


def learn_main_text(pages: list[list[tuple[bool, str]]]) -> Node:
    """Grow a tree on pages given as parts of whole blocks, each with whether it is main text.

    Every page is learnt twice: as it is, and with elements around its parts that tell what they are.
    """
    rows, answers = [], []
    for marks in ({}, {True: "main", False: "aside"}):
        for parts in pages:
            reader = _Reader()
            for answer, part in parts:
                before = len(reader.blocks)
                reader.feed(f"<{marks[answer]}>{part}</{marks[answer]}>" if marks else part)
                reader.end_block()
                answers += [answer] * (len(reader.blocks) - before)
            rows.append(block_features(reader.blocks))
    return grow_tree(np.concatenate(rows), np.array(answers))


def main_text(page: str, tree: Node) -> str:
    blocks = text_blocks(page)
    if not blocks:
        return ""
    return " ".join(b.text for b, kept in zip(blocks, decide(tree, block_features(blocks))) if kept)


def extract_main_text(pages: DataFrame, labelled: list[list[tuple[bool, str]]] = LABELLED_PAGES) -> DataFrame:
    """``pages`` with ``text``, the main text of column ``html``, and ``n_chars``, its code points.

    Character references are decoded and white space becomes one space.  A null or empty
    page, and one without main text, has an empty ``text``.  Each row is read by itself, so
    repeated rows get equal texts.  Input columns of the two names are replaced.
    """
    tree = learn_main_text(labelled)

    def read(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([main_text(page.as_py() or "", tree) for page in column], pa.string())

    return (pages.withColumn("text", F.arrow_udf(read, "string")(F.col("html")))
            .withColumn("n_chars", F.char_length("text").cast("long")))

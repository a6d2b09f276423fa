"""Main text of web pages: flat text blocks, classified by a decision tree on what they and their neighbours hold.

A page becomes a list of text blocks without nesting. Each block is described by its number of words and its link
density, by those of the blocks before and after it, and by the kind of the elements around it. The tree is trained on
the labelled example pages below. Where elements or their names tell what a page's parts are, the tree follows them; elsewhere it
goes by words, links and neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tasks import map_batches
from strata.llm.words import text_slices

# Elements that begin and end a block of text, after their display in browsers.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary "
    "table tbody tfoot thead title tr ul".split())
# Elements whose content is no text of the page.
SILENT_TAGS = frozenset("script style head noscript template svg iframe object canvas audio video".split())
# Elements that hold something other than the article.
SIDE_TAGS = frozenset("nav aside footer form header menu dialog button select textarea fieldset search".split())
# Words in an element's class, id or role that mark something other than the article.
SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disclaimer|discussion|"
    r"disqus|footer|form|header|login|masthead|menu|modal|nav\w*|newsletter|notice|notification|pagination|popup|promo\w*|related|"
    r"replies|reply|respond|search|share|sharing|sidebar|social|sponsor\w*|subscribe|subscription|toolbar|widget)(?=$|[\s_-])", re.I)
MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?=$|[\s_-])", re.I)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SPACE = re.compile(r"\s+")
FEATURES = ["words", "link_density", "words_before", "link_density_before", "words_after", "link_density_after", "aside", "inside"]

# Example pages written for training; <i> marks the blocks that are main text.
EXAMPLES = [
    "<body><nav><a>Home</a><a>News</a></nav><article><h1><i>A short title</i></h1><p><i>First words of the story that go on for a while.</i>"
    "<p><i>Yes.</i><p><i>More about <a>it</a> follows here.</i></article><footer>All rights reserved</footer></body>",
    "<body><div class='menu'><a>Start</a></div><div class=ad>Buy this lovely thing today and save a lot of money.</div><article><h2><i>Title</i>"
    "</h2><p><i>A long paragraph with many words which tells what happened on that day in the town.</i><div class='ad'>Cheap shoes</div>"
    "<p><i><a>Only a link</a></i></article><aside>Most read stories of this week are listed here for you</aside></body>",
    "<body><header>The Daily Page</header><main><h1><i>On bread</i></h1><p><i>Bread is made from flour, water and salt.</i></p><ul><li><i>Flour</i>"
    "<li><i>Water</i></ul><form>Your name <button>Send</button></form></main><div class=comments><p>I liked this article a great deal, thank "
    "you for writing it.</div></body>",
    "<body><div><a>Home</a> <a>About</a> <a>Contact</a></div><div><p><i>There is no element that names the article on this page, yet its text runs "
    "on for many words in a row.</i><p><i>Its second paragraph also has a good number of words in it, and no links at all.</i></div><div><a>Next "
    "page</a> <a>Last page</a></div><div>Copyright</div></body>",
    "<body><div class='cookie-notice'>We use cookies to make this site work better for you and for others.</div><div><p><i>Another page without any "
    "marks, in which the story is told in long sentences that hold <a>one link</a> between many words.</i><p><i>The end of the story comes after a "
    "while, when all has been said and done.</i></div><div id=sidebar><p>About the author of this page and many others like it</div></body>",
    "<body><p>Menu</p><p><a>Log in</a></p><div class=post><p><i>Well.</i><p><i>Short lines count too.</i></div><section id=comments><p>First!"
    "<p>No, this is simply not true and everyone who has been there knows it.</section><p>Terms</p></body>",
    # Side parts with long texts, and long links inside the article.
    "<body><div class=cookie-consent>We and our partners store small files on your device to count visits, to remember what you chose and to show adverts that "
    "fit your taste.</div><article><h1><i>Rain</i></h1><p><i>It rained.</i><p><i><a>A list of all the days on which it rained in the last hundred years, with "
    "amounts for every station</a></i></article><section class=comments><p>I have kept a rain gauge in my garden since I was a child, and this year it ran over "
    "twice in one single week.<p>My grandmother used to say that rain on the first of May brings a good harvest, and she was right nearly every time.</section>"
    "<footer>This site is run by volunteers who love weather, and all pictures on it may be used freely if you name the person who took them.</footer></body>",
    "<body><header>The paper for people who live by the sea and for all others who would like to live there one day, since 1901</header><main><p><i>Boats came "
    "back early.</i><p><i>The catch was small, but prices at the market were high, so most crews were content with what they earned that day.</i></main><aside><p>"
    "Our reporter has lived in the harbour town for twenty years and writes about boats, fish and the people who know them best.<p>Subscribe now and get the "
    "first three months for free, with a bag, a pen and a calendar as a gift from us to you.</aside><footer>No part of this page may be copied, stored or sent "
    "on without the written consent of the owners, who answer all letters within a week.</footer></body>",
    "<body><div id=promo>Order before midnight and we bring your new bed to your door tomorrow, take the old one away and give you a pillow on top of it.</div>"
    "<div class=entry><h2><i>Snow in the hills</i></h2><p><i>Roads above the village were closed.</i></div><div class=newsletter>Get our letter each Friday with "
    "the best stories of the week, picked by hand, and leave whenever you like with a single click.</div></body>",
    # Pages that are all text, and link lists inside the article's element.
    "<article><p><i>This page has one paragraph and nothing else at all.</i></article>",
    "<article><h1><i>Salt</i></h1><p><i>Salt comes from the sea or from mines.</i></article>",
    "<main><p><i>Short.</i></main>",
    "<body><article><h1><i>Wool</i></h1><p><i>Wool is cut from sheep in spring.</i><div class=related><a>Flax and how it is spun</a></div><div class=related><a>Silk"
    "</a></div><p><i>It is washed and combed.</i><ul class=share><li><a>Send to a friend</a><li><a>Print</a></ul><p><i><a>Sheep of the north</a></i><nav><a>Next "
    "story</a></nav></article></body>",
    "<body><article><nav><a>Part one</a><a>Part two of the story</a></nav><p><i>The second day was colder.</i><aside><a>Buy the book with all parts</a></aside><p><i>We "
    "walked on.</i></article></body>",
    "<body><p><i>Only a single long paragraph stands on this page, which has neither a menu nor a footer nor any other part.</i></body>",
    "<body><h1><i>Glass</i></h1><p><i>Glass is made from sand that is heated until it melts, then blown or poured into a form.</i><p><i>It cools for a day, since glass "
    "that cools too fast will break at the first touch.</i></body>",
    "<body><h1><i>Paper</i></h1><p><i>Paper was made from rags before people learnt to make it from wood, which is cheaper by far.</i></body>",
    # Pages that name nothing: only words, links and neighbours tell the text from menus, link lists and notices.
    "<body><ul><li><a>News from the town and the country</a><li><a>Sport and games of this week</a><li><a>Weather</a></ul><h1><i>The old mill</i></h1>"
    "<p><i>The mill by the river was built by two brothers, who ground corn there for more than forty years.</i><p><i>After the great flood <a>a new "
    "wheel</a> was made of oak, and it still turns on Sundays when visitors come to see it.</i><h2><i>Its owners</i></h2><p><i>Since then it has had five "
    "owners, the last of whom gave it to the village together with the meadow behind it.</i><div><a>Read more about mills in the north</a></div>"
    "<div><a>Ten walks along the river for all the family</a></div><div>Copyright</div></body>",
    "<body><div><a>Start page</a> | <a>All recipes from A to Z</a> | <a>Log in or join us</a></div><div><h1><i>Plum cake</i></h1><p><i>This cake is best made in "
    "September, when plums are ripe and cheap, and it keeps for three days in a cool place.</i><p><i>Stir well.</i><p><i>Put the fruit on the dough, close "
    "together and with the cut side up, then bake it until the edges turn brown.</i></div><div><a>Apple pie with cream and cinnamon</a> <a>Pear tart in "
    "the old style</a></div><div>Print</div><div><a>Help</a> <a>Terms of use</a></div></body>",
    "<body><div>Daily Letter</div><div><a>Politics at home and abroad</a></div><div><a>Money and work</a></div><div><a>Letters to the editor</a></div><h1><i>Bridge "
    "opens at last</i></h1><div><i>After nine years of work the bridge across the bay was opened this morning by the children of both schools.</i></div><div><i>The "
    "first bus crossed it at noon, full of people who had waited since dawn, and a band played on the far side.</i></div><div><i>Nobody was hurt.</i></div>"
    "<div><i>The old ferry will run until the end of the month, and its crew will then <a>work on the islands</a> further north.</i></div><div><a>Ferry "
    "times for the summer season</a></div><div><a>How the bridge was built, in pictures</a></div><div>Contact us</div></body>",
    "<body><table><tr><td><a>Index of all the chapters</a><tr><td><a>Previous chapter of this book</a></table><h2><i>Chapter four</i></h2><p><i>In the morning she took "
    "the road that led over the hill, because the valley was still full of fog and cold water.</i><p><i>She sang.</i><p><i>Nobody heard her but a dog, "
    "which followed her as far as the last house and then went home again without a sound.</i><p><a>Next chapter of this book</a></p><p>Page 4</p></body>",
    "<body><p><a>Skip to the text of this page</a></p><p>Menu</p><p><a>Birds</a></p><p><a>Fish of rivers and lakes</a></p><h1><i>The grey heron</i></h1><p><i>The heron "
    "stands in shallow water for hours, and when a fish comes near it strikes faster than the eye can follow.</i><ul><li><i>Length: one metre</i><li><i>It eats "
    "fish, frogs, mice and now and then a young bird that has left its nest too early.</i></ul><p><i>In winter many of them fly south, though some stay where "
    "the water does not freeze.</i><p><a>White storks and where to see them</a></p><p><a>Cranes on their way to the south</a></p><p>Share</p></body>",
    "<body><div><a>Home</a> <a>Trains and timetables</a> <a>Buses in the city</a> <a>Tickets for groups and schools</a> <a>Lost property</a> <a>Jobs with us</a> <a>Help "
    "and contact</a></div><h1><i>Line nine is back</i></h1><p><i>Trains on line nine run again from Monday, four weeks sooner than planned, after the tunnel was "
    "made safe.</i><p><i>Tickets stay valid.</i><p><i>During the works more than a million people took the bus instead, and many of them say that they will miss the "
    "view.</i></p><div><a>New trains with more room for bicycles</a> <a>Why the tunnel had to be closed</a> <a>Night trains to the south start again in "
    "spring</a> <a>All news</a></div></body>",
    "<body><div><a>All plays of this season</a></div><div><a>Seats</a></div><p><i>The new play begins in the dark, with a voice that counts the steps of a stair, and "
    "only when it comes to forty do we see who is speaking.</i><div><a>Buy tickets for this evening</a></div><p><i>It lasts three hours, yet hardly anyone left "
    "before the end, and those who stayed stood up and clapped until the lights went out again.</i><div><a>Plays for children</a></div></body>",
    "<body><div class=menu><a>Plants for dry and sunny places</a></div><p><i>Lavender grows on poor soil and wants no water once it has roots, so it suits people who "
    "forget their gardens in summer or travel a lot.</i></body>",
    "<body><div><a>Our shop for garden tools</a></div><div><a>Seeds</a></div><p><i>Tomatoes need sun, water and a stick to hold on to, and little else if the soil is "
    "good and deep.</i><p><i>Plant them out in May, when the nights are no longer cold, and give them <a>half a metre</a> of room on every side.</i>"
    "<div>Top</div><div><a>Beans and peas for small gardens</a></div></body>",
]


class Blocks(HTMLParser):
    """The text blocks of a page: (text, characters in links, inside a side element, inside the article)."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, bool, bool]] = []
        self.marked: list[bool] = []
        self._open: list[tuple[str, bool, bool]] = []
        self._text: list[str] = []
        self._linked = self._links = self._silent = self._marks = 0
        self._mark = False

    def _end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self._text)).strip()
        if text:
            _, aside, inside = self._open[-1] if self._open else ("", False, False)
            self.blocks.append((text, self._linked, aside, inside))
            self.marked.append(self._mark)
        self._text, self._linked, self._mark = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._silent = 0  # a head that was never closed ends here
        if tag in SILENT_TAGS:
            self._silent += 1
        elif tag == "a":
            self._links += 1
        elif tag == "i":
            self._marks += 1
        if tag in ("br", "td", "th"):
            self._text.append(" ")
        if tag in BLOCK_TAGS or tag in SIDE_TAGS:
            self._end_block()
            self._links = 0
            if tag == "p" or tag == "li":  # these end an open one of their kind
                self._close(tag, {"p": BLOCK_TAGS - {"p"}, "li": frozenset(("ul", "ol", "menu"))}[tag])
            if tag not in VOID_TAGS:
                _, aside, inside = self._open[-1] if self._open else ("", False, False)
                names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
                main = tag in ("article", "main") or bool(names and MAIN_NAMES.search(names))
                hidden = any(k == "hidden" for k, _ in attrs)
                side = hidden or (tag in SIDE_TAGS and not (tag == "header" and inside)) or bool(
                    names and tag not in ("html", "body", "article", "main") and SIDE_NAMES.search(names))
                self._open.append((tag, aside or side, inside or main))

    def _close(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        for k in range(len(self._open) - 1, -1, -1):
            if self._open[k][0] == tag:
                del self._open[k:]
                return
            if self._open[k][0] in within:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag in SILENT_TAGS:
            self._silent = max(0, self._silent - 1)
        elif tag == "a":
            self._links = max(0, self._links - 1)
        elif tag == "i":
            self._marks = max(0, self._marks - 1)
        elif tag in BLOCK_TAGS or tag in SIDE_TAGS:
            self._end_block()
            self._close(tag)

    def handle_data(self, data: str) -> None:
        if not self._silent:
            self._text.append(data)
            if self._links:
                self._linked += len(data.strip())
            if self._marks and data.strip():
                self._mark = True


def page_blocks(html: str) -> Blocks:
    page = Blocks()
    page.feed(html)
    page.close()
    page._end_block()
    return page


def features(blocks: list[tuple[str, int, bool, bool]]) -> list[list[float]]:
    """A row of ``FEATURES`` for each block; a page's edge counts as a block without words."""
    own = [(0.0, 0.0), *[(float(t.count(" ") + 1), min(1.0, linked / len(t))) for t, linked, _, _ in blocks], (0.0, 0.0)]
    return [[*own[k + 1], *own[k], *own[k + 2], float(aside), float(inside)] for k, (_, _, aside, inside) in enumerate(blocks)]


def train_tree(spark: SparkSession) -> tuple:
    """The tree learnt from ``EXAMPLES`` as nested (feature, threshold, left, right) with True for main text."""
    rows = []
    for html in EXAMPLES:
        page = page_blocks(html)
        rows += [(Vectors.dense(f), float(m)) for f, m in zip(features(page.blocks), page.marked, strict=True)]
    model = DecisionTreeClassifier(maxDepth=5, seed=1).fit(spark.createDataFrame(rows, ["features", "label"]).coalesce(1))

    def read(node):
        if node.subtreeDepth() == 0:
            return node.prediction() > 0.5
        return node.split().featureIndex(), node.split().threshold(), read(node.leftChild()), read(node.rightChild())

    return read(model._call_java("rootNode"))


def is_main(tree: tuple | bool, row: list[float]) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, left, right = tree
        tree = left if row[feature] <= threshold else right
    return tree


def extract_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html_col`` in place of the markup, as ``name``.

    Character references are decoded, white space inside a block becomes one space, and blocks are joined in page order
    by an empty line. NULL, empty and textless pages give an empty text. Every row and all other columns are kept; an
    existing column ``name`` is replaced. An empty table gives no rows.
    """
    tree = train_tree(pages.sparkSession)
    others = [c for c in pages.columns if c not in (html_col, name)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in text_slices(batch.column(0)):
                texts = []
                for html in part.to_pylist():
                    blocks = page_blocks(html).blocks
                    texts.append("\n\n".join(b[0] for b, row in zip(blocks, features(blocks)) if is_main(tree, row)))
                yield pa.RecordBatch.from_arrays([*[c.slice(start, len(part)) for c in batch.columns[1:]], pa.array(texts, pa.string())],
                                                 names=[*others, name])

    kept = pages.select(F.col(f"`{html_col}`"), *[F.col(f"`{c}`") for c in others])
    schema = kept.drop(html_col).withColumn(name, F.lit("")).schema
    return map_batches(kept, extract, schema)

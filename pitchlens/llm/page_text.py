"""Extract the main text of web pages with wrappers learnt from the pages of the same host.

Each page becomes a tree. The trees of a host are aligned by simple tree
matching: from the root down, an element matches those with the same tag, class
and kind of first child under the matching parent. A text that nearly all
different pages have at a node belongs to the template; nodes whose text varies
are slots. The host's main element is the deepest one that holds most of what
fills its slots; menus, adverts and footers lie outside of it, whatever their
tags and classes say. Inside, and on hosts with few pages, parts that the page
marks as navigation, adverts and the like are left out as well. A form or an
element with a telling class may also be a wrapper around the whole article;
such marks don't count.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructField, StructType

from pitchlens.llm.tables import without, working_table
from pitchlens.llm.url_filter import host_of

SPACE = re.compile(r"\s+")

#: Elements that start and end a block of text; others are part of the text around them.
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table
tbody td textarea tfoot th thead title tr ul""".split())

#: Elements without content.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements whose text is never the page's main text.
NO_TEXT = frozenset("""aside button dialog footer head header input menu nav noscript object script select style
svg template textarea title""".split())

#: Words in an element's class, id or role that name a part beside the main text.
BESIDE = frozenset("""ad ads advert advertisement adverts alert alerts banner breadcrumb breadcrumbs comment comments
complementary consent contentinfo cookie cookies disqus footer login masthead menu modal nav navbar navigation newsletter
notice notices notification pagination popup promo promoted related reply replies respond share sharing sidebar signup
social sponsor sponsored subscribe toolbar widget widgets""".split())

#: An element of the first kind ends an open element of the second kind, as browsers do.
ENDS = {**{tag: ("p",) for tag in BLOCKS}, "li": ("li", "p"), "dt": ("dt", "dd", "p"), "dd": ("dt", "dd", "p"),
        "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}

#: An open element outside of these isn't ended by a later sibling inside them.
SCOPES = frozenset("article aside body div footer form header li main nav ol section table td th ul".split())


@dataclass(slots=True)
class Block:
    """A block of text, the element around it, and whether it is beside the text.

    ``article`` numbers the innermost article or main element around it, 0 for
    none; ``mark`` the innermost form or element with a telling class.
    """

    text: str
    element: int
    beside: bool
    article: int
    mark: int


@dataclass(slots=True)
class Open:
    """An open element; an inline one belongs to the ``element`` number of the block element around it."""

    tag: str
    element: int
    beside: bool = False
    article: int = 0
    mark: int = 0
    block: Open | None = None    # the innermost block element, None for itself


class PageBlocks(HTMLParser):
    """Collects the text blocks of a page in order, and its tree of block elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.open = [Open("", 0)]
        self.text: list[str] = []
        self.parents = [0]        # per element: the one around it; the page itself is element 0
        self.labels = [""]        # per element: tag and class
        self.firsts = [""]        # per element: tag of its first child
        self.marks = [0]          # per mark: the one around it; 0 stands for none
        self.main: int | None = None    # mark around the first main element
        self.articles: dict[int, int] = {}    # mark around each article or main element
        self.forms: set[int] = set()
        self.mains: set[int] = set()

    def end_block(self) -> None:
        text = SPACE.sub(" ", "".join(self.text)).strip()
        self.text = []
        if text:
            around = self.open[-1].block or self.open[-1]
            self.blocks.append(Block(text, around.element, around.beside, around.article, around.mark))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_block()
            for at in range(len(self.open) - 1, 0, -1):
                name = self.open[at].tag
                if name in ENDS[tag]:
                    del self.open[at:]
                    break
                if name in SCOPES:
                    break
        if tag in EMPTY:
            self.text.append(" " if tag == "br" else "")
            return
        outer = self.open[-1]
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role")).lower()
        named_beside = tag not in ("html", "body", "article", "main") and not BESIDE.isdisjoint(re.split(r"[^a-z]+", names))
        inner = Open(tag, outer.element, outer.beside or tag in NO_TEXT, outer.article, outer.mark, outer.block or outer)
        if tag in BLOCKS:
            kind = next((value or "" for name, value in attrs if name == "class"), "")
            inner.element, inner.block = len(self.parents), None
            self.firsts[outer.element] = self.firsts[outer.element] or tag
            self.parents.append(outer.element)
            self.labels.append(f"{tag}.{kind}")
            self.firsts.append("")
        if named_beside or tag == "form":
            inner.mark = len(self.marks)
            self.marks.append(outer.mark)
            if not named_beside:
                self.forms.add(inner.mark)
        if tag in ("article", "main"):
            inner.article = inner.element
            self.articles[inner.article] = inner.mark
            self.mains.update({inner.article} if tag == "main" else ())
            if tag == "main" and self.main is None and not outer.beside:
                self.main = inner.mark
        self.open.append(inner)

    def handle_endtag(self, tag: str) -> None:
        at = next((k for k in range(len(self.open) - 1, 0, -1) if self.open[k].tag == tag), None)
        if at is None:
            return
        if tag in BLOCKS:
            self.end_block()
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        inner = self.open[-1]
        block = inner.block or inner
        if inner.beside == block.beside and inner.mark == block.mark:  # else an inline part beside the text, like a script
            self.text.append(data)

    def around(self, mark: int | None) -> set[int]:
        """A mark and all those around it."""
        found = set()
        while mark:
            found.add(mark)
            mark = self.marks[mark]
        return found

    def within(self, layout: set[int]) -> list[bool]:
        """Per mark: whether it and all those around it belong to the layout."""
        inside = [True]
        for mark in range(1, len(self.marks)):
            inside.append(mark in layout and inside[self.marks[mark]])
        return inside

    def nodes(self) -> list[int]:
        """Per element: a hash of its place in the tree, equal for elements that match."""
        found = []
        for parent, label, first in zip(self.parents, self.labels, self.firsts):
            name = f"{found[parent] if found else 0}/{label}>{first if found else ''}"
            found.append(xxhash.xxh3_64_intdigest(name.encode("utf-8", "replace")) - (1 << 63))
        return found


def wrappers(page: PageBlocks) -> set[int]:
    """The marked elements that hold the page's own text, and so are part of its layout.

    These are the ones around the main element; around the longest article, if
    it is longer than the text outside of marks and that has no article; and
    around the text of a form that is longer than the text outside, or around
    the longest text if there is none outside.
    """
    around = page.around(page.main)
    inside = page.within(around)
    shown = [b for b in page.blocks if not b.beside]
    own = [b for b in shown if inside[b.mark]]
    if any(b.article and b.article not in page.mains for b in own):
        return around
    outside, articles, others = sum(len(b.text) for b in own), Counter(), Counter()
    for b in shown:
        if not inside[b.mark]:
            others[b.mark] += len(b.text)
            if b.article and page.articles[b.article] == b.mark:
                articles[b.article] += len(b.text)
    for article, size in articles.most_common(1):
        if size > outside:
            return around | page.around(page.articles[article])
    for mark, size in others.most_common(1):
        if not outside or size > outside and page.forms.issuperset(page.around(mark) - around):
            return around | page.around(mark)
    return around


def read_page(html: str | None) -> PageBlocks:
    """The text blocks of a page in order; markup that never ends is read as far as it goes."""
    page = PageBlocks()
    page.feed(html or "")
    page.close()
    page.end_block()
    if any(b.mark for b in page.blocks):
        inside = page.within(wrappers(page))
        for b in page.blocks:
            b.beside = b.beside or not inside[b.mark]
    return page


#: What is stored of a page: its text blocks that aren't marked as beside the text, and its tree.
PARSED = StructType([StructField(name, ArrayType(kind)) for name, kind in [
    ("texts", StringType()), ("slots", LongType()), ("elements", IntegerType()), ("articles", BooleanType()),
    ("nodes", LongType()), ("parents", IntegerType())]])


def parse_page(html: str | None) -> dict[str, list]:
    """A page as stored: per block its text, its slot (the text at its node), element and whether an article holds it."""
    page = read_page(html)
    nodes, shown = page.nodes(), [b for b in page.blocks if not b.beside]
    slots = [xxhash.xxh3_64_intdigest(f"{nodes[b.element]}\n{b.text}".encode("utf-8", "replace")) - (1 << 63) for b in shown]
    return {"texts": [b.text for b in shown], "slots": slots, "elements": [b.element for b in shown],
            "articles": [b.article > 0 for b in shown], "nodes": nodes, "parents": page.parents}


@F.arrow_udf(PARSED)
def parse_pages(html: pa.Array) -> pa.Array:
    return pa.array([parse_page(h) for h in html.to_pylist()], to_arrow_type(PARSED))


def learn_templates(parsed: DataFrame, share: float = 0.9, least_pages: int = 5) -> DataFrame:
    """Per ``host`` with enough pages: the ``template`` texts, by slot, that its pages repeat; often none.

    A text is part of the template when at least ``share`` of the host's pages
    have it at the same node. Pages with the same texts count once, so an
    article that was copied often doesn't turn into a template. Hosts with
    fewer than ``least_pages`` different pages have no row.
    """
    slots = F.array_sort(F.array_distinct("page.slots")).alias("slots")
    found = parsed.select("host", slots).withColumn("digest", F.xxhash64("slots")).dropDuplicates(["host", "digest"])
    sizes = found.groupBy("host").agg(F.count("*").alias("pages")).where(F.col("pages") >= least_pages)
    seen = (found.select("host", F.explode("slots").alias("slot")).groupBy("host", "slot").agg(F.count("*").alias("seen"))
            .where(F.col("seen") >= least_pages))
    constant = (seen.join(sizes, "host").where(F.col("seen") >= share * F.col("pages"))
                .groupBy("host").agg(F.collect_list("slot").alias("template")))
    return sizes.join(constant, "host", "left").select(
        "host", F.coalesce("template", F.array().cast("array<long>")).alias("template"))


def node_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per host and node: in how many pages and elements it occurs, and how much text fills its slots."""
    for batch in batches:
        totals: dict[tuple[str, int], list[int]] = {}
        for row in batch.to_pylist():
            nodes, parents, constant = row["nodes"], row["parents"], set(row["template"])
            held, depth, met = [0] * len(nodes), [0] * len(nodes), set()
            for element, slot, size in zip(row["elements"], row["slots"], row["sizes"]):
                held[element] += 0 if slot in constant else size
            for at in range(1, len(nodes)):
                depth[at] = depth[parents[at]] + 1
            for at in range(len(nodes) - 1, 0, -1):
                held[parents[at]] += held[at]
            for node, size, deep in zip(nodes, held, depth):
                if size:
                    total = totals.setdefault((row["host"], node), [deep, 0, 0, 0])
                    total[1] += node not in met
                    total[2] += 1
                    total[3] += size
                    met.add(node)
        columns = list(zip(*((*key, *total) for key, total in totals.items()))) or [()] * 6
        types = [pa.string()] + [pa.int64()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         ["host", "node", "depth", "pages", "elements", "chars"])


def learn_wrappers(parsed: DataFrame, most: float = 0.6, **options) -> DataFrame:
    """Per ``host`` with enough pages: its ``template`` texts and the node of its ``main`` element.

    The main element is the deepest one that holds at least ``most`` of the text
    in the host's slots and that pages have once, unlike paragraphs. It may be
    the whole page.
    """
    templates = working_table(learn_templates(parsed, **options), "page-templates")
    texts = (parsed.select("host", "page.slots", "page.elements", "page.nodes", "page.parents",
                           F.transform("page.texts", F.length).alias("sizes"))
             .join(templates, "host")
             .mapInArrow(node_texts, "host string, node long, depth long, pages long, elements long, chars long")
             .groupBy("host", "node", "depth").agg(*(F.sum(c).alias(c) for c in ("pages", "elements", "chars"))))
    texts = working_table(texts, "page-nodes")
    whole = texts.where("depth = 0").groupBy("host").agg(F.sum("chars").alias("whole"))
    once = F.col("elements") <= 1.05 * F.col("pages")
    main = (texts.join(whole, "host").where(once & (F.col("chars") >= most * F.col("whole")))
            .groupBy("host").agg(F.max_by("node", F.struct("depth", "chars", "node")).alias("main")))
    return templates.join(main, "host", "left")


def main_text(page: dict[str, list], template: list[int] | None = None, main: int | None = None) -> str:
    """What fills the slots of the main element of a parsed page; articles that the page marks go before other text.

    Where the page has no such element or nothing in it, the whole page counts.
    """
    constant, nodes = set(template or ()), page["nodes"]
    inside = [nodes[0] == main]
    for node, parent in zip(nodes[1:], page["parents"][1:]):
        inside.append(inside[parent] or node == main)
    blocks = [(text, inside[element], article) for text, slot, element, article in
              zip(page["texts"], page["slots"], page["elements"], page["articles"]) if slot not in constant]
    for chosen in (1, 2):
        blocks = [b for b in blocks if b[chosen]] or blocks
    return "\n".join(text for text, *_ in blocks)


@F.arrow_udf(StringType())
def fill_wrappers(page: pa.Array, template: pa.Array, main: pa.Array) -> pa.Array:
    return pa.array([main_text(*row) for row in zip(page.to_pylist(), template.to_pylist(), main.to_pylist())], pa.string())


def extract_text(pages: DataFrame, **options) -> DataFrame:
    """Replace the ``html`` of every page by its main ``text``, one line a block.

    Needs ``url`` and ``html``; all other columns are kept, but for one named
    ``text``. White space inside a block becomes one space, character references
    are decoded, nothing is cut off. Pages without main text, null and broken
    ones have the text that can be read, or an empty one. Pages with a null URL
    count as one host. Pages are parsed once; the parsed form is stored.
    """
    parsed = working_table(pages.select(F.struct(*without(pages, {"text", "html"})).alias("row"),
                                        host_of(F.col("url")).alias("host"), parse_pages("html").alias("page")), "parsed-pages")
    found = working_table(learn_wrappers(parsed, **options), "page-wrappers")
    return parsed.join(found, "host", "left").select("row.*", fill_wrappers("page", "template", "main").alias("text"))

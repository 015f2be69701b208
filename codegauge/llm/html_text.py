"""The main text of web pages, without what a site repeats around it.

Wrapper induction: the DOM trees of some pages of a host are aligned by simple
tree matching.  Blocks that align in all of them and read alike are the site's
template; what varies is content.  Navigation, adverts and other parts that vary
too are known by their elements and class names.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Generator, Iterator
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from codegauge.llm.storage import stored
from codegauge.llm.texts import text_slices

#: Pages of a host that are looked at, how many of them must differ before they are aligned, and how many are aligned.
SAMPLED_PAGES, LEAST_PAGES, ALIGNED_PAGES = 12, 3, 6
#: Templates up to this size in all are sent to every task; larger ones are joined by host.
SENT_BYTES = 32 << 20
#: The same for the ids of sampled pages.
SENT_IDS = 500_000

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li "
             "main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: Elements that an opening tag ends if they are open, up to the element that holds them.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}
NOT_TEXT = set("aside button canvas datalist dialog embed footer form head iframe menu nav noscript object script select style svg template textarea title".split())
#: Words in class, id or role that mark parts beside the article.
BESIDE = set("ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
             "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo recommended related replies "
             "respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())

MARKUP = re.compile(r"""<!--(?s:.*?)(?:-->|\Z) | <[!?][^>]*+(?:>|\Z)
    | <(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)""", re.X)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]++)(?:\s*+=\s*+(?:("[^"]*+"|'[^']*+')|([^\s"'>]++)))?""")
#: Elements whose content is not markup, and what ends them.
RAW = {tag: re.compile(f"</{tag}[^>]*+(?:>|\\Z)", re.I) for tag in ("script", "style", "textarea", "title", "iframe", "noframes", "xmp")}


class Node:
    __slots__ = ("tag", "names", "children", "holds_article")

    def __init__(self, tag: str, names: frozenset[str] = frozenset()) -> None:
        self.tag, self.names = tag, names
        self.children: list[Node | str] = []
        self.holds_article = False


class _Builder:
    """Builds a tree of any depth from any input."""

    def __init__(self) -> None:
        self.root = Node("html")
        self.open = [self.root]
        #: Where elements of each tag are in ``open``, so that none is searched for.
        self.places: dict[str, list[int]] = defaultdict(list)

    def end(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` is open inside it."""
        innermost = lambda names: max((self.places[n][-1] for n in names if self.places.get(n)), default=0)
        at = innermost(tags)
        if at and at >= innermost(within):
            while len(self.open) > at:
                self.places[self.open.pop().tag].pop()

    def start(self, tag: str, attributes: str) -> None:
        if tag in ("html", "body"):
            return
        if tag in BLOCKS:
            self.end({"p"}, {"table", "td", "th", "button"})
        if tag in ENDS:
            self.end(*ENDS[tag])
        names: set[str] = set()
        for name, quoted, value in ATTRIBUTE.findall(attributes):
            if name.lower() == "hidden":
                names.add("popup")
            for word in (quoted[1:-1] or value).lower().split() if name.lower() in ("class", "id", "role") else ():
                if not word.startswith(("has-", "no-", "with")):
                    names.update(re.split("[^a-z0-9]+", word))
        node = Node(tag, frozenset(names & BESIDE))
        self.open[-1].children.append(node)
        if tag in ("article", "main"):
            for above in reversed(self.open):
                if above.holds_article:
                    break
                above.holds_article = True
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)


def parse(html: str) -> Node:
    """A tree of elements and texts, in time that grows with the length whatever the input."""
    builder, at = _Builder(), 0
    while at < len(html):
        markup = MARKUP.search(html, at)
        upto = markup.start() if markup else len(html)
        if upto > at:
            builder.open[-1].children.append(unescape(html[at:upto]))
        if not markup:
            break
        at = markup.end()
        if not markup["tag"]:
            continue
        tag = markup["tag"].lower()
        if markup["end"]:
            builder.end({tag}, set())
            continue
        builder.start(tag, markup["attributes"])
        if tag in RAW:
            close = RAW[tag].search(html, at)
            at = close.end() if close else len(html)
            builder.end({tag}, set())
    return builder.root


def content_tree(tree: Node) -> Node:
    """The tree without parts beside the article; around an article, only what leads to it."""
    root = Node(tree.tag)
    walk = [(root, iter(tree.children), False)]
    while walk:
        out, rest, inside = walk[-1]
        for child in rest:
            if isinstance(child, str):
                out.children.append(child)
                continue
            main = child.tag in ("article", "main")
            beside = (child.tag in NOT_TEXT or child.tag == "header" and not inside or
                      bool(child.names & {"comment", "comments", "replies", "respond", "related"} if main else child.names))
            if not beside or child.tag not in ("script", "style") and not inside and not main and child.holds_article:
                out.children.append(kept := Node(child.tag))
                walk.append((kept, iter(child.children), inside or main))
                break
        else:
            walk.pop()
            articles = [c for c in out.children if isinstance(c, Node) and (c.tag in ("article", "main") or c.holds_article)]
            out.holds_article = bool(articles)
            if articles and not inside:
                out.children = list(articles)
    return root


def blocks(tree: Node) -> tuple[list[str], Node]:
    """The text of every block, in page order and with white space as one blank, and the elements that hold them as a tree."""
    found: list[str] = []
    text: list[str] = []

    def close(node: Node) -> None:
        if joined := " ".join("".join(text).split()):
            found.append(joined)
            node.children.append(joined)
        text.clear()

    root = Node(tree.tag)
    walk = [(root, iter(tree.children), True)]
    while walk:
        node, rest, is_block = walk[-1]
        for child in rest:
            if isinstance(child, str):
                text.append(child)
            elif child.tag == "br":
                text.append(" ")
            elif child.tag in BLOCKS:
                close(node)
                node.children.append(block := Node(child.tag))
                walk.append((block, iter(child.children), True))
                break
            else:
                walk.append((node, iter(child.children), False))
                break
        else:
            walk.pop()
            if is_block:
                close(node)
                if walk and not node.children:
                    walk[-1][0].children.pop()
    return found, root


def _match(a: Node, b: Node) -> Generator[Generator, tuple, tuple]:
    """Yields the matches of children that it needs; aligned texts are nested pairs, so that joining them costs nothing."""
    if a.tag != b.tag:
        return 0, None
    row: list[tuple] = [(0, None)] * (len(b.children) + 1)
    for x in a.children:
        above, row = row, [(0, None)]
        for j, y in enumerate(b.children):
            if isinstance(x, str) or isinstance(y, str):
                size, same = (2 if x == y else 1, x if x == y else None) if isinstance(x, str) and isinstance(y, str) else (0, None)
            else:
                size, same = yield _match(x, y)
            best = max(above[j + 1], row[j], key=lambda r: r[0])
            row.append((above[j][0] + size, (above[j][1], same) if same else above[j][1]) if size and above[j][0] + size > best[0] else best)
    return 1 + row[-1][0], row[-1][1]


def aligned_texts(a: Node, b: Node) -> set[str]:
    """Texts that read alike where simple tree matching aligns them: in the largest alignment that keeps order and depth."""
    calls, result = [_match(a, b)], None
    while calls:
        try:
            calls.append(calls[-1].send(result))
            result = None
        except StopIteration as done:
            calls.pop()
            result = done.value
    texts, left = set(), [result[1]]
    while left:
        part = left.pop()
        if isinstance(part, str):
            texts.add(part)
        elif part:
            left += part
    return texts


def induce_template(pages: list[str]) -> list[str]:
    """Texts of the blocks that align and read alike in all of ``pages``; none if too few pages differ in their longest block."""
    different: dict[str, Node] = {}
    for page in sorted(pages):
        found, elements = blocks(content_tree(parse(page)))
        if found:
            different.setdefault(max(found, key=len), elements)
    if len(different) < LEAST_PAGES:
        return []
    first, *others = list(different.values())[:ALIGNED_PAGES]
    constant = None
    for other in others:
        same = aligned_texts(first, other)
        constant = same if constant is None else constant & same
    return sorted(constant or ())


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of every row of ``pages`` (page_id, url, html).

    text holds the blocks of the article in page order, one a line.  Pages of a
    host share a template if enough of them differ; pages whose url is null or
    has no host are read without one.  Null, empty and broken pages give what
    text they have, at least an empty one.  Other columns are ignored.
    """
    host = F.lower(F.regexp_extract("url", r"^\s*[A-Za-z][A-Za-z0-9+.-]*://([^/?#\s]+)", 1))
    pages = pages.select("page_id", "url", "html", F.coalesce(host, F.lit("")).alias("host"))
    order = Window.partitionBy("host").orderBy(F.xxhash64("page_id"), "page_id")
    chosen = pages.where("host != '' and page_id is not null").select("host", "page_id").withColumn("nth", F.row_number().over(order)).where(
        F.col("nth") <= SAMPLED_PAGES).select("host", "page_id")
    chosen = stored(chosen)
    chosen = F.broadcast(chosen) if chosen.count() <= SENT_IDS else chosen
    sampled = pages.join(chosen, ["host", "page_id"]).where("html is not null").groupBy("host").agg(F.collect_list("html").alias("pages"))

    @F.pandas_udf("array<string>")
    def induced(samples: pd.Series) -> pd.Series:
        return samples.map(lambda pages: induce_template(list(pages)[:SAMPLED_PAGES]))

    templates = stored(sampled.select("host", induced("pages").alias("template")).where("size(template) > 0"))
    size = templates.agg(F.sum(F.octet_length(F.concat_ws("", "template")) + F.octet_length("host"))).first()[0] or 0
    known = pages.join(F.broadcast(templates) if size <= SENT_BYTES else templates, "host", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "html"):
                texts = []
                for html, template in zip(part["html"].to_pylist(), part["template"].to_pylist()):
                    constant = set(template or ())
                    texts.append("\n".join(t for t in blocks(content_tree(parse(html or "")))[0] if t not in constant))
                yield pa.RecordBatch.from_arrays([part["page_id"].cast(pa.int64()), part["url"], pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return known.select("page_id", "url", "html", "template").mapInArrow(run, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page, with its length in characters."""
    found = extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))

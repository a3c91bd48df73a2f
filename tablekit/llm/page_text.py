"""Main text of web pages by wrapper induction.

Pages of one host come from the same templates. They are dealt to runs, and
each run is aligned with its first page by simple tree matching (Yang 1991).
Text that stands at the same place of nearly all different pages belongs to the
template, and what varies is content. A page that marks its articles as such
is taken at its word: they are its content, whole.
Elements that HTML or their names declare to be menus, notices, adverts and
the like are no content wherever they stand: their text may vary as well.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm.common import read_documents, small, staged
from tablekit.session import ship_package

#: Different pages aligned with one another, on average. Only a host with at
#: least twice as many has several runs, so none of them gets too few.
RUN_PAGES = 32
#: Rows returned at a time.
BATCH_ROWS = 256
#: Text is part of the template if at least this many aligned pages, and this share of them, have it at one place.
TEMPLATE_PAGES = 4
TEMPLATE_SHARE = 0.8

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)", re.S)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = set("script style title textarea iframe noframes xmp".split())
IN_HEAD = set("head meta link base title style script noscript template".split())
#: Elements that start a new block of text.
BLOCKS = set(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html legend li main menu nav ol p pre section summary table tbody tfoot thead tr ul".split())
#: Elements that hold an article.
ARTICLES = set("article main".split())
#: Elements whose text is read as one: what stands inside is part of it, whatever its name.
SENTENCES = set("p h1 h2 h3 h4 h5 h6".split())
#: Elements nested deeper are not aligned; their text counts as content.
DEEPEST = 200
#: Elements that end the search for an open paragraph.
CONTAINERS = set("article body div main section table tbody td tr html center".split())
#: Opening one of these ends an open one of its kind.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SIBLING_SCOPE = set("ul ol menu dl table select".split())
#: Elements that never hold main text, by tag, and by a word of their class, id or role.
NO_CONTENT = set("head nav footer header aside form button select noscript template svg canvas object dialog menu".split())
NO_CONTENT_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "disqus footer form header login masthead menu modal nav navbar navigation newsletter notice notices popup promo related replies "
    "reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
KEPT_ANYWAY = set("html body article main h1 h2 h3 h4 h5 h6".split())


class Node:
    __slots__ = ("label", "tag", "parts", "depth", "shape", "size")

    def __init__(self, tag: str, label: str, depth: int = 0):
        self.tag, self.label, self.depth, self.parts = tag, label, depth, []  # parts: nodes and texts, in page order


def _no_content(tag: str, attributes: str, stack: list[Node]) -> tuple[bool, str]:
    """Whether an element opened inside those of ``stack`` never holds main text, and its label."""
    label = tag
    if attributes and (found := _NAMES.findall(attributes)):
        names = " ".join(a or b or c for _, a, b, c in found).lower()
        label = f"{tag}.{names}"
        if tag not in KEPT_ANYWAY and not NO_CONTENT_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", names)):
            block = next((x.tag for x in reversed(stack) if x.tag in BLOCKS), "")
            if tag in BLOCKS or block not in SENTENCES:
                return True, label
    if tag == "header" and any(x.tag == "article" for x in stack):
        return False, label  # it holds the article's title
    return tag in NO_CONTENT, label


def parse(page: str) -> Node:
    """The page's tree without what never holds main text. Follows the rules
    for omitted end tags; a page may be cut off anywhere."""
    root = Node("html", "html")
    stack, hidden = [root], 0  # hidden: depth of the outermost element without content
    at, end = 0, len(page)
    while at < end:
        m = _TAG.search(page, at)
        upto = m.start() if m else end
        if upto > at and not hidden:
            stack[-1].parts.append(page[at:upto])
        if not m:
            break
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if m[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if tag == "p" and stack[i].tag in CONTAINERS:
                    stack[-1].parts.append(Node("p", "p"))  # an end tag alone is an empty paragraph
                    break
        elif tag in ("html", "body") and len(stack) > 1 and stack[1].tag == "body":
            continue
        else:
            if tag not in IN_HEAD and len(stack) > 1 and stack[1].tag == "head":
                del stack[1:]
            if tag == "html":
                continue
            closes = ("p",) if tag in BLOCKS else ()
            for kinds, scope in ((closes, CONTAINERS | SIBLING_SCOPE), (SIBLINGS.get(tag, ()), SIBLING_SCOPE)):
                for i in range(len(stack) - 1, 0, -1) if kinds else ():
                    if stack[i].tag in kinds:
                        del stack[i:]
                        break
                    if stack[i].tag in scope:
                        break
            if hidden and len(stack) <= hidden:
                hidden = 0
            drop, label = _no_content(tag, m[3], stack)
            if tag in RAW:
                close = re.compile(f"</{tag}", re.I).search(page, at)
                at = close.start() if close else end
            node = Node(tag, label, len(stack))
            if not hidden and not (drop or tag in RAW):
                stack[-1].parts.append(node)
            if tag not in VOID:
                stack.append(node)
                if not hidden and (drop or tag in RAW):
                    hidden = len(stack) - 1
        if hidden and len(stack) <= hidden:
            hidden = 0
    return root


def _nodes(node: Node) -> list[Node]:
    return [x for x in node.parts if isinstance(x, Node)]


def _tree(root: Node) -> Iterator[Node]:
    """A node and all below it, in page order."""
    waiting = [root]
    while waiting:
        node = waiting.pop()
        yield node
        waiting.extend(reversed(_nodes(node)))


def measure(root: Node) -> None:
    """Give every node its ``shape``, equal for subtrees with equal elements, and ``size``."""
    for node in reversed(list(_tree(root))):  # what is below a node comes first
        node.shape = hash((node.label, *(x.shape if isinstance(x, Node) else 0 for x in node.parts)))
        node.size = 1 + sum(x.size for x in _nodes(node))


def _score(a: Node, b: Node, known: dict) -> int:
    """Nodes in the largest matching of two trees that keeps parents and order."""
    if a.label != b.label:
        return 0
    if a.shape == b.shape:
        return a.size
    if max(a.depth, b.depth) > DEEPEST:
        return 1
    key = (a.shape, b.shape)
    if key not in known:
        same, xs, ys = _unlike(_nodes(a), _nodes(b))
        known[key] = 1 + sum(x.size for x, _ in same) + _table(xs, ys, known)[-1][-1]
    return known[key]


def _unlike(xs: list[Node], ys: list[Node]) -> tuple[list[tuple[Node, Node]], list[Node], list[Node]]:
    """Pairs of equal shape at both ends of two rows of nodes, which belong to
    a largest matching, and the nodes between."""
    n, head, tail = min(len(xs), len(ys)), 0, 0
    while head < n and xs[head].shape == ys[head].shape:
        head += 1
    while tail < n - head and xs[-1 - tail].shape == ys[-1 - tail].shape:
        tail += 1
    a, b = len(xs) - tail, len(ys) - tail
    return [*zip(xs[:head], ys[:head]), *zip(xs[a:], ys[b:])], xs[head:a], ys[head:b]


def _table(xs: list[Node], ys: list[Node], known: dict) -> list[list[int]]:
    rows = [[0] * (len(ys) + 1)]
    for x in xs:
        above, row = rows[-1], [0]
        for j, y in enumerate(ys):
            row.append(max(row[j], above[j + 1], above[j] + _score(x, y, known)))
        rows.append(row)
    return rows


def align(a: Node, b: Node, known: dict) -> Iterator[tuple[Node, Node]]:
    """The node pairs of a largest matching of two trees with equal roots."""
    waiting = [(a, b)]
    while waiting:
        a, b = waiting.pop()
        yield a, b
        if max(a.depth, b.depth) > DEEPEST:
            continue
        same, xs, ys = _unlike(_nodes(a), _nodes(b))
        waiting.extend(same)
        rows = _table(xs, ys, known)
        i, j = len(xs), len(ys)
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                waiting.append((xs[i], ys[j]))


def _texts(node: Node) -> list[str]:
    return [x for x in node.parts if isinstance(x, str) and not x.isspace()]


def _articles(page: Node) -> list[Node]:
    """The outermost articles of a page."""
    found, waiting = [], [page]
    while waiting:
        node = waiting.pop()
        if node.tag in ARTICLES:
            found.append(node)
        else:
            waiting.extend(reversed(_nodes(node)))
    return found


def _text(nodes: list[Node], fixed: set[tuple[int, str]]) -> str:
    """The text of some elements without what is ``fixed``, a line for each block."""
    blocks: list[list[str]] = [[]]
    waiting: list = [x for node in reversed(nodes) for x in (None, node)]  # None: a block ends
    while waiting:
        node = waiting.pop()
        if node is None:
            blocks.append([])
        elif isinstance(node, str):
            blocks[-1].append(node)
        else:
            if node.tag in BLOCKS:
                blocks.append([])
                waiting.append(None)
            elif node.tag in ("br", "td", "th"):
                blocks[-1].append(" ")
            waiting.extend(x for x in reversed(node.parts) if isinstance(x, Node) or (id(node), x) not in fixed)
    lines = (" ".join(html.unescape("".join(b)).split()) for b in blocks if b)
    return "\n".join(x for x in lines if x)


def main_texts(pages: list[str]) -> list[str]:
    """The main text of pages of one host.

    Those with articles are done. The others are aligned with the first of them.
    Pages with the same text are copies: one of them is aligned for all, so
    that a text doesn't pass for a template because it is stored often.
    """
    parsed = [parse(p) for p in pages]
    articles = [_text(_articles(tree), set()) for tree in parsed]
    whole = [found or _text([tree], set()) for found, tree in zip(articles, parsed)]
    different = {text: tree for text, found, tree in zip(whole, articles, parsed) if not found}
    trees = list(different.values())
    fixed: set[tuple[int, str]] = set()  # texts of the template, by the node that holds them
    if len(trees) >= TEMPLATE_PAGES:
        for tree in trees:
            measure(tree)
        known: dict = {}
        stands = Counter()
        matched = []
        for tree in trees:
            for ours, theirs in align(trees[0], tree, known):
                for text in set(_texts(theirs)).intersection(_texts(ours)):
                    stands[id(ours), text] += 1
                    matched.append((id(ours), id(theirs), text))
        least = max(TEMPLATE_PAGES, TEMPLATE_SHARE * len(trees))
        fixed = {(theirs, text) for ours, theirs, text in matched if stands[ours, text] >= least}
    varying = {text: _text([tree], fixed) for text, tree in different.items()}
    return [found or varying[text] for found, text in zip(articles, whole)]


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of web pages.

    Takes ``page_id, url, html`` and returns ``page_id, url, text, n_chars`` for
    every row. Character references are decoded, white space within a block
    becomes one space, and blocks are joined by a line feed. A null or empty
    page has an empty text. Pages without a host in their ``url`` are aligned
    with each other. A large host has many runs, in several tasks, so it is
    no burden; equal pages are in one run and count once. A page alone at its host is taken by its own structure.
    """
    ship_package(pages.sparkSession)
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.-]*://([^/?#]*)", 1), F.lit(""))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, different, at = [], {}, None  # rows: id, url, number of the page

        def flushed() -> Iterator[pa.RecordBatch]:
            texts = main_texts(list(different))
            for i in range(0, len(rows), BATCH_ROWS):
                ids, urls, numbers = zip(*rows[i : i + BATCH_ROWS])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array([texts[n] for n in numbers], pa.string()),
                     pa.array([len(texts[n]) for n in numbers], pa.int64())], ["page_id", "url", "text", "n_chars"])

        for batch in batches:
            for h, run, page_id, url, page in zip(*(batch.column(c) for c in ("host", "run", "page_id", "url", "html"))):
                key = h.as_py(), run.as_py()
                if rows and key != at:
                    yield from flushed()
                    rows, different = [], {}
                at = key
                rows.append((page_id.as_py(), url.as_py(), different.setdefault(page.as_py() or "", len(different))))
        if rows:
            yield from flushed()

    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"),
        host.alias("host"), F.xxhash64(F.col("html").cast("string")).alias("mark"))
    large = staged(
        rows.select("host", "mark").distinct().groupBy("host").count().where(F.col("count") >= 2 * RUN_PAGES)
        .select("host", F.floor(F.col("count") / RUN_PAGES).alias("runs")), "large-hosts")
    return (
        rows.join(small(large), "host", "left").withColumn("run", F.pmod("mark", F.coalesce("runs", F.lit(1))))
        .select("page_id", "url", "html", "host", "run", "mark")
        .repartition("host", "run").sortWithinPartitions("host", "run", "mark")
        .mapInArrow(emit, "page_id long, url string, text string, n_chars long")
    )


def page_text_report(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(read_documents(spark, root, "pages"))

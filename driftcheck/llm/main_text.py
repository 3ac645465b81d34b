"""The main text of web pages, by wrappers induced from the pages of each host.

Pages of one host come from the same template.  Every page's tree of block
elements is condensed to slots: neighbours of one kind, such as the paragraphs
of an article, are one slot.  Each page is aligned with one typical page of its
host by simple tree matching, which pairs the slots of two trees in order so
that most nodes match.  Over all pages this tells for every slot which texts
are constant and how much of it is links: those belong to the template.  The
varying slots are the content, without those that their element or class names
mark as standing beside the article (menus, adverts, comments and the like):
such places can vary from page to page as well.

Pages without a host and hosts with few pages have no wrapper: only links and
names decide there.  A null or empty page has an empty text.  Repeated pages
are judged one by one, but where most pages of a host are copies of one
article, its text is no template.  Pages of any length are read whole.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftcheck.llm.host_trust import host_and_path
from driftcheck.llm.html_dom import Block, Element, read
from driftcheck.llm.rows import ROW, over_texts, ship_by_value, stored

ship_by_value(__name__)

# Fewer pages do not show what is constant.
PAGES = 5
# Share of a host's pages that have a constant text, and of a slot's characters that make it a list of links.
CONSTANT, LINKS = 0.8, 0.5
# Kinds of neighbours up to which their order counts in the alignment.
KINDS = 40
# Hosts whose wrappers a task keeps ready.
HOSTS_KEPT = 50


class Slot:
    """Neighbouring elements of one label as one node: ``texts`` are block numbers, ``chars`` and ``linked`` sum them up."""

    __slots__ = ("label", "texts", "children", "number")

    def __init__(self, label: str, texts: list, children: list[Slot]):
        self.label, self.texts, self.children, self.number = label, texts, children, -1

    def walk(self) -> Iterator[Slot]:
        todo = [self]
        while todo:
            slot = todo.pop()
            yield slot
            todo += reversed(slot.children)


def condense(label: str, members: list[Element]) -> Slot:
    """One slot for elements of one label; their children become slots in turn.

    With very many kinds of children, those of one label and then those of one
    element share a slot wherever they stand, so a slot has few children.
    """
    children = [c for m in members for c in m.children]
    runs: list[tuple[str, list[Element]]] = []
    for child in children:
        if not runs or runs[-1][0] != child.label:
            runs.append((child.label, []))
        runs[-1][1].append(child)
    for name in ("label", "tag"):
        if len(runs) > KINDS:
            kinds = defaultdict(list)
            for child in children:
                kinds[getattr(child, name)].append(child)
            runs = list(kinds.items())
    return Slot(label, [t for m in members for t in m.texts], [condense(*run) for run in runs])


def matched(a: Slot, b: Slot) -> list[tuple[Slot, Slot]]:
    """The pairs of slots in the best alignment of two trees with equal roots, by simple tree matching.

    Children are paired in order, so that the subtrees paired have the most nodes in common.
    """
    if a.label != b.label:
        return []
    best: list[list] = [[()] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    size = [[0] * (len(b.children) + 1) for _ in range(len(a.children) + 1)]
    for i, x in enumerate(a.children, 1):
        for j, y in enumerate(b.children, 1):
            pairs = matched(x, y) if x.label == y.label else []
            with_both = size[i - 1][j - 1] + len(pairs)
            if pairs and with_both > max(size[i - 1][j], size[i][j - 1]):
                size[i][j], best[i][j] = with_both, (i - 1, j - 1, pairs)
            elif size[i - 1][j] >= size[i][j - 1]:
                size[i][j], best[i][j] = size[i - 1][j], (i - 1, j, [])
            else:
                size[i][j], best[i][j] = size[i][j - 1], (i, j - 1, [])
    found, i, j = [(a, b)], len(a.children), len(b.children)
    while i and j:
        i, j, pairs = best[i][j]
        found += pairs
    return found


def tree_of(root: Element, blocks: list[Block]) -> str:
    """A page's slots as JSON: label, children and texts, each text with its characters, those in links, and 1 if beside."""

    def plain(slot: Slot) -> list:
        texts = [[blocks[t].text, len(blocks[t].text), blocks[t].linked, int(blocks[t].beside)] for t in slot.texts]
        for text in texts:
            text[0] = digest(text[0])
        return [slot.label, [plain(c) for c in slot.children], texts]

    return json.dumps(plain(condense("", [root])), separators=(",", ":"))


def digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "surrogatepass"), digest_size=9).hexdigest()


def slots_of(tree: str) -> Slot:
    """The slots that tree_of has written, numbered in page order."""

    def build(node: list) -> Slot:
        return Slot(node[0], node[2], [build(c) for c in node[1]])

    root = build(json.loads(tree))
    for number, slot in enumerate(root.walk()):
        slot.number = number
    return root


def page_trees(pages: DataFrame) -> DataFrame:
    """By page with a host: host, tree and shape, which is equal for pages with the same kinds of slots."""

    def work(texts: list) -> dict:
        trees, shapes = [], []
        for html in texts:
            root, blocks = read(html or "")
            trees.append(tree_of(root, blocks))
            shapes.append(digest(" ".join(sorted({s.label for s in condense("", [root]).walk()}))))
        return {"tree": trees, "shape": shapes}

    made = over_texts(pages, "html", ["host"], work, [("tree", T.StringType()), ("shape", T.StringType())])
    return made.select("row.host", "tree", "shape")


def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """By host, slot of its typical page and text there: pages that have it, and the slot's characters and links."""
    known: dict = {}
    for batch in batches:
        sums: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
        for host, tree, typical in zip(*(batch.column(c).to_pylist() for c in ("host", "tree", "typical"))):
            for own, slot in matched(slots_of(tree), remembered(known, slots_of, typical)):
                total = sums[host, slot.number, ""]
                total[0] += 1
                total[1] += sum(t[1] for t in own.texts)
                total[2] += sum(t[2] for t in own.texts)
                here = {t[0] for t in own.texts}
                for text in {t[0] for t in slot.texts} & here:
                    sums[host, slot.number, text][0] += 1
        keys, values = list(sums), list(sums.values())
        yield pa.RecordBatch.from_pydict(
            {
                "host": pa.array([k[0] for k in keys], pa.string()),
                "slot": pa.array([k[1] for k in keys], pa.int32()),
                "text": pa.array([k[2] for k in keys], pa.string()),
                **{name: pa.array([v[i] for v in values], pa.int64()) for i, name in enumerate(("pages", "chars", "linked"))},
            }
        )


def wrappers(pages: DataFrame) -> DataFrame:
    """By host with enough pages: ``typical``, the tree that its pages align with, and ``found``, what is known of its slots.

    The typical page is the shortest one of the most common shape.
    """
    hosts = pages.where("host <> ''").groupBy("host").agg(F.count("*").alias("of_host")).where(F.col("of_host") >= PAGES)
    hosts = stored(hosts, "hosts")
    trees = stored(page_trees(pages.join(hosts, "host", "left_semi")), "page-trees")
    shapes = trees.groupBy("host", "shape").agg(F.count("*").alias("n"), F.min(F.struct(F.length("tree"), "tree")).alias("first"))
    typical = shapes.groupBy("host").agg(F.max_by("first.tree", F.struct("n", "shape")).alias("typical"))
    typical = stored(typical, "typical-pages")
    fields = "host string, slot int, text string, pages long, chars long, linked long"
    counts = trees.join(typical, "host").select("host", "tree", "typical").mapInArrow(count_matches, fields)
    sums = counts.groupBy("host", "slot", "text").agg(*[F.sum(c).alias(c) for c in ("pages", "chars", "linked")])
    kept = sums.join(hosts, "host").where((F.col("text") == "") | (F.col("pages") >= CONSTANT * F.col("of_host")))
    found = kept.groupBy("host").agg(F.collect_list(F.struct("slot", "text", "chars", "linked")).alias("found"))
    return stored(typical.join(found, "host").select("host", "typical", F.to_json("found").alias("found")), "wrappers")


def remembered(known: dict, make: Callable, *key: Hashable) -> object:
    """``make(*key)``, kept in ``known`` for the hosts met last."""
    if key not in known:
        if len(known) >= HOSTS_KEPT:
            known.clear()
        known[key] = make(*key)
    return known[key]


def template_of(typical: str, found: str) -> tuple[Slot, set[int], dict[int, set[str]]]:
    """The typical page's slots, the numbers of those that are lists of links, and the constant texts by slot.

    Where constants make up half of what stands in the article's place, the
    host's pages are copies of each other and those texts are no template.
    """
    links, constant = set(), defaultdict(set)
    for row in json.loads(found):
        if row["text"]:
            constant[row["slot"]].add(row["text"])
        elif row["linked"] > LINKS * row["chars"]:
            links.add(row["slot"])
    root = slots_of(typical)
    inside = [(t[1], t[0] in constant[s.number]) for s in root.walk() for t in s.texts if not t[3]]
    if 2 * sum(n for n, fixed in inside if fixed) >= sum(n for n, _ in inside):
        constant.clear()
    return root, links, constant


def content(html: str | None, template: tuple | None = None) -> str:
    """The main text of a page, one line per block, with its host's template if there is one.

    Headings stay even if they are links, as titles often are.
    """
    root, blocks = read(html or "")
    own = condense("", [root])
    typical, links, constant = template or (None, set(), {})
    pairs = {id(slot): other.number for slot, other in matched(own, typical)} if typical else {}
    kept = set()
    for slot in own.walk():
        other = pairs.get(id(slot))
        if other is None:
            is_list = sum(blocks[t].linked for t in slot.texts) > LINKS * sum(len(blocks[t].text) for t in slot.texts)
        else:
            is_list = other in links
        fixed = constant.get(other, ())
        kept |= {t for t in slot.texts if (blocks[t].heading or not is_list) and not (fixed and digest(blocks[t].text) in fixed)}
    return "\n".join(b.text for i, b in enumerate(blocks) if i in kept and not b.beside)


def extract(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """By page: ``row`` (all columns) and ``text``."""
    packed = pages.select(F.struct(*[F.col(f"`{c}`") for c in pages.columns]).alias(ROW))
    packed = packed.select(ROW, F.col(f"{ROW}.`{url}`").alias("url"), F.col(f"{ROW}.`{html}`").alias("html"))
    hosted = packed.select(ROW, "html", F.coalesce(host_and_path(F.col("url"))[0], F.lit("")).alias("host"))
    joined = hosted.join(wrappers(hosted.select("host", "html")), "host", "left").select(ROW, "html", "typical", "found")
    made = T.StructType([joined.schema[ROW], T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates: dict = {}
        for batch in batches:
            texts = [
                content(page, typical and remembered(templates, template_of, typical, found))
                for page, typical, found in zip(*(batch.column(c).to_pylist() for c in ("html", "typical", "found")))
            ]
            yield pa.RecordBatch.from_arrays([batch.column(ROW), pa.array(texts, pa.string())], names=[ROW, "text"])

    return joined.mapInArrow(run, made)

"""A hash tree over a dataset, with a short proof for every row.

Rows are leaves; groups of rows (such as languages) have a tree each, whose
roots are the leaves of one more tree.  Every FANOUT consecutive nodes have one
parent.  Trees are gone through by time-forward processing: each node has a
label that sorts after its children's, Spark's external sort brings the rows of
a block of leaves into the order of labels, and a priority queue ordered by
label carries the digests from children to parents.  A second sweep in reversed
order carries to every node the siblings on its way to the root.

Because labels follow the leaves, the queue holds at most one open run per
level.  A sweep covers blocks of FANOUT ** LEVELS leaves, so one large group is
many tasks; the tops of all blocks are the leaves of the next sweep.

Nulls are part of a leaf and sort first.  Repeated rows are leaves of their own,
next to each other.  Long texts count whole.  An empty table has no root and no
proofs.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from driftcheck.llm.rows import ROW, ship_by_value, stored
from driftcheck.operators.ordering import global_rank

ship_by_value(__name__)

FANOUT_BITS = 3
FANOUT = 1 << FANOUT_BITS
# Levels that one sweep builds: 32,768 leaves to a block.
LEVELS = 5
HEX = 64

NODES = T.StructType(
    [
        T.StructField("tree", T.LongType()),
        T.StructField("size", T.LongType()),
        T.StructField("place", T.LongType()),
        T.StructField("last", T.LongType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("children", T.StringType()),
        T.StructField("digest", T.StringType()),
        T.StructField("top", T.BooleanType()),
    ]
)


def digest_of(*fields: Column) -> Column:
    """SHA-256 of columns, each as its length in bytes, ":" and its text, or "-" for null."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def levels_above(size: int) -> int:
    """Levels that a sweep adds above ``size`` nodes of a tree."""
    return min(LEVELS, -(-(size - 1).bit_length() // FANOUT_BITS))


def last_leaf(index: int, level: int) -> int:
    """The last place below a node; with the level it is the node's label."""
    return ((index + 1) << FANOUT_BITS * level) - 1


def send_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All inner nodes above rows (tree, size, position, digest) that come in order; the highest are marked ``top``."""
    schema = to_arrow_schema(NODES)
    queue: list[tuple] = []
    made: list[tuple] = []

    def forward(tree: int, size: int, index: int, level: int, children: str | None, digest: str) -> None:
        top = level == levels_above(size)
        if top or children is not None:
            made.append((tree, -(-size // FANOUT**level), index, last_leaf(index, level), level, children, digest, top))
        if not top:
            parent = index >> FANOUT_BITS
            heapq.heappush(queue, (tree, last_leaf(parent, level + 1), level + 1, index, size, digest))

    def receive(before: tuple) -> None:
        while queue and queue[0][:2] < before:
            tree, last, level, _, size, _ = queue[0]
            children = ""
            while queue and queue[0][:3] == (tree, last, level):
                children += heapq.heappop(queue)[-1]
            forward(tree, size, last >> FANOUT_BITS * level, level, children, hashlib.sha256(children.encode()).hexdigest())

    def batch() -> pa.RecordBatch:
        columns = zip(*made) if made else [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for part in batches:
        for tree, size, position, digest in zip(*(part.column(c).to_pylist() for c in ("tree", "size", "position", "digest"))):
            receive((tree, position))
            forward(tree, size, position, 0, None, digest)
        yield batch()
        made.clear()
    receive((float("inf"),))
    yield batch()


def send_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The proof of every leaf among rows that come in reversed order of labels: nodes, leaves and the proofs of tops."""
    queue: list[tuple] = []
    for part in batches:
        proofs, is_leaf = [], []
        for tree, last, level, children, proof in zip(
            *(part.column(c).to_pylist() for c in ("tree", "last", "level", "children", "proof"))
        ):
            is_leaf.append(proof is None and children is None)
            if proof is not None:
                heapq.heappush(queue, (-tree, -last, -level, proof))
                continue
            *label, above = heapq.heappop(queue)
            if label != [-tree, -last, -level]:
                raise ValueError("nodes and proofs do not belong to the same tree")
            if children is None:
                proofs.append(above)
                continue
            first = (last >> FANOUT_BITS * level) << FANOUT_BITS
            for i in range(0, len(children), HEX):
                own = f"{children[:i]}:{children[i + HEX:]}"
                place = last_leaf(first + i // HEX, level - 1)
                heapq.heappush(queue, (-tree, -place, 1 - level, f"{own},{above}" if above else own))
        leaves = part.filter(pa.array(is_leaf, pa.bool_()))
        yield pa.RecordBatch.from_arrays([leaves.column("tree"), leaves.column("last"), leaves.column(ROW), pa.array(proofs, pa.string())], names=["tree", "position", ROW, "proof"])


def in_blocks(rows: DataFrame, place: str, *order: Column) -> DataFrame:
    """``rows`` with every block of leaves in one task, in the given order."""
    block = F.shiftright(place, FANOUT_BITS * LEVELS)
    return rows.repartition("tree", block).sortWithinPartitions(*order)


@dataclass
class Forest:
    """Trees over leaves (tree, size, position, digest, row): the nodes of each sweep, and the roots (tree, digest)."""

    leaves: DataFrame
    sweeps: list[tuple[DataFrame, DataFrame]]
    roots: DataFrame


def grow(leaves: DataFrame) -> Forest:
    """Build the trees from their leaves, sweep by sweep until every tree is one node."""
    below, sweeps = leaves, []
    while True:
        ordered = in_blocks(below.select("tree", "size", "position", "digest"), "position", F.col("tree"), F.col("position"))
        nodes = stored(ordered.mapInArrow(send_up, NODES), "tree-nodes")
        sweeps.append((below, nodes))
        tops = nodes.where("top").select("tree", "size", F.col("place").alias("position"), "digest")
        if (tops.agg(F.max("size")).head()[0] or 0) <= 1:
            return Forest(leaves, sweeps, tops.select("tree", "digest"))
        below = tops.withColumn(ROW, F.lit(None).cast(leaves.schema[ROW].dataType))


def prove(forest: Forest, above: DataFrame) -> DataFrame:
    """By leaf: ``row`` and ``proof``, its siblings up to the root, followed by what ``above`` (tree, proof) has for the tree."""
    known = above.select("tree", F.lit(0).cast("long").alias("position"), "proof")
    for below, nodes in reversed(forest.sweeps):
        empty = F.lit(None).cast(below.schema[ROW].dataType).alias(ROW)
        no_text = F.lit(None).cast("string")
        tops = nodes.where("top").select("tree", "last", "level", F.col("place").alias("position"))
        given = known.join(tops, ["tree", "position"]).select("tree", "last", "level", no_text.alias("children"), "proof", empty)
        inner = nodes.where("children is not null").select("tree", "last", "level", "children", no_text.alias("proof"), empty)
        ends = below.select("tree", F.col("position").alias("last"), F.lit(0).alias("level"), no_text.alias("children"), no_text.alias("proof"), ROW)
        order = [F.desc("tree"), F.desc("last"), F.desc("level"), F.desc_nulls_last("proof")]
        made = T.StructType([T.StructField("tree", T.LongType()), T.StructField("position", T.LongType()), below.schema[ROW], T.StructField("proof", T.StringType())])
        known = in_blocks(given.unionByName(inner).unionByName(ends), "last", *order).mapInArrow(send_down, made)
    return known.select("tree", ROW, "proof")


def numbered(rows: DataFrame, group: str | None, order: list[Column]) -> DataFrame:
    """``rows`` as leaves: the tree (one per value of ``group``), its size and each row's position in it."""
    ranked = stored(global_rank(rows, order, "place"), "ranked-leaves")
    by = [F.col(group).alias("of")] if group else [F.lit(0).alias("of")]
    trees = ranked.groupBy(*by).agg(F.min("place").alias("tree"), F.count("*").alias("size"))
    own = F.col(group) if group else F.lit(0)
    return ranked.join(trees, own.eqNullSafe(F.col("of"))).withColumn("position", F.col("place") - F.col("tree")).drop("place", "of")


def manifest(rows: DataFrame, group: str, order: list[str], digest: str = "leaf") -> DataFrame:
    """By row: ``row`` (all columns), ``subroot`` of its group, ``root`` of all and ``proof``.

    ``rows`` has the column ``digest`` (see digest_of).  Groups and rows are in
    ascending order, nulls first.  A proof lists the levels from the row to the
    root, separated by commas, each as the digests left of the row's own
    branch, ":" and those right of it; see fold.
    """
    keys = [F.asc_nulls_first(c) for c in dict.fromkeys([group, *order, *rows.columns])]
    leaves = numbered(rows, group, keys).select("tree", "size", "position", F.col(digest).alias("digest"), F.struct(*rows.columns).alias(ROW))
    groups = grow(stored(leaves, "leaves"))
    # Trees are numbered by their first row, so their order is that of the groups.
    tops = numbered(groups.roots.withColumnRenamed("tree", "of_group"), None, [F.col("of_group")])
    whole = grow(stored(tops.select("tree", "size", "position", "digest", F.struct("of_group", F.col("digest").alias("subroot")).alias(ROW)), "subroots"))
    paths = prove(whole, whole.roots.select("tree", F.lit("").alias("proof")))
    root = whole.roots.select(F.col("tree").alias("one"), F.col("digest").alias("root"))
    known = stored(paths.join(root, F.col("tree") == F.col("one")).select(f"{ROW}.*", "root", "proof"), "subroot-proofs")
    proved = prove(groups, known.select(F.col("of_group").alias("tree"), "proof"))
    return proved.join(known.drop("proof"), F.col("tree") == F.col("of_group")).select(ROW, "subroot", "root", "proof")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    steps = F.filter(F.split(proof, ","), lambda s: s != "")
    return F.aggregate(
        steps, leaf, lambda own, s: F.sha2(F.concat(F.substring_index(s, ":", 1), own, F.substring_index(s, ":", -1)).cast("binary"), 256)
    )

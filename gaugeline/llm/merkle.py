"""Hash trees over the rows of a table, with a proof for every row.

Each row is a leaf. The leaves of one group, in the order of their keys, are
hashed eight by eight until one node remains, and these nodes, in the order of
their groups, are hashed in the same way up to the root. Whoever keeps the root
can check a single row with its siblings alone.

The leaves are held in aligned blocks. A block keeps each of its levels as one
string of hexadecimal digests. Parents are hashes of substrings of fixed width,
and a node's siblings are the substrings on its two sides. The top nodes of the
blocks are the leaves of the next round, until a block holds a whole tree.

Null groups come first and form a tree of their own, and so does the empty
name. Null keys come before others. Rows with the same key are ordered by their
digests, so repeated rows are leaves each and their order doesn't matter. A
table without rows gives none.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.text import stored

FANOUT = 8
DIGEST = 64
LEVELS = 3
# Nodes in a block: it holds this many levels below its top.
BLOCK = FANOUT**LEVELS

_STEPS = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Hexadecimal SHA-256 of the parts, one after another."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field(value: Column) -> Column:
    """A value with its length in bytes, so that no two rows read alike; null is ``-``."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf has according to its proof."""
    return F.aggregate(proof, leaf, lambda node, s: digest(s["before"], node, s["after"]))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one string, from the leaf's run to the root's."""
    return F.array_join(F.transform(proof, lambda s: F.concat(s["before"], s["after"])), "")


def _numbered(nodes: DataFrame, order: list[str], label: str) -> DataFrame:
    """Adds ``position`` within the tree, from 0, and ``size``, the tree's number of nodes.

    Rows are sorted over all partitions; only counts for each partition and tree are summed.
    """
    ranged = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                    .withColumn("slice", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()), label)
    slices = ranged.groupBy("tree", "slice").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("tree").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select("tree", "slice", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("rows").over(Window.partitionBy("tree")).alias("size"))
    return ranged.join(slices, ["tree", "slice"]).withColumn("position", F.col("at") + F.col("shift")).drop("slice", "at", "shift")


def _parents(level: Column) -> Column:
    """The level above: a hash of every eight digests."""
    width = FANOUT * DIGEST
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / width).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: digest(F.substring(level, i * width + 1, F.lit(width)))), "")


def _height(size: Column) -> Column:
    """Levels above a block's nodes: up to the top, or to the last node of a small tree."""
    return reduce(Column.__add__, [(size > FANOUT**k).cast("int") for k in range(LEVELS)])


def _blocks(nodes: DataFrame, label: str) -> DataFrame:
    """``tree, size, block, nodes, levels, top`` for each run of ``BLOCK`` nodes."""
    held = [c for c in nodes.columns if c not in ("tree", "size")]
    blocks = (nodes.groupBy("tree", "size", F.floor(F.col("position") / BLOCK).alias("block"))
              .agg(F.array_sort(F.collect_list(F.struct("position", *[c for c in held if c != "position"]))).alias("nodes"))
              .withColumn("level0", F.array_join("nodes.digest", "")))
    for k in range(LEVELS):
        blocks = blocks.withColumn(f"level{k + 1}", _parents(F.col(f"level{k}")))
    levels = F.array(*(f"level{k}" for k in range(LEVELS + 1)))
    return stored(blocks.select("tree", "size", "block", "nodes", levels.alias("levels"),
                                F.element_at(levels, _height(F.col("size")) + 1).alias("top")), label)


def _steps(place: Column) -> Column:
    """The siblings on both sides of a block's node, level by level."""
    def step(k: int) -> Column:
        node = F.floor(place / FANOUT**k).cast("int")
        within, level = node % FANOUT, F.col("levels")[k]
        return F.struct(F.substring(level, (node - within) * DIGEST + 1, within * DIGEST).alias("before"),
                        F.substring(level, (node + 1) * DIGEST + 1, (FANOUT - 1 - within) * DIGEST).alias("after"))

    return F.slice(F.array(*(step(k) for k in range(LEVELS))), F.lit(1), _height(F.col("size")))


def _rounds(nodes: DataFrame, label: str) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of every round, and ``tree, top`` for each tree."""
    most = nodes.agg(F.max("size")).first()[0] or 0
    rounds = [_blocks(nodes, label)]
    while most > BLOCK:
        unfinished = rounds[-1].where(F.col("size") > BLOCK)
        rounds.append(_blocks(unfinished.select("tree", F.ceil(F.col("size") / BLOCK).alias("size"),
                                                F.col("block").alias("position"), F.col("top").alias("digest")), label))
        most = -(-most // BLOCK)
    tops = [b.where(F.col("size") <= BLOCK).select("tree", "top") for b in rounds]
    return rounds, reduce(DataFrame.unionByName, tops)


def _proofs(rounds: list[DataFrame], trees: DataFrame) -> DataFrame:
    """Every node of the first round with its proof; ``trees`` holds what lies above each tree."""
    above = None
    for blocks in reversed(rounds):
        own = blocks.where(F.col("size") <= BLOCK).select("tree", "block").join(trees, "tree")
        above = own if above is None else own.unionByName(above.select("tree", F.col("position").alias("block"), "tops", "proof"))
        nodes = F.transform("nodes", lambda n: F.struct(
            n.alias("node"), F.concat(_steps((n["position"] % BLOCK).cast("int")), F.col("proof")).alias("proof")))
        above = (blocks.join(above, ["tree", "block"]).select("tree", "tops", F.inline(nodes))
                 .select("tree", "tops", "node.*", "proof"))
    return above


def manifest(docs: DataFrame, fields: list[str], key: str = "doc_id", group: str = "lang",
             beside: dict[str, Column] | None = None) -> DataFrame:
    """``key, leaf, subroot, root, proof`` of every row, and the columns ``beside``.

    ``fields`` are the columns that a leaf covers. ``subroot`` is the root of the
    row's group. A proof lists, level by level up to the root, the digests
    ``before`` and ``after`` the node; ``fold`` gives the root back.
    """
    # The prefix keeps null apart from the empty name and before it.
    tree = F.coalesce(F.concat(F.lit("+"), F.col(group).cast("string")), F.lit(""))
    leaf = digest(*(field(F.col(c)) for c in fields))
    rows = docs.select(tree.alias("tree"), F.struct(F.col(key).alias("key")).alias("own"), leaf.alias("digest"),
                       F.struct(F.lit(0).alias("none"), *(c.alias(n) for n, c in (beside or {}).items())).alias("beside"))
    # Leaves are stored before they are sorted, so that texts are read and hashed once.
    leaves, tops = _rounds(_numbered(stored(rows, "leaves"), ["own", "digest"], "sorted-leaves"), "leaf-blocks")
    groups = _numbered(tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("top").alias("digest")),
                       ["name"], "sorted-groups")
    upper, root = _rounds(groups, "group-blocks")
    root = root.select("tree", F.struct(F.col("top").alias("root")).alias("tops"), F.array().cast(_STEPS).alias("proof"))
    trees = _proofs(upper, root).select(F.col("name").alias("tree"), F.struct(F.col("digest").alias("subroot"), "tops.root").alias("tops"), "proof")
    return _proofs(leaves, trees).select(F.col("own.key").alias(key), F.col("digest").alias("leaf"), "tops.subroot", "tops.root",
                                         "proof", *(F.col("beside")[n].alias(n) for n in beside or {}))

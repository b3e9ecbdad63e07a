"""A hash tree over a dataset, with a proof for every row.

The rows of each group (a source, say) are the leaves of a tree, the groups' roots those of one more
tree.  A proof holds the digests of a leaf's siblings on every level; with the leaf they give the root.

Nodes send digests to one another, each message addressed to a node's label and delivered when its turn
comes.  Upwards every parent gets its children's digests; in a second sweep, in reversed order, every
child gets the proof of its parent.  Spark's sorted shuffle carries the messages between blocks, which
are whole subtrees of ``BLOCK`` leaves, and a heap those within one.  A block is the largest thing that
a task holds, so one group may have most of the rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.texts import stored, whole_groups
from cadenza.operators.numbering import number_rows

FANOUT = 16
HEIGHT = 3
BLOCK = FANOUT**HEIGHT

NODE = "tree long, place long, digest string"
MESSAGE = "tree long, place long, proof array<string>, subroot string"
PROVEN = "name long, leaf string, subroot string, proof_sha256 string, folded_root string"
_ARROW = {"long": pa.int64(), "string": pa.string(), "array<string>": pa.list_(pa.string())}


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of a row: of each value its length in bytes and its text, ``-`` for a null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def subtree(leaves: list[str], height: int) -> list[list[str]]:
    """The digests of every level of a block, leaves first."""
    levels = [leaves, *([] for _ in range(height))]
    queue = [(1, place // FANOUT, place, leaf) for place, leaf in enumerate(leaves)] if height else []
    while queue:
        level, place = label = queue[0][:2]
        children = []
        while queue and queue[0][:2] == label:
            children.append(heapq.heappop(queue)[3])
        levels[level].append(digest(*children))
        if level < height:
            heapq.heappush(queue, (level + 1, place // FANOUT, place, levels[level][-1]))
    return levels


def proofs(levels: list[list[str]], proof: list[str]) -> list[list[str]]:
    """The proof of every leaf of a block, given that of the block's root.

    A proof has two texts per level: the digests of the siblings before and after, joined.
    """
    out, queue = [], [(1 - len(levels), 0, proof)]
    while queue:
        level, place, proof = heapq.heappop(queue)
        if not level:
            out.append(proof)
            continue
        first = place * FANOUT
        children = levels[-level - 1][first : first + FANOUT]
        for k in range(len(children)):
            heapq.heappush(queue, (level + 1, first + k, ["".join(children[:k]), "".join(children[k + 1 :]), *proof]))
    return out


def folded(leaf: str, proof: list[str]) -> str:
    """The root that a leaf and its proof give."""
    for before, after in zip(proof[::2], proof[1::2]):
        leaf = digest(before, leaf, after)
    return leaf


def _height(block: int, size: int) -> int:
    """Levels above the leaves of a block: only a tree that ends in its first block may have fewer than all."""
    height = 0
    while not block and FANOUT**height < size:
        height += 1
    return HEIGHT if block else height


def _batch(rows: list[dict], schema: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, schema.split(", "))]))


# Trees lie one after another in the order of all leaves, and each is named by the place of its first
# leaf there; so this number is another one for every block of every tree.
_BLOCK = f"tree + place div {BLOCK} AS block"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one block after another."""
    for table in whole_groups(batches, "block"):
        rows: list[dict] = []
        for row in table.to_pylist():
            if rows and row["block"] != rows[0]["block"]:
                yield rows
                rows = []
            rows.append(row)
        yield rows


def _by_block(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("block").sortWithinPartitions("block", "place")


def _block_roots(nodes: DataFrame) -> DataFrame:
    """The roots of all blocks, as leaves of the next trees up."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _blocks(batches):
            block = rows[0]["place"] // BLOCK
            root = subtree([row["digest"] for row in rows], _height(block, len(rows)))[-1][0]
            yield _batch([{"tree": rows[0]["tree"], "place": block, "digest": root}], NODE)

    return _by_block(nodes.selectExpr("tree", "place", "digest", _BLOCK)).mapInArrow(run, NODE)


def _floors(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of those blocks and so on, up to one node per tree."""
    floors = [nodes]
    while len(floors) == 1 or largest > 1:
        floors.append(stored(_block_roots(floors[-1]), "tree-nodes"))
        largest = -(-largest // BLOCK)
    return floors


def _deliver(nodes: DataFrame, messages: DataFrame, result: Callable[[dict, list[str], str], dict], schema: str) -> DataFrame:
    """Send the proofs of blocks down to their leaves; ``result`` makes a row of a leaf, its proof and its tree's root."""
    # A message comes before the leaves of its block.
    sent = messages.select((F.col("tree") + F.col("place")).alias("block"), "tree", F.lit(-1).cast("long").alias("place"), "proof", "subroot")
    mail = nodes.selectExpr(_BLOCK, "*").unionByName(sent, allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for message, *rows in _blocks(batches):
            levels = subtree([row["digest"] for row in rows], _height(rows[0]["place"] // BLOCK, len(rows)))
            yield _batch([result(row, proof, message["subroot"]) for row, proof in zip(rows, proofs(levels, message["proof"]))], schema)

    return _by_block(mail).mapInArrow(run, schema)


def _to_block(row: dict, proof: list[str], subroot: str) -> dict:
    return {"tree": row["tree"], "place": row["place"], "proof": proof, "subroot": subroot}


def _to_tree(row: dict, proof: list[str], subroot: str) -> dict:
    return {"tree": row["name"], "place": 0, "proof": proof, "subroot": row["digest"]}


def _to_leaf(row: dict, proof: list[str], subroot: str) -> dict:
    return {"name": row["name"], "leaf": row["digest"], "subroot": subroot, "proof_sha256": digest(*proof), "folded_root": folded(row["seen"], proof)}


def prove(leaves: DataFrame) -> DataFrame:
    """The roots above every leaf, a digest of its proof, and whether the row as seen now still gives the root.

    ``leaves`` has ``tree`` (the group that a row belongs to), ``name`` (its id), ``leaf`` and ``seen``, the
    digests of the row as stored and as found now; other columns are ignored.  In each tree leaves ascend by
    name, then digest; every ``FANOUT`` neighbours get a parent, level by level, until one node is left.  Trees
    ascend in the same way, nulls first.  A null name or group is a value like others.  Repeated rows are
    leaves of their own.  Without leaves there are no rows.
    """
    order = ["tree", "name", "leaf", "seen"]
    placed = number_rows(leaves.select(*order), order, "place")
    trees = stored(placed.groupBy(F.col("tree").alias("group")).agg(F.min("place").alias("first"), F.count("*").alias("size")), "trees")
    largest, count = trees.agg(F.max("size"), F.count("*")).first()
    if not count:
        return trees.sparkSession.createDataFrame([], f"{PROVEN}, root string, verified boolean")
    nodes = placed.join(trees, F.col("tree").eqNullSafe(F.col("group"))).select(F.col("first").alias("tree"), (F.col("place") - F.col("first")).alias("place"), F.col("leaf").alias("digest"), "name", "seen")
    floors = _floors(nodes, largest)
    tops = number_rows(floors[-1].select(F.col("tree").alias("name"), "digest"), ["name"], "place", distinct=True)
    upper = _floors(tops.select(F.lit(0).cast("long").alias("tree"), "place", "digest", "name"), count)
    root = upper[-1].first()["digest"]
    messages = leaves.sparkSession.createDataFrame([(0, 0, [], None)], MESSAGE)
    for floor in upper[-2:0:-1]:
        messages = _deliver(floor, messages, _to_block, MESSAGE)
    messages = _deliver(upper[0], messages, _to_tree, MESSAGE)
    for floor in floors[-2:0:-1]:
        messages = _deliver(floor, messages, _to_block, MESSAGE)
    proven = _deliver(nodes, messages, _to_leaf, PROVEN)
    return proven.withColumns({"root": F.lit(root), "verified": F.col("folded_root") == root})

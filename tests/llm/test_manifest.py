"""Hash trees and proofs against a plain recursive version."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from cadenza.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root of the nodes and each one's siblings (before, after) on the way there."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, members = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for k in range(len(run)):
                for leaf in groups[start + k]:
                    paths[leaf].append((run[:k], run[k + 1 :]))
            parents.append(h(*run))
            members.append([leaf for group in groups[start : start + 16] for leaf in group])
        nodes, groups = parents, members
    return nodes[0], paths


def plain_proofs(rows):
    trees = {}
    for tree, name, leaf, seen in sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1] is not None, r[1] or 0, r[2], r[3])):
        trees.setdefault(tree, []).append((name, leaf, seen))
    subtrees = [plain_tree([leaf for _, leaf, _ in rows]) for rows in trees.values()]
    root, upper = plain_tree([subroot for subroot, _ in subtrees])
    out = []
    for rows, (subroot, paths), above in zip(trees.values(), subtrees, upper):
        for (name, leaf, seen), path in zip(rows, paths):
            fold = seen
            for before, after in path + above:
                fold = h(*before, fold, *after)
            out.append((name, leaf, subroot, root, h(*(x for before, after in path + above for x in before + after)), fold, fold == root))
    return sorted(out, key=str)


def found_proofs(leaves):
    found = manifest.prove(leaves).select("name", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")
    return sorted((tuple(row) for row in found.collect()), key=str)


# Trees of one leaf, of less than, exactly and just over one block, and of several blocks.
SIZES = {None: 3, "": 1, "a": 16, "b": 17, "c": 4096, "d": 4097, "é": 9000, "e": 255}


def test_proofs_match_a_plain_tree(spark):
    rows = [(tree, i, h(str(tree), str(i)), h(str(tree), str(i), "x" * (i % 5 == 0))) for tree, size in SIZES.items() for i in range(size)]
    # Made-up odd rows: exact copies, one name with two digests, a name missing.
    rows += [("a", 3, h("a", "3"), h("a", "3"))] * 40 + [("a", 4, h("other"), h("other")), ("b", None, h("b"), h("b"))]
    leaves = spark.createDataFrame([(*row, 1) for row in rows], "tree string, name long, leaf string, seen string, place int").repartition(5)
    found = found_proofs(leaves)
    assert found == plain_proofs(rows)
    assert 0 < sum(row[-1] for row in found) < len(found)


@pytest.mark.parametrize("trees", [1, 5000])
def test_many_trees_of_one_leaf(spark, trees):
    rows = [(f"{i:05d}", i, h(str(i)), h(str(i))) for i in range(trees)]
    found = found_proofs(spark.createDataFrame(rows, "tree string, name long, leaf string, seen string"))
    assert found == plain_proofs(rows) and all(row[-1] for row in found)


def test_no_leaves_give_no_rows(spark):
    assert found_proofs(spark.createDataFrame([], "tree string, name long, leaf string, seen string")) == []


def test_leaf_digest_tells_nulls_and_lengths_apart(spark):
    rows = spark.createDataFrame([(1, "é"), (None, ""), (2, None)], "a long, b string")
    found = [row[0] for row in rows.select(manifest.leaf_digest(F.col("a"), F.col("b"))).collect()]
    assert found == [h("1:12:é"), h("-0:"), h("1:2-")]

"""The manifest's digests and witnesses against a plain tree."""

import hashlib

import pytest

from panelcast.llm.manifest import Tree, dataset_manifest, fold

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, copy string, tree string, digest int"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def plain_tree(nodes):
    """Root of a list of digests, and each one's siblings up to it."""
    paths, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for i, k in enumerate(at):
            paths[i] += "".join(runs[k // 8][:k % 8] + runs[k // 8][k % 8 + 1:])
        nodes, at = [digest(*run) for run in runs], [k // 8 for k in at]
    return nodes[0], paths


def test_witnesses_lead_to_the_root_at_any_size():
    for size in (1, 2, 7, 8, 9, 63, 64, 65, 513):
        leaves = [digest(str(i)) for i in range(size)]
        tree = Tree()
        nodes = [tree.append(x) for x in leaves]
        root, paths = plain_tree(leaves)
        assert tree.finish() == root
        assert ["".join(node.path()) for node in nodes] == paths
        assert all(fold(x, node.path()) == root for x, node in zip(leaves, nodes))


@pytest.mark.parametrize("levels", [1, 4])
def test_manifest_matches_a_plain_tree(spark, levels):
    # Made up for the test: nulls in every column, repeated rows, a group of one and more groups than a node holds.
    rows = [(i, f"s{i % 3}", "en", i, f"text {i}") for i in range(145, 0, -1)]
    rows += [(i, None, "é", None, "") for i in range(9)] + [(5, "s", None, 1, None)] * 2 + [(None, None, None, None, None)]
    rows += [(1, "x", f"l{k}", 3, "One") for k in range(9)]
    docs = spark.createDataFrame([(*r, r[4] and r[4].upper(), "t", 1) for r in rows], SCHEMA).repartition(4)
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted(groups[g], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for g in order}
    built = {g: plain_tree([leaf(r) for r in trees[g]]) for g in order}
    root, upper = plain_tree([built[g][0] for g in order])
    want = [(r[0], leaf(r), built[g][0], root, digest(path + upper[order.index(g)]))
            for g in order for r, path in zip(trees[g], built[g][1])]
    got = dataset_manifest(docs, block_levels=levels).collect()
    assert sorted((tuple(r)[:5] for r in got), key=repr) == sorted(want, key=repr)
    assert all(r["verified"] and r["folded_root"] == root for r in got)
    copied = dataset_manifest(docs, copied={"text": "copy"}, block_levels=levels).collect()
    assert sorted((tuple(r)[:5] for r in copied), key=repr) == sorted(want, key=repr)
    same = {leaf(r) for r in rows if not r[4]}
    assert all(r["verified"] == (r["leaf"] in same) for r in copied)


def test_no_rows_give_no_manifest(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert dataset_manifest(docs).isEmpty()

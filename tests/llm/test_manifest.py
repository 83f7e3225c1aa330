"""Merkle manifests, against trees built one digest at a time."""

import hashlib
import itertools

import numpy as np
import pytest

from gridlens.llm import manifest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, digest int"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    values = [None if v is None else str(v) for v in (row[0], row[3], row[2], row[4], row[1])]
    return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(leaves):
    """The root, and the digests beside each leaf's path."""
    beside, level, members = [[] for _ in leaves], list(leaves), [[i] for i in range(len(leaves))]
    while len(level) > 1:
        for i, inside in enumerate(members):
            for leaf_number in inside:
                beside[leaf_number] += [level[i ^ 1]] if i ^ 1 < len(level) else []
        level = [sha(*level[i : i + 2]) for i in range(0, len(level), 2)]
        members = [sum(members[i : i + 2], []) for i in range(0, len(members), 2)]
    return level[0], beside


def expected(rows):
    out, roots = {}, []
    for lang, group in itertools.groupby(sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0])), lambda r: r[2]):
        group = list(group)
        root, beside = tree([leaf(r) for r in group])
        roots.append(root)
        out |= {r[0]: (leaf(r), root, b, len(roots) - 1) for r, b in zip(group, beside, strict=True)}
    top, beside = tree(roots)
    return {k: (one, root, top, sha(*b, *beside[g])) for k, (one, root, b, g) in out.items()}


@pytest.mark.parametrize("height", [1, 3, 12])
def test_manifest_is_the_tree_built_by_hand(spark, tmp_path, height):
    sizes = {None: 1, "": 2, "de": 33, "en": 100, "fr": 3, "Zulu": 7}
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    rows = [(i * 7 % 1009, f"tëxt {i}" if i % 5 else None, lang, "s" if i % 3 else None, i, i) for i, lang in enumerate(langs)]
    docs, path = spark.createDataFrame(rows, SCHEMA).repartition(5), str(tmp_path / "m")
    want = expected(rows)
    assert manifest.write_manifest(docs, path, COLUMNS, block_height=height) == next(iter(want.values()))[2]
    # one row in ten is altered for the test
    altered = docs.selectExpr("doc_id", "text", "lang", "source", "if(doc_id % 10 = 0, n_chars + 1, n_chars) n_chars", "digest")
    found = manifest.manifest_summary(altered, path, COLUMNS).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == want[r.doc_id]
        assert r.verified == (r.doc_id % 10 != 0) == (r.folded_root == r.root)


def test_nodes_of_a_subtree_lie_together():
    for height in range(9):
        levels = manifest.places(height)
        assert sorted(np.concatenate(levels)) == list(range(2 ** (height + 1) - 1))
    # four levels: the upper two, then each of the four lower subtrees
    assert [x.tolist() for x in manifest.places(3)] == [[0], [1, 2], [3, 6, 9, 12], [4, 5, 7, 8, 10, 11, 13, 14]]


def test_odd_rows_have_their_own_leaves(spark, tmp_path):
    rows = [(None, "a", None, None, None, 1), (None, "b", None, None, None, 1), (3, "c", "x", "s", 1, 2), (3, "c", "x", "s", 1, 2)]
    docs, path = spark.createDataFrame(rows, SCHEMA), str(tmp_path / "m")
    manifest.write_manifest(docs, path, COLUMNS)
    found = manifest.check_rows(docs, path, COLUMNS).collect()
    assert len(found) == 4 and all(r.verified for r in found) and len({r.leaf for r in found}) == 3
    new = spark.createDataFrame([(9, "new", "x", "s", 3, 2), (3, "c", "y", "s", 1, 2)], SCHEMA)
    assert [(r.leaf, r.proof, r.verified) for r in manifest.check_rows(new, path, COLUMNS).collect()] == [(None, None, False)] * 2
    empty, path = docs.limit(0), str(tmp_path / "e")
    assert manifest.write_manifest(empty, path, COLUMNS) is None
    assert manifest.check_rows(empty, path, COLUMNS).count() == 0
    assert [r.verified for r in manifest.check_rows(new, path, COLUMNS).collect()] == [False, False]

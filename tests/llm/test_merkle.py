"""The dataset manifest against a plain tree; all records are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from coverhouse.llm import merkle


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _part(value):
    return f"{len(str(value).encode())}:{value}"


def _tree(nodes):
    """The top and each leaf's siblings, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            paths[i].append(nodes[a ^ 1] if a ^ 1 < len(nodes) else "")
        at = [a // 2 for a in at]
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


@pytest.mark.parametrize("levels", [2, 10])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)  # 2: groups need several tiers
    monkeypatch.setattr(merkle, "BLOCK", 1 << levels)
    sizes = {None: 3, "": 1, "de": 37, "en": 16, "z": 2, "é": 17}
    rows = [(100 * g + i, name, f"t{i}") for g, (name, n) in enumerate(sizes.items()) for i in range(n)]
    table = spark.createDataFrame(rows[::-1], "id long, place string, hash string")
    got = merkle.build_manifest(table, merkle.record_hash("id", "hash"), "place", ["id"], ["id", "place"])
    assert got.columns == ["id", "place", "leaf", "subroot", "root", "path"]
    got = {r.id: r for r in got.withColumn("folded", merkle.fold("leaf", "path")).collect()}
    leaves = [[_hash(_part(i), _part(t)) for i, p, t in rows if p == name] for name in sizes]
    trees = [_tree(x) for x in leaves]
    root, upper = _tree([t[0] for t in trees])
    for g, n in enumerate(sizes.values()):
        for i in range(n):
            r = got[100 * g + i]
            assert (r.leaf, r.subroot, r.root, r.folded) == (leaves[g][i], trees[g][0], root, root)
            assert [s.hash for s in r.path] == trees[g][1][i] + upper[g]


def test_changed_copies_are_found(spark):
    rows = [(i, "a", "en", None if i == 5 else 3, "abc") for i in range(9)] + [(3, "a", "en", 3, "abc"), (None,) * 5]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    longer = merkle.record_hash("doc_id", "source", "lang", F.when(F.col("doc_id") % 5 == 0, F.col("n_chars") + 1)
                                .otherwise(F.col("n_chars")), "text")
    got = merkle.verify_copies(docs.withColumn("path", F.lit(1)), longer).collect()
    assert len(got) == len(rows)
    assert [r.doc_id for r in got if not r.verified] == [0]  # 5 has no length to change
    assert merkle.verify_copies(docs.limit(0), longer).count() == 0
    one = merkle.verify_copies(docs.where("doc_id = 1"), merkle.record_hash(*merkle.FIELDS)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == _hash()


def test_null_and_text_of_a_dash_differ(spark):
    row = spark.sql("select '-' a, cast(null as string) b, '1:x' c").select(
        *[merkle.record_hash(c) for c in "abc"], merkle.record_hash("a", "b")).first()
    assert list(row) == [_hash("1:-"), _hash("-"), _hash("3:1:x"), _hash("1:--")]

"""A manifest of hashes that proves every record of a dataset.

The records of each group (for documents, a language) are the leaves of a
binary tree, in the order of their keys: two neighbours hash to their parent, a
last one without a neighbour hashes alone, until one node is left. These nodes
are the leaves of one more such tree, whose top is the root of the dataset.
A record's path holds its siblings on the way up. Whoever has the root can
check a copy of the record with its path alone.

Trees are built in blocks of ``BLOCK`` leaves, which hold whole subtrees. On
each level a node reads its neighbour by a lag or lead of fixed width, and the
first child hashes the parent. The tops of the blocks are the leaves of the
next tier, so a group of any size is spread over many tasks, and a dataset of
a billion records needs three tiers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverhouse.llm.places import place_in_group

#: Levels of a tree that are built in one pass, and the leaves that they join.
LEVELS = 10
BLOCK = 1 << LEVELS

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def record_hash(*values: str | Column) -> Column:
    """SHA-256 of some values: each as its UTF-8 length, a colon and its text,
    or as ``-`` if it is null."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*[part(F.col(v) if isinstance(v, str) else v) for v in values]), 256)


def _climb(leaves: DataFrame) -> DataFrame:
    """Add ``top``, the top of a leaf's block, and ``steps``, its siblings up to there.

    ``leaves`` has ``group``, ``hash``, ``place`` and ``of``. A step is the
    sibling and whether it stands on the left; a node alone has an empty one.
    """
    block = Window.partitionBy("group", "block").orderBy("place")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = leaves.withColumn("block", F.shiftright("place", LEVELS)).withColumn("node", F.col("hash"))
    steps = []
    for level in range(LEVELS):
        width = 1 << level
        # A node stands on the row of its first leaf; its slot tells on which side its sibling is.
        is_node, on_left = F.col("place") % width == 0, F.shiftright("place", level) % 2 == 1
        climbs = F.col("of") > width
        rows = rows.withColumns({"before": F.lag("node", width).over(block), "after": F.lead("node", width).over(block)})
        rows = rows.withColumn("sibling", F.when(
            is_node, F.when(on_left, F.col("before")).otherwise(F.coalesce("after", F.lit("")))))
        parent = F.when(climbs, F.sha2(F.concat("node", F.coalesce("after", F.lit(""))), 256)).otherwise(F.col("node"))
        # The last node before a leaf is the one above it, so all leaves of a node share its sibling.
        rows = rows.withColumns({
            f"step{level}": F.when(climbs, F.struct(
                F.last("sibling", ignorenulls=True).over(so_far).alias("hash"), on_left.alias("left"))),
            "node": F.when(F.col("place") % (2 * width) == 0, parent)})
        steps.append(F.col(f"step{level}"))
    return rows.select(*leaves.columns, "block", F.first("node").over(so_far).alias("top"),
                       F.filter(F.array(*steps), lambda s: s.isNotNull()).alias("steps"))


def _paths(leaves: DataFrame) -> DataFrame:
    """Add ``top``, the top of each leaf's whole tree, and ``path``, its steps up to there."""
    climbed = _climb(leaves)
    if not leaves.where(F.col("of") > BLOCK).limit(1).count():
        return climbed.drop("block").withColumnRenamed("steps", "path")
    tops = climbed.where(F.col("place") % BLOCK == 0).select(
        "group", F.col("top").alias("hash"), F.col("block").alias("place"),
        F.ceil(F.col("of") / BLOCK).alias("of"))
    above = _paths(tops).select(F.col("group").alias("_group"), F.col("place").alias("_block"),
                                F.col("top").alias("_top"), F.col("path").alias("_path"))
    met = F.col("group").eqNullSafe(F.col("_group")) & (F.col("block") == F.col("_block"))
    return climbed.join(above, met).select(
        *leaves.columns, F.col("_top").alias("top"), F.concat("steps", "_path").alias("path"))


def build_manifest(records: DataFrame, leaf: Column, group: str, order: list[str], keep: list[str]) -> DataFrame:
    """The proof of every record: ``keep``, ``leaf``, ``subroot``, ``root``, ``path``.

    ``leaf`` is the record's hash, see ``record_hash``. Groups are ordered by
    their values' bytes and records by ``order``, nulls first; records that tie
    are ordered by their hash, so equal ones are interchangeable. Every row is a
    leaf of its own, repeated or not. An empty table gives an empty manifest.
    """
    own = {f"own_{i}": F.col(c) for i, c in enumerate(keep)}
    by = {f"by_{i}": F.col(c) for i, c in enumerate(order)}
    rows = records.select(F.col(group).cast("string").alias("group"), leaf.alias("hash"),
                          *[c.alias(n) for n, c in (own | by).items()])
    trees = _paths(place_in_group(rows, "group", [*by, "hash"]).drop(*by))
    subroots = (trees.where("place = 0").select("group", F.col("top").alias("hash"), F.lit(0).alias("all")))
    ranked = place_in_group(subroots, "all", ["group"]).select(
        F.col("group").alias("language"), F.col("all").alias("group"), "hash", "place", "of")
    upper = _paths(ranked).select("language", F.col("top").alias("root"), F.col("path").alias("upper"))
    return trees.join(upper, F.col("group").eqNullSafe(F.col("language"))).select(
        *[F.col(n).alias(c) for n, c in zip(own, keep)], F.col("hash").alias("leaf"),
        F.col("top").alias("subroot"), "root", F.concat("path", "upper").alias("path"))


def fold(leaf: str | Column, path: str | Column) -> Column:
    """The root that a leaf leads to along its path."""
    def climb(node: Column, step: Column) -> Column:
        return F.sha2(F.when(step["left"], F.concat(step["hash"], node)).otherwise(F.concat(node, step["hash"])), 256)
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, climb)


def verify_copies(documents: DataFrame, copy: Column) -> DataFrame:
    """Check a delivered copy of each document against the manifest of the originals.

    ``copy`` is the hash of the copy's record. Returns ``doc_id``, ``leaf``,
    ``subroot``, ``root``, ``proof_sha256`` (a hash over the path),
    ``folded_root`` (where the copy leads) and ``verified``.
    """
    named = documents.withColumn("copy_hash", copy)
    manifest = build_manifest(named, record_hash(*FIELDS), "lang", ["doc_id"], ["doc_id", "copy_hash"])
    proof = F.sha2(F.array_join(F.transform("path", lambda s: s["hash"]), ""), 256)
    return (manifest.withColumn("folded_root", fold("copy_hash", "path"))
            .select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))

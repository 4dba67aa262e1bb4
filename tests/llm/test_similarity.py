"""Similar documents, repeated lines, test item copies and fingerprints."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np

from coverhouse.llm import decontamination, imatch
from coverhouse.llm.components import connected_components

ODD = [(900, None), (901, ""), (902, " \n "), (903, "one"), (904, "one"), (None, "a null key here"), (905, "x" * 300_000)]


def _edit(text, every):
    return " ".join(w if k % every else "changed" for k, w in enumerate(text.split(" "), 1))


def _groups(rows):
    """Component of each row by comparing all pairs of shingle sets."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            label = [label[i] if x == label[j] else x for x in label]
    out = []
    for k, (doc, _) in enumerate(rows):
        ids = [rows[j][0] for j in range(len(rows)) if label[j] == label[k] and rows[j][0] is not None]
        out.append((str(doc), len(sets[k]), str(min(ids) if ids else None)))
    return sorted(out)


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    assert dict(map(tuple, connected_components(edges).collect())) == {**{k: 0 for k in range(51)}, 100: 100, 101: 100}
    assert connected_components(edges.where("a < 0")).isEmpty()


def test_small_graphs_use_few_tasks(spark):
    conf = {"spark.sql.shuffle.partitions": "90", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in conf}
    try:
        for name, value in conf.items():
            spark.conf.set(name, value)
        found = connected_components(spark.createDataFrame([(k, k + 1) for k in range(20)], "a long, b long"))
        assert found.rdd.getNumPartitions() < 180
        assert {(r.node, r.component) for r in found.collect()} == {(k, 0) for k in range(21)}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_edited_copies_of_test_items_are_found(spark, corpus, prose):
    item, other = prose(40), prose(40)
    tests = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "")], "item_id long, text string")
    docs = corpus([(1, f"{prose(90)} {item} {prose(50)}"), (2, f"{prose(30)} {_edit(item, 6)}"), (3, prose(200)), *ODD])
    found = decontamination.find_copies(docs, tests).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 1)]
    assert [(r.first_word, r.end_word, r.score) for r in found if r.doc_id == 1] == [(90, 130, 1.0)]
    assert decontamination.drop_copies(docs, tests).count() == docs.count() - 2
    assert decontamination.find_copies(docs, tests.where("false")).isEmpty()


def test_copies_with_many_replaced_words_are_found(spark, corpus, prose):
    items = [prose(n) for n in (16, 24, 40, 59)]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = [(10 * every + k, f"{prose(50)} {_edit(item, every)} {prose(50)}") for every in (5, 4, 3) for k, item in enumerate(items)]
    found = decontamination.find_copies(corpus(docs), tests).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted((doc, doc % 10) for doc, _ in docs)


def test_fingerprints_follow_the_next_document(corpus, prose):
    rows = [(k, prose(100)) for k in range(30)] + [(50, "same text here"), (51, "same text here"), *ODD]
    got = imatch.fingerprint_documents(corpus(rows)).collect()
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    want = {}
    for (doc, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        edited = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
        want[doc] = (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == want
    by_id = {r.doc_id: r for r in got}
    assert by_id[50].fingerprint == by_id[51].fingerprint and by_id[50].near_next == 1.0
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_near_copies_stay_alike_when_they_are_many(corpus, prose):
    chance = random.Random(8)
    original = prose(150).split()

    def copy():
        return " ".join(prose(1) if chance.random() < 0.02 else w for w in original)

    texts = [copy() if k < 160 else prose(150) for k in range(400)]
    out = {r.doc_id: r.near_next for r in imatch.fingerprint_documents(corpus(list(enumerate(texts)))).collect()}
    assert sum(out[k] for k in range(159)) / 159 > 0.5
    assert sum(out[k] for k in range(160, 399)) / 239 < 0.1


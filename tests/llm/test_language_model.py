"""Text scores against a dictionary model; all texts are made up for the tests."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from coverhouse.llm import language_model as lm


def _tokens(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in re.split("[\x20\x09-\x0d]+", low) if w] + ["</s>"]


def _scores(texts, learn, order, prior):
    """The same model, kept in one dictionary and followed word by word."""
    seen = Counter()
    for text in (t for t, used in zip(texts, learn) if used):
        line = ["<s>", *_tokens(text)]
        seen.update(tuple(line[i:j]) for i in range(len(line)) for j in range(i + 1, min(i + order, len(line)) + 1))
    words = {r[0]: n for r, n in seen.items() if len(r) == 1 and r[0] != "<s>"}
    tokens, kinds = sum(words.values()), len(words)

    def chance(run):
        if len(run) == 1:
            return (words.get(run[0], 0) + 0.5) / (tokens + 0.5 * (kinds + 1))
        return (seen[run] + prior * chance(run[1:])) / (seen[run[:-1]] + prior)

    for text in texts:
        line = ["<s>", *_tokens(text)]
        yield (len(line) - 1, sum(w in words for w in line[1:]), tokens,
               sum(math.log10(chance((w,))) for w in line[1:]),
               sum(math.log10(chance(tuple(line[max(0, i - order + 1):i + 1]))) for i in range(1, len(line))))


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_dictionary_model(spark, prose, monkeypatch, order):
    monkeypatch.setattr(lm, "BLOCK_BYTES", 3000)  # many blocks
    shared = prose(40)
    texts = [shared, shared, shared + " The END", None, "", " \t\n", "a", "Ä\x0bä a", "word " * 900,
             *[prose(n) + " " + shared for n in range(0, 60, 3)]]
    learn = [i % 4 != 1 for i in range(len(texts))]
    rows = spark.createDataFrame(list(zip(range(len(texts)), texts, learn, "x" * len(texts))),
                                 "doc_id long, text string, learn boolean, block string")
    got = lm.score_texts(rows, F.col("learn"), ["doc_id", "block"], order, 7.0)
    assert got.columns[:2] == ["doc_id", "block"]
    got = {r.doc_id: tuple(r)[2:] for r in got.collect()}
    for i, want in enumerate(_scores(texts, learn, order, 7.0)):
        assert got[i] == pytest.approx(want, rel=1e-9), i


def test_without_training_or_texts(spark):
    rows = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, None)], "doc_id long, text string")
    got = lm.score_texts(rows, F.lit(None).cast("boolean"), ["doc_id"]).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens) for r in got) == [(1, 0, 0), (3, 0, 0), (3, 0, 0)]
    assert lm.score_texts(rows.limit(0), F.lit(True), ["doc_id"]).count() == 0


def test_model_predicts_held_out_texts_better_than_word_counts(spark, sf_mid):
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet").withColumn("held_out", held)
    total = lm.score_texts(docs, ~held, ["held_out"]).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert total[0] > 0.97 * total[1]

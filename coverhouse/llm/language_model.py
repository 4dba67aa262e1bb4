"""Log-probabilities of texts under an n-gram model of the whole corpus.

The model is a weighted backoff automaton. Its states are the runs of words
seen in training. A seen word leaves a state by an arc that carries its
smoothed probability; any other word takes the failure arc to the state of the
shorter run, which costs the weight that smoothing has left over. With prior
strength m, ``p(w | run) = (c(run, w) + m * p(w | shorter run)) / (c(run) + m)``,
so a failure arc weighs ``m / (c(run) + m)`` and the probabilities of all words
after a run add up to one. The shortest state is the word count with 0.5 added.

The model grows with the corpus, so no task ever holds it whole. Texts are
dealt into blocks of bounded size. A block asks for the counts of the runs that
occur in it, the counts are summed by range of the runs' hashes, and each block
gets back just its own part of the automaton, which it then follows from the
first to the last word of its texts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverhouse.llm.words import byte_classes, hashed_texts, mix

#: Longest run of words in the model.
ORDER = 2
#: Strength of the shorter run's probability, in occurrences.
PRIOR = 200.0
#: UTF-8 bytes of text in a block.
BLOCK_BYTES = 12 << 20

# The lowest bit of a hash tells single words from longer runs.
_START, _END = np.uint64(3), np.uint64(5)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_ONE = np.uint64(1)

REPLY = "block int, range int, counts binary"
SCORES = "n_tokens long, n_known long, base_score double, score double"


class _Runs:
    """All runs of up to ``order`` words in the texts of a block.

    Every text stands between a start and an end mark. ``of[k]`` has the hash of
    the run of ``k + 1`` words that ends at each place, ``full[k]`` whether the
    run lies within one text.
    """

    def __init__(self, texts: pa.Array, order: int):
        words = [w | _ONE for _, w in hashed_texts(texts, byte_classes("blank"))]
        self.size = np.array([len(w) + 2 for w in words], dtype=np.int64)
        self.first = np.cumsum(self.size) - self.size
        line = np.full(int(self.size.sum()), _START, dtype=np.uint64)
        for at, w in zip(self.first, words):
            line[at + 1:at + 1 + len(w)] = w
            line[at + 1 + len(w)] = _END
        place = np.arange(len(line)) - np.repeat(self.first, self.size)
        self.of, self.full = [line], [np.ones(len(line), dtype=bool)]
        for k in range(1, order):
            longer = np.zeros_like(line)
            longer[1:] = mix(self.of[-1][:-1] * _STEP + line[1:]) & ~_ONE
            self.of.append(longer)
            self.full.append(place >= k)

    def distinct(self) -> np.ndarray:
        return np.unique(np.concatenate([h[f] for h, f in zip(self.of, self.full)]))


def _place(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each hash; ranges follow each other in hash order."""
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)


def _ask(ranges: int, order: int) -> Callable[[pa.Table], pa.Table]:
    """The distinct runs of a block, by range, with their counts in training texts."""
    def ask(table: pa.Table) -> pa.Table:
        runs = _Runs(table["text"].combine_chunks(), order)
        wanted = runs.distinct()
        learnt = np.repeat(table["learn"].to_numpy(zero_copy_only=False).astype(bool), runs.size)
        found, times = np.unique(np.concatenate([h[f & learnt] for h, f in zip(runs.of, runs.full)]),
                                 return_counts=True)
        counts = np.zeros(len(wanted), dtype=np.int32)
        counts[np.searchsorted(wanted, found)] = times
        place = _place(wanted, ranges)
        cut = np.flatnonzero(np.diff(place, prepend=-1))
        return pa.table({
            "block": pa.array(np.full(len(cut), table["block"][0].as_py()), pa.int32()),
            "range": pa.array(place[cut], pa.int32()),
            "runs": pa.array([x.tobytes() for x in np.split(wanted, cut[1:])], pa.binary()),
            "counts": pa.array([x.tobytes() for x in np.split(counts, cut[1:])], pa.binary())})
    return ask


def _sums(table: pa.Table) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Sizes of the packets of one range; their distinct runs, where each run of
    a packet stands among these, and the count of each over all blocks."""
    packets = [np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in table["runs"]]
    counts = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.int32) for x in table["counts"]])
    runs, where = np.unique(np.concatenate(packets), return_inverse=True)
    return [len(p) for p in packets], runs, where, np.bincount(where, counts, len(runs)).astype(np.int64)


def _answer(table: pa.Table) -> pa.Table:
    sizes, _, where, totals = _sums(table)
    parts = np.split(totals[where], np.cumsum(sizes)[:-1])
    return pa.table({"block": table["block"], "range": table["range"],
                     "counts": pa.array([p.tobytes() for p in parts], pa.binary())})


def _vocabulary(table: pa.Table) -> pa.Table:
    _, runs, _, totals = _sums(table)
    words = totals[(runs != _START) & (totals > 0)]
    return pa.table({"words": pa.array([len(words)], pa.int64()), "tokens": pa.array([int(words.sum())], pa.int64())})


def _follow(words: int, tokens: int, order: int, prior: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Scores of the texts of a block, given its part of the automaton."""
    def follow(texts: pa.Table, replies: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return pa.table({c: pa.array([], t) for c, t in zip(
                [*texts.column_names[3:], "n_tokens", "n_known", "base_score", "score"],
                [*texts.schema.types[3:], pa.int64(), pa.int64(), pa.float64(), pa.float64()])})
        runs = _Runs(texts["text"].combine_chunks(), order)
        replies = replies.sort_by("range")
        counts = np.concatenate([np.frombuffer(x.as_buffer(), dtype=np.int64) for x in replies["counts"]])
        wanted = runs.distinct()
        seen = [np.where(f, counts[np.minimum(np.searchsorted(wanted, h), len(wanted) - 1)], 0)
                for h, f in zip(runs.of, runs.full)]
        token = np.ones(len(seen[0]), dtype=bool)
        token[runs.first] = False
        base = np.log10((seen[0] + 0.5) / (tokens + 0.5 * (words + 1)))
        weight = base.copy()
        for k in range(1, order):
            before = np.concatenate(([0], seen[k - 1][:-1]))
            failure = np.log10(prior) - np.log10(before + prior) + weight
            arc = np.log10((seen[k] + prior * 10.0 ** weight) / (before + prior))
            weight = np.where(runs.full[k], np.where(seen[k] > 0, arc, failure), weight)

        def total(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(np.where(token, values, 0), runs.first)

        return pa.table({**{c: texts[c] for c in texts.column_names[3:]},
                         "n_tokens": pa.array(runs.size - 1, pa.int64()),
                         "n_known": pa.array(total((seen[0] > 0).astype(np.int64)), pa.int64()),
                         "base_score": pa.array(total(base)), "score": pa.array(total(weight))})
    return follow


def score_texts(documents: DataFrame, learn: Column, keep: list[str], order: int = ORDER,
                prior: float = PRIOR) -> DataFrame:
    """Score every text under the model of the texts for which ``learn`` holds.

    Returns the columns ``keep`` of each row with ``n_tokens`` (words and one
    end mark), ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by single words) and ``score`` (log10
    probability by the automaton).

    A null text counts as empty: its only token is the end mark. A null
    ``learn`` counts as false. Without training texts every word is unseen.
    Repeated rows are scored, and learnt, as often as they occur; an empty
    table gives an empty result. No text is cut and no run is left out.
    """
    text = F.coalesce("text", F.lit(""))
    size = documents.agg(F.sum(F.octet_length(text) + 16)).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    own = {f"own_{i}": F.col(c) for i, c in enumerate(keep)}
    named = documents.select(
        F.pmod(F.xxhash64(*keep, "text"), F.lit(blocks)).cast("int").alias("block"),
        text.alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"),
        *[c.alias(n) for n, c in own.items()])
    texts = named.repartition(blocks, "block")
    asked = "block int, range int, runs binary, counts binary"

    words = (texts.groupBy("block").applyInArrow(_ask(blocks, 1), asked)
             .groupBy("range").applyInArrow(_vocabulary, "words long, tokens long")
             .agg(F.sum("words"), F.sum("tokens")).first())
    words, tokens = words[0] or 0, words[1] or 0
    ranges = blocks * order
    replies = (texts.groupBy("block").applyInArrow(_ask(ranges, order), asked)
               .groupBy("range").applyInArrow(_answer, REPLY))
    kept = ", ".join(f"{n} {named.schema[n].dataType.simpleString()}" for n in own)
    scored = texts.groupBy("block").cogroup(replies.groupBy("block")).applyInArrow(
        _follow(words, tokens, order, prior), f"{kept}, {SCORES}")
    return scored.select(*[F.col(n).alias(c) for n, c in zip(own, keep)], "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")


def run_text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, with a model that four fifths of them train."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", held_out.alias("held_out"))
    return score_texts(documents, ~F.col("held_out"), ["doc_id", "held_out"])

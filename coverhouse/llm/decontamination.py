"""Find passages of test items in training documents, edited copies included.

Three words of an item, in a row or with one word left out between the second
and the third, seed the search. All of an item's seeds are used, as an edited copy
may keep any of them. Where a seed occurs, the words around it are looked up among the
item's; if enough of them are there, a Smith-Waterman alignment scores the
passage: replaced, added and missing words lower the score but do not hide a copy.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverhouse.llm.words import byte_classes, hashed_texts, mix

SEED_WORDS = 3
#: Places of a seed's words. Every third word may be replaced, which breaks all
#: runs of three but leaves the second form.
SEED_FORMS = ((0, 1, 2), (0, 1, 3))
MATCH, MISMATCH, GAP = 2, -1, -1
#: Share of the highest possible score from which a passage counts as a copy;
#: about every third word of an item may be replaced.
LEAST_SCORE = 0.5
#: Test items are searched for in blocks of this many characters, each a pass.
BLOCK_CHARS = 20_000_000

_TABLE = byte_classes("letters")
_FILTER_BITS = 22
_WEIGHTS = mix(np.arange(1, SEED_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def best_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Highest local alignment score of two word sequences, and the number of
    passage words up to its end."""
    steps = np.arange(len(passage) + 1) * -GAP
    row = np.zeros(len(passage) + 1, dtype=np.int64)
    best, end = 0, 0
    for word in item:
        fresh = np.zeros_like(row)
        fresh[1:] = np.maximum(row[:-1] + np.where(passage == word, MATCH, MISMATCH), row[1:] + GAP)
        # Gaps along the passage: the best earlier cell less the distance to it.
        row = np.maximum(np.maximum.accumulate(np.maximum(fresh, 0) + steps) - steps, 0)
        at = int(row.argmax())
        if row[at] > best:
            best, end = int(row[at]), at
    return best, end


def seeds_in(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, places) of all seeds in a text."""
    hashes, places = [words[:0]], [np.zeros(0, np.int64)]
    for number, form in enumerate(SEED_FORMS, 1):
        n = max(0, len(words) - form[-1])
        total = np.full(n, number, dtype=np.uint64)
        for k, at in enumerate(form):
            total += words[at:at + n] * _WEIGHTS[k]
        hashes.append(mix(total))
        places.append(np.arange(n))
    return np.concatenate(hashes), np.concatenate(places)


@dataclass
class Seeds:
    """Seeds of a block of items: sorted hashes, and for each its item and place."""

    ids: list
    items: list[np.ndarray]
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: list, items: list[np.ndarray]) -> Seeds:
        found = [seeds_in(x) for x in items]
        hashes = np.concatenate([*(h for h, _ in found), np.zeros(0, np.uint64)])
        item = np.repeat(np.arange(len(items)), [len(h) for h, _ in found])
        place = np.concatenate([*(p for _, p in found), np.zeros(0, np.int64)])
        order = np.argsort(hashes, kind="stable")
        return cls(ids, items, hashes[order], item[order], place[order])

    def filter(self) -> np.ndarray:
        """Table that tells most other hashes from seeds by their lowest bits."""
        table = np.zeros(1 << _FILTER_BITS, dtype=bool)
        table[(self.hashes & np.uint64(len(table) - 1)).astype(np.int64)] = True
        return table

    def found(self, words: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, place in a text where it would begin) of every seed there, sorted."""
        hashes, places = seeds_in(words)
        maybe = np.flatnonzero(table[(hashes & np.uint64(len(table) - 1)).astype(np.int64)])
        first = np.searchsorted(self.hashes, hashes[maybe])
        count = np.searchsorted(self.hashes, hashes[maybe], side="right") - first
        seed = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, begin = self.item[seed], np.repeat(places[maybe], count) - self.place[seed]
        order = np.lexsort((begin, item))
        return item[order], begin[order]


def copies_in(words: np.ndarray, seeds: Seeds, table: np.ndarray, least: float) -> list[tuple[int, float, int, int]]:
    """(item, score, first word, end word) of the items copied in a text, the
    best passage of each."""
    best: dict[int, tuple[float, int, int]] = {}
    items, begins = seeds.found(words, table)
    at = 0
    while at < len(items):
        # Seeds that place the item close together share one passage.
        number, begin = int(items[at]), int(begins[at])
        item = seeds.items[number]
        length = len(item)
        last = at
        while last + 1 < len(items) and items[last + 1] == number and begins[last + 1] <= begin + length // 4:
            last += 1
        start = max(0, begin - length // 4)
        passage = words[start:int(begins[last]) + length + length // 4 + 1]
        at = last + 1
        # No alignment matches more words than the passage has in common with the item.
        if np.isin(passage, item).sum() / length < least:
            continue
        score, to = best_alignment(item, passage)
        share = score / (MATCH * length)
        if share >= least and share > best.get(number, (0.0,))[0]:
            _, back = best_alignment(item[::-1], passage[:to][::-1])
            best[number] = (share, start + to - back, start + to)
    return [(item, *found) for item, found in sorted(best.items())]


def _blocks(benchmark: DataFrame) -> Iterator[Seeds]:
    """The test items in blocks of bounded size."""
    items = benchmark.where("text is not null").select("item_id", "text")
    chars = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = math.ceil(chars / BLOCK_CHARS)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        rows = rows.sort_by([("item_id", "ascending"), ("text", "ascending")])
        words = [x for _, x in hashed_texts(rows.column("text"), _TABLE)]
        yield Seeds.of(rows.column("item_id").to_pylist(), words)


def find_copies(documents: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """Test items copied in documents: ``doc_id``, ``item_id``, ``score`` (0 to
    1), and the passage as ``first_word`` and ``end_word`` (exclusive).

    Words are runs of letters and digits, case ignored. Null and empty texts
    hold nothing, and items of fewer than three words are not searched for.
    Rows stand for themselves, so repeated rows give repeated results.
    """
    schema = "doc_id bigint, item_id bigint, score double, first_word bigint, end_word bigint"
    found = documents.sparkSession.createDataFrame([], schema)
    for seeds in _blocks(benchmark):

        def scan(batches: Iterator[pa.RecordBatch], seeds: Seeds = seeds) -> Iterator[pa.RecordBatch]:
            table = seeds.filter()
            for batch in batches:
                rows = [(batch.column(0)[row].as_py(), seeds.ids[item], *rest)
                        for row, words in hashed_texts(batch.column(1), _TABLE)
                        for item, *rest in copies_in(words, seeds, table, least)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                        (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()))],
                    ["doc_id", "item_id", "score", "first_word", "end_word"])

        found = found.unionByName(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, schema))
    return found


def drop_copies(documents: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """Documents that hold no copy of a test item, with all their columns."""
    names, schema = documents.columns, documents.schema
    for seeds in _blocks(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], seeds: Seeds = seeds) -> Iterator[pa.RecordBatch]:
            table = seeds.filter()
            for batch in batches:
                yield batch.filter(pa.array([not copies_in(words, seeds, table, least) for _, words in hashed_texts(
                    batch.column(names.index("text")), _TABLE)], pa.bool_()))

        documents = documents.mapInArrow(clean, schema)
    return documents


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items copied anywhere in the corpus."""
    return find_copies(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

"""Fingerprint documents by the terms of a middle frequency band (I-Match).

Terms found in very many or very few documents say little about a text's
identity, so only those between two shares of the corpus form the lexicon. There,
a large group of copies counts as one document, or else the terms that its texts
share would seem common and leave the lexicon. A fingerprint has one hash for each of several random parts of the lexicon: the
hash of the text's distinct terms in that part, sorted. An edit changes only
the parts that hold an edited term. Parts range from a quarter of the lexicon to
a few thousandths of it, so that some stay unchanged under light and heavy edits
and in short and long texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverhouse.llm.ranges import deal_by_range, unpack
from coverhouse.llm.words import byte_classes, hashed_texts, mix, shingles

#: The band, as shares of all documents. Its lower end bounds the lexicon to
#: 2,000 times the mean number of distinct terms of a document.
LOW, HIGH = 0.0005, 0.2
#: Parts of the lexicon: this many of each size, sizes halving from a quarter.
PARTS_PER_SIZE, SIZES = 12, 8
DOCUMENTS_PER_RANGE = 5000

_TABLE = byte_classes("letters")
_EMPTY = "----"


def copy_key(words: np.ndarray) -> int:
    """Smallest hash of two successive words. Most of a group of near copies share
    it, and other texts hardly ever do."""
    return int(shingles(words, 2).min().astype(np.int64))


def large_groups(documents: DataFrame, least: float) -> dict[int, int]:
    """Sizes of the groups of copies with more than ``least`` documents, by key."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [copy_key(words) for _, words in hashed_texts(batch.column(0), _TABLE) if len(words)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64())], ["key"])

    counts = documents.select("text").mapInArrow(keys, "key bigint").groupBy("key").count()
    return {r["key"]: r["count"] for r in counts.where(F.col("count") > least).collect()}


def build_lexicon(documents: DataFrame, low: float = LOW, high: float = HIGH) -> np.ndarray:
    """Sorted hashes of the terms whose document frequency lies in the band."""
    total = documents.count()
    ranges = max(1, total // DOCUMENTS_PER_RANGE)
    groups = large_groups(documents, max(1.0, low * total))  # at most 1 / low of them
    total -= sum(size - 1 for size in groups.values())
    least, most = max(1.0, low * total), max(1.0, high * total)

    def terms(words: np.ndarray) -> list[np.ndarray]:
        found = np.unique(words)
        return [found, np.full(len(found), 1 / groups.get(copy_key(words), 1), dtype=np.float32)]

    def add_up(columns: list[np.ndarray]) -> list[np.ndarray]:
        found, at = np.unique(columns[0], return_inverse=True)
        return [found, np.bincount(at, weights=columns[1]).astype(np.float32)]

    def in_band(table: pa.Table) -> pa.Table:
        # Terms are told apart by their lower 32 bits within a range.
        found, at = np.unique(unpack(table, "term", np.uint32), return_inverse=True)
        count = np.bincount(at, weights=unpack(table, "n", np.float32)) + 0.01  # shares of groups are rounded
        kept = found[(count >= least) & (count <= most)].astype(np.int64)
        return pa.table({"term": pa.array(kept + (table.column("range")[0].as_py() << 32), pa.int64())})

    dealt = deal_by_range(documents, ranges, terms, _TABLE, {"term": np.uint32, "n": np.float32}, add_up)
    kept = dealt.groupBy("range").applyInArrow(in_band, "term bigint").toPandas()["term"].to_numpy(dtype=np.int64)
    return np.append(np.sort(kept), ranges)  # the number of ranges goes along, to find terms again


def _seeds() -> tuple[np.ndarray, np.ndarray]:
    parts = np.arange(PARTS_PER_SIZE * SIZES, dtype=np.uint64)
    share = np.uint64((1 << 62) - 1) >> (parts // np.uint64(PARTS_PER_SIZE))
    return mix(parts + np.uint64(1)), share


def fingerprint(words: np.ndarray, lexicon: np.ndarray) -> str:
    """Four hexadecimal digits for each part of the lexicon, ``----`` for a part
    without a term of the text. A text without a term in any part is named by all
    its words instead, so equal texts always have equal fingerprints."""
    terms = np.unique(words)
    name = ((terms >> np.uint64(32)) % np.uint64(lexicon[-1])).astype(np.int64) << 32 | (
        terms & np.uint64(0xFFFFFFFF)).astype(np.int64)
    held = lexicon[:-1]
    if len(held):
        known = terms[held[np.minimum(np.searchsorted(held, name), len(held) - 1)] == name]
    else:
        known = terms[:0]
    seeds, share = _seeds()
    inside = mix(known[None, :] ^ seeds[:, None]) <= share[:, None]
    if not inside.any():
        whole = hashlib.sha256(words.tobytes()).hexdigest()
        return (whole * (len(seeds) * 4 // len(whole) + 1))[:len(seeds) * 4]
    value = mix(np.where(inside, mix(known)[None, :], np.uint64(0)).sum(axis=1, dtype=np.uint64)) & np.uint64(0xFFFF)
    return "".join(f"{v:04x}" if any_in else _EMPTY for v, any_in in zip(value.tolist(), inside.any(axis=1).tolist()))


def likeness(a: str, b: str) -> float:
    """Share of equal hashes among the parts where either text has a term."""
    if a == b:
        return 1.0
    pairs = [(a[k:k + 4], b[k:k + 4]) for k in range(0, len(a), 4)]
    told = [x == y for x, y in pairs if x != _EMPTY or y != _EMPTY]
    return sum(told) / max(1, len(told))


def _with_next(documents: DataFrame) -> DataFrame:
    """Documents in runs of ascending doc_id, each run followed by the first
    document of the next as a guest; the last run is followed by the very first.

    Every run is one partition. Cuts between runs are doc_ids themselves.
    """
    runs = max(1, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", key.alias("key"))
    bounds = docs.agg(F.min("key").alias("first"), F.percentile_approx(
        "key", [k / runs for k in range(1, runs)] or [0.5], 10_000).alias("cuts")).first()
    if bounds["first"] is None:
        return docs.select("doc_id", "text", F.lit(False).alias("guest"))
    heads = [bounds["first"], *sorted(set(bounds["cuts"]) - {bounds["first"]})]
    cuts = F.array(*[F.lit(x).cast("long") for x in heads])
    own = F.size(F.filter(cuts, lambda c: c <= F.col("key"))) - 1
    is_head = F.array_contains(cuts, F.col("key"))
    places = F.when(is_head, F.array(F.struct(F.col("own").alias("run"), F.lit(False).alias("guest")), F.struct(
        F.pmod(F.col("own") - 1, F.lit(len(heads))).alias("run"), F.lit(True).alias("guest")))).otherwise(
        F.array(F.struct(F.col("own").alias("run"), F.lit(False).alias("guest"))))
    return docs.withColumn("own", own).withColumn("place", F.explode(places)).select(
        "doc_id", "text", "key", "place.*").repartitionById(len(heads), F.col("run").cast("int")).sortWithinPartitions(
        "guest", "key", "text").select("doc_id", "text", "guest")


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of an edited form of each.

    The edited text ends in the beginning of the next document by doc_id instead
    of its own second half. ``near_edited`` and ``near_next`` tell how like the
    fingerprint is to those of the edited text and of the next document. A null
    text counts as empty and a null doc_id comes first. Among equal doc_ids the
    texts decide the order. Other columns are ignored.
    """
    lexicon = build_lexicon(documents)
    names = ("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64())

    def prints(texts: list[str]) -> list[str]:
        return [fingerprint(words, lexicon) for _, words in hashed_texts(pa.array(texts, pa.large_string()), _TABLE)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []  # the last document waits for the next batch
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                rows = held + list(zip(part.column(0).to_pylist(), texts, part.column(2).to_pylist(), prints(texts)))
                pairs = [(x, y) for x, y in zip(rows, rows[1:]) if not x[2]]
                edited = [x[1][:len(x[1]) - len(x[1]) // 2] + y[1][:len(x[1]) // 2] for x, y in pairs]
                out = [(x[0], len(x[1]), hashlib.sha256(e.encode()).hexdigest(), x[3], p, likeness(x[3], p),
                        likeness(x[3], y[3])) for (x, y), e, p in zip(pairs, edited, prints(edited))]
                held = rows[-1:]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(kinds)], names)

    return _with_next(documents).mapInArrow(
        scan, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """I-Match fingerprints of the whole corpus."""
    return fingerprint_documents(spark.read.parquet(f"{folder}/documents.parquet"))

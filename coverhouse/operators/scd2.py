"""Type 2 history without a per-row loop and without MERGE.

Rows of a business key arrive in batches. Applied in order (batch, then file
position), a row opens a new version when its key has none yet, or when any
tracked attribute differs from the key's current version (null equals
null). Two changes inside one batch leave a zero-length version.

The work is split so that no single task has to hold a key's whole history:

1. Inside each (key, batch) segment, a window compares every row with the
   row before it and counts the changes so far.
2. Each segment is summarised by one row: its first and last tracked values
   and its number of inner changes (same partitioning, no extra shuffle).
3. A window over the summaries of a key (one row per batch it appears in)
   decides whether the segment's first row opens a version, how many versions
   exist before the segment, and in which later batch the next version opens.
4. The summary is joined back to the rows on (key, batch) to number the
   versions and close them.

An existing dimension is continued by passing its current rows as ``seed``:
each seed acts as the first segment of its key, keeps its version number and
is re-emitted with a new end when a later batch changes the key. Closed rows
are not touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _segment_rows(rows: DataFrame, key: str, batch: str, pos: Sequence[str],
                  tracked: Sequence[str], carry: Sequence[str],
                  seed: DataFrame | None, seed_version: str) -> DataFrame:
    keep = [key, batch, *pos, *tracked, *[c for c in carry if c not in tracked]]
    base = rows.select(*keep, F.lit(None).cast("int").alias("_seed_version"))
    if seed is not None:
        seed_rows = seed.select(
            key, batch,
            *[F.lit(None).cast(rows.schema[p].dataType).alias(p) for p in pos],
            *tracked, *[c for c in carry if c not in tracked],
            F.col(seed_version).cast("int").alias("_seed_version"))
        base = seed_rows.unionByName(base)
    seg = Window.partitionBy(key, batch).orderBy(*pos)
    run = seg.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = F.struct(*[F.col(c) for c in tracked])
    a = (base.withColumn("_t", t)
         .withColumn("_rn", F.row_number().over(seg))
         .withColumn("_prev", F.lag("_t").over(seg)))
    a = a.withColumn("_inner", ((F.col("_rn") > 1) & ~F.col("_t").eqNullSafe(F.col("_prev"))).cast("int"))
    return a.withColumn("_cum_inner", F.sum("_inner").over(run).cast("int"))


def _with_summary(a: DataFrame, key: str, batch: str) -> DataFrame:
    s = a.groupBy(key, batch).agg(
        F.min_by("_t", "_rn").alias("_first_t"),
        F.max_by("_t", "_rn").alias("_last_t"),
        F.max("_cum_inner").alias("_inner_total"),
        F.max("_seed_version").alias("_seed_v"))
    wk = Window.partitionBy(key).orderBy(batch)
    s = s.withColumn("_prev_last", F.lag("_last_t").over(wk))
    s = s.withColumn("_first_kept", (F.col("_seed_v").isNotNull()
                                     | F.col("_prev_last").isNull()
                                     | ~F.col("_first_t").eqNullSafe(F.col("_prev_last"))).cast("int"))
    s = s.withColumn("_opened", F.col("_first_kept") + F.col("_inner_total"))
    s = s.withColumn("_base", F.coalesce(F.col("_seed_v") - 1, F.lit(0)))
    earlier = wk.rowsBetween(Window.unboundedPreceding, -1)
    later = wk.rowsBetween(1, Window.unboundedFollowing)
    s = s.withColumn("_before", (F.coalesce(F.sum(F.col("_base") + F.col("_opened")).over(earlier), F.lit(0))
                                 + F.col("_base")).cast("int"))
    s = s.withColumn("_next_open", F.first(F.when(F.col("_opened") > 0, F.col(batch)), ignorenulls=True).over(later))
    s = s.select(key, batch, "_first_kept", "_inner_total", "_before", "_next_open")
    d = a.join(s, [key, batch])
    d = d.withColumn("_state_version",
                     (F.col("_before") + F.col("_first_kept") + F.col("_cum_inner")).cast("int"))
    d = d.withColumn("_kept", ((F.col("_rn") == 1) & (F.col("_first_kept") == 1)) | (F.col("_inner") == 1))
    return d


def scd2_history(rows: DataFrame, key: str, batch: str, pos: Sequence[str],
                 tracked: Sequence[str], carry: Sequence[str] = (),
                 seed: DataFrame | None = None, seed_version: str = "version",
                 version_col: str = "version", valid_from: str = "valid_from",
                 valid_to: str = "valid_to", current_col: str = "is_current") -> DataFrame:
    """Versions of every key: key, version, tracked, carry, valid_from/to, is_current.

    ``rows`` must hold non-null keys and a file position ``pos`` that is unique
    within a key and batch (staging removes repeated content first).
    ``valid_from`` is the batch value that opened the version; ``valid_to`` the
    batch that opened the next one, or null while current. With ``seed`` (the
    current rows of an existing dimension, holding ``batch`` = the batch that
    opened them) the result covers the seeds and the new versions; the caller
    unions its closed rows back.
    """
    a = _segment_rows(rows, key, batch, pos, tracked, carry, seed, seed_version)
    d = _with_summary(a, key, batch).where("_kept")
    end = F.when(F.col("_cum_inner") < F.col("_inner_total"), F.col(batch)).otherwise(F.col("_next_open"))
    extra = [c for c in carry if c not in tracked]
    return d.select(
        key,
        F.col("_state_version").alias(version_col),
        *tracked, *extra,
        F.col(batch).alias(valid_from),
        end.alias(valid_to),
        F.when(end.isNull(), 1).otherwise(0).alias(current_col))


def scd2_row_states(rows: DataFrame, key: str, batch: str, pos: Sequence[str],
                    tracked: Sequence[str], carry: Sequence[str] = (),
                    version_col: str = "state_version") -> DataFrame:
    """Every input row with the version of its key in effect right after it.

    This links a row to the version it opened, or to the current one it
    matched, without a range join.
    """
    a = _segment_rows(rows, key, batch, pos, tracked, carry, None, "version")
    d = _with_summary(a, key, batch)
    extra = [c for c in carry if c not in tracked]
    return d.select(key, batch, *pos, *tracked, *extra,
                    F.col("_state_version").alias(version_col), F.col("_kept").alias("opened"))


def current_rows(dim: DataFrame, current_col: str = "is_current") -> DataFrame:
    """The current version of each key."""
    return dim.where(F.col(current_col) == 1)


def validity_condition(at: Column, start: Column, end: Column) -> Column:
    """start <= at < end, with a null end meaning open."""
    return (start <= at) & (end.isNull() | (at < end))

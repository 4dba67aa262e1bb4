"""Point-in-time (as-of) join of facts to versioned dimension rows.

A version is valid on day ``d`` when ``start <= d`` and (``end`` is null or
``d < end``); zero-length versions (``end == start``) are never valid.
Optionally the earliest valid version of a key also covers every day before
it, so early facts still resolve.

Facts and versions of a key are laid on one time line and sorted by date, and
each fact takes the last version before it. That needs one shuffle and no join,
however many versions a key has or however long they last. The facts of a hot
key are split into parts (see ``operators.skew``), each with all of its versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from coverhouse.operators.skew import hot_keys


def as_of_join(facts: DataFrame, versions: DataFrame, fact_key: str, dim_key: str,
               at: str, start: str, end: str, select: list[str],
               extend_first: bool = True, prefix: str = "_v_", hot: dict | None = None) -> DataFrame:
    """Add to each fact the version of its key valid on date ``at``.

    ``select`` names version columns to bring along; they are returned with
    ``prefix`` so they cannot clash with fact columns. Facts with a null key
    or date get nulls. The versions of a key must not overlap. ``hot`` is the
    result of ``hot_keys`` for the facts, if it is known already.
    """
    hot = hot_keys(facts.select(fact_key), fact_key) if hot is None else hot
    listed = F.broadcast(facts.sparkSession.createDataFrame(
        list(hot.items()), facts.select(F.col(fact_key).alias("_hot")).schema.add("_parts", IntegerType())))
    parts = F.coalesce("_parts", F.lit(1))
    # Dealing by position leaves columns that nobody reads later out of the shuffle.
    position = [c for c in ("source_file", "line_no") if c in facts.columns]
    salt_from = position if len(position) == 2 else facts.columns
    line = facts.join(listed, F.col(fact_key).eqNullSafe(F.col("_hot")), "left").select(
        *facts.columns, F.col(fact_key).alias("_key"), F.pmod(F.xxhash64(*salt_from), parts).cast("int").alias("_part"),
        F.col(at).alias("_at"), F.lit(1).alias("_fact"))

    v = versions.where(F.col(dim_key).isNotNull() & (F.col(end).isNull() | (F.col(end) > F.col(start))))
    since = F.col(start)
    if extend_first:  # the earliest version has no start, which sorts first
        since = F.when(since > F.min(start).over(Window.partitionBy(dim_key)), since)
    v = v.select(F.col(dim_key).alias("_key"), since.alias("_at"), F.lit(0).alias("_fact"),
                 F.struct(F.col(end).alias("_end"), *[F.col(c).alias(c) for c in select]).alias("_version"))
    v = v.join(listed, F.col("_key") == F.col("_hot"), "left").withColumn(
        "_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_hot", "_parts")

    so_far = Window.partitionBy("_key", "_part").orderBy("_at", "_fact").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    found = line.unionByName(v, allowMissingColumns=True).withColumn(
        "_version", F.last("_version", ignorenulls=True).over(so_far)).where("_fact = 1")
    valid = F.col("_at").isNotNull() & (F.col("_version._end").isNull() | (F.col("_at") < F.col("_version._end")))
    return found.select(*facts.columns, *[F.when(valid, F.col(f"_version.{c}")).alias(prefix + c) for c in select])

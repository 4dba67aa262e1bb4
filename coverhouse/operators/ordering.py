"""Order-aware reductions that stay skew-safe.

"First row in file order" and "top n per group" are computed with partial
aggregation or a partial window limit, so a hot key never sends all of its
rows through one task: each map task forwards at most a few rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_by_order(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str], order_out: bool = False) -> DataFrame:
    """One row per ``keys`` group: the ``values`` of the row smallest in ``order``.

    Null keys form one group each, as in SQL GROUP BY. Implemented as a
    grouped ``min`` over a struct whose leading fields are the order columns,
    which Spark pre-aggregates on the map side.
    """
    order = list(order)
    values = [v for v in values if v not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(v) for v in values])
    agg = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    out = [F.col(k) for k in keys] + [F.col(f"_first.{v}").alias(v) for v in values]
    if order_out:
        out += [F.col(f"_first._o{i}").alias(c) for i, c in enumerate(order) if c not in values]
    return agg.select(*out)


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                    n: int, rank_col: str = "_rank") -> DataFrame:
    """Rows ranked 1..n per group by ``order`` (a total order is the caller's job).

    ``row_number`` filtered by a constant lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so a hot key ships at most ``n``
    rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)

"""Rules that a table declares: required values, unique values, text lengths.

Parquet tables enforce none of them. All rules of a table are counted in one
pass. A load either fails when a rule is broken or puts each broken row aside
with the rules that it breaks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A rule on one column: ``not_null``, ``unique`` or ``max_length``.

    Nulls break only ``not_null``. Of the rows that share a unique value, the
    first keeps it and the others break the rule.
    """

    column: str
    kind: str
    limit: int | None = None

    def name(self) -> str:
        return f"{self.kind}:{self.column}"

    def broken(self) -> Column:
        """Whether a row by itself breaks the rule."""
        if self.kind == "not_null":
            return F.col(self.column).isNull()
        if self.kind == "max_length":
            return F.coalesce(F.char_length(self.column) > self.limit, F.lit(False))
        raise ValueError(f"{self.kind} needs the other rows")


def count_violations(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Per rule: ``column_name``, ``rule``, ``rows_checked`` and ``violations``."""
    counts = [F.count(F.col(r.column)) - F.count_distinct(F.col(r.column)) if r.kind == "unique"
              else F.count(F.when(r.broken(), 1)) for r in rules]
    one = rows.agg(F.count(F.lit(1)).alias("rows_checked"), *[c.alias(f"n{i}") for i, c in enumerate(counts)])
    return one.select("rows_checked", F.inline(F.array(*[
        F.struct(F.lit(r.column).alias("column_name"), F.lit(r.kind).alias("rule"), F.col(f"n{i}").alias("violations"))
        for i, r in enumerate(rules)]))).select("column_name", "rule", "rows_checked", "violations")


def broken_rows(rows: DataFrame, rules: Sequence[Rule], order: Sequence[str],
                counts: Observation | None = None) -> DataFrame:
    """The rows that break a rule, with the names of all that they break in
    ``broken_rules``. ``order`` tells which of several equal values came first.

    While the result is written, ``counts`` takes the number of all rows as
    ``rows_checked`` and of those that break a rule under the rule's name."""
    flagged, names = rows, []
    for i, r in enumerate(rules):
        if r.kind == "unique":
            again = F.row_number().over(Window.partitionBy(r.column).orderBy(*order)) > 1
            flagged = flagged.withColumn(f"_broken{i}", again & F.col(r.column).isNotNull())
        else:
            flagged = flagged.withColumn(f"_broken{i}", r.broken())
        names.append(F.when(F.col(f"_broken{i}"), F.lit(r.name())))
    if counts is not None:
        flagged = flagged.observe(counts, F.count(F.lit(1)).alias("rows_checked"), *[
            F.count(name).alias(r.name()) for r, name in zip(rules, names)])
    return (flagged.withColumn("broken_rules", F.array_compact(F.array(*names))).where(F.size("broken_rules") > 0)
            .select(*rows.columns, "broken_rules"))


def require(rows: DataFrame, rules: Sequence[Rule]) -> list[Row]:
    """The counts of ``count_violations``; an error that names every broken rule and how
    many rows break it, if there is one."""
    counts = count_violations(rows, rules).collect()
    broken = [r for r in counts if r.violations]
    if broken:
        raise ValueError("rules broken: " + ", ".join(f"{r.rule}:{r.column_name} by {r.violations} rows" for r in broken))
    return counts

"""Null replacement by column type, for exports that must not hold nulls."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_DATE = datetime.date(1900, 1, 1)
DEFAULT_TEXT = "N/A"
DEFAULT_NUMBER = 0


def fill_nulls_by_type(df: DataFrame, default_date: datetime.date = DEFAULT_DATE,
                       default_text: str = DEFAULT_TEXT,
                       default_number: int = DEFAULT_NUMBER,
                       skip: tuple[str, ...] = ()) -> DataFrame:
    """Replace nulls by a default chosen from each column's type.

    Dates take ``default_date``, numbers ``default_number`` cast to the
    column's own type (so decimals keep their scale and are never truncated)
    and text ``default_text``. Non-null values are unchanged. Columns in
    ``skip`` pass through.
    """
    out: list[Column] = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if field.name in skip:
            out.append(c)
            continue
        dt = field.dataType
        if isinstance(dt, T.DateType):
            filled = F.coalesce(c, F.lit(default_date))
        elif isinstance(dt, T.NumericType):
            filled = F.coalesce(c, F.lit(default_number).cast(dt))
        elif isinstance(dt, T.StringType):
            filled = F.coalesce(c, F.lit(default_text))
        else:
            filled = c
        out.append(filled.alias(field.name))
    return df.select(*out)


def narrow_whole_floats(df: DataFrame, truncate: bool = False) -> DataFrame:
    """Cast floating columns whose non-null values are all whole numbers to long.

    One aggregate finds those columns. Decimals are never touched, so money
    keeps its cents. With ``truncate`` every floating column is cast,
    dropping fractions.
    """
    floats = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.FloatType, T.DoubleType))]
    if not floats:
        return df
    if truncate:
        whole = floats
    else:
        checks = df.agg(*[F.coalesce(F.bool_and(F.col(c) == F.floor(F.col(c))), F.lit(True)).alias(c)
                          for c in floats]).first()
        whole = [c for c in floats if checks[c]]
    return df.select(*[F.col(c).cast("long").alias(c) if c in whole else F.col(c) for c in df.columns])


def add_missing_columns(df: DataFrame, expected: dict[str, str]) -> DataFrame:
    """Add each expected column (name to SQL type) that is absent, as typed nulls."""
    missing = {c: F.lit(None).cast(t) for c, t in expected.items() if c not in df.columns}
    return df.withColumns(missing) if missing else df


def select_available(df: DataFrame, wanted: list[str]) -> DataFrame:
    """Keep the wanted columns that exist, in the wanted order and once each;
    keep everything when none of them exists."""
    present = list(dict.fromkeys(c for c in wanted if c in df.columns))
    return df.select(*present) if present else df

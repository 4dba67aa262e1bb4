"""Text rules: null tokens, cleaned codes and name splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that the daily extracts use for "no value".
NULL_TOKENS = ["", "N/A", "NULL", "nan"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens_to_null(c: str | Column, tokens: list[str] | None = None) -> Column:
    """Null out the texts that mean "no value"; other text is kept exactly."""
    c = _col(c)
    return F.when(c.isin(*(tokens if tokens is not None else NULL_TOKENS)), F.lit(None)).otherwise(c)


def region_code(c: str | Column) -> Column:
    """Cleaned lookup code: trimmed and upper-cased; null stays null."""
    return F.upper(F.trim(_col(c)))


def title_case_canonical(c: str | Column) -> Column:
    """True when the text equals its trimmed form with only the first letter
    upper case, such as 'East'; null for null."""
    c = _col(c)
    t = F.trim(c)
    canonical = F.concat(F.upper(t.substr(F.lit(1), F.lit(1))),
                         F.lower(t.substr(F.lit(2), F.length(t))))
    return c == canonical


def _words(c: Column) -> Column:
    return F.split(F.trim(c), " +")


def first_word(c: str | Column) -> Column:
    """First space-separated word of a name; null for null or blank names."""
    c = _col(c)
    w = F.element_at(_words(c), 1)
    return F.when(w == "", F.lit(None)).otherwise(w)


def last_word(c: str | Column) -> Column:
    """Last space-separated word of a name with at least two words, else null."""
    c = _col(c)
    words = _words(c)
    return F.when(F.size(words) > 1, F.element_at(words, -1))

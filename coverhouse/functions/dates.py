"""Date text parsing.

Source systems send dates as text in three layouts, mixed even within one
file. A value is parsed by the first layout whose shape it has; any other
text, and any impossible calendar date such as 31 February, becomes null.
Each layout is gated by a regular expression so that acceptance does not
depend on formatter leniency.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts, tried in this order: the shape a value must have and
# the Spark datetime pattern that reads it.
DATE_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),       # 2013-04-07
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),     # 4/7/2013
    (r"^\d{2}-[A-Za-z]{3}-\d{4}$", "dd-MMM-yyyy"),  # 07-Apr-2013
]

# Texts that mean "no value" in a date column.
MISSING_DATE_TEXTS = ["", "N/A", "NULL"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_text(c: str | Column) -> Column:
    """Parse date text by the accepted layouts; anything else gives null."""
    c = _col(c)
    expr = None
    for shape, pattern in DATE_LAYOUTS:
        parsed = F.try_to_date(c, pattern)
        expr = F.when(c.rlike(shape), parsed) if expr is None else expr.when(c.rlike(shape), parsed)
    return expr


def date_text_class(c: str | Column) -> Column:
    """Classify date text as 'parsed', 'missing' or 'invalid'."""
    c = _col(c)
    return (F.when(parse_date_text(c).isNotNull(), F.lit("parsed"))
            .when(c.isNull() | c.isin(*MISSING_DATE_TEXTS), F.lit("missing"))
            .otherwise(F.lit("invalid")))

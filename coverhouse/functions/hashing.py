"""Row fingerprints for change detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _encode(c: Column) -> Column:
    # Each value is written as "<length>:<text>", and null as a lone "~", so
    # that null, '' and the text 'NULL' differ and no value can run into its
    # neighbour: (a, null) and (null, a) encode differently.
    text = c.cast("string")
    return F.when(text.isNull(), F.lit("~")).otherwise(
        F.concat(F.length(text).cast("string"), F.lit(":"), text))


def row_fingerprint(*cols: str | Column) -> Column:
    """SHA-256 (64 lower-case hex characters) over length-prefixed values.

    Dates are encoded as yyyy-MM-dd text. Equal fingerprints mean equal values
    position by position, with null equal only to null.
    """
    parts = [_encode(F.col(c) if isinstance(c, str) else c) for c in cols]
    return F.sha2(F.concat_ws("|", *parts), 256)

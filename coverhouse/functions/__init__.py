"""Column expressions shared by the warehouse jobs."""

from coverhouse.functions.dates import date_text_class, parse_date_text
from coverhouse.functions.text import (
    first_word, last_word, null_tokens_to_null, region_code, title_case_canonical,
)
from coverhouse.functions.hashing import row_fingerprint
from coverhouse.functions.fill import (
    add_missing_columns, fill_nulls_by_type, narrow_whole_floats, select_available,
)

__all__ = [
    "parse_date_text", "date_text_class", "first_word", "last_word",
    "null_tokens_to_null", "region_code", "title_case_canonical",
    "row_fingerprint", "fill_nulls_by_type", "narrow_whole_floats", "add_missing_columns",
    "select_available",
]

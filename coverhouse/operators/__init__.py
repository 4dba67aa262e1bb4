"""Reusable DataFrame operators."""

from coverhouse.operators.ordering import first_by_order, top_n_per_group
from coverhouse.operators.keys import dense_ids, keys_above, unique_ids
from coverhouse.operators.scd2 import scd2_history, scd2_row_states, current_rows
from coverhouse.operators.asof import as_of_join
from coverhouse.operators.skew import hot_keys, salted_lookup

__all__ = [
    "first_by_order", "top_n_per_group", "dense_ids", "keys_above", "unique_ids",
    "scd2_history", "scd2_row_states", "current_rows", "as_of_join", "hot_keys", "salted_lookup",
]

"""Generic DataFrame operators: de-duplication, merges, joins and checks."""

from martlet.operators.joins import (
    MAX_BROADCAST_ROWS,
    attach_single_row,
    broadcast_if_small,
    flag_missing_keys,
    flag_missing_keys_many,
    is_small,
    left_join_skipping_nulls,
)
from martlet.operators.merge import (
    insert_missing_members,
    lookup_key_by_name,
    upsert_dimension,
    upsert_fact,
)
from martlet.operators.rows import (
    add_default_members,
    dedupe_last_wins,
    default_null_keys,
    drop_helper_columns,
    nan_to_null,
    without_reserved_keys,
)

__all__ = [
    "MAX_BROADCAST_ROWS", "add_default_members", "attach_single_row", "broadcast_if_small",
    
    "dedupe_last_wins", "default_null_keys", "drop_helper_columns",
    "flag_missing_keys", "flag_missing_keys_many", "insert_missing_members", "is_small", "left_join_skipping_nulls",
    "lookup_key_by_name", "nan_to_null", "upsert_dimension", "upsert_fact",
    "without_reserved_keys",
]

"""Column-level helpers for decoding and encoding the dump wire format."""

from cinelytics.functions.cleaning import (
    AGE_FUNCTION_SQL,
    NULL_MARKER,
    age_if_living,
    boolean_to_flag,
    clean_null_marker,
    current_year,
    flag_to_boolean,
    join_list,
    parse_int,
    parse_rating,
    register_sql_functions,
    split_list,
)

__all__ = [
    "AGE_FUNCTION_SQL",
    "NULL_MARKER",
    "age_if_living",
    "boolean_to_flag",
    "clean_null_marker",
    "current_year",
    "flag_to_boolean",
    "join_list",
    "parse_int",
    "parse_rating",
    "register_sql_functions",
    "split_list",
]

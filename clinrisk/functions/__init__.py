"""Column expressions shared by the operators; all are Spark built-ins."""

from clinrisk.functions.columns import (
    CSV_NULL_TOKENS,
    STORE_NULL_MARKER,
    first_year,
    hash_order,
    map_codes,
    nan_to_null,
    null_if_in,
    parse_finite_number,
    signed_log1p,
    strip,
    truncate_to_int,
)

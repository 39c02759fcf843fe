"""Column expressions shared by every job: text splitting, strict parsing, hashing."""

from taxflow.functions.hashing import bucket_of, draw, draw_below, draw_between, java_string_hash, uuid4_from
from taxflow.functions.numbers import (
    format_zip,
    in_path_year,
    parse_digits,
    parse_int,
    path_year,
    repair_zip,
)
from taxflow.functions.text import (
    case_insensitive,
    csv_field,
    csv_fields,
    field,
    ignore_case,
    is_blank,
    join_fields,
    quoted_field,
    quoted_fields,
    split_all_fields,
    split_fields,
    strip_controls,
    unquote,
)

__all__ = [
    "bucket_of", "draw", "draw_below", "draw_between", "java_string_hash", "uuid4_from",
    "format_zip", "in_path_year", "parse_digits", "parse_int", "path_year", "repair_zip",
    "case_insensitive", "csv_field", "csv_fields", "field", "ignore_case", "is_blank", "join_fields", "quoted_field", "quoted_fields",
    "split_all_fields", "split_fields", "strip_controls", "unquote",
]

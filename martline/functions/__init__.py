"""Column expressions (``Column`` in, ``Column`` out)."""

from martline.functions.columns import (
    archive_date,
    ascii_upper,
    blank_to_null,
    blanks_to_delimiter,
    delete_chars,
    field,
    format_timestamp,
    full_name,
    is_positive_price,
    line_amount,
    parse_bigint,
    parse_ctime,
    parse_double,
    replace_values,
    select_fields,
    squeeze_spaces,
    to_bigint,
)

__all__ = [
    "archive_date",
    "ascii_upper",
    "blank_to_null",
    "blanks_to_delimiter",
    "delete_chars",
    "field",
    "format_timestamp",
    "full_name",
    "is_positive_price",
    "line_amount",
    "parse_bigint",
    "parse_ctime",
    "parse_double",
    "replace_values",
    "select_fields",
    "squeeze_spaces",
    "to_bigint",
]

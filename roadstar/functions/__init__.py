"""Column expressions for cleaning and typing accident records."""

from roadstar.functions.calendar import calendar_attributes
from roadstar.functions.csvline import decode_latin1, split_fields, split_line, unquote
from roadstar.functions.parsing import (
    coerce_count,
    parse_date,
    parse_decimal_comma,
    parse_time,
    round_half_up_ratio,
)
from roadstar.functions.text import clean_text, normalize_name, normalize_state, null_markers, strip

__all__ = [
    "calendar_attributes",
    "clean_text",
    "coerce_count",
    "decode_latin1",
    "normalize_name",
    "normalize_state",
    "null_markers",
    "parse_date",
    "parse_decimal_comma",
    "parse_time",
    "round_half_up_ratio",
    "split_fields",
    "split_line",
    "strip",
    "unquote",
]

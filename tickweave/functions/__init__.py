"""Column expressions shared by the operators (all JVM-side built-ins)."""

from tickweave.functions.text import decode_utf8, utf16_length, code_points
from tickweave.functions.parse import (
    strict_timestamp, plain_decimal, plain_integer, decimal_number_text,
    minute_of, minute_start, is_json_object, single_json,
)
from tickweave.functions.format import clock12_text, average_text, utc_text, utc_date

__all__ = [
    "decode_utf8", "utf16_length", "code_points", "strict_timestamp",
    "plain_decimal", "plain_integer", "decimal_number_text", "minute_of",
    "minute_start", "is_json_object", "single_json", "clock12_text", "average_text", "utc_text", "utc_date",
]

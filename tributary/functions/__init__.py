"""Column expressions: text, money, payloads, seeded draws and time windows."""

from tributary.functions.money import exact_sum_cents, exact_total, mean_per_row, nearest_double_quotient, to_cents
from tributary.functions.payload import byte_length, json_payload, parse_json_object, utf8_text
from tributary.functions.seeded import uniform_integer
from tributary.functions.text import (
    contains_ignoring_case,
    ends_with_digit,
    in_vocabulary_ignoring_case,
    is_unsigned_integer,
    nonspace_length,
    split_on,
    split_tokens,
    unsigned_integer_value,
    vowel_count,
)

__all__ = [
    "byte_length",
    "contains_ignoring_case",
    "ends_with_digit",
    "exact_sum_cents",
    "exact_total",
    "in_vocabulary_ignoring_case",
    "is_unsigned_integer",
    "json_payload",
    "mean_per_row",
    "nearest_double_quotient",
    "nonspace_length",
    "parse_json_object",
    "split_on",
    "split_tokens",
    "to_cents",
    "uniform_integer",
    "unsigned_integer_value",
    "utf8_text",
    "vowel_count",
]

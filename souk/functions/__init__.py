"""Column expressions shared by the operators (all JVM-side built-ins)."""

from souk.functions.numbers import clamp, parse_number, round_cents, to_cents, truncate_to_int
from souk.functions.text import MISSING_TOKENS, fill_missing, normalize_email, null_missing
from souk.functions.times import in_date_range, parse_iso_date, parse_iso_timestamp

__all__ = [
    "MISSING_TOKENS",
    "clamp",
    "fill_missing",
    "in_date_range",
    "normalize_email",
    "null_missing",
    "parse_iso_date",
    "parse_iso_timestamp",
    "parse_number",
    "round_cents",
    "to_cents",
    "truncate_to_int",
]

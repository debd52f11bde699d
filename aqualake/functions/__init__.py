"""Column expressions used by the operators and layer builders."""

from aqualake.functions.dates import (
    calendar_parts,
    parse_day,
    parse_day_or_day_time,
    parse_iso_date_time,
    parse_timestamp,
    utc_day,
)
from aqualake.functions.numbers import is_plain_decimal, parse_decimal, parse_integer, percent_half_up
from aqualake.functions.status import compliance_status
from aqualake.functions.text import (
    capitalize_words,
    clean_text,
    comma_to_dot,
    strip_whitespace,
    titlecase_letter_runs,
    trim_spaces,
    upper_code,
)

__all__ = [
    "calendar_parts",
    "capitalize_words",
    "clean_text",
    "comma_to_dot",
    "compliance_status",
    "is_plain_decimal",
    "parse_day",
    "parse_day_or_day_time",
    "parse_decimal",
    "parse_integer",
    "parse_iso_date_time",
    "parse_timestamp",
    "percent_half_up",
    "strip_whitespace",
    "titlecase_letter_runs",
    "trim_spaces",
    "upper_code",
    "utc_day",
]

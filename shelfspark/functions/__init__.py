"""Column expressions shared by the operators. All are built-in Spark expressions."""

from shelfspark.functions.dates import (
    date_to_day_key,
    day_key_to_date,
    parse_text_date,
    saturday_on_or_before,
    yyyymmdd,
)
from shelfspark.functions.keys import hex_tiebreak, lenient_int_key, md5_unit_below

__all__ = [
    "date_to_day_key",
    "day_key_to_date",
    "parse_text_date",
    "saturday_on_or_before",
    "yyyymmdd",
    "hex_tiebreak",
    "lenient_int_key",
    "md5_unit_below",
]

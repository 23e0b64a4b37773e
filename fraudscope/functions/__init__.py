"""Column expressions shared by the operators; all are built-in Spark functions."""

from fraudscope.functions.calendar import utc_day, utc_hour_start
from fraudscope.functions.parsing import lenient_int, lenient_number, range_piece, strip_space

__all__ = [
    "lenient_int",
    "lenient_number",
    "range_piece",
    "strip_space",
    "utc_day",
    "utc_hour_start",
]

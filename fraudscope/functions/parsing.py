"""Lenient parsing of the numbers that raw exports deliver as text.

Exports hold flags such as ``' 1'``, ``'1.0'``, ``'TRUE'`` or ``'n/a'``. Spark's
ANSI casts raise on such values, and ``try_cast`` alone turns ``'1.0'`` into
NULL, so these expressions match an explicit pattern first and cast only what
matched. They stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A decimal number: optional sign, digits, optionally a point and digits.
DECIMAL_PATTERN = r"^[+-]?[0-9]+([.][0-9]+)?$"
#: The integer part of such a number.
INTEGER_PART_PATTERN = r"^([+-]?[0-9]+)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def lenient_int(c: str | Column, default: int | None = 0) -> Column:
    """Integer part of a trimmed decimal number if it fits in 32 bits, else ``default``.

    ``'1.0'`` gives 1, ``' 7 '`` gives 7; ``'TRUE'``, ``''``, ``'1e2'``,
    ``'3000000000'`` and NULL give ``default``.
    """
    text = strip_space(c)
    parsed = F.when(
        text.rlike(DECIMAL_PATTERN),
        F.regexp_extract(text, INTEGER_PART_PATTERN, 1).try_cast("int"),
    )
    if default is None:
        return parsed
    return F.coalesce(parsed, F.lit(default).cast("int"))


def lenient_number(c: str | Column) -> Column:
    """Value of a trimmed decimal number as a double; anything else is NULL."""
    text = strip_space(c)
    return F.when(text.rlike(DECIMAL_PATTERN), text.cast("double"))


def range_piece(c: str | Column, index: int, sep: str = "-") -> Column:
    """The ``index``-th piece (0-based) of a ``low-high`` text, read leniently.

    The text is split at every ``sep``; a missing or unreadable piece is NULL, so
    ``'Oct-15'`` gives NULL then 15 and ``'-41-58'`` gives NULL then 41.
    """
    pieces = F.split(_col(c), _regex_literal(sep))
    return lenient_int(F.get(pieces, index), default=None)


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)

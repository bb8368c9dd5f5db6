"""Strict parsing of integers from landed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a field before it is parsed:
# space, tab, carriage return and line feed.
FIELD_BLANKS = " \t\r\n"

# An optional sign followed by one or more ASCII digits, and nothing else.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """The signed 64-bit value of ``text``, or null when it is not one.

    After trimming blanks the text must be an optional ``+``/``-`` and ASCII
    digits (leading zeros allowed) whose value fits in a long. Decimals,
    exponents, hex, full-width digits, surrounding words and overflow give
    null. ``-0`` gives 0.
    """
    trimmed = F.btrim(text, F.lit(FIELD_BLANKS))
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))


def edge_fields(line: Column) -> tuple[Column, Column]:
    """``(src, dst)`` of an edge-list line, each null when the line is invalid.

    The line is split at every comma; the first two fields must both parse
    with :func:`strict_long`, and later fields are ignored.
    """
    parts = F.split(line, ",", -1)
    first = strict_long(F.try_element_at(parts, F.lit(1)))
    second = strict_long(F.try_element_at(parts, F.lit(2)))
    both = first.isNotNull() & second.isNotNull()
    return F.when(both, first), F.when(both, second)

"""Numeric expressions with the rounding and text forms the reports use."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, places: int = 2) -> Column:
    """Round to ``places`` decimals with ties to even on the scaled double.

    ``rint(x * 100) / 100`` rounds the binary value the way NumPy does:
    0.125 gives 0.12. Spark's ``round`` sends ties up and ``bround`` works on
    the decimal text, which differs for values such as 0.545.
    """
    scale = float(10 ** places)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def plain_number(text: Column) -> Column:
    """Text written as a decimal number, as a double; null for anything else.

    A cast alone would also take ``NaN``, ``Infinity`` and Java forms such as ``18.1d``.
    """
    return F.when(F.regexp_like(text, F.lit(PLAIN_NUMBER)), text.try_cast("double"))


def shortest_text(value: Column) -> Column:
    """The shortest decimal text that reads back to the same double (3.0, 2.75)."""
    return value.cast("string")

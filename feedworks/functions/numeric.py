"""Money and number parsing that never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedworks.functions.text import strip_ws

_DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"
_FLOAT_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_INT_TEXT = r"^[+-]?[0-9]+$"


def parse_currency(c: Column) -> Column:
    """Amount from money text: drop ``$`` and ``,``, trim, read sign/digits/fraction.

    No currency conversion: ``"(5.00)"`` and ``"€5"`` are NULL, and a decimal
    comma is misread (``"1.234,56"`` gives 1.23456).
    """
    t = strip_ws(F.translate(c.cast("string"), "$,", ""))
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def text_to_double(c: Column) -> Column:
    """Trimmed text as sign, digits, optional fraction and exponent, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(_FLOAT_TEXT), t.try_cast("double"))


def text_to_int(c: Column, type_name: str = "int") -> Column:
    """Trimmed text as sign and digits within the integer type's range, else NULL."""
    t = strip_ws(c)
    return F.when(t.rlike(_INT_TEXT), t.try_cast(type_name))


def exact_sum(c: Column) -> Column:
    """Sum of double amounts as decimals, so the order of the rows cannot change its
    last digits. Amounts too large for that are added as they are."""
    exact = c.try_cast("decimal(28,6)")
    small, large = F.sum(exact).cast("double"), F.sum(F.when(exact.isNull(), c))
    return F.coalesce(small + large, small, large)

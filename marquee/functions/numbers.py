"""Number parsing for values exported as text (CSV snapshots)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal or exponent notation, nothing else (no spaces, no NaN or Infinity).
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An id written as digits, optionally followed by ".0" as pandas writes floats.
ID_TEXT = r"^[0-9]+(\.0)?$"


def decimal_text(text: Column) -> Column:
    """DOUBLE from decimal or exponent text; any other text gives NULL."""
    return F.when(text.rlike(DECIMAL), text.try_cast("double"))


def whole_number_text(text: Column, dtype: str = "int") -> Column:
    """A whole number written as decimal text (``12``, ``12.0``, ``1.2e1``).

    Fractions, out-of-range values and non-numeric text give NULL.
    """
    value = decimal_text(text)
    return F.when(value == F.floor(value), value.try_cast(dtype))


def id_text(text: Column) -> Column:
    """BIGINT key from digits with an optional ``.0``; anything else is NULL."""
    return F.when(text.rlike(ID_TEXT), F.regexp_replace(text, r"\.0$", "").try_cast("bigint"))

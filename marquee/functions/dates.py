"""Date parsing that never fails on outside text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_date(text: Column) -> Column:
    """A DATE from ``YYYY-MM-DD`` text naming a real calendar day, else NULL.

    Empty text, other layouts, surrounding spaces and impossible days such as
    ``2021-02-30`` give NULL; a parsed date printed back equals the input.
    ``try_to_date`` keeps this safe under ANSI mode, where a cast would throw.
    """
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(
        text.rlike(ISO_DATE) & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed
    )

"""Filing period parsing.

A period is the first day of a quarter. Files write it as ISO ``yyyy-MM-dd`` or as
``dd/MM/yyyy``; anything else (a time part, empty text) is not a period.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
DAY_FIRST_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_period(c: Column | str) -> Column:
    """ISO date first, then day-first; impossible dates and other text give NULL."""
    c = _col(c)
    return (
        F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-M-d"))
        .when(c.rlike(DAY_FIRST_DATE), F.try_to_date(c, "d/M/yyyy"))
        .otherwise(F.lit(None).cast("date"))
    )


def period_label(c: Column | str) -> Column:
    """'2025Q3' for a date in the third quarter of 2025; NULL for NULL."""
    c = _col(c)
    return F.concat(F.year(c).cast("string"), F.lit("Q"), F.quarter(c).cast("string"))

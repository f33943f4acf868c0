"""Year and quarter from archive names and paths.

Archive names spell the quarter many ways: ``1T2025``, ``2025_2_trimestre``,
``3t2024``, ``4-trim-2024``, ``2º_2025``, ``2nd_quarter``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A digit and what marks it as a quarter: "tri" begins the Portuguese words, and a "t" alone must end its word or stand before a digit.
QUARTER_PATTERN = r"(?iu)(?<![0-9])([1-4])[ _-]?(?:t(?:ri|(?=[0-9]|\b))|º|st|nd|rd|th)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def detect_quarter(c: Column | str) -> Column:
    """Quarter number 1-4 named in the text, or 0 when none is found (NULL for NULL)."""
    c = _col(c)
    found = F.regexp_extract(c, QUARTER_PATTERN, 1)
    return F.when(c.isNull(), F.lit(None).cast("int")).otherwise(
        F.coalesce(found.try_cast("int"), F.lit(0))
    )


def file_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def folder_year(path: Column | str) -> Column:
    """The folder directly above the file when it is exactly four digits, else NULL."""
    y = F.regexp_extract(_col(path), r"(?:^|/)([0-9]{4})/[^/]*$", 1)
    return F.when(y != "", y.cast("int"))


def first_year(text: Column | str) -> Column:
    """The first run of exactly four digits in the text, else NULL."""
    y = F.regexp_extract(_col(text), r"(?<![0-9])([0-9]{4})(?![0-9])", 1)
    return F.when(y != "", y.cast("int"))


def quarter_start(year: Column, quarter: Column) -> Column:
    """First day of the quarter; NULL when year is NULL or quarter is not 1-4."""
    return F.when(year.isNotNull() & quarter.between(1, 4), F.make_date(year, quarter * 3 - 2, F.lit(1)))

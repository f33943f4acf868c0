"""Money parsing. Amounts are kept as ``decimal(18,2)``, never as binary floats."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_locale_amount(c: Column | str, junk: int | None = 0) -> Column:
    """Brazilian-formatted text ('1.234,56') to decimal(18,2).

    Every '.' is a thousands separator and is deleted, then ',' becomes the decimal
    point. Text that is not then a number gives ``junk``; NULL stays NULL. So '1234.56'
    reads as 123456.00, as the filings' producer intends.
    """
    c = _col(c)
    normalised = F.replace(F.replace(c, F.lit("."), F.lit("")), F.lit(","), F.lit("."))
    parsed = F.coalesce(normalised.try_cast(MONEY), F.lit(junk).cast(MONEY))
    return F.when(c.isNull(), F.lit(None).cast(MONEY)).otherwise(parsed)


def parse_plain_amount(c: Column | str, *, swap_comma: bool = True, junk_as_zero: bool = False) -> Column:
    """Number without thousands separators; optionally ',' as the decimal point.

    With ``junk_as_zero`` unparseable or missing text becomes 0, otherwise NULL.
    """
    c = _col(c)
    text = F.replace(c, F.lit(","), F.lit(".")) if swap_comma else c
    parsed = text.try_cast(MONEY)
    return F.coalesce(parsed, F.lit(0).cast(MONEY)) if junk_as_zero else parsed

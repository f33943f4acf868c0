"""Display formatting of money, as the dashboard shows it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NBSP = "\u00a0"  # no-break space between the symbol and the number


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_brl(c: Column | str) -> Column:
    """'R$ 1.234,56' with a no-break space; negatives as '-R$ 12,50'; NULL as 'R$ 0,00'."""
    c = F.coalesce(_col(c), F.lit(0))
    us_style = F.format_number(F.abs(c), 2)  # '1,234.56'
    brazilian = F.translate(us_style, ",.", ".,")
    sign = F.when(c < 0, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.lit("R$" + NBSP), brazilian)


def in_billions(c: Column | str) -> Column:
    """Amount divided by one billion, as a double for charts."""
    return _col(c).cast("double") / F.lit(1_000_000_000.0)

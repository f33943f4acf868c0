"""Shared building blocks of the warehouse queries.

Domain rules that every warehouse answer depends on:

* Balances are year-to-date (YTD): a quarter's value already contains the earlier
  quarters of the same calendar year, so values are never summed across quarters.
* Account codes form a hierarchy by prefix and 9-character codes are the leaves;
  totals use leaves only, so parents are not counted twice.
* "Latest" is one date for the whole table: the maximum period over all fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF_LENGTH = 9
TOTAL = "decimal(28,2)"
RATIO = "decimal(38,6)"


def leaf_rows(facts: DataFrame, account: str = "conta_contabil", leaf_length: int = LEAF_LENGTH) -> DataFrame:
    """Rows whose account code is a leaf of the hierarchy."""
    return facts.filter(F.length(account) == leaf_length)


def carrier_balances(facts: DataFrame) -> DataFrame:
    """``facts`` with one row per carrier and quarter for its leaves, and one for its other accounts.

    It has the columns of ``facts`` that totals are made from, so every query on totals, carriers or quarters gives
    the same answer over it. A job with several of them stores it once and scans the facts a single time.
    """
    leaf = F.length("conta_contabil") == LEAF_LENGTH
    groups = facts.groupBy("reg_ans", "data_trimestre", leaf.alias("leaf"))
    return groups.agg(F.min("conta_contabil").alias("conta_contabil"), F.sum("vl_saldo_final").cast(TOTAL).alias("vl_saldo_final")).drop("leaf")


def latest_period(facts: DataFrame, period: str = "data_trimestre") -> Column:
    """The table-wide maximum period, as a scalar subquery evaluated once."""
    return facts.select(F.max(period)).scalar()


def rows_at_latest(facts: DataFrame, period: str = "data_trimestre") -> DataFrame:
    """Rows at the table's latest period (one date for everybody, not per carrier)."""
    return facts.filter(F.col(period) == latest_period(facts, period))


def divide_rounded(num: Column, den: Column, scale: int) -> Column:
    """num / den rounded half-up to ``scale`` decimals, exactly.

    Both operands are cents-precise decimals narrow enough that Spark's decimal
    division keeps 14 fractional digits, so the final half-up rounding is decided
    on the exact quotient rather than on a rounded one.
    """
    q = num.cast("decimal(24,2)") / den.cast("decimal(20,2)")
    return F.round(q, scale)


def ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    The limit runs first (a distributed top-k: each partition keeps its own k
    best rows), so the numbering window only ever sees ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))

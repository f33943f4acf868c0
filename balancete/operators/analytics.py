"""Warehouse analytics over the expense fact and the carrier dimension.

Every query aggregates the fact down to one row per carrier (and period) before it
touches the dimension, so joins and windows only ever see pre-aggregated rows: a
carrier holding a third of the fact costs one row per quarter here, not a skewed
partition. Sums of ``decimal(18,2)`` widen to ``decimal(28,2)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.functions.money import format_brl, in_billions
from balancete.functions.tax_ids import mask_tax_id, repair_tax_id
from balancete.operators.common import (
    RATIO,
    TOTAL,
    carrier_balances,
    divide_rounded,
    leaf_rows,
    ranked,
    rows_at_latest,
)
from balancete.sources.tables import Tables
from balancete.workspace import materialize

KEY = "reg_ans"
PERIOD = "data_trimestre"
AMOUNT = "vl_saldo_final"


# --------------------------------------------------------------------------- YTD


def carrier_period_ytd(facts: DataFrame) -> DataFrame:
    """Year-to-date expense per carrier and quarter: the sum of its leaf balances.

    Carriers missing from the dimension count too; repeated rows all count.
    """
    return (
        leaf_rows(facts)
        .groupBy(KEY, PERIOD)
        .agg(F.sum(AMOUNT).cast(TOTAL).alias("ytd"))
    )


def period_bounds(facts: DataFrame) -> DataFrame:
    """First and last quarter among leaf rows (both NULL without leaf rows)."""
    return leaf_rows(facts).agg(F.min(PERIOD).alias("first_dt"), F.max(PERIOD).alias("last_dt"))


def _named_ytd(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """YTD rows of carriers that have a dimension row, with their name."""
    return carrier_period_ytd(facts).join(dim.select(KEY, "razao_social"), KEY, "inner")


def pivot_periods(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Per carrier: YTD at the first quarter, the largest YTD in between, YTD at the last.

    The one-row bounds are broadcast (their size is fixed at one row).
    """
    bounds = F.broadcast(period_bounds(facts))
    ytd = _named_ytd(facts, dim).crossJoin(bounds)
    at_first = F.col(PERIOD) == F.col("first_dt")
    at_last = F.col(PERIOD) == F.col("last_dt")
    return ytd.groupBy(KEY, "razao_social").agg(
        F.max(F.when(at_first, F.col("ytd"))).alias("q1_ytd"),
        F.max(F.when(~at_first & ~at_last, F.col("ytd"))).alias("q2_ytd"),
        F.max(F.when(at_last, F.col("ytd"))).alias("q3_ytd"),
    )


def _growth_columns(first, middle, last) -> list:
    last_q = (last - middle).cast(TOTAL)
    growth = divide_rounded((last_q - first) * 100, first, 6).cast(RATIO)
    return [first.cast(TOTAL).alias("first_q_val"), last_q.alias("last_q_val"), growth.alias("growth_pct")]


def expense_growth(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Growth from the first quarter's expense to the last quarter's own expense.

    The last quarter's expense is de-accumulated as YTD(last) - YTD(middle). Carriers
    need a positive first value and both other values.
    """
    p = pivot_periods(facts, dim).filter(
        (F.col("q1_ytd") > 0) & F.col("q2_ytd").isNotNull() & F.col("q3_ytd").isNotNull()
    )
    return p.select(KEY, "razao_social", *_growth_columns(F.col("q1_ytd"), F.col("q2_ytd"), F.col("q3_ytd")))


def top_growth(facts: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` carriers with the highest growth, ties by carrier id."""
    g = expense_growth(facts, dim)
    top = ranked(g, [F.col("growth_pct").desc(), F.col(KEY).asc()], k)
    return top.select("rank", KEY, "razao_social", "first_q_val", "last_q_val", "growth_pct")


def yearly_growth(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Q1-to-Q3 growth within every calendar year, Q3 de-accumulated as Q3 - Q2."""
    ytd = _named_ytd(facts, dim).withColumn("year", F.year(PERIOD))

    def at(month: int):
        return F.max(F.when(F.month(PERIOD) == month, F.col("ytd")))

    per_year = ytd.filter(F.dayofmonth(PERIOD) == 1).groupBy(KEY, "razao_social", "year").agg(
        at(1).alias("q1"), at(4).alias("q2"), at(7).alias("q3")
    )
    ok = per_year.filter((F.col("q1") > 0) & F.col("q2").isNotNull() & F.col("q3").isNotNull())
    return ok.select(
        KEY, "razao_social", F.col("year").cast("int").alias("year"),
        *_growth_columns(F.col("q1"), F.col("q2"), F.col("q3")),
    )


def _previous_in_year(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Adds ``prev_value``: the value at the immediately preceding quarter of the same year.

    NULL for Q1 and when that quarter is absent. The window runs over rows already
    aggregated to one per key and quarter, so a partition holds at most four rows.
    """
    w = Window.partitionBy(*keys, F.year(PERIOD)).orderBy(PERIOD)
    prev_period = F.lag(PERIOD).over(w)
    prev_value = F.lag(value).over(w)
    adjacent = prev_period == F.add_months(F.col(PERIOD), -3)
    return df.withColumn("prev_value", F.when(adjacent, prev_value))


def quarterly_expense_series(facts: DataFrame) -> DataFrame:
    """Each carrier's own expense per quarter, undoing the YTD accumulation.

    Q1 is its YTD; later quarters subtract the preceding quarter of the same year,
    and are NULL when that quarter is missing.
    """
    ytd = _previous_in_year(carrier_period_ytd(facts), [KEY], "ytd")
    is_q1 = (F.month(PERIOD) == 1) & (F.dayofmonth(PERIOD) == 1)
    value = F.when(is_q1, F.col("ytd")).otherwise(F.col("ytd") - F.col("prev_value"))
    return ytd.select(KEY, PERIOD, "ytd", value.cast(TOTAL).alias("quarter_value"))


def carrier_quarter_expense_by_state(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Single-quarter expense per state; carriers without the preceding quarter are counted, not summed."""
    quarters = quarterly_expense_series(facts).join(dim.select(KEY, "uf"), KEY)
    value = F.col("quarter_value")
    return quarters.groupBy("uf", PERIOD).agg(
        F.sum(value).cast(TOTAL).alias("quarter_expense"),
        F.count(value).alias("carriers"),
        F.count_if(value.isNull()).alias("carriers_unknown"),
    )


def forecast_quarter_expense(facts: DataFrame) -> DataFrame:
    """Forecasts of each carrier's expense for the coming quarter and, as a test, for the latest one.

    The candidates are the last known quarter, the mean of the last four quarters' values, the middle between both,
    and the same quarter a year before. All carriers use the one that erred least over the quarters before the
    forecast's own, so that no forecast knows a value of its quarter or of a later one.
    """
    known = materialize(quarterly_expense_series(facts).where("quarter_value IS NOT NULL"), "quarter-values")
    latest = known.select(F.max(PERIOD)).scalar()
    coming = known.groupBy(KEY).agg(F.lit(None).cast(TOTAL).alias("actual")).withColumn(PERIOD, F.add_months(latest, 3))
    rows = known.select(KEY, PERIOD, F.col("quarter_value").alias("actual")).unionByName(coming)
    value = F.col("actual").cast("double")
    by_quarter = Window.partitionBy(KEY).orderBy(F.year(PERIOD) * 4 + F.quarter(PERIOD))
    last = F.last(value).over(by_quarter.rangeBetween(Window.unboundedPreceding, -1))
    mean = F.coalesce(F.avg(value).over(by_quarter.rangeBetween(-4, -1)), last)
    year_before = F.coalesce(F.first(value).over(by_quarter.rangeBetween(-4, -4)), last)
    guesses = F.array(last, mean, (last + mean) / 2, year_before)
    guessed = materialize(rows.select(KEY, PERIOD, "actual", guesses.alias("guesses")).where(F.col("guesses")[0].isNotNull()), "guesses")

    def least_wrong(tested: Column) -> Column:
        wrong = [F.sum(F.when(tested, F.abs(F.col("guesses")[k] - value))) for k in range(4)]
        return F.array_min(F.array(*(F.struct(F.coalesce(error, F.lit(0.0)).alias("error"), F.lit(k).alias("guess")) for k, error in enumerate(wrong))))["guess"]

    chosen = guessed.agg(least_wrong(F.col(PERIOD) < latest).alias("for_latest"), least_wrong(F.col(PERIOD) <= latest).alias("for_coming"))
    wanted = guessed.where(F.col(PERIOD) >= latest).crossJoin(F.broadcast(chosen))
    guess = F.when(F.col("actual").isNull(), F.col("for_coming")).otherwise(F.col("for_latest"))
    return wanted.select(KEY, PERIOD, "actual", F.get("guesses", guess).alias("forecast"))


def ytd_decreases(facts: DataFrame) -> DataFrame:
    """Leaf accounts whose YTD falls from one quarter to the next within a year."""
    per_account = (
        leaf_rows(facts)
        .groupBy(KEY, "conta_contabil", PERIOD)
        .agg(F.sum(AMOUNT).cast(TOTAL).alias("ytd"))
    )
    with_prev = _previous_in_year(per_account, [KEY, "conta_contabil"], "ytd")
    return with_prev.filter(F.col("ytd") < F.col("prev_value")).select(
        KEY, "conta_contabil", PERIOD, F.col("prev_value").alias("previous_ytd"), "ytd"
    )


def carrier_gaps(facts: DataFrame) -> DataFrame:
    """Quarters a carrier skipped strictly between its first and last leaf filing."""
    ytd = carrier_period_ytd(facts).select(KEY, PERIOD)
    span = ytd.groupBy(KEY).agg(F.min(PERIOD).alias("lo"), F.max(PERIOD).alias("hi"))
    expected = span.filter(F.months_between("hi", "lo") > 3).select(
        KEY,
        F.explode(
            F.sequence(F.add_months("lo", 3), F.add_months("hi", -3), F.expr("INTERVAL 3 MONTHS"))
        ).alias("missing_period"),
    )
    present = ytd.withColumnRenamed(PERIOD, "missing_period")
    return expected.join(present, [KEY, "missing_period"], "left_anti")


# --------------------------------------------------------------- latest quarter


def _latest_carrier_totals(facts: DataFrame) -> DataFrame:
    """Per carrier: sum of leaf balances at the table's latest quarter (all carriers)."""
    return (
        leaf_rows(rows_at_latest(facts))
        .groupBy(KEY)
        .agg(F.sum(AMOUNT).cast(TOTAL).alias("total_expenses"))
    )


def carrier_totals(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Latest-quarter leaf total per carrier that has a dimension row, with its name."""
    return _latest_carrier_totals(facts).join(dim.select(KEY, "razao_social"), KEY, "inner").select(
        KEY, "razao_social", "total_expenses"
    )


def _totals_with(facts: DataFrame, dim: DataFrame, attribute: str) -> DataFrame:
    return _latest_carrier_totals(facts).join(dim.select(KEY, attribute), KEY, "inner")


def expenses_by_state(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Latest-quarter leaf total per state (NULL state is its own group), largest first."""
    per_state = _totals_with(facts, dim, "uf").groupBy("uf").agg(
        F.sum("total_expenses").cast(TOTAL).alias("total_expenses")
    )
    return per_state.orderBy(F.col("total_expenses").desc(), F.col("uf").asc_nulls_last())


def top_states(facts: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with the largest latest-quarter leaf expenses."""
    s = expenses_by_state(facts, dim)
    return ranked(s, [F.col("total_expenses").desc(), F.col("uf").asc_nulls_last()], k).select(
        "rank", "uf", "total_expenses"
    )


def avg_per_carrier_by_state(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Latest-quarter leaf total per state divided by that state's distinct carriers."""
    per_state = _totals_with(facts, dim, "uf").groupBy("uf").agg(
        F.sum("total_expenses").alias("total"), F.count(KEY).alias("carriers")
    )
    avg = divide_rounded(F.col("total"), F.col("carriers"), 6).cast(RATIO)
    return per_state.select("uf", avg.alias("avg_per_carrier")).orderBy(
        F.col("avg_per_carrier").desc(), F.col("uf").asc_nulls_last()
    )


def market_kpis(facts: DataFrame) -> DataFrame:
    """Latest-quarter market total over all carriers, carrier count and average (2 decimals)."""
    leaves = leaf_rows(rows_at_latest(facts))
    agg = leaves.agg(
        F.coalesce(F.sum(AMOUNT), F.lit(0)).cast(TOTAL).alias("total_expenses"),
        F.count_distinct(KEY).alias("carriers"),
    )
    avg = divide_rounded(F.col("total_expenses"), F.greatest(F.col("carriers"), F.lit(1)), 2).cast(TOTAL)
    return agg.select("total_expenses", "carriers", avg.alias("average_expenses"))


def top_carriers(facts: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` carriers with the largest latest-quarter leaf expenses; rank 1 leads."""
    t = carrier_totals(facts, dim)
    return ranked(t, [F.col("total_expenses").desc(), F.col(KEY).asc()], k).select(
        "rank", KEY, "razao_social", "total_expenses"
    )


def market_statistics(facts: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """The dashboard's statistics record: total, average, top carriers, totals by state.

    The two lists are bounded (``k`` carriers; one entry per state), so collecting
    them into arrays inside a single row is safe at any fact size.
    """
    kpis = market_kpis(facts).select("total_expenses", "average_expenses")
    top = top_carriers(facts, dim, k).agg(
        F.sort_array(F.collect_list(F.struct("rank", KEY, "razao_social", "total_expenses"))).alias("t")
    )
    by_state = expenses_by_state(facts, dim)
    order = Window.orderBy(F.col("total_expenses").desc(), F.col("uf").asc_nulls_last())
    states = by_state.withColumn("pos", F.row_number().over(order)).agg(
        F.sort_array(F.collect_list(F.struct("pos", "uf", "total_expenses"))).alias("s")
    )
    return kpis.crossJoin(F.broadcast(top)).crossJoin(F.broadcast(states)).select(
        "total_expenses",
        "average_expenses",
        F.transform(
            "t", lambda x: F.struct(x[KEY].alias(KEY), x["razao_social"].alias("razao_social"),
                                    x["total_expenses"].alias("total_expenses"))
        ).alias("top_5_operators"),
        F.transform(
            "s", lambda x: F.struct(x["uf"].alias("uf"), x["total_expenses"].alias("total_expenses"))
        ).alias("expenses_by_uf"),
    )


def market_share(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Each named carrier's share of the whole market's latest-quarter leaf total."""
    market = F.broadcast(market_kpis(facts).select(F.col("total_expenses").alias("market_total")))
    share = F.when(
        F.col("market_total") != 0, F.col("total_expenses").cast("double") / F.col("market_total").cast("double")
    )
    return carrier_totals(facts, dim).crossJoin(market).select(
        KEY, "razao_social", "total_expenses", share.alias("share")
    )


def top_carriers_by_state(facts: DataFrame, dim: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` largest carriers by latest-quarter leaf expense within each state."""
    t = _latest_carrier_totals(facts).join(dim.select(KEY, "razao_social", "uf"), KEY, "inner")
    w = Window.partitionBy("uf").orderBy(F.col("total_expenses").desc(), F.col(KEY).asc())
    return (
        t.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("uf", "rank", KEY, "razao_social", "total_expenses")
    )


def modality_totals(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Latest-quarter leaf total and carriers per modality (NULL is its own group)."""
    return _totals_with(facts, dim, "modalidade").groupBy("modalidade").agg(
        F.sum("total_expenses").cast(TOTAL).alias("total_expenses"),
        F.count(KEY).alias("carriers"),
    )


def state_period_totals(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """YTD leaf total and carriers per state and quarter."""
    ytd = carrier_period_ytd(facts).join(dim.select(KEY, "uf"), KEY, "inner")
    return ytd.groupBy("uf", PERIOD).agg(
        F.sum("ytd").cast(TOTAL).alias("total_expenses"), F.count(KEY).alias("carriers")
    )


def formatted_carrier_totals(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Carrier totals with the display-ready tax id and money texts of the dashboard."""
    t = _latest_carrier_totals(facts).join(dim.select(KEY, "razao_social", "cnpj"), KEY, "inner")
    return t.select(
        KEY,
        "razao_social",
        mask_tax_id("cnpj").alias("cnpj_masked"),
        "total_expenses",
        format_brl("total_expenses").alias("total_brl"),
        in_billions("total_expenses").alias("total_billions"),
    )


# ------------------------------------------------------------- market averages


def _market_means(ytd: DataFrame) -> DataFrame:
    return ytd.groupBy(PERIOD).agg(F.sum("ytd").alias("market_sum"), F.count(KEY).alias("carriers"))


def market_average(facts: DataFrame) -> DataFrame:
    """Mean YTD leaf expense per carrier present in each quarter (6 decimals)."""
    means = _market_means(carrier_period_ytd(facts))
    avg = divide_rounded(F.col("market_sum"), F.col("carriers"), 6).cast(RATIO)
    return means.select(PERIOD, avg.alias("avg_market_expense"))


def market_comparison(facts: DataFrame) -> DataFrame:
    """Every carrier-quarter YTD flagged when strictly above that quarter's exact mean.

    Means are one row per quarter, so they are broadcast; the comparison is
    ``ytd * n > sum``, free of rounding.
    """
    ytd = carrier_period_ytd(facts)
    means = F.broadcast(_market_means(ytd))
    avg = divide_rounded(F.col("market_sum"), F.col("carriers"), 6).cast(RATIO)
    above = F.col("ytd") * F.col("carriers") > F.col("market_sum")
    return ytd.join(means, PERIOD, "inner").select(
        KEY, PERIOD, "ytd", avg.alias("avg_market_expense"), above.alias("is_above")
    )


def above_market_carriers(facts: DataFrame, dim: DataFrame, min_quarters: int = 2) -> DataFrame:
    """Named carriers above the market mean in at least ``min_quarters`` quarters."""
    flags = market_comparison(facts).join(dim.select(KEY, "razao_social"), KEY, "inner")
    return (
        flags.groupBy(KEY, "razao_social")
        .agg(F.count_if(F.col("is_above")).alias("quarters_above_avg"))
        .filter(F.col("quarters_above_avg") >= min_quarters)
    )


# ------------------------------------------------------------------ estimates


def approx_distinct_carriers(facts: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct filing carriers per quarter.

    Mergeable sketches are built per partition and combined, so the cost is one
    small shuffle of sketches whatever the number of carriers.
    """
    return leaf_rows(facts).groupBy(PERIOD).agg(
        F.approx_count_distinct(KEY, relative_sd).alias("carriers_estimate")
    )


def approx_ytd_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of carriers' YTD per quarter.

    Greenwald-Khanna summaries with rank error at most n / ``accuracy``.
    """
    ytd = carrier_period_ytd(facts)
    q = F.percentile_approx(F.col("ytd").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return ytd.groupBy(PERIOD).agg(F.count("*").alias("n"), q.alias("q")).select(
        PERIOD, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


# ------------------------------------------------------------ hierarchy checks


def hierarchy_reconciliation(facts: DataFrame, leaf_length: int = 9) -> DataFrame:
    """Each parent account's balance against the sum of its leaves, per carrier and quarter.

    Every row counts for its own code if it is a parent, or for all prefixes of its code if it is a leaf.
    So one aggregation gives both totals, without a join or a sort.
    """
    code_len = F.length("conta_contabil")
    # A leaf without a carrier or quarter belongs to no parent.
    known = F.col(KEY).isNotNull() & F.col(PERIOD).isNotNull()
    prefixes = F.array(*(F.substring("conta_contabil", 1, size) for size in range(1, leaf_length)))
    codes = F.when(code_len < leaf_length, F.array("conta_contabil")).when((code_len == leaf_length) & known, prefixes)
    is_parent = F.col("is_parent")
    totals = (
        facts.select(KEY, PERIOD, AMOUNT, (code_len < leaf_length).alias("is_parent"), F.explode(codes).alias("conta_contabil"))
        .groupBy(KEY, PERIOD, "conta_contabil")
        .agg(
            F.sum(F.when(is_parent, F.col(AMOUNT))).cast(TOTAL).alias("parent_total"),
            F.coalesce(F.sum(F.when(~is_parent, F.col(AMOUNT))).cast(TOTAL), F.lit(0).cast(TOTAL)).alias("leaf_total"),
            F.max("is_parent").alias("has_parent"),
        )
        .where("has_parent")
    )
    return totals.select(
        KEY, PERIOD, "conta_contabil", "parent_total", "leaf_total",
        (F.col("parent_total") - F.col("leaf_total")).alias("difference"),
    )


def shared_tax_ids(dim: DataFrame) -> DataFrame:
    """Repaired tax ids held by two or more carriers, with those carriers sorted."""
    repaired = dim.select(KEY, repair_tax_id("cnpj").alias("cnpj")).filter(
        F.col("cnpj").isNotNull() & (F.col("cnpj") != "")
    )
    return (
        repaired.groupBy("cnpj")
        .agg(F.count_distinct(KEY).alias("carriers"), F.sort_array(F.collect_set(KEY)).alias("reg_ans_list"))
        .filter(F.col("carriers") >= 2)
    )


# ------------------------------------------------------------- job entry points


def _facts_dim(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    return t.expense_facts(), t.carrier_dim()


def run_period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return period_bounds(Tables(spark, tables_dir).expense_facts())


def run_carrier_period_ytd(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carrier_period_ytd(Tables(spark, tables_dir).expense_facts())


def run_pivot_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pivot_periods(*_facts_dim(spark, tables_dir))


def run_expense_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expense_growth(*_facts_dim(spark, tables_dir))


def run_top_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_growth(*_facts_dim(spark, tables_dir))


def run_yearly_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_growth(*_facts_dim(spark, tables_dir))


def run_quarterly_expense_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarterly_expense_series(Tables(spark, tables_dir).expense_facts())


def run_expenses_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return expenses_by_state(*_facts_dim(spark, tables_dir))


def run_top_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_states(*_facts_dim(spark, tables_dir))


def run_avg_per_carrier_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_per_carrier_by_state(*_facts_dim(spark, tables_dir))


def run_hierarchy_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hierarchy_reconciliation(Tables(spark, tables_dir).expense_facts())


def run_forecast_quarter_expense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return forecast_quarter_expense(Tables(spark, tables_dir).expense_facts())


def run_ytd_decreases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ytd_decreases(Tables(spark, tables_dir).expense_facts())


def run_carrier_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carrier_gaps(Tables(spark, tables_dir).expense_facts())


def run_shared_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_tax_ids(Tables(spark, tables_dir).carrier_dim())


def run_approx_distinct_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_carriers(Tables(spark, tables_dir).expense_facts())


def run_approx_ytd_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_ytd_quantiles(Tables(spark, tables_dir).expense_facts())


def run_market_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_average(Tables(spark, tables_dir).expense_facts())


def run_market_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_comparison(Tables(spark, tables_dir).expense_facts())


def run_above_market_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return above_market_carriers(*_facts_dim(spark, tables_dir))


def run_market_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_kpis(Tables(spark, tables_dir).expense_facts())


def run_carrier_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carrier_totals(*_facts_dim(spark, tables_dir))


def run_top_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_carriers(*_facts_dim(spark, tables_dir))


def run_market_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the carriers' balances, so that all parts of the record come from one scan of the facts."""
    facts, dim = _facts_dim(spark, tables_dir)
    return market_statistics(materialize(carrier_balances(facts), "carrier-balances"), dim)


def run_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_share(*_facts_dim(spark, tables_dir))


def run_top_carriers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_carriers_by_state(*_facts_dim(spark, tables_dir))


def run_modality_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return modality_totals(*_facts_dim(spark, tables_dir))


def run_state_period_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return state_period_totals(*_facts_dim(spark, tables_dir))


def run_formatted_carrier_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return formatted_carrier_totals(*_facts_dim(spark, tables_dir))


def run_carrier_quarter_expense_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return carrier_quarter_expense_by_state(t.expense_facts(), t.carrier_dim())

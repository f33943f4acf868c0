"""Post-load audits of the warehouse: counts, orphans, nulls, profiles, top entries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.operators.common import LEAF_LENGTH, TOTAL, leaf_rows, ranked
from balancete.sources.tables import Tables


def orphan_facts(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """Fact rows (and their distinct carriers) whose carrier is missing from the dimension."""
    carriers = facts.groupBy("reg_ans").agg(F.count("*").alias("rows"))
    orphans = carriers.join(dim.select("reg_ans"), "reg_ans", "left_anti")
    return orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("orphan_rows"), F.count("reg_ans").alias("orphan_carriers"))


def null_audit(facts: DataFrame) -> DataFrame:
    """Rows with a missing date and rows with a missing amount, as two labelled counts."""
    counts = facts.agg(
        F.count_if(F.col("data_trimestre").isNull()).alias("Dates NULL"),
        F.count_if(F.col("vl_saldo_final").isNull()).alias("Values NULL"),
    )
    return counts.unpivot([], ["Dates NULL", "Values NULL"], "check_name", "total")


def distinct_periods(facts: DataFrame) -> DataFrame:
    """Quarters present in the fact, ascending."""
    return facts.select("data_trimestre").filter(F.col("data_trimestre").isNotNull()).distinct().orderBy(
        "data_trimestre"
    )


def table_row_counts(dim: DataFrame, facts: DataFrame) -> DataFrame:
    """Row counts of the dimension and the fact."""
    d = dim.agg(F.count("*").alias("total")).select(F.lit("carrier_dim").alias("table_name"), "total")
    f = facts.agg(F.count("*").alias("total")).select(F.lit("expense_facts").alias("table_name"), "total")
    return d.unionByName(f)


def ledger_profile(facts: DataFrame) -> DataFrame:
    """Carriers, periods, sum, min and max for all rows and for leaf rows, from one scan.

    The sum deliberately adds YTD balances across quarters; it is a load check,
    not an expense figure.
    """
    amount = F.col("vl_saldo_final")
    leaf = F.coalesce(F.length("conta_contabil") == LEAF_LENGTH, F.lit(False))
    groups = facts.groupBy("reg_ans", "data_trimestre", leaf.alias("leaf"))
    groups = groups.agg(F.sum(amount).alias("total"), F.min(amount).alias("least"), F.max(amount).alias("most"))

    def profile(scope: str, counted: Column) -> Column:
        def only(name: str) -> Column:
            return F.when(counted, F.col(name))

        return F.struct(
            F.lit(scope).alias("scope"),
            F.count_distinct(only("reg_ans")).alias("carriers"),
            F.count_distinct(only("data_trimestre")).alias("periods"),
            F.sum(only("total")).cast(TOTAL).alias("total_value"),
            F.min(only("least")).alias("min_value"),
            F.max(only("most")).alias("max_value"),
        )

    both = groups.agg(F.array(profile("all", F.lit(True)), profile("leaf", F.col("leaf"))).alias("profiles"))
    return both.select(F.inline("profiles"))


def account_level_profile(facts: DataFrame) -> DataFrame:
    """Rows and amount per account-code length, ascending."""
    return (
        facts.groupBy(F.length("conta_contabil").alias("account_level"))
        .agg(F.count("*").alias("row_count"), F.sum("vl_saldo_final").cast(TOTAL).alias("total_value"))
        .orderBy("account_level")
    )


def top_entries(facts: DataFrame, dim: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest leaf fact rows of any period with the carrier's name.

    Each carrier's own ``k`` largest rows are found first, so the join with the dimension
    sees a few rows of each carrier, however many it files.
    """
    largest = Window.partitionBy("reg_ans").orderBy(F.col("vl_saldo_final").desc(), F.col("id").asc())
    few = leaf_rows(facts).withColumn("place", F.row_number().over(largest)).where(F.col("place") <= k)
    named = few.join(dim.select("reg_ans"), "reg_ans", "left_semi")
    top = ranked(named, [F.col("vl_saldo_final").desc(), F.col("id").asc()], k)
    return top.join(dim.select("reg_ans", "razao_social"), "reg_ans").select(
        "rank", "id", "reg_ans", "razao_social", "data_trimestre", "vl_saldo_final"
    ).orderBy("rank")


def _facts_dim(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    return t.expense_facts(), t.carrier_dim()


def unusual_balances(facts: DataFrame) -> DataFrame:
    """Every leaf balance with a ``score`` for how likely it is a filing error, such as an amount in thousands.

    Balances grow through the year, so each is divided by its quarter's number. The score is the distance of its size, on a
    logarithmic scale, from the median of the same carrier's and account's balances: about 7 for a factor of 1,000.
    A zero counts as one cent; a balance without others to compare with scores 0.
    """
    balances = leaf_rows(facts).groupBy("reg_ans", "conta_contabil", "data_trimestre").agg(F.sum("vl_saldo_final").cast(TOTAL).alias("ytd"))
    size = F.ln(F.greatest(F.abs("ytd").cast("double"), F.lit(0.01)) / F.quarter("data_trimestre"))
    # One row per quarter, so the median's group stays small.
    usual = F.median("size").over(Window.partitionBy("reg_ans", "conta_contabil"))
    scored = balances.withColumn("size", size).withColumn("score", F.abs(F.col("size") - usual))
    return scored.select("reg_ans", "conta_contabil", "data_trimestre", "ytd", "score")


def run_orphan_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_facts(*_facts_dim(spark, tables_dir))


def run_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return null_audit(Tables(spark, tables_dir).expense_facts())


def run_distinct_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_periods(Tables(spark, tables_dir).expense_facts())


def run_table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    facts, dim = _facts_dim(spark, tables_dir)
    return table_row_counts(dim, facts)


def run_ledger_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ledger_profile(Tables(spark, tables_dir).expense_facts())


def run_account_level_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_level_profile(Tables(spark, tables_dir).expense_facts())


def run_top_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_entries(*_facts_dim(spark, tables_dir))


def run_unusual_balances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unusual_balances(Tables(spark, tables_dir).expense_facts())

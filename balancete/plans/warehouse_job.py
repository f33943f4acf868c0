"""The warehouse job: tables, staging, loads, then audits and the analytical queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions.amounts import parse_plain_amount
from balancete.operators import analytics, audits
from balancete.operators.common import LEAF_LENGTH, TOTAL, carrier_balances
from balancete.operators.ledger import consolidate_ledger
from balancete.operators.registry import dedupe_registry
from balancete.operators.summary import valid_carriers
from balancete.operators.warehouse import Warehouse, merge_periods, write_dimension
from balancete.sinks.files import write_csv
from balancete.sources.tables import Tables
from balancete.workspace import materialize, new_folder

# Column names and order of the consolidated staging file.
STAGING_COLUMNS = ["DATA", "REG_ANS", "CD_CONTA_CONTABIL", "CNPJ", "RazaoSocial", "Trimestre", "Ano", "ValorDespesas"]


def stage_consolidated(consolidated: DataFrame, path: str) -> None:
    """Write the consolidated ledger as the staging CSV the loader reads."""
    write_csv(consolidated.select(*[F.col(c).cast("string") for c in consolidated.columns]).toDF(*STAGING_COLUMNS), path)


def read_staging(spark: SparkSession, path: str) -> DataFrame:
    """Read the staging CSV as text columns and type it back into consolidated rows."""
    schema = ", ".join(f"`{c}` string" for c in STAGING_COLUMNS)
    raw = spark.read.schema(schema).options(sep=";", header="true", escape='"').csv(path)
    return raw.select(
        F.try_to_date("DATA", "yyyy-M-d").alias("period"),
        F.col("REG_ANS").alias("carrier_id"),
        F.col("CD_CONTA_CONTABIL").alias("account"),
        F.col("CNPJ").alias("tax_id"),
        F.col("RazaoSocial").alias("legal_name"),
        F.col("Trimestre").cast("int").alias("quarter"),
        F.col("Ano").cast("int").alias("year"),
        parse_plain_amount("ValorDespesas").alias("amount"),
    )


def analytical_reports(facts: DataFrame, dim: DataFrame) -> dict[str, DataFrame]:
    """The audit script's sections and the four analytical queries over a warehouse.

    The analytical queries share the carriers' stored balances.
    """
    balances = materialize(carrier_balances(facts), "carrier-balances")
    return {
        "table_row_counts": audits.table_row_counts(dim, facts),
        "orphan_facts": audits.orphan_facts(facts, dim),
        "null_audit": audits.null_audit(facts),
        "distinct_periods": audits.distinct_periods(facts),
        "ledger_profile": audits.ledger_profile(facts),
        "account_level_profile": audits.account_level_profile(facts),
        "top_entries": audits.top_entries(facts, dim),
        "top_growth": analytics.top_growth(balances, dim),
        "top_states": analytics.top_states(balances, dim),
        "avg_per_carrier_by_state": analytics.avg_per_carrier_by_state(balances, dim),
        "above_market_carriers": analytics.above_market_carriers(balances, dim),
    }


def warehouse_refresh(
    spark: SparkSession, wh: Warehouse, lines: DataFrame, registry: DataFrame,
    seed_dim: DataFrame, seed_facts: DataFrame,
) -> DataFrame:
    """Create tables if absent, stage and load a batch, then write every report.

    Returns one row per report: its name, where it was written and its row count.
    """
    wh.create_if_absent(seed_dim, seed_facts)
    staging = new_folder(spark, "staging")
    stage_consolidated(consolidate_ledger(lines), staging)
    write_dimension(wh, registry)
    merge_periods(wh, read_staging(spark, staging))

    facts, dim = wh.facts(), wh.dim()
    rows = []
    for name, df in analytical_reports(facts, dim).items():
        path = f"{wh.root}/reports/{name}"
        df.write.mode("overwrite").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report string, path string, rows bigint")


def warehouse_audit(facts: DataFrame, dim: DataFrame) -> DataFrame:
    """The post-load audit as one long table: section, item, metric, value (as text)."""
    sections = []

    def add(section: str, df: DataFrame, item: str, metrics: list[str]) -> None:
        melted = df.select(
            F.lit(section).alias("section"),
            F.col(item).cast("string").alias("item") if item else F.lit(None).cast("string").alias("item"),
            F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("string").alias("value"))
                                for m in metrics])).alias("kv"),
        ).select("section", "item", "kv.metric", "kv.value")
        sections.append(melted)

    add("table_row_counts", audits.table_row_counts(dim, facts), "table_name", ["total"])
    add("orphan_facts", audits.orphan_facts(facts, dim), "", ["orphan_rows", "orphan_carriers"])
    add("null_audit", audits.null_audit(facts), "check_name", ["total"])
    add("distinct_periods", audits.distinct_periods(facts), "data_trimestre", ["data_trimestre"])
    add("ledger_profile", audits.ledger_profile(facts), "scope",
        ["carriers", "periods", "total_value", "min_value", "max_value"])
    add("account_level_profile", audits.account_level_profile(facts), "account_level", ["row_count", "total_value"])
    add("top_entries", audits.top_entries(facts, dim), "rank",
        ["id", "reg_ans", "razao_social", "data_trimestre", "vl_saldo_final"])
    out = sections[0]
    for s in sections[1:]:
        out = out.unionByName(s)
    return out


# What each difference between the report and the warehouse consists of.
DIFFERENCE_PARTS = ["parent_accounts", "non_positive_lines", "failed_validation", "missing_dimension", "loaded_otherwise"]


def report_warehouse_reconciliation(
    lines: DataFrame, registry: DataFrame, facts: DataFrame, dim: DataFrame
) -> DataFrame:
    """Each carrier's total on the report path against the warehouse path, at the newest quarter both have.

    ``difference`` (report less warehouse) is the sum of its parts: ``parent_accounts``, which only the
    report counts; ``non_positive_lines`` and ``failed_validation``, leaf balances that the report leaves out;
    ``missing_dimension``, facts of carriers without a dimension row; and ``loaded_otherwise``, by how much the
    leaf lines filed differ from the facts loaded.
    """
    amount = F.col("amount")
    leaf = F.coalesce(F.length("account") == LEAF_LENGTH, F.lit(False))
    zero = F.lit(0).cast(TOTAL)

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)).cast(TOTAL), zero)

    filed = consolidate_ledger(lines).groupBy("carrier_id", "period").agg(
        total(~leaf & (amount > 0)).alias("parents"), total(leaf & (amount > 0)).alias("leaves"), total(leaf & (amount <= 0)).alias("reversals")
    )
    filed = materialize(filed, "filed-totals")
    loaded = analytics.carrier_period_ytd(facts).select(F.col("reg_ans").alias("carrier_id"), F.col("data_trimestre").alias("period"), F.col("ytd").alias("loaded"))
    loaded = materialize(loaded, "loaded-totals")
    newest = filed.join(loaded.select("period").distinct(), "period", "left_semi").select(F.max("period")).scalar()
    sides = filed.where(F.col("period") == newest).join(loaded.where(F.col("period") == newest), ["carrier_id", "period"], "full_outer")
    valid = valid_carriers(filed, registry).select("carrier_id", F.lit(True).alias("valid"))
    known = dim.select(F.col("reg_ans").alias("carrier_id"), F.lit(True).alias("known")).distinct()
    names = dedupe_registry(registry).select("carrier_id", "legal_name")
    rows = sides.join(valid, "carrier_id", "left").join(known, "carrier_id", "left").join(names, "carrier_id", "left")
    rows = rows.fillna(False, ["valid", "known"]).withColumns({c: F.coalesce(c, zero) for c in ("parents", "leaves", "reversals", "loaded")})
    valid, known = F.col("valid"), F.col("known")
    parents, leaves, reversals, loaded = (F.col(c) for c in ("parents", "leaves", "reversals", "loaded"))
    report = F.when(valid, parents + leaves).otherwise(zero)
    warehouse = F.when(known, loaded).otherwise(zero)
    parts = [
        F.when(valid, parents).otherwise(zero),
        -reversals,
        F.when(valid, zero).otherwise(-leaves),
        F.when(known, zero).otherwise(loaded),
        leaves + reversals - loaded,
    ]
    return rows.select(
        "carrier_id",
        "legal_name",
        "period",
        report.cast(TOTAL).alias("report_total"),
        warehouse.cast(TOTAL).alias("warehouse_total"),
        (report - warehouse).cast(TOTAL).alias("difference"),
        *(part.cast(TOTAL).alias(name) for name, part in zip(DIFFERENCE_PARTS, parts, strict=True)),
    )


def run_warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, new_folder(spark, "warehouse"))
    return warehouse_refresh(spark, wh, t.filing_lines(), t.carrier_registry(), t.carrier_dim(), t.expense_facts())


def run_warehouse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return warehouse_audit(t.expense_facts(), t.carrier_dim())


def run_report_warehouse_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return report_warehouse_reconciliation(t.filing_lines(), t.carrier_registry(), t.expense_facts(), t.carrier_dim())

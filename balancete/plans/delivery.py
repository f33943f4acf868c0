"""The files of the report run, delivered together with control totals.

Totals come from the files as written, never from the rows in memory, so they show what a reader gets: the
consolidated and the enriched ledger agree, and clean and quarantined lines add up to the enriched ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators.common import TOTAL
from balancete.operators.ledger import CONSOLIDATED_MEMBER, consolidate_ledger
from balancete.operators.quality import clean_rows, quarantine_rows, validate_split
from balancete.operators.registry import ENRICHED_MEMBER, dedupe_registry, enrich_with_registry
from balancete.operators.summary import carrier_summary, ranked_summary, write_summary
from balancete.sinks.files import as_text, read_csv_texts, read_zipped_csv, write_csv, write_zipped_csv
from balancete.sources.tables import Tables
from balancete.workspace import lasting_folder, materialize

TOTALS_SCHEMA = f"dataset string, rows bigint, carriers bigint, total_amount {TOTAL}"


def control_totals(dataset: str, texts: DataFrame, amount: str = "amount") -> DataFrame:
    """Rows, carriers and exact sum of a file's rows (all columns text); missing ids and amounts are ignored."""
    return texts.agg(
        F.lit(dataset).alias("dataset"),
        F.count("*").alias("rows"),
        F.count_distinct(F.when(F.col("carrier_id") != "", F.col("carrier_id"))).alias("carriers"),
        F.sum(F.col(amount).cast(TOTAL)).cast(TOTAL).alias("total_amount"),
    )


def deliver_report_files(lines: DataFrame, registry: DataFrame, folder: str) -> DataFrame:
    """Write the report's five datasets below ``folder``, in place of earlier ones, and return their control totals."""
    spark = lines.sparkSession
    consolidated = materialize(consolidate_ledger(lines), "delivery-consolidated")
    validated = materialize(validate_split(enrich_with_registry(consolidated, dedupe_registry(registry), check_tax_ids=True)), "delivery-validated")
    summary = materialize(carrier_summary(clean_rows(validated)), "delivery-summary")

    ledgers = {
        "consolidated": write_zipped_csv(consolidated, f"{folder}/consolidated", CONSOLIDATED_MEMBER),
        "enriched": write_zipped_csv(validated.drop("validation_errors", "is_clean"), f"{folder}/enriched", ENRICHED_MEMBER),
    }
    write_csv(clean_rows(validated), f"{folder}/clean")
    write_csv(quarantine_rows(validated), f"{folder}/quarantine")
    write_csv(as_text(ranked_summary(summary)), f"{folder}/summary")
    write_summary(summary, f"{folder}/summary-archive")

    totals = [control_totals(name, read_zipped_csv(spark, archive)) for name, archive in ledgers.items()]
    for name, amount in (("clean", "amount"), ("quarantine", "amount"), ("summary", "total")):
        totals.append(control_totals(name, read_csv_texts(spark, f"{folder}/{name}"), amount))
    # Five rows, taken now, so that they stay true when a later run replaces the files.
    return spark.createDataFrame(reduce(DataFrame.unionByName, totals).collect(), TOTALS_SCHEMA)


def run_deliver_report_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return deliver_report_files(t.filing_lines(), t.carrier_registry(), lasting_folder(spark, "report-files", tables_dir))

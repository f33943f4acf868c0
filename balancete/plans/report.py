"""The report job: newest archives in; consolidated, enriched, validated and summary files out.

One lazy plan per stage, stored where it forks: the decoded archives (Python
work happens once) and the validated ledger (read by the clean, quarantine and
summary outputs). Stored stages live in the shared checkpoint folder, so a lost
executor costs a stage retry, never the whole run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions.dates import parse_period
from balancete.functions.text import strip_ws
from balancete.operators.ledger import CONSOLIDATED_MEMBER, consolidate_matched
from balancete.operators.quality import clean_rows, quarantine_rows, validate_split
from balancete.operators.registry import ENRICHED_MEMBER, dedupe_registry, enrich_with_registry
from balancete.operators.summary import carrier_summary, ranked_summary, write_summary
from balancete.sinks.files import write_csv, write_zipped_csv
from balancete.functions.quarters import detect_quarter, file_name, folder_year
from balancete.sources.archives import archive_status, decode_archives, ingested_lines
from balancete.sources.manifest import BASE_URL, filing_manifest, latest_filings
from balancete.sources.tables import Tables
from balancete.workspace import materialize, new_folder


def archives_to_fetch(archives: DataFrame, pages: DataFrame, n: int = 3, base_url: str = BASE_URL) -> DataFrame:
    """Landed archives of the quarters of the ``n`` newest files the download site lists.

    The newest quarters are at most ``n`` rows, so they are broadcast and the
    archives (with their bytes) are filtered where they are, without a shuffle.
    """
    newest = latest_filings(filing_manifest(pages, base_url), n).select("year", "quarter").distinct()
    located = archives.withColumn("year", folder_year("path")).withColumn("quarter", detect_quarter(file_name("path")))
    return located.join(F.broadcast(newest), ["year", "quarter"], "left_semi").drop("year", "quarter")


def ingested_to_matched(ingested: DataFrame) -> DataFrame:
    """Ingested claims-expense lines in the shape consolidation expects."""
    return ingested.select(
        parse_period("data").alias("period"),
        strip_ws("reg_ans").alias("carrier_id"),
        F.col("cd_conta_contabil").alias("account"),
        F.col("descricao").alias("description"),
        F.col("vl_saldo_final").alias("amount"),
    )


@dataclass(frozen=True)
class ReportOutputs:
    folder: str
    status: DataFrame
    summary: DataFrame


def report_etl(
    spark: SparkSession,
    pages: DataFrame,
    archives: DataFrame,
    registry: DataFrame,
    out_dir: str,
    n: int = 3,
) -> ReportOutputs:
    """Run the report: fetch list, decode, consolidate, enrich, validate, summarise, write."""
    decoded = materialize(decode_archives(archives_to_fetch(archives, pages, n)), "report-decoded")
    consolidated = materialize(consolidate_matched(ingested_to_matched(ingested_lines(decoded))), "report-consolidated")
    write_zipped_csv(consolidated, f"{out_dir}/consolidated", CONSOLIDATED_MEMBER)

    enriched = enrich_with_registry(consolidated, dedupe_registry(registry), check_tax_ids=True)
    validated = materialize(validate_split(enriched), "report-validated")
    write_zipped_csv(validated.drop("validation_errors", "is_clean"), f"{out_dir}/enriched", ENRICHED_MEMBER)
    write_csv(clean_rows(validated), f"{out_dir}/clean")
    write_csv(quarantine_rows(validated), f"{out_dir}/quarantine")

    summary = ranked_summary(carrier_summary(clean_rows(validated)))
    write_summary(summary, f"{out_dir}/summary")
    return ReportOutputs(out_dir, archive_status(decoded), summary)


def run_report_etl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the report over the landed tables; returns the carrier summary it wrote."""
    t = Tables(spark, tables_dir)
    out = report_etl(spark, t.index_pages(), t.filing_archives(), t.carrier_registry(), new_folder(spark, "report"))
    return out.summary

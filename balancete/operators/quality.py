"""Data-quality rules: validation, the clean/quarantine split and run metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions.tax_ids import is_valid_tax_id
from balancete.operators.ledger import CLAIMS_NEEDLE, consolidate_ledger, filter_description
from balancete.operators.registry import dedupe_registry, enrich_with_registry
from balancete.functions.amounts import parse_locale_amount
from balancete.sinks.files import write_csv
from balancete.sources.tables import Tables
from balancete.workspace import materialize, new_folder

# Reason texts, appended in this order when a rule fails.
INVALID_TAX_ID = "Invalid CNPJ; "
MISSING_NAME = "Missing Razao Social; "
NON_POSITIVE = "Non-Positive Value; "


def validation_errors(valid_tax_id: Column) -> Column:
    """Concatenated reasons of every failed rule; '' when the line passes all three."""
    name = F.col("legal_name")
    amount = F.col("amount")
    return F.concat(
        F.when(~valid_tax_id, F.lit(INVALID_TAX_ID)).otherwise(F.lit("")),
        F.when(name.isNull() | (name == ""), F.lit(MISSING_NAME)).otherwise(F.lit("")),
        F.when(amount.isNull() | (amount <= 0), F.lit(NON_POSITIVE)).otherwise(F.lit("")),
    )


def validate_split(enriched: DataFrame) -> DataFrame:
    """Every enriched line with its ``validation_errors`` and ``is_clean`` flag.

    One pass flags the rows; the clean and quarantine outputs are two filters of
    it, so each row lands in exactly one of them. Tax ids that the enrichment has
    checked (``has_valid_tax_id``) are not checked again line by line.
    """
    valid = F.col("has_valid_tax_id") if "has_valid_tax_id" in enriched.columns else is_valid_tax_id("tax_id")
    flagged = enriched.withColumn("validation_errors", validation_errors(valid)).drop("has_valid_tax_id")
    return flagged.withColumn("is_clean", F.col("validation_errors") == "")


def clean_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("is_clean")).drop("validation_errors", "is_clean")


def quarantine_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(~F.col("is_clean")).drop("is_clean")


def quarantine_reason_counts(validated: DataFrame) -> DataFrame:
    """Quarantined lines per combination of failed rules, with distinct carriers."""
    return (
        validated.filter(~F.col("is_clean"))
        .groupBy("validation_errors")
        .agg(F.count("*").alias("rows"), F.count_distinct("carrier_id").alias("carriers"))
    )


def stage_counts(lines: DataFrame, registry: DataFrame, needle: str = CLAIMS_NEEDLE) -> DataFrame:
    """Row counts at each stage of the report run, one row per stage.

    Each count is a one-row aggregate; they are joined side by side and unpivoted. The consolidated ledger is stored once.
    """
    matched = filter_description(lines, needle).select(parse_locale_amount("vl_saldo_final").alias("amount"))
    consolidated = materialize(consolidate_ledger(lines, needle), "counted-ledger")
    dedup_registry = dedupe_registry(registry)
    matched_ids = dedup_registry.select(F.col("carrier_id").alias("reg_id"))
    enriched_flags = consolidated.join(
        matched_ids, consolidated["carrier_id"] == matched_ids["reg_id"], "left"
    ).select(F.col("reg_id").isNull().alias("unmatched"))
    validated = validate_split(enrich_with_registry(consolidated, dedup_registry, check_tax_ids=True))

    parts = [
        lines.agg(F.count("*").alias("rows_in")),
        matched.agg(
            F.count("*").alias("matched"),
            F.count_if(F.col("amount") == 0).alias("zero"),
            F.count_if(F.col("amount") < 0).alias("negative"),
        ),
        consolidated.agg(F.count("*").alias("consolidated")),
        enriched_flags.agg(F.count_if("unmatched").alias("unmatched")),
        validated.agg(
            F.count_if(F.col("is_clean")).alias("clean"),
            F.count_if(~F.col("is_clean")).alias("quarantined"),
        ),
    ]
    row = parts[0]
    for p in parts[1:]:
        row = row.crossJoin(p)
    row = row.withColumn(
        "duplicates_dropped", F.col("matched") - F.col("zero") - F.col("consolidated")
    )
    stages = ["rows_in", "matched", "zero", "negative", "duplicates_dropped", "unmatched", "clean", "quarantined"]
    return row.unpivot([], stages, "stage", "rows")


def _validated(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    enriched = enrich_with_registry(consolidate_ledger(t.filing_lines()), dedupe_registry(t.carrier_registry()), check_tax_ids=True)
    return validate_split(enriched)


def run_validate_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores every validated line, writes clean and quarantined ones as CSV, and returns all."""
    validated = materialize(_validated(spark, tables_dir), "validated-ledger")
    write_csv(clean_rows(validated), new_folder(spark, "clean-file"))
    write_csv(quarantine_rows(validated), new_folder(spark, "quarantine-file"))
    return validated


def run_quarantine_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quarantine_reason_counts(_validated(spark, tables_dir))


def run_stage_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stage_counts(t.filing_lines(), t.carrier_registry())

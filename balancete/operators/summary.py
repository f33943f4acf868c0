"""Per-carrier summary of clean claims expenses (the report's final table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators.common import TOTAL, divide_rounded
from balancete.operators.quality import clean_rows, validate_split
from balancete.operators.ledger import consolidate_ledger
from balancete.operators.registry import dedupe_registry, enrich_with_registry
from balancete.sinks.files import write_zipped_csv
from balancete.sources.tables import Tables
from balancete.workspace import materialize, new_folder

SUMMARY_MEMBER = "despesas_agregadas.csv"
GROUP_KEYS = ["carrier_id", "legal_name", "state", "modality"]


def carrier_summary(clean: DataFrame) -> DataFrame:
    """Latest-quarter total, spread, active quarters and average per quarter per carrier.

    "Latest" is one date for everybody: the maximum period over all clean rows.
    A single aggregation computes everything; sums and deviations combine
    map-side, so a carrier holding a third of the rows is reduced before the
    shuffle. Groups with a NULL key, or nothing at the latest date, are absent.
    """
    latest = clean.select(F.max("period")).scalar()
    at_latest = F.col("period") == latest
    rows = clean.dropna(subset=GROUP_KEYS)
    agg = rows.groupBy(*GROUP_KEYS).agg(
        F.count_if(at_latest).alias("n_latest"),
        F.sum(F.when(at_latest, F.col("amount"))).cast(TOTAL).alias("total"),
        F.stddev_samp(F.when(at_latest, F.col("amount"))).alias("std_dev"),
        F.count_distinct(F.trunc("period", "quarter")).alias("active_quarters"),
    )
    present = agg.filter(F.col("n_latest") > 0)
    avg = divide_rounded(F.col("total"), F.col("active_quarters"), 2).cast(TOTAL)
    return present.select(
        *GROUP_KEYS,
        "total",
        F.coalesce(F.col("std_dev"), F.lit(0.0)).alias("std_dev"),
        "active_quarters",
        avg.alias("avg_per_quarter"),
    )


def valid_carriers(carriers: DataFrame, registry: DataFrame) -> DataFrame:
    """The ``carriers`` (carrier_id) whose positive lines pass validation, with name, state and modality."""
    nothing = [F.lit(None).cast("string").alias(c) for c in ("account", "tax_id", "legal_name")]
    lines = carriers.select("carrier_id").distinct().select("carrier_id", F.lit(None).cast("date").alias("period"), F.lit(1).alias("amount"), *nothing)
    return clean_rows(validate_split(enrich_with_registry(lines, dedupe_registry(registry), check_tax_ids=True))).select(*GROUP_KEYS)


def summarise_ledger(consolidated: DataFrame, registry: DataFrame) -> DataFrame:
    """``carrier_summary`` of the clean lines of ``consolidated``, with per-carrier work done once per carrier.

    Positive lines are first reduced to one row per carrier and period. Names, tax ids and states are
    joined and checked on one row per carrier, so no join or check sees single lines.
    """
    periods = (
        consolidated.filter(F.col("amount") > 0)
        .groupBy("carrier_id", "period")
        .agg(F.sum("amount").cast(TOTAL).alias("period_total"), F.stddev_samp("amount").alias("deviation"))
    )
    periods = materialize(periods, "carrier-periods")
    clean = valid_carriers(periods, registry)
    # A carrier without an id is never enriched, so equality on the id loses no clean row.
    rows = materialize(periods.join(clean, "carrier_id"), "clean-carrier-periods")
    at_latest = F.col("period") == rows.select(F.max("period")).scalar()
    agg = rows.dropna(subset=GROUP_KEYS).groupBy(*GROUP_KEYS).agg(
        F.max(F.when(at_latest, F.col("period_total"))).alias("total"),
        F.max(F.when(at_latest, F.col("deviation"))).alias("std_dev"),
        F.count_distinct(F.trunc("period", "quarter")).alias("active_quarters"),
    )
    avg = divide_rounded(F.col("total"), F.col("active_quarters"), 2).cast(TOTAL)
    return agg.filter(F.col("total").isNotNull()).select(
        *GROUP_KEYS, "total", F.coalesce("std_dev", F.lit(0.0)).alias("std_dev"), "active_quarters", avg.alias("avg_per_quarter")
    )


def ranked_summary(summary: DataFrame) -> DataFrame:
    """The summary in report order: total descending, then carrier id."""
    return summary.orderBy(F.col("total").desc(), *[F.col(k).asc() for k in GROUP_KEYS])


def top_spender(summary: DataFrame) -> DataFrame:
    """The carrier with the largest latest-quarter clean total (no row if none)."""
    return ranked_summary(summary).limit(1).select("carrier_id", "legal_name", "state", "total")


def clean_ledger(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Consolidated, enriched and validated lines that passed every rule."""
    enriched = enrich_with_registry(consolidate_ledger(lines), dedupe_registry(registry), check_tax_ids=True)
    return clean_rows(validate_split(enriched))


def write_summary(summary: DataFrame, folder: str) -> None:
    """The summary in report order as one CSV inside a ZIP archive."""
    order = [F.col("total").desc(), *GROUP_KEYS]
    write_zipped_csv(summary, folder, SUMMARY_MEMBER, order=order)


def run_carrier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the summary as a zipped CSV and returns it."""
    t = Tables(spark, tables_dir)
    summary = materialize(summarise_ledger(consolidate_ledger(t.filing_lines()), t.carrier_registry()), "carrier-summary")
    write_summary(summary, new_folder(spark, "summary-file"))
    return summary


def run_top_spender(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return top_spender(summarise_ledger(consolidate_ledger(t.filing_lines()), t.carrier_registry()))

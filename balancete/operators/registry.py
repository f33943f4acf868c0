"""Carrier registry: de-duplication, tax-id repair and enrichment of the ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions.tax_ids import is_valid_tax_id, repair_tax_id
from balancete.functions.text import blank_to_null, strip_ws
from balancete.operators.common import TOTAL
from balancete.operators.ledger import consolidate_ledger
from balancete.sinks.files import write_zipped_csv
from balancete.sources.tables import Tables
from balancete.workspace import materialize, new_folder

# Fill values for carriers the registry does not describe.
UNKNOWN_MODALITY = "DESCONHECIDO"
UNKNOWN_STATE = "ND"

ENRICHED_MEMBER = "enriched_data.csv"  # the enriched ledger inside its ZIP archives
ENRICHED_COLUMNS = ["period", "carrier_id", "account", "amount", "tax_id", "legal_name", "state", "modality"]


def dedupe_registry(registry: DataFrame) -> DataFrame:
    """One registry line per stripped carrier id: the one with the smallest file_row.

    ``min_by`` is a partial aggregate, so repeated ids are reduced map-side.
    Attributes are returned as stored, untrimmed.
    """
    keyed = registry.select(
        strip_ws("registro_operadora").alias("carrier_id"),
        F.struct(
            F.col("cnpj").alias("tax_id"),
            F.col("razao_social").alias("legal_name"),
            F.col("modalidade").alias("modality"),
            F.col("uf").alias("state"),
            F.col("file_row"),
        ).alias("line"),
        "file_row",
    )
    first = keyed.groupBy("carrier_id").agg(F.min_by("line", "file_row").alias("line"))
    return first.select(
        "carrier_id", "line.tax_id", "line.legal_name", "line.modality", "line.state", "line.file_row"
    )


def enrich_with_registry(ledger: DataFrame, registry: DataFrame, check_tax_ids: bool = False) -> DataFrame:
    """Attach tax id, name, state and modality to every consolidated line.

    ``registry`` is the de-duplicated registry (one row per carrier id), so the
    left join keeps the row count. Empty registry texts count as missing. Spark
    broadcasts the registry when its measured size allows and otherwise uses a
    sort-merge join whose skewed partitions AQE splits. With ``check_tax_ids`` a
    column ``has_valid_tax_id`` follows; the registry's ids are checked before the join, once each.
    """
    reg = registry.select(
        F.col("carrier_id"),
        blank_to_null("tax_id").alias("reg_tax_id"),
        blank_to_null("legal_name").alias("reg_legal_name"),
        blank_to_null("state").alias("reg_state"),
        blank_to_null("modality").alias("reg_modality"),
        *([is_valid_tax_id(repair_tax_id(blank_to_null("tax_id"))).alias("reg_valid")] if check_tax_ids else []),
    )
    valid = F.when(F.col("reg_tax_id").isNotNull(), F.col("reg_valid")).otherwise(is_valid_tax_id(repair_tax_id("tax_id")))
    joined = ledger.join(reg, "carrier_id", "left")
    return joined.select(
        "period",
        "carrier_id",
        "account",
        "amount",
        repair_tax_id(F.coalesce("reg_tax_id", "tax_id")).alias("tax_id"),
        F.coalesce("reg_legal_name", "legal_name").alias("legal_name"),
        F.coalesce("reg_state", F.lit(UNKNOWN_STATE)).alias("state"),
        F.coalesce("reg_modality", F.lit(UNKNOWN_MODALITY)).alias("modality"),
        *([valid.alias("has_valid_tax_id")] if check_tax_ids else []),
    )


def validate_tax_ids(registry: DataFrame) -> DataFrame:
    """Every registry line's tax id as stored, repaired, and whether it is a valid CNPJ."""
    repaired = repair_tax_id("cnpj")
    return registry.select("file_row", "cnpj", repaired.alias("repaired"), is_valid_tax_id(repaired).alias("is_valid"))


def unmatched_carriers(ledger: DataFrame, registry: DataFrame) -> DataFrame:
    """Carriers in the consolidated ledger with no registry line (NULL id included)."""
    carriers = ledger.groupBy("carrier_id").agg(
        F.count("*").alias("rows"), F.sum("amount").cast(TOTAL).alias("total_amount")
    )
    return carriers.join(registry.select("carrier_id"), "carrier_id", "left_anti")


def registry_changes(listings: dict[str, DataFrame]) -> DataFrame:
    """Names, states and modalities in which a carrier's later lines differ from its first.

    ``listings`` are tables by name, in the order they were filed. Loads keep the first line, so these
    are the changes they ignore. Empty texts count as missing.
    """
    fields = ["razao_social", "uf", "modalidade"]
    lines = reduce(
        DataFrame.unionByName,
        (
            table.select(
                strip_ws("registro_operadora").alias("carrier_id"),
                F.lit(name).alias("listing"),
                F.struct(F.lit(order).alias("listing"), "file_row").alias("place"),
                F.struct(*(F.when(F.col(f) != "", F.col(f)).alias(f) for f in fields)).alias("line"),
            )
            for order, (name, table) in enumerate(listings.items())
        ),
    )
    first = lines.groupBy("carrier_id").agg(F.min("place").alias("first_place"), F.min_by("line", "place").alias("first"))
    later = lines.join(first, "carrier_id").filter(F.col("place") != F.col("first_place"))
    changes = F.array(*(F.struct(F.lit(f).alias("field"), F.col(f"first.{f}").alias("kept_value"), F.col(f"line.{f}").alias("ignored_value")) for f in fields))
    compared = later.select("carrier_id", "listing", "place.file_row", F.inline(changes))
    return compared.filter(~F.col("kept_value").eqNullSafe(F.col("ignored_value")))


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    t = Tables(spark, tables_dir)
    return consolidate_ledger(t.filing_lines()), dedupe_registry(t.carrier_registry())


def run_dedupe_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_registry(Tables(spark, tables_dir).carrier_registry())


def run_enrich_with_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the enriched ledger, also as zipped CSV, and returns it."""
    enriched = materialize(enrich_with_registry(*_inputs(spark, tables_dir)), "enriched-ledger")
    write_zipped_csv(enriched, new_folder(spark, "enriched-file"), ENRICHED_MEMBER)
    return enriched


def run_validate_tax_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_tax_ids(Tables(spark, tables_dir).carrier_registry())


def run_unmatched_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_carriers(*_inputs(spark, tables_dir))


def run_registry_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return registry_changes({name: t.read(name) for name in ("carrier_registry", "registry_relistings")})

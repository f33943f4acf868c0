"""The years before the warehouse begins, from whole-year archives and registry files.

A log names every file that was loaded, by path and digest. A run reads only archives that the log lacks, keeps
their distinct lines, and builds anew just the periods that these lines touch, since a line counts once however many
archives repeat it. Carriers that a new registry file adds may own lines of any period, so it has all of them built
anew. The log is written last: a run that broke off is done again and replaces what it left.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.functions.tax_ids import repair_tax_id
from balancete.functions.text import blank_to_null
from balancete.operators.ledger import DEDUP_KEYS
from balancete.operators.warehouse import DIM_COLUMNS, FACT_COLUMNS, Warehouse, missing_values
from balancete.plans.report import ingested_to_matched
from balancete.sources.archives import archive_status, decode_archives, ingested_lines
from balancete.sources.registry_files import file_status, first_records, read_registry_files
from balancete.sources.tables import ANNUAL_ARCHIVES, REGISTRY_FILES, read_table
from balancete.workspace import lasting_folder, materialize, path_exists

LOG_SCHEMA = "path string, digest string, status string"
#: Rows of a period are numbered within so many groups: 22 bits for the day, 14 for the group, 27 for the row.
GROUP_BITS, ROW_BITS = 14, 27


@dataclass(frozen=True)
class Backfill:
    """A warehouse folder with the log of its files and the distinct lines of its archives."""

    warehouse: Warehouse

    @property
    def log_path(self) -> str:
        return f"{self.warehouse.root}/load_log"

    @property
    def lines_path(self) -> str:
        return f"{self.warehouse.root}/archive_lines"

    def log(self) -> DataFrame:
        """Path, digest and status of every file loaded; archives that gave no lines have the reason there."""
        spark = self.warehouse.spark
        return spark.read.schema(LOG_SCHEMA).parquet(self.log_path) if path_exists(spark, self.log_path) else spark.createDataFrame([], LOG_SCHEMA)

    def facts(self) -> DataFrame:
        return self.warehouse.facts()


def numbered_rows(rows: DataFrame) -> DataFrame:
    """Fact rows with an ``id`` that depends on nothing but the rows of the same period."""
    values = ["data_trimestre", "reg_ans", "conta_contabil", "vl_saldo_final"]
    group = F.pmod(F.xxhash64(*values), F.lit(1 << GROUP_BITS)).cast("bigint")
    day = F.datediff("data_trimestre", F.lit("0001-01-01").cast("date")).cast("bigint")
    grouped = rows.withColumn("id_group", F.shiftleft(day, GROUP_BITS) + group)
    place = F.row_number().over(Window.partitionBy("id_group").orderBy(*values))
    return grouped.withColumn("id", F.shiftleft("id_group", ROW_BITS) + place).select(*FACT_COLUMNS)


def _unseen(files: DataFrame, log: DataFrame) -> DataFrame:
    """Path and digest of the ``files`` (path, content) that the log lacks; their bytes stay where they are."""
    listed = files.select("path", F.coalesce(F.sha2("content", 256), F.lit("")).alias("digest"))
    return listed.join(log, ["path", "digest"], "left_anti")


def backfill_warehouse(spark: SparkSession, archives: DataFrame, registry_files: DataFrame, root: str) -> Backfill:
    """Load what is new in ``archives`` and ``registry_files`` (path, content) into the warehouse at ``root``.

    The dimension has one row per carrier of the registry files, the fact one row per distinct claims-expense line of
    a known carrier. Lines without period, account or amount go to the rejects, with the reason. Damaged,
    encrypted and other unreadable archives give no lines and a reason in the log. The same files again change nothing.
    """
    load = Backfill(Warehouse(spark, root))
    wh, log = load.warehouse, load.log()
    # One short row per new file; the bytes of the others are not decoded.
    new_archives = materialize(_unseen(archives, log), "new-archives")
    new_registry = materialize(_unseen(registry_files, log), "new-registry-files")
    if new_archives.isEmpty() and new_registry.isEmpty() and path_exists(spark, wh.fact_path):
        return load

    # Archives go by their digests here, as their names may repeat in several folders.
    named = archives.join(new_archives, "path").select(F.col("digest").alias("path"), "content")
    decoded = materialize(decode_archives(named), "annual-archives")
    fresh = ingested_to_matched(ingested_lines(decoded)).withColumn("description", F.sha2("description", 256))
    name = "{}-{}".format(*new_archives.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "digest"))).first())
    fresh.where("amount IS NULL OR amount != 0").dropDuplicates(DEDUP_KEYS).write.mode("overwrite").parquet(f"{load.lines_path}/load={name}")

    records = materialize(read_registry_files(registry_files), "registry-records")
    dim = first_records(records).select(
        F.col("carrier_id").alias("reg_ans"),
        blank_to_null(repair_tax_id("tax_id")).alias("cnpj"),
        blank_to_null("legal_name").alias("razao_social"),
        blank_to_null("state").alias("uf"),
        blank_to_null("modality").alias("modalidade"),
    )
    dim.select(*DIM_COLUMNS).write.mode("overwrite").parquet(wh.dim_path)

    lines = spark.read.parquet(load.lines_path).drop("load")
    known = lines.join(wh.dim().select(F.col("reg_ans").alias("carrier_id")), "carrier_id", "left_semi").withColumn("reject_reason", missing_values())
    known.where("reject_reason != ''").dropDuplicates(DEDUP_KEYS).write.mode("overwrite").parquet(wh.rejects_path)
    rows, overwrite = known.where("reject_reason = ''"), "static"
    if new_registry.isEmpty():
        rows, overwrite = rows.join(F.broadcast(fresh.select("period").distinct()), "period", "left_semi"), "dynamic"  # a row per quarter
    rows = rows.dropDuplicates(DEDUP_KEYS).select(
        F.col("period").alias("data_trimestre"), F.col("carrier_id").alias("reg_ans"), F.col("account").alias("conta_contabil"), F.col("amount").alias("vl_saldo_final")
    )
    numbered_rows(rows).write.mode("overwrite").option("partitionOverwriteMode", overwrite).partitionBy("data_trimestre").parquet(wh.fact_path)

    loaded = new_archives.join(archive_status(decoded).withColumnRenamed("source_file", "digest").distinct(), "digest").select("path", "digest", "status")
    loaded.unionByName(new_registry.join(file_status(records), "path")).write.mode("append").parquet(load.log_path)
    return load


def run_backfill_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads the annual archives and registry files into a warehouse of their own; returns its fact."""
    tables = (read_table(spark, tables_dir, name) for name in (ANNUAL_ARCHIVES, REGISTRY_FILES))
    return backfill_warehouse(spark, *tables, lasting_folder(spark, "backfill", tables_dir)).facts()

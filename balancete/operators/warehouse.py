"""Star-schema warehouse: dimension and fact loads, period replacement, purges.

The warehouse is a folder holding two Parquet tables: ``carrier_dim`` and
``expense_facts``, the fact partitioned by ``data_trimestre`` so a load replaces
whole periods with Spark's dynamic partition overwrite and queries prune periods.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.functions.tax_ids import repair_tax_id
from balancete.functions.text import blank_to_null
from balancete.operators.ledger import consolidate_ledger
from balancete.operators.registry import dedupe_registry
from balancete.sources.tables import CARRIER_DIM, EXPENSE_FACTS, Tables
from balancete.workspace import materialize, new_folder, path_exists

DIM_COLUMNS = ["reg_ans", "cnpj", "razao_social", "uf", "modalidade"]
FACT_COLUMNS = ["id", "data_trimestre", "reg_ans", "conta_contabil", "vl_saldo_final"]
ID_GROUPS = 16_384


def registry_carriers(registry: DataFrame) -> DataFrame:
    """The registry's carriers (first line per stripped id) as dimension rows."""
    return dedupe_registry(registry).select(
        F.col("carrier_id").alias("reg_ans"),
        blank_to_null(repair_tax_id("tax_id")).alias("cnpj"),
        blank_to_null("legal_name").alias("razao_social"),
        blank_to_null("state").alias("uf"),
        blank_to_null("modality").alias("modalidade"),
    )


def new_carriers(dim: DataFrame, registry: DataFrame) -> DataFrame:
    """Registry carriers that the dimension does not hold yet."""
    return registry_carriers(registry).join(dim.select("reg_ans"), "reg_ans", "left_anti")


def load_dimension(dim: DataFrame, registry: DataFrame) -> DataFrame:
    """The dimension plus one row per new registry carrier; existing rows never change.

    Loading the result again with the same registry adds nothing.
    """
    return dim.select(*DIM_COLUMNS).unionByName(new_carriers(dim, registry))


def dimension_changes(dim: DataFrame, registry: DataFrame) -> DataFrame:
    """Every carrier of the dimension or the registry: its row there (``old``), its row now, and the ``change``.

    The registry's values replace the dimension's, except missing ones. ``change`` is new, left (no longer
    in the registry, but kept), updated or same. Syncing the result again changes nothing.
    """
    old = dim.select(F.struct(*DIM_COLUMNS).alias("old"))
    listed = registry_carriers(registry).select(F.struct(*DIM_COLUMNS).alias("listed"))
    both = old.join(listed, F.col("old.reg_ans").eqNullSafe(F.col("listed.reg_ans")), "full_outer")
    now = F.struct(*(F.coalesce(f"listed.{c}", f"old.{c}").alias(c) for c in DIM_COLUMNS))
    change = (
        F.when(F.col("old").isNull(), F.lit("new"))
        .when(F.col("listed").isNull(), F.lit("left"))
        .when(F.col("old").eqNullSafe(F.col("now")), F.lit("same"))
        .otherwise(F.lit("updated"))
    )
    return both.withColumn("now", now).select("old", "now", change.alias("change"))


def replaced_values(changes: DataFrame) -> DataFrame:
    """Each value that a sync replaced: carrier, field, old and new value."""
    fields = F.array(*(F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").alias("old_value"), F.col(f"now.{c}").alias("new_value")) for c in DIM_COLUMNS[1:]))
    values = changes.filter("change = 'updated'").select("now.reg_ans", F.inline(fields))
    return values.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def assign_ids(rows: DataFrame, order: list[str], start: int = 0) -> DataFrame:
    """Adds a bigint ``id``, unique within ``rows`` and the same on every rerun.

    The hash of ``order`` deals rows into a fixed number of groups. A row's id is the number of rows in
    earlier groups plus its place in its own, so ids are consecutive and depend neither on
    partitions nor on samples. Rows equal in every column are interchangeable.
    """
    grouped = rows.withColumn("id_group", F.pmod(F.xxhash64(*order), F.lit(ID_GROUPS)))
    earlier = Window.orderBy("id_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = grouped.groupBy("id_group").agg(F.count("*").alias("size"))  # ID_GROUPS rows at most
    offsets = sizes.select("id_group", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("id_group").orderBy(*order))
    numbered = grouped.withColumn("place", place).join(F.broadcast(offsets), "id_group")
    return numbered.withColumn("id", F.lit(start) + F.col("offset") + F.col("place") - 1).drop("id_group", "place", "offset")


@dataclass(frozen=True)
class FactLoad:
    """Fact rows ready to load, and rejected rows with their reason."""

    rows: DataFrame
    rejects: DataFrame


def missing_values() -> Column:
    """Why a consolidated line cannot become a fact row; '' if it can."""
    return F.concat_ws("; ", *(F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in ("period", "account", "amount")))


def load_fact(consolidated: DataFrame, dim: DataFrame, start: int = 0) -> FactLoad:
    """Consolidated lines of known carriers as fact rows with surrogate ids.

    Lines whose carrier is not in the dimension are skipped (NULL never matches);
    known lines missing period, account or amount are rejected with a reason.
    """
    known = consolidated.join(dim.select(F.col("reg_ans").alias("carrier_id")), "carrier_id", "left_semi")
    flagged = materialize(known.withColumn("reject_reason", missing_values()), "flagged-facts")
    rejects = flagged.filter(F.col("reject_reason") != "")
    good = flagged.filter(F.col("reject_reason") == "").select(
        F.col("period").alias("data_trimestre"),
        F.col("carrier_id").alias("reg_ans"),
        F.col("account").alias("conta_contabil"),
        F.col("amount").alias("vl_saldo_final"),
    )
    order = ["data_trimestre", "reg_ans", "conta_contabil", "vl_saldo_final"]
    return FactLoad(assign_ids(good, order, start).select(*FACT_COLUMNS), rejects)


# ---------------------------------------------------------------- table storage


@dataclass(frozen=True)
class Warehouse:
    """A warehouse folder with its two tables."""

    spark: SparkSession
    root: str

    @property
    def dim_path(self) -> str:
        return f"{self.root}/{CARRIER_DIM}"

    @property
    def fact_path(self) -> str:
        return f"{self.root}/{EXPENSE_FACTS}"

    @property
    def rejects_path(self) -> str:
        return f"{self.root}/fact_rejects"

    def create_if_absent(self, dim: DataFrame, facts: DataFrame) -> None:
        """Create both tables from initial contents unless they already exist."""
        if not path_exists(self.spark, self.dim_path):
            dim.select(*DIM_COLUMNS).write.mode("errorifexists").parquet(self.dim_path)
        if not path_exists(self.spark, self.fact_path):
            (facts.select(*FACT_COLUMNS).write.mode("errorifexists")
             .partitionBy("data_trimestre").parquet(self.fact_path))

    def dim(self) -> DataFrame:
        return self.spark.read.parquet(self.dim_path).select(*DIM_COLUMNS)

    def facts(self) -> DataFrame:
        return self.spark.read.parquet(self.fact_path).select(*FACT_COLUMNS)


def write_dimension(wh: Warehouse, registry: DataFrame) -> None:
    """Add new registry carriers to the stored dimension (append only, never update)."""
    added = new_carriers(wh.dim(), registry)
    added.write.mode("append").parquet(wh.dim_path)


def merge_periods(wh: Warehouse, consolidated: DataFrame) -> None:
    """Load a batch: replace every fact period the batch covers, keep the others.

    New ids start after the largest id among the kept rows, so they never clash
    and a rerun with the same batch produces the same table. The overwrite is
    dynamic: only the batch's period partitions are rewritten.
    """
    spark = wh.spark
    batch_load = load_fact(consolidated, wh.dim())
    staged_path = new_folder(spark, "fact-batch")
    batch_load.rows.write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    # A batch is named by its contents, so that loading it again replaces its own rejects.
    rejects = batch_load.rejects
    digest = rejects.agg(F.count("*"), F.sum(F.xxhash64(*rejects.columns).cast("decimal(20,0)"))).first()
    rejects.write.mode("overwrite").parquet(f"{wh.rejects_path}/batch={digest[0]}_{digest[1] or 0}")

    periods = staged.select("data_trimestre").distinct()
    kept = wh.facts().join(F.broadcast(periods), "data_trimestre", "left_anti")
    offset = kept.agg(F.coalesce(F.max("id") + 1, F.lit(0)).alias("o")).first()["o"]
    shifted = staged.withColumn("id", F.col("id") + F.lit(offset)).select(*FACT_COLUMNS)
    with_conf = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        shifted.write.mode("overwrite").partitionBy("data_trimestre").parquet(wh.fact_path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", with_conf)


def warehouse_load(wh: Warehouse, lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Dimension load, then the period-replacing fact load of the batch's lines."""
    write_dimension(wh, registry)
    merge_periods(wh, consolidate_ledger(lines))
    return wh.facts()


def purge_carriers(wh: Warehouse, carrier_ids: DataFrame, target_root: str) -> Warehouse:
    """Write a copy of the warehouse without the given carriers (column ``reg_ans``).

    Both tables are written to a new folder, which becomes the warehouse only once
    both writes succeeded, so readers never see one table purged and the other not.
    """
    ids = carrier_ids.select("reg_ans").distinct()
    target = Warehouse(wh.spark, target_root)
    wh.dim().join(ids, "reg_ans", "left_anti").write.parquet(target.dim_path)
    (wh.facts().join(ids, "reg_ans", "left_anti")
     .write.partitionBy("data_trimestre").parquet(target.fact_path))
    return target


# ------------------------------------------------------------- job entry points


def _seeded_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    """A fresh warehouse folder holding the landed dimension and fact as of the last load."""
    t = Tables(spark, tables_dir)
    wh = Warehouse(spark, new_folder(spark, "warehouse"))
    wh.create_if_absent(t.carrier_dim(), t.expense_facts())
    return wh


def run_load_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return materialize(load_dimension(t.carrier_dim(), t.carrier_registry()), "carrier-dimension")


def run_sync_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the updated dimension and a log of replaced values; returns the dimension with each row's change."""
    t = Tables(spark, tables_dir)
    changes = materialize(dimension_changes(t.carrier_dim(), t.carrier_registry()), "dimension-changes")
    materialize(replaced_values(changes), "replaced-values")
    return materialize(changes.select("now.*", "change"), "carrier-dimension")


def run_load_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    dim = load_dimension(t.carrier_dim(), t.carrier_registry())
    load = load_fact(consolidate_ledger(t.filing_lines()), dim)
    materialize(load.rejects, "fact-rejects")
    return load.rows


def run_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    wh = _seeded_warehouse(spark, tables_dir)
    return warehouse_load(wh, t.filing_lines(), t.carrier_registry())


def run_purge_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purges the dimension's carriers that the registry no longer lists."""
    t = Tables(spark, tables_dir)
    wh = _seeded_warehouse(spark, tables_dir)
    registered = dedupe_registry(t.carrier_registry()).select(F.col("carrier_id").alias("reg_ans"))
    retired = wh.dim().select("reg_ans").join(registered, "reg_ans", "left_anti")
    purged = purge_carriers(wh, retired, new_folder(spark, "warehouse-purged"))
    return purged.facts()

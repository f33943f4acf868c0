"""Carrier directory lookups: search, paging, tax-id resolution and expense history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.functions.text import fold_accents, fold_accents_py, like_to_regex
from balancete.operators.analytics import top_carriers
from balancete.sources.tables import Tables

DIM_COLUMNS = ["reg_ans", "cnpj", "razao_social", "uf", "modalidade"]
# Carrier ids have six digits, so this many in front make at most 1,000 ranges of at most 1,000 carriers.
RANGE_CHARACTERS = 3


def search_carriers(dim: DataFrame, term: str | None) -> DataFrame:
    """Carriers whose name (ignoring case and accents) or tax id contains ``term``.

    '%' and '_' in the term are wildcards for any run and any one character; an
    empty or missing term matches every carrier.
    """
    if not term:
        return dim.select(*DIM_COLUMNS)
    by_name = fold_accents("razao_social").rlike(like_to_regex(fold_accents_py(term)))
    by_tax_id = F.col("cnpj").rlike(like_to_regex(term))
    match = F.coalesce(by_name, F.lit(False)) | F.coalesce(by_tax_id, F.lit(False))
    return dim.filter(match).select(*DIM_COLUMNS)


def carrier_page(dim: DataFrame, term: str | None = None, page: int = 1, limit: int = 10) -> DataFrame:
    """One page of the (optionally searched) directory in carrier-id order, with totals.

    Carriers are counted per range of ids first, which tells the ranges that the page lies in. Only their rows are
    read in order, so the last page costs no more than the first. A page past the end has no rows.
    """
    if not isinstance(page, int) or page < 1:
        raise ValueError(f"page must be an integer >= 1, got {page!r}")
    if not isinstance(limit, int) or not 1 <= limit <= 100:
        raise ValueError(f"limit must be an integer from 1 to 100, got {limit!r}")
    start, end = (page - 1) * limit, page * limit
    key_range = F.coalesce(F.substring("reg_ans", 1, RANGE_CHARACTERS), F.lit(""))
    matches = search_carriers(dim, term).withColumn("key_range", key_range)
    sizes = matches.groupBy("key_range").agg(F.count("*").alias("size"))
    ranges = sizes.select(
        "key_range",
        "size",
        (F.sum("size").over(Window.orderBy("key_range")) - F.col("size")).alias("before"),
        F.sum("size").over(Window.partitionBy()).alias("total"),
    )
    # Each of these holds a row of the page, so there are at most ``limit``.
    on_page = ranges.where((F.col("before") < end) & (F.col("before") + F.col("size") > start)).drop("size")
    place = F.col("before") + F.row_number().over(Window.partitionBy("key_range").orderBy("reg_ans"))
    rows = matches.join(F.broadcast(on_page), "key_range").withColumn("place", place)
    total_pages = F.ceil(F.col("total") / F.lit(limit)).cast("bigint").alias("total_pages")
    return rows.where(F.col("place").between(start + 1, end)).select(*DIM_COLUMNS, "total", total_pages).orderBy("reg_ans")


def lookup_carrier(dim: DataFrame, tax_ids: DataFrame) -> DataFrame:
    """Resolve each tax id (column ``tax_id``) to the matching carrier with the smallest id.

    Matching is exact text. Tax ids without a carrier give no row. ``min_by`` is a
    partial aggregate, so a tax id shared by many carriers never gathers them.
    """
    wanted = tax_ids.select("tax_id").distinct()
    pairs = wanted.join(dim, wanted["tax_id"] == dim["cnpj"], "inner")
    best = pairs.groupBy("tax_id").agg(
        F.min_by(F.struct(*DIM_COLUMNS), "reg_ans").alias("c")
    )
    return best.select("tax_id", *[F.col(f"c.{c}").alias(c) for c in DIM_COLUMNS])


# Sort keys of a carrier's history: the chosen column descending, then the id.
HISTORY_ORDERS = {"date": "data_trimestre", "amount": "vl_saldo_final"}


def expense_history(facts: DataFrame, dim: DataFrame, tax_ids: DataFrame, order_by: str = "date") -> DataFrame:
    """Every fact row (all levels and periods) of the carrier behind each tax id.

    Newest first by default; ``order_by="amount"`` sorts by amount instead, ties by id.
    """
    carriers = lookup_carrier(dim, tax_ids).select("reg_ans")
    rows = facts.join(carriers, "reg_ans", "left_semi")
    return rows.select("id", "data_trimestre", "conta_contabil", "vl_saldo_final").orderBy(
        F.col(HISTORY_ORDERS[order_by]).desc(), F.col("id").asc()
    )


def tax_id_frame(spark: SparkSession, tax_ids: list[str]) -> DataFrame:
    """A one-column ``tax_id`` table from a caller's list."""
    return spark.createDataFrame([(t,) for t in tax_ids], "tax_id string")


# Search term of the directory entry points: carriers with 'saude' ('health') in the name.
DEFAULT_TERM = "saude"


def run_search_carriers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_carriers(Tables(spark, tables_dir).carrier_dim(), DEFAULT_TERM)


def run_carrier_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return carrier_page(Tables(spark, tables_dir).carrier_dim(), None, page=1, limit=10)


def run_lookup_carrier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolves every tax id the registry lists, as filed (some match, some do not)."""
    t = Tables(spark, tables_dir)
    ids = t.carrier_registry().select(F.col("cnpj").alias("tax_id")).filter(F.col("tax_id").isNotNull())
    return lookup_carrier(t.carrier_dim(), ids)


def run_expense_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of the market leader (rank 1 of the latest-quarter totals), found by its tax id."""
    t = Tables(spark, tables_dir)
    facts, dim = t.expense_facts(), t.carrier_dim()
    leader = top_carriers(facts, dim, 1).join(dim.select("reg_ans", "cnpj"), "reg_ans")
    return expense_history(facts, dim, leader.select(F.col("cnpj").alias("tax_id")))

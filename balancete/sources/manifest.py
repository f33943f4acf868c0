"""The list of quarterly archives on the download site, built from its listing pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions.quarters import detect_quarter
from balancete.operators.common import ranked
from balancete.sources.html import extract_links
from balancete.sources.tables import Tables

# Root of the accounting-statements folder on the download site.
BASE_URL = "https://files.example.org/dados/contabeis/"


def filing_manifest(pages: DataFrame, base_url: str = BASE_URL) -> DataFrame:
    """Archives listed under the year folders of ``base_url``: year, quarter, filename, url.

    Year folders are the root page's anchors whose href, without surrounding '/',
    is four digits. Each year page that was fetched contributes its '.zip' anchors
    (any case) that name a quarter. The year comes from the folder.
    """
    fetched = pages.filter(F.col("html").isNotNull() & (F.col("http_status") < 400))
    links = extract_links(fetched)
    folder = F.regexp_replace("href", r"^/+|/+$", "")
    years = (
        links.filter((F.col("page_url") == base_url) & folder.rlike(r"^[0-9]{4}$"))
        .select(folder.alias("folder"))
        .distinct()
        .select(F.col("folder").cast("int").alias("year"), F.concat(F.lit(base_url), "folder", F.lit("/")).alias("year_url"))
    )
    files = links.filter(F.lower("href").endswith(".zip")).select(
        F.col("page_url").alias("year_url"), "href", detect_quarter("href").alias("quarter")
    )
    return (
        files.join(F.broadcast(years), "year_url")
        .filter(F.col("quarter") != 0)
        .select(
            "year",
            "quarter",
            F.col("href").alias("filename"),
            F.concat("year_url", "href").alias("url"),
        )
    )


def latest_filings(manifest: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` newest archive files: year and quarter descending, then file name.

    Two files of one quarter take two places.
    """
    order = [F.col("year").desc(), F.col("quarter").desc(), F.col("filename").asc()]
    return ranked(manifest, order, n).select(
        F.col("rank").cast("int").alias("rank"), "year", "quarter", "filename", "url"
    )


def run_filing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filing_manifest(Tables(spark, tables_dir).index_pages())


def run_latest_filings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_filings(filing_manifest(Tables(spark, tables_dir).index_pages()))

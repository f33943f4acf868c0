"""Readers for the landed tables, one Parquet dataset per table name.

Each reader returns a lazy DataFrame; Catalyst prunes columns and pushes filters
into the scan, so callers select what they need and nothing else is read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FILING_LINES = "filing_lines"
FILING_ARCHIVES = "filing_archives"
CARRIER_REGISTRY = "carrier_registry"
CARRIER_DIM = "carrier_dim"
EXPENSE_FACTS = "expense_facts"
INDEX_PAGES = "index_pages"
REGISTRY_FILES = "registry_files"
ANNUAL_ARCHIVES = "annual_archives"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Tables:
    """The landed tables of one folder, read lazily by name."""

    spark: SparkSession
    tables_dir: str

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def filing_lines(self) -> DataFrame:
        return self.read(FILING_LINES)

    def filing_archives(self) -> DataFrame:
        return self.read(FILING_ARCHIVES)

    def carrier_registry(self) -> DataFrame:
        return self.read(CARRIER_REGISTRY)

    def carrier_dim(self) -> DataFrame:
        return self.read(CARRIER_DIM)

    def expense_facts(self) -> DataFrame:
        return self.read(EXPENSE_FACTS)

    def index_pages(self) -> DataFrame:
        return self.read(INDEX_PAGES)

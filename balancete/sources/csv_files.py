"""';'-separated CSV sources: plain ledgers and the carrier registry.

Every value is read as text (no inference), so ids keep their leading zeros and
the parsing rules stay explicit in the column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_READ_OPTIONS = {"sep": ";", "header": "true", "quote": '"', "escape": '"', "inferSchema": "false"}

# Registry header names and the columns the jobs use.
REGISTRY_COLUMNS = {
    "REGISTRO_OPERADORA": "registro_operadora",
    "CNPJ": "cnpj",
    "Razao_Social": "razao_social",
    "Modalidade": "modalidade",
    "UF": "uf",
}


def scan_csv(spark: SparkSession, paths: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """All columns of ';'-separated files with a header, as text; empty fields are NULL."""
    return spark.read.options(**CSV_READ_OPTIONS).option("encoding", encoding).csv(paths)


def union_filings(frames: list[DataFrame]) -> DataFrame:
    """Stack per-file tables by column name; absent columns become NULL, duplicates stay."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def select_available(df: DataFrame, names: list[str]) -> DataFrame:
    """The wanted columns that exist in ``df``, in the wanted order."""
    present = set(df.columns)
    return df.select(*[n for n in names if n in present])


def scan_registry(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The registry's five used columns; files that are not valid UTF-8 are read as Latin-1.

    Each file is classified once by checking its bytes (a distributed scan); only
    the list of file names reaches the driver, and each group is read with its
    own encoding, so one Latin-1 file never garbles the others.
    """
    files = spark.read.format("binaryFile").load(paths).select(
        "path", F.is_valid_utf8(F.col("content").cast("string")).alias("utf8")
    )
    groups = {True: [], False: []}
    for row in files.collect():
        groups[bool(row.utf8)].append(row.path)
    frames = []
    for is_utf8, group in groups.items():
        if group:
            raw = scan_csv(spark, group, "UTF-8" if is_utf8 else "ISO-8859-1")
            frames.append(raw.select(*[F.col(h).alias(c) for h, c in REGISTRY_COLUMNS.items() if h in raw.columns]))
    return union_filings(frames)

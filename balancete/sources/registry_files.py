"""The carrier registry as its files were delivered.

Files differ in encoding and column order, and quoted fields may hold line breaks, so each
file is read by one task. What follows (first records, groups) runs as ordinary Spark expressions.
"""

from __future__ import annotations

import codecs
import csv
import io
import re
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions.tax_ids import is_valid_tax_id, repair_tax_id
from balancete.functions.text import strip_ws
from balancete.operators.components import components
from balancete.sources.tables import REGISTRY_FILES, read_table
from balancete.workspace import materialize

# Header names that a file must have, and one it may have, with the columns they become.
REQUIRED = {"REGISTRO_OPERADORA": "carrier_id", "CNPJ": "tax_id", "Razao_Social": "legal_name", "Modalidade": "modality", "UF": "state"}
OPTIONAL = {"Endereco_eletronico": "contact"}
COLUMNS = ["path", "record", *REQUIRED.values(), *OPTIONAL.values(), "status"]
RECORD_SCHEMA = ", ".join(f"{c} {'bigint' if c == 'record' else 'string'}" for c in COLUMNS)

LONE_RETURN = re.compile(r"\r(?!\n)")
#: Stands for such a return while a line is read; no text may hold this code point.
RETURN_MARK = "\ufdd0"

PIECE_BYTES = 1 << 20
CHARACTERS_PER_BATCH = 8_000_000


def _encoding(content: bytes) -> str:
    decoder = codecs.getincrementaldecoder("utf-8")()
    try:
        for at in range(0, len(content), PIECE_BYTES):
            decoder.decode(content[at : at + PIECE_BYTES])
        decoder.decode(b"", final=True)
    except UnicodeDecodeError:
        return "latin-1"
    return "utf-8-sig"


def _file_records(path: str, content: bytes | None) -> Iterator[list[tuple]]:
    """Batches of one file's records, ending with a row that has the number of records or the reason for none."""
    nothing = [None] * (len(REQUIRED) + len(OPTIONAL))
    if content is None:
        yield [(path, 0, *nothing, "no content")]
        return
    csv.field_size_limit(sys.maxsize)
    # Only a line feed ends a record, while the reader of CSV would also stop at a carriage return alone.
    text = io.TextIOWrapper(io.BytesIO(content), encoding=_encoding(content), newline="\n")
    marked = (LONE_RETURN.sub(RETURN_MARK, line) for line in text)
    records = ([field.replace(RETURN_MARK, "\r") for field in record] for record in csv.reader(marked, delimiter=";") if record)
    header = next(records, [])
    missing = [name for name in REQUIRED if name not in header]
    if missing:
        yield [(path, 0, *nothing, f"no column {', '.join(missing)}")]
        return
    places = [header.index(name) if name in header else sys.maxsize for name in (*REQUIRED, *OPTIONAL)]
    batch, held, number = [], 0, 0
    for number, record in enumerate(records, 1):
        batch.append((path, number, *((record[at] if at < len(record) else None) or None for at in places), None))
        held += sum(map(len, record))
        if held >= CHARACTERS_PER_BATCH:
            yield batch
            batch, held = [], 0
    yield [*batch, (path, 0, *nothing, f"{number} records")]


def _read_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"], strict=True):
            for rows in _file_records(path, content):
                yield pd.DataFrame(rows, columns=COLUMNS, dtype=object).astype({"record": "int64"})


def read_registry_files(files: DataFrame) -> DataFrame:
    """Records of all ``files`` (path, content), numbered from 1, and one row per file with record 0 and a status.

    A file that is not valid UTF-8 is read as Latin-1. One without a required column gives only its status.
    """
    return files.select("path", "content").repartition("path").mapInPandas(_read_files, RECORD_SCHEMA)


def identified_records(records: DataFrame) -> DataFrame:
    """Records that name a carrier, its id without outer whitespace."""
    return records.where("record > 0").withColumn("carrier_id", strip_ws("carrier_id")).where("carrier_id != ''")


def first_records(records: DataFrame) -> DataFrame:
    """One row per carrier: its first record, files taken in order of their paths."""
    values = [c for c in REQUIRED.values() if c != "carrier_id"]
    line = F.min_by(F.struct(*values, "path"), F.struct("path", "record")).alias("line")
    return identified_records(records).groupBy("carrier_id").agg(line).select("carrier_id", "line.*")


def file_status(records: DataFrame) -> DataFrame:
    """One row per file: how many records it has, or why it gives none."""
    return records.where("record = 0").select("path", "status")


def economic_groups(records: DataFrame) -> DataFrame:
    """Carriers that belong together: those connected by any chain of shared companies or contact addresses.

    Records share a company if their valid tax ids begin with the same eight digits. Each shared value links its
    carriers to the first of them only, so one that very many carriers share makes no pairs.
    """
    named = identified_records(records)
    repaired = repair_tax_id("tax_id")
    digits = F.lpad(F.regexp_replace(repaired, "[^0-9]", ""), 14, "0")
    company = F.when(is_valid_tax_id(repaired), F.concat(F.lit("company "), F.left(digits, F.lit(8))))
    contact = F.lower(strip_ws("contact"))
    shared = F.array(company, F.when(contact != "", F.concat(F.lit("contact "), contact)))
    values = materialize(named.select("carrier_id", F.explode(shared).alias("value")).dropna().distinct(), "shared-values")
    first = values.groupBy("value").agg(F.min("carrier_id").alias("first"))
    reached = components(values.join(first, "value").select("carrier_id", "first"))
    carriers = named.select("carrier_id").distinct().join(reached, F.col("carrier_id") == F.col("node"), "left")
    grouped = materialize(carriers.select("carrier_id", F.coalesce("component", "carrier_id").alias("group_id")), "carrier-groups")
    sizes = grouped.groupBy("group_id").agg(F.count("*").alias("carriers"))
    return grouped.join(sizes, "group_id").select("carrier_id", "group_id", "carriers")


def run_registry_from_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores the carriers of the delivered files and the status of every file, and returns the carriers."""
    records = materialize(read_registry_files(read_table(spark, tables_dir, REGISTRY_FILES)), "registry-records")
    materialize(file_status(records), "registry-file-status")
    return materialize(first_records(records), "registry-carriers")


def run_economic_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return economic_groups(materialize(read_registry_files(read_table(spark, tables_dir, REGISTRY_FILES)), "registry-records"))

"""Exact copies among texts that keep arriving, with Spark's own functions only.

A stream reads each file of texts once. Its state has one entry per digest and never expires: how many rows had
the digest, the id of the row that stays, and where that row lies (file and row number). The state is kept on disk
by RocksDB and in the shared folder of the stream's checkpoint, so a later run goes on with what arrived since.
Equal digests are only a hint: every row with a digest seen before is compared with the text that stays, byte by byte.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balancete.sources.tables import table_path
from balancete.streaming.filings import use_rocksdb_state
from balancete.workspace import materialize, new_folder

#: What :func:`run_exact_copies` returns, in DuckDB's SQL.
EXACT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), groups AS (
    SELECT text, max(doc_id) AS keep_id, count(*) AS group_size
    FROM texts
    GROUP BY text
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(text) AS text_sha256
FROM texts
JOIN groups USING (text)
"""


def normalised(text: Column) -> Column:
    """``text`` with A-Z in lower case; empty for null."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _columns(id_column: str, text: Column) -> tuple[Column, Column, Column]:
    """Id, place and text of a row that Spark reads from a file."""
    place = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return F.col(id_column).alias("id"), place.alias("place"), text.alias("text")


def _remember(folder: str) -> Callable[[DataFrame, int], None]:
    def write(changed: DataFrame, batch: int) -> None:
        # A batch that is run again after a failure replaces what it wrote.
        changed.write.mode("overwrite").parquet(f"{folder}/seen/batch={batch}")

    return write


def take_in(spark: SparkSession, path: str, schema: StructType, folder: str, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Let the state in ``folder`` see the files under ``path`` that it has not seen; return all it knows.

    ``schema`` names the id column and then the text column. Returns ``digest``, ``keep`` (``id`` and ``place`` of the
    row with the largest id) and ``n``, the number of rows.
    """
    use_rocksdb_state(spark)
    # Otherwise each of the many small stores reserves megabytes for its logs.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    id_column, text_column = schema.names
    parent, _, name = path.rstrip("/").rpartition("/")
    # As a pattern, the path may be a single file, too.
    arriving = spark.readStream.schema(schema).parquet(f"{parent}/{{{name}}}")
    rows = arriving.select(*_columns(id_column, normalised(F.col(text_column))))
    seen = rows.groupBy(digest(F.col("text")).alias("digest")).agg(F.max(F.struct("id", "place")).alias("keep"), F.count("*").alias("n"))
    query = seen.writeStream.outputMode("update").option("checkpointLocation", f"{folder}/progress").foreachBatch(_remember(folder)).trigger(availableNow=True).start()
    query.awaitTermination()
    changes = spark.read.schema("digest binary, " + f"keep {_type(seen, 'keep')}, n bigint").parquet(f"{folder}/seen")
    return changes.groupBy("digest").agg(F.max_by("keep", "n").alias("keep"), F.max("n").alias("n"))


def _type(df: DataFrame, column: str) -> str:
    return df.schema[column].dataType.simpleString()


def exact_copies(
    spark: SparkSession, path: str, folder: str, id_column: str = "doc_id", text_column: str = "text", digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Every row of the Parquet table at ``path`` with the row that stays of all with an equal text.

    Texts are equal if they are the same after A-Z became a-z; null counts as empty. The row with the largest id stays; of rows
    that share it, the last by file and place. A null id stays only if no row of the group has another. Returns the id
    column, ``keep_id``, ``group_size``, ``kept`` and ``digest``. An empty table has no rows; other columns are not read.
    ``folder`` holds the state: with the same one, a later call reads only new files into it. Files may be added, not changed.
    """
    whole = spark.read.parquet(path)
    schema = StructType([whole.schema[id_column], whole.schema[text_column]])
    seen = materialize(take_in(spark, path, schema, folder, digest), "seen-texts")
    rows = spark.read.schema(schema).parquet(path).select(*_columns(id_column, normalised(F.col(text_column)))).withColumn("digest", digest(F.col("text")))

    hits = materialize(rows.join(seen.where("n > 1").select("digest", F.col("keep.place").alias("kept_place")), "digest"), "digest-hits")
    kept = hits.where("place = kept_place").select("digest", F.col("text").alias("kept_text"))
    mixed = materialize(hits.join(kept, "digest").where("text != kept_text").select("digest").distinct(), "mixed-digests")
    found = rows.drop("text").join(seen, "digest")
    if not mixed.isEmpty():
        # Different texts with one digest: these are grouped by the texts themselves.
        apart = hits.join(mixed, "digest")
        groups = apart.groupBy("digest", "text").agg(F.max(F.struct("id", "place")).alias("keep"), F.count("*").alias("n"))
        found = found.join(mixed, "digest", "left_anti").unionByName(apart.join(groups, ["digest", "text"]).select(found.columns))
    return found.select(
        F.col("id").alias(id_column), F.col("keep.id").alias("keep_id"), F.col("n").alias("group_size"), (F.col("place") == F.col("keep.place")).alias("kept"), "digest"
    )


def run_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies in the table ``documents``, from a state of their own."""
    found = exact_copies(spark, table_path(tables_dir, "documents"), new_folder(spark, "exact-copies"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")

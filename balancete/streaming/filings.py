"""Structured Streaming jobs that consolidate filings as they land.

Sources are folders where submissions arrive as files (Parquet ledger lines, or
ZIP archives read with the ``binaryFile`` source), processed oldest first with a
bounded number of bytes per micro-batch. Every query keeps its progress in a
checkpoint folder, so a restart resumes exactly where it stopped:

* a copy of a line is recognised however late it lands. The consolidated ledger looks for copies in what it
  has stored; the year-to-date sums keep every line seen in Spark's state store (without a watermark;
  the RocksDB provider keeps that state on local disk instead of the heap);
* outputs are written so that re-running a micro-batch after a failure replaces
  what that batch wrote instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.operators.common import TOTAL
from balancete.operators.ledger import CLAIMS_NEEDLE, DEDUP_KEYS, nonzero_ledger
from balancete.workspace import path_exists
from balancete.sources.archives import DECODED_SCHEMA, archive_status, decode_archive_files, ingested_lines

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
# Input of one micro-batch, enough to keep a cluster busy; a larger file comes alone.
BYTES_PER_BATCH = 64 << 30
STORED_LINES = "carrier_id string, account string, amount decimal(18,2), description string, batch_id bigint, period date"
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (set before a query's first start)."""
    spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def landed_lines(spark: SparkSession, source_dir: str, schema, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """A stream of ledger lines from Parquet files landing in ``source_dir``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )


def digested_ledger(lines: DataFrame, needle: str = CLAIMS_NEEDLE) -> DataFrame:
    """Claims-expense lines with digests of their descriptions, which may be long and have to be remembered."""
    return nonzero_ledger(lines, needle).withColumn("description", F.sha2("description", 256))


def deduplicated_ledger(lines: DataFrame, needle: str = CLAIMS_NEEDLE) -> DataFrame:
    """Streaming consolidation in Spark's state: a line already seen in any earlier batch adds nothing."""
    return digested_ledger(lines, needle).dropDuplicates(DEDUP_KEYS)


def _consolidated_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "period",
        "carrier_id",
        "account",
        F.lit(None).cast("string").alias("tax_id"),
        F.lit(None).cast("string").alias("legal_name"),
        F.quarter("period").alias("quarter"),
        F.year("period").alias("year"),
        "amount",
    )


def read_deduplicated(spark: SparkSession, output_dir: str) -> DataFrame:
    """The consolidated ledger that :func:`stream_dedupe_filings` has written so far."""
    return _consolidated_columns(spark.read.schema(STORED_LINES).parquet(output_dir))


def append_new_lines(output_dir: str):
    """foreachBatch writer: store the distinct lines of a batch that no earlier batch had.

    The stored ledger is all there is to remember, so no state grows with it. It is read only for the periods between the
    batch's first and last, and joined with the batch, which Spark broadcasts while it is small; the ledger is not
    shuffled then. A batch has its own folder: replayed after a crash, it ignores and replaces what it left there.
    """

    def append(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        lines = lines.dropDuplicates(DEDUP_KEYS).persist()
        try:
            new = lines
            if path_exists(spark, output_dir):
                first, last = lines.agg(F.min("period"), F.max("period")).first()
                near = F.col("period").isNull() | F.col("period").between(F.lit(first), F.lit(last))
                earlier = spark.read.schema(STORED_LINES).parquet(output_dir).where((F.col("batch_id") < batch_id) & near)
                seen = earlier.join(lines, [earlier[k].eqNullSafe(lines[k]) for k in DEDUP_KEYS], "left_semi")
                new = lines.join(seen, [lines[k].eqNullSafe(seen[k]) for k in DEDUP_KEYS], "left_anti")
            new.write.mode("overwrite").partitionBy("period").parquet(f"{output_dir}/batch_id={batch_id}")
        finally:
            lines.unpersist()

    return append


def stream_dedupe_filings(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, schema, bytes_per_batch: int = BYTES_PER_BATCH
) -> StreamingQuery:
    """Start the consolidation stream: new distinct lines are appended to ``output_dir``.

    A line that any earlier batch had adds nothing, however late it lands. Restarts neither lose nor repeat lines.
    Read the ledger with :func:`read_deduplicated`.
    """
    lines = digested_ledger(landed_lines(spark, source_dir, schema, bytes_per_batch)).select(*DEDUP_KEYS)
    return (
        lines.writeStream.foreachBatch(append_new_lines(output_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def upsert_by_period(output_dir: str, staging_dir: str):
    """foreachBatch writer: replace the changed (carrier_id, period) rows of the output.

    Only the periods a batch touches are rewritten (dynamic partition overwrite). They are staged
    first, complete with the rows that did not change. A crash may leave a published
    period missing or half written, so a batch that was staged before is published again as it is
    and never merged with what the crash left. ``staging_dir`` belongs to one checkpoint.
    """

    def upsert(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        staged, table = f"{staging_dir}/batch={batch_id}", f"{output_dir}/table"
        if not path_exists(spark, f"{staged}/_SUCCESS"):
            changed = changed.persist()
            merged = changed
            if path_exists(spark, table):
                periods = changed.select("period").distinct()
                kept = spark.read.schema(changed.schema).parquet(table).join(F.broadcast(periods), "period", "left_semi").join(
                    changed.select("carrier_id", "period"), ["carrier_id", "period"], "left_anti"
                )
                merged = kept.unionByName(changed)
            merged.write.mode("overwrite").parquet(staged)
            changed.unpersist()
        spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("period").parquet(table)

    return upsert


def stream_carrier_period_ytd(
    spark: SparkSession, source_dir: str, output_dir: str, checkpoint_dir: str, schema, bytes_per_batch: int = BYTES_PER_BATCH
) -> StreamingQuery:
    """Start the YTD stream: per carrier and quarter, leaf expense of distinct lines.

    De-duplication state and the running sums are both kept in the state store;
    update mode emits only the (carrier, quarter) rows a batch changed, and those
    are upserted into ``output_dir/table``. Late restatements update their
    quarter's row; nothing is dropped for lateness.
    """
    lines = landed_lines(spark, source_dir, schema, bytes_per_batch)
    leaves = deduplicated_ledger(lines).filter(
        (F.length("account") == 9) & F.col("carrier_id").isNotNull() & F.col("period").isNotNull()
    )
    ytd = leaves.groupBy("carrier_id", "period").agg(
        F.sum("amount").cast(TOTAL).alias("ytd"), F.count("*").alias("lines")
    )
    return (
        ytd.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert_by_period(output_dir, f"{checkpoint_dir}/staged"))
        .trigger(availableNow=True)
        .start()
    )


def _write_batch(output_dir: str):
    """foreachBatch writer for archives: each batch replaces its own partition."""

    def write(decoded: DataFrame, batch_id: int) -> None:
        decoded = decoded.persist()
        try:
            lines = ingested_lines(decoded).withColumn("batch_id", F.lit(batch_id))
            status = archive_status(decoded).withColumn("batch_id", F.lit(batch_id))
            for name, df in (("lines", lines), ("status", status)):
                target = f"{output_dir}/{name}/batch_id={batch_id}"
                df.drop("batch_id").write.mode("overwrite").parquet(target)
        finally:
            decoded.unpersist()

    return write


def stream_ingest_archives(
    spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> StreamingQuery:
    """Start archive ingestion: archives are decoded as they land, oldest first.

    The file source's checkpointed log records which archives each batch took,
    so after a restart no archive is read twice; a batch that failed midway is
    replayed with the same archives and overwrites its own output partition.
    Failed archives are recorded in ``output_dir/status`` and never retried. Archives may have any size.
    """
    archives = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .load(landing_dir)
    )
    decoded = decode_archive_files(archives)
    return (
        decoded.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_batch(output_dir))
        .trigger(availableNow=True)
        .start()
    )


def read_ingested(spark: SparkSession, output_dir: str) -> DataFrame:
    """All lines the archive stream has written so far."""
    return spark.read.parquet(f"{output_dir}/lines").drop("batch_id")


def read_ytd(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current YTD table maintained by :func:`stream_carrier_period_ytd`."""
    return spark.read.parquet(f"{output_dir}/table").select("carrier_id", "period", "ytd", "lines")


__all__ = [
    "DECODED_SCHEMA",
    "use_rocksdb_state",
    "stream_dedupe_filings",
    "stream_carrier_period_ytd",
    "stream_ingest_archives",
    "read_deduplicated",
    "read_ingested",
    "read_ytd",
]

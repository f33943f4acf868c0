"""Where jobs write intermediate and output tables.

Intermediate results that several branches of a job reuse are written as Parquet
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``) and read
back, which cuts lineage and survives the loss of any executor. A session without
that setting gets a private folder only when it runs in local mode.
"""

from __future__ import annotations

import tempfile
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, creating one only in local mode."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job"
            )
        root = tempfile.mkdtemp(prefix="balancete-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique path below the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_folder(spark: SparkSession, name: str, source: str) -> str:
    """The path below the checkpoint folder that every run of a job over ``source`` shares."""
    return f"{checkpoint_root(spark)}/{name}-{zlib.crc32(source.encode()):08x}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return a scan of it.

    Used where a job forks, so each branch reads the stored rows instead of
    recomputing (or losing, with an executor) the whole lineage.
    """
    path = new_folder(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system Spark resolves it to."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf).exists(hadoop_path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with the scheme of the file system Spark resolves it to."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf).makeQualified(hadoop_path).toString()

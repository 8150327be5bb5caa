"""Session settings the jobs rely on."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
LEAST_SPLIT_CONF = "spark.sql.files.openCostInBytes"


@contextmanager
def file_splits(spark: SparkSession, size: int, least: int | None = None) -> Iterator[None]:
    """Within it, a task reads at most about `size` bytes of files (or one row group). Files are shared
    among all cores where each gets `least` bytes or more; by default that is Spark's cost of opening a
    file, which leaves cores idle in small micro-batches. A running stream takes these settings anew in
    each micro-batch, from the session that it reads with."""
    wanted = {SPLIT_CONF: size} | ({} if least is None else {LEAST_SPLIT_CONF: least})
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables, as named by
    spark.checkpoint.dir in the session."""
    base = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            f"{CHECKPOINT_DIR_CONF} is not set; set it to a folder every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path, unique to this run, under the shared folder."""
    return f"{shared_dir(spark)}/bandwatch/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, on whatever file system it names."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is an existing folder, on whatever file system it names."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.exists(jpath) and system.getFileStatus(jpath).isDirectory()


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files at a path, on whatever file system it names."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.getContentSummary(jpath).getLength()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """`frame` written as a table in the shared folder and read again, for results that several
    later steps need: its rows are computed once and don't depend on the executors that made them."""
    path = run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)

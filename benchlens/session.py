"""Session helpers: shared scratch locations for written tables and checkpoints."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Only when
    it is unset (a local session) is a private folder created and registered.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
    root = tempfile.mkdtemp(prefix="benchlens-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def reliable_checkpoint(df):
    """Materialise ``df`` into the shared checkpoint folder and cut its lineage.

    Used where one intermediate feeds several branches of a job, so the
    branches read it once instead of recomputing it from the source scan.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any storage that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in any storage that Spark reads."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to spread generated rows."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


@contextmanager
def grouped_listing(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark looks up the files of a reader in one task for each shuffle partition, not one for each file."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(shuffle_partitions(spark)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def deal(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """Deal ``rows`` by ``keys`` to ``tasks`` tasks; where the session uses as many anyway, they stay as they are."""
    return rows.repartition(tasks, *keys) if tasks > shuffle_partitions(rows.sparkSession) else rows

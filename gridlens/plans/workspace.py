"""Where jobs put the tables they write when the caller names no path.

Jobs that must materialise a table write it under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), in a fresh folder per run, so
their output survives the loss of any executor. :func:`remove_own` deletes
only stage folders a job created itself in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (a folder every executor can reach) before running "
            "jobs that write tables"
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/gridlens/{purpose}-{uuid.uuid4().hex}"


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy row expansion (payload decoding) every core.

    File splits are sized by bytes, and a few megabytes of compact parsed
    payloads can land in fewer partitions than the cluster has cores even
    though each expands into many rows. Only then is the frame spread by a
    round-robin shuffle; a large input already has enough partitions and
    passes through untouched.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores * 2)
    return df


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a stage folder this run created (never a path from an argument)."""
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hp, True)

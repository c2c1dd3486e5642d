"""Cutting lineage through the shared checkpoint folder.

Plans that must be read twice with identical contents (for example the rows
and the per-partition counts of a global sort) are written once as Parquet
under the cluster's ``spark.checkpoint.dir`` and read back.  The written
copy survives the loss of an executor, unlike a cached or local copy.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    ``spark.checkpoint.dir`` is read from the session.  Only a local-mode
    session without that setting gets a fresh private folder, so tests and
    single-machine runs work without configuration; on a cluster the setting
    is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for staged results"
            )
        configured = tempfile.mkdtemp(prefix="orderscope-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def stage(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` as Parquet in the checkpoint folder and read it back.

    Runs the plan once; every later use reads the same rows.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/staged-{name}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)

"""Where jobs keep their outputs, checkpoints and lineage cuts.

Everything lands under the session's checkpoint directory (``spark.checkpoint.dir``),
which a cluster points at shared, reliable storage. When a local session has none,
a fresh private directory is made and registered; a cluster session without one is
an error, since executor-local folders do not survive a lost executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to shared storage before running bandwatch jobs on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bandwatch-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of one job."""
    return f"{checkpoint_root(spark)}/bandwatch/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Jobs that pass over the same derived rows several times use this to compute
    them once; it also cuts the lineage a lost executor would otherwise recompute.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """A job's output folder as a table; empty, with ``schema``, when nothing was ever written there.

    A stream writes its per-batch output only for batches that ran, so an empty
    source leaves no folder behind.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)

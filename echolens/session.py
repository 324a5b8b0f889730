"""Session settings and shared-folder helpers for the jobs.

The jobs never decide where the cluster keeps its shared files: checkpoints
and scratch tables go under the folder the session names in
``spark.checkpoint.dir``.  ``build_session`` is a convenience for running
the package on one machine; on a cluster, pass your own session.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "echolens", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names.

    A session on one machine that names none gets a temporary folder there;
    on a cluster, where executors could not share it, the answer is None.
    """
    try:
        d = spark.sparkContext.getCheckpointDir()
    except Exception:
        d = None
    if d:
        return d
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    master = spark.sparkContext.master
    if not conf and (master == "local" or master.startswith("local[")):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="echolens-checkpoints-"))
        conf = spark.sparkContext.getCheckpointDir()
    return conf or None


def shared_scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} (a folder every executor can reach) to run this job"
        )
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably and cut its lineage, for iterative jobs.

    Uses ``checkpoint()`` into the session's shared checkpoint folder, which must be set.
    """
    folder = checkpoint_dir(df.sparkSession)
    if not folder:
        raise RuntimeError(f"set {CHECKPOINT_CONF} (a folder every executor can reach) to run this job")
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in any store that Spark reads; other errors are raised."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)

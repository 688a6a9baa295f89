"""Session construction and durable working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package assumes: UTC wall time, adaptive
# execution (runtime partition coalescing and skew-join splitting) and Arrow
# for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Tables that operators write between passes go once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the package defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared durable folder the cluster names in ``spark.checkpoint.dir``.

    Stream checkpoints, sink tables and lineage cuts all live below it, so a
    lost executor or a restarted job finds them again.  The setting must be
    present; jobs never fall back to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; stateful jobs need a shared folder")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/eventide/{job}/{uuid.uuid4().hex}"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark resolves it.

    Code that opens files outside Spark's own readers and writers needs it: on a
    cluster, a path without a scheme is mostly not a local one.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).makeQualified(place).toString()


def materialize(df):
    """Cut the lineage of ``df`` by writing it to the checkpoint folder (eager).

    Operators that chain several ordered passes use this between passes: each
    pass reads its input twice (once for per-chunk totals, once for the rows),
    so without a cut every earlier pass would be recomputed twice per level.
    The data lands in the cluster's shared checkpoint folder, so a lost
    executor does not force a recomputation from the start.
    """
    return df.checkpoint(eager=True)

"""Session settings and the shared scratch location.

Jobs that cut lineage or stage intermediate tables write under the folder the
cluster names in ``spark.checkpoint.dir``; that folder must be shared storage
(HDFS, object store) so a lost executor never loses staged data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  AQE re-plans joins from measured sizes
# (a join side is broadcast only when its materialized size is below the
# threshold, otherwise it stays a sort-merge join), coalesces small shuffle
# partitions and splits skewed ones.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def create_session(master: str | None = None, app_name: str = "climaframe",
                   shuffle_partitions: int | None = None,
                   extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    It is registered with the SparkContext so ``DataFrame.checkpoint()`` writes
    there; a folder already registered with ``setCheckpointDir`` is used when
    the setting is absent.  Having neither is an error: a machine-local fallback would
    not survive the loss of an executor on a cluster.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if root:
        root = root.rstrip("/")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    registered = sc.getCheckpointDir()
    if registered:
        return registered.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/climaframe/{purpose}/{uuid.uuid4().hex}"

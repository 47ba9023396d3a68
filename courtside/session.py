"""Session-level helpers: the shared work folder and reliable checkpoints.

Jobs that write intermediate tables, models or stream state put them under
the folder the cluster names in ``spark.checkpoint.dir`` (a shared file
system such as HDFS or an object store), never in a machine-local temporary
folder.  Only a local-mode session without that setting gets a fresh
temporary folder, which is what tests and single-machine trials use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When
    neither is set and the session runs in local mode, a fresh temporary
    folder is created and registered; on a cluster an unset folder is an error.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None  # a remote (Connect) session: the SQL setting is all there is
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if root:
        if sc is not None and sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="courtside-")
    spark.conf.set(CHECKPOINT_CONF, root)
    if sc is not None:
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder, e.g. ``work_dir(spark, 'models')``."""
    return "/".join([checkpoint_root(spark), *[p.strip("/") for p in parts]])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A path under the work folder that no earlier run has used."""
    return work_dir(spark, *parts, uuid.uuid4().hex[:12])


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder.

    Used where one intermediate feeds several actions (a count and a write,
    a split and its check) so that it is computed once and survives the loss
    of the executors that computed it.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of the work folder and read it back.

    Unlike ``materialize`` this computes ``df`` once and lets the planner see
    its real size; iterative jobs use it to keep each step's plan short.
    """
    path = fresh_dir(df.sparkSession, "steps")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cluster_settings(shuffle_partitions: int = 16000) -> dict[str, str]:
    """Session settings these jobs are designed around on a large cluster.

    A high initial shuffle partition count that adaptive execution coalesces
    to ~256 MB partitions, skew-join splitting, 256 MB scan splits, and the
    RocksDB state store so streaming deduplication state can exceed memory.
    Pass them to ``SparkSession.builder.config(map=...)``.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }

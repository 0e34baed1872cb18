"""Session helpers: a tuned builder and the shared checkpoint folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every orderflow job relies on. Adaptive execution re-plans joins
# from runtime sizes (small sides become broadcasts only below the threshold),
# coalesces small shuffle partitions and splits skewed ones, which matters
# because a single seller can hold a large share of all item rows.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Streaming state (one entry per order in the funnel stream) lives in
    # RocksDB on local disk and in the checkpoint, not on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def sizing_conf(largest_shuffle_bytes: int, partition_bytes: int = 256 << 20,
                scan_split_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition settings for a workload whose largest shuffle moves about ``largest_shuffle_bytes``.

    Shuffles start with enough partitions for ``partition_bytes`` each (at
    least 200); adaptive execution then merges the small ones of lighter
    stages up to the same advisory size, so no stage runs thousands of empty
    tasks and none holds more than it can sort in memory. Scans split files
    into ``scan_split_bytes`` pieces.
    """
    partitions = max(200, -(-largest_shuffle_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(scan_split_bytes),
    }


def build_session(app_name: str = "orderflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the orderflow defaults applied.

    On a cluster leave ``master`` unset so spark-submit decides it, and pass
    ``sizing_conf(bytes of the largest shuffle)`` in ``conf`` so shuffle
    partitions fit in executor memory.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which driver and executors share.

    It is also installed as the session's checkpoint folder. Without the setting
    a cluster session raises; a session that runs in one process (``local[n]``)
    gets a new temporary folder, as its driver and executors share the disk.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    context = spark.sparkContext
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise ValueError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        folder = context.getCheckpointDir() or tempfile.mkdtemp(prefix="orderflow-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run's tables, under the shared folder."""
    return f"{shared_folder(spark)}/orderflow/{name}-{uuid.uuid4().hex[:12]}"

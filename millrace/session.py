"""Session settings the library relies on.

Timestamps are parsed and printed in UTC, the strict (``CORRECTED``) date parser is used so that a
date-only pattern never swallows a time of day, and adaptive execution is on so that joins and
aggregates are re-planned from runtime sizes (broadcast conversion, partition coalescing and
skewed-partition splitting).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    # A task that joins and sorts takes many times the memory of what it reads from a shuffle.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Rows may hold whole texts, and a task keeps a batch in the JVM and in Python at the same time.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


MIB = 1024 * 1024

# Partition sizing for very large inputs (hundreds of terabytes on a large cluster). Shuffles start
# with many partitions and adaptive execution merges them towards the advisory size, so a stage
# never holds more than a few hundred megabytes per task whatever the input; file splits match it.
# A partition several times the median and above the threshold is split when it feeds a join.
LARGE_SCALE_SETTINGS = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": str(256 * MIB),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * MIB),
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * MIB),
}


def configure(spark: SparkSession, large_scale: bool = False) -> SparkSession:
    """Apply the runtime SQL settings above to ``spark`` (and the large-input sizing when asked).

    Also names the checkpoint folder to Spark, so that any job may checkpoint from then on.
    """
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)
    if large_scale:
        for key, value in LARGE_SCALE_SETTINGS.items():
            spark.conf.set(key, value)
    if spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.master.startswith("local"):
        checkpoint_root(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and scratch tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Only a local-mode session
    without that setting (a test or a laptop run) gets a fresh folder of its own, which later calls
    of the same session find again as Spark's checkpoint folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    current = context.getCheckpointDir()
    if not root and current:
        return current.rstrip("/")
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="millrace-checkpoints-")
    if not current:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one run's tables."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"

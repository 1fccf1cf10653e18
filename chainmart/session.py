"""Session settings sized for the input, so shuffle partitions fit executor memory.

Staging widens little (the 22 source columns plus a few derived ones), so the shuffle
width follows the input size divided by a target partition size. Adaptive execution
then coalesces small partitions and splits skewed ones at run time.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1 << 20
TARGET_PARTITION_BYTES = 256 * MB
MIN_PARTITIONS = 8


def recommended_conf(input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict[str, str]:
    """Spark settings for jobs reading about ``input_bytes`` of Parquet input."""
    partitions = max(MIN_PARTITIONS, math.ceil(input_bytes / target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }


def builder(input_bytes: int, app_name: str = "chainmart") -> SparkSession.Builder:
    """A session builder carrying :func:`recommended_conf`; the cluster supplies the
    master and ``spark.checkpoint.dir``."""
    b = SparkSession.builder.appName(app_name)
    for key, value in recommended_conf(input_bytes).items():
        b = b.config(key, value)
    return b

"""Session settings for tuning the skew-aware operators. They do not affect results."""

from __future__ import annotations

from pyspark.sql import SparkSession

MIN_SLICE_ROWS = "spark.varvelake.minSliceRows"
MAX_BROADCAST_BYTES = "spark.varvelake.maxBroadcastBytes"

_DEFAULTS = {MIN_SLICE_ROWS: 50_000, MAX_BROADCAST_BYTES: 32 * 1024 * 1024}

# Slices are hash-partitioned across tasks, so each task needs several to balance the load.
_SLICES_PER_TASK = 4


def _get_int_setting(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def shuffle_width(spark: SparkSession) -> int:
    """Return the session's effective partition count for shuffling a large table."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(
            spark.conf.get(
                "spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1"
            )
        ),
        spark.sparkContext.defaultParallelism,
    )


def get_rows_per_slice(spark: SparkSession, total_rows: int) -> int:
    """Return the row count above which a key is treated as a hot key and split.

    The threshold scales with ``total_rows``, so the number of slices and hot keys is bounded by
    shuffle parallelism rather than data volume.
    """
    num_slices = shuffle_width(spark) * _SLICES_PER_TASK
    return max(_get_int_setting(spark, MIN_SLICE_ROWS), total_rows // num_slices)


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a lookup table."""
    return _get_int_setting(spark, MAX_BROADCAST_BYTES)

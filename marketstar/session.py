"""Session settings the warehouse jobs are designed for.

Adaptive execution re-plans each stage from measured shuffle sizes: it coalesces small
partitions, splits a skewed join partition (a seller with a tenth of all order lines,
a product with several percent) and switches a join to broadcast when a side turns out
small. The initial shuffle partition count should exceed what the largest stage needs
(roughly input bytes / 128 MB); adaptive execution shrinks it where the data is smaller.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(master: str | None = None, shuffle_partitions: int | None = None,
            app_name: str = "marketstar") -> SparkSession.Builder:
    """A session builder with the recommended settings; the Spark UI stays off."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return b

"""A SparkSession configured for these workloads.

Adaptive execution re-plans at runtime: it coalesces small shuffle
partitions, splits skewed join partitions (one owner can hold a large share
of deals) and turns a sort-merge join into a broadcast join only when the
measured size of a side is below the broadcast threshold, which is the size
check behind every broadcast in this library.  Runtime Bloom filters shrink
the large side of a join against a small, filtered side (the week's open
book against all deals).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split a skewed join also where grouping by its key follows, at the price of one more shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "quotaline", **overrides) -> SparkSession:
    """Get or create a session with the recommended settings; entries of ``overrides`` (full keys) win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED, **overrides}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()

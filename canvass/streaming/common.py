"""Shared settings of the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed to the shared folder)
    unless the session already chose a provider; de-duplication state grows with the
    number of distinct keys and should not live on the JVM heap."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


ROWS_PER_TASK = 500_000


@contextmanager
def partitions_for(spark: SparkSession, rows: int) -> Iterator[None]:
    """While open, jobs of ``spark`` shuffle into enough partitions for ``rows`` rows, and no fewer than before.

    A stream's session plans without adaptive execution, and adaptive execution
    never adds partitions to an aggregation. With a fixed number of them, each
    task would hold more rows as the tables grow.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(max(int(before), -(-rows // ROWS_PER_TASK))))
    try:
        yield
    finally:
        spark.conf.set(key, before)

"""Row numbers within groups that stay parallel when one group is huge.

A window ``row_number() over (partition by k order by o)`` sorts each group in
one task, so a key holding a third of the rows holds a third of the work.
Here the rows are instead range-partitioned on ``(k, o)`` — which cuts a large
group across many tasks — and numbered locally; each task's first number for
a key is then offset by how many rows of that key earlier tasks hold. The
offsets come from a table with one row per (task, key), which is at most the
number of tasks larger than the number of keys, and whose window is over at
most one row per task for any key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.operators.joins import null_safe_join
from canvass.sources.storage import stage


def distributed_row_number(
    df: DataFrame, keys: list[str], order: list[Column], name: str = "rn", partitions: int | None = None, dtype: str = "int"
) -> DataFrame:
    """``df`` with ``name`` = 1..n within each ``keys`` group in ``order`` (ties broken arbitrarily).

    ``dtype`` is the number's type; groups of over two thousand million rows need ``"long"``.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_order = [F.col(k).asc_nulls_first() for k in keys]
    ranged = df.repartitionByRange(n, *key_order, *order).sortWithinPartitions(*key_order, *order)
    # Position inside the task: monotonically_increasing_id is (task << 33) + row index, and rows
    # were just sorted within the task, so the index follows the order.
    # The positions are staged once: a re-run of the range shuffle may draw other partition
    # bounds, so offsets and positions must come from the same materialised copy.
    local = stage(
        ranged.withColumn("_task", F.spark_partition_id()).withColumn(
            "_pos", F.monotonically_increasing_id() - (F.col("_task").cast("bigint") * F.lit(1 << 33))
        ),
        "row_number",
    )
    spans = local.groupBy("_task", *keys).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = null_safe_join(local, spans.select("_task", *keys, "_first", "_offset"), ["_task", *keys])
    number = (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(1)).cast(dtype)
    return out.withColumn(name, number).drop("_task", "_pos", "_first", "_offset")

"""What several operators of this package share: text patterns, training samples, calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark, data_dir: str, name: str) -> DataFrame:
    """One input table, ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model may learn from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def share_of(key: Column, seed: int) -> Column:
    """A fixed number from 0 up to 1 for each key, to draw the same sample on every run."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 30)) / float(1 << 30)


def labelled_texts(docs: DataFrame, labels: DataFrame, target: str, limit: int) -> DataFrame:
    """``(doc_id, text, y, stands_for)`` of about ``limit`` learnable documents for each label, 0 and 1.

    ``stands_for`` says how many documents of its label each example stands for.

    Held-out documents, unlabelled ones and labels other than 0 and 1 are left
    out. The chosen ids are few by construction, so they are broadcast and no
    text is shuffled. Of several labels for one document the highest counts.
    """
    known = labels.select("doc_id", F.col(target).cast("int").alias("y")).where(
        F.col("doc_id").isNotNull() & F.col("y").isin(0, 1) & ~held_out(F.col("doc_id"))
    )
    sizes = {r["y"]: r["n"] for r in known.groupBy("y").agg(F.count(F.lit(1)).alias("n")).collect()}
    share = F.when(F.col("y") == 1, limit / max(1, sizes.get(1, 0))).otherwise(limit / max(1, sizes.get(0, 0)))
    chosen = known.where(share_of(F.col("doc_id"), 7) < share).groupBy("doc_id").agg(F.max("y").alias("y"))
    chosen = chosen.withColumn("stands_for", F.greatest(F.lit(1.0), 1 / share))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")


def isotonic_knots(raw: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots of the rising curve that turns raw scores into shares of label 1.

    Pool-adjacent-violators over the scores in order; between the middles of
    the pooled groups the curve is read off by ``np.interp``, so scores that
    differ there keep their order. Each group is smoothed by one example of
    either label, which keeps the ends off 0 and 1.
    """
    if not len(raw):
        return np.array([0.0]), np.array([0.5])
    order = np.lexsort((-y, raw))  # equal scores end up in one group
    groups: list[list[float]] = []
    for x, label in zip(raw[order], y[order], strict=True):
        groups.append([float(x), 1.0, float(label)])
        while len(groups) > 1 and groups[-2][2] * groups[-1][1] >= groups[-1][2] * groups[-2][1]:
            x_sum, n, ones = groups.pop()
            groups[-1] = [groups[-1][0] + x_sum, groups[-1][1] + n, groups[-1][2] + ones]
    x_sum, n, ones = np.array(groups).T
    return x_sum / n, np.maximum.accumulate((ones + 0.5) / (n + 1.0))

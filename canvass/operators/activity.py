"""Aggregations over contact activity: volumes, lags and exact percentiles.

Distinct counts are taken in two steps (first per contact or per person,
then per group), so every step is a partial aggregation and a hot group is
combined map-side instead of being shipped whole to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canvass.operators.joins import null_safe_join


def contact_volume(df: DataFrame, group_cols: list[str], reached: Column) -> DataFrame:
    """Per group: distinct contacts, distinct non-NULL people, distinct people reached."""
    per_contact = df.groupBy(*group_cols, "person_id", "contact_id").agg(F.bool_or(reached).alias("reached"))
    per_person = per_contact.groupBy(*group_cols, "person_id").agg(
        F.count("contact_id").alias("n"), F.bool_or("reached").alias("reached")
    )
    present = F.col("person_id").isNotNull()
    return per_person.groupBy(*group_cols).agg(
        F.sum("n").cast("bigint").alias("contacts"),
        F.count_if(present).alias("people"),
        F.count_if(present & F.col("reached")).alias("reached_people"),
    )


def lag_band(lag_hours: Column) -> Column:
    return (
        F.when(lag_hours < 24, F.lit("under_1d"))
        .when(lag_hours < 72, F.lit("1d_to_3d"))
        .when(lag_hours < 168, F.lit("3d_to_7d"))
        .otherwise(F.lit("over_7d"))
    )


def _locate(counts: DataFrame, keys: list[str], pos: str, rank: str) -> DataFrame:
    """For counts per (keys, pos), the pos holding 1-based ``rank`` and the rank within it."""
    w = Window.partitionBy(*keys).orderBy(pos).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    c = counts.withColumn("_cum", F.sum("_cnt").over(w))
    hit = (F.col("_cum") >= F.col(rank)) & (F.col("_cum") - F.col("_cnt") < F.col(rank))
    return c.where(hit).select(*keys, pos, (F.col(rank) - (F.col("_cum") - F.col("_cnt"))).alias(rank))


def nearest_rank_percentiles(
    df: DataFrame,
    group_col: str,
    value_col: str,
    quantiles: dict[str, float],
    widths: tuple[float, ...] = (1.0, 1.0 / 3600.0),
) -> DataFrame:
    """Exact nearest-rank percentiles: the value at 1-based position ceil(q * n) of each group.

    The rank is located by successive narrowing: count values per bucket of
    the first width (for lags in hours: per hour), find the bucket holding
    the rank, then count only that bucket's values per sub-bucket of the next
    width (per second), and finally rank the distinct values of the chosen
    sub-bucket. Every window therefore spans at most the number of buckets in
    a level, whatever the number of rows, and no group's values are
    collected. Returns ``group_col``, ``n`` and one column per quantile name.
    """
    g = group_col
    vals = df.select(F.col(g), F.col(value_col).alias("v")).where(F.col("v").isNotNull())
    first = "_b0"
    vals = vals.withColumn(first, F.floor(F.col("v") / F.lit(widths[0])))
    # Level 0 over all rows: one partial aggregation shared by every quantile.
    coarse = vals.groupBy(g, first).agg(F.count(F.lit(1)).alias("_cnt"))
    sizes = coarse.groupBy(g).agg(F.sum("_cnt").alias("n"))
    qs = None
    for name, q in quantiles.items():
        t = sizes.select(g, "n", F.lit(name).alias("q"), F.ceil(F.lit(q) * F.col("n")).cast("bigint").alias("rank"))
        qs = t if qs is None else qs.unionByName(t)
    keys = [g, "q"]
    located = _locate(null_safe_join(coarse, qs.select(g, "q", "rank"), [g]), keys, first, "rank")
    keys = [*keys, first]
    # Later levels only see rows inside the buckets just chosen (at most one per quantile).
    rows = null_safe_join(vals, located, [g, first])
    for level, width in enumerate(widths[1:], start=1):
        pos = f"_b{level}"
        rows = rows.withColumn(pos, F.floor(F.col("v") / F.lit(width)))
        counts = rows.groupBy(*keys, "rank", pos).agg(F.count(F.lit(1)).alias("_cnt"))
        located = _locate(counts, keys, pos, "rank")
        rows = null_safe_join(rows.drop("rank"), located, [*keys, pos])
        keys = [*keys, pos]
    counts = rows.groupBy(*keys, "rank", "v").agg(F.count(F.lit(1)).alias("_cnt"))
    picked = _locate(counts, keys, "v", "rank").select(g, "q", "v")
    wide = null_safe_join(qs.select(g, "n", "q"), picked, [g, "q"], "left").groupBy(g, "n").pivot(
        "q", list(quantiles)
    ).agg(F.first("v"))
    return wide.select(g, "n", *quantiles)

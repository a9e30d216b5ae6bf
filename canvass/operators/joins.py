"""Equi-joins where NULL keys form their own group."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL (``<=>``); key columns appear once.

    Spark plans ``<=>`` keys as ordinary hash or sort-merge join keys, so
    this stays an equi-join.
    """
    lft, rgt = left.alias("_l"), right.alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys])
    out = lft.join(rgt, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return out
    key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) if how in ("full", "outer", "right") else F.col(f"_l.{k}").alias(k) for k in keys]
    left_rest = [F.col(f"_l.{c}") for c in left.columns if c not in keys]
    right_rest = [F.col(f"_r.{c}") for c in right.columns if c not in keys]
    return out.select(*key_cols, *left_rest, *right_rest)

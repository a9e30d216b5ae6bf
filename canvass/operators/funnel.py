"""Funnel flags and counts.

Each measure asks whether a row exists, so texts, calls and credits are
first reduced to one row of flags per ``(person_id, state)`` with partial
aggregation, then left-joined to the audience. Counting is then a plain
``count_if`` per group: no join fan-out and no ten-way distinct expansion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.config import OutreachConfig

PAIR = ["person_id", "state"]
FLAGS = ["attempted", "canvassed", "texted", "t_canvassed", "called", "c_canvassed", "has_id", "t_id", "c_id"]
# Report measure name -> flag it counts.
MEASURES = [
    ("attempted", "attempted"),
    ("canvassed", "canvassed"),
    ("texted", "texted"),
    ("t_canvassed", "t_canvassed"),
    ("called", "called"),
    ("c_canvassed", "c_canvassed"),
    ("ids", "has_id"),
    ("t_ids", "t_id"),
    ("c_ids", "c_id"),
]


def attach_flags(audience: DataFrame, flags: DataFrame) -> DataFrame:
    """Left-join pair flags to audience rows; missing flags are false; derive the combined ones."""
    raw = ["texted", "t_canvassed", "called", "c_canvassed", "t_id", "c_id"]
    out = audience.join(flags, PAIR, "left")
    for f in raw:
        out = out.withColumn(f, F.coalesce(F.col(f), F.lit(False)))
    return (
        out.withColumn("attempted", F.col("texted") | F.col("called"))
        .withColumn("canvassed", F.col("t_canvassed") | F.col("c_canvassed"))
        .withColumn("has_id", F.col("t_id") | F.col("c_id"))
    )


def voter_flags(audience: DataFrame, pair_summary: DataFrame) -> DataFrame:
    """Flags per distinct eligible (person_id, state, segment); NULL person ids are kept
    here (with false flags) so that groups of them still appear in the counts.

    ``pair_summary`` is the per-pair result of ``attribution.voter_pair_summary``.
    """
    keys = audience.select("person_id", "state", "segment").distinct()
    raw = ["texted", "t_canvassed", "called", "c_canvassed", "t_id", "c_id"]
    flags = pair_summary.where(F.col("person_id").isNotNull() & F.col("state").isNotNull()).select(*PAIR, *raw)
    return attach_flags(keys, flags).select("person_id", "state", "segment", *FLAGS)


def count_flags(flags: DataFrame, group_cols: list[str], person_present: Column | None = None) -> DataFrame:
    """Per group: ``universe`` = rows with a person id; each measure = such rows with its flag."""
    present = F.col("person_id").isNotNull() if person_present is None else person_present
    return flags.groupBy(*group_cols).agg(
        F.count_if(present).alias("universe"),
        *[F.count_if(present & F.col(flag)).alias(name) for name, flag in MEASURES],
    )


def voter_state_rows(flags: DataFrame) -> DataFrame:
    """State rows: one per (state, segment) of the distinct flag rows."""
    return count_flags(flags, ["state", "segment"]).withColumn("lookup", F.concat("state", "segment"))


def voter_segment_rows(flags: DataFrame, cfg: OutreachConfig) -> DataFrame:
    """All-state rows per segment, counting people across states.

    ``attempted`` counts (person, state) pairs; every other measure counts
    distinct person ids with the flag in at least one state. People are
    first folded per (segment, person_id) with partial aggregation.
    """
    per_person = flags.groupBy("segment", "person_id").agg(
        F.count_if(F.col("attempted")).alias("attempted_pairs"),
        *[F.bool_or(F.col(flag)).alias(name) for name, flag in MEASURES if name != "attempted"],
    )
    present = F.col("person_id").isNotNull()
    return (
        per_person.groupBy("segment")
        .agg(
            F.count_if(present).alias("universe"),
            F.sum(F.when(present, F.col("attempted_pairs")).otherwise(F.lit(0))).cast("bigint").alias("attempted"),
            *[F.count_if(present & F.col(name)).alias(name) for name, _ in MEASURES if name != "attempted"],
        )
        .withColumn("state", F.lit(cfg.total_label))
        .withColumn("lookup", F.concat(F.lit(cfg.total_label), F.col("segment")))
    )


REPORT_COUNTS = ["universe"] + [name for name, _ in MEASURES]

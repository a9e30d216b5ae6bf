"""Who the reports count: the eligible voter list and the member snapshot audience."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.config import OutreachConfig
from canvass.operators.contacts import with_committee_state


def eligibility(cfg: OutreachConfig) -> F.Column:
    """The carve-out rule under SQL three-valued logic.

    Outside the carve-out state every row is kept; inside it, every segment
    but the carved-out one, which only counts in the listed districts. A NULL
    state, a NULL segment in the carve-out state and a NULL district in the
    carved-out segment are all dropped.
    """
    st, seg, dist = F.col("state"), F.col("segment"), F.col("district")
    in_state = st == F.lit(cfg.carve_out_state)
    return (
        (st != F.lit(cfg.carve_out_state))
        | (in_state & (seg != F.lit(cfg.carve_out_segment)))
        | (in_state & (seg == F.lit(cfg.carve_out_segment)) & dist.isin(*cfg.carve_out_districts))
    )


def eligible_voters(target_voters: DataFrame, cfg: OutreachConfig) -> DataFrame:
    return target_voters.where(eligibility(cfg))


def daily_snapshot(targets: DataFrame, day: date, subgroup: str) -> DataFrame:
    """One day and subgroup of the dated export; a missing day gives no rows (no fallback)."""
    return targets.where((F.col("snapshot_date") == F.lit(day)) & (F.col("subgroup") == F.lit(subgroup)))


def contact_audience_states(member_contacts: DataFrame, cfg: OutreachConfig) -> DataFrame:
    """Distinct ``(person_id, state)`` for every state committee that ever contacted a member."""
    return (
        with_committee_state(member_contacts.select("person_id", "committee_id"), cfg)
        .where(F.col("audience_state").isNotNull())
        .select("person_id", F.col("audience_state").alias("state"))
        .distinct()
    )


def member_audience(targets: DataFrame, member_contacts: DataFrame, day: date, cfg: OutreachConfig) -> DataFrame:
    """Today's targets placed in every state whose committee ever contacted them.

    Contacts of any type, result and date count. Targets without a state
    committee's contact are absent; a person contacted by two states appears
    twice.
    """
    people = daily_snapshot(targets, day, cfg.target_subgroup).select("person_id").distinct()
    return contact_audience_states(member_contacts, cfg).join(people, "person_id", "left_semi")


def member_audience_by_day(targets: DataFrame, member_contacts: DataFrame, cfg: OutreachConfig) -> DataFrame:
    """``(snapshot_day, person_id, state)`` of the member audience for every export day at once."""
    people = (
        targets.where(F.col("subgroup") == F.lit(cfg.target_subgroup))
        .select(F.col("snapshot_date").alias("snapshot_day"), "person_id")
        .distinct()
    )
    return people.join(contact_audience_states(member_contacts, cfg), "person_id")

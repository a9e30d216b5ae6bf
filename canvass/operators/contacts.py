"""Contact-log operators: channel histories, committee states, rankings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.config import OutreachConfig
from canvass.functions.expressions import code_map, on_or_after
from canvass.operators.lookup import channel_type_ids
from canvass.operators.ranking import distributed_row_number

CONTACT_COLUMNS = ["contact_id", "person_id", "state", "contacted_at", "result"]


def channel_contacts(
    contacts: DataFrame, results: DataFrame, contact_types: DataFrame, channel: str, cutoff: date
) -> DataFrame:
    """Contacts of one channel dated on or after ``cutoff``, with their result label.

    A contact whose type is NULL or unlisted is dropped; an unknown result
    keeps the row with a NULL label. Repeated rows stay repeated. The type
    list is applied as a semi-join, so it never multiplies rows
    even when several ids share the channel label.
    """
    types = channel_type_ids(contact_types, channel)
    res = results.select("result_id", "result")
    return (
        contacts.where(on_or_after("contacted_at", cutoff))
        .join(types, "contact_type_id", "left_semi")
        .join(res, "result_id", "left")
    )


def voter_channel_contacts(tables, cfg: OutreachConfig, channel: str) -> DataFrame:
    return channel_contacts(
        tables.contact_log, tables.contact_result_codes, tables.contact_type_codes, channel, cfg.cutoff
    ).select(*CONTACT_COLUMNS)


def voter_contacts(tables, cfg: OutreachConfig) -> DataFrame:
    """Voter texts and calls since the cutoff in one scan, with ``is_text`` and result label."""
    types = tables.contact_type_codes.where(F.col("channel").isin(cfg.text_channel, cfg.call_channel)).select(
        "contact_type_id", (F.col("channel") == F.lit(cfg.text_channel)).alias("is_text")
    )
    log = tables.contact_log.where(on_or_after("contacted_at", cfg.cutoff))
    return log.join(types, "contact_type_id").join(tables.contact_result_codes, "result_id", "left").select(
        "person_id", "state", "contacted_at", "is_text", "result"
    )


def with_committee_state(member_contacts: DataFrame, cfg: OutreachConfig) -> DataFrame:
    """Add ``state`` (the committee's state, 'DIST' or 'OTHER') and ``audience_state``.

    ``audience_state`` is the state for state committees only; contacts of
    the distributed program, of unmapped committees or without a committee
    place nobody in a state's member audience.
    """
    audience = code_map(cfg.committee_states, "committee_id")
    contact_states = dict(cfg.committee_states)
    contact_states[cfg.distributed_committee] = cfg.distributed_label
    state = F.coalesce(code_map(contact_states, "committee_id"), F.lit(cfg.other_label))
    return member_contacts.withColumn("state", state).withColumn("audience_state", audience)


def member_channel_contacts(tables, cfg: OutreachConfig, channel: str) -> DataFrame:
    contacts = with_committee_state(tables.member_contact_log, cfg)
    return channel_contacts(
        contacts, tables.contact_result_codes, tables.contact_type_codes, channel, cfg.cutoff
    ).select(*CONTACT_COLUMNS)


def member_contacts(tables, cfg: OutreachConfig) -> DataFrame:
    """Member texts and calls since the cutoff in one scan, with committee, ``is_text`` and result label."""
    types = tables.contact_type_codes.where(F.col("channel").isin(cfg.text_channel, cfg.call_channel)).select(
        "contact_type_id", (F.col("channel") == F.lit(cfg.text_channel)).alias("is_text")
    )
    log = with_committee_state(tables.member_contact_log, cfg).where(on_or_after("contacted_at", cfg.cutoff))
    return log.join(types, "contact_type_id").join(tables.contact_result_codes, "result_id", "left").select(
        "person_id", "committee_id", "state", "audience_state", "contacted_at", "is_text", "result"
    )


def rank_newest_first(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Number rows per partition from 1: newest ``contacted_at`` first, then result
    ascending with NULL last, then ``contact_id``.

    Uses the distributed row number, so one person with a huge history is
    ranked by many tasks rather than sorted in one.
    """
    order = [
        F.col("contacted_at").desc_nulls_last(),
        F.col("result").asc_nulls_last(),
        F.col("contact_id").asc_nulls_last(),
    ]
    return distributed_row_number(df, partition_cols, order)

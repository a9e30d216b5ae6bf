"""Texting-platform operators: custom fields, identity resolution, answer labels,
and the conversion of platform messages into voter text-contact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.config import OutreachConfig
from canvass.functions.expressions import equals_ignoring_case, first_token, folded, on_or_after

TEXT_COLUMNS = ["person_id", "result", "contacted_at", "state"]


def field_values(fields: DataFrame, name: str, alias: str = "value") -> DataFrame:
    """Distinct non-NULL ``(message_id, value)`` of one named custom field (exact name)."""
    return (
        fields.where((F.col("name") == F.lit(name)) & F.col("value").isNotNull())
        .select("message_id", F.col("value").alias(alias))
        .distinct()
    )


def pivot_fields(messages: DataFrame, fields: DataFrame, names: list[str]) -> DataFrame:
    """One row per message and per combination of its distinct values of ``names``.

    Each name becomes a column; a missing name gives NULL. The values are
    joined on ``message_id`` one name at a time, so no message's fields are
    ever collected into one row or one task.
    """
    out = messages.select("message_id")
    for name in names:
        out = out.join(field_values(fields, name, name), "message_id", "left")
    return out


def voter_crosswalk(target_voters: DataFrame) -> DataFrame:
    """Distinct ``(external_id, person_id, state)`` of the whole target list."""
    return target_voters.select("external_id", "person_id", "state").distinct()


def resolve_identity(fields: DataFrame, target_voters: DataFrame, cfg: OutreachConfig) -> DataFrame:
    """Each distinct (message, voterbase id) resolved to every voter record it names.

    Exact text match against the unfiltered target list; a value matching
    nothing keeps one row with NULL ``person_id`` and ``state``.
    """
    ids = field_values(fields, cfg.voterbase_field, "external_id")
    return ids.join(voter_crosswalk(target_voters), "external_id", "left").select(
        "message_id", "external_id", "person_id", "state"
    )


def classify_answers(surveys: DataFrame, cfg: OutreachConfig) -> DataFrame:
    """Add ``label``: pledge, 'Canvassed' or NULL, and ``answered_on`` (date of updated_at).

    A pledge is exactly the pledge answer to exactly the pledge question. Any
    other non-NULL response is a reached contact only when it is known not to
    be a pledge: with a NULL question, 'Yes' stays NULL under SQL logic.
    """
    is_pledge = (F.col("response") == F.lit(cfg.pledge_answer)) & (F.col("question") == F.lit(cfg.pledge_question))
    label = F.when(is_pledge, F.lit(cfg.pledge_label)).when(
        F.col("response").isNotNull() & ~is_pledge, F.lit(cfg.reached_result)
    )
    return surveys.withColumn("label", label).withColumn("answered_on", F.to_date("updated_at"))


def organisation_messages(messages: DataFrame, cfg: OutreachConfig, since_cutoff: bool = True) -> DataFrame:
    """Messages of the configured organisation, optionally only those sent since the cutoff."""
    own = equals_ignoring_case(first_token("import_source"), cfg.organisation)
    cond = own & on_or_after("sent_at", cfg.cutoff) if since_cutoff else own
    return messages.where(cond)


def is_opt_out(cfg: OutreachConfig) -> F.Column:
    """Whether a message asks for no more texts."""
    return F.coalesce((F.col("direction") == "inbound") & (folded("body") == F.lit(cfg.opt_out_body)), F.lit(False))


def message_answers(messages: DataFrame, fields: DataFrame, surveys: DataFrame, contact_field: str = "contact_id") -> DataFrame:
    """Platform answers of each message's contact: contact id among the message's
    ``contact_id`` values and first name equal to the message's (NULL matches nothing).

    Returns ``(message_id, <survey columns>)`` for matched answers only.
    """
    cids = field_values(fields, contact_field, "platform_contact_id")
    return (
        messages.select("message_id", "first_name")
        .where(F.col("first_name").isNotNull())
        .join(cids, "message_id")
        .join(surveys, ["platform_contact_id", "first_name"])
    )


def message_lookups(
    fields: DataFrame,
    surveys: DataFrame,
    target_voters: DataFrame,
    cfg: OutreachConfig,
    only_messages: DataFrame | None = None,
):
    """The message-keyed sides of platform-text building, from whole tables.

    ``resolved``: ``(message_id, person_id, state)`` for every voter record a
    message's voterbase ids name. ``answered``: ``(message_id, first_name,
    result, contacted_at)`` for every labelled answer of a message's contact
    ids, dated at midnight of the answer's day. Answers are reduced to
    distinct ``(contact, first name, label, day)`` first, so repeated answers
    never fan out. ``only_messages`` (a ``message_id`` column) restricts the
    fields to those messages before any join, when the messages are known.
    """
    if only_messages is not None:
        fields = fields.join(only_messages.select("message_id").distinct(), "message_id", "left_semi")
    vb_ids = field_values(fields, cfg.voterbase_field, "external_id")
    resolved = vb_ids.join(voter_crosswalk(target_voters), "external_id").select("message_id", "person_id", "state")
    answers = (
        classify_answers(surveys, cfg)
        .where(F.col("first_name").isNotNull())
        .select(
            "platform_contact_id",
            "first_name",
            F.col("label").alias("result"),
            F.col("answered_on").cast("timestamp_ntz").alias("contacted_at"),
        )
        .distinct()
    )
    cids = field_values(fields, cfg.contact_field, "platform_contact_id")
    answered = cids.join(answers, "platform_contact_id").select("message_id", "first_name", "result", "contacted_at")
    return resolved, answered


def platform_text_rows(qualifying: DataFrame, resolved: DataFrame, answered: DataFrame) -> DataFrame:
    """Text-contact rows of qualifying messages, before de-duplication.

    Each resolved message is left-joined once to its contact's answers, and
    every joined row yields the message's own row (NULL result and time) and,
    when an answer matched, the answer's row. One join serves both kinds of
    row, and it is driven from the message side, so ``qualifying`` may be a
    stream joined to the static lookups of ``message_lookups``.
    """
    base = qualifying.select("message_id", "first_name").join(resolved, "message_id")
    marked = answered.withColumn("_answer", F.lit(True))
    joined = base.join(marked, ["message_id", "first_name"], "left")
    own = F.struct(F.lit(None).cast("string").alias("result"), F.lit(None).cast("timestamp_ntz").alias("contacted_at"))
    answer = F.when(F.col("_answer"), F.struct(F.col("result").alias("result"), F.col("contacted_at").alias("contacted_at")))
    return (
        joined.select("person_id", "state", F.explode(F.array(own, answer)).alias("row"))
        .where(F.col("row").isNotNull())
        .select("person_id", "row.result", "row.contacted_at", "state")
    )


def platform_texts(
    messages: DataFrame, fields: DataFrame, surveys: DataFrame, target_voters: DataFrame, cfg: OutreachConfig
) -> DataFrame:
    """Voter text-contact rows ``(person_id, result, contacted_at, state)`` from platform logs.

    For each qualifying message and each voter record its voterbase id
    resolves to: one row with NULL result and time (the message itself), and
    one row per matching survey answer with the answer's label, dated at
    midnight of the answer's day. Unresolved messages give nothing. The rows
    are de-duplicated.
    """
    qualifying = organisation_messages(messages, cfg)
    resolved, answered = message_lookups(fields, surveys, target_voters, cfg, only_messages=qualifying)
    return platform_text_rows(qualifying, resolved, answered).distinct()


def unified_texts(logged_texts: DataFrame, platform_rows: DataFrame) -> DataFrame:
    """Distinct ``(person_id, result, contacted_at, state)`` over logged and platform texts."""
    return logged_texts.select(*TEXT_COLUMNS).unionByName(platform_rows.select(*TEXT_COLUMNS)).distinct()

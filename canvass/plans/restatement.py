"""Voter progress day by day, as each day's refresh knew it and as it stands once late entries are in.

Flags only ever turn true as rows arrive. So instead of one report for each
day, the job works out for each voter the first refresh day on which each flag
holds, and adds up voters over the days. It does so on two time axes at once:
``final`` goes by when something happened, ``known`` also by when it was entered.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.config import DEFAULT_CONFIG, OutreachConfig
from canvass.functions.expressions import on_or_after
from canvass.operators import audience, messages
from canvass.operators.lookup import with_labels
from canvass.sources import OutreachTables
from canvass.sources.storage import job_folder, read_latest, stage, write_version

FIRST_DAY, LAST_DAY = date(2020, 9, 12), date(2020, 11, 4)
# Refreshes run at this hour, UTC.
REFRESH_HOUR = 17
AXES = ("known", "final")
MEASURES = ("attempted", "canvassed", "ids")
COUNTS = [f"{measure}_{axis}" for measure in MEASURES for axis in AXES]
SCHEMA = "refresh_day date, state string, " + ", ".join(f"{c} bigint" for c in COUNTS)

KEY = ["axis", "person_id", "state"]
# What an event may be; each kind's column holds the first refresh day that has it.
KINDS = ("text", "reached", "pledge", "other_text", "call", "response", "answer")


def day_after(happened: Column) -> Column:
    """The first refresh that covers something which happened then: that of the next day."""
    return F.date_add(F.to_date(happened), 1)


def known_on(happened: Column, entered: Column) -> Column:
    """The first refresh that covers it and runs after it was entered."""
    day = F.floor((F.unix_micros(entered) - REFRESH_HOUR * 3_600_000_000) / F.lit(86_400_000_000)) + 1
    return F.greatest(day_after(happened), F.date_add(F.lit("1970-01-01").cast("date"), day.cast("int")))


def _events(rows: DataFrame, days: dict[str, Column], at: str | None, **kinds: Column) -> DataFrame:
    """Rows once for each axis, with the refresh day in the column of each kind that applies."""
    when = F.explode(F.array(*[F.struct(F.lit(axis).alias("axis"), day.alias("day")) for axis, day in days.items()])).alias("seen")
    at = F.col(at) if at else F.lit(None).cast("timestamp_ntz")
    rows = rows.select("person_id", "state", at.alias("at"), when, *[kind.alias(name) for name, kind in kinds.items()])
    days_of = [F.when(F.col(k), F.col("seen.day")) if k in kinds else F.lit(None).cast("date") for k in KINDS]
    return rows.select("seen.axis", "person_id", "state", "at", *[day.alias(k) for k, day in zip(KINDS, days_of, strict=True)])


def _platform_events(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    """The organisation's messages as undated texts, and their contacts' answers as texts dated by their day."""
    sent = messages.organisation_messages(t.sms_messages, cfg)
    resolved, answered = messages.message_lookups(t.sms_message_fields, t.sms_survey_responses, t.target_voters, cfg, only_messages=sent)
    sent = stage(sent.select("message_id", "first_name", day_after(F.col("sent_at")).alias("sent")).join(resolved, "message_id"), "restatement")
    texts = _events(sent, dict.fromkeys(AXES, F.col("sent")), None, text=F.lit(True), other_text=F.lit(True))
    both = sent.join(answered, ["message_id", "first_name"])
    pledge = F.coalesce(F.col("result") == F.lit(cfg.pledge_label), F.lit(False))
    day = F.greatest("sent", day_after(F.col("contacted_at")))
    return texts.unionByName(
        _events(both, dict.fromkeys(AXES, day), "contacted_at", text=F.lit(True), reached=F.col("result").isNotNull(), pledge=pledge, other_text=~pledge)
    )


def _both(*days: str | Column) -> Column:
    """The latest of some days; NULL if one of them is."""
    days = [F.col(d) if isinstance(d, str) else d for d in days]
    never = days[0].isNull()
    for day in days[1:]:
        never = never | day.isNull()
    return F.when(~never, F.greatest(*days))


def first_days(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    """``(axis, person_id, state, attempted, canvassed, ids)``: when each flag first holds, NULL if never.

    The rules are those of ``attribution.voter_pair_summary``.
    """
    log = with_labels(t.contact_log.where(on_or_after("contacted_at", cfg.cutoff)), t.contact_result_codes, t.contact_type_codes)
    log = log.where(F.col("channel").isin(cfg.text_channel, cfg.call_channel))
    is_text, pledge = F.col("channel") == cfg.text_channel, F.coalesce(F.col("result") == cfg.pledge_label, F.lit(False))
    reached = F.coalesce((F.col("result") == cfg.reached_result) | (is_text & pledge), F.lit(False))
    contact_days = {"known": known_on(F.col("contacted_at"), F.col("entered_at")), "final": day_after(F.col("contacted_at"))}
    answers = t.survey_answers.where(on_or_after("responded_at", cfg.cutoff))
    supportive = (F.col("question_id") == cfg.support_question_id) & F.col("response_id").isin(*cfg.support_response_ids)
    answer_days = {"known": known_on(F.col("responded_at"), F.col("entered_at")), "final": day_after(F.col("responded_at"))}
    events = (
        _events(log, contact_days, "contacted_at", text=is_text, reached=reached, pledge=is_text & pledge, other_text=is_text & ~pledge, call=~is_text)
        .unionByName(_events(answers, answer_days, "responded_at", response=F.coalesce(supportive, F.lit(False)), answer=F.lit(True)))
        .unionByName(_platform_events(t, cfg))
        .where(F.col("person_id").isNotNull() & F.col("state").isNotNull())
    )
    instants = stage(events.groupBy(*KEY, "at").agg(*[F.min(k).alias(k) for k in KINDS]), "restatement")

    since = on_or_after(F.col("at"), cfg.cutoff)
    pairs = instants.groupBy(*KEY).agg(
        F.min(F.least("text", "call")).alias("attempted"), F.min("reached").alias("canvassed"),
        F.min(F.when(F.col("at").isNotNull(), _both("text", "response"))).alias("answered_text"),
        F.min(F.when(since, F.col("pledge"))).alias("recent_pledge"), F.min("pledge").alias("any_pledge"), F.min("answer").alias("any_answer"),
    )
    # A call is credited while there is a text at another time. For any instant that is one of the pair's
    # two earliest texts by refresh day, and no more than two rows of a pair leave a task.
    rank = F.row_number().over(Window.partitionBy(*KEY).orderBy("other_text", F.col("at").asc_nulls_first()))
    two = instants.where(F.col("other_text").isNotNull()).select(*KEY, F.col("at").alias("text_at"), "other_text", rank.alias("rank")).where("rank <= 2")
    calls = instants.where(F.col("at").isNotNull()).select(*KEY, "at", _both("call", "response").alias("answered_call")).where(F.col("answered_call").isNotNull())
    calls = calls.join(two.drop("rank"), KEY).where(~F.col("text_at").eqNullSafe(F.col("at")))
    calls = calls.groupBy(*KEY).agg(F.min(F.greatest("answered_call", "other_text")).alias("credited_call"))
    ids = F.least("answered_text", "recent_pledge", _both("any_pledge", "any_answer"), "credited_call")
    return pairs.join(calls, KEY, "left").select(*KEY, "attempted", "canvassed", ids.alias("ids"))


def progress_by_refresh(t: OutreachTables, cfg: OutreachConfig, first: date = FIRST_DAY, last: date = LAST_DAY) -> DataFrame:
    """Counts of eligible voters for every refresh day and state."""
    eligible = audience.eligible_voters(t.target_voters, cfg).select("person_id", "state").distinct()
    days = first_days(t, cfg).join(eligible, ["person_id", "state"], "left_semi")
    # A flag that never holds has no day and stays out.
    turned = F.explode(F.array(*[F.struct(F.lit(m).alias("measure"), _both(m, F.lit(first)).alias("refresh_day")) for m in MEASURES])).alias("turned")
    turned = days.select("axis", "state", turned).where(F.col("turned.refresh_day") <= F.lit(last)).groupBy("state", "turned.refresh_day").agg(
        *[F.count_if((F.col("turned.measure") == m) & (F.col("axis") == axis)).alias(f"{m}_{axis}") for m in MEASURES for axis in AXES]
    )
    spine = eligible.select("state").distinct().select("state", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("refresh_day"))
    so_far = Window.partitionBy("state").orderBy("refresh_day")
    rows = spine.join(turned, ["state", "refresh_day"], "left")
    return rows.select("refresh_day", "state", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in COUNTS])


def voter_progress_restatement(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Store and return each day's voter progress as known then and as it stands now.

    A late row can change any later day, so each run replaces the stored table
    as a whole; it costs one pass over the tables, however many days there are.
    """
    folder = job_folder(spark, "voter_progress_restatement", data_dir)
    write_version(progress_by_refresh(OutreachTables(spark, data_dir), cfg).coalesce(1), folder)
    return read_latest(spark, folder, SCHEMA)

"""Crediting supporter identifications (IDs) to the text or call that produced them.

Every credit is an existence test ("some text at the same instant as some
qualifying answer"), so each is computed with equi-joins and per-key
aggregates, never by joining all texts with all calls and all answers of a
person. Keys that would be hot (one person with a huge history) only ever
meet partial aggregation or joins whose key includes the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canvass.config import OutreachConfig
from canvass.functions.expressions import on_or_after

PAIR = ["person_id", "state"]


def qualifying_responses(answers: DataFrame, cfg: OutreachConfig) -> DataFrame:
    """Answers to the support question with a supportive response, dated since the cutoff."""
    return answers.where(
        (F.col("question_id") == F.lit(cfg.support_question_id))
        & F.col("response_id").isin(*cfg.support_response_ids)
        & on_or_after("responded_at", cfg.cutoff)
    )


EVENT_KINDS = ["t", "t_reached", "t_pledge", "c", "c_reached", "r", "a"]


def _events(df: DataFrame, time_col: str, **tags: F.Column) -> DataFrame:
    """Rows as events: ``at``, and for each kind whether the event is of it."""
    no = F.lit(False)
    return df.select(*PAIR, F.col(time_col).alias("at"), *[F.coalesce(tags.get(k, no), no).alias(k) for k in EVENT_KINDS])


def text_and_call_events(contacts: DataFrame, is_text: F.Column, cfg: OutreachConfig) -> DataFrame:
    """Texts (t) and calls (c) of one history, whether they reached the person, and pledges."""
    pledge, reached = F.col("result") == F.lit(cfg.pledge_label), F.col("result") == F.lit(cfg.reached_result)
    return _events(
        contacts, "contacted_at", t=is_text, t_reached=is_text & (reached | pledge), t_pledge=is_text & pledge, c=~is_text, c_reached=~is_text & reached
    )


def answer_events(answers: DataFrame, cfg: OutreachConfig) -> DataFrame:
    """Answers since the cutoff (a), those that identify a supporter marked (r)."""
    supportive = (F.col("question_id") == F.lit(cfg.support_question_id)) & F.col("response_id").isin(*cfg.support_response_ids)
    return _events(answers.where(on_or_after("responded_at", cfg.cutoff)), "responded_at", r=supportive, a=F.lit(True))


def evidence_events(evidence: DataFrame, cfg: OutreachConfig) -> DataFrame:
    """Stored evidence as events; its ``kind`` is text, call, response (a qualifying answer) or answer (any)."""
    kind, result = F.col("kind"), F.col("result")
    text, call = kind == "text", kind == "call"
    pledge, reached = result == F.lit(cfg.pledge_label), result == F.lit(cfg.reached_result)
    return _events(
        evidence, "at", t=text, t_reached=text & (reached | pledge), t_pledge=text & pledge, c=call, c_reached=call & reached,
        r=kind == "response", a=(kind == "answer") & on_or_after("at", cfg.cutoff),
    )


def voter_pair_summary(
    texts: DataFrame, calls: DataFrame, responses: DataFrame, answers: DataFrame, cfg: OutreachConfig
) -> DataFrame:
    """``summarised_events`` of unified voter texts, logged calls, qualifying answers and all survey answers."""
    stacked = (
        text_and_call_events(texts, F.lit(True), cfg)
        .unionByName(text_and_call_events(calls, F.lit(False), cfg))
        .unionByName(_events(responses.where(F.col("responded_at").isNotNull()), "responded_at", r=F.lit(True)))
        .unionByName(_events(answers.where(on_or_after("responded_at", cfg.cutoff)), "responded_at", a=F.lit(True)))
    )
    return summarised_events(stacked, cfg)


def summarised_events(stacked: DataFrame, cfg: OutreachConfig) -> DataFrame:
    """Funnel flags and ID credits of every voter (person_id, state) in two aggregations.

    Events of all kinds are grouped first by (person, state, time) — which
    answers every "at the same instant" test without a join — and then by
    (person, state). A person with a huge history is combined map-side in both
    steps, and repeated events change nothing.

    Text credit: a text at the same instant as a qualifying answer; or a
    pledge text dated since the cutoff; or a pledge text of any date when the
    pair has any answer dated since the cutoff. Call credit: a call at the
    same instant as a qualifying answer while the pair has a non-pledge text
    that is undated or dated otherwise.
    """
    no = F.lit(False)
    instants = stacked.groupBy(*PAIR, "at").agg(
        *[F.bool_or(k).alias(k) for k in EVENT_KINDS],
        F.bool_or(F.col("t") & ~F.col("t_pledge")).alias("t_other"),
    )
    at = F.col("at")
    both = F.col("c") & F.col("r") & at.isNotNull()
    summary = instants.groupBy(*PAIR).agg(
        F.bool_or("t").alias("texted"),
        F.bool_or("t_reached").alias("t_canvassed"),
        F.bool_or("c").alias("called"),
        F.bool_or("c_reached").alias("c_canvassed"),
        F.bool_or(F.col("t") & F.col("r") & at.isNotNull()).alias("text_instant"),
        F.bool_or("t_pledge").alias("any_pledge"),
        F.bool_or(F.col("t_pledge") & on_or_after(at, cfg.cutoff)).alias("pledge_since"),
        F.bool_or("a").alias("answered_since"),
        F.bool_or("t_other").alias("np_any"),
        F.bool_or(F.col("t_other") & at.isNull()).alias("np_null"),
        F.min(F.when(F.col("t_other"), at)).alias("np_min"),
        F.max(F.when(F.col("t_other"), at)).alias("np_max"),
        F.min(F.when(both, at)).alias("cand_min"),
        F.max(F.when(both, at)).alias("cand_max"),
    )
    t_id = F.col("text_instant") | F.coalesce(F.col("pledge_since"), no) | (F.col("any_pledge") & F.col("answered_since"))
    # Some candidate instant differs from some non-pledge text time (or one is undated).
    other_time = (
        F.col("np_null")
        | (F.col("np_min") != F.col("np_max"))
        | (F.col("cand_min") != F.col("np_min"))
        | (F.col("cand_max") != F.col("np_min"))
    )
    c_id = F.col("cand_min").isNotNull() & F.col("np_any") & F.coalesce(other_time, no)
    return summary.select(
        *PAIR,
        "texted",
        "t_canvassed",
        "called",
        "c_canvassed",
        F.coalesce(t_id, no).alias("t_id"),
        F.coalesce(c_id, no).alias("c_id"),
    )


def credited(summary: DataFrame) -> DataFrame:
    """``(person_id, state, t_id, c_id)`` of the pairs in ``summarised_events`` with at least one credit."""
    return summary.where(F.col("t_id") | F.col("c_id")).select(*PAIR, "t_id", "c_id")


def member_pair_summary(contacts: DataFrame, responses: DataFrame, cfg: OutreachConfig) -> DataFrame:
    """Funnel flags and ID credits of every member (person_id, state), from one pass over the contacts.

    ``contacts`` has person_id, state, contacted_at, result and ``is_text``
    (false for calls); ``responses`` are qualifying answers. Answers match on
    person and instant alone. Text credit: a text at the same instant as an
    answer, placed in the state of every call the person has, or, with no
    call, in the state of each matching text. Call credit: a call at the same
    instant as an answer while the person has a text at another time, placed
    in that call's state.

    Contacts are reduced to one row per (person, state) before the person's
    states are looked at together, which are no more than there are committees.
    """
    at, text = F.col("contacted_at"), F.col("is_text")
    answered = responses.select("person_id", F.col("responded_at").alias("contacted_at"), F.lit(True).alias("r")).distinct()
    reached = F.coalesce(F.col("result") == F.lit(cfg.reached_result), F.lit(False))
    matched = F.coalesce("r", F.lit(False))
    pairs = (
        contacts.where(F.col("person_id").isNotNull())
        .join(answered, ["person_id", "contacted_at"], "left")
        .groupBy(*PAIR)
        .agg(
            F.bool_or(text).alias("texted"),
            F.bool_or(text & reached).alias("t_canvassed"),
            F.bool_or(~text).alias("called"),
            F.bool_or(~text & reached).alias("c_canvassed"),
            F.bool_or(text & matched).alias("text_match"),
            F.min(F.when(text, at)).alias("t_min"),
            F.max(F.when(text, at)).alias("t_max"),
            F.min(F.when(~text & matched, at)).alias("c_min"),
            F.max(F.when(~text & matched, at)).alias("c_max"),
        )
    )
    person = Window.partitionBy("person_id")
    t_min, t_max = F.min("t_min").over(person), F.max("t_max").over(person)
    t_id = F.when(F.col("called"), F.bool_or("text_match").over(person)).otherwise(
        F.col("text_match") & ~F.bool_or("called").over(person)
    )
    # Some matching call and some text of the person lie at different times.
    c_id = (t_min != t_max) | (F.col("c_min") != t_min) | (F.col("c_max") != t_min)
    return pairs.select(
        *PAIR, "texted", "t_canvassed", "called", "c_canvassed", t_id.alias("t_id"),
        (F.col("c_min").isNotNull() & F.coalesce(c_id, F.lit(False))).alias("c_id"),
    )

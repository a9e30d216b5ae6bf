"""Voter-side analyses: latest-contact funnel, answer/contact alignment, ID latency,
target-list profile and identity conflicts, and the approximate funnel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.config import DEFAULT_CONFIG, OutreachConfig
from canvass.functions.expressions import wall_clock_micros
from canvass.operators import attribution, audience
from canvass.plans import voter as voter_jobs
from canvass.sources import OutreachTables

PAIR = ["person_id", "state"]


def latest_contact_funnel(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Funnel per state and segment judged by each eligible target's latest logged text or call.

    The latest contact is picked with ``min_by`` over an ordering key
    (newest time first, then result label with NULL last, then contact id),
    a partial aggregation, so a person with a huge history never lands whole
    in one task the way a window partition would.
    """
    t = OutreachTables(spark, data_dir)
    texts = voter_jobs.voter_texts_logged(t, cfg).withColumn("channel", F.lit(cfg.text_channel))
    calls = voter_jobs.voter_calls_logged(t, cfg).withColumn("channel", F.lit(cfg.call_channel))
    both = texts.unionByName(calls).where(F.col("person_id").isNotNull() & F.col("state").isNotNull())
    order_key = F.struct(
        (-wall_clock_micros("contacted_at")).alias("t"),
        F.col("result").isNull().alias("rnull"),
        F.col("result").alias("r"),
        F.col("contact_id").alias("c"),
    )
    latest = both.groupBy(*PAIR).agg(F.min_by(F.struct("result", "channel"), order_key).alias("last"))
    keys = (
        audience.eligible_voters(t.target_voters, cfg)
        .where(F.col("person_id").isNotNull())
        .select("person_id", "state", "segment")
        .distinct()
    )
    joined = keys.join(latest, PAIR, "left")
    reached = F.col("last.result") == F.lit(cfg.reached_result)
    return joined.groupBy("state", "segment").agg(
        F.count(F.lit(1)).alias("universe"),
        F.count_if(F.col("last").isNotNull()).alias("attempted"),
        F.count_if(F.coalesce(reached, F.lit(False))).alias("reached_latest"),
        F.count_if(F.coalesce(reached & (F.col("last.channel") == F.lit(cfg.text_channel)), F.lit(False))).alias(
            "reached_latest_text"
        ),
        F.count_if(F.coalesce(reached & (F.col("last.channel") == F.lit(cfg.call_channel)), F.lit(False))).alias(
            "reached_latest_call"
        ),
    )


def _response_matches(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    r = attribution.qualifying_responses(t.survey_answers, cfg).select(*PAIR, "responded_at").distinct()
    texts = voter_jobs.unified_rows(t, cfg).where(F.col("contacted_at").isNotNull())
    calls = voter_jobs.voter_calls_logged(t, cfg)
    t_times = texts.select(*PAIR, F.col("contacted_at").alias("responded_at")).distinct().withColumn("tm", F.lit(True))
    c_times = calls.select(*PAIR, F.col("contacted_at").alias("responded_at")).distinct().withColumn("cm", F.lit(True))
    days = (
        texts.select(*PAIR, "contacted_at")
        .unionByName(calls.select(*PAIR, "contacted_at"))
        .select(*PAIR, F.to_date("contacted_at").alias("day"))
        .distinct()
        .withColumn("dm", F.lit(True))
    )
    out = (
        r.withColumn("day", F.to_date("responded_at"))
        .join(t_times, [*PAIR, "responded_at"], "left")
        .join(c_times, [*PAIR, "responded_at"], "left")
        .join(days, [*PAIR, "day"], "left")
    )
    tm = F.coalesce("tm", F.lit(False))
    cm = F.coalesce("cm", F.lit(False))
    return out.select(
        *PAIR,
        "responded_at",
        tm.alias("text_match"),
        cm.alias("call_match"),
        (~tm & ~cm & F.coalesce("dm", F.lit(False))).alias("same_day_only"),
    )


def response_channel_matches(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per qualifying voter answer: a text or call at the same instant, or only the same day."""
    return _response_matches(OutreachTables(spark, data_dir), cfg)


def ids_by_day(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Supportive voter answers per day and how many line up with a text or call."""
    m = _response_matches(OutreachTables(spark, data_dir), cfg)
    return m.groupBy(F.to_date("responded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_if("text_match").alias("text_matched"),
        F.count_if(F.col("call_match") & ~F.col("text_match")).alias("call_only"),
        F.count_if("same_day_only").alias("same_day_only"),
        F.count_if(~F.col("text_match") & ~F.col("call_match") & ~F.col("same_day_only")).alias("unmatched"),
    )


def first_text_to_id_latency(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Hours from a voter's first logged text since the cutoff to their first supportive answer."""
    t = OutreachTables(spark, data_dir)
    first_text = voter_jobs.voter_texts_logged(t, cfg).groupBy(*PAIR).agg(F.min("contacted_at").alias("first_text_at"))
    first_id = attribution.qualifying_responses(t.survey_answers, cfg).groupBy(*PAIR).agg(
        F.min("responded_at").alias("first_id_at")
    )
    out = first_text.join(first_id, PAIR)
    seconds = F.timestamp_diff("SECOND", F.col("first_text_at"), F.col("first_id_at"))
    return out.select(*PAIR, "first_text_at", "first_id_at", (seconds.cast("double") / 3600.0).alias("hours"))


def target_list_profile(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows, people, national ids, missing districts and eligible rows per raw (state, segment)."""
    tv = OutreachTables(spark, data_dir).target_voters
    return tv.groupBy("state", "segment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("person_id").alias("people"),
        F.count_distinct("external_id").alias("external_ids"),
        F.count_if(F.col("district").isNull()).alias("no_district"),
        F.count_if(F.coalesce(audience.eligibility(cfg), F.lit(False))).alias("eligible_rows"),
    )


def multi_state_voter_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voter-file ids listed in two or more states."""
    tv = OutreachTables(spark, data_dir).target_voters
    pairs = tv.where(F.col("state").isNotNull()).select(*PAIR).distinct()
    out = pairs.groupBy("person_id").agg(F.sort_array(F.collect_list("state")).alias("states"))
    return out.select("person_id", F.size("states").cast("int").alias("n_states"), "states").where(F.col("n_states") >= 2)


def external_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """National ids naming two or more voter records (NULL state counted as a value)."""
    tv = OutreachTables(spark, data_dir).target_voters
    pairs = tv.select("external_id", *PAIR).distinct()
    return pairs.groupBy("external_id").agg(F.count(F.lit(1)).alias("pairs")).where(F.col("pairs") >= 2)


def approx_voter_funnel(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """The voter state rows as doubles, for dashboards that accept approximate counts.

    Flag rows are already one per distinct (person, state, segment), so the
    counts are plain ``count_if`` over them: exact, hence inside any error
    bound, and cheaper than distinct-count sketches, which would hash every
    row into large per-group buffers only to re-derive a count that needs no
    de-duplication.
    """
    flags = voter_jobs.flags_with_null_people(OutreachTables(spark, data_dir), cfg)
    present = F.col("person_id").isNotNull()

    def est(flag: str | None, name: str):
        cond = present if flag is None else present & F.col(flag)
        return F.count_if(cond).cast("double").alias(name)

    return flags.groupBy("state", "segment").agg(
        est(None, "universe"),
        est("attempted", "attempted"),
        est("canvassed", "canvassed"),
        est("texted", "texted"),
        est("called", "called"),
        est("has_id", "ids"),
    )


# Result SQL (DuckDB dialect, input tables registered as views under their
# names) for the voter insight jobs.

LATEST_CONTACT_FUNNEL_SQL = f"""
with c as (
  select *, 'SMS Text' as channel from ({voter_jobs.VOTER_TEXT_CONTACTS_SQL})
  union all
  select *, 'Phone' from ({voter_jobs.VOTER_CALL_CONTACTS_SQL})
), ranked as (
  select *, row_number() over (partition by person_id, state
                               order by contacted_at desc, result asc nulls last, contact_id asc) as rn from c
), latest as (select * from ranked where rn = 1),
aud as (select distinct person_id, state, segment from ({voter_jobs.ELIGIBLE_VOTER_AUDIENCE_SQL}) where person_id is not null)
select a.state, a.segment, count(*) as universe, count(l.person_id) as attempted,
  count(*) filter (where l.result = 'Canvassed') as reached_latest,
  count(*) filter (where l.result = 'Canvassed' and l.channel = 'SMS Text') as reached_latest_text,
  count(*) filter (where l.result = 'Canvassed' and l.channel = 'Phone') as reached_latest_call
from aud a left join latest l on l.person_id = a.person_id and l.state = a.state
group by a.state, a.segment
"""

RESPONSE_CHANNEL_MATCHES_SQL = f"""
with r as (select distinct person_id, state, responded_at from ({voter_jobs.QUALIFYING_VOTER_RESPONSES_SQL})),
t as (select * from ({voter_jobs.UNIFIED_VOTER_TEXTS_SQL}) where contacted_at is not null),
c as ({voter_jobs.VOTER_CALL_CONTACTS_SQL}),
m as (
  select r.*,
    exists (select 1 from t where t.person_id = r.person_id and t.state = r.state and t.contacted_at = r.responded_at) as text_match,
    exists (select 1 from c where c.person_id = r.person_id and c.state = r.state and c.contacted_at = r.responded_at) as call_match,
    exists (select 1 from t where t.person_id = r.person_id and t.state = r.state
            and cast(t.contacted_at as date) = cast(r.responded_at as date))
    or exists (select 1 from c where c.person_id = r.person_id and c.state = r.state
            and cast(c.contacted_at as date) = cast(r.responded_at as date)) as same_day
  from r
)
select person_id, state, responded_at, text_match, call_match,
  (not text_match and not call_match and same_day) as same_day_only
from m
"""

IDS_BY_DAY_SQL = f"""
with m as ({RESPONSE_CHANNEL_MATCHES_SQL})
select cast(responded_at as date) as day, count(*) as answers,
  count(*) filter (where text_match) as text_matched,
  count(*) filter (where call_match and not text_match) as call_only,
  count(*) filter (where same_day_only) as same_day_only,
  count(*) filter (where not text_match and not call_match and not same_day_only) as unmatched
from m group by 1
"""

FIRST_TEXT_TO_ID_LATENCY_SQL = f"""
with t as (select person_id, state, min(contacted_at) as first_text_at
           from ({voter_jobs.VOTER_TEXT_CONTACTS_SQL}) group by all),
r as (select person_id, state, min(responded_at) as first_id_at
      from ({voter_jobs.QUALIFYING_VOTER_RESPONSES_SQL}) group by all)
select t.person_id, t.state, t.first_text_at, r.first_id_at,
  (epoch(r.first_id_at) - epoch(t.first_text_at)) / 3600.0 as hours
from t join r on r.person_id = t.person_id and r.state = t.state
"""

TARGET_LIST_PROFILE_SQL = """
select state, segment, count(*) as rows, count(distinct person_id) as people, count(distinct external_id) as external_ids,
  count(*) filter (where district is null) as no_district,
  count(*) filter (where state <> 'VA' or (state = 'VA' and segment <> 'Registered Low Turnout')
                   or (state = 'VA' and segment = 'Registered Low Turnout' and district in (2, 5, 7))) as eligible_rows
from target_voters group by state, segment
"""

MULTI_STATE_VOTER_IDS_SQL = """
select person_id, cast(count(distinct state) as integer) as n_states, list_sort(list(distinct state)) as states
from target_voters where state is not null group by person_id having count(distinct state) >= 2
"""

EXTERNAL_ID_CONFLICTS_SQL = """
select external_id, count(*) as pairs from (select distinct external_id, person_id, state from target_voters)
group by external_id having count(*) >= 2
"""

APPROX_VOTER_FUNNEL_SQL = f"""
select state, segment, universe::double as universe, attempted::double as attempted, canvassed::double as canvassed,
  texted::double as texted, called::double as called, ids::double as ids
from ({voter_jobs.VOTER_FUNNEL_BY_STATE_SEGMENT_SQL})
"""

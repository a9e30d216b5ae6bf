"""Voter-side jobs: contact histories, eligibility, ID credits and funnel flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.config import DEFAULT_CONFIG, OutreachConfig
from canvass.functions.expressions import on_or_after
from canvass.operators import attribution, audience, contacts, funnel, messages
from canvass.sources import OutreachTables


def voter_texts_logged(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    return contacts.voter_channel_contacts(t, cfg, cfg.text_channel)


def voter_calls_logged(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    return contacts.voter_channel_contacts(t, cfg, cfg.call_channel)


def platform_rows(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    return messages.platform_texts(t.sms_messages, t.sms_message_fields, t.sms_survey_responses, t.target_voters, cfg)


def unified_rows(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    return messages.unified_texts(voter_texts_logged(t, cfg), platform_rows(t, cfg))


def pair_summary(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    """Flags and ID credits per voter (person_id, state), from every text, call and answer."""
    events = (
        attribution.text_and_call_events(contacts.voter_contacts(t, cfg), F.col("is_text"), cfg)
        .unionByName(attribution.text_and_call_events(platform_rows(t, cfg), F.lit(True), cfg))
        .unionByName(attribution.answer_events(t.survey_answers, cfg))
    )
    return attribution.summarised_events(events, cfg)


def credits(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    summary = pair_summary(t, cfg)
    return summary.where(F.col("t_id") | F.col("c_id")).select("person_id", "state", "t_id", "c_id")


def flags_with_null_people(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    """Funnel flags per distinct eligible (person_id, state, segment), NULL person ids included."""
    return funnel.voter_flags(audience.eligible_voters(t.target_voters, cfg), pair_summary(t, cfg))


def eligible_voter_audience(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """The voter targets the progress report counts, after the district carve-out."""
    return audience.eligible_voters(OutreachTables(spark, data_dir).target_voters, cfg)


def voter_text_contacts(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Logged voter texts since the cutoff with their result label."""
    return voter_texts_logged(OutreachTables(spark, data_dir), cfg)


def voter_call_contacts(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Logged voter phone calls since the cutoff with their result label."""
    return voter_calls_logged(OutreachTables(spark, data_dir), cfg)


def contacts_since_cutoff(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Voter contacts of every channel dated on or after the cutoff day."""
    return OutreachTables(spark, data_dir).contact_log.where(on_or_after("contacted_at", cfg.cutoff))


def rank_voter_contacts(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each voter's logged texts and calls numbered newest first, per channel and person id."""
    t = OutreachTables(spark, data_dir)
    both = voter_texts_logged(t, cfg).withColumn("channel", F.lit(cfg.text_channel)).unionByName(
        voter_calls_logged(t, cfg).withColumn("channel", F.lit(cfg.call_channel))
    )
    ranked = contacts.rank_newest_first(both, ["channel", "person_id"])
    return ranked.select("channel", "contact_id", "person_id", "state", "contacted_at", "result", F.col("rn").cast("int"))


def qualifying_voter_responses(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Voter answers that identify a supporter since the cutoff."""
    answers = OutreachTables(spark, data_dir).survey_answers
    return attribution.qualifying_responses(answers, cfg).select(
        "person_id", "state", "question_id", "response_id", "responded_at"
    )


def platform_texts(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Texting-platform messages and answers as voter text-contact rows."""
    return platform_rows(OutreachTables(spark, data_dir), cfg)


def unified_voter_texts(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """One de-duplicated text history from logged and platform texts."""
    return unified_rows(OutreachTables(spark, data_dir), cfg)


def voter_id_attribution(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Text and call credit for each voter pair's supporter identification."""
    return credits(OutreachTables(spark, data_dir), cfg)


def voter_funnel_flags(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Funnel stages reached per eligible target with a person id."""
    flags = flags_with_null_people(OutreachTables(spark, data_dir), cfg)
    return flags.where(F.col("person_id").isNotNull())


def voter_funnel_by_state_segment(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """State rows of the voter progress table."""
    rows = funnel.voter_state_rows(flags_with_null_people(OutreachTables(spark, data_dir), cfg))
    return rows.select("state", "segment", "lookup", *funnel.REPORT_COUNTS)


def voter_segment_totals(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """All-state rows per segment, counted across states as the published table does."""
    rows = funnel.voter_segment_rows(flags_with_null_people(OutreachTables(spark, data_dir), cfg), cfg)
    return rows.select("state", "segment", "lookup", *funnel.REPORT_COUNTS)


def voter_funnel_by_district(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Funnel counts per state, congressional district and segment."""
    t = OutreachTables(spark, data_dir)
    flags = flags_with_null_people(t, cfg)
    keys = audience.eligible_voters(t.target_voters, cfg).select("person_id", "state", "district", "segment").distinct()
    k, f = keys.alias("k"), flags.alias("f")
    on = (
        (F.col("k.person_id") == F.col("f.person_id"))
        & (F.col("k.state") == F.col("f.state"))
        & F.col("k.segment").eqNullSafe(F.col("f.segment"))
    )
    joined = k.join(f, on, "left").select("k.*", *[F.coalesce(F.col(f"f.{x}"), F.lit(False)).alias(x) for x in funnel.FLAGS])
    rows = funnel.count_flags(joined, ["state", "district", "segment"])
    return rows.select("state", "district", "segment", *funnel.REPORT_COUNTS)


# Result SQL (DuckDB dialect, input tables registered as views under their
# names) stating each job's result in the plain join-and-exists form, used by
# the tests to check the DataFrame plans above.

ELIGIBLE_VOTER_AUDIENCE_SQL = """
select person_id, state, segment, district, external_id from target_voters
where state <> 'VA' or (state = 'VA' and segment <> 'Registered Low Turnout')
   or (state = 'VA' and segment = 'Registered Low Turnout' and district in (2, 5, 7))
"""

_CHANNEL_CONTACTS_SQL = """
select c.contact_id, c.person_id, c.state, c.contacted_at, r.result
from contact_log c
left join contact_result_codes r on r.result_id = c.result_id
where cast(c.contacted_at as date) >= date '2020-09-11'
  and c.contact_type_id in (select contact_type_id from contact_type_codes where channel = '{channel}')
"""
VOTER_TEXT_CONTACTS_SQL = _CHANNEL_CONTACTS_SQL.format(channel="SMS Text")
VOTER_CALL_CONTACTS_SQL = _CHANNEL_CONTACTS_SQL.format(channel="Phone")

CONTACTS_SINCE_CUTOFF_SQL = """
select * from contact_log where cast(contacted_at as date) >= date '2020-09-11'
"""

RANK_VOTER_CONTACTS_SQL = f"""
with both_channels as (
  select 'SMS Text' as channel, * from ({VOTER_TEXT_CONTACTS_SQL})
  union all
  select 'Phone' as channel, * from ({VOTER_CALL_CONTACTS_SQL})
)
select channel, contact_id, person_id, state, contacted_at, result,
  cast(row_number() over (partition by channel, person_id
       order by contacted_at desc, result asc nulls last, contact_id asc) as integer) as rn
from both_channels
"""

QUALIFYING_VOTER_RESPONSES_SQL = """
select person_id, state, question_id, response_id, responded_at from survey_answers
where question_id = 369282 and response_id in (1519015, 1519016)
  and cast(responded_at as date) >= date '2020-09-11'
"""

PLATFORM_TEXTS_SQL = """
with q as (
  select message_id, first_name from sms_messages
  where cast(sent_at as date) >= date '2020-09-11'
    and lower(split_part(import_source, '/', 1)) = 'ridgeline'
), resolved as (
  select distinct f.message_id, v.person_id, v.state
  from sms_message_fields f join q on q.message_id = f.message_id
  join target_voters v on v.external_id = f.value
  where f.name = 'voterbase_id'
), labelled as (
  select *, case
    when response = 'Yes' and question = 'Will you pledge to vote for our endorsed ticket this November?' then 'pledge'
    when response is not null
     and not (response = 'Yes' and question = 'Will you pledge to vote for our endorsed ticket this November?')
    then 'Canvassed' end as label
  from sms_survey_responses
), answered as (
  select distinct q.message_id, l.label, cast(cast(l.updated_at as date) as timestamp) as answered_at
  from q join sms_message_fields f on f.message_id = q.message_id and f.name = 'contact_id'
  join labelled l on l.platform_contact_id = f.value and l.first_name = q.first_name
)
select person_id, cast(null as varchar) as result, cast(null as timestamp) as contacted_at, state from resolved
union
select r.person_id, a.label, a.answered_at, r.state from answered a join resolved r on r.message_id = a.message_id
"""

UNIFIED_VOTER_TEXTS_SQL = f"""
select person_id, result, contacted_at, state from ({VOTER_TEXT_CONTACTS_SQL})
union
select person_id, result, contacted_at, state from ({PLATFORM_TEXTS_SQL})
"""

VOTER_ID_ATTRIBUTION_SQL = f"""
with texts as ({UNIFIED_VOTER_TEXTS_SQL}),
calls as ({VOTER_CALL_CONTACTS_SQL}),
r as ({QUALIFYING_VOTER_RESPONSES_SQL}),
pairs as (select distinct person_id, state from texts),
credit as (
  select p.person_id, p.state,
    (exists (select 1 from texts t join r on r.person_id = t.person_id and r.state = t.state
             and r.responded_at = t.contacted_at
             where t.person_id = p.person_id and t.state = p.state)
     or exists (select 1 from texts t where t.person_id = p.person_id and t.state is not distinct from p.state
                and t.result = 'pledge' and cast(t.contacted_at as date) >= date '2020-09-11')
     or (exists (select 1 from texts t where t.person_id = p.person_id and t.state = p.state and t.result = 'pledge')
         and exists (select 1 from survey_answers a where a.person_id = p.person_id and a.state = p.state
                     and cast(a.responded_at as date) >= date '2020-09-11'))) as t_id,
    exists (select 1 from calls c
            join r on r.person_id = c.person_id and r.state = c.state and r.responded_at = c.contacted_at
            join texts t on t.person_id = r.person_id and t.state = r.state
                 and (t.result is null or t.result <> 'pledge')
                 and (t.contacted_at is null or t.contacted_at <> r.responded_at)
            where c.person_id = p.person_id and c.state = p.state) as c_id
  from pairs p
)
select person_id, state, t_id, c_id from credit where t_id or c_id
"""

_VOTER_FLAGS_CTE = f"""
texts as ({UNIFIED_VOTER_TEXTS_SQL}),
calls as ({VOTER_CALL_CONTACTS_SQL}),
credits as ({VOTER_ID_ATTRIBUTION_SQL}),
aud as (select distinct person_id, state, segment from ({ELIGIBLE_VOTER_AUDIENCE_SQL})),
raw as (
  select a.person_id, a.state, a.segment,
    exists (select 1 from texts t where t.person_id = a.person_id and t.state = a.state) as texted,
    exists (select 1 from texts t where t.person_id = a.person_id and t.state = a.state
            and t.result in ('Canvassed', 'pledge')) as t_canvassed,
    exists (select 1 from calls c where c.person_id = a.person_id and c.state = a.state) as called,
    exists (select 1 from calls c where c.person_id = a.person_id and c.state = a.state
            and c.result = 'Canvassed') as c_canvassed,
    exists (select 1 from credits i where i.person_id = a.person_id and i.state = a.state and i.t_id) as t_id,
    exists (select 1 from credits i where i.person_id = a.person_id and i.state = a.state and i.c_id) as c_id
  from aud a
),
flags as (
  select person_id, state, segment, texted or called as attempted, t_canvassed or c_canvassed as canvassed,
    texted, t_canvassed, called, c_canvassed, t_id or c_id as has_id, t_id, c_id
  from raw
)
"""

VOTER_FUNNEL_FLAGS_SQL = f"""
with {_VOTER_FLAGS_CTE}
select * from flags where person_id is not null
"""

VOTER_FUNNEL_BY_STATE_SEGMENT_SQL = f"""
with {_VOTER_FLAGS_CTE}
select state, segment, state || segment as lookup,
  count(distinct person_id) as universe,
  count(distinct person_id) filter (where attempted) as attempted,
  count(distinct person_id) filter (where canvassed) as canvassed,
  count(distinct person_id) filter (where texted) as texted,
  count(distinct person_id) filter (where t_canvassed) as t_canvassed,
  count(distinct person_id) filter (where called) as called,
  count(distinct person_id) filter (where c_canvassed) as c_canvassed,
  count(distinct person_id) filter (where has_id) as ids,
  count(distinct person_id) filter (where t_id) as t_ids,
  count(distinct person_id) filter (where c_id) as c_ids
from flags group by state, segment
"""

VOTER_SEGMENT_TOTALS_SQL = f"""
with {_VOTER_FLAGS_CTE}
select 'All States' as state, segment, 'All States' || segment as lookup,
  count(distinct person_id) as universe,
  count(distinct person_id || '|' || state) filter (where attempted) as attempted,
  count(distinct person_id) filter (where canvassed) as canvassed,
  count(distinct person_id) filter (where texted) as texted,
  count(distinct person_id) filter (where t_canvassed) as t_canvassed,
  count(distinct person_id) filter (where called) as called,
  count(distinct person_id) filter (where c_canvassed) as c_canvassed,
  count(distinct person_id) filter (where has_id) as ids,
  count(distinct person_id) filter (where t_id) as t_ids,
  count(distinct person_id) filter (where c_id) as c_ids
from flags group by segment
"""

VOTER_FUNNEL_BY_DISTRICT_SQL = f"""
with {_VOTER_FLAGS_CTE},
keys as (select distinct person_id, state, district, segment from ({ELIGIBLE_VOTER_AUDIENCE_SQL}))
select k.state, k.district, k.segment,
  count(distinct k.person_id) as universe,
  count(distinct k.person_id) filter (where f.attempted) as attempted,
  count(distinct k.person_id) filter (where f.canvassed) as canvassed,
  count(distinct k.person_id) filter (where f.texted) as texted,
  count(distinct k.person_id) filter (where f.t_canvassed) as t_canvassed,
  count(distinct k.person_id) filter (where f.called) as called,
  count(distinct k.person_id) filter (where f.c_canvassed) as c_canvassed,
  count(distinct k.person_id) filter (where f.has_id) as ids,
  count(distinct k.person_id) filter (where f.t_id) as t_ids,
  count(distinct k.person_id) filter (where f.c_id) as c_ids
from keys k left join flags f
  on f.person_id = k.person_id and f.state = k.state and f.segment is not distinct from k.segment
group by k.state, k.district, k.segment
"""

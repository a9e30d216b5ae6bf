"""Member-side jobs: committee states, contact histories, snapshot audience, ID credits, flags."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.config import DEFAULT_AS_OF, DEFAULT_CONFIG, STATE_COMMITTEES, OutreachConfig
from canvass.operators import attribution, audience, contacts, funnel
from canvass.sources import OutreachTables
from canvass.sources.storage import stage

MEMBER_FLAG_COLUMNS = ["person_id", "state", *funnel.FLAGS]


def member_texts(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    return contacts.member_channel_contacts(t, cfg, cfg.text_channel)


def member_calls(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    return contacts.member_channel_contacts(t, cfg, cfg.call_channel)


def pair_flags(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    """Member flags and credits per (person_id, state) with any text or call."""
    responses = attribution.qualifying_responses(t.member_survey_answers, cfg)
    return attribution.member_pair_summary(contacts.member_contacts(t, cfg), responses, cfg)


def snapshot_audience(t: OutreachTables, cfg: OutreachConfig, as_of: datetime) -> DataFrame:
    return audience.member_audience(t.member_daily_targets, t.member_contact_log, cfg.snapshot_day(as_of), cfg)


def flags_for(t: OutreachTables, cfg: OutreachConfig, as_of: datetime) -> DataFrame:
    return funnel.attach_flags(snapshot_audience(t, cfg, as_of), pair_flags(t, cfg)).select(*MEMBER_FLAG_COLUMNS)


def committee_states(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each member contact's committee mapped to its state ('DIST', 'OTHER') and audience state."""
    log = OutreachTables(spark, data_dir).member_contact_log
    return contacts.with_committee_state(log, cfg).select("contact_id", "person_id", "committee_id", "state", "audience_state")


def member_text_contacts(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Logged member texts since the cutoff with result label and committee state."""
    return member_texts(OutreachTables(spark, data_dir), cfg)


def member_call_contacts(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Logged member phone calls since the cutoff with result label and committee state."""
    return member_calls(OutreachTables(spark, data_dir), cfg)


def qualifying_member_responses(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Member answers that identify a supporter since the cutoff."""
    answers = OutreachTables(spark, data_dir).member_survey_answers
    return attribution.qualifying_responses(answers, cfg).select("person_id", "question_id", "response_id", "responded_at")


def member_id_attribution(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Text and call credit for each member's supporter identification, placed in states."""
    credited = pair_flags(OutreachTables(spark, data_dir), cfg).where(F.col("t_id") | F.col("c_id"))
    return credited.select("person_id", "state", "t_id", "c_id")


def daily_target_snapshot(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2020, 11, 3),
    subgroup: str = DEFAULT_CONFIG.target_subgroup,
) -> DataFrame:
    """One day and subgroup of the member target export, without falling back to another day."""
    return audience.daily_snapshot(OutreachTables(spark, data_dir).member_daily_targets, day, subgroup)


def member_snapshot_audience(
    spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Today's GOTV member targets placed in every state whose committee ever contacted them."""
    return snapshot_audience(OutreachTables(spark, data_dir), cfg, as_of)


def member_targets_never_contacted(
    spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Today's targets left out of the member report: no state committee ever contacted them."""
    t = OutreachTables(spark, data_dir)
    people = audience.daily_snapshot(t.member_daily_targets, cfg.snapshot_day(as_of), cfg.target_subgroup)
    missing = people.select("person_id").distinct().join(snapshot_audience(t, cfg, as_of), "person_id", "left_anti")
    counts = t.member_contact_log.join(missing, "person_id", "left_semi").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("contacts")
    )
    return (
        missing.join(counts, "person_id", "left")
        .select("person_id", F.coalesce("contacts", F.lit(0)).cast("bigint").alias("contacts"))
        .withColumn("only_unmapped", F.col("contacts") > 0)
    )


def member_funnel_flags(
    spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Funnel stages and ID credit per member target placed in a state."""
    return flags_for(OutreachTables(spark, data_dir), cfg, as_of)



def unmapped_committee_reach(
    spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Outreach to today's GOTV targets by the distributed program and unmapped committees.

    The member report counts only contacts of state committees. Per committee
    label ('DIST' or 'OTHER'): targets with an in-window text or call from
    such committees (attempted), those reached, and how many of the attempted
    have no state committee contact at all, so the report leaves them out.
    """
    t = OutreachTables(spark, data_dir)
    day = cfg.snapshot_day(as_of)
    people = audience.daily_snapshot(t.member_daily_targets, day, cfg.target_subgroup).select("person_id").distinct()
    contacts = member_texts(t, cfg).unionByName(member_calls(t, cfg))
    labels = [cfg.distributed_label, cfg.other_label]
    unmapped = contacts.where(F.col("state").isin(*labels)).join(people, "person_id", "left_semi")
    per_person = unmapped.groupBy("state", "person_id").agg(
        F.bool_or(F.coalesce(F.col("result") == F.lit(cfg.reached_result), F.lit(False))).alias("reached")
    )
    placed = snapshot_audience(t, cfg, as_of).select("person_id").distinct().withColumn("placed", F.lit(True))
    out = per_person.join(placed, "person_id", "left").groupBy(F.col("state").alias("committee_label")).agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if("reached").alias("reached"),
        F.count_if(F.col("placed").isNull()).alias("outside_report"),
    )
    return out


def committee_member_reach(
    spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Per state committee: today's member targets in its state, and those it attempted and reached.

    One row for every committee that stands for a state, with zeros if it did
    nothing. A target contacted by several committees counts for each.
    """
    t = OutreachTables(spark, data_dir)
    committees = spark.createDataFrame(sorted(cfg.committee_states.items()), "committee_id bigint, state string")
    placed = snapshot_audience(t, cfg, as_of).select("person_id", "state").distinct()
    reached = F.bool_or(F.coalesce(F.col("result") == F.lit(cfg.reached_result), F.lit(False)))
    people = contacts.member_contacts(t, cfg).groupBy("committee_id", "state", "person_id").agg(reached.alias("reached"))
    counts = people.join(placed, ["person_id", "state"], "left_semi").groupBy("committee_id").agg(
        F.count(F.lit(1)).alias("attempted"), F.count_if("reached").alias("reached")
    )
    targets = placed.groupBy("state").agg(F.count(F.lit(1)).alias("targets"))
    out = committees.join(targets, "state", "left").join(counts, "committee_id", "left")
    out = out.select("committee_id", "state", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("targets", "attempted", "reached")])
    return out.withColumn("reach_rate", F.when(F.col("attempted") > 0, F.col("reached") / F.col("attempted")))


def snapshot_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct people of each daily export by subgroup."""
    targets = OutreachTables(spark, data_dir).member_daily_targets
    return targets.groupBy("snapshot_date", "subgroup").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("person_id").alias("people")
    )


def member_target_churn(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Day-over-day movement into and out of the GOTV subgroup.

    Days are paired with the previous export day present in the table. Each
    person's listing is joined with the listing of the previous day through a
    full outer join on (day, person), so the work is spread by person rather
    than collected per day.
    """
    targets = OutreachTables(spark, data_dir).member_daily_targets
    # Export days form a short calendar list; pairing each with its predecessor is one small sort.
    days = targets.select("snapshot_date").distinct()
    prev = days.withColumn("previous_day", F.lag("snapshot_date").over(Window.orderBy("snapshot_date"))).where(
        F.col("previous_day").isNotNull()
    )
    # Written first, so that Spark knows how short it is and does not shuffle the listings by day.
    prev = stage(prev, "export_days")
    listed = targets.where(F.col("subgroup") == F.lit(cfg.target_subgroup)).select("snapshot_date", "person_id").distinct()
    now = listed.join(prev, "snapshot_date").select("snapshot_date", "previous_day", "person_id", F.lit(True).alias("now"))
    before = listed.join(prev.withColumnRenamed("snapshot_date", "d").withColumnRenamed("previous_day", "snapshot_date"), "snapshot_date").select(
        F.col("d").alias("snapshot_date"), F.col("snapshot_date").alias("previous_day"), "person_id", F.lit(True).alias("before")
    )
    both = now.join(before, ["snapshot_date", "previous_day", "person_id"], "full")
    moves = both.groupBy("snapshot_date", "previous_day").agg(
        F.count_if(F.col("now") & F.col("before").isNull()).alias("entered"),
        F.count_if(F.col("before") & F.col("now").isNull()).alias("left"),
        F.count_if(F.col("now") & F.col("before")).alias("stayed"),
    )
    zero = F.lit(0).cast("bigint")
    return prev.join(moves, ["snapshot_date", "previous_day"], "left").select(
        "snapshot_date",
        "previous_day",
        F.coalesce("entered", zero).alias("entered"),
        F.coalesce("left", zero).alias("left"),
        F.coalesce("stayed", zero).alias("stayed"),
    )


def member_multi_state_people(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Members contacted by committees of two or more states, with their states and contact count."""
    log = contacts.with_committee_state(OutreachTables(spark, data_dir).member_contact_log, cfg)
    per_state = log.groupBy("person_id", "audience_state").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_state.groupBy("person_id")
        .agg(
            F.sort_array(F.collect_list("audience_state")).alias("states"),
            F.sum("n").cast("bigint").alias("contacts"),
            F.count("audience_state").alias("n_states"),
        )
        .where(F.col("n_states") >= 2)
        .select("person_id", "states", "contacts")
    )


# Result SQL (DuckDB dialect, input tables registered as views under their
# names) for the member jobs, in plain join-and-exists form.

_COMMITTEE_STATE_SQL = (
    "case committee_id " + " ".join(f"when {c} then '{s}'" for c, s in STATE_COMMITTEES.items()) + " {extra} end"
)

COMMITTEE_STATES_SQL = f"""
select contact_id, person_id, committee_id,
  coalesce({_COMMITTEE_STATE_SQL.format(extra="when 85292 then 'DIST'")}, 'OTHER') as state,
  {_COMMITTEE_STATE_SQL.format(extra="")} as audience_state
from member_contact_log
"""

_MEMBER_CONTACTS_SQL = f"""
select c.contact_id, c.person_id, c.state, c.contacted_at, r.result
from (select *, coalesce({_COMMITTEE_STATE_SQL.format(extra="when 85292 then 'DIST'")}, 'OTHER') as state
      from member_contact_log) c
left join contact_result_codes r on r.result_id = c.result_id
where cast(c.contacted_at as date) >= date '2020-09-11'
  and c.contact_type_id in (select contact_type_id from contact_type_codes where channel = '{{channel}}')
"""
MEMBER_TEXT_CONTACTS_SQL = _MEMBER_CONTACTS_SQL.format(channel="SMS Text")
MEMBER_CALL_CONTACTS_SQL = _MEMBER_CONTACTS_SQL.format(channel="Phone")

QUALIFYING_MEMBER_RESPONSES_SQL = """
select person_id, question_id, response_id, responded_at from member_survey_answers
where question_id = 369282 and response_id in (1519015, 1519016)
  and cast(responded_at as date) >= date '2020-09-11'
"""

# The two credit rules, each stated on its own.
MEMBER_ID_ATTRIBUTION_SQL = f"""
with texts as ({MEMBER_TEXT_CONTACTS_SQL}),
calls as ({MEMBER_CALL_CONTACTS_SQL}),
answers as ({QUALIFYING_MEMBER_RESPONSES_SQL}),
answered_texts as (
  select distinct person_id, state from texts
  where (person_id, contacted_at) in (select (person_id, responded_at) from answers)
),
text_credits as (
  select distinct person_id, state from calls where person_id in (select person_id from answered_texts)
  union
  select person_id, state from answered_texts a where not exists (select 1 from calls where calls.person_id = a.person_id)
),
call_credits as (
  select distinct person_id, state from calls
  where (person_id, contacted_at) in (select (person_id, responded_at) from answers)
    and exists (select 1 from texts where texts.person_id = calls.person_id and texts.contacted_at <> calls.contacted_at)
)
select person_id, state, count(*) filter (where rule = 'text') > 0 as t_id, count(*) filter (where rule = 'call') > 0 as c_id
from (select *, 'text' as rule from text_credits union all select *, 'call' from call_credits)
group by person_id, state
"""

DAILY_TARGET_SNAPSHOT_SQL = """
select person_id, subgroup, snapshot_date from member_daily_targets
where snapshot_date = date '2020-11-03' and subgroup = 'Tier 5: GOTV'
"""

MEMBER_SNAPSHOT_AUDIENCE_SQL = f"""
select distinct c.person_id, c.audience_state as state
from ({COMMITTEE_STATES_SQL}) c
where c.audience_state is not null
  and c.person_id in (select person_id from ({DAILY_TARGET_SNAPSHOT_SQL}))
"""

MEMBER_TARGETS_NEVER_CONTACTED_SQL = f"""
with missing as (
  select distinct person_id from ({DAILY_TARGET_SNAPSHOT_SQL})
  where person_id not in (select person_id from ({MEMBER_SNAPSHOT_AUDIENCE_SQL}))
)
select m.person_id, count(c.person_id) as contacts, count(c.person_id) > 0 as only_unmapped
from missing m left join member_contact_log c on c.person_id = m.person_id
group by m.person_id
"""

_MEMBER_FLAGS_CTE = f"""
texts as ({MEMBER_TEXT_CONTACTS_SQL}),
calls as ({MEMBER_CALL_CONTACTS_SQL}),
credits as ({MEMBER_ID_ATTRIBUTION_SQL}),
aud as ({MEMBER_SNAPSHOT_AUDIENCE_SQL}),
raw as (
  select a.person_id, a.state,
    exists (select 1 from texts t where t.person_id = a.person_id and t.state = a.state) as texted,
    exists (select 1 from texts t where t.person_id = a.person_id and t.state = a.state
            and t.result = 'Canvassed') as t_canvassed,
    exists (select 1 from calls c where c.person_id = a.person_id and c.state = a.state) as called,
    exists (select 1 from calls c where c.person_id = a.person_id and c.state = a.state
            and c.result = 'Canvassed') as c_canvassed,
    exists (select 1 from credits i where i.person_id = a.person_id and i.state = a.state and i.t_id) as t_id,
    exists (select 1 from credits i where i.person_id = a.person_id and i.state = a.state and i.c_id) as c_id
  from aud a
),
flags as (
  select person_id, state, texted or called as attempted, t_canvassed or c_canvassed as canvassed,
    texted, t_canvassed, called, c_canvassed, t_id or c_id as has_id, t_id, c_id
  from raw
)
"""

MEMBER_FUNNEL_FLAGS_SQL = f"""
with {_MEMBER_FLAGS_CTE}
select * from flags
"""

_MEMBER_STATE_ROWS_SQL = f"""
with {_MEMBER_FLAGS_CTE}
select state, 'EA' as segment, count(*) as universe,
  count(*) filter (where attempted) as attempted, count(*) filter (where canvassed) as canvassed,
  count(*) filter (where texted) as texted, count(*) filter (where t_canvassed) as t_canvassed,
  count(*) filter (where called) as called, count(*) filter (where c_canvassed) as c_canvassed,
  count(*) filter (where has_id) as ids, count(*) filter (where t_id) as t_ids, count(*) filter (where c_id) as c_ids
from flags group by state
"""

MEMBER_PROGRESS_REPORT_SQL = f"""
with s as ({_MEMBER_STATE_ROWS_SQL})
select *, timestamp '2020-11-03 09:00:00' as update_time from s
union all
select 'All States', 'EA', sum(universe)::bigint, sum(attempted)::bigint, sum(canvassed)::bigint,
  sum(texted)::bigint, sum(t_canvassed)::bigint, sum(called)::bigint, sum(c_canvassed)::bigint,
  sum(ids)::bigint, sum(t_ids)::bigint, sum(c_ids)::bigint, timestamp '2020-11-03 09:00:00'
from s having count(*) > 0
"""

COMMITTEE_MEMBER_REACH_SQL = f"""
with aud as ({MEMBER_SNAPSHOT_AUDIENCE_SQL}),
committees as (select unnest([{", ".join(map(str, STATE_COMMITTEES))}]) as committee_id),
placed as (select committee_id, {_COMMITTEE_STATE_SQL.format(extra="")} as state from committees),
made as (
  select distinct c.committee_id, c.person_id, coalesce(r.result = 'Canvassed', false) as reached
  from member_contact_log c join contact_type_codes k using (contact_type_id) left join contact_result_codes r using (result_id)
  where k.channel in ('SMS Text', 'Phone') and c.contacted_at >= timestamp '2020-09-11'
)
select p.committee_id, p.state, count(distinct a.person_id) as targets, count(distinct m.person_id) as attempted,
  count(distinct m.person_id) filter (where m.reached) as reached,
  count(distinct m.person_id) filter (where m.reached) / nullif(count(distinct m.person_id), 0) as reach_rate
from placed p left join aud a using (state) left join made m on m.committee_id = p.committee_id and m.person_id = a.person_id
group by p.committee_id, p.state
"""

SNAPSHOT_DAY_COUNTS_SQL = """
select snapshot_date, subgroup, count(*) as rows, count(distinct person_id) as people
from member_daily_targets group by snapshot_date, subgroup
"""

MEMBER_TARGET_CHURN_SQL = """
with days as (select distinct snapshot_date from member_daily_targets),
pairs as (select d.snapshot_date, (select max(p.snapshot_date) from days p where p.snapshot_date < d.snapshot_date) as previous_day from days d),
s as (select distinct snapshot_date, person_id from member_daily_targets where subgroup = 'Tier 5: GOTV')
select p.snapshot_date, p.previous_day,
  (select count(*) from s a where a.snapshot_date = p.snapshot_date
     and a.person_id not in (select person_id from s b where b.snapshot_date = p.previous_day)) as entered,
  (select count(*) from s b where b.snapshot_date = p.previous_day
     and b.person_id not in (select person_id from s a where a.snapshot_date = p.snapshot_date)) as "left",
  (select count(*) from s a where a.snapshot_date = p.snapshot_date
     and a.person_id in (select person_id from s b where b.snapshot_date = p.previous_day)) as stayed
from pairs p where p.previous_day is not null
"""

MEMBER_MULTI_STATE_PEOPLE_SQL = f"""
with c as ({COMMITTEE_STATES_SQL})
select person_id, list_sort(list(distinct audience_state) filter (where audience_state is not null)) as states,
  count(*) as contacts
from c group by person_id
having count(distinct audience_state) >= 2
"""

UNMAPPED_COMMITTEE_REACH_SQL = f"""
with people as (select distinct person_id from ({DAILY_TARGET_SNAPSHOT_SQL})),
c as (select * from ({MEMBER_TEXT_CONTACTS_SQL}) union all select * from ({MEMBER_CALL_CONTACTS_SQL})),
u as (select state, person_id, bool_or(coalesce(result = 'Canvassed', false)) as reached
      from c where state in ('DIST', 'OTHER') and person_id in (select person_id from people) group by all),
placed as (select distinct person_id from ({MEMBER_SNAPSHOT_AUDIENCE_SQL}))
select state as committee_label, count(*) as attempted, count(*) filter (where reached) as reached,
  count(*) filter (where person_id not in (select person_id from placed)) as outside_report
from u group by state
"""

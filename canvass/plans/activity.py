"""Contact-activity jobs: daily volumes, result mixes, attempt counts, entry lags, code checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.config import DEFAULT_CONFIG, OutreachConfig
from canvass.functions.expressions import lag_hours, on_or_after
from canvass.operators import activity, audience, contacts
from canvass.operators.joins import null_safe_join
from canvass.operators.lookup import with_labels
from canvass.plans import voter as voter_jobs
from canvass.sources import OutreachTables
from canvass.sources.storage import stage

PERCENTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}


def _labelled_voter(t: OutreachTables) -> DataFrame:
    return with_labels(t.contact_log, t.contact_result_codes, t.contact_type_codes)


def _labelled_both(t: OutreachTables) -> DataFrame:
    voter = _labelled_voter(t).select(
        F.lit("voter").alias("source"),
        "contact_id",
        "person_id",
        "state",
        F.lit(None).cast("bigint").alias("committee_id"),
        "contacted_at",
        "channel",
        "result",
    )
    member = with_labels(t.member_contact_log, t.contact_result_codes, t.contact_type_codes).select(
        F.lit("member").alias("source"),
        "contact_id",
        "person_id",
        F.lit(None).cast("string").alias("state"),
        "committee_id",
        "contacted_at",
        "channel",
        "result",
    )
    return voter.unionByName(member)


def _voter_attempts(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    """Distinct logged texts and calls since the cutoff, each with its channel label."""
    texts = voter_jobs.voter_texts_logged(t, cfg).withColumn("channel", F.lit(cfg.text_channel))
    calls = voter_jobs.voter_calls_logged(t, cfg).withColumn("channel", F.lit(cfg.call_channel))
    return texts.unionByName(calls).distinct()


def contacts_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voter and member contact history of every channel and date with channel and result labels."""
    return _labelled_both(OutreachTables(spark, data_dir))


def daily_contact_volume(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Voter contacts, people attempted and people reached per day, state and channel."""
    df = _labelled_voter(OutreachTables(spark, data_dir)).where(F.col("contacted_at").isNotNull())
    df = df.withColumn("day", F.to_date("contacted_at"))
    out = activity.contact_volume(df, ["day", "state", "channel"], F.col("result") == F.lit(cfg.reached_result))
    return out.select("day", "state", "channel", "contacts", "people", "reached_people")


def committee_daily_activity(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Member contacts, people and people reached per day, committee and channel."""
    t = OutreachTables(spark, data_dir)
    log = contacts.with_committee_state(t.member_contact_log, cfg)
    df = with_labels(log, t.contact_result_codes, t.contact_type_codes).where(F.col("contacted_at").isNotNull())
    df = df.withColumn("day", F.to_date("contacted_at"))
    out = activity.contact_volume(
        df, ["day", "committee_id", "state", "channel"], F.col("result") == F.lit(cfg.reached_result)
    )
    return out.select("day", "committee_id", "state", "channel", "contacts", "people", "reached_people")


def result_mix_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each result label within each channel, per contact log."""
    df = _labelled_both(OutreachTables(spark, data_dir))
    counts = df.groupBy("source", "channel", "result").agg(F.count_distinct("contact_id").alias("contacts"))
    total = F.sum("contacts").over(Window.partitionBy("source", "channel"))
    return counts.withColumn("share", F.col("contacts") / total)


def attempts_per_person(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Histogram per channel of in-window attempts per voter (person_id, state)."""
    df = _voter_attempts(OutreachTables(spark, data_dir), cfg).where(F.col("person_id").isNotNull())
    per_pair = df.groupBy("channel", "person_id", "state").agg(F.count_distinct("contact_id").alias("attempts"))
    return per_pair.groupBy("channel", "attempts").agg(F.count(F.lit(1)).alias("people"))


def attempts_until_reached(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per reached voter pair: first reaching time, attempts before it, and the reaching channel."""
    df = _voter_attempts(OutreachTables(spark, data_dir), cfg).where(F.col("person_id").isNotNull())
    df = df.select("person_id", "state", "contact_id", "contacted_at", "result", "channel").distinct()
    reached = F.col("result") == F.lit(cfg.reached_result)
    first = df.where(reached).groupBy("person_id", "state").agg(F.min("contacted_at").alias("first_reached_at"))
    # Channel preference at a tie: text before call.
    rank = F.when(F.col("channel") == F.lit(cfg.text_channel), F.lit(0)).otherwise(F.lit(1))
    per_contact = null_safe_join(df, first, ["person_id", "state"]).groupBy("person_id", "state", "first_reached_at", "contact_id").agg(
        F.min("contacted_at").alias("at"),
        F.min(F.when(reached & (F.col("contacted_at") == F.col("first_reached_at")), rank)).alias("rank"),
    )
    out = per_contact.groupBy("person_id", "state", "first_reached_at").agg(
        F.count_if(F.col("at") < F.col("first_reached_at")).alias("attempts_before"), F.min("rank").alias("rank")
    )
    channel = F.when(F.col("rank") == 0, F.lit(cfg.text_channel)).otherwise(F.lit(cfg.call_channel))
    return out.select("person_id", "state", "first_reached_at", "attempts_before", channel.alias("channel"))


def cumulative_reach_by_day(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Running total per state of eligible voter pairs reached by a logged text or call.

    The per-day grid is built per state (states and campaign days are both
    short lists) by expanding a date sequence, not by a join of all states
    with all days.
    """
    t = OutreachTables(spark, data_dir)
    pairs = (
        audience.eligible_voters(t.target_voters, cfg)
        .where(F.col("person_id").isNotNull())
        .select("person_id", "state")
        .distinct()
    )
    reach = (
        _voter_attempts(t, cfg)
        .where(F.col("result") == F.lit(cfg.reached_result))
        .groupBy("person_id", "state")
        .agg(F.min(F.to_date("contacted_at")).alias("reach_day"))
    )
    reached = pairs.join(reach, ["person_id", "state"], "left")
    per_state = reached.groupBy("state").agg(
        F.count(F.lit(1)).alias("universe"), F.max("reach_day").alias("last_day")
    )
    per_state = per_state.withColumn("end_day", F.max("last_day").over(Window.partitionBy()))
    grid = per_state.where(F.col("end_day").isNotNull()).select(
        "state", "universe", F.explode(F.sequence(F.lit(cfg.cutoff), F.col("end_day"))).alias("day")
    )
    daily = reached.where(F.col("reach_day").isNotNull()).groupBy("state", F.col("reach_day").alias("day")).agg(
        F.count(F.lit(1)).alias("newly_reached")
    )
    out = grid.join(daily, ["state", "day"], "left").withColumn(
        "newly_reached", F.coalesce("newly_reached", F.lit(0)).cast("bigint")
    )
    running = Window.partitionBy("state").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.select(
        "state",
        "day",
        "newly_reached",
        F.sum("newly_reached").over(running).cast("bigint").alias("reached_to_date"),
        F.col("universe").cast("bigint"),
    )



def channel_funnel_by_day(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per state, day and channel: eligible voters attempted, reached, and reached for the first time.

    Counts are of eligible (person_id, state) pairs with a logged text or call
    since the cutoff. ``newly_reached`` credits each pair once, on the day and
    channel of its earliest reaching contact (text before call at the same
    instant), so it sums over days to the reached total of cumulative reach.
    """
    t = OutreachTables(spark, data_dir)
    pairs = (
        audience.eligible_voters(t.target_voters, cfg)
        .where(F.col("person_id").isNotNull())
        .select("person_id", "state")
        .distinct()
    )
    attempts = _voter_attempts(t, cfg).join(pairs, ["person_id", "state"], "left_semi")
    attempts = attempts.withColumn("day", F.to_date("contacted_at"))
    reached = F.col("result") == F.lit(cfg.reached_result)
    per_pair_day = attempts.groupBy("state", "day", "channel", "person_id").agg(
        F.bool_or(F.coalesce(reached, F.lit(False))).alias("reached")
    )
    daily = per_pair_day.groupBy("state", "day", "channel").agg(
        F.count(F.lit(1)).alias("attempted"), F.count_if("reached").alias("reached")
    )
    rank = F.when(F.col("channel") == F.lit(cfg.text_channel), F.lit(0)).otherwise(F.lit(1))
    first = (
        attempts.where(reached)
        .groupBy("person_id", "state")
        .agg(F.min_by(F.struct("day", "channel"), F.struct("contacted_at", rank.alias("r"))).alias("f"))
        .groupBy("state", F.col("f.day").alias("day"), F.col("f.channel").alias("channel"))
        .agg(F.count(F.lit(1)).alias("newly_reached"))
    )
    out = daily.join(first, ["state", "day", "channel"], "left")
    return out.select(
        "state", "day", "channel", "attempted", "reached",
        F.coalesce("newly_reached", F.lit(0)).cast("bigint").alias("newly_reached"),
    )

def _lags(t: OutreachTables) -> DataFrame:
    voter = t.contact_log.select(F.lit("voter").alias("source"), "contact_id", "contacted_at", "entered_at", "contact_type_id")
    member = t.member_contact_log.select(
        F.lit("member").alias("source"), "contact_id", "contacted_at", "entered_at", "contact_type_id"
    )
    both = voter.unionByName(member).where(F.col("contacted_at").isNotNull()).distinct()
    return both.withColumn("lag_hours", lag_hours("entered_at", "contacted_at"))


def late_contact_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts per source and entry-lag band, with the largest lag seen in each band."""
    lags = _lags(OutreachTables(spark, data_dir))
    return lags.groupBy("source", activity.lag_band(F.col("lag_hours")).alias("band")).agg(
        F.count(F.lit(1)).alias("contacts"), F.max("lag_hours").alias("max_lag_hours")
    )


def _voter_lags_by_channel(t: OutreachTables) -> DataFrame:
    lags = _lags(t).where(F.col("source") == "voter")
    types = t.contact_type_codes.select("contact_type_id", "channel")
    return lags.join(types, "contact_type_id", "left").select("channel", "lag_hours")


def entry_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of entry lag per voter channel."""
    # The de-duplicated lags feed several narrowing passes; stage them once.
    lags = stage(_voter_lags_by_channel(OutreachTables(spark, data_dir)), "entry_lags")
    out = activity.nearest_rank_percentiles(lags, "channel", "lag_hours", PERCENTILES)
    return out.select("channel", F.col("n").cast("bigint").alias("contacts"), *PERCENTILES)


def approx_entry_lag_percentiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Entry-lag percentiles per voter channel from a mergeable quantile sketch.

    ``percentile_approx`` returns values that occur in the data with rank
    error at most n / ``accuracy``; at 10,000 that is 0.01% of the rows.
    """
    lags = _voter_lags_by_channel(OutreachTables(spark, data_dir))
    qs = F.percentile_approx("lag_hours", list(PERCENTILES.values()), accuracy)
    out = lags.groupBy("channel").agg(F.count(F.lit(1)).alias("contacts"), qs.alias("qs"))
    return out.select("channel", "contacts", *[F.col("qs")[i].alias(n) for i, n in enumerate(PERCENTILES)])


def hourly_reach_rate(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of voter texts and calls that reach the person, by hour of the contact."""
    df = _voter_attempts(OutreachTables(spark, data_dir), cfg)
    per_contact = df.groupBy("channel", F.hour("contacted_at").alias("hour"), "contact_id").agg(
        F.bool_or(F.col("result") == F.lit(cfg.reached_result)).alias("reached")
    )
    out = per_contact.groupBy("channel", "hour").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.coalesce("reached", F.lit(False))).alias("reached")
    )
    return out.select("channel", F.col("hour").cast("int"), "attempts", "reached", (F.col("reached") / F.col("attempts")).alias("reach_rate"))


def channel_mix_by_state(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Split of in-window voter contacts across channels per (normalised) state."""
    t = OutreachTables(spark, data_dir)
    types = t.contact_type_codes.select("contact_type_id", "channel")
    df = t.contact_log.where(on_or_after("contacted_at", cfg.cutoff)).join(types, "contact_type_id", "left")
    df = df.withColumn("state", F.upper(F.regexp_replace("state", r"^\s+|\s+$", "")))
    counts = df.groupBy("state", "channel").agg(F.count_distinct("contact_id").alias("contacts"))
    return counts.withColumn("share", F.col("contacts") / F.sum("contacts").over(Window.partitionBy("state")))


def response_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each answer to each question was recorded, voter and member side."""
    t = OutreachTables(spark, data_dir)
    voter = t.survey_answers.groupBy("question_id", "response_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_distinct("person_id", "state").alias("people"),
        F.min("responded_at").alias("first_at"),
        F.max("responded_at").alias("last_at"),
    )
    member = t.member_survey_answers.groupBy("question_id", "response_id").agg(
        F.count(F.lit(1)).alias("answers"),
        F.count_distinct("person_id").alias("people"),
        F.min("responded_at").alias("first_at"),
        F.max("responded_at").alias("last_at"),
    )
    cols = ["side", "question_id", "response_id", "answers", "people", "first_at", "last_at"]
    return voter.withColumn("side", F.lit("voter")).select(*cols).unionByName(
        member.withColumn("side", F.lit("member")).select(*cols)
    )


def contact_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result and contact-type codes in the contact logs that are NULL or not in the code lists."""
    t = OutreachTables(spark, data_dir)
    results = t.contact_result_codes.select(F.col("result_id").alias("code")).distinct()
    types = t.contact_type_codes.select(F.col("contact_type_id").alias("code")).distinct()
    parts = []
    for source, log in (("voter", t.contact_log), ("member", t.member_contact_log)):
        for column, codes in (("result_id", results), ("contact_type_id", types)):
            rows = log.select(F.col(column).alias("code"), "contacted_at").join(codes, "code", "left_anti")
            parts.append(rows.withColumn("source", F.lit(source)).withColumn("code_column", F.lit(column)))
    allrows = parts[0]
    for p in parts[1:]:
        allrows = allrows.unionByName(p)
    return allrows.groupBy("source", "code_column", "code").agg(
        F.count(F.lit(1)).alias("rows"), F.min("contacted_at").alias("first_seen"), F.max("contacted_at").alias("last_seen")
    )


def duplicate_contact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact ids on two or more rows of either log, with the number of distinct versions."""
    t = OutreachTables(spark, data_dir)
    parts = []
    for source, log in (("voter", t.contact_log), ("member", t.member_contact_log)):
        versions = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("n"))
        per_id = versions.groupBy("contact_id").agg(
            F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("variants")
        )
        parts.append(per_id.where(F.col("copies") >= 2).withColumn("source", F.lit(source)))
    return parts[0].unionByName(parts[1]).select("source", "contact_id", "copies", "variants")


# Result SQL (DuckDB dialect, input tables registered as views under their
# names) for the activity jobs.

_LABELLED_SQL = """
select 'voter' as source, c.contact_id, c.person_id, c.state, cast(null as bigint) as committee_id,
  c.contacted_at, t.channel, r.result
from contact_log c
left join contact_type_codes t on t.contact_type_id = c.contact_type_id
left join contact_result_codes r on r.result_id = c.result_id
union all
select 'member', c.contact_id, c.person_id, cast(null as varchar), c.committee_id,
  c.contacted_at, t.channel, r.result
from member_contact_log c
left join contact_type_codes t on t.contact_type_id = c.contact_type_id
left join contact_result_codes r on r.result_id = c.result_id
"""
CONTACTS_WITH_LABELS_SQL = _LABELLED_SQL

DAILY_CONTACT_VOLUME_SQL = f"""
select cast(contacted_at as date) as day, state, channel,
  count(distinct contact_id) as contacts, count(distinct person_id) as people,
  count(distinct person_id) filter (where result = 'Canvassed') as reached_people
from ({_LABELLED_SQL}) where source = 'voter' and contacted_at is not null
group by all
"""

COMMITTEE_DAILY_ACTIVITY_SQL = """
select cast(c.contacted_at as date) as day, c.committee_id,
  coalesce(case c.committee_id
    when 56351 then 'NV' when 62658 then 'FL' when 56350 then 'IA' when 56354 then 'PA'
    when 60315 then 'VA' when 64624 then 'AZ' when 56352 then 'NH' when 57273 then 'NC'
    when 62659 then 'MI' when 76878 then 'ME' when 62660 then 'WI' when 85292 then 'DIST' end, 'OTHER') as state,
  t.channel,
  count(distinct c.contact_id) as contacts, count(distinct c.person_id) as people,
  count(distinct c.person_id) filter (where r.result = 'Canvassed') as reached_people
from member_contact_log c
left join contact_type_codes t on t.contact_type_id = c.contact_type_id
left join contact_result_codes r on r.result_id = c.result_id
where c.contacted_at is not null
group by all
"""

RESULT_MIX_BY_CHANNEL_SQL = f"""
with d as (select distinct source, contact_id, channel, result from ({_LABELLED_SQL})),
g as (select source, channel, result, count(distinct contact_id) as contacts from d group by all)
select source, channel, result, contacts, contacts / sum(contacts) over (partition by source, channel) as share from g
"""

_ATTEMPTS_SQL = """
select distinct c.contact_id, c.person_id, c.state, c.contacted_at, r.result, t.channel
from contact_log c
join contact_type_codes t on t.contact_type_id = c.contact_type_id and t.channel in ('SMS Text', 'Phone')
left join contact_result_codes r on r.result_id = c.result_id
where cast(c.contacted_at as date) >= date '2020-09-11'
"""

ATTEMPTS_PER_PERSON_SQL = f"""
with p as (select channel, person_id, state, count(distinct contact_id) as attempts
           from ({_ATTEMPTS_SQL}) where person_id is not null group by all)
select channel, attempts, count(*) as people from p group by all
"""

ATTEMPTS_UNTIL_REACHED_SQL = f"""
with a as (select * from ({_ATTEMPTS_SQL}) where person_id is not null),
f as (select person_id, state, min(contacted_at) as first_reached_at from a where result = 'Canvassed' group by all),
x as (
select f.person_id, f.state, f.first_reached_at,
  (select count(distinct contact_id) from a where a.person_id = f.person_id and a.state is not distinct from f.state
     and a.contacted_at < f.first_reached_at) as attempts_before,
  (select min(channel) filter (where channel = 'SMS Text') from a where a.person_id = f.person_id
     and a.state is not distinct from f.state and a.contacted_at = f.first_reached_at
     and a.result = 'Canvassed') as t
from f
)
select person_id, state, first_reached_at, attempts_before, coalesce(t, 'Phone') as channel from x
"""

LATE_CONTACT_ARRIVALS_SQL = """
with d as (
  select distinct 'voter' as source, contact_id, contacted_at, entered_at from contact_log where contacted_at is not null
  union
  select distinct 'member', contact_id, contacted_at, entered_at from member_contact_log where contacted_at is not null
), l as (
  select source, epoch_us(entered_at) - epoch_us(contacted_at) as us from d
), h as (select source, us / 3600000000.0 as lag from l)
select source, case when lag < 24 then 'under_1d' when lag < 72 then '1d_to_3d' when lag < 168 then '3d_to_7d'
  else 'over_7d' end as band, count(*) as contacts, max(lag) as max_lag_hours
from h group by all
"""

_VOTER_LAGS_SQL = """
select t.channel, (epoch_us(c.entered_at) - epoch_us(c.contacted_at)) / 3600000000.0 as lag
from (select distinct contact_id, contacted_at, entered_at, contact_type_id from contact_log
      where contacted_at is not null) c
left join contact_type_codes t on t.contact_type_id = c.contact_type_id
"""

ENTRY_LAG_PERCENTILES_SQL = f"""
with l as ({_VOTER_LAGS_SQL}),
r as (select channel, lag, row_number() over (partition by channel order by lag) as pos,
      count(*) over (partition by channel) as n from l)
select channel, any_value(n) as contacts,
  max(lag) filter (where pos = ceil(0.5 * n)) as p50_hours,
  max(lag) filter (where pos = ceil(0.9 * n)) as p90_hours,
  max(lag) filter (where pos = ceil(0.99 * n)) as p99_hours
from r group by channel
"""

HOURLY_REACH_RATE_SQL = f"""
with a as (select channel, contact_id, cast(hour(contacted_at) as integer) as hour,
           bool_or(coalesce(result = 'Canvassed', false)) as reached from ({_ATTEMPTS_SQL}) group by all)
select channel, hour, count(*) as attempts, count(*) filter (where reached) as reached,
  (count(*) filter (where reached)) / count(*) as reach_rate
from a group by all
"""

CHANNEL_MIX_BY_STATE_SQL = """
with d as (
  select upper(trim(c.state)) as state, t.channel, c.contact_id
  from contact_log c left join contact_type_codes t on t.contact_type_id = c.contact_type_id
  where cast(c.contacted_at as date) >= date '2020-09-11'
), g as (select state, channel, count(distinct contact_id) as contacts from d group by all)
select state, channel, contacts, contacts / sum(contacts) over (partition by state) as share from g
"""

RESPONSE_DISTRIBUTION_SQL = """
select 'voter' as side, question_id, response_id, count(*) as answers,
  count(distinct (person_id, state)) as people, min(responded_at) as first_at, max(responded_at) as last_at
from survey_answers group by all
union all
select 'member', question_id, response_id, count(*), count(distinct person_id), min(responded_at), max(responded_at)
from member_survey_answers group by all
"""

CONTACT_CODE_COVERAGE_SQL = """
with rows as (
  select 'voter' as source, 'result_id' as code_column, result_id as code, contacted_at from contact_log
   where result_id is null or result_id not in (select result_id from contact_result_codes)
  union all
  select 'voter', 'contact_type_id', contact_type_id, contacted_at from contact_log
   where contact_type_id is null or contact_type_id not in (select contact_type_id from contact_type_codes)
  union all
  select 'member', 'result_id', result_id, contacted_at from member_contact_log
   where result_id is null or result_id not in (select result_id from contact_result_codes)
  union all
  select 'member', 'contact_type_id', contact_type_id, contacted_at from member_contact_log
   where contact_type_id is null or contact_type_id not in (select contact_type_id from contact_type_codes)
)
select source, code_column, code, count(*) as rows, min(contacted_at) as first_seen, max(contacted_at) as last_seen
from rows group by all
"""

DUPLICATE_CONTACT_ROWS_SQL = """
select 'voter' as source, contact_id, count(*) as copies,
  (select count(*) from (select distinct * from contact_log d where d.contact_id = c.contact_id)) as variants
from contact_log c group by contact_id having count(*) >= 2
union all
select 'member', contact_id, count(*),
  (select count(*) from (select distinct * from member_contact_log d where d.contact_id = c.contact_id))
from member_contact_log c group by contact_id having count(*) >= 2
"""

CUMULATIVE_REACH_BY_DAY_SQL = f"""
with pairs as (
  select distinct person_id, state from target_voters
  where person_id is not null and (state <> 'VA' or (state = 'VA' and segment <> 'Registered Low Turnout')
     or (state = 'VA' and segment = 'Registered Low Turnout' and district in (2, 5, 7)))
),
reach as (select person_id, state, min(cast(contacted_at as date)) as reach_day
          from ({_ATTEMPTS_SQL}) where result = 'Canvassed' group by all),
pr as (select p.person_id, p.state, r.reach_day from pairs p
       left join reach r on r.person_id = p.person_id and r.state = p.state),
states as (select state, count(*) as universe from pr group by state),
days as (select cast(unnest(generate_series(date '2020-09-11', (select max(reach_day) from pr), interval 1 day)) as date) as day),
grid as (select s.state, s.universe, d.day from states s, days d),
newly as (select state, reach_day as day, count(*) as n from pr where reach_day is not null group by all)
select g.state, g.day, coalesce(n.n, 0) as newly_reached,
  sum(coalesce(n.n, 0)) over (partition by g.state order by g.day) as reached_to_date, g.universe
from grid g left join newly n on n.state = g.state and n.day = g.day
"""

CHANNEL_FUNNEL_BY_DAY_SQL = f"""
with pairs as (
  select distinct person_id, state from target_voters
  where person_id is not null and (state <> 'VA' or (state = 'VA' and segment <> 'Registered Low Turnout')
     or (state = 'VA' and segment = 'Registered Low Turnout' and district in (2, 5, 7)))
),
a as (select x.*, cast(x.contacted_at as date) as day from ({_ATTEMPTS_SQL}) x
      join pairs p on p.person_id = x.person_id and p.state = x.state),
daily as (select state, day, channel, count(distinct person_id) as attempted,
            count(distinct person_id) filter (where result = 'Canvassed') as reached from a group by all),
firsts as (select person_id, state, day, channel,
             row_number() over (partition by person_id, state
                                order by contacted_at, case when channel = 'SMS Text' then 0 else 1 end) as k
           from a where result = 'Canvassed'),
newly as (select state, day, channel, count(*) as newly_reached from firsts where k = 1 group by all)
select d.state, d.day, d.channel, d.attempted, d.reached, coalesce(n.newly_reached, 0) as newly_reached
from daily d left join newly n on n.state = d.state and n.day = d.day and n.channel = d.channel
"""

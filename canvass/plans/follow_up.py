"""Jobs for the staff who act on the reports: whom to contact next, who still supports, which records to repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.config import DEFAULT_CONFIG, OutreachConfig
from canvass.functions.expressions import folded, on_or_after
from canvass.operators import audience, messages
from canvass.operators.lookup import with_labels
from canvass.plans import voter
from canvass.sources import OutreachTables
from canvass.sources.storage import job_folder, read_latest, stage, write_version

PAIR = ["person_id", "state"]
LIST_SCHEMA = "person_id bigint, state string, text_open boolean, attempts bigint, last_attempt_at timestamp_ntz"
QUARANTINE_SCHEMA = (
    "outcome string, contact_id bigint, person_id bigint, state string, contacted_at timestamp_ntz, contact_type_id int, result_id int, entered_at timestamp"
)
# Outcomes of contacts that staff can mend in the record itself.
REPAIRABLE = ("no_time", "unknown_type", "no_person", "no_state", "state_spelling")


def contact_standing(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    """Per (person_id, state) of the contact log: ``blocked``, ``opted_out``, ``attempts`` and ``last_attempt_at``.

    One scan of the log. Contacts are first reduced to one row each, so that
    repeated rows count once; both steps combine rows before they are shuffled.
    """
    log = with_labels(t.contact_log.where(F.col("person_id").isNotNull()), t.contact_result_codes, t.contact_type_codes)
    attempt = F.coalesce(F.col("channel").isin(cfg.text_channel, cfg.call_channel) & on_or_after("contacted_at", cfg.cutoff), F.lit(False))
    each = log.groupBy(*PAIR, "contact_id").agg(
        F.bool_or(F.coalesce(F.col("result").isin(*cfg.blocked_results), F.lit(False))).alias("blocked"),
        F.bool_or(F.coalesce(F.col("result") == F.lit(cfg.opted_out_result), F.lit(False))).alias("opted_out"),
        F.max(F.when(attempt, F.col("contacted_at"))).alias("at"),
    )
    return each.groupBy(*PAIR).agg(
        F.bool_or("blocked").alias("blocked"), F.bool_or("opted_out").alias("opted_out"), F.count("at").alias("attempts"), F.max("at").alias("last_attempt_at")
    )


def voters_to_contact(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    """Eligible targets neither reached nor identified whom the program may still contact.

    An exclusion without a state holds for the person in every state, and one
    with a state for that state however it is written. So exclusions are kept
    once by person and once by person and folded state, and each is an equi-join.
    """
    standing = stage(contact_standing(t, cfg), "contact_standing")
    excluded = standing.where("blocked or opted_out")
    flags = [F.bool_or("blocked").alias("blocked"), F.bool_or("opted_out").alias("opted_out")]
    anywhere = excluded.where(F.col("state").isNull()).groupBy("person_id").agg(*flags).alias("anywhere")
    in_state = excluded.where(F.col("state").isNotNull()).groupBy("person_id", folded("state").alias("folded")).agg(*flags).alias("here")

    stopped = t.sms_messages.where(messages.is_opt_out(cfg)).select("message_id")
    stopped = messages.resolve_identity(t.sms_message_fields.join(stopped, "message_id", "left_semi"), t.target_voters, cfg)
    stopped = stopped.select(*PAIR, F.lit(True).alias("stopped")).distinct()

    open_pairs = voter.flags_with_null_people(t, cfg).where(F.col("person_id").isNotNull() & ~F.col("canvassed") & ~F.col("has_id"))
    listed = open_pairs.select(*PAIR, folded("state").alias("folded")).distinct()
    attempts = standing.select(*PAIR, "attempts", "last_attempt_at")
    joined = (
        listed.join(anywhere, "person_id", "left").join(in_state, ["person_id", "folded"], "left").join(stopped, PAIR, "left").join(attempts, PAIR, "left")
    )

    def either(flag: str) -> F.Column:
        return F.coalesce(F.col(f"anywhere.{flag}"), F.lit(False)) | F.coalesce(F.col(f"here.{flag}"), F.lit(False))

    closed = either("opted_out") | F.coalesce("stopped", F.lit(False))
    return joined.where(~either("blocked")).select(*PAIR, (~closed).alias("text_open"), F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_attempt_at")


def next_contact_list(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """The voters still to contact, and whether each may be texted; replaces the stored list in full."""
    folder = job_folder(spark, "next_contact_list", data_dir)
    write_version(voters_to_contact(OutreachTables(spark, data_dir), cfg), folder)
    return read_latest(spark, folder, LIST_SCHEMA)


def current_supporters(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each identified voter's standing by their latest day of answers: 'supporter', 'changed' or 'conflicting'."""
    t = OutreachTables(spark, data_dir)
    answers = t.survey_answers.where((F.col("question_id") == F.lit(cfg.support_question_id)) & on_or_after("responded_at", cfg.cutoff)).select(
        *PAIR, F.to_date("responded_at").alias("day"), F.coalesce(F.col("response_id").isin(*cfg.support_response_ids), F.lit(False)).alias("supports")
    )
    pledges = voter.unified_rows(t, cfg).where((F.col("result") == F.lit(cfg.pledge_label)) & on_or_after("contacted_at", cfg.cutoff))
    answers = answers.unionByName(pledges.select(*PAIR, F.to_date("contacted_at").alias("day"), F.lit(True).alias("supports")))
    latest = answers.groupBy(*PAIR).agg(
        F.max(F.when(F.col("supports"), F.col("day"))).alias("last_supportive_day"), F.max("day").alias("latest_day"),
        F.max(F.when(~F.col("supports"), F.col("day"))).alias("last_other_day"),
    )
    status = (
        F.when(F.col("last_supportive_day") < F.col("latest_day"), "changed").when(F.col("last_other_day") == F.col("latest_day"), "conflicting").otherwise("supporter")
    )
    eligible = audience.eligible_voters(t.target_voters, cfg)
    identified = latest.where(F.col("last_supportive_day").isNotNull()).join(eligible, PAIR, "left_semi")
    return identified.select(*PAIR, "last_supportive_day", "latest_day", status.alias("status"))


def contact_outcomes(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    """Each distinct contact of the voter log with its ``channel`` and the first ``outcome`` that fits.

    Places of the log, (person_id, state), are looked up in the target list
    once each, so a person with very many contacts is matched once.
    """
    log = t.contact_log.dropDuplicates(["contact_id"])
    types = t.contact_type_codes.groupBy("contact_type_id").agg(F.min("channel").alias("channel"))

    targets = t.target_voters.where(F.col("person_id").isNotNull())
    listed = targets.groupBy(*PAIR).agg(F.bool_or(F.coalesce(audience.eligibility(cfg), F.lit(False))).alias("eligible"))
    spelled = targets.where(F.col("state").isNotNull()).select("person_id", folded("state").alias("folded"), F.lit(True).alias("spelled")).distinct()
    people = targets.select("person_id", F.lit(True).alias("known")).distinct()
    places = t.contact_log.where(F.col("person_id").isNotNull() & F.col("state").isNotNull()).select(*PAIR, folded("state").alias("folded")).distinct()
    places = places.join(people, "person_id", "left").join(spelled, ["person_id", "folded"], "left").join(listed, PAIR, "left")
    place = (
        F.when(F.col("known").isNull(), "not_listed").when(F.col("eligible"), "counted").when(F.col("eligible").isNotNull(), "not_eligible")
        .when(F.col("spelled"), "state_spelling").otherwise("other_state")
    )
    # Written first, so that the join has a shuffle of its own, in which Spark splits a person with very many contacts.
    places = stage(places.select(*PAIR, place.alias("place")), "contact_places")

    outcome = (
        F.when(F.col("contacted_at").isNull(), "no_time")
        .when(~on_or_after("contacted_at", cfg.cutoff), "before_cutoff")
        .when(F.col("channel").isNull(), "unknown_type")
        .when(~F.col("channel").isin(cfg.text_channel, cfg.call_channel), "other_channel")
        .when(F.col("person_id").isNull(), "no_person")
        .when(F.col("state").isNull(), "no_state")
        .otherwise(F.col("place"))
    )
    return log.join(types, "contact_type_id", "left").join(places, PAIR, "left").withColumn("outcome", outcome).drop("place")


def contact_reconciliation(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Contacts and people per outcome and channel; contacts that staff can mend go to a quarantine table."""
    contacts = stage(contact_outcomes(OutreachTables(spark, data_dir), cfg), "contact_outcomes")
    columns = [field.split()[0] for field in QUARANTINE_SCHEMA.split(", ")]
    write_version(contacts.where(F.col("outcome").isin(*REPAIRABLE)).select(*columns), quarantine_folder(spark, data_dir))
    per_person = contacts.groupBy("outcome", "channel", "person_id").agg(F.count(F.lit(1)).alias("contacts"))
    return per_person.groupBy("outcome", "channel").agg(F.sum("contacts").alias("contacts"), F.count("person_id").alias("people"))


def quarantine_folder(spark: SparkSession, data_dir: str) -> str:
    return job_folder(spark, "contact_quarantine", data_dir)


def quarantined_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The contacts that the last reconciliation set aside for repair, each with its outcome."""
    return read_latest(spark, quarantine_folder(spark, data_dir), QUARANTINE_SCHEMA)


# Result SQL (DuckDB dialect, input tables registered as views under their names).

_SAME_PERSON = r"""c.person_id = p.person_id
      and (c.state is null or lower(regexp_replace(c.state, '^\s+|\s+$', '', 'g')) = lower(regexp_replace(p.state, '^\s+|\s+$', '', 'g')))"""

NEXT_CONTACT_LIST_SQL = rf"""
with pairs as (
  select distinct person_id, state from ({voter.VOTER_FUNNEL_FLAGS_SQL}) where not canvassed and not has_id
), labelled as (
  select c.*, r.result from contact_log c join contact_result_codes r on r.result_id = c.result_id
), attempts as (
  select distinct contact_id, person_id, state, contacted_at
  from (select * from ({voter.VOTER_TEXT_CONTACTS_SQL}) union all select * from ({voter.VOTER_CALL_CONTACTS_SQL}))
), stopped as (
  select v.person_id, v.state from sms_messages m join sms_message_fields f on f.message_id = m.message_id and f.name = 'voterbase_id'
  join target_voters v on v.external_id = f.value
  where m.direction = 'inbound' and lower(regexp_replace(m.body, '^\s+|\s+$', '', 'g')) = 'stop'
)
select p.person_id, p.state,
  not exists (select 1 from labelled c where c.result = 'Opted Out' and {_SAME_PERSON})
    and not exists (select 1 from stopped s where s.person_id = p.person_id and s.state = p.state) as text_open,
  (select count(distinct contact_id) from attempts a where a.person_id = p.person_id and a.state = p.state) as attempts,
  (select max(contacted_at) from attempts a where a.person_id = p.person_id and a.state = p.state) as last_attempt_at
from pairs p
where not exists (select 1 from labelled c where c.result in ('Do Not Contact', 'Deceased') and {_SAME_PERSON})
"""

CURRENT_SUPPORTERS_SQL = f"""
with answers as (
  select person_id, state, cast(responded_at as date) as day, response_id in (1519015, 1519016) as supports
  from survey_answers where question_id = 369282 and cast(responded_at as date) >= date '2020-09-11'
  union all
  select person_id, state, cast(contacted_at as date), true from ({voter.UNIFIED_VOTER_TEXTS_SQL})
  where result = 'pledge' and cast(contacted_at as date) >= date '2020-09-11'
), latest as (select person_id, state, max(day) as latest_day from answers group by all)
select a.person_id, a.state, max(day) filter (where supports) as last_supportive_day, latest_day,
  case when bool_and(supports) filter (where day = latest_day) then 'supporter'
       when bool_or(supports) filter (where day = latest_day) then 'conflicting' else 'changed' end as status
from answers a join latest l on l.person_id = a.person_id and l.state = a.state
where exists (select 1 from ({voter.ELIGIBLE_VOTER_AUDIENCE_SQL}) e where e.person_id = a.person_id and e.state = a.state)
group by a.person_id, a.state, latest_day having bool_or(supports)
"""

CONTACT_RECONCILIATION_SQL = rf"""
with c as (select distinct contact_id, person_id, state, contacted_at, contact_type_id from contact_log),
v as (select *, lower(regexp_replace(state, '^\s+|\s+$', '', 'g')) as folded from target_voters),
judged as (
  select c.*, t.channel, case
    when c.contacted_at is null then 'no_time'
    when cast(c.contacted_at as date) < date '2020-09-11' then 'before_cutoff'
    when t.channel is null then 'unknown_type'
    when t.channel not in ('SMS Text', 'Phone') then 'other_channel'
    when c.person_id is null then 'no_person'
    when c.state is null then 'no_state'
    when not exists (select 1 from v where v.person_id = c.person_id) then 'not_listed'
    when not exists (select 1 from v where v.person_id = c.person_id and v.state = c.state)
     and exists (select 1 from v where v.person_id = c.person_id and v.folded = lower(regexp_replace(c.state, '^\s+|\s+$', '', 'g'))) then 'state_spelling'
    when not exists (select 1 from v where v.person_id = c.person_id and v.state = c.state) then 'other_state'
    when not exists (select 1 from ({voter.ELIGIBLE_VOTER_AUDIENCE_SQL}) e where e.person_id = c.person_id and e.state = c.state) then 'not_eligible'
    else 'counted' end as outcome
  from c left join contact_type_codes t on t.contact_type_id = c.contact_type_id
)
select outcome, channel, count(distinct contact_id) as contacts, count(distinct person_id) as people from judged group by all
"""

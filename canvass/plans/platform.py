"""Texting-platform jobs: field pivot, identity resolution, answer labels, campaign and source summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.config import DEFAULT_CONFIG, OutreachConfig
from canvass.functions.expressions import equals_ignoring_case, first_token
from canvass.operators import components, messages
from canvass.operators.joins import null_safe_join
from canvass.plans import voter as voter_jobs
from canvass.sources import OutreachTables
from canvass.sources.storage import stage

# Log of the buckets in each distinct-count sketch: a standard error of about 0.3%, so that
# among many campaigns none strays 2% from its true count, for some 64 KB per campaign.
SKETCH_LOG_BUCKETS = 17


def about_distinct(column) -> Column:
    """Number of distinct values, estimated from a mergeable sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, SKETCH_LOG_BUCKETS))


def message_field_pivot(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each message with its voterbase_id, contact_id and campaign fields as columns."""
    t = OutreachTables(spark, data_dir)
    names = [cfg.voterbase_field, cfg.contact_field, cfg.campaign_field]
    return messages.pivot_fields(t.sms_messages, t.sms_message_fields, names).select("message_id", *names)


def resolve_message_identity(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each message's voterbase id resolved to every voter record it names."""
    t = OutreachTables(spark, data_dir)
    return messages.resolve_identity(t.sms_message_fields, t.target_voters, cfg)


def classify_platform_answers(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each platform survey answer labelled pledge, 'Canvassed' or NULL."""
    surveys = OutreachTables(spark, data_dir).sms_survey_responses
    return messages.classify_answers(surveys, cfg).select(
        "platform_contact_id", "first_name", "question", "response", "updated_at", "label", "answered_on"
    )


def message_survey_matches(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each message paired with its contact's platform answers (contact id and first name match)."""
    t = OutreachTables(spark, data_dir)
    answer_cols = ["platform_contact_id", "question", "response", "updated_at"]
    matched = messages.message_answers(
        t.sms_messages, t.sms_message_fields, t.sms_survey_responses.distinct(), cfg.contact_field
    ).select("message_id", *answer_cols).distinct()
    return t.sms_messages.select("message_id").join(matched, "message_id", "left")


def unresolved_platform_messages(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Qualifying platform messages that resolve to no voter record, with the reason."""
    t = OutreachTables(spark, data_dir)
    qualifying = messages.organisation_messages(t.sms_messages, cfg).select("message_id", "sent_at", "import_source")
    ids = messages.field_values(t.sms_message_fields, cfg.voterbase_field, "external_id")
    resolved = ids.join(messages.voter_crosswalk(t.target_voters).select("external_id"), "external_id", "left_semi")
    has_id = ids.select("message_id").distinct().withColumn("has_id", F.lit(True))
    out = qualifying.join(resolved.select("message_id").distinct(), "message_id", "left_anti").join(has_id, "message_id", "left")
    reason = F.when(F.col("has_id"), F.lit("unmatched")).otherwise(F.lit("no_voterbase_id"))
    return out.select("message_id", "sent_at", "import_source", reason.alias("reason"))


def import_source_orgs(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Organisation tokens of message import sources, and whether the reports count each."""
    msgs = OutreachTables(spark, data_dir).sms_messages.withColumn("token", first_token("import_source"))
    out = msgs.groupBy("token").agg(
        F.count(F.lit(1)).alias("messages"), F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent")
    )
    return out.withColumn("counted", F.coalesce(equals_ignoring_case(F.col("token"), cfg.organisation), F.lit(False)))


def _campaign_messages(t: OutreachTables, cfg: OutreachConfig) -> DataFrame:
    """``(message_id, campaign, direction, first_name)``; a message without a campaign gets NULL."""
    camps = messages.field_values(t.sms_message_fields, cfg.campaign_field, "campaign")
    return t.sms_messages.select("message_id", "direction", "first_name").join(camps, "message_id", "left")


def platform_campaign_summary(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per campaign: messages, inbound messages, contacts, resolved messages and pledged contacts."""
    t = OutreachTables(spark, data_dir)
    cm = _campaign_messages(t, cfg)
    vb = messages.field_values(t.sms_message_fields, cfg.voterbase_field, "external_id")
    resolved_ids = vb.join(messages.voter_crosswalk(t.target_voters).select("external_id"), "external_id", "left_semi")
    resolved_ids = resolved_ids.select("message_id").distinct().withColumn("resolved", F.lit(True))
    per_message = cm.join(resolved_ids, "message_id", "left").groupBy("campaign", "message_id").agg(
        F.bool_or(F.col("direction") == "inbound").alias("inbound"), F.bool_or("resolved").alias("resolved")
    )
    msg_counts = per_message.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.coalesce("inbound", F.lit(False))).alias("inbound"),
        F.count_if(F.coalesce("resolved", F.lit(False))).alias("resolved_messages"),
    )
    cids = messages.field_values(t.sms_message_fields, cfg.contact_field, "platform_contact_id")
    pledges = (
        messages.classify_answers(t.sms_survey_responses, cfg)
        .where(F.col("label") == F.lit(cfg.pledge_label))
        .select("platform_contact_id", "first_name")
        .distinct()
        .withColumn("pledged", F.lit(True))
    )
    contact_rows = cm.join(cids, "message_id").join(pledges, ["platform_contact_id", "first_name"], "left")
    per_contact = contact_rows.groupBy("campaign", "platform_contact_id").agg(F.bool_or("pledged").alias("pledged"))
    contact_counts = per_contact.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("contacts"), F.count_if(F.coalesce("pledged", F.lit(False))).alias("pledged_contacts")
    )
    out = null_safe_join(msg_counts, contact_counts, ["campaign"], "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "campaign",
        "messages",
        "inbound",
        F.coalesce("contacts", zero).alias("contacts"),
        "resolved_messages",
        F.coalesce("pledged_contacts", zero).alias("pledged_contacts"),
    )


def reply_rate_by_source(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per import source: contacts messaged, contacts who replied, contacts who opted out."""
    t = OutreachTables(spark, data_dir)
    msgs = t.sms_messages
    is_stop = F.lower(F.regexp_replace(F.col("body"), r"^\s+|\s+$", "")) == F.lit("stop")
    cids = messages.field_values(t.sms_message_fields, cfg.contact_field, "platform_contact_id")
    rows = msgs.join(cids, "message_id").select(
        "import_source",
        "platform_contact_id",
        (F.col("direction") == "outbound").alias("out"),
        (F.col("direction") == "inbound").alias("inb"),
        ((F.col("direction") == "inbound") & F.coalesce(is_stop, F.lit(False))).alias("stop"),
    )
    per_contact = rows.groupBy("import_source", "platform_contact_id").agg(
        F.bool_or("out").alias("out"), F.bool_or("inb").alias("inb"), F.bool_or("stop").alias("stop")
    )
    counts = per_contact.groupBy("import_source").agg(
        F.count_if(F.col("out")).alias("messaged"),
        F.count_if(F.col("inb")).alias("replied"),
        F.count_if(F.col("stop")).alias("opted_out"),
    )
    sources = msgs.select("import_source").distinct()
    out = null_safe_join(sources, counts, ["import_source"], "left")
    zero = F.lit(0).cast("bigint")
    out = out.select(
        "import_source",
        F.coalesce("messaged", zero).alias("messaged"),
        F.coalesce("replied", zero).alias("replied"),
        F.coalesce("opted_out", zero).alias("opted_out"),
    )
    return out.withColumn(
        "reply_rate", F.when(F.col("messaged") > 0, F.col("replied") / F.col("messaged")).cast("double")
    )


def pledge_rate_by_state(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Share of resolved platform answerers who pledged, per voter state."""
    rows = voter_jobs.platform_rows(OutreachTables(spark, data_dir), cfg).where(F.col("result").isNotNull())
    per_person = rows.groupBy("state", "person_id").agg(F.bool_or(F.col("result") == F.lit(cfg.pledge_label)).alias("p"))
    out = per_person.groupBy("state").agg(
        F.count_if(F.col("person_id").isNotNull()).alias("answered"),
        F.count_if(F.col("person_id").isNotNull() & F.col("p")).alias("pledged"),
    )
    return out.where(F.col("answered") > 0).withColumn("pledge_rate", F.col("pledged") / F.col("answered"))


def approx_campaign_reach(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Approximate distinct platform contacts and resolved voter records per campaign (HyperLogLog sketches)."""
    t = OutreachTables(spark, data_dir)
    cm = _campaign_messages(t, cfg).select("message_id", "campaign")
    cids = messages.field_values(t.sms_message_fields, cfg.contact_field, "platform_contact_id")
    contacts = cm.join(cids, "message_id").groupBy("campaign").agg(
        about_distinct("platform_contact_id").alias("contacts")
    )
    vb = messages.field_values(t.sms_message_fields, cfg.voterbase_field, "external_id")
    voters = (
        cm.join(vb, "message_id")
        .join(messages.voter_crosswalk(t.target_voters), "external_id")
        .groupBy("campaign")
        .agg(about_distinct(F.xxhash64("person_id", "state")).alias("voters"))
    )
    campaigns = cm.select("campaign").distinct()
    out = null_safe_join(null_safe_join(campaigns, contacts, ["campaign"], "left"), voters, ["campaign"], "left")
    return out.select(
        "campaign",
        F.coalesce("contacts", F.lit(0)).cast("double").alias("contacts"),
        F.coalesce("voters", F.lit(0)).cast("double").alias("voters"),
    )


def identity_clusters(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Connected identity clusters over voter records, national ids and platform contacts.

    The values of one message are linked as a star around the message's
    smallest value, never as all pairs, which keeps a message with many
    values linear in its size.
    """
    t = OutreachTables(spark, data_dir)
    tv = t.target_voters
    v_node = F.concat(F.lit("v:"), F.col("person_id").cast("string"), F.lit(":"), F.col("state"))
    x_node = F.concat(F.lit("x:"), F.col("external_id"))
    fields = t.sms_message_fields.where(
        F.col("value").isNotNull() & F.col("name").isin(cfg.voterbase_field, cfg.contact_field)
    )
    f_node = F.when(F.col("name") == F.lit(cfg.voterbase_field), F.concat(F.lit("x:"), F.col("value"))).otherwise(
        F.concat(F.lit("p:"), F.col("value"))
    )
    msg_nodes = fields.select("message_id", f_node.alias("node")).distinct()
    hub = msg_nodes.groupBy("message_id").agg(F.min("node").alias("hub"))
    msg_edges = msg_nodes.join(hub, "message_id").select(F.col("node").alias("u"), F.col("hub").alias("v"))
    voter_edges = tv.where(F.col("person_id").isNotNull() & F.col("state").isNotNull()).select(
        v_node.alias("u"), x_node.alias("v")
    )
    nodes = (
        tv.where(F.col("person_id").isNotNull() & F.col("state").isNotNull())
        .select(v_node.alias("node"))
        .unionByName(tv.where(F.col("external_id").isNotNull()).select(x_node.alias("node")))
        .unionByName(msg_nodes.select("node"))
        .distinct()
    )
    labelled = stage(components.connected_components(nodes, voter_edges.unionByName(msg_edges)), "clusters")
    # Written first, so that the join has a shuffle of its own, in which a very large cluster is split.
    sizes = stage(labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("size")), "clusters")
    return labelled.join(sizes, "cluster").select(
        "node", F.substring("node", 1, 1).alias("kind"), "cluster", F.col("size").cast("bigint")
    )



def text_reply_latency(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per campaign: contacts messaged, contacts who replied, and the exact median and 90th
    percentile of hours from a contact's first outbound message to their first later reply.

    A contact is a 'contact_id' field value; messages without a campaign form the
    NULL campaign. Replies at or before the first outbound message do not count.
    The first outbound time is a per-(campaign, contact) minimum, joined back to
    the inbound rows, and the percentiles use the bucketed exact selection, so a
    campaign holding most messages is never collected in one task.
    """
    from canvass.operators.activity import nearest_rank_percentiles

    t = OutreachTables(spark, data_dir)
    cm = _campaign_messages(t, cfg).join(t.sms_messages.select("message_id", "sent_at"), "message_id")
    cids = messages.field_values(t.sms_message_fields, cfg.contact_field, "platform_contact_id")
    rows = cm.join(cids, "message_id").select("campaign", "platform_contact_id", "direction", "sent_at")
    key = ["campaign", "platform_contact_id"]
    first_out = rows.where(F.col("direction") == "outbound").groupBy(*key).agg(F.min("sent_at").alias("first_out"))
    replies = (
        null_safe_join(rows.where(F.col("direction") == "inbound"), first_out, key)
        .where(F.col("sent_at") > F.col("first_out"))
        .groupBy(*key)
        .agg(F.min("sent_at").alias("first_reply"), F.first("first_out").alias("first_out"))
    )
    hours = F.timestamp_diff("SECOND", F.col("first_out"), F.col("first_reply")).cast("double") / 3600.0
    latency = replies.select("campaign", hours.alias("hours"))
    pcts = nearest_rank_percentiles(latency, "campaign", "hours", {"p50_hours": 0.5, "p90_hours": 0.9})
    messaged = first_out.groupBy("campaign").agg(F.count(F.lit(1)).alias("messaged"))
    out = null_safe_join(messaged, pcts, ["campaign"], "left")
    return out.select(
        "campaign",
        "messaged",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("replied"),
        "p50_hours",
        "p90_hours",
    )

# Result SQL (DuckDB dialect, input tables registered as views under their
# names) for the platform jobs.

MESSAGE_FIELD_PIVOT_SQL = """
with v as (select distinct message_id, value from sms_message_fields where name = 'voterbase_id' and value is not null),
c as (select distinct message_id, value from sms_message_fields where name = 'contact_id' and value is not null),
k as (select distinct message_id, value from sms_message_fields where name = 'campaign' and value is not null)
select m.message_id, v.value as voterbase_id, c.value as contact_id, k.value as campaign
from sms_messages m
left join v on v.message_id = m.message_id
left join c on c.message_id = m.message_id
left join k on k.message_id = m.message_id
"""

RESOLVE_MESSAGE_IDENTITY_SQL = """
with ids as (select distinct message_id, value from sms_message_fields where name = 'voterbase_id' and value is not null),
x as (select distinct external_id, person_id, state from target_voters)
select ids.message_id, ids.value as external_id, x.person_id, x.state
from ids left join x on x.external_id = ids.value
"""

CLASSIFY_PLATFORM_ANSWERS_SQL = """
select platform_contact_id, first_name, question, response, updated_at,
  case when response = 'Yes' and question = 'Will you pledge to vote for our endorsed ticket this November?' then 'pledge'
       when response is not null
        and not (response = 'Yes' and question = 'Will you pledge to vote for our endorsed ticket this November?')
       then 'Canvassed' end as label,
  cast(updated_at as date) as answered_on
from sms_survey_responses
"""

MESSAGE_SURVEY_MATCHES_SQL = """
with s as (select distinct * from sms_survey_responses),
matched as (
  select distinct m.message_id, s.platform_contact_id, s.question, s.response, s.updated_at
  from sms_messages m
  join sms_message_fields f on f.message_id = m.message_id and f.name = 'contact_id'
  join s on s.platform_contact_id = f.value and s.first_name = m.first_name
)
select m.message_id, x.platform_contact_id, x.question, x.response, x.updated_at
from sms_messages m left join matched x on x.message_id = m.message_id
"""

UNRESOLVED_PLATFORM_MESSAGES_SQL = """
with q as (
  select message_id, sent_at, import_source from sms_messages
  where cast(sent_at as date) >= date '2020-09-11' and lower(split_part(import_source, '/', 1)) = 'ridgeline'
), ids as (select message_id, value from sms_message_fields where name = 'voterbase_id' and value is not null)
select q.message_id, q.sent_at, q.import_source,
  case when exists (select 1 from ids where ids.message_id = q.message_id) then 'unmatched' else 'no_voterbase_id' end as reason
from q
where not exists (select 1 from ids join target_voters v on v.external_id = ids.value where ids.message_id = q.message_id)
"""

IMPORT_SOURCE_ORGS_SQL = """
select split_part(import_source, '/', 1) as token, count(*) as messages, min(sent_at) as first_sent,
  max(sent_at) as last_sent, coalesce(lower(split_part(import_source, '/', 1)) = 'ridgeline', false) as counted
from sms_messages group by 1
"""

PLATFORM_CAMPAIGN_SUMMARY_SQL = """
with camp as (select distinct message_id, value as campaign from sms_message_fields where name = 'campaign' and value is not null),
cm as (select m.message_id, m.direction, m.first_name, c.campaign from sms_messages m left join camp c on c.message_id = m.message_id),
cid as (select distinct message_id, value from sms_message_fields where name = 'contact_id' and value is not null),
resolved as (select distinct f.message_id from sms_message_fields f join target_voters v on v.external_id = f.value
             where f.name = 'voterbase_id'),
pledges as (select distinct platform_contact_id, first_name from sms_survey_responses
            where response = 'Yes' and question = 'Will you pledge to vote for our endorsed ticket this November?')
select cm.campaign, count(distinct cm.message_id) as messages,
  count(distinct cm.message_id) filter (where cm.direction = 'inbound') as inbound,
  count(distinct cid.value) as contacts,
  count(distinct cm.message_id) filter (where cm.message_id in (select message_id from resolved)) as resolved_messages,
  count(distinct cid.value) filter (where exists (select 1 from pledges p where p.platform_contact_id = cid.value
                                                    and p.first_name = cm.first_name)) as pledged_contacts
from cm left join cid on cid.message_id = cm.message_id
group by cm.campaign
"""

REPLY_RATE_BY_SOURCE_SQL = """
with cid as (select distinct message_id, value from sms_message_fields where name = 'contact_id' and value is not null),
r as (select m.import_source, m.direction, lower(regexp_replace(m.body, '^\\s+|\\s+$', '', 'g')) = 'stop' as is_stop, c.value
      from sms_messages m left join cid c on c.message_id = m.message_id),
g as (
  select import_source,
    count(distinct value) filter (where direction = 'outbound') as messaged,
    count(distinct value) filter (where direction = 'inbound') as replied,
    count(distinct value) filter (where direction = 'inbound' and is_stop) as opted_out
  from r group by import_source
)
select import_source, messaged, replied, opted_out,
  case when messaged > 0 then replied / messaged end as reply_rate from g
"""

PLEDGE_RATE_BY_STATE_SQL = f"""
with p as (select * from ({voter_jobs.PLATFORM_TEXTS_SQL}) where result is not null)
select state, count(distinct person_id) as answered, count(distinct person_id) filter (where result = 'pledge') as pledged,
  (count(distinct person_id) filter (where result = 'pledge')) / count(distinct person_id) as pledge_rate
from p group by state having count(distinct person_id) > 0
"""

TEXT_REPLY_LATENCY_SQL = """
with camp as (select distinct message_id, value as campaign from sms_message_fields where name = 'campaign' and value is not null),
cid as (select distinct message_id, value from sms_message_fields where name = 'contact_id' and value is not null),
r as (select c.campaign, cid.value as contact, m.direction, m.sent_at
      from sms_messages m left join camp c on c.message_id = m.message_id join cid on cid.message_id = m.message_id),
o as (select campaign, contact, min(sent_at) as first_out from r where direction = 'outbound' group by all),
i as (select o.campaign, o.contact, min(r.sent_at) as first_reply, any_value(o.first_out) as first_out
      from o join r on r.campaign is not distinct from o.campaign and r.contact = o.contact
      where r.direction = 'inbound' and r.sent_at > o.first_out group by all),
l as (select campaign, (epoch(first_reply) - epoch(first_out)) / 3600.0 as hours,
        row_number() over (partition by campaign order by hours) as pos, count(*) over (partition by campaign) as n from i),
p as (select campaign, any_value(n) as replied, max(hours) filter (where pos = ceil(0.5 * n)) as p50_hours,
        max(hours) filter (where pos = ceil(0.9 * n)) as p90_hours from l group by campaign),
msg as (select campaign, count(*) as messaged from o group by campaign)
select msg.campaign, msg.messaged, coalesce(p.replied, 0) as replied, p.p50_hours, p.p90_hours
from msg left join p on p.campaign is not distinct from msg.campaign
"""

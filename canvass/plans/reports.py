"""The published progress tables and the refresh that rebuilds them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.config import DEFAULT_AS_OF, DEFAULT_CONFIG, OutreachConfig, utc_wall_clock
from canvass.functions.expressions import local_wall_clock
from canvass.operators import audience, funnel
from canvass.plans import member as member_jobs
from canvass.plans import voter as voter_jobs
from canvass.sources import OutreachTables
from canvass.sources.publish import publish_table
from canvass.sources.storage import job_folder, stage

VOTER_TABLE = "voter_progress"
MEMBER_TABLE = "member_progress"
COVERAGE_TABLE = "contact_code_coverage"
# Reader groups recorded on both published tables.
READER_GROUPS = ("state_managers", "headquarters")
MEMBER_BY_DAY_SCHEMA = (
    "state string, segment string, universe bigint, attempted bigint, canvassed bigint, texted bigint, "
    "t_canvassed bigint, called bigint, c_canvassed bigint, ids bigint, t_ids bigint, c_ids bigint, snapshot_day date"
)


def _is_total(cfg: OutreachConfig):
    return F.col("state") == F.lit(cfg.total_label)


def voter_report_rows(t: OutreachTables, cfg: OutreachConfig, as_of: datetime) -> DataFrame:
    """State rows then all-state rows per segment, stamped with the local update time.

    Both kinds of rows aggregate the same per-target flags, one row per
    eligible target. The flags are staged once in the shared storage folder,
    so the history joins behind them run once instead of once per kind of
    row, and a lost executor does not send either branch back to the raw
    history.
    """
    flags = stage(voter_jobs.flags_with_null_people(t, cfg), "voter_flags")
    cols = ["state", "segment", "lookup", *funnel.REPORT_COUNTS]
    rows = funnel.voter_state_rows(flags).select(*cols).unionByName(funnel.voter_segment_rows(flags, cfg).select(*cols))
    return rows.withColumn("update_time", local_wall_clock(utc_wall_clock(as_of), cfg.report_zone))


def voter_report_order(cfg: OutreachConfig):
    return [_is_total(cfg).asc(), F.col("state").asc(), F.col("segment").asc_nulls_last()]


def member_report_rows(
    t: OutreachTables, cfg: OutreachConfig, as_of: datetime, flags: DataFrame | None = None, by: list[str] | None = None
) -> DataFrame:
    """State rows and one all-state row (the sum of the state rows) per ``by`` group.

    The total row is an aggregate of the state rows, so an empty audience
    gives no rows at all rather than a lone total of zeros.
    """
    by = by or []
    flags = member_jobs.flags_for(t, cfg, as_of) if flags is None else flags
    # State rows are few (one per state, per day); staged once, they feed both the
    # rows themselves and the total without re-running the flag joins.
    states = stage(
        funnel.count_flags(flags, [*by, "state"], F.lit(True)).withColumn("segment", F.lit(cfg.member_segment)),
        "member_state_rows",
    )
    # Grouped (never global) aggregation: no state rows means no total row.
    totals = states.groupBy(*by, "segment").agg(*[F.sum(c).cast("bigint").alias(c) for c in funnel.REPORT_COUNTS])
    totals = totals.withColumn("state", F.lit(cfg.total_label))
    cols = [*by, "state", "segment", *funnel.REPORT_COUNTS]
    return states.select(*cols).unionByName(totals.select(*cols))


def member_report_order(cfg: OutreachConfig):
    return [_is_total(cfg).asc(), F.col("state").asc()]


def voter_progress_report(
    spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild and publish the voter progress table; return the published rows in order."""
    rows = voter_report_rows(OutreachTables(spark, data_dir), cfg, as_of)
    path = publish_table(rows, VOTER_TABLE, voter_report_order(cfg), READER_GROUPS)
    return spark.read.parquet(path).orderBy(*voter_report_order(cfg))


def member_progress_report(
    spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rebuild and publish the member progress table; return the published rows in order."""
    t = OutreachTables(spark, data_dir)
    rows = member_report_rows(t, cfg, as_of).withColumn(
        "update_time", local_wall_clock(utc_wall_clock(as_of), cfg.report_zone)
    )
    path = publish_table(rows, MEMBER_TABLE, member_report_order(cfg), READER_GROUPS)
    return spark.read.parquet(path).orderBy(*member_report_order(cfg))


def progress_refresh(
    spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Scheduled refresh: check the code lists, publish both progress tables, report what was written.

    First the rows of the contact logs whose result or contact-type code is
    missing or unknown are published as table ``contact_code_coverage``, so
    unknown codes are flagged before the counts that silently skip them.
    Each table is swapped in only after its rows are committed, so rerunning
    after a stop at any point leaves every table as one clean run would.
    """
    from canvass.plans.activity import contact_code_coverage

    coverage = contact_code_coverage(spark, data_dir)
    publish_table(coverage, COVERAGE_TABLE, [F.col("source"), F.col("code_column"), F.col("code")], READER_GROUPS)
    stamp = local_wall_clock(utc_wall_clock(as_of), cfg.report_zone)
    jobs = (("voter_progress", voter_progress_report), ("member_progress", member_progress_report))
    # The two tables share no intermediate, so they are built and published by
    # concurrent Spark jobs (submitted from two threads of this driver).
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [(name, pool.submit(job, spark, data_dir, cfg, as_of)) for name, job in jobs]
        published = [(name, future.result()) for name, future in futures]
    written = [df.agg(F.count(F.lit(1)).alias("rows")).withColumn("report", F.lit(name)) for name, df in published]
    out = written[0].unionByName(written[1])
    return out.select("report", F.col("rows").cast("bigint"), stamp.alias("update_time"))


def member_progress_by_day(spark: SparkSession, data_dir: str, cfg: OutreachConfig = DEFAULT_CONFIG) -> DataFrame:
    """The member progress rows for every export day, each computed as of 17:00 UTC that day.

    Flags depend only on (person, state), so they are built once and joined
    to the audience of every day together; the days never run one by one.
    The result is stored partitioned by ``snapshot_day`` with dynamic
    partition overwrite, so recomputing a day replaces only that day.
    """
    t = OutreachTables(spark, data_dir)
    audience_by_day = audience.member_audience_by_day(t.member_daily_targets, t.member_contact_log, cfg)
    flags = funnel.attach_flags(audience_by_day, member_jobs.pair_flags(t, cfg))
    rows = member_report_rows(t, cfg, None, flags=flags, by=["snapshot_day"])
    folder = job_folder(spark, "member_progress_by_day", data_dir)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_day").parquet(folder)
    # A day that no longer has targets keeps its partition, but is no longer reported.
    days = rows.select("snapshot_day").distinct()
    stored = spark.read.schema(MEMBER_BY_DAY_SCHEMA).parquet(folder).join(days, "snapshot_day", "left_semi")
    return stored.select("snapshot_day", "state", "segment", *funnel.REPORT_COUNTS)


# Result SQL (DuckDB dialect, input tables registered as views under their
# names) for the published tables.

VOTER_PROGRESS_REPORT_SQL = f"""
select *, timestamp '2020-11-03 09:00:00' as update_time from ({voter_jobs.VOTER_FUNNEL_BY_STATE_SEGMENT_SQL})
union all
select *, timestamp '2020-11-03 09:00:00' from ({voter_jobs.VOTER_SEGMENT_TOTALS_SQL})
"""

MEMBER_PROGRESS_REPORT_SQL = member_jobs.MEMBER_PROGRESS_REPORT_SQL

PROGRESS_REFRESH_SQL = f"""
select 'voter_progress' as report, count(*) as rows, timestamp '2020-11-03 09:00:00' as update_time
from ({VOTER_PROGRESS_REPORT_SQL})
union all
select 'member_progress', count(*), timestamp '2020-11-03 09:00:00' from ({MEMBER_PROGRESS_REPORT_SQL})
"""

MEMBER_PROGRESS_BY_DAY_SQL = f"""
with texts as ({member_jobs.MEMBER_TEXT_CONTACTS_SQL}),
calls as ({member_jobs.MEMBER_CALL_CONTACTS_SQL}),
credits as ({member_jobs.MEMBER_ID_ATTRIBUTION_SQL}),
aud as (
  select distinct t.snapshot_date as snapshot_day, c.person_id, c.audience_state as state
  from member_daily_targets t join ({member_jobs.COMMITTEE_STATES_SQL}) c on c.person_id = t.person_id
  where t.subgroup = 'Tier 5: GOTV' and c.audience_state is not null
),
raw as (
  select a.snapshot_day, a.person_id, a.state,
    exists (select 1 from texts x where x.person_id = a.person_id and x.state = a.state) as texted,
    exists (select 1 from texts x where x.person_id = a.person_id and x.state = a.state and x.result = 'Canvassed') as t_canvassed,
    exists (select 1 from calls x where x.person_id = a.person_id and x.state = a.state) as called,
    exists (select 1 from calls x where x.person_id = a.person_id and x.state = a.state and x.result = 'Canvassed') as c_canvassed,
    exists (select 1 from credits i where i.person_id = a.person_id and i.state = a.state and i.t_id) as t_id,
    exists (select 1 from credits i where i.person_id = a.person_id and i.state = a.state and i.c_id) as c_id
  from aud a
),
s as (
  select snapshot_day, state, 'EA' as segment, count(*) as universe,
    count(*) filter (where texted or called) as attempted,
    count(*) filter (where t_canvassed or c_canvassed) as canvassed,
    count(*) filter (where texted) as texted, count(*) filter (where t_canvassed) as t_canvassed,
    count(*) filter (where called) as called, count(*) filter (where c_canvassed) as c_canvassed,
    count(*) filter (where t_id or c_id) as ids, count(*) filter (where t_id) as t_ids,
    count(*) filter (where c_id) as c_ids
  from raw group by snapshot_day, state
)
select * from s
union all
select snapshot_day, 'All States', 'EA', sum(universe)::bigint, sum(attempted)::bigint, sum(canvassed)::bigint,
  sum(texted)::bigint, sum(t_canvassed)::bigint, sum(called)::bigint, sum(c_canvassed)::bigint,
  sum(ids)::bigint, sum(t_ids)::bigint, sum(c_ids)::bigint
from s group by snapshot_day
"""

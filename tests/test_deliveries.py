"""Jobs that run again after more data has arrived, and rules worked out by hand.

All rows that a test does not take from the data folder are made up for it.
"""

import os
import shutil
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from canvass.config import DEFAULT_CONFIG
from canvass.operators import attribution
from canvass.operators.components import connected_components
from canvass.plans import activity, incremental, member, platform, reports, voter
from canvass.schemas import SCHEMAS
from canvass.sources.storage import committed_versions, job_folder, partition_folders, read_latest, storage_root
from canvass.streaming import id_credits
from tests.oracle import assert_same_rows

OUTREACH = ["target_voters", "contact_log", "contact_result_codes", "contact_type_codes", "survey_answers",
            "sms_messages", "sms_message_fields", "sms_survey_responses"]


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def deliver(spark, source, target, name, where="true", mode="append"):
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{source}/{name}.parquet").where(where)
    df.coalesce(1).write.mode(mode).parquet(f"{target}/{name}.parquet")


def test_second_delivery_of_the_same_days_is_merged(spark, small, tmp_path):
    d = str(tmp_path)
    deliver(spark, small, d, "contact_log", "contact_id % 2 = 0")
    assert incremental.contact_log_merge(spark, d).where("contact_id % 2 = 1").count() == 0
    deliver(spark, small, d, "contact_log", "contact_id % 2 = 1")
    assert_same_rows(incremental.contact_log_merge(spark, d), small, incremental.CONTACT_LOG_MERGE_SQL)


def test_merge_writes_only_the_days_that_a_delivery_touches(spark, tmp_path):
    """Made-up contacts: a late one joins an old day, one comes again, one has no date."""
    d, noon = str(tmp_path), datetime(2024, 10, 1, 12)
    entered = datetime(2024, 10, 9, tzinfo=timezone.utc)

    def arrive(*contacts):
        made = [(i, i, "CA", at, 1, 1, entered) for i, at in contacts]
        spark.createDataFrame(made, SCHEMAS["contact_log"]).coalesce(1).write.mode("append").parquet(f"{d}/contact_log.parquet")
        merged = incremental.contact_log_merge(spark, d)
        return sorted(r["contact_id"] for r in merged.collect())

    def days_written():
        folder = f"{job_folder(spark, 'contact_log_merge', d)}/table"
        return [sorted(partition_folders(spark, path, "day")) for path in committed_versions(spark, folder).values()]

    second = noon.replace(day=2)
    assert arrive((1, noon), (2, second), (2, second), (3, None)) == [1, 2, 3]
    assert arrive((4, noon), (1, noon)) == [1, 2, 3, 4]
    assert arrive((3, None), (5, None), (6, noon.replace(day=3))) == [1, 2, 3, 4, 5, 6]
    assert days_written() == [["2024-10-01", "2024-10-02", "unknown"], ["2024-10-01"], ["2024-10-03", "unknown"]]


def test_flags_follow_late_contacts_new_targets_and_late_platform_answers(spark, small, tmp_path):
    d = str(tmp_path)
    for name in OUTREACH:
        part = {
            "contact_log": "contact_id % 3 > 0", "survey_answers": "response_id % 2 = 0", "target_voters": "person_id % 4 > 0",
            "sms_survey_responses": "hash(platform_contact_id) % 2 = 0",
        }.get(name, "true")
        deliver(spark, small, d, name, part)
    assert rows(incremental.voter_flags_upsert(spark, d)) == rows(voter.voter_funnel_flags(spark, d).where("person_id is not null"))
    for name, part in [
        ("contact_log", "contact_id % 3 = 0"), ("target_voters", "person_id % 4 = 0 or person_id is null"),
        ("sms_survey_responses", "coalesce(hash(platform_contact_id) % 2, 1) <> 0"), ("survey_answers", "response_id % 2 <> 0"),
    ]:
        deliver(spark, small, d, name, part)
        fresh = voter.voter_funnel_flags(spark, d).where("person_id is not null")
        assert rows(incremental.voter_flags_upsert(spark, d)) == rows(fresh), name


def test_flag_table_is_stored_by_segment_and_only_written_when_something_changed(spark, small, tmp_path):
    d = str(tmp_path)
    for name in OUTREACH:
        deliver(spark, small, d, name)
    first = incremental.voter_flags_upsert(spark, d)
    folder = f"{job_folder(spark, 'voter_flags_upsert', d)}/flags"
    assert rows(read_latest(spark, folder, incremental.FLAGS_SCHEMA)) == rows(voter.voter_funnel_flags(spark, d)) == rows(first)
    incremental.voter_flags_upsert(spark, d)
    assert len(committed_versions(spark, folder)) == 1


def test_platform_fields_that_arrive_after_contacts_and_answers(spark, small, tmp_path):
    """Credits that only a late platform text makes possible are found without new contacts or answers."""
    d = str(tmp_path)
    for name in OUTREACH:
        deliver(spark, small, d, name, "false" if name == "sms_message_fields" else "true")
    before = rows(id_credits.streaming_id_credits(spark, d))
    deliver(spark, small, d, "sms_message_fields")
    expected = rows(voter.voter_id_attribution(spark, d))
    assert rows(id_credits.streaming_id_credits(spark, d)) == expected != before
    assert rows(id_credits.streaming_id_credits(spark, d)) == expected


def test_export_day_that_loses_only_its_gotv_targets(spark, small, tmp_path):
    d = str(tmp_path)
    for name in ("member_contact_log", "member_survey_answers", "contact_result_codes", "contact_type_codes", "member_daily_targets"):
        deliver(spark, small, d, name)
    last = reports.member_progress_by_day(spark, d).agg(F.max("snapshot_day")).first()[0]
    shutil.rmtree(f"{d}/member_daily_targets.parquet")
    deliver(spark, small, d, "member_daily_targets", f"snapshot_date <> date '{last}' or subgroup <> 'Tier 5: GOTV'")
    after = reports.member_progress_by_day(spark, d)
    assert after.count() > 0 and after.where(F.col("snapshot_day") == last).count() == 0


def test_withdrawn_export_day_is_no_longer_reported(spark, small, tmp_path):
    d = str(tmp_path)
    for name in ("member_contact_log", "member_survey_answers", "contact_result_codes", "contact_type_codes", "member_daily_targets"):
        deliver(spark, small, d, name)
    last = reports.member_progress_by_day(spark, d).agg(F.max("snapshot_day")).first()[0]
    shutil.rmtree(f"{d}/member_daily_targets.parquet")
    deliver(spark, small, d, "member_daily_targets", f"snapshot_date <> date '{last}'")
    after = reports.member_progress_by_day(spark, d)
    assert after.count() > 0 and after.where(F.col("snapshot_day") == last).count() == 0


def test_state_followed_by_a_tab_is_the_same_state(spark, small, tmp_path):
    entered, at = datetime(2020, 10, 1, tzinfo=timezone.utc), datetime(2020, 10, 1, 9)
    log = [(i, i, s, at, 1, 1, entered) for i, s in enumerate(["PA", "pa\t", "\nPA "])]
    spark.createDataFrame(log, SCHEMAS["contact_log"]).write.parquet(f"{tmp_path}/contact_log.parquet")
    deliver(spark, small, str(tmp_path), "contact_type_codes")
    assert [(r["state"], r["contacts"]) for r in activity.channel_mix_by_state(spark, str(tmp_path)).collect()] == [("PA", 3)]


def test_distinct_estimates_stay_within_two_percent(spark):
    values = spark.range(300 * 30_000).select((F.col("id") % 300).alias("campaign"), F.col("id").cast("string").alias("contact"))
    estimates = values.groupBy("campaign").agg(platform.about_distinct("contact").alias("n"))
    assert estimates.where(F.abs(F.col("n") / 30_000 - 1) > 0.02).count() == 0


def test_member_credit_rules_worked_by_hand(spark):
    t1, t2 = datetime(2020, 10, 1, 9), datetime(2020, 10, 2, 9)
    contacts = [
        # Person 1 was texted at the answer's instant and called in two states: credit in both, not in the text's own.
        (1, "PA", t1, True, None), (1, "WI", t2, False, None), (1, "NV", t2, False, None),
        # Person 2 was never called: credit in the state of the matching text.
        (2, "PA", t1, True, None), (2, "WI", t2, True, None),
        # Person 3 was called at the answer's instant, with a text at another time: call credit.
        (3, "PA", t1, False, None), (3, "WI", t2, True, None),
        # Person 4's only text is at the same instant as the matching call: text credit, no call credit.
        (4, "PA", t1, False, None), (4, "PA", t1, True, None),
        # Person 5 has no text at all: no credit.
        (5, "PA", t1, False, None),
    ]
    contacts = spark.createDataFrame(contacts, "person_id long, state string, contacted_at timestamp_ntz, is_text boolean, result string")
    answers = spark.createDataFrame([(p, t1) for p in range(1, 6)], "person_id long, responded_at timestamp_ntz")
    got = attribution.member_pair_summary(contacts, answers, DEFAULT_CONFIG).where("t_id or c_id")
    assert rows(got.select("person_id", "state", "t_id", "c_id")) == [
        (1, "NV", True, False), (1, "WI", True, False), (2, "PA", True, False), (3, "PA", False, True), (4, "PA", True, False),
    ]


@pytest.mark.parametrize("shape", ["chain", "hub"])
def test_clusters_of_any_shape(spark, shape):
    n = 2000
    links = [(i, i + 1) for i in range(n)] if shape == "chain" else [(7, i) for i in range(n + 1) if i != 7]
    nodes = spark.range(n + 2).withColumnRenamed("id", "node")
    edges = spark.createDataFrame([*links, (None, 3), (4, 4)], "u long, v long")
    found = {r["node"]: r["cluster"] for r in connected_components(nodes, edges).collect()}
    assert found == {**{i: 0 for i in range(n + 1)}, n + 1: n + 1}


def test_rounds_leave_one_folder_behind(spark):
    folder = storage_root(spark).removeprefix("file:") + "/canvass/staging/components"
    before = len(os.listdir(folder)) if os.path.isdir(folder) else 0
    edges = spark.createDataFrame([(i, i + 1) for i in range(200)], "u long, v long")
    connected_components(spark.range(201).withColumnRenamed("id", "node"), edges).count()
    assert len(os.listdir(folder)) == before + 1


def test_committee_reach_worked_by_hand(spark, small, tmp_path):
    entered = datetime(2020, 11, 1, tzinfo=timezone.utc)
    log = [
        (1, 1, 56354, datetime(2020, 10, 1, 9), 1, 1), (2, 1, 56354, datetime(2020, 10, 2, 9), 1, None),
        (3, 2, 56354, datetime(2020, 8, 1, 9), 1, 1), (4, 1, 62660, datetime(2020, 10, 3, 9), 1, None), (5, 3, 85292, datetime(2020, 10, 3, 9), 1, 1),
    ]
    spark.createDataFrame([(*r, entered) for r in log], SCHEMAS["member_contact_log"]).write.parquet(f"{tmp_path}/member_contact_log.parquet")
    targets = [(p, "Tier 5: GOTV", date(2020, 11, 3)) for p in (1, 2, 3)]
    spark.createDataFrame(targets, SCHEMAS["member_daily_targets"]).write.parquet(f"{tmp_path}/member_daily_targets.parquet")
    spark.createDataFrame([(1, "Canvassed")], SCHEMAS["contact_result_codes"]).write.parquet(f"{tmp_path}/contact_result_codes.parquet")
    spark.createDataFrame([(1, "SMS Text")], SCHEMAS["contact_type_codes"]).write.parquet(f"{tmp_path}/contact_type_codes.parquet")
    got = {r["state"]: tuple(r)[2:] for r in member.committee_member_reach(spark, str(tmp_path)).collect()}
    assert len(got) == 11 and got["PA"] == (2, 1, 1, 1.0) and got["WI"] == (1, 1, 0, 0.0) and got["NV"] == (0, 0, 0, None)

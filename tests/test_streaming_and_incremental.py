"""Streaming and incremental jobs end equal to their batch definitions, also when the
input arrives as several files in shuffled order and when a run is repeated."""

import os
import random
import tempfile
from datetime import datetime

import pytest

from canvass.config import DEFAULT_CONFIG
from canvass.plans import incremental, voter
from canvass.schemas import SCHEMAS
from canvass.streaming import contact_counts, id_credits, platform_texts
from canvass.streaming.common import ROWS_PER_TASK, partitions_for
from tests.oracle import assert_same_rows


def _split_copy(spark, src_dir, names, parts=4):
    """Copy of ``src_dir`` where each table in ``names`` is a folder of ``parts`` files
    written in random order (the other tables are copied whole)."""
    out = tempfile.mkdtemp(prefix="canvass-split-")
    for name in SCHEMAS:
        df = spark.read.schema(SCHEMAS[name]).parquet(f"{src_dir}/{name}.parquet")
        if name in names:
            order = list(range(parts))
            random.Random(7).shuffle(order)
            for i in order:
                part = df.where(f"pmod(hash(*), {parts}) = {i}").coalesce(1)
                part.write.mode("append").parquet(f"{out}/{name}.parquet")
        else:
            df.write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.fixture(scope="module")
def split_dir(spark, data_root):
    return _split_copy(spark, f"{data_root}/sf0.01", {"contact_log", "survey_answers", "sms_messages"})


def test_contact_counts_stream_equals_batch(spark, split_dir):
    streamed = contact_counts.streaming_contact_counts(spark, split_dir, max_files_per_trigger=1)
    assert_same_rows(streamed, split_dir, contact_counts.STREAMING_CONTACT_COUNTS_SQL.replace("contact_log c", "read_parquet('" + split_dir + "/contact_log.parquet/*.parquet') c"))
    again = contact_counts.streaming_contact_counts(spark, split_dir, max_files_per_trigger=1)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, streamed.collect()), key=repr)


def test_contact_totals_are_merged_by_many_tasks(spark, tmp_path, monkeypatch, capsys):
    spark.createDataFrame([(i, i % 7, "OH", datetime(2020, 10, 1), 1, 1, datetime(2020, 10, 2)) for i in range(20)], SCHEMAS["contact_log"]).write.parquet(f"{tmp_path}/contact_log.parquet")
    spark.createDataFrame([(1, "Canvassed")], SCHEMAS["contact_result_codes"]).write.parquet(f"{tmp_path}/contact_result_codes.parquet")
    spark.createDataFrame([(1, "Text")], SCHEMAS["contact_type_codes"]).write.parquet(f"{tmp_path}/contact_type_codes.parquet")
    write = contact_counts.write_version
    monkeypatch.setattr(contact_counts, "write_version", lambda df, folder: (df.explain(), write(df, folder))[1])
    totals = contact_counts.streaming_contact_counts(spark, str(tmp_path))
    assert [tuple(r) for r in totals.collect()] == [("OH", "Text", 20, 7, 7)]
    plan = capsys.readouterr().out
    assert "Exchange" in plan and "Coalesce" not in plan


def test_platform_text_stream_equals_batch(spark, split_dir, sf):
    streamed = platform_texts.streaming_platform_texts(spark, split_dir, max_files_per_trigger=1)
    assert_same_rows(streamed, sf, voter.PLATFORM_TEXTS_SQL)
    again = platform_texts.streaming_platform_texts(spark, split_dir, max_files_per_trigger=1)
    assert again.count() == streamed.count()


def test_id_credit_stream_equals_batch(spark, split_dir, sf):
    streamed = id_credits.streaming_id_credits(spark, split_dir, max_files_per_trigger=1)
    assert_same_rows(streamed, sf, voter.VOTER_ID_ATTRIBUTION_SQL)


def test_id_credits_read_evidence_once(spark, tmp_path, capsys):
    at = datetime(2020, 10, 1)
    rows = [("text", 1, "OH", at, "Canvassed"), ("response", 1, "OH", at, None), ("answer", 1, "OH", at, None), ("answer", 2, "OH", at, None)]
    spark.createDataFrame(rows, id_credits.EVENT_SCHEMA).write.parquet(f"{tmp_path}/evidence")
    platform = spark.createDataFrame([(2, "pledge", datetime(2020, 9, 1), "OH"), (3, "pledge", datetime(2020, 9, 1), "OH")], id_credits.PLATFORM_SCHEMA)
    credits = id_credits.credits_from_evidence(spark.read.parquet(f"{tmp_path}/evidence"), platform, DEFAULT_CONFIG)
    credits.explain()
    assert capsys.readouterr().out.count("FileScan parquet") == 1
    assert sorted(map(tuple, credits.collect())) == [(1, "OH", True, False), (2, "OH", True, False)]


def test_more_rows_get_more_partitions(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with partitions_for(spark, 40 * ROWS_PER_TASK + 1):
        assert spark.conf.get(key) == "41"
    with partitions_for(spark, 1):
        assert spark.conf.get(key) == before
    assert spark.conf.get(key) == before


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contact_merge_keeps_one_row_per_contact(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    first = incremental.contact_log_merge(spark, d)
    assert_same_rows(first, d, incremental.CONTACT_LOG_MERGE_SQL)
    assert_same_rows(incremental.contact_log_merge(spark, d), d, incremental.CONTACT_LOG_MERGE_SQL)


def test_flag_upsert_equals_full_rebuild(spark, sf):
    assert_same_rows(incremental.voter_flags_upsert(spark, sf), sf, voter.VOTER_FUNNEL_FLAGS_SQL)
    assert_same_rows(incremental.voter_flags_upsert(spark, sf), sf, voter.VOTER_FUNNEL_FLAGS_SQL)


def test_upsert_replaces_by_key(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k bigint, v string")
    incoming = spark.createDataFrame([(2, "B"), (3, "c"), (None, "N")], "k bigint, v string")
    out = sorted(map(tuple, incremental.upsert_by_key(target, incoming, ["k"]).collect()), key=repr)
    assert out == sorted([(1, "a"), (2, "B"), (3, "c"), (None, "N")], key=repr)
    assert os.path.sep

"""Daily restatement against a report computed for single days, and opt-outs in any order of arrival."""

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from canvass.config import DEFAULT_CONFIG
from canvass.plans import restatement, voter
from canvass.schemas import SCHEMAS
from canvass.sources import OutreachTables
from canvass.streaming import opt_outs
from tests.oracle import assert_same_rows


def report_of(spark, data, day, entered_before, tmp):
    """Counts by the funnel flags over the tables as they were on one day."""
    dated = {"contact_log": "contacted_at", "survey_answers": "responded_at", "sms_messages": "sent_at", "sms_survey_responses": "updated_at"}
    tables = OutreachTables(spark, data)
    for name, column in dated.items():
        rows = getattr(tables, name).where(F.col(column) < F.lit(str(day)).cast("timestamp_ntz"))
        if entered_before and name in ("contact_log", "survey_answers"):
            rows = rows.where(F.col("entered_at") < F.lit(entered_before))
        tables._cache[name] = rows
    flags = voter.flags_with_null_people(tables, DEFAULT_CONFIG).where("person_id is not null")
    pairs = flags.select("person_id", "state", "attempted", "canvassed", "has_id").distinct()
    counts = pairs.groupBy("state").agg(*[F.count_if(c) for c in ("attempted", "canvassed", "has_id")])
    return {r[0]: tuple(r)[1:] for r in counts.collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restatement_equals_single_reports(spark, data_root, tmp_path, folder):
    data = f"{data_root}/{folder}"
    rows = restatement.voter_progress_restatement(spark, data).collect()
    got = {(r["refresh_day"], r["state"]): r for r in rows}
    states = {s for _, s in got}
    assert len(rows) == len(got) == 54 * len(states)
    for day in (date(2020, 9, 12), date(2020, 9, 30), date(2020, 10, 24), date(2020, 11, 4)):
        final = report_of(spark, data, day, None, tmp_path)
        known = report_of(spark, data, day, datetime(day.year, day.month, day.day, 17, tzinfo=timezone.utc), tmp_path)
        for state in states:
            r = got[day, state]
            assert (r["attempted_final"], r["canvassed_final"], r["ids_final"]) == final.get(state, (0, 0, 0)), (day, state)
            assert (r["attempted_known"], r["canvassed_known"], r["ids_known"]) == known.get(state, (0, 0, 0)), (day, state)


def test_figures_never_fall_and_known_is_at_most_final(spark, sf):
    rows = sorted(restatement.voter_progress_restatement(spark, sf).collect(), key=lambda r: (r["state"], r["refresh_day"]))
    assert all(r[f"{m}_known"] <= r[f"{m}_final"] for r in rows for m in restatement.MEASURES)
    assert all(a[c] <= b[c] for a, b in zip(rows, rows[1:]) if a["state"] == b["state"] for c in restatement.COUNTS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_breaches_match_result_sql(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    assert_same_rows(opt_outs.streaming_opt_out_breaches(spark, data), data, opt_outs.STREAMING_OPT_OUT_BREACHES_SQL)


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival_gives_the_same_breaches(spark, tmp_path, seed):
    """Made-up messages of a few contacts, delivered in random order, with a restart and a second copy of a file."""
    draw, start = random.Random(seed), datetime(2020, 10, 1)
    rows = []
    for i in range(120):
        stop = draw.random() < 0.15
        rows.append((i, start + timedelta(hours=draw.randrange(60)), "own/x", "Al", "inbound" if stop else "outbound", draw.choice(["Stop", " STOP\n"]) if stop else "stop"))
    fields = [(i, "contact_id", f"c{c}") for i in range(120) for c in {i % 5, draw.randrange(8)}]
    spark.createDataFrame([*fields, *fields[:9], (1, "contact_id", None)], SCHEMAS["sms_message_fields"]).write.parquet(f"{tmp_path}/sms_message_fields.parquet")
    draw.shuffle(rows)
    expected = set()
    for contact in {c for _, _, c in fields}:
        own = [r for r in rows if (r[0], "contact_id", contact) in fields]
        first = min((r[1] for r in own if r[4] == "inbound"), default=None)
        expected |= {(contact, r[0], first, r[1], r[2]) for r in own if r[4] == "outbound" and first and r[1] > first}
    assert expected
    for part in (rows[:40], rows[40:80], rows[80:], rows[:40]):
        spark.createDataFrame(part, SCHEMAS["sms_messages"]).repartition(2).write.mode("append").parquet(f"{tmp_path}/sms_messages.parquet")
        got = [tuple(r) for r in opt_outs.streaming_opt_out_breaches(spark, str(tmp_path), max_files_per_trigger=1).collect()]
        assert len(got) == len(set(got))
    assert set(got) == expected

"""Follow-up jobs against their result SQL, and their rules worked out by hand on made-up rows."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from canvass.plans import follow_up
from canvass.schemas import SCHEMAS
from tests.oracle import assert_same_rows

ENTERED = datetime(2020, 11, 1, tzinfo=timezone.utc)
CODES = {
    "contact_result_codes": [(1, "Canvassed"), (2, "Not Home"), (3, "Do Not Contact"), (4, "Opted Out"), (5, "Deceased")],
    "contact_type_codes": [(1, "SMS Text"), (2, "Phone"), (3, "Walk")],
}


@pytest.mark.parametrize("job", ["next_contact_list", "current_supporters", "contact_reconciliation"])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_root, folder, job):
    data = f"{data_root}/{folder}"
    assert_same_rows(getattr(follow_up, job)(spark, data), data, getattr(follow_up, f"{job.upper()}_SQL"))


def write(spark, folder, **tables):
    for name in SCHEMAS:
        spark.createDataFrame(tables.get(name, CODES.get(name, [])), SCHEMAS[name]).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def at(day, hour=9):
    return datetime(2020, 10, day, hour)


def test_who_may_still_be_contacted(spark, tmp_path):
    targets = [(p, "PA", "A", 1, f"VB{p}") for p in range(1, 11)] + [(4, "WI", "A", 1, "VB4w"), (10, "PA", "B", 1, "VB10")]
    log = [
        (1, 1, "PA", at(1), 1, 1, ENTERED),  # reached
        (2, 2, None, datetime(2019, 1, 1), 3, 3, ENTERED),  # blocked without a state, long ago and at the door
        (3, 3, " pa\t", at(1), 1, 5, ENTERED),  # blocked in the same state, written otherwise
        (4, 4, "WI", at(1), 1, 3, ENTERED),  # blocked in the other state only
        (5, 5, "pa", at(1), 1, 4, ENTERED),  # opted out of texts
        (6, 6, "PA", at(1), 1, 2, ENTERED), (6, 6, "PA", at(1), 1, 2, ENTERED), (7, 6, "PA", at(5), 2, None, ENTERED), (8, 6, "pa", at(9), 1, 2, ENTERED), (9, 6, "PA", at(9), 3, 2, ENTERED),
        (10, None, "PA", at(1), 1, 3, ENTERED),  # nobody's
    ]
    messages = [(1, at(2), "other/x", "Al", "inbound", " STOP\n"), (2, at(2), "other/x", "Al", "outbound", "stop"), (3, at(2), None, None, "inbound", "stop it")]
    fields = [(1, "voterbase_id", "VB7"), (2, "voterbase_id", "VB8"), (3, "voterbase_id", "VB9")]
    write(spark, tmp_path, target_voters=targets, contact_log=log, sms_messages=messages, sms_message_fields=fields)
    got = {(r[0], r[1]): tuple(r)[2:] for r in follow_up.next_contact_list(spark, str(tmp_path)).collect()}
    nothing = (True, 0, None)
    assert got == {
        (4, "PA"): nothing, (5, "PA"): (False, 0, None), (6, "PA"): (True, 2, at(5)), (7, "PA"): (False, 0, None),
        (8, "PA"): nothing, (9, "PA"): nothing, (10, "PA"): nothing,
    }
    # Once reached, a voter leaves the stored list.
    write(spark, tmp_path, target_voters=targets, contact_log=[*log, (20, 10, "PA", at(9), 2, 1, ENTERED)], sms_messages=messages, sms_message_fields=fields)
    assert (10, "PA") not in {(r[0], r[1]) for r in follow_up.next_contact_list(spark, str(tmp_path)).collect()}


def test_standing_by_the_latest_day(spark, tmp_path):
    yes, no = 1519015, 1519017
    answers = [
        (1, yes, at(1)), (2, yes, at(1)), (2, no, at(2)), (3, no, at(1)), (3, yes, at(2, 9)), (3, no, at(2, 8)),
        (4, no, at(1)), (4, yes, at(2)), (5, no, at(2)), (6, yes, datetime(2020, 9, 1)), (7, yes, at(1)), (8, yes, at(1)), (8, no, None),
    ]
    rows = [(p, "PA", 369282, r, day, ENTERED) for p, r, day in answers] + [(1, "PA", 7, no, at(9), ENTERED)]
    write(spark, tmp_path, target_voters=[(p, "PA", "A", 1, f"VB{p}") for p in (1, 1, 2, 3, 4, 5, 6, 8)], survey_answers=rows)
    got = {r["person_id"]: tuple(r)[2:] for r in follow_up.current_supporters(spark, str(tmp_path)).collect()}
    first, second = date(2020, 10, 1), date(2020, 10, 2)
    assert got == {
        1: (first, first, "supporter"), 2: (first, second, "changed"), 3: (second, second, "conflicting"), 4: (second, second, "supporter"), 8: (first, first, "supporter"),
    }


def test_outcomes_add_up_and_repairable_contacts_are_set_aside(spark, sf):
    got = follow_up.contact_reconciliation(spark, sf)
    distinct = spark.read.parquet(f"{sf}/contact_log.parquet").select("contact_id").distinct().count()
    assert got.agg(F.sum("contacts")).first()[0] == distinct
    aside = follow_up.quarantined_contacts(spark, sf).groupBy("outcome").count()
    expected = got.where(F.col("outcome").isin(*follow_up.REPAIRABLE)).groupBy("outcome").agg(F.sum("contacts"))
    assert {tuple(r) for r in aside.collect()} == {tuple(r) for r in expected.collect()}

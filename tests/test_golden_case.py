"""A hand-worked example of both reports over a tiny made-up data set.

Every row below is invented for the test. The example exercises the rules
that change the numbers: a later failed contact does not undo an earlier
reach, an ID needs a text, text and call credit are judged per matching row,
same-day answers at another instant do not match, a platform message counts
as a text of its own, platform answers are dated by their day, voter totals
count ids across states, member credit lands in the calling state, the
member audience needs a state committee's contact, and the snapshot day uses
a fixed UTC-8 offset.
"""

from datetime import date, datetime, timezone

import pytest

from canvass.config import OutreachConfig
from canvass.plans import reports
from canvass.schemas import SCHEMAS

T0 = datetime(2020, 9, 1, 10)
T1 = datetime(2020, 9, 15, 10)
T1B = datetime(2020, 9, 15, 11)
T2 = datetime(2020, 9, 20, 15)
ENTERED = datetime(2020, 10, 1, tzinfo=timezone.utc)

CFG = OutreachConfig(
    cutoff=date(2020, 9, 11),
    support_question_id=1,
    support_response_ids=(1, 2),
    pledge_question="pledge",
    pledge_label="pledged",
    organisation="acme",
    carve_out_state="VA",
    carve_out_segment="Low",
    carve_out_districts=(2, 5, 7),
    committee_states={1: "PA", 2: "WI"},
    distributed_committee=3,
    target_subgroup="gotv",
)
AS_OF = datetime(2020, 10, 15, 7, 30, tzinfo=timezone.utc)

TABLES = {
    "contact_result_codes": [(1, "Canvassed"), (2, "Not Home")],
    "contact_type_codes": [(1, "SMS Text"), (2, "Phone"), (3, "Walk")],
    "target_voters": [
        (1, "PA", "New", 1, "x1"), (2, "PA", "New", 1, "x2"), (3, "PA", "New", 1, "x3"),
        (4, "PA", "New", 1, "x4"), (5, "PA", "New", 1, "x5"), (6, "PA", "New", 1, "x6"),
        (1, "WI", "New", 1, "x7"), (2, "WI", "New", 1, "x8"), (3, "WI", "New", 1, "x9"),
        (7, "VA", "Low", 2, "x10"), (8, "VA", "Low", 3, "x11"), (9, "VA", None, 2, "x12"),
        (10, None, "New", 1, "x13"), (11, "PA", None, 1, "x14"),
    ],
    "contact_log": [
        (c, p, s, t, ty, r, ENTERED)
        for c, p, s, t, ty, r in [
            (1, 1, "PA", T1, 1, 1), (2, 1, "PA", T2, 1, 2), (3, 2, "PA", T2, 2, 1), (4, 3, "PA", T1, 1, 2),
            (5, 3, "PA", T2, 1, 2), (6, 3, "PA", T2, 2, 1), (7, 6, "PA", T0, 1, 1), (8, 6, "PA", T1, 3, 1),
            (9, 1, "WI", T1, 1, 9), (10, 2, "WI", T1, 2, 2), (11, 3, "WI", T1, 1, 2), (12, 7, "VA", T2, 2, 2),
            (13, 8, "VA", T1, 1, 1), (14, 4, "PA", T2, 2, 2),
        ]
    ],
    "survey_answers": [
        (p, s, q, r, t, ENTERED)
        for p, s, q, r, t in [
            (1, "PA", 1, 1, T1), (2, "PA", 1, 1, T2), (3, "PA", 1, 2, T2), (4, "PA", 1, 1, T2),
            (1, "WI", 1, 1, T1B), (3, "WI", 1, 3, T1), (7, "VA", 1, 1, T2),
        ]
    ],
    "sms_messages": [
        (1, T1, "ACME/a", "Ana", "outbound", "hi"), (2, T1, "acme", "Bo", "outbound", "hi"),
        (3, T1, "acme/b", "Cy", "outbound", "hi"), (4, T1, "acme/b", "Di", "outbound", "hi"),
        (5, T1, "acme2/a", "Ed", "outbound", "hi"),
    ],
    "sms_message_fields": [
        (1, "voterbase_id", "x4"), (1, "contact_id", "c4"), (2, "voterbase_id", "x5"), (2, "contact_id", "c5"),
        (3, "voterbase_id", "x10"), (3, "contact_id", "c7"), (4, "voterbase_id", "x14"), (4, "contact_id", "c11"),
        (5, "voterbase_id", "x6"),
    ],
    "sms_survey_responses": [
        ("c4", "Ana", "pledge", "Yes", T1), ("c5", "Rob", "pledge", "Yes", T1),
        ("c7", "Cy", "pledge", "No", T2), ("c11", "Di", "pledge", "Yes", T0),
    ],
    "member_daily_targets": [
        (21, "gotv", date(2020, 10, 14)), (22, "gotv", date(2020, 10, 14)), (23, "gotv", date(2020, 10, 14)),
        (24, "gotv", date(2020, 10, 14)), (25, "gotv", date(2020, 10, 14)), (26, "gotv", date(2020, 10, 15)),
        (27, "other", date(2020, 10, 14)), (28, "gotv", date(2020, 10, 14)),
    ],
    "member_contact_log": [
        (c, p, k, t, ty, r, ENTERED)
        for c, p, k, t, ty, r in [
            (1, 21, 1, T1, 1, 1), (2, 22, 1, T1, 1, 2), (3, 22, 2, T2, 2, 2), (4, 23, 1, T0, 3, 1),
            (5, 24, 3, T1, 1, 1), (6, 26, 1, T1, 1, 1), (7, 27, 1, T1, 1, 1), (8, 28, 2, T1, 1, 2),
            (9, 28, 2, T2, 2, 1),
        ]
    ],
    "member_survey_answers": [(21, 1, 1, T1, ENTERED), (22, 1, 1, T1, ENTERED), (28, 1, 2, T2, ENTERED)],
}

VOTER_EXPECTED = [
    ("PA", "New", "PANew", 6, 5, 4, 4, 2, 3, 2, 3, 3, 2),
    ("PA", None, None, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0),
    ("VA", "Low", "VALow", 1, 1, 1, 1, 1, 1, 0, 1, 0, 1),
    ("WI", "New", "WINew", 3, 3, 0, 2, 0, 1, 0, 0, 0, 0),
    ("All States", "Low", "All StatesLow", 1, 1, 1, 1, 1, 1, 0, 1, 0, 1),
    ("All States", "New", "All StatesNew", 6, 8, 4, 4, 2, 3, 2, 3, 3, 2),
    ("All States", None, None, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0),
]

MEMBER_EXPECTED = [
    ("PA", "EA", 3, 2, 1, 2, 1, 0, 0, 1, 1, 0),
    ("WI", "EA", 2, 2, 1, 1, 0, 2, 1, 2, 1, 1),
    ("All States", "EA", 5, 4, 2, 3, 1, 2, 1, 3, 2, 1),
]


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    for name, rows in TABLES.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_voter_report(spark, golden_dir):
    rows = reports.voter_progress_report(spark, golden_dir, CFG, AS_OF).collect()
    assert [tuple(r)[:-1] for r in rows] == VOTER_EXPECTED
    assert {r["update_time"] for r in rows} == {datetime(2020, 10, 15, 0, 30)}


def test_member_report(spark, golden_dir):
    rows = reports.member_progress_report(spark, golden_dir, CFG, AS_OF).collect()
    assert [tuple(r)[:-1] for r in rows] == MEMBER_EXPECTED
    assert {r["update_time"] for r in rows} == {datetime(2020, 10, 15, 0, 30)}


def test_missing_export_day_gives_empty_member_report(spark, golden_dir):
    later = datetime(2020, 10, 20, 17, 0, tzinfo=timezone.utc)
    assert reports.member_progress_report(spark, golden_dir, CFG, later).count() == 0

"""Randomised small inputs (all rows made up): ID credits and funnel flags equal their result SQL.

Rows draw people, states, instants, codes and answers from tiny pools, so
NULLs, repeats, same-instant texts/calls/answers, pledges of any date and
platform messages that do or do not resolve all collide often.
"""

import tempfile
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from canvass.plans import voter
from canvass.schemas import SCHEMAS
from tests.oracle import assert_same_rows

TIMES = [None, datetime(2020, 9, 1, 10), datetime(2020, 9, 15, 0), datetime(2020, 9, 15, 10), datetime(2020, 9, 20, 15)]
ENTERED = datetime(2020, 10, 1, tzinfo=timezone.utc)
PLEDGE_Q = "Will you pledge to vote for our endorsed ticket this November?"

people = st.sampled_from([None, 1, 2, 3])
states = st.sampled_from([None, "PA", "WI"])
times = st.sampled_from(TIMES)

contact_rows = st.lists(
    st.tuples(st.integers(1, 40), people, states, times, st.sampled_from([None, 5, 1, 7, 2]), st.sampled_from([None, 1, 2, 9])),
    max_size=14,
)
answer_rows = st.lists(
    st.tuples(people.filter(lambda p: p is not None), st.sampled_from(["PA", "WI"]), st.sampled_from([369282, 5]),
              st.sampled_from([1519015, 1519016, 7]), times),
    max_size=8,
)
message_rows = st.lists(
    st.tuples(st.integers(1, 6), times.filter(lambda t: t is not None), st.sampled_from(["ridgeline/a", "Other/b", "RIDGELINE"]),
              st.sampled_from(["Ana", "Bo", None])),
    max_size=5, unique_by=lambda r: r[0],
)
field_rows = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(["voterbase_id", "contact_id"]), st.sampled_from(["x1", "x2", "x3", "c1", "c2"])),
    max_size=10,
)
survey_rows = st.lists(
    st.tuples(st.sampled_from(["c1", "c2"]), st.sampled_from(["Ana", "Bo"]), st.sampled_from([PLEDGE_Q, "other", None]),
              st.sampled_from(["Yes", "No", None]), times.filter(lambda t: t is not None)),
    max_size=5,
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(contact_rows, answer_rows, message_rows, field_rows, survey_rows)
def test_random_credits_and_flags(spark, contacts, answers, messages, fields, surveys):
    tables = {
        "target_voters": [(1, "PA", "New", 1, "x1"), (2, "PA", None, 2, "x2"), (2, "WI", "New", 3, "x2"), (3, "WI", "Old", 1, "x3")],
        "contact_log": [(c, p, s, t, ty, r, ENTERED) for c, p, s, t, ty, r in contacts],
        "contact_result_codes": [(1, "Canvassed"), (2, "Not Home")],
        "contact_type_codes": [(5, "SMS Text"), (1, "Phone"), (7, "Phone"), (2, "Walk")],
        "survey_answers": [(p, s, q, r, t, ENTERED) for p, s, q, r, t in answers],
        "sms_messages": [(m, t, src, name, "outbound", "hi") for m, t, src, name in messages],
        "sms_message_fields": fields,
        "sms_survey_responses": surveys,
        "member_daily_targets": [],
        "member_contact_log": [],
        "member_survey_answers": [],
    }
    folder = tempfile.mkdtemp(prefix="canvass-random-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    assert_same_rows(voter.voter_id_attribution(spark, folder), folder, voter.VOTER_ID_ATTRIBUTION_SQL)
    assert_same_rows(voter.voter_funnel_flags(spark, folder), folder, voter.VOTER_FUNNEL_FLAGS_SQL)

import pytest

from canvass.plans import member, reports
from tests.oracle import assert_same_rows

CASES = [
    ("committee_states", member.COMMITTEE_STATES_SQL),
    ("member_text_contacts", member.MEMBER_TEXT_CONTACTS_SQL),
    ("member_call_contacts", member.MEMBER_CALL_CONTACTS_SQL),
    ("qualifying_member_responses", member.QUALIFYING_MEMBER_RESPONSES_SQL),
    ("member_id_attribution", member.MEMBER_ID_ATTRIBUTION_SQL),
    ("daily_target_snapshot", member.DAILY_TARGET_SNAPSHOT_SQL),
    ("member_snapshot_audience", member.MEMBER_SNAPSHOT_AUDIENCE_SQL),
    ("member_targets_never_contacted", member.MEMBER_TARGETS_NEVER_CONTACTED_SQL),
    ("member_funnel_flags", member.MEMBER_FUNNEL_FLAGS_SQL),
    ("snapshot_day_counts", member.SNAPSHOT_DAY_COUNTS_SQL),
    ("member_target_churn", member.MEMBER_TARGET_CHURN_SQL),
    ("member_multi_state_people", member.MEMBER_MULTI_STATE_PEOPLE_SQL),
    ("unmapped_committee_reach", member.UNMAPPED_COMMITTEE_REACH_SQL),
    ("committee_member_reach", member.COMMITTEE_MEMBER_REACH_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_root, folder, name, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(getattr(member, name)(spark, d), d, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_member_report_matches_result_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(reports.member_progress_report(spark, d), d, member.MEMBER_PROGRESS_REPORT_SQL)

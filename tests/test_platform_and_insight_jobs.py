import pytest

from canvass.plans import insights, platform
from tests.oracle import assert_same_rows

CASES = [
    (platform, "message_field_pivot", platform.MESSAGE_FIELD_PIVOT_SQL),
    (platform, "resolve_message_identity", platform.RESOLVE_MESSAGE_IDENTITY_SQL),
    (platform, "classify_platform_answers", platform.CLASSIFY_PLATFORM_ANSWERS_SQL),
    (platform, "message_survey_matches", platform.MESSAGE_SURVEY_MATCHES_SQL),
    (platform, "unresolved_platform_messages", platform.UNRESOLVED_PLATFORM_MESSAGES_SQL),
    (platform, "import_source_orgs", platform.IMPORT_SOURCE_ORGS_SQL),
    (platform, "platform_campaign_summary", platform.PLATFORM_CAMPAIGN_SUMMARY_SQL),
    (platform, "reply_rate_by_source", platform.REPLY_RATE_BY_SOURCE_SQL),
    (platform, "pledge_rate_by_state", platform.PLEDGE_RATE_BY_STATE_SQL),
    (platform, "text_reply_latency", platform.TEXT_REPLY_LATENCY_SQL),
    (insights, "latest_contact_funnel", insights.LATEST_CONTACT_FUNNEL_SQL),
    (insights, "response_channel_matches", insights.RESPONSE_CHANNEL_MATCHES_SQL),
    (insights, "ids_by_day", insights.IDS_BY_DAY_SQL),
    (insights, "first_text_to_id_latency", insights.FIRST_TEXT_TO_ID_LATENCY_SQL),
    (insights, "target_list_profile", insights.TARGET_LIST_PROFILE_SQL),
    (insights, "multi_state_voter_ids", insights.MULTI_STATE_VOTER_IDS_SQL),
    (insights, "external_id_conflicts", insights.EXTERNAL_ID_CONFLICTS_SQL),
    (insights, "approx_voter_funnel", insights.APPROX_VOTER_FUNNEL_SQL),
]


@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_root, folder, mod, name, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(getattr(mod, name)(spark, d), d, sql)

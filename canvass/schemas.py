"""Declared column types of every input table.

Inputs are always read with these schemas rather than inferred ones, so a
file with an extra or re-typed column fails loudly instead of silently
changing a report. Wall-clock times are ``timestamp_ntz``; ``entered_at`` is
a UTC instant (``timestamp``).
"""

TARGET_VOTERS = "person_id bigint, state string, segment string, district int, external_id string"
CONTACT_LOG = (
    "contact_id bigint, person_id bigint, state string, contacted_at timestamp_ntz, "
    "contact_type_id int, result_id int, entered_at timestamp"
)
CONTACT_RESULT_CODES = "result_id int, result string"
CONTACT_TYPE_CODES = "contact_type_id int, channel string"
SURVEY_ANSWERS = (
    "person_id bigint, state string, question_id bigint, response_id bigint, "
    "responded_at timestamp_ntz, entered_at timestamp"
)
SMS_MESSAGES = (
    "message_id bigint, sent_at timestamp_ntz, import_source string, first_name string, "
    "direction string, body string"
)
SMS_MESSAGE_FIELDS = "message_id bigint, name string, value string"
SMS_SURVEY_RESPONSES = (
    "platform_contact_id string, first_name string, question string, response string, "
    "updated_at timestamp_ntz"
)
MEMBER_DAILY_TARGETS = "person_id bigint, subgroup string, snapshot_date date"
MEMBER_CONTACT_LOG = (
    "contact_id bigint, person_id bigint, committee_id bigint, contacted_at timestamp_ntz, "
    "contact_type_id int, result_id int, entered_at timestamp"
)
MEMBER_SURVEY_ANSWERS = (
    "person_id bigint, question_id bigint, response_id bigint, responded_at timestamp_ntz, "
    "entered_at timestamp"
)

SCHEMAS = {
    "target_voters": TARGET_VOTERS,
    "contact_log": CONTACT_LOG,
    "contact_result_codes": CONTACT_RESULT_CODES,
    "contact_type_codes": CONTACT_TYPE_CODES,
    "survey_answers": SURVEY_ANSWERS,
    "sms_messages": SMS_MESSAGES,
    "sms_message_fields": SMS_MESSAGE_FIELDS,
    "sms_survey_responses": SMS_SURVEY_RESPONSES,
    "member_daily_targets": MEMBER_DAILY_TARGETS,
    "member_contact_log": MEMBER_CONTACT_LOG,
    "member_survey_answers": MEMBER_SURVEY_ANSWERS,
}

"""Parameters of the outreach reports.

Every constant the reports depend on lives in one frozen object, so a run is
reproducible from (tables, config, as_of) alone.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, timezone

# Committee id -> the state whose program logged the contact.
STATE_COMMITTEES = {
    56351: "NV",
    62658: "FL",
    56350: "IA",
    56354: "PA",
    60315: "VA",
    64624: "AZ",
    56352: "NH",
    57273: "NC",
    62659: "MI",
    76878: "ME",
    62660: "WI",
}

# Run instant used when a caller does not pass one: the afternoon of election day, in UTC.
DEFAULT_AS_OF = datetime(2020, 11, 3, 17, 0, 0, tzinfo=timezone.utc)


@dataclass(frozen=True)
class OutreachConfig:
    """What counts as a text, a call, a reached contact and a supporter ID."""

    # First day of the campaign window, inclusive; contacts before it are ignored.
    cutoff: date = date(2020, 9, 11)
    # Contact-type labels of the two channels the reports split by.
    text_channel: str = "SMS Text"
    call_channel: str = "Phone"
    # Result label of a contact that reached the person.
    reached_result: str = "Canvassed"
    # Result labels after which nobody of the program contacts the person again, or texts them again.
    blocked_results: tuple[str, ...] = ("Do Not Contact", "Deceased")
    opted_out_result: str = "Opted Out"
    # Body of an inbound platform message that opts out of texts.
    opt_out_body: str = "stop"
    # Label given to a texting-platform answer that pledges support.
    pledge_label: str = "pledge"
    pledge_question: str = "Will you pledge to vote for our endorsed ticket this November?"
    pledge_answer: str = "Yes"
    # Survey question and the responses that identify a supporter.
    support_question_id: int = 369282
    support_response_ids: tuple[int, ...] = (1519015, 1519016)
    # Organisation whose platform messages count (first token of import_source).
    organisation: str = "ridgeline"
    # Names of the platform's custom message fields.
    voterbase_field: str = "voterbase_id"
    contact_field: str = "contact_id"
    campaign_field: str = "campaign"
    # A state's segment that is only targeted in some congressional districts.
    carve_out_state: str = "VA"
    carve_out_segment: str = "Registered Low Turnout"
    carve_out_districts: tuple[int, ...] = (2, 5, 7)
    # Member committees: state programs, the distributed program, and the fallback label.
    committee_states: dict[int, str] = field(default_factory=lambda: dict(STATE_COMMITTEES))
    distributed_committee: int = 85292
    distributed_label: str = "DIST"
    other_label: str = "OTHER"
    # Member audience: subgroup of the daily target export.
    target_subgroup: str = "Tier 5: GOTV"
    # Report labels.
    total_label: str = "All States"
    member_segment: str = "EA"
    # Zone of the update stamp (daylight saving applied) and the fixed offset of the snapshot day.
    report_zone: str = "America/Los_Angeles"
    snapshot_offset_hours: int = -8

    def snapshot_day(self, as_of: datetime) -> date:
        """Calendar day of ``as_of`` at the fixed snapshot offset (no daylight saving)."""
        from datetime import timedelta

        utc = as_of.astimezone(timezone.utc).replace(tzinfo=None)
        return (utc + timedelta(hours=self.snapshot_offset_hours)).date()


DEFAULT_CONFIG = OutreachConfig()


def utc_wall_clock(as_of: datetime) -> datetime:
    """``as_of`` as a naive UTC wall-clock datetime (what a TIMESTAMP_NTZ literal holds)."""
    if as_of.tzinfo is None:
        return as_of
    return as_of.astimezone(timezone.utc).replace(tzinfo=None)

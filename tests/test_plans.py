"""The report plans stay JVM-side and avoid the shapes that break at scale."""

import pytest

from canvass.config import DEFAULT_AS_OF, DEFAULT_CONFIG
from canvass.plans import member, voter
from canvass.sources import OutreachTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda t: voter.flags_with_null_people(t, DEFAULT_CONFIG),
        lambda t: member.flags_for(t, DEFAULT_CONFIG, DEFAULT_AS_OF),
    ],
    ids=["voter_flags", "member_flags"],
)
def test_flag_plans(spark, sf, build):
    plan = _plan(build(OutreachTables(spark, sf)))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "Expand"):
        assert bad not in plan, bad


def test_cutoff_reaches_the_scan(spark, sf):
    df = voter.voter_text_contacts(spark, sf)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(contacted_at,2020-09-11T00:00)" in text


def test_each_history_is_scanned_once(spark, sf):
    plan = _plan(voter.voter_funnel_flags(spark, sf))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    for table in ("contact_log", "survey_answers"):
        assert sum(f"/{table}.parquet" in line for line in scans) == 1, table

"""Outreach funnel analytics on Spark.

From voter and member contact logs, survey answers, a texting platform's
message logs and the target lists, the package builds the progress tables
that answer: of the people we meant to reach, how many were attempted,
reached and identified as supporters, per state, segment and channel.

Every job is a composition of DataFrame operators, so Catalyst plans it and
the executors run it; nothing is collected to the driver.
"""

from canvass.config import DEFAULT_AS_OF, OutreachConfig

__all__ = ["OutreachConfig", "DEFAULT_AS_OF"]

import pytest

from canvass.plans import activity
from tests.oracle import assert_same_rows

CASES = [
    ("contacts_with_labels", activity.CONTACTS_WITH_LABELS_SQL),
    ("daily_contact_volume", activity.DAILY_CONTACT_VOLUME_SQL),
    ("committee_daily_activity", activity.COMMITTEE_DAILY_ACTIVITY_SQL),
    ("result_mix_by_channel", activity.RESULT_MIX_BY_CHANNEL_SQL),
    ("attempts_per_person", activity.ATTEMPTS_PER_PERSON_SQL),
    ("attempts_until_reached", activity.ATTEMPTS_UNTIL_REACHED_SQL),
    ("late_contact_arrivals", activity.LATE_CONTACT_ARRIVALS_SQL),
    ("cumulative_reach_by_day", activity.CUMULATIVE_REACH_BY_DAY_SQL),
    ("channel_funnel_by_day", activity.CHANNEL_FUNNEL_BY_DAY_SQL),
    ("entry_lag_percentiles", activity.ENTRY_LAG_PERCENTILES_SQL),
    ("hourly_reach_rate", activity.HOURLY_REACH_RATE_SQL),
    ("channel_mix_by_state", activity.CHANNEL_MIX_BY_STATE_SQL),
    ("response_distribution", activity.RESPONSE_DISTRIBUTION_SQL),
    ("contact_code_coverage", activity.CONTACT_CODE_COVERAGE_SQL),
    ("duplicate_contact_rows", activity.DUPLICATE_CONTACT_ROWS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_root, folder, name, sql):
    d = f"{data_root}/{folder}"
    assert_same_rows(getattr(activity, name)(spark, d), d, sql)


def test_approx_percentiles_within_rank_tolerance(spark, sf):
    """Each approximate percentile occurs in its channel and has rank within q*n +/- 1% of n."""
    from pyspark.sql import functions as F

    lags = activity._voter_lags_by_channel(activity.OutreachTables(spark, sf))
    approx = {r["channel"]: r for r in activity.approx_entry_lag_percentiles(spark, sf).collect()}
    by_channel = {}
    for row in lags.collect():
        by_channel.setdefault(row["channel"], []).append(row["lag_hours"])
    for channel, values in by_channel.items():
        values.sort()
        n = len(values)
        assert approx[channel]["contacts"] == n
        for name, q in activity.PERCENTILES.items():
            v = approx[channel][name]
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
    assert F is not None


def test_nearest_rank_matches_brute_force(spark):
    """Values at sub-second resolution, negatives, one dominant group and a NULL group (made-up data)."""
    import math
    import random

    from canvass.operators.activity import nearest_rank_percentiles

    rnd = random.Random(3)
    rows = [("big", rnd.uniform(-2, 30) + rnd.random() / 1e6) for _ in range(4000)]
    rows += [("small", float(i)) for i in (5, 1, 3)] + [(None, 2.5), (None, 2.5), (None, -1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r["g"]: r for r in nearest_rank_percentiles(df, "g", "v", qs).collect()}
    for key in ("big", "small", None):
        values = sorted(v for g, v in rows if g == key)
        assert got[key]["n"] == len(values)
        for name, q in qs.items():
            assert got[key][name] == values[math.ceil(q * len(values)) - 1]

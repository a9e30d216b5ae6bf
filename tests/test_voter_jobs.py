import pytest

from canvass.plans import voter
from tests.oracle import assert_same_rows

CASES = [
    ("eligible_voter_audience", voter.ELIGIBLE_VOTER_AUDIENCE_SQL),
    ("voter_text_contacts", voter.VOTER_TEXT_CONTACTS_SQL),
    ("voter_call_contacts", voter.VOTER_CALL_CONTACTS_SQL),
    ("contacts_since_cutoff", voter.CONTACTS_SINCE_CUTOFF_SQL),
    ("rank_voter_contacts", voter.RANK_VOTER_CONTACTS_SQL),
    ("qualifying_voter_responses", voter.QUALIFYING_VOTER_RESPONSES_SQL),
    ("platform_texts", voter.PLATFORM_TEXTS_SQL),
    ("unified_voter_texts", voter.UNIFIED_VOTER_TEXTS_SQL),
    ("voter_id_attribution", voter.VOTER_ID_ATTRIBUTION_SQL),
    ("voter_funnel_flags", voter.VOTER_FUNNEL_FLAGS_SQL),
    ("voter_funnel_by_state_segment", voter.VOTER_FUNNEL_BY_STATE_SEGMENT_SQL),
    ("voter_segment_totals", voter.VOTER_SEGMENT_TOTALS_SQL),
    ("voter_funnel_by_district", voter.VOTER_FUNNEL_BY_DISTRICT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, sf, name, sql):
    assert_same_rows(getattr(voter, name)(spark, sf), sf, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql_on_odd_rows(spark, data_root, name, sql):
    odd = f"{data_root}/odd"
    assert_same_rows(getattr(voter, name)(spark, odd), odd, sql)


def test_rank_has_no_gaps(spark, sf):
    from pyspark.sql import functions as F

    ranked = voter.rank_voter_contacts(spark, sf)
    bad = ranked.groupBy("channel", "person_id").agg(F.count("*").alias("n"), F.max("rn").alias("m"), F.min("rn").alias("lo"))
    assert bad.where((F.col("n") != F.col("m")) | (F.col("lo") != 1)).count() == 0


def test_distributed_row_number_splits_a_hot_key(spark):
    """One key holding most rows, spread over many tasks, still numbers 1..n in order."""
    from pyspark.sql import functions as F

    from canvass.operators.ranking import distributed_row_number

    rows = [("hot", i % 997, i) for i in range(5000)] + [("cold", i, i) for i in range(7)] + [(None, 1, 1), (None, 1, 2)]
    df = spark.createDataFrame(rows, "k string, t int, id int")
    ranked = distributed_row_number(df, ["k"], [F.col("t").desc(), F.col("id").asc()], partitions=16).collect()
    by_key = {}
    for r in ranked:
        by_key.setdefault(r["k"], []).append(r)
    for key, group in by_key.items():
        group.sort(key=lambda r: r["rn"])
        assert [r["rn"] for r in group] == list(range(1, len(group) + 1))
        assert [(-r["t"], r["id"]) for r in group] == sorted((-r["t"], r["id"]) for r in group)

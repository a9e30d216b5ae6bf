from pyspark.sql import functions as F

from canvass.plans import reports
from tests.oracle import assert_same_rows


def test_voter_report_matches_result_sql(spark, sf):
    assert_same_rows(reports.voter_progress_report(spark, sf), sf, reports.VOTER_PROGRESS_REPORT_SQL)


def test_voter_report_order_and_laws(spark, sf):
    rows = reports.voter_progress_report(spark, sf).collect()
    states = [r["state"] for r in rows]
    first_total = states.index("All States")
    assert all(s != "All States" for s in states[:first_total])
    assert all(s == "All States" for s in states[first_total:])
    body = rows[:first_total]
    keys = [(r["state"], r["segment"] is None, r["segment"] or "") for r in body]
    assert keys == sorted(keys)
    for r in body:
        assert r["canvassed"] <= r["attempted"] <= r["universe"]
        assert r["ids"] <= r["texted"]
        assert max(r["t_ids"], r["c_ids"]) <= r["ids"] <= r["t_ids"] + r["c_ids"]


def test_published_table_is_replaced_in_full(spark, sf, small):
    reports.voter_progress_report(spark, small)
    first = spark.table(reports.VOTER_TABLE).count()
    again = reports.voter_progress_report(spark, sf)
    assert spark.table(reports.VOTER_TABLE).count() == again.count()
    assert first > 0


def test_refresh_reports_rows_written(spark, sf):
    out = {r["report"]: r["rows"] for r in reports.progress_refresh(spark, sf).collect()}
    assert out["voter_progress"] == spark.table(reports.VOTER_TABLE).count()
    assert out["member_progress"] == spark.table(reports.MEMBER_TABLE).count()
    assert_same_rows(reports.progress_refresh(spark, sf), sf, reports.PROGRESS_REFRESH_SQL)
    from canvass.plans import activity

    assert_same_rows(spark.table(reports.COVERAGE_TABLE), sf, activity.CONTACT_CODE_COVERAGE_SQL)


def test_member_by_day_matches_single_day_report(spark, sf):
    by_day = reports.member_progress_by_day(spark, sf).where(F.col("snapshot_day") == "2020-11-03").drop("snapshot_day")
    single = reports.member_progress_report(spark, sf).drop("update_time")
    assert sorted(map(tuple, by_day.collect())) == sorted(map(tuple, single.select(*by_day.columns).collect()))


def test_member_by_day_matches_result_sql(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        assert_same_rows(reports.member_progress_by_day(spark, d), d, reports.MEMBER_PROGRESS_BY_DAY_SQL)


def test_repeated_input_rows_change_nothing(spark, small, tmp_path):
    """Every input table doubled (each row repeated) gives the same two reports."""
    from canvass.schemas import SCHEMAS

    doubled = str(tmp_path / "doubled")
    for name, schema in SCHEMAS.items():
        df = spark.read.schema(schema).parquet(f"{small}/{name}.parquet")
        df.unionByName(df).write.parquet(f"{doubled}/{name}.parquet")
    for job in (reports.voter_progress_report, reports.member_progress_report):
        once = [tuple(r) for r in job(spark, small).collect()]
        twice = [tuple(r) for r in job(spark, doubled).collect()]
        assert once == twice


def test_member_totals_are_sums_of_states(spark, sf):
    rows = reports.member_progress_report(spark, sf).collect()
    states = [r for r in rows if r["state"] != "All States"]
    (total,) = [r for r in rows if r["state"] == "All States"]
    for col in ("universe", "attempted", "canvassed", "texted", "t_canvassed", "called", "c_canvassed", "ids", "t_ids", "c_ids"):
        assert total[col] == sum(r[col] for r in states)
    for r in states:
        assert r["canvassed"] <= r["attempted"] <= r["universe"]
        assert max(r["t_ids"], r["c_ids"]) <= r["ids"]

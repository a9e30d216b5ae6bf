"""Jobs without a SQL statement of their result: checked against brute force or held-out quality."""

import duckdb
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from canvass.config import DEFAULT_CONFIG
from canvass.plans import platform, propensity
from canvass.sources import OutreachTables


def _union_find_clusters(data_dir):
    con = duckdb.connect()
    voters = con.execute(f"select person_id, state, external_id from read_parquet('{data_dir}/target_voters.parquet')").fetchall()
    fields = con.execute(
        f"select message_id, name, value from read_parquet('{data_dir}/sms_message_fields.parquet') "
        "where value is not null and name in ('voterbase_id', 'contact_id')"
    ).fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for person, state, ext in voters:
        x = f"x:{ext}"
        find(x)
        if person is not None and state is not None:
            union(f"v:{person}:{state}", x)
    by_msg = {}
    for mid, name, value in fields:
        node = ("x:" if name == "voterbase_id" else "p:") + value
        find(node)
        by_msg.setdefault(mid, []).append(node)
    for nodes in by_msg.values():
        for n in nodes[1:]:
            union(nodes[0], n)
    members = {}
    for n in list(parent):
        members.setdefault(find(n), []).append(n)
    out = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode())
        for n in group:
            out[n] = (n[0], smallest, len(group))
    return out


def test_identity_clusters_match_union_find(spark, data_root):
    for folder in ("sf0.001", "odd"):
        d = f"{data_root}/{folder}"
        got = {r["node"]: (r["kind"], r["cluster"], r["size"]) for r in platform.identity_clusters(spark, d).collect()}
        assert got == _union_find_clusters(d)


def test_reach_propensity_scores_every_late_contact_with_useful_ranking(spark, sf):
    scored = propensity.reach_propensity(spark, sf)
    feats = propensity.contact_features(OutreachTables(spark, sf), DEFAULT_CONFIG)
    late = feats.where(F.col("contacted_at") >= F.lit("2020-10-15 00:00:00").cast("timestamp_ntz"))
    assert scored.count() == scored.select("contact_id").distinct().count() == late.count()
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    joined = scored.join(late.select("contact_id", "label"), "contact_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.55


def test_approx_campaign_reach_within_tolerance(spark, sf):
    con = duckdb.connect()
    exact = dict(
        ((c,), (n, v))
        for c, n, v in con.execute(
            f"""
            with camp as (select distinct message_id, value as campaign from read_parquet('{sf}/sms_message_fields.parquet')
                          where name = 'campaign' and value is not null),
            m as (select s.message_id, c.campaign from read_parquet('{sf}/sms_messages.parquet') s
                  left join camp c on c.message_id = s.message_id),
            f as (select * from read_parquet('{sf}/sms_message_fields.parquet')),
            x as (select distinct external_id, person_id, state from read_parquet('{sf}/target_voters.parquet'))
            select m.campaign,
              (select count(distinct f.value) from m m2 join f on f.message_id = m2.message_id and f.name = 'contact_id'
               where m2.campaign is not distinct from m.campaign),
              (select count(distinct (x.person_id, x.state)) from m m2
                 join f on f.message_id = m2.message_id and f.name = 'voterbase_id'
                 join x on x.external_id = f.value where m2.campaign is not distinct from m.campaign)
            from m group by m.campaign
            """
        ).fetchall()
    )
    got = {(r["campaign"],): (r["contacts"], r["voters"]) for r in platform.approx_campaign_reach(spark, sf).collect()}
    assert set(got) == set(exact)
    for key, (n, v) in exact.items():
        for est, true in zip(got[key], (n, v)):
            if true == 0:
                assert est == 0
            elif true < 150:
                assert abs(est - true) <= 3
            else:
                assert abs(est - true) <= 0.02 * true

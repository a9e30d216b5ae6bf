"""Exact copies, near copies and mixing, against brute force on rows made up for the tests."""

import hashlib
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from canvass.llm import exact_copies, mixing, near_copies
from canvass.operators import components
from canvass.sources.storage import stage
from tests.oracle import assert_same_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i % 977} and{i % 31}" for i in range(30_000))
TEXTS = [
    None, "", " \t\n", "one", "One", "one  two\tthree", "one two three", " one two three", "a b c d", "A B C D", "a b c d e",
    LONG, LONG, LONG + " tail", "é ü 你好   x", "one two three", "x " * 50, "X " * 50,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 % 101, t, None if i % 5 == 0 else "en", None if i % 4 == 0 else f"s{i % 3}", None) for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def with_clashes(docs):
    """Extra columns named like those that the operators use or return."""
    names = ["digest", "suspect", "word", "bits", "size", "mixed_source", "again", "kept", "fp"]
    return docs.selectExpr("*", *[f"doc_id as {n}" for n in names])


def test_exact_copies_match_sql(spark, sf):
    assert_same_rows(exact_copies.document_copies(spark, sf), sf, exact_copies.DOCUMENT_COPIES_SQL)


def test_exact_copies_of_odd_texts(docs):
    normal = {r["doc_id"]: re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "") for r in docs.collect()}
    for r in exact_copies.exact_copies(docs).collect():
        same = [i for i, t in normal.items() if t == normal[r["doc_id"]]]
        assert (r["keep_id"], r["group_size"], r["kept"]) == (min(same), len(same), r["doc_id"] == min(same))
        assert r["text_sha256"] == hashlib.sha256(normal[r["doc_id"]].encode()).hexdigest()


def test_repeated_rows_keep_one(docs, empty):
    twice = docs.union(docs)
    texts = len({re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS})
    assert exact_copies.exact_copies(twice).where("kept").count() == texts
    kept = exact_copies.without_exact_copies(with_clashes(twice))
    assert kept.count() == texts and kept.columns == with_clashes(docs).columns
    assert exact_copies.exact_copies(empty).count() == exact_copies.without_exact_copies(empty).count() == 0


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_all_pairs(docs, empty):
    prints = {r["doc_id"]: plain_simhash(r["text"]) for r in docs.collect()}
    group = {i: i for i in prints}
    for a, b in combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in near_copies.near_copies(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    kept = near_copies.without_near_copies(with_clashes(docs))
    assert {r["doc_id"] for r in kept.collect()} == set(group.values())
    assert near_copies.near_copies(empty).count() == 0


def test_each_link_is_found_once(spark):
    import random

    draw = random.Random(1)
    values = {draw.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for flips in range(1, 7):
            values.add(v ^ sum(1 << b for b in draw.sample(range(64), flips)))
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    got = [tuple(r) for r in near_copies.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()]
    want = {(a, b) for a, b in combinations(sorted(signed), 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4}
    assert len(got) == len(set(got)) and set(got) == want


def test_cells_are_not_broadcast(spark, tmp_path, capsys):
    """A small file of fingerprints has many times its rows in cells, which no single process may hold."""
    spark.range(1000).select(F.xxhash64("id").alias("fp")).write.parquet(f"{tmp_path}/fp")
    near_copies.linked_fingerprints(spark.read.parquet(f"{tmp_path}/fp")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_grouping_sends_no_table_through_the_driver(spark, docs, monkeypatch, capsys):
    """No join of the search, in whatever step, broadcasts a table that grows with the documents."""

    def shown(df, name):
        df.explain()
        return stage(df, name)

    monkeypatch.setattr(near_copies, "stage", shown)
    monkeypatch.setattr(components, "stage", shown)
    near_copies.near_copies(docs).explain()
    chain = spark.createDataFrame([(i, i + 1) for i in range(50)], "u long, v long")
    components.connected_components(spark.range(51).withColumnRenamed("id", "node"), chain).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_mix_meets_targets(spark, empty):
    rows = [(i, "w " * (i % 7), None, ["big", "mid", None, "tiny"][0 if i % 3 else i % 4], None) for i in range(6000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mix = [r.asDict() for r in mixing.mixture(docs).collect()]
    source, size = {r[0]: r[3] for r in rows}, {r[0]: r[0] % 7 for r in rows}
    held = {s: sum(size[i] for i in size if source[i] == s) for s in set(source.values())}
    weight = dict(zip(sorted(held, key=lambda s: (s is None, s or "")), [1, 2, 3, 1]))
    target, full = {}, set()
    while True:  # share, stop at three times the size, share the excess again
        left = sum(held.values()) - sum(3 * held[s] for s in full)
        target = {s: 3 * held[s] if s in full else left * weight[s] / sum(weight[x] for x in held if x not in full) for s in held}
        above = {s for s in held if target[s] > 3 * held[s]}
        if not above:
            break
        full |= above
    for s in held:
        own = [r for r in mix if source[r["doc_id"]] == s]
        assert all(r["target"] == pytest.approx(target[s]) and r["source_size"] == held[s] for r in own)
        assert sum(r["taken"] for r in own) == pytest.approx(target[s], abs=6)
    assert all(r["size"] == size[r["doc_id"]] and r["taken"] <= 3 * r["size"] for r in mix)
    taken = mixing.mixed(with_clashes(docs)).groupBy("doc_id").count().collect()
    assert {r["doc_id"]: r["count"] * size[r["doc_id"]] for r in taken} == {r["doc_id"]: r["taken"] for r in mix if r["taken"]}
    assert mixing.mixture(empty).count() == mixing.mixed(empty).count() == 0

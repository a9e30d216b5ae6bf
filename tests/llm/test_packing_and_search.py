"""Packing as an exact round trip, and searches against brute force, on rows made up for the tests."""

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from canvass.llm import sequence_bins, token_matrices, toxicity, url_filter, vector_search
from canvass.llm.tokens import Tokenizer

TEXTS = [None, "", " ", "short", "short", "naïve 你好 it's", "many words here " * 900, "a\n\n\tb  c"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i == 9 else i, TEXTS[i % len(TEXTS)], i) for i in range(40)]
    return spark.createDataFrame(rows, "doc_id long, text string, tokens int").repartition(3)


def test_token_rows_give_the_texts_back(docs, spark):
    tokenizer = Tokenizer.load()
    pieces = {}
    for r in token_matrices.token_rows(docs, tokenizer, 256).collect():
        ids, positions, bounds = np.frombuffer(r["input_ids"], "<u2"), np.frombuffer(r["position_ids"], "<u2"), r["cu_seqlens"]
        assert len(ids) == len(positions) == 256 and bounds[-1] == r["tokens"] and (ids[r["tokens"] :] == tokenizer.end_id).all()
        for doc_id, first, a, b in zip(r["doc_ids"], r["first_tokens"], bounds[:-1], bounds[1:], strict=True):
            assert (positions[a:b] == np.arange(b - a)).all()
            pieces.setdefault(doc_id, {})[first] = ids[a:b].tolist()
    got = {i: sum((p[k] for k in sorted(p)), []) for i, p in pieces.items()}
    assert got == {r["doc_id"]: tokenizer.ids(r["text"]) for r in docs.collect() if r["text"]}
    assert token_matrices.token_rows(docs.limit(0), tokenizer).count() == 0


def test_long_blanks(spark):
    """Runs of blanks that the split pattern has no stack for are encoded like shorter ones."""
    tokenizer = Tokenizer.load()
    text = "a" + " " * 3_000_000 + "b \n" + "\n" * 1_000_000
    ids = tokenizer.encode(text)
    assert tokenizer.encoder.decode(ids) == text
    assert tokenizer.encode("a" + " " * 12_000 + "b") == tokenizer.encoder.encode_ordinary("a" + " " * 12_000 + "b")
    docs = spark.createDataFrame([(1, text), (2, "short")], "doc_id long, text string")
    assert sum(r["tokens"] for r in token_matrices.token_rows(docs, tokenizer).select("tokens").collect()) == len(ids) + 3
    assert sum(r["tokens"] for r in sequence_bins.packed_documents(docs, tokenizer).collect()) == len(ids) + 3


def test_best_fit_takes_the_fullest_row():
    assert sorted(map(sorted, token_matrices.best_fit_decreasing([6, 5, 4, 3, 2], 10))) == [[0, 2], [1, 3, 4]]


def test_sequences_hold_every_token_once(docs):
    tokenizer = Tokenizer.load()
    rows = sequence_bins.packed_documents(docs, tokenizer, (64, 256)).toPandas()
    for _, s in rows.sort_values("position").groupby("sequence_id"):
        capacity, used = s["capacity"].iloc[0], s["tokens"].sum()
        assert used <= capacity and (capacity == 64) == (used <= 64)
        assert (s["position"] == s["tokens"].cumsum() - s["tokens"]).all()
    want = {r["doc_id"]: len(tokenizer.ids(r["text"])) for r in docs.where("doc_id is not null").collect()}
    for doc_id, p in rows.sort_values("first_token").groupby("doc_id"):
        assert p["tokens"].sum() == want[doc_id] and (p["first_token"] == p["tokens"].cumsum() - p["tokens"]).all()
    assert set(rows["doc_id"].dropna()) == {i for i, n in want.items() if n}


def test_vector_search_recall_and_odd_vectors(spark):
    draw = np.random.default_rng(0)
    x = draw.normal(size=(3000, 16)).astype(np.float32)
    x[1000:1900] = x[0]  # a third of all rows are copies of one vector
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [None] * 16), (5080, [1.0]), (5100, [float("inf")] * 16), (None, [1.0] * 16)]
    # The first 40 rows, two queries among them, occur twice.
    vectors = spark.createDataFrame(rows + odd + rows[:40], "vec_id long, embedding array<float>")
    got = vector_search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).toPandas()
    assert got["query_id"].nunique() == 150 and got["vec_id"].max() < 3000
    d, hits = x.astype(float), 0
    for q, found in got.groupby("query_id"):
        score = (d * d[q]).sum(1)
        score[q] = -np.inf
        hits += len(set(np.lexsort((np.arange(3000), -score))[:20]) & set(found["vec_id"]))
        found = found.sort_values("rank")
        assert found["rank"].tolist() == list(range(1, 21)) and found["vec_id"].is_unique and np.allclose(found["score"], score[found["vec_id"]], atol=1e-12)
    assert hits / (150 * 20) >= 0.9
    few = vector_search.nearest_vectors(vectors.where("vec_id < 5"), F.col("vec_id") % 20 == 0)
    assert sorted(r["vec_id"] for r in few.collect()) == [1, 2, 3, 4]
    assert vector_search.nearest_vectors(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_block_search_is_exact():
    draw = np.random.default_rng(2)
    texts = [np.append(draw.integers(0, 60, draw.integers(0, 30)) ** 2, draw.integers(5000, 5300, 6)) if i % 9 else np.zeros(0, int) for i in range(700)]
    rows = [(i, i, i % 2, text) for i, text in enumerate(texts)]
    words = np.unique(np.concatenate(texts))
    index = toxicity.ExampleIndex(words, 1 + words / 900, toxicity.Examples.of(rows))
    dense = np.zeros((700, len(words)))
    for row, doc_id in enumerate(index.ids):
        at, weights = index.vector(texts[doc_id])
        dense[row, at] = weights
    asked = [np.append(text, 7) for text in texts[:200]]
    for i, (places, cosines) in enumerate(index.nearest(asked, range(200), 10)):
        at, weights = index.vector(asked[i])
        every = dense[:, at] @ weights
        every[index.ids == i] = 0
        best = np.sort(every)[::-1]
        assert np.allclose(cosines, best[best > 1e-12][:10]) and np.allclose(every[places], cosines)


def test_shelves_hold_neighbouring_cells():
    held = np.array([0, 3, 4, 25, 0, 2, 9, 1, 0])
    index = vector_search.MultiIndex(np.zeros((3, 1)), np.zeros((3, 1)), held)
    assert index.shelves(10) == [(0, 3), *[(3, 4)] * 3, (4, 6), (6, 9)]


def test_only_vectors_of_visited_cells_are_scored():
    scored = []

    class Counted(np.ndarray):
        def __matmul__(self, other):
            scored.append(len(self) * other.shape[1])
            return np.asarray(self) @ np.asarray(other)

    draw = np.random.default_rng(4)
    vectors, cells, ids = draw.normal(size=(500, 6)), draw.integers(0, 8, 500), np.arange(500)
    visited = draw.random((300, 8)) < 0.5
    found = list(vector_search._best(vectors[:300].view(Counted), ids[:300], vectors, ids, 5, (cells, visited)))
    assert sum(scored) == visited[:, cells].sum()
    for i, places, _ in found:
        near = np.where(visited[i, cells] & (ids != i), vectors @ vectors[i], -np.inf)
        assert places.tolist() == [p for p in np.argsort(-near)[:5] if near[p] > -np.inf]


def test_url_parts_and_rules(spark):
    urls = [
        (1, "http://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/", "allow"),
        (2, "https://x.net/", "x.net", "/", "net/", "block"), (3, "https://subnet/", "subnet", "/", None, "allow"),
        (4, "http://b.org/fr/", "b.org", "/fr/", "org/fr/", "allow"), (5, None, "", "", None, "allow"), (6, "no-scheme.net/x", "", "", None, "allow"),
        (7, "http://freecasino.example.com?x=/de/", "freecasino.example.com", "", None, "block"),
    ]
    others = [(100 + i, f"http://{name}.example.com/{i}") for i in range(20) for name in ("casinobets", "gardennews")]
    pages = [(*u[:2], "free example words garden news") for u in urls] + [(*o, None) for o in others]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: tuple(r)[1:5] for r in url_filter.judged_urls(pages).where("page_id < 100").collect()}
    assert got == {u[0]: u[2:] for u in urls}
    assert url_filter.judged_urls(pages.limit(0)).count() == 0


def test_names_split_into_likely_words():
    costs = {"free": 3.0, "casino": 5.0, "cas": 6.0, "in": 2.0}
    assert url_filter.split_name("freecasino", costs, 12.0) == ["free", "casino"]


def test_words_learned_beside_telling_ones_decide(spark):
    """Naive Bayes against a plain version, and an address blocked for words that no list has."""
    # Made up for the test: hosts about games of chance, of which the last has no telling word.
    hosts = ["casinojackpot", "jackpotpoker", "jackpotroulette", "roulettebets", *["gardennews"] * 12, "jackpotroulette"]
    text = "jackpot roulette garden news casino poker bets " * 3
    urls = [f"http://{h}.example.com/{'play' if 'jack' in h or 'rou' in h else 'read'}" for h in hosts]
    pages = spark.createDataFrame([(i, u, text) for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in url_filter.judged_urls(pages, rules=()).collect()}
    assert not set(got[16]["words"]) & set(url_filter.TELLING_WORDS) and got[16]["verdict"] == "block"
    assert got[16]["words"] == ["jackpot", "roulette", "example", "com", "play"] and got[5]["verdict"] == "allow"

    bad = {i for i, r in got.items() if set(r["words"]) & set(url_filter.TELLING_WORDS)}
    kinds = {w for r in got.values() for w in r["words"]}
    counts = [Counter(w for i, r in got.items() if (i in bad) == side for w in r["words"]) for side in (False, True)]
    for r in got.values():
        odds = math.log((len(bad) + 1) / (len(got) - len(bad) + 1))
        for w in r["words"]:
            good_share, bad_share = ((c[w] + 1) / (sum(c.values()) + len(kinds)) for c in counts)
            odds += math.log(bad_share / good_share)
        assert r["score"] == pytest.approx(1 / (1 + math.exp(-odds)))

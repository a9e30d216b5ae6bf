"""The manifest against a plain version that builds the trees in memory."""

import hashlib

import pytest

from canvass.llm.merkle_manifest import build_manifest, verify

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """``(top, siblings of each leaf level by level)``."""
    proofs, at = [[] for _ in leaves], list(range(len(leaves)))
    while len(leaves) > 1:
        for i, proof in enumerate(proofs):
            start = at[i] - at[i] % 16
            proof += [leaves[k] for k in range(start, min(start + 16, len(leaves))) if k != at[i]]
            at[i] //= 16
        leaves = [digest(*leaves[k : k + 16]) for k in range(0, len(leaves), 16)]
    return leaves[0], proofs


def plain_manifest(rows):
    def leaf(row):
        doc_id, text, lang, source, n_chars = row
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])

    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        members = sorted((r for r in rows if r[3] == source), key=lambda r: r[0])
        trees.append((members, [leaf(r) for r in members], *plain_tree([leaf(r) for r in members])))
    root, upper = plain_tree([top for _, _, top, _ in trees])
    return {
        row[0]: (own, top, root, digest(*proof, *above))
        for (members, leaves, top, proofs), above in zip(trees, upper)
        for row, own, proof in zip(members, leaves, proofs)
    }


# Sizes around one and two full levels, a lone document, an odd last run; made-up texts with NULLs and equal rows.
@pytest.mark.parametrize("sizes", [[1], [16], [17, 1], [300, 1, 33, 257, 16], [3] * 20])
def test_equals_plain_trees(spark, sizes):
    rows, n = [], 0
    for number, size in enumerate(sizes):
        source = [None, "", "web", "Web", "ä"][number] if number < 5 else f"s{number}"
        for _ in range(size):
            n += 1
            rows.append((n * 7 % 1009 + 1009 * (n // 1009), [None, "", "Same text", f"Text {n} ü"][n % 4], [None, "de"][n % 2], source, n if n % 3 else None))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r for r in verify(docs, build_manifest(docs)).collect()}
    assert {i: tuple(r)[1:5] for i, r in got.items()} == plain_manifest(rows)
    assert all(r["verified"] and r["folded_root"] == r["root"] for r in got.values())


def test_altered_missing_and_unlisted_rows(spark):
    rows = [(i, f"Text {i}", "en", "web", i) for i in range(40)]
    manifest = build_manifest(spark.createDataFrame(rows, SCHEMA))
    received = [(i, text.lower() if i == 5 else text, *rest) for i, text, *rest in rows if i != 7] + [(99, "new", None, None, None)]
    got = {r["doc_id"]: r for r in verify(spark.createDataFrame(received, SCHEMA), manifest).collect()}
    assert {i for i, r in got.items() if not r["verified"]} == {5, 99}
    assert got[99]["leaf"] is None and got[99]["folded_root"] is None
    assert len(got) == 40 and got[5]["folded_root"] != got[5]["root"] == got[6]["root"]


def test_null_and_repeated_ids_and_empty_table(spark):
    rows = [(None, "a", None, None, 1), (None, "a", None, None, 1), (1, "b", "en", "web", 1), (1, "b", "en", "web", 1), (2, None, None, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' as tree", "0 as lo", "'y' as digest")
    out = verify(docs, build_manifest(docs)).collect()
    assert len(out) == 5 and all(r["verified"] for r in out)
    assert verify(docs.limit(0), build_manifest(docs.limit(0))).count() == 0

"""Token alignment against a plain version that walks through each text."""

import hashlib
import os
from collections import Counter

import pytest

from canvass.llm import token_alignment
from canvass.llm.token_alignment import TokenizerPair, aligned_documents

# Made-up texts: several scripts, marks of special tokens, runs of blanks, control characters.
TEXTS = [
    "The quick brown fox jumps over the lazy dog.", "the the the the", "", None, " ", "  leading and  double  blanks ",
    "naïve café — Übermut, 12345 und 3,14", "日本語のテキスト と 絵文字 🎉🎉", "<|endoftext|> and <s> and </s>",
    "a▁b", "tabs\tand\r\nlines\n\n\n", "x" * 3000, " " * 5000, "=" * 777 + " " * 333, "The quick brown fox jumps over the lazy dog.", "\x00\x01 ü",
]


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair.load(os.environ["TOKENIZER_DIR"])


def plain_alignment(texts, tokenizers):
    """Groups and links of each text, found by walking both token lists side by side."""
    linked, rows = [], []
    for text in texts:
        (a, b), = tokenizers.encode([text])
        groups, i, j = [], 0, 0
        while i < len(a):
            left, right = [a[i]], [b[j]]
            ends = [len(tokenizers.a_bytes[a[i]]), len(tokenizers.b_bytes[b[j]])]
            i, j = i + 1, j + 1
            while ends[0] != ends[1]:
                if ends[0] < ends[1]:
                    left.append(a[i])
                    ends[0] += len(tokenizers.a_bytes[a[i]])
                    i += 1
                else:
                    right.append(b[j])
                    ends[1] += len(tokenizers.b_bytes[b[j]])
                    j += 1
            groups.append((left, right))
        linked.append(Counter((x, y) for left, right in groups for x in left for y in right))
        written = ";".join(",".join(map(str, left)) + "|" + ",".join(map(str, right)) for left, right in groups)
        rows.append([len(a), len(b), len(groups), hashlib.sha256(written.encode()).hexdigest() if groups else ""])
    counts = Counter(pair for links in linked for pair in links)
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [
        (n_a, n_b, n_groups, sum(links.values()), sum(n for p, n in links.items() if counts[p] == most[p[0]]), sum(n * counts[p] for p, n in links.items()), sha)
        for links, (n_a, n_b, n_groups, sha) in zip(linked, rows)
    ]


@pytest.mark.parametrize("block_docs", [1 << 16, 3])
def test_equals_a_plain_walk(spark, tokenizers, monkeypatch, block_docs):
    monkeypatch.setattr(token_alignment, "BLOCK_DOCS", block_docs)
    monkeypatch.setattr(token_alignment, "BATCH_CHARS", 100)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(2)
    got = {r["doc_id"]: tuple(r)[1:] for r in aligned_documents(docs, tokenizers).collect()}
    assert [got[i] for i in range(len(TEXTS))] == plain_alignment(TEXTS, tokenizers)


def test_texts_that_do_not_come_back_have_no_tokens(spark, tokenizers):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a▁b"), (None, "word")], "doc_id long, text string")
    got = {r["doc_id"]: tuple(r)[1:] for r in aligned_documents(docs.selectExpr("*", "1 as block", "'x' as planes"), tokenizers).collect()}
    assert got[1] == got[2] == got[3] == (0, 0, 0, 0, 0, 0, "")
    assert got[None][:4] == (1, 1, 1, 1)
    assert aligned_documents(docs.limit(0), tokenizers).count() == 0


def test_pair_counts_sum_over_blocks(spark, tokenizers):
    docs = spark.createDataFrame([(i, "the the the" if i % 2 else "the") for i in range(20)], "doc_id long, text string").repartition(4)
    counts = token_alignment.pair_counts(token_alignment.link_index(docs, tokenizers)).collect()
    assert [(r["docs"], r["links"]) for r in counts] == [(20, 40)]

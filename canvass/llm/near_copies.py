"""Near duplicates by SimHash: fingerprints that differ in few bits, linked without comparing all pairs.

Each text becomes a 64-bit fingerprint of its word shingles. Exact copies share
one, so links are sought among distinct fingerprints only.

Fingerprints are embedded as bit counts of two-bit segments, in two staggered
rows of segments. One flipped bit moves the counts by one at most, so the
Manhattan distance between two embeddings' counts is a lower bound of the
differing bits. The segments form blocks, and ``max_bits`` flips leave all but
``max_bits`` blocks as they are. Hence each linked pair meets in the grid cell
of some choice of unchanged blocks. Pairs in a cell are held against the lower
bound, then against the exact number of differing bits, inside the join; each
link leaves it once, from the first cell that the pair shares.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat
from operator import add

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import read_table
from canvass.operators.components import connected_components
from canvass.sources.storage import stage

SHINGLE_WORDS = 4
MAX_BITS = 4
# Blocks of segments beyond max_bits: three unchanged blocks hold about 27 bits.
UNCHANGED_BLOCKS = 3

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
BYTE_LANES = np.arange(8) * 256
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one text, as a signed 64-bit number; 0 without words.

    A bit is set if more than half of the shingles' XXH64 values have it.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), np.uint64, n)
    seen = np.bincount((hashes.view(np.uint8).reshape(n, 8) + BYTE_LANES).ravel(), minlength=2048).reshape(8, 256)
    bits = (seen @ BITS_OF_BYTE).ravel() * 2 > n
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def _fingerprints(shingle_words: int):
    @F.pandas_udf("long")
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of_texts


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def _segment_counts(x: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each in its own two bits."""
    upper, first_of_two = F.shiftrightunsigned(x, 1), F.lit(0x5555555555555555)
    one, two = x.bitwiseXOR(upper).bitwiseAND(first_of_two), x.bitwiseAND(upper).bitwiseAND(first_of_two)
    return one.bitwiseOR(F.shiftleft(two, 1))


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """``(u, v)``, each pair of different values of ``fp`` with at most ``max_bits`` differing bits, once."""
    parts = np.array_split(np.arange(32), max_bits + UNCHANGED_BLOCKS)
    blocks = [sum(3 << (2 * int(s)) for s in part) for part in parts]
    tops = sum(1 << (2 * int(part[-1]) + 1) for part in parts)
    fp = F.col("fp")
    counts = _segment_counts(fp)
    staggered = _segment_counts(F.shiftleft(fp.bitwiseAND(F.lit(_signed(~tops & (1 << 64) - 1))), 1))
    cells = []
    for chosen in combinations(range(len(blocks)), UNCHANGED_BLOCKS):
        mask = F.lit(_signed(sum(blocks[i] for i in chosen)))
        choice = sum(1 << i for i in chosen)
        cells.append(F.struct(F.lit(choice).alias("choice"), F.xxhash64(F.lit(choice), counts.bitwiseAND(mask), staggered.bitwiseAND(mask)).alias("cell")))
    placed = distinct.select("fp", F.explode(F.array(*cells)).alias("at")).select("fp", "at.choice", "at.cell")
    a, b = placed.alias("a"), placed.alias("b")
    left, right = F.col("a.fp"), F.col("b.fp")
    lower_bound = reduce(add, [
        F.abs(F.bit_count(left.bitwiseAND(F.lit(_signed(m)))) - F.bit_count(right.bitwiseAND(F.lit(_signed(m))))) for m in blocks
    ])
    differing = left.bitwiseXOR(right)
    unchanged = reduce(add, [F.when(differing.bitwiseAND(F.lit(_signed(m))) == 0, 1 << i).otherwise(0) for i, m in enumerate(blocks)])
    beyond = unchanged
    for _ in range(UNCHANGED_BLOCKS):
        beyond = beyond.bitwiseAND(beyond - 1)
    met = (
        (F.col("a.cell") == F.col("b.cell"))
        & (left < right)
        & (lower_bound <= max_bits)
        & (F.bit_count(differing) <= max_bits)
        & (F.col("a.choice") == unchanged - beyond)
    )
    # The file behind ``distinct`` is small, but each of its rows has a row in many cells: too much to broadcast.
    return a.join(b.hint("merge"), met).select(left.alias("u"), right.alias("v"))


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row for each row of ``docs``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id reachable over links. A NULL
    or empty text has fingerprint zero and is linked like any other. A NULL
    doc_id is never a component_id, unless a whole component has no other.
    """
    # Sort-merge joins by request: every table here grows with the documents, but its file looks small enough to broadcast.
    rows = stage(docs.select("doc_id", _fingerprints(shingle_words)("text").alias("fp")), "fingerprints")
    distinct = stage(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    clusters = connected_components(distinct.select(F.col("fp").alias("node")), linked_fingerprints(distinct, max_bits))
    clusters = clusters.join(distinct.withColumnRenamed("fp", "node").hint("merge"), "node")
    clusters = stage(clusters, "fingerprints")
    # Written first, so that the join has a shuffle of its own, in which a very large component is split.
    smallest = stage(clusters.groupBy("cluster").agg(F.min("first_id").alias("component_id")), "fingerprints")
    named = clusters.join(smallest.hint("merge"), "cluster").select(F.col("node").alias("fp"), "component_id")
    return rows.join(named.hint("merge"), "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the document of smallest doc_id of each component, all columns unchanged.

    Rows without a doc_id stay: nothing can name them as copies.
    """
    copies = near_copies(docs, shingle_words, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies.hint("shuffle_hash"), "doc_id", "left_anti").select(*[f"`{c}`" for c in docs.columns])


def document_near_copies(spark, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return near_copies(read_table(spark, data_dir, "documents"))

"""Exact duplicates: two passes over a Bloom filter, then a shuffle of suspects only.

Texts count as equal when they are identical after each run of ASCII white
space became one space; a NULL text counts as empty. The first pass hashes
every text into the cells of a filter and keeps the cells hit more than once.
The second pass tests every document against them: a document alone in its
cell has no copy and passes straight through, and only the others are shuffled
by their SHA-256.

The filter has 16 cells for each document, up to 2**30. Only its 64-bit words
with a repeated cell are broadcast, at most 2**24 of them. Beyond about 10**8
documents it fills up gradually: more rows are shuffled, the result is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canvass.llm.common import SPACE, free_name, read_table
from canvass.sources.storage import stage

MAX_CELLS = 1 << 30


def text_digest(text: Column) -> Column:
    """SHA-256, as lowercase hex, of the text with white space unified."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ").cast("binary"), 256)


def _repeated_cells(digests: DataFrame, digest: str, cells: int) -> DataFrame:
    """First pass: ``(word, bits)`` of the filter, a bit being set if its cell was hit twice or more."""
    hit = digests.groupBy(F.pmod(F.xxhash64(digest), F.lit(cells)).alias("cell")).agg(F.count(F.lit(1)).alias("n"))
    bit = F.expr("shiftleft(1L, cast(cell & 63 as int))")
    return hit.where("n > 1").groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))


def _tested(rows: DataFrame, digest: str, flag: str, n_rows: int) -> DataFrame:
    """Second pass: ``rows`` with ``flag``, true where another row may have the same digest."""
    cells = min(MAX_CELLS, 1 << (16 * max(n_rows, 64) - 1).bit_length())
    seen = _repeated_cells(rows.select(digest), digest, cells).select(
        F.col("word").alias(word := free_name(rows, "word")), F.col("bits").alias(bits := free_name(rows, "bits"))
    )
    cell = F.pmod(F.xxhash64(digest), F.lit(cells))
    tested = rows.join(F.broadcast(seen), F.shiftright(cell, 6) == F.col(word), "left")
    is_set = F.call_function("getbit", F.coalesce(F.col(bits), F.lit(0).cast("long")), (cell.bitwiseAND(F.lit(63))).cast("int"))
    return tested.withColumn(flag, is_set == 1).drop(word, bits)


def exact_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)``, one row for each row of ``docs``.

    ``keep_id`` is the smallest doc_id with an equal text. Exactly one row of
    each text has ``kept``: where rows repeat that doc_id, one of them. A NULL
    doc_id comes after all others. No other column of ``docs`` is read; an
    empty table gives an empty result.
    """
    rows = stage(
        docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256"), F.monotonically_increasing_id().alias("row")),
        "text_digests",
    )
    tested = _tested(rows, "text_sha256", "suspect", rows.count())
    alone = tested.where(~F.col("suspect")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256"
    )
    suspects = tested.where("suspect")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    groups = suspects.groupBy("text_sha256").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("group_size"))
    # One row per text meets all its copies. The groups are written first, so that the join has a
    # shuffle of its own, in which adaptive execution splits a text with very many copies.
    shared = suspects.join(stage(groups, "text_digests"), "text_sha256").select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256"
    )
    return alone.unionByName(shared)


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, the one with the smallest doc_id, all columns unchanged.

    Suspects are reduced to one row per text before they are shuffled, so a
    text with very many copies costs each task one row.
    """
    digest, suspect = free_name(docs, "digest"), free_name(docs, "suspect")
    tested = _tested(docs.withColumn(digest, text_digest(F.col("text"))), digest, suspect, docs.count())
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    first = tested.where(suspect).groupBy(digest).agg(F.min_by(row, F.struct(F.col("doc_id").isNull(), "doc_id")).alias("row"))
    return tested.where(~F.col(suspect)).select(*[f"`{c}`" for c in docs.columns]).unionByName(first.select("row.*"))


def document_copies(spark, data_dir: str) -> DataFrame:
    """Exact copies among all documents: which row of each text stays, and how many share it."""
    return exact_copies(read_table(spark, data_dir, "documents"))


DOCUMENT_COPIES_SQL = r"""
with hashed as (
    select doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) as text_sha256
    from documents
)
select doc_id,
       min(doc_id) over (partition by text_sha256) as keep_id,
       count(*) over (partition by text_sha256) as group_size,
       doc_id = min(doc_id) over (partition by text_sha256) as kept,
       text_sha256
from hashed
"""

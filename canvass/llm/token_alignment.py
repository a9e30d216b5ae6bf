"""Which tokens of two tokenizers cover the same stretches of text, and how common each pairing is.

Both tokenizers cut a text into tokens whose bytes, joined, give the text back.
Wherever tokens of both end at the same byte, the text is cut into groups, and
each token of one side is linked with each token of the other in its group.

The links are kept as an inverted index. Tasks work through their documents in
blocks; for each pair of ids a block stores the documents that hold the pair as
compressed bitmaps, one for each binary digit of how often they hold it
(multiplicity planes). The planes OR-merged and counted give a pair's documents,
and weighted by their digits its links. Sums over all blocks are then handed
back through the same postings, so that each document learns how common its own
links are, and no row of a single link ever leaves a task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from canvass.llm.common import read_table
from canvass.llm.tokens import Tokenizer
from canvass.sources.storage import stage

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
# Documents are numbered within their block in two bytes. A block also ends once it holds this many tokens.
BLOCK_DOCS = 1 << 16
BLOCK_TOKENS = 4_000_000
# Characters that are tokenised at once.
BATCH_CHARS = 2_000_000


@dataclass
class TokenizerPair:
    """A byte-level tokenizer (``a``) and a piece tokenizer (``b``), carried to the tasks as their files' content."""

    a: Tokenizer
    pieces: bytes

    @classmethod
    def load(cls, folder: str | None = None) -> TokenizerPair:
        """From the two vocabulary files in ``folder``, by default the one that TOKENIZER_DIR names."""
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError("give the folder of the vocabulary files, or set TOKENIZER_DIR")
        with open(os.path.join(folder, PIECE_FILE), "rb") as pieces:
            return cls(Tokenizer.from_json(os.path.join(folder, BYTE_LEVEL_FILE)), pieces.read())

    def __getstate__(self) -> dict:
        return {"a": self.a, "pieces": self.pieces}

    @cached_property
    def b(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.pieces)

    @cached_property
    def a_bytes(self) -> list[bytes]:
        table = [b""] * (max(self.a.ranks.values()) + 1)
        for token, i in self.a.ranks.items():
            table[i] = token
        return table

    @cached_property
    def b_bytes(self) -> list[bytes]:
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        return [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]

    def encode(self, texts: Sequence[str | None]) -> list[tuple[list[int], list[int]]]:
        """Each text's ids on both sides; none where either side does not give the text's bytes back."""
        given = [i for i, text in enumerate(texts) if text]
        out: list[tuple[list[int], list[int]]] = [([], [])] * len(texts)
        for i, b in zip(given, self.b.encode([texts[i] for i in given], num_threads=1), strict=True):
            spaced = " " + texts[i]
            a = self.a.encode(spaced)
            if b"".join(map(self.a_bytes.__getitem__, a)) == spaced.encode() == b"".join(map(self.b_bytes.__getitem__, b)):
                out[i] = a, b
        return out


@dataclass
class Aligned:
    """Tokens of several documents on both sides, and the groups that their shared ends cut them into."""

    a: np.ndarray
    b: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    group_doc: np.ndarray

    @classmethod
    def of(cls, encoded: list[tuple[list[int], list[int]]], a_len: np.ndarray, b_len: np.ndarray) -> Aligned:
        a = np.fromiter(chain.from_iterable(ids for ids, _ in encoded), np.int64)
        b = np.fromiter(chain.from_iterable(ids for _, ids in encoded), np.int64)
        # Both sides of a document have equal bytes, so the documents' ends are shared ends as well.
        a_end, b_end = np.cumsum(a_len[a]), np.cumsum(b_len[b])
        a_cut, b_cut = np.isin(a_end, b_end, assume_unique=True), np.isin(b_end, a_end, assume_unique=True)
        a_doc = np.repeat(np.arange(len(encoded)), [len(ids) for ids, _ in encoded])
        return cls(a, b, np.cumsum(a_cut) - a_cut, np.cumsum(b_cut) - b_cut, a_doc[a_cut])

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        n = len(self.group_doc)
        return np.bincount(self.a_group, minlength=n), np.bincount(self.b_group, minlength=n)

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """``(a id, b id, document, times)``; a pair may come several times.

        Groups with several tokens on both sides are first reduced to their
        distinct ids, so that a long run of one token does not square.
        """
        n_a, n_b = self.sizes
        wide = (n_a > 1) & (n_b > 1)
        a, a_group, a_times = _distinct(self.a, self.a_group, wide)
        b, b_group, b_times = _distinct(self.b, self.b_group, wide)
        per_group = np.bincount(b_group, minlength=len(wide))
        first = np.cumsum(per_group) - per_group
        partners = per_group[a_group]
        at = np.repeat(first[a_group] - np.cumsum(partners) + partners, partners) + np.arange(partners.sum())
        return np.repeat(a, partners), b[at], np.repeat(self.group_doc[a_group], partners), np.repeat(a_times, partners) * b_times[at]

    def written(self) -> np.ndarray:
        """All ids as ``4 * id + sign``, a document's groups in order, ids of ``a`` before those of ``b``.

        Signs: 0 ``,`` within a side; 1 ``|`` between sides; 2 ``;`` between groups; 3 nothing, at the end of a document.
        """
        n_a, n_b = self.sizes
        a_first, b_first = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
        out = np.empty(len(self.a) + len(self.b), np.int64)
        out[np.arange(len(self.a)) + b_first[self.a_group]] = 4 * self.a
        out[np.arange(len(self.b)) + (a_first + n_a)[self.b_group]] = 4 * self.b
        ends = np.cumsum(n_a + n_b) - 1
        out[ends - n_b] += 1
        out[ends] += np.where(np.append(np.diff(self.group_doc) > 0, True), 3, 2)[: len(ends)]
        return out


def _distinct(ids: np.ndarray, group: np.ndarray, wide: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(id, group, times)`` by group, with repeated ids of wide groups counted together."""
    in_wide = wide[group]
    if not in_wide.any():
        return ids, group, np.ones(len(ids), np.int64)
    keys, times = np.unique((group[in_wide] << 32) | ids[in_wide], return_counts=True)
    groups = np.concatenate([group[~in_wide], keys >> 32])
    order = np.argsort(groups, kind="stable")
    all_ids = np.concatenate([ids[~in_wide], keys & 0xFFFFFFFF])
    return all_ids[order], groups[order], np.concatenate([np.ones((~in_wide).sum(), np.int64), times])[order]


def _bitmaps(docs: np.ndarray, sizes: np.ndarray, n_docs: int) -> pa.Array:
    """Sets of documents, ``sizes`` of them in turn, each as the shorter of a list of numbers and a bitmap."""
    width = -(-n_docs // 8)
    data, lengths = docs.astype("<u2").tobytes(), 2 * sizes
    ends = np.cumsum(lengths)
    parts, done = [], 0
    for i in np.flatnonzero(lengths >= width):
        start, end = ends[i] - lengths[i], ends[i]
        bits = np.zeros(8 * width, np.uint8)
        bits[docs[start // 2 : end // 2]] = 1
        parts += [data[done:start], np.packbits(bits).tobytes()]
        done = end
    offsets = np.concatenate([[0], np.cumsum(np.minimum(lengths, width))]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(b"".join([*parts, data[done:]]))])


def _members(bitmap: bytes, n_docs: int) -> np.ndarray:
    """The documents of one set written by ``_bitmaps``."""
    if len(bitmap) == -(-n_docs // 8):
        return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
    return np.frombuffer(bitmap, "<u2").astype(np.int64)


DOC_FIELDS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
POSTING_FIELDS = "a_id int, b_id int, docs long, links long, planes array<binary>"
INDEX_SCHEMA = f"block long, place int, {DOC_FIELDS}, {POSTING_FIELDS}"
_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<binary>": pa.list_(pa.binary())}
_INDEX_ARROW = pa.schema([(name, _ARROW[kind]) for name, kind in (f.split() for f in INDEX_SCHEMA.split(", "))])


def _postings(block: int, keys: np.ndarray, times: np.ndarray, n_docs: int, b_size: int) -> pa.RecordBatch:
    """A block's links, keyed by ``(pair << 16) + place``, as one row for each pair of ids."""
    order = np.argsort(keys)
    keys, times = keys[order], times[order]
    new = np.flatnonzero(np.diff(keys, prepend=-1))
    keys, times = keys[new], np.add.reduceat(times, new)
    pair_of = keys >> 16
    starts = np.flatnonzero(np.diff(pair_of, prepend=-1))
    n_of = np.diff(np.append(starts, len(keys)))
    # One entry for each document and each binary digit set in its number of links.
    digits = [np.flatnonzero((times >> d) & 1) for d in range(int(times.max()).bit_length())]
    entry = np.concatenate(digits)
    plane = (np.repeat(np.arange(len(starts)), n_of)[entry] << 6) | np.repeat(np.arange(len(digits)), [len(d) for d in digits])
    order = np.argsort(plane, kind="stable")
    plane, places = plane[order], keys[entry[order]] & 0xFFFF
    # Planes without documents are kept, empty, so that a plane's place in the list is its digit.
    top = np.zeros(len(starts), np.int64)
    np.maximum.at(top, plane >> 6, (plane & 63) + 1)
    first = np.cumsum(top) - top
    sizes = np.bincount(first[plane >> 6] + (plane & 63), minlength=int(top.sum()))
    planes = pa.ListArray.from_arrays(pa.array(np.append(first, top.sum()), pa.int32()), _bitmaps(places, sizes, n_docs))
    pairs = pair_of[starts]
    return _index_rows(
        len(starts), block=np.full(len(starts), block), a_id=pairs // b_size, b_id=pairs % b_size, docs=n_of, links=np.add.reduceat(times, starts), planes=planes
    )


def _index_rows(n: int, **columns) -> pa.RecordBatch:
    """Rows of the index with the given columns and NULL in the others."""
    arrays = []
    for field in _INDEX_ARROW:
        value = columns.get(field.name)
        arrays.append(pa.nulls(n, field.type) if value is None else value if isinstance(value, pa.Array) else pa.array(value, field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=_INDEX_ARROW)


def link_index(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """The index of all links: a row for each document, and for each block a row for each pair of ids.

    Rows of documents have ``place`` and their own counts; rows of pairs have
    ``a_id``, ``b_id``, how many documents and links hold the pair, and the planes.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_len, b_len = (np.array([len(t) for t in table]) for table in (tokenizers.a_bytes, tokenizers.b_bytes))
        b_size = len(b_len)
        signs = (b",", b"|", b";", b"")
        words = [str(i).encode() + sign for i in range(max(len(a_len), b_size)) for sign in signs]
        block, place, tokens, keys, times = TaskContext.get().partitionId() << 33, 0, 0, [], []
        for ids, texts in _text_batches(batches):
            if place and (place + len(ids) > BLOCK_DOCS or tokens >= BLOCK_TOKENS):
                if keys:
                    yield _postings(block, np.concatenate(keys), np.concatenate(times), place, b_size)
                block, place, tokens, keys, times = block + 1, 0, 0, [], []
            encoded = tokenizers.encode(texts)
            aligned = Aligned.of(encoded, a_len, b_len)
            n_a, n_b = aligned.sizes
            written, at, hashes = aligned.written(), 0, []
            for a, b in encoded:
                end = at + len(a) + len(b)
                hashes.append(hashlib.sha256(b"".join(map(words.__getitem__, written[at:end].tolist()))).hexdigest() if a else "")
                at = end
            links = np.zeros(len(ids), np.int64)
            np.add.at(links, aligned.group_doc, n_a * n_b)
            yield _index_rows(
                len(ids), block=np.full(len(ids), block), place=np.arange(place, place + len(ids)), doc_id=ids,
                n_a=[len(a) for a, _ in encoded], n_b=[len(b) for _, b in encoded],
                n_groups=np.bincount(aligned.group_doc, minlength=len(ids)), n_links=links, groups_sha256=hashes,
            )
            if len(written):
                a, b, doc, n = aligned.links()
                keys.append(((a * b_size + b) << 16) | (doc + place))
                times.append(n)
            place, tokens = place + len(ids), tokens + len(written)
        if keys:
            yield _postings(block, np.concatenate(keys), np.concatenate(times), place, b_size)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, INDEX_SCHEMA)


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """``(doc_ids, texts)`` in runs of bounded length; a longer text is a run of its own."""
    for batch in batches:
        texts = batch.column("text").to_pylist()
        start, chars = 0, 0
        for i, text in enumerate(texts):
            chars += len(text or "")
            if chars >= BATCH_CHARS or i + 1 == len(texts):
                yield batch.column("doc_id").slice(start, i + 1 - start), texts[start : i + 1]
                start, chars = i + 1, 0


def pair_counts(index: DataFrame) -> DataFrame:
    """``(a_id, b_id, docs, links)``: in how many documents, and how often, each pair of ids is linked."""
    return index.where("a_id is not null").groupBy("a_id", "b_id").agg(F.sum("docs").alias("docs"), F.sum("links").alias("links"))


def aligned_documents(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """One row for each row of ``docs``: how its tokens line up, and how common its links are.

    * ``n_a``, ``n_b``, ``n_groups``, ``n_links``: tokens on either side, groups, and links.
    * ``n_best``: links whose pair is in as many documents as any pair with the same ``a`` id.
    * ``count_sum``: the documents of the links' pairs, summed over the links.
    * ``groups_sha256``: SHA-256 of the groups written as ``a,a|b;a|b,b``.

    Texts that are NULL, empty or not given back byte for byte by both
    tokenizers have no tokens: zeros and an empty hash. A repeated row counts
    as a document of its own; other columns are not read.
    """
    index = stage(link_index(docs, tokenizers), "token_links")
    counts = stage(pair_counts(index), "token_pairs")
    best = counts.groupBy("a_id").agg(F.max("docs").alias("most"))
    known = counts.join(best, "a_id").select("a_id", "b_id", F.col("docs").alias("count"), (F.col("docs") == F.col("most")).alias("best"))
    postings = index.where("a_id is not null").select("block", "a_id", "b_id", "planes").join(known, ["a_id", "b_id"])
    postings = postings.select(F.col("block").alias("of_block"), "count", "best", "planes")
    own = index.where("a_id is null").select("block", "place", *[f.split()[0] for f in DOC_FIELDS.split(", ")])

    def score(own: pa.Table, postings: pa.Table) -> pa.Table:
        n_docs = own.num_rows
        sums, bests = np.zeros(n_docs, np.int64), np.zeros(n_docs, np.int64)
        for batch in postings.to_batches():
            for count, best, planes in zip(*(batch.column(c).to_pylist() for c in ("count", "best", "planes")), strict=True):
                for digit, bitmap in enumerate(planes):
                    places = _members(bitmap, n_docs)
                    sums[places] += count << digit
                    if best:
                        bests[places] += 1 << digit
        at = own.column("place").to_numpy()
        return own.drop_columns(["block", "place"]).append_column("n_best", pa.array(bests[at])).append_column("count_sum", pa.array(sums[at]))

    scored = own.groupBy("block").cogroup(postings.groupBy("of_block")).applyInArrow(score, f"{DOC_FIELDS}, n_best long, count_sum long")
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark, data_dir: str) -> DataFrame:
    """How a byte-level and a piece tokenizer line up in all documents."""
    return aligned_documents(read_table(spark, data_dir, "documents"), TokenizerPair.load())

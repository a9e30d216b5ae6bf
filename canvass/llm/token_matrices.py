"""Documents as rows of token ids, packed by best-fit decreasing.

Documents are tokenised, cut into pieces no longer than a row, and placed
longest first, each into the row with the least room that still holds it. A
segment tree over the amounts of room finds that row in logarithmic time
(Ding et al., "Fewer truncations improve language modeling", ICML 2024). Only
documents longer than a row are cut, and nothing is lost.

Each task tokenises and packs its own documents in batches of bounded size;
texts are neither shuffled nor kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from canvass.llm.common import read_table
from canvass.llm.tokens import Tokenizer

ROW_TOKENS = 2048
# Tokens that a task packs together. The last rows of a batch may stay part empty.
BATCH_TOKENS = 4_000_000
ROWS_AT_ONCE = 256


class RoomTree:
    """How many open rows have each amount of room, as sums over a binary tree."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.rows = [0] * (2 * self.leaves)

    def add(self, room: int, rows: int = 1) -> None:
        node = room + self.leaves
        while node:
            self.rows[node] += rows
            node >>= 1

    def least(self, size: int) -> int | None:
        """The least amount of room that some row has and that holds ``size``."""
        node = size + self.leaves
        while not self.rows[node]:
            # Climb past right edges, then try the subtree to the right.
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.rows[2 * node] else 2 * node + 1
        return node - self.leaves


def best_fit_decreasing(sizes: Sequence[int], row_tokens: int) -> list[list[int]]:
    """Rows as lists of the numbers of the pieces in them, each piece no longer than ``row_tokens``."""
    rows: list[list[int]] = []
    tree, by_room = RoomTree(row_tokens), [[] for _ in range(row_tokens + 1)]
    for piece in np.argsort(-np.asarray(sizes, dtype=np.int64), kind="stable").tolist():
        room = tree.least(sizes[piece])
        if room is None:
            room, row = row_tokens, len(rows)
            rows.append([])
        else:
            row = by_room[room].pop()
            tree.add(room, -1)
        rows[row].append(piece)
        left = room - sizes[piece]
        if left:
            by_room[left].append(row)
            tree.add(left)
    return rows


def token_rows(docs: DataFrame, tokenizer: Tokenizer, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Fixed-length rows of token ids, ready to be read as a matrix.

    * ``row_id``, and ``tokens``, how many of the row's ids belong to documents.
    * ``input_ids`` and ``position_ids``: ``row_tokens`` little-endian unsigned
      integers each, of two bytes, or of four if the vocabulary or the row is
      larger than 65,536. Positions start again at 0 with each segment. The
      rest of the row holds the end mark, at position 0.
    * ``cu_seqlens``: where segments begin, and the end of the last.
    * ``doc_ids`` and ``first_tokens``: each segment's document, and where in
      that document it begins.

    Every document ends with the end mark. NULL and empty texts have no ids and
    are in no row; a repeated row is packed as often as it occurs.
    """
    end_id = tokenizer.end_id
    number = np.dtype("<u2" if max(end_id, row_tokens) < 1 << 16 else "<u4")

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_id = TaskContext.get().partitionId() << 33
        pieces: list[tuple[int | None, int, np.ndarray]] = []
        waiting = 0

        def flush() -> Iterator[pd.DataFrame]:
            nonlocal next_id
            packed = best_fit_decreasing([len(p[2]) for p in pieces], row_tokens)
            for start in range(0, len(packed), ROWS_AT_ONCE):
                out = []
                for row in packed[start : start + ROWS_AT_ONCE]:
                    ids, positions = np.full(row_tokens, end_id, number), np.zeros(row_tokens, number)
                    bounds = np.concatenate([[0], np.cumsum([len(pieces[i][2]) for i in row])])
                    for i, at, to in zip(row, bounds, bounds[1:]):
                        ids[at:to] = pieces[i][2]
                        positions[at:to] = np.arange(to - at)
                    segments = [pieces[i][0] for i in row], [pieces[i][1] for i in row]
                    out.append((next_id, int(bounds[-1]), ids.tobytes(), positions.tobytes(), bounds.tolist(), *segments))
                    next_id += 1
                yield pd.DataFrame(out, columns=["row_id", "tokens", "input_ids", "position_ids", "cu_seqlens", "doc_ids", "first_tokens"])
            pieces.clear()

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                ids = np.array(tokenizer.ids(text), number)
                for at in range(0, len(ids), row_tokens):
                    pieces.append((None if doc_id is pd.NA else int(doc_id), at, ids[at : at + row_tokens]))
                waiting += len(ids)
                if waiting >= BATCH_TOKENS:
                    yield from flush()
                    waiting = 0
        if pieces:
            yield from flush()

    schema = "row_id long, tokens long, input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, first_tokens array<long>"
    return docs.select("doc_id", "text").mapInPandas(pack, schema)


def document_token_rows(spark, data_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids."""
    return token_rows(read_table(spark, data_dir, "documents"), Tokenizer.load())

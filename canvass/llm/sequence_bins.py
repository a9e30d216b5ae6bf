"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents are placed longest first, each into the open sequence that it fills
best. When none has room, a new one is opened at the permitted length that
costs least for each token it can still expect. At the end each sequence
shrinks to the smallest permitted length that holds its contents.

Every task packs its own documents in batches of bounded size, so nothing is
shuffled and no text leaves the task; only lengths are kept in memory.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from canvass.llm.common import read_table
from canvass.llm.tokens import Tokenizer

LENGTHS = (512, 1024, 2048, 4096, 8192)
# Pieces that a task packs together. The last few sequences of a batch may stay part empty.
BATCH_PIECES = 50_000


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: linear layers, attention, and a fixed part."""
    return length * (1 + length / 65_536) + 16


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS, cost: Callable[[int], float] = sequence_cost) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Bin number and offset of each size, and the length of each bin.

    No size may exceed the largest length. Equal sizes are placed in the order given.
    """
    lengths = sorted(lengths)
    sizes = np.asarray(sizes, dtype=np.int64)
    order = np.argsort(-sizes, kind="stable")
    rising = sizes[order][::-1]
    volume = np.concatenate([[0], np.cumsum(rising)])
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used: list[int] = []
    open_bins: dict[int, list[int]] = {}  # by room left
    rooms = 0  # bit r is set if an open bin has room r
    for at, item in enumerate(order):
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            waiting = len(sizes) - at - 1  # these are the first ones of ``rising``

            def cost_of_token(length: int, size: int = size, waiting: int = waiting) -> float:
                fit = min(waiting, int(np.searchsorted(rising, length - size, "right")))
                return cost(length) / (size + min(length - size, int(volume[fit])))

            room = min((x for x in lengths if x >= size), key=cost_of_token)
            chosen = len(used)
            used.append(0)
        bins[item], offsets[item] = chosen, used[chosen]
        used[chosen] += size
        if room > size:
            open_bins.setdefault(room - size, []).append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets, [lengths[bisect_right(lengths, u - 1)] for u in used]


def packed_documents(docs: DataFrame, tokenizer: Tokenizer, lengths: Sequence[int] = LENGTHS) -> DataFrame:
    """Where each piece of each document goes, one row for each piece.

    ``sequence_id``, its ``capacity`` (one of ``lengths``), the ``doc_id``, the
    piece's number, its ``first_token`` within the document, its ``tokens`` and
    its ``position`` within the sequence. Documents longer than the largest
    length are cut into pieces that follow each other without a gap; each
    document's last token is the end mark. Documents without text take no room
    and have no row. A repeated row is packed as often as it occurs.
    """
    longest = max(lengths)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        next_id = TaskContext.get().partitionId() << 33
        waiting: list[tuple] = []

        def flush() -> pd.DataFrame:
            nonlocal next_id
            out = pd.DataFrame(waiting, columns=["doc_id", "piece", "first_token", "tokens"])
            bins, offsets, capacities = pack(out["tokens"].to_numpy(), lengths)
            out.insert(0, "sequence_id", next_id + bins)
            out.insert(1, "capacity", np.array(capacities, dtype=np.int64)[bins])
            out["position"] = offsets
            out["doc_id"] = out["doc_id"].astype("Int64")
            next_id += len(capacities)
            waiting.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"], strict=True):
                size = len(tokenizer.ids(text))
                for piece, start in enumerate(range(0, size, longest)):
                    waiting.append((doc_id, piece, start, min(longest, size - start)))
                    if len(waiting) >= BATCH_PIECES:
                        yield flush()
        if waiting:
            yield flush()

    schema = "sequence_id long, capacity long, doc_id long, piece long, first_token long, tokens long, position long"
    return docs.select("doc_id", "text").mapInPandas(place, schema)


def document_sequences(spark, data_dir: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 8192 tokens."""
    return packed_documents(read_table(spark, data_dir, "documents"), Tokenizer.load())

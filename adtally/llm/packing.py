"""Packing tokenized documents into training sequences of fixed length.

Runs of a full sequence are cut off each document where it is read; only the rest of each document
has to be packed. Rests are dealt at random into groups of a few thousand and each group is packed on
its own, largest first into the first sequence with room. A tournament tree over the room left in
each sequence finds that one in logarithmic time. Gaps worth it are then filled by cutting up the
emptiest sequences, and what is left over in a group is cut into sequences whose lengths are powers
of two, which need no padding.

A null text counts as empty: it still has its end id. Rows that repeat an id are packed as documents
of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from adtally.llm.tokens import encoder

DOCS_PER_GROUP = 4096
# Gaps below this many tokens are padded: not worth cutting a document for.
LEAST_CUT = 8
PART = "grp int, doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids_crc32 bigint, ids binary"
PIECE = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
         "sequence_id bigint, offset bigint")


class RoomTree:
    """Tournament tree over the room left in each bin; all bins exist and are empty at first."""

    def __init__(self, bins: int, capacity: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.room = [capacity] * (2 * self.leaves)

    def place(self, size: int) -> int:
        """Put an item of at most the capacity into the first bin with room, and return that bin."""
        room, node = self.room, 1
        while node < self.leaves:
            node *= 2
            if room[node] < size:
                node += 1
        room[node] -= size
        found = node - self.leaves
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found


def pack(sizes: list[int], capacity: int, least_cut: int = LEAST_CUT) -> list[list[tuple[int, int, int]]]:
    """Bins of pieces ``(item, start, length)`` that hold every item of 1 to ``capacity`` whole or cut."""
    tree, bins = RoomTree(len(sizes), capacity), []
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = tree.place(sizes[item])
        if at == len(bins):
            bins.append([])
        bins[at].append((item, 0, sizes[item]))
    room = {at: capacity - sum(piece[2] for piece in held) for at, held in enumerate(bins)}
    order = sorted((at for at in room if room[at] >= least_cut), key=room.__getitem__)
    while len(order) > 1:
        to, source = order[0], order[-1]
        item, start, length = bins[source].pop()
        moved = min(length, room[to])
        bins[to].append((item, start + length - moved, moved))
        if moved < length:
            bins[source].append((item, start, length - moved))
        room[to] -= moved
        room[source] += moved
        if not room[to]:
            order.pop(0)
        if not bins[source]:
            order.pop()
    if order:
        left = bins[order[0]]
        bins[order[0]] = []
        bins += _powers_of_two(left)
    return [held for held in bins if held]


def _powers_of_two(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    total, bins = sum(piece[2] for piece in pieces), []
    queue = pieces[::-1]
    for power in reversed(range(total.bit_length())):
        room = total & (1 << power)
        held = []
        while room:
            item, start, length = queue.pop()
            taken = min(length, room)
            held.append((item, start, taken))
            if taken < length:
                queue.append((item, start + taken, length - taken))
            room -= taken
        if held:
            bins.append(held)
    return bins


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, spaces_kept: bool, capacity: int = 1024,
                   docs_per_group: int = DOCS_PER_GROUP) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence, and its ids' checksum."""
    groups = max(1, -(-docs.count() // docs_per_group))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer, spaces_kept)
        deal = np.random.default_rng(TaskContext.get().partitionId())
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                ids = np.append(encode.ids(text), encode.dtype.type(end_id))
                for start in range(0, len(ids), capacity):
                    part = ids[start : start + capacity]
                    full = len(part) == capacity
                    crc = zlib.crc32(part.astype("<u4")) if full else None
                    rows.append((doc_id, start, len(part), len(ids), crc, None if full else part.tobytes()))
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids"])
            out.insert(0, "grp", deal.integers(groups, size=len(out)))
            yield out.astype({"doc_id": "Int64", "ids_crc32": "Int64"})

    def pack_group(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        whole = parts["ids"].isna()
        full, rest = parts[whole], parts[~whole].reset_index(drop=True)
        first = int(key[0]) << 32
        done = full.assign(sequence_id=first + np.arange(len(full)), offset=0)
        dtype = encoder(tokenizer, spaces_kept).dtype
        ids = [np.frombuffer(part, dtype) for part in rest["ids"]]
        at, starts, lengths, crcs, sequences, offsets = [], [], [], [], [], []
        for number, held in enumerate(pack([len(part) for part in ids], capacity), first + len(full)):
            offset = 0
            for item, start, length in held:
                at.append(item)
                starts.append(start)
                lengths.append(length)
                crcs.append(zlib.crc32(ids[item][start : start + length].astype("<u4")))
                sequences.append(number)
                offsets.append(offset)
                offset += length
        packed = rest.iloc[at].reset_index(drop=True)
        packed = packed.assign(start=packed["start"] + np.array(starts, np.int64), length=lengths,
                               ids_crc32=crcs, sequence_id=sequences, offset=offsets)
        columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        return pd.concat([done[columns], packed[columns]]) if len(done) else packed[columns]

    parts = docs.select("doc_id", "text").mapInPandas(cut, PART)
    return parts.groupBy("grp").applyInPandas(pack_group, PIECE)

"""Passages that repeat across documents, found exactly and cut out of all documents but the first.

A byte is removed if it lies in a string of ``length`` bytes that also starts in a document with a smaller
``doc_id``. Texts are UTF-8 bytes; matches never cross documents and are judged on the input.

Equal strings have the same smallest hash among the shorter grams inside them. So each document is cut into
stretches of strings with one such hash, and:

1. hashes that occur in one document only are found by counting; strings with those can't repeat;
2. the other stretches meet those with the same hash, where their suffixes are sorted and the common
   prefixes of neighbours tell equal strings and the smallest ``doc_id`` that has each;
3. what was found goes back to the documents, which are cut.

Documents travel in blocks of a few megabytes. A block sends a stretch once, however many of its documents
repeat it, and stretches with a very common hash are spread out string by string, so a passage that a
third of all documents share fills no task.

A null text counts as empty. A null id counts as larger than all others. Rows that repeat an id do not
remove each other's text.
"""

from __future__ import annotations

from array import array
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from adtally.llm import tallies
from adtally.llm.suffixes import common_prefixes, joined_symbols, sorted_suffixes

BLOCK_BYTES = 4 << 20
# Positions hashed at once: their arrays fit in the processor's cache.
STEP = 1 << 16
# Strings in a stretch at most; longer ones come from texts that repeat themselves.
MAX_STRETCH = 64
# Stretches whose suffixes are sorted at once, in bytes, unless more share a hash.
SORT_BYTES = 1 << 20
LAST_ID = np.iinfo(np.int64).max
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
FOUND = np.dtype([("stretch", "<i4"), ("from", "<i4"), ("to", "<i4")])


def _gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on."""
    hashes, held = (data.astype(np.uint64) + np.uint64(1)) * MIX[1], 1
    while held < size:
        step = min(held, size - held)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> np.uint64(29))) * MIX[0] + hashes[step:]
        held += step
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIX[1]
    return hashes ^ (hashes >> np.uint64(29))


def _smallest(hashes: np.ndarray, size: int) -> np.ndarray:
    """The smallest of each ``size`` neighbouring hashes."""
    held = 1
    while held < size:
        step = min(held, size - held)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        held += step
    return hashes


def _evenly(least: np.ndarray) -> np.ndarray:
    """Another hash for each smallest one: these are mostly low, and would crowd into the first of the ranges that count them."""
    mixed = (least ^ (least >> np.uint64(32))) * MIX[0]
    return mixed ^ (mixed >> np.uint64(29))


def _string_hashes(data: bytes, length: int) -> np.ndarray:
    """For the string from each position on, the smallest hash of the shorter grams inside it."""
    gram = max(1, length // 2)
    return _smallest(_gram_hashes(np.frombuffer(data, np.uint8), gram), length - gram + 1)


class Repeated(NamedTuple):
    """Places of a block's repeated stretches, and the distinct ones among these."""

    starts: np.ndarray
    numbers: np.ndarray  # which distinct stretch lies at each start
    firsts: np.ndarray  # where each distinct one starts first
    sizes: np.ndarray  # its strings
    docs: np.ndarray  # its first document
    places: np.ndarray  # the hash that decides where it is compared


class Block:
    """Some documents in ascending order of id, and their stretches of strings with one smallest hash."""

    def __init__(self, docs: pd.DataFrame, length: int):
        ids = docs["doc_id"].astype("Int64").fillna(LAST_ID).to_numpy(np.int64)
        texts = [text or b"" for text in docs["text"]]
        order = sorted(range(len(ids)), key=lambda at: (ids[at], texts[at]))
        self.length, self.rows, self.ids = length, docs.iloc[order], ids[order]
        self.data = b"".join(texts[at] for at in order)
        self.ends = np.cumsum([len(texts[at]) for at in order])
        parts = [self._stretches(at) for at in range(0, max(1, len(self.data) - length + 1), STEP)]
        self.starts, self.stops, self.hashes = map(np.concatenate, zip(*parts))
        self.doc = np.searchsorted(self.ends, self.starts, "right")
        self.distinct, self.which = np.unique(self.hashes, return_inverse=True)

    def _stretches(self, at: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data = self.data[at : at + STEP + self.length - 1]
        if len(data) < self.length:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
        least = _string_hashes(data, self.length)
        whole = np.ones(len(least) + 2, bool)  # strings that lie in one document
        whole[0] = whole[-1] = False
        first, last = np.searchsorted(self.ends, [at, at + len(data)], "right")
        for end in self.ends[first:last] - at:
            whole[max(1, end - self.length + 2) : end + 1] = False
        new = np.append(True, least[1:] != least[:-1])
        starts = np.flatnonzero(whole[1:-1] & (new | ~whole[:-2]))
        stops = np.flatnonzero(whole[1:-1] & (np.append(new[1:], True) | ~whole[2:])) + 1
        pieces = -(-(stops - starts) // MAX_STRETCH)
        piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + piece * MAX_STRETCH
        stops = np.minimum(np.repeat(stops, pieces), starts + MAX_STRETCH)
        return starts + at, stops + at, _evenly(least[starts])

    def weights(self) -> np.ndarray:
        """For each distinct hash 1, or 2 if several documents of the block have it."""
        low, high = np.full(len(self.distinct), len(self.ends)), np.zeros(len(self.distinct), np.int64)
        np.minimum.at(low, self.which, self.doc)
        np.maximum.at(high, self.which, self.doc)
        return 1 + (high > low)

    def repeated(self, totals: np.ndarray, spread_from: int) -> Repeated:
        """Stretches whose hash other documents have too."""
        of_all = totals[self.which]
        # By hash, as equal stretches have equal ones: only those of one hash are held as texts at a time.
        keep = np.flatnonzero(of_all > 1)
        keep = keep[np.argsort(self.which[keep], kind="stable")]
        starts, numbers, firsts, sizes, docs, places = (array(kind) for kind in "qiqiqQ")
        known, last = {}, None
        for at in range(0, len(keep), STEP):
            part = keep[at : at + STEP]
            stretches = zip(self.starts[part].tolist(), self.stops[part].tolist(), self.doc[part].tolist(),
                            self.hashes[part].tolist(), (of_all[part] >= spread_from).tolist())
            for start, stop, doc, hashed, spread in stretches:
                if hashed != last:
                    known, last = {}, hashed
                for a, b in ((k, k + 1) for k in range(start, stop)) if spread else ((start, stop),):
                    stretch = self.data[a : b + self.length - 1]
                    number = known.setdefault(stretch, len(docs))
                    if number == len(docs):
                        firsts.append(a)
                        sizes.append(b - a)
                        docs.append(doc)
                        places.append(xxh3_64_intdigest(stretch) if spread else hashed)
                    starts.append(a)
                    numbers.append(number)
        return Repeated(*map(np.array, (starts, numbers, firsts, sizes, docs, places)))

    def texts(self, starts: np.ndarray, sizes: np.ndarray) -> bytes:
        """The stretches of so many strings from these positions on, in a row."""
        ends = starts + sizes + (self.length - 1)
        return b"".join(self.data[a:b] for a, b in zip(starts.tolist(), ends.tolist()))


def _first_holders(stretches: dict[bytes, int], length: int) -> list[np.ndarray]:
    """For each string of each stretch, the smallest id among all stretches that hold it."""
    text = joined_symbols(list(stretches))
    sizes = np.fromiter(map(len, stretches), np.int64, len(stretches)) - length + 1
    offsets = np.cumsum(sizes + length) - (sizes + length)
    owner = np.full(len(text), -1)
    strings = np.repeat(offsets - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    owner[strings] = np.repeat(np.arange(len(sizes)), sizes)
    order = sorted_suffixes(text, length)
    order = order[owner[order] >= 0]
    groups = np.flatnonzero(common_prefixes(text, order, length) < length)
    ids = np.fromiter(stretches.values(), np.int64, len(stretches))
    least = np.minimum.reduceat(ids[owner[order]], groups)
    first = np.empty(len(text), np.int64)
    first[order] = np.repeat(least, np.diff([*groups, len(order)]))
    return np.split(first[strings], np.cumsum(sizes)[:-1])


def _first_hashes(stretches: list[bytes], length: int) -> np.ndarray:
    """The smallest hash in the first string of each stretch, which all its strings have; some strings at a time."""
    hashes, at_once = np.empty(len(stretches), np.uint64), max(1, STEP // length)
    for at in range(0, len(stretches), at_once):
        part = b"".join([stretch[:length] for stretch in stretches[at : at + at_once]])
        hashes[at : at + at_once] = _string_hashes(part, length)[::length]
    return hashes


def _first_holders_where_mixed(best: dict[bytes, int], length: int) -> dict[bytes, np.ndarray]:
    """:func:`_first_holders` of the stretches that share their hash with another; all others hold no string of those."""
    stretches = list(best)
    sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
    hashes = _first_hashes(stretches, length)
    _, which, sharing = np.unique(hashes, return_inverse=True, return_counts=True)
    mixed = np.argsort(which, kind="stable")
    mixed = mixed[sharing[which[mixed]] > 1]
    new = np.flatnonzero(np.diff(which[mixed], prepend=-1))
    parts = (np.cumsum(sizes[mixed]) // SORT_BYTES)[new]
    firsts = {}
    for part in np.split(mixed, new[1:][np.diff(parts) > 0]) if len(mixed) else []:
        own = {stretches[at]: best[stretches[at]] for at in part.tolist()}
        firsts.update(zip(own, _first_holders(own, length)))
    return firsts


def _compare(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Which strings of each block's stretches a document before all of the block's own holds."""
    held, best = [], {}
    for data, counts, ids in zip(rows["stretches"], rows["counts"], rows["ids"]):
        ends = np.cumsum(np.frombuffer(counts, np.uint8) + np.int64(length - 1)).tolist()
        data = pa.decompress(data, ends[-1], "zstd", asbytes=True)
        own = [data[a:b] for a, b in zip([0, *ends], ends)]
        ids = np.frombuffer(ids, "<i8").tolist()
        held.append((own, ids))
        for stretch, doc_id in zip(own, ids):
            if best.setdefault(stretch, doc_id) > doc_id:
                best[stretch] = doc_id
    firsts = _first_holders_where_mixed(best, length)
    found = []
    for own, ids in held:
        ranges = []
        for number, (stretch, doc_id) in enumerate(zip(own, ids)):
            if best[stretch] < doc_id:
                ranges.append((number, 0, len(stretch) - length + 1))
            elif stretch in firsts:
                steps = np.flatnonzero(np.diff(firsts[stretch] < doc_id, prepend=False, append=False))
                ranges += [(number, a, b) for a, b in steps.reshape(-1, 2).tolist()]
        found.append(np.array(ranges, FOUND).tobytes())
    return pd.DataFrame({"block": rows["block"], "grp": rows["grp"], "found": found})


def _groups(places: np.ndarray, groups: int) -> dict[int, np.ndarray]:
    """The numbers of a block's distinct stretches, by the group where each is compared."""
    group = (places % np.uint64(groups)).astype(np.int64)
    order = np.argsort(group, kind="stable")
    firsts = np.flatnonzero(np.diff(group[order], prepend=-1))
    return dict(zip(group[order][firsts].tolist(), np.split(order, firsts[1:])))


def _cut(block: Block, repeated: Repeated, found: np.ndarray) -> pd.DataFrame:
    starts, numbers, sizes = repeated.starts, repeated.numbers, repeated.sizes
    steps = np.zeros(len(block.data) + 1, np.int32)
    # Strings that an earlier document of the same block holds.
    docs = np.searchsorted(block.ends, starts, "right")
    later = block.ids[docs] > block.ids[repeated.docs[numbers]]
    np.add.at(steps, starts[later], 1)
    np.add.at(steps, starts[later] + sizes[numbers[later]] + block.length - 1, -1)
    # Strings found in other blocks' documents: each place of a stretch meets all ranges found for it.
    found = found[np.argsort(found["stretch"], kind="stable")]
    low, high = (np.searchsorted(found["stretch"], numbers, side) for side in ("left", "right"))
    places_of = np.repeat(starts, high - low)
    ranges = found[np.arange(len(places_of)) - np.repeat(np.cumsum(high - low) - high, high - low)]
    np.add.at(steps, places_of + ranges["from"], 1)
    np.add.at(steps, places_of + ranges["to"] + block.length - 1, -1)
    removed = np.cumsum(steps, out=steps)[:-1] > 0

    data, spans, kept = np.frombuffer(block.data, np.uint8), [], []
    for start, end in zip([0, *block.ends], block.ends):
        gone = removed[start:end]
        bounds = np.flatnonzero(np.diff(gone, prepend=False, append=False)).astype(np.int64)
        spans.append((bounds[::2], bounds[1::2]))
        kept.append(data[start:end][~gone].tobytes() if len(bounds) else block.data[start:end])
    return pd.DataFrame({
        "doc_id": block.rows["doc_id"].array, "n_bytes": np.diff(block.ends, prepend=0),
        "span_starts": [a for a, _ in spans], "span_ends": [b for _, b in spans], "kept": kept,
    })


def without_repeated_passages(docs: DataFrame, length: int = 50, block_bytes: int = BLOCK_BYTES,
                              spread_from: int = tallies.MANY) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, span_starts, span_ends, kept``.

    The spans are the removed runs of bytes, and ``kept`` the remaining bytes in a row. These need not be
    valid UTF-8: a passage can begin or end within a character. Hashes that ``spread_from`` blocks share
    (255 at most) are common; the result does not depend on it.
    """
    if length < 2:
        raise ValueError("a passage has at least two bytes")
    size = F.octet_length(F.coalesce("text", F.lit("")))
    n_bytes = docs.agg(F.sum(size)).first()[0] or 0
    blocks = max(1, n_bytes // block_bytes)
    bits = tallies.range_bits(n_bytes * 4 // length)
    block = F.pmod(F.xxhash64("doc_id", size), F.lit(blocks)).alias("block")
    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text"), block).repartition("block")

    def send(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        own = Block(docs, length)
        return tallies.sent(key[0], own.distinct, own.weights(), bits)

    def stretches(key: tuple, docs: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        own = Block(docs, length)
        repeated = own.repeated(tallies.joined(totals), spread_from)
        firsts, packed = own.ids[repeated.docs], []
        for group, numbers in _groups(repeated.places, blocks).items():
            counts = repeated.sizes[numbers]
            held = own.texts(repeated.firsts[numbers], counts)
            packed.append((key[0], group, pa.compress(held, "zstd", asbytes=True),
                           counts.astype(np.uint8).tobytes(), firsts[numbers].astype("<i8").tobytes()))
        return pd.DataFrame(packed, columns=["block", "grp", "stretches", "counts", "ids"])

    def cut(key: tuple, docs: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        own = Block(docs, length)
        repeated = own.repeated(tallies.joined(answers[answers["totals"].notna()]), spread_from)
        groups, found = _groups(repeated.places, blocks), [np.empty(0, FOUND)]
        for group, ranges in answers.loc[answers["found"].notna(), ["grp", "found"]].itertuples(index=False):
            found.append(np.frombuffer(ranges, FOUND).copy())
            found[-1]["stretch"] = groups[int(group)][found[-1]["stretch"]]
        return _cut(own, repeated, np.concatenate(found))

    totals = tallies.totals(rows.groupBy("block").applyInPandas(send, tallies.SENT))
    sent = rows.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(
        stretches, "block bigint, grp bigint, stretches binary, counts binary, ids binary")
    found = sent.groupBy("grp").applyInPandas(lambda rows: _compare(rows, length), "block bigint, grp bigint, found binary")
    answers = totals.withColumn("found", F.lit(None).cast("binary")).unionByName(found, allowMissingColumns=True)
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        cut, "doc_id bigint, n_bytes bigint, span_starts array<bigint>, span_ends array<bigint>, kept binary")

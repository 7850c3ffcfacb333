"""Texts that share most of their word shingles, found by an exact set-similarity join.

Two texts link when the Jaccard similarity of their sets of shingles reaches a threshold. Linked texts
must share a shingle among the first few of each set, in any order common to all sets; the order used
puts rare shingles first, so unrelated texts seldom meet. Texts that meet are compared by length, by
the position of the shared shingle and by small sketches of their sets, and only pairs that could still
reach the threshold are verified, once each, on the whole sets.

Equal sets count as one node from the start. Sets that share a shingle with few others are compared with
all of them. A large group of near copies is mostly joined by comparing each member with a few leaders for
each shared shingle, and those still apart with new ones; after that only pairs from different components
are looked at, so no group is expanded into all its pairs and no link between components is lost.

Null, empty and blank texts have no shingles and link with nothing. Rows with a null id take part, but
a component is named after its smallest id. Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from adtally.llm import tallies
from adtally.llm.frames import MAX_BROADCAST_IDS, stored
from adtally.operators.components import components

# Shingles in at least this share of all documents come last in the order.
COMMON_SHARE = 0.001
MAX_COMMON = 200_000
# Shingles of the sets that one block counts, orders and cuts to their prefixes at once.
SHINGLES_PER_BLOCK = 1_000_000
# Sets that each set in a long list of one shingle is compared with, before components are compared. Lists
# of no more sets than this are short: all their sets are compared at once.
LEADERS = 8
# Times that sets of different components meet new leaders, as long as this links some.
TURNS = 5
# Links that one task joins into components at once; the components of several tasks are joined by shuffles.
LINKS_PER_TASK = 1_000_000
# 64-bit words of a set's sketch.
SKETCH = 8
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run.

    Words are parted by spaces and the control characters tab to carriage return; A-Z become lower case.
    """
    split = (text or "").encode("utf-8", "replace").lower().split()
    if not split:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, split), np.uint64, len(split))
    size = max(1, len(hashes) - words + 1)
    run = np.full(size, min(words, len(hashes)), np.uint64)
    for at in range(min(words, len(hashes))):
        run = (run ^ (run >> np.uint64(31))) * MIX[0] + hashes[at : at + size]
    run = (run ^ (run >> np.uint64(32))) * MIX[1]
    return np.unique(run ^ (run >> np.uint64(29)))


def _sketch(own: np.ndarray) -> np.ndarray:
    """A bit for each of 512 parts of the hash range: whether the set has an odd number of shingles there.

    Two sets differ in at least as many shingles as their sketches do in bits.
    """
    odd = np.bincount((own >> np.uint64(55)).astype(np.int64), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _lists(arrays: list[np.ndarray], kind) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.astype(kind)))


def _common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """Hashes of shingles that many documents hold, counted where a batch of documents repeats them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, words) for text in batch.column("text").to_pylist()]
            found, n = np.unique(np.concatenate(sets), return_counts=True) if sets else (np.empty(0, np.uint64),) * 2
            often = n >= max(3, COMMON_SHARE * len(sets))
            yield pa.record_batch({"shingle": found[often].astype(np.int64), "n": n[often].astype(np.int64)})

    counted = texts.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    often = counted.where(F.col("n") >= COMMON_SHARE * texts.count()).orderBy(F.desc("n"), "shingle").limit(MAX_COMMON)
    return np.sort(often.toPandas()["shingle"].to_numpy(np.int64).astype(np.uint64))


def _prefix_size(n, percent: int):
    """Of sets with ``n`` elements, how many of the first ones two linked sets can't both miss."""
    return n - (n * percent + 99) // 100 + 1


def _signatures(docs: DataFrame, words: int, percent: int, common: np.ndarray) -> DataFrame:
    """Per document its set's hash (``node``), size, sketch, and the shingles that can open its prefix.

    The top two bits of a shingle in ``opening`` are its class: a fixed share of all shingles comes
    first, then the others, then common ones. Most sets fill their prefix from the first class, so the
    other classes are left out unless they are needed. It is empty where the task met an equal set before.
    """
    first = np.uint64(min(0.6, 1.5 * (1 - percent / 100)) * 2**32)

    def opened(own: np.ndarray) -> np.ndarray:
        kind = ((own & np.uint64(0xFFFFFFFF)) >= first).astype(np.uint64)
        if len(common):
            kind[common[np.minimum(np.searchsorted(common, own), len(common) - 1)] == own] = 2
        held = np.bincount(kind.astype(np.int64), minlength=3)
        keep = kind <= int(np.searchsorted(np.cumsum(held), _prefix_size(len(own), percent)))
        return (own[keep] >> np.uint64(2)) | (kind[keep] << np.uint64(62))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = {None}
        for batch in batches:
            nodes, sizes, sketches, opening = [], [], [], []
            for text in batch.column("text").to_pylist():
                own = shingles(text, words)
                node = int(np.uint64(xxh3_64_intdigest(own.tobytes())).astype(np.int64)) if len(own) else None
                nodes.append(node)
                sizes.append(len(own))
                sketches.append(_sketch(own))
                opening.append(np.empty(0, np.uint64) if node in met else opened(own))
                met.add(node)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"),
                "node": pa.array(nodes, pa.int64()),
                "n": pa.array(sizes, pa.int32()),
                "sketch": _lists(sketches, np.int64),
                "opening": _lists([x.astype(np.int64) for x in opening], np.int64),
            })

    schema = "doc_id bigint, node bigint, n int, sketch array<bigint>, opening array<bigint>"
    return stored(docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(sign, schema), "signatures")


def _different_sets(rows: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """One row for each node, the shingles of all ``opening`` lists in a row, and which node has each."""
    rows = rows.take(pa.array(np.unique(rows["node"].to_numpy(), return_index=True)[1]))
    own = pc.list_flatten(rows["opening"]).to_numpy().view(np.uint64)
    return rows, own, np.repeat(np.arange(len(rows)), pc.list_value_length(rows["opening"]).to_numpy())


def _prefixes(signed: DataFrame, percent: int) -> DataFrame:
    """``shingle, node, n, sketch, at, df``: shingles that several sets hold and that lie in the prefix.

    ``at`` is the shingle's position in the set, ``df`` the number of different sets that hold it, as told by
    :mod:`~adtally.llm.tallies`. Most shingles are in one set only; these are counted by short hashes and
    never leave their block of sets as rows.
    """
    sets = signed.where(F.size("opening") > 0)
    total = sets.agg(F.sum(F.size("opening"))).first()[0] or 0
    blocks, bits = max(1, total // SHINGLES_PER_BLOCK), tallies.range_bits(total)
    block = F.pmod("node", F.lit(blocks).cast("bigint")).alias("block")
    rows = sets.select(block, "node", "n", "sketch", "opening").repartition("block")

    def send(key: tuple, rows: pa.Table) -> pa.Table:
        # Without their class, which would crowd them into the first ranges.
        held, sets_with = np.unique(_different_sets(rows)[1] << np.uint64(2), return_counts=True)
        return pa.Table.from_pandas(tallies.sent(key[0].as_py(), held, sets_with, bits), preserve_index=False)

    def place(rows: pa.Table, totals: pa.Table) -> pa.Table:
        rows, own, owner = _different_sets(rows)
        df = tallies.joined(totals.to_pandas())[np.unique(own << np.uint64(2), return_inverse=True)[1]]
        # The order common to all sets: by class, then rare ones first, then by hash.
        order = np.lexsort((own, df, own >> np.uint64(62), owner))
        at = np.arange(len(own)) - np.searchsorted(owner, owner) + 1
        keep = (df[order] > 1) & (at <= _prefix_size(rows["n"].to_numpy().astype(np.int64), percent)[owner])
        found = rows.select(["node", "n", "sketch"]).take(pa.array(owner[keep]))
        for name, values in (("shingle", own[order].view(np.int64)), ("at", at.astype(np.int32)), ("df", df[order].astype(np.int32))):
            found = found.append_column(name, pa.array(values[keep]))
        return found

    totals = tallies.totals(rows.groupBy("block").applyInArrow(send, tallies.SENT))
    placed = rows.groupBy("block").cogroup(totals.groupBy("block")).applyInArrow(
        place, "node bigint, n int, sketch array<bigint>, shingle bigint, at int, df int")
    return placed.select("shingle", "node", "n", "sketch", "at", "df")


def _could_link(percent: int):
    """Whether two sets that share a shingle could link, by their lengths, its positions and the sketches.

    The positions bound what the rest of both sets can share, the sketches how much they must differ.
    """
    total = F.col("n") + F.col("n2")
    needed = F.ceil(total * percent / (100 + percent))
    differ = sum(F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("sketch2")[k])) for k in range(SKETCH))
    return (
        (F.least("n", "n2") * 100 >= F.greatest("n", "n2") * percent)
        & (1 + F.least(F.col("n") - F.col("at"), F.col("n2") - F.col("at2")) >= needed)
        & (differ <= total - 2 * needed)
    )


def _pairs(postings: DataFrame, others: DataFrame, condition, percent: int) -> DataFrame:
    """Distinct pairs ``a < b`` of nodes that share a prefix shingle and pass the filters."""
    met = postings.join(others, "shingle").where(condition & _could_link(percent))
    return met.select(F.least("node", "node2").alias("a"), F.greatest("node", "node2").alias("b")).distinct()


def _second(postings: DataFrame) -> DataFrame:
    return postings.select("shingle", *[F.col(name).alias(f"{name}2") for name in postings.columns if name != "shingle"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that link, by their whole sets."""
    # Pairs are broadcast up to a number, so that only the sets they name are shuffled, and those once.
    few = F.broadcast if pairs.count() <= MAX_BROADCAST_IDS else lambda frame: frame
    one = sets.select(F.col("node").alias("a"), F.col("own").alias("s1")).join(few(pairs), "a")
    two = sets.select(F.col("node").alias("b"), F.col("own").alias("s2")).join(few(pairs.select("b")), "b", "left_semi")
    both, total = F.size(F.array_intersect("s1", "s2")), F.size("s1") + F.size("s2")
    return one.join(two, "b").where(both * 100 >= (total - both) * percent).select("a", "b")


def _sets_to_verify(docs: DataFrame, signed: DataFrame, prefixes: DataFrame, words: int) -> DataFrame:
    """The whole sets of the nodes that met another, made again from one text each."""
    met = signed.join(prefixes.select("node").distinct(), "node", "left_semi")
    one_text = stored(met.groupBy("node").agg(F.min("doc_id").alias("id")).select("id").distinct(), "texts-to-verify")
    ids = F.broadcast(one_text) if one_text.count() <= MAX_BROADCAST_IDS else one_text
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [shingles(text, words) for text in batch.column("text").to_pylist()]
            node = [np.uint64(xxh3_64_intdigest(x.tobytes())).astype(np.int64) for x in own]
            sets = _lists([x.astype(np.int64) for x in own], np.int64)
            yield pa.record_batch({"node": pa.array(node, pa.int64()), "own": sets})

    chosen = texts.join(ids, texts["id"].eqNullSafe(ids["id"]), "left_semi").select("text")
    sets = chosen.mapInArrow(expand, "node bigint, own array<bigint>")
    return stored(sets.dropDuplicates(["node"]), "sets")


def _with_root(postings: DataFrame, roots: DataFrame) -> DataFrame:
    return postings.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def _leader_pairs(postings: DataFrame, percent: int, turn: int) -> DataFrame:
    """Pairs of each set with leaders of its shingles, new ones each turn, that lie in other components.

    The same sets tend to lead all lists they are in.
    """
    order = [F.xxhash64("node", F.lit(turn * LEADERS + k)) for k in range(LEADERS)]
    leaders = [F.min_by(F.struct("node", "n", "sketch", "at", "root"), by) for by in order]
    led = postings.groupBy("shingle").agg(F.array_distinct(F.array(*leaders)).alias("leaders"))
    others = _second(led.select("shingle", F.inline("leaders")))
    return _pairs(postings, others, F.col("root") != F.col("root2"), percent)


def _short_list_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets that share a shingle of few sets."""
    short = postings.where(F.col("df") <= LEADERS)
    return _pairs(short, _second(short), F.col("node") < F.col("node2"), percent)


def _mixed_lists(postings: DataFrame) -> DataFrame:
    """Postings of shingles whose sets lie in several components."""
    roots = postings.groupBy("shingle").agg(F.min("root").alias("x"), F.max("root").alias("y"))
    return postings.join(roots.where("x != y").select("shingle"), "shingle", "left_semi")


def _pairs_between(postings: DataFrame, percent: int) -> DataFrame:
    """Pairs from different components; only sets outside a shingle's main component look for others."""
    by_root = postings.groupBy("shingle", "root").count()
    main = by_root.groupBy("shingle").agg(F.max_by("root", "count").alias("main"), F.count("*").alias("roots"))
    mixed = postings.join(main.where("roots > 1").drop("roots"), "shingle")
    once = (F.col("root2") == F.col("main2")) | (F.col("node") < F.col("node2"))
    return _pairs(mixed.where("root != main"), _second(mixed), (F.col("root") != F.col("root2")) & once, percent)


def _smallest_linked(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All nodes of the links ``a, b`` and for each the smallest node that it is linked with, directly or not."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two, root = ends[: len(a)], ends[len(a) :], np.arange(len(nodes))
    while len(one):
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (root[root] != root).any():
            root = root[root]
        one, two = root[one], root[two]
        one, two = one[one != two], two[one != two]
    return nodes, nodes[root]


def _roots(links: DataFrame) -> DataFrame:
    """:func:`components` of the links; each task first joins those that it reads, which is all there is to do for one task."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [(batch.column("a").to_numpy(), batch.column("b").to_numpy()) for batch in batches]
        if own:
            node, root = _smallest_linked(*map(np.concatenate, zip(*own)))
            yield pa.record_batch({"a": node[node != root], "b": root[node != root]})

    tasks = -(-links.count() // LINKS_PER_TASK)
    joined = stored(links.coalesce(max(1, tasks)).mapInArrow(join, "a bigint, b bigint"), "joined-links")
    return components(joined) if tasks > 1 else joined.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _links(prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Node and root of every node that links with another, directly or not.

    Components only grow, so a list whose sets all lie in one is done with and left out from then on.
    """
    postings = prefixes.where(F.col("df") > LEADERS).drop("df").withColumn("root", F.col("node"))
    pairs = _leader_pairs(postings, percent, 0).unionByName(_short_list_pairs(prefixes, percent)).distinct()
    led = stored(pairs, "pairs")
    links = found = stored(_verified(led, sets, percent), "links")
    roots = _roots(links)
    for turn in range(1, TURNS + 1):
        postings = stored(_mixed_lists(_with_root(postings.drop("root"), roots)), "postings")
        if turn == TURNS or found.isEmpty() or postings.isEmpty():
            break
        pairs = stored(_leader_pairs(postings, percent, turn).join(led, ["a", "b"], "left_anti"), "pairs")
        found = stored(_verified(pairs, sets, percent), "links")
        led, links = led.unionByName(pairs), links.unionByName(found)
        roots = roots if found.isEmpty() else _roots(links)
    if postings.isEmpty():
        return roots
    rest = stored(_pairs_between(postings, percent).join(led, ["a", "b"], "left_anti"), "pairs")
    found = stored(_verified(rest, sets, percent), "links")
    return roots if found.isEmpty() else _roots(links.unionByName(found))


def similar_texts(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id it links to.

    Texts link when 100 times their common shingles reach ``percent`` times those of either.
    """
    signed = _signatures(docs, words, percent, _common_shingles(docs, words))
    prefixes = stored(_prefixes(signed, percent), "prefixes")
    roots = _links(prefixes, _sets_to_verify(docs, signed, prefixes, words), percent)
    own = _with_root(signed.select("doc_id", "n", "node"), roots)
    least = own.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return own.join(least, "root", "left").select(
        "doc_id",
        F.col("n").cast("bigint").alias("n_shingles"),
        F.coalesce("least", "doc_id").alias("component_id"),
    )

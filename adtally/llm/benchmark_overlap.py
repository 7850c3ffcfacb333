"""Passages of a benchmark inside documents, found with DataFrame functions alone.

Texts are compared as lower-case words without punctuation.

1. Windows as long as the items are cut out of the documents wherever an item could lie: one that reaches
   the similarity keeps one of its rarest shingles of five words, so a window starts where one of those
   would put the item.
2. Items and distinct windows get 64-bit SimHashes of their words. Two within ``RADIUS`` bits of each other
   differ by at most three bits in one of four blocks; the items' side tries every change of up to two bits in
   each block and the windows' side of one, so a join on changed blocks finds all such pairs.
3. Each pair is compared by the exact weighted similarity of its shingles, where shingles that many items
   share weigh less.

A text of fewer than five words is one shingle as a whole, so a short item is found only where it makes up
the whole document. Null and empty texts hold no passage. Equal items are found each under its own id.
"""

from __future__ import annotations

from itertools import combinations
from math import log1p

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtally.llm.frames import stored

SHINGLE = 5
RADIUS = 15
BLOCKS, BLOCK_BITS = 4, 16
# Fingerprints of each text: a pair beyond the radius in one of them is hardly ever so in both.
SEEDS = (1, 2)
# Bits for each shingle in the table of those that place windows, and bits in all: 4 MB at most.
BITS_PER_SHINGLE, MAX_BITS = 16, 1 << 25


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _starts(words: Column) -> Column:
    """Positions at which a shingle starts."""
    return F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE, F.lit(0)))).otherwise(
        F.array().cast("array<int>"))


def _shingles(words: Column) -> Column:
    """A hash of the shingle at each of its starts, made from the words' hashes."""
    def joined(hashes: Column) -> Column:
        each = F.transform(hashes, lambda first, at: F.xxhash64(first, *[F.get(hashes, at + k) for k in range(1, SHINGLE)]))
        return F.slice(each, 1, F.greatest(F.size(hashes) - (SHINGLE - 1), F.lit(1)))

    return _bound(F.transform(words, lambda word: F.xxhash64(word)), joined)


def simhash(words: Column, seed: int) -> Column:
    """64 bits, each set when more than half of the words' hashes have it."""
    def bits(hashes: Column) -> Column:
        def more(found: Column, bit: Column) -> Column:
            votes = F.aggregate(hashes, F.lit(0), lambda n, x: n + F.getbit(x, bit).cast("int"))
            flag = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)
            return found.bitwiseOR(F.when(votes * 2 > F.size(hashes), flag).otherwise(F.lit(0).cast("bigint")))

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"), more)

    return _bound(F.transform(words, lambda word: F.xxhash64(word, F.lit(seed))), bits)


def _changed_blocks(prints: DataFrame, changes: int) -> DataFrame:
    """Each fingerprint with every change of up to so many bits in each of its blocks, as ``key``."""
    masks = [sum(1 << bit for bit in bits) for n in range(changes + 1) for bits in combinations(range(BLOCK_BITS), n)]
    one = prints.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    own = F.expr(f"shiftrightunsigned(print, block * {BLOCK_BITS}) & {2**BLOCK_BITS - 1}")
    place = (F.col("seed") * BLOCKS + F.col("block")) * 2**BLOCK_BITS
    change = F.explode(F.array(*map(F.lit, masks)))
    return one.withColumn("own", own).withColumn("change", change).withColumn(
        "key", place + F.col("own").bitwiseXOR(F.col("change"))).drop("block", "own", "change")


def _fingerprints(texts: DataFrame, number: str) -> DataFrame:
    """``number, seed, print`` of each text."""
    prints = F.array(*[F.struct(F.lit(seed).alias("seed"), simhash(F.col("words"), seed).alias("print")) for seed in SEEDS])
    return stored(texts.select(number, F.inline(prints)), "fingerprints")


def _items(benchmark: DataFrame) -> tuple[DataFrame, DataFrame, int]:
    """``item, item_id, words``, then ``item, shingle, at, weight`` with places of first appearance, and the items' number."""
    items = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = stored(items.withColumn("item", F.monotonically_increasing_id()), "items")
    n = items.count()
    held = items.select("item", F.posexplode(_shingles(F.col("words"))).alias("at", "shingle"))
    first = held.groupBy("item", "shingle").agg(F.min("at").alias("at"))
    weights = first.groupBy("shingle").agg(F.log1p(F.lit(1.0) * n / F.count("*")).alias("weight"))
    return items, stored(first.join(weights, "shingle"), "item-shingles"), n


def _anchors(items: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Each item's rarest shingles, of which a similar passage keeps one, with their place and the item's length."""
    by_item = Window.partitionBy("item")
    before = F.sum("weight").over(by_item.orderBy(F.desc("weight"), "at")) - F.col("weight")
    can_miss = (1 - similarity) * F.sum("weight").over(by_item) + 1e-9
    rare = shingles.withColumns({"before": before, "can_miss": can_miss}).where("before <= can_miss")
    sizes = items.select("item", F.size("words").alias("size"))
    return stored(rare.join(sizes, "item").select("shingle", F.col("at").alias("from"), "size").distinct(), "anchors")


def _bit_table(hashes: DataFrame, bits: int) -> DataFrame:
    """One row: 64-bit words, of which a hash's low bits name one, and in it the bit that its highest six name is set."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.shiftrightunsigned("shingle", 58).cast("int"))
    words = hashes.groupBy(F.col("shingle").bitwiseAND(F.lit(bits // 64 - 1)).alias("id")).agg(F.bit_or(bit).alias("bits"))
    whole = hashes.sparkSession.range(bits // 64).join(words, "id", "left")
    ordered = F.array_sort(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits"))))
    return stored(whole.agg(ordered["bits"].alias("bits")), "anchor-bits")


def _windows(docs: DataFrame, anchors: DataFrame, longest: int) -> DataFrame:
    """``doc_id, start, words`` of each stretch of a document that could match an item."""
    bits = min(MAX_BITS, max(1 << 13, 1 << (BITS_PER_SHINGLE * anchors.count()).bit_length()))
    table = _bit_table(anchors, bits).scalar()

    def hits(row: Column) -> Column:
        words = row["words"]

        def of(shingles: Column) -> Column:
            def known(at: Column) -> Column:
                own = F.get(shingles, at)
                held = F.get(row["table"], own.bitwiseAND(F.lit(bits // 64 - 1)).cast("int"))
                return F.getbit(held, F.shiftrightunsigned(own, 58).cast("int")) == 1

            def around(at: Column) -> Column:
                first = F.greatest(at - longest, F.lit(0))
                return F.struct(at.alias("at"), F.get(shingles, at).alias("shingle"), first.alias("first"),
                                F.slice(words, first + 1, at + longest - first).alias("near"))

            return F.transform(F.filter(_starts(words), known), around)

        return _bound(_shingles(words), of)

    # The optimizer puts the table, one constant, into the expression that reads it.
    rows = docs.select("doc_id", F.struct(_words(F.col("text")).alias("words"), table.alias("table")).alias("row"))
    found = rows.select("doc_id", _bound(F.col("row"), hits).alias("hits"))
    # Not plain inline, for which Spark would compute the hits again to see if there are any.
    placed = found.select("doc_id", F.inline_outer("hits")).join(anchors, "shingle")
    start = F.greatest(F.col("at") - F.col("from"), F.lit(0))
    size = F.col("at") - F.col("from") + F.col("size") - start
    windows = placed.select("doc_id", start.alias("start"), F.slice("near", start - F.col("first") + 1, size).alias("words"))
    return stored(windows.distinct(), "windows")


def _near(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs ``window, item`` with fingerprints within the radius."""
    theirs = _fingerprints(items, "item").withColumnRenamed("print", "item_print")
    changed = _changed_blocks(theirs.withColumnRenamed("item_print", "print"), 2).select("item", "key", F.col("print").alias("item_print"))
    # The changes multiply the rows, which Spark can't foresee: it must not take them for a small table.
    pairs = _changed_blocks(_fingerprints(texts, "window"), 1).join(changed.hint("merge"), "key")
    return pairs.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS).select("window", "item").distinct()


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, start, similarity``: the best match of each item that a document holds.

    ``start`` is the number of words before the passage; of equally good ones the first counts. Documents
    without passages have no row.
    """
    items, shingles, n = _items(benchmark)
    longest = items.agg(F.max(F.size("words"))).first()[0] or 0
    windows = _windows(docs, _anchors(items, shingles, similarity), longest)
    # Copies of a passage are compared once.
    texts = stored(windows.select("words").distinct().withColumn("window", F.monotonically_increasing_id()), "window-texts")
    weights = shingles.groupBy("item").agg(
        F.map_from_entries(F.collect_list(F.struct("shingle", "weight"))).alias("weights"), F.sum("weight").alias("total"))
    own = F.array_distinct(_shingles(F.col("words")))
    pairs = _near(texts, items).join(texts, "window").join(weights, "item").withColumn("own", own)
    common = F.array_intersect("own", F.map_keys("weights"))
    shared = F.aggregate(common, F.lit(0.0), lambda total, x: total + F.element_at("weights", x))
    # A shingle outside an item weighs as much as one that a single item holds.
    either = F.col("total") + F.lit(log1p(n)) * (F.size("own") - F.size(common))
    alike = pairs.select("words", "item", (shared / either).alias("similarity")).where(F.col("similarity") >= similarity - 1e-9)
    found = windows.join(stored(alike, "alike"), "words").join(items.select("item", "item_id"), "item")
    best = F.max(F.struct("similarity", (-F.col("start")).alias("start")))
    return found.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", (-F.col("best.start")).alias("start"), "best.similarity"
    )

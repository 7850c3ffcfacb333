"""Phrases whose words go together more often than their parts do, for each language of a corpus.

The corpus is first parsed into chunks. A chunk ends where the bytes before a space say so, hence equal
passages give equal chunks wherever they stand, and it reaches into the next one by as many words as a
phrase can run over its end. The distinct chunks with their frequencies are a dictionary of the corpus:

1. words and pairs of words are tallied inside distinct chunks, each weighted by its chunk's frequency; a
   phrase belongs to the chunk where it starts, so what lies in an overlap counts once;
2. phrases made of common pairs only are counted exactly, first in each block of the dictionary;
3. phrases are cut in two and scored by the counts of the parts, which are common too.

ASCII letters are lower-cased. Words are separated by spaces and tabs; phrases never run over a mark of
``.,;:!?`` or a line break. A null text counts as empty and a null language as ``und``. Ids play no part, so
rows that repeat one count each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from adtally.llm import tallies
from adtally.llm.frames import stored

# Stands between pieces of text; no UTF-8 text has this byte.
BREAK = b"\xff"
ENDS = b".,;:!?\n\v\f\r"
FOLDED = bytes.maketrans(ascii_uppercase.encode() + ENDS + b"\t", ascii_lowercase.encode() + BREAK * len(ENDS) + b" ")
# One space in this many ends a chunk.
CHUNK_WORDS = 32
MIX = np.uint64(0x9E3779B97F4A7C15)
BLOCK_BYTES = 4 << 20
# Text whose chunks a task counts before it sends them on.
HELD_BYTES = 64 << 20
# Parts of a language's phrases that are ranked on their own before the best of all are.
SHARES = 64


def chunks(text: bytes, overlap: int) -> list[bytes]:
    """The text's chunks: words and breaks with single spaces, of which the last ``overlap`` start the next chunk."""
    tokens = text.translate(FOLDED).replace(BREAK, b" \xff ").split()
    if not tokens:
        return []
    data = b" ".join([*tokens, *[BREAK] * overlap, b""])
    spaces = np.flatnonzero(np.frombuffer(data, np.uint8) == ord(" "))
    padded = bytes(8) + data
    before = np.ndarray(len(data), "<u8", padded, strides=(1,))[spaces[: len(tokens) - 1]]
    ends = np.append(np.flatnonzero((before * MIX) >> np.uint64(32) < 2**32 // CHUNK_WORDS) + 1, len(tokens))
    starts = np.append(0, spaces[ends[:-1] - 1] + 1)
    return [data[a:b] for a, b in zip(starts.tolist(), spaces[ends - 1 + overlap].tolist())]


class _Numbers(dict):
    """Numbers words in the order they are first met."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class Block:
    """A part of the dictionary: its words in a row, and how often the corpus has what starts at each."""

    def __init__(self, rows: pd.DataFrame, overlap: int):
        self.words, self.langs, ids, times, lasts, hashes = [], [], [], [], [], []
        for lang, own in rows.groupby("lang"):
            own = own.groupby("chunk", sort=False)["times"].sum()
            numbers = _Numbers()
            tokens = b" ".join(own.index).split(b" ")
            ids.append(np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens)) + len(self.words))
            sizes = np.fromiter((chunk.count(b" ") + 1 for chunk in own.index), np.int64, len(own))
            lasts.append(np.cumsum(sizes) - 1 + sum(map(len, times)))
            times.append(np.repeat(own.to_numpy(np.int64), sizes))
            seed = xxh3_64_intdigest(lang)
            hashes += [xxh3_64_intdigest(word, seed) for word in numbers]
            self.words += numbers
            self.langs += [lang] * len(numbers)
        self.ids, self.times, last = map(np.concatenate, (ids, times, lasts))
        for back in range(overlap):
            self.times[last - back] = 0
        of_word = np.array(hashes, np.uint64)
        real = np.array([word != BREAK for word in self.words])[self.ids]
        self.times[~real] = 0
        pairs = real & np.append(real[1:], False)
        pairs[last] = False
        self.pairs = np.flatnonzero(pairs)
        of_pair = (of_word[self.ids[self.pairs]] * MIX) ^ of_word[self.ids[self.pairs + 1]]
        self.counts = self._sums(self.ids, self.times, len(self.words))
        self.hashes, self.which = np.unique(np.append(of_word, of_pair * MIX), return_inverse=True)

    @staticmethod
    def _sums(numbers: np.ndarray, times: np.ndarray, size: int) -> np.ndarray:
        sums = np.zeros(size, np.int64)
        np.add.at(sums, numbers, times)
        return sums

    def weights(self) -> np.ndarray:
        """How often the words and pairs with each hash occur."""
        return self._sums(self.which, np.append(self.counts, self.times[self.pairs]), len(self.hashes))

    def phrases(self, totals: np.ndarray, least: int, longest: int) -> pd.DataFrame:
        """Counts of all phrases that can be common, and as the empty phrase that of all words of a language."""
        common = totals[self.which] >= min(least, tallies.MANY)
        found = [pd.DataFrame({"lang": self.langs, "phrase": b"", "a": self.counts}).groupby(["lang", "phrase"], as_index=False).sum()]
        word = np.flatnonzero(common[: len(self.words)] & (self.counts > 0))
        found.append(self._named(word[:, None], self.counts[word]))
        joined = np.zeros(len(self.ids), bool)
        joined[self.pairs] = common[len(self.words) :]
        at, numbers = np.flatnonzero(self.times), self.ids.copy()
        for size in range(2, longest + 1):
            at = at[joined[at + size - 2]]
            _, first, numbers[at] = np.unique(numbers[at] * len(self.words) + self.ids[at + size - 1], return_index=True, return_inverse=True)
            found.append(self._named(self.ids[at[first][:, None] + np.arange(size)], self._sums(numbers[at], self.times[at], len(first))))
        return pd.concat(found)

    def _named(self, phrases: np.ndarray, counts: np.ndarray) -> pd.DataFrame:
        texts = [b" ".join([self.words[word] for word in phrase]) for phrase in phrases.tolist()]
        return pd.DataFrame({"lang": [self.langs[word] for word in phrases[:, 0]], "phrase": texts, "a": counts})


def common_phrases(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """Every phrase of up to ``longest`` words that a language has ``least`` times or more: ``lang, phrase, a``.

    The empty phrase stands for all words.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, bits = max(1, n_bytes // BLOCK_BYTES), tallies.range_bits(n_bytes // 5)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = {}, 0

        def counted() -> pd.DataFrame:
            rows = [(lang, chunk, times) for lang, own in held.items() for chunk, times in own.items()]
            held.clear()
            return pd.DataFrame(rows, columns=["lang", "chunk", "times"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                held.setdefault(lang, Counter()).update(chunks(text, longest - 1))
                size += len(text)
                if size >= HELD_BYTES:
                    yield counted()
                    size = 0
        yield counted()

    parsed = texts.mapInPandas(parse, "lang string, chunk binary, times bigint")
    dictionary = parsed.withColumn("block", F.pmod(F.xxhash64("lang", "chunk"), F.lit(blocks))).repartition("block")

    def send(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = Block(rows, longest - 1)
        return tallies.sent(key[0], own.hashes, own.weights(), bits)

    def count(key: tuple, rows: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        return Block(rows, longest - 1).phrases(tallies.joined(totals), least, longest)

    totals = tallies.totals(dictionary.groupBy("block").applyInPandas(send, tallies.SENT))
    counted = dictionary.groupBy("block").cogroup(totals.groupBy("block")).applyInPandas(count, "lang string, phrase binary, a bigint")
    sums = counted.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return sums.where(F.col("a") >= least).withColumn("phrase", F.col("phrase").cast("string"))


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered_percent: int = 80, per_language: int = 2000) -> DataFrame:
    """The best phrases of two words or more in each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase with ``a`` occurrences, cut into parts with ``l`` and ``r``, scores two million times
    ``a / (l + r)``, rounded down, at its worst cut. One that lies in a longer common phrase with
    ``covered_percent`` of its occurrences is left out. Equal scores are ordered by ``a`` and then by text;
    of equally bad cuts the first counts. ``n`` counts the language's words.
    """
    if longest < 2:
        raise ValueError("a phrase has at least two words")
    common = stored(common_phrases(docs, least, longest), "common-phrases")
    size = F.size(F.split("phrase", " "))
    phrases = common.withColumn("size", size).where("size > 1")

    def part(name: str, count: str) -> DataFrame:
        return common.select("lang", F.col("phrase").alias(name), F.col("a").alias(count))

    cuts = (
        phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
        .withColumns({"head": F.expr("substring_index(phrase, ' ', k)"), "rest": F.expr("substring_index(phrase, ' ', k - size)")})
        .join(part("head", "l"), ["lang", "head"])
        .join(part("rest", "r"), ["lang", "rest"])
        .withColumn("score", F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)"))
    )
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("worst"))
    inside = (
        phrases.where("size > 2")
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
        .withColumn("end", F.explode(F.sequence("length", "size")))
        .groupBy("lang", F.expr("substring_index(substring_index(phrase, ' ', end), ' ', -length)").alias("phrase"))
        .agg(F.max("a").alias("longer"))
    )
    best = [F.desc("worst.score"), F.desc("a"), F.asc("phrase")]
    # Ranked in shares first, so that no task sorts all phrases of a language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    kept = (
        scored.join(inside, ["lang", "phrase"], "left")
        .where(f"longer is null or 100 * cast(longer as decimal(20, 0)) < {int(covered_percent)} * cast(a as decimal(20, 0))")
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*best)))
        .where(F.col("rank") <= per_language)
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
        .where(F.col("rank") <= per_language)
    )
    words = common.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return kept.join(words, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "worst.l", "worst.r", "n", "worst.score")

"""Toxicity scores from a weighted lexicon, learned from labelled documents.

Text is folded first: accents and invisible characters go, full-width and other styled letters become
plain ones, look-alike letters of other scripts and digits or signs written for letters become lower-case
Latin letters, and everything else but letters becomes a space. A one can stand for i
or l; a text with ones is read both ways and the stronger reading counts. Entries match at
word starts, so one entry covers a word's inflections; words of two and three letters match whole. An Aho-Corasick automaton finds all entries in
one pass. An entry inside an exception phrase (learned from harmless documents, or given) does not
count. The summed weights are divided by a slowly growing function of the length and turned into a
probability.

Null, empty and letterless texts have nothing to match and get the score of a text without entries.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import learning_sample, stored
from adtally.llm.logistic import fit_logistic
from adtally.llm.similar_texts import similar_texts

# Letters of other scripts, digits and signs that stand in for Latin letters.
LOOK_ALIKES = (
    str.maketrans("авеікморсѕтухјһԁ", "abeikmopcstyxjhd")
    | str.maketrans("αβεικνορτυχ", "abeiknoptux")
    | str.maketrans("0134578@$|", "oieastbasi")
)
# Accents as characters of their own, soft hyphens, and characters that show nothing.
UNSEEN = re.compile("[\u0300-\u036f\u00ad\u034f\u061c\u180e\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufe00-\ufe0f\ufeff]+")
NOT_LETTERS = re.compile(r"[\W\d_]+")

STEM_LENGTHS = range(4, 10)
SHORT_WORDS = range(2, 4)
MAX_PER_LABEL = 4000
# Twice the log-likelihood ratio from which an entry is taken to go with toxic documents.
LEAST_EVIDENCE = 20.0
# Toxic documents, near copies aside, that have to hold an entry.
LEAST_TOXIC = 3


class _Folding(dict):
    """What each character folds to, worked out when it is first met."""

    def __missing__(self, code: int) -> str:
        plain = unicodedata.normalize("NFC", UNSEEN.sub("", unicodedata.normalize("NFKD", chr(code))))
        self[code] = plain.lower().translate(LOOK_ALIKES)
        return self[code]


FOLDING = _Folding()


def fold(text: str) -> str:
    """Folded words, each after one space, with a space at the end."""
    return f" {NOT_LETTERS.sub(' ', text.lower().translate(FOLDING)).strip()} "


# A one inside a word.
ONE_FOR_L = re.compile(r"(?<=[^\W\d_])1|1(?=[^\W\d_])")


def _length_factor(folded: str) -> float:
    return 1 + math.log1p(len(folded) / 2000)


@dataclass
class Lexicon:
    """Entries with weights, exception phrases, and the slope and intercept of the probability."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    slope: float = 1.0
    intercept: float = -2.0

    def automaton(self):
        """The compiled matcher over folded text; None for an empty lexicon."""
        import ahocorasick

        if not self.weights:
            return None
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(f" {entry}", (len(entry), weight, False))
        for phrase in self.exceptions:
            found.add_word(f" {phrase} ", (len(phrase) + 1, 0.0, True))
        found.make_automaton()
        return found

    def strength(self, automaton, text: str | None) -> float:
        """Weight of the entries in the text outside exception phrases, for its length."""
        if not text or automaton is None:
            return 0.0
        readings = [fold(text)]
        if "1" in text and ONE_FOR_L.search(text):
            readings.append(fold(text.replace("1", "l")))
        return max(self._weight(automaton, folded) / _length_factor(folded) for folded in readings)

    def _weight(self, automaton, folded: str) -> float:
        hits = [(end - size, end, weight, excused) for end, (size, weight, excused) in automaton.iter(folded)]
        if self.exceptions:
            spans = [(start, end) for start, end, _, excused in hits if excused]
            hits = [hit for hit in hits if not any(a <= hit[0] and hit[1] <= b for a, b in spans)]
        return sum(hit[2] for hit in hits)


def _evidence(n_toxic: int, n_clean: int) -> Column:
    """Twice the log-likelihood ratio of one rate for each label against one rate for both."""
    rate = (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
    total = F.lit(0.0)
    for seen, n in ((F.col("toxic"), n_toxic), (F.col("clean"), n_clean)):
        for count, expected in ((seen, n * rate), (n - seen, n * (1 - rate))):
            total += F.when((count > 0) & (expected > 0), 2 * count * F.ln(count / expected)).otherwise(0.0)
    return total


def _count(sample: DataFrame, phrases_of) -> DataFrame:
    """Documents of each label that hold each phrase that ``phrases_of`` gives for a folded text."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, label in zip(batch["text"], batch["toxic"]):
                seen[int(label > 0)].update(phrases_of(fold(text or "")))
            keys = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"phrase": keys, "clean": [seen[0][k] for k in keys], "toxic": [seen[1][k] for k in keys]})

    parts = sample.select("text", "toxic").mapInPandas(count, "phrase string, clean bigint, toxic bigint")
    return parts.groupBy("phrase").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _stems(folded: str) -> set[str]:
    words = set(folded.split())
    stems = {word[:size] for word in words for size in STEM_LENGTHS if len(word) >= size}
    return stems | {f"{word} " for word in words if len(word) in SHORT_WORDS}


def _without_near_copies(sample: DataFrame) -> DataFrame:
    """One document of each label from each group of similar texts."""
    groups = similar_texts(sample.select("doc_id", "text")).select("doc_id", "component_id")
    labelled = sample.select("doc_id", "toxic").join(groups, "doc_id")
    kept = stored(labelled.groupBy("component_id", "toxic").agg(F.min("doc_id").alias("doc_id")), "without-near-copies")
    return sample.join(F.broadcast(kept.select("doc_id", "toxic")), ["doc_id", "toxic"], "left_semi")


def learn(docs: DataFrame, labels: DataFrame, exceptions: set[str] = frozenset(),
          max_per_label: int = MAX_PER_LABEL) -> Lexicon:
    """A lexicon from at most ``max_per_label`` documents of each label, held-out ones left out.

    An entry is a word start, or a whole short word, seen in toxic documents far more often than chance
    allows, however rare it is; near copies count once, and equal texts with different labels as toxic. Of entries that contain each other only the best stays. Two-word phrases around an entry that only harmless
    documents hold become exceptions. The sample alone bounds the number of entries. Without labels of both kinds the lexicon is empty.
    """
    chosen = learning_sample(labels.select("doc_id", "toxic"), "toxic", max_per_label, [])
    labelled = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").groupBy("text").agg(
        F.max(F.struct("toxic", "doc_id")).alias("one"))
    sample = _without_near_copies(stored(labelled.select("one.doc_id", "text", "one.toxic"), "labelled")).persist()
    try:
        n = {int(row.toxic): row["count"] for row in sample.groupBy((F.col("toxic") > 0).cast("int").alias("toxic")).count().collect()}
        n_clean, n_toxic = n.get(0, 0), n.get(1, 0)
        if not n_clean or not n_toxic:
            return Lexicon({}, set(exceptions))
        often = (F.col("toxic") >= LEAST_TOXIC) & (F.col("toxic") * n_clean > 3 * F.col("clean") * n_toxic)
        telling = _count(sample, _stems).where(often).withColumn("evidence", F.round(_evidence(n_toxic, n_clean), 6))
        telling = telling.where(F.col("evidence") >= LEAST_EVIDENCE)
        ranked = telling.orderBy(F.desc("evidence"), F.desc(F.length("phrase")), "phrase").collect()
        weights: dict[str, float] = {}
        starts: set[str] = set()
        for row in ranked:
            entry = row.phrase
            if entry in starts or any(entry[:size] in weights for size in range(1, len(entry))):
                continue
            weights[entry] = math.log((row.toxic + 0.5) / (n_toxic + 1)) - math.log((row.clean + 0.5) / (n_clean + 1))
            starts.update(entry[:size] for size in range(1, len(entry) + 1))
        lexicon = Lexicon(weights, set(exceptions))
        lexicon.exceptions |= _harmless_phrases(sample, weights)
        lexicon.slope, lexicon.intercept = _calibrated(sample, lexicon)
        return lexicon
    finally:
        sample.unpersist()


def _harmless_phrases(sample: DataFrame, weights: dict[str, float], least: int = 3) -> set[str]:
    """Two-word phrases with an entry that several harmless documents hold and no toxic one."""
    if not weights:
        return set()
    entries, sizes = set(weights), sorted(set(map(len, weights)))

    def around(folded: str) -> set[str]:
        words = folded.split()
        at = [i for i, word in enumerate(words) if any(f"{word} "[:size] in entries for size in sizes)]
        return {" ".join(words[i : i + 2]) for k in at for i in (k - 1, k) if 0 <= i < len(words) - 1}

    held = _count(sample, around).where((F.col("toxic") == 0) & (F.col("clean") >= least))
    return {row.phrase for row in held.collect()}


def _strength(text: Column, lexicon: Lexicon) -> Column:
    compiled = []

    @F.pandas_udf("double")
    def strength(texts: pd.Series) -> pd.Series:
        if not compiled:
            compiled.append(lexicon.automaton())
        return pd.Series([lexicon.strength(compiled[0], one) for one in texts], dtype=float)

    return strength(text)


def _calibrated(sample: DataFrame, lexicon: Lexicon) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic fit of the labels on the strengths."""
    bins = (
        sample.select((F.col("toxic") > 0).cast("int").alias("toxic"), _strength(F.col("text"), lexicon).alias("x"))
        .groupBy(F.round(F.least("x", F.lit(100.0)), 1).alias("x"), "toxic")
        .count()
        .toPandas()  # at most a thousand strengths for each label
    )
    slope, intercept = fit_logistic(
        bins[["x"]].to_numpy(float), bins["toxic"].to_numpy(float), bins["count"].to_numpy(float)
    )
    return max(float(slope), 0.0), float(intercept)


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Probability from 0 to 1 that the text is toxic."""
    logit = F.lit(lexicon.slope) * _strength(text, lexicon) + F.lit(lexicon.intercept)
    return 1 / (1 + F.exp(-logit))


def toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """One row per document: ``doc_id``, ``score`` and ``predicted``, 1 from a score of 0.5."""
    scored = docs.select("doc_id", toxicity_score(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

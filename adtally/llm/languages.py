"""Languages of documents, as a mixture of the learned languages.

Each language is a distribution over hashed letter triples, learned from labelled documents. For one
document, expectation-maximisation estimates how much of it each language wrote. Languages then leave
the mixture as long as that raises the likelihood less a penalty for each language kept.

A null text, or one without a letter, has no languages: its prediction is ``und`` with score 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import learning_sample

NOT_LETTERS = re.compile(r"[\W\d_]+")
TRIPLES = 2**16
MAX_PER_LANGUAGE = 1000
STEPS = 12
# Log-likelihood that one more language has to add, for each unit of the logarithm of the length.
PENALTY = 3.0
UNDETERMINED = "und"


def triples(text: str | None) -> np.ndarray:
    """Hashes of the letter triples of a text, word borders included; empty without letters."""
    letters = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, letters)):  # fractions and the like are word characters, but no letters
        return np.empty(0, np.int64)
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint32)
    mixed = (codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1]) * np.uint32(0x85EBCA77) ^ codes[2:]
    return ((mixed * np.uint32(0xC2B2AE3D)) >> np.uint32(16)).astype(np.int64)


@dataclass
class LanguageModel:
    """Languages in alphabetic order, and for each triple its probability in each of them."""

    languages: list[str]
    rates: np.ndarray

    def shares(self, text: str | None) -> dict[str, float]:
        """Estimated share of each language in the text; languages outside the chosen set are absent."""
        hashes = triples(text)
        if not len(hashes) or not self.languages:
            return {}
        found, counts = np.unique(hashes, return_counts=True)
        rates, total = self.rates[found], len(hashes)
        chosen = np.arange(len(self.languages))
        share, fit = _mixture(rates, counts)
        chosen, share = chosen[share > 0.01], share[share > 0.01]
        if len(chosen) < len(self.languages):
            share, fit = _mixture(rates[:, chosen], counts)
        while len(chosen) > 1:
            rest = np.delete(chosen, share.argmin())
            rest_share, rest_fit = _mixture(rates[:, rest], counts)
            if fit - rest_fit > PENALTY * np.log(total + 1):
                break
            chosen, share, fit = rest, rest_share, rest_fit
        return {self.languages[k]: float(part) for k, part in zip(chosen, share)}

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the largest share, and that share."""
        shares = self.shares(text)
        return max(shares.items(), key=lambda x: x[1]) if shares else (UNDETERMINED, 0.0)


def _mixture(rates: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Shares of the columns of ``rates`` that fit the counts best, and their log-likelihood."""
    share = np.full(rates.shape[1], 1 / rates.shape[1])
    total = counts.sum()
    if len(share) > 1:
        for _ in range(STEPS):
            share = share * ((counts / (rates @ share)) @ rates) / total
    return share, float(counts @ np.log(rates @ share))


def learn(docs: DataFrame, max_per_language: int = MAX_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``max_per_language`` documents of each language, held-out ones left out."""
    sample = learning_sample(docs.select("doc_id", "lang", "text"), "lang", max_per_language, ["text"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                counts = np.bincount(np.concatenate([triples(text) for text in texts]), minlength=TRIPLES)
                found = counts.nonzero()[0]
                yield pd.DataFrame({"lang": lang, "triple": found, "n": counts[found]})

    parts = sample.select("lang", "text").mapInPandas(count, "lang string, triple int, n bigint")
    counts = parts.groupBy("lang", "triple").agg(F.sum("n").alias("n")).toPandas()  # 65,536 per language at most
    languages = sorted(counts["lang"].unique())
    rates = np.full((TRIPLES, len(languages)), 0.02)
    rates[counts["triple"], [languages.index(lang) for lang in counts["lang"]]] += counts["n"]
    return LanguageModel(languages, rates / rates.sum(axis=0))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per document: ``doc_id``, ``lang_pred``, its ``score``, and the ``shares`` of all its languages."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shares = [shared.value.shares(text) for text in batch["text"]]
            best = [max(x.items(), key=lambda y: y[1]) if x else (UNDETERMINED, 0.0) for x in shares]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "lang_pred": [x[0] for x in best],
                "score": [min(1.0, x[1]) for x in best],
                "shares": shares,
            })

    schema = "doc_id bigint, lang_pred string, score double, shares map<string, double>"
    return docs.select("doc_id", "text").mapInPandas(predict, schema)

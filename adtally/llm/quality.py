"""Text quality by co-training: two classifiers that see different things teach each other.

One classifier sees the text (shares of kinds of characters, repetition, word lengths), the other what
is known about the page (source, language, length). Both start from the labelled documents. In each
round each of them labels all documents without a label that it is sure of, and the other learns from
those too. Their outputs are calibrated on labelled documents set aside, and combined.

Documents are described once, in a stored table that all rounds read. A null or empty text has all text
features at 0; null page data is a value of its own. Equal documents get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtally.llm.frames import learning_sample, stored
from adtally.llm.logistic import fit_logistic

MAX_PER_LABEL = 4000
ROUNDS = 3
# Words over which repetition is measured.
STRETCH = 200
# How sure a classifier has to be of a document to teach it.
SURE = 0.9
VIEWS = ("text", "page")
KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:?'\"", "breaks": b"\n",
    "signs": b"!#$%&*+/<=>@[\\]^_`{|}~",
}
TEXT_FEATURES = [*KINDS, "distinct", "repeated", "word_length", "long_words"]


def _distinct(words: list[str]) -> float:
    """Share of distinct words in stretches of ``STRETCH`` words, averaged over the text whatever its length.

    The last stretch ends with the text and may overlap the one before.
    """
    last = max(len(words) - STRETCH, 0)
    shares = [len(set(words[at : at + STRETCH])) for at in (*range(0, last, STRETCH), last)]
    return sum(shares) / len(shares) / min(len(words), STRETCH)


def text_features(text: str | None) -> list[float]:
    words = (text or "").split()
    if not words:
        return [0.0] * len(TEXT_FEATURES)
    data = text.encode("utf-8", "replace")
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return [
        *(float(np.sqrt(counts[list(kind)].sum())) for kind in KINDS.values()),
        _distinct(words),
        sum(map(eq, words, words[1:])) / len(words),
        min(float(lengths.mean()), 20.0),
        float((lengths > 25).mean()),
    ]


def _page_values(source, lang, n_chars) -> list[str]:
    length = -1 if pd.isna(n_chars) else int(np.log2(max(n_chars, 0) + 1))
    return [f"source {source}", f"lang {lang}", f"length {length}"]


@dataclass
class QualityModel:
    """A classifier for each view, and weights that combine their logits; without classifiers all scores are 0.5."""

    views: dict[str, LogisticRegressionModel]
    combined: list[float]


def _described(docs: DataFrame) -> DataFrame:
    """``doc_id`` and a vector for each view of every document."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            page = [_page_values(*row) for row in batch[["source", "lang", "n_chars"]].itertuples(index=False)]
            yield batch[["doc_id"]].assign(features=[text_features(text) for text in batch["text"]], values=page)

    rows = docs.select("doc_id", "text", "source", "lang", "n_chars")
    rows = rows.mapInPandas(describe, "doc_id bigint, features array<double>, values array<string>")
    rows = rows.withColumn("text", array_to_vector("features"))
    return HashingTF(inputCol="values", outputCol="page", numFeatures=1 << 12, binary=True).transform(rows).select("doc_id", *VIEWS)


def _judged(rows: DataFrame, models: dict[str, LogisticRegressionModel]) -> DataFrame:
    """The rows with each view's logit, from -10 to 10, as ``<view>_logit``."""
    for view, model in models.items():
        own = model.copy().setPredictionCol("").setProbabilityCol("").setRawPredictionCol("raw")
        logit = F.greatest(F.least(vector_to_array("raw")[1], F.lit(10.0)), F.lit(-10.0))
        rows = own.transform(rows).withColumn(f"{view}_logit", logit).drop("raw")
    return rows


def _fit(rows: DataFrame, view: str) -> LogisticRegressionModel:
    """Both labels weigh the same, among labelled documents (``part`` 0) as among taught ones (1)."""
    sizes = {(r.part, r.label): r["count"] for r in rows.groupBy("part", "label").count().collect()}
    weight = F.lit(0.0)
    for (part, label), size in sizes.items():
        weight = F.when((F.col("part") == part) & (F.col("label") == label), F.lit(1000.0 / size)).otherwise(weight)
    fit = LogisticRegression(featuresCol=view, labelCol="label", weightCol="weight", regParam=1e-3, maxIter=25)
    return fit.fit(rows.withColumn("weight", weight))


def learn(docs: DataFrame, labels: DataFrame, rounds: int = ROUNDS, max_per_label: int = MAX_PER_LABEL) -> QualityModel:
    """Learn from at most ``max_per_label`` documents of each label and all documents without one.

    Held-out documents are left out of the labelled ones. Without labels of both kinds every score is 0.5.
    """
    chosen = learning_sample(labels.select("doc_id", "quality"), "quality", max_per_label, [])
    chosen = chosen.groupBy("doc_id").agg(F.max((F.col("quality") > 0).cast("double")).alias("label"))
    described = stored(_described(docs), "described")
    known = stored(described.join(F.broadcast(chosen), "doc_id").withColumn("part", F.lit(0)), "labelled")
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    first = known.where(~aside)
    if first.select("label").distinct().count() < 2:
        return QualityModel({}, [0.0, 0.0, 0.0])
    free = stored(described.join(labels.select("doc_id"), "doc_id", "left_anti"), "unlabelled")
    models = {view: _fit(first, view) for view in VIEWS}
    sure = float(np.log(SURE / (1 - SURE)))
    for _ in range(rounds):
        judged = _judged(free, models)
        taught = {}
        for pupil, teacher in zip(VIEWS, reversed(VIEWS)):
            logit = F.col(f"{teacher}_logit")
            lessons = judged.where(F.abs(logit) >= sure).select(
                "doc_id", *VIEWS, (logit > 0).cast("double").alias("label"), F.lit(1).alias("part"))
            taught[pupil] = _fit(first.select(lessons.columns).unionByName(lessons), pupil)
        models = taught
    tests = _judged(known.where(aside), models).select("label", *[f"{view}_logit" for view in VIEWS]).toPandas()  # labelled rows
    combined = [0.5, 0.5, 0.0]
    if tests["label"].nunique() > 1:
        logits = tests[[f"{view}_logit" for view in VIEWS]].to_numpy()
        combined = fit_logistic(logits, tests["label"].to_numpy(), np.ones(len(tests))).tolist()
    return QualityModel(models, combined)


def quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """One row per document: ``doc_id``, scores from 0 to 1 by text, by page and by both, and ``predicted``."""
    judged = _judged(_described(docs), model.views)
    text, page = (F.col(f"{view}_logit") if model.views else F.lit(0.0) for view in VIEWS)

    def score(logit: Column) -> Column:
        return 1 / (1 + F.exp(-logit))

    both = score(text * model.combined[0] + page * model.combined[1] + model.combined[2])
    return judged.select("doc_id", score(text).alias("text_score"), score(page).alias("page_score"), both.alias("score"),
                         (both >= 0.5).cast("int").alias("predicted"))

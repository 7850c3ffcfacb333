"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes the session, the documents that the step before kept and
the data folder, and returns the documents it keeps, with the columns of ``documents``; the last one
returns the packed pieces. Every step sees all of its input and its decisions take effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm.benchmark_overlap import benchmark_passages
from adtally.llm.exact_copies import drop_exact_copies
from adtally.llm.frames import read, stored, without
from adtally.llm.packing import pack_documents
from adtally.llm.similar_texts import similar_texts
from adtally.llm.tokens import tokenizer_file
from adtally.llm.toxicity import learn, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.5."""
    lexicon = learn(docs, read(spark, data_dir, "labels"))
    return docs.where(toxicity_score(F.col("text"), lexicon) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, white space aside."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group linked by shared five-word shingles."""
    groups = similar_texts(docs, words=5, percent=80)
    return without(docs, groups.where("doc_id != component_id"))


def drop_leaked(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return without(docs, benchmark_passages(docs, read(spark, data_dir, "benchmark")))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of the documents' tokens, packed into sequences of at most 1,024."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, spaces_kept=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_leaked),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result but the last is stored before the next stage."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)

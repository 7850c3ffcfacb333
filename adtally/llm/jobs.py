"""The corpus steps applied to the tables of a data folder: each job takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtally.llm import exact_copies as copies
from adtally.llm import languages, packing, quality, secrets, similar_texts, token_files, toxicity
from adtally.llm.benchmark_overlap import benchmark_passages
from adtally.llm.collocations import collocations
from adtally.llm.fill_in_middle import fill_in_middle, original_text
from adtally.llm.frames import fresh_folder, held_out, read
from adtally.llm.main_text import extract_main_text
from adtally.llm.repeated_passages import without_repeated_passages
from adtally.llm.tokens import tokenizer_file


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read(spark, data_dir, "pages"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents grouped by links between texts that share 85 % of their four-word shingles."""
    return similar_texts.similar_texts(read(spark, data_dir, "documents"), words=4, percent=85)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text, white space aside."""
    return copies.exact_copies(read(spark, data_dir, "documents"))


def token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files and read back: position, length and checksum of each."""
    folder = fresh_folder(spark, "token-files")
    docs = read(spark, data_dir, "documents")
    token_files.write_token_files(docs, folder, tokenizer_file("word_bpe_49k.json"), end_id=2, spaces_kept=False)
    return token_files.read_token_files(spark, folder)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, and the shares of all languages found in it."""
    docs = read(spark, data_dir, "documents")
    found = languages.predict_languages(docs, languages.learn(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "shares")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a lexicon learned from the labelled ones."""
    docs = read(spark, data_dir, "documents")
    scored = toxicity.toxicity(docs, toxicity.learn(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 1,024."""
    docs = read(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=0, spaces_kept=True)


def labelled_findings(spark: SparkSession, data_dir: str, most: int = 50_000) -> DataFrame:
    """Findings that people labelled: ``finding_id, text, path, finding, secret``; at most ``most``, chosen by a hash."""
    secret = F.when(F.col("label") == "secret", 1).when(F.col("label") == "harmless", 0)
    rows = read(spark, data_dir, "labelled_findings").where(secret.isNotNull())
    chosen = rows.orderBy(F.xxhash64("finding_id")).limit(most)
    return chosen.select("finding_id", "text", F.lit(None).cast("string").alias("path"), "finding", secret.alias("secret"))


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All findings in the documents that a forest, trained on labelled findings, takes for secrets."""
    docs = read(spark, data_dir, "documents")
    dictionary = secrets.common_words(docs)
    model = secrets.learn(labelled_findings(spark, data_dir), dictionary)
    return secrets.find_secrets(docs, model, dictionary)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, by classifiers of its text and of its page data."""
    docs = read(spark, data_dir, "documents")
    scored = quality.quality(docs, quality.learn(docs, read(spark, data_dir, "labels")))
    return scored.withColumn("held_out", held_out())


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document holds, with its place in the document."""
    return benchmark_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes that an earlier one holds."""
    cut = without_repeated_passages(read(spark, data_dir, "documents"))
    gone = F.aggregate(F.zip_with("span_starts", "span_ends", lambda a, b: b - a), F.lit(0).cast("bigint"), lambda n, x: n + x)
    return cut.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("span_starts").cast("bigint").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def fill_in_middle_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rewritten for fill-in-the-middle training, with digests of the result and of its way back."""
    made = fill_in_middle(read(spark, data_dir, "documents"))
    back = original_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(back.cast("binary"), 256).alias("restored_sha256"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read(spark, data_dir, "documents"))

"""Secrets such as passwords and access keys in texts, told from harmless look-alikes by a random forest.

A candidate is a run of at least 16 letters, digits and signs of Base64, with both letters and digits, or
the whole value after an equals sign or a colon, of any length and with any signs. The forest, trained on
labelled findings, judges it by its length, how often its kind of character changes, how much of it is
common words, the path it comes from and the words next to it. All steps are DataFrame functions.

Null and empty texts hold no candidates. A candidate that occurs several times gives a row each time.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = r"[A-Za-z0-9+/_-]"
LONG_RUN = rf"(?<!{RUN})(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z]){RUN}{{16,}}"
# Behind an equals sign or a colon, with white space and an opening quote between; the first test is a quick one.
ASSIGNED = r"(?<=[=:>\s\"'\\])(?=[^\s\"'\\=:>])(?<=[=:]>?\s{0,3}\\?[\"']?)"
# A value in quotes goes to the closing quote of its line, past escaped ones unless its own quotes are escaped.
QUOTED = (
    r"(?<=\\[\"'])[^\"'\\\r\n]+(?=\\[\"'])"
    r"|(?<=(?<!\\)\")[^\"\\\r\n]*+(?:\\.[^\"\\\r\n]*+){0,200}+(?=\")"
    r"|(?<=(?<!\\)')[^'\\\r\n]*+(?:\\.[^'\\\r\n]*+){0,200}+(?=')"
)
# Other values go to white space, the next field or a closing quote. The bound keeps text without spaces linear.
PLAIN = r"\S{1,4000}?(?=[&,;][\"']?[\w.-]+[\"']?[=:]|[.,;\"'}\]]*(?:\s|\z)|\\?[\"'][,;:)\]}>]|</|(?<=\S{4000}))"
CANDIDATE = rf"(?=({ASSIGNED}(?:{QUOTED}|{PLAIN})|{LONG_RUN}))"
CHANGE = "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"
SECRET_WORDS = "pass(word|wd|phrase)?|pwd|secret|token|credential|auth|api.?key|access.?key|private"
HARMLESS_WORDS = "commit|revision|checksum|digest|sha|md5|hash|uuid|guid|build|version|example|sample|dummy|placeholder"
HARMLESS_PATHS = "test|example|sample|fixture|mock|demo|docs?/"
DICTIONARY_WORDS = 2000
FEATURES = [
    "length", "changes", "distinct", "in_dictionary", "assigned", "secret_before", "harmless_before", "harmless_after",
    "harmless_path",
]


def common_words(docs: DataFrame, n: int = DICTIONARY_WORDS) -> list[str]:
    """The ``n`` most frequent words of three or more letters a-z in all texts."""
    words = docs.select(F.explode(F.split(F.lower("text"), "[^a-z]+")).alias("word")).where(F.length("word") >= 3)
    return [row.word for row in words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(n).collect()]


def candidates(docs: DataFrame, keep: list[str], path: str = "source") -> DataFrame:
    """Columns ``keep``, then ``path, before, candidate, after`` of each candidate in the texts.

    ``before`` is the name of the field and up to two words ahead of it, ``after`` the next word.
    """
    # Cut where candidates start, so that piece k + 1 starts with candidate k; the space keeps the first piece.
    text = F.concat(F.lit(" "), F.col("text"))
    sites = F.struct(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(1)).alias("found"), F.split(text, CANDIDATE).alias("pieces"))

    def around(site: Column) -> Column:
        def one(found: Column, k: Column) -> Column:
            ahead = F.concat(F.when(k > 0, F.right(F.get(site.pieces, k - 1), F.lit(200))).otherwise(""), F.right(F.get(site.pieces, k), F.lit(200)))
            rest = F.substring(F.get(site.pieces, k + 1), F.length(found) + 1, F.lit(200))
            return F.struct(ahead.alias("ahead"), found.alias("value"), rest.alias("rest"))

        return F.transform(site.found, one)

    each = docs.where("text is not null").select(*keep, F.col(path).alias("path"), F.explode(F.transform(F.array(sites), around)[0]).alias("at"))
    # A long run at the start of a quoted sentence is a candidate besides the sentence.
    run = F.when(F.col("at.value").rlike(r"\s"), F.regexp_extract("at.value", f"^{LONG_RUN}", 0)).otherwise("")
    return each.select(
        *keep, "path", F.regexp_extract("at.ahead", r"(?:\S+\s+){0,2}[^\s,;&?{}]*\z", 0).alias("before"),
        F.explode(F.array_remove(F.array("at.value", run), "")).alias("candidate"),
        F.regexp_extract("at.rest", r"^\S*\s+(\S+)", 1).alias("after"),
    )


def _features(found: DataFrame, dictionary: list[str]) -> DataFrame:
    text, size = F.col("candidate"), F.length("candidate")
    known = ", ".join(f"'{word}'" for word in ["", *dictionary])  # words of letters a-z
    parts = F.expr(f"filter(split(lower(candidate), '[^a-z]+'), part -> part in ({known}))")
    covered = F.aggregate(parts, F.lit(0), lambda total, part: total + F.length(part))
    flags = {
        "assigned": F.col("before").rlike(r"[=:]\s*[\"']?$"),
        "secret_before": F.lower("before").rlike(SECRET_WORDS),
        "harmless_before": F.lower("before").rlike(HARMLESS_WORDS),
        "harmless_after": F.lower("after").rlike(HARMLESS_WORDS),
        "harmless_path": F.lower(F.coalesce("path", F.lit(""))).rlike(HARMLESS_PATHS),
    }
    return found.withColumns({
        "length": F.least(size, F.lit(200)).cast("double"),
        "changes": F.regexp_count(text, F.lit(CHANGE)) / size,
        "distinct": F.size(F.array_distinct(F.split(text, ""))) / size,
        "in_dictionary": covered / size,
        **{name: flag.cast("double") for name, flag in flags.items()},
    })


def learn(findings: DataFrame, dictionary: list[str], trees: int = 40, depth: int = 8) -> PipelineModel:
    """A forest from labelled findings: ``text``, ``path``, ``secret`` (1, 0 or null) and maybe ``finding``.

    Where ``finding`` is given, the label is that of this candidate alone, else of all in the text.
    """
    given = "finding" in findings.columns
    rows = candidates(findings.where("secret is not null"), ["secret", *["finding"] * given], "path")
    labelled = _features(rows.where("candidate = finding") if given else rows, dictionary)
    forest = RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=trees, maxDepth=depth, seed=7)
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(labelled)


def find_secrets(docs: DataFrame, model: PipelineModel, dictionary: list[str], least: float = 0.5) -> DataFrame:
    """``doc_id, candidate, before, after, score`` of each candidate that the forest takes for a secret."""
    judged = model.transform(_features(candidates(docs, ["doc_id"]), dictionary))
    score = vector_to_array("probability")[1]
    return judged.select("doc_id", "candidate", "before", "after", score.alias("score")).where(F.col("score") >= least)

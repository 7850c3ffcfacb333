"""Fill-in-the-middle documents against a plain version with regular expressions, and their round trip."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adtally.llm.fill_in_middle import BoundaryIndex, fill_in_middle, original_text, token_boundaries

TEXTS = [None, "", " ", "a", "one two, three!", "é1 Über <P> x", "<S", "<", "<<S>", "x" * 5000 + " y " * 3000, "\n\n", "😀 ok 😀",
         "word " * 40_000]


def expected(doc_id, text):
    """The definition, token by token."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    n = len(tokens)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(tokens[:a]), "".join(tokens[a:b]), "".join(tokens[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_the_definition_and_can_be_undone(spark):
    rows = [(k * len(TEXTS) + at, text, "clash") for k in range(12) for at, text in enumerate(TEXTS)]
    rows += [(None, "no id here", "clash"), (3, "same id", "clash"), (3, "same id", "clash")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, output string")
    got = fill_in_middle(docs).withColumn("back", original_text(F.col("output"), F.col("form"))).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[-1])
    want = [(doc_id, *expected(doc_id, text), text or "") for doc_id, text, _ in rows]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    assert {row["form"] for row in got} == {"plain", "psm", "spm"}


def test_no_documents(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3000), max_size=400))
def test_index_gives_every_boundary(steps):
    boundaries = np.cumsum([0, *steps])
    index = BoundaryIndex(boundaries)
    assert [index[rank] for rank in range(len(boundaries))] == boundaries.tolist()


def test_index_is_small_on_prose():
    text = "several words of rather different lengths, a comma or 2 and so on. " * 3000
    index = BoundaryIndex(token_boundaries(text))
    assert len(index.starts) < len(index.fixes) / 1000

"""Repeated passages and suffix sorting against brute-force versions on made-up texts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adtally.llm import repeated_passages, tallies
from adtally.llm.repeated_passages import without_repeated_passages
from adtally.llm.suffixes import common_prefixes, joined_symbols, sorted_suffixes


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("ab") | st.characters()), min_size=1, max_size=8), st.integers(1, 20))
def test_suffixes_are_sorted(strings, depth):
    strings = [text.encode("utf-8", "ignore") for text in strings]
    text = joined_symbols(strings)
    order = sorted_suffixes(text, depth)
    assert sorted(order) == list(range(len(text)))
    shared = common_prefixes(text, order, depth)
    left = {}
    for string, start in zip(strings, np.cumsum([0, *[len(s) + 1 for s in strings]])):
        left.update({start + k: string[k:] for k in range(len(string) + 1)})
    got = [left[at][:depth] for at in order]
    assert got == sorted(got)
    for k, (a, b) in enumerate(zip(order, order[1:]), 1):
        if len(got[k]) == len(got[k - 1]) == depth:
            same = next((n for n in range(depth) if left[a][n] != left[b][n]), depth)
            assert shared[k] == same


def expected(docs, length):
    """Every string of every document, looked up in a dictionary of the smallest id that has it."""
    first = {}
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in docs]
    rank = lambda doc_id: 2**63 if doc_id is None else doc_id
    for doc_id, text in texts:
        for at in range(len(text) - length + 1):
            string = text[at : at + length]
            first[string] = min(first.get(string, 2**63), rank(doc_id))
    rows = []
    for doc_id, text in texts:
        gone = np.zeros(len(text) + 2, bool)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < rank(doc_id):
                gone[at + 1 : at + length + 1] = True
        bounds = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        rows.append((doc_id, len(text), bounds[::2], bounds[1::2], kept))
    return rows


def documents():
    rng = random.Random(5)
    prose = lambda n: " ".join(rng.choice(["aé", "bcd", "the", "of", "xyzzy", "ß"]) + str(rng.randrange(50)) for _ in range(n))
    passages = [prose(n) for n in (9, 15, 60, 400)]
    texts = [None, "", "short", "a" * 3000, "b" + "a" * 700, "ab" * 900, "ba" * 60, passages[0], "é" * 80, "xé" * 40]
    for k in range(150):
        texts.append("".join(part for _ in range(rng.randrange(5)) for part in (prose(rng.randrange(40)), rng.choice(passages))))
    texts += texts[10:30]
    ids = rng.sample(range(10_000), len(texts))
    return [*zip(ids, texts, ["clash"] * len(ids)), (None, passages[2], "clash"), (None, passages[2], "clash"),
            (-5, passages[1] + passages[3], "clash"), (77_777, passages[3], "clash"), (77_777, passages[3], "clash")]


@pytest.mark.parametrize("length, block_bytes, spread_from", [(50, 20_000, 255), (50, 10_000, 3), (7, 30_000, 255), (50, 1 << 22, 255)])
def test_passages_equal_brute_force(spark, monkeypatch, length, block_bytes, spread_from):
    monkeypatch.setattr(tallies, "HASHES_PER_RANGE", 2_000)
    monkeypatch.setattr(repeated_passages, "SORT_BYTES", 3_000)
    docs = documents()
    frame = spark.createDataFrame(docs, "doc_id bigint, text string, block string")
    got = without_repeated_passages(frame, length, block_bytes, spread_from).collect()
    key = lambda row: (row[0] is None, row[0] or 0, row[4])
    plain = [(r[0], r[1], list(r[2]), list(r[3]), bytes(r[4])) for r in got]
    assert sorted(plain, key=key) == sorted(expected(docs, length), key=key)


def test_a_block_takes_little_memory():
    rng = random.Random(8)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(3_000)).encode() for _ in range(20)]
    block = repeated_passages.Block(pd.DataFrame({"doc_id": range(20), "text": texts}), 50)
    tracemalloc.start()
    repeated = block.repeated(np.full(len(block.distinct), 2, np.uint8), 255)
    cut = repeated_passages._cut(block, repeated, np.empty(0, repeated_passages.FOUND))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert b"".join(cut["kept"]) == b"".join(texts)
    assert peak < 16 * len(block.data)


def test_ranges_count_about_as_many_hashes():
    rng = random.Random(9)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(3_000)).encode() for _ in range(10)]
    block = repeated_passages.Block(pd.DataFrame({"doc_id": range(10), "text": texts}), 50)
    sizes = tallies.sent(0, block.distinct, block.weights(), 4)["weights"].map(len)
    assert len(sizes) == 16 and max(sizes) < 1.5 * sizes.mean()


def test_comparing_stretches_takes_little_memory():
    rng = random.Random(10)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(30_000)).encode()]
    block = repeated_passages.Block(pd.DataFrame({"doc_id": [1], "text": texts}), 50)
    repeated = block.repeated(np.full(len(block.distinct), 2, np.uint8), 255)
    stretches = block.texts(repeated.firsts, repeated.sizes)
    rows = pd.DataFrame({"block": [0], "grp": [0], "stretches": [pa.compress(stretches, "zstd", asbytes=True)],
                         "counts": [repeated.sizes.astype(np.uint8).tobytes()],
                         "ids": [np.ones(len(repeated.docs), "<i8").tobytes()]})
    tracemalloc.start()
    found = repeated_passages._compare(rows, 50)["found"][0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not found
    assert peak < 15 * len(stretches)


def test_no_documents(spark):
    assert without_repeated_passages(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0

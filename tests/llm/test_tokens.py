"""Token files and packing: exact round trips of made-up texts through the tokenizers."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adtally.llm.frames import fresh_folder
from adtally.llm.packing import RoomTree, pack, pack_documents
from adtally.llm.token_files import read_token_files, write_token_files
from adtally.llm.tokens import encoder, tokenizer_file

KINDS = {"word_bpe_49k.json": False, "byte_bpe_50k.json": True}
TEXTS = [None, "", " ", "  two  spaces ", "It's 12 o'clock, isn't it?!", "a \n b\n\nc \n", "Éa ß İ ﬁ  x", "word " * 9000, "<|endoftext|>",
         "ab <|endoftext|>.\nNew <|startoftext|>", "one.\nTwo\nthree,\n\nfour \n five\n", "été Été ÉTÉ straße ŉ ǅ", "x" * 3000]


def plain(name):
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("name", KINDS)
def test_encoder_equals_tokenizer(name):
    whole, parts = plain(name), encoder(tokenizer_file(name), KINDS[name])

    @settings(max_examples=300, deadline=None)
    @given(st.text(st.sampled_from(" \n\t\x1c  abAB.,'!1é́<|>")) | st.text())
    def check(text):
        assert parts.ids(text).tolist() == whole(text)

    check()
    for text in TEXTS:
        assert parts.ids(text).tolist() == whole(text)


def test_token_files_round_trip(spark):
    docs = [(7 * k % 31, text) for k, text in enumerate(TEXTS)] + [(None, "no id"), (100, "b"), (100, "a")]
    folder, whole = fresh_folder(spark, "test"), plain("word_bpe_49k.json")
    frame = spark.createDataFrame(docs, "doc_id bigint, text string")
    write_token_files(frame, folder, tokenizer_file("word_bpe_49k.json"), end_id=2, spaces_kept=False)
    got = [tuple(r) for r in read_token_files(spark, folder).orderBy("start").collect()]
    start, want = 0, []
    for doc_id, text in sorted(docs, key=lambda x: (x[0] is not None, x[0], x[1] or "")):
        ids = [*whole(text), 2]
        want.append((doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    assert got == want


def test_no_documents(spark):
    empty, folder = spark.createDataFrame([], "doc_id bigint, text string"), fresh_folder(spark, "test")
    write_token_files(empty, folder, tokenizer_file("word_bpe_49k.json"), end_id=2, spaces_kept=False)
    assert read_token_files(spark, folder).count() == 0
    assert pack_documents(empty, tokenizer_file("byte_bpe_50k.json"), 0, True).count() == 0


def test_packed_documents_hold_every_token_once(spark):
    docs = [(k, text) for k, text in enumerate(TEXTS * 3)]
    frame, whole = spark.createDataFrame(docs, "doc_id bigint, text string"), plain("byte_bpe_50k.json")
    rows = pack_documents(frame, tokenizer_file("byte_bpe_50k.json"), 0, True, capacity=64, docs_per_group=10).collect()
    for doc_id, text in docs:
        ids, at = [*whole(text), 0], 0
        for piece in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (at, len(ids), crc(ids[at : at + piece.length]))
            at += piece.length
        assert at == len(ids)
    held = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == held.get(row.sequence_id, 0)
        held[row.sequence_id] = row.offset + row.length
    assert max(held.values()) <= 64


@given(st.lists(st.integers(1, 100), max_size=60))
def test_pack_places_items_whole_and_full(sizes):
    bins = pack(sizes, 100, least_cut=1)
    placed = sorted((item, start, start + length) for held in bins for item, start, length in held)
    for item, size in enumerate(sizes):
        at = 0
        for _, start, end in (piece for piece in placed if piece[0] == item):
            assert start == at
            at = end
        assert at == size
    fills = [sum(piece[2] for piece in held) for held in bins]
    assert all(fill == 100 or fill & (fill - 1) == 0 for fill in fills)


@given(st.lists(st.integers(1, 50), max_size=40))
def test_tree_finds_the_first_bin_with_room(sizes):
    tree, room = RoomTree(len(sizes), 50), [50] * len(sizes)
    for size in sizes:
        want = next(k for k, left in enumerate(room) if left >= size)
        room[want] -= size
        assert tree.place(size) == want

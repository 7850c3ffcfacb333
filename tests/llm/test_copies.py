"""Exact copies and similar texts against brute-force versions on made-up texts."""

from __future__ import annotations

import glob
import hashlib
import os
import random
import re
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from adtally.llm.exact_copies import drop_exact_copies, exact_copies, mark_repeats
from adtally.llm.similar_texts import _leader_pairs as leader_pairs
from adtally.llm.similar_texts import similar_texts
from adtally.session import stored

SCHEMA = "doc_id bigint, text string, digest string, n int"


def documents():
    """Random texts with exact, spaced and edited copies, short, empty, blank, null and very long ones."""
    rng = random.Random(3)
    words = [f"w{k}" for k in range(400)]
    texts = [None, "", " \n\t", "one", "One", "two words", "a b", "ab", "é È", "x " * 30_000]
    passage = " ".join(rng.choices(words, k=60))
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(3, 150))
        texts.append(" ".join(base))
        for edits in (0, 0, 1, 2, 4, 9):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("  ".join(copy) if rng.random() < 0.3 else " ".join(copy))
        texts.append(f"{passage} {' '.join(rng.choices(words, k=20))}")
    rng.shuffle(texts)
    return [(k * 3, text, "clash", k) for k, text in enumerate(texts)]


def groups(ids, linked):
    root = {x: x for x in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {x: find(x) for x in ids}


def sets(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1)))


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_similar_texts_equal_all_pairs(spark, words, percent):
    docs = documents()
    own = {row[0]: sets(row[1], words) for row in docs}
    ids = sorted(own)
    linked = [(a, b) for a in ids for b in ids if a < b and own[a]
              and 100 * len(own[a] & own[b]) >= percent * len(own[a] | own[b])]
    want = groups(ids, linked)
    got = similar_texts(spark.createDataFrame(docs, SCHEMA).repartition(5), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {x: (len(own[x]), want[x]) for x in ids}
    assert len(got) == len(ids) and len(linked) > 100


def test_sets_still_apart_meet_new_leaders(spark):
    rows = [(1, node, 100, [0] * 8, 1, 0 if node < 30 else node) for node in range(40)]
    postings = spark.createDataFrame(rows, "shingle bigint, node bigint, n int, sketch array<bigint>, at int, root bigint")
    turns = [{(a, b) for a, b in leader_pairs(postings, 85, turn).collect()} for turn in range(2)]
    assert turns[0] - turns[1] and turns[1] - turns[0]
    assert all(b >= 30 for pairs in turns for _, b in pairs)  # the first 30 are one component


@pytest.mark.parametrize("per_task", [100, 1_000])
def test_links_are_joined_within_tasks_first(spark, monkeypatch, per_task):
    from adtally.llm import similar_texts as module

    rng, rounds = random.Random(6), []
    links = [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(250)] + [(k, k + 1) for k in range(400, 500)]
    components = module.components
    monkeypatch.setattr(module, "LINKS_PER_TASK", per_task)
    monkeypatch.setattr(module, "components", lambda joined: rounds.append(joined.count()) or components(joined))
    got = {r.node: r.root for r in module._roots(spark.createDataFrame(links, "a bigint, b bigint").repartition(7)).collect()}
    want = groups({x for link in links for x in link}, links)
    assert got == {x: root for x, root in want.items() if x != root}
    assert len(rounds) == (per_task < len(links))  # links of one task need no shuffles


def test_exact_copies_equal_grouping(spark):
    docs = documents()
    bare = {row[0]: re.sub(r"[\x20\x09-\x0D]", "", row[1] or "") for row in docs}
    size = {row[0]: len(row[1] or "") for row in docs}
    want = {}
    for x, text in bare.items():
        same = [y for y in bare if bare[y] == text]
        keep = min(same, key=lambda y: (-size[y], y))
        want[x] = (keep, len(same), keep == x, hashlib.sha256(text.encode()).hexdigest())
    frame = spark.createDataFrame(docs, SCHEMA)
    for bits in (512, 2**20):  # several small filters by hash range, or one
        got = exact_copies(frame, max_filter_bits=bits).collect()
        assert {r.doc_id: tuple(r[1:]) for r in got} == want and len(got) == len(docs)
        kept = drop_exact_copies(frame, max_filter_bits=bits)
        assert kept.columns == frame.columns
        assert sorted(r.doc_id for r in kept.collect()) == sorted(x for x in want if want[x][2])


def test_filter_marks_all_repeats_and_few_others(spark):
    # Ids from 20,000 on repeat earlier ones, in other partitions and in their own.
    rows = spark.range(0, 25_000, 1, 7).select("id", F.sha2((F.col("id") % 20_000).cast("string"), 256).alias("digest"))
    for bits in (2**16, 2**20):
        marked = mark_repeats(rows.unionByName(rows.where("id % 1000 = 7")), 25_025, bits)
        repeats = {r.id for r in marked.where("repeat").collect()}
        true = {k for k in range(25_000) if k < 5_000 or k >= 20_000 or k % 1000 == 7}
        assert true <= repeats and len(repeats - true) < 0.06 * 15_000
        assert marked.count() == 25_025


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(None, "same text here now and then"), (None, "same text here now and then"), (1, "same text here now and then"),
            (1, "same text here now and then"), (2, None)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert [r.kept for r in exact_copies(frame).where("group_size = 4").collect()].count(True) == 1
    assert sorted(r.doc_id for r in drop_exact_copies(frame).collect()) == [1, 2]
    assert {r.component_id for r in similar_texts(frame).where("n_shingles > 0").collect()} == {1}


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert exact_copies(empty).count() == drop_exact_copies(empty).count() == similar_texts(empty).count() == 0


def test_settled_shingles_are_not_looked_at_again(spark, monkeypatch):
    from adtally.llm import similar_texts as module

    rng, rows, sizes = random.Random(5), [], {}
    for k in range(30):
        base = [f"w{rng.randrange(5_000)}" for _ in range(100)]
        rows += [(2 * k, " ".join(base), "", 0), (2 * k + 1, " ".join(base[:-1]), "", 0)]
    store = module.stored

    def counted(frame, name):
        kept = store(frame, name)
        sizes.setdefault(name, []).append(kept.count())
        return kept

    monkeypatch.setattr(module, "stored", counted)
    found = similar_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found} == {k: k - k % 2 for k in range(60)}
    assert sizes["prefixes"][0] > 0
    assert sizes["postings"] and sum(sizes["postings"]) == 0


def shuffle_files(spark):
    folder = os.environ.get("SPARK_LOCAL_DIRS") or spark.conf.get("spark.local.dir", tempfile.gettempdir())
    return set(glob.glob(f"{folder}/**/blockmgr-*/*/shuffle_*.data", recursive=True))


def shuffled_bytes(spark, frame):
    before = shuffle_files(spark)
    frame.collect()
    return sum(map(os.path.getsize, shuffle_files(spark) - before))


def test_shingles_of_one_set_are_hardly_shuffled(spark, monkeypatch):
    from adtally.llm import similar_texts as module

    rng = random.Random(8)
    rows = [(k, " ".join(f"w{rng.randrange(10**6)}" for _ in range(400))) for k in range(1_000)]
    signed = module._signatures(spark.createDataFrame(rows, "doc_id bigint, text string"), 4, 85, np.empty(0, np.uint64))
    total = signed.agg(F.sum(F.size("opening"))).first()[0]
    monkeypatch.setattr(module, "stored", lambda frame, name: frame)
    assert 0 < shuffled_bytes(spark, module._prefixes(signed, 85)) < 20 * total


def test_only_sets_named_by_pairs_are_shuffled(spark, monkeypatch):
    from adtally.llm import similar_texts as module

    monkeypatch.setattr(module, "MAX_BROADCAST_IDS", 10)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sets = stored(spark.range(500).select(F.col("id").alias("node"), F.transform(
            F.sequence(F.lit(1), F.lit(300)), lambda k: F.xxhash64(k, F.floor(F.col("id") / 2))).alias("own")), "sets")
        named = lambda n: stored(spark.range(n).select((F.col("id") * 2).alias("a"), (F.col("id") * 2 + F.col("id") % 2 + 1).alias("b")), "pairs")
        few, many = (module._verified(named(n), sets, 85) for n in (5, 20))  # many are not broadcast
        assert shuffled_bytes(spark, few) < 20 * 300 * 8
        assert sorted(map(tuple, few.collect())) == [(0, 1), (4, 5), (8, 9)]
        assert sorted(map(tuple, many.collect())) == [(k, k + 1) for k in range(0, 40, 4)]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_prefixes_do_not_depend_on_blocks(spark, monkeypatch):
    from adtally.llm import similar_texts as module

    docs = spark.createDataFrame(documents(), SCHEMA).repartition(3)
    signed = module._signatures(docs, 4, 85, np.empty(0, np.uint64))
    whole = sorted(map(tuple, module._prefixes(signed, 85).collect()))
    monkeypatch.setattr(module, "SHINGLES_PER_BLOCK", 500)
    monkeypatch.setattr(module.tallies, "HASHES_PER_RANGE", 1_000)
    assert whole and sorted(map(tuple, module._prefixes(signed, 85).collect())) == whole


def test_storing_a_table_leaves_no_shuffle_files(spark, tmp_path):
    files = lambda: shuffle_files(spark)
    counts = lambda: spark.range(1_000).groupBy((F.col("id") % 7).alias("key")).count()
    before = files()
    counts().write.parquet(f"{tmp_path}/plain")
    plain = files()
    assert plain - before
    assert len(stored(counts(), "counts").collect()) == 7
    for _ in range(50):  # files are deleted in the background
        left = files() - plain
        if not left:
            break
        time.sleep(0.2)
    assert not left

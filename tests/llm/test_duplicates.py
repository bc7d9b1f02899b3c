"""Repeated passages and near-duplicate documents against brute force."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jamsight.llm.near_documents import REGISTERS, meetings, near_duplicate_groups
from jamsight.llm.repeated_passages import drop_repeated_passages

SPACE = str.maketrans("\t\n\x0b\x0c\r", "     ")


def words_of(text, lower=False):
    if lower:
        text = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [w for w in (text or "").translate(SPACE).split(" ") if w]


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: copies, light and heavy edits, shared passages and odd rows."""
    rng = random.Random(5)
    vocabulary = ["w%d" % i for i in range(400)] + ["Été", "Ünder", " x", "A"]
    texts = []
    shared = [rng.choice(vocabulary) for _ in range(45)]
    for _ in range(60):
        base = [rng.choice(vocabulary) for _ in range(rng.choice([3, 8, 40, 150, 700]))]
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 1, 4])):
            rate = rng.choice([0, 0.02, 0.05, 0.1])
            edited = [rng.choice(vocabulary) if rng.random() < rate else w for w in base]
            texts.append(rng.choice([" ", "\n", " \t"]).join(edited))
        if rng.random() < 0.4:
            cut = rng.randrange(len(base))
            texts.append(" ".join(base[:cut] + shared + base[cut:]))
    texts += [None, "", " \n", "one", "One", "one two", "a" * 5000, " ".join(["same"] * 60)]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


def table(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("kept", F.lit("x")).repartition(5)


def test_repeated_passages_match_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr("jamsight.llm.repeated_passages.BLOCK_BYTES", 20_000)
    seen, want = set(), {}
    for doc, text in sorted(rows):
        words = words_of(text)
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            run = tuple(words[i:i + 20])
            if run in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(run)
        want[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    got = {r[0]: tuple(r[1:]) for r in drop_repeated_passages(table(spark, rows)).collect()}
    assert got == want and any(n for _, n, _ in want.values())


@pytest.fixture(scope="module")
def crowd():
    """Made-up documents: many slight edits of one text, drifting apart, and of a shorter one."""
    rng = random.Random(8)
    texts = []
    for size, edits in ((90, 60), (12, 30)):
        text = ["v%d" % i for i in range(size)]
        for _ in range(edits):
            texts.append(" ".join(text))
            text = [rng.choice("abcdefgh") if rng.random() < 0.03 else w for w in text]
    return list(enumerate(texts))


@pytest.mark.parametrize("documents,width,block", [
    ("rows", 2, 3000), ("rows", 5, 10**6), ("crowd", 2, 400), ("crowd", 5, 400), ("crowd", 2, 10**6)])
def test_near_duplicates_match_brute_force(spark, request, documents, width, block, monkeypatch):
    monkeypatch.setattr("jamsight.llm.near_documents.BLOCK_SHINGLES", block)
    rows = request.getfixturevalue(documents)
    sets = {}
    for doc, text in rows:
        words = words_of(text, lower=True)
        sets[doc] = {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()
    root = {d: d for d in sets}
    for _ in range(len(sets)):
        before = dict(root)
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = min(root[a], root[b])
        if before == root:
            break
    got = {r.doc_id: r for r in near_duplicate_groups(table(spark, rows), width).collect()}
    assert {d: r.component_id for d, r in got.items()} == root
    assert {d: r.n_shingles for d, r in got.items()} == {d: len(s) for d, s in sets.items()}
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_pairs_among_many_loosely_similar_documents(spark, monkeypatch):
    monkeypatch.setattr("jamsight.llm.near_documents.CROWD", 60)
    monkeypatch.setattr("jamsight.llm.near_documents.BLOCK_SHINGLES", 20_000)
    # Made-up documents: each has 200 words of a pool of 350, and shares 182 of them with its partner.
    docs = spark.range(6000).selectExpr("id", """transform(array_sort(transform(sequence(1, 350),
        i -> struct(xxhash64(id % 3000, i) as place, i as word))), w -> concat('w', w.word)) as pool""").selectExpr(
        "id as doc_id", """concat_ws(' ', slice(pool, 1, 182),
        slice(pool, int(183 + 18 * (id div 3000)), 18)) as text""").repartition(4)
    got = near_duplicate_groups(docs, width=1)
    assert got.where("component_id != doc_id % 3000").count() == 0


def test_every_pair_of_a_crowded_band_meets(spark, monkeypatch):
    monkeypatch.setattr("jamsight.llm.near_documents.CROWD", 40)
    # Made-up sketches in one band: each has one partner that differs in a seventh of the registers.
    rng = np.random.default_rng(4)
    first = rng.integers(0, 1 << 16, size=(300, REGISTERS)).astype(np.uint16)
    second = np.where(rng.random(first.shape) < 1 / 7, first + np.uint16(257), first)
    rows = [(i, 1, bytearray(s.tobytes()), 7) for i, s in enumerate(np.concatenate([first, second]))]
    sketches = spark.createDataFrame(rows, "id long, times int, sketch binary, band long")
    near = spark.createDataFrame([], "id long, component long")
    got = meetings(sketches.select("id", "times", "band"), sketches.drop("band"), near, 80).collect()
    assert sorted(tuple(sorted(r)) for r in got) == [(i, i + 300) for i in range(300)]


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c"), (None, "a b c"), (4, "a b c"), (4, "a b c"), (9, None), (2, "a b c")]
    got = sorted(near_duplicate_groups(table(spark, rows)).select("doc_id", "component_id", "kept").collect(),
                 key=str)
    assert sorted(map(tuple, got), key=str) == sorted(
        [(None, None, True)] * 2 + [(4, 2, False)] * 2 + [(9, 9, True), (2, 2, True)], key=str)
    assert drop_repeated_passages(table(spark, rows)).count() == 6


def test_empty_table(spark):
    assert near_duplicate_groups(table(spark, [])).count() == 0
    assert drop_repeated_passages(table(spark, [])).count() == 0

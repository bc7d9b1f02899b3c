"""The context-mixing language model: exact counts, sound probabilities, held-out gain."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jamsight.llm.language_model import ORDERS, SLOTS, ByteMixer, score_texts, text_scores


def test_scores_of_held_out_documents(spark, sf01, monkeypatch):
    monkeypatch.setattr("jamsight.llm.language_model.BLOCK_BYTES", 300_000)
    docs = {r.doc_id: (r.text or "") for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    got = {r.doc_id: r for r in text_scores(spark, sf01).collect()}
    tokens = {d: ["".join(c.lower() if c.isascii() else c for c in w.decode()) for w in t.encode().split()] + [""]
              for d, t in docs.items()}
    counts = Counter(w for d, ws in tokens.items() if not got[d].held_out for w in ws)
    n, v = sum(counts.values()), len(counts)
    for d, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in ws)
        assert (got[d].n_tokens, got[d].n_known, got[d].train_tokens) == (len(ws), sum(w in counts for w in ws), n)
        assert got[d].base_score == pytest.approx(base, abs=1e-6)
    held = [r for r in got.values() if r.held_out]
    print("held out, per token:", *(sum(r[c] for r in held) / sum(r.n_tokens for r in held) for c in ("base_score", "score")))
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_probabilities_of_all_bytes_sum_to_one():
    import numpy as np

    rng = np.random.default_rng(2)
    mixer = ByteMixer(rng.integers(0, 5, size=(ORDERS, SLOTS, 2)).astype("f4"), rng.random((ORDERS + 1, ORDERS)))
    end = np.exp(mixer.log_probabilities([b""]))[0]
    two = np.exp(mixer.log_probabilities([bytes([c]) for c in range(256) if c != 32]))
    assert 0 < end < 1 and end + two.sum() < 1


def test_odd_texts(spark):
    docs = spark.createDataFrame([(1, None, None), (1, "", "x"), (None, "A a  b", "x"), (4, "a" * 100_000, "y")],
                                 "doc_id long, text string, lang string").withColumn("score", F.lit(0))
    rows = score_texts(docs, F.lit(True), "lang").collect()
    assert sorted(r.n_tokens for r in rows) == [1, 1, 2, 4] and {r.train_tokens for r in rows} == {8}
    untrained = score_texts(docs, F.lit(False)).collect()
    assert all(r.n_known == 0 and r.score < 0 for r in untrained)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_words_are_predicted_from_those_before_them(spark):
    # Made-up texts: in training "b" always follows "a", and "d" follows "c".
    docs = spark.createDataFrame([(i, "a b c d " * 50) for i in range(20)] + [(100, "a b c d"), (101, "a d c b")],
                                 "doc_id long, text string")
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 100).collect()}
    assert got[100].base_score == pytest.approx(got[101].base_score)
    assert got[100].score > got[101].score + 1


def test_scores_of_bytes_match_a_plain_loop():
    import numpy as np

    from jamsight.llm.language_model import LENGTHS, bit_slots, running_text

    rng = np.random.default_rng(3)
    mixer = ByteMixer(rng.integers(0, 5, size=(ORDERS, SLOTS, 2)).astype("f4"), rng.random((ORDERS + 1, ORDERS)))
    data, starts = running_text([b"One  two\n", None, "zé one two".encode()])
    assert data == b"one two  " b" " b"z\xc3\xa9 one two  "
    want = []
    for a, b in zip(starts, [*starts[1:], len(data)]):
        for i in range(a, b):
            run = sum(data[j] << 8 * (i - j) for j in range(max(a, i - max(LENGTHS)), i + 1))
            score = 0.0
            for slots, bit in bit_slots(np.array([run], dtype=np.uint64)):
                odds = [mixer.odds[k][s[0]] for k, s in enumerate(slots)]
                x = sum(o * w for o, w in zip(odds, mixer.weights[sum(o != 0 for o in odds)]))
                score -= math.log1p(math.exp(-x if bit[0] else x))
            want.append(score)
    assert mixer.byte_scores(np.frombuffer(data, np.uint8), starts) == pytest.approx(want, abs=1e-4)


def test_scoring_holds_few_bytes_per_byte_of_text():
    import tracemalloc

    import numpy as np

    from jamsight.llm.language_model import running_text

    mixer = ByteMixer(np.ones((ORDERS, SLOTS, 2), "f4"), np.full((ORDERS + 1, ORDERS), 0.2))
    data, starts = running_text([b"made up words " * 10_000] * 30)
    data = np.frombuffer(data, np.uint8)
    tracemalloc.start()
    try:
        assert len(mixer.byte_scores(data, starts)) == len(data)
        assert tracemalloc.get_traced_memory()[1] < 16 * len(data)
    finally:
        tracemalloc.stop()


def test_runs_do_not_depend_on_the_steps_that_pack_them(monkeypatch):
    import numpy as np

    from jamsight.llm.language_model import running_text, runs

    data, starts = running_text([b"one two", None, b"a", b"three four five", b""] * 5)
    data = np.frombuffer(data, np.uint8)
    whole = np.concatenate([part.to_numpy() for part in runs(data, starts)])
    for step in (1, 4, 7):
        monkeypatch.setattr("jamsight.llm.language_model.BYTES_PER_STEP", step)
        assert np.array_equal(np.concatenate([part.to_numpy() for part in runs(data, starts)]), whole)

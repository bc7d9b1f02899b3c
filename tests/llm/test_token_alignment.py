"""Token alignment and token counts against the tokenizer libraries."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jamsight.llm.token_alignment import align_tokens
from jamsight.llm.token_counts import TokenCounter, byte_characters, count_tokens

ODD_TEXTS = [None, "", " ", "  a  b ", "\n\nx\r\n y", "▁a ▁▁ b▁", "<s> </s> <unk>", "a\x00b", "é漢字 😀 ﬁ ½", "x" * 5000,
             " " * 40, "Wörter und\tTabs", "  line", "A b A b A", "a<|endoftext|> b <|endoftext|>", "it's we'll 12th",
             "<|endoftext|>", " wide　spaces\x85", "a \n b\n ", "՘࢏ new letters \U00010940", "word " * 5000]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts(spark, sf001):
    rng = random.Random(2)
    letters = [*"ab aA  \n\t'sé漢字😀.,-1٣२", " the", "'re", "\r\n", "́", "aaaa", "<|end"]
    mixed = ["".join(rng.choice(letters) for _ in range(rng.choice([1, 3, 10, 60]))) for _ in range(2000)]
    return ODD_TEXTS + mixed + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("text").collect()]


def table(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    return df.withColumns({"N_tokens": F.lit("x"), "n_best": F.lit("x"), "pairs": F.lit(1), "source": F.lit("s")})


def byte_ranges(ids, tokens):
    at, ranges = 0, []
    for i, token in zip(ids, tokens):
        ranges.append((i, at, at + len(token)))
        at += len(token)
    return ranges


def test_alignment_matches_brute_force(spark, texts, files):
    texts = texts + texts[20:60]
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    byte_of = {c: i for i, c in enumerate(byte_characters())}
    want, pairs = {}, {}
    for doc, text in enumerate(texts):
        a_ids = a.encode(" " + text, add_special_tokens=False).ids if text else []
        b_ids = b.encode(text) if text else []
        a_tokens = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in a_ids]
        b_tokens = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                    for i in b_ids for p in [b.id_to_piece(i)]]
        if not text or b"".join(a_tokens) != (" " + text).encode() or b"".join(b_tokens) != (" " + text).encode():
            want[doc], pairs[doc] = (0, 0, 0, ""), []
            continue
        a_ranges, b_ranges = byte_ranges(a_ids, a_tokens), byte_ranges(b_ids, b_tokens)
        ends = sorted({r[2] for r in a_ranges} & {r[2] for r in b_ranges})
        group = {end: k for k, end in enumerate(ends)}
        sides = defaultdict(lambda: ([], []))
        links, k, first = [], 0, 0
        for side, ranges in ((0, a_ranges), (1, b_ranges)):
            k = 0
            for i, _, end in ranges:
                sides[k][side].append(str(i))
                k = group[end] + 1 if end in group else k
        for i, start, end in a_ranges:
            while b_ranges[first][2] <= start:
                first += 1
            j = first
            while j < len(b_ranges) and b_ranges[j][1] < end:
                links.append((i, b_ranges[j][0]))
                j += 1
        said = ";".join(f"{','.join(sides[g][0])}|{','.join(sides[g][1])}" for g in range(len(ends)))
        want[doc] = (len(a_ids), len(b_ids), len(ends), hashlib.sha256(said.encode()).hexdigest())
        pairs[doc] = links
    count = Counter(p for links in pairs.values() for p in links)
    most = Counter()
    for (_, i), n in count.items():
        most[i] = max(most[i], n)
    rows = align_tokens(table(spark, texts), *files).collect()
    assert len(rows) == len(texts)
    for r in rows:
        links = pairs[r.doc_id]
        assert (r.n_a, r.n_b, r.n_groups, r.groups_sha256) == want[r.doc_id], texts[r.doc_id]
        assert (r.n_links, r.n_best, r.count_sum, r.source) == (
            len(links), sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links), "s")


def test_token_counts_equal_the_library(spark, texts, files):
    library = Tokenizer.from_file(files[0])
    want = [len(e.ids) for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    rows = count_tokens(table(spark, texts), files[0]).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id]
        assert (r.n_tokens, r.n_bytes) == (want[r.doc_id], len((text or "").encode())), text


def test_very_long_pre_tokens(files, monkeypatch):
    rng = random.Random(6)
    texts = ["".join(rng.choice("abcdeth") for _ in range(9000)), "a" * 9001, "漢字かな" * 2000, "the" * 3000, "-" * 5001]
    want = [len(e.ids) for e in Tokenizer.from_file(files[0]).encode_batch(texts, add_special_tokens=False)]
    with open(files[0], encoding="utf-8") as f:
        counter = TokenCounter(f.read())
    assert counter.count(pa.array(texts))[1].to_pylist() == want
    monkeypatch.setattr("jamsight.llm.token_counts.LONG", 1 << 40)
    counter.table.clear()
    assert counter.count(pa.array(texts))[1].to_pylist() == want


def test_empty_tables(spark, files):
    empty = table(spark, ["x"]).limit(0)
    assert align_tokens(empty, *files).count() == count_tokens(empty, files[0]).count() == 0

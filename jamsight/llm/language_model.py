"""A language model by logistic context mixing over running text, and scores of whole texts under it.

Every byte of a text is predicted from the bytes before it, across the borders
of words.  Each of its bits has one counter per context length, in hashed
tables.  Their log-odds are combined by weights; a gate, the number of counters
that know their context, selects the weights, and gradient steps refine them.
Word counts of the whole corpus and of each class of documents are further
inputs.  They are mixed with the bytes' prediction word by word; while a text is
read, the weight of each mixture adapts to how well it predicted the words so far.

Statistics are frozen after training, so each distinct run of bytes in a part of
the text is predicted once.  For word counts, documents belong to blocks and
words to buckets; a block sends its words to the buckets and gets their counts back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jamsight.llm.batches import release_memory, stored, text_slices
from jamsight.llm.hashing import BASE, SYMBOLS, mix, powers
from jamsight.llm.language_id import in_fold
from jamsight.sources.tables import read_table

#: Numbers of bytes before the predicted one that the counters look at.
LENGTHS = (1, 2, 3, 4, 5)
ORDERS, SLOT_BITS = len(LENGTHS), 20
SLOTS = 1 << SLOT_BITS
SLICE = 1 << 16
#: Bytes of running text whose distinct runs are predicted together, and runs per step of the counters.
BYTES_AT_ONCE, RUNS_AT_ONCE = 8 << 20, 1 << 15
#: Bytes packed in one step, and slices of the tables that a task returns in one batch; both only bound memory.
BYTES_PER_STEP, SLICES_AT_ONCE = 1 << 18, 16
BLOCK_BYTES, BUCKET_BYTES = 12 << 20, 4 << 20
#: Text that one training task reads at least, since each returns whole tables.
TRAINING_BYTES = 64 << 20
#: Classes of documents with statistics of their own; all others share one more.
MOST_CLASSES = 7
PRIOR, RATE = 0.4, 0.02
#: Shares of the word counts in the mixtures that a text chooses from.
COUNT_SHARES = (0.05, 0.5, 0.95)
#: Per bit position, a number below SLOTS for every byte's bits up to there.
NODES = np.stack([mix((np.uint64(1 << bit) | np.arange(256, dtype=np.uint64) >> np.uint64(8 - bit)) * BASE)
                  >> np.uint64(64 - SLOT_BITS) for bit in range(8)]).astype(np.int64)


def running_text(texts: list) -> tuple[bytes, np.ndarray]:
    """Lower-case words of all texts, a space after each, and where each text starts.

    One more space ends a text, so its end is an empty word.
    """
    lines = [b" ".join([*(t or b"").lower().split(), b" "]) for t in texts]
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    return b"".join(lines), np.cumsum(sizes) - sizes


def runs(data: np.ndarray, starts: np.ndarray):
    """For each part of the text: every byte with those before it, packed into one number.

    No part is kept here once it is handed on.
    """
    for first in range(0, len(data), BYTES_AT_ONCE):
        yield pa.array(packed_runs(data, starts, first, min(first + BYTES_AT_ONCE, len(data))))


def packed_runs(data: np.ndarray, starts: np.ndarray, begin: int, end: int) -> np.ndarray:
    """Runs that end at the bytes from ``begin`` to ``end``."""
    longest, out = max(LENGTHS), np.empty(end - begin, np.uint64)
    for first in range(begin, end, BYTES_PER_STEP):
        before, last = min(first, longest), min(first + BYTES_PER_STEP, end)
        part = data[first - before:last].astype(np.uint64)
        packed = part.copy()
        for k in range(1, longest + 1):
            packed[k:] |= part[:-k] << np.uint64(8 * k)
        # Nothing before a text's start counts.
        low, high = np.searchsorted(starts, [first - before - longest, last])
        for k in range(longest):
            at = starts[low:high] + k - first + before
            packed[at[(at >= 0) & (at < len(packed))]] &= np.uint64((1 << 8 * (k + 1)) - 1)
        out[first - begin:last - begin] = packed[before:]
    return out


def bit_slots(packed: np.ndarray):
    """For each of eight bit positions: table slots by context length, and the bits."""
    data = (packed & np.uint64(255)).astype(np.int64)
    contexts = [(mix((packed >> np.uint64(8) & np.uint64((1 << 8 * n) - 1)) * np.uint64(8) + np.uint64(n))
                 >> np.uint64(64 - SLOT_BITS)).astype(np.int64) for n in LENGTHS]
    for bit in range(8):
        node = NODES[bit].take(data)
        yield [c ^ node for c in contexts], data >> 7 - bit & 1


def mixture(odds: list[np.ndarray], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weighted log-odds of each bit, and the gate that chose its weights: how many counters say something."""
    gate = sum((o != 0).view(np.int8) for o in odds).astype(np.int64)
    weights = weights.astype(np.float32)
    return np.clip(sum(o * weights[:, k].take(gate) for k, o in enumerate(odds)), -80, 80), gate


class ByteMixer:
    """Log-odds of frozen counters, and gate weights, that give each byte's probability."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray):
        counts, self.weights = np.asarray(counts, dtype=np.float32), weights
        self.odds = np.log(counts[..., 1] + np.float32(PRIOR)) - np.log(counts[..., 0] + np.float32(PRIOR))

    def byte_scores(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Natural logarithm of each byte's probability in texts that start at ``starts``."""
        out, done = np.empty(len(data), np.float32), 0
        for part in map(pc.dictionary_encode, runs(data, starts)):
            distinct = part.dictionary.to_numpy()
            score = np.zeros(len(distinct), np.float32)
            for first in range(0, len(distinct), RUNS_AT_ONCE):
                here = slice(first, first + RUNS_AT_ONCE)
                for slots, bits in bit_slots(distinct[here]):
                    mixed, _ = mixture([self.odds[k].take(s) for k, s in enumerate(slots)], self.weights)
                    score[here] -= np.log(1 + np.exp(np.where(bits, -mixed, mixed)))
            for first in range(0, len(part), BYTES_PER_STEP):
                places = part.indices[first:first + BYTES_PER_STEP].to_numpy()
                out[done:done + len(places)] = score.take(places)
                done += len(places)
            del part, distinct, places
        return out

    def log_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Natural logarithm of each text's probability; a space is added to each."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        starts = np.cumsum(sizes) - sizes
        scores = self.byte_scores(np.frombuffer(b" ".join(texts) + b" ", np.uint8), starts)
        return np.add.reduceat(scores, starts, dtype=np.float64)


def counted_runs(data: np.ndarray, starts: np.ndarray):
    """For each part of the text, in steps: distinct runs and how often each occurs."""
    for found in map(pc.value_counts, runs(data, starts)):
        distinct, often = found.field(0).to_numpy(), found.field(1).to_numpy().astype(np.float32)
        for first in range(0, len(distinct), RUNS_AT_ONCE):
            yield distinct[first:first + RUNS_AT_ONCE], often[first:first + RUNS_AT_ONCE]
        del found, distinct, often


def refine_weights(counts: np.ndarray, weights: np.ndarray, data: np.ndarray, starts: np.ndarray) -> None:
    """Gradient steps over texts of the training set; each run of bytes is predicted from all others' counts."""
    pairs = counts.view(np.float64)[..., 0]
    for distinct, n in counted_runs(data, starts):
        for slots, bits in bit_slots(distinct):
            one, odds = bits.astype(np.float32), []
            for k, s in enumerate(slots):
                pair = pairs[k].take(s).view(np.float32)
                odds.append(np.log(np.maximum(pair[1::2] - one, 0) + np.float32(PRIOR))
                            - np.log(np.maximum(pair[::2] - 1 + one, 0) + np.float32(PRIOR)))
            mixed, gate = mixture(odds, weights)
            miss = n * (one - 1 / (1 + np.exp(-mixed)))
            size = np.maximum(np.bincount(gate, n, ORDERS + 1), 1)
            for k, o in enumerate(odds):
                weights[:, k] += RATE * np.bincount(gate, miss * o, ORDERS + 1) / size


def train_mixer(texts: DataFrame) -> ByteMixer:
    """Counters and weights from the whole running text of every row."""
    def read(batches):
        for batch in (part for batch in batches for part in text_slices(batch, size=BYTES_AT_ONCE)):
            data, starts = running_text(batch.column("text").to_pylist())
            yield np.frombuffer(data, np.uint8), starts

    def tally(batches):
        counts = np.zeros((ORDERS, SLOTS * 2), dtype=np.float32)
        for data, starts in read(batches):
            for distinct, often in counted_runs(data, starts):
                for slots, bits in bit_slots(distinct):
                    for k, s in enumerate(slots):
                        np.add.at(counts[k], s * 2 + bits, often)
        parts = counts.reshape(-1, SLICE)
        for first in range(0, len(parts), SLICES_AT_ONCE):
            some = parts[first:first + SLICES_AT_ONCE]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(first, first + len(some), dtype=np.int32)),
                 pa.array([p.tobytes() for p in some], pa.binary())], ["part", "counts"])
        del counts, parts, some
        release_memory()

    def total(table: pa.Table) -> pa.Table:
        counts = np.zeros(SLICE)
        for c in table.column("counts"):
            counts += np.frombuffer(c.as_buffer(), dtype=np.float32)
        return pa.table({"part": table.column("part")[:1],
                         "counts": pa.array([counts.astype(np.float32).tobytes()], pa.binary())})

    counts = np.zeros((ORDERS * SLOTS * 2 // SLICE, SLICE), dtype=np.float32)
    for row in texts.mapInArrow(tally, "part int, counts binary").groupBy("part").applyInArrow(
            total, "part int, counts binary").toLocalIterator():
        counts[row.part] = np.frombuffer(row.counts, dtype=np.float32)
    counts, weights = counts.reshape(ORDERS, SLOTS, 2), np.full((ORDERS + 1, ORDERS), 0.2)
    shared = texts.sparkSession.sparkContext.broadcast((counts, weights))

    def refine(batches):
        counts, weights, n = shared.value[0], shared.value[1].copy(), 0
        for data, starts in read(batches):
            refine_weights(counts, weights, data, starts)
            n += len(data)
        yield pa.RecordBatch.from_arrays([pa.array([n]), pa.array([weights.ravel().tolist()])], ["n", "weights"])
        release_memory()

    each = [F.sum(F.col("weights")[i] * F.col("n")) / F.sum("n") for i in range((ORDERS + 1) * ORDERS)]
    mean = texts.mapInArrow(refine, "n long, weights array<double>").where("n > 0").agg(*each).first()
    if mean[0] is not None:
        weights = np.array(mean, dtype=np.float64).reshape(ORDERS + 1, ORDERS)
    return ByteMixer(counts, weights)


def as_words(data: bytes) -> pa.Array:
    """The words of a running text, each with the space after it."""
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
    return pa.Array.from_buffers(pa.large_binary(), len(ends), [
        None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int64)), pa.py_buffer(data)])


def distinct_words(data: bytes, buckets: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Place of each word among the distinct ones, these in a fixed order, and where each bucket's begin."""
    found = as_words(data).dictionary_encode()
    words = found.dictionary
    ends = np.frombuffer(words.buffers()[1], dtype=np.int64)[:len(words) + 1]
    place = np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends))
    symbols = SYMBOLS.take(np.frombuffer(words.buffers()[2], np.uint8)[:ends[-1]])
    hashes = mix(np.add.reduceat(symbols * powers(BASE, int(place.max()) + 1).take(place), ends[:-1]))
    order = np.argsort(hashes)
    if (np.diff(hashes[order]) == 0).any():
        order = np.array(sorted(range(len(words)), key=lambda i: (hashes[i], words[i].as_py())))
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    bucket = ((hashes[order] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
    return rank.take(found.indices.to_numpy()), words.take(pa.array(order)), np.searchsorted(bucket, np.arange(buckets + 1))


def packed_words(words: pa.Array) -> bytes:
    """The running text of some words."""
    ends = np.frombuffer(words.buffers()[1], dtype=np.int64)[words.offset:words.offset + len(words) + 1]
    return words.buffers()[2][int(ends[0]):int(ends[-1])].to_pybytes()


def word_texts(data: bytes, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and which word each text starts with."""
    at = np.flatnonzero(np.frombuffer(data, np.uint8) == 32) + 1
    at = np.concatenate([[0], at[:-1]])
    return at, np.searchsorted(at, starts)


def score_texts(docs: DataFrame, training: Column, group: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) of every document.

    Learns from the documents for which ``training`` holds; the most frequent
    values of the column ``group`` among them get word counts of their own.
    Scores are log10 probabilities of the whole text: ``score`` of this model,
    ``base_score`` of word frequencies with 0.1 added.  Tokens are words
    in lower-case ASCII letters and one end per text; a null text has only that.
    Without training documents the model knows no word, and every bit is even.
    """
    train = F.coalesce(training, F.lit(False))
    kind = F.col(group).cast("string") if group else F.lit("all")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"),
                       F.when(train, F.coalesce(kind, F.lit(""))).alias("kind"))
    sizes = rows.groupBy("kind").agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("size"))
    size = sizes.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    top = sizes.where("kind is not null").orderBy(F.desc("n"), "kind").limit(MOST_CLASSES).collect()
    trained = sizes.where("kind is not null").agg(F.sum("n")).first()[0] or 0
    share = np.array([r.n for r in top] + [trained - sum(r.n for r in top)], dtype=np.float64)
    classes = len(share)
    blocks, buckets = int(size // BLOCK_BYTES) + 1, int(size // BUCKET_BYTES) + 8
    label = F.when(F.col("kind").isNull(), -1)
    for i, r in enumerate(top):
        label = label.when(F.col("kind") == r.kind, i)
    placed = rows.select("doc_id", "text", label.otherwise(classes - 1).alias("class"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block")).repartition("block")
    cores = docs.sparkSession.sparkContext.defaultParallelism
    mixer = train_mixer(rows.where("kind is not null").select("text").coalesce(
        max(cores, int(size // TRAINING_BYTES))))
    shared = docs.sparkSession.sparkContext.broadcast(mixer)

    def gather(table: pa.Table) -> pa.Table:
        """Distinct words of a block by bucket, with their counts in each class."""
        release_memory()
        data, starts = running_text(table.column("text").to_pylist())
        places, words, cuts = distinct_words(data, buckets)
        first = word_texts(data, starts)[1]
        kinds = np.repeat(table.column("class").to_numpy(), np.diff(np.append(first, len(places))))
        counts = np.stack([np.bincount(places[kinds == c], minlength=len(words)) for c in range(classes)])
        own = [(b, i, j) for b, (i, j) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if j > i]
        return pa.table({"bucket": pa.array([b for b, _, _ in own], pa.int32()),
                         "block": pa.array([table.column("block")[0].as_py()] * len(own), pa.int32()),
                         "words": pa.array([packed_words(words[i:j]) for _, i, j in own], pa.binary()),
                         "counts": pa.array([counts[:, i:j].tobytes() for _, i, j in own], pa.binary())})

    def gather_bucket(table: pa.Table) -> pa.Table:
        """For each block, the whole corpus's counts of the words that it sent; and sums over the bucket."""
        release_memory()
        packed = table.column("words").to_pylist()
        found = as_words(b"".join(packed)).dictionary_encode()
        places = np.split(found.indices.to_numpy(), np.cumsum([p.count(b" ") for p in packed])[:-1])
        total = np.zeros((classes, len(found.dictionary)), dtype=np.int64)
        for at, counts in zip(places, table.column("counts").to_pylist()):
            total[:, at] += np.frombuffer(counts, dtype=np.int64).reshape(classes, -1)
        every = np.vstack([total, total.sum(axis=0)])
        sums = np.stack([every.sum(axis=1), (every > 0).sum(axis=1), (every == 1).sum(axis=1), (every == 2).sum(axis=1)])
        return pa.table({"bucket": pa.array(table.column("bucket").to_pylist() + [None], pa.int32()),
                         "block": pa.array(table.column("block").to_pylist() + [None], pa.int32()),
                         "counts": pa.array([total[:, at].tobytes() for at in places] + [None], pa.binary()),
                         "sums": pa.array([None] * len(packed) + [sums.ravel().tolist()], pa.list_(pa.int64()))})

    gathered = stored(placed.groupBy("block").applyInArrow(gather, "bucket int, block int, words binary, counts binary")
                      .groupBy("bucket").applyInArrow(
                          gather_bucket, "bucket int, block int, counts binary, sums array<long>"), "vocabulary")
    sums = gathered.where("block is null").agg(
        *[F.coalesce(F.sum(F.col("sums")[i]), F.lit(0)) for i in range(4 * (classes + 1))]).first()
    tokens, types, once, twice = np.array(sums, dtype=np.float64).reshape(4, classes + 1)
    discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
    with np.errstate(divide="ignore"):
        start = np.log(share / max(trained, 1)) if trained else np.log(np.full(classes, 1 / classes))

    def total(table: pa.Table, found: pa.Table) -> pa.Table:
        release_memory()
        data, starts = running_text(table.column("text").to_pylist())
        rare = shared.value.byte_scores(np.frombuffer(data, np.uint8), starts)
        at, first = word_texts(data, starts)
        rare = np.exp(np.add.reduceat(rare, at, dtype=np.float64))
        del at
        places, _, _ = distinct_words(data, buckets)
        counts = np.concatenate([np.frombuffer(c, dtype=np.int64).reshape(classes, -1)
                                 for c in found.sort_by("bucket").column("counts").to_pylist()], axis=1)
        every = counts.sum(axis=0)
        base = np.log10((every + 0.1) / (tokens[-1] + 0.1 * (types[-1] + 1)))
        scores = []
        for i in np.flatnonzero(np.isfinite(start)):
            # Counted words keep their share less a discount, which goes to the bytes' prediction.
            seen = np.maximum(counts[i] - discount[i], 0).take(places) / max(tokens[i], 1)
            left = discount[i] * types[i] / tokens[i] if tokens[i] else 1.0
            for s in COUNT_SHARES:
                logs = np.log(np.maximum(s * seen + (1 - s + s * left) * rare, 1e-300))
                scores.append(start[i] - np.log(len(COUNT_SHARES)) + np.add.reduceat(logs, first))
        return pa.table({"doc_id": table.column("doc_id"),
                         "n_tokens": np.diff(np.append(first, len(places))),
                         "n_known": np.add.reduceat((every > 0).astype(np.int64).take(places), first),
                         "train_tokens": np.full(len(first), int(tokens[-1])),
                         "base_score": np.add.reduceat(base.take(places), first),
                         "score": np.logaddexp.reduce(scores, axis=0) / np.log(10)})

    return placed.groupBy("block").cogroup(gathered.where("block is not null").groupBy("block")).applyInArrow(
        total, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document under a model of nine tenths of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(10, fold=0)
    return score_texts(docs, ~held_out, "lang").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

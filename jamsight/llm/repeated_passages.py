"""Removal of passages that already occurred earlier in the corpus.

Every run of ``width`` consecutive words gets a rolling Rabin-Karp hash.
Spark brings equal hashes together, and each word inside a run that also
starts earlier (in a smaller doc_id, or before it in the same document) goes.
Overlapping runs merge into maximal intervals.

Documents belong to blocks, which are ranges of doc_id.  Hashes travel packed,
once per block, so hot passages do not grow a group; what comes back to a block
are the hashes that an earlier block holds.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamsight.llm.hashing import windows, words
from jamsight.sources.tables import read_table

BLOCK_BYTES = 8 << 20
BUCKET_BYTES = 4 << 20


def _packed(hashes: np.ndarray) -> bytes:
    """The lower seven bytes of each hash; the bucket holds the eighth."""
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def _unpacked(column: pa.Array, top: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of packed rows whose highest bytes are ``top``, and each hash's row."""
    parts = column.to_pylist()
    sizes = np.array([len(p) // 7 for p in parts], dtype=np.int64)
    whole = np.zeros((int(sizes.sum()), 8), dtype=np.uint8)
    whole[:, :7] = np.frombuffer(b"".join(parts), dtype=np.uint8).reshape(-1, 7)
    row = np.repeat(np.arange(len(parts)), sizes)
    whole[:, 7] = top[row]
    return whole.view(np.uint64).ravel(), row


def drop_repeated_passages(docs: DataFrame, width: int = 20) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every document.

    ``kept`` holds the words that stay, joined by one space.  Runs are judged on
    the input, not on what is left.  A null text has no words; a text of fewer
    than ``width`` words loses nothing.  Rows that share a doc_id count in the
    order of their texts; a null doc_id comes before all others.  Hashes have 64
    bits and are not compared by text: among n runs about n*n/2**65 pairs that
    differ count as equal.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    bits = max(8, int(size // BUCKET_BYTES).bit_length())
    cuts = np.array(sorted(set(docs.approxQuantile(
        "doc_id", [i / blocks for i in range(1, blocks)], 1 / (8 * blocks)))) if blocks > 1 else [])

    def block_of(ids: pa.Array) -> np.ndarray:
        known = ids.fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
        return np.searchsorted(cuts, known.astype(np.float64), "right").astype(np.int32)

    def gather(batches):
        for batch in batches:
            block = block_of(batch.column("doc_id"))
            for part in words(batch.column("text")):
                hashes, at = windows(part.hashes, part.text, width)
                home = block[part.first + part.text[at]]
                order = np.lexsort((hashes, home))
                hashes, home = hashes[order], home[order]
                bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64)
                fresh = np.ones(len(hashes), dtype=bool)
                fresh[1:] = (hashes[1:] != hashes[:-1]) | (home[1:] != home[:-1])
                hashes, home, bucket = hashes[fresh], home[fresh], bucket[fresh]
                starts = np.flatnonzero(np.diff(bucket, prepend=-1) | np.diff(home, prepend=-1))
                ends = np.append(starts[1:], len(hashes))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket[starts]), pa.array(home[starts], pa.int32()),
                     pa.array([_packed(hashes[a:b]) for a, b in zip(starts, ends)], pa.binary())],
                    ["bucket", "block", "hashes"])

    def later(table: pa.Table) -> pa.Table:
        """Per block, the hashes of a bucket that an earlier block holds."""
        bucket = table.column("bucket")[0].as_py()
        top = np.full(table.num_rows, bucket >> (bits - 8), dtype=np.uint8)
        hashes, row = _unpacked(table.column("hashes").combine_chunks(), top)
        block = table.column("block").to_numpy()[row]
        order = np.lexsort((block, hashes))
        hashes, block = hashes[order], block[order]
        begins = np.ones(len(hashes), dtype=bool)
        begins[1:] = hashes[1:] != hashes[:-1]
        earliest = block[np.flatnonzero(begins)][np.cumsum(begins) - 1]
        seen = block > earliest
        hashes, block = hashes[seen], block[seen]
        order = np.argsort(block, kind="stable")
        hashes, block = hashes[order], block[order]
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        ends = np.append(starts[1:], len(hashes))
        return pa.table({"block": pa.array(block[starts], pa.int32()),
                         "top": pa.array(np.full(len(starts), top[0], dtype=np.int32)),
                         "hashes": pa.array([_packed(hashes[a:b]) for a, b in zip(starts, ends)],
                                            pa.binary())})

    def cut(texts: pa.Table, seen: pa.Table) -> pa.Table:
        texts = texts.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        known, _ = _unpacked(seen.column("hashes").combine_chunks(),
                             seen.column("top").to_numpy().astype(np.uint8))
        known.sort()
        column = texts.column("text").combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
        hashes, text = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        for part in words(column):
            hashes.append(part.hashes)
            text.append(part.text + part.first)
        hashes, text = np.concatenate(hashes), np.concatenate(text)
        rolled, at = windows(hashes, text, width)
        repeat = np.ones(len(rolled), dtype=bool)
        repeat[np.unique(rolled, return_index=True)[1]] = False
        if len(known):
            repeat |= known[np.minimum(np.searchsorted(known, rolled), len(known) - 1)] == rolled
        depth = np.zeros(len(hashes) + 1, dtype=np.int32)
        np.add.at(depth, at[repeat], 1)
        np.add.at(depth, at[repeat] + width, -1)
        gone = np.cumsum(depth[:-1]) > 0
        edges = np.searchsorted(text, np.arange(texts.num_rows + 1))
        lost = np.concatenate(([0], np.cumsum(gone)))[edges]
        lost = lost[1:] - lost[:-1]
        kept = []
        for i, value in enumerate(column):
            own = (value.as_py() or "").encode().split()
            if lost[i]:
                own = compress(own, (~gone[edges[i]:edges[i + 1]]).tolist())
            kept.append(b" ".join(own))
        return pa.table({"doc_id": texts.column("doc_id"),
                         "n_words": pa.array(np.diff(edges).astype(np.int64)),
                         "n_removed": pa.array(lost.astype(np.int64)),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    def label(ids: pd.Series) -> pd.Series:
        return pd.Series(block_of(pa.Array.from_pandas(ids, type=pa.int64())))

    seen = (docs.mapInArrow(gather, "bucket long, block int, hashes binary")
            .groupBy("bucket").applyInArrow(later, "block int, top int, hashes binary"))
    placed = docs.withColumn("block", F.pandas_udf(label, "int")("doc_id"))
    return placed.groupBy("block").cogroup(seen.groupBy("block")).applyInArrow(
        lambda texts, found: cut(texts.select(["doc_id", "text"]), found),
        "doc_id long, n_words long, n_removed long, kept string")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document after removal of passages of 20 words seen before."""
    return drop_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

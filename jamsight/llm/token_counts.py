"""Token counts of a byte-level BPE vocabulary, by merges over whole arrays.

Texts fall into chunks at white space, which no token crosses backwards, and
every distinct chunk is counted once.  The pre-tokens of many chunks lie one
after another in a single array of symbols.  One pass merges the pair of lowest
rank of every pre-token at once; the passes end when no pair is left, and the
surviving symbols are the tokens.
"""

from __future__ import annotations

import json
import os
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jamsight.llm.batches import ChunkTable, extend
from jamsight.sources.tables import read_table

CHUNK = regex.compile(r"\s*+\S+|\s+")
#: How byte-level vocabularies cut a text into pre-tokens.
PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NO_PAIR = np.iinfo(np.int64).max
#: Symbols of a pre-token from which on its merges come from a queue, since passes over it would be many.
LONG = 4096


def byte_characters() -> list[str]:
    """The character by which a byte-level vocabulary writes each byte.

    Visible Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


class MergeRanks:
    """Ranks of the pairs that a byte-level BPE vocabulary merges."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.width = max(vocabulary.values()) + 1
        keys = np.array([vocabulary[a] * self.width + vocabulary[b] for a, b in merges], dtype=np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], dtype=np.int64)
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]
        self.symbols = np.array([vocabulary[c] for c in byte_characters()], dtype=np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, ``NO_PAIR`` where none is merged."""
        keys = left * self.width + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank[at], NO_PAIR)

    def survivors(self, pieces: list[bytes]) -> np.ndarray:
        """Symbols left of each pre-token after all merges."""
        counts = np.fromiter(map(len, pieces), np.int64, len(pieces))
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        symbols, owner = self.symbols[data], np.repeat(np.arange(len(pieces)), counts)
        long = np.flatnonzero(counts > LONG)
        ends = np.cumsum(counts)
        for i in long:
            counts[i] = self.queued_survivors(symbols[ends[i] - counts[i]:ends[i]].tolist())
        if len(long):
            short = ~np.isin(owner, long)
            symbols, owner = symbols[short], owner[short]
        if not len(owner):
            return counts
        # rank[i] belongs to the pair of symbols i and i + 1 of one pre-token.
        rank = np.full(len(owner), NO_PAIR)
        fresh = np.flatnonzero(owner[:-1] == owner[1:])
        while True:
            rank[fresh] = self.ranks(symbols[fresh], symbols[fresh + 1])
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(owner)))
            keep = lowest < NO_PAIR
            if not keep.any():
                return counts
            at = np.flatnonzero((rank == lowest) & keep)
            # In a run such as `aaaa` neighbouring pairs overlap; every second one is merged, from the left.
            first = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) > 1, at, 0))
            at = at[(at - first) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            counts -= np.bincount(owner[at], minlength=len(counts))
            changed = np.zeros(len(owner), dtype=bool)
            changed[at] = changed[np.maximum(at - 1, 0)] = True
            keep[at + 1] = False
            symbols, owner, rank, changed = symbols[keep], owner[keep], rank[keep], changed[keep]
            last = np.diff(owner, append=-1) != 0
            rank[last] = NO_PAIR
            fresh = np.flatnonzero(changed & ~last)

    @cached_property
    def pairs(self) -> dict[int, int]:
        return dict(zip(self.keys.tolist(), self.rank.tolist()))

    def queued_survivors(self, symbols: list[int]) -> int:
        """The same count for one very long pre-token, with its pairs in a queue."""
        n = left = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def pair(i: int) -> int | None:
            return self.pairs.get(symbols[i] * self.width + symbols[after[i]]) if i >= 0 and after[i] < n else None

        queue = [(rank, i) for i in range(n) if (rank := pair(i)) is not None]
        heapify(queue)
        while queue:
            rank, i = heappop(queue)
            if symbols[i] < 0 or pair(i) != rank:
                continue
            gone = after[i]
            symbols[i], symbols[gone] = int(self.merged[rank]), -1
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            left -= 1
            for j in (before[i], i):
                if (rank := pair(j)) is not None:
                    heappush(queue, (rank, j))
        return left


class TokenCounter:
    """Counts the tokens of texts as the library does for the tokenizer's file."""

    def __init__(self, file: str):
        parts = json.loads(file)
        split, added = parts["pre_tokenizer"], parts["added_tokens"]
        if (parts["model"]["type"] != "BPE" or parts["normalizer"] or split["type"] != "ByteLevel"
                or split["add_prefix_space"] or not split["use_regex"]
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("token counts need a plain byte-level BPE tokenizer")
        self.split = Tokenizer.from_str(file).pre_tokenizer.pre_tokenize_str
        self.merges = MergeRanks(parts["model"])
        names = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = regex.compile("|".join(map(regex.escape, names)) or "(?!)")
        self.table = ChunkTable(self.count_chunks)

    def pre_tokens(self, chunk: str) -> list[str]:
        """The pre-tokens of a chunk.

        Which characters are letters depends on the library's Unicode version,
        so it cuts all but plain chunks itself.
        """
        if chunk.isascii():
            return PRE_TOKENS.findall(chunk)
        return [chunk[start:end] for _, (start, end) in self.split(chunk)]

    def count_chunks(self, chunks: list[str]) -> list[int]:
        pieces = [self.pre_tokens(c) for c in chunks]
        ends = np.cumsum([0, *map(len, pieces)])
        counts = self.merges.survivors([p.encode() for own in pieces for p in own])
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[ends]).tolist()

    def count(self, texts: pa.Array) -> list[pa.Array]:
        parts = [self.added.split(t) if t else [""] for t in texts.to_pylist()]
        chunks = [[c for part in own for c in CHUNK.findall(part)] for own in parts]
        self.table.learn(set().union(*chunks))
        tokens = [sum(map(self.table.__getitem__, c)) + len(own) - 1 for c, own in zip(chunks, parts)]
        return [pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), pa.array(tokens, pa.int64())]


def count_tokens(docs: DataFrame, tokenizer_file: str, keep_text: bool = False) -> DataFrame:
    """``docs`` with n_bytes (UTF-8) and n_tokens in place of ``text``.

    No begin or end ids are counted.  The vocabulary's added tokens, such as an
    end-of-text mark, count as one token where a text spells them out.  A null
    text is empty and has no tokens; repeated rows stay, and columns named like
    the new ones are replaced.  The file is read once, by the session.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        file = f.read()
    return extend(docs, lambda: TokenCounter(file).count, "n_bytes long, n_tokens long",
                  drop=() if keep_text else ("text",))


def document_token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, tokenizer_file).withColumn("over_limit", F.col("n_tokens") > limit)

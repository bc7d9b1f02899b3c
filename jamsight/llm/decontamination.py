"""Removal of benchmark passages from documents with a generalised suffix automaton.

The automaton holds every run of words of the benchmark items.  Document words
stream through it; the state after each word gives the longest run that ends
there and occurs in an item.  Words inside matches of at least ``width`` words,
or of a whole shorter item, are hit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamsight.llm.batches import extend, stored, text_slices
from jamsight.sources.tables import read_table

#: Bytes of benchmark text that one automaton holds.
BLOCK_BYTES = 8 << 20
#: Lower-case letters, digits and all bytes beyond ASCII stay; the rest separates words.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
               for c in range(256))
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FIELDS = "n_words long, hits array<struct<start:int,end:int>>, items array<string>"


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(NORMAL).split()


class ItemAutomaton:
    """Suffix automaton of several word sequences, with the items behind each match."""

    def __init__(self, items: list[tuple[str, str | None]], width: int):
        self.width = width
        self.words: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        own: list[set[str]] = [set()]
        short: list[tuple[int, str]] = []
        self.least = width
        for item, text in items:
            codes = [self.words.setdefault(w, len(self.words)) for w in normal_words(text)]
            state = 0
            for code in codes:
                state = self._extend(state, code)
                own.extend(set() for _ in range(len(self.next) - len(own)))
                own[state].add(item)
            if 0 < len(codes) < width:
                self.least = min(self.least, len(codes))
                short.append((state, item, len(codes)))
        # Longer states come first, so each hands its items to the run that ends it.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            if self.length[self.link[state]] >= width:
                own[self.link[state]] |= own[state]
        self.own = own
        self.short: dict[int, list[tuple[int, str]]] = {}
        for state, item, size in short:
            self.short.setdefault(state, []).append((size, item))

    def _extend(self, last: int, code: int) -> int:
        known = self.next[last].get(code)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._clone(last, code, known)
        new = self._state(self.length[last] + 1, {})
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            target = self.next[last][code]
            exact = self.length[target] == self.length[last] + 1
            self.link[new] = target if exact else self._clone(last, code, target)
        return new

    def _state(self, length: int, follow: dict[int, int]) -> int:
        self.next.append(follow)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _clone(self, last: int, code: int, target: int) -> int:
        """Splits the shorter runs of a state off into one of their own."""
        copy = self._state(self.length[last] + 1, dict(self.next[target]))
        self.link[copy], self.link[target] = self.link[target], copy
        while last >= 0 and self.next[last].get(code) == target:
            self.next[last][code] = copy
            last = self.link[last]
        return copy

    def matches(self, codes: list[int], start: int) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged hit ranges and matched items of known words that begin at ``start``."""
        hits: list[tuple[int, int]] = []
        items: set[str] = set()
        state = length = 0
        for end, code in enumerate(codes, start + 1):
            while state and code not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if code in self.next[state]:
                state = self.next[state][code]
                length += 1
            reach, at = 0, state
            if length >= self.width:
                reach = length
                while self.length[self.link[at]] >= self.width:
                    at = self.link[at]
                items |= self.own[at]
                at = self.link[at]
            if self.short:
                while at > 0:
                    for size, item in self.short.get(at, ()):
                        if size <= length:
                            reach = max(reach, size)
                            items.add(item)
                    at = self.link[at]
            if reach:
                begin = end - reach
                while hits and hits[-1][1] >= begin:
                    begin = min(begin, hits.pop()[0])
                hits.append((begin, end))
        return hits, items

    def scan(self, texts: pa.Array) -> list[pa.Array]:
        counts, all_hits, all_items = [], [], []
        for text in texts.to_pylist():
            words = normal_words(text)
            codes = [self.words.get(w, -1) for w in words]
            hits: list[tuple[int, int]] = []
            items: set[str] = set()
            # Only runs of known words that are long enough can hold a match.
            gaps = np.flatnonzero(np.array([-1, *codes, -1]) < 0)
            for i in np.flatnonzero(np.diff(gaps) > self.least).tolist():
                a, b = int(gaps[i]), int(gaps[i + 1]) - 1
                found, names = self.matches(codes[a:b], a)
                hits += found
                items |= names
            counts.append(len(words))
            all_hits.append([{"start": a, "end": b} for a, b in hits])
            all_items.append(sorted(items))
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return [pa.array(counts, pa.int64()), pa.array(all_hits, kind), pa.array(all_items, pa.list_(pa.string()))]


def item_blocks(items: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    """Benchmark items (item_id, text) in blocks of about ``BLOCK_BYTES`` of text."""
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = int(size // BLOCK_BYTES) + 1
    for k in range(blocks):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
               .sort("item_id", "text").collect()]


def benchmark_hits(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` with n_words, the word ranges hit (end exclusive) and the items found.

    Items (item_id, text) without words match nothing; a null item_id counts as
    an empty string.  Benchmarks of more than ``BLOCK_BYTES`` of text are taken
    in blocks of that size, one pass over the documents each.
    """
    out = None
    for part in item_blocks(items):
        again = out is not None
        source = docs if out is None else out.withColumnsRenamed({"hits": "_hits", "items": "_items"})
        out = extend(source, lambda part=part: ItemAutomaton(part, width).scan, FIELDS)
        if again:
            out = stored(out.withColumn("hits", F.concat("_hits", "hits")).withColumn(
                "items", F.array_distinct(F.concat("_items", "items"))).drop("_hits", "_items"), "hits")
    return out


def united(hits: list[dict]) -> list[tuple[int, int]]:
    """Hit ranges in order, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted((h["start"], h["end"]) for h in hits):
        if out and a <= out[-1][1]:
            a, last = out.pop()
            b = max(b, last)
        out.append((a, b))
    return out


def without(text: str, hits: list[tuple[int, int]]) -> str:
    """The text without the words of the ranges and what stands between them."""
    spans = [m.span() for m in WORD.finditer(text)]
    edges = [0, *(e for a, b in hits for e in (spans[a][0], spans[b - 1][1])), len(text)]
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_benchmark_passages(docs: DataFrame, items: DataFrame, width: int = 10,
                              most: float = 0.5) -> DataFrame:
    """``docs`` without the passages that benchmark items hold.

    Words hit lose their place in ``text``, with what stands between them.
    Documents of which more than ``most`` of all words are hit go as a whole.
    """
    rest = [c for c in docs.columns if c != "text"]
    found = benchmark_hits(docs.select("text", F.struct(F.lit(True).alias("_"), *[f"`{c}`" for c in rest])
                                       .alias("_rest")), items, width).select("text", "_rest", "n_words", "hits")

    def cut(batches):
        for batch in batches:
            for part in text_slices(batch):
                rows, kept = [], []
                for i, (text, n, hits) in enumerate(zip(*(part.column(c).to_pylist() for c in (
                        "text", "n_words", "hits")))):
                    hits = united(hits)
                    if sum(b - a for a, b in hits) / max(n, 1) <= most:
                        rows.append(i)
                        kept.append(without(text, hits) if hits else text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(kept, pa.string()), part.column("_rest").take(pa.array(rows, pa.int64()))],
                    ["text", "_rest"])

    clean = found.mapInArrow(cut, found.select("text", "_rest").schema)
    return clean.select(*[F.col("text") if c == "text" else F.col("_rest")[c].alias(c) for c in docs.columns])


def hit_words(hits: str = "hits"):
    """Number of words that lie in any of the ranges."""
    ordered = F.array_sort(hits)
    state = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(ordered, state, lambda s, h: F.struct(
        (s.n + F.greatest(h.end - F.greatest(h.start, s.reach), F.lit(0))).alias("n"),
        F.greatest(s.reach, h.end).alias("reach")), lambda s: s.n).cast("long")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats runs of ten words of benchmark items."""
    found = benchmark_hits(read_table(spark, folder, "documents").select("doc_id", "text"),
                           read_table(spark, folder, "benchmark"))
    n_hit = hit_words()
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))

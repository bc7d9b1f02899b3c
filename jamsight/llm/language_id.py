"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to four bytes.  The code length
of a word under a tree uses the longest context known, and pays an escape for
each shorter one.  Statistics are frozen after fitting, so every distinct word
has one exact code length per language, and a text costs the sum of its words.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamsight.llm.batches import extend
from jamsight.session import small
from jamsight.sources.tables import read_table

ORDER, DIGIT = 4, 257
UNKNOWN = "und"
FIELDS = "lang_pred string, score double"


def gram_codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of ` word ` after the first, a code of it and up to ORDER bytes before.

    Codes are numbers with one digit per byte, from 1 to 256, so their size tells
    their length.  Also gives where each word's codes begin.
    """
    lines = [f" {w} ".encode() for w in words]
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    data = np.frombuffer(b"".join(lines), dtype=np.uint8).astype(np.int64) + 1
    begins = np.cumsum(sizes) - sizes
    place = np.arange(len(data)) - np.repeat(begins, sizes)
    codes = data.copy()
    for k in range(1, ORDER + 1):
        codes[k:] += np.where(place[k:] >= k, data[:-k] * DIGIT ** k, 0)
    return codes[place > 0], begins - np.arange(len(words))


class ContextTree:
    """Code lengths of bytes after each context, with escapes to shorter contexts."""

    def __init__(self, words: Counter[str]):
        codes, begins = gram_codes(list(words))
        weight = np.repeat(np.fromiter(words.values(), np.int64, len(words)), np.diff([*begins, len(codes)]))
        grams, seen = [], []
        # Codes of longer grams are larger numbers, so the parts are in order together.
        for k in range(ORDER + 1):
            known = codes >= DIGIT ** k
            part, at = np.unique(codes[known] % DIGIT ** (k + 1), return_inverse=True)
            grams.append(part)
            seen.append(np.bincount(at, weight[known], len(part)))
        self.grams, seen = np.concatenate(grams), np.concatenate(seen)
        self.contexts, at, kinds = np.unique(self.grams // DIGIT, return_inverse=True, return_counts=True)
        total = np.bincount(at, seen) + kinds
        self.bits, self.escapes = -np.log2(seen / total[at]), -np.log2(kinds / total)

    def code_lengths(self, codes: np.ndarray) -> np.ndarray:
        """Bits that each coded byte takes after its context."""
        bits = np.zeros(len(codes))
        left = np.arange(len(codes))
        for k in range(ORDER, -1, -1):
            long = codes[left] >= DIGIT ** k
            now, later = left[long], left[~long]
            gram = codes[now] % DIGIT ** (k + 1)
            at = np.minimum(np.searchsorted(self.grams, gram), len(self.grams) - 1)
            known = self.grams[at] == gram
            bits[now[known]] += self.bits[at[known]]
            now, gram = now[~known], gram[~known] // DIGIT
            at = np.minimum(np.searchsorted(self.contexts, gram), len(self.contexts) - 1)
            bits[now] += np.where(self.contexts[at] == gram, self.escapes[at], 0)
            left = np.concatenate([now, later])
        bits[left] += 8
        return bits


class LanguageModel:
    """Predicts the language whose context tree codes a text in the fewest bits."""

    def __init__(self, words: dict[str, Counter[str]]):
        self.languages = sorted(words)
        self.trees = [ContextTree(words[lang]) for lang in self.languages]

    def word_bits(self, words: list[str]) -> np.ndarray:
        """Code length of each word under each language."""
        codes, begins = gram_codes(words)
        codes, at = np.unique(codes, return_inverse=True)
        return np.stack([np.add.reduceat(t.code_lengths(codes)[at], begins) for t in self.trees], axis=1)

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        lowered = [(t or "").lower() for t in texts.to_pylist()]
        split = [t.split() if any(map(str.isalpha, t)) else [] for t in lowered]
        words = list(set().union(*split))
        row = dict(zip(words, range(len(words))))
        bits = self.word_bits(words) if words and self.trees else None
        names, scores = [], []
        for own in split:
            if not own or bits is None:
                names.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = bits[[row[w] for w in own]].sum(axis=0)
            best = int(total.argmin())
            names.append(self.languages[best])
            scores.append(float(1 / np.exp2(np.maximum(total[best] - total, -1000)).sum()))
        return [pa.array(names, pa.string()), pa.array(scores, pa.float64())]


def fit_languages(docs: DataFrame, rows: int = 400, text_bytes: int = 8 << 20) -> dict[str, Counter[str]]:
    """Word counts per language of a bounded sample of labelled documents.

    The sample has at most ``rows`` whole documents of each language, those with
    the smallest hashed ids, as long as they stay within ``text_bytes`` together.
    Documents that would take a large part of that alone come after all others.
    They are chosen by id and size; only then are their texts fetched, each
    distinct row once.
    """
    labelled = docs.where("lang is not null and text is not null").select(
        "doc_id", "lang", "text", F.xxhash64("doc_id", "lang", "text").alias("row"))
    order = Window.partitionBy("lang").orderBy(F.col("size") > text_bytes // 16, F.xxhash64("doc_id"), "doc_id", "row")
    total = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0))
    chosen = (labelled.select("doc_id", "lang", "row", F.octet_length("text").alias("size"))
              .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows)
              .withColumn("total", total).where((F.col("total") <= text_bytes) | (F.col("rank") == 1))
              .select("row").distinct())
    sample = labelled.join(small(chosen), "row", "left_semi").dropDuplicates(["row"])
    words: dict[str, Counter[str]] = {}
    for row in sample.select("lang", "text").toLocalIterator():
        words.setdefault(row.lang, Counter()).update(row.text.lower().split())
    return {lang: count for lang, count in words.items() if count}


def identify_languages(docs: DataFrame, labelled: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with lang_pred and score, the predicted language's share of probability.

    Reads nothing but the text.  Texts that are null or have no letter are
    ``und`` with score 0, and so is everything if no labelled text exists.  Of
    languages that code a text equally well, the first by name is predicted.
    The model is fitted once, by the session, and travels with the tasks.
    """
    model = LanguageModel(fit_languages(labelled))
    return extend(docs, lambda: model.predict, FIELDS, drop=() if keep_text else ("text",))


def in_fold(folds: int, *, fold: int):
    """Whether a document is in a fold by the CRC of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~in_fold(4, fold=2)), keep_text=False)
    return found.select("doc_id", in_fold(4, fold=2).alias("held_out"), "lang_pred", "score")

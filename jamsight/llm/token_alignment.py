"""Which tokens of two vocabularies cover the same text.

Both tokenizers cut a text at byte offsets.  Every token end of the shorter
list gallops through the longer one: the ends that both share cut the tokens
into groups, and the places in between give the range of tokens that each
token overlaps.  How often two ids overlap in the whole corpus tells which
pairs belong together.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType
from tokenizers import Tokenizer

from jamsight.llm.batches import ChunkTable, extend, stored
from jamsight.sources.tables import read_table

#: No token of either vocabulary goes on past a space that follows a character.
CUT, RUN = regex.compile(r"(?<=\S) "), re.compile(r"(?:\A|\s) ")
FIELDS = ("n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary,"
          " block long, pairs array<struct<pair:long,n:long>>")


def gallop(ends: np.ndarray, wanted: np.ndarray, start: np.ndarray) -> np.ndarray:
    """First place of ``ends`` from ``start`` on that is at least ``wanted``, for many searches at once.

    Steps double until they pass the wanted end; halving finds it in the last step.
    """
    low, step, last = start.copy(), 1, len(ends) - 1
    going = np.arange(len(wanted))
    while len(going):
        going = going[ends[np.minimum(low[going] + step - 1, last)] < wanted[going]]
        low[going] += step
        step *= 2
    while step > 1:
        step //= 2
        behind = ends[np.minimum(low + step - 1, last)] < wanted
        low[behind] += step
    return low


def starts(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes)])


class Overlaps:
    """Overlapping pairs and common ends of the tokens of two lists that cover the same bytes.

    ``a`` and ``b`` hold the sizes of the tokens, ``a_parts`` and ``b_parts``
    how many of them lie in each of several stretches with common ends.
    """

    def __init__(self, a: np.ndarray, b: np.ndarray, a_parts: np.ndarray, b_parts: np.ndarray):
        if len(a) > len(b):
            turned = Overlaps(b, a, b_parts, a_parts)
            self.a_links, self.b_links = turned.b_links, turned.a_links
            self.a_last, self.b_last = turned.b_last, turned.a_last
            return
        short, long = np.cumsum(a), np.cumsum(b)
        at = gallop(long, short, np.repeat(starts(b_parts)[:-1], a_parts))
        common = long[at] == short
        first = np.concatenate([[0], (at + common)[:-1]])
        count = at - first + 1
        self.a_links = np.repeat(np.arange(len(a)), count)
        self.b_links = np.arange(count.sum()) + np.repeat(first - starts(count)[:-1], count)
        #: The last tokens of every group.
        self.a_last, self.b_last = np.flatnonzero(common), at[common]


class TokenAligner:
    """Aligns the tokens of texts under a byte-level and a SentencePiece vocabulary."""

    def __init__(self, byte_file: str, piece_model: bytes):
        # Tasks share the machine's cores already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.a = Tokenizer.from_str(byte_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        # A byte-level vocabulary writes each byte as one character.
        vocabulary = self.a.get_vocab(with_added_tokens=False)
        self.a_sizes = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
        self.a_sizes[list(vocabulary.values())] = list(map(len, vocabulary))
        self.width = self.b.get_piece_size()
        names = map(self.b.id_to_piece, range(self.width))
        self.b_bytes = [bytes([int(name[3:-1], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
                        for i, name in enumerate(names)]
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.marker = [self.b.piece_to_id("▁")]
        # Every id in digits, then zeros; the last column is for what follows it.
        most = max(len(self.a_sizes), self.width)
        digits = np.array([str(i).encode() for i in range(most)])
        self.digits = np.zeros((most, digits.itemsize + 1), dtype=np.uint8)
        self.digits[:, :-1] = digits.view(np.uint8).reshape(most, -1)
        self.table = ChunkTable(self.encode_chunks, cost=230, room=100 << 20)
        self.block = TaskContext.get().partitionId() << 32 if TaskContext.get() else 0

    def encode_chunks(self, chunks: list[str]) -> Iterator[bytes]:
        """For each chunk after a space: how many ids A gives, these ids and those of B; nothing if B alters it."""
        marked = [" " + c for c in chunks]
        first = self.a.encode_batch_fast(marked, add_special_tokens=False)
        # The library puts the first space before what it encodes by itself.
        for text, a, b in zip(marked, first, self.b.encode(chunks, num_threads=1)):
            b = b or self.marker
            same = b"".join([self.b_bytes[i] for i in b]) == text.encode()
            yield array("I", [len(a), *a.ids, *b]).tobytes() if same else b""

    def groups(self, a: np.ndarray, b: np.ndarray, found: Overlaps, ends: np.ndarray) -> Iterator[bytes]:
        """The groups of each text, written with their ids; ``ends`` tells how many groups precede each text."""
        a_size, b_size = np.diff(found.a_last, prepend=-1), np.diff(found.b_last, prepend=-1)
        order = np.empty(len(a) + len(b), dtype=np.int64)
        order[np.arange(len(a)) + np.repeat(starts(b_size)[:-1], a_size)] = a
        order[np.arange(len(b)) + np.repeat(starts(a_size)[1:], b_size)] = b
        after = np.full(len(order), ord(","), dtype=np.uint8)
        last = found.a_last + found.b_last + 1
        after[last - b_size] = ord("|")
        after[last] = ord(";")
        after[last[ends[1:] - 1]] = 0
        written = self.digits[order]
        written[:, -1] = after
        sizes = np.count_nonzero(written, axis=1)
        text = written[written != 0].tobytes()
        cuts = starts(sizes)[np.concatenate([[0], last[ends[1:] - 1] + 1])].tolist()
        return (text[i:j] for i, j in zip(cuts, cuts[1:]))

    def describe(self, texts: pa.Array) -> list[pa.Array]:
        """The columns of FIELDS; the first text of a slice carries the slice's pair counts."""
        split = [[] if not t else CUT.split(t) if RUN.search(t) else t.split(" ") for t in texts.to_pylist()]
        self.table.learn(set().union(*split))
        parts = [[self.table[c] for c in chunks] for chunks in split]
        used = [i for i, own in enumerate(parts) if own and all(own)]
        counts, digests = np.zeros((4, len(texts)), dtype=np.int64), [""] * len(texts)
        pairs = np.empty(0, dtype=np.int64)
        if used:
            own = [p for i in used for p in parts[i]]
            data, sizes = np.frombuffer(b"".join(own), dtype=np.uint32), np.fromiter(map(len, own), np.int64) // 4
            a_parts = data[starts(sizes)[:-1]].astype(np.int64)
            b_parts = sizes - 1 - a_parts
            kind = np.repeat(np.tile([0, 1, 2], len(own)), np.stack([np.ones_like(sizes), a_parts, b_parts], 1).ravel())
            a, b = data[kind == 1], data[kind == 2]
            found = Overlaps(self.a_sizes[a], self.b_sizes[b], a_parts, b_parts)
            pairs = a[found.a_links].astype(np.int64) * self.width + b[found.b_links]
            chunks = starts([len(parts[i]) for i in used])
            a_ends, b_ends = starts(a_parts)[chunks], starts(b_parts)[chunks]
            group_ends = np.searchsorted(found.a_last, a_ends)
            link_ends = np.searchsorted(found.a_links, a_ends)
            counts[:, used] = [np.diff(e) for e in (a_ends, b_ends, group_ends, link_ends)]
            for i, text in zip(used, self.groups(a, b, found, group_ends)):
                digests[i] = hashlib.sha256(text).hexdigest()
        ends = starts(counts[3])
        kinds, places, n = np.unique(pairs, return_inverse=True, return_counts=True)
        # A link is stored as the place of its pair among those of the slice.
        links = places.astype("<u4").tobytes()
        counted = pa.ListArray.from_arrays(
            pa.array([0] + [len(kinds)] * len(texts), pa.int32()),
            pa.StructArray.from_arrays([pa.array(kinds), pa.array(n.astype(np.int64))], ["pair", "n"]))
        self.block += 1
        return [*map(pa.array, counts), pa.array(digests, pa.string()),
                pa.array([links[4 * i:4 * j] for i, j in zip(ends, ends[1:])], pa.binary()),
                pa.array(np.full(len(texts), self.block)), counted]


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """``docs`` with counts of aligned tokens in place of ``text``.

    A is the byte-level tokenizer of ``byte_file``, which encodes the text after
    a space, and B the SentencePiece model of ``piece_file``, which adds that
    space itself.  Strings of special tokens are plain text.

    n_a, n_b: tokens; n_groups: groups between common ends; groups_sha256: their
    digest, written like ``a1,a2|b1;a3|b2,b3``; n_links: pairs of tokens that
    overlap.  A pair of ids counts as often as it is linked in all of ``docs``:
    count_sum adds these counts over the links of a text, and n_best is the
    number of links whose count is the highest of their B id.

    Texts that are null, empty or altered by B have no tokens and an empty
    digest.  Repeated rows count each time; columns named like the new ones are
    replaced.
    """
    with open(byte_file, encoding="utf-8") as f:
        vocabulary = f.read()
    with open(piece_file, "rb") as f:
        model = f.read()
    width = sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size()
    docs = docs.drop("n_best", "count_sum")
    coded = stored(extend(docs, lambda: TokenAligner(vocabulary, model).describe, FIELDS, drop=("text",)), "alignment")

    # Counts of the whole corpus go back to the blocks of texts that hold the pair, not to every link.
    local = coded.select(F.col("block").alias("home"), F.inline("pairs"))
    of_b = Window.partitionBy(F.col("pair") % width)
    totals = local.groupBy("pair").agg(F.sum("n").alias("total")).withColumn(
        "best", F.col("total") == F.max("total").over(of_b))
    known = local.select("home", "pair").join(totals, "pair")
    texts = coded.drop("pairs")
    schema = StructType([f for f in texts.schema if f.name not in ("block", "links")])
    names = list(schema.names)
    schema = schema.add("n_best", LongType()).add("count_sum", LongType())

    def add_counts(rows: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("pair")  # the pairs of the slice, in the order that its links refer to
        ends = np.cumsum([0, *rows.column("n_links").to_pylist()])
        at = np.frombuffer(b"".join(rows.column("links").to_pylist()), dtype="<u4")
        sums = [np.diff(np.concatenate([[0], np.cumsum(counts.column(c).to_numpy().astype(np.int64)[at])])[ends])
                for c in ("best", "total")]
        return pa.table([*rows.select(names).columns, *map(pa.array, sums)], names=schema.names)

    return texts.groupBy("block").cogroup(known.groupBy("home")).applyInArrow(add_counts, schema)


def document_token_alignment(spark: SparkSession, folder: str, byte_file: str | None = None,
                             piece_file: str | None = None) -> DataFrame:
    """How the tokens of two public vocabularies cover every document."""
    byte_file = byte_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    piece_file = piece_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return align_tokens(read_table(spark, folder, "documents").select("doc_id", "text"), byte_file, piece_file).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

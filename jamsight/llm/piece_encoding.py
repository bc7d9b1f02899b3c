"""SentencePiece encoding and decoding through a table of distinct words.

No piece of a suitable vocabulary holds a white-space marker after another
character, so pieces never cross from one marked word to the next.  Each task
then segments every distinct marked word once and joins the ids by position.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamsight.llm.batches import extend
from jamsight.sources.tables import read_table

MARKED_WORD = re.compile("[ ▁]+[^ ▁]*")
TABLE_WORDS = 200_000
FIELDS = "ids binary, decoded string"


class WordTable:
    """Distinct marked words with their ids, and their decoded text where it differs; emptied when full."""

    def __init__(self, model: bytes):
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.pieces.get_piece_size()
        if any("▁" in self.pieces.id_to_piece(i).lstrip("▁") for i in range(size)):
            raise ValueError("the vocabulary has pieces that cross a white-space marker")
        self.begin, self.end, marker = (np.uint32(i).tobytes() for i in (
            self.pieces.bos_id(), self.pieces.eos_id(), self.pieces.piece_to_id("▁")))
        # A last marker alone can't be segmented below, where each word loses its first one.
        self.alone = dict.fromkeys(" ▁", marker), dict.fromkeys(" ▁", " ")
        self.clear()

    def clear(self) -> None:
        self.ids: dict[str, bytes] = dict(self.alone[0])
        self.texts: dict[str, str] = dict(self.alone[1])

    def learn(self, marked: set[str]) -> None:
        new = list(marked - self.ids.keys())
        if len(self.ids) + len(new) > TABLE_WORDS:
            self.clear()
            new = list(marked - self.ids.keys())
        # The library puts one marker before what it encodes and removes it when it decodes.
        segmented = self.pieces.encode([w[1:] for w in new], num_threads=1)
        self.ids.update(zip(new, (np.array(i, dtype="<u4").tobytes() for i in segmented)))
        decoded = (" " + t for t in self.pieces.decode(segmented, num_threads=1))
        self.texts.update((w, t) for w, t in zip(new, decoded) if w != t)

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        split = [MARKED_WORD.findall(" " + t) if t else [] for t in texts.to_pylist()]
        self.learn(set().union(*split))
        return [pa.array([b"".join((self.begin, *map(self.ids.__getitem__, s), self.end)) for s in split],
                         pa.binary()),
                pa.array(["".join(map(self.texts.get, s, s))[1:] for s in split], pa.string())]


def encode_pieces(docs: DataFrame, model_file: str, keep_text: bool = False) -> DataFrame:
    """``docs`` with ``ids`` and ``decoded`` in place of ``text``.

    ``ids`` holds the piece ids, with begin and end ids, as little-endian
    unsigned 32-bit integers; ``decoded`` is the text they decode to.  A null
    text is encoded like an empty one.  The model file is read once, by the
    session, and travels with the tasks.
    """
    with open(model_file, "rb") as f:
        model = f.read()
    return extend(docs, lambda: WordTable(model).encode, FIELDS, drop=() if keep_text else ("text",))


def piece_ids_and_round_trip(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_pieces(docs, model_file).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

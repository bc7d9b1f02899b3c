"""Chat conversations as training text, with a loss mask and placeholders for attachments.

A turn is a list of typed parts.  Text goes in with its control strings
escaped; images, audio and documents become one placeholder each, and their
references and expanded token counts are recorded in order.
"""

from __future__ import annotations

import hashlib
import re
from itertools import groupby
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Control strings of this template and of common others.
CONTROL = r"\||/?s>|unk>|/?INST\]|<SYS>>|</SYS>>"
RAW = re.compile(rf"([<\[])(\\*)({CONTROL})")
ESCAPED = re.compile(rf"([<\[])\\(\\*)({CONTROL})")
MARKED_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(SAYS) + "(.*?)" + re.escape(END), re.S)

PARTS = "array<struct<type:string,text:string,ref:string,size:double>>"
CHAT = ("conv_id long, formatted string, loss array<struct<start:int,end:int>>,"
        " attachments array<struct<type:string,ref:string,start:int,tokens:int>>")


def escape(text: str) -> str:
    """Breaks every control string with a backslash after its first character."""
    return RAW.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


class PartVisitor:
    """Writes the parts of one conversation and records its attachments."""

    #: Tokens that a unit of size takes: image pixels, seconds of audio, document pages.
    TOKENS = {"image": 1 / 784, "audio": 25.0, "document": 600.0}

    def __init__(self):
        self.pieces: list[str] = []
        self.length = 0
        self.attachments: list[dict] = []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)

    def visit(self, parts: list[dict]) -> None:
        """Neighbouring texts are escaped as one, so no control string can arise between them."""
        for attached, run in groupby(parts, lambda part: part["type"] in self.TOKENS):
            if attached:
                for part in run:
                    self.visit_attachment(part)
            else:
                self.write(escape("".join(part["text"] or "" for part in run)))

    def visit_attachment(self, part: dict) -> None:
        tokens = max(1, ceil((part["size"] or 0) * self.TOKENS[part["type"]]))
        self.attachments.append({"type": part["type"], "ref": part["ref"], "start": self.length, "tokens": tokens})
        self.write(f"<|{part['type']}|>")


def format_conversation(turns: list[dict]) -> tuple[str, list[dict], list[dict]]:
    """Formatted text, ranges of the assistant's texts in it, and attachments."""
    visitor, loss = PartVisitor(), []
    for turn in turns:
        visitor.write(TURN + escape(turn["role"] or "") + SAYS)
        start = visitor.length
        visitor.visit(turn["parts"] or [])
        if turn["role"] == "assistant":
            loss.append({"start": start, "end": visitor.length})
        visitor.write(END)
    return "".join(visitor.pieces), loss, visitor.attachments


def text_parts(text: str = "text"):
    """A plain text column as a list with one text part."""
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(None).cast("double").alias("size")))


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss, attachments), one row per conversation.

    ``turns`` has conv_id, turn, role and ``parts``.  Turns come in order of their
    number, null first, then of role and parts; repeated rows stay.  A null
    text or role is empty, and parts of unknown type count as text.  Rows
    without conv_id form one conversation.
    """
    said = F.struct("turn", "role", F.col("parts").cast(PARTS).alias("parts"))
    chats = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(said)).alias("turns"))

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                made = [format_conversation(t) for t in part.column("turns").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array([m[0] for m in made], pa.string()),
                     pa.array([m[1] for m in made], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                     pa.array([m[2] for m in made], pa.list_(pa.struct(
                         [("type", pa.string()), ("ref", pa.string()), ("start", pa.int32()), ("tokens", pa.int32())])))],
                    ["conv_id", "formatted", "loss", "attachments"])

    return chats.mapInArrow(run, CHAT)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in MARKED_TURN.findall(formatted)]


def chat_digests(chats: DataFrame) -> DataFrame:
    """Counts and digests of turns and of the text under the loss mask, read back from the output."""
    def run(batches):
        for batch in batches:
            rows = []
            for chat in batch.select(["conv_id", "formatted", "loss"]).to_pylist():
                turns = read_turns(chat["formatted"])
                lost = "".join(unescape(chat["formatted"][s["start"]:s["end"]]) for s in chat["loss"])
                rows.append({
                    "conv_id": chat["conv_id"], "n_turns": len(turns),
                    "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                    "loss_chars": len(lost), "loss_sha256": hashlib.sha256(lost.encode()).hexdigest(),
                    "formatted_chars": len(chat["formatted"])})
            yield pa.RecordBatch.from_pylist(rows, pa.schema(
                [("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                 ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return chats.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long,"
                                 " loss_sha256 string, formatted_chars long")

"""Detection of personal data: patterns propose spans, checksums and context confirm.

Addresses, cards and phone numbers with a valid form always count.  Bank
accounts must pass their mod-97 check, and long keys need a word nearby that
says what they are.  Words nearby raise a span's score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamsight.llm.batches import extend
from jamsight.sources.tables import read_table

DIGIT = re.compile("[0-9]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
#: Any key of 32 hexadecimal digits or more has decimal ones, all but surely.
KEY = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{32,64}(?![0-9A-Fa-f])")
#: Words that speak for a kind when they stand up to 40 characters before a span.
CONTEXT = {
    "email": re.compile(r"mail|contact|write", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|call|tel\b|mobile|fax", re.I),
    "iban": re.compile(r"iban|bank|account|konto|compte|cuenta", re.I),
    "key": re.compile(r"token|secret|key|password", re.I),
}
#: Score of a confirmed span without context; context adds 0.3.
BASE_SCORE = {"email": 0.7, "ip": 0.5, "card": 0.7, "phone": 0.6, "iban": 0.7, "key": 0.2}
LEAST_SCORE = 0.5
KINDS = tuple(BASE_SCORE)
FIELDS = "spans array<struct<kind:string,start:int,end:int,score:double>>"


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def mod97(account: str) -> bool:
    account = account.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Found from each @ outwards, so that long runs without one cost nothing."""
    start, at = 0, text.find("@")
    while at >= 0:
        name = text[start:at]
        size = len(name) - len(name.rstrip(LOCAL))
        start = at + 1
        if size and (domain := DOMAIN.match(text, at + 1)):
            start = domain.end()
            yield at - size, start
        at = text.find("@", start)


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Words and numbers after an account look like more of its groups, so shorter runs are tried too."""
    at = 0
    while m := IBAN.search(text, at):
        start, end = m.span()
        while end > start and not mod97(text[start:end]):
            end = text.rfind(" ", start, end)
        if end > start:
            yield start, end
        at = max(end, start + 1)


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of every kind, in order of kind and position."""
    for start, end in emails(text):
        yield "email", start, end
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 16 <= m.end() - m.start() <= 37 and 16 <= len(number := digits(m[0])) <= 19 and luhn(number):
            yield "card", *m.span()
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= len(digits(m[0])) <= 15:
                yield "phone", *m.span()
    for start, end in accounts(text):
        yield "iban", start, end
    for m in KEY.finditer(text):
        yield "key", *m.span()


def personal_spans(text: str | None) -> list[dict]:
    spans = []
    for kind, start, end in proposals(text or ""):
        near = CONTEXT[kind].search(text, max(0, start - 40), start)
        score = BASE_SCORE[kind] + (0.3 if near else 0.0)
        if score >= LEAST_SCORE:
            spans.append({"kind": kind, "start": start, "end": end, "score": round(score, 2)})
    return spans


def scan(texts: pa.Array) -> list[pa.Array]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    return [pa.array([personal_spans(t) for t in texts.to_pylist()], pa.list_(kind))]


def masked(text: str, spans: list[dict]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlaps merge."""
    parts, done = [], 0
    for span in sorted(spans, key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= done:
            parts += [text[done:span["start"]], f"<{span['kind']}>"]
        done = max(done, span["end"])
    return "".join(parts) + text[done:]


def find_personal_data(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``spans``: kind, code points from start to end (exclusive) and score.

    Spans come in the order of ``KINDS``, then by start.  A null text has none.
    """
    return extend(docs, lambda: scan, FIELDS, drop=() if keep_text else ("text",))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind."""
    def mask(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([t and masked(t, personal_spans(t)) for t in texts.to_pylist()], pa.string())]

    return extend(docs, lambda: mask, "text string")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"), keep_text=False)
    base = ("email", "ip", "card", "phone")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    return found.select("doc_id", *map(count, base),
                        F.sha2(listed(F.filter("spans", lambda s: s.kind.isin(*base))), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))

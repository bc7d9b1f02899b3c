"""Decoding the JSON message feed into typed events.

A message is valid when its value is a JSON object whose ``Street`` is a
JSON string and whose ``Severity``, ``Start_Lat`` and ``Start_Lng`` are each
a finite JSON number or a string holding a finite decimal number.
``Visibility`` follows the same number rule but is optional.  Extra fields
and key order are ignored.  Records that fail get the first reason that
applies: ``not_json``, ``bad_street`` or ``bad_number``.

Parsing is one native ``from_json`` into variant fields, which keeps the JSON
type of each field (so ``"Street": 5`` is not mistaken for the text "5") and
reads ``NaN``/``Infinity`` literals as numbers, to be rejected as non-finite.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamsight.functions.numbers import variant_to_double

_CORRUPT = "_corrupt_record"
_SCHEMA = ("m array<struct<Street: variant, Severity: variant, Start_Lat: variant, Start_Lng: variant, "
           f"Visibility: variant>>, {_CORRUPT} string")
_OPTIONS = {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE", "allowSingleQuotes": "false"}

RECORD_KEY = ["kafka_partition", "kafka_offset"]
EVENT_COLUMNS = ["kafka_partition", "kafka_offset", "ts", "street", "severity", "lat", "lng",
                 "visibility"]
REASONS = ("not_json", "bad_street", "bad_number")


_TYPED = ("street", "severity", "lat", "lng", "visibility")


def parse_messages(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Add typed event fields and a ``reason`` (null for a valid record).

    The JSON text is parsed once into ``_j``; the typed fields are derived
    from it in one projection, and the reason from those fields in the next.
    The parser stops at the end of a first value, so the text is parsed as the
    only element of a list, and a key that no message can know follows the
    list.  Text after an object, or text that closes the list itself, then shows.
    """
    whole = F.col("_j")
    j = F.get(whole.getField("m"), F.lit(0))
    mark = F.md5(value_col)

    def wrapped(value: Column) -> Column:
        return F.concat(F.lit('{"m":['), value, F.lit('],"'), mark, F.lit('":0}'))

    text = wrapped(F.col(value_col))
    # Listing keys fails on the literals that stand for numbers without a value.
    keys = F.coalesce(F.json_object_keys(text), F.json_object_keys(
        wrapped(F.regexp_replace(value_col, "[-+]?(NaN|Infinity|INF)", "0"))))
    parsed = (raw.withColumn("_j", F.from_json(text, _SCHEMA, _OPTIONS))
              .withColumn("_street_type", F.schema_of_variant(j.getField("Street")))
              .withColumn("street", F.try_variant_get(j.getField("Street"), "$", "string"))
              .withColumn("severity", variant_to_double(j.getField("Severity")))
              .withColumn("lat", variant_to_double(j.getField("Start_Lat")))
              .withColumn("lng", variant_to_double(j.getField("Start_Lng")))
              .withColumn("visibility", variant_to_double(j.getField("Visibility"))))
    reason = (F.when(j.isNull() | whole.getField(_CORRUPT).isNotNull() | (F.size(whole.getField("m")) != 1)
                     | (keys != F.array(F.lit("m"), mark)), F.lit("not_json"))
              .when(F.coalesce(F.col("_street_type"), F.lit("")) != "STRING", F.lit("bad_street"))
              .when(F.col("severity").isNull() | F.col("lat").isNull() | F.col("lng").isNull(),
                    F.lit("bad_number")))
    return parsed.withColumn("reason", reason).drop("_j", "_street_type")


def _fail_on_bad(reason: Column, key: Column) -> Column:
    return F.when(reason.isNotNull(),
                  F.raise_error(F.concat(F.lit("unreadable feed record "), key,
                                         F.lit(": "), reason)))


def decode_messages(raw: DataFrame, on_error: str = "drop", distinct: bool = True) -> DataFrame:
    """Typed events of a raw feed.

    ``on_error="drop"`` silently drops unreadable records; ``"fail"`` makes the
    job raise on the first one.  With ``distinct`` each
    (kafka_partition, kafka_offset) is kept once; decoding happens before the
    de-duplication shuffle so only the small typed columns are shuffled.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    parsed = parse_messages(raw)
    if on_error == "fail":
        key = F.concat_ws("/", F.col("kafka_partition").cast("string"),
                          F.col("kafka_offset").cast("string"))
        parsed = parsed.withColumn("_check", _fail_on_bad(F.col("reason"), key))
        parsed = parsed.filter(F.col("_check").isNull() & F.col("reason").isNull())
    else:
        parsed = parsed.filter(F.col("reason").isNull())
    events = parsed.select(F.col("kafka_partition"), F.col("kafka_offset"),
                           F.col("broker_ts").alias("ts"), "street", "severity", "lat", "lng",
                           "visibility")
    return events.distinct() if distinct else events


def quarantine_messages(raw: DataFrame, distinct: bool = True) -> DataFrame:
    """Every record that cannot become an event, with its reason."""
    bad = (parse_messages(raw)
           .filter(F.col("reason").isNotNull())
           .select("kafka_partition", "kafka_offset", "broker_ts", "value", "reason"))
    return bad.distinct() if distinct else bad


def distinct_records(raw: DataFrame) -> DataFrame:
    """Each (kafka_partition, kafka_offset) once.

    Records stored twice are whole-row copies, so a ``distinct`` over all
    columns keeps each record once; it plans as a hash aggregate with a
    map-side combine (a key-only ``dropDuplicates`` would need a sort-based
    aggregate to carry the string columns).
    """
    return raw.distinct()


def flag_redeliveries(raw: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Distinct records with a ``redelivered`` flag.

    A record is a redelivery when a lower-offset record of the same partition
    has a byte-identical value and a broker timestamp at most
    ``tolerance_seconds`` before or after its own (compared with any
    lower-offset record, itself flagged or not).

    The check needs no pairwise join: records are grouped by partition, value
    and a time slot as wide as the tolerance.  Every record is copied into
    its own slot and both neighbours, so each slot group holds all records
    that can match the slot's own records; within the group a range frame of
    +/- tolerance over broker time finds the smallest offset nearby.  A 128-bit
    digest stands for the text, which only a record's own slot carries.  Group
    size is bounded by how often one text repeats within three slots, not by
    how often it repeats overall.
    """
    tol_us = int(tolerance_seconds) * 1_000_000
    records = distinct_records(raw)
    t_us = F.unix_micros(F.col("broker_ts"))
    slot = F.floor(t_us / F.lit(tol_us))
    spread = (records
              .withColumn("_slot", slot)
              .withColumn("_g", F.explode(F.array(F.col("_slot") - 1, F.col("_slot"),
                                                  F.col("_slot") + 1)))
              .withColumn("_t", t_us)
              .withColumn("_text", F.unhex(F.md5("value")))
              .withColumn("value", F.when(F.col("_g") == F.col("_slot"), F.col("value"))))
    w = (Window.partitionBy("kafka_partition", "_text", "_g").orderBy("_t")
         .rangeBetween(-tol_us, tol_us))
    return (spread
            .withColumn("_min_offset", F.min("kafka_offset").over(w))
            .filter(F.col("_g") == F.col("_slot"))
            .withColumn("redelivered", F.col("_min_offset") < F.col("kafka_offset"))
            .drop("_slot", "_g", "_t", "_text", "_min_offset"))


def drop_redeliveries(raw: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Distinct records with producer redeliveries removed; columns unchanged."""
    cols = raw.columns
    return (flag_redeliveries(raw, tolerance_seconds)
            .filter(~F.col("redelivered")).select(*cols))

"""K-d tree partitioning of documents into shards of nearly equal bytes.

Every node of the tree splits at the weighted median of its widest metadata
dimension.  All nodes of a level split together; the medians come from counts
over ever finer ranges of a 62-bit key, so no step sorts or collects rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamsight.llm.batches import stored
from jamsight.sources.tables import read_table

#: Bits of a dimension, and of the hash that orders rows of equal value.
VALUE_BITS, TIE_BITS, COPY_BITS = 31, 31, 11
STEP_BITS = 16
#: Rows that one task numbers.
SLOT_ROWS = 20_000


def coordinate(name: str, kind: str, low, high) -> Column:
    """A column as a whole number below 2**31: numbers by place in their range, text by hash."""
    if kind == "string":
        return F.coalesce(F.crc32(F.col(name).cast("binary")).bitwiseAND((1 << VALUE_BITS) - 1), F.lit(0))
    share = (F.col(name) - F.lit(low)) / F.lit(max(high - low, 1)) if low is not None else F.lit(0.0)
    return F.coalesce((share * ((1 << VALUE_BITS) - 1)).cast("long"), F.lit(0))


def _medians(keyed: DataFrame) -> DataFrame:
    """(first, cut) per node: rows with ``key`` below ``cut`` hold the left shards' share of bytes."""
    total = keyed.groupBy("first").agg(F.sum("size").alias("all"), F.first("shards").alias("shards"))
    found = total.select("first", (F.col("all") * F.floor(F.col("shards") / 2) / F.col("shards"))
                         .cast("long").alias("wanted"), F.lit(0).cast("long").alias("prefix"))
    left = VALUE_BITS + TIE_BITS
    while left > 0:
        above, left = left, max(left - STEP_BITS, 0)
        bins = (keyed.join(F.broadcast(found), "first")
                .where(F.shiftright("key", above) == F.col("prefix"))
                .groupBy("first", "wanted", F.shiftright("key", left).alias("bin")).agg(F.sum("size").alias("size")))
        order = Window.partitionBy("first").orderBy("bin")
        found = (bins.withColumn("reached", F.sum("size").over(order))
                 .groupBy("first").agg(
                     F.min(F.when(F.col("reached") >= F.col("wanted"), F.struct(
                         "bin", (F.col("wanted") - F.col("reached") + F.col("size")).alias("rest")))).alias("at"))
                 .select("first", F.col("at.rest").alias("wanted"), F.col("at.bin").alias("prefix")))
    return found.select("first", (F.col("prefix") + 1).alias("cut"))


def kd_shards(docs: DataFrame, dimensions: tuple[str, ...] = ("source", "lang", "doc_id"),
              shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document.

    ``size`` is the text's UTF-8 length plus one; a null text counts as empty.
    Without ``shards`` there are as many as leaves of ``target_bytes`` take.
    Shards differ by a document per level of the tree, whatever values repeat:
    a hash of the row orders rows of equal value.  Nulls have coordinate 0.
    ``slot`` numbers a shard's rows from 0 without gaps.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = docs.select(*{c: None for c in ("doc_id", "text", *dimensions)})
    kinds = dict(plain.dtypes)
    rows = stored(plain.select(
        "doc_id", *[F.col(d).alias(f"d{i}") for i, d in enumerate(dimensions)],
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row")), "sizes")
    ranges = [f(f"d{i}") for i, d in enumerate(dimensions) if kinds[d] != "string" for f in (F.min, F.max)]
    bounds = iter(rows.agg(F.sum("size"), F.count("*"), *ranges).first())
    total, count = next(bounds) or 0, next(bounds)
    shards = shards or max(1, -(-total // target_bytes))
    axes = [coordinate(f"d{i}", kinds[d], *((None, None) if kinds[d] == "string" else (next(bounds), next(bounds))))
            for i, d in enumerate(dimensions)]
    # The lowest bits tell rows apart that are equal in everything.
    tie = F.shiftleft(F.xxhash64("doc_id", "text_crc32").bitwiseAND((1 << TIE_BITS - COPY_BITS) - 1),
                      COPY_BITS) + F.xxhash64("row").bitwiseAND((1 << COPY_BITS) - 1)
    nodes = rows.select("doc_id", "size", "text_crc32", *[a.alias(f"d{i}") for i, a in enumerate(axes)],
                        tie.alias("tie"), F.lit(0).alias("first"), F.lit(shards).alias("shards"))
    axes = [F.col(f"d{i}") for i in range(len(dimensions))]
    for _ in range((shards - 1).bit_length()):
        widths = F.array(*[F.max(a) - F.min(a) for a in axes])
        widest = nodes.groupBy("first").agg(widths.alias("w")).select(
            "first", F.array_position("w", F.array_max("w")).cast("int").alias("axis"))
        keyed = nodes.join(F.broadcast(widest), "first").withColumn(
            "key", F.shiftleft(F.element_at(F.array(*axes), F.col("axis")), TIE_BITS) + F.col("tie"))
        half = F.floor(F.col("shards") / 2).cast("int")
        right = (F.col("key") >= F.col("cut")) & (F.col("shards") > 1)
        nodes = stored(keyed.join(F.broadcast(_medians(keyed)), "first").select(
            "doc_id", "size", "text_crc32", *axes, "tie",
            F.when(right, F.col("first") + half).otherwise(F.col("first")).alias("first"),
            F.when(F.col("shards") == 1, 1).when(right, F.col("shards") - half).otherwise(half).alias("shards")),
            "nodes")
    part = F.pmod(F.xxhash64("tie", "doc_id"), F.lit(count // SLOT_ROWS + 1)).alias("part")
    placed = nodes.select("doc_id", "size", "text_crc32", F.col("first").alias("shard"), part)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    own = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size"))
    return placed.withColumn("own", own).join(offsets, ["shard", "part"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("own") - 1).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    return kd_shards(read_table(spark, folder, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))

"""Near-duplicate documents by HyperMinHash sketches and exact verification.

1. Documents with the same set of word shingles form one class.
2. Each class gets a HyperMinHash sketch: per bucket, the smallest hash as its
   count of leading zeros and the bits after them.  Small sets enter each
   shingle several times, so that buckets are rarely empty.
3. Bands of registers are join keys.  Every class that shares a band meets the
   first class of that band; pairs whose collision-corrected similarity is high
   enough connect classes into neighbourhoods.
4. Where a band still holds several neighbourhoods, its classes all meet each
   other, so that no pair depends on what the first class is like.  A crowded
   band is cut into blocks, and every two blocks meet in a task.
5. Inside a neighbourhood full sets are compared.  A large neighbourhood is cut
   into blocks of bounded size, and every two blocks meet in a task.  Tasks
   return connections, never pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamsight.llm.batches import release_memory, stored, text_slices
from jamsight.llm.components import connected_components
from jamsight.llm.hashing import BASE, mix, words
from jamsight.sources.tables import read_table

BANDS, ROWS = 48, 6
REGISTERS = BANDS * ROWS
MANTISSA = 11
FULL_SIZE = 1024
#: Chance that two different hashes give the same register.
COLLISION = 2.0 ** -MANTISSA / 3
#: Shingles that one verification task holds per block.
BLOCK_SHINGLES = 500_000
BROADCAST_IDS = 1_000_000
#: Classes of a band that meet in one task; more are cut into blocks, and every two blocks meet.
CROWD = 4000
#: Rows of one task in which classes meet.
MEETING_ROWS = 20_000
SALTS = mix(np.arange(2 * FULL_SIZE, dtype=np.uint64) * BASE)


def shingle_sets(column: pa.Array, width: int):
    """(row, sorted distinct shingle hashes) of every text of a column.

    A text with fewer words than ``width`` has one shingle, its whole word
    sequence; a text without words has none.
    """
    for part in words(column, lower=True):
        edges = np.searchsorted(part.text, np.arange(part.last - part.first + 1))
        n = max(len(part.hashes) - width + 1, 0)
        rolled = part.hashes[:n].copy()
        for k in range(1, width):
            rolled = rolled * BASE + part.hashes[k:k + n]
        rolled = mix(rolled)
        for i, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist())):
            if b - a >= width:
                yield part.first + i, np.unique(rolled[a:b - width + 1])
            else:
                short = np.zeros(min(b - a, 1), dtype=np.uint64)
                for h in part.hashes[a:b]:
                    short = short * BASE + h
                yield part.first + i, mix(short + np.uint64(b - a))


def copies(size: int) -> int:
    """How often a sketch enters each shingle of a set of this size."""
    return 1 if size >= FULL_SIZE else 1 << (-(-FULL_SIZE // size) - 1).bit_length()


def sketch(shingles: np.ndarray, times: int) -> np.ndarray:
    """HyperMinHash registers of 16 bits: leading zeros, then mantissa bits."""
    x = mix(shingles[None, :] + SALTS[:times, None]).ravel()
    least = np.full(REGISTERS, 1 << 32, dtype=np.uint64)
    np.minimum.at(least, ((x >> np.uint64(32)) * np.uint64(REGISTERS) >> np.uint64(32)).astype(np.int64),
                  x & np.uint64(0xFFFFFFFF))
    part, power = np.frexp(np.maximum(least, 1).astype(np.float64))
    packed = (32 - power) * (1 << MANTISSA) + ((part * 2 - 1) * (1 << MANTISSA)).astype(np.int64)
    return np.where(least == 1 << 32, 0xFFFF, packed).astype(np.uint16)


def signatures(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, set fingerprint, and sketches with their repeat counts.

    Sets near a step of ``copies`` get two sketches, so that every two sets
    similar enough have one made in the same way.
    """
    def run(batches):
        for batch in (part for batch in batches for part in text_slices(batch)):
            ids = batch.column("doc_id")
            rows, sizes, prints, times, sketches = [], [], [], [], []
            for row, s in shingle_sets(batch.column("text"), width):
                rows.append(row)
                sizes.append(len(s))
                both = (s.sum(), mix(s + BASE).sum()) if len(s) else (0, 0)
                prints.append(np.array(both, dtype=np.uint64).tobytes())
                ways = sorted({copies(len(s)), copies(-(-len(s) * percent // 100))}) if len(s) else []
                times.append(ways)
                sketches.append([sketch(s, k).tobytes() for k in ways])
                if len(rows) == 2000 or row == len(ids) - 1:
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(rows)), pa.array(sizes, pa.int64()),
                         pa.array(prints, pa.binary()), pa.array(times, pa.list_(pa.int32())),
                         pa.array(sketches, pa.list_(pa.binary()))],
                        ["doc_id", "n_shingles", "fingerprint", "times", "sketches"])
                    rows, sizes, prints, times, sketches = [], [], [], [], []
        release_memory()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, fingerprint binary, times array<int>, sketches array<binary>")


def neighbourhoods(classes: DataFrame, percent: int) -> DataFrame:
    """(id, component) of classes whose sketches look alike, somewhat below the threshold too."""
    sketches = stored(classes.select("id", F.explode(F.arrays_zip("times", "sketches")).alias("s"))
                      .select("id", "s.times", F.col("s.sketches").alias("sketch")), "sketches")
    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(
        "times", i, F.substring("sketch", i * 2 * ROWS + 1, F.lit(2 * ROWS)))))
    bands = sketches.select("id", "times", band.alias("band"))
    first = F.min(F.struct(F.xxhash64("id").alias("order"), "id")).alias("first")
    heads = bands.groupBy("band").agg(first, F.count("*").alias("n")).where("n > 1").select(
        "band", F.col("first.id").alias("head"))
    pairs = bands.join(heads, "band").where("id != head").select("head", "id", "times").distinct()
    other = sketches.select(F.col("id").alias("head"), "times", F.col("sketch").alias("other"))

    def alike(batches):
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint16)
                    .reshape(-1, REGISTERS) for c in ("sketch", "other"))
            same = ((a == b).mean(axis=1) - COLLISION) / (1 - COLLISION)
            yield pa.RecordBatch.from_arrays(
                [batch.column("head"), batch.column("id")], ["a", "b"]).filter(
                    pa.array(same >= 0.625 * percent / 100))

    near = stored(connected_components(
        pairs.join(sketches, ["id", "times"]).join(other, ["head", "times"])
        .select("head", "id", "sketch", "other").mapInArrow(alike, "a long, b long")), "near")
    more = stored(meetings(bands, sketches, near, percent), "meetings")
    if more.isEmpty():
        return near
    return connected_components(near.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))


def meetings(bands: DataFrame, sketches: DataFrame, near: DataFrame, percent: int) -> DataFrame:
    """(a, b): neighbourhoods, or single classes, with members that share a band and look similar enough."""
    places = bands.join(near, "id", "left").select(
        "band", "id", "times", F.coalesce("component", "id").alias("component"))
    mixed = places.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where(
        "least < most").select("band")
    places = stored(places.join(mixed, "band"), "places")
    crowds = places.groupBy("band").count().where(F.col("count") > CROWD).select(
        "band", F.ceil(F.col("count") / CROWD).cast("int").alias("parts"))
    block = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    # In a meeting of two blocks, classes of one block need not meet again.
    meeting = F.explode(F.when(F.col("parts").isNull(), F.array(F.struct(F.col("band"), F.lit(-1).alias("side"))))
                        .otherwise(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.struct(
                            F.xxhash64("band", F.least(block, j), F.greatest(block, j)).alias("band"),
                            F.when(block == j, -1).otherwise(block).alias("side")))))
    places = stored(places.join(crowds, "band", "left").select("id", "times", "component", meeting.alias("m"))
                    .select("m.band", "m.side", "id", "times", "component"), "places")
    tasks = places.count() // MEETING_ROWS + 1
    share = percent / 100
    # Four standard deviations below the threshold; one byte of a register is equal by chance once in 256.
    least = share - 4 * (share * (1 - share) / REGISTERS) ** 0.5
    least = REGISTERS * (least + (1 - least) / 256)

    def shorten(batches):
        for batch in batches:
            low = [s[::2] for s in batch.column("sketch").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("times"), pa.array(low, pa.binary())], ["id", "times", "low"])

    def meet(table: pa.Table) -> pa.Table:
        table = table.sort_by([("band", "ascending"), ("component", "ascending")])
        band, side, component = (table.column(c).to_numpy() for c in ("band", "side", "component"))
        low = np.frombuffer(b"".join(table.column("low").to_pylist()), dtype=np.uint8).reshape(-1, REGISTERS)
        found = [np.empty((0, 2), dtype=np.int64)]
        # Each class meets those after its own neighbourhood, up to the end of the band.
        cuts = np.flatnonzero((np.diff(band) != 0) | (np.diff(component) != 0)) + 1
        other = np.append(cuts, len(band))[np.searchsorted(cuts, np.arange(len(band)), "right")]
        end = np.searchsorted(band, band, "right")
        rows, step = np.arange(len(band)), 0
        while len(rows):
            rows = rows[other[rows] + step < end[rows]]
            a = rows[(side[rows] < 0) | (side[rows] != side[other[rows] + step])]
            b = other[a] + step
            like = (low[a] == low[b]).sum(axis=1) >= least
            if like.any():
                found.append(np.unique(np.stack([component[a[like]], component[b[like]]], axis=1), axis=0))
            step += 1
        a, b = np.unique(np.concatenate(found), axis=0).T
        return pa.table({"a": a, "b": b})

    return places.join(sketches.mapInArrow(shorten, "id long, times int, low binary"), ["id", "times"]).select(
        F.pmod(F.xxhash64("band"), F.lit(tasks)).alias("task"), "band", "side", "component", "low").groupBy(
            "task").applyInArrow(meet, "a long, b long").distinct()


def connections(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(id, smallest linked id) of all sets given, as their exact similarities connect them.

    Sets are taken up one by one and compared with all others through an index of
    shingles.  Those already in the largest component need no turn of their
    own: whatever links to them from outside finds them.
    """
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(sets)), sizes)[np.argsort(codes, kind="stable")]
    counts = np.bincount(codes)
    starts = np.cumsum(counts) - counts
    root = np.arange(len(sets))
    waiting = np.ones(len(sets), dtype=bool)
    while waiting.any():
        main = np.bincount(root).argmax()
        turn = np.flatnonzero(waiting & (root != main))
        if not len(turn):
            break
        for x in turn[:64]:
            waiting[x] = False
            own = codes[ends[x] - sizes[x]:ends[x]]
            n = counts[own]
            at = np.repeat(starts[own] - (np.cumsum(n) - n), n) + np.arange(n.sum())
            shared = np.bincount(owner[at], minlength=len(sets))
            linked = 100 * shared >= percent * (sizes + sizes[x] - shared)
            joined = np.unique(root[linked])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
    least = np.full(len(sets), np.iinfo(np.int64).max)
    np.minimum.at(least, root, ids)
    return ids, least[root]


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document.

    Documents link when their sets of ``width``-word shingles, in lower-case
    ASCII letters, share at least ``percent`` per cent of their union;
    component_id is the smallest doc_id reachable by links.  Documents without
    words link with nothing.  Rows that repeat a doc_id count as documents of
    that id; a null doc_id stays alone and is its own, null, component.
    """
    signed = stored(signatures(docs, width, percent), "signatures")
    key = ["n_shingles", "fingerprint"]
    full = signed.where("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy(*key).agg(F.min(F.struct("doc_id", "times", "sketches")).alias("c")).select(
        *key, F.col("c.doc_id").alias("id"), "c.times", "c.sketches")
    near = stored(neighbourhoods(classes, percent).join(
        classes.select("id", "n_shingles"), "id"), "neighbourhoods")
    total = near.groupBy("component").agg(F.sum("n_shingles").alias("shingles"))
    parts = total.select("component", F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int").alias("parts"))
    bins = (total.agg(F.coalesce(F.sum("shingles"), F.lit(0))).first()[0]) // BLOCK_SHINGLES + 1
    block = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    meeting = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: F.when(
        F.col("parts") > 1, F.xxhash64("component", F.least(block, j), F.greatest(block, j)))
        .otherwise(F.pmod(F.xxhash64("component"), F.lit(bins))))
    tasks = near.join(parts, "component").select("id", F.explode(meeting).alias("task"))
    tasks = stored(tasks, "tasks")
    involved = F.broadcast(tasks) if tasks.count() <= BROADCAST_IDS else tasks
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(involved, "id")

    def verify(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table.column("id").to_numpy()
        found = [(ids[row], s) for chunk in table.column("text").chunks
                 for row, s in shingle_sets(chunk, width) if len(s)]
        a, b = connections(np.array([i for i, _ in found]), [s for _, s in found], percent)
        del found
        release_memory()
        return pa.table({"a": a, "b": b})

    linked = connected_components(
        texts.groupBy("task").applyInArrow(verify, "a long, b long")).withColumnRenamed(
            "component", "component_id")
    groups = classes.select(*key, "id").join(linked, "id", "left").select(
        *key, F.coalesce("component_id", "id").alias("component_id"))
    return (full.join(groups, key).select("doc_id", "n_shingles", "component_id")
            .unionByName(signed.where("n_shingles = 0 or doc_id is null").select(
                "doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80 per cent of their two-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), width=2)

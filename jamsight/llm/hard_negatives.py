"""Hard negatives for contrastive training: rows of other labels that score close to a positive.

Every positive of an anchor allows a window of scores.  The upper limits of the
windows split the scores below them into disjoint slots.  Tasks keep the best
rows of every slot, and slots merged from the highest limit downwards answer
all windows of an anchor, however much they overlap.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jamsight.llm.batches import stored

#: Bytes of the anchors that travel with the tasks of one pass, and scores held at once.
ANCHOR_BYTES, SCORES = 16 << 20, 1 << 21
FOUND = "anchor int, slot int, vec_id long, score long"


def whole_rows(column: pa.Array, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers, ``scale`` times each component rounded down; NaN stays.

    Shorter vectors end in zeros.
    """
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), max(sizes, default=0)))
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows[np.arange(rows.shape[1]) < sizes[:, None]] = np.floor(values * scale)
    return rows


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers that fit 64 bits."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0) < 2 ** 52:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


class BestRows:
    """The ``keep`` rows of highest score of every slot, ties to the smaller id."""

    def __init__(self, floors: np.ndarray, keep: int):
        self.keep, self.bars = keep, floors.ravel().copy()
        self.slot, self.score, self.id = (np.empty(0, dtype=np.int64) for _ in range(3))

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slot, score, ids = (np.concatenate(p) for p in ((self.slot, slot), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        best = rank < self.keep
        self.slot, self.score, self.id = slot[best], score[best], ids[best]
        full = rank == self.keep - 1
        self.bars[slot[full]] = score[full]


def best_per_slot(rows: DataFrame, anchors: pa.Table, floors: np.ndarray, limits: np.ndarray, keep: int,
                  same_label: bool, scale: int) -> DataFrame:
    """FOUND: the best rows of each anchor and slot among those with its label, or with others.

    Slot j of an anchor takes scores from floors[:, j] to limits[:, j].  Each
    task keeps its best rows, so what is shuffled does not grow with them.
    """
    own = whole_rows(anchors.column("embedding"), scale)
    names, labels = anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()

    def run(batches):
        best = BestRows(floors, keep)
        size = 64
        for batch in batches:
            start = 0
            while start < batch.num_rows:
                part = batch.slice(start, size)
                start += size
                size = min(2 * size, max(64, SCORES // len(own)))
                ids, label = part.column(0).to_numpy(), part.column(1).to_numpy()
                scores = products(own, whole_rows(part.column(2), scale))
                usable = ((labels[:, None] == label) == same_label) & (names[:, None] != ids)
                for j in range(floors.shape[1]):
                    bars = best.bars.reshape(floors.shape)[:, j, None]
                    at, row = np.nonzero(usable & (scores >= bars) & (scores <= limits[:, j, None]))
                    if len(at):
                        best.add(at * floors.shape[1] + j, scores[at, row], ids[row])
        yield pa.RecordBatch.from_arrays(
            [pa.array((best.slot // floors.shape[1]).astype(np.int32)),
             pa.array((best.slot % floors.shape[1]).astype(np.int32)), pa.array(best.id), pa.array(best.score)],
            ["anchor", "slot", "vec_id", "score"])

    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return rows.mapInArrow(run, FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def negatives_of_block(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, low: int, high: int,
                       scale: int) -> DataFrame:
    """The hard negatives of some anchors; only their positives pass through the session."""
    least, most = np.iinfo(np.int64).min, np.iinfo(np.int64).max
    everything = np.full((anchors.num_rows, 1), least), np.full((anchors.num_rows, 1), most)
    chosen = best_per_slot(rows, anchors, *everything, positives, True, scale).select(
        "anchor", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).toArrow()
    chosen = chosen.sort_by([("anchor", "ascending"), ("rank", "ascending")])
    anchor, score = chosen.column("anchor").to_numpy(), chosen.column("positive_score").to_numpy()
    # Positives come by falling score, and so do the limits of their windows and the slots between these.
    slot = chosen.column("rank").to_numpy() - 1
    limits = np.full((anchors.num_rows, positives), least)
    # Percentages, without products that leave 64 bits.
    whole, rest = np.divmod(score, 100)
    limits[anchor, slot] = whole * high + rest * high // 100
    wanted = whole * low - (-rest * low // 100)
    floors = np.column_stack([limits[:, 1:] + 1, np.full(len(limits), least)])
    # Nothing below an anchor's lowest window is ever asked for.
    lowest = np.full(len(limits), most)
    np.minimum.at(lowest, anchor, wanted)
    floors = np.maximum(floors, lowest[:, None])
    found = best_per_slot(rows, anchors, floors, limits, negatives, False, scale)

    asked = rows.sparkSession.createDataFrame(pa.table({
        "anchor": anchor, "from": slot, "anchor_id": anchors.column("vec_id").take(pa.array(anchor)),
        "positive_id": chosen.column("positive_id"), "positive_score": score, "wanted": wanted}))
    order = Window.partitionBy("anchor", "from").orderBy(F.desc("score"), "vec_id")
    return (found.drop("rank").join(F.broadcast(asked), "anchor")
            .where((F.col("slot") >= F.col("from")) & (F.col("score") >= F.col("wanted")))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of every anchor.

    ``vectors`` has vec_id, embedding and label; ``is_anchor`` picks the anchors.
    A score is the inner product of two vectors whose components are multiplied
    by ``scale`` and rounded down; it must fit 64 bits.  Higher scores come
    first, ties by smaller vec_id.  An anchor's positives are its first rows of
    the same label.  The negatives of a positive are the first rows of other
    labels that score between ``low`` and ``high`` percent of it.

    Rows with a null id, label or vector, or with a component that is null or
    not finite, take no part.  Shorter vectors count as ending in zeros.  Rows
    that share an id are rows of their own, but never go with an anchor of that
    id; an anchor that occurs twice has its negatives once.
    Anchors meet all rows in blocks of bounded size.
    """
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                          "embedding", is_anchor.alias("asks")).where(
        "vec_id is not null and label is not null").where(finite)
    asking = stored(rows.where("asks").dropDuplicates(["vec_id"]).withColumn(
        "length", F.size("embedding")), "anchors")
    count, length = asking.agg(F.count("*"), F.max("length")).first()
    blocks = 8 * count * (length or 0) // ANCHOR_BYTES + 1
    rows, found = rows.select("vec_id", "label", "embedding"), None
    for k in range(blocks):
        anchors = asking.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).select(*rows.columns).toArrow()
        if anchors.num_rows:
            part = stored(negatives_of_block(rows, anchors, positives, negatives, low, high, scale), "negatives")
            found = part if found is None else found.unionByName(part)
    return found if found is not None else rows.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")

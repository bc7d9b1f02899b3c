"""Near-duplicate vectors through flat neighbour graphs.

Vectors go to the regions of their nearest pivots, and each region builds one
graph: overlapping clusters are linked by robust pruning and their adjacency
lists united.  Pivots keep so far apart that a group of near copies has one
region, however large it is.  Every vector then searches the graph of its nearest pivot's region
from the cluster medoids, first greedily towards itself and then through all
that lies within range.  Cosines of what it finds are verified in double
precision.  ``link_recall`` audits the result against brute force.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jamsight.llm.batches import stored
from jamsight.llm.components import connected_components
from jamsight.sources.tables import read_table

#: Vectors per pivot, most pivots, and regions that each vector is placed in.
REGION, MOST_PIVOTS, OVERLAP = 1000, 4096, 3
#: Vectors of one graph; larger regions have several, and every search visits all of them.
GRAPH = 6000
#: Vectors that search a graph in one task.
ASKING = 12_000
CLUSTER, CANDIDATES, DEGREE, ALPHA = 400, 48, 24, 1.2
BEAM, QUERIES = 16, 256
#: How far below the threshold the search still follows links.
SLACK = 0.1
#: Share of a graph from which on all cosines at once cost less than following its links.
CROWDED = 0.02
#: Bound on the error of single-precision cosines.
ROUNDING = 1e-4


def unit(column: pa.Array) -> np.ndarray:
    """Rows of a list column as double-precision unit vectors."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def pruned_neighbours(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Directed edges of a cluster: nearest neighbours that no chosen one makes superfluous."""
    apart = np.sqrt(np.maximum(2 - 2 * (x @ x.T), 0))
    np.fill_diagonal(apart, np.inf)
    near = np.argsort(apart, axis=1)[:, :min(CANDIDATES, len(x) - 1)]
    own = np.take_along_axis(apart, near, axis=1)
    alive = np.ones(near.shape, dtype=bool)
    rows, sources, targets = np.arange(len(x)), [], []
    for _ in range(min(DEGREE, near.shape[1])):
        left = alive.any(axis=1)
        pick = near[rows, alive.argmax(axis=1)]
        sources.append(rows[left])
        targets.append(pick[left])
        alive &= (near != pick[:, None]) & (ALPHA * apart[pick[:, None], near] > own)
    return np.concatenate(sources or [rows[:0]]), np.concatenate(targets or [rows[:0]])


class FlatGraph:
    """United adjacency lists of overlapping clusters, and their medoids."""

    def __init__(self, x: np.ndarray):
        self.x = x.astype(np.float32)
        n = len(x)
        seeds = self.x[np.linspace(0, n - 1, -(-n // CLUSTER)).astype(int)]
        near = np.argsort(-(self.x @ seeds.T), axis=1)[:, :2]
        edges, medoids = [], []
        for c in range(len(seeds)):
            # Clusters around one dense spot can be large; they are linked in overlapping runs.
            members = np.flatnonzero((near == c).any(axis=1))
            for start in range(0, max(len(members) - CLUSTER, 1), 2 * CLUSTER):
                part = members[start:start + 3 * CLUSTER]
                if len(part):
                    medoids.append(part[(self.x[part] @ self.x[part].mean(axis=0)).argmax()])
                    a, b = pruned_neighbours(self.x[part])
                    edges.append(part[a] * n + part[b])
                    edges.append(part[b] * n + part[a])
        joined = np.unique(np.concatenate(edges))
        self.targets = joined % n
        self.starts = np.searchsorted(joined, np.arange(n + 1) * n)
        self.medoids = np.unique(medoids)

    def search(self, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, vector, cosine) of pairs met on the way with a cosine of about ``least`` or more."""
        n, queries = len(self.x), queries.astype(np.float32)
        cosines = np.full((len(queries), n), -2, dtype=np.float32)
        flat = cosines.ravel()
        cosines[:, self.medoids] = queries @ self.x[self.medoids].T
        expanded = np.zeros(flat.shape, dtype=bool)
        while True:
            beam = np.partition(cosines, n - min(BEAM, n), axis=1)[:, n - min(BEAM, n)]
            bar = np.maximum(np.minimum(beam, least - SLACK), -1.5)
            now = np.flatnonzero((cosines >= bar[:, None]).ravel() & ~expanded)
            crowded = len(now) > max(CROWDED * n, BEAM) * len(queries)
            if crowded:
                flat = (queries @ self.x.T).ravel()
            if crowded or not len(now):
                pairs = np.flatnonzero(flat >= least - ROUNDING)
                return pairs // n, pairs % n, flat[pairs]
            expanded[now] = True
            fresh = np.zeros(flat.shape, dtype=bool)
            for part in np.array_split(now, len(now) // 50_000 + 1):
                node = part % n
                size = self.starts[node + 1] - self.starts[node]
                at = np.repeat(self.starts[node] - (np.cumsum(size) - size), size) + np.arange(size.sum())
                fresh[np.repeat(part - node, size) + self.targets[at]] = True
            fresh = np.flatnonzero(fresh & (flat == -2))
            for part in np.array_split(fresh, len(fresh) // 50_000 + 1):
                flat[part] = np.einsum("ij,ij->i", queries[part // n], self.x[part % n])


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` after joining the sets of each pair; a root is the smallest member."""
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root != root[root]).any():
            root = root[root]
    return root


def far_apart(x: np.ndarray, least: float) -> np.ndarray:
    """Rows, taken in order, that keep twice the angle of a link from each other.

    Whatever links to one of them is nearer to it than to any other.
    """
    chosen, left = [], np.arange(len(x))
    while len(left):
        chosen.append(left[0])
        left = left[1:][x[left[1:]] @ x[left[0]] < 2 * least ** 2 - 1]
    return x[chosen]


def near_vector_groups(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    Vectors link when their cosine is at least ``least``; component_id is the
    smallest vec_id reachable.  Vectors that are null, zero, empty or hold
    null or non-finite components link with nothing.  Vectors must have one
    length.  Equal vectors are searched once.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                             F.col("embedding").cast("array<double>").alias("embedding"))
    usable = F.coalesce(F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
                        & F.exists("embedding", lambda v: v != 0), F.lit(False)) & F.col("vec_id").isNotNull()
    distinct = stored(vectors.where(usable).groupBy("embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    pivots = min(MOST_PIVOTS, distinct.count() // REGION + 1)
    chosen = distinct.orderBy(F.xxhash64("id")).limit(pivots).toArrow()
    centres = far_apart(unit(chosen.column("embedding")), least) if len(chosen) else None

    def place(batches):
        for batch in batches:
            order = np.argsort(-(unit(batch.column("embedding")) @ centres.T), axis=1)[:, :OVERLAP]
            row = np.repeat(np.arange(batch.num_rows), order.shape[1])
            home = np.tile(np.arange(order.shape[1]) == 0, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(order.ravel().astype(np.int32)), pa.array(home),
                 *(batch.column(c).take(pa.array(row)) for c in ("id", "copies", "embedding"))],
                ["region", "home", "id", "copies", "embedding"])

    placed = stored(distinct.mapInArrow(
        place, "region int, home boolean, id long, copies long, embedding array<double>"), "regions")
    sizes = placed.groupBy("region").agg(
        F.ceil(F.count("*") / GRAPH).cast("int").alias("graphs"),
        F.ceil(F.count_if("home") / ASKING).cast("int").alias("blocks")).where("blocks > 0")

    def part(count):
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    def every(count):
        return F.sequence(F.lit(0), F.col(count) - 1)

    # A vector is a member of its own graph for every block, and with its own block asks every graph.
    tasks = placed.join(F.broadcast(sizes), "region").withColumns(
        {"own": part("graphs"), "turn": F.when(F.col("home"), part("blocks"))}).withColumn(
        "task", F.explode(F.array_distinct(F.concat(
            F.transform(every("blocks"), lambda b: F.struct(F.col("own").alias("graph"), b.alias("block"))),
            F.when(F.col("home"), F.transform(every("graphs"), lambda g: F.struct(
                g.alias("graph"), F.col("turn").alias("block")))).otherwise(F.array()))))).select(
        "region", "task.graph", "task.block", "id", "copies", "embedding",
        (F.col("task.graph") == F.col("own")).alias("member"),
        F.coalesce(F.col("task.block") == F.col("turn"), F.lit(False)).alias("asks"))

    def links(table: pa.Table) -> pa.Table:
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        x = unit(table.column("embedding"))
        base = np.flatnonzero(table.column("member").to_numpy())
        asking = np.flatnonzero(table.column("asks").to_numpy())
        counts, root = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        if len(base):
            graph = FlatGraph(x[base])
            for part in np.array_split(asking, len(asking) // QUERIES + 1):
                a, b, cosine = graph.search(x[part], least)
                a, b = part[a], base[b]
                real = cosine >= least + ROUNDING
                unsure = np.flatnonzero(~real)
                for some in np.array_split(unsure, len(unsure) // 100_000 + 1):
                    real[some] = np.einsum("ij,ij->i", x[a[some]], x[b[some]]) >= least
                a, b = a[real & (a != b)], b[real & (a != b)]
                np.add.at(counts, a, copies[b])
                root = unite(root, a, b)
        smallest = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(smallest, root, ids)
        return pa.table({"a": ids, "b": smallest[root], "n": counts})

    found = stored(tasks.groupBy("region", "graph", "block").applyInArrow(links, "a long, b long, n long"), "links")
    classes = (distinct.join(found.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n")), "id")
               .join(connected_components(found), "id", "left")
               .select("embedding", (F.col("n") + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    linked = vectors.where(usable).join(classes, "embedding").select("vec_id", "n_links", "component_id")
    alone = vectors.where(~usable).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def link_recall(vectors: DataFrame, found: DataFrame, every: int = 100, least: float = 0.95,
                block: int = 1000) -> float:
    """Share of the links of every ``every``-th vector that the result counts, by brute force.

    The chosen vectors meet all others in blocks of bounded size.
    """
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    chosen = vectors.where(F.col("vec_id") % every == 0)
    blocks = chosen.count() // block + 1
    true = 0
    for k in range(blocks):
        asked = unit(chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == k).toArrow().column("embedding"))

        def count(batches, asked=asked):
            for batch in batches:
                n = int((unit(batch.column("embedding")) @ asked.T >= least).sum())
                yield pa.RecordBatch.from_arrays([pa.array([n])], ["n"])

        true += vectors.mapInArrow(count, "n long").agg(F.sum("n")).first()[0] - len(asked)
    got = found.where(F.col("vec_id") % every == 0).agg(F.sum("n_links")).first()[0]
    return got / true if true else 1.0


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return near_vector_groups(read_table(spark, folder, "embeddings"))

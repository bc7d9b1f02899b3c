"""1-D k-means fitted separately for many groups (for example one model per state).

Each group starts from the best split of a histogram that is finer where values crowd.  All groups
advance together: each step joins the points to the current centroids of their
group, assigns, and aggregates by (group, run, cluster).  The centroid table has
groups x runs rows; Spark broadcasts it only when its measured size
is under the broadcast threshold.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamsight.session import work_dir

BINS = 1500
#: Squared distances inside bins, as a share of a split's cost: (1 + 2 * sqrt(INSIDE)) ** 2 < 1.01.
INSIDE = 6e-6


def _nearest(z, cents_col, k):
    cands = [F.struct(F.abs(z - F.element_at(cents_col, i + 1)).alias("d"), F.lit(i).alias("i"))
             for i in range(k)]
    return F.array_min(F.array(*cands)).getField("i")


def best_split(values: np.ndarray, counts: np.ndarray, k: int) -> tuple[np.ndarray, float]:
    """Means of the k runs of sorted values with the least squared distance to their means, and that distance.

    The best start of the last run never moves back as more values are added,
    so each half of the values needs to look at its own part of the starts only.
    """
    # Far outliers would drown the distances between close values in double precision.
    values = (values - (middle := np.average(values, weights=counts))).astype(np.longdouble)
    n, s, q = (np.concatenate(([0], np.cumsum(c))) for c in (counts, counts * values, counts * values ** 2))

    def cost(start, end):
        return np.maximum(q[end] - q[start] - (s[end] - s[start]) ** 2 / (n[end] - n[start]), 0)

    size = len(values)
    least = np.concatenate(([np.inf], cost(0, np.arange(1, size + 1))))
    cuts = []
    for _ in range(k - 1):
        best, cut = np.full(size + 1, np.inf), np.zeros(size + 1, dtype=int)
        spans = [(1, size, 0, size)]
        while spans:
            low, high, first, last = spans.pop()
            if low > high:
                continue
            end = (low + high) // 2
            starts = np.arange(first, min(last, end - 1) + 1)
            total = least[starts] + cost(starts, end)
            at = int(total.argmin())
            best[end], cut[end] = total[at], starts[at]
            spans += [(low, end - 1, first, starts[at]), (end + 1, high, starts[at], last)]
        least = best
        cuts.append(cut)
    edges = [size]
    for cut in reversed(cuts):
        edges.append(int(cut[edges[-1]]))
    edges = np.array([0, *reversed(edges)])
    means = (s[edges[1:]] - s[edges[:-1]]) / (n[edges[1:]] - n[edges[:-1]])
    return (middle + means).astype(float), float(least[size])


def crowded_bins(rows: pd.DataFrame, cost: float) -> list[dict]:
    """Bins to divide, and into how many, so that the distances inside bins hardly count against ``cost``."""
    inside = np.where(rows["least"] < rows["most"], rows["inside"], 0.0)
    room = INSIDE * cost
    if inside.sum() <= room:
        return []
    share = room / len(rows)
    divide = inside > share
    parts = np.sqrt(inside[divide] / share) if share else np.full(divide.sum(), np.inf)
    parts = np.clip(np.ceil(parts), 2, max(2, BINS // divide.sum()))
    return [{"bin": int(b), "parts": int(p)} for b, p in zip(rows["bin"][divide], parts)]


def grouped_seeds(points: DataFrame, group: str, k: int = 3) -> DataFrame:
    """Per group, the centres of the best k-way split of its z values, to within one per cent of the cost.

    Values are counted in up to ``BINS`` bins between their extremes.  Where
    values crowd in few bins, for example beside far outliers, these bins are
    divided again, until the squared distances inside all bins are at most
    ``INSIDE`` of the cost of the split.  Replacing values by the means of their
    bins then changes the root of any split's cost by a factor of at most
    1 +- sqrt(INSIDE), which keeps the result within one per cent of the best.  Only
    values of crowded bins are read again, and the tables of bins stay small.
    Groups with fewer than k distinct values get no seeds.
    """
    work_dir(points.sparkSession)
    kind = dict(points.dtypes)[group]
    fields = f"`{group}` {kind}, run int, cents array<double>, crowded array<struct<bin:long,parts:int>>"

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("z").reset_index(drop=True)
        cents, cost = (best_split(rows["z"].to_numpy(), rows["n"].to_numpy(), k) if len(rows) >= k else (None, 0.0))
        return pd.DataFrame({group: rows[group].iloc[:1], "run": [0], "cents": [cents],
                             "crowded": [crowded_bins(rows, cost)]})

    rows = points.select(group, "z", F.lit(0).cast("long").alias("bin"), F.lit(BINS).alias("parts"))
    kept, first = None, 0
    while True:
        ends = rows.groupBy(group, "bin").agg(F.min("z").alias("lo"), F.max("z").alias("hi"))
        width = F.greatest(F.col("hi") - F.col("lo"), F.lit(1e-300))
        place = F.least(F.floor((F.col("z") - F.col("lo")) / width * F.col("parts")), F.col("parts") - 1)
        # Bins of each pass have numbers of their own.
        rows = rows.join(ends, [group, "bin"]).select(
            group, "z", (F.lit(first) + F.pmod(F.xxhash64("bin", place), F.lit(1 << 52))).alias("bin"))
        first += 1 << 52
        bins = rows.groupBy(group, "bin").agg(
            F.avg("z").alias("z"), F.count(F.lit(1)).cast("double").alias("n"), F.min("z").alias("least"),
            F.max("z").alias("most"), (F.var_pop("z") * F.count(F.lit(1))).alias("inside")).checkpoint()
        bins = bins if kept is None else kept.unionByName(bins)
        seeds = bins.groupBy(group).applyInPandas(split, fields).checkpoint()
        crowded = seeds.select(group, F.inline("crowded"))
        if crowded.isEmpty():
            return seeds.where("cents is not null").drop("crowded")
        kept = bins.join(crowded, [group, "bin"], "left_anti")
        rows = rows.join(crowded, [group, "bin"])


def grouped_lloyd(points: DataFrame, seeds: DataFrame, group: str, k: int = 3,
                  max_steps: int | None = None) -> DataFrame:
    """Run Lloyd per (group, run) to convergence; returns the best run per group.

    Output: group, cluster, centroid, streets, cost.
    """
    work_dir(points.sparkSession)
    state = seeds.select(group, "run", "cents", F.lit(None).cast("array<double>").alias("prev"),
                         F.lit(False).alias("done"), F.lit(0).alias("steps"))
    state = state.checkpoint(eager=True)
    taken = 0
    while taken != max_steps and state.filter(~F.col("done")).limit(1).count():
        taken += 1
        live = state.filter(~F.col("done"))
        joined = points.join(live.select(group, "run", "cents", "prev"), group)
        a = _nearest(F.col("z"), F.col("cents"), k)
        moved = F.when(F.col("prev").isNotNull() & (a != _nearest(F.col("z"), F.col("prev"), k)), 1)
        agg = (joined.withColumn("_a", a)
               .groupBy(group, "run")
               .agg(*[F.sum(F.when(F.col("_a") == c, F.col("z"))).alias(f"s{c}") for c in range(k)],
                    *[F.count(F.when(F.col("_a") == c, 1)).alias(f"n{c}") for c in range(k)],
                    F.count(moved).alias("_moved")))
        nxt = live.join(agg, [group, "run"], "left")
        new_cents = F.array(*[F.when(F.col(f"n{c}") > 0, F.col(f"s{c}") / F.col(f"n{c}"))
                              .otherwise(F.element_at("cents", c + 1)) for c in range(k)])
        converged = F.col("prev").isNotNull() & (F.col("_moved") == 0)
        nxt = nxt.select(group, "run",
                         F.when(converged, F.col("cents")).otherwise(new_cents).alias("cents"),
                         F.when(converged, F.col("prev")).otherwise(F.col("cents")).alias("prev"),
                         converged.alias("done"), (F.col("steps") + 1).alias("steps"))
        state = state.filter(F.col("done")).unionByName(nxt).checkpoint(eager=True)
    joined = points.join(state.select(group, "run", "cents"), group)
    a = _nearest(F.col("z"), F.col("cents"), k)
    per = (joined.withColumn("cluster", a)
           .withColumn("centroid", F.element_at("cents", F.col("cluster") + 1))
           .groupBy(group, "run", "cluster")
           .agg(F.first("centroid").alias("centroid"), F.count(F.lit(1)).alias("streets"),
                F.sum(F.pow(F.col("z") - F.col("centroid"), 2)).alias("cost")))
    total = F.sum("cost").over(Window.partitionBy(group, "run"))
    ranked = per.withColumn("_total", total)
    best = (ranked.groupBy(group, "run").agg(F.first("_total").alias("_total"))
            .withColumn("_r", F.row_number().over(Window.partitionBy(group)
                                                   .orderBy("_total", "run")))
            .filter(F.col("_r") == 1).select(group, "run"))
    return ranked.join(best, [group, "run"]).select(group, "cluster", "centroid", "streets", "cost")

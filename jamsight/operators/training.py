"""Training the congestion model: street profiles, scaling and 1-D k-means.

Points are one standardized load per street.  Every k-means step is one
distributed aggregate over the points; only k centroids (per run) travel to
the driver between steps.  Several runs are advanced together in the same
aggregate, so ten restarts cost no more passes than one.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jamsight.operators.grouped_kmeans import grouped_seeds
from jamsight.operators.order_stats import quantile_position, values_at_positions
from jamsight.operators.scoring import LEVELS, ModelError

DEFAULT_K = 3
# Steps of the fixed-seed run; restarts go on until they converge.
MAX_STEPS = 50
# Seeding quantiles of the fixed-seed Lloyd run.
LLOYD_SEED_QUANTILES = (1 / 6, 1 / 2, 5 / 6)
# Seeding quantiles of the restarts; the first is the fixed-seed run itself.
RESTART_SEED_QUANTILES = (
    (1 / 6, 1 / 2, 5 / 6), (0.1, 0.5, 0.9), (0.25, 0.5, 0.75), (0.05, 0.5, 0.95),
    (0.2, 0.6, 0.9), (0.1, 0.4, 0.8), (0.3, 0.7, 0.95), (0.02, 0.3, 0.7),
    (0.5, 0.8, 0.98), (0.01, 0.5, 0.99),
)


def street_profile(rows: DataFrame) -> DataFrame:
    """Mean severity, report count and training load per exact street."""
    return (rows.groupBy("street")
            .agg(F.avg("severity").alias("avg_severity"),
                 F.count(F.lit(1)).alias("report_count"))
            .withColumn("load", F.pow("avg_severity", 2) * F.log1p("report_count")))


def fit_scaler(profile: DataFrame, load_col: str = "load") -> tuple:
    """(streets, mean, population deviation or 1 when it is 0), one vote per street."""
    r = profile.agg(F.count(F.lit(1)).alias("n"), F.avg(load_col).alias("mean"),
                    F.stddev_pop(load_col).alias("sd")).first()
    scale = r["sd"] if r["sd"] not in (None, 0.0) else 1.0
    return r["n"], r["mean"], scale


def standardized(profile: DataFrame, mean: float, scale: float) -> DataFrame:
    return profile.withColumn("z", (F.col("load") - F.lit(mean)) / F.lit(scale))


def _nearest_of(z, cents):
    """Nearest index among the entries of an array column; ties to the lower index."""
    k = None
    best = None
    for i in range(3):
        d = F.abs(z - F.element_at(cents, i + 1))
        if best is None:
            best, k = d, F.lit(0)
        else:
            closer = d < best
            k = F.when(closer, F.lit(i)).otherwise(k)
            best = F.when(closer, d).otherwise(best)
    return k


def _centroid_map(cents: dict):
    """run -> centroid array as one map literal.

    Looked up by the run column, the map stays a single constant object in
    the generated code, so successive steps reuse the compiled code instead
    of compiling new literals each time.
    """
    pairs = []
    for run, cs in cents.items():
        pairs += [F.lit(run), F.array(*[F.lit(float(c)) for c in cs])]
    return F.create_map(*pairs)


@dataclass
class KMeansResult:
    centroids: list
    counts: list
    costs: list
    steps: int

    @property
    def cost(self) -> float:
        return float(sum(self.costs))


def lloyd_runs(points: DataFrame, starts, max_steps: int | None = None, col: str = "z") -> list:
    """Advance several Lloyd runs in lock step, one aggregate per step.

    A step assigns each point to its nearest centroid and moves every
    centroid that has points to their mean; empty clusters keep theirs.  A
    run stops after the first step whose assignment equals the previous one,
    or after ``max_steps`` steps if that is given.  Each point is paired with every live run
    (a fixed fan-out of at most ten) and the runs' centroids come from map
    literals, so one small aggregate by (run, cluster) serves every step.
    """
    k = len(starts[0])
    if k != 3:
        raise ValueError("the lock-step Lloyd runs fit three clusters")
    cents = {r: list(map(float, s)) for r, s in enumerate(starts)}
    prev = {r: None for r in cents}
    steps = {r: 0 for r in cents}
    live = set(cents)
    z = F.col(col)
    while live and (max_steps is None or max(steps.values()) < max_steps):
        runs = sorted(live)
        cur_map = _centroid_map({r: cents[r] for r in runs})
        prev_map = _centroid_map({r: prev[r] if prev[r] is not None else cents[r] for r in runs})
        spread = points.select(z.alias("_z"), F.explode(F.array(*[F.lit(r) for r in runs]))
                               .alias("_run"))
        a = _nearest_of(F.col("_z"), F.element_at(cur_map, F.col("_run")))
        p = _nearest_of(F.col("_z"), F.element_at(prev_map, F.col("_run")))
        res = (spread.select("_z", "_run", a.alias("_a"), p.alias("_p"))
               .groupBy("_run", "_a")
               .agg(F.sum("_z").alias("s"), F.count(F.lit(1)).alias("n"),
                    F.count(F.when(F.col("_a") != F.col("_p"), 1)).alias("x"))
               .collect())
        by_run = {}
        for row in res:
            by_run.setdefault(row["_run"], {})[row["_a"]] = row
        for r in runs:
            steps[r] += 1
            moved = sum(row["x"] for row in by_run.get(r, {}).values())
            if prev[r] is not None and moved == 0:
                live.discard(r)
                continue
            new = []
            for c, old in enumerate(cents[r]):
                row = by_run.get(r, {}).get(c)
                new.append(row["s"] / row["n"] if row is not None and row["n"] else old)
            prev[r] = cents[r]
            cents[r] = new
    return _finish(points, [cents[r] for r in sorted(cents)], [steps[r] for r in sorted(cents)],
                   col)


def _finish(points: DataFrame, cents, steps, col) -> list:
    """Counts and costs of every run's final clusters, in one pass."""
    z = F.col(col)
    cmap = _centroid_map(dict(enumerate(cents)))
    spread = points.select(z.alias("_z"), F.explode(F.array(*[F.lit(r) for r in range(len(cents))]))
                           .alias("_run"))
    own = F.element_at(cmap, F.col("_run"))
    a = _nearest_of(F.col("_z"), own)
    res = (spread.withColumn("_a", a)
           .withColumn("_c", F.element_at(own, F.col("_a") + 1))
           .groupBy("_run", "_a")
           .agg(F.count(F.lit(1)).alias("n"), F.sum(F.pow(F.col("_z") - F.col("_c"), 2)).alias("e"))
           .collect())
    got = {(row["_run"], row["_a"]): row for row in res}
    out = []
    for r, cs in enumerate(cents):
        counts = [got[(r, c)]["n"] if (r, c) in got else 0 for c in range(len(cs))]
        costs = [got[(r, c)]["e"] if (r, c) in got else 0.0 for c in range(len(cs))]
        out.append(KMeansResult(list(cs), counts, costs, steps[r]))
    return out


def seed_values(points: DataFrame, quantile_sets, n: int, col: str = "z") -> list:
    """Seeds at sorted positions ceil(q * n) for each set of quantiles."""
    wanted = {quantile_position(q, n) for qs in quantile_sets for q in qs}
    at = values_at_positions(points, col, wanted, n)
    return [[at[quantile_position(q, n)] for q in qs] for qs in quantile_sets]


def require_distinct(points: DataFrame, k: int, col: str = "z") -> None:
    distinct = points.select(col).distinct().limit(k).count()
    if distinct < k:
        raise ModelError(f"need at least {k} distinct loads to fit {k} clusters, found {distinct}")


def lloyd_fixed_seeds(points: DataFrame, col: str = "z", max_steps: int = MAX_STEPS) -> KMeansResult:
    """Lloyd's iteration from seeds at sorted positions ceil(n/6), ceil(n/2), ceil(5n/6)."""
    n = points.count()
    if n == 0:
        raise ModelError("no points to cluster")
    starts = seed_values(points, [LLOYD_SEED_QUANTILES], n, col)
    return lloyd_runs(points, starts, max_steps, col)[0]


def kmeans_restarts(points: DataFrame, col: str = "z", k: int = DEFAULT_K,
                    quantile_sets=RESTART_SEED_QUANTILES, max_steps: int | None = None) -> KMeansResult:
    """Best of several Lloyd runs from different starts (lowest total cost).

    Starts whose seeds coincide (ties in the data) are skipped; the runs are
    advanced together, one aggregate per step.
    """
    require_distinct(points, k, col)
    n = points.count()
    starts = [s for s in seed_values(points, quantile_sets, n, col) if len(set(s)) == k]
    if not starts:
        starts = [_spread_seeds(points, k, col)]
    results = lloyd_runs(points, starts, max_steps, col)
    return min(results, key=lambda r: r.cost)


def kmeans_from_split(points: DataFrame, col: str = "z", k: int = DEFAULT_K) -> KMeansResult:
    """One Lloyd run from the best k-way split of a histogram of the points.

    It starts near the optimum, so it takes few steps and no restarts.
    """
    require_distinct(points, k, col)
    seeds = grouped_seeds(points.select(F.lit(0).alias("all"), F.col(col).alias("z")), "all", k)
    return lloyd_runs(points, [seeds.first()["cents"]], None, col)[0]


def _spread_seeds(points: DataFrame, k: int, col: str) -> list:
    """k distinct seeds: the smallest, largest and middle distinct values."""
    d = points.select(col).distinct()
    lo, hi = d.agg(F.min(col), F.max(col)).first()
    mid = d.filter((F.col(col) > lo) & (F.col(col) < hi)).agg(F.min(col)).first()[0]
    return [lo, mid, hi][:k]


def label_order(centroids) -> list:
    """LOW, MEDIUM, HIGH by ascending centroid (ties by cluster id); None past three."""
    order = sorted(range(len(centroids)), key=lambda i: (centroids[i], i))
    labels = [None] * len(centroids)
    for rank, i in enumerate(order):
        labels[i] = LEVELS[rank] if rank < len(LEVELS) else None
    return labels


def kmeans_mllib(points: DataFrame, col: str = "z", k: int = DEFAULT_K, seeds=range(10),
                 max_iter: int = MAX_STEPS) -> KMeansResult:
    """MLlib k-means restarted with several seeds, keeping the lowest training cost.

    An alternative to ``kmeans_restarts``: MLlib samples its own starts
    (k-means||), so results depend on the seed and may differ slightly.
    Raises when a fit returns fewer than k centres.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    require_distinct(points, k, col)
    vec = VectorAssembler(inputCols=[col], outputCol="_features").transform(points.select(col))
    best = None
    for seed in seeds:
        model = KMeans(k=k, seed=int(seed), maxIter=max_iter, featuresCol="_features").fit(vec)
        centres = [float(c[0]) for c in model.clusterCenters()]
        if len(centres) < k:
            continue
        cost = model.summary.trainingCost
        if best is None or cost < best[0]:
            best = (cost, centres, model.summary.numIter)
    if best is None:
        raise ModelError(f"MLlib returned fewer than {k} centres for every seed")
    return _finish(points, [best[1]], [best[2]], col)[0]

"""Congestion models: loading a stored bundle and scoring loads with it.

A model is a handful of rows, one per cluster: centroid, level label, the
scaler's mean and scale (both null when the model has no scaler) and the load
formula it was fit on.  Loading checks that the rows agree, then turns it into literals in the plan, so scoring is a
projection with no join and no per-row Python.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEVELS = ("LOW", "MEDIUM", "HIGH")
UNKNOWN = "UNKNOWN"


class ModelError(ValueError):
    """A stored model is missing or inconsistent."""


@dataclass(frozen=True)
class Cluster:
    cluster: int
    centroid: float
    level: str | None


@dataclass(frozen=True)
class ModelBundle:
    clusters: tuple
    mean: float | None = None
    scale: float | None = None
    load_formula: str = "sum"
    model_id: int | None = None
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def has_scaler(self) -> bool:
        return self.mean is not None and self.scale is not None


def bundle_from_rows(rows, model_id=None) -> ModelBundle:
    """Build a bundle from model-table rows (dicts or Rows) of one model."""
    rows = [r.asDict() if hasattr(r, "asDict") else dict(r) for r in rows]
    if not rows:
        raise ModelError(f"model {model_id} has no clusters")
    scalers = {(r.get("scaler_mean"), r.get("scaler_scale")) for r in rows}
    formulas = {r.get("load_formula") for r in rows}
    if len(scalers) != 1:
        raise ModelError(f"model {model_id}: rows disagree on the scaler")
    if len(formulas) != 1:
        raise ModelError(f"model {model_id}: rows disagree on the load formula")
    ids = [r["cluster"] for r in rows]
    if len(set(ids)) != len(ids):
        raise ModelError(f"model {model_id}: a cluster id repeats")
    mean, scale = scalers.pop()
    if (mean is None) != (scale is None):
        raise ModelError(f"model {model_id}: scaler has only one of mean and scale")
    clusters = tuple(sorted((Cluster(int(r["cluster"]), float(r["centroid"]), r.get("level"))
                             for r in rows), key=lambda c: c.cluster))
    return ModelBundle(clusters=clusters, mean=mean, scale=scale,
                       load_formula=formulas.pop() or "sum", model_id=model_id)


def load_model(models: DataFrame, model_id: int) -> ModelBundle:
    """Read one model from a model table (read once per job)."""
    rows = (models.filter(F.col("model_id") == F.lit(model_id))
            .dropDuplicates(["model_id", "cluster"])
            .select("cluster", "centroid", "level", "scaler_mean", "scaler_scale",
                    "load_formula")
            .collect())
    return bundle_from_rows(rows, model_id)


def scaled(load: Column, bundle: ModelBundle) -> Column:
    """z-score of a load with the model's scaler; the load itself without one."""
    if not bundle.has_scaler:
        return load.cast("double")
    return (load - F.lit(float(bundle.mean))) / F.lit(float(bundle.scale))


def nearest_cluster(z: Column, bundle: ModelBundle) -> Column:
    """Id of the centroid nearest to ``z``; an exact tie goes to the lower id."""
    candidates = [F.struct(F.abs(z - F.lit(c.centroid)).alias("d"), F.lit(c.cluster).alias("id"))
                  for c in bundle.clusters]
    return F.array_min(F.array(*candidates)).getField("id")


def cluster_level(cluster: Column, bundle: ModelBundle) -> Column:
    """The cluster's stored label, ``UNKNOWN`` when it has none."""
    expr = None
    for c in bundle.clusters:
        label = F.lit(c.level if c.level is not None else UNKNOWN)
        expr = F.when(cluster == c.cluster, label) if expr is None else expr.when(
            cluster == c.cluster, label)
    return expr.otherwise(F.lit(UNKNOWN))


def apply_model(df: DataFrame, bundle: ModelBundle, load_col: str = "load") -> DataFrame:
    """Add ``load_z``, ``cluster`` and ``level`` for the loads in ``load_col``."""
    return (df.withColumn("load_z", scaled(F.col(load_col), bundle))
            .withColumn("cluster", nearest_cluster(F.col("load_z"), bundle))
            .withColumn("level", cluster_level(F.col("cluster"), bundle)))


def model_rows(bundle: ModelBundle) -> list:
    """The bundle as model-table rows (cluster, centroid, level, mean, scale, formula)."""
    return [(c.cluster, c.centroid, c.level, bundle.mean, bundle.scale, bundle.load_formula)
            for c in bundle.clusters]

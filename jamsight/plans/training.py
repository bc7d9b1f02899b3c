"""Training jobs and model queries.

Training rows are the history rows with a street and a severity (repeats
included, as the history holds them).  Loads are one figure per street, so
every statistic here gives each street one vote.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jamsight.functions.sampling import sample_hash
from jamsight.operators import reports as rep
from jamsight.operators import training as tr
from jamsight.operators.grouped_kmeans import grouped_lloyd, grouped_seeds
from jamsight.operators.messages import decode_messages
from jamsight.operators.order_stats import first_by_hash
from jamsight.operators.scoring import (LEVELS, ModelBundle, ModelError, UNKNOWN, Cluster,
                                        apply_model, load_model)
from jamsight.operators.windows import window_street_totals, with_buckets
from jamsight.plans.landing import scan_lines
from jamsight.plans.sampling import SAMPLE_SIZE, SEED
from jamsight.session import fresh_path
from jamsight.sources import tables
from jamsight.sources.landing import read_landing_lines
from jamsight.plans.sqlparts import not_nan as _nn, street_ok as _ok

SCORING_MODEL_ID = 103
MODEL_SCHEMA = ("cluster int, centroid double, level string, mean double, scale double, "
                "load_formula string")


def _training_rows(spark, tables_dir, extra=()) -> DataFrame:
    return rep.training_rows(tables.reports(spark, tables_dir), extra_cols=extra)


def street_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean severity, report count and load = mean^2 * ln(1 + count) per street."""
    return tr.street_profile(_training_rows(spark, tables_dir))


def fit_load_scaler(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Street count, mean load and population deviation of load (1 when 0)."""
    p = tr.street_profile(_training_rows(spark, tables_dir))
    sd = F.stddev_pop("load")
    return p.agg(F.count(F.lit(1)).alias("streets"), F.avg("load").alias("mean"),
                 F.when((sd == 0) | sd.isNull(), F.lit(1.0)).otherwise(sd).alias("scale"))


def model_loads(spark: SparkSession, tables_dir: str, formula: str) -> DataFrame:
    """Per street load under a model's formula: profile load or severity sum."""
    rows = _training_rows(spark, tables_dir)
    if formula == "log_weighted":
        return tr.street_profile(rows).select("street", "load")
    if formula == "sum":
        return rows.groupBy("street").agg(F.sum("severity").alias("load"))
    raise ModelError(f"unknown load formula {formula!r}")


def scale_street_loads(spark: SparkSession, tables_dir: str,
                       model_id: int = SCORING_MODEL_ID) -> DataFrame:
    """Each street's load standardized with a stored model's scaler (if it has one)."""
    bundle = load_model(tables.models(spark, tables_dir), model_id)
    return apply_model(model_loads(spark, tables_dir, bundle.load_formula), bundle).select(
        "street", "load", "load_z")


def classify_street_profiles(spark: SparkSession, tables_dir: str,
                             model_id: int = SCORING_MODEL_ID) -> DataFrame:
    """Each street's long-run level under a stored model."""
    bundle = load_model(tables.models(spark, tables_dir), model_id)
    return apply_model(model_loads(spark, tables_dir, bundle.load_formula), bundle).select(
        "street", "load", "load_z", "cluster", "level")


def _points(spark, tables_dir):
    profile = tr.street_profile(_training_rows(spark, tables_dir))
    _, mean, scale = tr.fit_scaler(profile)
    return tr.standardized(profile, mean, scale).select("street", "z").persist(), mean, scale


def lloyd_kmeans_fixed_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three clusters of standardized street loads by a fully specified Lloyd iteration."""
    points, _, _ = _points(spark, tables_dir)
    tr.require_distinct(points, tr.DEFAULT_K)
    res = tr.lloyd_fixed_seeds(points)
    points.unpersist()
    labels = tr.label_order(res.centroids)
    rows = [(i, float(c), int(res.counts[i]), float(res.costs[i]), int(res.steps), labels[i])
            for i, c in enumerate(res.centroids)]
    return spark.createDataFrame(rows, "cluster int, centroid double, streets bigint, "
                                       "cost double, steps int, level string")


def fit_kmeans(points: DataFrame, method: str = "lloyd") -> tr.KMeansResult:
    """Three clusters of the points: ``split`` (one run from the best split of a
    histogram), ``lloyd`` (repeatable restarts) or ``mllib``."""
    if method == "split":
        return tr.kmeans_from_split(points)
    if method == "lloyd":
        return tr.kmeans_restarts(points)
    if method == "mllib":
        return tr.kmeans_mllib(points)
    raise ValueError("method must be 'split', 'lloyd' or 'mllib'")


def fit_kmeans_restarts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three clusters keeping the best of ten started Lloyd runs."""
    points, _, _ = _points(spark, tables_dir)
    res = fit_kmeans(points)
    points.unpersist()
    labels = tr.label_order(res.centroids)
    rows = [(labels[i], float(c), int(res.counts[i]), float(res.costs[i]))
            for i, c in enumerate(res.centroids)]
    return spark.createDataFrame(rows, "level string, centroid double, streets bigint, cost double")


def fit_levels(loads: DataFrame, load_formula: str, method: str = "split") -> ModelBundle:
    """The three-level model of the values of ``load``, each row with one vote."""
    n, mean, scale = tr.fit_scaler(loads)
    if not n:
        raise ModelError("no loads to train on")
    points = tr.standardized(loads, mean, scale).select("z").persist()
    try:
        res = fit_kmeans(points, method)
    finally:
        points.unpersist()
    labels = tr.label_order(res.centroids)
    clusters = tuple(Cluster(i, float(c), labels[i]) for i, c in enumerate(res.centroids))
    return ModelBundle(clusters=clusters, mean=float(mean), scale=float(scale), load_formula=load_formula,
                       extra={"loads": n})


def train_model(spark: SparkSession, rows: DataFrame, method: str = "split") -> ModelBundle:
    """Fit the three-level model on training rows: log-weighted loads, scaler, k-means.

    The rows are read once; ``extra["rows"]`` of the result is their number.
    """
    profile = tr.street_profile(rows).persist()
    try:
        bundle = fit_levels(profile, "log_weighted", method)
        bundle.extra["rows"] = profile.agg(F.sum("report_count")).first()[0]
    finally:
        profile.unpersist()
    return bundle


def bundle_frame(spark: SparkSession, bundle: ModelBundle) -> DataFrame:
    from jamsight.operators.scoring import model_rows

    return spark.createDataFrame(model_rows(bundle), MODEL_SCHEMA)


def train_congestion_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted three-level model as a model table (one row per cluster)."""
    return bundle_frame(spark, train_model(spark, _training_rows(spark, tables_dir)))


def write_model(spark: SparkSession, bundle: ModelBundle, path: str, model_id: int = 1) -> None:
    """Store a model as a model table with the same columns as the stored bundles."""
    import datetime as dt

    rows = [(model_id, c.cluster, c.centroid, c.level, bundle.mean, bundle.scale,
             bundle.load_formula, dt.datetime.now(dt.timezone.utc)) for c in bundle.clusters]
    spark.createDataFrame(rows, "model_id bigint, cluster int, centroid double, level string, "
                                "scaler_mean double, scaler_scale double, load_formula string, "
                                "trained_at timestamp").write.mode("overwrite").parquet(path)


def csv_training_rows(lines: DataFrame) -> DataFrame:
    """Training rows of landed CSV lines."""
    rows = scan_lines(lines)
    return (rows.filter(F.col("street").isNotNull() & F.col("severity").isNotNull())
            .select(F.col("report_code").alias("report_id"), "street", "severity"))


def run_train_job(spark: SparkSession, tables_dir: str | None, model_path: str, model_id: int = 1,
                  landing_dir: str | None = None, sample_size: int | None = None,
                  seed: int = SEED) -> ModelBundle:
    """Train and write the model table; returns the fitted bundle.

    The rows come from the report history of ``tables_dir`` or, with
    ``landing_dir``, straight from CSV exports.  ``sample_size`` fits the model
    on a repeatable sample of that many rows instead of all.
    """
    rows = (csv_training_rows(read_landing_lines(spark, landing_dir)) if landing_dir
            else _training_rows(spark, tables_dir))
    return store_trained_model(spark, rows, model_path, model_id, sample_size, seed)


def store_trained_model(spark: SparkSession, rows: DataFrame, model_path: str, model_id: int = 1,
                        sample_size: int | None = None, seed: int = SEED) -> ModelBundle:
    """Fit the model on training rows, or on a sample of them, and write its table."""
    if sample_size is not None:
        key = sample_hash(F.coalesce(F.col("report_id").cast("string"), F.lit("")), seed)
        rows = first_by_hash(rows.withColumn("key", key), "key", ["report_id", "street", "severity"], sample_size)
    bundle = train_model(spark, rows)
    write_model(spark, bundle, model_path, model_id)
    return bundle


def _stored_clusters(spark: SparkSession, path: str, rows: int, rows_name: str) -> DataFrame:
    """The written model table, with the number of rows it was fitted on."""
    return spark.read.parquet(path).select(
        "cluster", "centroid", "level", F.col("scaler_mean").alias("mean"), F.col("scaler_scale").alias("scale"),
        "load_formula", F.lit(rows).cast("long").alias(rows_name))


def train_on_fixed_sample(spark: SparkSession, tables_dir: str, n: int = SAMPLE_SIZE) -> DataFrame:
    """A model fitted on ``n`` repeatably drawn history rows, so its cost stays the same as history grows."""
    path = fresh_path(spark, "sample-model")
    bundle = store_trained_model(spark, _training_rows(spark, tables_dir), path, sample_size=n)
    return _stored_clusters(spark, path, bundle.extra["rows"], "sample_rows")


def train_from_csv_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A model fitted on landed CSV exports, without loading them into the history."""
    path = fresh_path(spark, "csv-model")
    bundle = store_trained_model(spark, csv_training_rows(tables.csv_lines(spark, tables_dir)), path)
    return _stored_clusters(spark, path, bundle.extra["rows"], "training_rows")


def train_on_window_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A model fitted on the loads that the live job computes, stored like the other models.

    Live windows are scored by their severity sums, so levels learned from these
    sums fit them, while the history's street loads are on another scale.
    """
    totals = window_street_totals(with_buckets(decode_messages(tables.messages(spark, tables_dir)))).select(
        F.col("severity_sum").alias("load")).persist()
    path = fresh_path(spark, "window-model")
    try:
        bundle = fit_levels(totals, "sum")
    finally:
        totals.unpersist()
    write_model(spark, bundle, path)
    return _stored_clusters(spark, path, bundle.extra["loads"], "loads")


def grouped_models(profiles: DataFrame, group: str) -> DataFrame:
    """A three-level model for every group of street profiles (group, street, load), all fitted together.

    One row per group and level, with centroid, mean, scale and the streets of
    the level.  Groups with fewer than three distinct loads get none.
    """
    sd = F.stddev_pop("load")
    scalers = (profiles.groupBy(group)
               .agg(F.avg("load").alias("mean"),
                    F.when((sd == 0) | sd.isNull(), F.lit(1.0)).otherwise(sd).alias("scale"),
                    F.count_distinct("load").alias("_distinct")))
    points = (profiles.join(scalers.filter(F.col("_distinct") >= 3), group)
              .withColumn("z", (F.col("load") - F.col("mean")) / F.col("scale"))
              .select(group, "z")).persist()
    best = grouped_lloyd(points, grouped_seeds(points, group), group)
    w = Window.partitionBy(group).orderBy("centroid", "cluster")
    levels = F.element_at(F.array(*[F.lit(x) for x in LEVELS]), F.row_number().over(w))
    return (best.withColumn("level", levels).join(scalers, group)
            .select(group, "level", "centroid", "mean", "scale", "streets"))


def train_models_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A separate three-level model per state; states with under three distinct loads get none."""
    rows = _training_rows(spark, tables_dir, extra=("state",)).filter(F.col("state").isNotNull())
    profile = (rows.groupBy("state", "street")
               .agg(F.avg("severity").alias("avg_severity"), F.count(F.lit(1)).alias("n"))
               .withColumn("load", F.pow("avg_severity", 2) * F.log1p("n")))
    return grouped_models(profile, "state")


def label_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Derived LOW/MEDIUM/HIGH labels by centroid order, against the stored labels."""
    m = tables.models(spark, tables_dir).dropDuplicates(["model_id", "cluster"])
    w = Window.partitionBy("model_id").orderBy("centroid", "cluster")
    rank = F.row_number().over(w)
    derived = F.when(rank <= len(LEVELS), F.element_at(F.array(*[F.lit(x) for x in LEVELS]), rank))
    out = (m.withColumn("rank", rank.cast("int")).withColumn("derived_level", derived)
           .withColumn("stored_level", F.col("level")))
    return out.select("model_id", "cluster", "centroid", "rank", "derived_level", "stored_level",
                      F.coalesce(F.col("derived_level") == F.col("stored_level"), F.lit(False))
                      .alias("agrees"))


def load_model_bundle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each stored model carries: clusters, labels, scaler and formula.

    A model whose rows disagree on the scaler or the formula fails the job.
    """
    m = tables.models(spark, tables_dir).dropDuplicates(["model_id", "cluster"])
    scaled = F.col("scaler_mean").isNotNull() & F.col("scaler_scale").isNotNull()
    g = (m.groupBy("model_id")
         .agg(F.count(F.lit(1)).cast("int").alias("clusters"),
              F.count(F.when(F.col("level").isNull(), 1)).cast("int").alias("unlabeled"),
              F.bool_and(scaled).alias("has_scaler"),
              F.count_distinct(F.coalesce(F.col("scaler_mean"), F.lit(float("nan"))),
                               F.coalesce(F.col("scaler_scale"), F.lit(float("nan"))))
              .alias("_scalers"),
              F.count_distinct("load_formula").alias("_formulas"),
              F.min("scaler_mean").alias("_mean"), F.min("scaler_scale").alias("_scale"),
              F.min("load_formula").alias("load_formula"),
              F.max("trained_at").alias("trained_at"),
              F.array_sort(F.collect_list(F.struct("centroid", "cluster", "level")))
              .alias("_by_centroid")))
    check = F.when((F.col("_scalers") > 1) | (F.col("_formulas") > 1),
                   F.raise_error(F.concat(F.lit("model "), F.col("model_id").cast("string"),
                                          F.lit(" rows disagree on scaler or formula"))))
    levels = F.array_distinct(F.filter(F.transform("_by_centroid", lambda s: s.getField("level")),
                                       lambda x: x.isNotNull()))
    return (g.withColumn("_check", check).filter(F.col("_check").isNull())
            .select("model_id", "clusters", "unlabeled", "has_scaler",
                    F.when(F.col("has_scaler"), F.col("_mean")).alias("mean"),
                    F.when(F.col("has_scaler"), F.col("_scale")).alias("scale"),
                    "load_formula", "trained_at", levels.alias("levels")))


# Reference SQL (DuckDB) of the profile, scaling and model queries.

_PROFILE = f"""
SELECT street, avg(severity) AS avg_severity, count(*) AS report_count,
       avg(severity) ^ 2 * ln(1 + count(*)) AS load
FROM congestion_reports WHERE {_ok()} AND {_nn('severity')} GROUP BY street"""

STREET_PROFILE_SQL = _PROFILE

LOAD_SCALER_SQL = f"""
SELECT count(*) AS streets, avg(load) AS mean,
       CASE WHEN coalesce(stddev_pop(load), 0) = 0 THEN 1.0 ELSE stddev_pop(load) END AS scale
FROM ({_PROFILE})"""

_MODEL_103_LOADS = f"""
WITH m AS (SELECT DISTINCT ON (model_id, cluster) * FROM congestion_models WHERE model_id = 103),
     p AS ({_PROFILE}),
     s AS (SELECT street, sum(severity) AS load FROM congestion_reports
           WHERE {_ok()} AND {_nn('severity')} GROUP BY street),
     f AS (SELECT any_value(load_formula) AS formula, any_value(scaler_mean) AS mean,
                  any_value(scaler_scale) AS scale FROM m),
     l AS (SELECT p.street, CASE WHEN f.formula = 'sum' THEN s.load ELSE p.load END AS load,
                  f.mean, f.scale
           FROM p JOIN s USING (street), f),
     z AS (SELECT street, load, CASE WHEN mean IS NULL THEN load ELSE (load - mean) / scale END
                  AS load_z FROM l)"""

SCALED_STREET_LOADS_SQL = _MODEL_103_LOADS + "\nSELECT street, load, load_z FROM z"

CLASSIFIED_STREETS_SQL = _MODEL_103_LOADS + """
SELECT street, load, load_z, cluster, coalesce(level, 'UNKNOWN') AS level FROM (
    SELECT z.*, m.cluster, m.level FROM z, m
    QUALIFY row_number() OVER (PARTITION BY z.street ORDER BY abs(z.load_z - m.centroid),
                                m.cluster) = 1)"""

CLUSTER_LABELS_SQL = """
WITH m AS (SELECT DISTINCT ON (model_id, cluster) * FROM congestion_models),
r AS (SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY centroid, cluster) AS rank
      FROM m)
SELECT model_id, cluster, centroid, rank::INTEGER AS rank,
       CASE rank WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH' END AS derived_level,
       level AS stored_level,
       coalesce(level = CASE rank WHEN 1 THEN 'LOW' WHEN 2 THEN 'MEDIUM' WHEN 3 THEN 'HIGH' END,
                false) AS agrees
FROM r"""

MODEL_BUNDLES_SQL = """
WITH m AS (SELECT DISTINCT ON (model_id, cluster) * FROM congestion_models),
first_levels AS (
    SELECT model_id, level, min(centroid) AS c FROM m WHERE level IS NOT NULL GROUP BY ALL
),
levels AS (SELECT model_id, list(level ORDER BY c, level) AS levels FROM first_levels GROUP BY ALL)
SELECT model_id, count(*)::INTEGER AS clusters,
       count(*) FILTER (WHERE level IS NULL)::INTEGER AS unlabeled,
       bool_and(scaler_mean IS NOT NULL AND scaler_scale IS NOT NULL) AS has_scaler,
       CASE WHEN bool_and(scaler_mean IS NOT NULL AND scaler_scale IS NOT NULL)
            THEN min(scaler_mean) END AS mean,
       CASE WHEN bool_and(scaler_mean IS NOT NULL AND scaler_scale IS NOT NULL)
            THEN min(scaler_scale) END AS scale,
       min(load_formula) AS load_formula, max(trained_at) AS trained_at,
       coalesce(any_value(levels.levels), []) AS levels
FROM m LEFT JOIN levels USING (model_id) GROUP BY model_id"""

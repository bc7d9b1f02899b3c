"""Window decisions: classify each street and offer detours for HIGH ones.

For every window and group (spatial bucket by default), each street's load is
scored with a model.  A HIGH street is offered the ``k`` least-loaded other
streets of its window and group, ordered by load, then first arrival, then
street text.  Alternatives are not vetted: they may be HIGH themselves.

The totals are read once: a window over each group, which holds one row per
street seen in it, gives every street the k + 1 lowest ones.  They are enough,
because dropping the street itself always leaves the k lowest others.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jamsight.operators.scoring import ModelBundle, apply_model
from jamsight.operators.windows import street_load
from jamsight.session import work_dir

DEFAULT_K = 2
DECISION_ORDER = ["load", "first_seen", "street"]


def scored_totals(totals: DataFrame, bundle: ModelBundle, group_cols=("bucket",),
                  load_formula: str | None = None) -> DataFrame:
    """Window totals with ``load``, ``load_z``, ``cluster`` and ``level``."""
    formula = load_formula or bundle.load_formula
    flat = (totals
            .withColumn("window_start", F.col("window.start"))
            .withColumn("window_end", F.col("window.end"))
            .withColumn("load", street_load(formula)))
    return apply_model(flat, bundle)


def attach_alternatives(scored: DataFrame, keys, k: int = DEFAULT_K) -> DataFrame:
    """Add ``alternatives``: k detours for HIGH rows, NULL for other levels.

    One window per group holds its streets in order; the first k + 1 of them
    without the street itself are its detours.
    """
    group = (Window.partitionBy(*keys).orderBy(*DECISION_ORDER)
             .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    lowest = F.array(*[F.nth_value("street", i + 1).over(group) for i in range(k + 1)])
    detours = F.slice(F.filter(F.col("_lowest"), lambda s: s != F.col("street")), 1, k)
    return (scored.withColumn("_lowest", lowest)
            .withColumn("alternatives", F.when(F.col("level") == F.lit("HIGH"), detours))
            .drop("_lowest"))


def window_decisions(totals: DataFrame, bundle: ModelBundle, group_cols=("bucket",),
                     k: int = DEFAULT_K, load_formula: str | None = None) -> DataFrame:
    """One decision row per window, group and street."""
    keys = ["window_start", *group_cols]
    scored = (scored_totals(totals, bundle, group_cols, load_formula)
              .select("window_start", "window_end", *group_cols, "street", "load", "first_seen",
                      "load_z", "level"))
    decided = attach_alternatives(scored, keys, k)
    return decided.select("window_start", "window_end", *group_cols, "street", "load", "load_z",
                          "level", "alternatives")


def rank_streets(totals: DataFrame, keys=("window_start", "bucket")) -> DataFrame:
    """Full 1-based rank of every street within its window and group.

    The rows are sorted by range, so many tasks share the streets of a large
    group.  Row ids ascend along the order within a task; what the tasks before
    it hold of the group shifts them to ranks.  The sorted rows are stored
    first: a second sort might cut the ranges in other places.
    """
    work_dir(totals.sparkSession)
    group = [*keys, "part"]
    flat = (totals.withColumn("window_start", F.col("window.start"))
            .withColumn("load", F.col("severity_sum")).select(*keys, "street", "load", "first_seen"))
    ranked = (flat.orderBy(*keys, *DECISION_ORDER).withColumn("id", F.monotonically_increasing_id())
              .withColumn("part", F.spark_partition_id()).checkpoint())
    parts = ranked.groupBy(*group).agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("rows"))
    whole = Window.partitionBy(*keys)
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = parts.select(
        *[F.col(c).alias(f"shift_{c}") for c in group], F.sum("rows").over(whole).cast("int").alias("streets"),
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) + 1 - F.col("first_id")).alias("shift"))
    same = [F.col(c).eqNullSafe(F.col(f"shift_{c}")) for c in group]
    return ranked.join(shifts, same).select(
        *keys, "street", "load", "first_seen", (F.col("id") + F.col("shift")).cast("int").alias("rank"), "streets")

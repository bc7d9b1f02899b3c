"""Monthly training from merged sums against training on all reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jamsight.plans import standing_profile as sp
from jamsight.plans.training import train_model, train_on_window_loads
from jamsight.operators.scoring import LEVELS
from jamsight.operators import reports as rep
from jamsight.sources import tables

MONTHS = [dt.date(2016, 1, 1), dt.date(2016, 2, 1), dt.date(2016, 5, 1)]


@pytest.fixture(scope="module")
def reports(spark, sf01):
    return tables.reports(spark, sf01).persist()


def test_merged_months_equal_a_full_run_and_repeats_change_nothing(spark, reports, tmp_path):
    table = f"{tmp_path}/table"
    for month in MONTHS[:2]:
        sp.add_month(spark, reports, table, month)
    sp.train_months(spark, table)
    first = sorted(sp.read_models(spark, table).collect())
    for month in MONTHS:
        sp.add_month(spark, reports, table, month)
    sp.train_months(spark, table)
    sp.train_months(spark, table)
    models = sp.read_models(spark, table).collect()
    assert sorted(r for r in models if r.month < MONTHS[2]) == first and len(models) == 9
    with pytest.raises(ValueError):
        sp.add_month(spark, reports, table, dt.date(2016, 3, 1))
    text = F.date_format(F.col("start_time"), "yyyy-MM")
    rows = rep.training_rows(reports.where(text.isin([f"{m:%Y-%m}" for m in MONTHS])))
    whole = train_model(spark, rows)
    last = {r.level: r for r in models if r.month == MONTHS[2]}
    for cluster in whole.clusters:
        row = last[cluster.level]
        assert (row.centroid, row.mean, row.scale) == pytest.approx((cluster.centroid, whole.mean, whole.scale))
        assert (row.training_rows, row.streets) == (rows.count(), rows.select("street").distinct().count())


def test_months_with_too_few_loads_have_no_model(spark, reports, tmp_path):
    few = reports.where("street IS NOT NULL AND severity = 2").orderBy("start_time").limit(1)
    month = few.first().start_time.date().replace(day=1)
    sp.add_month(spark, few, f"{tmp_path}/few", month)
    sp.train_months(spark, f"{tmp_path}/few")
    assert sp.read_models(spark, f"{tmp_path}/few").count() == 0


def test_model_of_window_loads(spark, sf001):
    from jamsight.plans.reroute import window_street_totals

    loads = sorted(r.severity_sum for r in window_street_totals(spark, sf001).collect())
    model = {r.level: r for r in train_on_window_loads(spark, sf001).collect()}
    assert model.keys() == set(LEVELS) and {r.load_formula for r in model.values()} == {"sum"}
    mean, scale = model["LOW"]["mean"], model["LOW"]["scale"]
    assert model["LOW"].loads == len(loads) and mean == pytest.approx(sum(loads) / len(loads))
    centres = [model[level].centroid * scale + mean for level in LEVELS]
    nearest = [min(range(3), key=lambda c: abs(x - centres[c])) for x in loads]
    for c in range(3):
        own = [x for x, n in zip(loads, nearest) if n == c]
        assert centres[c] == pytest.approx(sum(own) / len(own))

"""Predictive jobs checked by held-out scores, explained variance and a brute-force trend fit."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from millrace.plans import models
from millrace.plans.retail import RetailModel
from millrace.sources.raw import RawTables


@pytest.fixture(scope="module")
def src():
    return data_dir("sf0.01")


def auc(rows):
    """Probability that a random positive scores above a random negative (ties count half)."""
    pos = sorted(s for label, s in rows if label == 1)
    neg = sorted(s for label, s in rows if label == 0)
    wins = 0.0
    for p in pos:
        wins += sum(1.0 if p > n else 0.5 if p == n else 0.0 for n in neg)
    return wins / (len(pos) * len(neg))


def test_churn_model_ranks_held_out_customers(spark):
    # The larger tables hold enough held-out customers (about 2,500) to tell a ranking from chance.
    scored = models.customer_churn_model(spark, data_dir("sf0.1"))
    rows = scored.collect()
    assert len({r["customer_id"] for r in rows}) == len(rows)
    test = [(r["churned"], r["churn_probability"]) for r in rows if r["split"] == "test"]
    assert 0.1 < len(test) / len(rows) < 0.3
    assert auc(test) > 0.6


def test_return_risk_model_scores_every_order(spark, src):
    m = RetailModel(RawTables.load(spark, src))
    scored = models.return_risk_model(spark, src)
    assert scored.count() == m.orders_enriched.count()
    stats = scored.where(F.col("split") == "test").agg(F.avg("return_probability"), F.avg("returned"),
                                                         F.min("return_probability"), F.max("return_probability")).first()
    assert 0.0 <= stats[2] and stats[3] <= 1.0
    assert abs(stats[0] - stats[1]) < 0.05        # calibrated on average over held-out orders


def test_features_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(value):
        computed.add(1)
        return value

    rows = [(i, float(i % 3 == 0), float(i % 7), "ab"[i % 2]) for i in range(200)]
    features = spark.createDataFrame(rows, "id bigint, label double, size double, kind string").withColumn("size", F.udf(count, "double")("size"))
    assert models._score(features, "id", ["size"], ["kind"]).agg(F.count("score")).first()[0] == 200
    assert computed.value == 200


def test_segments_explain_variance(spark, src):
    seg = models.customer_segments(spark, src, k=5)
    rows = seg.collect()
    x = np.array([[r["recency_days"], r["orders"], r["net_amount"], r["returns"], r["refunds"]] for r in rows])
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    labels = np.array([r["segment"] for r in rows])
    assert set(labels) <= set(range(5)) and len(set(labels)) == 5
    within = sum(((z[labels == k] - z[labels == k].mean(axis=0)) ** 2).sum() for k in set(labels))
    total = ((z - z.mean(axis=0)) ** 2).sum()
    assert within < 0.6 * total


def test_trend_forecast_matches_least_squares(spark, src):
    m = RetailModel(RawTables.load(spark, src))
    weekly = models.weekly_units(m).collect()
    last = max(r["week_start"] for r in weekly)
    forecast = {(r["category"], r["weeks_ahead"]): r["forecast_units"]
                for r in models.trend_forecast(models.weekly_units(m), 4, 12).collect()}
    for cat in {r["category"] for r in weekly}:
        units = {r["week_start"]: r["units"] for r in weekly if r["category"] == cat}
        xs = np.arange(-11, 1)
        ys = np.array([units.get(last + np.timedelta64(int(7 * x), "D").astype(object), 0.0) for x in xs])
        slope, intercept = np.polyfit(xs, ys, 1)
        for h in range(1, 5):
            assert forecast[(cat, h)] == pytest.approx(max(0.0, intercept + slope * h), rel=1e-9, abs=1e-6)

"""Estimates against exact answers, and the classifier against held-out labels."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from ordermill.operators import approx, model
from ordermill.sources.tables import read_order_lines


def test_distinct_customers_within_five_percent(spark, sf001):
    lines = read_order_lines(spark, sf001)
    est = {r.Market: r.customers for r in approx.approx_distinct_customers_by_market(lines).collect()}
    exact = {r.Market: r.n for r in lines.groupBy("Market").agg(F.count_distinct("Customer_ID").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_quantiles_are_values_within_rank_error(spark, sf001):
    lines = read_order_lines(spark, sf001)
    est = approx.approx_sales_quantiles_by_category(lines).collect()
    for row in est:
        values = sorted(r.Sales for r in lines.where(F.col("Category").eqNullSafe(row.Category)
                                                     & F.col("Sales").isNotNull()).select("Sales").collect())
        n = len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in values
            lo, hi = values.index(v) + 1, n - values[::-1].index(v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_heavy_customers_are_exact(spark, sf001):
    lines = read_order_lines(spark, sf001)
    total = lines.count()
    exact = {r.Customer_ID: r.n / total for r in lines.where(F.col("Customer_ID").isNotNull())
             .groupBy("Customer_ID").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.Customer_ID: r.share for r in approx.heavy_customers(lines).collect()}
    assert set(got) == {k for k, v in exact.items() if v >= 0.01}
    assert all(abs(got[k] - exact[k]) < 1e-12 for k in got)


def test_loss_classifier_auc(spark, sf001):
    lines = read_order_lines(spark, sf001)
    scored = model.loss_line_classifier(lines)
    labels = lines.where(F.col("Profit").isNotNull() & (F.col("Row_ID") % 5 == 0)).select(
        "Row_ID", (F.col("Profit") < 0).cast("int").alias("label"))
    pairs = scored.join(labels, "Row_ID").select("loss_probability", "label").collect()
    assert scored.count() == labels.count()
    positives = sorted(p.loss_probability for p in pairs if p.label == 1)
    negatives = sorted(p.loss_probability for p in pairs if p.label == 0)
    # Probability that a random loss line scores above a random other line (ties count half).
    wins = sum(bisect.bisect_left(negatives, p) + 0.5 * (bisect.bisect_right(negatives, p) - bisect.bisect_left(negatives, p))
               for p in positives)
    auc = wins / (len(positives) * len(negatives))
    assert auc >= 0.65

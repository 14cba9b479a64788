"""One-pass estimates over order lines: distinct customers, quantiles, heavy keys.

Distinct counts use HyperLogLog++ sketches and quantiles Greenwald-Khanna
summaries; both merge partial sketches per map task before the shuffle, so
memory per group is bounded however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch: 1%, so an
# estimate strays by 5% only at five standard deviations.
DISTINCT_RSD = 0.01

# Accuracy of the quantile summary: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_market(lines: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL Customer_IDs per Market."""
    return lines.groupBy("Market").agg(
        F.approx_count_distinct("Customer_ID", DISTINCT_RSD).alias("customers"))


def approx_sales_quantiles_by_category(lines: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile of Sales per Category."""
    q = F.percentile_approx("Sales", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = lines.where(F.col("Sales").isNotNull()).groupBy("Category").agg(q.alias("_q"))
    return out.select("Category", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def heavy_customers(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Customer_IDs holding at least ``min_share`` of all lines, with their share.

    Counts per customer combine on each map task before the shuffle; the
    total is one number counted first, so the share is exact. NULL ids count
    in the total but are not reported.
    """
    total = lines.count()
    per_customer = lines.where(F.col("Customer_ID").isNotNull()).groupBy("Customer_ID").agg(F.count(F.lit(1)).alias("_n"))
    shares = per_customer.select("Customer_ID", (F.col("_n") / F.lit(max(total, 1))).alias("share"))
    return shares.where(F.col("share") >= min_share)

"""Revenue by customer: month-over-month swings per customer.

Customer revenue is summed per (subsidiary, customer, month) from current
lines on revenue accounts (511), then densified over the subsidiary's
profit-and-loss months.  Customers follow a steep power law inside a
subsidiary, so the densify join is salted by customer (see ``densify``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULTS, Thresholds, threshold
from ledgerlens.functions.accounts import code_key
from ledgerlens.operators.grid import densify, period_sets

TRIGGER_CUSTOMER = "Revenue by customer variance"
CAUSE_CUSTOMER = "Customer-level shift; check orders, churn, or timing."


def pl_periods(current: DataFrame) -> DataFrame:
    """Sorted profit-and-loss months of each subsidiary."""
    return period_sets(current.filter(F.col("statement") == "PL"), ["subsidiary"])


def customer_revenue_month(current: DataFrame) -> DataFrame:
    """Revenue per subsidiary, customer and month (511 accounts, named customers)."""
    rev = current.filter((F.col("statement") == "PL")
                         & code_key(F.col("account_code")).startswith("511")
                         & F.col("customer").isNotNull())
    return (rev.groupBy("subsidiary", "customer", "period")
               .agg(F.sum(F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)")))
                     .cast("decimal(28,2)").alias("amount")))


def customer_series_changes(current: DataFrame) -> DataFrame:
    """Consecutive-month changes of every customer's revenue, zero-filled."""
    values = customer_revenue_month(current)
    dense = densify(values, ["subsidiary"], ["customer"], ["amount"], periods=pl_periods(current))
    w = Window.partitionBy("subsidiary", "customer").orderBy("period")
    prev = F.lag("amount").over(w)
    out = dense.select("subsidiary", "customer", "period", F.col("amount").alias("cur"),
                       prev.alias("prev"))
    return out.filter(F.col("prev").isNotNull()).select(
        "subsidiary", "customer", "period",
        F.col("prev").cast("double").alias("prev_value"),
        F.col("cur").cast("double").alias("cur_value"),
        (F.col("cur") - F.col("prev")).alias("delta_dec"),
        F.try_divide((F.col("cur") - F.col("prev")).cast("double"),
                     F.nullif(F.col("prev").cast("double"), F.lit(0.0))).alias("pct"))


def is_swing(changes: DataFrame, th: Thresholds = DEFAULTS):
    """Whether a customer's change beats the percent threshold or materiality."""
    mat = threshold(changes, "materiality_vnd", th)
    pct_t = threshold(changes, "revenue_opex_pct_threshold", th)
    return ((F.col("pct").isNotNull() & (F.abs(F.col("pct")) > pct_t))
            | (F.abs(F.col("delta_dec").cast("double")) >= mat))


def customer_revenue_variance(current: DataFrame, th: Thresholds = DEFAULTS,
                              thresholds: DataFrame | None = None) -> DataFrame:
    """Customer months whose change beats the percent threshold or materiality.

    ``thresholds`` optionally carries per-subsidiary ``t_<key>`` columns.
    """
    ch = customer_series_changes(current)
    if thresholds is not None:
        ch = ch.join(thresholds, "subsidiary", "left")
    flagged = ch.filter(is_swing(ch, th))
    return flagged.select(
        "subsidiary", "customer", "period", "prev_value", "cur_value",
        F.round(F.col("pct") * 100, 2).alias("pct_change"),
        F.col("delta_dec").cast("bigint").alias("abs_change"),
        F.lit(TRIGGER_CUSTOMER).alias("trigger"), F.lit(CAUSE_CUSTOMER).alias("cause"))

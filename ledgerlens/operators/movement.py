"""Balance-sheet and profit-and-loss movement rules over month-over-month rows.

Both rules are one filter and one projection over the ``mom`` rows; the
profit-and-loss rule decides per row by the first applicable branch:

1. depreciation-like accounts (217, 632): percent only;
2. recurring accounts (6321, 635, 515): amount and percent;
3. revenue and opex: amount or percent (a null percent must not hide a
   material amount).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULTS, Thresholds, threshold
from ledgerlens.functions.accounts import (CAUSE_BS, PCT_ONLY_PREFIXES, RECURRING_PREFIXES,
                                           movement_cause, starts_with_any)

TRIGGER_BS = "BS >5% & ≥1B"
TRIGGER_DEPRECIATION = "Depreciation % change > threshold"
TRIGGER_RECURRING = "Recurring >5% & ≥1B"
TRIGGER_REVENUE_OPEX = "Revenue/OPEX >10% or ≥1B"
STATUS_REVIEW = "Needs Review"

MOVEMENT_COLUMNS = ["subsidiary", "account_code", "period", "pct_change", "abs_change",
                    "trigger", "cause", "status"]


def _pct_change():
    return F.round(F.col("pct") * 100, 2)


def _abs_change():
    # Truncation toward zero, exact on the decimal delta.
    return F.col("delta_dec").cast("bigint")


def bs_movement(mom: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    """Balance-sheet rows with a material change above the percent threshold.

    The trigger text is fixed whatever the thresholds, as in the run reports.
    """
    m = mom.filter(F.col("statement") == "BS")
    mat = threshold(m, "materiality_vnd", th)
    pct_t = threshold(m, "bs_pct_threshold", th)
    flagged = m.filter((F.abs(F.col("delta")) >= mat) & F.col("pct").isNotNull()
                       & (F.abs(F.col("pct")) > pct_t))
    return flagged.select("subsidiary", "account_code", "period",
                          _pct_change().alias("pct_change"), _abs_change().alias("abs_change"),
                          F.lit(TRIGGER_BS).alias("trigger"), F.lit(CAUSE_BS).alias("cause"),
                          F.lit(STATUS_REVIEW).alias("status"))


def pl_trigger(df: DataFrame, th: Thresholds = DEFAULTS,
               recurring=RECURRING_PREFIXES, pct_only=PCT_ONLY_PREFIXES):
    """Trigger text of a profit-and-loss mom row, or null when not flagged."""
    code = F.col("account_code")
    pct, delta = F.col("pct"), F.col("delta")
    mat = threshold(df, "materiality_vnd", th)
    rec_t = threshold(df, "recurring_pct_threshold", th)
    opex_t = threshold(df, "revenue_opex_pct_threshold", th)
    has_pct = pct.isNotNull()
    return (F.when(starts_with_any(code, pct_only),
                   F.when(has_pct & (F.abs(pct) > rec_t), F.lit(TRIGGER_DEPRECIATION)))
             .when(starts_with_any(code, recurring),
                   F.when((F.abs(delta) >= mat) & has_pct & (F.abs(pct) > rec_t),
                          F.lit(TRIGGER_RECURRING)))
             .otherwise(F.when((has_pct & (F.abs(pct) > opex_t)) | (F.abs(delta) >= mat),
                               F.lit(TRIGGER_REVENUE_OPEX))))


def pl_movement(mom: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    """Profit-and-loss rows flagged by their class's rule."""
    m = mom.filter(F.col("statement") == "PL")
    flagged = m.withColumn("trigger", pl_trigger(m, th)).filter(F.col("trigger").isNotNull())
    return flagged.select("subsidiary", "account_code", "period",
                          _pct_change().alias("pct_change"), _abs_change().alias("abs_change"),
                          "trigger",
                          movement_cause(F.lit("PL"), F.col("account_code")).alias("cause"),
                          F.lit(STATUS_REVIEW).alias("status"))


def movement_trigger(mom: DataFrame, th: Thresholds = DEFAULTS):
    """Trigger text of a row of either statement, or null when not flagged."""
    mat = threshold(mom, "materiality_vnd", th)
    bs_t = threshold(mom, "bs_pct_threshold", th)
    bs_flag = ((F.abs(F.col("delta")) >= mat) & F.col("pct").isNotNull()
               & (F.abs(F.col("pct")) > bs_t))
    return (F.when(F.col("statement") == "BS", F.when(bs_flag, F.lit(TRIGGER_BS)))
             .otherwise(pl_trigger(mom, th)))


def movement_findings(mom: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    """Balance-sheet and profit-and-loss movement findings in one pass over ``mom``.

    Same rows as ``bs_movement`` and ``pl_movement`` together, plus the
    ``statement`` column to tell them apart.
    """
    flagged = mom.withColumn("trigger", movement_trigger(mom, th)).filter(F.col("trigger").isNotNull())
    return flagged.select("subsidiary", "statement", "account_code", "period",
                          _pct_change().alias("pct_change"), _abs_change().alias("abs_change"),
                          "trigger",
                          movement_cause(F.col("statement"), F.col("account_code")).alias("cause"),
                          F.lit(STATUS_REVIEW).alias("status"))

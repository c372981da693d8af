"""One anomaly table from all rule outputs, with a severity per finding.

Rule outputs have different shapes; each is projected onto the common
schema and the projections are unioned by name.  Severity grades the signed
absolute-change amount against multiples of materiality (the comparison is
signed on purpose: large decreases stay 'none'),
and every correlation break is at least a warning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULTS, Thresholds, threshold

ANOMALY_COLUMNS = ["rule_source", "subsidiary", "account_code", "account", "period",
                   "pct_change", "abs_change", "trigger", "cause", "status", "severity"]

ANOMALY_SCHEMA = (
    "rule_source string, subsidiary string, account_code string, account string, "
    "period date, pct_change double, abs_change double, trigger string, cause string, "
    "status string, severity string")

CUSTOMER_ACCOUNT_PREFIX = "Revenue 511* — Customer: "


def severity(abs_change: F.Column, trigger: F.Column, materiality: F.Column,
             signed: bool = True) -> F.Column:
    """'critical' at 5x materiality, 'warning' at 2x or for correlation breaks, else 'none'."""
    v = abs_change if signed else F.abs(abs_change)
    return (F.when(v >= materiality * 5, "critical")
             .when((trigger == "Correlation break") | (v >= materiality * 2), "warning")
             .otherwise("none"))


def _common(df, source, account_code, account, pct, abs_change, trigger, cause, status):
    return df.select(
        F.lit(source).alias("rule_source"), F.col("subsidiary"),
        account_code.cast("string").alias("account_code"), account.cast("string").alias("account"),
        F.col("period"), pct.cast("double").alias("pct_change"),
        abs_change.cast("double").alias("abs_change"), trigger.alias("trigger"),
        cause.cast("string").alias("cause"), status.alias("status"))


def movement_rows(flagged: DataFrame, names: DataFrame) -> DataFrame:
    """Movement rows of both statements; ``names`` maps (subsidiary, account_code) to a booked name."""
    j = flagged.join(names, ["subsidiary", "account_code"], "left")
    account = F.concat(F.col("account_code"), F.lit("-"), F.coalesce(F.col("account_name"), F.lit("")))
    source = F.when(F.col("statement") == "BS", "bs_movement").otherwise("pl_movement")
    return j.select(
        source.alias("rule_source"), F.col("subsidiary"), F.col("account_code"),
        account.alias("account"), F.col("period"), F.col("pct_change").cast("double").alias("pct_change"),
        F.col("abs_change").cast("double").alias("abs_change"), F.col("trigger"),
        F.col("cause"), F.col("status"))


def margin_rows(gm: DataFrame) -> DataFrame:
    return _common(gm, "gross_margin_drop", F.lit(None), F.col("account"), F.col("pct_change"),
                   F.lit(None), F.col("trigger"), F.col("cause"), F.col("status"))


def customer_rows(cv: DataFrame) -> DataFrame:
    return _common(cv, "customer_revenue_variance", F.lit(None),
                   F.concat(F.lit(CUSTOMER_ACCOUNT_PREFIX), F.col("customer")),
                   F.col("pct_change"), F.col("abs_change"), F.col("trigger"), F.col("cause"),
                   F.lit("Needs Review"))


def correlation_rows(cb: DataFrame) -> DataFrame:
    return _common(cb, "correlation_break", F.lit(None), F.col("account"), F.lit(None),
                   F.col("abs_change"), F.col("trigger"), F.col("cause"), F.col("status"))


def accounting_rows(acc: DataFrame) -> DataFrame:
    return _common(acc, "accounting_anomalies", F.lit(None), F.col("account"), F.col("pct_change"),
                   F.lit(None), F.col("trigger"), F.col("cause"), F.col("status"))


def with_severity(rows: DataFrame, th: Thresholds = DEFAULTS, signed: bool = True) -> DataFrame:
    mat = threshold(rows, "materiality_vnd", th)
    return rows.withColumn("severity", severity(F.col("abs_change"), F.col("trigger"), mat, signed))


def union_all(parts) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def summary_by_subsidiary(anoms: DataFrame) -> DataFrame:
    """Per subsidiary: number of anomalies, signed total of absolute changes, severities."""
    return anoms.groupBy("subsidiary").agg(
        F.count(F.lit(1)).cast("bigint").alias("anomalies"),
        F.coalesce(F.sum("abs_change"), F.lit(0.0)).alias("abs_change_total"),
        F.count(F.when(F.col("severity") == "critical", 1)).cast("bigint").alias("critical"),
        F.count(F.when(F.col("severity") == "warning", 1)).cast("bigint").alias("warning"))


def trigger_counts(anoms: DataFrame) -> DataFrame:
    return anoms.groupBy("trigger").agg(
        F.count(F.lit(1)).cast("bigint").alias("anomalies"),
        F.countDistinct("subsidiary").cast("bigint").alias("subsidiaries"))


def write_anomalies(anoms: DataFrame, path: str) -> None:
    """Write the anomaly table partitioned by subsidiary (schema kept when empty)."""
    from ledgerlens.sources.sinks import write_table
    write_table(anoms, path, ["subsidiary"])

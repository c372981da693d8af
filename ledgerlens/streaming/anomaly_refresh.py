"""Anomaly table kept current while ledger lines stream in.

Every rule reads monthly sums per account and customer.  These sums are kept:
each batch adds what its lines changed (the new versions less the ones before,
see ``ledger_upsert``), so no ledger line of an earlier batch is read again.
Every subsidiary that the batch touched then has its anomalies recomputed from
its sums, whole-history means included; other subsidiaries keep theirs.  Rules
never look across subsidiaries.

Sums are exact decimals, so they are the same for any order and size of
batches.  So are the means: they are taken over the months of the kept sums.

Both tables grow by one folder per batch (see ``change_table``), and a replayed
batch writes its folders again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULTS, Thresholds
from ledgerlens.operators import accounting, anomalies
from ledgerlens.sources import ledger
from ledgerlens.streaming.change_table import ChangeTable
from ledgerlens.streaming.ledger_upsert import run_ledger_upsert

SUM_KEY = ["subsidiary", "statement", "account_code", "account_name", "customer", "period"]
SUM_SCHEMA = ("subsidiary string, statement string, account_code string, account_name string, customer string, "
              "period date, amount decimal(28,2), lines bigint")
ANOMALY_CHANGES = anomalies.ANOMALY_SCHEMA + ", batch bigint"


def ledger_sums(spark: SparkSession, path: str) -> ChangeTable:
    """Live amounts and numbers of lines per subsidiary, statement, account, name, customer and month."""
    def added(changes: DataFrame) -> DataFrame:
        return changes.groupBy(*SUM_KEY).agg(
            F.sum("amount").cast("decimal(28,2)").alias("amount"), F.sum("lines").alias("lines")).filter("lines > 0")

    return ChangeTable(spark, path, SUM_SCHEMA, added)


def differences(changes: DataFrame) -> DataFrame:
    """What changed lines add to the kept sums: their new versions count, the ones before are taken off."""
    def counted(versions: DataFrame, sign: int) -> DataFrame:
        amount: Column = F.coalesce("amount", F.lit(0)).cast("decimal(28,2)") * sign
        return ledger.live(versions).select(*SUM_KEY, amount.alias("amount"), F.lit(sign).alias("lines"))

    both = counted(changes, 1).unionByName(counted(changes.filter("before is not null").select("before.*"), -1))
    return both.groupBy(*SUM_KEY).agg(F.sum("amount").cast("decimal(28,2)").alias("amount"),
                                      F.sum("lines").alias("lines")).filter("lines <> 0 or amount <> 0")


def anomaly_table(spark: SparkSession, path: str) -> ChangeTable:
    """Anomalies of every subsidiary from the last batch that touched it; one row without a rule marks each touch."""
    def last(changes: DataFrame) -> DataFrame:
        touched = changes.groupBy("subsidiary").agg(F.max("batch").alias("batch"))
        return changes.join(touched, ["subsidiary", "batch"]).select(changes.columns)

    return ChangeTable(spark, path, ANOMALY_CHANGES, last)


def read_anomalies(spark: SparkSession, path: str) -> DataFrame:
    """The anomaly table kept by the refresh stream."""
    return anomaly_table(spark, path).table().filter("rule_source is not null").select(*anomalies.ANOMALY_COLUMNS)


def read_ratio_stats(spark: SparkSession, path: str) -> DataFrame:
    """Historical cost ratios of every subsidiary, from the kept sums under ``path``."""
    return accounting.historical_ratio_stats(accounting.entity_month(ledger_sums(spark, path).table()))


def run_anomaly_refresh(spark: SparkSession, source: str, rules: DataFrame, workdir: str,
                        max_files_per_trigger: int | None = None,
                        th: Thresholds = DEFAULTS) -> str:
    """Stream ledger lines from ``source`` and keep the anomaly table current; returns its path.

    The lines lie beside it in ``lines``, and the sums in ``sums``.
    """
    from ledgerlens.plans.ledger_jobs import anomalies_from_current
    sums = ledger_sums(spark, os.path.join(workdir, "sums"))
    table = anomaly_table(spark, os.path.join(workdir, "anomalies"))

    def after_merge(changes: DataFrame, batch_id: int) -> None:
        sums.write(differences(changes), batch_id)
        # A line may have moved from one subsidiary to another.
        touched = (changes.select("subsidiary").union(changes.select("before.subsidiary"))
                   .filter("subsidiary is not null").distinct())
        current = sums.table(before=batch_id + 1).join(touched, "subsidiary", "left_semi")
        marks = touched.select(*(F.col("subsidiary") if c == "subsidiary" else F.lit(None).alias(c)
                                 for c in anomalies.ANOMALY_COLUMNS))
        found = anomalies_from_current(current, rules, th).select(*anomalies.ANOMALY_COLUMNS).unionByName(marks)
        table.write(found.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id)

    run_ledger_upsert(spark, source, os.path.join(workdir, "lines"),
                      max_files_per_trigger=max_files_per_trigger, on_batch=after_merge)
    return table.path

"""Runs that write tables: streams, the whole statement run, the folder batch.

Each function runs its job into a fresh folder under the session's
checkpoint folder (``spark.checkpoint.dir``; see ``ledgerlens.session``)
and returns the resulting table read back, so the work happens once, in
the run, and the returned DataFrame is a plain scan.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULTS, Thresholds
from ledgerlens.operators import anomalies, correlation, reviews, sheet_checks, sheet_rules
from ledgerlens.operators.customers import CAUSE_CUSTOMER
from ledgerlens.operators.sheet_clean import StatementSheets
from ledgerlens.plans.ledger_jobs import Ledger, ledger_anomalies
from ledgerlens.session import checkpoint_dir
from ledgerlens.sources import settings, sinks, tables
from ledgerlens.sources.sheets import PL_SHEET
from ledgerlens.streaming.anomaly_refresh import read_anomalies, run_anomaly_refresh
from ledgerlens.streaming.ledger_upsert import current_from_state, read_state, run_ledger_upsert
from ledgerlens.streaming.statement_ingest import (TABLE_COLUMNS, latest_slices, read_statements,
                                                   run_statement_ingest)


AMOUNT = "decimal(28,2)"  # a cell with a longer number counts as empty and is listed as an issue


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{job}-{uuid.uuid4().hex[:12]}")


def ledger_upsert_stream(spark: SparkSession, base: str) -> DataFrame:
    """Current lines kept by the upsert stream over the whole extract."""
    work = new_run_dir(spark, "ledger_upsert")
    state = run_ledger_upsert(spark, tables.table_path(base, tables.LEDGER_LINES), work)
    return current_from_state(read_state(spark, state))


def anomaly_refresh_stream(spark: SparkSession, base: str) -> DataFrame:
    """Anomaly table kept by the refresh stream over the whole extract."""
    work = new_run_dir(spark, "anomaly_refresh")
    rules = correlation.normalise_rules(tables.corr_rules(spark, base))
    table = run_anomaly_refresh(spark, tables.table_path(base, tables.LEDGER_LINES), rules, work)
    return read_anomalies(spark, table)


def incremental_statement_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Statement table kept by the ingest stream over all submitted workbooks."""
    work = new_run_dir(spark, "statement_ingest")
    table = run_statement_ingest(spark, tables.table_path(base, tables.STATEMENT_SHEET_ROWS), work)
    return read_statements(spark, table).select(
        "subsidiary", "statement", "account_code", "account_name", "period", "amount", "source_file")


def restated_statements(sheets: StatementSheets) -> DataFrame:
    """Statement table of one batch of workbooks: latest workbook per slice."""
    arrived = sheets.rows.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
    return latest_slices(sheets.totals().join(arrived, "source_file").select(*TABLE_COLUMNS))


def statement_run_anomalies(spark: SparkSession, sheets: StatementSheets, norm_rules: DataFrame,
                            thresholds: DataFrame | None, th: Thresholds = DEFAULTS) -> DataFrame:
    """Every rule over the restated statements, thresholds per subsidiary."""
    stm = restated_statements(sheets)
    lines = stm.select("subsidiary", "statement", "account_code", "account_name",
                       F.lit(None).cast("string").alias("customer"), "period",
                       F.col("amount").try_cast(AMOUNT).alias("amount"))
    cust = sheets.customer_revenue()
    # Customer detail lines of the same winning workbooks.
    winners = stm.filter(F.col("statement") == "PL").select("subsidiary", "period", "source_file").distinct()
    cust_lines = (cust.join(winners, ["subsidiary", "period", "source_file"], "left_semi")
                      .select("subsidiary", F.lit("PL").alias("statement"),
                              F.lit("511").alias("account_code"), F.lit(None).cast("string").alias("account_name"),
                              "customer", "period", F.col("revenue").try_cast(AMOUNT).alias("amount")))
    lg = Ledger(current=lines, rules=norm_rules, th=th, materialized=True)
    return ledger_anomalies(lg, th, customer_lines=cust_lines, thresholds=thresholds)


def statement_anomaly_run(spark: SparkSession, base: str) -> DataFrame:
    """Whole monthly run over submitted workbooks, rules and threshold settings.

    Workbooks are cleaned and totalled; per subsidiary, statement and month
    the latest submission wins; every movement, margin, customer,
    correlation and accounting rule runs with the thresholds resolved for
    each subsidiary; severities are graded; the anomaly table is written
    partitioned by subsidiary and returned.
    """
    sheets = StatementSheets(tables.statement_sheet_rows(spark, base), materialized=True)
    norm = correlation.normalise_rules(tables.corr_rules(spark, base))
    subs = sheets.names().select("subsidiary").distinct()
    resolved = settings.resolve_thresholds(tables.threshold_settings(spark, base), subs)
    wide = settings.thresholds_wide(resolved)
    anoms = statement_run_anomalies(spark, sheets, norm, wide)
    work = new_run_dir(spark, "statement_run")
    out = os.path.join(work, "anomalies")
    anomalies.write_anomalies(anoms, out)
    too_long = sheets.clean().filter(F.col("amount").try_cast(AMOUNT).isNull()).select(
        "source_file", "sheet", F.lit("amount_too_long").alias("issue")).distinct()
    sheets.issues().unionByName(too_long).write.mode("overwrite").parquet(os.path.join(work, "ingest_issues"))
    return sinks.read_table(spark, out)


def workbook_anomalies(spark: SparkSession, sheets: StatementSheets, norm_rules: DataFrame,
                       th: Thresholds = DEFAULTS) -> DataFrame:
    """Every upload-run rule applied to each workbook on its own, with its source file."""
    totals = sheets.totals()
    pl_periods = sheet_rules.workbook_periods(sheets.periods(), PL_SHEET)
    mv = sheet_rules.sheet_movement_rules(totals, th)
    gm = sheet_rules.sheet_gross_margin_drop(totals, pl_periods, sheets.names(), th)
    cv = sheet_rules.sheet_customer_variance(sheets.customer_revenue(), pl_periods, th)
    cb = sheet_rules.sheet_correlation_break(totals, norm_rules, th).join(sheets.names(), "source_file", "left")
    acc = sheet_rules.sheet_accounting_anomalies(totals, th)
    cols = {"source_file": "string", "subsidiary": "string", "rule_source": "string", "statement": "string",
            "rule_id": "bigint", "account_code": "string", "account": "string", "period": "date", "pct_change": "double",
            "abs_change": "double", "trigger": "string", "cause": "string", "status": "string", "notes": "string"}

    def common(rows: DataFrame, source: str) -> DataFrame:
        rows = rows.withColumn("rule_source", F.lit(source))
        return rows.select(*(F.col(c).cast(t).alias(c) if c in rows.columns else F.lit(None).cast(t).alias(c)
                             for c, t in cols.items()))

    parts = [
        common(mv, "movement").withColumn("rule_source", F.when(F.col("statement") == "BS", "bs_movement").otherwise("pl_movement")),
        common(gm, "gross_margin_drop"),
        common(cv.withColumn("cause", F.lit(CAUSE_CUSTOMER)), "customer_revenue_variance"),
        common(cb, "correlation_break"),
        common(acc, "accounting_anomalies"),
    ]
    return anomalies.with_severity(anomalies.union_all(parts), th, signed=False)


def folder_batch_with_archive(spark: SparkSession, base: str) -> DataFrame:
    """Process every waiting workbook on its own; write per-file and consolidated
    anomalies with the source file, a per-subsidiary summary, and an archive copy.

    Input files are copied to the archive table, never moved or deleted.
    """
    raw = tables.statement_sheet_rows(spark, base)
    sheets = StatementSheets(raw, materialized=True)
    norm = correlation.normalise_rules(tables.corr_rules(spark, base))
    work = new_run_dir(spark, "folder_batch")
    consolidated = os.path.join(work, "consolidated")
    workbook_anomalies(spark, sheets, norm).write.mode("overwrite").parquet(consolidated)
    cons = spark.read.parquet(consolidated)
    sinks.write_table(cons, os.path.join(work, "per_file"), ["source_file"])
    (cons.groupBy("subsidiary").agg(F.count(F.lit(1)).alias("anomalies"),
                                    F.coalesce(F.sum("abs_change"), F.lit(0.0)).alias("abs_change_total"))
         .write.mode("overwrite").parquet(os.path.join(work, "summary_by_subsidiary")))
    sheets.issues().write.mode("overwrite").parquet(os.path.join(work, "ingest_issues"))
    raw.write.mode("overwrite").parquet(os.path.join(work, "archive"))
    return cons


def resubmission_followup(spark: SparkSession, base: str) -> DataFrame:
    """What became of each finding in the resubmission of its workbook."""
    sheets = StatementSheets(tables.statement_sheet_rows(spark, base), materialized=True)
    norm = correlation.normalise_rules(tables.corr_rules(spark, base))
    found = sinks.run_folder(spark, "workbook_anomalies")
    sinks.write_table(workbook_anomalies(spark, sheets, norm), found)
    return reviews.resubmission_followup(sinks.read_table(spark, found), sheet_checks.submissions(sheets.raw), sheets.totals())

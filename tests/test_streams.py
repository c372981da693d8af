"""Streams: any batch split and a restart give the batch result."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import diff_rows, spark_rows
from ledgerlens.operators import correlation
from ledgerlens.plans import ledger_jobs
from ledgerlens.sources import tables
from ledgerlens.streaming.anomaly_refresh import read_anomalies, run_anomaly_refresh
from ledgerlens.streaming.ledger_upsert import current_from_state, read_state, run_ledger_upsert


def _split_by_load_time(spark, folder, parts):
    """Copies the extract into ``parts`` files ordered by loaded_at (a stream of drops)."""
    raw = tables.ledger_lines(spark, folder)
    drops = tempfile.mkdtemp(prefix="ledger-drops-")
    ranked = raw.withColumn("__p", F.ntile(parts).over(Window.orderBy("loaded_at")))
    for p in range(1, parts + 1):
        ranked.filter(ranked["__p"] == p).drop("__p").coalesce(1).write.parquet(
            os.path.join(drops, f"drop-{p:02d}"))
    return drops


def test_upsert_stream_equals_batch_load_with_restart(spark, sf0001):
    drops = _split_by_load_time(spark, sf0001, 4)
    work = tempfile.mkdtemp(prefix="ledger-upsert-")
    # One drop per batch; the second run restarts from the checkpoint and
    # finds nothing new, so nothing may change.
    run_ledger_upsert(spark, drops, work, max_files_per_trigger=1)
    state = run_ledger_upsert(spark, drops, work, max_files_per_trigger=1)
    got = current_from_state(read_state(spark, state))
    want = ledger_jobs.ledger_load(spark, sf0001)
    cols = want.columns
    assert diff_rows(spark_rows(got, cols), spark_rows(want, cols)) is None


def test_anomaly_refresh_equals_batch(spark, sf0001):
    drops = _split_by_load_time(spark, sf0001, 3)
    work = tempfile.mkdtemp(prefix="anomaly-refresh-")
    rules = correlation.normalise_rules(tables.corr_rules(spark, sf0001))
    table = run_anomaly_refresh(spark, drops, rules, work, max_files_per_trigger=1)
    got = read_anomalies(spark, table)
    want = ledger_jobs.all_ledger_anomalies(spark, sf0001)
    cols = want.columns
    assert diff_rows(spark_rows(got, cols), spark_rows(want, cols)) is None


def test_statement_ingest_equals_batch_rule(spark, sf0001):
    """Workbooks taken one file per batch, in arrival order, give the one-batch result."""
    from ledgerlens.operators.sheet_clean import StatementSheets
    from ledgerlens.plans.stream_jobs import restated_statements
    from ledgerlens.streaming.statement_ingest import read_statements, run_statement_ingest

    raw = tables.statement_sheet_rows(spark, sf0001)
    drops = tempfile.mkdtemp(prefix="workbook-drops-")
    files = [r.source_file for r in raw.groupBy("source_file").agg(F.max("received_at").alias("t"))
             .orderBy("t", "source_file").collect()]
    for i, f in enumerate(files):
        raw.filter(F.col("source_file") == f).coalesce(1).write.parquet(os.path.join(drops, f"drop-{i:03d}"))
    work = tempfile.mkdtemp(prefix="statement-ingest-")
    table = run_statement_ingest(spark, drops, work, max_files_per_trigger=3)
    cols = ["subsidiary", "statement", "account_code", "account_name", "period", "amount", "source_file"]
    got = read_statements(spark, table).select(*cols)
    want = restated_statements(StatementSheets(raw)).select(*cols)
    assert diff_rows(spark_rows(got, cols), spark_rows(want, cols)) is None

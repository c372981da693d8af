"""Statement table kept current from newly arriving workbooks (a stream).

Each micro-batch holds whole workbooks (the rows of a file arrive together).
The batch's workbooks are cleaned and totalled on their own; the statement
table then keeps, for every (subsidiary, statement, month) slice, only the
rows of the workbook with the greatest (received_at, source_file) among all
workbooks that delivered that slice so far: a later submission restates the
slices it carries and leaves the others alone.

Storage: a batch writes the values of its own workbooks, and readers pick the
latest workbook of each slice (see ``change_table``).  Problem sheets (see ``ingest_issues``) are appended to an issues
table per batch and never stop the stream.  Processed input rows are copied
to an archive table per batch; input files are never moved or deleted (the
stream checkpoint already guarantees each file is taken once).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.operators.sheet_clean import StatementSheets
from ledgerlens.sources.tables import SHEET_ROWS_SCHEMA
from ledgerlens.streaming.change_table import ChangeTable
from ledgerlens.streaming.ledger_upsert import stream_parquet

TABLE_COLUMNS = ["subsidiary", "statement", "account_code", "account_name", "period", "amount",
                 "source_file", "received_at"]
TABLE_SCHEMA = ("subsidiary string, statement string, account_code string, account_name string, period date, "
                "amount double, source_file string, received_at timestamp")
SLICE = ["subsidiary", "statement", "period"]


def workbook_totals(rows: DataFrame):
    """Account values of the given workbooks with their arrival time, and their issues."""
    sheets = StatementSheets(rows)
    arrived = sheets.rows.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
    return sheets.totals().join(arrived, "source_file"), sheets.issues()


def latest_slices(rows: DataFrame) -> DataFrame:
    """Keep, per (subsidiary, statement, month), only the latest workbook's rows."""
    w = Window.partitionBy(*SLICE)
    best = F.max(F.struct("received_at", "source_file")).over(w)
    # A workbook delivered again with identical rows leaves identical copies;
    # one row per account and slice remains.
    return (rows.withColumn("__best", best)
                .filter((F.col("received_at") == F.col("__best.received_at"))
                        & (F.col("source_file") == F.col("__best.source_file")))
                .drop("__best")
                .dropDuplicates(SLICE + ["account_code"]))


def statement_table(spark: SparkSession, path: str) -> ChangeTable:
    """Account values of the latest workbook of every slice."""
    return ChangeTable(spark, path, TABLE_SCHEMA, latest_slices)


def merge_workbooks(batch: DataFrame, table: ChangeTable, workdir: str, batch_id: int) -> None:
    totals, issues = workbook_totals(batch)
    (issues.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
           .parquet(os.path.join(workdir, "issues", f"batch={batch_id}")))
    table.write(totals.select(*TABLE_COLUMNS), batch_id)
    batch.write.mode("overwrite").parquet(os.path.join(workdir, "archive", f"batch={batch_id}"))


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """The statement table kept by the ingest stream; also when no workbook was usable yet."""
    return statement_table(spark, path).table()


def run_statement_ingest(spark: SparkSession, source: str, workdir: str,
                         max_files_per_trigger: int | None = None) -> str:
    """Take in every workbook file present under ``source``; returns the table path."""
    reader = spark.readStream.schema(SHEET_ROWS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = stream_parquet(spark, reader, source)
    table = statement_table(spark, os.path.join(workdir, "statements"))
    q = (stream.writeStream
               .foreachBatch(lambda b, i: merge_workbooks(b, table, workdir, i))
               .option("checkpointLocation", os.path.join(workdir, "checkpoint"))
               .trigger(availableNow=True).start())
    q.awaitTermination()
    return table.path

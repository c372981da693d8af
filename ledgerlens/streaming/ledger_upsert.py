"""Current-lines table kept up to date from the ledger extract read as a stream.

The state keeps, per line, its version with the greatest ``loaded_at``
*including voids and invalid versions* (they are tombstones, so an older version
arriving later cannot bring a line back).  The table of current lines is the
state without tombstones.

Storage: each batch writes one folder with the lines that it changed (see
``change_table``), so it writes about its own size, however large the ledger
is.  Every changed line carries the version it had before.  What is summed up
from the ledger can thus be corrected by differences, without another look at
the lines of earlier batches (see ``anomaly_refresh``).

Restarts: the stream's checkpoint records which input files were taken and
which batches committed.  A batch replayed after a failure compares its rows
with the state before it and writes the same folder again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.text import blank_to_null, strip_ws
from ledgerlens.sources import ledger
from ledgerlens.sources.tables import LEDGER_LINES_SCHEMA
from ledgerlens.streaming.change_table import ChangeTable

VERSION = ("subsidiary", "statement", "account_code", "account_name", "customer", "period", "amount",
           "loaded_at", "is_void")
STATE_COLUMNS = ("line_id", *VERSION)
CURRENT_COLUMNS = list(STATE_COLUMNS[:-1])
STATE_SCHEMA = LEDGER_LINES_SCHEMA.replace(", memo string", "")
CHANGE_SCHEMA = STATE_SCHEMA + f", before struct<{STATE_SCHEMA.partition(', ')[2]}>"


def normalise_batch(batch: DataFrame) -> DataFrame:
    """Rows of a batch with trimmed code and customer, valid or not."""
    return batch.filter("line_id is not null and loaded_at is not null").select(
        "line_id", "subsidiary", "statement", strip_ws(F.col("account_code")).alias("account_code"),
        "account_name", blank_to_null(F.col("customer")).alias("customer"), "period", "amount",
        "loaded_at", "is_void")


def stream_parquet(spark: SparkSession, reader, path: str) -> DataFrame:
    """Streaming read of a Parquet table given as a folder or as one file.

    A file source watches folders; a table stored as a single file is read
    through its folder with a file-name filter.
    """
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    # A landing folder may hold one sub-folder per delivery.
    return reader.option("recursiveFileLookup", "true").parquet(path)


def line_state(spark: SparkSession, path: str) -> ChangeTable:
    """The newest version of every line met so far, valid or not, voids included."""
    def newest(changes: DataFrame) -> DataFrame:
        versions = ledger.latest_versions(changes, VERSION)
        return versions.withColumn("before", F.lit(None).cast(changes.schema["before"].dataType))

    return ChangeTable(spark, path, CHANGE_SCHEMA, newest)


def merge_batch(batch: DataFrame, state: ChangeTable, batch_id: int) -> None:
    """Writes the lines of which the batch has a newer version than the state before it."""
    rows = normalise_batch(batch)
    known = state.changes(before=batch_id).join(rows.select("line_id").distinct(), "line_id", "left_semi")
    both = known.select(*STATE_COLUMNS, F.lit(True).alias("known")).unionByName(
        rows.select(*STATE_COLUMNS, F.lit(False).alias("known")))
    version = F.struct(*VERSION)
    found = both.groupBy("line_id").agg(
        F.max_by(version, "loaded_at").alias("v"),
        F.max_by(F.when(F.col("known"), version), F.when(F.col("known"), F.col("loaded_at"))).alias("before"))
    newer = F.col("before").isNull() | (F.col("v.loaded_at") > F.col("before.loaded_at"))
    state.write(found.filter(newer).select("line_id", "v.*", "before"), batch_id)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the state under ``path``."""
    return line_state(spark, path).table().select(*STATE_COLUMNS)


def current_from_state(state: DataFrame) -> DataFrame:
    return ledger.live(state).select(*CURRENT_COLUMNS)


def run_ledger_upsert(spark: SparkSession, source: str, workdir: str,
                      max_files_per_trigger: int | None = None, on_batch=None) -> str:
    """Run the upsert stream over ``source`` until all present files are taken.

    ``workdir`` holds the state and the stream checkpoint; a later call with
    the same ``workdir`` continues where the last one stopped.
    ``on_batch(changes, batch_id)`` runs after each merge with the lines that
    the batch changed.  Returns the path of the state.
    """
    path = os.path.join(workdir, "state")
    state = line_state(spark, path)
    reader = spark.readStream.schema(LEDGER_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = stream_parquet(spark, reader, source)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, state, batch_id)
        if on_batch is not None:
            on_batch(state.batch(batch_id), batch_id)

    q = (stream.writeStream.foreachBatch(each)
               .option("checkpointLocation", os.path.join(workdir, "checkpoint"))
               .trigger(availableNow=True).start())
    q.awaitTermination()
    return path

"""Writing result tables.

A result table is a Parquet folder, optionally partitioned, plus its schema
as JSON in ``_schema.json`` beside the data.  The schema file makes an empty
result a readable table with every column (a partitioned write of no rows
leaves no data file to infer it from), and lets readers keep the column
order of the job instead of the partition-last order of the folder layout.

Before a partitioned write the rows are rebalanced by the partition
columns (Spark's ``rebalance`` hint): rows of one partition value meet in
few tasks, so the table is not cut into tasks x values small files, and
adaptive execution splits a hot value (one subsidiary may hold a third of
the rows) over several tasks and merges small ones.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerlens.session import checkpoint_dir

SCHEMA_FILE = "_schema.json"


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def _read_text(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_table(df: DataFrame, path: str, partition_by=()) -> None:
    """Write ``df`` to ``path`` (overwrite), partitioned by ``partition_by``."""
    parts = list(partition_by)
    if parts:
        df_out = df.hint("rebalance", *parts).sortWithinPartitions(*parts)
    else:
        df_out = df
    w = df_out.write.mode("overwrite")
    if parts:
        w = w.partitionBy(*parts)
    w.parquet(path)
    _write_text(df.sparkSession, os.path.join(path, SCHEMA_FILE), df.schema.json())


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``write_table``, with its original columns and order."""
    schema = StructType.fromJson(json.loads(_read_text(spark, os.path.join(path, SCHEMA_FILE))))
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` in the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{job}-{uuid.uuid4().hex[:12]}")


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def finished_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` whose write has ended; none if ``path`` does not exist."""
    fs, p = _file_system(spark, path)
    if not fs.exists(p):
        return []
    folders = [status.getPath() for status in fs.listStatus(p) if status.isDirectory()]
    return sorted(f.getName() for f in folders if fs.exists(_file_system(spark, f"{path}/{f.getName()}/_SUCCESS")[1]))


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, p = _file_system(spark, path)
    return fs.getContentSummary(p).getLength()


def remove_made(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has written in this run."""
    fs, p = _file_system(spark, path)
    fs.delete(p, True)

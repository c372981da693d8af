"""Shared table helpers of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources import sinks


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of an input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a re-read instead of the work before it.
    """
    path = sinks.run_folder(df.sparkSession, name)
    sinks.write_table(df, path)
    return sinks.read_table(df.sparkSession, path)

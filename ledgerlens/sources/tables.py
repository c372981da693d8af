"""Reading the input tables.

Each input is a Parquet dataset named after the table inside a base folder
(``<base>/ledger_lines.parquet`` and so on).  Callers always pass the folder;
nothing here knows where data lives.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LEDGER_LINES = "ledger_lines"
STATEMENT_SHEET_ROWS = "statement_sheet_rows"
REVENUE_SHEET_ROWS = "revenue_sheet_rows"
CORR_RULES = "corr_rules"
THRESHOLD_SETTINGS = "threshold_settings"

LEDGER_LINES_SCHEMA = (
    "line_id bigint, subsidiary string, statement string, account_code string, "
    "account_name string, customer string, period date, amount decimal(18,2), "
    "is_void boolean, loaded_at timestamp, memo string")
SHEET_ROWS_SCHEMA = (
    "source_file string, sheet string, row_idx bigint, cells array<string>, "
    "received_at timestamp")
CORR_RULES_SCHEMA = (
    "rule_id bigint, left_patterns string, right_patterns string, cause string, "
    "relation string")
THRESHOLD_SETTINGS_SCHEMA = (
    "setting_key string, subsidiary string, value string, updated_at timestamp")


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table of a base folder."""
    return spark.read.parquet(table_path(base, name))


def ledger_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, LEDGER_LINES)


def statement_sheet_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, STATEMENT_SHEET_ROWS)


def revenue_sheet_rows(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, REVENUE_SHEET_ROWS)


def corr_rules(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CORR_RULES)


def threshold_settings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, THRESHOLD_SETTINGS)

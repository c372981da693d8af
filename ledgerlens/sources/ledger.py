"""Current lines of the ledger extract.

The extract delivers every version of a posted line; a later ``loaded_at``
carries a corrected amount or a void, and some versions arrive twice as
identical rows.  The current state of a line is its version with the greatest
``loaded_at``; a line whose current version is a void is gone.

Plan: one aggregation keyed by ``line_id`` (``max_by`` over ``loaded_at``).
Map-side partial aggregation collapses repeated deliveries before the shuffle,
so even a line delivered very many times never gathers its copies in one
task.  Only the columns a job needs are carried through the shuffle; ``memo``
(free text up to thousands of characters) is never read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.text import blank_to_null, strip_ws

CURRENT_COLUMNS = ("line_id", "subsidiary", "statement", "account_code",
                   "account_name", "customer", "period", "amount", "loaded_at")


REQUIRED = ("subsidiary", "statement", "period", "is_void")  # checked on the newest version


def version_problem() -> Column:
    """Reason a version cannot be the state of its line, or null when it is valid."""
    return (F.when(F.col("is_void").isNull(), F.lit("null is_void"))
             .when(F.col("subsidiary").isNull(), F.lit("null subsidiary"))
             .when(F.col("statement").isNull() | ~F.col("statement").isin("BS", "PL"),
                   F.lit("statement not BS or PL"))
             .when(F.col("period").isNull(), F.lit("null period"))
             .when(F.dayofmonth("period") != 1, F.lit("period not first of month")))


def validity_problem() -> Column:
    """Reason a delivered row cannot be loaded, or null when it is valid."""
    return (F.when(F.col("line_id").isNull(), F.lit("null line_id"))
             .when(F.col("loaded_at").isNull(), F.lit("null loaded_at"))
             .otherwise(version_problem()))


def quarantined_rows(raw: DataFrame) -> DataFrame:
    """Rows set aside by validation, with the reason."""
    return raw.withColumn("reason", validity_problem()).filter(F.col("reason").isNotNull())


def latest_versions(rows: DataFrame, columns) -> DataFrame:
    """Per line_id its version with the greatest loaded_at, valid or not.

    Rows without line_id or loaded_at belong to no line's history.
    """
    return (rows.filter("line_id is not null and loaded_at is not null").groupBy("line_id")
                .agg(F.max_by(F.struct(*columns), "loaded_at").alias("v")).select("line_id", "v.*"))


def live(versions: DataFrame) -> DataFrame:
    """Lines whose newest version is valid and no void.

    An invalid newest version takes its line out until a valid one arrives;
    the version before it is outdated and never comes back.
    """
    return versions.filter(version_problem().isNull() & ~F.col("is_void"))


def current_lines(raw: DataFrame, columns=("subsidiary", "statement", "account_code",
                                            "period", "amount")) -> DataFrame:
    """One row per live line: its latest version, voids and invalid versions removed.

    ``account_code`` and ``customer`` are trimmed of surrounding white space;
    a customer that is empty after trimming becomes null.  ``columns`` picks
    what the caller needs besides ``line_id``.
    """
    wanted = [c for c in columns if c != "line_id"]
    latest = live(latest_versions(raw, dict.fromkeys([*wanted, *REQUIRED])))
    if "account_code" in wanted:
        latest = latest.withColumn("account_code", strip_ws(F.col("account_code")))
    if "customer" in wanted:
        latest = latest.withColumn("customer", blank_to_null(F.col("customer")))
    return latest.select("line_id", *wanted)


def load_ledger(raw: DataFrame) -> DataFrame:
    """Table of current lines with the columns of the loaded ledger."""
    return current_lines(raw, columns=CURRENT_COLUMNS)


def write_current_lines(current: DataFrame, path: str) -> None:
    """Write current lines partitioned by statement and subsidiary."""
    from ledgerlens.sources.sinks import write_table
    write_table(current, path, ["statement", "subsidiary"])

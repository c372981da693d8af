"""Checks of submitted workbooks against themselves and their earlier submissions.

``total_differences`` compares an account's reported total with its details,
which the totals used by all rules trust.  ``restatements`` lists what each
resubmitted workbook changed.  Both work on the cleaned rows of
``ledgerlens.operators.sheet_clean`` and shuffle by workbook and account.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import TOTAL_WORDS
from ledgerlens.sources.sheets import statement_of

LEAST_DIFFERENCE = 1.0  # in the sheet's currency; smaller differences are rounding


def total_differences(clean: DataFrame, names: DataFrame, least: float = LEAST_DIFFERENCE) -> DataFrame:
    """Accounts and months whose coded total rows differ from the sum of their details.

    Total rows without a code are neither; an account without a coded total
    row or without a detail row of its own never appears.
    """
    low = F.lower("customer")
    uncoded_total = F.coalesce(reduce(lambda a, b: a | b, [low.startswith(word) for word in TOTAL_WORDS]),
                               F.lit(False))
    detail = ~F.col("is_total") & ~uncoded_total
    sums = clean.groupBy("source_file", "sheet", "account_code", "period").agg(
        F.sum(F.when(F.col("is_total"), F.col("amount"))).alias("total"),
        F.sum(F.when(detail, F.col("amount"))).alias("details"),
        F.count(F.when(detail & ~F.col("had_own_code"), 1)).alias("detail_rows"))
    difference = F.col("total") - F.col("details")
    found = sums.filter((F.col("detail_rows") >= 1) & (F.abs(difference) >= least))
    return found.join(names, "source_file", "left").select(
        "source_file", "subsidiary", statement_of(F.col("sheet")).alias("statement"), "account_code",
        "period", "total", "details", difference.alias("difference"), "detail_rows")


def submissions(rows: DataFrame) -> DataFrame:
    """Every resubmitted workbook (``new_file``) with the submission right before it (``old_file``).

    Submissions of one workbook have the same file name but for '_v' and a
    number before the extension; they are ordered by arrival, then by name.
    """
    files = rows.groupBy("source_file").agg(F.max("received_at").alias("received_at"))
    workbook = F.regexp_replace("source_file", r"_v[0-9]+(\.[^.]*)?$", "$1")
    order = Window.partitionBy("workbook").orderBy("received_at", "source_file")
    return (files.withColumn("workbook", workbook)
                 .select(F.col("source_file").alias("new_file"), F.lag("source_file").over(order).alias("old_file"))
                 .filter(F.col("old_file").isNotNull()))


def restatements(totals: DataFrame, pairs: DataFrame, names: DataFrame,
                 least: float = LEAST_DIFFERENCE) -> DataFrame:
    """Account values per month that a resubmission changed, added or left out.

    ``pairs`` are those of ``submissions``.  A statement counts only when both
    submissions have values for it, so a missing sheet is no change.
    """
    roles = pairs.select("new_file", "old_file", F.explode(F.array(
        F.struct(F.col("new_file").alias("source_file"), F.lit(True).alias("is_new")),
        F.struct(F.col("old_file").alias("source_file"), F.lit(False).alias("is_new")))).alias("r"))
    roles = roles.select("new_file", "old_file", "r.source_file", "r.is_new")
    values = (totals.join(roles, "source_file")
              .groupBy("new_file", "old_file", "statement", "account_code", "period").agg(
                  F.max(F.when(~F.col("is_new"), F.col("amount"))).alias("old_amount"),
                  F.max(F.when(F.col("is_new"), F.col("amount"))).alias("new_amount")))
    statement = Window.partitionBy("new_file", "statement")
    both = values.select("*", F.count("old_amount").over(statement).alias("olds"),
                         F.count("new_amount").over(statement).alias("news")).filter("olds > 0 AND news > 0")
    change = F.coalesce("new_amount", F.lit(0.0)) - F.coalesce("old_amount", F.lit(0.0))
    one_sided = F.col("old_amount").isNull() | F.col("new_amount").isNull()
    subsidiaries = names.select(F.col("source_file").alias("new_file"), "subsidiary")
    return both.filter(one_sided | (F.abs(change) >= least)).join(subsidiaries, "new_file", "left").select(
        "new_file", "old_file", "subsidiary", "statement", "account_code", "period",
        "old_amount", "new_amount", change.alias("change"))

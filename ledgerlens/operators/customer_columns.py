"""Customers of sheets that have a customer column under a name of their own.

The label row is the first row with a month; the row above it holds the column
names, and the leftmost one that sounds like a customer marks the column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULTS, Thresholds
from ledgerlens.functions import text as T
from ledgerlens.operators.sheet_clean import SHEET, subsidiary_names
from ledgerlens.operators.sheet_rules import customer_swings

# A column whose name contains one of these words holds customers.
CUSTOMER_WORDS = ("customer", "khách", "khach", "client", "buyer", "entity", "company", "subsidiary", "logistics")


def month_columns(rows: DataFrame) -> DataFrame:
    """Month columns of each sheet's label row (``label_row``); of a repeated month the leftmost."""
    cells = rows.select(*SHEET, "row_idx", F.posexplode("cells").alias("col_pos", "label"))
    # A month label has a year of two digits or more and is not a bare number.
    possible = cells.filter((F.col("col_pos") >= 1) & F.col("label").rlike("[0-9]{2}") & F.col("label").rlike("[^0-9]"))
    months = T.with_period(possible, "label").filter(F.col("period").isNotNull())
    per_row = months.groupBy(*SHEET, "row_idx", "period").agg(F.min("col_pos").alias("col_pos"))
    row = per_row.groupBy(*SHEET, "row_idx").agg(F.collect_list(F.struct("col_pos", "period")).alias("months"))
    return row.groupBy(*SHEET).agg(F.min("row_idx").alias("label_row"), F.min_by("months", "row_idx").alias("months"))


def customer_column_variance(rows: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    """Revenue swings per customer and month; sheets without a customer column give no rows."""
    sheet = Window.partitionBy(*SHEET).orderBy("row_idx")
    whole = sheet.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = rows.join(month_columns(rows), SHEET)
    names = F.first(F.when(F.col("row_idx") == F.col("label_row") - 1, F.col("cells")), ignorenulls=True).over(whole)

    def is_customer(name):
        return F.coalesce(reduce(lambda a, b: a | b, [F.lower(name).contains(w) for w in CUSTOMER_WORDS]), F.lit(False))

    column = F.get(F.filter(F.transform("names", lambda name, i: F.struct(i.alias("pos"), name.alias("name"))),
                            lambda c: is_customer(c["name"])), F.lit(0))
    body = (placed.withColumn("names", names).withColumn("column", column)
                  .filter((F.col("row_idx") > F.col("label_row")) & F.col("column").isNotNull()))
    account = F.last(T.descriptor_code(F.get("cells", F.lit(0))), ignorenulls=True).over(
        sheet.rowsBetween(Window.unboundedPreceding, 0))
    customer = T.strip_ws(F.get("cells", F.col("column.pos")))
    sales = body.select("source_file", "cells", "months", T.strip_ws(F.col("column.name")).alias("customer_column"),
                        customer.alias("customer"), account.alias("account_code")).filter(
        F.col("account_code").startswith("511") & ~F.col("customer").isin("", "nan")
        & ~F.col("customer").startswith("Total"))
    values = sales.select("source_file", "customer_column", "customer", "cells", F.explode("months").alias("m"))
    # Every row has every month of its sheet, so no month of a customer is missing.
    revenue = values.groupBy("source_file", "customer_column", "customer", F.col("m.period").alias("period")).agg(
        F.sum(T.parse_amount_lenient(F.get("cells", F.col("m.col_pos")))).alias("amount"))
    named = revenue.join(subsidiary_names(rows), "source_file")
    return customer_swings(named, th, ["source_file", "subsidiary", "customer_column", "customer"])

"""Raw exported sheets: one row per sheet row, cells as an array of texts.

A workbook arrives as rows ``(source_file, sheet, row_idx, cells)``.  A
workbook delivered twice gives identical rows; ``distinct_rows`` keeps one
copy per (source_file, sheet, row_idx).  Rows are dealt out by all three first,
so a workbook delivered very often is spread over the tasks row by row, and no
task sorts all rows of the part of the table that it has read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BS_SHEET = "BS Breakdown"
PL_SHEET = "PL Breakdown"
SHEET_STATEMENT = {BS_SHEET: "BS", PL_SHEET: "PL"}

ROW_KEY = ["source_file", "sheet", "row_idx"]


def distinct_rows(raw: DataFrame) -> DataFrame:
    """One row per (source_file, sheet, row_idx); copies are identical."""
    return (raw.repartition(*ROW_KEY).groupBy(*ROW_KEY)
               .agg(F.first("cells").alias("cells"), F.max("received_at").alias("received_at")))


def statement_of(sheet: F.Column) -> F.Column:
    return F.when(sheet == BS_SHEET, "BS").when(sheet == PL_SHEET, "PL")

"""Jobs over submitted statement workbooks (exported 'BS/PL Breakdown' sheets)."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import text as T
from ledgerlens.operators import correlation, reviews, sheet_checks, sheet_rules
from ledgerlens.operators.sheet_clean import StatementSheets
from ledgerlens.session import materialize
from ledgerlens.sources import sinks, tables
from ledgerlens.sources.sheets import PL_SHEET


def _sheets(spark: SparkSession, base: str) -> StatementSheets:
    return StatementSheets(tables.statement_sheet_rows(spark, base))


def sheet_subsidiary_name(spark: SparkSession, base: str) -> DataFrame:
    return _sheets(spark, base).names()


def sheet_header_row(spark: SparkSession, base: str) -> DataFrame:
    return _sheets(spark, base).header().select("source_file", "sheet", "header_row", "found", "desc_pos")


def period_label_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every label text of the header and label rows with the month it names."""
    s = _sheets(spark, base)
    h = s.header()
    texts = (h.select(F.posexplode("header_cells").alias("p", "label"))
              .unionByName(h.select(F.posexplode("label_cells").alias("p", "label")))
              .filter((F.col("p") >= 1) & F.col("label").isNotNull())
              .select("label").distinct())
    return T.with_period(texts, "label")


def sheet_period_columns(spark: SparkSession, base: str) -> DataFrame:
    return _sheets(spark, base).periods()


def account_code_name(spark: SparkSession, base: str) -> DataFrame:
    """Descriptor texts split into code and name, with total and section tags."""
    rows = tables.statement_sheet_rows(spark, base)
    d = rows.select(F.get(F.col("cells"), F.lit(0)).alias("descriptor")) \
            .filter(F.col("descriptor").isNotNull()).distinct()
    desc = F.col("descriptor")
    return d.select("descriptor", T.descriptor_code(desc).alias("code"),
                    T.descriptor_name(desc).alias("name"),
                    T.descriptor_is_total(desc).alias("is_total"),
                    T.descriptor_is_section(desc).alias("is_section"))


def amount_text_parse(spark: SparkSession, base: str) -> DataFrame:
    """Every amount text of the statement sheets with the number it reads as."""
    rows = tables.statement_sheet_rows(spark, base)
    t = (rows.select(F.posexplode("cells").alias("p", "text"))
             .filter((F.col("p") >= 1) & F.col("text").isNotNull()).select("text").distinct())
    return t.select("text", T.parse_amount(F.col("text")).alias("value"))


def sheet_clean_rows(spark: SparkSession, base: str) -> DataFrame:
    return _sheets(spark, base).clean()


def sheet_account_totals(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned statement values per workbook, written partitioned by statement and subsidiary."""
    out = sinks.run_folder(spark, "sheet_account_totals")
    sinks.write_table(_sheets(spark, base).totals(), out, ["statement", "subsidiary"])
    return sinks.read_table(spark, out)


def sheet_customer_revenue(spark: SparkSession, base: str) -> DataFrame:
    return _sheets(spark, base).customer_revenue()


def ingest_issues(spark: SparkSession, base: str) -> DataFrame:
    """Problems per workbook and sheet, written as a table beside the run's results."""
    out = sinks.run_folder(spark, "ingest_issues")
    sinks.write_table(_sheets(spark, base).issues(), out)
    return sinks.read_table(spark, out)


def sheet_movement_rules(spark: SparkSession, base: str) -> DataFrame:
    return sheet_rules.sheet_movement_rules(_sheets(spark, base).totals())


def sheet_gross_margin_drop(spark: SparkSession, base: str) -> DataFrame:
    s = _sheets(spark, base)
    return sheet_rules.sheet_gross_margin_drop(
        s.totals(), sheet_rules.workbook_periods(s.periods(), PL_SHEET), s.names())


def sheet_customer_variance(spark: SparkSession, base: str) -> DataFrame:
    s = _sheets(spark, base)
    return sheet_rules.sheet_customer_variance(
        s.customer_revenue(), sheet_rules.workbook_periods(s.periods(), PL_SHEET))


def sheet_correlation_break(spark: SparkSession, base: str) -> DataFrame:
    s = _sheets(spark, base)
    norm = correlation.normalise_rules(tables.corr_rules(spark, base))
    return sheet_rules.sheet_correlation_break(s.totals(), norm)


def sheet_accounting_anomalies(spark: SparkSession, base: str, first_month: datetime.date | None = None,
                               last_month: datetime.date | None = None) -> DataFrame:
    """Accounting checks on every submitted workbook, compared with its own months."""
    return sheet_rules.sheet_accounting_anomalies(_sheets(spark, base).totals(), first_month=first_month,
                                                  last_month=last_month)


def statement_total_check(spark: SparkSession, base: str) -> DataFrame:
    """Reported account totals that disagree with their detail rows."""
    s = _sheets(spark, base)
    return sheet_checks.total_differences(s.clean(), s.names())


def restatement_changes(spark: SparkSession, base: str) -> DataFrame:
    """What every resubmitted workbook changed against the submission before it."""
    s = _sheets(spark, base)
    return sheet_checks.restatements(s.totals().drop("subsidiary"), sheet_checks.submissions(s.raw), s.names())


def year_boundary_movements(spark: SparkSession, base: str) -> DataFrame:
    """Account movements from one fiscal year's workbooks to the next, by each workbook's last submission."""
    s = _sheets(spark, base)
    superseded = sheet_checks.submissions(s.raw).select(F.col("old_file").alias("source_file"))
    return reviews.year_boundary_movements(materialize(s.totals()), superseded)


def wide_statement_view(spark: SparkSession, base: str) -> DataFrame:
    """Each workbook's cleaned statement as accounts by months, one column per month.

    The month columns are the distinct months of all workbooks (bounded by
    the calendar), named 'YYYY-MM' so they sort in time order.
    """
    # The pivot looks for the months first, so the cleaned values are written once.
    t = materialize(_sheets(spark, base).totals().withColumn("month", F.date_format("period", "yyyy-MM")))
    return (t.groupBy("source_file", "subsidiary", "statement", "account_code", "account_name")
             .pivot("month").agg(F.first("amount")))

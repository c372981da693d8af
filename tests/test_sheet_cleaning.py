"""Statement-sheet cleaning on a small hand-built workbook."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from ledgerlens.operators import sheet_clean
from ledgerlens.operators.sheet_clean import StatementSheets, sheet_totals
from ledgerlens.sources.sheets import PL_SHEET

W = 4  # descriptor + three months
TS = datetime.datetime(2025, 1, 5, 10, 0)


def _rows(spark):
    pl = [
        ["Profit and loss 2024", None, None, None],
        ["Subsidiary: Company: ABC Trading", None, None, None],
        [None, None, None, None],
        ["Financial row", "Amount", "Amount", "Amount"],
        [None, "Jan-2024", "Feb-2024", "Mar-2024"],
        ["I. Revenue", None, None, None],
        ["5111 - Sales", None, None, None],
        ["Customer A", "1,000", "(200)", "300"],
        ["Customer B", "500", "-", "1.000.000"],
        [None, "5", "5", "5"],                      # blank descriptor row joins 5111
        ["Total - 5111 - Sales", "2,000", "100", "900"],
        ["6321 - Cost of goods", "700", "600", None],
        ["Total Cost", "1", "1", "1"],              # uncoded total adds to 6321
    ]
    bs = [
        ["Balance sheet 2024", None, None, None],
        ["Subsidiary: ABC", None, None, None],
        ["FINANCIAL ROW ", "Amount", "Amount", "Amount"],
        [None, "As of Jan-24", "As of Feb-24", "As of Feb-24"],   # repeated month label
        ["1111 - Cash", "10", "20", "30"],
    ]
    data = [("ABC_FS2024.xlsx", PL_SHEET, i, r, TS) for i, r in enumerate(pl)]
    data += [("ABC_FS2024.xlsx", "BS Breakdown", i, r, TS) for i, r in enumerate(bs)]
    data += [("ABC_FS2024.xlsx", PL_SHEET, 7, pl[7], TS)]            # a repeated row copy
    data += [("XYZ_01.xlsx", PL_SHEET, 0, ["no header here", None, None, None], TS)]
    return spark.createDataFrame(data, "source_file string, sheet string, row_idx bigint, "
                                       "cells array<string>, received_at timestamp")


def test_header_periods_and_names(spark):
    s = StatementSheets(_rows(spark))
    hdr = {(r.source_file, r.sheet): r for r in s.header().collect()}
    assert hdr[("ABC_FS2024.xlsx", PL_SHEET)].header_row == 3
    assert hdr[("ABC_FS2024.xlsx", "BS Breakdown")].header_row == 2
    assert hdr[("XYZ_01.xlsx", PL_SHEET)].found is False
    periods = {(r.sheet, r.col_pos): r.period for r in s.periods().collect()
               if r.source_file == "ABC_FS2024.xlsx"}
    assert periods[(PL_SHEET, 1)] == datetime.date(2024, 1, 1)
    assert ("BS Breakdown", 3) not in periods          # repeated month keeps the leftmost
    names = {r.source_file: (r.subsidiary, r.name_source) for r in s.names().collect()}
    assert names["ABC_FS2024.xlsx"] == ("ABC", "cell")  # BS sheet first
    assert names["XYZ_01.xlsx"] == ("XYZ", "file")
    issues = {(r.source_file, r.sheet, r.issue) for r in s.issues().collect()}
    assert ("ABC_FS2024.xlsx", "BS Breakdown", "duplicate_period") in issues
    assert ("XYZ_01.xlsx", "BS Breakdown", "missing_sheet") in issues
    assert ("XYZ_01.xlsx", PL_SHEET, "no_header") in issues
    assert ("XYZ_01.xlsx", PL_SHEET, "no_periods") in issues


def test_totals_prefer_coded_totals(spark):
    s = StatementSheets(_rows(spark))
    t = {(r.account_code, r.period.month): r.amount for r in s.totals().collect()
         if r.statement == "PL"}
    assert t[("5111", 1)] == 2000.0                  # the coded total, not the details
    assert t[("5111", 2)] == 100.0
    assert t[("6321", 1)] == 701.0                   # no coded total: all rows, incl. 'Total Cost'
    assert t[("6321", 3)] == 1.0                     # null cell reads 0
    clean = s.clean().filter(F.col("customer").isNotNull()).collect()
    cust = {(r.customer, r.period.month): r.amount for r in clean}
    assert cust[("Customer A", 2)] == -200.0         # parentheses are negative
    assert cust[("Customer B", 3)] == 0.0            # '1.000.000' is unreadable
    assert len([r for r in clean if r.customer == "Customer A"]) == 3   # the copy counts once
    rev = {(r.customer, r.period.month): r.revenue for r in s.customer_revenue().collect()}
    assert rev[("Customer A", 1)] == 1000.0


def test_totals_do_not_sort_the_long_rows(spark, capsys):
    columns = ("source_file string, sheet string, row_idx bigint, period date, account_code string, account_name string, "
               "had_own_code boolean, is_total boolean, customer string, amount double")
    row = lambda k, name, own, total, amount: (
        "a.xlsx", PL_SHEET, k, datetime.date(2024, 1, 1), "5111", name, own, total, None, amount)
    clean = spark.createDataFrame([row(9, "Later name", True, False, 4.0), row(7, "Sales", True, False, 1.0),
                                   row(8, "Sales", False, False, 2.0)], columns)
    totals = sheet_totals(clean)
    assert [(r.account_name, r.amount) for r in totals.collect()] == [("Sales", 7.0)]
    capsys.readouterr()
    totals.explain()
    first = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(" in line][-1]
    assert "HashAggregate" in first  # the other kind sorts all rows of a task in memory first


def test_more_rows_make_more_cleaning_tasks(spark, monkeypatch):
    # Made up: 40 workbooks, small enough for Spark to clean all in one task.
    copies = _rows(spark).crossJoin(spark.range(40)).withColumn("source_file", F.concat("id", "source_file")).drop("id")
    monkeypatch.setattr(sheet_clean, "ROWS_A_TASK", 20)
    rows = StatementSheets(copies).clean().groupBy(F.spark_partition_id()).count().collect()
    assert len(rows) > 10 and max(r["count"] for r in rows) < sum(r["count"] for r in rows) / 4


def test_tables_are_not_sorted_where_they_are_read(spark, capsys):
    sheets = StatementSheets(_rows(spark))
    capsys.readouterr()
    sheets.rows.explain()
    steps = capsys.readouterr().out.splitlines()
    lowest = lambda name: max(k for k, line in enumerate(steps) if name in line)
    assert lowest("Exchange") > lowest("Aggregate(")  # a task that reads has no bound on its rows
    sheets.names().explain()
    first = [line for line in capsys.readouterr().out.splitlines() if "Aggregate(" in line][-1]
    assert "HashAggregate" in first

"""Checks of statement workbooks and their resubmissions, with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

import ledgerlens
from ledgerlens.plans import sheet_jobs

OLD, NEW = "ABC_FS2024.xlsx", "ABC_FS2024_v2.xlsx"
JAN, FEB = datetime.date(2024, 1, 1), datetime.date(2024, 2, 1)
HEAD = [["Financial row", "Amount", "Amount"], [None, "Jan-2024", "Feb-2024"]]
SALES = [["5111 - Sales", None, None], ["Customer A", "100", "200"], ["Total Sales", "7", "7"]]
SHEETS = {
    (OLD, "PL Breakdown"): HEAD + SALES + [["Total - 5111 - Sales", "100", "250"], ["6321 - Cost", "60", "70"]],
    (NEW, "PL Breakdown"): HEAD + SALES + [["Total - 5111 - Sales", "100", "300"], ["6322 - Cost", "10", "20"]],
    (NEW, "BS Breakdown"): HEAD + [["1111 - Cash", "5", "6"]],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("statements"))
    data = [(file, sheet, i, cells, datetime.datetime(2024, 3, 2 if file == NEW else 1))
            for (file, sheet), rows in SHEETS.items() for i, cells in enumerate(rows)]
    spark.createDataFrame(data + data[:4], "source_file string, sheet string, row_idx bigint, cells array<string>, "
                                           "received_at timestamp").write.parquet(f"{base}/statement_sheet_rows.parquet")
    return base


def test_totals_that_disagree_with_details(spark, folder):
    rows = {tuple(r) for r in sheet_jobs.statement_total_check(spark, folder).collect()}
    assert rows == {(OLD, "ABC", "PL", "5111", FEB, 250.0, 200.0, 50.0, 1),
                    (NEW, "ABC", "PL", "5111", FEB, 300.0, 200.0, 100.0, 1)}


def test_restatements(spark, folder):
    rows = {tuple(r)[4:] for r in sheet_jobs.restatement_changes(spark, folder).collect()}
    assert rows == {("5111", FEB, 250.0, 300.0, 50.0),
                    ("6321", JAN, 60.0, None, -60.0), ("6321", FEB, 70.0, None, -70.0),
                    ("6322", JAN, None, 10.0, 10.0), ("6322", FEB, None, 20.0, 20.0)}


def test_main_runs_are_public():
    assert all(callable(getattr(ledgerlens, name)) for name in ledgerlens.__all__)

"""Reports on a small revenue-by-entity workbook, with results worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from ledgerlens.functions.formats import money
from ledgerlens.operators import entity_sheets
from ledgerlens.plans import entity_jobs
from ledgerlens.sources import tables

FILE = "ABC_REV2024.xlsx"
JAN, FEB = datetime.date(2024, 1, 1), datetime.date(2024, 2, 1)
ROWS = [
    ["Revenue by entity", None, None, None, None],
    ["Subsidiary: ABC Trading", None, None, None, None],
    ["Account description", "Entity", "Account code", None, None],
    [None, None, None, "Jan 2024", "Feb 2024"],
    ["5111 - Sales revenue", None, "5111", None, None],
    [None, "Anna", "5111", "5000000", "3000000"],
    [None, "Binh", "5111", "1000000", "1500000"],
    [None, "Total 5111", "5111", "6000000", "4500000"],
    ["6321 - Cost of goods", None, "6321", None, None],
    [None, "Anna", "6321", "2000000", "2400000"],
    ["5118 - Utilities revenue", None, "5118", None, None],
    [None, "Anna", "5118", "100", "200"],
    ["6328 - Utilities cost", None, "6328", None, None],
    [None, None, "6328", "50", "150"],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("revenue"))
    arrived = datetime.datetime(2024, 3, 1)
    data = [(FILE, "PL Breakdown", i, cells, arrived) for i, cells in enumerate(ROWS)]
    data += data[5:7]  # rows delivered twice count once
    data.append(("EMPTY_REV2024.xlsx", "PL Breakdown", 0, [None], arrived))
    spark.createDataFrame(data, "source_file string, sheet string, row_idx bigint, cells array<string>, "
                                "received_at timestamp").write.parquet(f"{base}/revenue_sheet_rows.parquet")
    return base


def test_all_grains_come_from_one_pass(spark, folder):
    lines = entity_sheets.sheet_lines(tables.revenue_sheet_rows(spark, folder).distinct())
    sums = entity_sheets.report_sums(lines, "total", "account", "entity").filter("period = '2024-01-01'").collect()
    assert {(r.grain, r.account, r.entity, r.revenue if r.grain == "total" else r.total) for r in sums} == {
        ("total", None, None, 8000100.0), ("account", "5111 - Sales revenue", None, 6e6),
        ("account", "6321 - Cost of goods", None, 2e6), ("account", "5118 - Utilities revenue", None, 100.0),
        ("account", "6328 - Utilities cost", None, 0.0), ("entity", "5111 - Sales revenue", "Anna", 5e6),
        ("entity", "5111 - Sales revenue", "Binh", 1e6), ("entity", "6321 - Cost of goods", "Anna", 2e6),
        ("entity", "5118 - Utilities revenue", "Anna", 100.0)}


def test_report_texts(spark, folder):
    rows = {tuple(r) for r in entity_jobs.revenue_report_texts(spark, folder).select(
        "section", "account", "entity", "values_text", "change_text").collect()}
    sales = "5111 - Sales revenue"
    # The cost rows of Anna stand within ten rows of a revenue header, so total revenue has them.
    assert rows == {
        ("trend", None, None, "8.000.100 VND → 6.900.200 VND", "-1.099.900 VND (-13.7%)"),
        ("account", sales, None, "6.000.000 VND → 4.500.000 VND", "-1.500.000 VND (-25.0%)"),
        ("customer", sales, "Anna", "5.000.000 VND → 3.000.000 VND", "-2.000.000 VND (-40.0%)"),
        ("customer", sales, "Binh", "1.000.000 VND → 1.500.000 VND", "+500.000 VND (+50.0%)")}


def test_standalone_analysis(spark, folder):
    [r] = entity_jobs.standalone_revenue_analysis(spark, folder).collect()
    assert (r.source_file, r.subsidiary) == (FILE, "ABC Trading")
    assert [a.account for a in r.revenue_accounts] == ["5111 - Sales revenue", "5118 - Utilities revenue"]
    sales = r.revenue_accounts[0]
    assert [tuple(m) for m in sales.monthly_totals] == [(JAN, 6e6), (FEB, 4.5e6)]
    assert [(c.entity, c.change) for c in sales.top_customers] == [("Anna", -2e6), ("Binh", 5e5)]
    assert [(e.entity, [m.value for m in e.months]) for e in sales.entities] == [
        ("Anna", [5e6, 3e6]), ("Binh", [1e6, 1.5e6])]
    assert [(a.account, [m.total for m in a.monthly_totals]) for a in r.cost_accounts] == [
        ("6321 - Cost of goods", [2e6, 2.4e6]), ("6328 - Utilities cost", [0.0, 0.0])]
    assert [(m.revenue, m.cost, m.gm_note) for m in r.margins] == [(6000100.0, 2e6, None), (4500200.0, 2.4e6, "RISK")]
    assert (r.utility.revenue_account, r.utility.cost_account) == ("5118 - Utilities revenue", "6328 - Utilities cost")
    assert [m.gm_pct for m in r.utility.months] == [100.0, 100.0]


def test_impact_report(spark, folder):
    [r] = entity_jobs.revenue_impact_report(spark, folder).collect()
    assert [tuple(m) for m in r.total_revenue] == [(JAN, 8000100.0), (FEB, 6900200.0)]
    assert [(p.period_label, p.risk_level) for p in r.risk_periods] == [("Jan 2024 → Feb 2024", "MEDIUM")]
    assert tuple(r.kpis) == (2, "5111 - Sales revenue", 6900200.0)


def test_accounting_checks_per_customer(spark, folder):
    rows = {(r.entity, r.trigger, r.period): r.pct_change
            for r in entity_jobs.customer_accounting_checks(spark, folder).collect()}
    assert rows == {
        ("Anna", "GrossMargin Δ≥1pp", FEB): -40.0,
        ("Anna", "P&L Depreciation Δ%", FEB): 0.2,
        ("Anna", "COGS/Revenue ratio drift", JAN): None,
        ("Anna", "COGS/Revenue ratio drift", FEB): None,
        ("ABC Trading", "P&L Depreciation Δ%", FEB): 2.0}  # its row names no entity


def test_customer_column_is_found_by_name(spark, folder):
    rows = {tuple(r) for r in entity_jobs.customer_column_variance(spark, folder).select(
        "subsidiary", "customer_column", "customer", "period", "pct_change", "abs_change", "notes").collect()}
    assert rows == {
        ("ABC Trading", "Entity", "Anna", FEB, -40.0, -1999900, "Jan 2024=5,000,100 → Feb 2024=3,000,200"),
        ("ABC Trading", "Entity", "Binh", FEB, 50.0, 500000, "Jan 2024=1,000,000 → Feb 2024=1,500,000")}


def test_money(spark):
    df = spark.createDataFrame([(1500000.4,), (-300000.0,), (0.0,), (None,)], "v double")
    assert [r[0] for r in df.select(money(df.v)).collect()] == ["1.500.000 VND", "-300.000 VND", "0 VND", None]

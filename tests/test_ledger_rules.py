"""Findings on a small ledger and a small workbook, with every expected row worked out by hand.

Both are made up for these tests and hold the same amounts, in billions:

    An Phu      Jan    Feb    Mar
    5111 Minh  10.0    8.0    8.0
    5111 Lan    2.0    2.1    2.1
    6321        6.0    6.2    9.0
    6411        1.0    1.0    1.2
    6351        2.0    2.9    4.4
    5151        0.1    0.1    0.2
    1111      100.0  104.0  110.0
    2141      -10.0  -10.5  -12.0
    3311          -    3.0    3.0
"""

from __future__ import annotations

import datetime
from collections import Counter
from decimal import Decimal

import pytest

from ledgerlens.operators import accounting as A
from ledgerlens.plans import ledger_jobs, sheet_jobs, stream_jobs
from ledgerlens.sources.tables import (CORR_RULES_SCHEMA, LEDGER_LINES_SCHEMA, SHEET_ROWS_SCHEMA,
                                       THRESHOLD_SETTINGS_SCHEMA)

JAN, FEB, MAR = MONTHS = [datetime.date(2024, m, 1) for m in (1, 2, 3)]
ARRIVED = datetime.datetime(2024, 4, 1)
AN_PHU, BINH_MINH = "An Phu", "Binh Minh"
FILE = "AP_FS2024.xlsx"
BILLION = 10 ** 9
BS, DEPRECIATION, RECURRING, OPEX = ("BS >5% & ≥1B", "Depreciation % change > threshold", "Recurring >5% & ≥1B",
                                     "Revenue/OPEX >10% or ≥1B")
AMOUNTS = [
    ("PL", "5111", "Sales", "Minh", (10, 8, 8)), ("PL", "5111", "Sales", "Lan", (2, 2.1, 2.1)),
    ("PL", "6321", "Cost of sales", None, (6, 6.2, 9)), ("PL", "6411", "Selling", None, (1, 1, 1.2)),
    ("PL", "6351", "Interest", None, (2, 2.9, 4.4)), ("PL", "5151", "Interest income", None, (0.1, 0.1, 0.2)),
    ("BS", "1111", "Cash", None, (100, 104, 110)), ("BS", "2141", "Depreciation", None, (-10, -10.5, -12)),
    ("BS", "3311", "Payables", None, (None, 3, 3))]


def full(billions: float) -> int:
    return round(billions * BILLION)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("rules"))
    lines = [(AN_PHU, *row[:4], month, full(value)) for row in AMOUNTS
             for month, value in zip(MONTHS, row[4]) if value is not None]
    lines += [(BINH_MINH, "PL", "5111", "Sales", None, JAN, BILLION), (BINH_MINH, "PL", "5111", "Sales", None, FEB, full(1.2))]
    spark.createDataFrame([(i, *line[:6], Decimal(line[6]), False, ARRIVED, None) for i, line in enumerate(lines)],
                          LEDGER_LINES_SCHEMA).write.parquet(f"{base}/ledger_lines.parquet")
    spark.createDataFrame([(1, "511*", "632*", "Sales without cost", "directional"), (2, "635*", "1111", "Loans", "inverse")],
                          CORR_RULES_SCHEMA).write.parquet(f"{base}/corr_rules.parquet")
    spark.createDataFrame([("materiality_vnd", AN_PHU, "2,500,000,000", ARRIVED)],
                          THRESHOLD_SETTINGS_SCHEMA).write.parquet(f"{base}/threshold_settings.parquet")
    sheets = []
    for statement in ("PL", "BS"):
        cells = [["Statement", None, None, None], [f"Subsidiary: {AN_PHU}", None, None, None],
                 ["Financial row", "Amount", "Amount", "Amount"], [None, "Jan-2024", "Feb-2024", "Mar-2024"]]
        named = None
        for kind, code, name, customer, values in AMOUNTS:
            if kind == statement:
                account = f"{code} - {name}"
                if customer and account != named:
                    cells.append([account, None, None, None])
                named = account
                cells.append([customer or account, *(None if v is None else f"{full(v):,}" for v in values)])
        sheets += [(FILE, f"{statement} Breakdown", i, row, ARRIVED) for i, row in enumerate(cells)]
    spark.createDataFrame(sheets, SHEET_ROWS_SCHEMA).write.parquet(f"{base}/statement_sheet_rows.parquet")
    return base


def rows(df, *columns):
    """Rows of An Phu as a set of tuples, doubles to six places."""
    got = [tuple(round(v, 6) if isinstance(v, float) else v for v in r)
           for r in df.filter(df.subsidiary == AN_PHU).select(*columns).collect()]
    assert len(got) == len(set(got))
    return set(got)


MOVEMENTS = {
    ("1111", MAR, 5.77, full(6), BS), ("2141", MAR, 14.29, full(-1.5), BS),  # 3311 starts from nothing
    ("5111", FEB, -15.83, full(-1.9), OPEX), ("6321", MAR, 45.16, full(2.8), DEPRECIATION),
    ("6411", MAR, 20.0, full(0.2), OPEX), ("6351", MAR, 51.72, full(1.5), RECURRING)}


def test_movements(spark, folder):
    columns = ["account_code", "period", "pct_change", "abs_change", "trigger"]
    found = [rows(job(spark, folder), *columns) for job in (ledger_jobs.bs_movement, ledger_jobs.pl_movement)]
    assert found[0] | found[1] == MOVEMENTS
    assert {r[0] for r in found[0]} == {"1111", "2141"}


def test_margins_and_customers(spark, folder):
    assert rows(ledger_jobs.gross_margin_drop(spark, folder), "period", "prev_period", "gm_prev", "gm_cur", "pct_change") == {
        (FEB, JAN, 0.5, 0.386139, -11.39), (MAR, FEB, 0.386139, 0.108911, -27.72)}
    assert rows(ledger_jobs.customer_revenue_variance(spark, folder), "customer", "period", "pct_change", "abs_change") == {
        ("Minh", FEB, -20.0, full(-2))}


def test_correlation_breaks(spark, folder):
    assert rows(ledger_jobs.correlation_break(spark, folder), "rule_id", "period", "left_delta", "right_delta", "cause") == {
        (1, FEB, -1.9e9, 2e8, "Sales without cost"), (2, MAR, 1.5e9, 6e9, "Loans")}


ACCOUNTING = {
    (A.RULE_GM, FEB, -11.39, 0.386139), (A.RULE_GM, MAR, -27.72, 0.108911),
    (A.RULE_PL_DEP, MAR, 0.451613, 9e9), (A.RULE_214, MAR, 0.142857, -1.2e10),
    (A.RULE_COGS_RATIO, JAN, None, 0.5), (A.RULE_COGS_RATIO, FEB, None, 0.613861), (A.RULE_COGS_RATIO, MAR, None, 0.891089),
    (A.RULE_SGA, MAR, None, 1.2e9),                       # 0.119 of revenue against a mean of 0.100
    (A.RULE_FIN_EXP, MAR, 0.517241, 4.4e9), (A.RULE_FIN_INC, MAR, 1.0, 2e8),
    (A.RULE_MISMATCH, FEB, 1.4, None), (A.RULE_MISMATCH, MAR, 2.866667, None)}


def test_accounting_checks(spark, folder):
    got = rows(ledger_jobs.accounting_anomalies(spark, folder), "trigger", "period", "pct_change", "abs_value")
    assert got == ACCOUNTING


def test_revenue_and_the_customers_behind_it(spark, folder):
    assert rows(ledger_jobs.revenue_risk_periods(spark, folder), "to_period", "period_label", "risk_level", "description") == {
        (FEB, "Jan 2024 → Feb 2024", "MEDIUM", "Revenue changed by -15.8%")}
    assert rows(ledger_jobs.top_customer_impacts(spark, folder), "rank", "customer", "change", "pct_change") == {
        (1, "Minh", -2e9, -20.0), (2, "Lan", 1e8, 5.0)}


def test_summaries(spark, folder):
    assert {tuple(r) for r in ledger_jobs.summary_by_subsidiary(spark, folder).collect()} == {
        (AN_PHU, 23, 4.7e9, 1, 3),       # cash is critical; cost of sales and both correlation breaks are warnings
        (BINH_MINH, 1, 2e8, 0, 0)}
    expected = {trigger: (n, 1) for trigger, n in Counter(r[0] for r in ACCOUNTING).items()}
    expected |= {BS: (2, 1), DEPRECIATION: (1, 1), RECURRING: (1, 1), OPEX: (3, 2), "Gross margin drop ≥ 1%": (2, 1),
                 "Revenue by customer variance": (1, 1), "Correlation break": (2, 1)}
    assert {r.trigger: (r.anomalies, r.subsidiaries) for r in ledger_jobs.trigger_counts(spark, folder).collect()} == expected


def test_one_workbook_on_its_own(spark, folder):
    found = stream_jobs.folder_batch_with_archive(spark, folder)
    assert {r.source_file for r in found.select("source_file").distinct().collect()} == {FILE}
    movements = found.filter(found.rule_source.isin("bs_movement", "pl_movement"))
    assert rows(movements, "account_code", "period", "pct_change", "abs_change", "trigger") == MOVEMENTS
    assert rows(sheet_jobs.sheet_gross_margin_drop(spark, folder), "period", "pct_change") == {(FEB, -11.39), (MAR, -27.72)}
    assert {(r.rule_id, r.period, r.abs_change) for r in sheet_jobs.sheet_correlation_break(spark, folder).collect()} == {
        (1, FEB, full(-1.9)), (2, MAR, full(1.5))}


def test_whole_run_uses_the_thresholds_of_the_subsidiary(spark, folder):
    found = stream_jobs.statement_anomaly_run(spark, folder)
    by_rule = {}
    for rule, code, period, severity, _ in rows(found, "rule_source", "account_code", "period", "severity", "trigger"):
        by_rule.setdefault(rule, set()).add((code, period, severity))
    assert by_rule["bs_movement"] == {("1111", MAR, "warning")}   # 6 billion: over twice, not five times 2.5 billion
    assert by_rule["pl_movement"] == {("5111", FEB, "none"), ("6321", MAR, "none"), ("6411", MAR, "none")}
    assert "correlation_break" not in by_rule


def test_accounts_by_months(spark, folder):
    view = sheet_jobs.wide_statement_view(spark, folder)
    assert view.columns[-3:] == ["2024-01", "2024-02", "2024-03"]
    got = {r.account_code: tuple(r)[-3:] for r in view.collect()}
    assert len(got) == 8
    assert got["5111"] == (1.2e10, 1.01e10, 1.01e10) and got["2141"] == (-1e10, -1.05e10, -1.2e10)

"""Reviews of findings on rows made up for these tests, and their laws on the sample tables."""

from __future__ import annotations

import datetime
from collections import Counter

from pyspark.sql import functions as F

from ledgerlens.operators import reviews
from ledgerlens.operators.accounting import RULE_217
from ledgerlens.plans import ledger_jobs


def month(year: int, m: int) -> datetime.date:
    return datetime.date(year, m, 1)


def test_counts_at_the_usual_materiality_equal_the_rules_and_never_rise(spark, sf0001):
    rows = ledger_jobs.materiality_what_if(spark, sf0001).collect()
    got = {(r.subsidiary, r.rule_source, r.materiality): (r.anomalies, r.periods) for r in rows}
    subsidiaries = {r.subsidiary for r in rows}
    assert len(got) == len(rows) == len(subsidiaries) * 4 * len(reviews.CANDIDATES)
    for rule in reviews.MATERIAL_RULES:
        found = getattr(ledger_jobs, rule)(spark, sf0001).select("subsidiary", "period").collect()
        counts, periods = Counter(r.subsidiary for r in found), Counter(s for s, _ in {tuple(r) for r in found})
        for s in subsidiaries:
            assert got[s, rule, 1_000_000_000] == (counts[s], periods[s])
            series = [got[s, rule, c][0] for c in reviews.CANDIDATES]
            assert series == sorted(series, reverse=True)


def test_findings_stand_beside_the_change_of_the_year_before(spark):
    def row(period, delta, pct, code="6411"):
        return ("An Phu", "PL", code, period, delta, pct)

    mom = spark.createDataFrame([
        row(month(2022, 3), 50.0, 0.5), row(month(2023, 3), 1.0, 0.01), row(month(2024, 3), 60.0, 0.6),
        row(month(2025, 3), 70.0, 0.7), row(month(2025, 4), 80.0, 0.8), row(month(2023, 4), 80.0, 0.8),
        row(month(2024, 3), 5.0, None, "6421"), row(month(2025, 3), 2e9, 0.2, "6421")],
        "subsidiary string, statement string, account_code string, period date, delta double, pct double")
    got = {(r.account_code, r.period): (r.last_year_change, r.last_year_pct, r.flagged_last_year, r.years_flagged)
           for r in reviews.seasonal_review(mom).collect()}
    assert got == {
        ("6411", month(2022, 3)): (None, None, False, 3), ("6411", month(2024, 3)): (1.0, 0.01, False, 3),
        ("6411", month(2025, 3)): (60.0, 0.6, True, 3), ("6411", month(2023, 4)): (None, None, False, 2),
        ("6411", month(2025, 4)): (None, None, False, 2),  # no row for April 2024
        ("6421", month(2025, 3)): (5.0, None, False, 1)}


def test_only_months_that_no_workbook_joins_are_compared(spark):
    def value(file, period, amount, code="6411", subsidiary="An Phu"):
        return (file, subsidiary, "PL", code, "x", period, float(amount))

    totals = spark.createDataFrame([
        value("a23", month(2023, 11), 10), value("a23", month(2023, 12), 100), value("b23", month(2023, 12), 100),
        value("a24", month(2024, 1), 150), value("a24", month(2024, 1), 30, "6421"), value("a24", month(2024, 2), 900),
        value("old", month(2024, 1), 7000),                                        # superseded
        value("c23", month(2023, 12), 5, subsidiary="Binh Minh"), value("c24", month(2024, 2), 50, subsidiary="Binh Minh"),
        value("d", month(2023, 12), 5, subsidiary="Chau"), value("d", month(2024, 1), 50, subsidiary="Chau"),
        value("e", month(2024, 1), 50, subsidiary="Chau")],
        "source_file string, subsidiary string, statement string, account_code string, account_name string, "
        "period date, amount double")
    got = reviews.year_boundary_movements(totals, spark.createDataFrame([("old",)], "source_file string")).collect()
    assert [(r.subsidiary, r.account_code, r.period, r.prior_value, r.value, r.pct_change, r.abs_change, r.prior_workbooks,
             r.workbooks) for r in got] == [("An Phu", "6411", month(2024, 1), 200.0, 150.0, -25.0, -50, 2, 1)]


def test_more_values_make_more_tasks_between_workbooks(spark, monkeypatch):
    # Made up: 60 subsidiaries with like values, small enough for Spark to compare all in one task.
    one = spark.createDataFrame([("23", "PL", "6411", month(2023, 12), 100.0), ("24", "PL", "6411", month(2024, 1), 900.0)],
                                "year string, statement string, account_code string, period date, amount double")
    totals = one.crossJoin(spark.range(60)).select(
        F.concat("id", F.lit("_"), "year").alias("source_file"), F.concat(F.lit("S"), "id").alias("subsidiary"),
        "statement", "account_code", "period", "amount")
    monkeypatch.setattr(reviews, "VALUES_A_TASK", 5, raising=False)
    got = reviews.year_boundary_movements(totals, spark.createDataFrame([], "source_file string"))
    found = got.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in found) == 60
    assert len(found) > 10 and max(r["count"] for r in found) < 20


def test_findings_are_settled_open_or_new_unless_a_sheet_is_missing(spark):
    jan, feb = month(2024, 1), month(2024, 2)

    def finding(file, trigger, code, period=jan, name="Sales", rule="pl_movement", statement="PL"):
        return (file, "An Phu", rule, statement, None, code, f"{code}-{name}", period, 5.0, trigger)

    found = spark.createDataFrame([
        finding("f", "t", "5111"), finding("f_v2", "t", "5111", name="Renamed"), finding("f", "t", "6321"),
        finding("f_v2", "t", "6411"), finding("f", "t", "1111", feb, rule="bs_movement", statement="BS"),
        finding("f", RULE_217, None, feb, rule="accounting_anomalies", statement=None), finding("g", "t", "5111")],
        "source_file string, subsidiary string, rule_source string, statement string, rule_id bigint, account_code string, "
        "account string, period date, abs_change double, trigger string")
    values = [(f, s, p) for f in ("f", "f_v2") for s in ("PL", "BS") for p in (jan, feb) if (f, s, p) != ("f_v2", "BS", feb)]
    got = reviews.resubmission_followup(found, spark.createDataFrame([("f_v2", "f")], "new_file string, old_file string"),
                                        spark.createDataFrame(values, "source_file string, statement string, period date"))
    assert {(r.account_code, r.account, r.old_abs_change, r.new_abs_change, r.outcome) for r in got.collect()} == {
        ("5111", "5111-Renamed", 5, 5, "open"), ("6321", "6321-Sales", 5, None, "settled"), ("6411", "6411-Sales", None, 5, "new")}
    assert got.filter(F.col("new_file") != "f_v2").count() == 0

"""Column functions on hand-written texts, including odd ones."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import text as T


def _one(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select("t", fn(F.col("t")).alias("v")).collect()
    return {r["t"]: r["v"] for r in rows}


def test_strict_amounts(spark):
    cases = {
        "(1,234)": -1234.0, " 5,370 ": 5370.0, "1 234": 1234.0, "1234567": 1234567.0,
        "-1234": -1234.0, "-": 0.0, "0": 0.0, "1.234.567": 0.0, "12-5": 0.0,
        "1.235E+09": 1.23509, "1 234": 1234.0, "abc": 0.0, "": 0.0,
    }
    got = _one(spark, list(cases), T.parse_amount)
    for text, want in cases.items():
        assert got[text] == pytest.approx(want), text


def test_null_amount_is_zero(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(T.parse_amount(F.col("t"))).first()[0] == 0.0
    assert df.select(T.parse_amount_lenient(F.col("t"))).first()[0] == 0.0


def test_lenient_amounts(spark):
    cases = {"1234": 1234.0, "-": 0.0, "(1234)": 0.0, "1.5e3": 1500.0, "1,234": 1234.0,
             " 166149 ": 166149.0, "0": 0.0, "+12": 12.0, "1.534E+8": 153400000.0}
    got = _one(spark, list(cases), T.parse_amount_lenient)
    for text, want in cases.items():
        assert got[text] == pytest.approx(want), text


def test_period_labels(spark):
    d = datetime.date
    cases = {
        "Jan-2024": d(2024, 1, 1), "Jan-24": d(2024, 1, 1), "JAN.2024": d(2024, 1, 1),
        "Jan 2024": d(2024, 1, 1), "As of Feb-2024": d(2024, 2, 1), "As of Dec-23": d(2023, 12, 1),
        "02/2025": d(2025, 2, 1), "2025-02": d(2025, 2, 1), "tính đến 02/2025": d(2025, 2, 1),
        "đến ngày 3/2024": d(2024, 3, 1), "May 2024": d(2024, 5, 1), "January 2024": None,
        "Amount": None, "Financial row": None, "13/2024": None, "FY 2024 Mar": d(2024, 3, 1),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "label string")
    got = {r["label"]: r["period"] for r in T.with_period(df, "label").collect()}
    for text, want in cases.items():
        assert got[text] == want, text
    assert got[None] is None


def test_descriptors(spark):
    df = spark.createDataFrame([(t,) for t in [
        "1311 - Receivables", "Total - 1311 - Receivables", "5111 - Revenue 2024",
        "I. Revenue", "A. Current assets", "Total Current assets", "Tổng cộng Non-current assets",
        "Công ty TNHH Long Lộc", "2141: Hao mòn"]], "d string")
    d = F.col("d")
    rows = {r["d"]: r for r in df.select(
        "d", T.descriptor_code(d).alias("code"), T.descriptor_name(d).alias("name"),
        T.descriptor_is_total(d).alias("is_total"), T.descriptor_is_section(d).alias("is_section")).collect()}
    assert (rows["1311 - Receivables"]["code"], rows["1311 - Receivables"]["name"]) == ("1311", "Receivables")
    assert rows["Total - 1311 - Receivables"]["name"] == "Receivables"
    assert rows["Total - 1311 - Receivables"]["is_total"] is True
    assert rows["5111 - Revenue 2024"]["name"] == ""
    assert rows["I. Revenue"]["is_section"] and rows["A. Current assets"]["is_section"]
    assert rows["Total Current assets"]["code"] is None
    assert rows["Total Current assets"]["is_total"] is False
    assert rows["Công ty TNHH Long Lộc"]["code"] is None
    assert rows["2141: Hao mòn"]["name"] == "Hao mòn"

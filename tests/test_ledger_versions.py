"""Newest versions, invalid rows and interrupted batches of the ledger extract.

All rows are made up for these tests.
"""

from __future__ import annotations

import datetime
import os

import pytest

from ledgerlens.sources import ledger
from ledgerlens.sources.tables import LEDGER_LINES_SCHEMA, SHEET_ROWS_SCHEMA
from ledgerlens.streaming import ledger_upsert, statement_ingest

JAN, MID_JAN = datetime.date(2024, 1, 1), datetime.date(2024, 1, 15)


def line(line_id, hour, amount, period=JAN, void=False, code="5111", statement="PL"):
    return (line_id, "An Phu", statement, code, "Sales", " Minh ", period, amount, void,
            datetime.datetime(2024, 2, 1, hour), None)


ROWS = [
    line(1, 1, 10), line(1, 2, 20),                              # corrected
    line(2, 1, 10), line(2, 2, 99, period=MID_JAN),              # newest version has a bad period
    line(3, 1, 10), line(3, 2, 0, period=MID_JAN, void=True),    # newest version is a void with a bad period
    line(4, 1, 40, code=" "), line(5, 1, 50, code=None),         # blank codes are kept
    line(6, 1, 10, statement="XX"), line(6, 2, 60),              # put right later
    line(None, 1, 70),
]
LIVE = {(1, 20), (4, 40), (5, 50), (6, 60)}


def frame(spark, rows):
    from decimal import Decimal
    return spark.createDataFrame([(*r[:7], Decimal(r[7]), *r[8:]) for r in rows], LEDGER_LINES_SCHEMA)


def live_lines(df):
    return {(r.line_id, int(r.amount)) for r in df.collect()}


def test_an_invalid_newest_version_never_shows_an_older_one(spark):
    raw = frame(spark, ROWS)
    loaded = ledger.load_ledger(raw)
    assert live_lines(loaded) == LIVE
    assert {r.customer for r in loaded.collect()} == {"Minh"}
    reasons = sorted((r.line_id or 0, r.reason) for r in ledger.quarantined_rows(raw).collect())
    assert reasons == [(0, "null line_id"), (2, "period not first of month"), (3, "period not first of month"),
                       (6, "statement not BS or PL")]


@pytest.mark.parametrize("order", [1, -1])
def test_batches_of_bad_lines_only_do_not_stop_the_stream(spark, tmp_path, order):
    drops, work = str(tmp_path / "drops"), str(tmp_path / "work")
    bad, good = [r for r in ROWS if r[6] == MID_JAN or r[0] is None], [r for r in ROWS if r[6] == JAN and r[0]]
    for k, rows in enumerate([bad, good][::order]):
        frame(spark, rows).coalesce(1).write.parquet(f"{drops}/{k}")
        state = ledger_upsert.run_ledger_upsert(spark, drops, work)
        ledger_upsert.current_from_state(ledger_upsert.read_state(spark, state)).count()
    assert live_lines(ledger_upsert.current_from_state(ledger_upsert.read_state(spark, state))) == LIVE


def test_a_replayed_batch_changes_nothing(spark, tmp_path):
    path = str(tmp_path / "state")
    state = ledger_upsert.line_state(spark, path)
    for batch_id, rows in enumerate([ROWS[:1], ROWS[1:4], ROWS[4:]]):
        ledger_upsert.merge_batch(frame(spark, rows), state, batch_id)
    os.remove(f"{path}/batch-{2:09d}/_SUCCESS")  # the run ended before the batch was written in full
    for _ in range(2):
        again = ledger_upsert.line_state(spark, path)
        ledger_upsert.merge_batch(frame(spark, ROWS[4:]), again, 2)
        assert live_lines(ledger_upsert.current_from_state(ledger_upsert.read_state(spark, path))) == LIVE


def test_workbooks_without_header_are_recorded_and_the_next_batch_is_taken(spark, tmp_path):
    drops, work = str(tmp_path / "drops"), str(tmp_path / "work")
    at = datetime.datetime(2025, 1, 5)
    sheets = [[("BAD_01.xlsx", "PL Breakdown", 0, ["no header", None], at)],
              [("OK_01.xlsx", "PL Breakdown", k, cells, at) for k, cells in enumerate(
                  [["Profit and loss", None], ["Subsidiary: An Phu", None], ["Financial row", "Amount"],
                   [None, "Jan-2024"], ["5111 - Sales", "1,000"]])]]
    for k, rows in enumerate(sheets):
        spark.createDataFrame(rows, SHEET_ROWS_SCHEMA).coalesce(1).write.parquet(f"{drops}/{k}")
        table = statement_ingest.run_statement_ingest(spark, drops, work)
    rows = statement_ingest.read_statements(spark, table).collect()
    assert [(r.subsidiary, r.account_code, r.amount) for r in rows] == [("An Phu", "5111", 1000.0)]
    issues = spark.read.parquet(f"{work}/issues").filter("source_file = 'BAD_01.xlsx' and issue = 'no_header'")
    assert issues.count() == 1



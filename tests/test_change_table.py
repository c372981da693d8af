"""Tables of batch changes: what a batch writes, merges and removes."""

from __future__ import annotations

import datetime
import os
import random
from decimal import Decimal

from ledgerlens.operators import accounting
from ledgerlens.sources import ledger
from ledgerlens.sources.tables import LEDGER_LINES_SCHEMA
from ledgerlens.streaming import anomaly_refresh, ledger_upsert


def test_kept_sums_and_ratio_means_do_not_depend_on_the_order_of_batches(spark, tmp_path):
    """Corrections, voids and moves between subsidiaries, made up for this test, in two random orders."""
    draw, rows = random.Random(4), []
    for line_id in range(150):
        for version in range(draw.choice([1, 1, 2, 3])):
            rows.append((line_id, draw.choice(["An Phu", "Binh Minh"]), "PL", draw.choice(["5111", "6321", "6411"]),
                         draw.choice(["Sales", "Cost", None]), draw.choice(["Lan", None]), datetime.date(2024, draw.randint(1, 6), 1),
                         draw.choice([None, Decimal(draw.randint(1, 10**12)) / 100]), draw.random() < 0.1,
                         datetime.datetime(2024, 7, 1 + version, line_id % 24), "memo"))
    raw = spark.createDataFrame(rows, LEDGER_LINES_SCHEMA)
    current = ledger.current_lines(raw)
    want = sorted(map(tuple, accounting.historical_ratio_stats(accounting.entity_month(current)).collect()))
    for order in range(2):
        draw.shuffle(rows)
        state = ledger_upsert.line_state(spark, str(tmp_path / f"{order}-lines"))
        sums = anomaly_refresh.ledger_sums(spark, str(tmp_path / f"{order}-sums"))
        for batch_id in range(3):
            ledger_upsert.merge_batch(spark.createDataFrame(rows[batch_id::3], LEDGER_LINES_SCHEMA), state, batch_id)
            sums.write(anomaly_refresh.differences(state.batch(batch_id)), batch_id)
        got = sorted(map(tuple, anomaly_refresh.read_ratio_stats(spark, sums.path).collect()))
        assert [g[:2] for g in got] == [w[:2] for w in want]
        assert all(abs(a - b) <= 1e-12 * abs(b) for g, w in zip(got, want) for a, b in zip(g[2:], w[2:]))

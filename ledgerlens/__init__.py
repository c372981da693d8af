"""ledgerlens: financial-statement movement analytics on Spark.

Monthly balance-sheet (BS) and profit-and-loss (PL) data of many subsidiaries is
turned into one long ledger (subsidiary x statement x account x period) and
checked for unusual movements: month-over-month rules gated by materiality and
percentage, gross-margin, cost-ratio, overhead, depreciation and financial-item
checks, reconciliation between the two statements, configurable correlation
rules between account groups, and revenue-driver analysis down to customers.

Every job is a DataFrame plan; no Python UDF runs in a hot path.

Whole runs take a session and a folder of input tables.  Single steps take and
return DataFrames: ``clean_rows`` and ``sheet_totals`` for exported sheets,
``current_lines``, ``dense_account_grid`` and ``mom_with_trend`` for the ledger,
``movement_findings`` and ``accounting_findings`` for the rules, and
``with_severity`` for findings.
"""

from ledgerlens.operators.accounting import accounting_findings, entity_month
from ledgerlens.operators.anomalies import with_severity
from ledgerlens.operators.grid import dense_account_grid, mom_with_trend
from ledgerlens.operators.movement import movement_findings
from ledgerlens.operators.sheet_clean import clean_rows, sheet_totals
from ledgerlens.plans.entity_jobs import revenue_impact_report, standalone_revenue_analysis
from ledgerlens.plans.ledger_jobs import all_ledger_anomalies
from ledgerlens.plans.stream_jobs import (anomaly_refresh_stream, folder_batch_with_archive,
                                          incremental_statement_ingest, statement_anomaly_run)
from ledgerlens.session import checkpoint_dir, get_session
from ledgerlens.sources.ledger import current_lines
from ledgerlens.sources.sheets import distinct_rows

__all__ = ["accounting_findings", "all_ledger_anomalies", "anomaly_refresh_stream", "checkpoint_dir", "clean_rows",
           "current_lines", "dense_account_grid", "distinct_rows", "entity_month", "folder_batch_with_archive",
           "get_session", "incremental_statement_ingest", "mom_with_trend", "movement_findings",
           "revenue_impact_report", "sheet_totals", "standalone_revenue_analysis",
           "statement_anomaly_run", "with_severity"]

"""Chart-of-accounts vocabulary: prefix tests, account groups, rule texts.

Codes follow the national chart of accounts: 511 revenue, 632 cost of sales
(also the depreciation proxy of the profit-and-loss checks), 641/642 selling
and admin, 635/515 financial expense/income, 217 and 214 accumulated
depreciation on the balance sheet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prefix lists used by the profit-and-loss movement rule.
RECURRING_PREFIXES = ("6321", "635", "515")
PCT_ONLY_PREFIXES = ("217", "632")

# Suggested causes of movement anomalies, by statement and class.
CAUSE_BS = "Balance changed materially — check reclass/missing offset."
CAUSE_RECURRING = "Recurring moved — check accruals/timing."
CAUSE_REVENUE_OPEX = "Revenue/OPEX moved — check billing/cut-off."


def code_key(code: Column) -> Column:
    """Code as compared by prefix tests: all spaces removed."""
    return F.regexp_replace(code, r"\s", "")


def starts_with_any(code: Column, prefixes) -> Column:
    key = code_key(code)
    return reduce(lambda a, b: a | b, [key.startswith(p) for p in prefixes])


def account_group(code: Column) -> Column:
    """Measure group of an account: revenue, cogs, sga, fin_exp, fin_inc, acc217, acc214, other."""
    key = code_key(code)
    return (F.when(key.startswith("511"), "revenue")
             .when(key.startswith("632"), "cogs")
             .when(key.startswith("641") | key.startswith("642"), "sga")
             .when(key.startswith("635"), "fin_exp")
             .when(key.startswith("515"), "fin_inc")
             .when(key.startswith("217"), "acc217")
             .when(key.startswith("214"), "acc214")
             .otherwise("other"))


def pl_class(code: Column, recurring=RECURRING_PREFIXES) -> Column:
    """'Recurring' for recurring profit-and-loss prefixes, else 'Revenue/OPEX'."""
    return F.when(starts_with_any(code, recurring), "Recurring").otherwise("Revenue/OPEX")


def movement_cause(statement: Column, code: Column, recurring=RECURRING_PREFIXES) -> Column:
    return (F.when(statement == "BS", CAUSE_BS)
             .when(starts_with_any(code, recurring), CAUSE_RECURRING)
             .otherwise(CAUSE_REVENUE_OPEX))

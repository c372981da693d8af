"""Accounting checks on subsidiary-by-month measures.

``entity_month`` computes every measure the checks need in one aggregation
over the current lines (revenue, cost of sales, SG&A, financial expense and
income, the 217 and 214 balances).  The checks then need only the previous
month of the same subsidiary (``lag`` over a window partitioned by
subsidiary, at most one row per month) or a whole-history mean per
subsidiary (the same window without ordering).

``accounting_findings`` evaluates all nine checks in one projection and
emits the findings with one ``explode`` of an array of nullable structs, so
the measures are scanned once for all checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULTS, Thresholds, threshold
from ledgerlens.functions.accounts import code_key

MEASURES = ["rev", "cogs", "sga", "fin_exp", "fin_inc", "acc217", "acc214"]

RULE_GM = "GrossMargin Δ≥1pp"
RULE_PL_DEP = "P&L Depreciation Δ%"
RULE_217 = "BS 217* Δ%"
RULE_214 = "BS 214* Δ%"
RULE_COGS_RATIO = "COGS/Revenue ratio drift"
RULE_SGA = "SG&A % of Revenue spike"
RULE_FIN_EXP = "Financial expenses (635*) swing"
RULE_FIN_INC = "Financial income (515*) swing"
RULE_MISMATCH = "BS↔PL Depreciation mismatch"

CAUSE_GM = "Pricing/COGS timing or one-off cost"
CAUSE_DEPRECIATION = "New asset, disposal, or misclassification"
CAUSE_COGS_RATIO = "Inefficiency or pricing mismatch"
CAUSE_SGA = "Overhead spike vs revenue"
CAUSE_FIN = "Debt/investment swing or FX"


def month_measures(lines: DataFrame, keys: list[str]) -> DataFrame:
    """One row per value of ``keys`` and profit-and-loss month with all measures.

    ``lines`` has ``keys``, statement, account_code, period and amount.  A
    measure is 0 when no account of its group has a line.  The balance-sheet
    measures are null when there is no balance-sheet line at all in that
    month.  Months with only balance-sheet lines give no row.
    """
    key = code_key(F.col("account_code"))
    zero = F.lit(0).cast("decimal(18,2)")
    amt = F.coalesce(F.col("amount"), zero)
    is_pl = F.col("statement") == "PL"
    is_bs = F.col("statement") == "BS"

    def total(cond):
        return F.sum(F.when(cond, amt).otherwise(zero))

    agg = (lines.groupBy(*keys, "period").agg(
        total(is_pl & key.startswith("511")).alias("rev"),
        total(is_pl & key.startswith("632")).alias("cogs"),
        total(is_pl & (key.startswith("641") | key.startswith("642"))).alias("sga"),
        total(is_pl & key.startswith("635")).alias("fin_exp"),
        total(is_pl & key.startswith("515")).alias("fin_inc"),
        total(is_bs & key.startswith("217")).alias("acc217"),
        total(is_bs & key.startswith("214")).alias("acc214"),
        F.max(is_pl).alias("has_pl"),
        F.max(is_bs).alias("has_bs")))
    return agg.filter(F.col("has_pl")).select(
        *keys, "period", "rev", "cogs", "sga", "fin_exp", "fin_inc",
        *[F.when(F.col("has_bs"), F.col(m)).alias(m) for m in ["acc217", "acc214"]])


def entity_month(current: DataFrame) -> DataFrame:
    """Measures per subsidiary and profit-and-loss month, as exact decimals."""
    return month_measures(current, ["subsidiary"]).select(
        "subsidiary", "period", *[F.col(m).cast("decimal(28,2)").alias(m) for m in MEASURES])


def _d(c: str) -> Column:
    return F.col(c).cast("double")


def _ratio(num: Column, den: Column) -> Column:
    """num / den in double, null when den is 0 or null."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def with_history(measures: DataFrame, keys: tuple[str, ...] = ("subsidiary",)) -> DataFrame:
    """Measures plus previous-month values and whole-history means per value of ``keys``."""
    w = Window.partitionBy(*keys).orderBy("period")
    whole = Window.partitionBy(*keys)
    gm = _ratio(F.col("rev") - F.col("cogs"), F.col("rev"))
    cogs_ratio = _ratio(F.col("cogs"), F.col("rev"))
    sga_share = _ratio(F.col("sga"), F.col("rev"))
    base = measures.select("*", gm.alias("gm"), cogs_ratio.alias("cogs_ratio"),
                           sga_share.alias("sga_share"))
    prev_cols = [F.lag(c).over(w).alias(f"prev_{c}")
                 for c in MEASURES + ["gm"]]
    return base.select(
        "*",
        F.lag("period").over(w).alias("prev_period"),
        *prev_cols,
        F.avg("cogs_ratio").over(whole).alias("cogs_mean"),
        F.avg("sga_share").over(whole).alias("sga_mean"))


def _swing(x: str) -> Column:
    """(x - previous x) / previous x, null when the previous is 0 or null."""
    return _ratio(F.col(x) - F.col(f"prev_{x}"), F.col(f"prev_{x}"))


def _conditions(h: DataFrame, th: Thresholds):
    gm_t = threshold(h, "gross_margin_pct_delta", th)
    dep_t = threshold(h, "depr_pct_delta", th)
    ratio_t = threshold(h, "cogs_ratio_delta", th)
    sga_t = threshold(h, "sga_pct_of_rev_delta", th)
    fin_t = threshold(h, "fin_swing_pct", th)
    mis_t = threshold(h, "bs_pl_dep_diff_pct", th)
    has_prev = F.col("prev_period").isNotNull()

    gm_delta = F.col("gm") - F.col("prev_gm")
    pl_dep = _swing("cogs")
    v217, v214 = _swing("acc217"), _swing("acc214")
    fe, fi = _swing("fin_exp"), _swing("fin_inc")
    ratio_dev = F.col("cogs_ratio") - F.col("cogs_mean")
    x = F.col("cogs") - F.col("prev_cogs")
    y = (F.col("acc217") + F.col("acc214")) - (F.col("prev_acc217") + F.col("prev_acc214"))
    diff = F.try_divide(F.abs(x - y).cast("double"), F.nullif(F.abs(y).cast("double"), F.lit(0.0)))
    return {
        "gm": (has_prev & F.col("gm").isNotNull() & F.col("prev_gm").isNotNull()
               & (F.abs(gm_delta) >= gm_t), gm_delta),
        "pl_dep": (has_prev & pl_dep.isNotNull() & (F.abs(pl_dep) >= dep_t), pl_dep),
        "v217": (has_prev & v217.isNotNull() & (F.abs(v217) >= dep_t), v217),
        "v214": (has_prev & v214.isNotNull() & (F.abs(v214) >= dep_t), v214),
        "ratio": (F.col("cogs_ratio").isNotNull() & (F.abs(ratio_dev) >= ratio_t), ratio_dev),
        "sga": (F.col("sga_share").isNotNull()
                & (F.col("sga_share") > F.col("sga_mean") * (F.lit(1.0) + sga_t)), None),
        "fin_exp": (has_prev & fe.isNotNull() & (F.abs(fe) >= fin_t), fe),
        "fin_inc": (has_prev & fi.isNotNull() & (F.abs(fi) >= fin_t), fi),
        "mismatch": (has_prev & y.isNotNull() & (y != 0) & (diff > mis_t), (x, y, diff)),
    }


def gm_delta_1pp(measures: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    h = with_history(measures)
    cond, delta = _conditions(h, th)["gm"]
    return h.filter(cond).select(
        "subsidiary", "period", "prev_period", F.col("gm").alias("value"),
        F.col("prev_gm").alias("prev_value"), F.round(delta * 100, 2).alias("delta_pp"),
        F.lit(RULE_GM).alias("rule"), F.lit("Gross Margin").alias("account"),
        F.lit(CAUSE_GM).alias("cause"))


def _variance(measures, th, key, measure, rule, account, cause):
    h = with_history(measures)
    cond, pct = _conditions(h, th)[key]
    return h.filter(cond).select(
        "subsidiary", "period", _d(measure).alias("value"), pct.alias("pct_change"),
        F.lit(rule).alias("rule"), F.lit(account).alias("account"), F.lit(cause).alias("cause"))


def pl_depreciation_variance(measures: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    return _variance(measures, th, "pl_dep", "cogs", RULE_PL_DEP,
                     "632* (Depreciation proxy)", CAUSE_DEPRECIATION)


def bs_217_variance(measures: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    return _variance(measures, th, "v217", "acc217", RULE_217, "217* (Acc. Depreciation)", "")


def bs_214_variance(measures: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    return _variance(measures, th, "v214", "acc214", RULE_214, "214* (Acc. Depreciation SCC)", "")


def fin_expense_swing(measures: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    return _variance(measures, th, "fin_exp", "fin_exp", RULE_FIN_EXP, "635*", CAUSE_FIN)


def fin_income_swing(measures: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    return _variance(measures, th, "fin_inc", "fin_inc", RULE_FIN_INC, "515*", CAUSE_FIN)


def cogs_ratio_drift(measures: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    h = with_history(measures)
    cond, dev = _conditions(h, th)["ratio"]
    return h.filter(cond).select(
        "subsidiary", "period", F.col("cogs_ratio").alias("value"),
        F.col("cogs_mean").alias("hist_mean"), dev.alias("delta"),
        F.lit(RULE_COGS_RATIO).alias("rule"), F.lit("632* vs 511*").alias("account"),
        F.lit(CAUSE_COGS_RATIO).alias("cause"))


def sga_ratio_spike(measures: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    h = with_history(measures)
    cond, _ = _conditions(h, th)["sga"]
    return h.filter(cond).select(
        "subsidiary", "period", _d("sga").alias("value"), F.col("sga_share").alias("share"),
        F.col("sga_mean").alias("hist_mean"), F.lit(RULE_SGA).alias("rule"),
        F.lit("641*/642*").alias("account"), F.lit(CAUSE_SGA).alias("cause"))


def bs_pl_dep_mismatch(measures: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    h = with_history(measures)
    cond, (x, y, diff) = _conditions(h, th)["mismatch"]
    return h.filter(cond).select(
        "subsidiary", "period", x.cast("double").alias("pl_dep_delta"),
        y.cast("double").alias("bs_accdep_delta"), diff.alias("diff_pct"),
        F.lit(RULE_MISMATCH).alias("rule"), F.lit("217*+214* vs 632*").alias("account"),
        F.lit(CAUSE_DEPRECIATION).alias("cause"))


def historical_ratio_stats(measures: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of cost and SG&A shares of revenue."""
    nz = F.col("rev") != 0
    cogs_share = F.when(nz, _ratio(F.col("cogs"), F.col("rev")))
    sga_share = F.when(nz, _ratio(F.col("sga"), F.col("rev")))
    return measures.groupBy("subsidiary").agg(
        F.count(F.when(nz, 1)).cast("bigint").alias("months"),
        F.avg(cogs_share).alias("cogs_mean"), F.stddev_samp(cogs_share).alias("cogs_std"),
        F.avg(sga_share).alias("sga_mean"), F.stddev_samp(sga_share).alias("sga_std"))


SUMMARY_COLUMNS = ["subsidiary", "account", "period", "pct_change", "pct_unit", "abs_value",
                   "trigger", "cause", "status"]


def accounting_findings(measures: DataFrame, th: Thresholds = DEFAULTS,
                        keys: tuple[str, ...] = ("subsidiary",)) -> DataFrame:
    """All accounting-check findings in one summary schema.

    ``keys`` name whose months are compared with each other: by default a
    subsidiary's, or those of one workbook or one customer.

    ``pct_change`` keeps the check's own change measure and ``pct_unit``
    says what it is ('points' for the margin check, 'fraction' for swings
    and the mismatch, null for the ratio checks, which report levels only).
    ``abs_value`` is the level the check looked at (null for the mismatch).
    """
    h = with_history(measures, keys)
    c = _conditions(h, th)

    def finding(key, account, pct, unit, value, trigger, cause):
        cond = c[key][0]
        return F.when(cond, F.struct(
            F.lit(account).alias("account"),
            pct.cast("double").alias("pct_change"),
            F.lit(unit).cast("string").alias("pct_unit"),
            value.cast("double").alias("abs_value"),
            F.lit(trigger).alias("trigger"),
            F.lit(cause).alias("cause")))

    none = F.lit(None).cast("double")
    items = F.array(
        finding("gm", "Gross Margin", F.round(c["gm"][1] * 100, 2), "points", F.col("gm"),
                RULE_GM, CAUSE_GM),
        finding("pl_dep", "632* (Depreciation proxy)", c["pl_dep"][1], "fraction", F.col("cogs"),
                RULE_PL_DEP, CAUSE_DEPRECIATION),
        finding("v217", "217* (Acc. Depreciation)", c["v217"][1], "fraction", F.col("acc217"),
                RULE_217, ""),
        finding("v214", "214* (Acc. Depreciation SCC)", c["v214"][1], "fraction", F.col("acc214"),
                RULE_214, ""),
        finding("ratio", "632* vs 511*", none, None, F.col("cogs_ratio"),
                RULE_COGS_RATIO, CAUSE_COGS_RATIO),
        finding("sga", "641*/642*", none, None, F.col("sga"), RULE_SGA, CAUSE_SGA),
        finding("fin_exp", "635*", c["fin_exp"][1], "fraction", F.col("fin_exp"),
                RULE_FIN_EXP, CAUSE_FIN),
        finding("fin_inc", "515*", c["fin_inc"][1], "fraction", F.col("fin_inc"),
                RULE_FIN_INC, CAUSE_FIN),
        finding("mismatch", "217*+214* vs 632*", c["mismatch"][1][2], "fraction", none,
                RULE_MISMATCH, CAUSE_DEPRECIATION),
    )
    found = h.select(*keys, "period",
                     F.explode(F.filter(items, lambda x: x.isNotNull())).alias("f"))
    return found.select(*keys, F.col("f.account").alias("account"), "period",
                        F.col("f.pct_change").alias("pct_change"),
                        F.col("f.pct_unit").alias("pct_unit"),
                        F.col("f.abs_value").alias("abs_value"),
                        F.col("f.trigger").alias("trigger"), F.col("f.cause").alias("cause"),
                        F.lit("").alias("status"))


GM_DROP_ACCOUNT = "Gross Margin (511-632)"
GM_DROP_CAUSE = "COGS moved vs revenue; check pricing, mix, or timing."


def gross_margin_drop(measures: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    """Months whose gross margin fell by at least the drop threshold.

    Only consecutive months with non-zero revenue in both count.  The trigger
    names the threshold in whole percent, rounded.
    """
    h = with_history(measures)
    t = F.abs(threshold(h, "gm_drop_threshold_pct", th))
    both = (F.col("rev") != 0) & (F.col("prev_rev") != 0) & F.col("prev_period").isNotNull()
    drop = F.col("gm") - F.col("prev_gm")
    return h.filter(both & (drop <= -t)).select(
        "subsidiary", "period", "prev_period", F.col("prev_gm").alias("gm_prev"),
        F.col("gm").alias("gm_cur"), F.round(drop * 100, 2).alias("pct_change"),
        F.lit(GM_DROP_ACCOUNT).alias("account"),
        F.format_string("Gross margin drop ≥ %d%%", F.round(t * 100).cast("int")).alias("trigger"),
        F.lit(GM_DROP_CAUSE).alias("cause"), F.lit("Needs Review").alias("status"))

"""Jobs over the ledger extract.

Each public function takes a session and the folder holding the input
tables and returns the result DataFrame (nothing is collected).  Jobs that
combine several rules build them from one current-lines DataFrame, so the
version-resolution shuffle is planned once and reused by every branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULTS, Thresholds
from ledgerlens.functions import accounts as acct
from ledgerlens.functions.text import strip_ws
from ledgerlens.operators import accounting, anomalies, correlation, customers, grid, movement, revenue, reviews
from ledgerlens.session import materialize
from ledgerlens.sources import ledger, settings, sinks, tables

ALL_COLUMNS = ("subsidiary", "statement", "account_code", "account_name", "customer",
               "period", "amount")


class Ledger:
    """The ledger inputs of one run and the frames derived from them."""

    def __init__(self, spark: SparkSession | None = None, base: str | None = None,
                 th: Thresholds = DEFAULTS, current: DataFrame | None = None,
                 rules: DataFrame | None = None, materialized: bool = False):
        self.spark, self.base, self.th = spark, base, th
        self.raw = tables.ledger_lines(spark, base) if current is None else None
        self._current = current
        self._rules = rules
        self._materialized = materialized
        self._facts = None
        self._mom = None
        self._measures = None

    def facts(self) -> DataFrame:
        """Current amounts summed per subsidiary, statement, account, customer and month.

        Every rule reads sums at this grain or coarser, so when a job runs
        many rules the sums are written once (``materialized``) and every
        rule branch scans them instead of re-resolving line versions.
        """
        if self._facts is None:
            zero = F.lit(0).cast("decimal(18,2)")
            f = (self.current().groupBy("subsidiary", "statement", "account_code", "customer", "period")
                     .agg(F.sum(F.coalesce(F.col("amount"), zero)).cast("decimal(28,2)").alias("amount"),
                          F.max("account_name").alias("account_name")))
            self._facts = self._keep(f)
        return self._facts

    def current(self) -> DataFrame:
        """Current lines with every column the rules use."""
        if self._current is None:
            self._current = ledger.current_lines(self.raw, columns=ALL_COLUMNS)
        return self._current

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._materialized else df

    def _rule_input(self) -> DataFrame:
        # A written facts table serves every rule; a single rule reads the
        # current lines directly (the facts grain would add a shuffle).
        return self.facts() if self._materialized else self.current()

    def mom(self) -> DataFrame:
        if self._mom is None:
            self._mom = self._keep(grid.mom_with_trend(grid.dense_account_grid(self._rule_input())))
        return self._mom

    def measures(self) -> DataFrame:
        if self._measures is None:
            self._measures = self._keep(accounting.entity_month(self._rule_input()))
        return self._measures

    def rules(self) -> DataFrame:
        if self._rules is None:
            self._rules = correlation.normalise_rules(tables.corr_rules(self.spark, self.base))
        return self._rules

    def rule_codes(self) -> DataFrame:
        """Rule sides resolved to the account codes of the extract's delivered rows."""
        src = self.raw if self.raw is not None else self.current()
        return correlation.rule_codes(self.rules(), correlation.ledger_accounts(src))

    def mom_rule_codes(self) -> DataFrame:
        """Rule sides resolved to the codes a correlation break can see.

        A break only sums mom rows, so codes without mom rows cannot change
        it.  When mom is already written, its codes are matched (no second
        scan of the extract); otherwise one column of the extract is scanned,
        which is cheaper than deriving mom a second time.
        """
        if self._materialized or self.raw is None:
            return correlation.rule_codes(self.rules(), self.mom().select("account_code"))
        return self.rule_codes()

    def account_names(self) -> DataFrame:
        return (self.facts().groupBy("subsidiary", "account_code")
                    .agg(F.max("account_name").alias("account_name")))


# ---------------------------------------------------------------- loading

def current_lines_table(spark: SparkSession, base: str) -> DataFrame:
    """Current lines: latest version per line, voided lines removed, texts trimmed."""
    return ledger.load_ledger(tables.ledger_lines(spark, base))


def ledger_load(spark: SparkSession, base: str) -> DataFrame:
    """Batch load of the extract: validated rows resolved to current lines.

    Writes the current lines partitioned by statement and subsidiary and the
    rows set aside by validation (with their reason) beside them, in a fresh
    run folder; returns the written current lines.
    """
    out = sinks.run_folder(spark, "ledger_load")
    raw = tables.ledger_lines(spark, base)
    sinks.write_table(ledger.load_ledger(raw), f"{out}/current_lines", ["statement", "subsidiary"])
    sinks.write_table(ledger.quarantined_rows(raw), f"{out}/quarantine")
    return sinks.read_table(spark, f"{out}/current_lines")


def ledger_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Delivered rows that fail validation, with the reason."""
    return ledger.quarantined_rows(tables.ledger_lines(spark, base))


def ledger_account_month(spark: SparkSession, base: str) -> DataFrame:
    """The long ledger every rule reads, written partitioned by statement and subsidiary."""
    cur = ledger.current_lines(tables.ledger_lines(spark, base),
                               columns=("subsidiary", "statement", "account_code",
                                        "account_name", "period", "amount"))
    am = grid.account_month(cur).select("subsidiary", "statement", "account_code", "period",
                                        "amount", "lines", "account_name")
    out = sinks.run_folder(spark, "ledger_account_month")
    sinks.write_table(am, out, ["statement", "subsidiary"])
    return sinks.read_table(spark, out)


def dense_account_grid(spark: SparkSession, base: str) -> DataFrame:
    cur = ledger.current_lines(tables.ledger_lines(spark, base))
    return grid.dense_account_grid(cur)


def mom_with_trend(spark: SparkSession, base: str) -> DataFrame:
    cur = ledger.current_lines(tables.ledger_lines(spark, base))
    return grid.mom_with_trend(grid.dense_account_grid(cur)).drop("delta_dec")


def period_coverage(spark: SparkSession, base: str) -> DataFrame:
    cur = ledger.current_lines(tables.ledger_lines(spark, base),
                               columns=("subsidiary", "statement", "account_code", "period", "loaded_at"))
    return grid.period_coverage(cur)


def account_class(spark: SparkSession, base: str) -> DataFrame:
    """Every (statement, account code) of the extract with its group, class and cause."""
    raw = tables.ledger_lines(spark, base)
    codes = raw.select("statement", strip_ws(F.col("account_code")).alias("account_code")).distinct()
    code = F.col("account_code")
    return codes.select(
        "statement", "account_code", acct.account_group(code).alias("group"),
        F.when(F.col("statement") == "PL", acct.pl_class(code)).alias("pl_class"),
        acct.starts_with_any(code, acct.PCT_ONLY_PREFIXES).alias("pct_only"),
        acct.movement_cause(F.col("statement"), code).alias("cause"))


def threshold_resolution(spark: SparkSession, base: str) -> DataFrame:
    subs = tables.ledger_lines(spark, base).select("subsidiary").distinct()
    return settings.resolve_thresholds(tables.threshold_settings(spark, base), subs)


# ---------------------------------------------------------------- rules

def corr_rules_normalised(spark: SparkSession, base: str) -> DataFrame:
    return correlation.normalise_rules(tables.corr_rules(spark, base))


def corr_rule_codes(spark: SparkSession, base: str) -> DataFrame:
    return Ledger(spark, base).rule_codes()


def _lean_ledger(spark: SparkSession, base: str) -> Ledger:
    """A ledger whose current lines carry only the columns account rules read."""
    cur = ledger.current_lines(tables.ledger_lines(spark, base))
    lg = Ledger(spark, base, current=cur)
    lg.raw = tables.ledger_lines(spark, base)
    return lg


def bs_movement(spark: SparkSession, base: str) -> DataFrame:
    return movement.bs_movement(_lean_ledger(spark, base).mom())


def pl_movement(spark: SparkSession, base: str) -> DataFrame:
    return movement.pl_movement(_lean_ledger(spark, base).mom())


def gross_margin_drop(spark: SparkSession, base: str) -> DataFrame:
    return accounting.gross_margin_drop(_lean_ledger(spark, base).measures())


def customer_revenue_variance(spark: SparkSession, base: str) -> DataFrame:
    return customers.customer_revenue_variance(Ledger(spark, base).current())


def correlation_break(spark: SparkSession, base: str) -> DataFrame:
    lg = _lean_ledger(spark, base)
    return correlation.correlation_break(lg.mom(), lg.rules(), lg.mom_rule_codes())


def entity_month_measures(spark: SparkSession, base: str) -> DataFrame:
    return _lean_ledger(spark, base).measures()


def _measures(spark, base):
    cur = ledger.current_lines(tables.ledger_lines(spark, base))
    return accounting.entity_month(cur)


def gm_delta_1pp(spark: SparkSession, base: str) -> DataFrame:
    return accounting.gm_delta_1pp(_measures(spark, base))


def pl_depreciation_variance(spark: SparkSession, base: str) -> DataFrame:
    return accounting.pl_depreciation_variance(_measures(spark, base))


def bs_217_variance(spark: SparkSession, base: str) -> DataFrame:
    return accounting.bs_217_variance(_measures(spark, base))


def bs_214_variance(spark: SparkSession, base: str) -> DataFrame:
    return accounting.bs_214_variance(_measures(spark, base))


def cogs_ratio_drift(spark: SparkSession, base: str) -> DataFrame:
    return accounting.cogs_ratio_drift(_measures(spark, base))


def sga_ratio_spike(spark: SparkSession, base: str) -> DataFrame:
    return accounting.sga_ratio_spike(_measures(spark, base))


def fin_expense_swing(spark: SparkSession, base: str) -> DataFrame:
    return accounting.fin_expense_swing(_measures(spark, base))


def fin_income_swing(spark: SparkSession, base: str) -> DataFrame:
    return accounting.fin_income_swing(_measures(spark, base))


def bs_pl_dep_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return accounting.bs_pl_dep_mismatch(_measures(spark, base))


def historical_ratio_stats(spark: SparkSession, base: str) -> DataFrame:
    return accounting.historical_ratio_stats(_measures(spark, base))


def accounting_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return accounting.accounting_findings(_measures(spark, base))


# ---------------------------------------------------------------- anomaly table

def ledger_anomalies(lg: Ledger, th: Thresholds = DEFAULTS, customer_lines: DataFrame | None = None,
                     thresholds: DataFrame | None = None) -> DataFrame:
    """Every movement, margin, customer, correlation and accounting finding.

    ``customer_lines`` adds customer-level revenue lines that are not part
    of the account values (sheet detail rows); ``thresholds`` carries
    per-subsidiary ``t_<key>`` columns that override ``th``.
    """
    mom = lg.mom()
    measures = lg.measures()
    if thresholds is not None:
        mom = mom.join(thresholds, "subsidiary", "left")
        measures = measures.join(thresholds, "subsidiary", "left")
    names = lg.account_names()
    facts = lg.facts().select(*ALL_COLUMNS)
    cust_src = facts if customer_lines is None else facts.unionByName(customer_lines.select(*ALL_COLUMNS))
    parts = [
        anomalies.movement_rows(movement.movement_findings(mom, th), names),
        anomalies.margin_rows(accounting.gross_margin_drop(measures, th)),
        anomalies.customer_rows(customers.customer_revenue_variance(cust_src, th, thresholds)),
        anomalies.correlation_rows(correlation.correlation_break(
            mom, lg.rules(), lg.mom_rule_codes(), th, thresholds)),
        anomalies.accounting_rows(accounting.accounting_findings(measures, th)),
    ]
    rows = anomalies.union_all(parts)
    if thresholds is not None:
        rows = rows.join(thresholds.select("subsidiary", "t_materiality_vnd"), "subsidiary", "left")
    return anomalies.with_severity(rows, th).select(*anomalies.ANOMALY_COLUMNS)


def anomalies_from_current(current: DataFrame, norm_rules: DataFrame,
                           th: Thresholds = DEFAULTS) -> DataFrame:
    """The anomaly table of already-resolved current lines (all ledger columns)."""
    return ledger_anomalies(Ledger(current=current, rules=norm_rules, th=th,
                                   materialized=True), th)


def all_ledger_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """The anomaly table, written partitioned by subsidiary (schema kept when empty)."""
    out = sinks.run_folder(spark, "ledger_anomalies")
    sinks.write_table(ledger_anomalies(Ledger(spark, base, materialized=True)), out, ["subsidiary"])
    return sinks.read_table(spark, out)


def summary_by_subsidiary(spark: SparkSession, base: str) -> DataFrame:
    return anomalies.summary_by_subsidiary(ledger_anomalies(Ledger(spark, base, materialized=True)))


def trigger_counts(spark: SparkSession, base: str) -> DataFrame:
    return anomalies.trigger_counts(ledger_anomalies(Ledger(spark, base, materialized=True)))


def materiality_what_if(spark: SparkSession, base: str, candidates=reviews.CANDIDATES) -> DataFrame:
    """How many findings each subsidiary would get at other materiality amounts."""
    lg = Ledger(spark, base, materialized=True)
    return reviews.materiality_counts(lg.mom(), lg.facts(), lg.rules(), lg.mom_rule_codes(), candidates)


def seasonal_movement_review(spark: SparkSession, base: str) -> DataFrame:
    """Movement findings beside the same account's change a year earlier."""
    return reviews.seasonal_review(_lean_ledger(spark, base).mom())


# ---------------------------------------------------------------- revenue impact

def _cur_rev(spark, base, extra=()):
    return ledger.current_lines(tables.ledger_lines(spark, base),
                                columns=("subsidiary", "statement", "account_code", "period",
                                         "amount", *extra))


def total_revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    return revenue.total_revenue_trend(_cur_rev(spark, base))


def revenue_account_changes(spark: SparkSession, base: str) -> DataFrame:
    return revenue.revenue_account_changes(_cur_rev(spark, base))


def biggest_account_change(spark: SparkSession, base: str) -> DataFrame:
    return revenue.biggest_account_change(revenue.revenue_account_changes(_cur_rev(spark, base)))


def top_customer_impacts(spark: SparkSession, base: str) -> DataFrame:
    cur = _cur_rev(spark, base, ("customer",))
    big = revenue.biggest_account_change(revenue.revenue_account_changes(cur))
    return revenue.top_customer_impacts(cur, big)


def revenue_risk_periods(spark: SparkSession, base: str) -> DataFrame:
    return revenue.revenue_risk_periods(revenue.total_revenue_trend(_cur_rev(spark, base)))


def revenue_kpis(spark: SparkSession, base: str) -> DataFrame:
    cur = _cur_rev(spark, base)
    return revenue.revenue_kpis(cur, revenue.revenue_account_changes(cur))


def cost_account_trend(spark: SparkSession, base: str) -> DataFrame:
    return revenue.cost_account_trend(_cur_rev(spark, base))


def margin_trend_risk(spark: SparkSession, base: str) -> DataFrame:
    return revenue.margin_trend_risk(revenue.revenue_cost_month(_cur_rev(spark, base)))


def utility_pairing(spark: SparkSession, base: str) -> DataFrame:
    return revenue.utility_pairing(_cur_rev(spark, base, ("account_name",)))


def movement_findings(spark: SparkSession, base: str) -> DataFrame:
    """Balance-sheet and profit-and-loss movement findings in one table, with the statement."""
    return movement.movement_findings(_lean_ledger(spark, base).mom())

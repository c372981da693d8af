"""Jobs over revenue-by-entity workbooks: revenue drivers and margin trends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.text import parse_amount_lenient
from ledgerlens.operators import customer_columns
from ledgerlens.operators import entity_sheets as E
from ledgerlens.sources import tables
from ledgerlens.sources.sheets import distinct_rows

WORKBOOK_ACCOUNT = ["source_file", "account"]


def _ent(spark: SparkSession, base: str) -> E.EntitySheets:
    return E.EntitySheets(tables.revenue_sheet_rows(spark, base))


def entity_header_row(spark: SparkSession, base: str) -> DataFrame:
    return _ent(spark, base).header()


def entity_header_issues(spark: SparkSession, base: str) -> DataFrame:
    """Sheets without an 'Entity' header, reported instead of failing the run."""
    return (_ent(spark, base).header().filter(~F.col("found"))
            .select("source_file", "sheet", F.lit("no_entity_header").alias("issue")))


def amount_text_parse_lenient(spark: SparkSession, base: str) -> DataFrame:
    rows = tables.revenue_sheet_rows(spark, base)
    t = (rows.select(F.posexplode("cells").alias("p", "text"))
             .filter((F.col("p") >= E.FIRST_MONTH_POS) & F.col("text").isNotNull())
             .select("text").distinct())
    return t.select("text", parse_amount_lenient(F.col("text")).alias("value"))


def entity_rows(spark: SparkSession, base: str) -> DataFrame:
    return _ent(spark, base).entity_rows().select(
        "source_file", "row_idx", "account", "kind", "entity", "period", "value")


def entity_value_per_account(spark: SparkSession, base: str) -> DataFrame:
    return _ent(spark, base).entity_values().select(
        "source_file", "account", "entity", "period", "last_value", "summed", "rows")


def entity_account_month_totals(spark: SparkSession, base: str) -> DataFrame:
    return _ent(spark, base).totals().select("source_file", "kind", "account", "period", "total")


def entity_revenue_lookback_total(spark: SparkSession, base: str) -> DataFrame:
    return _ent(spark, base).lookback_revenue().select("source_file", "period", "revenue")


def entity_customer_impacts(spark: SparkSession, base: str) -> DataFrame:
    e = _ent(spark, base).write_sums()
    return E.entity_customer_impacts(e.entity_values(), e.totals())


def customer_accounting_checks(spark: SparkSession, base: str) -> DataFrame:
    """Margin, cost-ratio and financial-item checks per customer of each workbook."""
    return E.customer_accounting_checks(distinct_rows(tables.revenue_sheet_rows(spark, base)))


def customer_column_variance(spark: SparkSession, base: str) -> DataFrame:
    """Revenue swings per customer where the customer column is found by its header name."""
    return customer_columns.customer_column_variance(distinct_rows(tables.revenue_sheet_rows(spark, base)))


def _list_per(df: DataFrame, keys: list[str], columns: list[str], name: str) -> DataFrame:
    """``columns`` of the rows of each key as one sorted list; a workbook bounds its length."""
    return df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*columns))).alias(name))


def _revenue_accounts(e: E.EntitySheets, totals: DataFrame) -> DataFrame:
    """Each revenue account with its months, changes, biggest change and the customers behind it."""
    revenue = totals.filter(F.col("kind") == "revenue")
    changes = E.account_changes(revenue)
    biggest = E.biggest_changes(changes).select(*WORKBOOK_ACCOUNT, F.struct(
        "from_period", "to_period", "change", "pct_change").alias("biggest_change"))
    impacts = E.entity_customer_impacts(e.entity_values(), totals)
    return (_list_per(revenue, WORKBOOK_ACCOUNT, ["period", "total"], "monthly_totals")
            .join(_list_per(changes, WORKBOOK_ACCOUNT, ["to_period", "from_period", "change", "pct_change"],
                            "changes"), WORKBOOK_ACCOUNT, "left")
            .join(biggest, WORKBOOK_ACCOUNT, "left")
            .join(_list_per(impacts, WORKBOOK_ACCOUNT, ["rank", "entity", "prev_val", "curr_val", "change",
                                                        "pct_change"], "top_customers"), WORKBOOK_ACCOUNT, "left"))


def revenue_impact_report(spark: SparkSession, base: str) -> DataFrame:
    """Nested report per revenue-by-entity workbook.

    Columns: source_file, subsidiary, total_revenue (per month),
    revenue_changes, accounts (per revenue account: monthly totals, changes,
    biggest change, top customers), risk_periods, kpis, and the same report
    as one JSON text.
    """
    e = _ent(spark, base).write_sums()
    revenue = e.lookback_revenue()
    trend = E.revenue_trend(revenue)
    accounts = _revenue_accounts(e, e.totals())
    workbook = ["source_file"]
    kpi = (accounts.groupBy("source_file").agg(
        F.count("biggest_change").alias("total_accounts"),
        F.max_by("account", F.struct(F.abs("biggest_change.change"), F.col("account"))).alias("highest_variance_account"))
        .join(revenue.groupBy("source_file").agg(F.max_by("revenue", "period").alias("total_revenue_latest")),
              "source_file", "left")
        .select("source_file", F.struct("total_accounts", "highest_variance_account",
                                        "total_revenue_latest").alias("kpis")))
    parts = [
        _list_per(revenue, workbook, ["period", "revenue"], "total_revenue"),
        _list_per(trend, workbook, ["to_period", "from_period", "prev_value", "curr_value", "change",
                                    "pct_change"], "revenue_changes"),
        _list_per(accounts, workbook, ["account", "monthly_totals", "changes", "biggest_change",
                                       "top_customers"], "accounts"),
        _list_per(E.risk_periods(trend), workbook, ["to_period", "period_label", "change", "pct_change",
                                                    "risk_level", "description"], "risk_periods"),
        kpi]
    report = e.subsidiaries()
    for part in parts:
        report = report.join(part, "source_file", "left")
    columns = ["total_revenue", "revenue_changes", "accounts", "risk_periods", "kpis"]
    return report.select("source_file", "subsidiary", *columns, F.to_json(F.struct(*columns)).alias("report_json"))


def revenue_report_texts(spark: SparkSession, base: str) -> DataFrame:
    """The changes of the revenue report as readable lines with amounts as money."""
    e = _ent(spark, base).write_sums()
    totals = e.totals()
    return E.report_texts(E.revenue_trend(e.lookback_revenue()),
                          E.biggest_changes(E.account_changes(totals)),
                          E.entity_customer_impacts(e.entity_values(), totals))


def _margins(totals: DataFrame) -> DataFrame:
    """Revenue, cost and gross margin per workbook and month, with a note on large moves."""
    sums = totals.groupBy("source_file", "period").agg(
        F.sum(F.when(F.col("kind") == "revenue", F.col("total")).otherwise(0.0)).alias("revenue"),
        F.sum(F.when(F.col("kind") == "cost", F.col("total")).otherwise(0.0)).alias("cost"))
    w = Window.partitionBy("source_file").orderBy("period")
    gm = F.when(F.col("revenue") > 0, (F.col("revenue") - F.col("cost")) / F.col("revenue") * 100)
    s = sums.select("*", gm.alias("gm_pct"))
    s = s.select("*", F.when(F.lag("period").over(w).isNotNull(),
                             F.col("gm_pct") - F.coalesce(F.lag("gm_pct").over(w), F.lit(0.0))).alias("gm_change"))
    note = F.when(F.abs("gm_change") > 1, F.when(F.col("gm_change") < -2, "RISK").otherwise("NOTE"))
    return s.withColumn("gm_note", note)


def _utility_margins(totals: DataFrame) -> DataFrame:
    """The first revenue and first cost account named for utilities, with their monthly margin."""
    named = totals.filter(F.lower("account").contains("utilit"))
    pair = named.groupBy("source_file").agg(*[
        F.min_by("account", F.when(F.col("kind") == kind, F.col("header_row"))).alias(f"{kind}_account")
        for kind in ("revenue", "cost")]).filter("revenue_account IS NOT NULL AND cost_account IS NOT NULL")
    sums = totals.join(pair, "source_file").groupBy("source_file", "revenue_account", "cost_account", "period").agg(*[
        F.sum(F.when((F.col("kind") == kind) & (F.col("account") == F.col(f"{kind}_account")), F.col("total"))
              .otherwise(0.0)).alias(kind) for kind in ("revenue", "cost")])
    margin = F.when(F.col("revenue") > 0, (F.col("revenue") - F.col("cost")) / F.col("revenue") * 100)
    months = _list_per(sums.withColumn("gm_pct", margin), ["source_file", "revenue_account", "cost_account"],
                       ["period", "revenue", "cost", "gm_pct"], "months")
    return months.select("source_file", F.struct("revenue_account", "cost_account", "months").alias("utility"))


def standalone_revenue_analysis(spark: SparkSession, base: str) -> DataFrame:
    """Revenue accounts and their drivers, cost accounts and margins, one row per workbook.

    * total_revenue: revenue per month;
    * revenue_accounts: monthly totals, changes, biggest change, the customers
      behind it, and every customer's monthly values;
    * cost_accounts: monthly totals and every supplier's monthly values;
    * margins: revenue, cost and gross margin per month; the note is 'RISK' for
      a drop beyond two points and 'NOTE' for another move beyond one;
    * utility: the first revenue and the first cost account named for
      utilities, with the margin of months with revenue; null without both.
    """
    e = _ent(spark, base).write_sums()
    totals = e.totals()
    months = _list_per(e.entity_values().withColumnRenamed("last_value", "value"), [*WORKBOOK_ACCOUNT, "entity"],
                       ["period", "value"], "months")
    entities = _list_per(months, WORKBOOK_ACCOUNT, ["entity", "months"], "entities")
    revenue = _revenue_accounts(e, totals).join(entities, WORKBOOK_ACCOUNT, "left")
    cost = _list_per(totals.filter(F.col("kind") == "cost"), WORKBOOK_ACCOUNT, ["period", "total"],
                     "monthly_totals").join(entities, WORKBOOK_ACCOUNT, "left")
    workbook = ["source_file"]
    parts = [
        _list_per(e.lookback_revenue(), workbook, ["period", "revenue"], "total_revenue"),
        _list_per(revenue, workbook, ["account", "monthly_totals", "changes", "biggest_change", "top_customers",
                                      "entities"], "revenue_accounts"),
        _list_per(cost, workbook, ["account", "monthly_totals", "entities"], "cost_accounts"),
        _list_per(_margins(totals), workbook, ["period", "revenue", "cost", "gm_pct", "gm_change", "gm_note"],
                  "margins"),
        _utility_margins(totals)]
    report = e.subsidiaries()
    for part in parts:
        report = report.join(part, "source_file", "left")
    return report

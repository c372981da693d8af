"""Revenue-by-entity sheets ("Entity" layout).

Layout: a header row whose second cell is 'Entity'; the next row holds the
month labels from the fourth cell on; then data rows with cells
(description, entity, code, months...).  A row with a description is an
account header: revenue when it mentions 511 and 'revenue', cost when it
mentions 632 and 'cost'; any other header ends the current account.  Entity
rows (customers) under a revenue or cost header carry monthly values.

Plan: header, month labels, current account and the ten-row look-back are
windows over one partitioning by sheet (a sheet is bounded by its file
format).  ``sheet_lines`` turns that into one long table, a row per sheet row
and month.  ``report_sums`` adds it up per sheet, account and entity in one
aggregation; reports write those sums once and read all their parts from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import text as T
from ledgerlens.functions.formats import money, month_label, signed1
from ledgerlens.operators.accounting import accounting_findings, month_measures
from ledgerlens.session import materialize
from ledgerlens.sources.sheets import distinct_rows

SHEET = ["source_file", "sheet"]
FIRST_MONTH_POS = 3
LOOKBACK_ROWS = 10
KEYS = [*SHEET, "a2", "kind", "account", "entity", "period"]
GRAINS = {"total": [*SHEET, "a2", "period"],  # cell A2 is the same in all rows of a sheet
          "account": [*SHEET, "kind", "account", "period"],
          "entity": ["source_file", "kind", "account", "entity", "period"]}


def _cell(i: int) -> Column:
    return F.get(F.col("cells"), F.lit(i))


def _is_entity_header() -> Column:
    return F.lower(T.strip_ws(_cell(1))) == "entity"


def entity_header_row(rows: DataFrame) -> DataFrame:
    """Row of every sheet whose second cell is 'Entity' (trimmed, any case)."""
    found = rows.groupBy(*SHEET).agg(F.min(F.when(_is_entity_header(), F.col("row_idx"))).alias("h"))
    return found.select(
        *SHEET, F.col("h").cast("bigint").alias("header_row"), F.col("h").isNotNull().alias("found"),
        (F.col("h") + 1).cast("bigint").alias("label_row"),
        (F.col("h") + 2).cast("bigint").alias("first_data_row"))


def data_rows(rows: DataFrame) -> DataFrame:
    """Rows from the label row on, each with the month of every column and the sheet's cell A2.

    ``in_data`` is false for the label row only.  Sheets without an 'Entity'
    header give no rows.
    """
    whole = (Window.partitionBy(*SHEET).orderBy("row_idx")
                   .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    placed = rows.select(
        *SHEET, "row_idx", "cells",
        (F.min(F.when(_is_entity_header(), F.col("row_idx"))).over(whole) + 1).alias("label_row"),
        F.first(F.when(F.col("row_idx") == 1, _cell(0)), ignorenulls=True).over(whole).alias("a2"))
    # Read on the label row only, then handed to the other rows of the sheet.
    months = F.first(F.when(F.col("row_idx") == F.col("label_row"), F.transform("cells", T.period_of)), ignorenulls=True)
    return placed.filter(F.col("row_idx") >= F.col("label_row")).select(
        *SHEET, "row_idx", "cells", "a2", months.over(whole).alias("months"),
        (F.col("row_idx") > F.col("label_row")).alias("in_data"))


def by_month(data: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of each row once for every month column of its sheet, with its ``value``."""
    cells = data.select(*columns, "cells", F.posexplode("months").alias("col_pos", "period"))
    return cells.filter((F.col("col_pos") >= FIRST_MONTH_POS) & F.col("period").isNotNull()).select(
        *columns, "period", T.parse_amount_lenient(F.get(F.col("cells"), F.col("col_pos"))).alias("value"))


def _named_entity(entity: Column) -> Column:
    return F.coalesce((entity != "") & (entity != "nan") & ~entity.startswith("Total"), F.lit(False))


def sheet_lines(rows: DataFrame, lookback: int = LOOKBACK_ROWS) -> DataFrame:
    """The rows that reports are made of, one per month column.

    ``under_account``: an entity row under a revenue or cost header.
    ``near_revenue``: an entity row at most ``lookback`` filled rows below a
    revenue header.  Headers and the label row come along without a part in
    sums, so accounts and months without entity rows are known.
    """
    data = data_rows(rows).filter(F.exists("cells", lambda x: x.isNotNull()))
    sheet = Window.partitionBy(*SHEET).orderBy("row_idx")
    desc, entity = T.strip_ws(_cell(0)), T.strip_ws(_cell(1))
    low = F.lower(desc)
    kind = (F.when(desc.contains("511") & low.contains("revenue"), "revenue")
             .when(desc.contains("632") & low.contains("cost"), "cost"))
    header = F.col("in_data") & F.coalesce(desc != "", F.lit(False))
    data = data.select("*", entity.alias("entity"), (F.col("in_data") & _named_entity(entity)).alias("is_entity"),
                       F.when(header, F.struct(kind.alias("kind"), desc.alias("account"))).alias("header"))
    current = F.last("header", ignorenulls=True).over(sheet.rowsBetween(Window.unboundedPreceding, 0))
    above = F.max(F.coalesce(F.col("header.kind") == "revenue", F.lit(False))).over(sheet.rowsBetween(-lookback, -1))
    data = data.select("*", current.alias("current"), F.coalesce(above, F.lit(False)).alias("above"))
    data = data.select(
        *SHEET, "row_idx", "cells", "months", "a2", "entity", "in_data",
        F.col("current.kind").alias("kind"), F.col("current.account").alias("account"),
        F.col("header.kind").isNotNull().alias("names_account"),
        (F.col("is_entity") & F.col("header").isNull() & F.col("current.kind").isNotNull()).alias("under_account"),
        (F.col("is_entity") & F.col("above")).alias("near_revenue"))
    used = data.filter(~F.col("in_data") | F.col("names_account") | F.col("under_account") | F.col("near_revenue"))
    return by_month(used, *SHEET, "row_idx", "a2", "kind", "account", "entity",
                    "names_account", "under_account", "near_revenue")


def report_sums(lines: DataFrame, *grains: str) -> DataFrame:
    """Monthly sums at each of ``grains``, all from one aggregation of ``lines``.

    Rows carry their ``grain``; columns that a grain does not group by are null:

    * ``total``: a sheet's ``revenue`` from the entity rows close below a revenue header;
    * ``account``: the ``total`` of a revenue or cost account, 0 without entity rows;
    * ``entity``: an entity's ``last_value``, ``summed`` and number of ``rows`` under an
      account, over all sheets of the workbook.
    """
    under, named = F.col("under_account"), F.col("names_account")
    own_row = F.when(under, F.col("row_idx"))
    sums = lines.groupingSets([[F.col(c) for c in GRAINS[g]] for g in grains], *KEYS).agg(
        F.when(F.grouping("entity") == 0, "entity").when(F.grouping("account") == 0, "account")
         .otherwise("total").alias("grain"),
        F.sum(F.when(F.col("near_revenue"), F.col("value")).otherwise(0.0)).alias("revenue"),
        F.sum(F.when(under, F.col("value")).otherwise(0.0)).alias("total"),
        F.max_by("value", own_row).alias("last_value"), F.sum(F.when(under, F.col("value"))).alias("summed"),
        F.count_if(under).alias("rows"), F.min(own_row).alias("first_row"),
        F.min(F.when(named, F.col("row_idx"))).alias("header_row"))
    has_part = (F.when(F.col("grain") == "entity", F.col("rows") > 0)
                 .when(F.col("grain") == "account", (F.col("rows") > 0) | F.col("header_row").isNotNull())
                 .otherwise(True))
    return sums.filter(has_part)


def account_changes(totals: DataFrame) -> DataFrame:
    """Changes between consecutive months of each account's totals."""
    w = Window.partitionBy(*SHEET, "kind", "account").orderBy("period")
    s = totals.select("*", F.lag("period").over(w).alias("from_period"),
                      F.lag("total").over(w).alias("prev"))
    change = F.col("total") - F.col("prev")
    return s.filter(F.col("from_period").isNotNull()).select(
        *SHEET, "kind", "account", "from_period", F.col("period").alias("to_period"),
        F.col("prev").alias("prev_value"), F.col("total").alias("curr_value"),
        change.alias("change"),
        F.coalesce(F.try_divide(change, F.nullif(F.col("prev"), F.lit(0.0))) * 100,
                   F.lit(0.0)).alias("pct_change"))


def biggest_changes(changes: DataFrame) -> DataFrame:
    w = Window.partitionBy(*SHEET, "kind", "account").orderBy(F.abs("change").desc(), F.col("to_period"))
    return changes.withColumn("rn", F.row_number().over(w)).filter("rn = 1").drop("rn")


def entity_customer_impacts(values: DataFrame, totals: DataFrame, min_account_change: float = 1_000_000,
                            min_entity_change: float = 100_000, top_n: int = 5) -> DataFrame:
    """Top entities behind the biggest change of each large revenue account."""
    big = (biggest_changes(account_changes(totals.filter(F.col("kind") == "revenue")))
           .filter(F.abs("change") > min_account_change)
           .select("source_file", "account", "from_period", "to_period"))
    j = values.filter(F.col("kind") == "revenue").join(big, ["source_file", "account"])
    per = j.groupBy("source_file", "account", "entity", "from_period", "to_period").agg(
        F.coalesce(F.max(F.when(F.col("period") == F.col("from_period"), F.col("last_value"))), F.lit(0.0)).alias("prev_val"),
        F.coalesce(F.max(F.when(F.col("period") == F.col("to_period"), F.col("last_value"))), F.lit(0.0)).alias("curr_val"),
        F.min("first_row").alias("first_row"))
    change = F.col("curr_val") - F.col("prev_val")
    scored = per.select(
        "*", change.alias("change"),
        F.coalesce(F.try_divide(change, F.nullif(F.col("prev_val"), F.lit(0.0))) * 100,
                   F.lit(0.0)).alias("pct_change")).filter(F.abs("change") > min_entity_change)
    w = Window.partitionBy("source_file", "account").orderBy(F.abs("change").desc(), F.col("first_row"))
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
    return ranked.select("source_file", "account", F.col("rank").cast("int").alias("rank"), "entity",
                         "from_period", "to_period", "prev_val", "curr_val", "change", "pct_change")


class EntitySheets:
    """Derived frames of one set of revenue-by-entity workbooks."""

    def __init__(self, raw: DataFrame):
        self.rows = distinct_rows(raw)
        self._sums = None

    def header(self) -> DataFrame:
        return entity_header_row(self.rows)

    def entity_rows(self) -> DataFrame:
        return sheet_lines(self.rows).filter("under_account").select(
            *SHEET, "row_idx", "account", "kind", "entity", "period", "value")

    def write_sums(self) -> EntitySheets:
        """Write the sums of all grains once, for reports that read them in many branches."""
        self._sums = materialize(report_sums(sheet_lines(self.rows), *GRAINS))
        return self

    def _grain(self, grain: str) -> DataFrame:
        if self._sums is None:
            return report_sums(sheet_lines(self.rows), grain)
        return self._sums.filter(F.col("grain") == grain)

    def totals(self) -> DataFrame:
        """Monthly totals of every revenue and cost account of each sheet."""
        return self._grain("account").select(*GRAINS["account"], "total", "header_row")

    def lookback_revenue(self) -> DataFrame:
        """Revenue per sheet and month from the entity rows close below a revenue header."""
        return self._grain("total").select(*SHEET, "period", "revenue")

    def entity_values(self) -> DataFrame:
        """Per account, entity and month: last row's value, sum of all rows, row count."""
        return self._grain("entity").select(*GRAINS["entity"], "last_value", "summed", "rows", "first_row")

    def subsidiaries(self) -> DataFrame:
        """Subsidiary of each workbook: text after the last ':' of A2, else from the file name."""
        named = T.blank_to_null(F.when(F.col("a2").contains(":"), F.substring_index("a2", ":", -1)))
        file_name = F.element_at(F.split("source_file", r"[/\\]"), -1)
        stem = F.substring_index(F.substring_index(file_name, ".", 1), "_", 1)
        return self._grain("total").groupBy("source_file").agg(F.min(named).alias("named")).select(
            "source_file", F.coalesce("named", stem).alias("subsidiary"))


def revenue_trend(revenue: DataFrame) -> DataFrame:
    """Changes of total revenue between consecutive months of each sheet."""
    w = Window.partitionBy(*SHEET).orderBy("period")
    s = revenue.select("*", F.lag("period").over(w).alias("from_period"), F.lag("revenue").over(w).alias("prev"))
    change = F.col("revenue") - F.col("prev")
    return s.filter(F.col("from_period").isNotNull()).select(
        *SHEET, "from_period", F.col("period").alias("to_period"),
        F.col("prev").alias("prev_value"), F.col("revenue").alias("curr_value"), change.alias("change"),
        F.coalesce(F.try_divide(change, F.nullif(F.col("prev"), F.lit(0.0))) * 100, F.lit(0.0)).alias("pct_change"))


def report_texts(trend: DataFrame, biggest: DataFrame, impacts: DataFrame,
                 min_account_change: float = 1_000_000) -> DataFrame:
    """Changes as a reader sees them: total revenue, large account changes, their customers."""
    none = F.lit(None).cast("string")

    def shown(changes, section, account, entity, before, after):
        pct = F.when(F.col("pct_change") == 0, 0.0).otherwise(F.col("pct_change"))  # no '-0.0'
        sign = F.when(F.col("change") < 0, "").otherwise("+")
        change = F.concat(sign, money(F.col("change")), F.lit(" ("), signed1(pct), F.lit("%)"))
        return changes.select(
            "source_file", F.lit(section).alias("section"), account.alias("account"), entity.alias("entity"),
            "from_period", "to_period",
            F.concat(money(F.col(before)), F.lit(" → "), money(F.col(after))).alias("values_text"),
            change.alias("change_text"))

    large = biggest.filter((F.col("kind") == "revenue") & (F.abs("change") > min_account_change))
    return (shown(trend, "trend", none, none, "prev_value", "curr_value")
            .unionByName(shown(large, "account", F.col("account"), none, "prev_value", "curr_value"))
            .unionByName(shown(impacts, "customer", F.col("account"), F.col("entity"), "prev_val", "curr_val")))


def customer_accounting_checks(rows: DataFrame) -> DataFrame:
    """Profit-and-loss accounting checks on each customer of each workbook.

    The account is the code in the third cell, whatever header it stands
    under.  Rows without an entity count for the sheet's subsidiary (text
    after the last ':' of cell A2), or for 'ALL' where none is named.
    """
    entity = F.coalesce(T.strip_ws(_cell(1)), F.lit(""))
    named = T.blank_to_null(F.when(F.col("a2").contains(":"), F.substring_index("a2", ":", -1)))
    data = data_rows(rows).filter(F.col("in_data") & ~entity.startswith("Total")).select(
        "source_file", "cells", "months", T.strip_ws(_cell(2)).alias("account_code"),
        F.when(entity.isin("", "nan"), F.coalesce(named, F.lit("ALL"))).otherwise(entity).alias("entity"))
    lines = by_month(data, "source_file", "entity", "account_code").select(
        "source_file", "entity", "account_code", "period", F.lit("PL").alias("statement"),
        F.col("value").alias("amount"))
    customer = ("source_file", "entity")
    return accounting_findings(month_measures(lines, list(customer)), keys=customer).drop("status")


def risk_periods(trend: DataFrame, medium: float = 5.0, high: float = 20.0) -> DataFrame:
    """Month pairs of a sheet whose total revenue moved by more than ``medium`` percent."""
    pct = F.col("pct_change")
    return trend.filter(F.abs(pct) > medium).select(
        *SHEET, "to_period",
        F.concat(month_label(F.col("from_period")), F.lit(" → "), month_label(F.col("to_period"))).alias("period_label"),
        "change", "pct_change", F.when(F.abs(pct) > high, "HIGH").otherwise("MEDIUM").alias("risk_level"),
        F.concat(F.lit("Revenue changed by "), signed1(pct), F.lit("%")).alias("description"))

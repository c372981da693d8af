"""Cleaning of exported balance-sheet and profit-and-loss sheets.

Layout of a sheet: a title, cell A2 naming the subsidiary, a header row
whose descriptor cell reads 'Financial row', a row of month labels, then
body rows: section headings ('A. ...'), account rows ('5111 - Sales'),
detail rows (one per customer or supplier) under an account, coded total
rows ('Total - 5111 - Sales') and uncoded total rows.

Plan
----
* Cleaning is one pass: after copies of rows are dropped, header row, month
  columns and the fill-down of account code and name are windows over one
  partitioning by sheet.  A sheet is bounded by its file format (at most about
  a million rows), so the largest window partition is bounded whatever the
  number of workbooks.  Month labels are parsed on one row of each sheet.
* Rows become long (one per row and month) with one ``explode`` over the
  sheet's month columns; totals per account and month are one aggregation.
* Jobs that only describe sheets (header row, month columns, issues) aggregate
  the top rows of each sheet instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import text as T
from ledgerlens.session import materialize
from ledgerlens.sources.sheets import BS_SHEET, PL_SHEET, distinct_rows, statement_of

SHEET = ["source_file", "sheet"]
HEADER_SCAN_ROWS = 40
ROWS_A_TASK = 50_000  # sheet rows that a task cleans, on average


def sheet_meta(raw: DataFrame) -> DataFrame:
    """Per sheet: header row, descriptor position, header and label cells, cell A2.

    Everything it needs lies in the top rows of a sheet (the header is
    searched in rows 0-39, the label row follows it), so one aggregation
    collects at most ``HEADER_SCAN_ROWS + 1`` rows per sheet -- a bound set
    by the layout, not by the data -- and the rest is array work on that
    small list.  Copies of a row are identical, so any copy serves.
    """
    top = raw.groupBy(*SHEET).agg(F.array_sort(F.collect_list(
        F.when(F.col("row_idx") <= HEADER_SCAN_ROWS, F.struct("row_idx", "cells")))).alias("top"))
    hdr = F.expr(f"""get(filter(top, r -> r.row_idx < {HEADER_SCAN_ROWS}
                     AND exists(r.cells, c -> lower(trim(c)) LIKE '%financial row%')), 0).row_idx""")
    m = top.select(*SHEET, "top", hdr.alias("hdr"))
    m = m.select(*SHEET, "top", F.coalesce("hdr", F.lit(0)).cast("bigint").alias("header_row"),
                 F.col("hdr").isNotNull().alias("found"))
    cells_at = "get(filter(top, r -> r.row_idx = {}), 0).cells"
    m = m.select(*SHEET, "header_row", "found",
                 F.expr(cells_at.format("header_row")).alias("header_cells"),
                 F.expr(cells_at.format("header_row + 1")).alias("label_cells"),
                 F.expr(f"get({cells_at.format('1')}, 0)").alias("a2"))
    desc_pos = F.expr("greatest(array_position(transform(coalesce(header_cells, array()), "
                      "x -> lower(trim(x))), 'financial row') - 1, 0)").cast("int")
    return m.select(*SHEET, "header_row", "found", desc_pos.alias("desc_pos"),
                    "header_cells", "label_cells", "a2")


def sheet_header_row(raw: DataFrame) -> DataFrame:
    """Header row of every sheet: the first of the top 40 rows with a cell
    containing 'financial row' (trimmed, any case); row 0 when none."""
    return sheet_meta(raw)


def column_labels(header: DataFrame) -> DataFrame:
    """One row per sheet column (other than the descriptor) with its label and month.

    The label-row cell is the label when it is a bare month label; otherwise
    the header cell is.  Output keeps every position, including those whose
    label is no month (``period`` null).
    """
    width = F.greatest(F.coalesce(F.size("header_cells"), F.lit(0)),
                       F.coalesce(F.size("label_cells"), F.lit(0)))
    pos = header.select(*SHEET, "desc_pos", "header_cells", "label_cells",
                        F.explode(F.sequence(F.lit(0), width - 1)).alias("col_pos"))
    pos = pos.filter((F.col("col_pos") >= 0) & (F.col("col_pos") != F.col("desc_pos")))
    lbl = F.get(F.col("label_cells"), F.col("col_pos"))
    hdr = F.get(F.col("header_cells"), F.col("col_pos"))
    label = F.when(T.is_period_cell(lbl), lbl).otherwise(hdr)
    out = pos.select(*SHEET, F.col("col_pos").cast("int").alias("col_pos"), label.alias("label"))
    return T.with_period(out, "label")


def sheet_period_columns(header: DataFrame) -> DataFrame:
    """Month columns of every sheet; when a month repeats, the leftmost column."""
    labelled = column_labels(header).filter(F.col("period").isNotNull())
    first = labelled.groupBy(*SHEET, "period").agg(F.min("col_pos").alias("col_pos"))
    return labelled.join(first, SHEET + ["period", "col_pos"]).select(
        *SHEET, "col_pos", "label", "period")


def subsidiary_names(raw: DataFrame) -> DataFrame:
    """Subsidiary of every workbook: text after the last ':' of cell A2 of its
    BS sheet, else of its PL sheet; otherwise the file name up to its first
    '.', then up to its first '_'."""
    a2 = F.when(F.col("row_idx") == 1, F.get("cells", F.lit(0)))
    after = T.strip_ws(F.substring_index(a2, ":", -1))
    cand = F.when(F.col("sheet").isin(BS_SHEET, PL_SHEET) & a2.contains(":") & (after != ""), after)
    order = F.when(F.col("sheet") == BS_SHEET, 0).otherwise(1)
    # Nearly all rows of a workbook name nothing, so they become one before the names are compared.
    named = raw.select("source_file", cand.alias("cand"), F.when(cand.isNotNull(), order).alias("order")).distinct()
    per_file = named.groupBy("source_file").agg(F.min_by("cand", "order").alias("cell_name"))
    base = F.element_at(F.split(F.col("source_file"), r"[/\\]"), -1)
    stem = F.substring_index(F.substring_index(base, ".", 1), "_", 1)
    return per_file.select(
        "source_file", F.coalesce("cell_name", stem).alias("subsidiary"),
        F.when(F.col("cell_name").isNotNull(), "cell").otherwise("file").alias("name_source"))


def ingest_issues(header: DataFrame) -> DataFrame:
    """Problems that keep a workbook or sheet from being used, one row each."""
    present = header.groupBy("source_file").agg(F.collect_set("sheet").alias("sheets"))
    missing = present.select("source_file", F.explode(F.array_except(
        F.array(F.lit(BS_SHEET), F.lit(PL_SHEET)), F.col("sheets"))).alias("sheet")).select(
        *SHEET, F.lit("missing_sheet").alias("issue"))
    no_header = header.filter(~F.col("found")).select(*SHEET, F.lit("no_header").alias("issue"))
    labelled = column_labels(header).filter(F.col("period").isNotNull())
    per_sheet = header.select(*SHEET).join(
        labelled.groupBy(*SHEET).agg(F.count(F.lit(1)).alias("n"),
                                     F.countDistinct("period").alias("d")), SHEET, "left")
    no_periods = per_sheet.filter(F.col("n").isNull()).select(*SHEET, F.lit("no_periods").alias("issue"))
    dup = per_sheet.filter(F.col("n") > F.col("d")).select(*SHEET, F.lit("duplicate_period").alias("issue"))
    return missing.unionByName(no_header).unionByName(no_periods).unionByName(dup)


def _month_columns(desc_pos: Column, header_cells: Column, label_cells: Column) -> Column:
    """(period, col_pos) of every column whose label is a month, the leftmost of equal months first."""
    def labelled(pos: Column) -> Column:
        lbl = F.get(label_cells, pos)
        return F.struct(F.when(T.is_period_cell(lbl), lbl).otherwise(F.get(header_cells, pos)).alias("label"), pos.alias("col_pos"))

    def dated(column: Column) -> Column:
        return F.struct(T.period_of(column["label"]).alias("period"), column["col_pos"].alias("col_pos"))

    width = F.greatest(F.coalesce(F.size(header_cells), F.lit(0)), F.coalesce(F.size(label_cells), F.lit(0)))
    places = F.when(width > 0, F.sequence(F.lit(0), width - 1)).otherwise(F.array().cast("array<int>"))
    # The label is chosen in a step of its own, as reading its month refers to it many times.
    labels = F.transform(F.filter(places, lambda pos: pos != desc_pos), labelled)
    return F.array_sort(F.filter(F.transform(labels, dated), lambda column: column["period"].isNotNull()))


def with_layout(rows: DataFrame) -> DataFrame:
    """Rows below the label row of each sheet, with its ``desc_pos`` and month columns ``pcols``."""
    sheet = Window.partitionBy(*SHEET).orderBy("row_idx")
    whole = sheet.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Joined by a character that the title lacks, the cells are searched at once.
    titled = F.when(F.col("row_idx") < HEADER_SCAN_ROWS, F.lower(F.array_join("cells", "\n")).contains("financial row"))
    placed = rows.select(*SHEET, "row_idx", "cells", (F.row_number().over(sheet) == 1).alias("top"), F.coalesce(
        F.min(F.when(titled, F.col("row_idx"))).over(whole), F.lit(0)).alias("header_row"))
    below = F.col("row_idx") - F.col("header_row")
    cells_at = lambda k: F.first(F.when(below == k, F.col("cells")), ignorenulls=True).over(whole)
    # The top row of a sheet works out its layout; the others take it over.
    placed = placed.select("*", F.when(F.col("top"), cells_at(0)).alias("header_cells"),
                           F.when(F.col("top"), cells_at(1)).alias("label_cells"))
    named = F.transform(F.coalesce("header_cells", F.array().cast("array<string>")), lambda c: F.lower(F.trim(c)))
    placed = placed.withColumn("desc_pos", F.when(F.col("top"), F.greatest(
        F.array_position(named, "financial row").cast("int") - 1, F.lit(0))))
    placed = placed.withColumn("months", F.when(F.col("top"), _month_columns(
        F.col("desc_pos"), F.col("header_cells"), F.col("label_cells"))))
    leftmost = F.filter("months", lambda column, i: (i == 0) | (
        F.get(F.col("months"), F.greatest(i - 1, F.lit(0)))["period"] != column["period"]))
    layout = F.first(F.when(F.col("top"), F.struct("desc_pos", leftmost.alias("pcols"))), ignorenulls=True).over(whole)
    return placed.select(*SHEET, "row_idx", "cells", below.alias("below"), layout.alias("layout")).filter(
        "below > 1").select(*SHEET, "row_idx", "cells", "layout.*")


def clean_rows(rows: DataFrame) -> DataFrame:
    """Long clean rows: one per kept body row and month column of its sheet."""
    body = with_layout(rows)
    desc = F.coalesce(F.get(F.col("cells"), F.col("desc_pos")), F.lit("nan"))
    d = body.select(*SHEET, "row_idx", "cells", "pcols", "desc_pos", desc.alias("descriptor"))
    code = T.descriptor_code(F.col("descriptor"))
    d = d.select("*", code.alias("own_code"),
                 T.descriptor_name(F.col("descriptor")).alias("own_name"),
                 T.descriptor_is_total(F.col("descriptor")).alias("is_total"),
                 T.descriptor_is_section(F.col("descriptor")).alias("is_section"))
    w = Window.partitionBy(*SHEET).orderBy("row_idx").rowsBetween(Window.unboundedPreceding, 0)
    filled = F.last(F.when(F.col("own_code").isNotNull(),
                           F.struct(F.col("own_code").alias("c"), F.col("own_name").alias("n"))),
                    ignorenulls=True).over(w)
    d = d.select("*", filled.alias("fill"))
    kept = d.filter(~F.col("is_section") & (T.strip_ws(F.col("descriptor")) != "")
                    & F.col("fill").isNotNull())
    raw_desc = F.get(F.col("cells"), F.col("desc_pos"))
    # Only its own cell goes with each month, not the whole row.
    amount_text = lambda pc: F.struct(pc["period"].alias("period"), F.get(F.col("cells"), pc["col_pos"]).alias("text"))
    long = kept.select(
        *SHEET, "row_idx", F.col("fill.c").alias("account_code"), F.col("fill.n").alias("account_name"),
        F.col("own_code").isNotNull().alias("had_own_code"), "is_total",
        F.when(F.col("own_code").isNull() & raw_desc.isNotNull(), T.strip_ws(raw_desc)).alias("customer"),
        F.explode(F.transform("pcols", amount_text)).alias("pc"))
    return long.select(
        *SHEET, "row_idx", F.col("pc.period").alias("period"), "account_code", "account_name",
        "had_own_code", "is_total", "customer",
        T.parse_amount(F.col("pc.text")).alias("amount"))


def sheet_totals(clean: DataFrame) -> DataFrame:
    """Value per workbook, sheet, account and month.

    The sum of the account's coded total rows when it has any in the sheet
    (every kept row has every month, so "any in the sheet" and "any in the
    month" agree), otherwise the sum of all its rows.  The name is the one of
    the account's first own-code row.
    """
    # Every row is summed by its name first: with numbers only, Spark adds up in a hash table
    # and does not sort the long rows of all sheets of a task.
    named = clean.groupBy(*SHEET, "account_code", "account_name", "period").agg(
        F.sum(F.when(F.col("is_total"), F.col("amount"))).alias("tot"),
        F.sum("amount").alias("all"),
        F.min(F.when(F.col("had_own_code"), F.col("row_idx"))).alias("own_row"))
    agg = named.groupBy(*SHEET, "account_code", "period").agg(
        F.sum("tot").alias("tot"), F.sum("all").alias("all"),
        F.min(F.when(F.col("own_row").isNotNull(), F.struct("own_row", "account_name"))).alias("first"))
    return agg.select(*SHEET, "account_code", F.coalesce(F.col("first.account_name"), F.lit("")).alias("account_name"),
                      "period", F.coalesce("tot", "all").alias("amount"))


def account_totals(clean: DataFrame, names: DataFrame) -> DataFrame:
    """Value per workbook with its subsidiary, statement, account and month (see ``sheet_totals``)."""
    return sheet_totals(clean).join(names, "source_file", "left").select(
        "source_file", "subsidiary", statement_of(F.col("sheet")).alias("statement"),
        "account_code", "account_name", "period", "amount")


def customer_revenue(clean: DataFrame, names: DataFrame) -> DataFrame:
    """Revenue per workbook, customer and month from detail rows under 511 accounts."""
    det = clean.filter((F.col("sheet") == PL_SHEET) & F.col("customer").isNotNull()
                       & ~F.col("is_total") & F.col("account_code").startswith("511"))
    agg = det.groupBy("source_file", "customer", "period").agg(
        F.sum("amount").alias("revenue"), F.countDistinct("account_code").cast("bigint").alias("accounts"))
    return agg.join(names, "source_file", "left").select(
        "source_file", "subsidiary", "customer", "period", "revenue", "accounts")


class StatementSheets:
    """The derived frames of one set of submitted statement workbooks."""

    def __init__(self, raw: DataFrame, materialized: bool = False, copies: bool = True):
        """``materialized``: write the clean rows, month columns and names once
        (for jobs that read them in many branches).  ``copies``: whether ``raw``
        may hold a row more than once."""
        self.raw = raw
        self.rows = distinct_rows(raw) if copies else raw
        self._materialized = materialized
        self._header = None
        self._periods = None
        self._clean = None
        self._names = None

    def _keep(self, df: DataFrame) -> DataFrame:
        return materialize(df) if self._materialized else df

    def header(self) -> DataFrame:
        if self._header is None:
            # Built on the de-duplicated rows, so the metadata and the body
            # share one scan and one shuffle of the sheet rows.
            self._header = self._keep(sheet_meta(self.rows))
        return self._header

    def periods(self) -> DataFrame:
        if self._periods is None:
            self._periods = self._keep(sheet_period_columns(self.header()))
        return self._periods

    def clean(self) -> DataFrame:
        if self._clean is None:
            # More rows make more tasks, not larger ones: a cleaned row takes far more memory than its
            # compressed cells, by which Spark would size the tasks.
            tasks = self.raw.count() // ROWS_A_TASK + self.raw.sparkSession.sparkContext.defaultParallelism
            self._clean = self._keep(clean_rows(self.rows.repartition(tasks, *SHEET)))
        return self._clean

    def names(self) -> DataFrame:
        if self._names is None:
            self._names = self._keep(subsidiary_names(self.raw))
        return self._names

    def sheet_totals(self) -> DataFrame:
        return sheet_totals(self.clean())

    def totals(self) -> DataFrame:
        return account_totals(self.clean(), self.names())

    def customer_revenue(self) -> DataFrame:
        return customer_revenue(self.clean(), self.names())

    def issues(self) -> DataFrame:
        return ingest_issues(self.header())

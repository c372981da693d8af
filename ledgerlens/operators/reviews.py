"""Reviews of findings: other thresholds, other years, other workbooks.

They answer what a reviewer asks after a run.  How many findings would another
materiality give?  Did the account move like this a year ago?  What changed
between two years' workbooks, and what did a resubmission settle?
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULTS, Thresholds, threshold
from ledgerlens.functions.accounts import movement_cause
from ledgerlens.operators import correlation, customers
from ledgerlens.operators.accounting import RULE_214, RULE_217, RULE_MISMATCH
from ledgerlens.operators.movement import movement_trigger

CANDIDATES = (100_000_000, 500_000_000, 1_000_000_000, 2_000_000_000, 5_000_000_000, 10_000_000_000)
MATERIAL_RULES = ("bs_movement", "pl_movement", "customer_revenue_variance", "correlation_break")
VALUES_A_TASK = 200_000  # account values that a task compares with their neighbours, on average


def materiality_counts(mom: DataFrame, lines: DataFrame, rules: DataFrame, codes: DataFrame,
                       candidates: Sequence[int] = CANDIDATES, th: Thresholds = DEFAULTS) -> DataFrame:
    """Findings per subsidiary and rule if materiality were each of ``candidates``.

    Changes are worked out once and judged by every candidate, so more
    candidates add rows to a filter, not passes over the ledger.
    """
    tried = F.explode(F.array(*(F.lit(c).cast("bigint") for c in candidates)))

    def judged(changes: DataFrame, flag, source: Column) -> DataFrame:
        changes = changes.withColumn("t_materiality_vnd", tried)
        return changes.filter(flag(changes)).select(
            "subsidiary", source.alias("rule_source"), F.col("t_materiality_vnd").alias("materiality"), "period")

    sums = correlation.correlation_sums(mom.select("subsidiary", "period", "account_code", "delta_dec"), codes,
                                        ["subsidiary", "period"]).join(rules.select("rule_id", "relation"), "rule_id")
    found = (judged(mom, lambda c: movement_trigger(c, th).isNotNull(),
                    F.when(F.col("statement") == "BS", MATERIAL_RULES[0]).otherwise(MATERIAL_RULES[1]))
             .unionByName(judged(customers.customer_series_changes(lines), lambda c: customers.is_swing(c, th),
                                 F.lit(MATERIAL_RULES[2])))
             .unionByName(judged(sums, lambda c: correlation.is_break(
                 F.col("l"), F.col("r"), F.col("relation"), threshold(c, "materiality_vnd", th)), F.lit(MATERIAL_RULES[3]))))
    counts = found.groupBy("subsidiary", "rule_source", "materiality").agg(
        F.count("*").alias("anomalies"), F.countDistinct("period").alias("periods"))
    every = (lines.select("subsidiary").distinct()
             .select("subsidiary", F.explode(F.array(*map(F.lit, MATERIAL_RULES))).alias("rule_source"))
             .select("*", tried.alias("materiality")))
    return every.join(counts, ["subsidiary", "rule_source", "materiality"], "left").select(
        "subsidiary", "rule_source", "materiality", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("anomalies", "periods")))


def seasonal_review(mom: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    """Every movement finding beside the same account's change in the same month a year before."""
    season = Window.partitionBy("subsidiary", "statement", "account_code", F.month("period"))
    before = season.orderBy("period")
    judged = mom.withColumn("trigger", movement_trigger(mom, th))
    last = F.lag(F.struct("period", "delta", "pct", "trigger")).over(before)
    judged = judged.select("*", last.alias("last"), F.count("trigger").over(season).alias("years_flagged"))
    year_ago = F.when(F.col("last.period") == F.add_months("period", -12), F.col("last"))
    return judged.filter("trigger is not null").withColumn("last", year_ago).select(
        "subsidiary", "statement", "account_code", "period", "trigger", F.col("delta").alias("change"), "pct",
        F.col("last.delta").alias("last_year_change"), F.col("last.pct").alias("last_year_pct"),
        F.col("last.trigger").isNotNull().alias("flagged_last_year"), "years_flagged")


def year_boundary_movements(totals: DataFrame, superseded: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    """Movements between adjacent months that no single workbook holds together.

    ``totals`` are account values per workbook, of which those in
    ``superseded`` (source_file) are left out.  A subsidiary's workbooks of one
    month are added up, and an account without a value there counts 0.
    ``totals`` are read several times, so they should be written before.
    """
    statement = ["subsidiary", "statement"]
    old = superseded.select("source_file", F.lit(True).alias("old")).distinct()
    held = totals.select(*statement, "source_file", "period").distinct().join(old, "source_file", "left").filter("old is null")
    earlier = F.lag("period").over(Window.partitionBy(*statement, "source_file").orderBy("period"))
    months = held.withColumn("joined", F.coalesce(earlier == F.add_months("period", -1), F.lit(False))).groupBy(
        *statement, "period").agg(F.max("joined").alias("joined"), F.count("*").alias("workbooks"))
    order = Window.partitionBy(*statement).orderBy("period")
    borders = months.select("*", F.lag("period").over(order).alias("prior"), F.lag("workbooks").over(order).alias(
        "prior_workbooks")).filter(~F.col("joined") & (F.col("prior") == F.add_months("period", -1)))
    # A workbook's month counts for itself, and as the prior one for the month after.
    sides = held.select(*statement, "source_file", F.col("period").alias("month"), F.explode(F.array(
        F.struct(F.col("period"), F.lit(False).alias("is_prior")),
        F.struct(F.add_months("period", 1).alias("period"), F.lit(True).alias("is_prior")))).alias("side"))
    sides = sides.select(*statement, "source_file", "month", "side.*").join(
        borders.select(*statement, "period", "prior_workbooks", "workbooks"), [*statement, "period"])
    # More values make more tasks, not larger ones: like values take next to no room when compressed, by
    # which Spark would size the tasks, and could be taken for a table that fits into every task.
    tasks = totals.count() // VALUES_A_TASK + totals.sparkSession.sparkContext.defaultParallelism
    place = [*statement, "source_file", "month"]
    values = totals.select(*statement, "source_file", F.col("period").alias("month"), "account_code", "amount")
    found = values.repartition(tasks, *place).hint("merge").join(sides.repartition(tasks, *place), place)
    changes = (found.repartition(tasks, *statement, "account_code", "period")
               .groupBy(*statement, "account_code", "period", "prior_workbooks", "workbooks")
               .agg(F.sum(F.when(F.col("is_prior"), F.col("amount")).otherwise(0.0)).alias("prior_value"),
                    F.sum(F.when(F.col("is_prior"), 0.0).otherwise(F.col("amount"))).alias("value"))
               .withColumn("delta", F.col("value") - F.col("prior_value"))
               .withColumn("pct", F.try_divide("delta", F.nullif("prior_value", F.lit(0.0)))))
    return changes.withColumn("trigger", movement_trigger(changes, th)).filter("trigger is not null").select(
        *statement, "account_code", "period", "prior_value", "value", F.round(F.col("pct") * 100, 2).alias("pct_change"),
        F.col("delta").cast("bigint").alias("abs_change"), "trigger",
        movement_cause(F.col("statement"), F.col("account_code")).alias("cause"), "prior_workbooks", "workbooks")


def resubmission_followup(found: DataFrame, pairs: DataFrame, totals: DataFrame) -> DataFrame:
    """Findings that a resubmitted workbook settled, left open or brought up.

    ``found`` are findings per workbook, ``pairs`` its submissions (new_file,
    old_file), ``totals`` the account values of all workbooks.  A finding is
    compared only if both submissions have values for all statements that its
    rule reads, or neither has, in its month.
    """
    def of_pairs(df: DataFrame) -> DataFrame:
        sides = pairs.select("new_file", "old_file", F.explode(F.array(
            F.struct(F.col("new_file").alias("source_file"), F.lit(True).alias("is_new")),
            F.struct(F.col("old_file").alias("source_file"), F.lit(False).alias("is_new")))).alias("side"))
        return df.join(sides.select("new_file", "old_file", "side.*"), "source_file")

    pair = ["new_file", "old_file"]
    one_sided = (of_pairs(totals.select("source_file", "statement", "period").distinct())
                 .groupBy(*pair, "period", "statement").agg(F.count("*").alias("files")).filter("files = 1")
                 .groupBy(*pair, "period").agg(F.collect_set("statement").alias("one_sided")))
    both_statements = (F.col("rule_source") == "correlation_break") | F.col("trigger").isin(RULE_217, RULE_214, RULE_MISMATCH)
    reads = (F.when(both_statements, F.array(F.lit("BS"), F.lit("PL")))
              .otherwise(F.array(F.coalesce("statement", F.lit("PL")))))
    same = [*pair, "rule_source", "statement", "rule_id", "trigger", "period", "account_code", "named"]
    side = lambda c, new: F.max(F.when(F.col("is_new") == new, F.col(c)))
    merged = of_pairs(found.withColumn("named", F.when(F.col("account_code").isNull(), F.col("account")))).groupBy(*same).agg(
        *(F.coalesce(side(c, True), side(c, False)).alias(c) for c in ("account", "subsidiary")),
        side("abs_change", False).cast("bigint").alias("old_abs_change"),
        side("abs_change", True).cast("bigint").alias("new_abs_change"),
        F.max("is_new").alias("in_new"), F.max(~F.col("is_new")).alias("in_old"))
    missing = F.coalesce(F.arrays_overlap("one_sided", reads), F.lit(False))
    outcome = F.when(F.col("in_new") & F.col("in_old"), "open").when(F.col("in_new"), "new").otherwise("settled")
    return merged.join(one_sided, [*pair, "period"], "left").filter(~missing).select(
        *pair, "subsidiary", "rule_source", "statement", "rule_id", "account_code", "account", "period", "trigger",
        "old_abs_change", "new_abs_change", outcome.alias("outcome"))

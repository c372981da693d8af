"""Long ledger, dense account-by-period grid, month-over-month changes.

Every rule compares a month with the *previous period present in the same
subsidiary and statement*.  The source data is sparse (an account without
lines in a month has no row), so a plain ``lag`` would skip months.  The grid
therefore carries every (account, period) pair of the subsidiary's period set,
with 0 where the account had nothing.

Scale notes
-----------
* ``account_month`` is one aggregation with map-side partial sums.
* A period set is bounded by the calendar (months of history), never by the
  number of rows, so it is collected into one array per group.
* ``densify`` joins the items of a group (accounts, customers) to the group's
  period array.  The join key (subsidiary, statement) is heavily skewed (one
  subsidiary may hold a third of all rows), so items are salted by a hash of
  their own key and the period arrays are replicated once per salt value.
* Windows are always partitioned by the full series key (subsidiary,
  statement, account) and hold at most one row per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 16

KEY = ["subsidiary", "statement", "account_code"]


def account_month(current: DataFrame) -> DataFrame:
    """Monthly value of each account per subsidiary and statement.

    ``amount`` is the exact decimal sum (a null amount counts 0), ``lines``
    the number of current lines, ``account_name`` one of their non-null names.
    """
    has_name = "account_name" in current.columns
    aggs = [F.sum(F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)"))).alias("amount"),
            F.count(F.lit(1)).alias("lines")]
    if has_name:
        aggs.append(F.max("account_name").alias("account_name"))
    out = current.groupBy("subsidiary", "statement", "account_code", "period").agg(*aggs)
    return out.withColumn("amount", F.col("amount").cast("decimal(28,2)"))


def period_sets(df: DataFrame, group_keys) -> DataFrame:
    """Sorted array of the distinct periods of each group."""
    return (df.groupBy(*group_keys)
              .agg(F.array_sort(F.collect_set("period")).alias("periods")))


def densify(values: DataFrame, group_keys, item_keys, value_cols,
            periods: DataFrame | None = None, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Dense (group, item, period) rows with 0 for missing values.

    ``values`` holds one row per group, item and period.  ``periods`` gives the
    period array of each group (``period_sets``); by default it is taken from
    ``values``.  Output: group keys, item keys, ``period``, the value columns
    (0 where missing) and ``filled`` (true where the item had no row).
    """
    group_keys, item_keys, value_cols = list(group_keys), list(item_keys), list(value_cols)
    if periods is None:
        periods = period_sets(values, group_keys)
    per_item = (values.groupBy(*group_keys, *item_keys)
                      .agg(F.map_from_entries(F.collect_list(
                          F.struct("period", F.struct(*value_cols)))).alias("vals"))
                      .withColumn("salt", F.pmod(F.xxhash64(*item_keys), F.lit(salt_buckets))))
    salted_periods = periods.withColumn(
        "salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))))
    joined = per_item.join(salted_periods, group_keys + ["salt"])
    exploded = joined.select(*group_keys, *item_keys, "vals",
                             F.explode("periods").alias("period"))
    hit = F.element_at(F.col("vals"), F.col("period"))
    cols = [F.coalesce(hit[c], F.lit(0).cast(values.schema[c].dataType)).alias(c)
            for c in value_cols]
    return exploded.select(*group_keys, *item_keys, "period", *cols,
                           hit.isNull().alias("filled"))


def dense_account_grid(current: DataFrame) -> DataFrame:
    """Every account of a subsidiary and statement over all that pair's periods."""
    am = account_month(current.select("subsidiary", "statement", "account_code", "period", "amount"))
    return densify(am, ["subsidiary", "statement"], ["account_code"], ["amount"])


def mom_with_trend(grid: DataFrame, min_trend_periods: int = 3, trend_window: int = 5) -> DataFrame:
    """Month-over-month change with a trailing mean of preceding periods.

    ``prior``/``current`` are consecutive values in the dense series;
    ``pct`` is null when the prior is 0; ``trend_avg`` is the mean of up to
    ``trend_window`` values before the current one, given only when at least
    ``min_trend_periods`` periods precede it.  The first period of a series
    has no row.
    """
    w = Window.partitionBy(*KEY).orderBy("period")
    trail = w.rowsBetween(-trend_window, -1)
    cur = F.col("amount")
    prior = F.lag(cur).over(w)
    idx = F.row_number().over(w) - 1
    trend = F.when(idx >= min_trend_periods, F.avg(cur.cast("double")).over(trail))
    out = (grid.select(*KEY, "period", cur.alias("cur_dec"), prior.alias("prior_dec"),
                       idx.alias("idx"), trend.alias("trend_avg"))
               .filter(F.col("idx") >= 1))
    delta_dec = F.col("cur_dec") - F.col("prior_dec")
    return out.select(
        *KEY, "period",
        F.col("prior_dec").cast("double").alias("prior"),
        F.col("cur_dec").cast("double").alias("current"),
        delta_dec.cast("double").alias("delta"),
        F.try_divide(delta_dec.cast("double"), F.nullif(F.col("prior_dec").cast("double"), F.lit(0.0))).alias("pct"),
        F.col("trend_avg"),
        (F.col("cur_dec").cast("double") - F.col("trend_avg")).alias("trend_dev"),
        delta_dec.alias("delta_dec"),
    )


def period_coverage(current: DataFrame, late_days: int = 31) -> DataFrame:
    """Months covered per subsidiary and statement, gaps, accounts, late lines.

    ``current`` needs ``loaded_at``.  A line is late when it was loaded more
    than ``late_days`` days after the last day of its period.
    """
    late = F.col("loaded_at") > (F.to_timestamp(F.last_day("period"))
                                 + F.make_interval(days=F.lit(late_days)))
    agg = (current.groupBy("subsidiary", "statement")
                  .agg(F.min("period").alias("first_period"),
                       F.max("period").alias("last_period"),
                       F.array_sort(F.collect_set("period")).alias("present"),
                       F.countDistinct("account_code").alias("accounts"),
                       F.count(F.when(late, 1)).alias("late_lines")))
    span = F.sequence(F.col("first_period"), F.col("last_period"), F.expr("interval 1 month"))
    return agg.select(
        "subsidiary", "statement", "first_period", "last_period",
        F.size("present").cast("bigint").alias("periods"),
        F.array_except(span, F.col("present")).alias("missing"),
        F.col("accounts").cast("bigint").alias("accounts"),
        F.col("late_lines").cast("bigint").alias("late_lines"))

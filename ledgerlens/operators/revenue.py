"""Revenue impact analysis over the ledger.

Which revenue accounts (511) drive the change of a subsidiary's revenue, and
which customers stand behind the biggest change of each account.  Series are
always taken over the subsidiary's profit-and-loss months, zero-filled, so a
"change" is between consecutive months of that set.

All rankings are windows partitioned by (subsidiary, account) with a
``row_number() <= k`` filter; Spark plans those with a partial group limit
before the shuffle, so a hot account with very many customers never sends
all of them to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.accounts import code_key
from ledgerlens.functions.formats import month_label, signed1
from ledgerlens.operators.customers import pl_periods
from ledgerlens.operators.grid import densify



def _zero():
    return F.lit(0).cast("decimal(18,2)")


def _amt():
    return F.coalesce(F.col("amount"), _zero())


def _is(prefix: str):
    return code_key(F.col("account_code")).startswith(prefix)


def revenue_cost_month(current: DataFrame) -> DataFrame:
    """Revenue, cost of sales and number of cost accounts per subsidiary and PL month."""
    pl = current.filter(F.col("statement") == "PL")
    agg = pl.groupBy("subsidiary", "period").agg(
        F.sum(F.when(_is("511"), _amt()).otherwise(_zero())).cast("decimal(28,2)").alias("revenue"),
        F.sum(F.when(_is("632"), _amt()).otherwise(_zero())).cast("decimal(28,2)").alias("total_cost"),
        F.countDistinct(F.when(_is("632"), F.col("account_code"))).cast("bigint").alias("cost_accounts"))
    return agg


def _pairs(df: DataFrame, keys, value: str) -> DataFrame:
    """Consecutive-month pairs of a zero-filled series with change and percent.

    ``pct_change`` is change / previous x 100, and 0 (not null) when the
    previous value is 0, as the revenue report shows it.
    """
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy("period")
    out = df.select(*keys, F.lag("period").over(w).alias("from_period"),
                    F.col("period").alias("to_period"),
                    F.lag(value).over(w).alias("prev"), F.col(value).alias("curr"))
    change = F.col("curr") - F.col("prev")
    return out.filter(F.col("from_period").isNotNull()).select(
        *keys, "from_period", "to_period",
        F.col("prev").cast("double").alias("prev_value"),
        F.col("curr").cast("double").alias("curr_value"),
        change.cast("double").alias("change"),
        F.coalesce(F.try_divide(change.cast("double"), F.nullif(F.col("prev").cast("double"), F.lit(0.0))) * 100,
                   F.lit(0.0)).alias("pct_change"))


def total_revenue_trend(current: DataFrame) -> DataFrame:
    """Total revenue per subsidiary and month with the change from the previous month."""
    return _pairs(revenue_cost_month(current), ["subsidiary"], "revenue")


def revenue_account_month(current: DataFrame) -> DataFrame:
    rev = current.filter((F.col("statement") == "PL") & _is("511"))
    return (rev.groupBy("subsidiary", "account_code", "period")
               .agg(F.sum(_amt()).cast("decimal(28,2)").alias("amount")))


def revenue_account_changes(current: DataFrame) -> DataFrame:
    """Month-over-month change of every revenue account, zero-filled over PL months."""
    dense = densify(revenue_account_month(current), ["subsidiary"], ["account_code"], ["amount"],
                    periods=pl_periods(current))
    return _pairs(dense, ["subsidiary", "account_code"], "amount")


def biggest_account_change(changes: DataFrame) -> DataFrame:
    """Per revenue account the change with the largest absolute size (earliest on ties)."""
    w = Window.partitionBy("subsidiary", "account_code").orderBy(
        F.abs(F.col("change")).desc(), F.col("to_period").asc())
    return (changes.withColumn("rn", F.row_number().over(w))
                   .filter(F.col("rn") == 1).drop("rn"))


def top_customer_impacts(current: DataFrame, biggest: DataFrame, min_account_change: float = 1_000_000,
                         min_customer_change: float = 100_000, top_n: int = 5) -> DataFrame:
    """Customers behind each large biggest change, top ``top_n`` by |change|."""
    big = biggest.filter(F.abs(F.col("change")) > min_account_change) \
                 .select("subsidiary", "account_code", "from_period", "to_period")
    lines = current.filter((F.col("statement") == "PL") & _is("511") & F.col("customer").isNotNull())
    per_cust = lines.join(big, ["subsidiary", "account_code"]).groupBy(
        "subsidiary", "account_code", "customer").agg(
        F.sum(F.when(F.col("period") == F.col("from_period"), _amt()).otherwise(_zero())).alias("prev"),
        F.sum(F.when(F.col("period") == F.col("to_period"), _amt()).otherwise(_zero())).alias("curr"))
    change = (F.col("curr") - F.col("prev")).cast("double")
    scored = per_cust.select(
        "subsidiary", "account_code", "customer",
        F.col("prev").cast("double").alias("prev_val"), F.col("curr").cast("double").alias("curr_val"),
        change.alias("change"),
        F.coalesce(F.try_divide(change, F.nullif(F.col("prev").cast("double"), F.lit(0.0))) * 100,
                   F.lit(0.0)).alias("pct_change")).filter(F.abs(F.col("change")) > min_customer_change)
    w = Window.partitionBy("subsidiary", "account_code").orderBy(
        F.abs(F.col("change")).desc(), F.col("customer").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top_n)
    return ranked.select("subsidiary", "account_code", F.col("rank").cast("int").alias("rank"),
                         "customer", "prev_val", "curr_val", "change", "pct_change")


def revenue_risk_periods(trend: DataFrame, medium: float = 5.0, high: float = 20.0) -> DataFrame:
    """Month pairs whose total revenue moved by more than ``medium`` percent."""
    pct = F.col("pct_change")
    return trend.filter(F.abs(pct) > medium).select(
        "subsidiary", "to_period",
        F.concat(month_label(F.col("from_period")), F.lit(" → "), month_label(F.col("to_period"))).alias("period_label"),
        "change", "pct_change",
        F.when(F.abs(pct) > high, "HIGH").otherwise("MEDIUM").alias("risk_level"),
        F.concat(F.lit("Revenue changed by "), signed1(pct), F.lit("%")).alias("description"))


def revenue_kpis(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Headline figures per subsidiary with profit-and-loss lines."""
    pl = current.filter(F.col("statement") == "PL")
    latest = (revenue_cost_month(current)
              .groupBy("subsidiary")
              .agg(F.max_by(F.struct("period", "revenue"), "period").alias("l")))
    accounts = (current.filter(_is("511")).select("subsidiary", "account_code").distinct())
    widest = changes.groupBy("subsidiary", "account_code").agg(F.max(F.abs("change")).alias("m"))
    acc = (accounts.join(widest, ["subsidiary", "account_code"], "left")
                   .select("subsidiary", "account_code", F.coalesce("m", F.lit(0.0)).alias("m")))
    per_sub = acc.groupBy("subsidiary").agg(
        F.count("account_code").cast("bigint").alias("total_accounts"),
        F.min_by("account_code", F.struct(-F.col("m"), F.col("account_code"))).alias("highest_variance_account"))
    subs = pl.select("subsidiary").distinct()
    return (subs.join(latest, "subsidiary", "left").join(per_sub, "subsidiary", "left")
                .select("subsidiary",
                        F.coalesce("total_accounts", F.lit(0).cast("bigint")).alias("total_accounts"),
                        "highest_variance_account",
                        F.col("l.period").alias("latest_period"),
                        F.coalesce(F.col("l.revenue").cast("double"), F.lit(0.0)).alias("total_revenue_latest")))


def cost_account_trend(current: DataFrame) -> DataFrame:
    return revenue_cost_month(current).select("subsidiary", "period", "revenue", "total_cost",
                                              "cost_accounts")


def margin_trend_risk(rc: DataFrame, note_points: float = 1.0, risk_points: float = -2.0) -> DataFrame:
    """Months whose gross-margin percent moved by more than ``note_points``."""
    w = Window.partitionBy("subsidiary").orderBy("period")
    pos = F.col("revenue") > 0
    gm = F.when(pos, (F.col("revenue") - F.col("total_cost")).cast("double")
                / F.col("revenue").cast("double") * 100)
    s = rc.select("subsidiary", "period", pos.alias("pos"), gm.alias("gm_pct"))
    s = s.select("*", F.lag("gm_pct").over(w).alias("lag_gm"),
                 F.lag("period").over(w).alias("prev_period"))
    prev_gm = F.coalesce(F.col("lag_gm"), F.lit(0.0))
    change = F.col("gm_pct") - prev_gm
    return s.filter(F.col("pos") & F.col("prev_period").isNotNull()
                    & (F.abs(change) > note_points)).select(
        "subsidiary", "period", "gm_pct", prev_gm.alias("prev_gm_pct"),
        change.alias("gm_change"),
        F.when(change < risk_points, "RISK").otherwise("NOTE").alias("level"))


def utility_pairing(current: DataFrame, word: str = "utilit") -> DataFrame:
    """Utility revenue account paired with the utility cost account, margin per month.

    ``current`` needs ``account_name``.
    """
    named = current.filter(F.lower(F.col("account_name")).contains(word))
    rev_acc = named.filter(_is("511")).groupBy("subsidiary").agg(F.min("account_code").alias("revenue_account"))
    cost_acc = named.filter(_is("632")).groupBy("subsidiary").agg(F.min("account_code").alias("cost_account"))
    pair = rev_acc.join(cost_acc, "subsidiary")
    pl = current.filter(F.col("statement") == "PL")
    periods = pl.select("subsidiary", "period").distinct()
    j = pl.join(pair, "subsidiary")
    sums = j.groupBy("subsidiary", "period").agg(
        F.sum(F.when(F.col("account_code") == F.col("revenue_account"), _amt()).otherwise(_zero())).alias("rev"),
        F.sum(F.when(F.col("account_code") == F.col("cost_account"), _amt()).otherwise(_zero())).alias("cost"))
    out = periods.join(pair, "subsidiary").join(sums, ["subsidiary", "period"], "left")
    rev = F.coalesce(F.col("rev"), _zero()).cast("double")
    cost = F.coalesce(F.col("cost"), _zero()).cast("double")
    return out.filter(rev > 0).select(
        "subsidiary", "revenue_account", "cost_account", "period",
        rev.alias("rev"), cost.alias("cost"), ((rev - cost) / rev * 100).alias("gm_pct"))

"""Threshold overrides typed in a form, resolved per subsidiary.

Each setting row is (key, subsidiary or null for all, value text, time).
Keys are compared after trimming and lower-casing; unknown keys and list
values are ignored.  A value is read after removing spaces and commas;
'5%' means 0.05, and a bare number above 1 and at most 100 is taken as a
percent too, except for amounts and counts.  Unreadable or empty values are
ignored.  Per key the latest value wins, and a subsidiary's own value wins
over a global one, which wins over the default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.config import DEFAULTS, NON_PERCENT_KEYS, Thresholds
from ledgerlens.functions.text import LENIENT_NUMBER


def clean_settings(settings: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    """Readable settings: (setting_key, subsidiary, value double, updated_at)."""
    keys = list(th.as_dict().keys())
    s = settings.select(
        F.lower(F.trim(F.col("setting_key"))).alias("setting_key"),
        F.col("subsidiary"),
        F.regexp_replace(F.col("value"), r"[\s,]", "").alias("__s"),
        F.col("updated_at"))
    is_pct = F.col("__s").endswith("%")
    body = F.when(is_pct, F.expr("substring(__s, 1, length(__s) - 1)")).otherwise(F.col("__s"))
    readable = F.regexp(body, F.lit(LENIENT_NUMBER))
    num = F.when(readable, body.cast("double"))
    value = (F.when(is_pct, num / 100)
              .when(~F.col("setting_key").isin(*NON_PERCENT_KEYS) & (num > 1) & (num <= 100), num / 100)
              .otherwise(num))
    return (s.filter(F.col("setting_key").isin(*keys))
             .select("setting_key", "subsidiary", value.alias("value"), "updated_at")
             .filter(F.col("value").isNotNull()))


def resolve_thresholds(settings: DataFrame, subsidiaries: DataFrame,
                       th: Thresholds = DEFAULTS) -> DataFrame:
    """Effective value of every threshold key for every subsidiary.

    Output: subsidiary, setting_key, value, source ('default', 'global' or
    'subsidiary').
    """
    clean = clean_settings(settings, th)
    latest = (clean.groupBy("setting_key", "subsidiary")
                   .agg(F.max_by("value", F.struct("updated_at", "value")).alias("value")))
    glob = latest.filter(F.col("subsidiary").isNull()).select("setting_key", F.col("value").alias("g"))
    own = latest.filter(F.col("subsidiary").isNotNull()).select(
        "subsidiary", "setting_key", F.col("value").alias("o"))
    defaults = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(float(v)).alias("d"))
                         for k, v in th.as_dict().items()])
    grid = subsidiaries.select("subsidiary", F.explode(defaults).alias("kd")).select(
        "subsidiary", F.col("kd.k").alias("setting_key"), F.col("kd.d").alias("d"))
    out = grid.join(glob, "setting_key", "left").join(own, ["subsidiary", "setting_key"], "left")
    return out.select(
        "subsidiary", "setting_key",
        F.coalesce("o", "g", "d").alias("value"),
        F.when(F.col("o").isNotNull(), "subsidiary").when(F.col("g").isNotNull(), "global")
         .otherwise("default").alias("source"))


def thresholds_wide(resolved: DataFrame, th: Thresholds = DEFAULTS) -> DataFrame:
    """One row per subsidiary with a ``t_<key>`` column per threshold."""
    keys = list(th.as_dict().keys())
    wide = resolved.groupBy("subsidiary").pivot("setting_key", keys).agg(F.first("value"))
    return wide.select("subsidiary", *[F.col(k).alias(f"t_{k}") for k in keys])

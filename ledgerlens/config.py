"""Rule thresholds.

Defaults of the movement and accounting rules.  A run may override them
globally or per subsidiary (see ``ledgerlens.sources.settings``); rule
functions read a threshold from a column ``t_<key>`` when the input carries
one (per-subsidiary values joined in), otherwise from these constants.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Thresholds:
    materiality_vnd: float = 1_000_000_000
    recurring_pct_threshold: float = 0.05
    revenue_opex_pct_threshold: float = 0.10
    bs_pct_threshold: float = 0.05
    min_trend_periods: float = 3
    gm_drop_threshold_pct: float = 0.01
    gross_margin_pct_delta: float = 0.01
    depr_pct_delta: float = 0.10
    cogs_ratio_delta: float = 0.02
    sga_pct_of_rev_delta: float = 0.10
    fin_swing_pct: float = 0.50
    bs_pl_dep_diff_pct: float = 0.05

    def as_dict(self) -> dict:
        return asdict(self)


DEFAULTS = Thresholds()

# Keys whose values are amounts or counts, never percents.
NON_PERCENT_KEYS = ("materiality_vnd", "min_trend_periods")


def threshold(df: DataFrame, key: str, th: Thresholds = DEFAULTS) -> Column:
    """Threshold ``key`` for each row: a joined-in column if present, else the constant."""
    col = f"t_{key}"
    if col in df.columns:
        return F.coalesce(F.col(col), F.lit(float(getattr(th, key))))
    return F.lit(float(getattr(th, key)))

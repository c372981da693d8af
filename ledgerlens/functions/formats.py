"""Display texts of anomaly rows (month labels, money, percents)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(period: Column) -> Column:
    """'Jan 2024' for the first day of January 2024."""
    return F.date_format(period, "MMM yyyy")


def thousands(value: Column) -> Column:
    """Value truncated toward zero and written with comma thousands: '1,234,567'."""
    return F.format_string("%,d", value.cast("bigint"))


def percent2(ratio: Column) -> Column:
    """Ratio as a percent with two decimals: 0.1234 -> '12.34%'."""
    return F.concat(F.format_string("%.2f", ratio * 100), F.lit("%"))


def signed1(value: Column) -> Column:
    """Number with an explicit sign and one decimal: '+12.3', '-7.0'."""
    return F.format_string("%+.1f", value)


def money(value: Column) -> Column:
    """Amount in Vietnamese money format, rounded to a whole number: '-1.500.000 VND'."""
    whole = F.round(value).cast("decimal(38,0)")
    return F.concat(F.translate(F.format_number(whole, 0), ",", "."), F.lit(" VND"))

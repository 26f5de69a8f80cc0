"""Derived measures of one monthly row, as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from planwright.spec import DEFAULT_SPEC, CubeSpec


def round_half_away(x: Column, places: int = 2) -> Column:
    """Round a double to `places` decimals, halves away from zero, as round(x * 10^p) / 10^p."""
    scale = 10.0**places
    return F.round(x * F.lit(scale), 0) / F.lit(scale)


def margin(margin_tm: Column, margin_fixed: Column) -> Column:
    """Time-and-materials plus fixed-price margin, NULL counted as 0; never NULL."""
    return F.coalesce(margin_tm, F.lit(0.0)) + F.coalesce(margin_fixed, F.lit(0.0))


def day_rate(monthly: Column, annual: Column) -> Column:
    """The monthly rate, otherwise the annual rate of the same row."""
    return F.coalesce(monthly, annual)


def buy_day_rate(monthly: Column, annual: Column) -> Column:
    """The subcontractor rate with the same monthly-then-annual fallback."""
    return F.coalesce(monthly, annual)


def adjusted_days(billing_mode: Column, booked: Column, tm_days: Column,
                  spec: CubeSpec = DEFAULT_SPEC) -> Column:
    """Booked days on fixed-price projects, produced days for every other mode (NULL included)."""
    return F.when(billing_mode == spec.fixed_price, booked).otherwise(tm_days)


def is_tm_like(billing_mode: Column, spec: CubeSpec = DEFAULT_SPEC) -> Column:
    """A known mode other than fixed price; a blank mode counts, a NULL mode does not."""
    return billing_mode.isNotNull() & (billing_mode != spec.fixed_price)


def theoretical_production(billing_mode: Column, resource: Column, revenue: Column,
                           adjusted: Column, rate: Column,
                           spec: CubeSpec = DEFAULT_SPEC) -> Column:
    """Revenue for T&M-like rows; NULL for the overflow resource; else days x rate."""
    return (
        F.when(is_tm_like(billing_mode, spec), revenue)
        .when(resource == spec.overflow, F.lit(None).cast("double"))
        .otherwise(adjusted * rate)
    )


def theoretical_day_rate(billing_mode: Column, resource: Column, revenue: Column,
                         adjusted: Column, rate: Column,
                         spec: CubeSpec = DEFAULT_SPEC) -> Column:
    """Revenue over days rounded to 2 places for T&M-like rows, else the day rate itself."""
    d = round_half_away(adjusted, 2)
    return (
        F.when(d.isNull() | (d == 0), F.lit(None).cast("double"))
        .when(is_tm_like(billing_mode, spec), F.try_divide(revenue, d))
        .when(resource == spec.overflow, F.lit(None).cast("double"))
        .otherwise(rate)
    )


def utilization(days: Column, working_days: Column) -> Column:
    """A ratio of days to capacity, NULL when the capacity is NULL or 0."""
    return F.when(working_days != 0, F.try_divide(days, working_days))

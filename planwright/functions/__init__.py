"""Column functions: value parsing, period parts and the derived measures of a monthly row."""

from planwright.functions.derived import (
    adjusted_days,
    buy_day_rate,
    day_rate,
    is_tm_like,
    margin,
    round_half_away,
    theoretical_day_rate,
    theoretical_production,
    utilization,
)
from planwright.functions.values import (
    add_months_key,
    is_month,
    month_key,
    month_of,
    parse_number,
    period_grain,
    year_of,
)

__all__ = [
    "adjusted_days",
    "add_months_key",
    "buy_day_rate",
    "day_rate",
    "is_month",
    "is_tm_like",
    "margin",
    "month_key",
    "month_of",
    "parse_number",
    "period_grain",
    "round_half_away",
    "theoretical_day_rate",
    "theoretical_production",
    "utilization",
    "year_of",
]

"""Column expressions shared by the operators. All are built-in Spark SQL."""

from demandlens.functions.dates import compact_date, week_index, utc_day, days_between
from demandlens.functions.prices import PRICE_TEXT, parse_price, is_bad_price
from demandlens.functions.categories import category_path
from demandlens.functions.smoother import (
    smoother_numerators,
    smoothed_week,
    level_coefficients,
    decayed_level,
)
from demandlens.functions.ratios import safe_ratio

__all__ = [
    "compact_date",
    "week_index",
    "utc_day",
    "days_between",
    "PRICE_TEXT",
    "parse_price",
    "is_bad_price",
    "category_path",
    "smoother_numerators",
    "smoothed_week",
    "level_coefficients",
    "decayed_level",
    "safe_ratio",
]

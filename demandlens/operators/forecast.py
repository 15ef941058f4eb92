"""Season factor, five-week horizon and forecast roll-ups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.config import DEFAULT_SETTINGS, ForecastSettings

WEEKS = tuple(f"week{j}" for j in range(1, 6))


def season_factor(season: Column | str, settings: ForecastSettings = DEFAULT_SETTINGS) -> Column:
    """Factor of a goods_season code; other codes and NULL give 1."""
    s = F.col(season) if isinstance(season, str) else season
    expr = None
    for code, factor in settings.season_factors:
        expr = (F.when(s == code, F.lit(factor)) if expr is None else expr.when(s == code, F.lit(factor)))
    return expr.otherwise(F.lit(1.0))


def horizon_columns(y: Column, settings: ForecastSettings = DEFAULT_SETTINGS) -> list[Column]:
    return [(y * F.lit(m)).alias(w) for w, m in zip(WEEKS, settings.horizon)]


def spread_forecast(
    rows: DataFrame,
    base: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    keep: tuple[str, ...] = ("sku_id",),
) -> DataFrame:
    """``week1..week5`` from a base weekly level times the season factor."""
    y = F.col(base) * season_factor("goods_season", settings)
    return rows.select(*keep, *horizon_columns(y, settings))


def roll_up_forecast(forecast: DataFrame, key: str) -> DataFrame:
    """Sum SKU forecasts per key (NULL keys left out); NULL if all SKU values are."""
    return forecast.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("skus"), *[F.sum(w).alias(w) for w in WEEKS]
    )

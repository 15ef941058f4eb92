"""Per-SKU time-series features along the weeks of one frame.

All operators read the wide weekly columns ``sales_0..sales_14`` (BIGINT;
NULL for a SKU without any counted record) and, for traffic, the goods
columns ``<count>_<w>``. A frame starts at week ``o`` (0 to score, 7 to
train) and spans eight weeks; its lag ``k`` is week ``o + k``.

Training values of weeks 8..14 are rescaled after smoothing, as DECIMAL
multiples so sums, means and medians stay exact until the final cast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlens.config import DEFAULT_SETTINGS, ForecastSettings
from demandlens.functions.ratios import safe_ratio
from demandlens.functions.smoother import decayed_level, smoothed_week
from demandlens.operators.traffic import COUNTS


def sales_series(settings: ForecastSettings = DEFAULT_SETTINGS) -> list[Column]:
    return [F.col(f"sales_{w}") for w in range(settings.history_weeks)]


def frame_values(frame: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> list[Column]:
    """The eight weekly unit values of a frame, newest first."""
    o = settings.frame_offset(frame)
    values = []
    factors = settings.rescale_decimals()
    for k in range(settings.frame_weeks):
        w = o + k
        c = F.col(f"sales_{w}")
        if frame == "train" and w >= o + 1 and (w - o - 1) < len(factors):
            c = c * F.lit(factors[w - o - 1])
        values.append(c)
    return values


def level_column(frame: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> Column:
    return decayed_level(
        sales_series(settings),
        settings.frame_offset(frame),
        settings.level_weights(frame),
        settings.level_divisor,
    )


def smoothed_columns(settings: ForecastSettings = DEFAULT_SETTINGS) -> list[Column]:
    series = sales_series(settings)
    return [smoothed_week(series, w).alias(f"sales_smo_{w}") for w in range(len(series))]


def _sum(cols: list[Column]) -> Column:
    total = cols[0]
    for c in cols[1:]:
        total = total + c
    return total


def mean_column(frame: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> Column:
    vals = frame_values(frame, settings)
    return (_sum(vals) / F.lit(len(vals))).cast("double")


def median_column(frame: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> Column:
    """Exact median of the eight values: mean of the 4th and 5th smallest."""
    vals = frame_values(frame, settings)
    n = len(vals)
    s = F.array_sort(F.array(*[v.cast("decimal(30,4)") for v in vals]))
    if n % 2:
        med = F.get(s, n // 2)
    else:
        med = (F.get(s, n // 2 - 1) + F.get(s, n // 2)) / F.lit(2)
    return F.when(vals[0].isNotNull(), med.cast("double"))


def sales_windows(frame: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> list[Column]:
    """Running totals ``sales_win_i`` of the newest i weeks of the frame."""
    vals = frame_values(frame, settings)
    return [_sum(vals[:i]).cast("double") for i in range(1, len(vals) + 1)]


def traffic_windows(frame: str, settings: ForecastSettings = DEFAULT_SETTINGS) -> dict[str, list[Column]]:
    """click_win (one week, or running with cumulative_clicks), cart/favorites/uv running."""
    o = settings.frame_offset(frame)
    n = settings.frame_weeks
    week = {c: [F.col(f"{c}_{o + k}") for k in range(n)] for c in COUNTS}
    out = {
        "cart_win": [_sum(week["cart_click"][:i]) for i in range(1, n + 1)],
        "favorites_win": [_sum(week["favorites_click"][:i]) for i in range(1, n + 1)],
        "uv_win": [_sum(week["sales_uv"][:i]) for i in range(1, n + 1)],
    }
    if settings.cumulative_clicks:
        out["click_win"] = [_sum(week["goods_click"][:i]) for i in range(1, n + 1)]
    else:
        out["click_win"] = [week["goods_click"][i - 1] for i in range(1, n + 1)]
    return out


def frame_columns(
    frame: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    with_traffic: bool = True,
    keep: tuple[str, ...] = (),
) -> list[Column]:
    """Named columns of one frame: level, mean, median, windows and ratios."""
    n = settings.frame_weeks
    cols = [
        F.col("sku_id"),
        *[F.col(c) for c in keep],
        F.lit(frame).alias("frame"),
        level_column(frame, settings).alias("decayed_level"),
        mean_column(frame, settings).alias("mean_sale"),
        median_column(frame, settings).alias("median_sale"),
    ]
    wins = sales_windows(frame, settings)
    cols += [w.alias(f"sales_win_{i}") for i, w in enumerate(wins, start=1)]
    if with_traffic:
        tw = traffic_windows(frame, settings)
        for name, series in tw.items():
            cols += [c.alias(f"{name}_{i}") for i, c in enumerate(series, start=1)]
        cols += [
            safe_ratio(wins[i - 1], tw["click_win"][i - 1]).alias(f"sales_per_click_{i}")
            for i in range(1, n + 1)
        ]
    return cols


def frame_table(
    table: DataFrame,
    frame: str,
    settings: ForecastSettings = DEFAULT_SETTINGS,
    with_traffic: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """One row per SKU of a frame: level, mean, median, windows and ratios.

    Everything is a column expression over the wide row, built in a single
    projection.
    """
    return table.select(*frame_columns(frame, settings, with_traffic, keep))


def frames_table(
    table: DataFrame,
    frames: tuple[str, ...],
    settings: ForecastSettings = DEFAULT_SETTINGS,
    with_traffic: bool = True,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Rows of several frames from one pass over the wide table.

    Each frame is a struct of the same named columns over the same row,
    and ``inline`` turns them into one row per (SKU, frame). A union of one
    projection per frame would plan the wide table once per frame.
    """
    structs = [F.struct(*frame_columns(f, settings, with_traffic, keep)) for f in frames]
    return table.select(F.inline(F.array(*structs)))


def long_windows(frames: DataFrame, keys: tuple[str, ...], measures: tuple[str, ...], n: int = 8) -> DataFrame:
    """Wide window columns ``<m>_1..<m>_n`` to rows ``(keys, frame, i, <m>)``."""
    structs = [
        F.struct(
            F.lit(i).alias("i"),
            *[F.col(f"{m}_{i}").alias(m) for m in measures],
        )
        for i in range(1, n + 1)
    ]
    return frames.select(*keys, "frame", F.inline(F.array(*structs)))

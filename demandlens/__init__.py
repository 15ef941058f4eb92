"""demandlens: weekly SKU demand forecasting on Spark DataFrames.

The package turns a daily sales feed, a goods traffic feed and a product
catalog into weekly series, smoothed demand levels, hierarchy features and
five-week forecasts. Every step is a DataFrame-to-DataFrame function built
from Spark SQL expressions, so Catalyst plans the whole job and the work is
partitioned and shuffled by Spark.

Layout:
    sources     declared schemas, table readers and writers
    functions   column expressions: dates, prices, category paths, smoother
    operators   DataFrame operators: sales, traffic, catalog, series,
                hierarchy, forecast, validation, curation, rollups
    plans       runnable jobs of (spark, data_dir) and the forecast job
    streaming   Structured Streaming versions of the feed jobs
"""

from demandlens.config import ForecastSettings, DEFAULT_SETTINGS, CORRECTED_SETTINGS

__all__ = ["ForecastSettings", "DEFAULT_SETTINGS", "CORRECTED_SETTINGS"]

"""The five raw inputs with declared schemas.

Tables are read by column name, never by position, so extra columns in a
file are ignored and a missing one fails at once. Parquet is read with the
declared schema as its read schema, so only the columns a plan needs reach
the scan. CSV is read as text and cast by name with ``try_cast``, so a
malformed number becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from demandlens.session import path_exists

SALES = "goodsale"
TRAFFIC = "goodsdaily"
CATALOG = "goodsinfo"
MAPPING = "goods_sku_relation"
TARGETS = "forecast_targets"

TABLE_NAMES = (SALES, TRAFFIC, CATALOG, MAPPING, TARGETS)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # One record per SKU and sales day; prices are text as delivered.
    SALES: _schema(
        ("data_date", T.IntegerType()),
        ("sku_id", T.StringType()),
        ("goods_num", T.LongType()),
        ("goods_price", T.StringType()),
        ("orginal_shop_price", T.StringType()),
        ("load_time", T.TimestampType()),
    ),
    # One row per goods and day of page traffic.
    TRAFFIC: _schema(
        ("data_date", T.IntegerType()),
        ("goods_id", T.StringType()),
        ("goods_click", T.LongType()),
        ("cart_click", T.LongType()),
        ("favorites_click", T.LongType()),
        ("sales_uv", T.LongType()),
        ("onsale_days", T.IntegerType()),
    ),
    # One row per goods: category path, brand and season.
    CATALOG: _schema(
        ("goods_id", T.StringType()),
        ("cat_level1_id", T.IntegerType()),
        ("cat_level2_id", T.IntegerType()),
        ("cat_level3_id", T.IntegerType()),
        ("cat_level4_id", T.IntegerType()),
        ("cat_level5_id", T.IntegerType()),
        ("cat_level6_id", T.IntegerType()),
        ("cat_level7_id", T.IntegerType()),
        ("brand_id", T.LongType()),
        ("goods_season", T.IntegerType()),
    ),
    # SKU to goods.
    MAPPING: _schema(("sku_id", T.StringType()), ("goods_id", T.StringType())),
    # SKUs whose next five weeks are wanted.
    TARGETS: _schema(("sku_id", T.StringType())),
}


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def table_location(spark: SparkSession, data_dir: str, name: str) -> str:
    """The Parquet form of a raw input, or the CSV form where only that exists."""
    path, csv_path = table_path(data_dir, name), table_path(data_dir, name, "csv")
    return csv_path if not path_exists(spark, path) and path_exists(spark, csv_path) else path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw input: ``<data_dir>/<name>.parquet``, else ``<data_dir>/<name>.csv``.

    Either may be one file or a folder of part files; the CSV form must be
    headed.
    """
    path = table_location(spark, data_dir, name)
    if path.endswith(".csv"):
        return read_csv_table(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV of one raw input, selecting and casting by name.

    Leading and trailing spaces are kept: identifiers match exactly as written.
    """
    raw = spark.read.options(
        header=True, inferSchema=False, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(path)
    return raw.select(
        *[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in SCHEMAS[name].fields]
    )


def read_inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All five raw inputs of one data folder, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in TABLE_NAMES}

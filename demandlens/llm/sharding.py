"""A seeded global shuffle of records into shards, in two passes.

The first pass scatters records over buckets by seeded hashes; the buckets are
small enough for one task's memory. The second pass loads one bucket at a
time, puts it into a random order with Spark's ``shuffle`` function (a
Fisher-Yates shuffle) and writes it. Only built-in functions run.

The shard of a record is the one whose seeded hash with the id is highest, so
it depends on the id and the number of shards alone, and an added shard takes
records from the others without moving any between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandlens.session import new_work_dir

BUCKET_BYTES = 32 * 2**20


def shard_of(record_id: Column, shards: int, seed: int) -> Column:
    """The shard, from 0, with the highest seeded hash for the id."""
    drawn = F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.struct(F.xxhash64(F.lit(seed), s, record_id).alias("draw"), s.alias("shard")))
    return F.array_max(drawn)["shard"]


def write_shuffled_shards(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text", seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> str:
    """Write all rows to Parquet shards in a seeded random order; return the folder.

    Rows keep all their columns inside the column ``record``. Null ids and
    texts are ordinary values. Rows that repeat an id share a shard; rows equal
    in id and text also share a bucket. An empty table gives an empty folder.
    """
    record_id, text = F.col(id_column), F.col(text_column)
    n_bytes = docs.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64)).first()[0] or 0
    per_shard = n_bytes // (shards * bucket_bytes) + 1
    rows = docs.select(F.struct(record_id.alias("id"), F.xxhash64(text).alias("text_key")).alias("order"), shard_of(record_id, shards, seed).alias("shard"), F.struct("*").alias("record"))
    part = F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), "order"), F.lit(per_shard)).cast("int")
    rows = rows.withColumn("bucket", F.col("shard") * per_shard + part)
    scattered = rows.repartitionById(shards * per_shard, F.col("bucket")).sortWithinPartitions("bucket", "order")
    loaded = scattered.groupBy("bucket", "shard").agg(F.collect_list("record").alias("records"))
    shuffled = loaded.select("shard", "bucket", F.posexplode(F.shuffle("records", seed)).alias("position", "record"))
    path = new_work_dir(docs.sparkSession, "shards")
    shuffled.write.partitionBy("shard").parquet(path)
    return path


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """``(shard, bucket, position, record)`` of every written row; see ``bucket_offsets``."""
    return spark.read.parquet(path)


def bucket_offsets(rows: DataFrame) -> DataFrame:
    """``(bucket, offset)``: how many rows of the shard lie before each bucket."""
    sizes = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))

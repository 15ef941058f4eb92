"""Partitions that grow in number, not in size, with the input."""

from __future__ import annotations

from pyspark.sql import DataFrame

from demandlens.session import hadoop_fs

# Bytes of the feeds' files per partition, and rows: files of well-compressed
# rows unfold to a hundred times their size in an aggregate's memory.
PARTITION_BYTES = 4 << 20
PARTITION_ROWS = 250_000


def _input_paths(df: DataFrame) -> list:
    jvm = df.sparkSession.sparkContext._jvm
    return [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(f)) for f in df.inputFiles()]


def input_bytes(df: DataFrame) -> int:
    """Size of the files that ``df`` is read from; 0 if it isn't read from files."""
    paths = _input_paths(df)
    if not paths:
        return 0
    fs, _ = hadoop_fs(df.sparkSession, paths[0].toString())
    return sum(fs.getFileStatus(p).getLen() for p in paths)


def input_rows(df: DataFrame) -> int:
    """Rows of the Parquet files that ``df`` is read from, which Spark takes from their footers."""
    files = [path for path in (p.toString() for p in _input_paths(df)) if path.endswith(".parquet")]
    return df.sparkSession.read.schema(df.schema).parquet(*files).count() if files else 0


def cluster_by(df: DataFrame, key: str) -> DataFrame:
    """Bring rows of one ``key`` together, in partitions small enough to group in memory.

    Adaptive execution merges shuffled partitions by their compressed size, so
    one task can get many millions of well-compressed rows. Large inputs
    therefore get a number of partitions by their rows and their file size.
    """
    parts = max(input_bytes(df) // PARTITION_BYTES, input_rows(df) // PARTITION_ROWS)
    if parts <= df.sparkSession.sparkContext.defaultParallelism:
        return df.repartition(key)
    return df.repartition(parts, key)

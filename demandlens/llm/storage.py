"""Staged tables and plain files in the session's shared checkpoint folder."""

from __future__ import annotations

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from demandlens.session import hadoop_fs, new_work_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return the table read back.

    What follows starts from the written files, so a lost executor never
    causes the work before this point to run again.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """The URI of a new folder that the driver and every executor can reach, on the file system that Spark uses for it."""
    fs, path = hadoop_fs(spark, new_work_dir(spark, name))
    scheme, _, rest = str(fs.makeQualified(path).toString()).partition(":")
    return f"{scheme}:{rest}" if rest.startswith("//") else f"{scheme}://{rest}"


def write_file(uri: str, parts) -> None:
    """Write an iterable of byte strings to a new file at ``uri``."""
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    fs.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with fs.open_output_stream(path, compression=None) as out:
        for part in parts:
            out.write(part)


def open_file(uri: str):
    """A seekable reader of the file at ``uri``."""
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    return fs.open_input_file(path)

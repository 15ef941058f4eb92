"""Session settings and the shared work folder.

Jobs that stage tables, save models or keep streaming state write under the
folder named by the session's ``spark.checkpoint.dir``, which on a cluster is
a shared file system every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are planned for: adaptive execution re-plans joins from
# runtime sizes (broadcast only when the shuffled side turns out small) and
# splits skewed join partitions; ANSI mode stays on. Streaming state lives in
# RocksDB on local disk, not on the executor heap: the keyed state of the
# traffic jobs grows with goods times days and is never expired, because a
# row that is sent again must be recognised however late it arrives.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a ``checkpoints`` folder under the session's
    warehouse directory, which is shared storage on a cluster, becomes the
    context's checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/checkpoints")
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint folder, unique to this run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of a path and the path object, via the JVM."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def marker_number(spark: SparkSession, path: str) -> int:
    """How many values a marker has had; 0 when it was never written."""
    return max((int(n.split(".")[0]) for n in list_names(spark, path) if n.endswith(".txt")), default=0)


def write_marker(spark: SparkSession, path: str, text: str, after: int | None = None) -> None:
    """Record a new value of a small text marker; the previous values stay.

    ``after`` is the number of the value that the new one was derived from;
    the write fails if another value has been recorded since.

    A marker is a folder of numbered files. The value is written under a
    temporary name and then renamed to the next number, so a reader sees
    either the old or the new value, and nothing is ever deleted.
    """
    fs, jdir = hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    last = marker_number(spark, path)
    if after is not None and last != after:
        raise RuntimeError(f"marker {path} was updated concurrently")
    nxt = last + 1
    tmp = jvm.org.apache.hadoop.fs.Path(jdir, "_tmp-" + uuid.uuid4().hex[:12])
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(jdir, f"{nxt:012d}.txt")):
        raise RuntimeError(f"marker {path} was updated concurrently")


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The newest value of a marker, or None when it was never written."""
    names = sorted(n for n in list_names(spark, path) if n.endswith(".txt"))
    if not names:
        return None
    fs, _ = hadoop_fs(spark, f"{path.rstrip('/')}/{names[-1]}")
    jvm = spark.sparkContext._jvm
    stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{names[-1]}"))
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))

"""Where jobs keep what they write, and the few file operations they need.

Intermediate tables and the change history live under the shared folder
the cluster names in ``spark.checkpoint.dir``.  Only a session that runs in
one local process may leave it unset; it then gets a temporary folder.  File operations go through Hadoop's
FileSystem so that they work on any store the cluster can read.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

#: Register rows compress well: in Parquet's usual row groups of 128 MB, over a million would fall to one reading task.
ROW_GROUP_BYTES = 32 << 20


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; on a cluster, jobs refuse to run without one."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[[^,\]]*(,[^\]]*)?\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="rollkeeper-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: jobs need a shared folder to write to")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder for one job's intermediate tables."""
    return f"{shared_root(spark)}/rollkeeper/{purpose}-{uuid.uuid4().hex[:12]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created (staging, scratch); never user paths."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def file_state(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of change of the files of a stored table: differs whenever the table was written again."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return ()
    return tuple(sorted((str(s.getPath()), s.getLen(), s.getModificationTime()) for s in fs.listStatus(jpath)))


def partition_files(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """Per partition folder of a stored table, by the value in its name: how many data files a reader
    reads there, and their bytes.  Markers, checksums and temporary files don't count."""
    fs, jpath = _fs(spark, path)
    found = {}
    for folder in fs.listStatus(jpath) if fs.exists(jpath) else []:
        name = str(folder.getPath().getName())
        if folder.isDirectory() and "=" in name and name[0] not in "_.":
            sizes = [f.getLen() for f in fs.listStatus(folder.getPath()) if str(f.getPath().getName())[0] not in "_."]
            if sizes:
                found[name.split("=", 1)[1]] = (len(sizes), sum(sizes))
    return found


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Settings of the session for the length of a block, then put back."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def writer(df: DataFrame) -> DataFrameWriter:
    """A writer that replaces a table, in row groups small enough to spread over many reading tasks."""
    return df.write.mode("overwrite").option("parquet.block.size", ROW_GROUP_BYTES)


def compact_writer(df: DataFrame) -> DataFrameWriter:
    """The same for register rows.  Names and addresses rarely repeat in a large register: Zstandard
    stores them in less space than Spark's default."""
    return writer(df).option("compression", "zstd")


def unsorted_partitions(spark: SparkSession):
    """For writing tables with a few partitions: a task keeps a file open for each of them,
    where Spark would otherwise sort all rows by partition first."""
    return settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "16"})


def compiled_methods(spark: SparkSession):
    """For typing rows of dozens of columns at once: the JVM never compiles a method beyond 8000 bytes but interprets
    it for every row.  With this limit Spark splits such work into smaller methods."""
    return settings(spark, {"spark.sql.codegen.hugeMethodLimit": "8000"})


def stored(df: DataFrame, path: str, write: Callable[[DataFrame], DataFrameWriter] = writer) -> DataFrame:
    """Write ``df`` under a work folder and read it back: cuts the lineage,
    and later steps reread the table instead of computing it again."""
    write(df).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store_report(spark: SparkSession, path: str, values: dict) -> None:
    """Store the figures of a run as a table of one row."""
    spark.createDataFrame([tuple(values.values())], list(values)).coalesce(1).write.mode("overwrite").parquet(path)

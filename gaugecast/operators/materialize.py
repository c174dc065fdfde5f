"""Materializing intermediate frames that later steps read several times.

Frames such as the feature frame are written as Parquet to a new folder under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``) and read back:
the lineage is cut, later reads take only the columns they need, a lost executor
costs only a re-read, and nothing is held on the heap across jobs.  The folder
is removed when the session's JVM ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gaugecast.session import ensure_checkpoint_dir


def new_shared_folder(spark: SparkSession, name: str) -> str:
    """The URI of a new folder that all executors share, removed when the session's JVM ends."""
    uri = f"{ensure_checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    files.mkdirs(path)
    files.deleteOnExit(path)
    return uri


def store(df: DataFrame) -> str:
    """Writes the rows to a new shared folder and returns it."""
    folder = f"{new_shared_folder(df.sparkSession, 'table')}/rows"
    df.write.parquet(folder)
    return folder


def read_stored(df: DataFrame, folder: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def stored_bytes(spark: SparkSession, folder: str) -> int:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def materialize(df: DataFrame) -> DataFrame:
    return read_stored(df, store(df))

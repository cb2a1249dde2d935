"""Helpers shared by the corpus operators: stored steps, free column names, text batches."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkflow.session import job_dir
from linkflow.sources.tables import hadoop_fs


def store_step(df: DataFrame, step: str) -> tuple[DataFrame, str]:
    """Write an intermediate table to the cluster's shared folder and read it back.

    The written table cuts the lineage: a lost executor costs a re-read, not a
    recomputation.  Returns the table and its folder.
    """
    path = job_dir(df.sparkSession, step)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def drop_step(df: DataFrame, path: str) -> None:
    """Delete a folder that ``store_step`` made earlier in the same run."""
    fs, hpath = hadoop_fs(df.sparkSession, path)
    fs.delete(hpath, True)


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` is called that."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null counts as empty."""
    return [t or b"" for t in texts.cast(pa.large_binary()).to_pylist()]


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand texts to Python in batches of at most ``rows``: whole texts are long, and two copies are in memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))

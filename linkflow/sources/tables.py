"""Reading the telemetry tables and writing job outputs.

Tables live as Parquet under one folder (``<folder>/<name>.parquet``).
Readers select columns by name with explicit types, so extra or reordered
columns in the files do not matter and Parquet column pruning applies.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkflow.schemas import LINK_STATS, MESSAGE, TRAJECTORY

SIM_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("scenario", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("duration", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("demand", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("notes", T.StringType()),
    ]
)

ROAD_LINKS = T.StructType(
    [
        T.StructField("link", T.StringType()),
        T.StructField("from_node", T.StringType()),
        T.StructField("to_node", T.StringType()),
        T.StructField("length", T.DoubleType()),
        T.StructField("free_flow_speed", T.DoubleType()),
        T.StructField("lanes", T.IntegerType()),
        T.StructField("jam_density", T.DoubleType()),
        T.StructField("signal_group", T.IntegerType()),
    ]
)

SCHEMAS = {
    "trajectories": TRAJECTORY,
    "jam_trajectories": TRAJECTORY,
    "position_messages": MESSAGE,
    "link_stat_docs": LINK_STATS,
    "sim_runs": SIM_RUNS,
    "road_links": ROAD_LINKS,
}

# Largest row count a dimension table may have to be broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def typed(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name, cast to the schema's types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One telemetry table, read by column name with explicit types."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    return typed(df, schema) if schema is not None else df


def trajectories(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trajectories")


def sim_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sim_runs")


def road_links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "road_links")


def position_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "position_messages")


def link_stat_docs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_stat_docs")


def scan_order() -> Column:
    """A per-row number fixed by the scan (file split and position in it).

    Taken before any shuffle it is the same on every recomputation, so it can
    serve as the last key of a range partitioning: a group of rows equal in
    every other key (even many copies of one row) is then split over tasks.
    """
    return F.monotonically_increasing_id()


_ROW_COUNTS: dict[tuple[str, ...], int] = {}


def _bounding_rows(df: DataFrame) -> int:
    """Rows of the files ``df`` reads (an upper bound for a projection or filter of one
    table), counted once per set of files; ``df.count()`` when it reads no files."""
    files = tuple(sorted(df.inputFiles()))
    if not files:
        return df.count()
    if files not in _ROW_COUNTS:
        _ROW_COUNTS[files] = df.sparkSession.read.parquet(*files).count()
    return _ROW_COUNTS[files]


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark a dimension side for broadcast only after checking its row count.

    The side must be a projection or filter of one table, whose row count
    then bounds it.  Above ``max_rows`` the side is returned unmarked and
    Spark plans a shuffled join instead (adaptive execution may still
    broadcast it when the runtime size turns out small).
    """
    n = _bounding_rows(df)
    return F.broadcast(df) if n <= max_rows else df


# ---------------------------------------------------------------------------
# Versioned outputs: a job "replaces" its previous output by writing a new
# version folder next to it; readers take the newest complete version.
# Nothing is deleted, and a failed write leaves the previous version current.
# ---------------------------------------------------------------------------


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def new_version_path(target: str) -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{target.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"


def latest_version_path(spark: SparkSession, target: str) -> str:
    """The newest version folder under ``target`` that finished writing."""
    fs, hpath = hadoop_fs(spark, target)
    jvm = spark.sparkContext._jvm
    names = []
    if fs.exists(hpath):
        for status in fs.listStatus(hpath):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("version="):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    names.append(name)
    if not names:
        raise FileNotFoundError(f"no complete version under {target}")
    return f"{target.rstrip('/')}/{max(names)}"

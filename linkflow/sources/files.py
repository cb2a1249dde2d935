"""File exports of recordings: CSV and per-tick snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkflow.schemas import TRAJECTORY
from linkflow.sources.tables import latest_version_path, new_version_path, scan_order

# CSV settings that keep text exactly as stored: no trimming, quotes escaped,
# null as \N, which no quoted text is, and line breaks kept inside quotes.
CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": "",
    "quoteAll": "true",
    "escape": '"',
    "encoding": "UTF-8",
}

ROWS_PER_CSV_FILE = 1_000_000


def write_trajectory_csv(traj: DataFrame, target: str) -> str:
    """Write all rows as CSV with a header and no index column; returns the new version folder.

    Each export is a new version under ``target``; readers take the newest,
    so an export replaces the previous one without appending to it.
    """
    path = new_version_path(target)
    # A file with line breaks inside fields cannot be split for reading, so files stay small.
    rows = traj.select(*[f.name for f in TRAJECTORY.fields]).write.option("maxRecordsPerFile", ROWS_PER_CSV_FILE)
    rows.options(**CSV_OPTIONS).csv(path)
    return path


def read_trajectory_csv(spark: SparkSession, path: str, schema: T.StructType = TRAJECTORY) -> DataFrame:
    """Read CSV by header name (any column order) and cast to the table's types."""
    raw = spark.read.options(**CSV_OPTIONS, multiLine="true").csv(path)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_latest_csv(spark: SparkSession, target: str) -> DataFrame:
    return read_trajectory_csv(spark, latest_version_path(spark, target))


SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("origin", T.StringType()),
        T.StructField("destination", T.StringType()),
        T.StructField("link", T.StringType()),
        T.StructField("position", T.DoubleType()),
        T.StructField("spacing", T.DoubleType()),
        T.StructField("speed", T.DoubleType()),
        T.StructField("time", T.LongType()),
        T.StructField("run_id", T.LongType()),
    ]
)
SNAPSHOT_COLUMNS = ["run_id", "name", "origin", "destination", "time", "link", "position", "spacing", "speed"]


def write_snapshots(rows: DataFrame, target: str) -> None:
    """Store snapshot rows partitioned by tick (``time``) and then ``run_id``.

    Rows are first range-partitioned on the same columns (plus the scan order,
    so a crowded tick is split over tasks), so each task writes a few whole
    partitions instead of a small file into every partition.
    """
    keyed = rows.withColumn("_seq", scan_order()).repartitionByRange("time", "run_id", "_seq").drop("_seq")
    keyed.write.partitionBy("time", "run_id").parquet(target)


def read_snapshots(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(target).select(*SNAPSHOT_COLUMNS)


def read_snapshot(spark: SparkSession, target: str, tick: int) -> DataFrame:
    """One tick's rows; the filter on the partition column prunes every other tick."""
    return read_snapshots(spark, target).where(F.col("time") == F.lit(tick))

"""The position topic as files: a publisher sink and a stream source.

A broker connector is optional on a cluster; the tested form of the topic
is a folder of Parquet records with the stream-source columns (``key``,
``value``, ...).  Both functions take a format and options so the same job
can target a broker, e.g. ``fmt="kafka"`` with ``kafka.bootstrap.servers``.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.schemas import MESSAGE
from linkflow.sources.tables import is_file, scan_order


def write_topic(
    messages: DataFrame,
    target: str,
    order: Iterable[str] = (),
    fmt: str = "parquet",
    topic: str = "vehicle_positions",
    options: dict[str, str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Send each row's ``value`` as one unkeyed record and wait for the write to commit.

    With ``order`` the records are range-partitioned and sorted on those
    columns, so records of one key range land in one file in order.
    """
    cols = list(order)
    records = messages
    if cols:
        # The scan-order tiebreaker lets a hot key (or many copies of one row)
        # spread over several range partitions while keeping the order.
        records = records.withColumn("_seq", scan_order())
        records = records.repartitionByRange(*cols, "_seq").sortWithinPartitions(*cols, "_seq")
    records = records.select(F.lit(None).cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    writer = records.write.mode(mode).options(**(options or {}))
    if fmt == "kafka":
        writer.format("kafka").option("topic", topic).save()
    else:
        writer.format(fmt).save(target)


def read_topic_stream(
    spark: SparkSession,
    location: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to the topic from its earliest record.

    ``location`` is a folder of record files, or one file (its folder is
    watched with a file-name filter).  For a broker pass ``fmt="kafka"``
    with ``subscribe`` and ``kafka.bootstrap.servers`` in ``options``.
    """
    opts = dict(options or {})
    reader = spark.readStream
    if fmt == "kafka":
        opts.setdefault("startingOffsets", "earliest")
        return reader.format("kafka").options(**opts).load()
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    path = location.rstrip("/")
    if is_file(spark, path):
        opts["pathGlobFilter"] = os.path.basename(path)
        path = os.path.dirname(path)
    return reader.format(fmt).schema(MESSAGE).options(**opts).load(path)

"""The streaming ingest job: decode the topic, store raw rows and per-batch statistics.

For every micro-batch the job previews up to 20 rows, appends each decoded
row once to the raw archive (partitioned by event date, with the raw bytes)
and appends per-(time, link) statistics that carry ``speed_sum`` and
``speed_n``, partitioned by event date.  Readers merge the statistics, so
the result does not depend on how the stream was cut into batches.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkflow.functions import parse_day_first
from linkflow.operators.link_stats import link_stats, merge_partials
from linkflow.operators.messages import decode_messages
from linkflow.schemas import POSITION
from linkflow.session import job_dir, use_utc
from linkflow.sources.tables import table_path
from linkflow.sources.topic import read_topic_stream
from linkflow.streaming.sinks import StreamTable, run_to_end, start_batches

FIELDS = [f.name for f in POSITION.fields]
ARCHIVE_COLUMNS = ["partition", "offset", "timestamp", "value", *FIELDS, "bad", "event_date"]
ARCHIVE_SCHEMA = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY, name STRING, origin STRING, "
    "destination STRING, time STRING, link STRING, position FLOAT, spacing FLOAT, speed FLOAT, bad BOOLEAN, "
    "event_date DATE"
)
STATS_SCHEMA = (
    "time STRING, link STRING, vcount BIGINT, vspeed DOUBLE, speed_sum DOUBLE, speed_n BIGINT, "
    "event_time TIMESTAMP, event_date DATE"
)


def raw_table(location: str | None, **store) -> StreamTable:
    """Decoded records with their raw bytes."""
    return StreamTable(location, ARCHIVE_SCHEMA, ("event_date",), **store)


def stats_table(location: str | None, **store) -> StreamTable:
    """Mergeable statistics per (time, link)."""
    return StreamTable(location, STATS_SCHEMA, ("event_date",), fold=lambda rows: merged_stats(rows), **store)


@dataclass(frozen=True)
class IngestPaths:
    """Where one ingest deployment keeps its two tables, which share a log, and its checkpoint."""

    raw: StreamTable
    stats: StreamTable
    checkpoint: str

    @classmethod
    def under(
        cls,
        root: str,
        fmt: str = "parquet",
        raw_options: Mapping[str, str] | None = None,
        stats_options: Mapping[str, str] | None = None,
        in_folders: bool = True,
    ) -> IngestPaths:
        """Both tables as folders of ``root`` in a file format.

        With ``in_folders=False`` they lie in another store that ``fmt`` and each table's
        options address; ``root`` then holds only the log and the checkpoint.
        """
        root = root.rstrip("/")
        store = {"fmt": fmt, "log": f"{root}/_log"}
        return cls(
            raw=raw_table(f"{root}/raw" if in_folders else None, options=raw_options or {}, **store),
            stats=stats_table(f"{root}/stats" if in_folders else None, options=stats_options or {}, **store),
            checkpoint=f"{root}/_checkpoint",
        )


def archive_rows(records: DataFrame) -> DataFrame:
    """Decoded records with their raw bytes and event date, one row per record."""
    decoded = decode_messages(records, keep=("topic", "partition", "offset", "timestamp"))
    return decoded.withColumn("event_date", F.to_date(parse_day_first("time"))).select("topic", *ARCHIVE_COLUMNS)


def batch_stats(decoded: DataFrame) -> DataFrame:
    """Per-(time, link) statistics of one batch, with mergeable sums and the event date."""
    stats = link_stats(decoded.select("time", "link", "speed"))
    event_time = parse_day_first("time")
    return stats.withColumn("event_time", event_time).withColumn("event_date", F.to_date(event_time))


def ingest_writer(paths: IngestPaths, preview: bool = True):
    def write(batch: DataFrame, tag: str) -> None:
        paths.raw.write(archive_rows(batch), tag)
        # Payloads are decoded once; everything else comes from the stored columns.
        stored = paths.raw.read(batch.sparkSession, [tag])
        if preview:
            stored.select(*FIELDS).show(20, truncate=False)
        paths.stats.write(batch_stats(stored), tag)

    return write


def start_ingest(
    spark: SparkSession,
    topic: str,
    paths: IngestPaths,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    preview: bool = True,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    **storing,
) -> StreamingQuery:
    """Start the ingest stream from the earliest record of ``topic``.

    ``fmt`` and ``options`` are those of the topic; the tables have their own in
    ``paths``.  ``storing`` goes to :func:`start_batches`.
    """
    use_utc(spark)
    stream = read_topic_stream(spark, topic, fmt=fmt, max_files_per_trigger=max_files_per_trigger, options=options)
    tables = [paths.raw, paths.stats]
    return start_batches(stream, ingest_writer(paths, preview), tables, paths.checkpoint, available_now, **storing)


def read_raw(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return paths.raw.read(spark).select(*ARCHIVE_COLUMNS)


def read_stats(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Stored statistics rows: those of each batch, or of several that were folded."""
    return paths.stats.read(spark)


def merged_stats(stats: DataFrame) -> DataFrame:
    """One row per (time, link) over all stored batches."""
    merged = merge_partials(stats.select("time", "link", "vcount", "speed_sum", "speed_n"))
    event_time = parse_day_first("time")
    return merged.select(
        "time",
        "link",
        event_time.alias("event_time"),
        F.to_date(event_time).alias("event_date"),
        "vcount",
        "speed_n",
        "speed_sum",
        "vspeed",
    )


def ingest_position_stream(spark: SparkSession, sf_dir: str, root: str | None = None, preview: bool = True) -> DataFrame:
    """Run the ingest stream over the whole topic and return the merged statistics."""
    paths = IngestPaths.under(root or job_dir(spark, "ingest_position_stream"))
    run_to_end(start_ingest(spark, table_path(sf_dir, "position_messages"), paths, preview=preview))
    return merged_stats(read_stats(spark, paths))


def recover_position_ingest(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Ingest the topic, lose the checkpoint midway and carry on with a new one on the same tables.

    Records count once by topic, partition and offset, also when the topic delivers
    them twice.  The first stream reads half of the topic's offsets.  Returns the merged
    statistics, which do not show where it stopped.
    """
    use_utc(spark)
    root = root or job_dir(spark, "recover_position_ingest")
    paths = IngestPaths.under(root)
    topic = table_path(sf_dir, "position_messages")
    tables, write = [paths.raw, paths.stats], ingest_writer(paths, preview=False)
    half = read_topic_stream(spark, topic).where(F.col("offset") % 2 == 0)
    run_to_end(start_batches(half, write, tables, f"{root}/_lost_checkpoint", each_once=True))
    run_to_end(start_ingest(spark, topic, paths, preview=False, each_once=True))
    return merged_stats(read_stats(spark, paths))

"""The project as it runs: the topic flows into a store, and the store answers for the last hour."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.operators.link_stats import max_vspeed_edge, merge_partials, min_vcount_edge
from linkflow.schemas import require_nonempty
from linkflow.session import job_dir, use_utc
from linkflow.sources.tables import table_path
from linkflow.streaming.ingest import IngestPaths, read_stats, start_ingest
from linkflow.streaming.sinks import run_to_end

LAST_SECONDS = 3600
EPOCH = datetime(1970, 1, 1)


def latest_stats(stats: DataFrame, seconds: int = LAST_SECONDS) -> DataFrame:
    """The stored statistics of the last ``seconds`` up to the latest time, both ends included, with the range.

    The latest date is looked up first, so only that date and those of the range are
    read.  Rows without a time are in no range; if there are no others, ``ValueError``.
    """
    latest_date = stats.agg(F.max("event_date")).first()[0]
    on_latest_date = stats.where(F.col("event_date") == F.lit(latest_date))
    require_nonempty(on_latest_date, "the store")
    latest = on_latest_date.agg(F.unix_micros(F.max("event_time"))).first()[0]
    first = latest - seconds * 1_000_000
    first_date = EPOCH + timedelta(microseconds=first)
    rows = stats.where(F.col("event_date").between(F.lit(first_date.date()), F.lit(latest_date)))
    start, end = (F.timestamp_micros(F.lit(m)) for m in (first, latest))
    return rows.where(F.col("event_time").between(start, end)).withColumns({"range_start": start, "range_end": end})


def latest_extremes(stats: DataFrame, seconds: int = LAST_SECONDS) -> DataFrame:
    """One row: the range, its link-instant with the fewest vehicles and the one with the highest mean speed."""
    groups = merge_partials(latest_stats(stats, seconds), ("range_start", "range_end", "event_time", "link"))
    time = F.col("event_time")
    return groups.groupBy("range_start", "range_end").agg(
        min_vcount_edge(time).alias("min_vcount_edge"), max_vspeed_edge(time).alias("max_vspeed_edge")
    )


def live_range_report(
    spark: SparkSession,
    sf_dir: str,
    root: str | None = None,
    paths: IngestPaths | None = None,
    seconds: int = LAST_SECONDS,
) -> DataFrame:
    """Store what the topic holds and report the extremes of the last hour of the store.

    ``paths`` names the store by format and options; the default is a folder of Parquet
    tables.  This job ends when the topic is drained.  For a report beside a stream that
    runs on, start :func:`start_ingest` with ``available_now=False`` and call
    :func:`latest_extremes` on its statistics as often as needed.
    """
    use_utc(spark)
    paths = paths or IngestPaths.under(root or job_dir(spark, "live_range_report"))
    run_to_end(start_ingest(spark, table_path(sf_dir, "position_messages"), paths))
    return latest_extremes(read_stats(spark, paths), seconds)

"""Single-operator jobs: one building block of the pipeline over the whole tables.

The named pipeline jobs compose these operators; running one on its own is
how a data team checks a step (what a scan yields, what a filter keeps,
what a stream delivers) without the rest of the pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow import schemas
from linkflow.functions import bound_micros, format_day_first, parse_bound, parse_day_first
from linkflow.functions.codecs import payload_text
from linkflow.operators import trajectories as ops
from linkflow.operators.link_stats import compact, in_range, link_stats, max_vspeed_edge, min_vcount_edge, with_stored_time
from linkflow.operators.messages import decode_messages
from linkflow.plans.stats_store import RANGE_END, RANGE_START
from linkflow.schemas import POSITION
from linkflow.session import job_dir, use_utc
from linkflow.sources.tables import link_stat_docs, position_messages, sim_runs, table_path, trajectories
from linkflow.sources.topic import read_topic_stream
from linkflow.streaming.ingest import IngestPaths, read_raw, read_stats, start_ingest
from linkflow.streaming.sinks import StreamTable, run_to_end, start_batches

FIELDS = [f.name for f in POSITION.fields]


def _traj(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return trajectories(spark, sf_dir)


# --- scans, sources and sinks ---------------------------------------------------


def trajectory_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The nine simulator columns plus run_id, read by name with explicit types."""
    return _traj(spark, sf_dir)


def stats_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored statistics rows as a typed table."""
    use_utc(spark)
    return link_stat_docs(spark, sf_dir)


RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
)


def topic_stream_source(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Every record the topic delivers to a stream subscribed from the earliest offset."""
    use_utc(spark)
    root = root or job_dir(spark, "topic_stream_source")
    stream = read_topic_stream(spark, table_path(sf_dir, "position_messages"))
    table = StreamTable(f"{root}/records", RECORD_SCHEMA)
    run_to_end(start_batches(stream, table.write, [table], f"{root}/_checkpoint"))
    return table.read(spark).drop("batch")


def raw_append_sink(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """The raw table the ingest stream appends: every decoded record once, with its bytes."""
    paths = IngestPaths.under(root or job_dir(spark, "raw_append_sink"))
    run_to_end(start_ingest(spark, table_path(sf_dir, "position_messages"), paths, preview=False))
    return read_raw(spark, paths)


def stats_append_sink(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """The statistics rows the ingest stream appends, per micro-batch and unmerged."""
    paths = IngestPaths.under(root or job_dir(spark, "stats_append_sink"))
    run_to_end(start_ingest(spark, table_path(sf_dir, "position_messages"), paths, preview=False))
    cols = ["time", "link", "vcount", "vspeed", "speed_sum", "speed_n", "event_time", "event_date"]
    return read_stats(spark, paths).select(*cols)


def stream_resume(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Start the ingest stream twice on one checkpoint; the second start adds no rows.

    One row per start with the stored raw and statistics row counts.
    """
    paths = IngestPaths.under(root or job_dir(spark, "stream_resume"))
    topic = table_path(sf_dir, "position_messages")
    counts = []
    for start in (1, 2):
        run_to_end(start_ingest(spark, topic, paths, preview=False))
        counts.append((start, read_raw(spark, paths).count(), read_stats(spark, paths).count()))
    return spark.createDataFrame(counts, "start INT, raw_rows BIGINT, stats_rows BIGINT")


# --- projections and filters ------------------------------------------------------


def rename_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trajectories with simulator names replaced by published names."""
    return ops.rename_columns(_traj(spark, sf_dir))


def drop_column(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trajectories without the platoon size column (which must exist)."""
    return ops.drop_column(_traj(spark, sf_dir), "dn", strict=True)


def exclude_waiting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trajectory rows except vehicles still queued at their origin; null links are kept."""
    return ops.exclude_waiting(_traj(spark, sf_dir))


def sample_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trajectory rows on their run's tick grid: t = 0, step, 2*step, ... below duration."""
    rows = ops.with_runs(_traj(spark, sf_dir), sim_runs(spark, sf_dir), ("duration", "step"))
    return rows.where(ops.on_tick_grid(F.col("t"), F.col("duration"), F.col("step"))).drop("duration", "step")


def stamp_event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Trajectory rows with calendar time: run start plus t seconds, and its day-first text."""
    rows = ops.with_runs(_traj(spark, sf_dir), sim_runs(spark, sf_dir), ("start_time",))
    return ops.stamp_event_time(rows, F.col("start_time")).drop("start_time")


def flatten_payload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The eight decoded fields of every record, message metadata discarded."""
    use_utc(spark)
    return decode_messages(position_messages(spark, sf_dir), keep=()).select(*FIELDS)


def time_range_filter(spark: SparkSession, sf_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Stored statistics rows whose parsed time lies in the range, both bounds inclusive."""
    docs = with_stored_time(stats_scan(spark, sf_dir))
    rows = docs.where(in_range("event_time", bound_micros(start), bound_micros(end)))
    lo, hi = parse_bound(start).date(), parse_bound(end).date()
    # The date bounds let a store partitioned by event_date prune partitions.
    return rows.where(F.col("event_date").between(F.lit(lo), F.lit(hi)))


def require_nonempty(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The in-range stored rows, after checking there is at least one (else ``ValueError``)."""
    return schemas.require_nonempty(time_range_filter(spark, sf_dir))


def require_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored rows, after checking ``vcount``, ``vspeed`` and ``link`` exist (else ``ValueError``)."""
    use_utc(spark)
    schemas.require_columns(spark.read.parquet(table_path(sf_dir, "link_stat_docs")))
    return stats_scan(spark, sf_dir)


# --- aggregates ---------------------------------------------------------------------


def _decoded_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    decoded = decode_messages(position_messages(spark, sf_dir), keep=())
    return link_stats(decoded.select("time", "link", "speed"))


def link_vehicle_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Records per (time, link) of the decoded topic; null keys form groups."""
    return _decoded_stats(spark, sf_dir).select("time", "link", "vcount")


def link_mean_speed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean of the non-null speeds per (time, link) of the decoded topic."""
    return _decoded_stats(spark, sf_dir).select("time", "link", "vspeed")


def message_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The number of records on the topic, repeats and bad payloads included."""
    use_utc(spark)
    return position_messages(spark, sf_dir).agg(F.count(F.lit(1)).alias("messages"))


def _range_groups(spark: SparkSession, sf_dir: str, start: str, end: str) -> DataFrame:
    rows = time_range_filter(spark, sf_dir, start, end)
    return compact(rows.drop("event_time", "event_date"))


def min_count_link(spark: SparkSession, sf_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Link and vehicle count of the merged group with the fewest vehicles in the range."""
    g = _range_groups(spark, sf_dir, start, end)
    return g.agg(min_vcount_edge(F.col("event_time")).alias("e")).select("e.link", "e.vcount")


def max_speed_link(spark: SparkSession, sf_dir: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Link and mean speed of the merged group with the highest speed in the range (null and NaN skipped)."""
    g = _range_groups(spark, sf_dir, start, end)
    return g.agg(max_vspeed_edge(F.col("event_time")).alias("e")).select("e.link", "e.vspeed")


# --- ordering and scalar functions ----------------------------------------------------


def sort_by_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Renamed trajectories in ascending simulation time, with a fixed order inside a tick."""
    rows = ops.rename_columns(_traj(spark, sf_dir).drop("dn"))
    return ops.sort_by_time(rows, "time", "run_id", "name", "link", "position", "spacing", "speed", "origin", "destination")


def batch_preview(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` decoded records in topic order: what a batch preview shows."""
    use_utc(spark)
    decoded = decode_messages(position_messages(spark, sf_dir), keep=("partition", "offset"))
    return ops.batch_preview(decoded.select("partition", "offset", *FIELDS), n, ("partition", "offset"))


def bytes_to_string(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record's payload bytes as UTF-8 text."""
    use_utc(spark)
    return position_messages(spark, sf_dir).select("partition", "offset", payload_text("value").alias("text"))


def format_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored time text next to its parsed time written back zero-padded."""
    docs = stats_scan(spark, sf_dir)
    event_time = parse_day_first("time")
    return docs.select("doc_id", "time", event_time.alias("event_time"), format_day_first(event_time).alias("padded"))

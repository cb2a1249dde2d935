"""Fold statistics computed from the topic into the compacted statistics store.

The compacted table is versioned (:mod:`linkflow.sources.tables`): an
upsert writes a new version that adds the increment to every matching
(event_time, link) key and inserts new keys.  Beside each version lie the ids of
the increments and the offsets of the messages it contains.  So each is added once,
however often the job runs and whichever stream stored the messages, and a failed
write leaves the previous version current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.functions import format_day_first
from linkflow.operators.link_stats import compact
from linkflow.plans.stats_store import COMPACT_COLUMNS, PARQUET_MICROS, read_compacted, write_compacted
from linkflow.session import job_dir, scoped_conf, use_utc
from linkflow.sources.tables import latest_version_path, link_stat_docs, new_version_path, path_exists, table_path
from linkflow.streaming.ingest import IngestPaths, batch_stats, start_ingest
from linkflow.streaming.offsets import RANGES, merge_ranges, not_within, offset_ranges
from linkflow.streaming.sinks import StreamTable, run_to_end


def fold_increment(base: DataFrame, increment: DataFrame) -> DataFrame:
    """Add merged topic statistics (time, link, vcount, speed_n, speed_sum, event_time) to compacted groups."""
    b = base.select(
        "event_time",
        "link",
        "vcount",
        "parts",
        "weight",
        F.coalesce(F.col("vspeed") * F.col("weight"), F.lit(0.0)).alias("_amount"),
        "exact",
    )
    inc = (
        increment.where(F.col("event_time").isNotNull())
        .groupBy("event_time", "link")
        .agg(
            F.sum("vcount").alias("vcount"),
            F.sum("speed_n").alias("weight"),
            F.sum(F.coalesce(F.col("speed_sum"), F.lit(0.0))).alias("_amount"),
        )
        .select(
            "event_time",
            "link",
            "vcount",
            F.lit(1).cast("long").alias("parts"),
            "weight",
            "_amount",
            F.lit(True).alias("exact"),
        )
    )
    u = b.unionByName(inc).groupBy("event_time", "link").agg(
        F.sum("vcount").alias("vcount"),
        F.sum("parts").alias("parts"),
        F.sum("weight").alias("weight"),
        F.sum("_amount").alias("_amount"),
        F.bool_and("exact").alias("exact"),
    )
    return u.select(
        "event_time",
        "link",
        format_day_first("event_time").alias("time"),
        F.to_date("event_time").alias("event_date"),
        "vcount",
        "parts",
        "weight",
        F.when(F.col("weight") != 0, F.col("_amount") / F.col("weight")).alias("vspeed"),
        "exact",
    )


def _applied(spark: SparkSession, target: str, what: str, schema: str) -> DataFrame:
    """The ids (``batches``) or offset ranges (``offsets``) that the current version contains."""
    path = f"{target}/_applied/{latest_version_path(spark, target).rsplit('/', 1)[1]}/{what}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _write_next(spark: SparkSession, target: str, increment: DataFrame, batches: DataFrame, offsets: DataFrame) -> None:
    """Write a version with ``increment`` added.  What it contains is written first and counts once that is complete."""
    path = new_version_path(target)
    applied = f"{target}/_applied/{path.rsplit('/', 1)[1]}"
    batches.coalesce(1).write.parquet(f"{applied}/batches")
    offsets.write.parquet(f"{applied}/offsets")
    merged = fold_increment(read_compacted(spark, target), increment)
    with scoped_conf(spark, PARQUET_MICROS):
        merged.repartitionByRange("event_date", "event_time", "link").write.partitionBy("event_date").parquet(path)


def upsert_increment(spark: SparkSession, target: str, increment: DataFrame, increment_id: str) -> DataFrame:
    """Add statistics with the columns of :func:`fold_increment` under an id, once; returns the current table."""
    batches, offsets = _applied(spark, target, "batches", "batch string"), _applied(spark, target, "offsets", RANGES)
    if batches.where(F.col("batch") == increment_id).isEmpty():
        _write_next(spark, target, increment, batches.union(spark.createDataFrame([(increment_id,)], "batch string")), offsets)
    return read_compacted(spark, target)


def upsert_messages(spark: SparkSession, target: str, raw: StreamTable) -> DataFrame:
    """Add the statistics of those stored messages that the table does not contain yet; returns the current table.

    ``raw`` is the raw table of an ingest stream.  Batches that are already contained
    are not read; in others each message is looked up by its offset.
    """
    batches, offsets = _applied(spark, target, "batches", "batch string"), _applied(spark, target, "offsets", RANGES)
    stored = [b["tag"] for b in raw.batch_log().read(spark)["batches"]]
    read = {r["batch"] for r in batches.where(F.col("batch").isin(*stored)).collect()}
    unread = [tag for tag in stored if tag not in read]
    fresh = not_within(raw.read(spark, unread), offsets)
    if not fresh.isEmpty():
        contained = batches.union(spark.createDataFrame([(tag,) for tag in unread], "batch string"))
        _write_next(spark, target, batch_stats(fresh), contained, merge_ranges(offsets.union(offset_ranges(fresh))))
    return read_compacted(spark, target)


def upsert_link_stats(
    spark: SparkSession, sf_dir: str, root: str | None = None, topic: str | None = None
) -> DataFrame:
    """Ingest what is new on the topic and add its statistics to the compacted store.

    The first run on a ``root`` compacts the stored rows; later ones only add new
    messages, so running again changes nothing.
    """
    use_utc(spark)
    root = root or job_dir(spark, "upsert_link_stats")
    target = f"{root}/compacted"
    if not path_exists(spark, f"{target}/_ready"):
        write_compacted(compact(link_stat_docs(spark, sf_dir)), target)
        spark.range(1).write.parquet(f"{target}/_ready")
    paths = IngestPaths.under(f"{root}/ingest")
    run_to_end(start_ingest(spark, topic or table_path(sf_dir, "position_messages"), paths, preview=False))
    return upsert_messages(spark, target, paths.raw).select(*COMPACT_COLUMNS)

"""Jobs over the position topic dump (``position_messages``).

All decoding goes through one JSON parse per record
(:func:`linkflow.operators.messages.decode_messages`).  Aggregations are
keyed so that partial aggregation collapses repeats and hot keys map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkflow.functions import parse_any_json, variant_kind
from linkflow.operators.messages import (
    RECORD_ID,
    classify,
    clean_positions,
    decode_messages,
    dedupe_records,
    is_empty_value,
    lag_seconds,
)
from linkflow.schemas import POSITION
from linkflow.session import job_dir, use_utc
from linkflow.sources.tables import latest_version_path, new_version_path, path_exists, position_messages

# Names of the fields a position message is expected to carry.
EXPECTED_KEYS = [f.name for f in POSITION.fields]
LATE_AFTER_S = 60.0
# Rows stored per gap-search block; bounds the rows any one window task sorts.
OFFSET_BLOCK = 1 << 20


def _records(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return position_messages(spark, sf_dir)


def decode_position_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every record decoded to the eight-field schema, with a ``bad`` flag."""
    decoded = decode_messages(_records(spark, sf_dir))
    return decoded.select("partition", "offset", "timestamp", *EXPECTED_KEYS, "bad")


QUARANTINE_COLUMNS = [
    "partition", "offset", "value", "name", "time", "link", "position", "spacing", "speed", "status", "reason",
]


def split_quarantine(records: DataFrame) -> DataFrame:
    """Decoded and classified records: clean positions and quarantined ones with a reason."""
    return classify(decode_messages(records)).select(*QUARANTINE_COLUMNS)


def quarantine_bad_messages(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Write clean rows and quarantined rows (with their raw bytes) to separate tables.

    Returns both tables read back, as one frame with ``status``.
    """
    rows = split_quarantine(_records(spark, sf_dir))
    target = target or job_dir(spark, "quarantine_bad_messages")
    # One pass over the topic: the two tables are the status=clean and
    # status=quarantined folders, each readable on its own.
    rows.write.partitionBy("status").parquet(target)
    return spark.read.schema(rows.schema).parquet(target).select(*QUARANTINE_COLUMNS)


REASONS = ["empty", "malformed", "bad_type", "missing_time", "missing_link", "bad_time"]


def message_quality_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per topic partition: message counts by decode outcome, offsets and send times."""
    rows = classify(decode_messages(_records(spark, sf_dir)))
    counts = [F.sum(F.when(F.col("reason") == r, 1).otherwise(0)).cast("long").alias(r) for r in REASONS]
    return rows.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(F.col("status") == "clean", 1).otherwise(0)).cast("long").alias("clean"),
        F.sum(F.when(F.col("status") == "quarantined", 1).otherwise(0)).cast("long").alias("quarantined"),
        *counts,
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def dedupe_redelivered_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per (topic, partition, offset); producer retries at new offsets are kept."""
    return dedupe_records(_records(spark, sf_dir))


def offset_gaps(offsets: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Maximal ranges of absent offsets between each partition's first and last offset.

    ``offsets`` holds distinct (partition, offset).  Gaps inside a block of
    ``block`` offsets come from a window over that block; gaps between
    blocks come from a window over per-block bounds, so no task ever sorts
    more than one block or one partition's block list.
    """
    blocked = offsets.withColumn("_block", F.floor(F.col("offset") / block))
    inner = (
        blocked.withColumn("_prev", F.lag("offset").over(Window.partitionBy("partition", "_block").orderBy("offset")))
        .where(F.col("offset") - F.col("_prev") > 1)
        .select("partition", (F.col("_prev") + 1).alias("gap_start"), (F.col("offset") - 1).alias("gap_end"))
    )
    bounds = blocked.groupBy("partition", "_block").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    across = (
        bounds.withColumn("_prev_hi", F.lag("_hi").over(Window.partitionBy("partition").orderBy("_block")))
        .where(F.col("_lo") - F.col("_prev_hi") > 1)
        .select("partition", (F.col("_prev_hi") + 1).alias("gap_start"), (F.col("_lo") - 1).alias("gap_end"))
    )
    return inner.unionByName(across)


def partition_offset_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per partition: rows, distinct offsets, missing and repeated offsets and the gap ranges."""
    records = _records(spark, sf_dir)
    per_offset = records.groupBy("partition", "offset").agg(F.count(F.lit(1)).alias("_n"))
    summary = per_offset.groupBy("partition").agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.sum(F.when(F.col("_n") > 1, 1).otherwise(0)).cast("long").alias("repeated_offsets"),
    )
    gaps = offset_gaps(per_offset.select("partition", "offset"))
    gap_lists = gaps.groupBy("partition").agg(
        F.sort_array(F.collect_list(F.struct("gap_start", "gap_end"))).alias("_gaps")
    )
    text = F.transform(
        "_gaps", lambda g: F.concat(g["gap_start"].cast("string"), F.lit("-"), g["gap_end"].cast("string"))
    )
    out = summary.join(gap_lists, "partition", "left")
    return out.select(
        "partition",
        "rows",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing"),
        "repeated_offsets",
        F.coalesce(text, F.array().cast("array<string>")).alias("gap_ranges"),
    )


def _clean(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_positions(_records(spark, sf_dir))


def message_delivery_lag(spark: SparkSession, sf_dir: str, late_after_s: float = LATE_AFTER_S) -> DataFrame:
    """Delay from stamped time to send time, per partition and send hour."""
    rows = _clean(spark, sf_dir).withColumn("lag_s", lag_seconds("timestamp", "event_time"))
    return rows.groupBy("partition", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("lag_s").alias("mean_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
        F.sum(F.when(F.col("lag_s") > late_after_s, 1).otherwise(0)).cast("long").alias("late"),
        F.sum(F.when(F.col("lag_s") < 0, 1).otherwise(0)).cast("long").alias("early"),
    )


def late_messages(spark: SparkSession, sf_dir: str, threshold_s: float = LATE_AFTER_S) -> DataFrame:
    """Positions delivered more than ``threshold_s`` seconds after their stamped time."""
    rows = _clean(spark, sf_dir).withColumn("lag_s", lag_seconds("timestamp", "event_time"))
    return rows.where(F.col("lag_s") > threshold_s).select(
        "partition", "offset", "name", "link", "time", "event_time", "timestamp", "lag_s"
    )


def messages_per_minute(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages per minute of send time, with empty payloads and distinct payloads."""
    records = _records(spark, sf_dir)
    empty = is_empty_value()
    return records.groupBy(F.date_trunc("minute", "timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(empty, 1).otherwise(0)).cast("long").alias("null_values"),
        F.count_distinct(F.when(~empty, F.col("value"))).alias("distinct_payloads"),
    )


def payload_key_census(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Top-level JSON keys of object payloads with their value types and message counts."""
    records = _records(spark, sf_dir)
    parsed = records.select(parse_any_json("value").alias("_v"))
    objects = parsed.where(variant_kind("_v") == "object").select(
        F.variant_get("_v", "$", "map<string,variant>").alias("_m")
    )
    entries = objects.select(F.explode("_m").alias("field", "_val"))
    typed = entries.select("field", variant_kind("_val").alias("value_type"))
    out = typed.groupBy("field", "value_type").agg(F.count(F.lit(1)).alias("messages"))
    return out.withColumn("expected", F.col("field").isin(*EXPECTED_KEYS))


LATEST_ORDER = ("event_time", "timestamp", "partition", "offset")
LATEST_COLUMNS = ["event_time", "time", "link", "position", "speed", "origin", "destination"]


def latest_positions(clean: DataFrame) -> DataFrame:
    """Latest clean position per exact vehicle name (greatest stamped time, then send order)."""
    named = clean.where(F.col("name").isNotNull())
    best = named.groupBy("name").agg(
        F.max_by(F.struct(*LATEST_COLUMNS), F.struct(*LATEST_ORDER)).alias("_p")
    )
    return best.select("name", *[F.col(f"_p.{c}").alias(c) for c in LATEST_COLUMNS])


def vehicle_last_position(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Current-state table: each vehicle name's latest position, keyed by name.

    A run on an existing ``target`` replaces the position of every vehicle on the
    topic and keeps the others; the result is a new version of the table.
    """
    current = latest_positions(_clean(spark, sf_dir))
    target = target or job_dir(spark, "vehicle_last_position")
    if path_exists(spark, target):
        before = spark.read.schema(current.schema).parquet(latest_version_path(spark, target))
        current = current.union(before.join(current.select("name"), "name", "left_anti").select(current.columns))
    path = new_version_path(target)
    current.write.parquet(path)
    return spark.read.schema(current.schema).parquet(path)


def repeated_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payloads held by two or more distinct records (producer retries)."""
    records = dedupe_records(_records(spark, sf_dir)).where(~is_empty_value())
    sets = records.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.sort_array(F.collect_set("partition")).alias("partitions"),
    )
    return sets.where(F.col("copies") >= 2).select(
        F.col("value").cast("string").alias("value_text"), "copies", "first_ts", "last_ts", "partitions"
    )


def minute_link_stats(clean: DataFrame) -> DataFrame:
    """Per (minute of stamped time, link): count, speeds and distinct vehicle names."""
    speed = F.col("speed").cast("double")
    return clean.groupBy(F.date_trunc("minute", "event_time").alias("minute"), "link").agg(
        F.count(F.lit(1)).alias("vcount"),
        F.count(speed).alias("speed_n"),
        F.avg(speed).alias("vspeed"),
        F.count_distinct("name").alias("distinct_names"),
    )


def message_link_minute_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vehicle count and mean speed per link and minute, from clean messages."""
    return minute_link_stats(_clean(spark, sf_dir))


def approx_busiest_links(spark: SparkSession, sf_dir: str, min_share: float = 0.01) -> DataFrame:
    """Heavy hitters: links carrying at least ``min_share`` of clean messages.

    Counts are computed with a partial aggregate per link (map-side
    combine), which is exact and costs one row per link per task; the total
    comes from a scalar subquery evaluated once.
    """
    clean = _clean(spark, sf_dir).select("link")
    total = clean.agg(F.count(F.lit(1))).scalar()
    counts = clean.groupBy("link").agg(F.count(F.lit(1)).alias("est_messages"))
    return counts.where(F.col("est_messages") >= F.lit(min_share) * total).select(
        "link", "est_messages", (F.col("est_messages") / total).alias("share")
    )


def approx_link_speed_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 1_000) -> DataFrame:
    """10th, 50th and 90th percentile of clean speeds per link (rank error at most 1/accuracy)."""
    clean = _clean(spark, sf_dir).where(F.col("speed").isNotNull() & ~F.isnan("speed"))
    q = clean.groupBy("link").agg(
        F.count(F.lit(1)).alias("speeds"),
        F.percentile_approx("speed", [0.1, 0.5, 0.9], accuracy).alias("_q"),
    )
    return q.select("link", "speeds", *[F.col("_q")[i].cast("float").alias(n) for i, n in enumerate(("p10", "p50", "p90"))])


__all__ = [
    "RECORD_ID",
    "approx_busiest_links",
    "approx_link_speed_quantiles",
    "decode_position_messages",
    "dedupe_redelivered_messages",
    "late_messages",
    "message_delivery_lag",
    "message_link_minute_stats",
    "message_quality_summary",
    "messages_per_minute",
    "partition_offset_audit",
    "payload_key_census",
    "quarantine_bad_messages",
    "repeated_payloads",
    "vehicle_last_position",
]

"""Jobs over the statistics store (``link_stat_docs``).

Every job reads the stored rows, merges split groups with
:func:`linkflow.operators.link_stats.compact` where it needs whole groups,
and reduces them with partial-then-final aggregates, so a hot link or a
hot instant never sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkflow.functions import bound_micros, format_day_first, is_valid_number, weighted_mean
from linkflow.operators.link_stats import (
    compact,
    extremes,
    in_range,
    merged_groups,
    with_stored_time,
)
from linkflow.schemas import require_columns, require_nonempty
from linkflow.session import job_dir, scoped_conf, use_utc
from linkflow.sources.tables import (
    latest_version_path,
    link_stat_docs,
    new_version_path,
    road_links,
    sized_broadcast,
    table_path,
)

# Example range of the original range query: 1 January to 28 June 2024, both inclusive.
RANGE_START = "01/01/2024 00:00:00"
RANGE_END = "28/06/2024 23:59:59"

PARQUET_MICROS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def _docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return link_stat_docs(spark, sf_dir)


def _checked_docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored rows, after checking the stored schema has what the report needs."""
    use_utc(spark)
    require_columns(spark.read.parquet(table_path(sf_dir, "link_stat_docs")))
    return link_stat_docs(spark, sf_dir)


def _by_date_for_write(df: DataFrame) -> DataFrame:
    # Range partitioning keeps each task to few dates (few files) and splits a
    # heavy date over several tasks instead of one.
    return df.repartitionByRange("event_date", "event_time", "link")


def write_compacted(compacted: DataFrame, target: str) -> str:
    """Write a new compaction version under ``target``, partitioned by ``event_date``.

    The new version replaces the previous one for readers
    (:func:`read_compacted`); nothing is appended to older versions.
    """
    spark = compacted.sparkSession
    path = new_version_path(target)
    with scoped_conf(spark, PARQUET_MICROS):
        _by_date_for_write(compacted).write.partitionBy("event_date").parquet(path)
    return path


def read_compacted(spark: SparkSession, target: str) -> DataFrame:
    path = latest_version_path(spark, target)
    return spark.read.schema(COMPACT_SCHEMA).parquet(path).select(*COMPACT_COLUMNS)


COMPACT_SCHEMA = (
    "event_time TIMESTAMP, link STRING, time STRING, vcount BIGINT, parts BIGINT, weight BIGINT, vspeed DOUBLE, "
    "exact BOOLEAN, event_date DATE"
)
COMPACT_COLUMNS = ["event_time", "link", "time", "event_date", "vcount", "parts", "weight", "vspeed", "exact"]


def compact_link_stats(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Merge stored partial rows into one row per (event_time, link) and store the result.

    Writes a new version of the compacted table partitioned by event date
    and returns what was stored.
    """
    docs = _docs(spark, sf_dir)
    target = target or job_dir(spark, "compact_link_stats")
    write_compacted(compact(docs), target)
    return read_compacted(spark, target)


def backfill_stats_event_time(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Rewrite stored rows with parsed ``event_time``/``event_date`` and a ``time_ok`` flag.

    Nothing is dropped.  The table is partitioned by ``event_date`` (bad
    times in the null-date partition) with microsecond timestamps, which
    carry min/max statistics for range pruning.
    """
    docs = with_stored_time(_docs(spark, sf_dir)).withColumn("time_ok", F.col("event_time").isNotNull())
    target = target or job_dir(spark, "backfill_stats_event_time")
    path = new_version_path(target)
    with scoped_conf(spark, PARQUET_MICROS):
        docs.repartitionByRange("event_date", "event_time", "link", "doc_id").write.partitionBy("event_date").parquet(path)
    cols = ["doc_id", "time", "link", "vcount", "vspeed", "speed_sum", "speed_n", "event_time", "event_date", "time_ok"]
    return spark.read.schema(docs.schema).parquet(path).select(*cols)


def stats_in_range(spark: SparkSession, target: str, start: str = RANGE_START, end: str = RANGE_END) -> DataFrame:
    """Rows of a backfilled, date-partitioned store (newest version under ``target``) in a range.

    The date bounds prune ``event_date`` partitions and the time bounds are
    pushed into the Parquet scan, where microsecond timestamps carry the
    min/max statistics that skip row groups.
    """
    from linkflow.functions import parse_bound, timestamp_from_micros

    path = latest_version_path(spark, target)
    rows = spark.read.parquet(path)
    lo, hi = parse_bound(start), parse_bound(end)
    return rows.where(
        F.col("event_date").between(F.lit(lo.date()), F.lit(hi.date()))
        & (F.col("event_time") >= timestamp_from_micros(bound_micros(start)))
        & (F.col("event_time") <= timestamp_from_micros(bound_micros(end)))
    )


SIX = ["time", "link", "vcount", "vspeed", "speed_sum", "speed_n"]


def duplicate_stat_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored rows equal in every field but ``doc_id`` (null equals null, NaN equals NaN).

    Reports each set of two or more rows with its size and sorted doc ids;
    deletes nothing.
    """
    docs = _docs(spark, sf_dir)
    sets = docs.groupBy(*SIX).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("doc_id").alias("first_doc_id"),
        F.sort_array(F.collect_list("doc_id")).alias("doc_ids"),
    )
    return sets.where(F.col("copies") >= 2).select("first_doc_id", *SIX, "copies", "doc_ids")


def stats_store_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of the store per event date (null date for missing or bad times)."""
    docs = with_stored_time(_docs(spark, sf_dir))
    zero = F.lit(0).cast("long")
    padded = format_day_first("event_time")
    per_row = docs.select(
        "event_date",
        F.lit(1).cast("long").alias("rows"),
        F.col("speed_n").isNull().cast("long").alias("legacy_rows"),
        F.col("link").isNull().cast("long").alias("null_link_rows"),
        (F.col("event_time").isNotNull() & (padded != F.col("time"))).cast("long").alias("unpadded_rows"),
        zero.alias("split_groups"),
        zero.alias("copy_rows"),
        (~is_valid_number("vspeed")).cast("long").alias("null_speed_rows"),
    )
    cols = per_row.columns
    splits = (
        docs.groupBy("event_time", "link")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .select(F.to_date("event_time").alias("event_date"), F.lit(1).cast("long").alias("split_groups"))
    )
    copies = (
        docs.groupBy(*SIX)
        .agg(F.count(F.lit(1)).alias("n"), F.first("event_date").alias("event_date"))
        .where(F.col("n") >= 2)
        .select("event_date", (F.col("n") - 1).alias("copy_rows"))
    )

    def widen(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else zero.alias(c) for c in cols])

    union = per_row.unionByName(widen(splits)).unionByName(widen(copies))
    return union.groupBy("event_date").agg(*[F.sum(c).alias(c) for c in cols if c != "event_date"])


def _groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    return compact(_docs(spark, sf_dir))


def link_daily_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily totals per link: merged groups, vehicle records, mean speed and busiest instant."""
    g = merged_groups(_groups(spark, sf_dir))
    return g.groupBy("event_date", "link").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("vcount").alias("vcount_total"),
        weighted_mean("vspeed", "weight", skip_nan=False).alias("vspeed"),
        F.max("vcount").alias("peak_vcount"),
        F.min_by("event_time", F.struct(-F.col("vcount"), F.col("event_time"))).alias("peak_time"),
    )


def link_hour_of_day_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typical hour-of-day pattern per link across all dates."""
    g = merged_groups(_groups(spark, sf_dir)).where(F.col("link").isNotNull())
    return g.groupBy("link", F.hour("event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_distinct("event_date").alias("days"),
        F.avg("vcount").alias("vcount_mean"),
        weighted_mean("vspeed", "weight", skip_nan=False).alias("vspeed"),
    )


def link_extremes_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fewest-vehicle and the fastest link-instant of each date."""
    g = merged_groups(_groups(spark, sf_dir))
    rep = g.groupBy("event_date").agg(
        F.min_by(
            F.struct("link", "vcount", "event_time"),
            F.struct(F.col("vcount"), F.col("event_time"), F.col("link").isNotNull(), F.col("link")),
        ).alias("lo"),
        F.min_by(
            F.struct("link", "vspeed", "event_time"),
            F.when(
                is_valid_number("vspeed"),
                F.struct(-F.col("vspeed"), F.col("event_time"), F.col("link").isNotNull(), F.col("link")),
            ),
        ).alias("hi"),
    )
    return rep.select(
        "event_date",
        F.col("lo.link").alias("min_vcount_link"),
        F.col("lo.vcount").alias("min_vcount"),
        F.col("lo.event_time").alias("min_time"),
        F.col("hi.link").alias("max_vspeed_link"),
        F.col("hi.vspeed").alias("max_vspeed"),
        F.col("hi.event_time").alias("max_time"),
    )


def _hourly_link_speed(g: DataFrame) -> DataFrame:
    """Per (hour_start, link): weighted speed over groups with a usable speed, and vcount."""
    return g.groupBy(F.date_trunc("hour", "event_time").alias("hour_start"), "link").agg(
        weighted_mean("vspeed", "weight").alias("vspeed"),
        F.sum("vcount").alias("vcount"),
    )


def fastest_link_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each clock hour, the link with the highest merged mean speed over that hour."""
    g = merged_groups(_groups(spark, sf_dir)).where(F.col("link").isNotNull())
    hourly = _hourly_link_speed(g).where(F.col("vspeed").isNotNull())
    best = hourly.groupBy("hour_start").agg(
        F.min_by(F.struct("link", "vspeed", "vcount"), F.struct(-F.col("vspeed"), F.col("link"))).alias("b")
    )
    return best.select("hour_start", "b.link", "b.vspeed", "b.vcount")


def _range_micros(start: str, end: str) -> tuple[int, int]:
    return bound_micros(start), bound_micros(end)


def link_totals_in_range(
    spark: SparkSession, sf_dir: str, start: str = RANGE_START, end: str = RANGE_END
) -> DataFrame:
    """Totals per link over merged groups whose time lies in a chronological range."""
    lo, hi = _range_micros(start, end)
    g = _groups(spark, sf_dir).where(in_range("event_time", lo, hi))
    return g.groupBy("link").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("vcount").alias("vcount_total"),
        F.min("vcount").alias("min_vcount"),
        weighted_mean("vspeed", "weight", skip_nan=False).alias("vspeed"),
        F.max(F.when(is_valid_number("vspeed"), F.col("vspeed"))).alias("max_vspeed"),
    )


def link_congestion_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links ranked by merged mean speed relative to free-flow speed."""
    g = _groups(spark, sf_dir)
    links = sized_broadcast(road_links(spark, sf_dir).select("link", "free_flow_speed"))
    g = g.join(links, "link")
    valid = is_valid_number("vspeed")
    per_link = g.groupBy("link", "free_flow_speed").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("vcount").alias("vcount_total"),
        weighted_mean("vspeed", "weight").alias("vspeed"),
        F.sum(F.when(valid, 1).otherwise(0)).alias("_n"),
        F.sum(F.when(valid & (F.col("vspeed") < 0.5 * F.col("free_flow_speed")), 1).otherwise(0)).alias("_slow"),
    )
    per_link = per_link.select(
        "link",
        "groups",
        "vcount_total",
        "vspeed",
        (F.col("vspeed") / F.col("free_flow_speed")).alias("speed_ratio"),
        F.when(F.col("_n") > 0, F.col("_slow") / F.col("_n")).alias("congested_share"),
    )
    # One row per road link at most (the join above bounds it), so one ordered window is small.
    ranked = per_link.where(F.col("speed_ratio").isNotNull()).withColumn(
        "rank", F.rank().over(Window.orderBy("speed_ratio")).cast("long")
    )
    unranked = per_link.where(F.col("speed_ratio").isNull()).withColumn("rank", F.lit(None).cast("long"))
    return ranked.unionByName(unranked)


def congestion_episodes(
    spark: SparkSession, sf_dir: str, ratio: float = 0.5, interval_s: int = 300
) -> DataFrame:
    """Unbroken congested periods of every road link, with their traffic and lowest speed.

    An interval of ``interval_s`` seconds is congested if its mean speed is below
    ``ratio`` of the link's free-flow speed; one without a known speed ends a period.
    """
    links = sized_broadcast(road_links(spark, sf_dir).select("link", "free_flow_speed"))
    groups = merged_groups(_groups(spark, sf_dir)).join(links, "link")
    number = F.floor(F.unix_seconds("event_time") / interval_s).alias("number")
    intervals = groups.groupBy("link", "free_flow_speed", number).agg(
        F.sum("vcount").alias("vcount"), weighted_mean("vspeed", "weight").alias("vspeed")
    )
    congested = intervals.where(F.col("vspeed") < ratio * F.col("free_flow_speed"))
    # Within an episode, the interval's number and its rank grow together.
    rank = F.row_number().over(Window.partitionBy("link").orderBy("number"))
    episodes = congested.withColumn("episode", F.col("number") - rank).groupBy("link", "episode")
    at = lambda n: F.timestamp_seconds(n * interval_s)
    return episodes.agg(
        at(F.min("number")).alias("start_time"),
        at(F.max("number") + 1).alias("end_time"),
        F.count(F.lit(1)).alias("intervals"),
        F.sum("vcount").alias("vcount_total"),
        F.min("vspeed").alias("min_vspeed"),
    ).drop("episode")


def link_speed_anomalies(spark: SparkSession, sf_dir: str, threshold: float = 3.0, min_days: int = 3) -> DataFrame:
    """Link-hours whose merged speed departs strongly from the link's usual speed at that hour."""
    g = merged_groups(_groups(spark, sf_dir)).where(F.col("link").isNotNull())
    hourly = _hourly_link_speed(g).where(F.col("vspeed").isNotNull())
    w = Window.partitionBy("link", F.hour("hour_start"))
    stats = hourly.select(
        "link",
        "hour_start",
        "vspeed",
        F.avg("vspeed").over(w).alias("mean"),
        F.stddev_pop("vspeed").over(w).alias("sd"),
        F.count(F.lit(1)).over(w).alias("_days"),
    )
    scored = stats.where((F.col("sd") > 0) & (F.col("_days") >= min_days)).withColumn(
        "z", (F.col("vspeed") - F.col("mean")) / F.col("sd")
    )
    return scored.where(F.abs("z") >= threshold).select("link", "hour_start", "vspeed", "mean", "sd", "z")


def peak_hour_per_link(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per link, the hour of day with the most vehicle records (ties: earliest hour)."""
    g = merged_groups(_groups(spark, sf_dir)).where(F.col("link").isNotNull())
    hourly = g.groupBy("link", F.hour("event_time").alias("hour")).agg(F.sum("vcount").alias("vcount_total"))
    best = hourly.groupBy("link").agg(
        F.min_by(F.struct("hour", "vcount_total"), F.struct(-F.col("vcount_total"), F.col("hour"))).alias("b"),
        F.sum("vcount_total").alias("_all"),
    )
    return best.select(
        "link",
        F.col("b.hour").alias("peak_hour"),
        F.col("b.vcount_total").alias("vcount_total"),
        (F.col("b.vcount_total") / F.col("_all")).alias("share"),
    )


def link_extremes_report(
    spark: SparkSession, sf_dir: str, start: str = RANGE_START, end: str = RANGE_END
) -> DataFrame:
    """Range report over merged groups: fewest-vehicle and fastest link-instants.

    Bounds are day-first text, both inclusive, compared chronologically;
    bad bound text, a store without ``vcount``/``vspeed``/``link`` and an
    empty range raise ``ValueError``.
    """
    lo, hi = _range_micros(start, end)
    docs = _checked_docs(spark, sf_dir)
    rows = with_stored_time(docs).where(in_range("event_time", lo, hi))
    require_nonempty(rows)
    groups = compact(rows.drop("event_time", "event_date"))
    return extremes(groups, F.col("event_time"))


def link_extremes_reference_parity(
    spark: SparkSession, sf_dir: str, start: str = RANGE_START, end: str = RANGE_END
) -> DataFrame:
    """The range query as originally written: time text compared as strings, no merging.

    Bounds are parsed and written back zero-padded; a stored row is in range
    when its text lies between them.  Each stored row is its own candidate.
    """
    from linkflow.functions import parse_bound

    lo = parse_bound(start).strftime("%d/%m/%Y %H:%M:%S")
    hi = parse_bound(end).strftime("%d/%m/%Y %H:%M:%S")
    docs = _checked_docs(spark, sf_dir)
    rows = docs.where((F.col("time") >= F.lit(lo)) & (F.col("time") <= F.lit(hi)))
    require_nonempty(rows)
    return extremes(rows, F.col("time"))

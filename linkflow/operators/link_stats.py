"""Per-(time, link) statistics: aggregation, merging of partial rows and extremes.

Statistics are written per micro-batch, so one (time, link) group can be
stored as several partial rows.  A mean of means is wrong and a
vcount-weighted mean is wrong when speeds are missing, so rows carry
``speed_sum`` and ``speed_n`` and are merged on read.  Rows from the older
writer lack those two fields; they are weighted by ``vcount`` when their
mean is finite.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.functions import finite, format_day_first, is_valid_number, parse_day_first


def link_stats(positions: DataFrame, keys: tuple[str, ...] = ("time", "link")) -> DataFrame:
    """Vehicle count and mean speed per group of decoded positions.

    ``vcount`` counts rows (repeats and null speeds included); ``vspeed`` is
    the mean of non-null speeds widened from 32-bit floats; ``speed_sum``
    and ``speed_n`` make partial rows mergeable.  Null keys form groups.
    """
    speed = F.col("speed").cast("double")
    return positions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("vcount"),
        F.avg(speed).alias("vspeed"),
        F.sum(speed).alias("speed_sum"),
        F.count(speed).alias("speed_n"),
    )


def merge_partials(stats: DataFrame, keys: tuple[str, ...] = ("time", "link")) -> DataFrame:
    """Fold partial rows that all carry ``speed_sum`` and ``speed_n`` into one row per group."""
    merged = stats.groupBy(*keys).agg(
        F.sum("vcount").alias("vcount"),
        F.sum("speed_n").alias("speed_n"),
        F.sum("speed_sum").alias("speed_sum"),
    )
    return merged.withColumn("vspeed", F.when(F.col("speed_n") > 0, F.col("speed_sum") / F.col("speed_n")))


def stored_weight(vcount: str = "vcount", vspeed: str = "vspeed", speed_n: str = "speed_n") -> Column:
    """Weight of a stored row: ``speed_n``, or for older rows ``vcount`` when the mean is finite."""
    legacy = F.col(speed_n).isNull()
    return F.when(legacy, F.when(finite(vspeed), F.col(vcount)).otherwise(F.lit(0))).otherwise(F.col(speed_n)).cast("long")


def stored_amount(
    vcount: str = "vcount", vspeed: str = "vspeed", speed_sum: str = "speed_sum", speed_n: str = "speed_n"
) -> Column:
    """Speed total of a stored row, consistent with :func:`stored_weight`."""
    legacy = F.col(speed_n).isNull()
    old = F.when(finite(vspeed), F.col(vspeed) * F.col(vcount)).otherwise(F.lit(0.0))
    new = F.when(F.col(speed_n) == 0, F.lit(0.0)).otherwise(F.col(speed_sum))
    return F.when(legacy, old).otherwise(new).cast("double")


def with_stored_time(docs: DataFrame) -> DataFrame:
    """Add ``event_time`` (day-first text, UTC; null when absent or invalid) and ``event_date``."""
    return docs.withColumn("event_time", parse_day_first("time")).withColumn("event_date", F.to_date("event_time"))


def compact(docs: DataFrame) -> DataFrame:
    """One row per (event_time, link) from stored partial rows; every stored row counts.

    Columns: event_time, link, time, event_date, vcount, parts, weight,
    vspeed, exact.  ``exact`` is true when every merged row carried
    ``speed_n``.  Null event_time and null link form their own groups.
    """
    rows = with_stored_time(docs).select(
        "event_time",
        "link",
        "vcount",
        stored_weight().alias("_w"),
        stored_amount().alias("_a"),
        F.col("speed_n").isNotNull().alias("_exact"),
    )
    grouped = rows.groupBy("event_time", "link").agg(
        F.sum("vcount").alias("vcount"),
        F.count(F.lit(1)).alias("parts"),
        F.sum("_w").alias("weight"),
        F.sum("_a").alias("_amount"),
        F.bool_and("_exact").alias("exact"),
    )
    return grouped.select(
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


def in_range(event_time: str, start_micros: int, end_micros: int) -> Column:
    """Chronological, both bounds inclusive; null times are never in range."""
    c = F.unix_micros(F.col(event_time))
    return (c >= F.lit(start_micros)) & (c <= F.lit(end_micros))


def _link_order(link: Column) -> list[Column]:
    # link ascending with null first
    return [link.isNotNull(), link]


def min_vcount_edge(time_key: Column, link: str = "link", vcount: str = "vcount") -> Column:
    """Aggregate: ``{link, vcount}`` of the row with the fewest vehicles.

    Ties go to the earliest ``time_key``, then link ascending with null first.
    """
    value = F.struct(F.col(link).alias("link"), F.col(vcount).alias("vcount"))
    order = F.struct(F.col(vcount), time_key, *_link_order(F.col(link)))
    return F.min_by(value, order)


def max_vspeed_edge(time_key: Column, link: str = "link", vspeed: str = "vspeed") -> Column:
    """Aggregate: ``{link, vspeed}`` of the row with the highest mean speed.

    Null and NaN speeds are no candidates; with none, the result is null.
    Ties as in :func:`min_vcount_edge`.
    """
    value = F.struct(F.col(link).alias("link"), F.col(vspeed).alias("vspeed"))
    order = F.when(is_valid_number(vspeed), F.struct(-F.col(vspeed), time_key, *_link_order(F.col(link))))
    return F.min_by(value, order)


def extremes(groups: DataFrame, time_key: Column) -> DataFrame:
    """The report: one row of ``min_vcount_edge`` and ``max_vspeed_edge``."""
    return groups.agg(
        min_vcount_edge(time_key).alias("min_vcount_edge"),
        max_vspeed_edge(time_key).alias("max_vspeed_edge"),
    )


def merged_groups(compacted: DataFrame) -> DataFrame:
    """Compacted groups with a known time (the input of the daily and hourly rollups)."""
    return compacted.where(F.col("event_time").isNotNull())

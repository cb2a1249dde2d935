"""Trips followed live: one row per vehicle trip, kept up to date by the topic's micro-batches.

A trip is an interval of times at which a vehicle was seen.  Every micro-batch stores the
intervals it adds.  Intervals of one vehicle that overlap or lie close together are one
trip, so the table means the same in whatever order and batches the positions arrive, and
a late position that closes a gap joins two trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkflow.operators.messages import clean_positions
from linkflow.schemas import TRIP_END
from linkflow.session import job_dir, use_utc
from linkflow.sources.tables import table_path
from linkflow.sources.topic import read_topic_stream
from linkflow.streaming.sinks import StreamTable, run_to_end, start_batches

# A vehicle that is not seen for longer has begun a new trip.
LONGEST_GAP_S = 300
VEHICLE = ("name", "origin", "destination")
TRIP_SCHEMA = (
    "name STRING, origin STRING, destination STRING, depart_time TIMESTAMP, last_time TIMESTAMP, "
    "arrived BOOLEAN, links ARRAY<STRING>, ticks ARRAY<TIMESTAMP>"
)


def join_intervals(intervals: DataFrame, gap_s: int = LONGEST_GAP_S) -> DataFrame:
    """One row for every trip that the intervals of a vehicle make up."""
    order = Window.partitionBy(*VEHICLE).orderBy("depart_time", "last_time")
    seen_until = F.max("last_time").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("depart_time") - F.unix_micros(seen_until)
    numbered = intervals.withColumn("opens", F.when(gap <= gap_s * 1_000_000, 0).otherwise(1))
    numbered = numbered.withColumn("trip", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    distinct = lambda c: F.array_distinct(F.flatten(F.collect_list(c))).alias(c)
    return (
        numbered.groupBy(*VEHICLE, "trip")
        .agg(
            F.min("depart_time").alias("depart_time"),
            F.max("last_time").alias("last_time"),
            F.bool_or("arrived").alias("arrived"),
            distinct("links"),
            distinct("ticks"),
        )
        .drop("trip")
    )


def batch_intervals(records: DataFrame, gap_s: int = LONGEST_GAP_S) -> DataFrame:
    """The trips, or parts of trips, that a batch of topic records shows."""
    known = [F.col(c).isNotNull() for c in VEHICLE]
    clean = clean_positions(records).where(known[0] & known[1] & known[2])
    # Repeats of a position collapse before anything is ordered.
    ticks = clean.groupBy(*VEHICLE, "event_time").agg(F.collect_set("link").alias("seen"))
    points = ticks.select(
        *VEHICLE,
        F.col("event_time").alias("depart_time"),
        F.col("event_time").alias("last_time"),
        F.array_contains("seen", TRIP_END).alias("arrived"),
        F.array_remove("seen", TRIP_END).alias("links"),
        F.array("event_time").alias("ticks"),
    )
    return join_intervals(points, gap_s)


def trip_table(location: str, gap_s: int = LONGEST_GAP_S) -> StreamTable:
    return StreamTable(location, TRIP_SCHEMA, fold=lambda rows: join_intervals(rows, gap_s))


def start_vehicle_trips(
    stream: DataFrame, location: str, checkpoint: str, gap_s: int = LONGEST_GAP_S, **how
) -> StreamingQuery:
    """Keep the trips of all vehicles in the table at ``location``."""
    table = trip_table(location, gap_s)
    return start_batches(stream, lambda batch, tag: table.write(batch_intervals(batch, gap_s), tag), [table], checkpoint, **how)


def current_trips(spark: SparkSession, location: str, gap_s: int = LONGEST_GAP_S) -> DataFrame:
    """One row per trip, those still under way included."""
    return join_intervals(trip_table(location).read(spark), gap_s).select(
        *VEHICLE,
        "depart_time",
        "last_time",
        F.timestamp_diff("SECOND", "depart_time", "last_time").alias("travel_s"),
        "arrived",
        F.size("links").cast("long").alias("links"),
        F.size("ticks").cast("long").alias("ticks"),
    )


def stream_vehicle_trips(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """Follow the trips on the whole topic: departure, last position, travel time and arrival."""
    use_utc(spark)
    root = root or job_dir(spark, "stream_vehicle_trips")
    stream = read_topic_stream(spark, table_path(sf_dir, "position_messages"))
    run_to_end(start_vehicle_trips(stream, f"{root}/trips", f"{root}/_checkpoint"))
    return current_trips(spark, f"{root}/trips")

"""Trip-level operators: link traversals, trip times and stops.

A trip is (run_id, name).  Rows are first collapsed to one row per (trip,
tick, link), which removes repeats and bounds every trip to at most one row
per tick and link; only then do windows order a trip's rows.  Windows are
partitioned by trip, never by link, so the hot link cannot concentrate in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkflow.functions import is_valid_number
from linkflow.operators.trajectories import road_flags, with_runs
from linkflow.schemas import TRIP_END, WAITING

TRIP = ["run_id", "name"]


def trip_rows(traj: DataFrame, runs: DataFrame, links: DataFrame) -> DataFrame:
    """Rows of known runs with 0 <= t < duration, with ``step``, ``start_time`` and ``is_road``."""
    rows = with_runs(traj, runs, ("start_time", "duration", "step"))
    rows = rows.where((F.col("t") >= 0) & (F.col("t") < F.col("duration")))
    return road_flags(rows, links)


def tick_links(rows: DataFrame) -> DataFrame:
    """One row per (trip, t, link) for non-null links, with speed totals of its rows."""
    ok = is_valid_number("v")
    # The collapse aggregates map-side first, so repeated rows (however many
    # copies) shrink to one row before the shuffle.
    return (
        rows.where(F.col("link").isNotNull())
        .groupBy(*TRIP, "t", "link", "is_road", "step")
        .agg(
            F.sum(F.when(ok, F.col("v"))).alias("_vsum"),
            F.count(F.when(ok, F.col("v"))).alias("_vn"),
        )
    )


def traversals(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Continuous stays of a trip on one road link, numbered by ``seq`` from 1.

    Rows are ordered by t then link; a row on another link or a label ends a
    stay.  Adds road attributes and the next traversal's link and from-node.
    """
    ticks = tick_links(rows)
    order = Window.partitionBy(*TRIP).orderBy("t", "link")
    prev = F.lag("link").over(order)
    starts = ticks.withColumn("_start", (F.col("is_road") & (prev.isNull() | (prev != F.col("link")))).cast("int"))
    numbered = starts.withColumn(
        "seq", F.sum("_start").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    ).where(F.col("is_road"))
    stays = numbered.groupBy(*TRIP, "seq").agg(
        F.first("link").alias("link"),
        F.min("t").alias("entry_t"),
        F.max("t").alias("exit_t"),
        F.count(F.lit(1)).alias("ticks"),
        F.first("step").alias("_step"),
        F.sum("_vsum").alias("_vsum"),
        F.sum("_vn").alias("_vn"),
    )
    stays = stays.select(
        *TRIP,
        "seq",
        "link",
        "entry_t",
        "exit_t",
        "ticks",
        (F.col("exit_t") - F.col("entry_t") + F.col("_step")).alias("dwell_s"),
        F.when(F.col("_vn") > 0, F.col("_vsum") / F.col("_vn")).alias("mean_speed"),
    )
    from linkflow.sources.tables import sized_broadcast

    attrs = sized_broadcast(links.select("link", "from_node", "to_node", "length", "free_flow_speed"))
    stays = stays.join(attrs, "link")
    nxt = Window.partitionBy(*TRIP).orderBy("seq")
    return stays.withColumn("next_link", F.lead("link").over(nxt)).withColumn(
        "next_from_node", F.lead("from_node").over(nxt)
    )


TRAVERSAL_COLUMNS = ["run_id", "name", "seq", "link", "entry_t", "exit_t", "ticks", "dwell_s", "mean_speed"]


def trip_times(rows: DataFrame) -> DataFrame:
    """Per trip: origin, destination, waiting, departure, arrival, travel time, links visited.

    ``orig`` and ``dest`` are the trip's most frequent values (ties to the
    smallest text).  One aggregation keyed by the trip: the distinct waiting
    ticks and road links are per-trip sets, bounded by the trip's own ticks
    and combined map-side, so the rows cross the network once.
    """
    on_road = F.col("is_road")
    g = rows.groupBy(*TRIP).agg(
        F.mode("orig", True).alias("orig"),
        F.mode("dest", True).alias("dest"),
        F.first("step").alias("_step"),
        F.first("start_time").alias("start_time"),
        F.size(F.collect_set(F.when(F.col("link") == WAITING, F.col("t")))).alias("_wait"),
        F.min(F.when(on_road, F.col("t"))).alias("depart_t"),
        F.min(F.when(F.col("link") == TRIP_END, F.col("t"))).alias("arrive_t"),
        F.size(F.collect_set(F.when(on_road, F.col("link")))).cast("long").alias("links"),
    )
    return g.select(
        *TRIP,
        "orig",
        "dest",
        (F.col("_step") * F.col("_wait")).cast("long").alias("waiting_s"),
        "depart_t",
        "arrive_t",
        (F.col("arrive_t") - F.col("depart_t")).alias("travel_s"),
        F.col("arrive_t").isNotNull().alias("completed"),
        "links",
        "start_time",
    )


TRIP_TIME_COLUMNS = ["run_id", "name", "orig", "dest", "waiting_s", "depart_t", "arrive_t", "travel_s", "completed", "links"]


def stops(rows: DataFrame) -> DataFrame:
    """Maximal runs of consecutive grid ticks a trip spends with all rows at speed zero on one link."""
    on_grid = (F.col("step") > 0) & (F.col("t") % F.col("step") == 0)
    per_tick = (
        rows.where(F.col("is_road") & on_grid)
        .groupBy(*TRIP, "link", "t", "step")
        .agg(F.bool_and(F.coalesce(F.col("v") == 0, F.lit(False))).alias("_zero"), F.min("x").alias("_x"))
        .where(F.col("_zero"))
    )
    order = Window.partitionBy(*TRIP, "link").orderBy("t")
    island = (F.col("t") / F.col("step")).cast("long") - F.row_number().over(order)
    g = per_tick.withColumn("_island", island).groupBy(*TRIP, "link", "_island").agg(
        F.min("t").alias("start_t"),
        F.max("t").alias("end_t"),
        F.first("step").alias("_step"),
        F.min_by("_x", "t").alias("position"),
    )
    return g.select(
        *TRIP,
        "start_t",
        "link",
        "end_t",
        (F.col("end_t") - F.col("start_t") + F.col("_step")).alias("stop_s"),
        "position",
    )

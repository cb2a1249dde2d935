"""Trip analytics from recordings: traversals, trip times, routes, turns, stops and delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkflow.operators.quantiles import histogram_summary
from linkflow.operators.trips import (
    TRAVERSAL_COLUMNS,
    TRIP,
    TRIP_TIME_COLUMNS,
    stops,
    traversals,
    trip_rows,
    trip_times,
)
from linkflow.session import use_utc
from linkflow.sources.tables import road_links, sim_runs, sized_broadcast, trajectories


def _inputs(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    links = road_links(spark, sf_dir)
    rows = trip_rows(trajectories(spark, sf_dir), sim_runs(spark, sf_dir), links)
    return rows, links


def all_traversals(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows, links = _inputs(spark, sf_dir)
    return traversals(rows, links)


def link_traversals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each continuous stay of a vehicle on one link: entry, exit, ticks, dwell and speed."""
    return all_traversals(spark, sf_dir).select(*TRAVERSAL_COLUMNS)


def traversal_times(trav: DataFrame, links: DataFrame) -> DataFrame:
    """Per road link: traversal count, mean and exact median / 95th percentile dwell.

    Count, mean and percentiles come from one (link, dwell) histogram, so the
    traversals are computed once.
    """
    summary = histogram_summary(
        trav.select("link", "dwell_s"), ["link"], "dwell_s", {"p50_s": 0.5, "p95_s": 0.95}, {"_dwell": F.col("dwell_s")}
    )
    attrs = sized_broadcast(links.select("link", (F.col("length") / F.col("free_flow_speed")).alias("free_flow_s")))
    out = summary.join(attrs, "link")
    mean_s = F.col("_dwell") / F.col("_rows")
    return out.select(
        "link",
        F.col("_rows").alias("traversals"),
        mean_s.alias("mean_s"),
        "p50_s",
        "p95_s",
        "free_flow_s",
        (mean_s / F.col("free_flow_s")).alias("delay_ratio"),
    )


def link_mean_traversal_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean, median and 95th percentile traversal time per link against free-flow time."""
    rows, links = _inputs(spark, sf_dir)
    return traversal_times(traversals(rows, links), links)


def link_turn_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movements from each link directly onto the next, per run."""
    trav = all_traversals(spark, sf_dir).where(F.col("next_link").isNotNull())
    g = trav.groupBy(
        "run_id",
        F.col("link").alias("from_link"),
        F.col("next_link").alias("to_link"),
        F.col("to_node").alias("via_node"),
        "next_from_node",
    ).agg(F.count(F.lit(1)).alias("movements"), F.count_distinct("name").alias("vehicles"))
    return g.select(
        "run_id",
        "from_link",
        "to_link",
        "movements",
        "vehicles",
        "via_node",
        (F.col("via_node") == F.col("next_from_node")).alias("connected"),
    )


def vehicle_trip_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per trip: departure, arrival, waiting and travel time, links visited."""
    rows, _ = _inputs(spark, sf_dir)
    return trip_times(rows).select(*TRIP_TIME_COLUMNS)


def routes(trav: DataFrame, times: DataFrame) -> DataFrame:
    per_trip = trav.groupBy(*TRIP).agg(
        F.sort_array(F.collect_list(F.struct("seq", "link"))).alias("_r"),
        F.min_by("from_node", "seq").alias("_first_from"),
        F.max_by("to_node", "seq").alias("_last_to"),
        F.bool_and(F.col("next_from_node").isNull() | (F.col("to_node") == F.col("next_from_node"))).alias(
            "connected"
        ),
    )
    j = per_trip.join(times.select(*TRIP, "orig", "dest"), TRIP)
    return j.select(
        *TRIP,
        F.transform("_r", lambda r: r["link"]).alias("route"),
        F.size("_r").alias("n_links"),
        (F.col("_first_from") == F.col("orig")).alias("starts_at_orig"),
        (F.col("_last_to") == F.col("dest")).alias("ends_at_dest"),
        "connected",
        "orig",
        "dest",
    )


ROUTE_COLUMNS = ["run_id", "name", "route", "n_links", "starts_at_orig", "ends_at_dest", "connected"]


def vehicle_routes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ordered links each vehicle traversed, checked against origin, destination and network."""
    rows, links = _inputs(spark, sf_dir)
    return routes(traversals(rows, links), trip_times(rows)).select(*ROUTE_COLUMNS)


def trip_delay_vs_free_flow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per completed trip: delay over the free-flow time of the route actually driven."""
    rows, links = _inputs(spark, sf_dir)
    trav = traversals(rows, links)
    free = trav.groupBy(*TRIP).agg(F.sum(F.col("length") / F.col("free_flow_speed")).alias("free_flow_s"))
    done = trip_times(rows).where(F.col("completed")).select(*TRIP, "travel_s")
    j = done.join(free, TRIP)
    return j.select(
        *TRIP,
        "travel_s",
        "free_flow_s",
        (F.col("travel_s") - F.col("free_flow_s")).alias("delay_s"),
        (F.col("travel_s") / F.col("free_flow_s")).alias("delay_ratio"),
    )


def od_trip_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Origin-destination matrix: trips, completion, travel and waiting times.

    Counts, means and the exact 95th percentile come from one histogram of
    completed travel times per pair, so trip times are computed once.
    """
    rows, _ = _inputs(spark, sf_dir)
    times = trip_times(rows)
    done = F.col("completed")
    summary = histogram_summary(
        times.select("orig", "dest", "completed", "travel_s", "waiting_s", F.when(done, F.col("travel_s")).alias("_tv")),
        ["orig", "dest"],
        "_tv",
        {"p95_travel_s": 0.95},
        {"_completed": done.cast("long"), "_travel": F.when(done, F.col("travel_s")), "_wait": F.col("waiting_s")},
    )
    return summary.select(
        "orig",
        "dest",
        F.col("_rows").alias("trips"),
        F.col("_completed").alias("completed"),
        (F.col("_completed") / F.col("_rows")).alias("completion_rate"),
        F.when(F.col("_values") > 0, F.col("_travel") / F.col("_values")).alias("mean_travel_s"),
        "p95_travel_s",
        (F.col("_wait") / F.col("_rows")).alias("mean_waiting_s"),
    )


def vehicle_stops(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop episodes: consecutive grid ticks at speed zero on one link, with duration and place."""
    rows, _ = _inputs(spark, sf_dir)
    return stops(rows)


def od_route_choice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Routes driven between each origin and destination, with their shares and travel times.

    Completed trips with at least one traversal, grouped by (orig, dest,
    route); ``share`` is the route's part of the pair's completed trips.
    Routes per pair are few, so the share window stays small.
    """
    rows, links = _inputs(spark, sf_dir)
    times = trip_times(rows)
    done = times.where(F.col("completed")).select(*TRIP, "travel_s")
    r = routes(traversals(rows, links), times).join(done, TRIP)
    g = r.groupBy("orig", "dest", "route").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("travel_s").alias("mean_travel_s"),
        F.min("travel_s").alias("min_travel_s"),
        F.first("n_links").alias("n_links"),
    )
    pair = Window.partitionBy("orig", "dest")
    return g.withColumn("share", F.col("trips") / F.sum("trips").over(pair)).select(
        "orig", "dest", "route", "n_links", "trips", "share", "mean_travel_s", "min_travel_s"
    )


def scenario_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per scenario: runs, trips, completion, network mean speed and delay over free flow.

    Network speed is the mean of valid speeds over published rows on road
    links; delay figures cover completed trips with at least one traversal.
    """
    from linkflow.operators.trajectories import on_tick_grid

    rows, links = _inputs(spark, sf_dir)
    runs = sim_runs(spark, sf_dir).select("run_id", "scenario")
    pub = on_tick_grid(F.col("t"), F.col("duration"), F.col("step")) & F.col("is_road")
    speed = rows.where(pub & F.col("v").isNotNull() & ~F.isnan("v")).groupBy("run_id").agg(
        F.sum("v").alias("_vsum"), F.count(F.lit(1)).alias("_vn")
    )
    times = trip_times(rows)
    trav = traversals(rows, links)
    free = trav.groupBy(*TRIP).agg(F.sum(F.col("length") / F.col("free_flow_speed")).alias("_free"))
    per_trip = times.join(free, TRIP, "left")
    per_run = per_trip.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("_trips"),
        F.sum(F.col("completed").cast("long")).alias("_done"),
        F.sum(F.when(F.col("completed") & F.col("_free").isNotNull(), F.col("travel_s"))).alias("_travel"),
        F.sum(F.when(F.col("completed") & F.col("_free").isNotNull(), F.col("_free"))).alias("_freesum"),
        F.count(F.when(F.col("completed") & F.col("_free").isNotNull(), F.lit(1))).alias("_measured"),
    )
    j = runs.join(per_run, "run_id", "left").join(speed, "run_id", "left")
    g = j.groupBy("scenario").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("_trips"), F.lit(0)).cast("long").alias("trips"),
        F.coalesce(F.sum("_done"), F.lit(0)).cast("long").alias("completed"),
        F.sum("_vsum").alias("_vsum"),
        F.sum("_vn").alias("_vn"),
        F.sum("_travel").alias("_travel"),
        F.sum("_freesum").alias("_freesum"),
        F.sum("_measured").alias("_measured"),
    )
    return g.select(
        "scenario",
        "runs",
        "trips",
        "completed",
        F.when(F.col("trips") > 0, F.col("completed") / F.col("trips")).alias("completion_rate"),
        F.when(F.col("_vn") > 0, F.col("_vsum") / F.col("_vn")).alias("mean_speed"),
        F.when(F.col("_measured") > 0, F.col("_travel") / F.col("_measured")).alias("mean_travel_s"),
        F.when(F.col("_measured") > 0, (F.col("_travel") - F.col("_freesum")) / F.col("_measured")).alias("mean_delay_s"),
        F.when(F.col("_freesum") > 0, F.col("_travel") / F.col("_freesum")).alias("delay_ratio"),
    )


def link_travel_time_reliability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Travel-time reliability per road link from its traversal times.

    ``buffer_index`` = (95th percentile - mean) / mean: the extra time a
    driver must allow to arrive on time 95% of the time.
    ``planning_time_index`` = 95th percentile / free-flow time.
    """
    times = link_mean_traversal_time(spark, sf_dir)
    return times.select(
        "link",
        "traversals",
        "mean_s",
        "p95_s",
        "free_flow_s",
        ((F.col("p95_s") - F.col("mean_s")) / F.col("mean_s")).alias("buffer_index"),
        (F.col("p95_s") / F.col("free_flow_s")).alias("planning_time_index"),
    )

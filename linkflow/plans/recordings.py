"""Jobs over recorded trajectories (``trajectories``, ``sim_runs``, ``road_links``).

Run parameters and road attributes are joined through size-checked
broadcasts (:func:`linkflow.sources.tables.sized_broadcast`), so the large
trajectory table is never shuffled for a join; grouping keys include the
tick or the vehicle, which spreads the hot link over many groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkflow.functions import is_valid_number, seconds_after
from linkflow.operators.link_stats import extremes, in_range
from linkflow.operators.quantiles import histogram_summary
from linkflow.operators.trajectories import (
    on_tick_grid,
    publishable,
    rename_columns,
    road_flags,
    to_messages,
    with_runs,
)
from linkflow.schemas import TRAJECTORY, TRIP_END, WAITING, require_nonempty
from linkflow.session import job_dir, use_utc
from linkflow.sources.tables import road_links, scan_order, sim_runs, sized_broadcast, trajectories
from linkflow.sources.topic import write_topic
from linkflow.streaming.replay import replay_run

TOPIC = "vehicle_positions"
TRAJECTORY_COLUMNS = [f.name for f in TRAJECTORY.fields]
# Up to this many shuffle partitions Spark writes rows straight to files, without gathering them in memory first.
DIRECT_TASKS = 200


def _traj(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return trajectories(spark, sf_dir)


def _published(spark: SparkSession, sf_dir: str) -> DataFrame:
    return publishable(_traj(spark, sf_dir), sim_runs(spark, sf_dir))


MESSAGE_COLUMNS = ["run_id", "t", "name", "origin", "destination", "time", "link", "position", "spacing", "speed", "value"]


def publish_positions(
    spark: SparkSession, sf_dir: str, topic_dir: str | None = None, topic: str = TOPIC
) -> DataFrame:
    """Publish recordings as position messages: one unkeyed JSON record per published row.

    Records go to a folder of value-only records, range-partitioned and
    sorted by (run_id, t) so that each run's messages are in tick order;
    the job commits (flushes) before returning the message rows.
    """
    messages = to_messages(_published(spark, sf_dir)).select(*MESSAGE_COLUMNS)
    write_topic(messages, topic_dir or job_dir(spark, f"topic-{topic}"), order=("run_id", "t"))
    return messages


def trajectory_link_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vehicle count and mean speed per run, simulation second and link, from published rows."""
    rows = _published(spark, sf_dir)
    speed = F.col("v").cast("float").cast("double")
    return rows.groupBy("run_id", "t", "link", "event_time").agg(
        F.count(F.lit(1)).alias("vcount"),
        F.count(speed).alias("speed_n"),
        F.avg(speed).alias("vspeed"),
    )


def end_to_end_link_extremes(
    spark: SparkSession, sf_dir: str, start: str = "01/01/2024 00:00:00", end: str = "28/06/2024 23:59:59"
) -> DataFrame:
    """The whole pipeline in batch: publish rules, statistics per (time, link), range report.

    Rows of different runs at the same instant and link share a group.  An
    empty range raises ``ValueError``.
    """
    from linkflow.functions import bound_micros

    lo, hi = bound_micros(start), bound_micros(end)
    rows = _published(spark, sf_dir).where(in_range("event_time", lo, hi))
    require_nonempty(rows, "the specified time range")
    speed = F.col("v").cast("float").cast("double")
    groups = rows.groupBy("event_time", "link").agg(F.count(F.lit(1)).alias("vcount"), F.avg(speed).alias("vspeed"))
    return extremes(groups, F.col("event_time"))


def dedupe_trajectories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One copy of each exactly repeated row (null equals null, NaN equals NaN).

    Rows are dealt by vehicle and tick first, so copies meet in small tasks.  Few rows are
    copies: comparing them where they are read would hold whole file splits in memory.
    """
    return _traj(spark, sf_dir).repartition(DIRECT_TASKS, "run_id", "name", "t").dropDuplicates()


def trajectory_quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run: rows dropped by publishing rules or breaking physical bounds.

    Repeats are counted by grouping on all columns first; every other count
    is weighted by that multiplicity, so the table is scanned once.
    """
    traj = _traj(spark, sf_dir)
    distinct = traj.groupBy(*TRAJECTORY_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    runs = sim_runs(spark, sf_dir).select("run_id", "duration", "step", F.lit(True).alias("_known"))
    j = distinct.join(sized_broadcast(runs), "run_id", "left")
    j = road_flags(j, road_links(spark, sf_dir), ["length"])
    c = F.col("_c")
    known = F.col("_known").isNotNull()
    link = F.col("link")

    def weighted(cond):
        return F.sum(F.when(cond, c).otherwise(0)).cast("long")

    off_grid = F.when(F.col("step") > 0, F.col("t") % F.col("step") != 0).otherwise(True)
    return j.groupBy("run_id").agg(
        F.sum(c).alias("rows"),
        F.sum(c - 1).alias("repeated_rows"),
        weighted(link == WAITING).alias("waiting"),
        weighted(link == TRIP_END).alias("trip_end"),
        weighted(link.isNull()).alias("null_link"),
        weighted(link.isNotNull() & ~link.isin(WAITING, TRIP_END) & ~F.col("is_road")).alias("unknown_link"),
        F.when(F.first(known), weighted(off_grid)).alias("off_grid"),
        F.when(F.first(known), weighted((F.col("t") < 0) | (F.col("t") >= F.col("duration")))).alias("past_horizon"),
        weighted(F.col("v").isNull()).alias("null_speed"),
        weighted(F.isnan("v")).alias("nan_speed"),
        weighted(
            F.col("is_road") & (F.col("x").isNull() | (F.col("x") < 0) | (F.col("x") > F.col("length")))
        ).alias("bad_position"),
        (~F.first(known)).alias("missing_run"),
    )


def export_trajectory_csv(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Write every trajectory row as CSV with a header row, then read it back by header name."""
    from linkflow.sources.files import read_trajectory_csv, write_trajectory_csv

    target = target or job_dir(spark, "export_trajectory_csv")
    path = write_trajectory_csv(_traj(spark, sf_dir), target)
    return read_trajectory_csv(spark, path)


SORT_ORDER = ["run_id", "t", "name", "link", "x", "s", "v"]


def sorted_trajectories(traj: DataFrame) -> DataFrame:
    """All rows ordered by run, time and a fixed tie order, nulls last; repeats adjacent.

    The scan order is the final key, so even many copies of one row are split
    over range partitions instead of landing in one task.
    """
    keyed = traj.withColumn("_seq", scan_order())
    ordered = keyed.orderBy(
        *[F.asc_nulls_last(c) for c in SORT_ORDER], *[F.asc_nulls_last(c) for c in ("dn", "orig", "dest")], "_seq"
    )
    return ordered.drop("_seq")


def sorted_trajectory_export(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Recordings in replay order, written so that reading files by name keeps the order.

    The global sort range-partitions the rows; part files are numbered in
    range order, so file-name order is row order.
    """
    ordered = sorted_trajectories(_traj(spark, sf_dir))
    target = target or job_dir(spark, "sorted_trajectory_export")
    ordered.write.parquet(target)
    return ordered


SNAPSHOT_COLUMNS = ["run_id", "name", "origin", "destination", "time", "link", "position", "spacing", "speed"]


def snapshot_rows(traj: DataFrame) -> DataFrame:
    return rename_columns(traj.drop("dn")).select(*SNAPSHOT_COLUMNS)


def snapshot_at_tick(spark: SparkSession, sf_dir: str, tick: int = 300) -> DataFrame:
    """All rows at one simulation second across runs, renamed as published."""
    traj = _traj(spark, sf_dir).where(F.col("t") == F.lit(tick))
    return snapshot_rows(traj)


def split_tick_snapshots(
    spark: SparkSession, sf_dir: str, target: str | None = None, horizon: int = 600, step: int = 5
) -> DataFrame:
    """Per-tick snapshots of the first ``horizon`` seconds, stored by tick.

    Kept rows have t in 0, step, ..., below horizon (waiting rows and null
    links included).  The table is partitioned by time then run_id, so one
    tick reads back alone (:func:`linkflow.sources.files.read_snapshot`).
    """
    from linkflow.sources.files import read_snapshots, write_snapshots

    t = F.col("t")
    traj = _traj(spark, sf_dir).where((t >= 0) & (t < horizon) & (t % step == 0))
    target = target or job_dir(spark, "split_tick_snapshots")
    write_snapshots(snapshot_rows(traj), target)
    return read_snapshots(spark, target)


def replay_ticks(spark: SparkSession, sf_dir: str, root: str | None = None, pace_s: float = 0.0) -> DataFrame:
    """Replay all runs as a stream of one micro-batch per tick; returns its rows with the batch index."""
    return replay_run(spark, sf_dir, root=root, pace_s=pace_s)


def run_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One line per run: vehicles, completed trips, published rows, network speed, time span."""
    traj = _traj(spark, sf_dir)
    runs = sim_runs(spark, sf_dir)
    j = with_runs(traj, runs, ("duration", "step"))
    j = road_flags(j, road_links(spark, sf_dir))
    pub = on_tick_grid(F.col("t"), F.col("duration"), F.col("step")) & (
        F.col("link").isNull() | (F.col("link") != WAITING)
    )
    speed_ok = pub & F.col("is_road") & is_valid_number("v")
    per_vehicle = j.groupBy("run_id", "name").agg(
        F.max((F.col("link") == TRIP_END).cast("int")).alias("_done"),
        F.sum((F.col("link") == WAITING).cast("long")).alias("_waiting"),
        F.sum(pub.cast("long")).alias("_pub"),
        F.sum(F.when(speed_ok, F.col("v"))).alias("_vsum"),
        F.count(F.when(speed_ok, F.col("v"))).alias("_vn"),
        F.min("t").alias("_first"),
        F.max("t").alias("_last"),
    )
    per_run = per_vehicle.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.sum(F.coalesce("_done", F.lit(0))).cast("long").alias("completed"),
        F.sum("_waiting").alias("waiting_rows"),
        F.sum("_pub").alias("published_rows"),
        F.sum("_vsum").alias("_vsum"),
        F.sum("_vn").alias("_vn"),
        F.min("_first").alias("first_t"),
        F.max("_last").alias("last_t"),
    )
    out = runs.select("run_id", "scenario", "start_time", "duration", "step").join(per_run, "run_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "run_id",
        "scenario",
        "start_time",
        "duration",
        "step",
        F.coalesce("vehicles", zero).alias("vehicles"),
        F.coalesce("completed", zero).alias("completed"),
        F.coalesce("waiting_rows", zero).alias("waiting_rows"),
        F.coalesce("published_rows", zero).alias("published_rows"),
        F.when(F.col("_vn") > 0, F.col("_vsum") / F.col("_vn")).alias("mean_speed"),
        "first_t",
        "last_t",
    )


def speeding_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows on a road link whose speed exceeds the link's free-flow speed."""
    traj = _traj(spark, sf_dir)
    links = sized_broadcast(road_links(spark, sf_dir).select("link", "free_flow_speed"))
    j = traj.join(links, "link")
    fast = j.where(is_valid_number("v") & (F.col("v") > F.col("free_flow_speed")))
    return fast.select(
        "run_id", "name", "t", "link", "v", "free_flow_speed", (F.col("v") - F.col("free_flow_speed")).alias("excess")
    )


def _published_on_road(spark: SparkSession, sf_dir: str, columns: list[str]) -> DataFrame:
    links = sized_broadcast(road_links(spark, sf_dir).select("link", *columns))
    return _published(spark, sf_dir).join(links, "link")


def link_flow_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Density, flow and space-mean speed per (run, tick, link), platoons weighted by size."""
    rows = _published_on_road(spark, sf_dir, ["length", "lanes", "jam_density"])
    ok = is_valid_number("v")
    g = rows.groupBy("run_id", "t", "link", "length", "lanes", "jam_density").agg(
        F.sum("dn").cast("long").alias("vehicles"),
        F.sum(F.when(ok, F.col("v") * F.col("dn"))).alias("_vw"),
        F.sum(F.when(ok, F.col("dn"))).alias("_w"),
    )
    density = F.col("vehicles") / (F.col("length") * F.col("lanes"))
    speed = F.when(F.col("_w") > 0, F.col("_vw") / F.col("_w"))
    return g.select(
        "run_id",
        "t",
        "link",
        "vehicles",
        density.alias("density"),
        speed.alias("speed"),
        (density * speed).alias("flow"),
        (density / F.col("jam_density")).alias("occupancy"),
    )


def link_spacing_summary(spark: SparkSession, sf_dir: str, close_gap: float = 10.0) -> DataFrame:
    """Car-following gaps per link: free-road rows, mean gap, 10th percentile, close following.

    All figures come from one (link, gap) histogram of the published rows.
    """
    rows = _published_on_road(spark, sf_dir, [])
    gap = is_valid_number("s") & (F.col("s") >= 0)
    summary = histogram_summary(
        rows.select("link", "s", F.when(gap, F.col("s")).alias("_gap")),
        ["link"],
        "_gap",
        {"p10_spacing": 0.1},
        {
            "_free": (F.col("s") == -1).cast("long"),
            "_sum": F.when(gap, F.col("s")),
            "_close": F.when(gap & (F.col("s") < close_gap), F.lit(1)).otherwise(F.lit(0)),
        },
    )
    some = F.col("_values") > 0
    return summary.select(
        "link",
        F.coalesce("_free", F.lit(0).cast("long")).alias("free_road_rows"),
        F.col("_values").alias("gap_rows"),
        F.when(some, F.col("_sum") / F.col("_values")).alias("mean_spacing"),
        "p10_spacing",
        F.when(some, F.col("_close") / F.col("_values")).alias("close_share"),
    )


def origin_queue_lengths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vehicles waiting at each origin node per run and tick."""
    traj = _traj(spark, sf_dir).where(F.col("link") == WAITING)
    j = with_runs(traj, sim_runs(spark, sf_dir), ("start_time", "duration"))
    j = j.where((F.col("t") >= 0) & (F.col("t") < F.col("duration")))
    per_name = j.groupBy("run_id", "t", "orig", "name").agg(F.max("dn").alias("_dn"), F.first("start_time").alias("_st"))
    g = per_name.groupBy("run_id", "t", "orig").agg(
        F.count(F.lit(1)).alias("waiting_names"),
        F.sum("_dn").cast("long").alias("waiting_vehicles"),
        F.first("_st").alias("_st"),
    )
    return g.select(
        "run_id", "t", "orig", seconds_after("_st", "t").alias("event_time"), "waiting_names", "waiting_vehicles"
    )


def tick_grid(runs: DataFrame) -> DataFrame:
    """Every grid tick 0, step, ... below duration of every run (bounded per run)."""
    valid = runs.where((F.col("step") > 0) & (F.col("duration") > 0))
    return valid.select(
        "run_id", "step", "duration", F.explode(F.sequence(F.lit(0).cast("long"), F.col("duration") - 1, F.col("step").cast("long"))).alias("t")
    )


def active_vehicles_per_tick(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per run and grid tick: vehicles on links, waiting, and finished so far; mean speed."""
    runs = sim_runs(spark, sf_dir)
    traj = road_flags(_traj(spark, sf_dir), road_links(spark, sf_dir))
    grid = tick_grid(runs)
    on_road = F.col("is_road")
    at_tick = traj.groupBy("run_id", "t").agg(
        F.count_distinct(F.when(on_road, F.col("name"))).alias("on_network"),
        F.count_distinct(F.when(F.col("link") == WAITING, F.col("name"))).alias("waiting"),
        F.avg(F.when(on_road & is_valid_number("v"), F.col("v"))).alias("mean_speed"),
    )
    # A vehicle counts as finished from the first grid tick at or after its first trip_end.
    ends = traj.where(F.col("link") == TRIP_END).groupBy("run_id", "name").agg(F.min("t").alias("_end"))
    steps = sized_broadcast(runs.select("run_id", "step", "duration").where(F.col("step") > 0))
    ends = ends.join(steps, "run_id")
    first_tick = F.greatest(F.lit(0).cast("long"), F.ceil(F.col("_end") / F.col("step")).cast("long") * F.col("step"))
    done = (
        ends.withColumn("t", first_tick)
        .where(F.col("t") < F.col("duration"))
        .groupBy("run_id", "t")
        .agg(F.count(F.lit(1)).alias("_new"))
    )
    g = grid.join(at_tick, ["run_id", "t"], "left").join(done, ["run_id", "t"], "left")
    running = Window.partitionBy("run_id").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("long")
    return g.select(
        "run_id",
        "t",
        F.coalesce("on_network", zero).alias("on_network"),
        F.coalesce("waiting", zero).alias("waiting"),
        F.sum(F.coalesce("_new", zero)).over(running).cast("long").alias("finished"),
        "mean_speed",
    )


def approx_distinct_vehicles_per_link(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct vehicles per (date, link) by HyperLogLog++, with exact row counts."""
    rows = _published_on_road(spark, sf_dir, [])
    return rows.groupBy(F.to_date("event_time").alias("event_date"), "link").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(F.struct("run_id", "name"), rsd).alias("vehicles"),
    )

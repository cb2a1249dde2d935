"""What a traffic simulator takes as input, recovered from recordings: demand and link parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.functions import is_valid_number
from linkflow.operators.quantiles import histogram_summary
from linkflow.operators.trips import TRIP, trip_rows
from linkflow.plans.queues import all_recordings
from linkflow.session import use_utc
from linkflow.sources.tables import road_links, sim_runs, trajectories

DEMAND_INTERVAL_S = 30
# From this gap to the vehicle ahead on, a driver is not held up by it; -1 means that nobody is ahead.
CLEAR_GAP_M = 100.0
CALIBRATION_SHARE = 0.95


def reconstruct_demand(spark: SparkSession, sf_dir: str, interval_s: int = DEMAND_INTERVAL_S) -> DataFrame:
    """Vehicles that ask to depart per run, origin, destination and interval.

    A trip asks to depart when it is first recorded, before any wait at its origin,
    and counts with its largest platoon size.
    """
    use_utc(spark)
    rows = trip_rows(trajectories(spark, sf_dir), sim_runs(spark, sf_dir), road_links(spark, sf_dir))
    asked = rows.groupBy(*TRIP).agg(
        F.mode("orig", True).alias("start"),
        F.mode("dest", True).alias("dest"),
        F.min("t").alias("t"),
        F.max("dn").cast("long").alias("size"),
    )
    time_start = (F.col("t") - F.col("t") % interval_s).alias("time_start")
    demand = asked.groupBy("run_id", "start", "dest", time_start).agg(F.sum("size").alias("vehicles"))
    return demand.select(
        "run_id",
        "start",
        "dest",
        "time_start",
        (F.col("time_start") + interval_s).alias("time_end"),
        "vehicles",
        (F.col("vehicles") / interval_s).alias("demand"),
    )


def calibrate_link_parameters(
    spark: SparkSession, sf_dir: str, clear_gap: float = CLEAR_GAP_M, share: float = CALIBRATION_SHARE
) -> DataFrame:
    """Free-flow speed and jam density of every road link as recorded, beside its present settings.

    The speed comes from vehicles with a clear road, the density from standing ones.
    Repeated rows count once; a link without such rows has no estimate.
    """
    use_utc(spark)
    is_free = is_valid_number("v") & is_valid_number("s") & ((F.col("s") == -1) | (F.col("s") >= clear_gap))
    is_standing = (F.col("v") == 0) & is_valid_number("s") & (F.col("s") > 0)
    links = road_links(spark, sf_dir)
    used = all_recordings(spark, sf_dir).where(F.col("link").isNotNull() & (is_free | is_standing)).distinct()
    # A standing vehicle on a clear road gives both values, so rows are read once for both.
    measured = F.array(
        F.when(is_free, F.struct(F.lit("speed").alias("kind"), F.col("v").alias("value"))),
        F.when(is_standing, F.struct(F.lit("density").alias("kind"), (F.col("dn") / F.col("s")).alias("value"))),
    )
    values = used.select("link", F.inline(F.array_compact(measured)))
    found = histogram_summary(values, ["link", "kind"], "value", {"estimate": share})
    of = lambda kind, column: F.max(F.when(F.col("kind") == kind, F.col(column)))
    by_link = found.groupBy("link").agg(
        of("speed", "_rows").alias("free_rows"),
        of("speed", "estimate").alias("free_flow_estimate"),
        of("density", "_rows").alias("standing_rows"),
        of("density", "estimate").alias("jam_density_estimate"),
    )
    return links.join(by_link, "link", "left").select(
        "link",
        F.coalesce("free_rows", F.lit(0)).alias("free_rows"),
        "free_flow_estimate",
        F.coalesce("standing_rows", F.lit(0)).alias("standing_rows"),
        "jam_density_estimate",
        "free_flow_speed",
        "jam_density",
    )

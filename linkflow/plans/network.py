"""Travel times over the road network, costing links by measured traversal times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.operators.network import all_pairs
from linkflow.operators.trips import traversals, trip_rows
from linkflow.session import use_utc
from linkflow.sources.tables import road_links, sim_runs, trajectories

BUDGETS_S = (120, 300, 600)


def link_costs(traj: DataFrame, runs: DataFrame, links: DataFrame) -> DataFrame:
    """Directed edges with cost = measured mean traversal time, else length / free-flow speed."""
    trav = traversals(trip_rows(traj, runs, links), links)
    measured = trav.groupBy("link").agg(F.avg("dwell_s").alias("mean_s"))
    j = links.join(measured, "link", "left")
    return j.select(
        F.col("from_node").alias("src"),
        F.col("to_node").alias("dst"),
        F.coalesce(F.col("mean_s"), F.col("length") / F.col("free_flow_speed")).alias("cost"),
    )


def trip_origins(traj: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct trip origins that start at least one road link."""
    starts = links.select(F.col("from_node").alias("source")).distinct()
    origins = traj.select(F.col("orig").alias("source")).distinct()
    return origins.join(starts, "source")


def shortest_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    traj = trajectories(spark, sf_dir)
    links = road_links(spark, sf_dir)
    pairs = all_pairs(link_costs(traj, sim_runs(spark, sf_dir), links))
    sources = trip_origins(traj, links)
    return pairs.join(sources, pairs["src"] == sources["source"], "left_semi")


def fastest_paths_from_origins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least travel time and its fewest links from every trip origin to every reachable node."""
    paths = shortest_paths(spark, sf_dir)
    return paths.select(
        F.col("src").alias("source"),
        F.col("dst").alias("target"),
        F.col("cost").alias("travel_s"),
        F.col("hops").cast("int").alias("hops"),
    )


def travel_time_isochrones(spark: SparkSession, sf_dir: str, budgets: tuple[int, ...] = BUDGETS_S) -> DataFrame:
    """Per trip origin and budget: nodes reachable within the budget and the farthest time."""
    use_utc(spark)
    traj = trajectories(spark, sf_dir)
    links = road_links(spark, sf_dir)
    paths = fastest_paths_from_origins(spark, sf_dir)
    grid = trip_origins(traj, links).withColumn(
        "budget_s", F.explode(F.array(*[F.lit(b) for b in budgets]))
    )
    within = paths.withColumn("budget_s", F.explode(F.array(*[F.lit(b) for b in budgets]))).where(
        F.col("travel_s") <= F.col("budget_s")
    )
    counts = within.groupBy("source", "budget_s").agg(
        F.count(F.lit(1)).alias("reachable_nodes"), F.max("travel_s").alias("max_travel_s")
    )
    out = grid.join(counts, ["source", "budget_s"], "left")
    return out.select(
        "source",
        F.col("budget_s").cast("int").alias("budget_s"),
        F.coalesce("reachable_nodes", F.lit(0).cast("long")).alias("reachable_nodes"),
        "max_travel_s",
    )

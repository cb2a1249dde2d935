"""Build small telemetry tables for tests, stored the way the jobs read them."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from linkflow.schemas import LINK_STATS, MESSAGE, TRAJECTORY
from linkflow.sources.tables import ROAD_LINKS, SIM_RUNS

SCHEMAS = {
    "trajectories": TRAJECTORY,
    "jam_trajectories": TRAJECTORY,
    "sim_runs": SIM_RUNS,
    "road_links": ROAD_LINKS,
    "position_messages": MESSAGE,
    "link_stat_docs": LINK_STATS,
}

UTC = dt.timezone.utc


def write_tables(spark: SparkSession, folder: str, **tables: list[tuple]) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def road(link: str, length: float = 500.0, ffs: float = 50.0) -> tuple:
    # The link name is its from-node followed by its to-node, each a letter and digits.
    split = next(i for i in range(1, len(link)) if link[i].isalpha())
    return (link, link[:split], link[split:], length, ffs, 1, 0.2, 0)


def run(run_id: int, start: dt.datetime, duration: int, step: int, scenario: str = "test") -> tuple:
    return (run_id, scenario, start, duration, step, 1.0, start, None)


def first_ticks(spark: SparkSession, source: str, folder: str, ticks: int) -> str:
    """The tables of ``source`` with every run cut to its first ``ticks``."""
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(source):
        if name != "sim_runs.parquet":
            os.symlink(f"{source}/{name}", f"{folder}/{name}")
    runs = spark.read.parquet(f"{source}/sim_runs.parquet").toPandas()
    runs["duration"] = runs["duration"].clip(upper=runs["step"] * ticks)
    runs.to_parquet(f"{folder}/sim_runs.parquet", coerce_timestamps="us")
    return folder

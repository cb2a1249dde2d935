"""Operators on recorded trajectories: publishing rules, renames, snapshots, ordering."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkflow.functions import encode_position, format_day_first, seconds_after
from linkflow.schemas import EXCLUDED_LABELS
from linkflow.sources.tables import sized_broadcast

# Simulator column names and their published names.
PUBLISHED_NAMES = {
    "orig": "origin",
    "dest": "destination",
    "t": "time",
    "x": "position",
    "s": "spacing",
    "v": "speed",
}


def rename_columns(df: DataFrame, mapping: Mapping[str, str] = PUBLISHED_NAMES) -> DataFrame:
    """Rename simulator columns to published names; absent names are ignored."""
    present = {old: new for old, new in mapping.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def drop_column(df: DataFrame, name: str = "dn", strict: bool = False) -> DataFrame:
    """Drop a column; with ``strict`` a missing column raises ``ValueError``."""
    if strict and name not in df.columns:
        raise ValueError(f"column {name!r} is not present")
    return df.drop(name)


def snapshot_at(df: DataFrame, tick: int, time_col: str = "t") -> DataFrame:
    """Rows at exactly one simulation second."""
    return df.where(F.col(time_col) == F.lit(tick))


def not_excluded(link: str | Column = "link", excluded: Iterable[str] = EXCLUDED_LABELS) -> Column:
    """Null-safe: a null link is kept; only the excluded labels are dropped."""
    c = F.col(link) if isinstance(link, str) else link
    return c.isNull() | ~c.isin(*excluded)


def exclude_waiting(df: DataFrame, excluded: Iterable[str] = EXCLUDED_LABELS) -> DataFrame:
    return df.where(not_excluded("link", excluded))


def on_tick_grid(t: Column, duration: Column, step: Column) -> Column:
    """``t`` is one of 0, step, 2*step, ... below ``duration``; false when step <= 0."""
    return (step > 0) & (t >= 0) & (t < duration) & (F.when(step > 0, t % step) == 0)


def sample_ticks(df: DataFrame, duration: int, step: int, time_col: str = "t") -> DataFrame:
    """Keep rows on the tick grid ``[0, duration)`` with a fixed step."""
    if step <= 0:
        raise ValueError("step must be positive")
    t = F.col(time_col)
    return df.where((t >= 0) & (t < duration) & (t % step == 0))


def with_runs(traj: DataFrame, runs: DataFrame, columns: Iterable[str] = ("start_time", "duration", "step")) -> DataFrame:
    """Attach run parameters; rows of runs missing from ``runs`` are dropped."""
    dims = runs.select("run_id", *columns)
    return traj.join(sized_broadcast(dims), "run_id")


def publishable(traj: DataFrame, runs: DataFrame, excluded: Iterable[str] = EXCLUDED_LABELS) -> DataFrame:
    """Rows the publisher sends: run known, t on the run's tick grid, link not excluded.

    Adds ``start_time``, ``duration``, ``step`` and ``event_time`` (start
    plus t seconds, UTC).  Null links and ``trip_end`` rows are published.
    """
    j = with_runs(traj, runs)
    j = j.where(on_tick_grid(F.col("t"), F.col("duration"), F.col("step")) & not_excluded("link", excluded))
    return j.withColumn("event_time", seconds_after("start_time", "t"))


def stamp_event_time(df: DataFrame, start: Column, t: str = "t") -> DataFrame:
    """Replace simulation time by calendar time: ``event_time`` and its text ``time``."""
    event_time = seconds_after(start, t)
    return df.withColumn("event_time", event_time).withColumn("time", format_day_first(event_time))


def to_messages(published: DataFrame) -> DataFrame:
    """Published rows as position messages: renamed fields, text time, JSON ``value``.

    ``position``, ``spacing`` and ``speed`` are narrowed to 32-bit floats with
    NaN written as null.
    """
    narrowed = {c: F.when(~F.isnan(F.col(src)), F.col(src)).cast("float") for src, c in (("x", "position"), ("s", "spacing"), ("v", "speed"))}
    df = published.select(
        "run_id",
        "t",
        "name",
        F.col("orig").alias("origin"),
        F.col("dest").alias("destination"),
        format_day_first("event_time").alias("time"),
        "link",
        narrowed["position"].alias("position"),
        narrowed["spacing"].alias("spacing"),
        narrowed["speed"].alias("speed"),
    )
    return df.withColumn("value", encode_position())


def sort_by_time(df: DataFrame, time_col: str = "t", *tie_breakers: str) -> DataFrame:
    """Ascending simulation time, nulls last, with optional tie breakers."""
    return df.orderBy(F.asc_nulls_last(time_col), *[F.asc_nulls_last(c) for c in tie_breakers])


def batch_preview(df: DataFrame, n: int = 20, order: Iterable[str] = ()) -> DataFrame:
    """Up to ``n`` rows for display, in a fixed order when one is given."""
    cols = list(order)
    return (df.orderBy(*cols) if cols else df).limit(n)


def road_flags(traj: DataFrame, links: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Attach ``is_road`` (link is a road link, exact text) and chosen link attributes."""
    dims = links.select("link", F.lit(True).alias("_road"), *columns)
    out = traj.join(sized_broadcast(dims), "link", "left")
    return out.withColumn("is_road", F.coalesce(F.col("_road"), F.lit(False))).drop("_road")


"""Stored outputs: upserts applied once, snapshots read back alone, date-partitioned backfill."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from linkflow.plans import recordings, stats_store
from linkflow.plans.upsert import upsert_increment
from linkflow.sources.files import read_snapshot
from tests.tables import write_tables


def test_upsert_adds_once(spark, scratch):
    # Made-up store rows and topic statistics for two instants on one link.
    docs = [
        ("a", "01/06/2024 10:00:00", "E1I4", 2, 20.0, 40.0, 2),
        ("b", "01/06/2024 10:00:05", "E1I4", 1, 30.0, None, None),
    ]
    folder = write_tables(spark, f"{scratch}/tables", link_stat_docs=docs)
    target = f"{scratch}/compacted"
    stats_store.compact_link_stats(spark, folder, target=target)
    increment = spark.createDataFrame(
        [
            ("01/06/2024 10:00:00", "E1I4", dt.datetime(2024, 6, 1, 10, 0, 0), 1, 1, 10.0),
            ("01/06/2024 10:00:10", "E1I4", dt.datetime(2024, 6, 1, 10, 0, 10), 2, 0, None),
            (None, None, None, 4, 0, None),
        ],
        "time string, link string, event_time timestamp, vcount bigint, speed_n bigint, speed_sum double",
    )
    for _ in range(2):  # the second application must change nothing
        out = upsert_increment(spark, target, increment, "inc-1")
        got = {r["time"]: (r["vcount"], r["parts"], r["weight"], r["vspeed"], r["exact"]) for r in out.collect()}
        assert got == {
            "01/06/2024 10:00:00": (3, 2, 3, 50.0 / 3, True),
            "01/06/2024 10:00:05": (1, 1, 1, 30.0, False),
            "01/06/2024 10:00:10": (2, 1, 0, None, True),
        }


def test_snapshot_reads_one_tick_with_partition_pruning(spark, sf0001, scratch):
    target = f"{scratch}/snapshots"
    everything = recordings.split_tick_snapshots(spark, sf0001, target=target)
    one = read_snapshot(spark, target, 300)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(time" in plan and "= 300)" in plan
    assert one.count() == everything.where(F.col("time") == 300).count()
    ticks = {r["time"] for r in everything.select("time").distinct().collect()}
    assert ticks and ticks <= set(range(0, 600, 5))


def test_backfill_partitions_by_date_with_micro_timestamps(spark, sf001, scratch):
    target = f"{scratch}/backfill"
    out = stats_store.backfill_stats_event_time(spark, sf001, target=target)
    assert out.count() == spark.read.parquet(os.path.join(sf001, "link_stat_docs.parquet")).count()
    (version,) = [d for d in os.listdir(target) if d.startswith("version=")]
    parts = os.listdir(os.path.join(target, version))
    assert "event_date=__HIVE_DEFAULT_PARTITION__" in parts
    dated = [p for p in parts if p.startswith("event_date=2")]
    folder = os.path.join(target, version, dated[0])
    files = [f for f in os.listdir(folder) if f.endswith(".parquet")]
    schema = pq.read_schema(os.path.join(folder, files[0]))
    assert str(schema.field("event_time").type) == "timestamp[us, tz=UTC]"
    bad = out.where(~F.col("time_ok"))
    assert bad.where(F.col("event_date").isNotNull()).count() == 0


def test_compaction_replaces_previous_version(spark, sf0001, scratch):
    target = f"{scratch}/compacted"
    first = stats_store.compact_link_stats(spark, sf0001, target=target).count()
    second = stats_store.compact_link_stats(spark, sf0001, target=target).count()
    assert first == second
    assert len([d for d in os.listdir(target) if d.startswith("version=")]) == 2


def test_range_read_prunes_dates_and_pushes_time_bounds(spark, sf001, scratch):
    target = f"{scratch}/backfill"
    everything = stats_store.backfill_stats_event_time(spark, sf001, target=target)
    rows = stats_store.stats_in_range(spark, target)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan
    want = everything.where(F.col("time_ok") & (F.col("event_date") <= F.lit("2024-06-28")))
    assert rows.count() == want.count()


def test_plans_hold_no_python_functions(spark, sf001):
    from linkflow.plans import topic, trips

    for df in (
        stats_store.link_extremes_report(spark, sf001),
        topic.message_quality_summary(spark, sf001),
        trips.vehicle_trip_times(spark, sf001),
        recordings.publish_positions(spark, sf001),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan

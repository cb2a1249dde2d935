"""Jobs with reference SQL must return exactly the rows DuckDB returns for that SQL."""

from __future__ import annotations

import os

import pytest

from linkflow.plans import building_blocks, queues, recordings, simulator_inputs, stats_store, topic, trips
from linkflow.plans.sql import reference_sql
from tests.compare import assert_same_rows, duck
from tests.tables import first_ticks

JOBS = {
    "compact_link_stats": stats_store.compact_link_stats,
    "link_totals_in_range": stats_store.link_totals_in_range,
    "duplicate_stat_documents": stats_store.duplicate_stat_documents,
    "link_daily_rollup": stats_store.link_daily_rollup,
    "peak_hour_per_link": stats_store.peak_hour_per_link,
    "speeding_records": recordings.speeding_records,
    "snapshot_at_tick": recordings.snapshot_at_tick,
    "trajectory_link_stats": recordings.trajectory_link_stats,
    "origin_queue_lengths": recordings.origin_queue_lengths,
    "link_flow_density": recordings.link_flow_density,
    "messages_per_minute": topic.messages_per_minute,
    "dedupe_redelivered_messages": topic.dedupe_redelivered_messages,
    "run_summary": recordings.run_summary,
    "vehicle_trip_times": trips.vehicle_trip_times,
    "link_traversals": trips.link_traversals,
    "trajectory_quality_report": recordings.trajectory_quality_report,
    "link_extremes_by_day": stats_store.link_extremes_by_day,
    "stats_store_audit": stats_store.stats_store_audit,
    "active_vehicles_per_tick": recordings.active_vehicles_per_tick,
    "link_extremes_report": stats_store.link_extremes_report,
    "trajectory_scan": building_blocks.trajectory_scan,
    "stats_scan": building_blocks.stats_scan,
    "rename_columns": building_blocks.rename_columns,
    "drop_column": building_blocks.drop_column,
    "exclude_waiting": building_blocks.exclude_waiting,
    "sample_ticks": building_blocks.sample_ticks,
    "stamp_event_time": building_blocks.stamp_event_time,
    "time_range_filter": building_blocks.time_range_filter,
    "message_count": building_blocks.message_count,
    "format_time": building_blocks.format_time,
    "link_spacing_summary": recordings.link_spacing_summary,
    "link_mean_traversal_time": trips.link_mean_traversal_time,
    "od_trip_matrix": trips.od_trip_matrix,
    "link_hour_of_day_profile": stats_store.link_hour_of_day_profile,
    "fastest_link_by_hour": stats_store.fastest_link_by_hour,
    "congestion_episodes": stats_store.congestion_episodes,
    "link_congestion_index": stats_store.link_congestion_index,
    "min_count_link": building_blocks.min_count_link,
    "max_speed_link": building_blocks.max_speed_link,
    "link_extremes_reference_parity": stats_store.link_extremes_reference_parity,
    "end_to_end_link_extremes": recordings.end_to_end_link_extremes,
    "dedupe_trajectories": recordings.dedupe_trajectories,
    "split_tick_snapshots": recordings.split_tick_snapshots,
    "export_trajectory_csv": recordings.export_trajectory_csv,
    "backfill_stats_event_time": stats_store.backfill_stats_event_time,
    "link_turn_counts": trips.link_turn_counts,
    "vehicle_routes": trips.vehicle_routes,
    "trip_delay_vs_free_flow": trips.trip_delay_vs_free_flow,
    "vehicle_stops": trips.vehicle_stops,
    "link_queue_spillback": queues.link_queue_spillback,
    "reconstruct_demand": simulator_inputs.reconstruct_demand,
    "calibrate_link_parameters": simulator_inputs.calibrate_link_parameters,
    "link_travel_time_reliability": trips.link_travel_time_reliability,
}


def test_every_sql_file_has_a_job():
    assert set(reference_sql()) <= {*JOBS, "replay_ticks"}


def test_replay_matches_reference_sql(spark, sf001, scratch):
    """A replay takes a micro-batch for every tick, so the runs are cut to their first thirty."""
    folder = first_ticks(spark, sf001, scratch, 30)
    want = duck(folder).sql(reference_sql()["replay_ticks"]).fetchall()
    assert want
    assert_same_rows(recordings.replay_ticks(spark, folder).collect(), want, "replay_ticks")

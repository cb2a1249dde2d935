"""Streaming jobs: any split into micro-batches, restarts and retried batches give the same tables."""

from __future__ import annotations

import datetime as dt
import os
import threading

from pyspark.sql import functions as F

from linkflow.operators.link_stats import link_stats
from linkflow.operators.messages import decode_messages
from linkflow.operators.trajectories import publishable
from linkflow.plans import recordings
from linkflow.sources.tables import position_messages, sim_runs, trajectories
from linkflow.streaming import replay
from linkflow.streaming.ingest import IngestPaths, ingest_writer, merged_stats, read_raw, read_stats, start_ingest
from linkflow.streaming.replay import build_replay_store, publish_live_replay, replay_run
from linkflow.streaming.sinks import batch_writer, run_to_end
from tests.compare import assert_same_rows
from tests.tables import UTC, road, run, write_tables


def split_topic(spark, sf_dir: str, folder: str, parts: int = 3) -> str:
    """Copy the topic dump into ``parts`` files, one per offset residue."""
    records = position_messages(spark, sf_dir)
    out = f"{folder}/topic"
    for k in range(parts):
        records.where(F.col("offset") % parts == k).coalesce(1).write.mode("append").parquet(out)
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == parts
    return out


def batch_reference(spark, sf_dir: str):
    decoded = decode_messages(position_messages(spark, sf_dir))
    return merged_stats(link_stats(decoded.select("time", "link", "speed")))


def test_ingest_is_independent_of_batching_and_restarts(spark, sf0001, scratch):
    topic = split_topic(spark, sf0001, scratch)
    paths = IngestPaths.under(f"{scratch}/ingest")
    q = run_to_end(start_ingest(spark, topic, paths, max_files_per_trigger=1, preview=False))
    assert len(q.recentProgress) >= 3
    want = batch_reference(spark, sf0001).collect()
    assert_same_rows(merged_stats(read_stats(spark, paths)).collect(), want, "merged")
    raw_rows = read_raw(spark, paths).count()
    assert raw_rows == position_messages(spark, sf0001).count()
    stored = read_stats(spark, paths).count()
    # A restart with the same checkpoint and no new input adds nothing.
    run_to_end(start_ingest(spark, topic, paths, max_files_per_trigger=1, preview=False))
    assert read_stats(spark, paths).count() == stored
    assert read_raw(spark, paths).count() == raw_rows


def test_retried_batch_is_stored_once(spark, sf0001, scratch):
    paths = IngestPaths.under(f"{scratch}/ingest")
    handler = batch_writer(ingest_writer(paths, preview=False), [paths.raw, paths.stats], paths.checkpoint)
    records = position_messages(spark, sf0001)
    handler(records, 0)
    handler(records, 0)  # the same batch again, as after a failure before commit
    assert read_raw(spark, paths).count() == records.count()
    assert_same_rows(merged_stats(read_stats(spark, paths)).collect(), batch_reference(spark, sf0001).collect())


def test_replay_emits_ticks_in_order(spark, scratch):
    start = dt.datetime(2024, 6, 30, 23, 59, 55, tzinfo=UTC)
    rows = [
        (1, "0", 5, "E1", "W1", 0, "E1I4", 0.0, 100.0, 50.0),
        (1, "1", 5, "E1", "W1", 0, "E1I4", 100.0, 50.0, 30.0),
        (1, "2", 5, "N1", "S1", 0, "waiting_at_origin_node", 0.0, 0.0, 0.0),
        (1, "0", 5, "E1", "W1", 5, "E1I4", 250.0, 100.0, 50.0),
        (1, "1", 5, "E1", "W1", 5, "E1I4", 200.0, 50.0, None),
        (1, "2", 5, "N1", "S1", 5, "N1I1", 0.0, 25.0, 30.0),
        (1, "2", 5, "N1", "S1", 7, "N1I1", 60.0, 25.0, 30.0),
        (1, "2", 5, "N1", "S1", 10, None, 150.0, 25.0, 20.0),
        (1, "2", 5, "N1", "S1", 15, "N1I1", 300.0, 25.0, 30.0),
    ]
    folder = write_tables(spark, f"{scratch}/tables", trajectories=rows, sim_runs=[run(1, start, 15, 5)], road_links=[road("E1I4")])
    out = replay_run(spark, folder, 1, root=f"{scratch}/replay", pace_s=0.05)
    sizes = {r["batch_index"]: r["n"] for r in out.groupBy("batch_index").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert sizes == {0: 2, 1: 3, 2: 1}
    order = [r["batch"] for r in spark.read.parquet(f"{scratch}/replay/emitted").select("batch", "batch_index").distinct().orderBy("batch").collect()]
    assert order == sorted(order)


def test_every_tick_is_sent_on_its_own(spark, scratch):
    start = dt.datetime(2024, 6, 30, tzinfo=UTC)
    rows = [(i, "0", 5, "E1", "W1", t, "E1I4", 10.0 * t, 100.0, 50.0) for i in (1, 2) for t in (0, 5, 10, 20)]
    runs = [run(1, start, 25, 5), run(2, start, 15, 5)]
    folder = write_tables(spark, f"{scratch}/tables", trajectories=rows, sim_runs=runs, road_links=[road("E1I4")])
    ticks = recordings.replay_ticks(spark, folder, root=f"{scratch}/ticks")
    assert sorted((r["batch_index"], r["run_id"]) for r in ticks.collect()) == [(0, 1), (0, 2), (1, 1), (1, 2), (2, 1), (2, 2), (4, 1)]
    batches = spark.read.parquet(f"{scratch}/ticks/emitted").groupBy("batch").agg(F.collect_set("t").alias("t")).orderBy("batch")
    assert [r["t"] for r in batches.collect()] == [[0], [5], [10], [20]]
    sent = publish_live_replay(spark, folder, root=f"{scratch}/live", pace_s=1.0).collect()
    assert len({r["time"] for r in sent}) == len({(r["t"], r["time"]) for r in sent}) == 4
    topic = spark.read.parquet(f"{scratch}/live/topic").collect()
    assert sorted(bytes(r["value"]).decode() for r in topic) == sorted(r["value"] for r in sent)


def test_several_tasks_create_the_files_of_a_replay(spark, scratch):
    start = dt.datetime(2024, 6, 30, tzinfo=UTC)
    rows = [(1, "0", 5, "E1", "W1", t, "E1I4", 10.0 * t, 100.0, 50.0) for t in range(0, 200, 5)]
    folder = write_tables(spark, f"{scratch}/tables", trajectories=rows, sim_runs=[run(1, start, 200, 5)], road_links=[road("E1I4")])
    published = publishable(trajectories(spark, folder), sim_runs(spark, folder))
    build_replay_store(published, f"{scratch}/store", ["run_id", "t"])
    files = [f for _, _, found in os.walk(f"{scratch}/store") for f in found if f.startswith("part-")]
    assert len(files) == 40
    assert len({f.split("-")[1] for f in files}) > 1


def test_replay_releases_the_stored_files_of_a_tick(spark, scratch):
    start = dt.datetime(2024, 6, 30, tzinfo=UTC)
    rows = [(1, "0", 5, "E1", "W1", t, "E1I4", 10.0 * t, 100.0, 50.0) for t in (0, 5, 15)]
    folder = write_tables(spark, f"{scratch}/tables", trajectories=rows, sim_runs=[run(1, start, 20, 5)], road_links=[road("E1I4")])
    out = replay_run(spark, folder, 1, root=f"{scratch}/replay", pace_s=0.0)
    assert sorted((r["batch_index"], r["t"], r["speed"]) for r in out.collect()) == [(0, 0, 50.0), (1, 5, 50.0), (3, 15, 50.0)]
    assert not [f for f in os.listdir(f"{scratch}/replay/store") if f.startswith("tick=")]


def test_ticks_are_written_side_by_side_and_released_in_order(spark, scratch, monkeypatch):
    second, released = threading.Event(), []
    write, release = replay._write_tick, replay._release_tick

    def slow_first(rows, target, tick):
        if tick == 0:
            assert second.wait(60)
        write(rows, target, tick)
        if tick == 1:
            second.set()

    def noted(spark, folder, target, tick):
        release(spark, folder, target, tick)
        released.append(tick)

    monkeypatch.setattr(replay, "_write_tick", slow_first)
    monkeypatch.setattr(replay, "_release_tick", noted)
    sender = replay.TickSender(spark, f"{scratch}/sending", f"{scratch}/topic", in_flight=2)
    for tick in range(4):
        sender.send(lambda size=tick + 1: spark.range(size), tick)
    sender.flush()
    assert released == [0, 1, 2, 3]
    assert spark.read.parquet(f"{scratch}/topic").count() == 10

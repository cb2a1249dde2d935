"""Jobs run twice, streams started over, and tables without the usual rows."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from linkflow.plans import stats_store, topic, upsert
from linkflow.sources.files import read_latest_csv, write_trajectory_csv
from tests.tables import SCHEMAS, write_tables

NOW = dt.datetime(2024, 6, 1, 10, 0, 0)


def message(offset: int, **fields) -> tuple:
    # A made-up position message; fields replace the usual ones.
    payload = {"name": "v1", "origin": "A1", "destination": "B2", "time": "01/06/2024 10:00:00", "link": "A1B1"}
    payload |= {"position": 1.0, "spacing": 2.0, "speed": 10.0} | fields
    return (None, bytearray(json.dumps(payload).encode()), "vehicle_positions", 0, offset, NOW, 0)


def add_messages(spark, folder, rows) -> None:
    spark.createDataFrame(rows, SCHEMAS["position_messages"]).coalesce(1).write.mode("append").parquet(folder)


def test_upsert_counts_every_message_once_over_several_runs(spark, scratch):
    docs = [("a", "01/06/2024 10:00:00", "A1B1", 2, 20.0, 40.0, 2)]
    folder = write_tables(spark, f"{scratch}/tables", link_stat_docs=docs, position_messages=[message(0), message(1)])
    run = lambda: {r["time"]: (r["vcount"], r["vspeed"]) for r in upsert.upsert_link_stats(spark, folder, f"{scratch}/out").collect()}
    first = run()
    assert first == {"01/06/2024 10:00:00": (4, 15.0)}
    assert run() == first
    add_messages(spark, f"{folder}/position_messages.parquet", [message(2, speed=40.0), message(3, time="01/06/2024 10:00:05")])
    assert run() == {"01/06/2024 10:00:00": (5, 20.0), "01/06/2024 10:00:05": (1, 10.0)}


def test_quarantine_without_bad_messages(spark, scratch):
    folder = write_tables(spark, scratch, position_messages=[message(0)])
    rows = topic.quarantine_bad_messages(spark, folder).collect()
    assert [(r["offset"], r["status"], r["reason"]) for r in rows] == [(0, "clean", None)]


def test_last_positions_are_kept_by_name_over_runs(spark, scratch):
    one = write_tables(spark, f"{scratch}/one", position_messages=[message(0), message(1, name="v2")])
    two = write_tables(spark, f"{scratch}/two", position_messages=[message(2, link="B1B2")])
    target = f"{scratch}/current"
    topic.vehicle_last_position(spark, one, target)
    rows = topic.vehicle_last_position(spark, two, target).collect()
    assert {r["name"]: r["link"] for r in rows} == {"v1": "B1B2", "v2": "A1B1"}


def test_event_date_keeps_its_type_without_parsable_times(spark, scratch):
    folder = write_tables(spark, scratch, link_stat_docs=[("a", "no time", "A1B1", 2, 20.0, 40.0, 2)])
    for job in (stats_store.backfill_stats_event_time, stats_store.compact_link_stats):
        assert dict(job(spark, folder).dtypes)["event_date"] == "date"


@pytest.mark.parametrize("name", ["line\nbreak", "", None, 'quo"ted', " blanks ", "a,b", "\\N x", "C:\\"])
def test_csv_keeps_text_exactly(spark, scratch, name):
    row = (1, name, 5, "A1", "B2", 0, "A1B1", 1.0, None, float("nan"))
    write_trajectory_csv(spark.createDataFrame([row], SCHEMAS["trajectories"]), f"{scratch}/csv")
    (got,) = read_latest_csv(spark, f"{scratch}/csv").collect()
    assert tuple(got)[:9] == row[:9] and got[9] != got[9]

"""Statistics, merging of partial rows, range reports and their guards."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkflow.functions import parse_any_json
from linkflow.plans import recordings, stats_store
from tests.tables import UTC, road, run, write_tables

START = dt.datetime(2024, 6, 30, 23, 59, 55, tzinfo=UTC)

# A small made-up recording: 15 s at a 5 s step, with a waiting row, an
# off-grid tick, a tick at the horizon, a null link and a null speed.
SMALL = [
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


@pytest.fixture()
def small(spark, scratch):
    return write_tables(
        spark,
        scratch,
        trajectories=SMALL,
        sim_runs=[run(1, START, 15, 5)],
        road_links=[road("E1I4"), road("N1I1"), road("I4I3")],
    )


def test_small_recording_statistics(spark, small):
    rows = recordings.trajectory_link_stats(spark, small).collect()
    got = sorted((r["t"], r["link"] or "", r["vcount"], r["vspeed"]) for r in rows)
    assert got == [(0, "E1I4", 2, 40.0), (5, "E1I4", 2, 50.0), (5, "N1I1", 1, 30.0), (10, "", 1, 20.0)]
    assert recordings.publish_positions(spark, small).count() == 6


def test_small_recording_report(spark, small):
    rep = recordings.end_to_end_link_extremes(spark, small, "30/06/2024 00:00:00", "01/07/2024 23:59:59").first()
    assert tuple(rep["min_vcount_edge"]) == ("N1I1", 1)
    assert tuple(rep["max_vspeed_edge"]) == ("E1I4", 50.0)


def test_published_messages_round_trip(spark, small):
    msgs = recordings.publish_positions(spark, small)
    back = msgs.select(
        "name", "time", "link", "speed", parse_any_json("value").alias("v")
    ).select(
        "name",
        "time",
        "link",
        "speed",
        F.variant_get("v", "$.name", "string").alias("n2"),
        F.variant_get("v", "$.time", "string").alias("t2"),
        F.variant_get("v", "$.link", "string").alias("l2"),
        F.variant_get("v", "$.speed", "float").alias("s2"),
    )
    for r in back.collect():
        assert (r["name"], r["time"], r["link"], r["speed"]) == (r["n2"], r["t2"], r["l2"], r["s2"])


def _docs(spark, folder, rows):
    return write_tables(spark, folder, link_stat_docs=rows)


def test_split_groups_merge_exactly(spark, scratch):
    # Made-up store rows: one group split over two batches, with sums stored.
    rows = [
        ("a1", "01/06/2024 10:00:00", "E1I4", 3, 20.0, 60.0, 3),
        ("a2", "1/6/2024 10:00:00", "E1I4", 1, 50.0, 50.0, 1),
        ("b1", "01/06/2024 10:00:05", "E1I4", 2, 10.0, 10.0, 1),
        ("b2", "01/06/2024 10:00:05", "E1I4", 1, 40.0, 40.0, 1),
    ]
    got = {r["time"]: (r["vcount"], r["vspeed"], r["parts"], r["exact"]) for r in stats_store.compact_link_stats(spark, _docs(spark, scratch, rows)).collect()}
    assert got["01/06/2024 10:00:00"] == (4, 27.5, 2, True)
    assert got["01/06/2024 10:00:05"] == (3, 25.0, 2, True)


def test_legacy_rows_weight_by_count(spark, scratch):
    rows = [
        ("a1", "01/06/2024 10:00:00", "E1I4", 2, 20.0, None, None),
        ("a2", "01/06/2024 10:00:00", "E1I4", 2, float("nan"), None, None),
        ("a3", "01/06/2024 10:00:00", "E1I4", 1, 50.0, 50.0, 1),
    ]
    (r,) = stats_store.compact_link_stats(spark, _docs(spark, scratch, rows)).collect()
    assert (r["vcount"], r["weight"], r["exact"]) == (5, 3, False)
    assert r["vspeed"] == pytest.approx(30.0)


def test_range_report_and_guards(spark, scratch):
    rows = [
        ("a", "15/03/2024 12:00:00", "E1I4", 2, float("nan"), None, None),
        ("b", "30/01/2024 12:00:00", "N1I1", 1, None, None, 0),
        ("c", "01/07/2024 00:00:00", "I4I3", 1, 10.0, 10.0, 1),
        ("d", "15/12/2025 12:00:00", "I4I3", 1, 5.0, 5.0, 1),
    ]
    folder = _docs(spark, scratch, rows)
    rep = stats_store.link_extremes_report(spark, folder).first()
    assert tuple(rep["min_vcount_edge"]) == ("N1I1", 1)
    assert rep["max_vspeed_edge"] is None
    parity = stats_store.link_extremes_reference_parity(spark, folder).first()
    # Text comparison admits 15/12/2025 and 01/07/2024 but not 30/01/2024.
    assert tuple(parity["min_vcount_edge"]) == ("I4I3", 1)
    assert tuple(parity["max_vspeed_edge"]) == ("I4I3", 10.0)
    with pytest.raises(ValueError):
        stats_store.link_extremes_report(spark, folder, "01/01/2020 00:00:00", "02/01/2020 00:00:00")
    with pytest.raises(ValueError):
        stats_store.link_extremes_report(spark, folder, "31/02/2024 00:00:00", "02/03/2024 00:00:00")


def test_missing_column_is_an_error(spark, scratch):
    spark.createDataFrame([("x", "01/01/2024 00:00:00", "A", 1)], "doc_id string, time string, link string, vcount bigint").write.parquet(
        f"{scratch}/link_stat_docs.parquet"
    )
    with pytest.raises(ValueError):
        stats_store.link_extremes_report(spark, scratch)
    with pytest.raises(ValueError):
        stats_store.link_extremes_reference_parity(spark, scratch)


def test_report_on_store_fixture(spark, sf001):
    rep = stats_store.link_extremes_report(spark, sf001).first()
    assert rep["min_vcount_edge"]["vcount"] >= 1

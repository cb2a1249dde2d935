"""Topic jobs against plain-Python computations over the same rows, and accuracy bounds."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkflow.operators.messages import classify, decode_messages
from linkflow.plans import recordings, topic
from linkflow.sources.tables import position_messages


def _folder(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, name)


@pytest.fixture(scope="module")
def classified(spark):
    rows = classify(decode_messages(position_messages(spark, _folder("sf0.01")))).collect()
    return [r.asDict() for r in rows]


def _strict_json(text: str | None):
    """Python's parser, minus the bare NaN/Infinity it accepts beyond the JSON standard."""
    if not text:
        return False, None

    def reject(token):
        raise ValueError(token)

    try:
        return True, json.loads(text, parse_constant=reject)
    except ValueError:
        return False, None


def test_quality_summary_matches_row_counts(spark, classified):
    got = {r["partition"]: r.asDict() for r in topic.message_quality_summary(spark, _folder("sf0.01")).collect()}
    per = defaultdict(Counter)
    for r in classified:
        per[r["partition"]]["messages"] += 1
        per[r["partition"]][r["status"]] += 1
        if r["reason"]:
            per[r["partition"]][r["reason"]] += 1
    for p, counts in per.items():
        for key in ("messages", "clean", "quarantined", *topic.REASONS):
            assert got[p][key] == counts[key], (p, key)


def test_latest_position_per_name(spark, classified):
    best = {}
    for r in classified:
        if r["status"] != "clean" or r["name"] is None:
            continue
        key = (r["event_time"], r["timestamp"], r["partition"], r["offset"])
        if r["name"] not in best or key > best[r["name"]][0]:
            best[r["name"]] = (key, r)
    got = {r["name"]: r for r in topic.vehicle_last_position(spark, _folder("sf0.01")).collect()}
    assert got.keys() == best.keys()
    for name, (_, r) in best.items():
        assert (got[name]["time"], got[name]["link"], got[name]["position"]) == (r["time"], r["link"], r["position"])


def test_offset_audit_matches_python(spark):
    records = position_messages(spark, _folder("sf0.01")).select("partition", "offset").collect()
    by_part = defaultdict(list)
    for r in records:
        by_part[r["partition"]].append(r["offset"])
    got = {r["partition"]: r for r in topic.partition_offset_audit(spark, _folder("sf0.01")).collect()}
    for p, offs in by_part.items():
        present = sorted(set(offs))
        gaps, prev = [], None
        for o in present:
            if prev is not None and o - prev > 1:
                gaps.append(f"{prev + 1}-{o - 1}")
            prev = o
        row = got[p]
        assert (row["rows"], row["records"], row["missing"]) == (len(offs), len(present), present[-1] - present[0] + 1 - len(present))
        assert row["repeated_offsets"] == sum(1 for c in Counter(offs).values() if c > 1)
        assert row["gap_ranges"] == gaps


def test_heavy_hitters_and_quantiles_within_bounds(spark, classified):
    clean = [r for r in classified if r["status"] == "clean"]
    n = len(clean)
    exact = Counter(r["link"] for r in clean)
    got = {r["link"]: r for r in topic.approx_busiest_links(spark, _folder("sf0.01")).collect()}
    assert all(exact[link] >= 0.009 * n for link in got)
    assert {link for link, c in exact.items() if c >= 0.01 * n} <= got.keys()
    assert all(abs(r["est_messages"] - exact[link]) <= 0.001 * n for link, r in got.items())
    speeds = defaultdict(list)
    for r in clean:
        if r["speed"] is not None and not math.isnan(r["speed"]):
            speeds[r["link"]].append(r["speed"])
    for r in topic.approx_link_speed_quantiles(spark, _folder("sf0.01")).collect():
        values = sorted(speeds[r["link"]])
        assert r["speeds"] == len(values)
        for q, got_v in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            rank = math.ceil(q * len(values))
            ranks = [i for i, v in enumerate(values, 1) if v == got_v]
            assert ranks and min(abs(i - rank) for i in ranks) <= 0.01 * len(values) + 1


def test_distinct_vehicles_within_tolerance(spark):
    folder = _folder("sf0.01")
    got = recordings.approx_distinct_vehicles_per_link(spark, folder)
    from linkflow.operators.trajectories import publishable
    from linkflow.sources.tables import road_links, sim_runs, trajectories

    rows = publishable(trajectories(spark, folder), sim_runs(spark, folder)).join(road_links(spark, folder).select("link"), "link")
    exact = rows.groupBy(F.to_date("event_time").alias("event_date"), "link").agg(
        F.count_distinct("run_id", "name").alias("n")
    )
    for r in got.join(exact, ["event_date", "link"]).collect():
        assert abs(r["vehicles"] - r["n"]) <= max(5, 0.05 * r["n"])

"""Operators checked against brute-force Python versions on small inputs."""

from __future__ import annotations

import datetime as dt
import heapq
import math
import random

import pytest

from linkflow.operators.network import all_pairs
from linkflow.operators.quantiles import lower_quantiles
from linkflow.plans import recordings, trips
from linkflow.plans.topic import offset_gaps
from tests.tables import UTC, road, run, write_tables


def dijkstra(edges, source):
    """Least cost, then fewest hops, from ``source`` to every reachable node."""
    best = {source: (0.0, 0)}
    heap = [(0.0, 0, source)]
    while heap:
        cost, hops, node = heapq.heappop(heap)
        if (cost, hops) > best.get(node, (math.inf, 0)):
            continue
        for src, dst, c in edges:
            if src == node:
                cand = (cost + c, hops + 1)
                if cand < best.get(dst, (math.inf, math.inf)):
                    best[dst] = cand
                    heapq.heappush(heap, (cand[0], cand[1], dst))
    return {k: v for k, v in best.items() if k != source}


def test_all_pairs_match_dijkstra(spark):
    rng = random.Random(11)
    nodes = [f"N{i}" for i in range(12)]
    edges = set()
    for _ in range(40):
        a, b = rng.sample(nodes, 2)
        edges.add((a, b, float(rng.choice([1, 2, 3, 5, 8]))))
    edges = sorted({(a, b): (a, b, c) for a, b, c in edges}.values())
    got = all_pairs(spark.createDataFrame(edges, "src string, dst string, cost double")).collect()
    got = {(r["src"], r["dst"]): (r["cost"], r["hops"]) for r in got}
    want = {(s, t): v for s in nodes for t, v in dijkstra(edges, s).items()}
    assert got.keys() == want.keys()
    for k, (cost, hops) in want.items():
        assert got[k][0] == pytest.approx(cost)
        assert got[k][1] == hops, k


def test_lower_quantiles_match_definition(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), float(rng.randint(0, 30))) for _ in range(500)] + [("d", None)]
    got = lower_quantiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", {"p10": 0.1, "p50": 0.5, "p95": 0.95})
    got = {r["k"]: (r["p10"], r["p50"], r["p95"]) for r in got.collect()}
    for key in "abc":
        values = sorted(v for k, v in rows if k == key)
        n = len(values)

        def q(p):
            return next(v for i, v in enumerate(values, 1) if i >= p * n - 1e-12)

        assert got[key] == (q(0.1), q(0.5), q(0.95))
    assert "d" not in got


def test_offset_gaps_span_blocks(spark):
    offsets = [0, 1, 2, 5, 6, 7, 15, 16, 40]
    df = spark.createDataFrame([(0, o) for o in offsets], "partition int, offset bigint")
    got = sorted((r["gap_start"], r["gap_end"]) for r in offset_gaps(df, block=8).collect())
    assert got == [(3, 4), (8, 14), (17, 39)]


def test_traversals_trips_and_stops(spark, scratch):
    start = dt.datetime(2024, 7, 1, 8, 0, 0, tzinfo=UTC)
    # Made-up trip: waits, drives A1A2 then A2A3, stops twice on A2A3, returns to
    # A1A2 after a label row, then ends; a repeated row and an off-grid tick included.
    rows = [
        (7, "v", 5, "A1", "A3", 0, "waiting_at_origin_node", -1.0, -1.0, -1.0),
        (7, "v", 5, "A1", "A3", 5, "waiting_at_origin_node", -1.0, -1.0, -1.0),
        (7, "v", 5, "A1", "A3", 10, "A1A2", 10.0, -1.0, 20.0),
        (7, "v", 5, "A1", "A3", 15, "A1A2", 100.0, -1.0, 20.0),
        (7, "v", 5, "A1", "A3", 15, "A1A2", 100.0, -1.0, 20.0),
        (7, "v", 5, "A1", "A3", 20, "A2A3", 5.0, 10.0, 0.0),
        (7, "v", 5, "A1", "A3", 25, "A2A3", 5.0, 10.0, 0.0),
        (7, "v", 5, "A1", "A3", 30, "A2A3", 50.0, 10.0, 10.0),
        (7, "v", 5, "A1", "A3", 35, "A2A3", 60.0, 10.0, 0.0),
        (7, "v", 5, "A1", "A3", 37, "A2A3", 60.0, 10.0, 0.0),
        (7, "v", 5, "A1", "A3", 40, "bogus", 0.0, 0.0, 0.0),
        (7, "v", 5, "A1", "A3", 45, "A1A2", 0.0, 0.0, float("nan")),
        (7, "v", 5, "A1", "A3", 50, "trip_end", -1.0, -1.0, -1.0),
    ]
    folder = write_tables(
        spark, scratch, trajectories=rows, sim_runs=[run(7, start, 60, 5)], road_links=[road("A1A2"), road("A2A3")]
    )
    trav = [tuple(r) for r in trips.link_traversals(spark, folder).orderBy("seq").collect()]
    assert [(r[2], r[3], r[4], r[5], r[6], r[7]) for r in trav] == [
        (1, "A1A2", 10, 15, 2, 10),
        (2, "A2A3", 20, 37, 5, 22),
        (3, "A1A2", 45, 45, 1, 5),
    ]
    assert trav[0][8] == pytest.approx(20.0) and trav[2][8] is None
    (t,) = trips.vehicle_trip_times(spark, folder).collect()
    assert (t["waiting_s"], t["depart_t"], t["arrive_t"], t["travel_s"], t["completed"], t["links"]) == (10, 10, 50, 40, True, 2)
    (route,) = trips.vehicle_routes(spark, folder).collect()
    assert route["route"] == ["A1A2", "A2A3", "A1A2"] and route["starts_at_orig"] and not route["connected"]
    stops = sorted((r["start_t"], r["end_t"], r["stop_s"], r["position"]) for r in trips.vehicle_stops(spark, folder).collect())
    assert stops == [(20, 25, 10, 5.0), (35, 35, 5, 60.0)]
    turns = {(r["from_link"], r["to_link"]): r["connected"] for r in trips.link_turn_counts(spark, folder).collect()}
    assert turns == {("A1A2", "A2A3"): True, ("A2A3", "A1A2"): False}


def test_route_choice_and_scenarios_match_trip_level_results(spark):
    import os

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    times = trips.vehicle_trip_times(spark, folder).toPandas()
    routes = trips.vehicle_routes(spark, folder).toPandas()
    routes["route"] = routes["route"].map(tuple)
    done = times[times["completed"]].merge(routes, on=["run_id", "name"])
    want = done.groupby(["orig", "dest", "route"]).agg(trips=("name", "size"), mean_travel_s=("travel_s", "mean"))
    want["share"] = want["trips"] / want.groupby(level=["orig", "dest"])["trips"].transform("sum")
    got = trips.od_route_choice(spark, folder).toPandas()
    got["route"] = got["route"].map(tuple)
    got = got.set_index(["orig", "dest", "route"]).sort_index()
    want = want.sort_index()
    assert list(got.index) == list(want.index)
    assert (got["trips"].values == want["trips"].values).all()
    assert got["share"].values == pytest.approx(want["share"].values)
    assert got["mean_travel_s"].values == pytest.approx(want["mean_travel_s"].values)

    runs = spark.read.parquet(os.path.join(folder, "sim_runs.parquet")).select("run_id", "scenario").toPandas()
    delays = trips.trip_delay_vs_free_flow(spark, folder).toPandas().merge(runs, on="run_id")
    per = times.merge(runs, on="run_id").groupby("scenario").agg(trips=("name", "size"), completed=("completed", "sum"))
    scen = trips.scenario_comparison(spark, folder).toPandas().set_index("scenario")
    for name, row in per.iterrows():
        assert scen.loc[name, "trips"] == row["trips"] and scen.loc[name, "completed"] == row["completed"]
        d = delays[delays["scenario"] == name]
        assert scen.loc[name, "mean_delay_s"] == pytest.approx(d["delay_s"].mean())
        assert scen.loc[name, "delay_ratio"] == pytest.approx(d["travel_s"].sum() / d["free_flow_s"].sum())


def test_repeated_rows_are_not_gathered_where_they_are_read(spark, scratch):
    rows = [(1, "0", 5, "E1", "W1", 0, "E1I4", x, 100.0, 50.0) for x in (0.0, -0.0, float("nan"), float("nan"), None, None, 1.0)]
    folder = write_tables(spark, f"{scratch}/tables", trajectories=rows)
    distinct = recordings.dedupe_trajectories(spark, folder)
    assert distinct.count() == 4
    reading = distinct._jdf.queryExecution().executedPlan().toString().split("Exchange")[-1]
    assert "FileScan" in reading and "Aggregate" not in reading

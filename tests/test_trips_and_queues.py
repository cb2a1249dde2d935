"""Live trips and queue spillback on hand-made rows."""

from __future__ import annotations

import datetime as dt
import random

from linkflow.plans.queues import link_queue_spillback
from linkflow.sources.topic import read_topic_stream
from linkflow.streaming.sinks import run_to_end
from linkflow.streaming.trips import current_trips, start_vehicle_trips
from tests.tables import UTC, road, write_tables
from tests.test_repeated_runs import add_messages, message

NOON = dt.datetime(2024, 6, 1, 12, tzinfo=UTC)


def seen(offset: int, name: str, second: int, link: str, **fields) -> tuple:
    time = (NOON + dt.timedelta(seconds=second)).strftime("%d/%m/%Y %H:%M:%S")
    return message(offset, name=name, time=time, link=link, **fields)


def expected_trips(points: list[tuple]) -> set[tuple]:
    found = set()
    for name in {p[0] for p in points}:
        own = sorted({p[1:] for p in points if p[0] == name})
        trips = [[own[0]]]
        for point in own[1:]:
            if point[0] - trips[-1][-1][0] > 300:
                trips.append([])
            trips[-1].append(point)
        for trip in trips:
            links = {link for _, link in trip}
            seconds = [s for s, _ in trip]
            found.add((name, seconds[0], seconds[-1] - seconds[0], "trip_end" in links, len(links - {"trip_end"}), len(set(seconds))))
    return found


def trips_of(spark, location) -> set[tuple]:
    rows = current_trips(spark, location).collect()
    assert len(rows) == len(set(rows))
    start = lambda r: int((r["depart_time"].astimezone(UTC) - NOON).total_seconds())
    return {(r["name"], start(r), r["travel_s"], r["arrived"], r["links"], r["ticks"]) for r in rows}


def test_trips_do_not_depend_on_order_and_batches(spark, scratch):
    rng = random.Random(4)
    points = [(f"v{rng.randrange(3)}", rng.randrange(0, 6000, 60), rng.choice(["A1B1", "B1B2", "trip_end"])) for _ in range(110)]
    points += points[:15]
    rng.shuffle(points)
    topic = f"{scratch}/topic"
    for k in range(5):
        rows = [seen(i, *p) for i, p in enumerate(points) if i % 5 == k]
        rows += [seen(900 + k, "v0", 0, "A1B1", origin=None), seen(950 + k, "v0", 0, None)]
        add_messages(spark, topic, rows)
    for life in ("a", "b"):  # a new checkpoint reads everything again
        stream = read_topic_stream(spark, topic, max_files_per_trigger=1)
        run_to_end(start_vehicle_trips(stream, f"{scratch}/trips", f"{scratch}/{life}", fold_after=3))
        assert trips_of(spark, f"{scratch}/trips") == expected_trips(points)


def test_late_position_joins_two_trips(spark, scratch):
    topic, out = f"{scratch}/topic", f"{scratch}/trips"
    run = lambda: run_to_end(start_vehicle_trips(read_topic_stream(spark, topic), out, f"{scratch}/checkpoint"))
    add_messages(spark, topic, [seen(0, "v", 0, "A1B1"), seen(1, "v", 301, "B1B2"), seen(2, "w", 0, "A1B1"), seen(3, "w", 300, "trip_end")])
    run()
    assert trips_of(spark, out) == {("v", 0, 0, False, 1, 1), ("v", 301, 0, False, 1, 1), ("w", 0, 300, True, 1, 2)}
    add_messages(spark, topic, [seen(4, "v", 150, "B1B2")])
    run()
    assert trips_of(spark, out) == {("v", 0, 301, False, 2, 3), ("w", 0, 300, True, 1, 2)}


def test_queue_spills_back_into_upstream_links(spark, scratch):
    def at(name, link, x, v=0.0, t=5, run_id=1):
        return (run_id, name, 5, "A1", "A3", t, link, x, 25.0, v)

    full = [at(f"a{i}", "B1C1", x) for i, x in enumerate([195.0, 110.0, 20.0])]  # a link of 200 m, filled
    rows = [
        *full,
        full[0],
        at("b0", "A1B1", 480.0),
        at("b1", "A1B1", 390.0),  # 90 m behind: still the same queue
        at("b2", "A1B1", 299.0),  # 91 m behind: not any more
        at("b3", "B2B1", 300.0),  # stands too far from the end of its link
        at("b4", "C1B1", 490.0),  # the way back is no upstream link
        *[at(f"c{i}", "B1C1", x, t=10) for i, x in enumerate([195.0, 110.0, 95.0])],  # does not reach the start
        at("d0", "A1B1", 480.0, t=10),
        at("moving", "B1C1", 5.0, v=3.0, t=10),
        at("beyond", "B1C1", 201.0),
        at("odd", None, None, v=None),
    ]
    links = [road("B1C1", 200.0), road("A1B1"), road("B2B1"), road("C1B1")]
    folder = write_tables(spark, scratch, trajectories=rows[:4], jam_trajectories=rows[4:], road_links=links)
    assert [tuple(r) for r in link_queue_spillback(spark, folder).collect()] == [(1, 5, "B1C1", "A1B1", 3, 2, 110.0)]

"""The live report: its range, what it reads, and stores that only format and options address."""

from __future__ import annotations

import datetime as dt
import glob
import os
import pickle
import time
import uuid

import pytest
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage

from linkflow.streaming.ingest import IngestPaths, ingest_position_stream, read_raw, read_stats, start_ingest
from linkflow.streaming.live_report import latest_extremes, live_range_report
from tests.tables import UTC, write_tables
from tests.test_repeated_runs import add_messages, message


class Shelf(DataSource):
    """A store made up for the test: rows of a named collection, kept as pickled files in one folder."""

    @classmethod
    def name(cls) -> str:
        return "shelf"

    def schema(self) -> str:
        return self.options["columns"]

    def reader(self, schema) -> DataSourceReader:
        return ShelfReader(self.options)

    def writer(self, schema, overwrite) -> DataSourceWriter:
        assert not overwrite
        return ShelfWriter(self.options)


class ShelfReader(DataSourceReader):
    def __init__(self, options):
        self.place = f"{options['folder']}/{options['collection']}-"
        self.names = [c.split()[0] for c in options["columns"].split(", ")]

    def partitions(self):
        return [InputPartition(path) for path in glob.glob(f"{self.place}*")]

    def read(self, partition):
        with open(partition.value, "rb") as file:
            for row in pickle.load(file):
                yield tuple(row[n] for n in self.names)


class ShelfWriter(DataSourceWriter):
    def __init__(self, options):
        self.place = f"{options['folder']}/{options['collection']}-"

    def write(self, iterator):
        with open(f"{self.place}{uuid.uuid4().hex}", "wb") as file:
            pickle.dump([row.asDict() for row in iterator], file)
        return WriterCommitMessage()


def messages():
    return [
        message(0, time="30/06/2024 23:29:59", link="early", speed=99.0),
        message(1, time="30/06/2024 23:30:00", link="few", speed=20.0),
        message(2, time="1/7/2024 0:10:00", link="many", speed=30.0),
        message(3, time="01/07/2024 00:10:00", link="many", speed=40.0),
        message(4, time="01/07/2024 00:30:00", link="many", speed=10.0),
        message(5, time="01/07/2024 00:30:00", link="many", speed=None),
        message(6, time="no time", link="none", speed=90.0),
    ]


WANT = (
    dt.datetime(2024, 6, 30, 23, 30, tzinfo=UTC),
    dt.datetime(2024, 7, 1, 0, 30, tzinfo=UTC),
    ("few", 1),
    ("many", 35.0),
)


def values(report) -> tuple:
    (row,) = report.collect()
    times = [row[c].astimezone(UTC) for c in ("range_start", "range_end")]
    return (*times, tuple(row["min_vcount_edge"]), tuple(row["max_vspeed_edge"]))


def test_range_and_merged_groups(spark, scratch):
    folder = write_tables(spark, f"{scratch}/tables", position_messages=messages())
    for _ in range(2):  # started again, it finds nothing new
        assert values(live_range_report(spark, folder, f"{scratch}/out")) == WANT


def test_report_reads_only_dates_in_its_range(spark, sf0001, scratch):
    ingest_position_stream(spark, sf0001, f"{scratch}/out", preview=False)
    report = latest_extremes(read_stats(spark, IngestPaths.under(f"{scratch}/out")))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "event_date#" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]


def test_error_without_times(spark, scratch):
    folder = write_tables(spark, f"{scratch}/tables", position_messages=[message(0, time=None)])
    with pytest.raises(ValueError):
        live_range_report(spark, folder, f"{scratch}/out")


@pytest.mark.parametrize("fmt", ["json", "orc", "shelf"])
def test_other_stores(spark, scratch, fmt):
    folder = write_tables(spark, f"{scratch}/tables", position_messages=messages())
    if fmt == "shelf":
        spark.dataSource.register(Shelf)
        os.makedirs(f"{scratch}/shelf")
        base = IngestPaths.under(f"{scratch}/out")
        raw, stats = (
            {"folder": f"{scratch}/shelf", "collection": name, "columns": f"{table.schema}, batch STRING"}
            for name, table in (("raw_data", base.raw), ("processed_data", base.stats))
        )
        paths = IngestPaths.under(f"{scratch}/out", fmt, raw, stats, in_folders=False)
    else:
        paths = IngestPaths.under(f"{scratch}/out", fmt)
    for _ in range(2):
        assert values(live_range_report(spark, folder, paths=paths)) == WANT
        assert sorted(r["offset"] for r in read_raw(spark, paths).collect()) == list(range(7))


def test_stream_runs_on_until_it_is_stopped(spark, scratch):
    topic, paths = f"{scratch}/topic", IngestPaths.under(f"{scratch}/out")
    add_messages(spark, topic, messages()[:2])
    query = start_ingest(spark, topic, paths, available_now=False, preview=False)
    try:
        query.processAllAvailable()
        assert values(latest_extremes(read_stats(spark, paths)))[3] == ("early", 99.0)
        add_messages(spark, topic, messages()[2:])
        deadline = time.time() + 60
        while read_raw(spark, paths).count() < 7 and time.time() < deadline:
            time.sleep(0.5)
        assert query.isActive and values(latest_extremes(read_stats(spark, paths))) == WANT
    finally:
        query.stop()

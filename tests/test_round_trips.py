"""Exact round trips over whole tables, including the odd rows: CSV export and published JSON."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from linkflow.operators.messages import decode_messages
from linkflow.plans import recordings
from linkflow.sources.tables import trajectories
from tests.compare import assert_same_rows


def _folder(name: str) -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(root, name)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_csv_export_reads_back_every_row_unchanged(spark, folder, scratch):
    data = _folder(folder)
    back = recordings.export_trajectory_csv(spark, data, target=f"{scratch}/csv")
    assert_same_rows(back.collect(), trajectories(spark, data).collect(), folder)


@pytest.mark.parametrize("folder", ["odd"])
def test_published_values_decode_to_published_fields(spark, folder, scratch):
    msgs = recordings.publish_positions(spark, _folder(folder), topic_dir=f"{scratch}/topic")
    as_records = msgs.select(
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.lit(None).cast("timestamp").alias("timestamp"),
        F.col("value").cast("binary").alias("value"),
        "name", "origin", "destination", "time", "link", "position", "spacing", "speed",
    )
    fields = ["name", "origin", "destination", "time", "link", "position", "spacing", "speed"]
    decoded = decode_messages(as_records.select("partition", "offset", "timestamp", "value"))
    got = decoded.select("offset", *fields, "bad")
    want = as_records.select("offset", *fields, F.lit(False).alias("bad"))
    assert_same_rows(got.collect(), want.collect(), "published")
    written = spark.read.parquet(f"{scratch}/topic")
    assert written.count() == msgs.count()
    assert written.where(F.col("key").isNotNull()).count() == 0

"""Lost, restored and interrupted streams: the tables hold every message exactly once."""

from __future__ import annotations

import random
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linkflow.operators.link_stats import link_stats
from linkflow.operators.messages import decode_messages, dedupe_records
from linkflow.plans import upsert
from linkflow.sources.tables import position_messages
from linkflow.streaming.ingest import IngestPaths, ingest_writer, merged_stats, read_raw, read_stats, recover_position_ingest, start_ingest
from linkflow.streaming.offsets import BLOCK, merge_ranges, not_within, offset_ranges
from linkflow.streaming.sinks import batch_writer, run_to_end
from tests.compare import assert_same_rows
from tests.tables import write_tables
from tests.test_repeated_runs import add_messages, message


def stored(spark, paths) -> tuple[list[int], int]:
    """Stored offsets, and how many records the statistics count."""
    return sorted(r["offset"] for r in read_raw(spark, paths).collect()), read_stats(spark, paths).agg(F.sum("vcount")).first()[0]


def ingest(spark, topic, paths, **how):
    run_to_end(start_ingest(spark, topic, paths, preview=False, max_files_per_trigger=1, **how))


def test_new_checkpoint_adds_only_what_the_tables_lack(spark, scratch):
    paths = IngestPaths.under(f"{scratch}/out")
    add_messages(spark, f"{scratch}/one", [message(0), message(1), message(1)])
    ingest(spark, f"{scratch}/one", paths)
    assert stored(spark, paths) == ([0, 1, 1], 3)  # the topic itself delivered one message twice
    # The topic no longer holds offset 0.
    for rows in ([message(1), message(2)], [message(3)]):
        add_messages(spark, f"{scratch}/two", rows)
    renewed = IngestPaths(paths.raw, paths.stats, f"{scratch}/new_checkpoint")
    for _ in range(2):
        ingest(spark, f"{scratch}/two", renewed)
        assert stored(spark, renewed) == ([0, 1, 1, 2, 3], 5)


def test_older_checkpoint_put_back_neither_hides_nor_doubles_messages(spark, scratch):
    paths, topic = IngestPaths.under(f"{scratch}/out"), f"{scratch}/topic"
    add_messages(spark, topic, [message(0)])
    ingest(spark, topic, paths)
    shutil.copytree(paths.checkpoint, f"{scratch}/older")
    for offset in (1, 2, 3):
        add_messages(spark, topic, [message(offset)])
        ingest(spark, topic, paths)
    older = IngestPaths(paths.raw, paths.stats, f"{scratch}/older")
    add_messages(spark, topic, [message(4)])
    # One batch now holds what were three before.
    run_to_end(start_ingest(spark, topic, older, preview=False))
    assert stored(spark, older) == ([0, 1, 2, 3, 4], 5)
    add_messages(spark, topic, [message(5)])
    ingest(spark, topic, older)
    assert stored(spark, older) == ([0, 1, 2, 3, 4, 5], 6)


def test_interrupted_batch_is_invisible_until_it_is_written_again(spark, scratch):
    paths = IngestPaths.under(f"{scratch}/out")
    write = ingest_writer(paths, preview=False)

    def fails(rows, tag):
        write(rows, tag)
        raise OSError("made up for the test: the executor is lost after the rows were written")

    records = spark.createDataFrame([message(0), message(1)], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")
    tables = [paths.raw, paths.stats]
    with pytest.raises(OSError):
        batch_writer(fails, tables, paths.checkpoint)(records, 0)
    assert read_raw(spark, paths).count() == 0
    for _ in range(2):
        batch_writer(write, tables, paths.checkpoint)(records, 0)
        assert stored(spark, paths) == ([0, 1], 2)


def test_recovered_ingest_counts_every_record_once(spark, sf0001, scratch):
    unique = decode_messages(dedupe_records(position_messages(spark, sf0001)))
    want = merged_stats(link_stats(unique.select("time", "link", "speed")))
    assert_same_rows(recover_position_ingest(spark, sf0001, f"{scratch}/out").collect(), want.collect())


def test_upsert_recognises_messages_that_another_stream_stored(spark, scratch):
    docs = [("a", "01/06/2024 10:00:00", "A1B1", 2, 20.0, 40.0, 2)]
    folder = write_tables(spark, f"{scratch}/tables", link_stat_docs=docs, position_messages=[message(0), message(1)])
    (first,) = upsert.upsert_link_stats(spark, folder, f"{scratch}/out").collect()
    shutil.copytree(f"{scratch}/out/compacted", f"{scratch}/copy/compacted")
    add_messages(spark, f"{folder}/position_messages.parquet", [message(2)])
    (second,) = upsert.upsert_link_stats(spark, folder, f"{scratch}/copy").collect()
    assert (first["vcount"], second["vcount"]) == (4, 5)


def test_offset_ranges(spark):
    rng = random.Random(1)
    ids = [(f"t{rng.randrange(2)}", rng.randrange(2), rng.choice([0, BLOCK - 20]) + rng.randrange(40)) for _ in range(150)]
    df = spark.createDataFrame([*ids, (None, 0, 1), ("t0", 0, None)], "topic string, partition int, offset bigint")
    parts = [df.where(F.col("offset") % 3 == i) for i in range(3)]
    merged = merge_ranges(offset_ranges(parts[0]).union(offset_ranges(parts[1])).union(offset_ranges(parts[0]))).collect()
    held = {i for i in ids if i[2] % 3 != 2}
    assert {(r["topic"], r["partition"], o) for r in merged for o in range(r["first"], r["last"] + 1)} == held
    borders = Counter((t, p, o // BLOCK) for t, p, o in held if (t, p, o - 1) not in held or o % BLOCK == 0)
    assert Counter((r["topic"], r["partition"], r["block"]) for r in merged) == borders
    left = not_within(df, spark.createDataFrame(merged)).collect()
    assert Counter(map(tuple, left)) == Counter([i for i in ids if i not in held] + [(None, 0, 1), ("t0", 0, None)])

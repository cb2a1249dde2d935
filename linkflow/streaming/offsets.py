"""Which records of a topic a table already holds, as ranges of offsets.

A record is identified by topic, partition and offset.  Topics number their records
without gaps, so what a table holds is a few ranges, however many records it has.
Ranges end at block borders: blocks are the join keys and bound every window below.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 1 << 14
RANGES = "topic STRING, partition INT, block BIGINT, first BIGINT, last BIGINT"
KEYS = ("topic", "partition", "block")


def _block():
    return F.floor(F.col("offset") / BLOCK).cast("long").alias("block")


def offset_ranges(records: DataFrame) -> DataFrame:
    """The ranges of offsets that occur in ``records``; rows without an identity are left out."""
    ids = records.select("topic", "partition", "offset").dropna().distinct().withColumn("block", _block())
    # Within an unbroken range, the offset and its rank grow together.
    start = F.col("offset") - F.row_number().over(Window.partitionBy(*KEYS).orderBy("offset"))
    ranges = ids.withColumn("start", start).groupBy(*KEYS, "start")
    return ranges.agg(F.min("offset").alias("first"), F.max("offset").alias("last")).drop("start")


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """The same offsets in as few ranges as possible."""
    order = Window.partitionBy(*KEYS).orderBy("first", "last")
    before = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = ranges.withColumn("opens", F.when(F.col("first") <= before + 1, 0).otherwise(1))
    numbered = opened.withColumn("number", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*KEYS, "number").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("number")


def not_within(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records whose offsets no range covers."""
    r, held = records.alias("r"), ranges.alias("held")
    same = (
        (F.col("r.topic") == F.col("held.topic"))
        & (F.col("r.partition") == F.col("held.partition"))
        & (F.floor(F.col("r.offset") / BLOCK) == F.col("held.block"))
        & F.col("r.offset").between(F.col("held.first"), F.col("held.last"))
    )
    return r.join(held, same, "left_anti")

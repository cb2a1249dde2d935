"""Queues of standing vehicles: where they fill a link and block the one before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkflow.session import use_utc
from linkflow.sources.tables import read_table, road_links, sized_broadcast, trajectories

# Standing platoons of one queue are at most so many metres apart.
QUEUE_GAP_M = 90.0
LINK_TICK = ("run_id", "t", "link")


def all_recordings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The recordings of the simulation runs and of the jammed corridors."""
    return trajectories(spark, sf_dir).unionByName(read_table(spark, sf_dir, "jam_trajectories"))


def standing_queues(recordings: DataFrame, links: DataFrame, gap: float = QUEUE_GAP_M) -> DataFrame:
    """The queue at the downstream end of every link and tick: ``tail`` is its last x, ``platoons`` its length.

    A queue begins within ``gap`` of the link's end and goes on while the next
    standing platoon is no farther back than that.
    """
    roads = sized_broadcast(links.select("link", "length"))
    standing = recordings.where("v = 0 AND x >= 0").join(roads, "link").where("x <= length")
    # Repeated rows collapse first, so a window holds no more than what stands on one link.
    places = standing.groupBy(*LINK_TICK, "x", "length").agg(F.collect_set("name").alias("names"))
    order = Window.partitionBy(*LINK_TICK).orderBy(F.desc("x"))
    ahead = F.lag("x").over(order)
    breaks = F.when(ahead.isNull(), F.col("x") < F.col("length") - gap).otherwise(ahead - F.col("x") > gap)
    broken = F.max("breaks").over(order.rowsBetween(Window.unboundedPreceding, 0))
    queued = places.withColumn("breaks", breaks).withColumn("broken", broken).where(~F.col("broken"))
    return queued.groupBy(*LINK_TICK).agg(
        F.min("x").alias("tail"),
        F.size(F.array_distinct(F.flatten(F.collect_list("names")))).cast("long").alias("platoons"),
    )


def link_queue_spillback(spark: SparkSession, sf_dir: str, gap: float = QUEUE_GAP_M) -> DataFrame:
    """Links whose queue reaches back to their start while an upstream link has a queue too."""
    use_utc(spark)
    links = road_links(spark, sf_dir)
    queues = standing_queues(all_recordings(spark, sf_dir), links, gap)
    down = links.alias("down")
    turns = (F.col("up.to_node") == F.col("down.from_node")) & (F.col("up.from_node") != F.col("down.to_node"))
    # A link has a few upstream ones, so the pairs are about as many as the links.
    pairs = down.join(sized_broadcast(links).alias("up"), turns).select(
        F.col("down.link").alias("link"), F.col("up.link").alias("upstream_link"), F.col("up.length").alias("upstream_length")
    )
    full = queues.where(F.col("tail") <= gap).join(pairs, "link")
    behind = queues.select(
        "run_id", "t", F.col("link").alias("upstream_link"), F.col("tail").alias("upstream_tail"), F.col("platoons").alias("upstream_platoons")
    )
    return full.join(behind, ["run_id", "t", "upstream_link"]).select(
        *LINK_TICK,
        "upstream_link",
        "platoons",
        "upstream_platoons",
        (F.col("upstream_length") - F.col("upstream_tail")).alias("upstream_queue_m"),
    )

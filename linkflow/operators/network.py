"""Shortest travel times on the road graph with DataFrame joins.

All-pairs distances come from repeated min-plus squaring: after k rounds
every pair's best path of up to 2**k links is known, so ceil(log2(nodes))
rounds suffice.  Each round is one self-join on the middle node and one
grouping; the result is checkpointed to the shared folder so that lineage
does not double every round.  Ties in cost (within a relative 1e-9) go to
the path with fewer links.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.session import ensure_checkpoint_dir
from linkflow.sources.tables import sized_broadcast

REL_TOL = 1e-9


def _best(candidates: DataFrame) -> DataFrame:
    """Per (src, dst): least cost, then fewest hops among costs equal within the tolerance.

    One aggregation: the pair's candidates (at most one per middle node) are
    collected with the least cost, then filtered in the row.
    """
    g = candidates.groupBy("src", "dst").agg(
        F.min("cost").alias("cost"), F.collect_list(F.struct("cost", "hops")).alias("_c")
    )
    limit = F.col("cost") + F.abs(F.col("cost")) * REL_TOL
    near = F.filter("_c", lambda c: c["cost"] <= limit)
    hops = F.array_min(F.transform(near, lambda c: c["hops"]))
    return g.select("src", "dst", "cost", hops.alias("hops"))


def all_pairs(edges: DataFrame) -> DataFrame:
    """``edges`` (src, dst, cost) to (src, dst, cost, hops) for every reachable pair, src != dst."""
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    d = _best(edges.where(F.col("src") != F.col("dst")).withColumn("hops", F.lit(1))).checkpoint()
    nodes = d.select(F.col("src").alias("n")).union(d.select(F.col("dst").alias("n"))).distinct().count()
    rounds = max(1, math.ceil(math.log2(max(nodes - 1, 2))))
    summary = _summary(d)
    for _ in range(rounds):
        # Pairs are bounded by the road graph (nodes squared), so one side may be
        # broadcast after its size check; the other side is never shuffled.
        a, b = d.alias("a"), sized_broadcast(d).alias("b")
        via = a.join(b, F.col("a.dst") == F.col("b.src")).select(
            F.col("a.src").alias("src"),
            F.col("b.dst").alias("dst"),
            (F.col("a.cost") + F.col("b.cost")).alias("cost"),
            (F.col("a.hops") + F.col("b.hops")).alias("hops"),
        )
        d = _best(d.unionByName(via.where(F.col("src") != F.col("dst")))).checkpoint()
        # No cost ever rises, and hops fall only while costs stay equal, so equal
        # totals of both mean the round changed nothing.
        previous, summary = summary, _summary(d)
        if summary == previous:
            break
    return d


def _summary(d: DataFrame) -> tuple:
    row = d.agg(F.count(F.lit(1)), F.sum("cost"), F.sum("hops")).first()
    return tuple(row)

"""Connected components of a link table, by alternating star operations.

Every round replaces links by links to the smallest neighbour: first towards
larger neighbours (large star), then towards smaller ones (small star).  The
table never grows beyond one row per link, ends as one link from every node to
its component's smallest id, and takes a number of rounds that grows with the
logarithm of the component size.  All rounds are joins and grouped minima.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.llm.common import drop_step, store_step


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    low = F.least("a", "low")
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), low.alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    others = links.join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return others.union(least.select("a", F.col("low").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links`` that is not its component's smallest.

    ``links`` has two columns of the same orderable type, taken in order;
    direction, repeats and self-links do not matter.  Nodes that are absent
    from the result are their own component's smallest id.
    """
    links, path = store_step(_downward(links.toDF("a", "b").dropna()), "components")
    state = F.struct(F.count("*"), F.bit_xor(F.xxhash64("a", "b")))
    seen = links.select(state.alias("s")).first()["s"]
    while seen[0]:
        links, previous = _next_round(links, path)
        drop_step(links, path)
        path = previous
        now = links.select(state.alias("s")).first()["s"]
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("id"), F.col("b").alias("component"))


def _next_round(links: DataFrame, path: str) -> tuple[DataFrame, str]:
    return store_step(_downward(_small_star(_downward(_large_star(links)))), "components")


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of linked rows; a group's label is its smallest row."""
    while len(a):
        la, lb = labels[a], labels[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        labels[np.maximum(la, lb)] = np.minimum(la, lb)
        while not np.array_equal(up := labels[labels], labels):
            labels[:] = up

"""All pairs of embeddings above a cosine threshold, by dual traversal of cover trees.

On unit vectors a cosine threshold is a distance.  A cover tree splits a set into
balls around some of its members, level by level with half the radius.  Two trees
are walked together: a pair of balls whose centres are farther apart than both
covering radii and the threshold distance holds no link and is left out whole; in a
pair that is near enough for its radii all vectors are linked, and counted whole;
the rest is split further, down to single vectors.  The top level is spread over the
cluster as cells, and every pair of cells that the same bound lets through is
compared in its own task, in blocks of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.common import store_step
from linkflow.llm.components import connected_components, join_labels
from linkflow.sources.tables import read_table

LEAST_COSINE = 0.9
# Vectors of one cell that a task holds of either side.
BLOCK_ROWS = 8192
# Cells of the top level, and the sample of vectors that their centres come from.
MOST_CELLS = 64
SAMPLE_ROWS = 2000
# Balls of so few vectors are split into single vectors at once.
SMALL_BALL = 8
# Size of the matrices of distances between balls.
MATRIX_ROWS = 256
MATRIX_COLUMNS = 1024
# Distances from scalar products are exact to about this much.
ROUNDING = 1e-7


def _distance(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, ((x - centre) ** 2).sum(axis=1)))


def separated_centres(x: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors farther than ``radius`` from each other, with every vector that near to one; and whose each one is."""
    least = 1 - radius**2 / 2  # scalar product of unit vectors at this distance
    centres: list[int] = []
    owner = np.zeros(len(x), np.int64)
    left = np.arange(len(x))
    while len(left):
        head = x[left[:MATRIX_ROWS]]
        near = head @ head.T >= least
        chosen, covered = [], np.zeros(len(head), bool)
        for i in range(len(head)):
            if not covered[i]:
                chosen.append(i)
                covered |= near[i]
                covered[i] = True
        products = x[left] @ head[chosen].T
        products[chosen, range(len(chosen))] = 2
        nearest = products.argmax(axis=1)
        inside = products[np.arange(len(left)), nearest] >= least
        owner[left[inside]] = nearest[inside] + len(centres)
        centres += left[chosen].tolist()
        left = left[~inside]
    return np.array(centres), owner


class CoverTree:
    """Nested balls around members: each level halves the radius, down to single vectors.

    ``order`` holds the rows so that every ball has a range of it, from ``begin`` to
    ``end``.  The children of a ball are ``n_children`` balls from ``first`` on; a
    single vector is its own child.
    """

    def __init__(self, x: np.ndarray, rows: np.ndarray, copies: np.ndarray, reach: float):
        self.order = rows.copy()
        begin, end, first, n_children, radii = [0], [len(rows)], [], [], []
        ball = 0
        while ball < len(begin):
            low, high = begin[ball], end[ball]
            if high - low == 1:
                radii.append(0.0)
                first.append(ball)
                n_children.append(1)
                ball += 1
                continue
            own = self.order[low:high]
            radii.append(float(_distance(x[own], x[own[0]]).max()))
            if len(own) <= SMALL_BALL or radii[ball] <= ROUNDING:
                sizes = np.ones(len(own), np.int64)
            else:
                half = reach * 2.0 ** (np.ceil(np.log2(radii[ball] / reach)) - 1)
                centres, owner = separated_centres(x[own], half)
                follows = np.ones(len(own), bool)
                follows[centres] = False
                self.order[low:high] = own[np.lexsort((follows, owner))]
                # Rounding can leave a ball in one part, which would never end.
                sizes = np.bincount(owner) if len(centres) > 1 else np.ones(len(own), np.int64)
            first.append(len(begin))
            n_children.append(len(sizes))
            ends = low + np.cumsum(sizes)
            begin += (ends - sizes).tolist()
            end += ends.tolist()
            ball += 1
        self.begin, self.end, self.first, self.n_children = map(np.array, (begin, end, first, n_children))
        self.radius, self.centre = np.array(radii), self.order[self.begin]
        before = np.concatenate([[0], np.cumsum(copies[self.order])])
        self.copies = before[self.end] - before[self.begin]
        # Links of a ball's every vector, added where its range begins and taken off where it ends.
        self.added = np.zeros(len(rows) + 1, np.int64)
        self.together = np.zeros(len(begin), bool)

    def children(self, balls: np.ndarray) -> np.ndarray:
        sizes = self.n_children[balls]
        return np.repeat(self.first[balls] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())

    def add_links(self, balls: np.ndarray, n: np.ndarray) -> None:
        np.add.at(self.added, self.begin[balls], n)
        np.subtract.at(self.added, self.end[balls], n)
        self.together[balls] = True


class Comparison:
    """Link counts and groups among the vectors of a task."""

    def __init__(self, x: np.ndarray, copies: np.ndarray, cosine: float):
        self.x, self.copies, self.cosine = x, copies, cosine
        self.reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)))
        self.links = np.zeros(len(x), np.int64)
        self.labels = np.arange(len(x))
        # Pairs of balls whose distance was measured.
        self.measured = 0

    def tree(self, rows: np.ndarray) -> CoverTree:
        return CoverTree(self.x, rows, self.copies, max(self.reach, ROUNDING))

    def walk(self, a: CoverTree, b: CoverTree) -> None:
        """Find all links between two trees, or within one (``a is b``)."""
        top = np.zeros(1, np.int64)
        work = [(top, top)]
        while work:
            ours, others = work.pop()
            if len(ours) > MATRIX_ROWS:
                work.append((ours[MATRIX_ROWS:], others))
                ours = ours[:MATRIX_ROWS]
            if len(others) > MATRIX_COLUMNS:
                # Balls of like radius together: the largest of a matrix sets its first, rough bound.
                others = others[np.argsort(b.radius[others], kind="stable")]
                work.append((ours, others[MATRIX_COLUMNS:]))
                others = others[:MATRIX_COLUMNS]
            i, j = self.open_pairs(a, b, ours, others)
            rows, starts = np.unique(i, return_index=True)
            work += [(a.children(ours[[row]]), b.children(others[own])) for row, own in zip(rows, np.split(j, starts[1:]))]
        for tree in {id(t): t for t in (a, b)}.values():
            self.links[tree.order] += np.cumsum(tree.added[:-1])
            for ball in np.flatnonzero(tree.together & (tree.end - tree.begin > 1)):
                own = tree.order[tree.begin[ball] : tree.end[ball]]
                join_labels(self.labels, own, np.full(len(own), own[0]))
        if a is b:
            self.links[a.order] -= self.copies[a.order]

    def open_pairs(self, a: CoverTree, b: CoverTree, ours: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the pairs that must be split further.

        Pairs too far apart for any link are left out; pairs so near that all their
        vectors are linked, and linked single vectors, are counted here.
        """
        self.measured += len(ours) * len(others)
        products = self.x[a.centre[ours]] @ self.x[b.centre[others]].T
        farthest = np.minimum(2, a.radius[ours] + b.radius[others].max() + self.reach + ROUNDING)
        i, j = np.nonzero(products >= 1 - farthest[:, None] ** 2 / 2 - ROUNDING**2)
        cosines = products[i, j]
        radii = a.radius[ours[i]] + b.radius[others[j]]
        apart = np.sqrt(np.maximum(0, 2 - 2 * cosines))
        single = (a.end - a.begin)[ours[i]] + (b.end - b.begin)[others[j]] == 2
        linked = np.where(single, cosines >= self.cosine, apart + radii <= self.reach - ROUNDING)
        p, q = ours[i[linked]], others[j[linked]]
        a.add_links(p, b.copies[q])
        if a is not b:
            b.add_links(q, a.copies[p])
        join_labels(self.labels, a.centre[p], b.centre[q])
        is_open = ~single & ~linked & (apart <= radii + self.reach + ROUNDING)
        return i[is_open], j[is_open]


def _vectors(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1)


def compare_blocks(table: pa.Table, cosine: float) -> pa.Table:
    """Links among one block's vectors, or between two blocks (column ``second``)."""
    second = table["second"].to_numpy().astype(bool)
    ids, found = table["id"].to_numpy(), Comparison(_vectors(table["unit"]), table["copies"].to_numpy(), cosine)
    sides = [found.tree(rows) for rows in (np.flatnonzero(~second), np.flatnonzero(second)) if len(rows)]
    if table["alone"][0].as_py():
        found.walk(sides[0], sides[0])
    elif len(sides) == 2:
        found.walk(*sides)
    linked = np.flatnonzero(found.links)
    return pa.table({"a": ids[linked], "b": ids[found.labels[linked]], "n": found.links[linked]})


def _centres(sample: np.ndarray, cells: int) -> np.ndarray:
    """Sample vectors far from each other: each next one is the farthest from those before."""
    chosen = [0]
    away = _distance(sample, sample[0])
    while len(chosen) < cells and away.max() > ROUNDING:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, _distance(sample, sample[chosen[-1]]))
    return sample[chosen]


def unit_vectors(column: pa.ListArray, size: int) -> pa.Array:
    """The vectors in double precision with length 1, filled up with zeros to ``size``; null if without direction."""
    lengths = np.array(column.value_lengths().fill_null(0), dtype=np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    x = np.zeros((len(column), size))
    x[row, place] = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    largest = np.abs(x).max(axis=1, initial=0)
    good = np.isfinite(largest) & (largest > 0)
    x[~good], largest[~good] = 1, 1
    x /= largest[:, None]
    x /= np.sqrt((x * x).sum(axis=1))[:, None]
    offsets = pa.array(np.arange(len(x) + 1) * size, pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(x.ravel()), mask=pa.array(~good))


def similar_links(units: DataFrame, cosine: float = LEAST_COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``(a, b, n)``: ``a`` has ``n`` linked others in one task, and is in one group with ``b``.

    ``units`` is a stored table of distinct unit vectors ``(id, unit, copies)``.
    Sums of ``n`` are exact link counts and the groups connect exactly what links do.
    """
    total = units.count()
    picked = units.select("unit").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).collect()
    if not picked:
        return units.sparkSession.createDataFrame([], "a long, b long, n long")
    centres = _centres(np.array([r["unit"] for r in picked]), min(MOST_CELLS, -(-total // block_rows)))

    def nearest(vectors: pa.Array) -> pa.Array:
        x = _vectors(pa.chunked_array([vectors]))
        away = np.stack([_distance(x, c) for c in centres])
        cells = away.argmin(axis=0)
        return pa.StructArray.from_arrays([pa.array(cells), pa.array(away.min(axis=0))], ["cell", "away"])

    placed = units.withColumn("at", F.arrow_udf(nearest, "cell long, away double")("unit"))
    placed, _ = store_step(placed.select("id", "unit", "copies", "at.cell", "at.away"), "cells")
    cells = {r[0]: (r[1], r[2]) for r in placed.groupBy("cell").agg(F.max("away"), F.count("*")).collect()}
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + ROUNDING
    partners = [
        F.struct(F.lit(i).cast("long").alias("cell"), F.lit(j).cast("long").alias("other"), F.lit(blocks(i)).alias("own_blocks"), F.lit(blocks(j)).alias("blocks"))
        for blocks in [lambda c: -(-cells[c][1] // block_rows)]
        for i in cells
        for j in cells
        if _distance(centres[[i]], centres[j])[0] <= cells[i][0] + cells[j][0] + reach
    ]
    routes = units.sparkSession.range(1).select(F.inline(F.array(*partners)))
    mine = F.struct(F.col("cell").alias("cell"), F.pmod(F.xxhash64("id"), F.col("own_blocks")).alias("block"))
    other = F.struct(F.col("other").alias("cell"), F.col("block").cast("long").alias("block"))
    sent = (
        placed.join(F.broadcast(routes), "cell")
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", "unit", "copies", mine.alias("mine"), other.alias("other"))
        .select("id", "unit", "copies", F.least("mine", "other").alias("low"), F.greatest("mine", "other").alias("high"), (F.col("mine") > F.col("other")).alias("second"))
        .withColumn("alone", F.col("low") == F.col("high"))
    )
    return sent.groupBy("low", "high").applyInArrow(lambda t: compare_blocks(t, cosine), "a long, b long, n long")


def near_embeddings(
    df: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = LEAST_COSINE
) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row.

    ``n_links`` counts the other vectors with at least this cosine and
    ``component_id`` is the smallest id reachable over links.  Vectors that are
    null, empty or zero, or hold null or non-finite components, link with nothing.
    Shorter vectors count as filled up with zeros.  Rows with a null id have no
    part in links and are their own component (null).
    """
    rows = df.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(embedding).alias("vector"))
    size = rows.select(F.max(F.size("vector"))).first()[0] or 0
    unit = F.arrow_udf(lambda column: unit_vectors(column, max(size, 0)), "array<double>")
    rows, _ = store_step(rows.select("vec_id", unit("vector").alias("unit")), "unit-vectors")
    usable = rows.where("unit is not null and vec_id is not null")
    distinct = usable.groupBy("unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    distinct, _ = store_step(distinct, "distinct-vectors")
    links, _ = store_step(similar_links(distinct, cosine), "vector-links")
    counted = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("n"))
    found = (
        distinct.join(counted, "id", "left")
        .join(connected_components(links.select("a", "b")), "id", "left")
        .select("unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component"))
    )
    own = usable.join(found, "unit").select("vec_id", "n", "component")
    rest = rows.where("unit is null or vec_id is null").select("vec_id", F.lit(0).cast("long"), "vec_id")
    result = own.union(rest).toDF(vec_id, "n_links", "component_id")
    return result.withColumn("kept", F.col(vec_id).eqNullSafe(F.col("component_id")))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Link counts and near-duplicate groups of all embeddings, whatever their labels."""
    return near_embeddings(read_table(spark, folder, "embeddings"))

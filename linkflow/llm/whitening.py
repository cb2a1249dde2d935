"""Whitening of embeddings along their principal components, found by contour integration.

Vectors are counted in whole steps of 1/1024, so that sums over any number of tasks are
exact.  The covariance matrix, whose size depends on the dimensions alone, is solved in
one place by the FEAST method: a quadrature of solves with complex shifts around an
interval of eigenvalues projects random vectors onto the eigenvectors inside, and a
Rayleigh-Ritz step extracts them.  The signs of the pivots of a shifted matrix count the
eigenvalues below the shift; they place the interval and show that none was missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.sources.tables import read_table

COMPONENTS = 8
STEPS = 1024
SHIFT = 100_000
# Entries count as at most this far from zero, in steps, so that differences of sums stay exact.
FARTHEST = 1 << 40
# Quadrature points on the upper half of the contour.
POINTS = 8
# Eigenvalues below this share of the largest are rounding, not directions.
LEAST_SHARE = 1e-12


def below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are less than ``shift``: its negative pivots."""
    left = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * (np.abs(matrix).max() + abs(shift) + np.finfo(float).tiny)
    negative = 0
    while len(left):
        pivot = left[0, 0] if abs(left[0, 0]) > tiny else -tiny
        negative += pivot < 0
        left = left[1:, 1:] - np.outer(left[1:, 0], left[0, 1:] / pivot)
    return negative


def _edge(matrix: np.ndarray, count: int, low: float, high: float) -> tuple[float, float]:
    """A narrow interval with more than ``count`` eigenvalues above its low end and at most ``count`` above its high end."""
    for _ in range(60):
        middle = (low + high) / 2
        if high - low <= 1e-3 * abs(high) or middle in (low, high):
            break
        if len(matrix) - below(matrix, middle) > count:
            low = middle
        else:
            high = middle
    return low, high


def eigenpairs_between(matrix: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues of a symmetric matrix in ``[low, high)``, falling, and their unit vectors as columns."""
    size, wanted = len(matrix), below(matrix, high) - below(matrix, low)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(0.5j * np.pi * (nodes + 1))
    start = np.random.default_rng(0).normal(size=(size, min(size, wanted + wanted // 2 + 4)))
    values, vectors, before = np.zeros(0), start, np.inf
    for _ in range(50):
        inside = np.zeros_like(vectors)
        for turn, weight in zip(turns, weights):
            solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, vectors)
            inside += (weight * radius * turn * solved).real / 2
        # Directions from outside the interval shrink; a new orthogonal basis keeps them apart.
        basis, _ = np.linalg.qr(inside)
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        vectors = basis @ turned
        kept = (values >= low) & (values < high)
        error = np.abs(matrix @ vectors[:, kept] - vectors[:, kept] * values[kept]).max(initial=0)
        if kept.sum() == wanted and (error == 0 or error >= before / 2 and error <= 1e-12 * max(abs(low), abs(high))):
            order = np.argsort(-values[kept], kind="stable")
            return values[kept][order], vectors[:, kept][:, order]
        before = error
    raise ArithmeticError(f"{kept.sum()} of {wanted} eigenvalues between {low} and {high} found, error {error}")


def leading_components(covariance: np.ndarray, count: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues above zero, falling, and their unit vectors as columns."""
    top = float(np.abs(covariance).sum(axis=1).max(initial=0))
    if not top:
        return np.zeros(0), np.zeros((len(covariance), 0))
    top = _edge(covariance, 0, 0.0, 1.001 * top)[1]
    above = len(covariance) - below(covariance, LEAST_SHARE * top)
    low = LEAST_SHARE * top
    if above > count:
        # Between the last wanted eigenvalue and the next one, as far from both as possible.
        next_one = _edge(covariance, count, low, top)[1]
        last = _edge(covariance, count - 1, low, top)[0]
        low = (next_one + last) / 2 if next_one < last else min(next_one, last) * (1 - 1e-3)
    values, vectors = eigenpairs_between(covariance, low, 1.001 * top)
    return values[:count], vectors[:, :count]


def in_steps(column: pa.ListArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, x)``: the rows whose vectors are whole and finite, and their entries in shifted steps."""
    lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    place = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # null becomes NaN
    good = np.array(column.is_valid())
    good[row[~np.isfinite(entries)]] = False
    x = np.zeros((len(column), size))
    x[row, place] = entries
    with np.errstate(over="ignore", invalid="ignore"):
        x = np.clip(np.floor(STEPS * x[good]), -FARTHEST, FARTHEST).astype(np.int64) + SHIFT
    return np.flatnonzero(good), x


def _sums(vectors: DataFrame, of_batch: Callable[[pa.ListArray], np.ndarray], kind: str = "double") -> list:
    """The sum over all batches of an array of numbers, added up by place; whole numbers (``long``) exactly."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = of_batch(batch.column(0))
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(total)), "value": total})

    value = F.col("value").cast("decimal(38,0)") if kind == "long" else F.col("value")
    rows = vectors.mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum(value)).collect()
    return [value for _, value in sorted(rows)]


def _upper(products: np.ndarray) -> np.ndarray:
    return products[np.triu_indices(len(products))]


def _symmetric(upper: np.ndarray, size: int) -> np.ndarray:
    whole = np.zeros((size, size))
    whole[np.triu_indices(size)] = upper
    return whole + np.triu(whole, 1).T


def _squared_deviation(x: np.ndarray, sums: list[int], n: int) -> list[int]:
    """The exact sum of ``(n x - sum) ** 2`` over the dimensions of each row."""
    if 2 * n * max(int(np.abs(x).max(initial=0)), 1) >= 2**62:
        away = n * x.astype(object) - np.array(sums, dtype=object)
    else:
        away = n * x - np.array(sums, dtype=np.int64)
    if int(np.abs(away).max(initial=0)) ** 2 * len(sums) >= 2**63:
        away = away.astype(object)
    return [int(v) for v in (away**2).sum(axis=1)]


def whiten(df: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` by row and component.

    Components are numbered from 1 by falling variance, ``explained`` is their share of
    it.  ``whitened`` has mean 0 and variance 1 over all rows and no covariance between
    components; ``identity_error`` is the largest departure from that, measured on the
    result.  ``deviation`` is the squared distance from the mean, times ``n`` squared, in
    steps of 1/1024.

    Rows whose vector is null, or holds null or non-finite entries, are left out.  Shorter
    vectors count as filled up with zeros.  Directions without variance are no
    components, so equal vectors have none and give no rows.  Entries beyond a billion
    count as a billion.  Null and repeated ids stay as they are.
    """
    named = df.select(F.col(embedding).alias("vector"), F.col(vec_id).alias("vec_id"))
    size = max(0, named.select(F.max(F.size("vector"))).first()[0] or 0)
    vectors = named.select("vector")

    def first(column: pa.ListArray) -> np.ndarray:
        _, x = in_steps(column, size)
        return np.append((x - SHIFT).sum(axis=0), len(x))

    total = [int(v) for v in _sums(vectors, first, "long")] or [0] * (size + 1)
    n = total.pop()
    sums = [s + n * SHIFT for s in total]
    near = np.array([round(s / n) if n else 0 for s in sums], dtype=np.int64)
    rest = np.array([(s - n * int(m)) / n if n else 0.0 for s, m in zip(sums, near)])

    def second(column: pa.ListArray) -> np.ndarray:
        centred = (in_steps(column, size)[1] - near).astype(np.float64)
        return _upper(centred.T @ centred)

    products = _sums(vectors, second) if n else np.zeros(size * (size + 1) // 2)
    covariance = _symmetric(products, size) / max(n, 1) - np.outer(rest, rest)
    values, axes = leading_components(covariance, components)
    scaled = axes / np.sqrt(values)

    def projected(x: np.ndarray) -> np.ndarray:
        return ((x - near) - rest) @ scaled

    def third(column: pa.ListArray) -> np.ndarray:
        white = projected(in_steps(column, size)[1])
        return np.concatenate([white.sum(axis=0), _upper(white.T @ white)])

    error = 0.0
    if len(values):
        moments = np.array(_sums(vectors, third)) / n
        mean = moments[: len(values)]
        found = _symmetric(moments[len(values) :], len(values)) - np.outer(mean, mean)
        error = float(np.abs(found - np.eye(len(values))).max())

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, x = in_steps(batch.column(0), size)
            places = np.repeat(np.arange(len(good)), len(values))
            deviation = pa.array([str(v) for v in _squared_deviation(x, sums, n)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1).take(pa.array(good[places])),
                    pa.array(np.tile(np.arange(len(values), dtype=np.int32), len(good))),
                    deviation.take(pa.array(places)),
                    pa.array(projected(x).ravel()),
                ],
                names=["vec_id", "place", "deviation", "whitened"],
            )

    kind = named.schema["vec_id"].dataType.simpleString()
    result = named.mapInArrow(rows, f"vec_id {kind}, place int, deviation string, whitened double")
    shares = F.array(*[F.lit(float(v)) for v in values / max(np.trace(covariance), np.finfo(float).tiny)]).cast("array<double>")
    return result.select(
        F.col("vec_id").alias(vec_id),
        (F.col("place") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"),
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings on their eight main components; ``deviation`` is null where a long can't hold it."""
    white = whiten(read_table(spark, folder, "embeddings"))
    return white.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))

"""Embeddings projected on their principal components and scaled to unit variance.

The components come from Golub-Kahan-Lanczos bidiagonalisation. Each step multiplies the
centred rows X by a direction v and the result u by X transposed, in one pass over the rows,
which returns one number per dimension and step. The directions are kept orthogonal in full,
so the singular vectors of the small bidiagonal matrix give the components, and its singular
values their deviations. Rows are whole numbers, so their sums and distances are exact, and
every row is centred before it is multiplied.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caskflow.session import materialize

SCALE, SHIFT = 1024, 100_000
LARGEST = 2.0**40  # of a scaled entry; beyond it sums couldn't stay exact
SETTLED = 1e-14  # residual of a component, relative to the largest singular value
NONE_LEFT = 1e-11  # a direction so short, relative to it, is rounding


def whole_vectors(rows: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """vec_id and x of every usable row, where an entry c becomes floor(1024 c) + 100000.

    Rows without a vector, with an entry that is null, not finite or beyond 2**30, or with
    another length than most vectors have (the longer one if two are as frequent) are left out."""
    scaled = F.transform(F.col(embedding), lambda c: SCALE * c.cast("double"))
    usable = F.forall("scaled", lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    kept = rows.select(F.col(vec_id).alias("vec_id"), scaled.alias("scaled")).where(F.col("scaled").isNotNull() & usable)
    found = kept.select("vec_id", F.transform("scaled", lambda c: F.floor(c) + SHIFT).alias("x"))
    lengths = found.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1)
    return found.where(F.size("x") == lengths.select("length").scalar())


def block(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as one matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Centre:
    """Number of rows and their sums by dimension."""

    n: int
    sums: np.ndarray

    def far(self, x: np.ndarray) -> np.ndarray:
        """n times each row's distance from the mean, exact."""
        return self.n * x - self.sums

    def centred(self, x: np.ndarray) -> np.ndarray:
        return self.far(x) / self.n


def summed(rows: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of what ``measure`` makes of a block of them; each task passes
    on one sum per position."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(measure(block(b.column(0))) for b in batches if len(b))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "part"])

    parts = rows.select("x").mapInArrow(add, "at long, part double").groupBy("at").agg(F.sum("part").alias("part"))
    return np.array([r["part"] for r in sorted(parts.collect())])


def _orthogonal(v: np.ndarray, to: np.ndarray) -> np.ndarray:
    for _ in range(2):
        v = v - to @ (to.T @ v)
    return v


def principal_components(rows: DataFrame, centre: Centre, wanted: int, seed: int = 11) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors (dimensions, components) and their variances, largest first.

    There are fewer than ``wanted`` if the rows vary in fewer directions. The search ends when
    the wanted components have settled. If it runs into a subspace that X keeps to itself,
    variances may repeat, so the search goes on from a new direction through all dimensions."""
    size = len(centre.sums)
    rng = np.random.default_rng(seed)
    v = rng.normal(size=size)
    right = (v / np.linalg.norm(v))[:, None]
    # u = X p for each column p of ``left``, so no column with an entry per row is stored;
    # ``back`` holds X' u.
    left, back = np.zeros((size, 0)), np.zeros((size, 0))
    small = np.zeros((0, 0))
    beta, largest, split = 0.0, 0.0, False
    while True:
        k = right.shape[1]
        direction = right[:, -1] - (beta * left[:, -1] if k > 1 else 0.0)
        both = np.column_stack([left, direction])

        def products(x: np.ndarray, both: np.ndarray = both) -> np.ndarray:
            x = centre.centred(x)
            u = x @ both
            return np.r_[x.T @ u[:, -1], u.T @ u[:, -1]]

        found = summed(rows, products)
        # What is left of earlier u's in this one is taken out again.
        along = found[size:-1]
        alpha = np.sqrt(max(0.0, found[-1] - along @ along))
        largest = max(largest, alpha, beta)
        grown = np.zeros((k, k))
        grown[:-1, :-1] = small
        if k > 1:
            grown[:-1, -1] = along
            grown[-2, -1] += beta
        small = grown
        if alpha > NONE_LEFT * largest:
            small[-1, -1] = alpha
            left = np.column_stack([left, (direction - left @ along) / alpha])
            back = np.column_stack([back, (found[:size] - back @ along) / alpha])
        else:
            left, back = np.column_stack([left, np.zeros(size)]), np.column_stack([back, np.zeros(size)])
        ahead = _orthogonal(back[:, -1], right)
        beta = float(np.linalg.norm(ahead))
        u, deviations, v = np.linalg.svd(small)
        largest = max(largest, deviations[0])
        if k == size or largest == 0:
            break
        if beta <= NONE_LEFT * largest:
            beta, split = 0.0, True
            ahead = _orthogonal(rng.normal(size=size), right)
            ahead /= np.linalg.norm(ahead)
            ahead = _orthogonal(ahead, right)
        elif not split and k >= wanted and (beta * np.abs(u[-1, :wanted]) <= SETTLED * largest).all():
            break
        right = np.column_stack([right, ahead / np.linalg.norm(ahead)])
    wanted = min(wanted, int((deviations > NONE_LEFT * largest).sum())) if largest else 0
    return right @ v[:wanted].T, deviations[:wanted] ** 2 / centre.n


def whiten(spark: SparkSession, rows: DataFrame, components: int = 8) -> DataFrame:
    """Whitened coordinates of every usable vector (see :func:`whole_vectors`) on the first
    ``components`` principal components.

    Returns one row per vector and component: vec_id, component (from 1, by falling
    variance), n (vectors), deviation (n squared times the squared distance from the mean;
    null if it exceeds 64 bits), whitened, explained (the component's share of all variance)
    and identity_error (how far the covariance of the whitened coordinates is from the
    identity at most; the same everywhere). All vectors weigh the same, repeated ones too.
    Directions without variance are no components, so equal vectors, a single one or an empty
    table give an empty result. Other columns are ignored.
    """
    vectors = materialize(spark, whole_vectors(rows), "whole_vectors")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    sums = vectors.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("sum"), F.count("col").alias("n")).orderBy("pos").collect()
    if not sums:
        return spark.createDataFrame([], schema)
    centre = Centre(sums[0]["n"], np.array([r["sum"] for r in sums], np.int64))
    axes, variances = principal_components(vectors, centre, components)
    if not len(variances):
        return spark.createDataFrame([], schema)
    projection = axes / np.sqrt(variances)

    def spread(x: np.ndarray) -> np.ndarray:
        x = centre.centred(x)
        z = x @ projection
        return np.r_[(x * x).sum(), z.sum(axis=0), (z.T @ z).ravel()]

    k = len(variances)
    found = summed(vectors, spread) / centre.n
    covariance = found[1 + k :].reshape(k, k) - np.outer(found[1 : 1 + k], found[1 : 1 + k])
    error = float(np.abs(covariance - np.eye(k)).max())
    explained = variances / found[0]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            far = centre.far(block(batch.column(1)))
            exact = (far * far).sum(axis=1)
            fits = (far.astype(np.float64) ** 2).sum(axis=1) < 2.0**63
            n = len(batch) * k
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(batch))),
                    pa.array(np.full(n, centre.n)),
                    pa.array(np.repeat(exact, k), mask=np.repeat(~fits, k)),
                    pa.array((far / centre.n @ projection).ravel()),
                    pa.array(np.tile(explained, len(batch))),
                    pa.array(np.full(n, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(project, schema)

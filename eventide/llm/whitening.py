"""Whitened embeddings: principal components with unit variance and no correlation.

Components come from a Golub-Kahan-Lanczos bidiagonalisation of the centred vectors X. It never forms
their covariance: each step is one pass over the vectors that multiplies X with a few directions v
and the transpose of X with the results u. What passes between Spark and the driver is a panel of
directions, whatever the number of vectors. Every u is a product X w, so w is kept in its place, and
new directions are made orthogonal to all earlier ones on both sides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import stored

PANEL = 8  # directions multiplied in one pass; equal variances are told apart up to this number
EXACT = 1e-14
STEPS = 256  # vector entries become integers in steps of 1/256


def steps_of(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """id and x, the entries in whole steps, of the vectors that hold only finite numbers. Shorter
    vectors are filled up with zeros."""
    whole = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(vector, lambda c: F.floor(F.lit(float(STEPS)) * c.cast("double")))
    rows = vectors.filter(F.col(vector).isNotNull() & whole).select(F.col(id_column).alias("id"), x.alias("x"))
    longest = rows.agg(F.max(F.size("x"))).first()[0] or 0
    return rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), longest - F.size("x"))))


def matrix(batch: pa.RecordBatch) -> np.ndarray:
    """The x vectors of a batch as rows."""
    return np.asarray(batch.column("x").flatten()).reshape(batch.num_rows, -1)


def summed(rows: DataFrame, of: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``of(matrix)`` over all batches of rows, added up on Spark."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(matrix(batch)).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch({"place": np.arange(len(total)), "value": total})

    parts = rows.select("x").mapInArrow(task, f"place long, value {kind}")
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").collect()
    return np.array([r.value for r in found])


def orthonormal(directions: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """``directions`` without their part in ``basis``, as unit columns; those with nothing left go."""
    for _ in range(2):  # the second time removes what rounding left
        directions = directions - basis @ (basis.T @ directions)
        left, sizes, _ = np.linalg.svd(directions, full_matrices=False)
        directions = left[:, sizes > 1e-10]
    return directions


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int,
                  panel: int = PANEL) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest singular values of a matrix X and their right vectors, as columns.

    ``product(v)`` is X'(Xv). Ends once the wanted vectors are exact or all dimensions are used.
    """
    random = np.random.default_rng(0)
    v = w = back = np.empty((dims, 0))  # all v; all w, where u = Xw; and X'u
    small = np.empty((0, 0))  # u'Xv, upper bidiagonal by panels
    new = orthonormal(random.standard_normal((dims, panel)), v)
    while True:
        own, theirs, above = new, product(new), np.zeros((w.shape[1], new.shape[1]))
        for _ in range(2):  # make Xv orthogonal to all earlier u
            part = w.T @ theirs
            own, theirs, above = own - w @ part, theirs - back @ part, above + part
        sizes, turn = np.linalg.eigh((own.T @ theirs + theirs.T @ own) / 2)
        top = max(sizes.max(initial=0), np.linalg.norm(small, 2) ** 2 if small.size else 0)
        full = sizes > EXACT * top
        sizes, turn = np.sqrt(sizes[full]), turn[:, full]
        small = np.block([[small, above], [np.zeros((len(sizes), small.shape[1])), sizes[:, None] * turn.T]])
        v = np.hstack([v, new])
        w, back = np.hstack([w, own @ turn / sizes]), np.hstack([back, theirs @ turn / sizes])
        left, values, right = np.linalg.svd(small)
        rest = back - v @ (v.T @ back)
        errors = np.linalg.norm(rest @ left[:, :wanted], axis=0)
        if v.shape[1] == dims or (len(errors) == wanted and (errors <= EXACT * values[0]).all()):
            return values[:wanted], (v @ right.T)[:, :min(wanted, len(values))]
        new = orthonormal(rest[:, len(rest.T) - len(sizes):], v)
        if not new.shape[1]:  # nothing leads out of what is found: go on in any other direction
            new = orthonormal(random.standard_normal((dims, min(panel, dims - v.shape[1]))), v)


def whiten(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding",
           components: int = 4) -> DataFrame:
    """Every vector's coordinates on the first components of all distinct vectors.

    One row per vector and component: id, component (from 1, by falling variance), n (distinct
    vectors), deviation (the sum over dimensions of the squares of n*x less the sum of x; null beyond
    64 bits), whitened, explained (the component's share of all variance) and identity_error (how
    far the covariance of the whitened distinct vectors is from the identity, at most).

    Vectors that are null or hold nulls, NaN or infinities are left out. Repeated vectors count once
    for the fit and each get their rows; so do repeated and null ids. Components without variance are
    left out, so equal vectors alone, or an empty table, give no rows. Other columns are ignored.
    Entries times 256 n must fit into 64 bits.
    """
    rows = steps_of(vectors, id_column, vector)
    distinct = stored(rows.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    kind = vectors.schema[id_column].dataType.simpleString()
    schema = (f"`{id_column}` {kind}, component int, n long, deviation long, whitened double, "
              "explained double, identity_error double")
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    total = summed(distinct, lambda x: x.sum(axis=0), "long")
    centred = lambda x: (n * x - total) / n

    def product(directions: np.ndarray) -> np.ndarray:
        def of(x: np.ndarray) -> np.ndarray:
            c = centred(x)
            return c.T @ (c @ directions)
        return summed(distinct, of).reshape(directions.shape)

    variance = summed(distinct, lambda x: np.atleast_1d((centred(x) ** 2).sum()))[0] / n if len(total) else 0.0
    if not variance:
        return vectors.sparkSession.createDataFrame([], schema)
    sizes, directions = bidiagonalise(product, len(total), min(components, len(total)))
    varied = sizes ** 2 > 1e-12 * n * variance
    spread = sizes[varied] / np.sqrt(n)
    scaled = directions[:, varied] / spread

    def outer(x: np.ndarray) -> np.ndarray:
        y = centred(x) @ scaled
        return y.T @ y / n

    found = len(spread)
    error = float(np.abs(summed(distinct, outer).reshape(found, found) - np.eye(found)).max())
    explained = spread ** 2 / variance

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch)
            away = n * x - total
            squares = (away ** 2).sum(axis=1)
            fits = (away.astype(np.float64) ** 2).sum(axis=1) < 2.0 ** 63
            repeat = np.repeat(np.arange(len(x)), found)
            yield pa.record_batch([
                batch.column("id").take(pa.array(repeat)),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                pa.array(np.full(len(repeat), n)), pa.array(squares[repeat], mask=~fits[repeat]),
                pa.array((centred(x) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                pa.array(np.full(len(repeat), error))],
                [id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(task, schema)

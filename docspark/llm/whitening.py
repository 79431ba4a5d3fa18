"""Whitening of embeddings: principal components of equal variance, found by contour integration."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from docspark.llm.common import stored
from docspark.tables import load

COMPONENTS = 16
# Vectors are compared and fitted as whole numbers: steps of 1/64 above an origin.
STEPS, ORIGIN = 64, 1_000_000
# Entries beyond this count as this, so that all sums stay exact.
LARGEST = 2.0 ** 30

PER_INTERVAL = 8  # eigenvalues sought by one contour
NODES = 8  # of the quadrature on each half circle
ROUNDS = 40
_CELLS = 1 << 20  # matrix entries handled at once


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``: by the law of inertia, as many
    as there are positive pivots when the shifted matrix is factorised."""
    rest = matrix - shift * np.eye(len(matrix))
    smallest = np.finfo(float).eps * max(np.abs(matrix).max(initial=0.0), abs(shift), 1e-300)
    found = 0
    while len(rest):
        pivot, column = rest[0, 0], rest[1:, 0]
        if abs(pivot) < smallest:
            pivot = -smallest
        found += pivot > 0
        rest = rest[1:, 1:] - np.outer(column, column / pivot)
    return found


def _boundary(matrix: np.ndarray, wanted: int, low: float, high: float) -> tuple[float, int]:
    """A bound with ``wanted`` eigenvalues above it, and their number; more if they are too close
    to part."""
    while high - low > 1e-9 * high:
        middle = (low + high) / 2
        found = eigenvalues_above(matrix, middle)
        if found == wanted:
            return middle, found
        low, high = (middle, high) if found > wanted else (low, middle)
    return low, eigenvalues_above(matrix, low)


def eigenpairs_between(matrix: np.ndarray, low: float, high: float, count: int, seed: int = 5
                       ) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues of a symmetric matrix in an interval, and their unit vectors.

    The projector onto their space is the integral of the shifted matrix's inverse along a circle
    through both bounds. Quadrature applies it to a random block, a small eigenproblem in the
    space found (Rayleigh-Ritz) gives candidates, and the block is projected again until as many
    of them lie in the interval and fit the matrix to rounding as were counted.
    """
    n = len(matrix)
    centre, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    rounding = 4 * n * np.finfo(float).eps * np.linalg.norm(matrix, np.inf)
    around = radius * np.exp(0.5j * np.pi * (1 - nodes))
    block = np.random.default_rng(seed).normal(size=(n, min(n, 2 * count + 4)))
    for _ in range(ROUNDS):
        projected = np.zeros_like(block)
        for step, weight in zip(around, weights):
            solved = np.linalg.solve((centre + step) * np.eye(n) - matrix, block)
            projected += weight / 2 * (step * solved).real
        basis, _ = np.linalg.qr(projected)
        values, mixing = np.linalg.eigh(basis.T @ matrix @ basis)
        block = basis @ mixing
        # Mixtures of vectors from outside may have values in the interval, but do not fit.
        wrong = np.linalg.norm(matrix @ block - block * values, axis=0)
        found = (values > low) & (values <= high) & (wrong <= rounding)
        if found.sum() == count:
            return values[found], block[:, found]
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, {found.sum()} were found")


def leading_components(matrix: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance matrix, falling, and their unit vectors as columns.

    At most ``wanted``, and only those well above rounding error, which alone can be whitened.
    """
    top = np.abs(matrix).sum(1).max(initial=0.0) * (1 + 1e-9)  # no eigenvalue is larger
    floor = 1000 * len(matrix) * np.finfo(float).eps * top
    wanted = min(wanted, eigenvalues_above(matrix, floor)) if top > 0 else 0
    values, vectors, found, high = [], [], 0, top
    while found < wanted:
        # A short interval keeps the eigenvalues beyond it far away by its own measure, which is
        # what makes the projection sharp.
        low = max(high / 2, floor)
        above = eigenvalues_above(matrix, low)
        if above > min(found + PER_INTERVAL, wanted):
            low, above = _boundary(matrix, min(found + PER_INTERVAL, wanted), low, high)
        if above > found:
            part = eigenpairs_between(matrix, low, high, above - found)
            values.append(part[0])
            vectors.append(part[1])
        found, high = above, low
    if not found:
        return np.empty(0), np.empty((len(matrix), 0))
    # One more small eigenproblem makes vectors of neighbouring intervals orthogonal.
    basis, _ = np.linalg.qr(np.hstack(vectors))
    values, mixing = np.linalg.eigh(basis.T @ matrix @ basis)
    order = np.argsort(-values)[:wanted]
    return values[order], basis @ mixing[:, order]


def _rows(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Starts and whole numbers of the vectors in an Arrow batch, a few at a time."""
    step = max(_CELLS // size, 1)
    for at in range(0, len(column), step):
        part = column.slice(at, step).flatten().to_numpy(zero_copy_only=False).astype(float)
        yield at, np.floor(np.clip(part * STEPS, -LARGEST, LARGEST)).astype(np.int64).reshape(-1, size) + ORIGIN


def _summed(parts: DataFrame) -> dict[int, np.ndarray]:
    """Sums of the packed vectors ``values`` per ``place``; one row per place, whatever the tasks."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = place = None
        for batch in batches:
            place = batch.column("place")[:1]
            for value in batch.column("values"):
                value = np.frombuffer(value.as_buffer())
                total = value if total is None else total + value
        yield pa.RecordBatch.from_arrays([place, pa.array([total.tobytes()])], names=["place", "values"])

    rows = parts.groupBy("place").applyInArrow(add, "place int, values binary").collect()
    return {r["place"]: np.frombuffer(r["values"]) for r in rows}


def _covariance(distinct: DataFrame, n: int, sums: np.ndarray, projection: np.ndarray | None = None
                ) -> np.ndarray:
    """Covariance of the distinct vectors, or of their ``projection``, centred before multiplying."""
    def multiply(batches):
        total = 0.0
        for batch in batches:
            rows = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, len(sums))
            for at in range(0, len(rows), step):
                centred = (n * rows[at:at + step] - sums) / n
                if projection is not None:
                    centred = centred @ projection
                total = total + centred.T @ centred
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array([r.tobytes() for r in total])],
                names=["place", "values"])

    step = max(_CELLS // len(sums), 1)
    found = _summed(distinct.mapInArrow(multiply, "place int, values binary"))
    return np.stack([found[i] for i in range(len(found))]) / n


def whitened(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Every vector's coordinates on the leading principal components, scaled to variance 1.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers. Entries are counted in steps
    of 1/64. Mean and covariance are those of the distinct vectors, so copies have no weight. Rows
    whose vector is null, has a null, NaN or infinite entry, or another length than most are left
    out. Repeated rows each get their coordinates; null ids stay. Other columns are not read.

    Returns one row per vector and component: ``vec_id, component`` (from 1), ``n`` (distinct
    vectors), ``deviation`` (squared distance from the mean, times ``n`` squared; null beyond 64
    bits), ``whitened, explained`` (the component's share of all variance) and ``identity_error``
    (how far the covariance of the results is from the identity at most). There are fewer components
    than asked for if the vectors vary in fewer directions, and no rows if they are all alike.

    Only sums of the size of the covariance matrix reach the driver, which solves for its
    components.
    """
    usable = vectors.select("vec_id", "embedding").where(F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf"))))
    schema = StructType([vectors.schema["vec_id"]] + [StructField(n, t) for n, t in (
        ("component", IntegerType()), ("n", LongType()), ("deviation", LongType()), ("whitened", DoubleType()),
        ("explained", DoubleType()), ("identity_error", DoubleType()))])
    lengths = usable.groupBy(F.size("embedding").alias("size")).count()
    common = lengths.where("size > 0").orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema)
    size = common["size"]
    usable = usable.where(F.size("embedding") == size)

    def count_steps(batches):
        for batch in batches:
            for _, rows in _rows(batch.column(0), size):
                yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows])], names=["steps"])

    distinct = stored(usable.select("embedding").mapInArrow(count_steps, "steps binary").distinct(),
                      "distinct-vectors")

    def add_up(batches):
        n, total = 0, np.zeros(size, np.int64)
        for batch in batches:
            n += batch.num_rows
            total += np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int64).reshape(-1, size).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, size)), pa.array([n, *total])],
                                         names=["place", "total"])

    totals = {r[0]: r[1] for r in distinct.mapInArrow(add_up, "place long, total long")
              .groupBy("place").agg(F.sum("total")).collect()}  # one row per dimension
    n, sums = totals[-1], np.array([totals[i] for i in range(size)], np.int64)
    covariance = _covariance(distinct, n, sums)
    variances, directions = leading_components(covariance, components)
    if not len(variances):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = directions / np.sqrt(variances)
    error = float(np.abs(_covariance(distinct, n, sums, scaled) - np.eye(len(variances))).max())
    explained = variances / np.trace(covariance)

    def project(batches):
        for batch in batches:
            for at, rows in _rows(batch.column(1), size):
                apart = n * rows - sums
                squares = (apart * apart).sum(1)
                fits = (apart.astype(float) ** 2).sum(1) < 2.0 ** 63
                k = len(variances)
                which = np.repeat(np.arange(len(rows)), k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(rows)).take(pa.array(which)),
                     pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                     pa.array(np.full(len(which), n, np.int64)),
                     pa.array(squares[which], mask=~fits[which]),
                     pa.array((apart / n @ scaled).ravel()), pa.array(np.tile(explained, len(rows))),
                     pa.array(np.full(len(which), error))], names=schema.names)

    return usable.mapInArrow(project, schema)


def whitening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings."""
    return whitened(load(spark, tables_dir, "embeddings"))

"""Whitening of embeddings: principal components by slicing the spectrum of their covariance.

Spark adds up sums and centred products of the vectors' fixed-point coordinates; only these tables, of a size
set by the number of dimensions, reach the driver. There an LDL^T factorisation of the covariance minus a
shift tells how many eigenvalues lie above the shift. Such counts close in on each leading eigenvalue until
it is alone between two shifts, Rayleigh quotient iteration finds it with its eigenvector, and two
more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Coordinates become whole numbers: floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
#: Coordinates from this size on would not fit exact whole numbers.
LARGEST = 2.0 ** 42
COMPONENTS = 8
BLOCK = 4096
#: Variance below this part of the total counts as none.
NO_VARIANCE = 1e-12


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`: the positive pivots of its LDL^T form.

    Pivots are the largest entries left, single ones on the diagonal or pairs across it; a pair always
    holds one eigenvalue of each sign.
    """
    a, above = matrix - shift * np.eye(len(matrix)), 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        i = int(diagonal.argmax())
        across = np.abs(a - np.diag(np.diag(a)))
        p, q = np.unravel_index(across.argmax(), a.shape)
        if max(diagonal[i], across[p, q]) == 0:
            break
        pivots = [i] if diagonal[i] >= 0.64 * across[p, q] else [int(p), int(q)]
        above += 1 if len(pivots) == 2 else int(a[i, i] > 0)
        rest = np.delete(np.arange(len(a)), pivots)
        side = a[np.ix_(rest, pivots)]
        a = a[np.ix_(rest, rest)] - side @ np.linalg.solve(a[np.ix_(pivots, pivots)], side.T)
        a = (a + a.T) / 2
    return above


def leading_eigenpairs(matrix: np.ndarray, most: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Up to `most` eigenvalues by falling size and their unit eigenvectors as columns; none without variance."""
    size, total = len(matrix), float(np.trace(matrix))
    values, vectors = np.zeros(0), np.zeros((size, 0))
    top = float(np.abs(matrix).sum(1).max(initial=0)) * (1 + 1e-9)
    tie = top * 1e-13
    while len(values) < min(most, size) and total > 0:
        number = len(values) + 1
        low, high = NO_VARIANCE * total, top
        if count_above(matrix, low) < number:
            break
        above_low, above_high = size, 0
        while True:
            # Equal eigenvalues can't be told apart; they share their interval.
            while (above_low != number or above_high != number - 1) and high - low > tie:
                middle = (low + high) / 2
                count = count_above(matrix, middle)
                low, high, above_low, above_high = ((middle, high, count, above_high) if count >= number
                                                    else (low, middle, above_low, count))
            value, vector = rayleigh(matrix, (low + high) / 2, vectors)
            if low - tie <= value <= high + tie or high - low <= tie:
                break
            # The iteration left for a neighbour: halve the interval and start closer.
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)
        slack = max(tie, 1e-12 * value)
        if not count_above(matrix, value + slack) < number <= count_above(matrix, value - slack):
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        values, vectors = np.append(values, value), np.column_stack([vectors, vector])
    return values, vectors


def rayleigh(matrix: np.ndarray, shift: float, known: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration from `shift` reaches, orthogonal to the known eigenvectors."""
    def clear(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - known @ (known.T @ x)
            x = x / np.linalg.norm(x)
        return x

    eye, scale = np.eye(len(matrix)), np.linalg.norm(matrix)
    vector = clear(np.random.default_rng(len(matrix)).normal(size=len(matrix)))
    value = shift
    for step in range(50):
        try:
            vector = clear(np.linalg.solve(matrix - value * eye, vector))
        except np.linalg.LinAlgError:  # the shift is the eigenvalue to the last bit
            vector = clear(np.linalg.solve(matrix - (value + 1e-15 * scale) * eye, vector))
        found = float(vector @ matrix @ vector)
        # The first steps keep the shift, so that the nearest eigenvalue wins.
        if step >= 2 and np.linalg.norm(matrix @ vector - found * vector) <= 4e-16 * scale * len(matrix) ** 0.5:
            return found, vector
        value = found if step >= 2 else shift
    return found, vector


@dataclass(frozen=True)
class Whitening:
    """n and the sums of the fitted coordinates, the covariance's trace, and its leading eigenpairs."""

    n: int
    sums: list[int]
    trace: float
    values: np.ndarray
    vectors: np.ndarray

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum over dimensions of (n * x - S) ** 2, exactly."""
        sums = np.array(self.sums, object)
        most = int(np.abs(x).max(initial=0)) * self.n + max(map(abs, self.sums), default=0)
        if most < 2 ** 62:
            off = self.n * x - sums.astype(np.int64)
            if int(np.abs(off).max(initial=0)) ** 2 * x.shape[1] < 2 ** 63:
                return (off ** 2).sum(1).tolist()
        return ((self.n * x.astype(object) - sums) ** 2).sum(1).tolist()

    def project(self, x: np.ndarray) -> np.ndarray:
        whole = np.array([s // self.n for s in self.sums])
        part = np.array([s % self.n / self.n for s in self.sums])
        return ((x - whole) - part) @ self.vectors / np.sqrt(self.values)


def coordinates(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(SCALE * flat) + SHIFT).astype(np.int64).reshape(len(vectors), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """The rows whose embedding has entries, all of them finite numbers, and the most common length."""
    v = F.col("embedding")
    finite = vectors.where((F.size(v) > 0) & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)))
    lengths = finite.groupBy(F.size(v).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1)
    length = [row["size"] for row in lengths.collect()]
    return finite.where(F.size(v) == (length or [0])[0])


def sum_products(centre: list[int]):
    """Embeddings -> sums of coordinates (j = -1) and of products of centred coordinates, one row per pair."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(centre)
        sums, products = np.zeros(size, object), np.zeros((size, size), object)
        for batch in batches:
            x = coordinates(batch.column("embedding")) - np.array(centre) if batch.num_rows else np.zeros((0, size))
            for y in (x[i:i + BLOCK].astype(np.float64) for i in range(0, len(x), BLOCK)):
                exact = len(y) * np.abs(y).max() ** 2 < 2 ** 53
                y = y if exact else y.astype(np.int64).astype(object)
                sums += y.sum(0).astype(np.int64 if exact else object)
                products += (y.T @ y).astype(np.int64 if exact else object)
        i, j = np.triu_indices(size)
        rows = [*((k, -1, str(s)) for k, s in enumerate(sums)),
                *zip(i.tolist(), j.tolist(), map(str, products[i, j]))]
        yield pa.RecordBatch.from_pylist([dict(zip("ijv", row)) for row in rows],
                                         pa.schema([("i", pa.int32()), ("j", pa.int32()), ("v", pa.string())]))
    return add


def fit(usable: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of all given vectors, from exact sums; None without any."""
    first = usable.select("embedding").limit(1).toArrow()
    if not first.num_rows:
        return None
    size = len(first.column("embedding")[0])
    each = F.floor(F.col("c").cast("double") * SCALE) + SHIFT
    total = (usable.select(F.posexplode("embedding").alias("i", "c")).groupBy("i")
             .agg(F.count("*").alias("n"), F.sum(each.cast("decimal(38,0)")).alias("s")).orderBy("i").collect())
    n, sums = total[0]["n"], [int(row["s"]) for row in total]
    centre = [round(s / n) for s in sums]
    table = (usable.select("embedding").mapInArrow(sum_products(centre), "i int, j int, v string")
             .groupBy("i", "j").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v")).collect())
    found = {(row["i"], row["j"]): int(row["v"]) for row in table}
    covariance = np.zeros((size, size))
    for (i, j), v in found.items():
        if j >= 0:
            covariance[i, j] = covariance[j, i] = (n * v - found[i, -1] * found[j, -1]) / n ** 2
    values, vectors = leading_eigenpairs(covariance, components)
    return Whitening(n, sums, float(np.trace(covariance)), values, vectors)


def identity_error(usable: DataFrame, known: Whitening) -> float:
    """The largest absolute entry of the whitened vectors' covariance minus the identity."""
    size = len(known.values)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products = np.zeros(size), np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                y = known.project(coordinates(batch.column("embedding")))
                sums, products = sums + y.sum(0), products + y.T @ y
        flat = np.append(sums, products)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(flat)), pa.int32()), pa.array(flat)], ["i", "v"])

    table = usable.select("embedding").mapInArrow(add, "i int, v double").groupBy("i").agg(F.sum("v").alias("v"))
    flat = np.array([row["v"] for row in table.orderBy("i").collect()]) / known.n
    off = flat[size:].reshape(size, size) - np.outer(flat[:size], flat[:size]) - np.eye(size)
    return float(np.abs(off).max(initial=0))


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    `vectors` has vec_id and embedding. Rows are left out whose embedding is null, empty, of another length
    than most, or holds null or non-finite entries or such beyond 2 ** 42. Equal rows count each time.
    Components without variance are left out, so equal vectors alone give no rows. deviation is exact; it is
    null where it has more than 38 digits.
    """
    usable = usable_vectors(vectors.select("vec_id", "embedding"))
    known = fit(usable, components)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = (f"vec_id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, "
              "identity_error double")
    if known is None or not len(known.values):
        return vectors.sparkSession.createDataFrame([], schema)
    error, size = identity_error(usable, known), len(known.values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, b.num_rows, BLOCK)):
            x, rows = coordinates(batch.column("embedding")), batch.num_rows * size
            deviations = [d if d < 10 ** 38 else None for d in known.deviations(x)]
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id").take(pa.array(np.repeat(np.arange(batch.num_rows), size))),
                pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(rows, known.n)),
                pa.array(deviations, pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(batch.num_rows), size))),
                pa.array(known.project(x).ravel()), pa.array(np.tile(known.values / known.trace, batch.num_rows)),
                pa.array(np.full(rows, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.select("vec_id", "embedding").mapInArrow(project, schema)

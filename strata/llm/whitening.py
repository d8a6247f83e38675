"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation.

The centred vectors are the rows of a matrix X that stays distributed. Each
step multiplies X by one direction and its transpose by the result, which
leaves a small bidiagonal matrix; its singular values and vectors give the
principal components of all vectors and the deviations along them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import new_work_dir, ship_package

#: Vectors that are multiplied at once.
BLOCK_ROWS = 4096
BLOCKS = "vec_ids binary, low long, kind string, entries binary"
#: Steps for each component wanted, from which on the components found are looked at.
STEPS_PER_COMPONENT = 4
#: Share of the largest deviation that counts as none, and that an error may have.
NOTHING, PRECISION = 1e-12, 1e-14


def store_blocks(spark: SparkSession, vectors: DataFrame) -> tuple[DataFrame, int]:
    """Blocks of vectors as matrices of small integers, and the number of dimensions.

    Null vectors, vectors with a null entry and those shorter than the longest take no part.
    """
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")) \
        .filter("vector is not null and not exists(vector, x -> x is null)")
    width = whole.agg(F.max(F.size("vector"))).first()[0] or 0

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                some = batch.slice(at, BLOCK_ROWS)
                entries = some.column("vector").flatten().to_numpy()
                low = int(entries.min())
                small = entries - low
                small = small.astype(np.min_scalar_type(small.max()))
                yield pa.RecordBatch.from_pydict({
                    "vec_ids": [some.column("vec_id").to_numpy().tobytes()], "low": [low],
                    "kind": [small.dtype.str], "entries": [small.tobytes()]})

    folder = new_work_dir(spark, "whitening")
    whole.filter((F.size("vector") == width) & (F.size("vector") > 0)).mapInArrow(
        batches, BLOCKS).write.parquet(folder)
    return spark.read.parquet(folder), width


def _matrices(rows: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vec_ids and the integer entries of each block."""
    for batch in rows:
        for block in batch.to_pylist():
            entries = np.frombuffer(block["entries"], block["kind"]).astype(np.int64)
            yield (np.frombuffer(block["vec_ids"], np.int64),
                   entries.reshape(-1, width) + block["low"])


class CentredVectors:
    """The matrix X: every vector less the mean of all."""

    def __init__(self, blocks: DataFrame, width: int):
        def sums(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, entries in _matrices(rows, width):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(width + 1, dtype=np.int32)),
                     pa.array(np.append(entries.sum(0), len(ids)))], names=["place", "part"])

        self.blocks, self.width = blocks, width
        found = {row["place"]: int(row["total"]) for row in blocks.mapInArrow(
            sums, "place int, part long").groupBy("place").agg(
                F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()}
        self.count = found.pop(width, 0)
        self.sums = np.array([found[k] for k in sorted(found)], np.int64)

    def map(self, of_block: Callable[[np.ndarray, np.ndarray], pa.RecordBatch],
            columns: str) -> DataFrame:
        """Apply a function of the vec_ids and of n times the centred vectors to each block."""
        width, count, sums = self.width, self.count, self.sums

        def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for ids, entries in _matrices(rows, width):
                yield of_block(ids, entries * count - sums)  # exact

        return self.blocks.mapInArrow(batches, columns)

    def total(self, of_rows: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum over all blocks of an array computed from their centred vectors."""
        count = self.count

        def part(ids: np.ndarray, scaled: np.ndarray) -> pa.RecordBatch:
            values = of_rows(scaled / count).ravel()
            return pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(values), dtype=np.int32)), pa.array(values)],
                names=["place", "part"])

        found = self.map(part, "place int, part double").groupBy("place").agg(
            F.sum("part").alias("total")).collect()
        return np.array([row["total"] for row in sorted(found)])

    def there_and_back(self, direction: np.ndarray) -> tuple[np.ndarray, float]:
        """X'Xd and the length of Xd for a direction d."""
        def both(rows: np.ndarray) -> np.ndarray:
            along = rows @ direction
            return np.append(along @ rows, along @ along)

        found = self.total(both)
        return found[:-1], float(np.sqrt(found[-1]))


def _orthogonal(vector: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    for _ in range(2 if others else 0):
        basis = np.array(others)
        vector = vector - basis.T @ (basis @ vector)
    return vector


def principal_components(rows: CentredVectors, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit components (one a row) and their variances, the largest first.

    A left vector u = Xp has an entry for every row, so only its p and X'u are
    kept; that is enough to make each new one orthogonal to all before it.
    Directions along which nothing varies are no components.
    """
    random = np.random.default_rng(0)
    right, left, back, diagonal, above = [], [], [], [], []  # v, p, X'u and the two diagonals
    scale = 0.0
    following = random.normal(size=rows.width)
    while len(right) < rows.width:
        right.append(following / np.linalg.norm(following))
        p = right[-1] - (above[-1] * left[-1] if above else 0)
        for _ in range(2 if left else 0):
            p = p - np.array(left).T @ (np.array(back) @ p)
        returned, length = rows.there_and_back(p)
        scale = max(scale, length)
        found = length > NOTHING * scale
        diagonal.append(length if found else 0.0)
        left.append(p / length if found else 0 * p)
        back.append(returned / length if found else 0 * p)
        following = _orthogonal(back[-1] - diagonal[-1] * right[-1], right)
        above.append(float(np.linalg.norm(following)))
        if above[-1] <= NOTHING * scale:  # all that this start leads to is found
            above[-1], following = 0.0, _orthogonal(random.normal(size=rows.width), right)
        elif len(right) >= STEPS_PER_COMPONENT * wanted:
            ends = np.linalg.svd(np.diag(diagonal) + np.diag(above[:-1], 1))[0][-1, :wanted]
            if above[-1] * np.abs(ends).max() <= PRECISION * scale:
                break
    if not right:
        return np.zeros((0, 0)), np.zeros(0)
    _, lengths, turned = np.linalg.svd(np.diag(diagonal) + np.diag(above[:-1], 1))
    real = (lengths > 1e-7 * max(scale, 1e-300))[:wanted]
    return (turned @ np.array(right))[:wanted][real], lengths[:wanted][real] ** 2 / rows.count


def whiten(spark: SparkSession, vectors: DataFrame, wanted: int = 32) -> DataFrame:
    """Every vector along each component, scaled to a variance of one.

    ``vectors`` has vec_id and vector, an array of integers: fixed-point
    numbers have exact sums. The result has a row for each vector and each of
    the ``wanted`` largest components: vec_id, component (from 1), n (vectors),
    deviation (squared length of n times the centred vector, exact; null if
    beyond a long), whitened, explained (the component's share of the variance)
    and identity_error (largest absolute difference between the covariance of
    the whitened vectors and the identity, measured over all of them). Rows
    that repeat a vec_id all count. Equal vectors have no component and no row.
    """
    ship_package(spark)
    rows = CentredVectors(*store_blocks(spark, vectors))
    count = rows.count
    components, variances = principal_components(rows, wanted if count > 1 else 0)
    many = len(variances)
    if many:
        projection = components.T / np.sqrt(variances)
        variance = rows.total(lambda centred: np.array([(centred ** 2).sum()]))[0] / count
        covariance = rows.total(lambda centred: (w := centred @ projection).T @ w) / count
        error = float(np.abs(covariance.reshape(many, many) - np.eye(many)).max())

    def whitened(ids: np.ndarray, scaled: np.ndarray) -> pa.RecordBatch:
        if not many:
            ids, deviations, along = ids[:0], [], np.zeros(0)
        else:
            along = scaled / count @ projection
            fits = float(np.abs(scaled).max()) ** 2 * scaled.shape[1] < 2.0 ** 63
            deviations = (scaled if fits else scaled.astype(object)) ** 2
            deviations = [d if d < 1 << 63 else None for d in deviations.sum(1).tolist()]
        return pa.RecordBatch.from_arrays([
            pa.array(np.repeat(ids, many)),
            pa.array(np.tile(np.arange(1, many + 1, dtype=np.int32), len(ids))),
            pa.array(deviations, pa.int64()).take(pa.array(np.repeat(np.arange(len(ids)), many))),
            pa.array(along.ravel())], names=["vec_id", "component", "deviation", "whitened"])

    shares = F.array(*(F.lit(float(v / variance)) for v in variances)) if many else F.array()
    return rows.map(whitened, "vec_id long, component int, deviation long, whitened double").select(
        "vec_id", "component", F.lit(count).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("component") - 1).cast("double").alias("explained"),
        F.lit(error if many else None).cast("double").alias("identity_error"))

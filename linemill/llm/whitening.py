"""Whitening of embeddings by slicing the spectrum of their covariance.

1. Entries are rounded down to multiples of 1/64, and equal vectors are merged, so that copies
   do not pull the covariance towards themselves. The distinct vectors are the ones fitted.
2. Spark sums their covariance. Every task returns one matrix, whatever the number of rows.
3. The number of positive pivots in a factorisation LDL' of the shifted covariance says how
   many eigenvalues lie above the shift. Such counts enclose each leading eigenvalue on its own,
   and Rayleigh quotient iteration finds it there, so no eigenvalue is missed or misnumbered.
4. Every vector is projected on the components found and divided by their deviations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemill.llm.batches import stored

GRID = 64
COMPONENTS = 16
# Larger entries count as not finite: they belong to no embedding and would overflow exact sums.
LARGEST = 2.0**40
# A symmetric pivot of one row is stable if it is at least this share of the largest entry beside it.
PIVOT_SHARE = (1 + 17**0.5) / 8
EPSILON = np.finfo(float).eps
RESULT = "vec_id bigint, n bigint, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double"


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric ``matrix`` exceed ``shift``, from the pivots of LDL'."""
    left, above = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        sizes = np.abs(left)
        one = int(np.argmax(np.diagonal(sizes)))
        beside = np.triu(sizes, 1)
        row, column = divmod(int(np.argmax(beside)), len(left))
        if sizes[one, one] >= PIVOT_SHARE * beside[row, column]:
            if not sizes[one, one]:
                break
            pivots = [one]
            above += left[one, one] > 0
        else:
            # two rows with a dominant entry between them have one pivot of each sign
            pivots = [row, column]
            above += 1
        columns = left[:, pivots]
        left = left - columns @ np.linalg.solve(left[np.ix_(pivots, pivots)], columns.T)
        left = np.delete(np.delete(left, pivots, 0), pivots, 1)
    return above


def _refined(matrix: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray) -> np.ndarray:
    """One step of inverse iteration towards the eigenvector nearest to ``shift``, kept off those ``found``."""
    try:
        vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
    except np.linalg.LinAlgError:
        nudged = shift + EPSILON * np.abs(matrix).max()
        vector = np.linalg.solve(matrix - nudged * np.eye(len(matrix)), vector)
    vector = vector / np.linalg.norm(vector)
    for _ in range(2):
        vector = vector - found.T @ (found @ vector)
    return vector / np.linalg.norm(vector)


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance ``matrix``, falling, and their unit vectors as rows.

    Eigenvalues that rounding hides (relative errors above 0.01%) are left out. The largest
    entry of each vector is positive.
    """
    reach = np.abs(matrix).sum(axis=1).max(initial=0.0)
    rounding = len(matrix) * EPSILON * reach
    above = cache(lambda shift: eigenvalues_above(matrix, shift))
    values, found = [], np.empty((0, len(matrix)))
    shifts = [-reach - rounding, reach + rounding]
    draws = np.random.default_rng(0)
    while reach and len(values) < min(count, len(matrix)):
        number = len(values) + 1
        low = max(s for s in shifts if above(s) >= number)
        high = min(s for s in shifts if above(s) < number)
        if high <= 1e4 * rounding:
            break
        vector, shift, value, settled = draws.standard_normal(len(matrix)), (low + high) / 2, np.inf, False
        while not settled:
            # alone between two shifts, or together with others that rounding cannot tell apart
            if (above(low) - above(high) > 1 or not low <= value <= high) and high - low > rounding:
                shift = (low + high) / 2
                shifts.append(shift)
                low, high = (shift, high) if above(shift) >= number else (low, shift)
                shift = (low + high) / 2
            vector = _refined(matrix, shift, vector, found)
            image = matrix @ vector
            value = vector @ image
            settled = np.linalg.norm(image - value * vector) <= rounding and low - rounding <= value <= high + rounding
            settled &= above(low) - above(high) == 1 or high - low <= rounding
            shift = value if low <= value <= high else (low + high) / 2
        if value <= 1e4 * rounding:
            break
        values.append(value)
        found = np.vstack([found, vector * np.sign(vector[np.argmax(np.abs(vector))])])
    return np.array(values), found


def _rounded(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
    """The usable rows of ``batch``, their rounded entries one after another, and their lengths."""
    entries = batch.column("vector")
    lengths = entries.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = entries.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    # a null entry has become NaN
    usable = entries.is_valid().to_numpy(zero_copy_only=False)
    usable[owner[~(np.abs(flat) < LARGEST)]] = False
    return batch.filter(pa.array(usable)), np.floor(flat[usable[owner]] * GRID).astype(np.int64), lengths[usable]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, entries, lengths = _rounded(batch)
        rows = [row.tobytes() for row in np.split(entries, np.cumsum(lengths))[: len(lengths)]]
        yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), pa.array(lengths, pa.int32())], ["entries", "dims"])


def _summed(fit: DataFrame, dims: int, work: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of the matrix that ``work`` makes of a batch of them.

    Tasks add up their batches first, and Spark adds up each row of the matrix on its own.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = work(np.empty((0, dims), np.int64))
        for batch in batches:
            total = total + work(np.frombuffer(b"".join(batch.column("entries").to_pylist()), np.int64).reshape(-1, dims))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([r.tobytes() for r in total])], ["row", "part"])

    kind = work(np.empty((0, dims), np.int64)).dtype

    def added(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(part, kind) for part in group.column("part").to_pylist())
        return pa.table({"row": group.column("row")[:1], "part": pa.array([total.tobytes()])})

    rows = fit.mapInArrow(parts, "row int, part binary").groupBy("row").applyInArrow(added, "row int, part binary").collect()
    return np.array([np.frombuffer(r.part, kind) for r in sorted(rows)])


def _exact_squares(differences: np.ndarray, count: int, rest: np.ndarray) -> list[Decimal]:
    """For each row, the sum of the squares of ``count * differences - rest``, in whole numbers of any size."""
    largest = count * int(np.abs(differences).max(initial=0)) + int(np.abs(rest).max(initial=0))
    if largest**2 * max(1, len(rest)) >= 1 << 63:
        differences = differences.astype(object)
    scaled = differences * count - rest
    return [Decimal(int(s)) for s in (scaled * scaled).sum(axis=1)]


class Whitener:
    """The mean and the leading components of the distinct vectors in ``fit`` (``entries, dims``)."""

    def __init__(self, fit: DataFrame, dims: int, count: int, components: int):
        sums = _summed(fit, dims, lambda x: x.sum(axis=0, keepdims=True))[0]
        self.dims, self.count = dims, count
        # the mean is near + rest / count, in whole numbers
        self.near = sums // count
        self.rest = sums - self.near * count
        covariance = _summed(fit, dims, lambda x: self.centred(x).T @ self.centred(x)) / count
        values, axes = leading_eigenpairs(covariance, components)
        self.scaled_axes = axes.T / np.sqrt(values)
        self.explained = values / np.trace(covariance)
        self.identity_error = 0.0
        if len(values):
            spread = _summed(fit, dims, lambda x: self.whitened(x).T @ self.whitened(x)) / count
            self.identity_error = float(np.abs(spread - np.eye(len(values))).max())

    def centred(self, entries: np.ndarray) -> np.ndarray:
        return (entries - self.near) - self.rest / self.count

    def whitened(self, entries: np.ndarray) -> np.ndarray:
        return self.centred(entries) @ self.scaled_axes

    def apply(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, entries, lengths = _rounded(batch)
            fits = lengths == self.dims
            entries = entries[np.repeat(fits, lengths)].reshape(-1, self.dims)
            deviation = pa.array(_exact_squares(entries - self.near, self.count, self.rest), pa.decimal128(38, 0))
            whitened = pa.array(list(self.whitened(entries)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([rows.column("vec_id").filter(pa.array(fits)), deviation, whitened], ["vec_id", "deviation", "whitened"])


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error``: one row per usable vector.

    ``whitened`` holds the vector's coordinates on the leading principal components, scaled to a
    variance of one over the ``n`` distinct vectors, and ``explained`` each component's share of
    the total variance. ``deviation`` is the exact squared distance from the mean, times the
    squares of ``n`` and of 64. ``identity_error`` is the largest entry by which the covariance of
    the whitened distinct vectors differs from the identity.

    Vectors that are null or hold null or non-finite entries are dropped, and so are those of
    another length than most. Repeated rows and ids are all returned. Directions without
    variance give no component, so equal vectors have empty lists. An empty table gives no rows.
    """
    named = vectors.select(F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    fit = stored(named.mapInArrow(_packed, "entries binary, dims int").distinct())
    lengths = fit.filter("dims > 0").groupBy("dims").count().orderBy(F.desc("count"), F.desc("dims")).first()
    if not lengths:
        return vectors.sparkSession.createDataFrame([], RESULT)
    model = Whitener(fit.filter(F.col("dims") == lengths["dims"]), lengths["dims"], lengths["count"], components)
    explained = F.array(*[F.lit(float(share)) for share in model.explained]).cast("array<double>")
    return named.mapInArrow(model.apply, "vec_id bigint, deviation decimal(38,0), whitened array<double>").select(
        "vec_id",
        F.lit(model.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )

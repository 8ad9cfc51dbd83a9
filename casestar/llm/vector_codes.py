"""Vectors compressed to a few bytes by codebooks, in exact integer arithmetic.

A vector is cut into parts, and each part is replaced by the nearest entry of
its codebook. All components are integers, so codes, errors and codebooks are
the same on every machine and for every division of the rows into tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casestar.session import ensure_checkpoint_dir

SCALE = 256  # integer steps in one unit of a component
EXACT = 1 << 53  # whole numbers up to here are exact in double precision
LARGEST = 1 << 62  # sums of squares stay below this, and differences fit 64 bits


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Whole numbers as digits of ``bits`` bits, lowest first, in double precision.

    ``values`` are the sum of ``digit << (bits * place)``. The last digit has
    the sign, the others are not negative.
    """
    digits = []
    while True:
        if not len(values) or max(-int(values.min()), int(values.max())) < 1 << bits:
            return [*digits, values.astype(np.float64)]
        digits.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits


def exact_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``left @ right.T`` of 64-bit integers, computed by floating-point matrix products.

    Digits are so short that no sum of their products reaches 2**53, hence each
    matrix product is exact. They are put together again in 64-bit integers,
    whose wrapping is harmless as long as the results themselves fit.
    """
    bits = ((EXACT // max(1, left.shape[1])).bit_length() - 1) // 2
    total = np.zeros((len(left), len(right)), np.int64)
    for i, a in enumerate(limbs(left, bits)):
        for j, b in enumerate(limbs(right, bits)):
            if bits * (i + j) < 64:
                total += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each part the first of its nearest entries, and the squared distance."""
    distance = (entries * entries).sum(axis=1) - 2 * exact_products(parts, entries)
    chosen = distance.argmin(axis=1)
    return chosen, distance[np.arange(len(parts)), chosen] + (parts * parts).sum(axis=1)


def _whole(column: pa.Array, length: int) -> np.ndarray:
    """A list column as rows of whole numbers, each component rounded down."""
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE).reshape(-1, length)
    if values.size and np.abs(values).max() ** 2 * 4 * length >= LARGEST:
        raise ValueError("vector components are too large for exact distances in 64 bits")
    return values.astype(np.int64)


class Codebooks:
    """``entries[part, entry, position]`` of all parts."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.parts, _, self.width = entries.shape

    def digest(self) -> str:
        """SHA-256 of all components in order, as decimal numbers between commas."""
        return sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()

    def assign(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry numbers and squared distances, a column for each part."""
        cut = vectors.reshape(len(vectors), self.parts, self.width)
        found = [nearest(cut[:, p], self.entries[p]) for p in range(self.parts)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def moved(self, rows: DataFrame) -> Codebooks:
        """New codebooks: each entry the mean of the parts nearest to it, rounded
        down. Tasks hand on one sum for each entry, whatever their rows."""
        parts, count, width = self.entries.shape
        names = ["entry", "n", *[f"s{i}" for i in range(width)]]

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((parts * count, 1 + width), np.int64)
            for batch in batches:
                vectors = _whole(batch["vector"], parts * width)
                chosen, _ = self.assign(vectors)
                np.add.at(total, (chosen + np.arange(parts) * count).ravel(),
                          np.concatenate([np.ones((chosen.size, 1), np.int64), vectors.reshape(-1, width)], axis=1))
            used = np.flatnonzero(total[:, 0])
            yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c) for c in total[used].T)], names=names)

        summed = rows.select("vector").mapInArrow(sums, ", ".join(f"{n} long" for n in names)).groupBy("entry").agg(
            *[F.sum(n).alias(n) for n in names[1:]])
        entries = self.entries.reshape(-1, width).copy()
        for entry, n, *total in summed.collect():  # one row for each entry at most
            entries[entry] = [t // n for t in total]
        return Codebooks(entries.reshape(self.entries.shape))


def _usable(vector: Column) -> Column:
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def learn_codebooks(rows: DataFrame, length: int, parts: int, entries: int, rounds: int) -> Codebooks:
    """Codebooks that start from the vectors of the smallest ids.

    ``rows`` has ``vec_id`` and ``vector``, all of ``length`` components.
    ``entries`` vectors come to the driver, fewer where there are fewer rows.
    """
    first = rows.select("vec_id", "vector").orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()
    start = _whole(pa.array([r["vector"] for r in first], pa.list_(pa.float64())), length)
    books = Codebooks(start.reshape(len(first), parts, length // parts).transpose(1, 0, 2).copy())
    for _ in range(rounds):
        books = books.moved(rows)
    return books


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, Codebooks | None]:
    """``vec_id, label, codes, error`` for every usable row, and the codebooks.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Components count in whole steps of 1/256, rounded down. ``codes``
    has the number of the nearest codebook entry of each part, the lower one of
    equally near entries, and ``error`` the sum of their squared distances.

    Rows are left out if the vector is NULL, empty, or holds NULL or non-finite
    components. The codebooks belong to vectors of the commonest length, the
    longer one of equally common lengths; vectors of another length keep their
    row, with NULL ``codes`` and ``error``. Repeated rows each count. A table
    without a usable row gives no rows and no codebooks. ValueError is raised if
    the length is no multiple of ``parts``, or if distances can exceed 64 bits.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    schema = "vec_id long, label string, codes binary, error long"
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
                          F.col("embedding").cast("array<double>").alias("vector")).where(_usable(F.col("vector")))
    common = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if common is None:
        return vectors.sparkSession.createDataFrame([], schema), None
    length = common["length"]
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    alike = rows.where(F.size("vector") == length)
    books = learn_codebooks(alike, length, parts, entries, rounds)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen, distances = books.assign(_whole(batch["vector"], length))
            codes = pa.array([c.tobytes() for c in chosen.astype(np.uint8 if entries <= 256 else "<u2")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], codes, pa.array(distances.sum(axis=1))],
                                             names=["vec_id", "label", "codes", "error"])
    other = rows.where(F.size("vector") != length).select("vec_id", "label", F.lit(None).cast("binary").alias("codes"), F.lit(None).cast("long").alias("error"))
    return alike.mapInArrow(encode, schema).union(other), books

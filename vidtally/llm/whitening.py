"""Whitening of vectors: coordinates along the main axes of their spread, each with variance one.

Every task reduces its centred rows to one triangular factor by QR, and factors are merged in rounds, so squares
are never summed and small variances keep their digits.  The last factor, as large as one vector is wide
squared, gives axes and variances (see ``singular``)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidtally.llm.common import read_folder_table, settled, small_batches
from vidtally.llm.singular import bidiagonal, right_vectors, squared_singular_values
from vidtally.llm.vector_search import whole_vectors

LEAST = 1e-11  # axes with a smaller share of the largest deviation are rounding noise
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _numbers(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _reduced(vectors: DataFrame, make: Callable[[np.ndarray], np.ndarray], merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
             fan_in: int = 32) -> np.ndarray:
    """``make`` of every batch of vectors, merged within each task and then over tasks, ``fan_in`` at a time.

    Both give matrices as wide as what they merge, so a task never holds more than ``fan_in`` of them."""

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = None
        for batch in small_batches(batches, 4096):
            part = make(_numbers(batch))
            whole = part if whole is None else merge(whole, part)
        if whole is not None:
            yield pa.RecordBatch.from_arrays([pa.array([TaskContext.get().partitionId()], pa.int64()), pa.array([whole.tobytes()]),
                                              pa.array([whole.shape[1]], pa.int32())], ["part", "data", "width"])

    def unpacked(rows: Iterator) -> np.ndarray:
        whole = None
        for data, width in rows:
            part = np.frombuffer(data).reshape(-1, width)
            whole = part if whole is None else merge(whole, part)
        return whole

    def later(group: pd.DataFrame) -> pd.DataFrame:
        whole = unpacked(zip(group["data"], group["width"]))
        return pd.DataFrame({"part": [group["part"].iloc[0] // fan_in], "data": [whole.tobytes()], "width": [whole.shape[1]]})

    schema = "part long, data binary, width int"
    parts = settled(vectors.select("x").mapInArrow(first, schema))
    while parts.count() > fan_in:
        parts = settled(parts.groupBy(F.floor(F.col("part") / fan_in)).applyInPandas(later, schema))
    return unpacked((r.data, r.width) for r in parts.orderBy("part").collect())


def _fit_list(embeddings: DataFrame, scale: int, offset: int) -> tuple[DataFrame, int]:
    """Vectors as whole numbers (vec_id, x), and their width."""
    whole = whole_vectors(embeddings, scale).where("width > 0")
    widths = sorted(((r["count"], r.width) for r in whole.groupBy("width").count().collect()), reverse=True)
    width = widths[0][1] if widths else 0
    return settled(whole.where(F.col("width") == width).select("vec_id", F.transform("v", lambda c: c + offset).alias("x"))), width


def main_axes(factor: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Unit axes (one a column) and squared deviations, largest first, from a triangular factor; and the sum of all squares."""
    square = np.zeros((factor.shape[1],) * 2)
    square[:len(factor)] = factor
    diagonal, upper, turned = bidiagonal(square)
    squares = squared_singular_values(diagonal, upper)
    squares_kept = squares[squares > max(LEAST ** 2 * squares[0], 0.0)][:components]
    return turned @ right_vectors(diagonal, upper, squares_kept), squares_kept, float(squares.sum())


def deviations(centred: np.ndarray) -> list[int | None]:
    """Exact sums of squares of whole numbers; null where one does not fit in 64 bits."""
    if centred.size and float(np.abs(centred).max()) ** 2 * centred.shape[1] < 2 ** 62:
        return (centred ** 2).sum(axis=1).tolist()
    sums = [sum(c * c for c in row) for row in centred.tolist()]
    return [s if s < 2 ** 63 else None for s in sums]


def whiten(embeddings: DataFrame, components: int = 32, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Whitened coordinates of every vector of ``embeddings`` (vec_id, embedding), one row per vector and component.

    Entries c are taken as whole numbers floor(scale * c) + offset.  Vectors that are null, empty or hold null or
    non-finite entries drop out, as do rows without vec_id, and those of another length than most (of two equally
    frequent lengths the larger stays).  Repeated rows count, and are returned, as often as they occur.  Axes without
    any spread have no whitened values and are left out: one vector, or equal ones, give no rows.

    Returns vec_id, component (from 1, by falling variance), n vectors, deviation (sum of (n*x - S)**2 over the entries, S
    being the column sums; null beyond 64 bits), whitened, explained (share of the variance), identity_error
    (largest entry of the whitened covariance minus the identity, measured over all rows)."""
    vectors, width = _fit_list(embeddings, scale, offset)
    empty = embeddings.sparkSession.createDataFrame([], RESULT)
    if not width:
        return empty
    row = vectors.agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(width)]).first()
    n, sums = row[0], np.array(row[1:], np.int64)

    def centred(x: np.ndarray) -> np.ndarray:
        return n * x - sums

    factor = _reduced(vectors, lambda x: np.linalg.qr(centred(x) / n, mode="r"), lambda a, b: np.linalg.qr(np.vstack([a, b]), mode="r"))
    axes, squares, total = main_axes(factor, components)
    if not len(squares):
        return empty
    weights = axes / np.sqrt(squares / n)

    def moments(x: np.ndarray) -> np.ndarray:
        white = centred(x) / n @ weights
        return np.vstack([white.sum(axis=0), white.T @ white])

    seen = _reduced(vectors, moments, np.add) / n
    error = float(np.abs(seen[1:] - np.outer(seen[0], seen[0]) - np.eye(len(squares))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4096):
            moved = centred(_numbers(batch))
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(deviations(moved), pa.int64()), pa.array(list(moved / n @ weights))],
                                             ["vec_id", "deviation", "white"])

    explained = F.array(*[F.lit(float(s / total)) for s in squares])
    return (vectors.mapInArrow(run, "vec_id long, deviation long, white array<double>")
            .select("vec_id", "deviation", F.posexplode("white").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("place")].alias("explained"), F.lit(error).alias("identity_error")))


def whiten_job(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened coordinates of the whole ``embeddings`` table."""
    return whiten(read_folder_table(spark, folder, "embeddings"))

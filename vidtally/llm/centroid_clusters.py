"""Clusters of vectors around centroids, worked out exactly in whole numbers.

Each vector is stored with its leading coordinates in a rotated frame, in which few coordinates carry most of
the spread, and with the length of the rest.  The squared distance to a centroid is at least the squared
distance of the leading coordinates plus the squared difference of the two lengths, so most centroids are ruled
out without reading the whole vector; those that are left are compared in whole numbers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidtally.llm.common import read_folder_table, settled, small_batches
from vidtally.llm.vector_search import whole_vectors

LARGEST = 1 << 27  # with smaller components, squared distances of up to 128 components fit in 64 bits


class Frame:
    """A rotation to the main axes of a sample.  Any rotation gives right bounds; this one gives tight ones."""

    def __init__(self, sample: np.ndarray, lead: int):
        self.centre = sample.mean(axis=0)
        spread = sample - self.centre
        self.axes = np.linalg.eigh(spread.T @ spread)[1][:, ::-1][:, :lead]

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading coordinates of each vector, and the length of what they leave out."""
        moved = vectors - self.centre
        lead = moved @ self.axes
        return lead, np.sqrt(np.maximum((moved ** 2).sum(axis=1) - (lead ** 2).sum(axis=1), 0))


def nearest(vectors: np.ndarray, lead: np.ndarray, rest: np.ndarray, centroids: np.ndarray,
            frame: Frame) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (ties: the smaller number) and its squared distance."""
    centre_lead, centre_rest = frame.place(centroids.astype(float))
    least = ((lead[:, None] - centre_lead) ** 2).sum(axis=2) + (rest[:, None] - centre_rest) ** 2
    # Room for rounding, so that no centroid is ruled out wrongly.
    least -= 1e-9 * ((lead ** 2).sum(axis=1) + rest ** 2)[:, None] + 1e-9 * ((centre_lead ** 2).sum(axis=1) + centre_rest ** 2) + 1e-6
    owner = least.argmin(axis=1)
    first = owner.copy()
    best = ((vectors - centroids[owner]) ** 2).sum(axis=1)
    for k, centroid in enumerate(centroids):
        left = np.flatnonzero((least[:, k] <= best) & (first != k))
        distance = ((vectors[left] - centroid) ** 2).sum(axis=1)
        closer = (distance < best[left]) | ((distance == best[left]) & (k < owner[left]))
        owner[left[closer]], best[left[closer]] = k, distance[closer]
    return owner, best


def _rows(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _placed(vectors: DataFrame, frame: Frame) -> DataFrame:
    """``vectors`` (vec_id, v) with their leading coordinates and the length of the rest, written once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lead, rest = frame.place(_rows(batch, "v").astype(float))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(lead)), pa.array(rest)], ["vec_id", "v", "lead", "rest"])

    return settled(vectors.mapInArrow(run, "vec_id long, v array<int>, lead array<double>, rest double"))


def _assigned(placed: DataFrame, centroids: np.ndarray, frame: Frame) -> DataFrame:
    """vec_id, cluster and squared distance of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 4096):
            owner, distance = nearest(_rows(batch, "v").astype(np.int64), _rows(batch, "lead"), batch.column("rest").to_numpy(), centroids, frame)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(owner.astype(np.int32)), pa.array(distance)],
                                             ["vec_id", "cluster", "distance"])

    return placed.mapInArrow(run, "vec_id long, cluster int, distance long")


def _moved(placed: DataFrame, centroids: np.ndarray, frame: Frame) -> np.ndarray:
    """The floor of the mean of each centroid's vectors; a centroid without vectors stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for batch in small_batches(batches, 4096):
            vectors = _rows(batch, "v").astype(np.int64)
            owner = nearest(vectors, _rows(batch, "lead"), batch.column("rest").to_numpy(), centroids, frame)[0]
            n += np.bincount(owner, minlength=len(n))
            for k in np.unique(owner):
                total[k] += vectors[owner == k].sum(axis=0)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(n[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                                         ["cluster", "n", "total"])

    sums = placed.mapInArrow(run, "cluster long, n long, total array<long>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(centroids.shape[1])]).alias("total"))
    moved = centroids.copy()
    for row in sums.collect():  # one row per centroid
        moved[row.cluster] = [t // row.n for t in row.total]
    return moved


def cluster(embeddings: DataFrame, k: int = 8, rounds: int = 10, width: int = 64, scale: int = 1024, seed: int = 3,
            lead: int = 16, sample_rows: int = 4000) -> DataFrame:
    """Assign every vector of ``embeddings`` (vec_id, embedding) to one of ``k`` centroids after ``rounds`` moves.

    Vectors with exactly ``width`` components, all finite, take part, as whole numbers floor(scale * x); others,
    and rows without vec_id, have no result.  The first centroids are the vectors whose ``seed:vec_id`` has the
    smallest SHA-256 (all vectors if there are fewer than ``k``).  Repeated rows count as often as they occur.
    About ``sample_rows`` vectors set the frame for the bounds, which changes no result.  Components of
    2**27 and more after scaling raise an error, because distances would no longer be exact.

    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia, centroid_sha256; an empty table
    gives an empty result."""
    spark = embeddings.sparkSession
    fits = F.forall("v", lambda c: F.abs(c) < LARGEST)
    vectors = (whole_vectors(embeddings, scale).where(F.col("width") == width)
               .select("vec_id", F.when(fits, F.col("v").cast("array<int>")).otherwise(
                   F.raise_error(F.lit("vector component too large for exact distances"))).alias("v")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    centroids = np.array([r.v for r in vectors.orderBy(order, "v").limit(k).collect()], np.int64)
    if not len(centroids):
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string")
    sample = vectors.sample(min(1.0, sample_rows / vectors.count()), seed).select("v").collect()
    frame = Frame(np.array([r.v for r in sample] or centroids, float), lead)
    placed = _placed(vectors, frame)
    for _ in range(rounds):
        before, centroids = centroids, _moved(placed, centroids, frame)
        if (before == centroids).all():
            break  # every later round would give the same centroids
    found = settled(_assigned(placed, centroids, frame))
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = spark.createDataFrame([(c, t, sum(inertia.values()), digests[c]) for c, t in inertia.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_job(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the whole ``embeddings`` table."""
    return cluster(read_folder_table(spark, folder, "embeddings"))

"""Document quality from text statistics, with a kernel ridge classifier and calibrated scores.

Statistics of the text alone (lengths, repetition, kinds of characters) are standardised and mapped to
random Fourier features, whose inner products approximate a Gaussian kernel.  Ridge regression on
them needs only sums over rows, which every partition adds up for its own rows.  Isotonic regression on
rows that the fit has not seen turns the raw output into the share of good documents at that output."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidtally.llm.common import id_fold, read_folder_table, settled, small_batches

SENTENCE_ENDS = (".", "!", "?", "。", "…")
LETTER, DIGIT, SPACE, OTHER = range(4)
# Kinds of characters up to U+024F; from there on, all but general punctuation and symbols count as letters.
KINDS = np.array([LETTER if c.isalpha() else DIGIT if c.isdigit() else SPACE if c.isspace() else OTHER
                  for c in map(chr, range(0x250))] + [LETTER], np.uint8)


def text_statistics(text: str) -> list[float]:
    """Statistics of a text that do not depend on its language; an empty text gives zeros."""
    words = text.split()
    if not words:
        return [0.0] * 12
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    kinds = np.bincount(KINDS[np.minimum(points, 0x250)], minlength=4)
    symbols = int(((points >= 0x2000) & (points < 0x2e00)).sum())
    kinds[LETTER] -= symbols
    kinds[OTHER] += symbols
    inked, lines = len(points) - int(kinds[SPACE]) or 1, text.split("\n")
    n = len(words)
    return [
        math.log1p(len(text)), math.log1p(n), math.log1p(inked / n), len(set(words)) / n, math.log(len(set(words))) / math.log(n + 1),
        sum(map(eq, words, words[1:])) / n, kinds[OTHER] / inked, kinds[DIGIT] / inked,
        sum(w.endswith(SENTENCE_ENDS) for w in words) / n, sum(not any(map(str.isalnum, w)) for w in words) / n,
        math.log1p(n / len(lines)), len(set(lines)) / len(lines)]


@dataclass(frozen=True)
class QualityModel:
    """Standardisation, random projection, ridge weights, and the calibration's steps."""

    mean: np.ndarray
    scale: np.ndarray
    projection: np.ndarray
    phase: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        z = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.projection + self.phase) * math.sqrt(2 / len(self.phase))
        return np.hstack([waves, z / 8, np.ones((len(z), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.raw(statistics), self.steps, self.shares)


def isotonic(outputs: np.ndarray, good: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rising shares of good rows over ``outputs`` (sorted), by pooling neighbours that are out of order."""
    pools: list[list[float]] = []  # sum of outputs, good rows, rows
    for x, g, n in zip(outputs, good, counts):
        pools.append([x * n, g, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    total = np.array(pools)
    return total[:, 0] / total[:, 2], total[:, 1] / total[:, 2]


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 40_000, waves: int = 192,
                ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Learn from the labelled rows (labels: doc_id, quality) of ``docs`` (doc_id, text).

    At most about ``max_labelled`` rows are used, drawn evenly by a hash of their ids; one in four of
    them serves the calibration only.  Rows without a label of 0 or 1 are left out.  Without any usable
    row, every text scores 0.5."""
    usable = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    share = min(1.0, max_labelled / max(usable.count(), 1))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    drawn = F.broadcast(usable.where(draw < share).select("doc_id", "quality", (F.pmod(F.hash("doc_id"), F.lit(4)) == 0).alias("aside")))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = pa.array([text_statistics(t.as_py() or "") for t in batch.column("text")], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("quality"), batch.column("aside"), found], ["quality", "aside", "x"])

    rows = settled(docs.select("doc_id", "text").join(drawn, "doc_id").select("text", "quality", "aside")
                   .mapInArrow(measure, "quality int, aside boolean, x array<double>"))
    width = len(text_statistics(""))
    sums = rows.agg(F.count("*"), *[f(F.col("x")[i]) for i in range(width) for f in (F.avg, F.stddev_pop)]).first()
    rng = np.random.default_rng(seed)
    if not sums[0]:
        zero = np.zeros(width)
        return QualityModel(zero, zero + 1, np.zeros((width, 1)), np.zeros(1), np.zeros(width + 2), np.zeros(1), np.full(1, 0.5))
    model = QualityModel(np.array(sums[1::2]), np.maximum(np.array(sums[2::2]), 1e-3), rng.normal(0, 1 / math.sqrt(width), (width, waves)),
                         rng.uniform(0, 2 * math.pi, waves), np.zeros(waves + width + 1), np.zeros(1), np.full(1, 0.5))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((waves + width + 1, waves + width + 2))
        for batch in batches:
            z = model.features(np.array(batch.column("x").to_pylist()).reshape(-1, width))
            total += z.T @ np.column_stack([z, batch.column("quality").to_numpy(zero_copy_only=False)])
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])

    # The drawn rows are bounded, and so is the number of partial sums that the driver adds up.
    partial = rows.where(~F.col("aside")).coalesce(16).mapInArrow(equations, "total binary").collect()
    total = sum(np.frombuffer(r[0]).reshape(waves + width + 1, -1) for r in partial)
    n = max(total[-1, -2], 1.0)
    weights = np.linalg.solve(total[:, :-1] / n + ridge * np.eye(len(total)), total[:, -1] / n)
    fitted = QualityModel(model.mean, model.scale, model.projection, model.phase, weights, model.steps, model.shares)

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = fitted.raw(np.array(batch.column("x").to_pylist()).reshape(-1, width))
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(np.round(raw, 2))], ["quality", "raw"])

    curve = (rows.where("aside").mapInArrow(outputs, "quality int, raw double")
             .groupBy("raw").agg(F.sum("quality"), F.count("*")).orderBy("raw").collect())
    if not curve:
        return fitted
    steps, shares = isotonic(*np.array(curve, float).T)
    return QualityModel(model.mean, model.scale, model.projection, model.phase, weights, steps, shares)


def score_quality(docs: DataFrame, model: QualityModel, keep: Sequence[str] | None = None, name: str = "quality_score") -> DataFrame:
    """``docs`` with its columns (or those in ``keep``) and a score called ``name``, from 0 to 1: how likely the text is good.

    The score takes the place of a column with its name.  Null counts as the empty text, which gets a score like any other; repeated rows score alike."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.drop(name)
    kept = list(docs.columns if keep is None else keep)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            statistics = [text_statistics(t.as_py() or "") for t in batch.column("text")]
            found = shared.value.score(np.array(statistics).reshape(len(statistics), -1)) if statistics else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(found, pa.float64())], [*kept, name])

    return docs.mapInArrow(score, docs.select(*kept).schema.add(name, "double"))


def learning_rows(labels: DataFrame) -> DataFrame:
    """Labels to learn from: a third of the ids, by their CRC-32, is held out."""
    return labels.where(id_fold(F.col("doc_id"), 3) != 1)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every row of the ``documents`` table: doc_id, held_out, score, predicted."""
    docs = read_folder_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, learning_rows(read_folder_table(spark, folder, "labels")))
    slim = score_quality(docs, model, ["doc_id"]).select("doc_id", F.col("quality_score").alias("score"))
    return slim.select("doc_id", (id_fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                       (F.col("score") >= 0.5).cast("int").alias("predicted"))

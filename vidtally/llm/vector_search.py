"""Exact top-k search by inner product with one ball tree per shard.

A ball with centre c and radius r holds no vector whose product with q exceeds q.c + |q|r.  Each search
goes down a shard's tree towards the larger bound first and leaves out every ball whose bound is below the
query's k-th best score so far.  A first round over one shard gives every query such a score, which
all other shards then start from."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from vidtally.llm.common import read_folder_table, settled

LEAF = 128
NOTHING = np.iinfo(np.int64).min
FOUND = "query_row long, query_id long, vec_row long, vec_id long, score long"


def whole_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Rows of ``embeddings`` (vec_id, embedding) with finite components only, as floor(scale * x): row, vec_id, width, v."""
    x = F.col("embedding")
    finite = x.isNotNull() & ~F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return embeddings.where(finite & F.col("vec_id").isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), "vec_id", F.size(x).alias("width"),
        F.transform(x, lambda c: F.floor(c.cast("double") * scale)).alias("v"))


class BallTree:
    """Vectors in the order of the tree's leaves, and its balls: centre, radius, rows, and second child.

    A tree is built once and then travels as bytes: the balls' numbers in one array, with the reordered vectors beside it."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.arange(len(vectors))
        self.vectors = vectors
        self.balls: list[tuple[np.ndarray, float, int, int, int]] = []
        self._split(0, len(vectors))
        self.vectors = vectors[self.order]

    def _split(self, low: int, high: int) -> None:
        own = self.vectors[self.order[low:high]]
        centre = own.mean(axis=0)
        place = len(self.balls)
        radius = float(np.sqrt(((own - centre) ** 2).sum(axis=1).max())) if own.shape[1] else 0.0
        self.balls.append((centre, radius, low, high, 0))
        if high - low > LEAF:
            half = (high - low) // 2
            widest = own[:, int(own.var(axis=0).argmax())] if own.shape[1] else np.zeros(high - low)
            self.order[low:high] = self.order[low:high][np.argpartition(widest, half)]
            self._split(low, low + half)
            self.balls[place] = (centre, radius, low, high, len(self.balls))
            self._split(low + half, high)


    def packed(self) -> bytes:
        return np.array([[*centre, radius, low, high, second] for centre, radius, low, high, second in self.balls]).tobytes()

    @classmethod
    def unpacked(cls, vectors: np.ndarray, balls: bytes) -> BallTree:
        """The tree of ``vectors`` that are in the order of its leaves already."""
        tree = cls.__new__(cls)
        tree.order, tree.vectors = np.arange(len(vectors)), vectors
        rows = np.frombuffer(balls).reshape(-1, vectors.shape[1] + 4)
        tree.balls = [(row[:-4], row[-4], int(row[-3]), int(row[-2]), int(row[-1])) for row in rows]
        return tree


def _matrix(data: bytes, width: int, rows: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(len(rows) // 8, width)


def _with_trees(shards: DataFrame) -> DataFrame:
    """Packed shards in the order of their trees' leaves, with the trees' ``balls``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples():
                vectors = _matrix(p.vectors, p.width, p.rows)
                tree = BallTree(vectors.astype(float))
                rows, ids = (np.frombuffer(x, np.int64)[tree.order].tobytes() for x in (p.rows, p.ids))
                yield pd.DataFrame({"width": [p.width], "shard": [p.shard], "rows": [rows], "ids": [ids],
                                    "vectors": [vectors[tree.order].tobytes()], "balls": [tree.packed()]})

    return shards.mapInPandas(run, "width int, shard long, rows binary, ids binary, vectors binary, balls binary")


class Search:
    """The k best vectors so far of each query in a block."""

    def __init__(self, tree: BallTree, rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, own: np.ndarray,
                 least: np.ndarray, k: int):
        self.tree, self.rows, self.ids, self.queries, self.own, self.k = tree, rows[tree.order], ids[tree.order], queries, own, k
        self.norms = np.sqrt((queries ** 2).sum(axis=1))
        self.least = least.copy()  # a vector with a lower score cannot be among the query's k best
        self.best = [np.full((len(queries), k), NOTHING) for _ in range(3)]  # score, id, row
        self.visit(0, np.arange(len(queries)))

    def bound(self, ball: int, active: np.ndarray) -> np.ndarray:
        centre, radius = self.tree.balls[ball][:2]
        reach = self.norms[active] * radius
        return self.queries[active] @ centre + reach * (1 + 1e-9) + 1e-3

    def visit(self, ball: int, active: np.ndarray) -> None:
        active = active[self.bound(ball, active) >= self.least[active]]
        if not len(active):
            return
        _, _, low, high, second = self.tree.balls[ball]
        if not second:
            self.look(low, high, active)
            return
        for child in sorted((ball + 1, second), key=lambda b: -self.bound(b, active).sum()):
            self.visit(child, active)

    def look(self, low: int, high: int, active: np.ndarray) -> None:
        scores = (self.queries[active] @ self.tree.vectors[low:high].T).astype(np.int64)
        fits = (scores >= self.least[active, None]) & (self.rows[low:high] != self.own[active, None])
        hit = fits.any(axis=1)
        active, scores, fits = active[hit], scores[hit], fits[hit]
        new = [np.where(fits, x, NOTHING) for x in (scores, self.ids[None, low:high], self.rows[None, low:high])]
        score, ids, rows = (np.hstack([old[active], x]) for old, x in zip(self.best, new))
        first = np.lexsort((rows, ids, ~score), axis=-1)[:, :self.k]
        for old, x in zip(self.best, (score, ids, rows)):
            old[active] = np.take_along_axis(x, first, axis=1)
        self.least[active] = np.maximum(self.least[active], self.best[0][active, -1])


def _search(pairs: DataFrame, k: int) -> DataFrame:
    """Search each packed shard for its packed block of queries."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples():
                vectors, queries = _matrix(p.vectors, p.width, p.rows), _matrix(p.queries, p.width, p.query_rows)
                largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(queries).max(initial=0)) * p.width
                if largest < 2 ** 53:  # then sums of products are exact as doubles, and much faster
                    vectors, queries = vectors.astype(float), queries.astype(float)
                rows, ids, own, own_ids, least = (np.frombuffer(x, np.int64) for x in (p.rows, p.ids, p.query_rows, p.query_ids, p.least))
                best = Search(BallTree.unpacked(vectors, p.balls), rows, ids, queries, own, least, k).best
                q, place = np.nonzero(best[2] != NOTHING)
                yield pd.DataFrame({"query_row": own[q], "query_id": own_ids[q], "vec_row": best[2][q, place],
                                    "vec_id": best[1][q, place], "score": best[0][q, place]})

    return pairs.mapInPandas(run, FOUND)


def _paired(blocks: DataFrame, shards: DataFrame) -> DataFrame:
    """Each block of queries beside the shard that it goes to.

    Always a merge join: packed rows look small to Spark and compress well, so it would else send them to every task
    through the driver, whose memory they exceed as the table grows."""
    return blocks.join(shards.hint("merge"), ["width", "shard"])


def _pack(rows: DataFrame, key: str, names: dict[str, str]) -> DataFrame:
    """One row per (width, ``key``) with the given columns as packed 64-bit numbers; groups are bounded by the key's choice."""
    schema = f"width int, {key} long, " + ", ".join(f"{n} binary" for n in names.values())

    def run(group: pd.DataFrame) -> pd.DataFrame:
        packed = {n: [np.array(group[c].tolist(), np.int64).tobytes()] for c, n in names.items()}
        return pd.DataFrame({"width": group["width"].iloc[:1].to_numpy(), key: group[key].iloc[:1].to_numpy(), **packed})

    return rows.groupBy("width", key).applyInPandas(run, schema)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 8192, block_rows: int = 4096) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Both hold row, vec_id, width and v (whole numbers), as from ``whole_vectors``, and rows are compared
    within one width.  Returns query_id, rank (from 1), vec_id, score; all rows where there are fewer than k.  Ties
    go to the smaller vec_id.  A query's own row is no candidate; a repeated row is, and a repeated query
    has results of its own."""
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    names = {"row": "query_rows", "vec_id": "query_ids", "v": "queries", "least": "least"}
    spark = vectors.sparkSession
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "8")  # rows are packed: a few of them fill a batch
    try:
        packed = settled(_with_trees(_pack(vectors.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards))), "shard",
                                           {"row": "rows", "vec_id": "ids", "v": "vectors"})))
        first = F.col("block") % shards
        start = _pack(asked.withColumn("least", F.lit(int(NOTHING))), "block", names).withColumn("shard", first)
        found = settled(_search(_paired(start, packed), k))
        reached = (found.groupBy("query_row").agg(F.min("score").alias("least"), F.count("*").alias("n"))
                   .where(F.col("n") == k).select(F.col("query_row").alias("row"), "least"))
        asked = asked.join(reached, "row", "left").fillna({"least": int(NOTHING)})
        every = F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))
        others = F.explode(F.filter(every, lambda s: s != first))
        rest = settled(_search(_paired(_pack(asked, "block", names).withColumn("shard", others), packed), k))
    finally:
        spark.conf.set(size, before)
    order = W.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "vec_row")
    return (found.union(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_products_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest products over the whole ``embeddings`` table for every row whose vec_id is divisible by 50."""
    vectors = settled(whole_vectors(read_folder_table(spark, folder, "embeddings")))
    return top_products(vectors, vectors.where(F.col("vec_id") % 50 == 0))

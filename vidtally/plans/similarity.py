"""Channels whose video titles are worded alike.

A channel's terms are weighted by how many of its titles use them and how few channels do.  Only terms that several channels
use can make two channels alike, so only those are compared.  Channels are dealt to blocks, and each pair of blocks is one task
that multiplies their weights and hands on the best ``k`` per channel: what is shuffled afterwards does not grow with the number
of pairs."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidtally.functions import text as tx
from vidtally.session import cut_lineage
from vidtally.sources.tables import Tables

BLOCK_CHANNELS, BLOCK_WEIGHTS = 1_000, 2_000_000  # of a block, on average
DENSE = 4_000_000  # cells of the matrices that are multiplied at once
DIGITS = 12  # similarities that agree in these are ties


def title_weights(video_statics: DataFrame) -> DataFrame:
    """Weight of each term for each channel: ChannelID, term, ``users`` (channels with the term) and weight.

    The weight is the number of the channel's titles with the term, times the logarithm of all channels over ``users``."""
    counts = cut_lineage(video_statics.where("ChannelID is not null").select("ChannelID", F.explode(F.array_distinct(tx.terms(F.col("title")))).alias("term"))
                         .groupBy("ChannelID", "term").agg(F.count(F.lit(1)).alias("titles")), "title terms")
    channels = counts.select("ChannelID").distinct().count()
    users = counts.groupBy("term").agg(F.count(F.lit(1)).alias("users"))
    return counts.join(users, "term").select("ChannelID", "term", "users", (F.col("titles") * F.log(F.lit(float(channels)) / F.col("users"))).alias("weight"))


def _products(left: pd.DataFrame, right: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The channels of both sides, and the sums of products of their weights over common terms."""
    (a, left_ids), (b, right_ids) = pd.factorize(left["ChannelID"], sort=True), pd.factorize(right["ChannelID"], sort=True)
    terms = np.intersect1d(left["term_id"], right["term_id"])
    sums, step = np.zeros((len(left_ids), len(right_ids))), max(1, DENSE // (len(left_ids) + len(right_ids)))
    for low in range(0, len(terms), step):
        part, factors = terms[low:low + step], []
        for rows, channel, n in ((left, a, len(left_ids)), (right, b, len(right_ids))):
            inside = rows["term_id"].isin(part).to_numpy()
            factors.append(np.zeros((n, len(part))))
            factors[-1][channel[inside], np.searchsorted(part, rows["term_id"].to_numpy()[inside])] = rows["weight"].to_numpy()[inside]
        sums += factors[0] @ factors[1].T
    return np.asarray(left_ids), np.asarray(right_ids), sums


def _best(ids: np.ndarray, others: np.ndarray, sums: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` highest values of each row of ``sums``; ``others`` is in order, so a stable sort settles ties."""
    order = np.argsort(-np.round(sums, DIGITS), axis=1, kind="stable")[:, :k]
    found = pd.DataFrame({"ChannelID": np.repeat(ids, order.shape[1]), "similar_id": others[order].ravel(),
                          "similarity": np.take_along_axis(sums, order, axis=1).ravel()})
    return found[(found["similarity"] > 0) & (found["ChannelID"] != found["similar_id"])]


def similar_channels(video_statics: DataFrame, k: int = 10) -> DataFrame:
    """For every channel the ``k`` others with the most alike titles: ChannelID, rank, similar_id and similarity.

    The similarity is the cosine of the channels' term weights.  Channels that share no weighted term with another have no rows;
    ties go to the smaller id."""
    weights = cut_lineage(title_weights(video_statics).where("weight > 0"), "term weights")
    lengths = weights.groupBy("ChannelID").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    shared = weights.where("users > 1")
    terms = cut_lineage(shared.select("term").distinct().withColumn("term_id", F.monotonically_increasing_id()), "terms")
    n_weights, n_channels = shared.agg(F.count(F.lit(1)), F.count_distinct("ChannelID")).first()
    blocks = max(4, -(-n_channels // BLOCK_CHANNELS), -(-n_weights // BLOCK_WEIGHTS))
    dealt = (shared.join(terms, "term").join(lengths, "ChannelID")
             .select("ChannelID", "term_id", (F.col("weight") / F.col("length")).alias("weight"), F.pmod(F.xxhash64("ChannelID"), F.lit(blocks)).alias("block")))
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    paired = dealt.select("*", other.alias("other")).select("ChannelID", "term_id", "weight", "block", F.least("block", "other").alias("low"),
                                                            F.greatest("block", "other").alias("high"))

    def compare(key: tuple[int, int], rows: pd.DataFrame) -> pd.DataFrame:
        left, right, sums = _products(*(rows[rows["block"] == b] for b in key))
        found = _best(left, right, sums, k + 1)  # a channel also finds itself
        return found if key[0] == key[1] else pd.concat([found, _best(right, left, sums.T, k + 1)])

    found = paired.groupBy("low", "high").applyInPandas(compare, "ChannelID string, similar_id string, similarity double")
    best = Window.partitionBy("ChannelID").orderBy(F.round("similarity", DIGITS).desc(), "similar_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("ChannelID", "rank", "similar_id", "similarity")


def similar_channels_job(spark: SparkSession, folder: str) -> DataFrame:
    return similar_channels(Tables(spark, folder).video_statics)


SIMILAR_CHANNELS_SQL = r"""
WITH t AS (
  SELECT ChannelID, unnest(list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{N}_]{2,}'))) AS term FROM video_statics
), n AS (SELECT ChannelID, term, count(*) AS titles FROM t GROUP BY ALL),
w AS (
  SELECT ChannelID, term, titles * ln((SELECT count(DISTINCT ChannelID) FROM n)::DOUBLE / count(*) OVER (PARTITION BY term)) AS weight FROM n
), l AS (SELECT ChannelID, sqrt(sum(weight * weight)) AS length FROM w GROUP BY 1 HAVING length > 0),
s AS (
  SELECT a.ChannelID, b.ChannelID AS similar_id, sum(a.weight * b.weight) AS product
  FROM w a JOIN w b ON a.term = b.term AND a.ChannelID <> b.ChannelID GROUP BY ALL
), c AS (
  SELECT s.ChannelID, similar_id, product / a.length / b.length AS similarity
  FROM s JOIN l a ON a.ChannelID = s.ChannelID JOIN l b ON b.ChannelID = similar_id WHERE product > 0
)
SELECT ChannelID, CAST(row_number() OVER (PARTITION BY ChannelID ORDER BY round(similarity, 12) DESC, similar_id) AS INTEGER) AS rank, similar_id, similarity
FROM c QUALIFY rank <= 10
"""

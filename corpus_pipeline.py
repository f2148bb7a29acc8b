"""From raw documents to token ids for training, in five stages.

Documents of low quality go, then exact copies, then near copies; what is left is put in the order of a
mix of its sources and encoded.  Each stage takes (spark, docs, folder of tables) and works on all that the
stage before it kept; ``run`` writes each stage's result as Parquet before the next one starts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidtally.llm.bpe_codec import round_trip
from vidtally.llm.common import read_folder_table
from vidtally.llm.exact_dedup import drop_exact_duplicates
from vidtally.llm.jaccard_join import drop_similar
from vidtally.llm.quality_classifier import fit_quality, learning_rows, score_quality
from vidtally.llm.source_mixing import in_mixed_order
from vidtally.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier takes for good more likely than not."""
    model = fit_quality(docs, learning_rows(read_folder_table(spark, folder, "labels")))
    name = "quality_score" + "_" * max(map(len, docs.columns))  # longer than any column of the documents
    return score_quality(docs, model, name=name).where(F.col(name) >= 0.5).drop(name)


def keep_one_of_equal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with the same text."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares at least 80 of 100 five-word shingles."""
    return drop_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, in the order of the mix, with their places in it (mix_slot, mix_place)."""
    return in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with its place in the mix and digests that prove the decoded text."""
    return round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), keep=["mix_slot", "mix_place"])


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact duplicates", keep_one_of_equal),
    ("near duplicates", keep_one_of_similar),
    ("source mixing", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; the result is in the order of the mix."""
    docs = read_folder_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs.orderBy("mix_slot", "mix_place")

"""Exact duplicates by a tree of merges over sorted digest runs.

Every partition of the table first forms a run: its digests in order, one entry each with the row
that stays and the number of rows.  In each round, ``fan_in`` neighbouring runs are merged into
one, until a single run is left; ties between entries of one digest are settled at every level, so
a text that fills a third of the table arrives at the next level as one entry per run, never as a
group of rows.  Entries merge only if both the SHA-256 digest and the length in bytes agree.

Only DataFrame functions are used.  Spark plans each merge as a sort-based aggregation: entries
are sorted by digest before the exchange and merged in that order after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidtally.llm.common import ascii_lower, join_groups, read_folder_table, settled

PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition number above these bits


def merge_runs(digests: DataFrame, fan_in: int = 8) -> DataFrame:
    """Merge the runs of ``digests`` (digest, n_bytes, row_id, doc_id) into one run.

    Returns one row per distinct text: digest, n_bytes, keep (doc_id, row_id) and group_size.  The
    largest doc_id stays; among rows that share it, the one read last."""
    runs = digests.select(
        F.shiftright("row_id", PARTITION_BITS).alias("run"), "digest", "n_bytes",
        F.struct("doc_id", "row_id").alias("keep"), F.lit(1).cast("long").alias("group_size"))
    left = (digests.agg(F.max(F.shiftright("row_id", PARTITION_BITS))).first()[0] or 0) + 1
    while True:
        runs = (runs.withColumn("run", F.floor(F.col("run") / fan_in))
                .groupBy("run", "digest", "n_bytes")
                .agg(F.max("keep").alias("keep"), F.sum("group_size").alias("group_size")))
        left = -(-left // fan_in)
        if left <= 1:
            return runs.drop("run")


def exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which row of equal texts stays.

    Texts are equal when identical after lower-casing A-Z; null counts as the empty text.  Of equal
    texts the row with the largest doc_id stays; of repeated rows with that id, exactly one.  An
    empty table gives an empty result; other columns are ignored."""
    text = ascii_lower(F.col("text"))
    digests = settled(docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("digest"),
                                  F.octet_length(text).alias("n_bytes"), F.monotonically_increasing_id().alias("row_id")))
    return (join_groups(digests, settled(merge_runs(digests, fan_in)), ["digest", "n_bytes"], "group_size")
            .select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                    (F.col("row_id") == F.col("keep.row_id")).alias("kept"), F.col("digest").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 8) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    marks = exact_duplicates(docs, fan_in).where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_digest"))
    digest = F.sha2(ascii_lower(F.col("text")).cast("binary"), 256)
    same = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_digest") == F.col("_kept_digest"))
    # A repeated id with the same text passes the semi join more than once.
    return (docs.withColumn("_digest", digest).join(marks, same, "left_semi")
            .dropDuplicates(["doc_id", "_digest"]).drop("_digest"))


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates of the whole ``documents`` table."""
    return exact_duplicates(read_folder_table(spark, folder, "documents"))

"""Small helpers shared by the training-data operations."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidtally.session import checkpoint_dir, scratch_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_folder_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``{folder}/{name}.parquet`` with the schema of its files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later reads and retries see the
    same rows.  Spark removes the files when the result is no longer referenced and
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def ascii_lower(text: Column) -> Column:
    """``text`` with only A-Z lower-cased; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    # All-ASCII texts take the fast built-in; it would also change other letters elsewhere.
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def id_fold(doc_id: Column, folds: int) -> Column:
    """CRC-32 of the id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def publish_file(spark: SparkSession, name: str, data: bytes) -> str:
    """Write ``data`` to the shared checkpoint folder and hand it to every executor as a local file.

    Returns the name that ``local_file`` takes inside a task."""
    path = scratch_path(spark, name)
    jvm, hadoop = spark._jvm, spark._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(hadoop).create(target)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def local_file(name: str) -> str:
    """Path of a published file on the machine that runs the calling task."""
    return SparkFiles.get(name)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with few rows each, so that what a task makes of them stays small too."""
    for batch in batches:
        for low in range(0, batch.num_rows, rows):
            yield batch.slice(low, rows)


def with_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``members`` (doc_id and others) with the texts of their documents.

    A bit table of fixed size (131,072 rows at most), which every task gets, keeps nearly all other texts from being shuffled."""
    word, bit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 17)), F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(64)).cast("int")
    marks = members.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("bits"))
    likely = docs.select("doc_id", "text", word.alias("word")).join(F.broadcast(marks), "word")
    return likely.where(F.getbit("bits", bit) == 1).select("doc_id", "text").join(members, "doc_id")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row per ``keys``, and in ``size`` the number of its rows.

    Groups with more than a 10,000th of all rows, of which there are fewer than 10,000, go to every task; so no task gets
    all rows of a large group.  Both tables are read more than once and should be settled."""
    large = F.col(size) > rows.count() / 10_000
    few = F.broadcast(groups.where(large))
    return rows.join(few, keys).unionByName(rows.join(few, keys, "left_anti").join(groups.where(~large), keys))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """The most frequent rows of ``counts`` (any columns and ``n``), ``limit`` at most.

    A histogram of the counts, in steps of a twelfth or less, finds the cut; rows in one step are taken
    all or none, so neither the driver nor a single task ranks the table."""
    step = F.floor(F.log2("n") * 8)
    room, cut = limit, None
    for low, n in sorted(counts.groupBy(step).count().collect(), reverse=True):
        room -= n
        if room < 0:
            break
        cut = low
    return counts.where(step >= cut) if cut is not None else counts.limit(0)

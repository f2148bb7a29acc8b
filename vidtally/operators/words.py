"""Word-cloud counting: tokenise, drop stop words, merge plurals, weight by the top count.

The counting rules follow the word-cloud generator the dashboard used: texts are
lower-cased with ``link`` turned into ``url``; whitespace tokens on the first
stop list go; words are a word character followed by word characters or
apostrophes; a trailing ``'s`` is cut; all-digit words and words on the second
stop list go; a word ending in ``s`` (not ``ss``) counts under its singular
when the singular also occurs.  Everything is a Spark expression plus one
aggregation and one self-join over the (small) vocabulary.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidtally.functions import text as tx


@lru_cache(maxsize=4)
def default_stop_words(language: str) -> tuple[str, ...]:
    """Spark ML's bundled stop-word list for ``language`` (``spanish``: 313 words, ``english``: 181).

    Read from the Spark ML jar that ships with PySpark, so no session is needed."""
    import glob
    import os
    import zipfile

    import pyspark

    jars = glob.glob(os.path.join(os.path.dirname(pyspark.__file__), "jars", "spark-mllib_*.jar"))
    if jars:
        with zipfile.ZipFile(jars[0]) as z:
            text = z.read(f"org/apache/spark/ml/feature/stopwords/{language}.txt").decode("utf-8")
        return tuple(w for w in text.split() if w)
    from pyspark.ml.feature import StopWordsRemover

    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def cloud_word_counts(texts: DataFrame, text_col: str, token_stops: Sequence[str] | None = None,
                      word_stops: Sequence[str] | None = None) -> DataFrame:
    """``(word, count)`` over the texts of ``text_col`` (one row per text; NULLs ignored)."""
    token_stops = list(default_stop_words("spanish") if token_stops is None else token_stops)
    word_stops = list(default_stop_words("english") if word_stops is None else word_stops)
    tokens = texts.select(F.explode(tx.split_space(tx.normalize_for_cloud(F.col(text_col)))).alias("tok"))
    if token_stops:
        tokens = tokens.where(~F.col("tok").isin(token_stops))
    words = tokens.select(F.explode(tx.cloud_words(F.col("tok"))).alias("w"))
    words = words.select(F.regexp_replace("w", "'s$", "").alias("w"))
    keep = (F.col("w") != "") & ~F.col("w").rlike("^\\p{Nd}+$")
    if word_stops:
        keep = keep & ~F.col("w").isin(word_stops)
    counts = words.where(keep).groupBy("w").agg(F.count(F.lit(1)).alias("n"))
    return merge_plurals(counts)


def merge_plurals(counts: DataFrame) -> DataFrame:
    """Fold ``(w, n)`` counts of ``xs`` into ``x`` when ``x`` is also a word; returns (word, count)."""
    plural = F.col("w").endswith("s") & ~F.col("w").endswith("ss")
    singular = F.expr("substring(w, 1, char_length(w) - 1)")
    plurals = counts.where(plural).select("w", singular.alias("sing"))
    present = counts.select(F.col("w").alias("sing"))
    folded = plurals.join(present, "sing", "left_semi")
    return (
        counts.join(folded, "w", "left")
        .select(F.coalesce("sing", "w").alias("word"), "n")
        .groupBy("word")
        .agg(F.sum("n").cast("long").alias("count"))
    )


def with_weight(counts: DataFrame) -> DataFrame:
    """Add ``weight`` = count / largest count (the maximum is one row, broadcast)."""
    top = counts.agg(F.max("count").alias("_max"))
    return counts.crossJoin(F.broadcast(top)).withColumn("weight", F.col("count") / F.col("_max")).drop("_max")

"""Log probability of whole documents under a recurrent language model with a class-factored softmax.

A word's chance is its class's chance times its chance within the class, and a gated recurrent network gives both from
all words before it.  That holds for the most frequent words, in classes of about equal frequency.  The others share a
class by the highest letter in them, which tells languages apart, and have their smoothed share of the class's count there.
Counts cover every training document: frequent words are known to all tasks, and the rest of each
document is looked up by a join."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidtally.llm.common import id_fold, most_frequent, read_folder_table, settled
from vidtally.llm.recurrent import Recurrent
from vidtally.llm.shingles import split_words, word_hashes

LETTERS = 64  # classes of rare words that share one
END = LETTERS  # the class of the end of a text
SMOOTH = 0.1
RANGE_BITS = 44  # of a hash below those that find its place among the frequent words


def _read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and shared class of every word of a batch."""
    data, starts, ends, text = split_words(batch.column("text").to_pylist())
    if not len(starts):
        return text, np.zeros(0, np.int64), text
    highest = np.maximum.reduceat(np.where(data >= 0xC0, 0, data), starts)  # without the bytes that begin a character
    return text, word_hashes(data, starts, ends).view(np.int64), (highest & 127).astype(np.int64) // 2


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a partition, each with its count."""
    Rows = tuple[np.ndarray, np.ndarray, np.ndarray]  # word, class, count

    def merged(parts: list[Rows]) -> Rows:
        word, kind, n = map(np.concatenate, zip(*parts))
        order = np.argsort(word)
        word = word[order]
        first = np.nonzero(np.r_[True, word[1:] != word[:-1]])[0] if len(word) else order
        return word[first], kind[order[first]], np.add.reduceat(n[order], first) if len(word) else n

    def found(rows: Rows) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in rows], ["word", "class", "n"])

    kept: list[Rows] = [(np.zeros(0, np.int64),) * 3]  # each with distinct words; the first has most of them
    for whole in batches:
        for low in range(0, whole.num_rows, 2048):
            _, word, kind = _read(whole.slice(low, 2048))
            kept.append(merged([(word, kind, np.ones_like(word))]))
            if sum(len(k[0]) for k in kept[1:]) > 500_000:
                kept = [merged(kept)]
                if len(kept[0][0]) > 1_000_000:
                    yield found(kept[0])
                    kept = [(np.zeros(0, np.int64),) * 3]
    yield found(merged(kept))


class Vocabulary:
    """Counts of the most frequent words (sorted by hash) and totals by class."""

    def __init__(self, frequent: list[tuple[int, int, int]], totals: dict[int, tuple[int, int]], texts: int, own: int):
        rows = np.array(sorted(frequent), np.int64).reshape(-1, 3)
        self.words, self.counts = rows[:, 0], rows[:, 2]
        # Where the words of each range of hashes start, with about one word in seven ranges.
        self.starts = np.searchsorted(self.words >> RANGE_BITS, np.arange(-1 << 63 - RANGE_BITS, 1 << 63 - RANGE_BITS)).astype(np.int32)
        self.single = np.full(len(rows), -1)
        top = np.lexsort((self.words, -self.counts))[:own]
        self.single[top] = END + 1 + np.arange(len(top))
        size, kinds = np.zeros(END + 1 + own), np.zeros(END + 1 + own)
        for kind, (n, distinct) in totals.items():
            size[kind], kinds[kind] = n, distinct
        np.subtract.at(size, rows[top, 1], self.counts[top])
        np.subtract.at(kinds, rows[top, 1], 1)
        size[self.single[top]], size[END] = self.counts[top], texts
        self.sizes, self.total, self.distinct = size, size.sum(), sum(d for _, d in totals.values()) + (texts > 0)
        self.within = np.log10(size + SMOOTH * (kinds + 1))  # of shared classes
        self.ends = texts

    def look_up(self, word: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The network's number for each word, and its count, or -1 if the word is not among the frequent ones."""
        if not len(self.words):
            return kind, np.full(len(word), -1)
        at = self.starts[(word >> RANGE_BITS) + (1 << 63 - RANGE_BITS)]
        last = len(self.words) - 1
        np.minimum(at, last, out=at)
        further = np.nonzero(self.words[at] < word)[0]
        while len(further):
            at[further] += 1
            further = further[at[further] <= last]
            further = further[self.words[at[further]] < word[further]]
        np.minimum(at, last, out=at)
        known = self.words[at] == word
        return np.where(known & (self.single[at] >= 0), self.single[at], kind), np.where(known, self.counts[at], -1)

    def sequences(self, batch: pa.RecordBatch) -> tuple[list[np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The network's words for each text with its end, and text number, hash, network's word and count of all words."""
        found = []
        for low in range(0, max(batch.num_rows, 1), 2048):  # what reading needs beside its result stays small
            text, word, kind = _read(batch.slice(low, 2048))
            kind, count = self.look_up(word, kind)
            found.append((text + low, word, kind.astype(np.int16), count))
        text, word, kind, count = map(np.concatenate, zip(*found))
        parts = np.split(kind, np.cumsum(np.bincount(text, minlength=batch.num_rows))[:-1]) if batch.num_rows else []
        return [np.append(p, np.int16(END)) for p in parts], text, word, kind, count


def fit_network(docs: DataFrame, words: Vocabulary, rounds: int = 4) -> Recurrent:
    """Train on all partitions at once and average the weights after each round.

    The ids deal the documents out over the rounds, so the network learns from every document once."""
    model, spark = Recurrent(words.sizes / max(words.total, 1), END + 1), docs.sparkSession
    for number in range(rounds):
        shared = spark.sparkContext.broadcast((model, words))

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, known = shared.value
            seen = 0
            for batch in batches:
                seen += own.train(known.sequences(batch)[0])
            flat = own.flat().astype(float)
            if seen:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat), pa.array(np.full(len(flat), float(seen)))],
                                                 ["place", "weight", "seen"])

        mean = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == number).select("text")
                .mapInArrow(train, "place long, weight double, seen double")
                .groupBy("place").agg(F.sum(F.col("weight") * F.col("seen")) / F.sum("seen"), F.sum("seen")).collect())
        if mean:
            model.load(np.array([w for _, w, _ in sorted(map(tuple, mean))]))
            model.learned += int(mean[0][2])
    return model


def score_documents(docs: DataFrame, training: DataFrame, own_words: int = 1024, frequent: int = 150_000) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text) with a model of ``training`` (doc_id, text).

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training), train_tokens, base_score
    (log10 probability by smoothed word counts alone) and score (log10 probability by the model).  Words are runs of
    characters other than ASCII white space, with A-Z in lower case.  Null and empty texts have only their end.  Without
    training texts every token is unknown.  The network knows the ``own_words`` most frequent words one by one.  Repeated rows are each scored; other columns are ignored."""
    counts = settled(training.select("text").mapInArrow(_count, "word long, class long, n long")
                     .groupBy("word").agg(F.first("class").alias("class"), F.sum("n").alias("n")))
    texts = training.count()
    totals = {r[0]: (r[1], r[2]) for r in counts.groupBy("class").agg(F.sum("n"), F.count("*")).collect()}
    top = [tuple(r) for r in most_frequent(counts, frequent).select("word", "class", "n").collect()]
    words = Vocabulary(top, totals, texts, own_words)
    network = fit_network(training, words)
    shared = docs.sparkSession.sparkContext.broadcast((network, words))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, known = shared.value
        for batch in batches:
            parts, text, word, kind, count = known.sequences(batch)
            n = batch.num_rows

            def by_text(values: np.ndarray) -> np.ndarray:
                return np.bincount(text, values, minlength=n)

            classes = model.log_likelihood(parts) / math.log(10)
            logs = np.where(count >= 0, np.log10(np.maximum(count, 0) + SMOOTH), 0.0)
            common = kind < END
            rare = count < 0
            cuts = np.cumsum(np.r_[0, by_text(rare.astype(float))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("row"), pa.array(np.array([len(p) for p in parts], np.int64)),
                pa.array(by_text((count > 0).astype(float)).astype(np.int64) + (known.ends > 0)),
                pa.array(by_text(logs) + math.log10(known.ends + SMOOTH)),
                pa.array(classes + by_text(np.where(common, logs - known.within[kind], 0.0))),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(word[rare]))],
                ["doc_id", "row", "n_tokens", "n_known", "logs", "score", "rare"])

    rows = settled(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
                   .mapInArrow(score, "doc_id long, row long, n_tokens long, n_known long, logs double, score double, rare array<long>"))
    unknown = math.log10(SMOOTH)
    looked_up = (rows.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
                 .groupBy("row").agg(F.sum(F.log10(F.col("n") + SMOOTH) - unknown).alias("more"), F.count("*").alias("found")))
    more = F.coalesce("more", F.lit(0.0)) + F.size("rare") * unknown
    return rows.join(looked_up, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(int(words.total)).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * math.log10(words.total + SMOOTH * (words.distinct + 1))).alias("base_score"),
        (F.col("score") + more).alias("score"))


def score_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole ``documents`` table; a tenth of it, by the CRC-32 of the ids, is held out from training."""
    docs = read_folder_table(spark, folder, "documents").select("doc_id", "text")
    fold = id_fold(F.col("doc_id"), 10)
    return score_documents(docs, docs.where(fold != 0)).withColumn("held_out", fold == 0)

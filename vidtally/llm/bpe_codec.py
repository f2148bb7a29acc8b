"""BPE encoding and decoding of whole texts with a lexicon of frequent words.

One pass counts the words of all texts.  The most frequent ones are compiled, with their token ids, into
a minimal acyclic transducer that every task maps into memory; words that it lacks are merged exactly."""

from __future__ import annotations

import os
import struct
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidtally.llm import byte_bpe
from vidtally.llm.common import local_file, most_frequent, publish_file, read_folder_table, settled, small_batches
from vidtally.llm.lexicon import Lexicon, compile_lexicon


ENCODED = "doc_id long, token_ids binary"
DECODED = f"{ENCODED}, decoded string"
Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
LONGEST_WORD = 64  # characters of a word in the lexicon


def _ids(values: list[int]) -> bytes:
    return struct.pack(f"<{len(values)}I", *values)


def frequent_words(docs: DataFrame, limit: int) -> DataFrame:
    """The most frequent words between spaces of all texts (word, n), ``limit`` at most.

    Words are counted within each partition first; one seen only once there is left out, so a count
    can be too low by one per partition.  That affects speed alone."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def found() -> pa.RecordBatch:
            often = [(w, n) for w, n in seen.items() if n > 1]
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in often], pa.string()),
                                               pa.array([n for _, n in often], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column("text"):
                seen.update((text.as_py() or "").split(" ")[1:])
                if len(seen) > 2 * byte_bpe.REMEMBERED:
                    yield found()
                    seen.clear()
        yield found()

    counts = docs.select("text").mapInArrow(count, "word string, n long").where(F.length("word") <= LONGEST_WORD)
    return most_frequent(settled(counts.groupBy("word").agg(F.sum("n").alias("n"))), limit)


class TokenIds(byte_bpe.WordTable):
    """Ids by word as little-endian 32-bit numbers: from the lexicon, or merged when it lacks the word."""

    total = staticmethod(b"".join)

    def __init__(self, tokenizer: byte_bpe.ByteBpe, lexicon: Lexicon | None = None):
        super().__init__(tokenizer)
        self.lexicon = lexicon

    def piece(self, piece: str) -> bytes:
        return _ids(self.tokenizer.merge(piece))

    def word(self, word: str) -> bytes:
        ids = self.lexicon.get(word.encode()) if self.lexicon else None
        return super().word(word) if ids is None else ids


def _spec(tokenizer_file: str) -> str:
    with open(tokenizer_file, encoding="utf-8") as f:
        return f.read()


def _encoder(docs: DataFrame, spec: str, lexicon_size: int) -> Batches:
    """Compile the lexicon for ``docs``; returns what puts token_ids in the place of text, the last column of its batches."""
    spark, plain = docs.sparkSession, TokenIds(byte_bpe.load(spec))
    words = [r[0] for r in frequent_words(docs, lexicon_size).select("word").collect()]
    name = publish_file(spark, "lexicon", compile_lexicon({w.encode(): plain.word(w) for w in words}))
    shared = spark.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = TokenIds(byte_bpe.load(shared.value), Lexicon(local_file(name)))
        for batch in small_batches(batches):
            texts = (t.as_py() or "" for t in batch.column("text"))
            found = pa.array([_ids(ids.tokenizer.whole(t)) if (i := ids.of_text(t)) is None else i for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], found], [*batch.schema.names[:-1], "token_ids"])

    return run


def _decoder(spark: SparkSession, spec: str) -> Batches:
    """What adds the decoded text to batches with token_ids."""
    shared = spark.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = byte_bpe.load(shared.value).token_bytes.__getitem__
        for batch in small_batches(batches):
            texts = (b"".join(map(of, np.frombuffer(i.as_py() or b"", "<u4").tolist())) for i in batch.column("token_ids"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())],
                                             [*batch.schema.names, "decoded"])

    return run


def encode(docs: DataFrame, tokenizer_file: str, lexicon_size: int = 65536) -> DataFrame:
    """Token ids of every row of ``docs`` (doc_id, text): doc_id and ``token_ids``, the ids in order as
    little-endian unsigned 32-bit numbers.

    Ids equal the library's for the whole text without added special tokens.  Null and empty texts
    give no ids; repeated rows are each encoded; other columns are ignored."""
    return docs.select("doc_id", "text").mapInArrow(_encoder(docs, _spec(tokenizer_file), lexicon_size), ENCODED)


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` (doc_id, token_ids) with the text that the ids stand for as ``decoded``; no ids give an empty text."""
    return encoded.select("doc_id", "token_ids").mapInArrow(_decoder(encoded.sparkSession, _spec(tokenizer_file)), DECODED)


def round_trip(docs: DataFrame, tokenizer_file: str, lexicon_size: int = 65536, keep: Sequence[str] = ()) -> DataFrame:
    """Encode ``docs`` and decode the ids again, in one pass over the texts.

    Returns doc_id, the columns of ``docs`` named in ``keep``, token_ids, n_tokens and digests of the ids and of the
    decoded text (ids_sha256, decoded_sha256), to compare two encoders or to prove that nothing was lost."""
    spec = _spec(tokenizer_file)
    encoder, decoder = _encoder(docs, spec, lexicon_size), _decoder(docs.sparkSession, spec)
    kept = "".join(f"{c} {docs.schema[c].dataType.simpleString()}, " for c in keep)
    return docs.select(*keep, "doc_id", "text").mapInArrow(lambda batches: decoder(encoder(batches)), kept + DECODED).select(
        "doc_id", *keep, "token_ids", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table with the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return round_trip(read_folder_table(spark, folder, "documents"),
                      os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).drop("token_ids")

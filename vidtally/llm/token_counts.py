"""Token counts of whole texts with the whole-token shortcut.

Most words of a text are single tokens.  Before the job starts, every string of the vocabulary is
encoded on its own, which proves which ones come out as one token.  Pieces of a text that match
such a string count as one without any merging; only the rest is merged, as a rule once per distinct word."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidtally.llm import byte_bpe
from vidtally.llm.common import read_folder_table, small_batches


def whole_tokens(tokenizer: byte_bpe.ByteBpe) -> frozenset[str]:
    """Vocabulary strings that are one piece of text and encode alone as one token."""
    found = set()
    for i, data in enumerate(tokenizer.token_bytes):
        try:
            text = data.decode()
        except UnicodeDecodeError:
            continue
        if text and tokenizer.plain(text) and byte_bpe.PIECES.findall(text) == [text] and tokenizer.merge(text) == [i]:
            found.add(text)
    return frozenset(found)


class TokenCounts(byte_bpe.WordTable):
    """Number of tokens by word; ``ones`` holds the pieces that are one token."""

    total = staticmethod(sum)

    def __init__(self, tokenizer: byte_bpe.ByteBpe, ones: frozenset[str]):
        super().__init__(tokenizer, {p[1:]: 1 for p in ones if p[0] == " "})
        self.ones = ones

    def piece(self, piece: str) -> int:
        return 1 if piece in self.ones else len(self.tokenizer.merge(piece))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Tokens of every row of ``docs`` (doc_id, text): doc_id, n_bytes, n_tokens, over_limit.

    Counts equal the library's for the whole text, without special tokens of its own; a special
    string inside a text counts as the library has it.  Null and empty texts have no bytes and no
    tokens; repeated rows are each counted; other columns are ignored."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((spec, whole_tokens(byte_bpe.load(spec))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_spec, ones = shared.value
        counts = TokenCounts(byte_bpe.load(text_spec), ones)
        for batch in small_batches(batches):
            texts = (t.as_py() for t in batch.column("text"))
            n = [len(counts.tokenizer.whole(t)) if (n := counts.of_text(t)) is None else n for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    return (rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))


def count_tokens_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of the whole ``documents`` table with the byte-level vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(read_folder_table(spark, folder, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))

"""Personal data in texts: mail and network addresses, card and phone numbers.

Plain patterns find the usual spellings (``plain_patterns``).  In what they leave, a semi-Markov model finds
others, such as addresses spelt out in words or a card number run together with its expiry date (``span_model``)."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidtally.llm.common import read_folder_table, small_batches
from vidtally.llm.plain_patterns import KINDS, plain_spans
from vidtally.llm.span_model import best_spans, fit, possible_spans

SPANS = "array<struct<kind: string, start: int, end: int, plain: boolean>>"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``found``, all spans of personal data in each whole text: kind, start, end (in code points), and
    whether a plain pattern matched.

    Spans are ordered by kind (email, ip, card, phone), then start.  Plain matches of different kinds may overlap;
    spans of the model overlap nothing.  A null or empty text has none; repeated rows are answered as often as they occur."""
    weights = fit()

    def spans(text: str) -> list[dict]:
        plain = plain_spans(text)
        more = best_spans(possible_spans(text, sorted(s for own in plain.values() for s in own)), weights)
        found = [(KINDS.index(kind), *span, True) for kind in KINDS for span in plain[kind]]
        found += [(KINDS.index(s.kind), s.start, s.end, False) for s in more]
        return [{"kind": KINDS[k], "start": a, "end": b, "plain": p} for k, a, b, p in sorted(found)]

    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [spans(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "found"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, found {SPANS}")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of plain matches of each kind, their SHA-256 as ``base_sha256``, and all spans as text.

    A span is written as ``kind:start:end``; ``n_added`` counts those that only the model found."""
    def text(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    plain = F.filter("found", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return find_personal_data(docs).select("doc_id", *counts, F.sha2(text(plain), 256).alias("base_sha256"), text("found").alias("spans"),
                                           F.size(F.filter("found", lambda s: ~s["plain"])).cast("long").alias("n_added"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every text of the ``documents`` table."""
    return personal_data_report(read_folder_table(spark, folder, "documents"))

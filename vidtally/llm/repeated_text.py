"""Removing repeated strings of 100 bytes or more across a corpus, with prefix-free parsing.

Texts are parsed into phrases at rolling-hash triggers (see ``phrases``), and two kinds of order find the repeats.
The parse is sorted by phrase and then by place in the corpus: a phrase that occurred before is repeated as a whole, so
highly repetitive text is settled phrase by phrase.  That leaves a dictionary, in which each phrase stands once.  Only
phrases around one trigger can still share strings, so the texts of those are brought together by trigger, and a suffix
array of them lists equal strings side by side; the places of their phrases say which one is the earliest.

Both orders are built in shares of the dictionary, one task each, whose number follows the length of the corpus.  A
trigger that stands in very many phrases, such as part of a line found on most pages, would still outgrow its share; its
strings are dealt out one by one instead, by their hashes.

Occurrences travel as packed arrays, one per slice of texts and share of the dictionary.  Copies within
a slice are settled there, so a very common passage reaches its share once per slice."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidtally.llm.common import read_folder_table, settled, small_batches, with_members
from vidtally.llm.phrases import LENGTH, equal_strings, extent_hashes, gram_hashes, parse

REPEATED, SHARED, CROWDED = 1, 2, 3  # phrases that occurred before, and others by how many have the same trigger
CROWD = 100_000  # phrases of one trigger whose texts are sorted in one task, about 14 MB
SHARE_BYTES = 1 << 27  # text of the corpus for each share of its dictionary
KINDS = {"docs": np.int64, "rows": np.int32, "triggers": np.uint32, "items": np.uint64, "proofs": np.uint32,
         "first": np.int32, "count": np.uint8,
         "letters": np.uint8}
PACKED = pa.schema([("share", pa.int32()), ("slice", pa.int64()), ("state", pa.int32()), *((c, pa.binary()) for c in KINDS)])
PACKED_DDL = "share int, slice long, state int, " + ", ".join(f"{c} binary" for c in KINDS)
SPANS_DDL = "doc_id long, state int, spans array<int>"
TEXT_BYTES = 4_000_000  # parsed together, unless a single text is longer


def _pack(share: int, name: int, state: int, entries: dict[str, np.ndarray]) -> dict:
    """One row for ``entries``, which are sorted by document: each document's id is kept once."""
    docs, rows = np.unique(entries["docs"], return_counts=True)
    columns = entries | {"docs": docs, "rows": rows}
    return {"share": share, "slice": name, "state": state} | {c: columns[c].astype(KINDS[c]).tobytes() for c in columns}


def _unpack(rows: list[dict], columns: tuple[str, ...]) -> dict[str, np.ndarray]:
    parts = {c: np.concatenate([np.frombuffer(r[c] or b"", KINDS[c]) for r in rows] or [np.zeros(0, KINDS[c])])
             for c in ("docs", "rows", *columns)}
    return {"docs": np.repeat(parts["docs"], parts.pop("rows"))} | {c: parts[c] for c in columns}


def _pick(entries: dict[str, np.ndarray], rows: np.ndarray) -> dict[str, np.ndarray]:
    return {c: v[rows] for c, v in entries.items()}


def _later(entries: dict[str, np.ndarray]) -> np.ndarray:
    """Which entries have an equal item earlier in corpus order (by document, then by place).

    Hashes of 64 bits would take some different strings of a very large corpus for equal.  So a phrase's trigger has to agree
    too, and a single string's second hash."""
    proofs = entries["triggers"] if len(entries.get("triggers", ())) else entries["proofs"]
    order = np.lexsort((entries["first"], entries["docs"], proofs, entries["items"]))
    item, proof, doc, first = (c[order] for c in (entries["items"], proofs, entries["docs"], entries["first"]))
    new = np.r_[True, (item[1:] != item[:-1]) | (proof[1:] != proof[:-1])]
    leader = np.maximum.accumulate(np.where(new, np.arange(len(item)), 0)) if len(item) else order
    later = np.zeros(len(item), bool)
    later[order] = (doc != doc[leader]) | (first != first[leader])
    return later


def _deal(entries: dict[str, np.ndarray], shares: int) -> pa.RecordBatch:
    """Send a slice's entries to their shares of the dictionary, and those settled within the slice on their own.

    Entries without triggers are single strings, which are dealt by their own hash."""
    entries = _pick(entries, np.lexsort((entries["first"], entries["docs"])))
    later = _later(entries)
    name = int.from_bytes(blake2b(entries["docs"].tobytes() + entries["items"].tobytes(), digest_size=7).digest())
    rows = [_pack(-1 - name % shares, name, REPEATED, {c: entries[c][later] for c in ("docs", "first", "count")})]
    entries = _pick(entries, ~later)
    share = (entries.get("triggers", entries["items"]) % np.uint64(shares)).astype(np.int64)
    order = np.argsort(share, kind="stable")
    cuts = np.searchsorted(share[order], np.arange(shares + 1))
    if "triggers" in entries:
        entries["triggers"] = entries["triggers"] >> np.uint64(32)
    rows += [_pack(s, name, 0, _pick(entries, order[a:b])) for s, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
    return pa.RecordBatch.from_pylist(rows, PACKED)


def _deal_phrases(entries: dict[str, np.ndarray], text: bytes, places: np.ndarray, shares: int) -> pa.RecordBatch:
    """Send a slice's phrases, which stand in ``text`` from ``places`` on, to the shares of their triggers."""
    share = (entries.pop("triggers") % np.uint64(shares)).astype(np.int64)
    order = np.lexsort((entries["first"], entries["docs"], share))
    cuts = np.searchsorted(share[order], np.arange(shares + 1))
    ends, rows = places + entries["count"] + LENGTH - 1, []
    for s in np.unique(share):
        own = order[cuts[s]:cuts[s + 1]]
        letters = b"".join(text[a:b] for a, b in zip(places[own].tolist(), ends[own].tolist()))
        part = _pick(entries, own)
        name = int.from_bytes(blake2b(part["docs"].tobytes() + part["first"].tobytes(), digest_size=7).digest())
        rows.append(_pack(shares + int(s), name, 0, part | {"letters": np.frombuffer(letters, np.uint8)}))
    return pa.RecordBatch.from_pylist(rows, PACKED)


def _repeated_runs(rows: list[dict]) -> list[dict]:
    """In one share of the dictionary's texts: runs of strings that also start earlier in the corpus."""
    phrases = _unpack(rows, ("first", "count", "letters"))
    count = phrases["count"].astype(np.int64)
    phrase = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(phrase)) - np.repeat(np.cumsum(count) - count, count)
    begins = np.cumsum(count + LENGTH - 1) - count - LENGTH + 1
    string, group = equal_strings(phrases["letters"], begins[phrase] + within)
    first = phrases["first"][phrase[string]] + within[string]
    later = np.zeros(len(phrase) + 1, bool)
    later[string] = _later({"items": group, "proofs": np.zeros_like(group), "docs": phrases["docs"][phrase[string]], "first": first})
    start = np.nonzero(later[:-1] & ~(np.r_[False, later[:-2]] & (within > 0)))[0]
    end = np.nonzero(later[:-1] & ~(later[1:] & np.r_[within[1:] > 0, False]))[0]
    runs = {"docs": phrases["docs"][phrase[start]], "first": phrases["first"][phrase[start]] + within[start], "count": end - start + 1}
    cuts = np.searchsorted(phrase[start], np.cumsum([0, *(np.frombuffer(r["rows"], np.int32).sum() for r in rows)]))
    return [_pack(r["share"], r["slice"], REPEATED, _pick(runs, np.arange(a, b))) for r, a, b in zip(rows, cuts, cuts[1:]) if b > a]


def _settle_share(table: pa.Table, crowd: int) -> pa.Table:
    """In one share of the dictionary: entries that repeat an earlier one, and first ones whose trigger others share."""
    rows = table.to_pylist()
    if rows[0]["share"] < 0:
        return table
    if rows[0]["letters"] is not None:
        return pa.Table.from_pylist(_repeated_runs(rows), PACKED)
    entries = _unpack(rows, ("triggers", "items", "proofs", "first", "count"))
    later = _later(entries)
    state = np.where(later, REPEATED, 0)
    if len(entries["triggers"]):
        firsts = np.nonzero(~later)[0]
        pairs = np.unique(np.column_stack([entries["triggers"][firsts].astype(np.uint64), entries["items"][firsts]]), axis=0)
        trigger, phrases = np.unique(pairs[:, 0], return_counts=True)
        around = phrases[np.searchsorted(trigger, entries["triggers"][firsts])]
        state[firsts] = np.select([around > crowd, around > 1], [CROWDED, SHARED])
    cuts = np.cumsum([0, *(np.frombuffer(r["rows"], np.int32).sum() for r in rows)])
    found = []
    for r, a, b in zip(rows, cuts, cuts[1:]):
        for s in (REPEATED, SHARED, CROWDED):
            at = a + np.nonzero(state[a:b] == s)[0]
            if len(at):
                found.append(_pack(r["share"], r["slice"], s, {c: entries[c][at] for c in ("docs", "first", "count")}))
    return pa.Table.from_pylist(found, PACKED)


def merge_spans(spans: np.ndarray) -> np.ndarray:
    """Spans (start, end) in order, with those that touch or overlap made one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reach = np.maximum.accumulate(spans[:, 1]) if len(spans) else spans[:, 1]
    new = np.r_[True, spans[1:, 0] > reach[:-1]] if len(spans) else np.zeros(0, bool)
    return np.column_stack([spans[new, 0], reach[np.r_[new[1:], True]]]) if len(spans) else spans


def _gather(table: pa.Table) -> pa.Table:
    """For one slice, each document's repeated spans, and the places of strings that are still open."""
    found = []
    for state in (REPEATED, SHARED, CROWDED):
        entries = _unpack([r for r in table.to_pylist() if r["state"] == state], ("first", "count"))
        order = np.argsort(entries["docs"], kind="stable")
        ids, at = np.unique(entries["docs"][order], return_index=True)
        first = entries["first"][order].astype(np.int64)
        ends = first + entries["count"][order] + (LENGTH - 1 if state == REPEATED else 0)
        for doc, spans in zip(ids, np.split(np.column_stack([first, ends]), at[1:])):
            found.append({"doc_id": int(doc), "state": state, "spans": merge_spans(spans).ravel().astype(np.int32)})
    return pa.Table.from_pylist(found, pa.schema([("doc_id", pa.int64()), ("state", pa.int32()), ("spans", pa.list_(pa.int32()))]))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Batches in parts of about ``TEXT_BYTES``: the rows, their joined texts, the hashed grams of these, and each text's place and length."""
    for batch in small_batches(batches):
        texts = [(t.as_py() or "").encode() for t in batch.column("text")]
        lengths = np.array([len(t) for t in texts], np.int64)
        part = np.cumsum(lengths) // TEXT_BYTES
        for p in np.unique(part):
            rows = np.nonzero(part == p)[0]
            joined = b"\n".join(texts[k] for k in rows) + bytes(2 * LENGTH)
            own = lengths[rows]
            yield (batch.slice(int(rows[0]), len(rows)), joined, gram_hashes(np.frombuffer(joined, np.uint8)), np.cumsum(own + 1) - own - 1, own)


def _places(spans: pa.Array, starts: np.ndarray) -> np.ndarray:
    """All places within the spans of texts that start at ``starts``, in order."""
    spans = [np.array(s.as_py() or [], np.int64).reshape(-1, 2) + start for s, start in zip(spans, starts)]
    return np.concatenate([np.zeros(0, np.int64), *(np.arange(a, b) for own in spans for a, b in merge_spans(own))])


def repeated_spans(docs: DataFrame, shares: int | None = None, crowd: int = CROWD) -> DataFrame:
    """Spans of bytes in ``docs`` (doc_id, text) that strings of 100 bytes cover which also start earlier.

    Earlier means in a document with a smaller doc_id, or further ahead in the same one.  Returns one row for each document
    with such spans: doc_id and spans, as start, end, start, end and so on.  ``shares`` is the number of parts of the
    dictionary, and ``crowd`` the number of phrases around one trigger that are sorted together."""
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    if not shares:
        length = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        shares = max(64, length // SHARE_BYTES)

    def settle(table: pa.Table) -> pa.Table:
        return _settle_share(table, crowd)

    def settled_spans(dealt: DataFrame) -> DataFrame:
        return settled(dealt.groupBy("share").applyInArrow(settle, PACKED_DDL).groupBy("slice").applyInArrow(_gather, SPANS_DDL))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, grams, starts, lengths in _texts(batches):
            trigger, first, last = parse(grams, starts, lengths)
            text = np.searchsorted(starts, first, side="right") - 1
            ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
            yield _deal({"docs": ids[text], "triggers": trigger, "items": extent_hashes(grams, first, last),
                         "first": first - starts[text], "count": last - first + 1}, shares)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, joined, grams, starts, lengths in _texts(batches):
            ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
            trigger, first, last = parse(grams, starts, lengths)
            own = np.isin(first, _places(rows.column("shared"), starts))
            trigger, first, last = trigger[own], first[own], last[own]
            text = np.searchsorted(starts, first, side="right") - 1
            yield _deal_phrases({"docs": ids[text], "triggers": trigger, "first": first - starts[text], "count": last - first + 1},
                                joined, first, shares)
            place = _places(rows.column("crowded"), starts)
            if len(place):
                text = np.searchsorted(starts, place, side="right") - 1
                proof = extent_hashes(grams, place, place, seed=1) >> np.uint64(32)
                yield _deal({"docs": ids[text], "items": extent_hashes(grams, place, place), "proofs": proof,
                             "first": place - starts[text], "count": np.ones(len(place), np.uint8)}, shares)

    def spans(state: int) -> Column:
        return F.flatten(F.collect_list(F.when(F.col("state") == state, F.col("spans"))))

    found = settled_spans(docs.mapInArrow(phrases, PACKED_DDL))
    still_open = found.where(F.col("state") != REPEATED).groupBy("doc_id").agg(spans(SHARED).alias("shared"), spans(CROWDED).alias("crowded"))
    opened = settled_spans(with_members(docs, settled(still_open)).select("doc_id", "text", "shared", "crowded").mapInArrow(strings, PACKED_DDL))
    return found.union(opened).where(F.col("state") == REPEATED).groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


def remove_repeats(docs: DataFrame, shares: int | None = None, crowd: int = CROWD) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without its repeated strings: doc_id, n_bytes, n_removed, n_spans, kept.

    ``kept`` holds the bytes that are left, joined; they can begin or end inside a character.  Strings are judged by the
    texts as they came, not by what is left.  Null and empty texts keep nothing and lose nothing.  Rows that share a doc_id
    must be copies of each other, and count as one document; other columns are ignored."""
    spans = settled(repeated_spans(docs, shares, crowd))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = []
            for doc, text, own in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "spans"))):
                data, own = (text or "").encode(), merge_spans(np.array(own or [], np.int64).reshape(-1, 2))
                edges = [0, *own.ravel().tolist(), len(data)]
                found.append({"doc_id": doc, "n_bytes": len(data), "n_removed": int((own[:, 1] - own[:, 0]).sum()), "n_spans": len(own),
                              "kept": b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))})
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    return (docs.select("doc_id", "text").join(spans, "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def remove_repeats_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every row of the ``documents`` table, with a digest in place of the bytes."""
    return remove_repeats(read_folder_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Documents whose sets of word shingles are nearly equal, by a size-aware join.

Light sets (a few shingles) are joined by enumeration: each is looked up under its own hash and under the
hash of every subset that lacks one shingle, which settles their similarity without comparing sets.  Heavy
sets are joined over inverted lists.  Any two similar sets share one of the rarest shingles of both, so only
those are listed, with their place in the set's order; shingles found in a single set are counted but never
listed, which leaves most documents without any list.  All that two sets have in common comes after their first
common place, so places and sizes rule out most pairs that share nothing but frequent shingles, such as a page
template.  The sets that are left are then compared by counting their common shingles.  The boundary between light and heavy is the one with the lower expected cost.

Equal sets are one node throughout, and comparisons return a spanning forest of their links, so a group
of copies or near copies never turns into all its pairs."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidtally.llm.common import join_groups, read_folder_table, settled, with_members
from vidtally.llm.components import connected_components
from vidtally.llm.shingles import HASH_BITS, SLICE, scatter, shingle_sets

KEY_BITS = 40
LEAST_BITS, MOST_BITS = 8, 24  # for the number of buckets, as a power of two
BUCKET_BYTES = 1 << 28  # text whose shingles make up one bucket
COMMON = 32  # texts of a slice; a shingle in more of them is sent once, with its owners kept aside
ALL = 65535
LIGHTEST, LIGHT_LIMIT = 5, 9  # up to 9 shingles, similar sets differ by one shingle on either side at most
LIST_COST = 6  # expected cost of a list entry with its comparison, in subset entries
TILE = 400_000  # shingles that are compared in one task

PACKED = ["keys", "owners", "counts", "docs", "texts", "sets", "sizes", "light", "light_owners", "light_sizes"]
PARTS = pa.schema([("bucket", pa.int32()), ("slice", pa.int64()), *((c, pa.binary()) for c in PACKED)])
FOUND = pa.schema([("kind", pa.string()), ("key", pa.int64()), ("doc_id", pa.int64()), ("set_id", pa.int64()),
                   ("size", pa.int32()), ("subset", pa.int32()), ("place", pa.int32())])


def _least_overlap(size: np.ndarray | int) -> np.ndarray | int:
    """Shingles that a set has in common with any similar one, at least: 80 of 100, rounded up."""
    return (size * 4 + 4) // 5


def _room(other, size, place):
    """Whether a set of ``size`` whose first common shingle is at ``place`` can be similar to one of size ``other``.

    Similar sets have at least 4/9 of both sizes in common, and no more than what follows that place."""
    return 4 * other <= 5 * size - 9 * place


def _sets(owner: np.ndarray, shingle: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of shingles of each text, their spread hashes' sum, and a number that stands for the whole set."""
    sums = np.zeros(texts, np.uint64)
    np.add.at(sums, owner, scatter(shingle + np.uint64(1)))
    size = np.bincount(owner, minlength=texts)
    return size, sums, scatter(sums + size.astype(np.uint64)).view(np.int64)


def _deal_shingles(batches: Iterator[pa.RecordBatch], bits: int) -> Iterator[pa.RecordBatch]:
    """Cut the texts into slices, and send each slice's shingles to their buckets and one row about the slice to its own."""
    part = TaskContext.get().partitionId()  # keeps slices with the same rows apart
    for number, whole in enumerate(batches):
        for low in range(0, whole.num_rows, SLICE):
            batch = whole.slice(low, SLICE)
            owner, shingle = shingle_sets(batch.column("text").to_pylist())
            size, sums, set_id = _sets(owner, shingle, batch.num_rows)
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False)
            place = np.array([part, number, low]).tobytes()
            name = int.from_bytes(blake2b(place + docs.tobytes() + set_id.tobytes(), digest_size=7).digest())
            first = np.zeros(batch.num_rows, bool)
            first[np.unique(set_id, return_index=True)[1]] = True

            light = first[owner] & (size[owner] <= LIGHT_LIMIT)
            alone = np.nonzero(first & (size > 0) & (size <= LIGHT_LIMIT))[0]
            subsets = np.r_[sums[alone], sums[owner[light]] - scatter(shingle[light] + np.uint64(1))]
            subset_owners = np.r_[alone, owner[light]]
            subset_sizes = np.r_[size[alone], size[owner[light]] - 1]

            listed = first[owner] & (size[owner] >= _least_overlap(LIGHTEST))  # the smallest that a heavy set can be similar to
            key, who = (shingle[listed] >> np.uint64(HASH_BITS - KEY_BITS)).astype(np.int64), owner[listed]
            order = np.argsort(key, kind="stable")
            key, who = key[order], who[order]
            unique, count = np.unique(key, return_counts=True)
            often = np.repeat(count > COMMON, count)
            about = {"bucket": -1 - name % 2**bits, "slice": name, "keys": key[often], "owners": who[often].astype(np.uint16),
                     "docs": docs, "texts": batch.column("text_id").to_numpy(), "sets": set_id, "sizes": size, "light": subsets, "light_owners": subset_owners,
                     "light_sizes": subset_sizes}
            key = np.r_[key[~often], unique[count > COMMON]]
            who = np.r_[who[~often], np.full(len(key) - (~often).sum(), ALL)].astype(np.uint16)
            order = np.argsort(key, kind="stable")
            key, who = key[order], who[order]
            cuts = np.searchsorted(key, np.arange(2**bits + 1) << (KEY_BITS - bits))
            rows = [{"bucket": b, "slice": name, "keys": key[x:y].astype(np.uint32), "owners": who[x:y]}
                    for b, (x, y) in enumerate(zip(cuts, cuts[1:])) if y > x]
            for r in [about, *rows]:
                r.update({c: r[c].tobytes() for c in PACKED if c in r})
            yield pa.RecordBatch.from_pylist([about, *rows], PARTS)


def _count_owners(table: pa.Table, bits: int) -> pa.Table:
    """In one bucket, leave only the shingles that more than one set has, and say how many have them."""
    rows = table.to_pylist()
    top = rows[0]["bucket"] << (KEY_BITS - bits)
    if top < 0:
        return table
    keys, owners = ([np.frombuffer(r[c], t) for r in rows] for c, t in (("keys", np.uint32), ("owners", np.uint16)))
    _, place, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    count = count + COMMON * np.bincount(place, np.concatenate(owners) == ALL).astype(np.int64)
    for r, k, o, c in zip(rows, keys, owners, np.split(count[place], np.cumsum([len(k) for k in keys])[:-1])):
        r.update(keys=(k[c > 1].astype(np.int64) + top).tobytes(), owners=o[c > 1].tobytes(), counts=c[c > 1].tobytes())
    return pa.Table.from_pylist(rows, PARTS)


def _list_rarest(table: pa.Table) -> pa.Table:
    """For one slice: its documents, the subsets of its light sets, and each set's rarest shingles."""
    rows = table.to_pylist()

    def column(name: str, kind: type, of: list[dict]) -> np.ndarray:
        return np.concatenate([np.frombuffer(r[name], kind) for r in of] or [np.zeros(0, kind)])

    about, found = [r for r in rows if r["bucket"] < 0][:1], [r for r in rows if r["bucket"] >= 0]
    docs, texts, sets, size = (column(c, np.int64, about) for c in ("docs", "texts", "sets", "sizes"))
    key, who, count = column("keys", np.int64, found), column("owners", np.uint16, found), column("counts", np.int64, found)
    aside, aside_who = column("keys", np.int64, about), column("owners", np.uint16, about)
    every = np.nonzero(who == ALL)[0]
    low, high = np.searchsorted(aside, key[every]), np.searchsorted(aside, key[every], side="right")
    spread, one = np.repeat(every, high - low), who != ALL
    members = np.concatenate([aside_who[a:b] for a, b in zip(low, high)] or [aside_who[:0]])
    key, count = np.r_[key[one], key[spread]], np.r_[count[one], count[spread]]
    who = np.r_[who[one], members].astype(np.int64)
    order = np.lexsort((key, count, who))
    key, who = key[order], who[order]
    shared = np.bincount(who, minlength=len(size))
    # Place of each entry among all shingles of its set, rarest first; those of no other set come before all.
    place = np.arange(len(who)) - np.r_[0, np.cumsum(shared)][who] + (size - shared)[who]
    near = place <= (size - _least_overlap(size))[who]
    key, who, place = key[near], who[near], place[near]
    subset, light, light_size = (column(c, np.int64, about) for c in ("light", "light_owners", "light_sizes"))
    owner = np.r_[np.arange(len(docs)), light, who]
    return pa.table([pa.array(["doc"] * len(docs) + ["subset"] * len(light) + ["list"] * len(who), pa.string()),
                     np.r_[texts, subset, key], docs[owner], sets[owner], size[owner].astype(np.int32),
                     np.r_[np.zeros(len(docs)), light_size, np.zeros(len(who))].astype(np.int32),
                     np.r_[np.zeros(len(docs) + len(light)), place].astype(np.int32)], schema=FOUND)


def _compare(table: pa.Table) -> pa.Table:
    """Links within one tile: every set that is similar to others, with the first one that it reaches.

    Candidates share one of the tile's rarest shingles at places that leave room for enough others.  What is linked already is not
    compared again, so a group of near copies costs about one comparison for each."""
    sets, texts = table["set_id"].to_numpy(), table["text"].to_pylist()
    parts = [(low, *shingle_sets(texts[low:low + SLICE])) for low in range(0, len(texts), SLICE)]
    owner, shingle = np.concatenate([o + low for low, o, _ in parts]), np.concatenate([s for *_, s in parts])
    # Rows of one doc_id may differ; only the text that the set was made from takes part.
    right = _sets(owner, shingle, len(sets))[2] == sets
    shingle, owner, sets = shingle[right[owner]], (np.cumsum(right) - 1)[owner[right[owner]]], sets[right]
    size = np.bincount(owner, minlength=len(sets))
    _, number, count = np.unique(shingle, return_inverse=True, return_counts=True)
    order = np.lexsort((number, count[number], owner))  # each set's shingles, rarest first
    owner, number = owner[order], number[order]
    own = np.r_[0, np.cumsum(size)]
    place = np.arange(len(owner)) - own[owner]
    listed = np.nonzero((place <= (size - _least_overlap(size))[owner]) & (count[number] > 1))[0]
    listed = listed[np.argsort(number[listed], kind="stable")]  # by shingle, then set
    start = np.searchsorted(number[listed], np.arange(len(count) + 1))
    root, marked = list(range(len(sets))), np.zeros(len(count), bool)

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    def link(k: int, others: np.ndarray) -> None:
        """Join ``k``, whose shingles are ``marked``, with those of ``others`` that are similar to it."""
        if len(others):
            length = size[others]
            low = np.cumsum(length) - length
            common = np.add.reduceat(marked[number[np.repeat(own[others] - low, length) + np.arange(length.sum())]].astype(np.int64), low)
            for other in others[100 * common >= 80 * (size[k] + length - common)].tolist():
                a, b = top(k), top(other)
                root[max(a, b)] = min(a, b)

    for k in range(1, len(sets)):
        mine = np.arange(own[k], min(own[k + 1], own[k] + size[k] - _least_overlap(size[k]) + 1))
        low, length = start[number[mine]], start[number[mine] + 1] - start[number[mine]]
        seen = listed[np.repeat(low - np.cumsum(length) + length, length) + np.arange(length.sum())]
        other = owner[seen]
        near = np.unique(other[(other < k) & _room(size[other], size[k], np.repeat(place[mine], length)) & _room(size[k], size[other], place[seen])])
        if len(near):
            marked[number[own[k]:own[k + 1]]] = True
            link(k, near[np.unique([top(x) for x in near.tolist()], return_index=True)[1]])
            link(k, near[[top(x) != top(k) for x in near.tolist()]])
            marked[number[own[k]:own[k + 1]]] = False
    tops = np.array([top(k) for k in range(len(sets))], np.int64)
    linked = tops != np.arange(len(sets))
    return pa.table({"a": sets[linked], "b": sets[tops[linked]]})


def _light_boundary(found: DataFrame) -> int:
    """The largest size that is joined by subsets: where enumeration costs less than lists and comparisons."""
    sizes = dict(found.where((F.col("kind") == "subset") & (F.col("subset") == F.col("size"))).groupBy("size").count().collect())
    subsets = {b: sum((n + 1) * sizes.get(n, 0) for n in range(LIGHTEST, b + 1)) for b in range(LIGHTEST - 1, LIGHT_LIMIT + 1)}
    lists = {b: sum(LIST_COST * (n - _least_overlap(n) + 1) * sizes.get(n, 0) for n in range(_least_overlap(b + 1), LIGHT_LIMIT + 1))
             for b in subsets}
    return min(subsets, key=lambda b: (subsets[b] + lists[b], -b))


def _light_links(found: DataFrame, boundary: int) -> DataFrame:
    """Links between light sets: those that share a subset large enough for both."""
    rows = found.where((F.col("kind") == "subset") & (F.col("size") <= boundary)).select("key", "subset", "set_id", "size")
    is_whole = F.col("size") == F.col("subset")
    hubs = (rows.groupBy("key", "subset")
            .agg(F.min(F.when(is_whole, F.col("set_id"))).alias("whole"), F.min("set_id").alias("any"), F.count("*").alias("n"))
            .where(F.col("n") > 1)
            # n of n + 1 shingles are 80 of 100 from n = 4 on, n of n + 2 from n = 8 on.
            .select("key", "subset", F.when(F.col("subset") >= 8, F.col("any")).when(F.col("subset") >= 4, F.col("whole")).alias("b"))
            .where("b is not null"))
    return rows.join(hubs, ["key", "subset"]).where("set_id != b").select(F.col("set_id").alias("a"), "b")


def _heavy_links(docs: DataFrame, found: DataFrame, boundary: int) -> DataFrame:
    """Links between sets of which one is heavy at least."""
    lists = settled(found.where((F.col("kind") == "list") & (F.col("size") >= int(_least_overlap(boundary + 1))))
                    .groupBy("key", "set_id").agg(F.min("size").alias("size"), F.min("place").alias("place")))
    # Of two similar sets, one at least could also be similar to a set of its own size; lists connect through those.
    early = _room(F.col("size"), F.col("size"), F.col("place"))
    widest = F.col("size") * 5 - F.col("place") * 9  # four times the largest size that fits
    hubs = lists.groupBy("key").agg(F.min(F.when(early, F.col("set_id"))).alias("b"), F.min(F.when(early, F.col("size"))).alias("smallest"),
                                    F.max(F.when(early, widest)).alias("reach"), F.count("*").alias("n")).where("n > 1 and b is not null")
    fits = early | ((F.col("smallest") * 4 <= widest) & (F.col("size") * 4 <= F.col("reach")))
    groups = connected_components(lists.join(hubs, "key").where(fits & (F.col("set_id") != F.col("b"))).select(F.col("set_id").alias("a"), "b"))
    sources = (found.where(F.col("kind") == "doc").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"))
               .join(groups.withColumnRenamed("node", "set_id"), "set_id"))
    sources = settled(sources)
    tiles = (sources.groupBy("component").agg(F.ceil(F.sum("size") / TILE).cast("int").alias("tiles")))
    members = sources.join(tiles, "component").select("doc_id", "set_id", "component", "tiles",
                                                      F.pmod(F.hash("set_id"), F.col("tiles")).alias("tile"))
    # Large groups are compared tile by tile: a set goes to every pair of tiles that holds its own.
    texts = with_members(docs, members).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    return (texts.select("component", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "set_id", "text")
            .groupBy("component", "low", "high").applyInArrow(_compare, "a long, b long"))


def _classes(docs: DataFrame) -> DataFrame:
    """For each row with a doc_id: doc_id, text_id (a hash of its text), size of its set, and ``first``, the smallest (doc_id, text_id) of its group."""
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_id")).where("doc_id is not null")
    length = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((length // BUCKET_BYTES).bit_length(), LEAST_BITS), MOST_BITS)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _deal_shingles(batches, bits)

    def count(table: pa.Table) -> pa.Table:
        return _count_owners(table, bits)

    found = settled(texts.mapInArrow(deal, _ddl(PARTS)).groupBy("bucket").applyInArrow(count, _ddl(PARTS))
                    .groupBy("slice").applyInArrow(_list_rarest, _ddl(FOUND)))
    boundary = _light_boundary(found)
    links = settled(_heavy_links(docs, found, boundary).union(_light_links(found, boundary)))
    groups = connected_components(links).withColumnRenamed("node", "set_id")
    rows = found.where(F.col("kind") == "doc").select("doc_id", F.col("key").alias("text_id"), "set_id", "size")
    sets = settled(rows.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_id")).alias("own"), F.count("*").alias("copies"))
                   .join(groups, "set_id", "left").withColumn("group", F.coalesce("component", "set_id")).drop("component"))
    classes = settled(sets.groupBy("group").agg(F.min("own").alias("first"), F.count("*").alias("members")))
    classed = settled(join_groups(sets, classes, ["group"], "members").select("set_id", "copies", "first"))
    return join_groups(rows, classed, ["set_id"], "copies").select("doc_id", "text_id", "size", "first")


def similar_documents(docs: DataFrame) -> DataFrame:
    """Groups of similar documents among ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Two documents are linked when their sets of five-word shingles have at least 80 of 100 in common;
    component_id is the smallest doc_id that links lead to.  Only A-Z is lower-cased.  A text of fewer than five words has
    its word sequence as the only shingle.  Null texts and texts without words have none and link with nothing.
    Every row with a doc_id gives one row, repeated ones too; other columns are ignored."""
    return _classes(docs).select("doc_id", F.col("size").cast("long").alias("n_shingles"),
                                 F.when(F.col("size") > 0, F.col("first.doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def drop_similar(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: of each group, the document with the smallest doc_id.

    Rows that share a doc_id but not the text are documents of their own; rows without a doc_id, and without words, stay."""
    gone = _classes(docs).where((F.col("size") > 0) & (F.struct("doc_id", "text_id") != F.col("first"))).select(
        F.col("doc_id").alias("_gone"), F.col("text_id").alias("_gone_text")).distinct()
    return docs.join(gone, (docs["doc_id"] == gone["_gone"]) & (F.xxhash64(docs["text"]) == gone["_gone_text"]), "left_anti")


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents in the whole ``documents`` table."""
    return similar_documents(read_folder_table(spark, folder, "documents"))

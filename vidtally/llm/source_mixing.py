"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents are cut into blocks of about ``block_bytes``.  Block k of a source with
weight w is released at slot floor(k / w) and due at slot ceil((k + 1) / w); giving every slot to the
released block that is due first keeps each source within one block of its weight at all times.
Both times come from the exact weights, so nothing adds up however many blocks there are.  The slots
are worked out from the weights and the sizes alone, and every block finds its own by a join.

Only DataFrame functions touch the documents.  No document is dropped or repeated: a source that
runs out leaves its later slots unused, and the others keep their proportions."""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from vidtally.llm.common import read_folder_table, settled
from vidtally.session import scratch_path

STRETCH = 1024  # blocks whose slots are in one row
ROWS_AT_ONCE = 4096  # stretches that the driver holds before it writes them
SLOTS = pa.schema([("source_key", pa.string()), ("stretch", pa.int64()), ("slots", pa.list_(pa.int64()))])


def fair_order(weights: Mapping[str, float], blocks: Mapping[str, int]) -> Iterator[tuple[int, str]]:
    """Slots and the sources whose next block gets them, by earliest deadline first; ``blocks`` counts each source's.

    A source that has run out takes no more slots; those that no other block is released for stay empty."""
    exact = {s: Fraction(weights[s]) for s in blocks}
    unit = math.lcm(*(w.denominator for w in exact.values()))
    parts = {s: int(w * unit) for s, w in exact.items()}
    total, given = sum(parts.values()), dict.fromkeys(blocks, 0)
    coming = [(0, s) for s, n in blocks.items() if n]
    heapify(coming)
    released: list[tuple[int, int, str]] = []
    slot = 0
    while coming or released:
        if not released:
            slot = max(slot, coming[0][0])
        while coming and coming[0][0] <= slot:
            source = heappop(coming)[1]
            heappush(released, (-(-(given[source] + 1) * total // parts[source]), -parts[source], source))
        source = heappop(released)[2]
        yield slot, source
        given[source] += 1
        if given[source] < blocks[source]:
            heappush(coming, (given[source] * total // parts[source], source))
        slot += 1


def fair_slots(weights: Mapping[str, float], blocks: Mapping[str, int]) -> dict[str, array]:
    """Slots of the blocks of each source, in order."""
    found = {s: array("q") for s in blocks}
    for slot, source in fair_order(weights, blocks):
        found[source].append(slot)
    return found


def stretches(weights: Mapping[str, float], blocks: Mapping[str, int]) -> Iterator[tuple[str, int, array]]:
    """The slots of ``STRETCH`` blocks of a source at a time: source, number of the stretch, slots."""
    open_slots, number = {s: array("q") for s in blocks}, dict.fromkeys(blocks, 0)
    for slot, source in fair_order(weights, blocks):
        open_slots[source].append(slot)
        if len(open_slots[source]) == STRETCH:
            yield source, number[source], open_slots[source]
            open_slots[source], number[source] = array("q"), number[source] + 1
    for source, slots in open_slots.items():
        if slots:
            yield source, number[source], slots


def _written_plan(spark: SparkSession, weights: Mapping[str, float], blocks: Mapping[str, int]) -> DataFrame:
    """The slots of all blocks as a table (source_key, stretch, slots) in the shared folder, written piece by piece."""
    path, rows = scratch_path(spark, "mix-plan"), stretches(weights, blocks)
    while True:
        piece = list(islice(rows, ROWS_AT_ONCE))
        columns = [pa.array(c, f.type) for c, f in zip(zip(*piece) if piece else [[]] * len(SLOTS), SLOTS)]
        spark.createDataFrame(pa.table(columns, schema=SLOTS)).coalesce(1).write.mode("append").parquet(path)
        if len(piece) < ROWS_AT_ONCE:
            return spark.read.parquet(path)


def smoothed_weights(sizes: Mapping[str, int], exponent: float = 0.5) -> dict[str, float]:
    """Target weights by size to the power ``exponent``: below 1, small sources are seen more often early on."""
    return {s: max(n, 1) ** exponent for s, n in sizes.items()}


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, block_bytes: int = 65536,
                spread: int = 512) -> DataFrame:
    """Place in the mix of every row of ``docs`` (doc_id, text, source).

    Returns doc_id, source, n_bytes, block (number within its source), mix_slot (the block's slot) and
    mix_place (order within the block).  Sorting by (mix_slot, mix_place) gives the training order.
    ``weights`` maps sources to positive numbers; sources that it lacks get its smallest weight, and
    without it the weights are ``smoothed_weights`` of the sources' bytes.

    Within a source, rows come in a fixed pseudo-random order of their ids; a large source is numbered
    in ``spread`` parts, so no task holds it whole.  The driver sees one total per source and writes the slots out as it finds them.  A null
    source is a source of its own; null and empty texts count as one byte, and repeated rows each get a place."""
    rows = settled(docs.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("source_key"),
        F.greatest(F.octet_length(F.coalesce("text", F.lit(""))), F.lit(1)).cast("long").alias("n_bytes"),
        F.xxhash64("doc_id").alias("draw"), F.monotonically_increasing_id().alias("row_id"),
    ).withColumn("part", F.pmod("draw", F.lit(spread))))
    parts = settled(rows.groupBy("source_key", "part").agg(F.sum("n_bytes").alias("part_bytes")))
    sizes = {r[0]: r[1] for r in parts.groupBy("source_key").agg(F.sum("part_bytes")).collect()}
    if weights is None:
        target = smoothed_weights(sizes)
    else:
        given = {f"={s}" if s is not None else "": w for s, w in weights.items()}
        target = {s: given.get(s, min(given.values(), default=1.0)) for s in sizes}
    plan = _written_plan(docs.sparkSession, target, {s: (n - 1) // block_bytes + 1 for s, n in sizes.items()})

    before = F.sum("part_bytes").over(W.partitionBy("source_key").orderBy("part")) - F.col("part_bytes")
    starts = parts.select("source_key", "part", before.alias("bytes_before"))
    within = W.partitionBy("source_key", "part").orderBy("draw", "doc_id", "row_id")
    placed = (rows.withColumn("upto", F.sum("n_bytes").over(within)).join(starts, ["source_key", "part"])
              .withColumn("mix_place", F.col("bytes_before") + F.col("upto") - F.col("n_bytes"))
              .withColumn("block", F.floor(F.col("mix_place") / block_bytes))
              .withColumn("stretch", F.floor(F.col("block") / STRETCH)))
    return (placed.join(plan, ["source_key", "stretch"])
            .select("doc_id", "source", "n_bytes", "block",
                    F.get("slots", (F.col("block") % STRETCH).cast("int")).alias("mix_slot"), "mix_place"))


def in_mixed_order(docs: DataFrame, weights: Mapping[str, float] | None = None, **options) -> DataFrame:
    """All rows of ``docs``, with their columns, sorted into the order of the mix.

    Files and later steps need not keep the order of rows, so mix_slot and mix_place are added as columns, in place of
    any that ``docs`` has under these names."""
    docs = docs.drop("mix_slot", "mix_place")
    places = (mix_sources(docs, weights, **options)
              .groupBy(F.col("doc_id").alias("_mixed_id")).agg(F.min(F.struct("mix_slot", "mix_place")).alias("_place")))
    return (docs.join(places, F.col("doc_id").eqNullSafe(F.col("_mixed_id")), "left")
            .select(docs["*"], "_place.*").orderBy("mix_slot", "mix_place"))


def mix_sources_job(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every row of the ``documents`` table in a mix weighted by the square root of each source's size."""
    return mix_sources(read_folder_table(spark, folder, "documents"))

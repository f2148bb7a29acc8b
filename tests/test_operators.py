"""Operators against brute-force answers on generated rows (including NULLs, ties and a hot key)."""

import random

from pyspark.sql import functions as F
from vidtally.operators.selection import channel_selection
from vidtally.operators.topk import top_k_per_group


def test_top_k_per_group_with_hot_group(spark):
    rnd = random.Random(11)
    rows = [("hot" if i % 3 else f"g{i % 17}", f"id{i:05d}", rnd.randint(0, 50)) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, id string, v long")
    got = {(r.g, r["rank"]): r.id for r in
           top_k_per_group(df, ["g"], [F.desc("v"), F.asc("id")], 4, ["id"], salts=8).collect()}
    want = {}
    for grp in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == grp), key=lambda r: (-r[2], r[1]))[:4]
        for i, r in enumerate(ranked, 1):
            want[(grp, i)] = r[1]
    assert got == want


def test_channel_selection(spark):
    df = spark.createDataFrame([("A",), ("B",), (None,), ("All",)], "n string")
    pick = lambda sel: sorted((r.n for r in df.where(channel_selection(F.col("n"), sel)).collect()), key=str)
    assert pick(["All"]) == ["A", "All", "B"]
    assert pick(["B", "All"]) == ["A", "All", "B"]
    assert pick([]) == []
    assert pick(["B", "Z"]) == ["B"]

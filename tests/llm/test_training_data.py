"""Training-data operations against brute force, exact round trips and held-out accuracy, on small rows made up here."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from vidtally.llm import (bpe_codec, exact_dedup, jaccard_join, language_model, page_text, quality_classifier, repeated_text,
                          source_mixing, token_counts, vector_search)
from vidtally.llm.common import join_groups
from vidtally.llm.lexicon import Lexicon, compile_lexicon
from vidtally.llm.phrases import equal_strings
from vidtally.llm.recurrent import Recurrent

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [None, "", " \t\n", "a<|endoftext|>b", "  x  y\n\n z\t\tq ", "don't we'll 'S", "՘abc 中文 ½ Ⅳ x² _a_ __",
       "a\x1cb \x85 ​ ﻿", "x" * 70 + " " + "ab" * 50, "　　a  ", "1234 5６ 7", "ÉÈ \U0001F600\U0001F600 ok", "one two " * 9000]


@pytest.fixture(scope="module")
def docs(spark):
    """Random short texts with copies and near copies, odd ones, and a clashing extra column."""
    rng = random.Random(2)
    words, texts = [f"w{k}" for k in range(40)], []
    for _ in range(500):
        text = [rng.choice(words) for _ in range(rng.choice([0, 1, 3, 4, 5, 8, 9, 10, 11, 13, 15, 20, 60]))]
        if texts and rng.random() < 0.7:
            text = rng.choice(texts).split()
            for _ in range(rng.choice([0, 1, 1, 2])):
                text = text[:-1] if rng.random() < 0.4 else text + [rng.choice(words)]
        texts.append(" ".join(text))
    rows = [(k, t, f"s{min(k % 7, 2)}" if k % 50 else None, "x") for k, t in enumerate(texts + ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_tokens string").repartition(5).cache()


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def lowered(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for k, t in texts_of(docs).items():
        groups[lowered(t)].append(k)
    want = {(k, max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, fan_in=2).collect()} == want
    twice = docs.union(docs)
    kept = exact_dedup.drop_exact_duplicates(twice)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def similar_by_force(docs):
    sets, root = {}, {}
    for k, t in texts_of(docs).items():
        w = lowered(t).encode().split()
        sets[k] = {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} - {()}
        root[k] = k

    def top(k):
        return k if root[k] == k else top(root[k])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                root[max(x, y)] = min(x, y)
    return {(k, len(s), top(k)) for k, s in sets.items()}


def test_similar_documents(docs):
    assert {tuple(r) for r in jaccard_join.similar_documents(docs).collect()} == similar_by_force(docs)


@pytest.mark.parametrize("boundary", range(4, 10))
def test_similar_documents_at_every_boundary(spark, monkeypatch, boundary):
    """Texts of 4 to 12 shingles, each with a copy that has one word more."""
    texts = [" ".join(f"t{n}w{k}" for k in range(n + 4 + more)) for n in range(4, 12) for more in (0, 1)]
    pairs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    monkeypatch.setattr(jaccard_join, "_light_boundary", lambda found: boundary)
    found = {tuple(r) for r in jaccard_join.similar_documents(pairs).collect()}
    assert found == similar_by_force(pairs) and len({r[2] for r in found}) == 8


def test_similar_documents_with_repeated_rows(spark):
    """Made-up rows: the whole table twice, and an id that holds two different texts."""
    long = " ".join(f"w{k}" for k in range(60))
    rows = [(1, long), (2, long + " end"), (3, "a b c d e"), (4, "a b c d e"), (5, None), (5, long + " last"), (6, "")]
    found = jaccard_join.similar_documents(spark.createDataFrame(rows * 2, "doc_id long, text string").coalesce(1)).collect()
    assert Counter(map(tuple, found)) == Counter([(1, 56, 1), (2, 57, 1), (3, 1, 3), (4, 1, 3), (5, 0, 5), (5, 57, 1), (6, 0, 6)] * 2)


def test_documents_that_share_an_id_are_dropped_by_their_text(spark):
    """Made-up rows: a near copy under the id of a text that resembles nothing, which has to stay."""
    long, other = (" ".join(f"{c}{k}" for k in range(60)) for c in "wx")
    rows = [(1, long, "a"), (5, long + " end", "b"), (5, other, "c"), (None, long, "d"), (7, None, "e"), (8, "", "f")]
    kept = jaccard_join.drop_similar(spark.createDataFrame(rows, "doc_id long, text string, text_id string"))
    assert kept.columns == ["doc_id", "text", "text_id"] and sorted(r.text_id for r in kept.collect()) == ["a", "c", "d", "e", "f"]


def test_pages_that_share_a_template(spark):
    """Sets with many frequent shingles in common, around the least similarity, for which places and sizes decide."""
    rng = random.Random(8)
    template = [f"t{k}" for k in range(70)]
    rows = []
    for k in range(260):
        own = [f"o{k}x{j}" for j in range(rng.choice([0, 3, 6, 9, 12, 15, 18]))]
        words = template[:rng.choice([70, 70, 66, 60])] + own
        rows.append((k, " ".join(words)))
        if k % 5 == 0:
            rows.append((1000 + k, " ".join(words[rng.randint(0, 6):] + ["more"] * rng.randint(0, 3))))
    pages = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {tuple(r) for r in jaccard_join.similar_documents(pages).collect()} == similar_by_force(pages)


def test_groups_of_every_size_are_joined(spark):
    rows = spark.range(30_000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"))
    groups = rows.groupBy("key").agg(F.count("*").alias("n"), F.max("id").alias("last"))
    found = {tuple(r) for r in join_groups(rows, groups, ["key"], "n").select("id", "n", "last").collect()}
    assert found == {(k, 10_000, 29_997) if k % 3 == 0 else (k, 1, k) for k in range(30_000)}


def test_strings_with_one_hash_are_not_taken_for_equal():
    """Made-up entries that share an item's hash: equal only where the trigger, or the second hash, agrees too."""
    same = {"docs": np.array([1, 2, 3, 4]), "items": np.full(4, 9, np.uint64), "first": np.zeros(4, np.int64)}
    for proof in ("triggers", "proofs"):
        assert repeated_text._later(same | {proof: np.array([5, 6, 6, 5], np.uint64)}).tolist() == [False, False, True, True]


def test_equal_strings_stand_together():
    rng = random.Random(8)
    text = bytes(rng.choice(b"ab") for _ in range(150)) * 3 + b"a" * 130 + bytes(rng.choice(b"ab") for _ in range(300))
    starts = [k for k in range(len(text) - 99) if k % 7]
    places = defaultdict(set)
    for k, at in enumerate(starts):
        places[text[at:at + 100]].add(k)
    found = defaultdict(set)
    for k, group in zip(*equal_strings(np.frombuffer(text, np.uint8), np.array(starts))):
        found[group].add(k)
    assert sorted(map(sorted, found.values())) == sorted(sorted(p) for p in places.values() if len(p) > 1)
    assert not len(equal_strings(np.zeros(0, np.uint8), np.zeros(0, np.int64))[0])


@pytest.mark.parametrize("crowd", [1, 3, 100_000])
def test_repeated_text(spark, crowd):
    """Also with triggers in more phrases than are sorted together."""
    rng = random.Random(4)
    parts = ["".join(rng.choice("abcdé ") for _ in range(rng.choice([20, 99, 100, 101, 400]))) for _ in range(30)]
    rows = [(k, "".join(rng.choice(parts) for _ in range(rng.randint(0, 8)))) for k in range(150)]
    rows += [(900, "ab" * 400), (901, "x" * 1000), (902, "x" * 150 + "y" + "x" * 99), (903, None), (904, ""), (905, "ab" * 60)]
    seen, want = set(), {}
    for k, t in rows:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p:p + 100] in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(data[p:p + 100])
        want[k] = (len(data), sum(gone), sum(map(bool, bytes(gone).split(b"\0"))), bytes(c for c, g in zip(data, gone) if not g))
    found = repeated_text.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), crowd=crowd).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want


def test_tokens_equal_the_library(docs):
    library = Tokenizer.from_file(TOKENIZER)
    want = {k: library.encode(t, add_special_tokens=False).ids for k, t in texts_of(docs).items()}
    assert {r.doc_id: r.n_tokens for r in token_counts.count_tokens(docs, TOKENIZER).collect()} == {k: len(i) for k, i in want.items()}
    encoded = bpe_codec.encode(docs, TOKENIZER, lexicon_size=30)
    assert {r.doc_id: np.frombuffer(r.token_ids, "<u4").tolist() for r in encoded.collect()} == want
    assert {r.doc_id: r.decoded for r in bpe_codec.decode(encoded, TOKENIZER).collect()} == texts_of(docs)


def test_lexicon_shares_endings(tmp_path):
    words = {w.encode(): w.upper().encode() for w in ("walking", "talking", "walk", "talk", "ü", "")}
    (tmp_path / "lexicon").write_bytes(compile_lexicon(words))
    lexicon = Lexicon(str(tmp_path / "lexicon"))
    assert {w: lexicon.get(w) for w in words} == words
    assert [lexicon.get(w) for w in (b"wal", b"walkings", b"x")] == [None] * 3


def test_sources_keep_their_shares(docs):
    rows = source_mixing.mix_sources(docs, {"s0": 2, "s1": 1, "s2": 1}, block_bytes=200).collect()
    assert Counter(r.doc_id for r in rows) == Counter(dict.fromkeys(texts_of(docs), 1))
    given = {(r.source, r.block): r.mix_slot for r in rows}
    assert len(set(given.values())) == len(given)
    assert source_mixing.in_mixed_order(docs).count() == docs.count()


@pytest.mark.parametrize("weights", [
    {"a": 5, "b": 3, "c": 1.5, "d": 0.5}, {"a": 0.61803, "b": 0.3, "c": 0.0817, "d": 0.0001}, {"a": 900.7} | {f"s{k}": 0.1 + k / 997 for k in range(300)}])
def test_sources_stay_within_one_block_of_their_weights(weights):
    total, length = sum(map(Fraction, weights.values())), 30_000
    slots = source_mixing.fair_slots(weights, {s: math.ceil(length * Fraction(w) / total) + 1 for s, w in weights.items()})
    assert sorted(x for of in slots.values() for x in of if x < length) == list(range(length))
    for s, w in weights.items():
        share = Fraction(w) / total
        # A source is furthest from its weight just before and just after one of its blocks.
        assert all(abs(k - x * share) < 1 and abs(k + 1 - (x + 1) * share) < 1 for k, x in enumerate(slots[s]) if x < length)


def test_sources_that_run_out_leave_the_others_their_shares():
    slots = source_mixing.fair_slots({"a": 2, "b": 1, "c": 1}, {"a": 1, "b": 500, "c": 500})
    assert all(abs(k - x / 4) < 1 for s in "bc" for k, x in enumerate(slots[s]))


def test_the_mix_outlasts_files_of_uneven_size(spark, docs, tmp_path):
    mixed = corpus_pipeline.mix(spark, docs, "")
    rows, path = mixed.collect(), str(tmp_path / "mixed")
    places = {r.doc_id: (r.mix_slot, r.mix_place) for r in source_mixing.mix_sources(docs).collect()}
    assert [r.doc_id for r in rows] == sorted(places, key=places.get)
    for low, high in [(0, 10), (10, 300), (300, 320), (320, len(rows))]:
        spark.createDataFrame(rows[low:high], mixed.schema).coalesce(1).write.mode("append").parquet(path)
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(path), "")
    assert [r.doc_id for r in encoded.orderBy("mix_slot", "mix_place").collect()] == [r.doc_id for r in rows]


def test_top_products(spark):
    rng = np.random.default_rng(0)
    vectors = [[float(x) for x in v] for v in rng.integers(-3, 4, (400, 6)) / 7]
    rows = list(enumerate(vectors)) + [(1000, None), (1001, [float("nan")] * 6), (1002, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1050, [])]
    found = vector_search.whole_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).cache()
    got = vector_search.top_products(found, found.where("vec_id % 50 = 0"), shard_rows=90, block_rows=3).collect()
    whole = np.floor(256 * np.array(vectors, np.float32).astype(float)).astype(int)
    want = set()
    for q in range(0, 400, 50):
        best = sorted((-int(whole[k] @ whole[q]), k) for k in range(400) if k != q)[:5]
        want |= {(q, n + 1, k, -s) for n, (s, k) in enumerate(best)}
    assert {tuple(r) for r in got} == want


def test_packed_queries_are_not_broadcast(spark):
    blocks = spark.createDataFrame([(6, 0, b"q"), (6, 1, b"q")], "width int, shard long, queries binary")
    shards = spark.createDataFrame([(6, 0, b"v"), (6, 1, b"v")], "width int, shard long, vectors binary")
    pairs = vector_search._paired(blocks, shards)
    assert pairs.count() == 2
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_base_scores_and_learning(docs):
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    rows = {r.doc_id: r for r in language_model.score_documents(docs, docs.where(fold != 0)).collect()}
    tokens = {k: [*lowered(t).encode().split(), None] for k, t in texts_of(docs).items()}
    counts = Counter(w for k, ws in tokens.items() if zlib.crc32(str(k).encode()) % 10 for w in ws)
    total = sum(counts.values())
    for k, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in ws)
        assert (rows[k].n_tokens, rows[k].n_known, rows[k].train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert math.isclose(rows[k].base_score, base, rel_tol=1e-9) and rows[k].score < 0
    assert sum(r.score for r in rows.values()) > sum(r.base_score for r in rows.values())


def test_the_network_learns_from_every_text_once(docs):
    network = language_model.fit_network(docs, language_model.Vocabulary([], {}, 0, 0))
    assert network.learned == sum(len(lowered(t).encode().split()) + 1 for t in texts_of(docs).values())


@pytest.fixture
def network():
    """A small network in double precision: 3 words on their own and 70 others in classes, the last one not full."""
    chances = np.random.default_rng(1).dirichlet(np.ones(73))
    model = Recurrent(chances, 3, hidden=4)
    model.weights = [w.astype(float) for w in model.weights]
    return model


def test_likelihood_is_the_product_of_all_words(network):
    enter, keep, leave, bias, inner, inner_bias = network.weights
    texts = [np.array(t, np.int16) for t in ([2], [5, 40, 72, 0, 3, 2], [], [70, 1, 2])]
    want = []
    for text in texts:
        state, total = np.zeros(4), 0.0
        for word in text:
            chance = np.exp(state @ leave + bias)
            chance /= chance.sum()
            within = np.exp(np.einsum("h,ghm->gm", state, inner) + inner_bias)
            within /= within.sum(axis=1, keepdims=True)
            total += math.log(np.r_[chance[:3], (chance[3:, None] * within).ravel()][word])
            come, past = enter[word], state @ keep
            renew, reset = (1 / (1 + np.exp(-(come[a:a + 4] + past[a:a + 4]))) for a in (0, 4))
            state = (1 - renew) * state + renew * np.tanh(come[8:] + reset * past[8:])
        want.append(total)
    assert np.allclose(network.log_likelihood(texts), want, atol=1e-5)


def test_slopes_are_those_of_the_likelihood(network):
    texts = [np.array([5, 40, 72, 0, 5, 3, 2]), np.array([70, 1, 2])]
    words = np.full((8, 2), -1)
    for k, t in enumerate(texts):
        words[:len(t), k] = t
    slopes = network._window(np.zeros((2, 4)), words)[1]
    rng = random.Random(3)
    for weights, slope in zip(network.weights, slopes):
        for place in {np.unravel_index(np.abs(slope).argmax(), slope.shape)} | {tuple(map(rng.randrange, slope.shape)) for _ in range(20)}:
            loss, kept = [], weights[place]
            for step in (-1e-3, 1e-3):
                weights[place] = kept + step
                loss.append(-network.log_likelihood(texts).sum() / 10)
            weights[place] = kept
            assert (loss[1] - loss[0]) / 2e-3 == pytest.approx(slope[place], abs=2e-5)


def test_long_texts_carry_their_state(network):
    texts = [np.random.default_rng(k).integers(0, 73, n) for k, n in enumerate([1300, 512, 3, 600])]
    found = network._stretches(texts)
    assert sorted(len(t) for t, _ in found) == [3, 88, 276, 512, 512, 512, 512]
    state = np.zeros((1, 4))
    for word in texts[0][:1024]:
        state = network._advance(state, np.array([word]))[0]
    assert [np.allclose(s, state[0]) for t, s in found if len(t) == 276] == [True]


def test_quality_of_held_out_rows(spark):
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choice(["tree", "water", "goes", "under", "the"]) for _ in range(40)) + "." if k % 3 else "| ".join(["buy"] * 40))
            for k in range(600)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(300)], "doc_id long, quality int")
    scored = {r.doc_id: r.quality_score for r in quality_classifier.score_quality(docs, quality_classifier.fit_quality(docs, labels)).collect()}
    assert len(scored) == 602 and all(0 <= s <= 1 for s in scored.values())
    assert all((scored[k] >= 0.5) == (k % 3 > 0) for k in range(300, 600))


def test_page_text():
    model = page_text.train_page_model()
    page = ("<html><head><title>T</title><style>p{}</style><body><nav><ul><li><a href='/'>Home</a></ul></nav><div class=ad>Buy now.</div>"
            "<article><h1>Big &amp; small</h1><p>Short.<p>Two\n  lines<br>here.<script>x('</p>')</script></article>"
            "<div class='comments'><p>I do not agree with any of this, and neither does my aunt.</p></div><footer>&copy; us</footer>")
    assert page_text.main_text(page, model) == "Big & small\n\nShort.\n\nTwo lines here."
    for tag in ("svg-icon", "video-js", "template-x", "object-view"):
        own = page.replace("<article>", f"<{tag} name=x></{tag}><article>")
        assert page_text.main_text(own, model) == page_text.main_text(page, model)
    assert [page_text.main_text(h, model) for h in ("", "<nav>x</nav>", "<script>never closed")] == [""] * 3


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    for result in (exact_dedup.exact_duplicates(empty), jaccard_join.similar_documents(empty), repeated_text.remove_repeats(empty),
                   token_counts.count_tokens(empty, TOKENIZER), bpe_codec.round_trip(empty, TOKENIZER), source_mixing.mix_sources(empty),
                   language_model.score_documents(empty, empty)):
        assert result.count() == 0


@pytest.mark.parametrize("rows", [60, 0])
def test_whole_pipeline(spark, tmp_path, rows):
    """Made-up documents with shared ids, copies, nulls and columns named like those that stages add."""
    rng = random.Random(12)
    good = [" ".join(rng.choice(["The", "river", "town", "and", "old", "bridge", "was", "built", "slowly."]) + rng.choice(["", "s"]) for _ in range(80)) for _ in range(rows)]
    docs = [(k, t, "a" if k % 3 else None, k, "m", 0.1) for k, t in enumerate(good)]
    docs += [(k, f"$$ ### {k} @@ !!", "b", k, "m", 0.1) for k in range(1000, 1000 + rows)]  # junk
    if rows:
        docs += [(200, good[0], "a", 1, "m", 0.1), (201, good[1] + " End.", "a", 1, "m", 0.1), (201, " ".join(reversed(good[2].split())), "a", 1, "m", 0.1),
                 (202, None, "a", 1, "m", 0.1), (None, good[3], "a", 1, "m", 0.1)]
    schema = "doc_id long, text string, source string, mix_slot long, mix_place string, quality_score double"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(d[0], int(d[0] < 1000), 0) for d in docs if d[0] is not None and d[0] not in range(200, 203)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [(r.mix_slot, r.mix_place) for r in found if r.doc_id is not None] == sorted((r.mix_slot, r.mix_place) for r in found if r.doc_id is not None)
    if rows:
        kept = Counter(r.doc_id for r in found)
        assert kept[201] == 1 and not any(k in kept for k in range(1000, 1000 + rows))
        assert sum(kept[k] for k in (0, 200)) == 1 and kept[1] == 1 and all(kept[k] == 1 for k in range(4, rows))
    else:
        assert not found


@pytest.mark.parametrize("silent", [
    "<script src=/js/>track()</script>", '<script src="/a.js"/>track()</script>', "<style media=print/>b {}</style>", "<video src=/v/>no video</video>",
    "<svg><path d='M0'/></svg>", "<svg/>", "<svg viewBox='0 0 1 1' />", "<svg data-x=/icons/><text>label</text></svg>", '<iframe src="x"/></iframe>'])
def test_silent_elements_leave_nothing(silent):
    """Made-up elements whose content is no text, with slashes that do and do not close them."""
    texts = [n.text for n in page_text.page_tree(f"<article><p>Before it.</p>{silent}<p>After it.</p></article>") if n.text]
    assert texts == ["Before it.", "After it."]

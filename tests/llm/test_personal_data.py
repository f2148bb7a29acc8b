"""Personal data in made-up texts: plain matches against the patterns as written, and the span model on held-out spellings."""

import hashlib
import itertools
import math
import random
import re

import numpy as np

from vidtally.llm import personal_data
from vidtally.llm.plain_patterns import KINDS, passes_luhn, plain_spans
from vidtally.llm.span_examples import examples
from vidtally.llm.span_model import Lattice, all_plain, best_spans, fit, possible_spans

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def as_written(text):
    """Matches of the patterns with their conditions, searched from left to right."""
    def right(kind, match):
        digits = re.sub("[^0-9]", "", match)
        return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else False,
                "card": 16 <= len(digits) <= 19 and passes_luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]

    return {k: [m.span() for m in re.finditer(p, text) if right(k, m[0])] for k, p in PATTERNS.items()}


def test_plain_matches():
    rng = random.Random(5)
    pieces = ["a", "b.c", "@", "@", ".", "com", "-", " ", "+", "(", ")", "1", "25", "255", "256", "0", "4111", "1111", "1111 1111", "é", "５", "\n", "_%"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        assert plain_spans(text) == as_written(text), text
    for part in ["1", "a", "1.", "1 ", "a@", "+1", "1-", "a."]:  # long runs that match nothing must not take long
        plain_spans(part * 200_000)


def test_spans_in_tables(spark):
    texts = ["mail a.b@c.example.com, host 10.0.0.1, card 4111 1111 1111 1111, tel +1 (743) 555-3220", None, "", "𝄞 x@y.org", "tel. (743) 555-3220.",
             "write to jan dot roe at mail dot example dot com", "é " * 50_000 + "+49 30 1234567"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate([*texts, texts[0]])] + [(0, texts[0], "x")], "doc_id long, text string, spans string")
    rows = personal_data.personal_data_report(docs).collect()
    assert len(rows) == 9
    found = {r.doc_id: r for r in rows}
    assert found[0].spans == "email:5:22,ip:29:37,card:44:63,phone:69:86" and found[0].base_sha256 == hashlib.sha256(found[0].spans.encode()).hexdigest()
    assert [found[0][f"n_{k}"] for k in KINDS] == [1, 1, 1, 1]
    assert found[1].spans == found[2].spans == "" and found[1].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[3].spans == "email:2:9" and found[6].spans == "phone:100000:100014"
    assert found[4].spans == "phone:5:19" and found[5].spans == "email:9:48" and found[5].n_added == 1 and found[5].n_email == 0
    assert personal_data.personal_data_report(docs.limit(0)).count() == 0


def right_share(lines):
    weights, right = fit(), []
    for text, gold in lines:
        plain = all_plain(text)
        if not gold or not any(a < gold[1] and gold[0] < b for a, b in plain):
            right.append([s[:3] for s in best_spans(possible_spans(text, plain), weights)] == ([gold] if gold else []))
    return sum(right) / len(right)


def test_held_out_spellings():
    assert right_share(examples(1500, 77)) > 0.98  # new lines in known formats
    assert right_share(examples(1500, 78, held_out=True)) > 0.95  # formats that the model has never seen


def test_sums_over_all_cuts():
    """Probabilities and their slopes, and the best cut, against listing every cut."""
    rng = np.random.default_rng(3)
    texts = ["0171 123 4567 10.11.2024", "(123) 456-7890 12", "jan dot roe at a dot b dot com"]
    lines = [(spans, spans[len(spans) // 2]) for spans in (possible_spans(t, [])[:14] for t in texts)]
    score = rng.normal(size=sum(len(s) for s, _ in lines))
    want, slopes, low = 0.0, [], 0
    for spans, gold in lines:
        own = score[low:low + len(spans)]
        low += len(spans)
        cuts = [c for n in range(len(spans) + 1) for c in itertools.combinations(range(len(spans)), n)
                if all(spans[a].end <= spans[b].start or spans[b].end <= spans[a].start for a, b in itertools.combinations(c, 2))]
        chances = np.array([math.exp(sum(own[k] for k in c)) for c in cuts])
        want += own[spans.index(gold)] - math.log(chances.sum())
        slopes += [(spans[k] == gold) - sum(p for c, p in zip(cuts, chances) if k in c) / chances.sum() for k in range(len(spans))]
        named = [s._replace(signs=(str(k),)) for k, s in enumerate(spans)]
        best = best_spans(named, {str(k): s for k, s in enumerate(own)})
        assert math.isclose(sum(own[int(s.signs[0])] for s in best), math.log(chances.max()), abs_tol=1e-9)
    value, slope = Lattice(lines).log_likelihood(score)
    assert math.isclose(value, want) and np.allclose(slope, slopes)

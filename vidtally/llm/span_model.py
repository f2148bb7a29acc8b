"""A semi-Markov conditional random field over spans of personal data.

A text is cut into spans of a kind and single places of none.  Every span that could be personal is scored as a
whole (its digits, grouping, check digit, and the words before it), and dynamic programming finds the cut with the
highest sum, which settles borders and kinds together.  Spans are bounded by what they are: a card has 19 digits at
most, a phone number 15, the name in an address 64 characters."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from vidtally.llm.plain_patterns import passes_luhn, plain_spans
from vidtally.llm.span_examples import examples

NUMBERS = re.compile(r"[0-9]++(?:[ ().\-/\[\]]{1,3}[0-9]++)*+")
DIGITS = re.compile(r"[0-9]+")
CUES = {"phone": re.compile(r"(?:phone|tel|call|fax|mobile|telefono|telefon)[.: ]*$", re.I), "card": re.compile(r"(?:card|visa|tarjeta|karte)[.: ]*$", re.I),
        "ip": re.compile(r"(?:host|server|ip|address)[.: ]*$", re.I), "email": re.compile(r"(?:write to|mail:?|contact|email:?) *$", re.I)}
SIGN = re.compile(r" ?[\[(]at[\])] ?| at | ?@ | @ ?", re.I)
DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
DOMAIN = re.compile(rf"[A-Za-z0-9-]{{1,63}}(?:{DOT}[A-Za-z0-9-]{{1,63}}){{1,4}}", re.I)
NAMES = re.compile(rf"(?<![^\W_])[A-Za-z0-9_+-]+(?:{DOT}[A-Za-z0-9_+-]+){{0,3}}$", re.I)
SPELT = re.compile(r"[\[(]dot[\])]| dot ", re.I)
LONGEST_NAME = 64


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    signs: tuple[str, ...]


def _shape(kind: str, groups: list[str], gaps: list[str]) -> Iterator[str]:
    lengths = [len(g) for g in groups]
    yield "lengths " + ("-".join(map(str, lengths)) if len(groups) < 5 else "many")
    yield "gaps " + "".join(sorted({c for gap in gaps for c in gap}))
    if kind == "phone":
        yield f"digits {sum(lengths)}"
        yield f"starts {'00' if groups[0].startswith('00') else '0' if groups[0][0] == '0' else 'other'}"
        yield f"last {lengths[-1] >= 3}"
        if groups[0][:3] in ("978", "979"):
            yield "book"
        if any(len(g) == 4 and g[:2] in ("19", "20") for g in groups):
            yield "year"
    yield f"mixed {len({g.strip() for g in gaps}) > 1}"
    yield f"fours {lengths == [4] * 4}"
    yield f"thousands {len(lengths) > 1 and lengths[0] < 4 and set(lengths[1:]) == {3}}"


def _number_spans(text: str) -> Iterator[Span]:
    for run in NUMBERS.finditer(text):
        if run.end() - run.start() < 7:
            continue
        groups = [(m.start(), m.end()) for m in DIGITS.finditer(text, run.start(), run.end())]
        for i, (start, _) in enumerate(groups):
            if start and text[start - 1].isalpha():
                continue
            digits = ""
            for j in range(i, len(groups)):
                low, end = groups[j]
                if end - low + len(digits) > 19:
                    break
                digits += text[low:end]
                if len(digits) < 4 or text[end:end + 1].isalpha():
                    continue
                parts = [text[a:b] for a, b in groups[i:j + 1]]
                gaps = [text[a[1]:b[0]] for a, b in pairwise(groups[i:j + 1])]
                kinds = ["phone"] * (7 <= len(digits) <= 15) + ["card"] * (len(digits) >= 16 and passes_luhn(digits))
                if len(parts) == 4 and all(g in (".", "[.]") for g in gaps) and all(len(p) <= 3 and int(p) <= 255 for p in parts):
                    kinds.append("ip")
                for kind in kinds:
                    opened = kind == "phone" and text[start - 1:start] == "(" and ")" in "".join(gaps)
                    first = start - opened
                    signs = [*_shape(kind, parts, gaps), f"bracket {opened}", f"more before {i > 0}", f"more behind {j < len(groups) - 1}",
                             f"cue {CUES[kind].search(text, max(0, first - 20), first) is not None}"]
                    yield Span(first, end, kind, tuple(f"{kind} {s}" for s in ["any", *signs]))


def _address_spans(text: str) -> Iterator[Span]:
    for sign in SIGN.finditer(text):
        domain = DOMAIN.match(text, sign.end())
        low = max(0, sign.start() - LONGEST_NAME)
        if not domain or not (names := NAMES.search(text[low:sign.start()])):
            continue
        starts = [low + names.start()] + [low + names.start() + m.end() for m in re.finditer(DOT, names[0], re.I)]
        ends = [domain.start() + m.start() for m in re.finditer(DOT, domain[0], re.I)][1:] + [domain.end()]
        style = "bracket" if sign[0].strip()[0] in "[(" else sign[0].strip().lower()
        for start in starts:
            for end in ends:
                last = re.split(DOT, text[domain.start():end], flags=re.I)[-1]
                signs = [f"sign {style}", f"spelt {style} {SPELT.search(text, domain.start(), end) is not None}", f"ending {last.isalpha() and 2 <= len(last) <= 4}",
                         f"more before {start > starts[0]}", f"more behind {end < ends[-1]}", f"cue {CUES['email'].search(text, max(0, start - 20), start) is not None}"]
                yield Span(start, end, "email", tuple(f"email {s}" for s in ["any", *signs]))


def possible_spans(text: str, taken: list[tuple[int, int]]) -> list[Span]:
    """Spans that may be personal and touch none of ``taken`` (sorted by start), by their ends."""
    starts, reach = [s for s, _ in taken], []
    for _, end in taken:
        reach.append(max(end, reach[-1] if reach else 0))

    def free(span: Span) -> bool:
        before = bisect_right(starts, span.end - 1)
        return not before or reach[before - 1] <= span.start

    return sorted(filter(free, [*_number_spans(text), *_address_spans(text)]), key=lambda s: (s.end, s.start, s.kind))


def best_spans(spans: list[Span], weights: dict[str, float]) -> list[Span]:
    """The spans of the cut with the highest sum of scores; none overlap.  ``spans`` are sorted by their ends."""
    ends, total, chosen = [0], [0.0], [None]  # best sum up to a place, and the last span in it with the entry before it
    for span in spans:
        score = sum(weights.get(s, 0.0) for s in span.signs)
        if score <= 0:
            continue
        before = bisect_right(ends, span.start) - 1
        if total[before] + score > total[-1]:
            ends.append(span.end)
            total.append(total[before] + score)
            chosen.append((span, before))
    found, place = [], len(ends) - 1
    while place:
        span, place = chosen[place]
        found.append(span)
    return found[::-1]


class Lattice:
    """The spans of several lines over the places where they start and end, for sums over all cuts of every line at once."""

    def __init__(self, lines: list[tuple[list[Span], Span | None]]):
        places = [{p: k for k, p in enumerate(sorted({p for s in spans for p in (s.start, s.end)}))} for spans, _ in lines]
        self.line = np.repeat(np.arange(len(lines)), [len(spans) for spans, _ in lines])
        self.start, self.end = (np.array([places[k][getattr(s, side)] for k, (spans, _) in enumerate(lines) for s in spans], int)
                                for side in ("start", "end"))
        self.right = np.array([s == gold for spans, gold in lines for s in spans], float)
        self.shape = len(lines), max(map(len, places), default=0) + 1
        self.ending, self.starting = ([np.flatnonzero(x == p) for p in range(self.shape[1])] for x in (self.end, self.start))

    def log_likelihood(self, score: np.ndarray) -> tuple[float, np.ndarray]:
        """Log probability of the right cuts, and its slope for the score of each span: what is right less what is expected."""
        forward, backward = np.zeros(self.shape), np.zeros(self.shape)
        for p in range(1, self.shape[1]):
            forward[:, p] = forward[:, p - 1]
            own = self.ending[p]
            np.logaddexp.at(forward, (self.line[own], p), forward[self.line[own], self.start[own]] + score[own])
        for p in range(self.shape[1] - 2, -1, -1):
            backward[:, p] = backward[:, p + 1]
            own = self.starting[p]
            np.logaddexp.at(backward, (self.line[own], p), backward[self.line[own], self.end[own]] + score[own])
        expected = np.exp(forward[self.line, self.start] + score + backward[self.line, self.end] - forward[self.line, -1])
        return float(self.right @ score - forward[:, -1].sum()), self.right - expected


def all_plain(text: str) -> list[tuple[int, int]]:
    """Matches of the plain patterns of every kind, by their starts."""
    return sorted(span for spans in plain_spans(text).values() for span in spans)


@lru_cache
def fit(n: int = 3000, seed: int = 1, steps: int = 150, shrink: float = 0.3) -> dict[str, float]:
    """Weights learnt from ``n`` made-up lines by gradient steps of their own size for each weight."""
    lines = []
    for text, gold in examples(n, seed):
        spans = possible_spans(text, all_plain(text))
        lines.append((spans, next((s for s in spans if s[:3] == gold), None)))
    signs = sorted({s for spans, _ in lines for span in spans for s in span.signs})
    place = {s: k for k, s in enumerate(signs)}
    rows = [[place[s] for s in span.signs] for spans, _ in lines for span in spans]
    has = np.zeros((len(rows), len(signs)))
    for k, row in enumerate(rows):
        has[k, row] = 1
    lattice = Lattice(lines)
    weights, size, last = np.zeros(len(signs)), np.full(len(signs), 0.05), np.zeros(len(signs))
    for _ in range(steps):
        slope = has.T @ lattice.log_likelihood(has @ weights)[1] - shrink * weights
        size = np.clip(np.where(slope * last > 0, size * 1.2, np.where(slope * last < 0, size * 0.5, size)), 1e-6, 0.5)
        weights, last = weights + np.sign(slope) * size, slope
    return dict(zip(signs, weights.tolist()))

"""Main text of web pages, from a graphical model over each page's element tree.

Every block element and every run of text is a node that either leads to main text or does not.  Nodes
bring evidence of their own (tag, class words, length, links), and potentials between parent and child say how
likely each pair of states is.  Passing sum-product messages up and down the tree gives the exact marginal
of every run.  The weights are learned from labelled page parts by maximum likelihood, with the same messages."""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vidtally.llm import page_examples
from vidtally.llm.common import read_folder_table, small_batches

SILENT = "script|style|noscript|template|svg|math|iframe|object|title|textarea|canvas|audio|video"
# Only svg and math can close themselves; a slash at the end of an unquoted value closes nothing.
CLOSES_ITSELF = r"""(?=[\s/>])(?:"[^"]*"|'[^']*'|=\s*[^\s"'>]+|[^>"'=/]|=|/(?!>))*+/>"""
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    rf"|<(?:svg|math){CLOSES_ITSELF}|<({SILENT})(?=[\s/>]|\Z).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)""", re.S | re.I)
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# A start tag of the first kind ends an open element of the second, up to the nearest element of the third.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
        "option": ({"option"}, {"select"}), "body": ({"head"}, set())}
PARAGRAPH = ({"p"}, {"table", "td", "button", "object"})
NAMED = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass
class Node:
    parent: int
    signs: list[str]
    text: str | None = None
    main: bool = False


@dataclass
class PageModel:
    """Weights of the signs, and the potentials of (parent's state, child's state)."""

    signs: dict[str, float] = field(default_factory=dict)
    pairs: list[list[float]] = field(default_factory=lambda: [[0.0, 0.0], [0.0, 0.0]])


def page_tree(html: str) -> list[Node]:
    """Nodes in page order, parents first.  Unclosed, stray and cut-off tags are taken as browsers do, roughly."""
    nodes = [Node(-1, ["root"])]
    open_tags, places = ["root"], [0]
    run: list[str] = []
    linked, in_link = 0, False

    def end_run() -> None:
        nonlocal linked
        text = " ".join("".join(run).split())
        if text:
            signs = ["text", f"in:{open_tags[-1]}"]
            signs += ["long"] * (len(text) >= 80) + ["linked"] * (2 * linked > len(text))
            nodes.append(Node(places[-1], signs, text))
        run.clear()
        linked = 0

    def close(ended: set[str], within: set[str]) -> None:
        for k in range(len(open_tags) - 1, 0, -1):
            if open_tags[k] in ended:
                del open_tags[k:], places[k:]
                return
            if open_tags[k] in within:
                return

    at = 0
    for found in MARKUP.finditer(html):
        if found.start() > at:
            piece = unescape(html[at:found.start()])
            run.append(piece)
            linked += len(piece) * in_link
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                in_link = not found[2]
            elif tag == "br":
                run.append(" ")
            continue
        end_run()
        in_link = False
        if found[2]:
            if tag in open_tags:
                close({tag}, set())
            continue
        close(*PARAGRAPH)
        if tag in ENDS:
            close(*ENDS[tag])
        if tag in VOID:
            continue
        names = " ".join(filter(None, (x for groups in NAMED.findall(found[4]) for x in groups)))
        nodes.append(Node(places[-1], [f"tag:{tag}", *{f"name:{w.lower()}" for w in WORD.findall(names)}]))
        open_tags.append(tag)
        places.append(len(nodes) - 1)
    run.append(unescape(html[at:]))
    end_run()
    return nodes


def _log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


def marginals(nodes: Sequence[Node], model: PageModel) -> tuple[list[float], list[list[float]]]:
    """Probability that each node leads to main text, and the expected number of each pair of states."""
    known, pairs = model.signs.get, model.pairs
    below = [[0.0, sum(known(s, 0.0) for s in n.signs)] for n in nodes]  # evidence of the node and all under it
    up: list[tuple[float, float]] = [(0.0, 0.0)] * len(nodes)
    for k in range(len(nodes) - 1, 0, -1):
        no, yes = below[k]
        up[k] = tuple(_log_sum(p[0] + no, p[1] + yes) for p in pairs)
        parent = below[nodes[k].parent]
        parent[0] += up[k][0]
        parent[1] += up[k][1]
    total, expected = below, [[0.0, 0.0], [0.0, 0.0]]
    for k in range(1, len(nodes)):
        above = total[nodes[k].parent]
        rest = (above[0] - up[k][0], above[1] - up[k][1])  # all that the parent knows from elsewhere
        joint = [[rest[a] + pairs[a][b] + below[k][b] for b in (0, 1)] for a in (0, 1)]
        norm = _log_sum(_log_sum(*joint[0]), _log_sum(*joint[1]))
        for a in (0, 1):
            for b in (0, 1):
                expected[a][b] += math.exp(joint[a][b] - norm)
        total[k] = [_log_sum(joint[0][b], joint[1][b]) - norm for b in (0, 1)]
    return [1 / (1 + math.exp(min(no - yes, 700))) for no, yes in total], expected


def _labelled_page(main: str, others: Sequence[str], inside: str) -> list[Node]:
    """One page with its nodes marked: those that lead to text of ``main`` are main."""
    half = len(others) // 2
    own = main.removesuffix("</article>") + inside + "</article>" if inside and main.endswith("</article>") else main
    page = f"<html><body>{''.join(others[:half])}<i></i>{own}{''.join(others[half:])}</body></html>"
    nodes = page_tree(page)
    wanted = {n.text for n in page_tree(main) if n.text}
    for n in reversed(nodes):
        if n.text in wanted:
            n.main = True
        if n.main and n.parent >= 0:
            nodes[n.parent].main = True
    return nodes


def train_page_model(main: Sequence[str] = page_examples.MAIN, other: Sequence[str] = page_examples.OTHER,
                     pages: int = 120, rounds: int = 60, rate: float = 0.5, decay: float = 2e-3, seed: int = 5) -> PageModel:
    """Learn from pages put together from labelled parts: the main text, and up to eight other parts around or in it."""
    rng = random.Random(seed)
    data = [_labelled_page(main[k % len(main)], rng.sample(other, rng.randint(0, 8)), rng.choice(other) if k % 3 == 0 else "")
            for k in range(pages)]
    data += [[*page_tree(f"<html><body>{part}</body></html>")] for part in other]
    model = PageModel()
    for _ in range(rounds):
        step: dict[str, float] = {}
        pairs = [[0.0, 0.0], [0.0, 0.0]]
        for nodes in data:
            chance, expected = marginals(nodes, model)
            for n, p in zip(nodes, chance):
                for s in n.signs:
                    step[s] = step.get(s, 0.0) + n.main - p
            for n in nodes[1:]:
                pairs[nodes[n.parent].main][n.main] += 1
            pairs = [[x - e for x, e in zip(*rows)] for rows in zip(pairs, expected)]
        for s, g in step.items():
            model.signs[s] = model.signs.get(s, 0.0) * (1 - decay) + rate * math.tanh(g / 10)
        model.pairs = [[w * (1 - decay) + rate * math.tanh(g / 10) for w, g in zip(*rows)] for rows in zip(model.pairs, pairs)]
    return model


def main_text(html: str, model: PageModel) -> str:
    """Runs of main text in page order, with an empty line between them; empty if there is none."""
    nodes = page_tree(html)
    return "\n\n".join(n.text for n, p in zip(nodes, marginals(nodes, model)[0]) if n.text and p >= 0.5)


def extract_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html): page_id, url, text, n_chars.

    Null or empty html gives an empty text, html without markup its own text if the model takes it for main
    text; repeated rows are each extracted; other columns are ignored."""
    shared = pages.sparkSession.sparkContext.broadcast(model or train_page_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [main_text(h.as_py() or "", shared.value) for h in batch.column("html")]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string, n_chars long")


def extract_text_job(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of the whole ``pages`` table."""
    return extract_text(read_folder_table(spark, folder, "pages"))

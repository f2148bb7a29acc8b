"""A minimal acyclic transducer from words to token ids, laid out for memory mapping.

Words that share endings share states.  Every arc carries the number of words that sort before it
in its state, so the sum along a word's path is the word's place in the sorted lexicon, and that
place leads to its token ids."""

from __future__ import annotations

import mmap
import struct
from collections.abc import Mapping

import numpy as np

HEADER = struct.Struct("<6Q")
SINGLE = [bytes([b]) for b in range(256)]


def compile_lexicon(entries: Mapping[bytes, bytes]) -> bytes:
    """The automaton of ``entries`` (word to its output), built from the sorted words in one pass.

    Only the path of the latest word is open; a state is compared with the finished ones as soon as
    no later word can extend it, so no state is stored twice."""
    words = sorted(entries)
    finished: dict[tuple, int] = {}
    states: list[tuple] = []
    sizes: list[int] = []  # words accepted from each finished state
    path: list[list] = [[False, []]]  # open states: final, [(label, target)]
    previous = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, arcs = path.pop()
            key = (final, tuple(arcs))
            state = finished.get(key)
            if state is None:
                state = finished[key] = len(states)
                states.append(key)
                sizes.append(final + sum(sizes[t] for _, t in arcs))
            path[-1][1].append((previous[len(path) - 1], state))

    for word in words:
        shared = 0
        while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
            shared += 1
        close(shared)
        path.extend([False, []] for _ in range(len(word) - shared))
        path[-1][0] = True
        previous = word
    close(0)
    states.append((path[0][0], tuple(path[0][1])))  # the start comes last

    labels, targets, before, first, finals = bytearray(), [], [], [0], bytearray()
    for final, arcs in states:
        seen = int(final)
        for label, target in arcs:
            labels.append(label)
            targets.append(target)
            before.append(seen)
            seen += sizes[target]
        first.append(len(labels))
        finals.append(final)
    outputs = [entries[w] for w in words]
    parts = [np.array(first, "<u4").tobytes(), np.array(targets, "<u4").tobytes(), np.array(before, "<u4").tobytes(),
             np.cumsum([0, *map(len, outputs)]).astype("<u4").tobytes(), bytes(finals) + bytes(labels), b"".join(outputs)]
    return HEADER.pack(len(states), *map(len, parts[:5])) + b"".join(parts)


class Lexicon:
    """A compiled lexicon, mapped into memory from its file."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.data = mmap.mmap(f.fileno(), 0, access=mmap.ACCESS_READ)
        states, *lengths = HEADER.unpack_from(self.data)
        at = np.cumsum([HEADER.size, *lengths]).tolist()
        view = memoryview(self.data)
        self.first, self.target, self.before, self.output = (view[a:b].cast("I") for a, b in zip(at[:4], at[1:5]))
        self.finals, self.labels, self.outputs, self.start = at[4], at[4] + states, at[5], states - 1

    def get(self, word: bytes) -> bytes | None:
        """The output of ``word``, or None if the lexicon lacks it."""
        state, place, labels, first = self.start, 0, self.labels, self.first
        for b in word:
            arc = self.data.find(SINGLE[b], labels + first[state], labels + first[state + 1]) - labels
            if arc < 0:
                return None
            place += self.before[arc]
            state = self.target[arc]
        if not self.data[self.finals + state]:
            return None
        return self.data[self.outputs + self.output[place]:self.outputs + self.output[place + 1]]

"""Sets of word shingles as whole numbers, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WIDTH = 5  # words in a shingle
HASH_BITS = 54
SLICE = 1 << (64 - HASH_BITS)  # texts that share one sort
BASE = 0x9E3779B97F4A7C15
SPACES = np.zeros(256, bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True


def scatter(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(BLOCK - 1, base, np.uint64)])


BLOCK = 1 << 15  # bytes that are summed together
RISING, FALLING = _powers(BASE), _powers(pow(BASE, -1, 2**64))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word of ``data`` (bytes): its polynomial in ``BASE``, from running sums over blocks of bytes."""
    sums = np.zeros(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + BLOCK, BLOCK))
    for low, a, b in zip(range(0, len(data), BLOCK), cuts, cuts[1:]):
        block = data[low:low + BLOCK]
        upto = np.zeros(len(block) + 1, np.uint64)
        np.cumsum((block + np.uint64(1)) * FALLING[:len(block)], out=upto[1:])
        last = np.minimum(ends[a:b] - low, len(block))
        sums[a:b] = (upto[last] - upto[starts[a:b] - low]) * RISING[last - 1]
        if b > a and ends[b - 1] > low + BLOCK:  # the last word goes on in the next blocks
            whole = int(sums[b - 1])
            for byte in data[low + BLOCK:ends[b - 1]].tolist():
                whole = (whole * BASE + byte + 1) % 2**64
            sums[b - 1] = whole
    return scatter(sums)


def split_words(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as bytes, and where each word starts and ends in them and the number of its text.

    Words are runs of characters other than ASCII white space, with A-Z in lower case."""
    parts = [(t or "").encode().lower() for t in texts]
    data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
    space = np.r_[True, SPACES[data]]
    starts, ends = np.nonzero(space[:-1] & ~space[1:])[0], np.nonzero(~space[:-1] & space[1:])[0]
    return data, starts, ends, np.searchsorted(np.cumsum([len(p) + 1 for p in parts]), starts, side="right")


def shingle_sets(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of at most ``SLICE`` texts: (text number, shingle), sorted, each once per text.

    A text of fewer than five words has its whole word sequence as the only shingle; one without words has none."""
    data, starts, ends, text = split_words(texts)
    words = word_hashes(data, starts, ends)
    last = len(words) - WIDTH + 1
    shingle, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    if last > 0:
        mixed = np.zeros(last, np.uint64)
        for k in range(WIDTH):
            mixed = mixed * np.uint64(BASE) + words[k:last + k]
        inside = text[:last] == text[WIDTH - 1:]
        shingle, owner = mixed[inside], text[:last][inside]
    count = np.bincount(text, minlength=len(texts))
    for t in np.nonzero((count > 0) & (count < WIDTH))[0]:
        at = np.searchsorted(text, t)
        whole = int(count[t])
        for w in words[at:at + count[t]]:
            whole = (whole * BASE + int(w)) % 2**64
        shingle, owner = np.r_[shingle, np.uint64(whole)], np.r_[owner, t]
    packed = np.unique((owner.astype(np.uint64) << np.uint64(HASH_BITS)) | (scatter(shingle) >> np.uint64(64 - HASH_BITS)))
    return (packed >> np.uint64(HASH_BITS)).astype(np.int64), packed & np.uint64(2**HASH_BITS - 1)

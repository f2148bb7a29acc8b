"""Phrases of texts for finding repeated strings, after the idea of prefix-free parsing.

A rolling hash over short grams picks a trigger in every string of ``LENGTH`` bytes: its smallest gram, the first of equal
ones.  Neighbouring strings with the same trigger form one phrase; the phrase's extent is the text that they cover.
Equal strings always have the same trigger at the same place, and equal extents hold equal strings throughout."""

from __future__ import annotations

import numpy as np

from vidtally.llm.shingles import BASE, scatter

LENGTH = 100  # bytes of a string that counts as repeated
GRAM = 32
PLACE_BITS = 31  # of a position within the texts that are parsed together, enough for the longest string


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from every position on, each step joining neighbours of half the length."""
    hashes, width, factor = data.astype(np.uint64) + np.uint64(1), 1, BASE
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(factor) + hashes[width:]
        width, factor = 2 * width, factor * factor % 2**64
    return scatter(hashes)


def extent_hashes(grams: np.ndarray, first: np.ndarray, last: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash of the text that the strings starting at ``first`` to ``last`` cover: six grams from both its ends reach
    over all of it, as a phrase has at most ``LENGTH - GRAM + 1`` strings.  Each ``seed`` gives a hash of its own."""
    end = last + LENGTH
    total = scatter((last - first).astype(np.uint64) + np.uint64(seed * LENGTH))
    for place in (first, first + GRAM, first + 2 * GRAM, end - GRAM, end - 2 * GRAM, end - 3 * GRAM):
        total = scatter(total * np.uint64(BASE) + grams[place])
    return total


def parse(grams: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of the texts at ``starts``: trigger's hash, and first and last string, as positions in the data."""
    nothing = np.zeros(0, np.int64)
    reach = LENGTH - GRAM + 1  # grams of a string
    if len(grams) < reach:
        return nothing.astype(np.uint64), nothing, nothing
    low = np.uint64(2**PLACE_BITS - 1)
    best, width = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1
    while 2 * width <= reach:
        best, width = np.minimum(best[:-width], best[width:]), 2 * width
    best = np.minimum(best[:len(best) - (reach - width)], best[reach - width:])
    whole = lengths >= LENGTH
    change = np.zeros(len(best) + 1, np.int8)
    change[starts[whole]] += 1
    change[starts[whole] + lengths[whole] - LENGTH + 1] -= 1
    inside = np.cumsum(change[:-1]) > 0  # strings that end within their text
    trigger = (best & low).astype(np.int64)
    new = inside & np.r_[True, (trigger[1:] != trigger[:-1]) | ~inside[:-1]]
    end = inside & np.r_[(trigger[1:] != trigger[:-1]) | ~inside[1:], True]
    first, last = np.nonzero(new)[0], np.nonzero(end)[0]
    return grams[trigger[first]], first, last


def equal_strings(text: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings of ``LENGTH`` bytes that occur more than once among those at ``starts``: their numbers, and the group of equals
    that each belongs to.

    This is the part of the text's suffix array that matters here.  Suffixes are sorted by eight bytes at a time, each step
    within the groups that the one before left; those that no longer equal another leave, so unlike text costs one step."""
    string, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    eight = np.ndarray((max(len(text) - 7, 0),), ">u8", np.ascontiguousarray(text), strides=(1,))
    for step in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        if not len(string):
            break
        word = eight[starts[string] + step].astype(np.uint64)
        order = np.lexsort((word, group))
        string, group, word = string[order], group[order], word[order]
        new = np.r_[True, (group[1:] != group[:-1]) | (word[1:] != word[:-1])]
        again = ~(new & np.r_[new[1:], True])
        string, group = string[again], np.cumsum(new)[again]
    return string, group

"""A small gated recurrent network over words, in numpy, whose softmax is factored by class.

Words are numbers.  The first ``alone`` of them are classes of their own, and each further ``MEMBERS`` make up one class.
The state after each word gives the chances of the next word's class, and those of the word within its class.  Training
goes back through windows of a few words, with the state carried from one window to the next through the whole text."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WINDOW = 16
STRETCH = 512  # words of a long text that are learned in one go, beside its other stretches
MEMBERS = 32
BLOCK = 1024  # words whose chances are worked out together


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Recurrent:
    """Weights: ``enter`` by word, ``keep`` from state to gates, ``leave`` from state to classes, ``bias`` of classes,
    ``inner`` from state to the members of each class, and ``inner_bias`` of members."""

    def __init__(self, chances: np.ndarray, alone: int, hidden: int = 16, seed: int = 3):
        rng, words = np.random.default_rng(seed), len(chances)
        members = np.append(chances[alone:], np.zeros((alone - words) % MEMBERS)).reshape(-1, MEMBERS) + 1e-9
        shared = members.sum(axis=1, keepdims=True)
        self.alone, self.hidden, self.learned = alone, hidden, 0  # words that the weights were learned from
        self.weights = [rng.normal(0, 0.3, (words, 3 * hidden)), rng.normal(0, hidden ** -0.5, (hidden, 3 * hidden)),
                        rng.normal(0, 0.05, (hidden, alone + len(members))), np.log(np.append(chances[:alone], shared) + 1e-7),
                        rng.normal(0, 0.05, (len(members), hidden, MEMBERS)), np.log(members / shared)]
        self.weights = [w.astype(np.float32) for w in self.weights]

    def _by_class(self, words: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]:
        """The class of each word, and for each class with members: its number among these, its words' places, and which members they are."""
        group, member = np.divmod(words.astype(np.int64) - self.alone, MEMBERS)
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(len(self.weights[5]) + 1))
        found = [(g, order[a:b], member[order[a:b]]) for g, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        return np.where(group < 0, words, self.alone + group), found

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights])

    def load(self, flat: np.ndarray) -> Recurrent:
        cuts = np.cumsum([w.size for w in self.weights])[:-1]
        self.weights = [part.reshape(w.shape).astype(np.float32) for part, w in zip(np.split(flat, cuts), self.weights)]
        self._bound()
        return self

    def _bound(self) -> None:
        """Keep the weights to words and classes so small that no sum of exponentials overflows."""
        for k in (2, 4):
            np.clip(self.weights[k], -4, 4, out=self.weights[k])

    def _advance(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
        n, come, past = self.hidden, self.weights[0][word], state @ self.weights[1]
        gates = _sigmoid(come[:, :2 * n] + past[:, :2 * n])
        renew, reset = gates[:, :n], gates[:, n:]
        fresh = np.tanh(come[:, 2 * n:] + reset * past[:, 2 * n:])
        return state + renew * (fresh - state), renew, reset, fresh, past[:, 2 * n:]

    def log_likelihood(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Natural log probability of the words of each text, over its whole length."""
        length = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-length, kind="stable")
        total, state = np.zeros(len(texts)), np.zeros((len(texts), self.hidden), np.float32)
        if not len(texts):
            return total
        words = np.concatenate([texts[k] for k in order])
        start = np.cumsum(length[order]) - length[order]
        left = len(texts) - np.cumsum(np.bincount(length))
        # Powers of two and sums by product take half the time of natural powers and sums along rows.
        leave = np.vstack([self.weights[2], self.weights[3]]) * np.float32(np.log2(np.e))
        inner = np.concatenate([self.weights[4], self.weights[5][:, None]], axis=1) * np.float32(np.log2(np.e))
        ones = np.ones(max(leave.shape[1], MEMBERS), np.float32)
        waiting: list[tuple[np.ndarray, np.ndarray]] = []

        def look() -> None:
            """Add the chances of the words that wait, a block at a time that fits the processor's cache."""
            states, ahead = (np.concatenate(x) for x in zip(*waiting))
            of = np.concatenate([np.arange(len(w)) for _, w in waiting])
            states = np.column_stack([states, np.ones(len(states), np.float32)])
            found = np.empty(len(of))
            kind, groups = self._by_class(ahead)
            for low in range(0, len(of), BLOCK):
                logits, word = states[low:low + BLOCK] @ leave, kind[low:low + BLOCK]
                own = logits[np.arange(len(word)), word]
                found[low:low + BLOCK] = own - np.log2(np.exp2(logits, out=logits) @ ones[:leave.shape[1]])
            for group, rows, member in groups:
                logits = states[rows] @ inner[group]
                own = logits[np.arange(len(rows)), member]
                found[rows] += own - np.log2(np.exp2(logits, out=logits) @ ones[:MEMBERS])
            added = np.bincount(of, found) * np.log(2)
            total[:len(added)] += added
            waiting.clear()

        held = 0
        for k, n in enumerate(left[:-1]):  # texts that are longer than k words come first
            word, state = words[start[:n] + k], state[:n]
            waiting.append((state, word))
            held += n
            if held >= 8 * BLOCK:
                look()
                held = 0
            state = self._advance(state, word)[0]
        if waiting:
            look()
        result = np.empty_like(total)
        result[order] = total
        return result

    def _stretches(self, texts: Sequence[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Every stretch of the texts, with the state that the words before it in its text lead to."""
        texts = sorted(texts, key=len, reverse=True)
        length, found = np.array([len(t) for t in texts], np.int64), []
        state = np.zeros((len(texts), self.hidden), np.float32)
        for low in range(0, max(length, default=0), STRETCH):
            found += [(t[low:low + STRETCH], s) for t, s in zip(texts, state)]
            state = state[:np.count_nonzero(length > low + STRETCH)]
            if len(state):
                for word in np.stack([t[low:low + STRETCH] for t in texts[:len(state)]], axis=1):
                    state = self._advance(state, word)[0]
        return sorted(found, key=lambda stretch: len(stretch[0]))

    def train(self, texts: Sequence[np.ndarray], lanes: int = 256, rate: float = 0.01) -> int:
        """One pass over ``texts``, many side by side; returns the number of words seen."""
        seen = sum(map(len, texts))
        stretches = self._stretches(texts)
        mean, square, steps = [[np.zeros_like(w) for w in self.weights] for _ in range(2)] + [0]
        for first in range(0, len(stretches), lanes):
            group, state = zip(*stretches[first:first + lanes])
            state = np.stack(state)
            words = np.full((-(-len(group[-1]) // WINDOW) * WINDOW, len(group)), -1)
            for k, t in enumerate(group):
                words[:len(t), k] = t
            for low in range(0, len(words), WINDOW):
                going = words[low] >= 0  # the longest texts come last
                state, slopes = self._window(state[-going.sum():], words[low:low + WINDOW, going])
                steps += 1
                for w, g, m, s in zip(self.weights, slopes, mean, square):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    w -= rate * (m / (1 - 0.9 ** steps)) / (np.sqrt(s / (1 - 0.99 ** steps)) + 1e-6)
                self._bound()
        return seen

    def _window(self, state: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The state after a window, and the slope of its mean loss by every weight; -1 marks the end of a text."""
        n, (enter, keep, leave, bias, inner, inner_bias) = self.hidden, self.weights
        real, known, past, states = words >= 0, np.maximum(words, 0), [], []
        for word, live in zip(known, real):
            after, *gates = self._advance(state, word)
            states.append(state)
            past.append(gates)
            state = np.where(live[:, None], after, state)
        before, flat = np.concatenate(states), known.ravel()
        kind, groups = self._by_class(np.where(real.ravel(), flat, 0))

        def errors(logits: np.ndarray, right: np.ndarray) -> np.ndarray:
            chance = np.exp(logits, out=logits)
            chance /= (chance @ np.ones(chance.shape[1], np.float32))[:, None]
            chance[np.arange(len(right)), right] -= 1
            return chance

        error = errors(before @ leave + bias, kind) * real.reshape(-1, 1)
        missed, d_inner, d_inner_bias = error @ leave.T, np.zeros_like(inner), np.zeros_like(inner_bias)
        for group, rows, member in groups:
            own = errors(before[rows] @ inner[group] + inner_bias[group], member)
            missed[rows] += own @ inner[group].T
            d_inner[group], d_inner_bias[group] = before[rows].T @ own, own.sum(axis=0)
        missed = missed.reshape(*words.shape, n)
        back, come, gone = np.zeros_like(state), [], []
        for k in range(len(words) - 1, -1, -1):
            renew, reset, fresh, inner = past[k]
            live = back * real[k][:, None]
            d_fresh = live * renew * (1 - fresh ** 2)
            d_renew = live * (fresh - states[k]) * renew * (1 - renew)
            d_reset = d_fresh * inner * reset * (1 - reset)
            come.append(np.concatenate([d_renew, d_reset, d_fresh], axis=1))
            gone.append(np.concatenate([d_renew, d_reset, d_fresh * reset], axis=1))
            back = back - live * renew + gone[-1] @ keep.T + missed[k]
        order, d_enter = np.argsort(flat, kind="stable"), np.zeros_like(enter)
        new = np.nonzero(np.r_[True, np.diff(flat[order]) != 0])[0]
        d_enter[flat[order][new]] = np.add.reduceat(np.concatenate(come[::-1])[order], new)
        slopes = [d_enter, before.T @ np.concatenate(gone[::-1]), before.T @ error, error.sum(axis=0), d_inner, d_inner_bias]
        count = max(int(real.sum()), 1)
        return state, [s / count for s in slopes]

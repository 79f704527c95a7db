"""A small causal self-attention model that weighs word distributions, in numpy.

Each word is an input by the id of its first subword. From the words so far, the
model weighs a few word distributions, such as one per language, and the weighted
mixture is the probability of the next word. Values, keys and queries are
looked up by subword id, and one attention layer mixes the values.
"""

from __future__ import annotations

from functools import reduce

import numpy as np

INPUTS = 4096  # rows of the lookup tables; ids share rows beyond
KEYS = 8
STEP = 32  # words that a window scores, after as many words of context
SPAN = 2 * STEP
LARGEST = 60.0  # bound of the scores, so that exp stays finite; later words have none
HIGHEST = np.where(np.arange(SPAN)[None, :] <= np.arange(STEP)[:, None] + STEP, LARGEST, -np.inf).astype("float32")
LOWEST = np.minimum(HIGHEST, np.float32(-LARGEST))
WINDOWS_AT_ONCE = 256


class Windows:
    """Overlapping windows over several texts; each word is scored in one of them.

    ``inputs`` has the start mark and the words of each text, one text after the
    other, and ``sizes`` their numbers; a text's n-th output follows its n-th input.
    """

    def __init__(self, inputs: np.ndarray, sizes: np.ndarray):
        counts = -(-sizes // STEP)
        ends = np.repeat(np.cumsum(sizes), counts)
        begins = ends - np.repeat(sizes, counts)
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        first = begins + number * STEP
        at = first[:, None] + np.arange(-STEP, STEP)
        self.outside = at < begins[:, None]
        self.outputs = at[:, STEP:]
        self.real = self.outputs < ends[:, None]
        self.outputs = np.minimum(self.outputs, ends[:, None] - 1)
        self.inputs = inputs[np.clip(at, begins[:, None], ends[:, None] - 1)]

    def __len__(self) -> int:
        return len(self.inputs)


class Mixer:
    """The model's tables: values (INPUTS x distributions), keys, queries, scale and bias."""

    def __init__(self, evidence: np.ndarray, bias: np.ndarray):
        """``evidence``: how much each input speaks for each distribution, as logarithms."""
        rng = np.random.default_rng(0)
        self.tables = [
            evidence.astype("float32"),
            rng.normal(0, 0.1, (INPUTS, KEYS)).astype("float32"),
            rng.normal(0, 0.1, (INPUTS, KEYS)).astype("float32"),
            np.full(1, 8.0, "float32"),
            bias.astype("float32"),
        ]

    def flat(self) -> np.ndarray:
        return np.concatenate([t.ravel() for t in self.tables])

    def load(self, flat: np.ndarray) -> Mixer:
        cuts = np.cumsum([t.size for t in self.tables])[:-1]
        self.tables = [part.reshape(t.shape).astype("float32") for part, t in zip(np.split(flat, cuts), self.tables)]
        return self

    def attend(self, w: Windows, part: slice):
        """``weights`` are still to be divided by ``totals``, which costs less where they have been summed up."""
        values, keys, queries, scale, bias = self.tables
        ids = w.inputs[part]
        v, k, q = values.take(ids, 0), keys.take(ids, 0), queries.take(ids[:, STEP:], 0)
        scores = q @ k.transpose(0, 2, 1).copy()
        np.minimum(np.maximum(scores, LOWEST, out=scores), HIGHEST, out=scores)
        outside = w.outside[part]
        begins = np.flatnonzero(outside[:, 0])
        scores[begins] += np.where(outside[begins], np.float32(-np.inf), np.float32(0))[:, None, :]
        weights = np.exp(scores, out=scores)
        totals = weights @ np.ones((SPAN, 1), weights.dtype)
        mixed = weights @ v
        mixed /= totals
        logits = scale * mixed + bias
        logits -= reduce(np.maximum, np.moveaxis(logits, 2, 0))[:, :, None]
        shares = np.exp(logits, out=logits)
        shares /= shares @ np.ones((len(bias), 1), shares.dtype)
        return ids, v, k, q, weights, totals, mixed, shares

    def probabilities(self, w: Windows, chances: np.ndarray) -> np.ndarray:
        """The mixture's probability of each output; ``chances``: its probability in each distribution."""
        found = np.zeros(len(chances))
        at_once = max(1, WINDOWS_AT_ONCE * 8 // max(8, len(self.tables[-1])))  # fewer when there are many distributions
        for at in range(0, len(w), at_once):
            part = slice(at, at + at_once)
            shares = self.attend(w, part)[-1]
            places, real = w.outputs[part], w.real[part]
            found[places[real]] = (shares * chances[places]).sum(2)[real]
        return found

    def learn(self, w: Windows, chances: np.ndarray, rate: float) -> None:
        """One pass of gradient steps on the outputs' log probability."""
        values, keys, queries, scale, bias = self.tables
        numbers = [np.arange(t.size).reshape(t.shape) for t in (values, keys, queries)]
        for at in range(0, len(w), WINDOWS_AT_ONCE // 8):
            part = slice(at, at + WINDOWS_AT_ONCE // 8)
            ids, v, k, q, weights, totals, mixed, shares = self.attend(w, part)
            each = np.ones((len(bias), 1), shares.dtype)
            own = shares * chances[w.outputs[part]]
            error = (own / (own @ each) - shares) * w.real[part][:, :, None]
            step = float(rate / max(1, w.real[part].sum()))
            on_mixed = scale * error / totals
            on_scores = on_mixed @ v.transpose(0, 2, 1).copy()
            on_scores -= (on_mixed * mixed) @ each
            on_scores *= weights
            scale += step * (error * mixed).sum()
            bias += step * error.sum((0, 1))
            for table, number, where, change in (
                (values, numbers[0], ids, weights.transpose(0, 2, 1) @ on_mixed),
                (keys, numbers[1], ids, on_scores.transpose(0, 2, 1) @ q),
                (queries, numbers[2], ids[:, STEP:], on_scores @ k),
            ):
                # numbers one by one: numpy adds whole rows far slower
                np.add.at(table.reshape(-1), number.take(where, 0).ravel(), (step * change).ravel().astype(table.dtype, copy=False))

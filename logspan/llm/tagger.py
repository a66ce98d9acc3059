"""A character-level sequence tagger in NumPy: bidirectional LSTM scores, CRF transitions.

Windows of characters get a score for every tag from two LSTMs, one reading
forwards and one backwards.  A conditional random field adds how likely tags follow
each other; it is trained on whole tag sequences and decoded with the best path.

To read whole texts at little cost, the LSTMs take two characters a step, and their
gates and cell outputs are piecewise linear.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 64
EMBEDDING, HIDDEN = 12, 12
STEP = 2  # characters read at once
OTHER = 127  # index of every character outside ASCII
NOTHING = 128  # index that fills up short rows; it leaves no trace in the scores of others


def characters(texts: Sequence[str]) -> np.ndarray:
    """Character indices of equally long texts, one row each."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).reshape(len(texts), -1)
    return np.minimum(codes, OTHER).astype(np.int64)


def _gate(x: np.ndarray) -> np.ndarray:
    return np.clip(x / 4 + 0.5, 0, 1)


def _gate_slope(gate: np.ndarray) -> np.ndarray:
    return ((gate > 0) & (gate < 1)) / 4


def _bounded(x: np.ndarray) -> np.ndarray:
    return np.clip(x, -1, 1)


def _bounded_slope(bounded: np.ndarray) -> np.ndarray:
    return np.abs(bounded) < 1


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Weights by name: ``embed``, per direction ``in``/``own``/``bias``, ``out``, ``out_bias``, ``follow`` and ``first``."""

    def __init__(self, n_tags: int, random_key: int = 11):
        draw = np.random.default_rng(random_key).normal
        self.n_tags = n_tags
        self.weights = {"embed": draw(size=(OTHER + 1, EMBEDDING)) * 0.5}
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = draw(size=(STEP * EMBEDDING, 4 * HIDDEN)) / np.sqrt(STEP * EMBEDDING)
            self.weights[f"{way}_own"] = draw(size=(HIDDEN, 4 * HIDDEN)) / np.sqrt(HIDDEN)
            self.weights[f"{way}_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)  # remember at first
        self.weights["out"] = draw(size=(2 * HIDDEN, STEP * n_tags)) / np.sqrt(2 * HIDDEN)
        self.weights["out_bias"] = np.zeros(STEP * n_tags)
        self.weights["follow"] = np.zeros((n_tags, n_tags))
        self.weights["first"] = np.zeros(n_tags)

    def _inputs(self, chars: np.ndarray) -> np.ndarray:
        """What the LSTMs read (time, row, STEP * EMBEDDING) for rows of character indices."""
        n, length = chars.shape
        return self.weights["embed"][chars].reshape(n, length // STEP, -1).transpose(1, 0, 2)

    def _read(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states (time, batch, HIDDEN) and what the backward pass needs."""
        own = self.weights[f"{way}_own"]
        drive = x @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        h = c = np.zeros((x.shape[1], HIDDEN), x.dtype)
        states, kept = [], []
        for step in drive:
            z = step + h @ own
            i, f, o = np.split(_gate(z[:, : 3 * HIDDEN]), 3, axis=1)
            g = _bounded(z[:, 3 * HIDDEN :])
            before, c = (h, c), f * c + i * g
            squashed = _bounded(c)
            h = o * squashed
            states.append(h)
            kept.append((i, f, o, g, squashed, *before))
        return np.stack(states), kept

    def _learn(self, x: np.ndarray, way: str, kept: list, slope: np.ndarray, slopes: dict) -> np.ndarray:
        """Backward pass through one LSTM; returns the slope of its input."""
        own = self.weights[f"{way}_own"]
        dh = dc = np.zeros(slope.shape[1:])
        dz_all = np.zeros((*slope.shape[:2], 4 * HIDDEN))
        slopes[f"{way}_own"] = np.zeros_like(own)
        for t in range(len(slope) - 1, -1, -1):
            i, f, o, g, squashed, h_before, c_before = kept[t]
            dh = dh + slope[t]
            dc = dc + dh * o * _bounded_slope(squashed)
            gates = (dc * g * _gate_slope(i), dc * c_before * _gate_slope(f), dh * squashed * _gate_slope(o), dc * i * _bounded_slope(g))
            dz = dz_all[t] = np.concatenate(gates, axis=1)
            slopes[f"{way}_own"] += h_before.T @ dz
            dh, dc = dz @ own.T, dc * f
        slopes[f"{way}_in"] = np.einsum("tbd,tbz->dz", x, dz_all, optimize=True)
        slopes[f"{way}_bias"] = dz_all.sum((0, 1))
        return dz_all @ self.weights[f"{way}_in"].T

    def _states(self, chars: np.ndarray, way: str) -> np.ndarray:
        """The hidden states of ``_read``, as (time, HIDDEN, batch), for character indices (time, STEP, batch)."""
        # One product a step: its columns are the state before, the characters, the bias, and a closed input gate for NOTHING.
        gates = 3 * HIDDEN
        product = np.concatenate([self.weights[f"{way}_{part}"].T.reshape(4 * HIDDEN, -1) for part in ("own", "in", "bias")] + [np.zeros((4 * HIDDEN, 1))], axis=1)
        product[:gates] /= 4
        product[:gates, -2] += 0.5
        product[:HIDDEN, -1] = -1e6
        product = product.astype(np.float32)
        inputs = np.zeros((EMBEDDING, NOTHING + 1), np.float32)
        inputs[:, :NOTHING] = self.weights["embed"].T
        n = chars.shape[2]
        states = np.empty((len(chars), HIDDEN, n), np.float32)
        z, given = np.empty((4 * HIDDEN, n), np.float32), np.ones((product.shape[1], n), np.float32)
        given[:HIDDEN] = 0
        nothing = (chars[:, 0] == NOTHING).astype(np.float32)
        i, f, o, g = np.split(z, 4)
        c = np.zeros((HIDDEN, n), np.float32)
        for now, empty, h in zip(chars, nothing, states, strict=True):
            for k in range(STEP):
                np.take(inputs, now[k], axis=1, out=given[HIDDEN + k * EMBEDDING : HIDDEN + (k + 1) * EMBEDDING], mode="clip")
            given[-1] = empty
            np.matmul(product, given, out=z)
            np.clip(z[:gates], 0, 1, out=z[:gates])
            np.clip(g, -1, 1, out=g)
            c *= f
            g *= i
            c += g
            np.clip(c, -1, 1, out=h)
            h *= o
            given[:HIDDEN] = h
        return states

    def scores(self, chars: np.ndarray) -> np.ndarray:
        """Tag scores (row, position, tag) for rows of character indices; row lengths are multiples of STEP."""
        n, length = chars.shape
        steps, out = np.ascontiguousarray(chars.T).reshape(length // STEP, STEP, n), self.weights["out"].T.astype(np.float32)
        found = out[:, :HIDDEN] @ self._states(steps, "ahead")
        found += out[:, HIDDEN:] @ self._states(steps[::-1], "back")[::-1]
        found += self.weights["out_bias"].astype(np.float32)[:, None]
        return found.reshape(length, self.n_tags, n).transpose(2, 0, 1)

    def _slopes(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean negative log-likelihood of the tag sequences."""
        w, slopes = self.weights, {}
        x = self._inputs(chars)
        ahead, kept_ahead = self._read(x, "ahead")
        back, kept_back = self._read(x[::-1], "back")
        states = np.concatenate((ahead, back[::-1]), axis=2)
        n, length = chars.shape
        score = (states @ w["out"] + w["out_bias"]).reshape(-1, n, STEP, self.n_tags).swapaxes(1, 2).reshape(length, n, self.n_tags)
        to, since = np.zeros_like(score), np.zeros_like(score)
        to[0] = w["first"] + score[0]
        for t in range(1, length):
            to[t] = score[t] + _log_sum(to[t - 1][:, :, None] + w["follow"], 1)
        for t in range(length - 2, -1, -1):
            since[t] = _log_sum(w["follow"] + (score[t + 1] + since[t + 1])[:, None, :], 2)
        total = _log_sum(to[-1], 1)
        wrong = np.exp(to + since - total[:, None])
        top = to.max(2, keepdims=True)
        after = np.exp(top[:-1] + score[1:] + since[1:] - total[:, None])
        slopes["follow"] = np.exp(w["follow"]) * np.einsum("tbi,tbj->ij", np.exp(to - top)[:-1], after, optimize=True)
        np.subtract.at(slopes["follow"], (tags[:, :-1], tags[:, 1:]), 1)
        wrong[np.arange(length)[:, None], np.arange(n), tags.T] -= 1
        slopes["first"] = wrong[0].sum(0)
        wrong = wrong.reshape(-1, STEP, n, self.n_tags).swapaxes(1, 2).reshape(-1, n, STEP * self.n_tags)
        slopes["out"] = np.einsum("tbh,tbk->hk", states, wrong, optimize=True)
        slopes["out_bias"] = wrong.sum((0, 1))
        d_states = wrong @ w["out"].T
        dx = self._learn(x, "ahead", kept_ahead, d_states[:, :, :HIDDEN], slopes)
        dx = dx + self._learn(x[::-1], "back", kept_back, d_states[::-1, :, HIDDEN:], slopes)[::-1]
        slopes["embed"] = np.zeros_like(w["embed"])
        np.add.at(slopes["embed"], chars, dx.transpose(1, 0, 2).reshape(n, length, EMBEDDING))
        return {name: slope / n for name, slope in slopes.items()}

    def fit(self, chars: np.ndarray, tags: np.ndarray, steps: int, batch: int = 96, rate: float = 0.02, random_key: int = 13) -> None:
        """Adam on random batches of windows; the rate falls to zero.  The fitted weights have single precision."""
        draws = np.random.default_rng(random_key)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step in range(1, steps + 1):
            rows = draws.integers(0, len(chars), batch)
            slopes = self._slopes(chars[rows], tags[rows])
            size = np.sqrt(sum((s**2).sum() for s in slopes.values()))
            for name, slope in slopes.items():
                slope = slope * min(1.0, 5 / size)
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                move = mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
                self.weights[name] = self.weights[name] - rate * (1 - step / (steps + 1)) * move
        self.weights = {name: weight.astype(np.float32) for name, weight in self.weights.items()}

    def best_path(self, scores: np.ndarray) -> np.ndarray:
        """The likeliest tags (row, position) for rows of tag scores."""
        follow = self.weights["follow"]
        steps = np.ascontiguousarray(scores.transpose(1, 2, 0))
        best = [self.weights["first"][:, None] + steps[0]]
        for step in steps[1:]:
            best.append((best[-1][:, None] + follow[:, :, None]).max(0) + step)
        out = np.zeros(scores.shape[:2], np.int64)
        out[:, -1] = best[-1].argmax(0)
        for t in range(len(steps) - 1, 0, -1):
            out[:, t - 1] = (best[t - 1] + follow[:, out[:, t]]).argmax(0)
        return out

"""A character tagger: a bidirectional LSTM with CRF transitions between labels, in numpy.

Sequences are rows of character codes of one length, padded with 0.  Arrays are laid out by
position first, so that each step works on one slice for the whole batch.
"""

from __future__ import annotations

import numpy as np

#: Codes: 0 pads, 1 to 128 are ASCII characters, 129 letters beyond ASCII and 130 other characters.
N_CODES = 131
EMBEDDING, HIDDEN = 8, 16


def encode(text: str, length: int) -> np.ndarray:
    """Codes of the first ``length`` characters of a text, padded."""
    codes = [ord(c) + 1 if c < "\x80" else 129 if c.isalpha() else 130 for c in text[:length]]
    return np.array(codes + [0] * (length - len(codes)), np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _lstm(x: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of one direction, and what the gradient needs."""
    hidden = np.zeros((len(x), x.shape[1], HIDDEN))
    h = c = np.zeros((x.shape[1], HIDDEN))
    inputs, kept = x @ w + b, []
    for t in range(len(x)):
        z = inputs[t] + h @ u
        gates = _sigmoid(z[:, : 3 * HIDDEN])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        g = np.tanh(z[:, 3 * HIDDEN :])
        before, c = c, f * c + i * g
        squashed = np.tanh(c)
        kept.append((h, before, i, f, o, g, squashed))
        h = hidden[t] = o * squashed
    return hidden, kept


def _lstm_gradient(x: np.ndarray, w: np.ndarray, u: np.ndarray, kept: list, down: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gradients of the input and the three parameters, from that of the hidden states."""
    dz_all = np.empty((len(x), x.shape[1], 4 * HIDDEN))
    du, dh, dc = np.zeros_like(u), 0.0, 0.0
    for t in range(len(x) - 1, -1, -1):
        h, before, i, f, o, g, squashed = kept[t]
        dh = dh + down[t]
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.concatenate([dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)], axis=1)
        dz_all[t], dc, dh = dz, dc * f, dz @ u.T
        du += h.T @ dz
    flat = dz_all.reshape(-1, 4 * HIDDEN)
    return dz_all @ w.T, x.reshape(-1, x.shape[2]).T @ flat, du, flat.sum(axis=0)


class Tagger:
    """The model; ``parameters`` holds its arrays by name."""

    def __init__(self, n_labels: int, seed: int = 0):
        draw = np.random.default_rng(seed)
        shapes = {"embedding": (N_CODES, EMBEDDING), "out": (2 * HIDDEN, n_labels)}
        for way in ("forward", "backward"):
            shapes |= {f"{way}_w": (EMBEDDING, 4 * HIDDEN), f"{way}_u": (HIDDEN, 4 * HIDDEN)}
        self.parameters = {name: draw.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()}
        self.parameters["embedding"] *= N_CODES**0.5 * 0.5
        self.parameters |= {"forward_b": np.zeros(4 * HIDDEN), "backward_b": np.zeros(4 * HIDDEN), "bias": np.zeros(n_labels)}
        self.parameters["steps"] = np.zeros((n_labels, n_labels))

    def _hidden(self, codes: np.ndarray):
        p = self.parameters
        x = p["embedding"][codes.T]
        ahead, kept = _lstm(x, p["forward_w"], p["forward_u"], p["forward_b"])
        back, kept_back = _lstm(x[::-1], p["backward_w"], p["backward_u"], p["backward_b"])
        return x, np.concatenate([ahead, back[::-1]], axis=2), kept, kept_back

    def emissions(self, codes: np.ndarray) -> np.ndarray:
        """Scores of each label at each position, as ``[sequence, position, label]``."""
        return (self._hidden(codes)[1] @ self.parameters["out"] + self.parameters["bias"]).transpose(1, 0, 2)

    def gradient(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of label sequences, and its gradient."""
        p, (n, length) = self.parameters, codes.shape
        x, hidden, kept, kept_back = self._hidden(codes)
        score, steps, gold = hidden @ p["out"] + p["bias"], p["steps"], labels.T
        ahead, behind = np.empty_like(score), np.zeros_like(score)
        ahead[0] = score[0]
        for t in range(1, length):
            ahead[t] = _logsumexp(ahead[t - 1][:, :, None] + steps, 1) + score[t]
        for t in range(length - 2, -1, -1):
            behind[t] = _logsumexp(steps + (score[t + 1] + behind[t + 1])[:, None, :], 2)
        total = _logsumexp(ahead[-1], 1)
        row = np.arange(n)
        own = score[np.arange(length)[:, None], row, gold].sum(axis=0) + steps[gold[:-1], gold[1:]].sum(axis=0)

        dscore = np.exp(ahead + behind - total[:, None])
        dscore[np.arange(length)[:, None], row, gold] -= 1
        dscore /= n
        moves = ahead[:-1, :, :, None] + steps + (score[1:] + behind[1:])[:, :, None, :] - total[:, None, None]
        dsteps = np.exp(moves).sum(axis=(0, 1))
        np.subtract.at(dsteps, (gold[:-1], gold[1:]), 1)

        dhidden = dscore @ p["out"].T
        dx, *ahead_parts = _lstm_gradient(x, p["forward_w"], p["forward_u"], kept, dhidden[:, :, :HIDDEN])
        dx_back, *back_parts = _lstm_gradient(x[::-1], p["backward_w"], p["backward_u"], kept_back, dhidden[::-1, :, HIDDEN:])
        dembedding = np.zeros_like(p["embedding"])
        np.add.at(dembedding, codes.T, dx + dx_back[::-1])
        found = {"embedding": dembedding, "steps": dsteps / n, "bias": dscore.sum(axis=(0, 1))}
        found["out"] = hidden.reshape(-1, 2 * HIDDEN).T @ dscore.reshape(-1, dscore.shape[2])
        for way, parts in (("forward", ahead_parts), ("backward", back_parts)):
            found |= dict(zip((f"{way}_w", f"{way}_u", f"{way}_b"), parts))
        return float((total - own).mean()), found

    def fit(self, codes: np.ndarray, labels: np.ndarray, epochs: int, batch: int = 64, rate: float = 0.02, seed: int = 0) -> list[float]:
        """Train with Adam on batches in random order; returns the mean loss of each epoch."""
        draw, turn, losses = np.random.default_rng(seed), 0, []
        first = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        second = {k: np.zeros_like(v) for k, v in self.parameters.items()}
        for epoch in range(epochs):
            order, total = draw.permutation(len(codes)), 0.0
            for start in range(0, len(order), batch):
                part = order[start : start + batch]
                loss, found = self.gradient(codes[part], labels[part])
                norm = np.sqrt(sum((g**2).sum() for g in found.values()))
                total, turn = total + loss * len(part), turn + 1
                for k, g in found.items():
                    g = g / max(1.0, norm / 5)
                    first[k] += 0.1 * (g - first[k])
                    second[k] += 0.001 * (g**2 - second[k])
                    size = rate * (1 - epoch / epochs)
                    self.parameters[k] -= size * (first[k] / (1 - 0.9**turn)) / (np.sqrt(second[k] / (1 - 0.999**turn)) + 1e-8)
            losses.append(total / max(1, len(codes)))
        return losses

    def decode(self, emissions: np.ndarray) -> np.ndarray:
        """The best label sequence for the emissions ``[position, label]`` of one text."""
        steps, back = self.parameters["steps"], np.empty(emissions.shape, np.int64)
        best = emissions[0]
        for t in range(1, len(emissions)):
            ways = best[:, None] + steps
            back[t] = ways.argmax(axis=0)
            best = ways.max(axis=0) + emissions[t]
        path = np.empty(len(emissions), np.int64)
        path[-1] = best.argmax()
        for t in range(len(emissions) - 1, 0, -1):
            path[t - 1] = back[t, path[t]]
        return path

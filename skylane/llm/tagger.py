"""Tags characters with a two-way LSTM and a CRF over the tags, trained by gradient descent."""

from __future__ import annotations

import numpy as np

#: Length of the windows that it reads, and from one start to the next.
WIDTH, STEP = 64, 32
EMBEDDED, HIDDEN = 12, 20
#: Code points from here on share a number.
OTHER = 127


def numbers(text: str) -> np.ndarray:
    return np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), OTHER).astype(np.int64)


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


def _log_sum(x, axis):
    top = x.max(axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis, keepdims=True))).squeeze(axis)


class Tagger:
    """Arrays are time first: (time, direction, window, feature) inside the LSTM."""

    def __init__(self, n_tags: int, seed: int = 0):
        chance = np.random.default_rng(seed)
        normal = lambda *shape: (chance.standard_normal(shape) / np.sqrt(shape[-2])).astype(np.float32)
        self.w = {
            "embed": normal(OTHER + 1, EMBEDDED) * 8, "x": normal(2, EMBEDDED, 4 * HIDDEN), "h": normal(2, HIDDEN, 4 * HIDDEN),
            "b": np.zeros((2, 1, 4 * HIDDEN), np.float32), "out": normal(2 * HIDDEN, n_tags), "out_b": np.zeros(n_tags, np.float32),
            "next": np.zeros((n_tags, n_tags), np.float32)}
        self.w["b"][:, :, HIDDEN:2 * HIDDEN] = 1  # remember at first

    def _forward(self, chars: np.ndarray, keep: bool = False):
        """Tag scores (time, window, tag), and what the way back needs."""
        w, n = self.w, len(chars)
        seen = w["embed"][chars.T]
        x = np.stack((seen, seen[::-1]), 1)
        pre = x @ w["x"] + w["b"]
        h = c = np.zeros((2, n, HIDDEN), np.float32)
        states, kept = np.empty((len(x), 2, n, HIDDEN), np.float32), []
        for t in range(len(x)):
            z = pre[t] + h @ w["h"]
            gates, new = _sigmoid(z[..., :3 * HIDDEN]), np.tanh(z[..., 3 * HIDDEN:])
            i, f, o = np.split(gates, 3, -1)
            before, c = c, f * c + i * new
            shown = np.tanh(c)
            if keep:
                kept.append((i, f, o, new, before, shown, h))
            h = states[t] = o * shown
        both = np.concatenate((states[:, 0], states[::-1, 1]), -1)
        return both @ w["out"] + w["out_b"], (x, both, kept)

    def _gradients(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        w = self.w
        scores, (x, both, kept) = self._forward(chars, True)
        steps, n, k = scores.shape
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, steps):
            ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + w["next"], 1)
        for t in reversed(range(steps - 1)):
            back[t] = _log_sum(w["next"] + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = _log_sum(ahead[-1], 1)[:, None]
        d = np.exp(ahead + back - total)
        pairs = np.exp(ahead[:-1, :, :, None] + w["next"] + (scores + back)[1:, :, None, :] - total[:, :, None]).sum((0, 1))
        np.subtract.at(pairs, (tags.T[:-1], tags.T[1:]), 1)
        d[np.arange(steps)[:, None], np.arange(n), tags.T] -= 1
        g = {"next": pairs, "out": np.tensordot(both, d, ((0, 1), (0, 1))), "out_b": d.sum((0, 1))}
        side = d @ w["out"].T
        side = np.stack((side[..., :HIDDEN], side[::-1, :, HIDDEN:]), 1)
        dz, dh, dc = np.empty((steps, 2, n, 4 * HIDDEN), np.float32), 0, 0
        g["h"] = np.zeros_like(w["h"])
        for t in reversed(range(steps)):
            i, f, o, new, before, shown, h = kept[t]
            dh = dh + side[t]
            dc = dc + dh * o * (1 - shown ** 2)
            dz[t] = np.concatenate((dc * new * i * (1 - i), dc * before * f * (1 - f), dh * shown * o * (1 - o), dc * i * (1 - new ** 2)), -1)
            g["h"] += h.transpose(0, 2, 1) @ dz[t]
            dh, dc = dz[t] @ w["h"].transpose(0, 2, 1), dc * f
        g["b"] = dz.sum((0, 2))[:, None]
        g["x"] = np.einsum("tdne,tdnz->dez", x, dz, optimize=True)
        dx = dz @ w["x"].transpose(0, 2, 1)
        g["embed"] = np.zeros_like(w["embed"])
        np.add.at(g["embed"], chars.T, dx[:, 0] + dx[::-1, 1])
        return {name: value / n for name, value in g.items()}

    def train(self, chars: np.ndarray, tags: np.ndarray, steps: int = 400, batch: int = 32, rate: float = 0.01, seed: int = 0) -> None:
        """Adam over random batches of windows, with a rate that falls to zero."""
        chance = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.w.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = chance.integers(0, len(chars), batch)
            for name, g in self._gradients(chars[rows], tags[rows]).items():
                g = np.clip(g, -1, 1)
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g * g
                fair = mean[name] / (1 - 0.9 ** step) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
                self.w[name] -= (rate * (1 - step / (steps + 1)) * fair).astype(np.float32)

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window (Viterbi)."""
        scores, _ = self._forward(chars)
        best, came = scores[0], []
        for t in range(1, len(scores)):
            ways = best[:, :, None] + self.w["next"]
            came.append(ways.argmax(1))
            best = ways.max(1) + scores[t]
        tags = [best.argmax(1)]
        for step in reversed(came):
            tags.append(step[np.arange(len(step)), tags[-1]])
        return np.stack(tags[::-1], 1)

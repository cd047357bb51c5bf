"""A character tagger in numpy: a bidirectional LSTM under a linear-chain CRF."""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def _summed_outer(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Outer products of the last axes, summed over all others."""
    return x.reshape(-1, x.shape[-1]).T @ y.reshape(-1, y.shape[-1])


class CharTagger:
    """Tags every symbol of fixed-length windows.

    ``symbols`` and ``tags`` are the numbers of input and output classes.
    Parameters live in one dictionary of arrays, gates side by side in the
    order input, forget, output, candidate.
    """

    def __init__(self, symbols: int, tags: int, embed: int = 10, hidden: int = 20, seed: int = 5):
        rng = np.random.default_rng(seed)

        def normal(*shape: int) -> np.ndarray:
            return (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)

        self.hidden = hidden
        self.p = {"embed": normal(symbols, embed) * 2, "out": normal(2 * hidden, tags), "bias": np.zeros(tags, np.float32)}
        for way in ("ahead", "back"):
            self.p[f"{way}_in"] = normal(embed, 4 * hidden)
            self.p[f"{way}_rec"] = normal(hidden, 4 * hidden)
            self.p[f"{way}_bias"] = np.repeat(np.float32([0, 1, 0, 0]), hidden)
        self.p["moves"] = np.zeros((tags, tags), np.float32)
        self.p["first"] = np.zeros(tags, np.float32)

    def _lstm(self, x: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """Hidden states of ``x`` (step, row, input) in reading order of ``way``, and what the gradient needs."""
        h = c = np.zeros((x.shape[1], self.hidden), np.float32)
        given = x @ self.p[f"{way}_in"] + self.p[f"{way}_bias"]
        states, trace = [], []
        for step in given:
            gates = step + h @ self.p[f"{way}_rec"]
            i, f, o = np.split(_sigmoid(gates[:, : 3 * self.hidden]), 3, axis=1)
            g = np.tanh(gates[:, 3 * self.hidden :])
            trace.append((h, c, i, f, o, g))
            c = f * c + i * g
            h = o * np.tanh(c)
            states.append(h)
        return np.stack(states), trace

    def emissions(self, windows: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Tag scores (step, row, tag) of ``windows`` (row, step)."""
        x = self.p["embed"][windows.T]
        ahead, ahead_trace = self._lstm(x, "ahead")
        back, back_trace = self._lstm(x[::-1], "back")
        both = np.concatenate((ahead, back[::-1]), axis=2)
        return both @ self.p["out"] + self.p["bias"], (x, both, ahead_trace, back_trace)

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The best tag sequence of every window."""
        scores, _ = self.emissions(windows)
        best, came = scores[0] + self.p["first"], []
        for step in scores[1:]:
            paths = best[:, :, None] + self.p["moves"]
            came.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + step
        tags = [best.argmax(axis=1)]
        for back in reversed(came):
            tags.append(back[np.arange(len(back)), tags[-1]])
        return np.stack(tags[::-1], axis=1)

    def gradient(self, windows: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of ``tags`` per window, and its gradient."""
        scores, (x, both, *traces) = self.emissions(windows)
        steps, rows, _ = scores.shape
        moves, row = self.p["moves"], np.arange(rows)
        ahead, after = [scores[0] + self.p["first"]], [np.zeros_like(scores[0])]
        for step in scores[1:]:
            ahead.append(_logsumexp(ahead[-1][:, :, None] + moves, 1) + step)
        for step in scores[:0:-1]:
            after.append(_logsumexp(moves + (step + after[-1])[:, None, :], 2))
        after = after[::-1]
        total = _logsumexp(ahead[-1], 1)
        true = self.p["first"][tags[:, 0]] + scores[np.arange(steps)[:, None], row, tags.T].sum(axis=0)
        true = true + moves[tags[:, :-1], tags[:, 1:]].sum(axis=1)
        # Expected less true counts of tags and moves.
        d_scores = np.exp(np.stack(ahead) + np.stack(after) - total[:, None])
        d_scores[np.arange(steps)[:, None], row, tags.T] -= 1
        d = {k: np.zeros_like(v) for k, v in self.p.items()}
        for k in range(1, steps):
            pair = ahead[k - 1][:, :, None] + moves + (scores[k] + after[k])[:, None, :] - total[:, None, None]
            d["moves"] += np.exp(pair).sum(axis=0)
        np.subtract.at(d["moves"], (tags[:, :-1], tags[:, 1:]), 1)
        d["first"] = d_scores[0].sum(axis=0)
        d["bias"] = d_scores.sum(axis=(0, 1))
        d["out"] = _summed_outer(both, d_scores)
        d_ahead, d_back = np.split(d_scores @ self.p["out"].T, 2, axis=2)
        d_x = self._lstm_gradient(x, traces[0], d_ahead, "ahead", d)
        d_x = d_x + self._lstm_gradient(x[::-1], traces[1], d_back[::-1], "back", d)[::-1]
        np.add.at(d["embed"], windows.T, d_x)
        return float((total - true).mean()), {k: v / rows for k, v in d.items()}

    def _lstm_gradient(self, x: np.ndarray, trace: list, d_states: np.ndarray, way: str, d: dict) -> np.ndarray:
        """Add the gradient of one direction's parameters to ``d``; returns that of its input."""
        d_h = d_c = np.zeros_like(d_states[0])
        d_gates = np.empty((len(trace), d_h.shape[0], 4 * self.hidden), np.float32)
        for k in range(len(trace) - 1, -1, -1):
            h, c, i, f, o, g = trace[k]
            now = np.tanh(f * c + i * g)
            d_h = d_h + d_states[k]
            d_c = d_c + d_h * o * (1 - now * now)
            d_gates[k] = np.concatenate(
                (d_c * g * i * (1 - i), d_c * c * f * (1 - f), d_h * now * o * (1 - o), d_c * i * (1 - g * g)), axis=1
            )
            d[f"{way}_rec"] += h.T @ d_gates[k]
            d_h, d_c = d_gates[k] @ self.p[f"{way}_rec"].T, d_c * f
        d[f"{way}_in"] += _summed_outer(x, d_gates)
        d[f"{way}_bias"] += d_gates.sum(axis=(0, 1))
        return d_gates @ self.p[f"{way}_in"].T

    def train(self, windows: np.ndarray, tags: np.ndarray, epochs: int = 10, batch: int = 64, rate: float = 0.01) -> float:
        """Adam over shuffled batches, the rate falling to zero; returns the last epoch's mean loss."""
        rng = np.random.default_rng(len(windows))
        mean = {k: np.zeros_like(v) for k, v in self.p.items()}
        square = {k: np.zeros_like(v) for k, v in self.p.items()}
        steps, turn, losses = epochs * (-(-len(windows) // batch)), 0, []
        for _ in range(epochs):
            losses = []
            for rows in np.array_split(rng.permutation(len(windows)), -(-len(windows) // batch)):
                loss, gradient = self.gradient(windows[rows], tags[rows])
                losses.append(loss)
                turn += 1
                size = np.sqrt(sum(float((g * g).sum()) for g in gradient.values()))
                for k, g in gradient.items():
                    g = g * min(1.0, 5 / (size + 1e-9))
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.999 * square[k] + 0.001 * g * g
                    step = mean[k] / (1 - 0.9**turn) / (np.sqrt(square[k] / (1 - 0.999**turn)) + 1e-8)
                    self.p[k] -= np.float32(rate * (1 - turn / (steps + 1))) * step.astype(np.float32)
        return float(np.mean(losses)) if losses else 0.0

"""A character-level bidirectional LSTM with a CRF on top, in numpy.

Texts are batches of equally long windows of character classes. The LSTM reads every window in both
directions and scores each tag at each character; the CRF adds a score for each pair of successive
tags, and the best tag sequence is decoded as a whole.
"""

import numpy as np

LETTERS = 97  # printable ASCII and one class for everything else


def characters(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32) - np.uint32(32)  # control characters wrap around
    return np.minimum(codes, LETTERS - 1).astype(np.uint8)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    most = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - most).sum(axis=axis)) + most.squeeze(axis)


def _aligned(*shape: int) -> np.ndarray:
    """Zeros that begin with a cache line, which makes arithmetic on them up to twice as fast."""
    size = int(np.prod(shape))
    room = np.zeros(size + 16, np.float32)
    start = -room.ctypes.data // room.itemsize % 16
    return room[start:start + size].reshape(shape)


class Tagger:
    """Tags characters 0 to ``tags`` - 1; all parameters are in ``self.p``."""

    def __init__(self, tags: int, hidden: int = 24, seed: int = 5):
        draw = np.random.default_rng(seed)
        self.hidden = hidden
        self.p = {"out": draw.normal(0, 0.1, (2 * hidden, tags)), "bias": np.zeros(tags),
                  "next": np.zeros((tags, tags))}
        for way in ("forward", "backward"):
            self.p[f"{way}_in"] = draw.normal(0, 0.3, (LETTERS, 4 * hidden))
            self.p[f"{way}_in"][:, hidden:2 * hidden] += 1  # remember at first
            self.p[f"{way}_back"] = draw.normal(0, hidden ** -0.5, (hidden, 4 * hidden))

    def _read(self, x: np.ndarray, way: str, kept: list | None = None) -> np.ndarray:
        """Hidden states (window, place, unit) of one direction."""
        n, length = x.shape
        hidden, k = np.zeros((n, length, self.hidden)), self.hidden
        h, c = np.zeros((n, k)), np.zeros((n, k))
        for t in range(length) if way == "forward" else range(length - 1, -1, -1):
            gates = self.p[f"{way}_in"][x[:, t]] + h @ self.p[f"{way}_back"]
            i, f, o = (_sigmoid(gates[:, j * k:(j + 1) * k]) for j in range(3))
            g, older = np.tanh(gates[:, 3 * k:]), (h, c)
            c = f * c + i * g
            h = o * np.tanh(c)
            hidden[:, t] = h
            if kept is not None:
                kept.append((t, i, f, o, g, c, *older))
        return hidden

    def _scores(self, x: np.ndarray, kept: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        states = np.concatenate([self._read(x, way, None if kept is None else kept.setdefault(way, []))
                                 for way in ("forward", "backward")], axis=2)
        return states @ self.p["out"] + self.p["bias"], states

    def decode(self, x: np.ndarray, sizes: np.ndarray | None = None) -> np.ndarray:
        """The best tag sequence of each window.

        With ``sizes``, which must not rise from one window to the next, only so many characters of each
        window are read, and the tags of the others are 0.
        """
        sizes = np.full(len(x), x.shape[1]) if sizes is None else sizes
        open_windows = np.searchsorted(-sizes, -np.arange(x.shape[1]))
        best, move = self._quick_scores(x, open_windows), self.p["next"].astype(np.float32)
        plain = np.ones(len(x), bool)  # windows in which the best way to tag 0 has been tag 0 so far
        for before, here in zip(best, best[1:]):
            n = here.shape[1]
            reached = (before[:, None, :n] + move[:, :, None]).max(axis=0)
            plain[:n] &= reached[0] == before[0, :n] + move[0, 0]
            here += reached
        for t in np.unique(sizes[sizes > 0]) - 1:
            ends = slice(open_windows[t + 1] if t + 1 < len(best) else 0, open_windows[t])
            plain[ends] &= best[t][:, ends].argmax(axis=0) == 0
        tags, others, after = np.zeros(x.shape, np.int8), np.flatnonzero(~plain), np.empty(0, np.int8)
        for t in range(len(best) - 1, -1, -1):
            windows = others[:np.searchsorted(others, open_windows[t])]
            paths = best[t][:, windows]
            paths[:, :len(after)] += np.take(move, after, axis=1)
            after = tags[windows, t] = paths.argmax(axis=0)
        return tags

    def _quick_scores(self, x: np.ndarray, open_windows: np.ndarray) -> list[np.ndarray]:
        """The scores of ``_scores`` as (tag, window) for each place, in single precision.

        At each place only the first ``open_windows`` are read. Each gate is an array of its own, (window,
        unit), so that all steps run over contiguous memory. A sigmoid is (1 + tanh of half its input) / 2;
        its last halving is left to what follows, so ``h`` is twice the hidden state.
        """
        k, letters_at = self.hidden, np.ascontiguousarray(x.T)
        scores = [np.repeat(self.p["bias"].astype(np.float32)[:, None], n, axis=1) for n in open_windows]
        rows = LETTERS * np.arange(4)[:, None]
        room = _aligned(2, 4 * k * len(x))
        for side, way in enumerate(("forward", "backward")):
            into, back = (np.ascontiguousarray(self.p[f"{way}_{name}"].reshape(-1, 4, k).transpose(1, 0, 2), np.float32)
                          for name in ("in", "back"))
            into[:3] *= 0.5
            back[:3] *= 0.5
            table, back = _aligned(4 * LETTERS, k), back * np.float32(0.5)
            table[:] = into.reshape(-1, k)
            out = self.p["out"][side * k:(side + 1) * k].T.astype(np.float32) * np.float32(0.5)
            hidden, cells = _aligned(len(x), k), _aligned(len(x), k)
            for t in range(len(scores)) if way == "forward" else range(len(scores) - 1, -1, -1):
                n = open_windows[t]
                h, c = hidden[:n], cells[:n]
                gates, letters = room[:, :4 * k * n].reshape(2, 4, n, k)
                np.matmul(h, back, out=gates)
                gates += table.take(letters_at[t, :n] + rows, axis=0, out=letters, mode="clip")
                np.tanh(gates, out=gates)
                gates[:3] += 1
                i, f, o, g = gates
                c *= f
                g *= i
                c += g
                c *= 0.5
                np.tanh(c, out=h)
                h *= o
                scores[t] += out @ h.T
        return scores

    def gradient(self, x: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood of the tags per window, and its gradient."""
        kept: dict = {}
        scores, states = self._scores(x, kept)
        n, length = x.shape
        ahead, behind = scores.copy(), np.zeros_like(scores)
        move = self.p["next"]
        for t in range(1, length):
            ahead[:, t] += _log_sum(ahead[:, t - 1, :, None] + move, 1)
            u = length - 1 - t
            behind[:, u] = _log_sum(move + (scores[:, u + 1] + behind[:, u + 1])[:, None, :], 2)
        total = _log_sum(ahead[:, -1], 1)
        slope = np.exp(ahead + behind - total[:, None, None])
        pairs = np.exp(ahead[:, :-1, :, None] + move + (scores + behind)[:, 1:, None, :]
                       - total[:, None, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:, :-1], tags[:, 1:]), 1)
        rows, places = np.arange(n)[:, None], np.arange(length)
        loss = total - scores[rows, places, tags].sum(axis=1) - move[tags[:, :-1], tags[:, 1:]].sum(axis=1)
        slope[rows, places, tags] -= 1
        slope /= n
        found = {"next": pairs / n, "bias": slope.sum(axis=(0, 1)),
                 "out": np.einsum("ntk,ntg->kg", states, slope)}
        into, k = slope @ self.p["out"].T, self.hidden
        for side, way in enumerate(("forward", "backward")):
            recurrent = self.p[f"{way}_back"]
            letters, back = np.zeros((LETTERS, 4 * k)), np.zeros_like(recurrent)
            dh, dc = np.zeros((n, k)), np.zeros((n, k))
            for t, i, f, o, g, c, h_old, c_old in reversed(kept[way]):
                dh = dh + into[:, t, side * k:(side + 1) * k]
                squashed = np.tanh(c)
                dc = dc + dh * o * (1 - squashed ** 2)
                gates = np.concatenate((dc * g * i * (1 - i), dc * c_old * f * (1 - f),
                                        dh * squashed * o * (1 - o), dc * i * (1 - g * g)), axis=1)
                np.add.at(letters, x[:, t], gates)
                back += h_old.T @ gates
                dh, dc = gates @ recurrent.T, dc * f
            found |= {f"{way}_in": letters, f"{way}_back": back}
        return float(loss.mean()), found

    def fit(self, x: np.ndarray, tags: np.ndarray, steps: int = 300, batch: int = 48,
            rate: float = 0.02, seed: int = 6) -> None:
        """Adam on random batches of the labelled windows, with a rate that falls to zero."""
        draw = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        for step in range(1, steps + 1):
            rows = draw.integers(0, len(x), batch)
            _, found = self.gradient(x[rows], tags[rows])
            for k, g in found.items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                self.p[k] -= rate * (1 - step / steps) * (mean[k] / (1 - 0.9 ** step)) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-8)

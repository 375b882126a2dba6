"""A small causal self-attention model over subword classes, in NumPy.

A class stands for one frequent subword or for several rare ones. The model predicts the next
class from the classes before it, in two steps: its group of classes, then the class within the
group. That takes two short sums per position where one over all classes would take a long one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

# Positions of a window, and by how many the next window is shifted. Each position is scored in
# the first window that holds it, so all but a text's first have at least WINDOW - SHIFT before them.
WINDOW, SHIFT = 32, 24
DIMENSIONS, GROUPS, MEMBERS = 16, 32, 32
CLASSES = GROUPS * MEMBERS

# Windows scored at once; windows of one training step over all texts, and its rate.
_BATCH, _STEP, _RATE = 1536, 384, 0.002


_MOST = np.float32(60)  # exponentials beyond it could overflow when added up
_ONES = np.ones(max(GROUPS, MEMBERS), np.float32)


def _shares(logits: np.ndarray) -> np.ndarray:
    np.minimum(logits, _MOST, out=logits)
    np.exp(logits, out=logits)
    logits /= (logits @ _ONES[: logits.shape[1]])[:, None]
    return logits


def _log_share(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the chosen column's share in each row's exponentials."""
    np.minimum(logits, _MOST, out=logits)
    own = np.take_along_axis(logits, chosen[:, None], 1)[:, 0]
    return own - np.log(np.exp(logits, out=logits) @ _ONES[: logits.shape[1]])


class CausalAttention:
    """One attention head with relative positions, and a direct path from the last class."""

    def __init__(self, seed: int = 3) -> None:
        random = np.random.default_rng(seed)
        shapes = {name: (CLASSES, DIMENSIONS) for name in ("query", "key", "value", "own")}
        shapes |= {"group": (DIMENSIONS, GROUPS), "member": (GROUPS, DIMENSIONS, MEMBERS)}
        self.weights = {name: random.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}
        zeros = {"group_bias": GROUPS, "member_bias": (GROUPS, MEMBERS), "distance": WINDOW}
        self.weights |= {name: np.zeros(shape, np.float32) for name, shape in zeros.items()}

    def _hidden(self, inputs: np.ndarray) -> tuple[np.ndarray, ...]:
        w = self.weights
        query, key, value = w["query"][inputs], w["key"][inputs], w["value"][inputs]
        scores = query @ key.transpose(0, 2, 1)
        scores += np.where(_BACK >= 0, w["distance"][_BACK], np.float32(-1e9))
        np.minimum(scores, _MOST, out=scores)
        np.exp(scores, out=scores)
        scores /= scores.sum(-1, keepdims=True)
        hidden = scores @ value
        hidden += w["own"][inputs]
        return query, key, value, scores, hidden

    def log_probabilities(self, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """Natural log probability of the counted targets of each window, added up."""
        w, found = self.weights, np.zeros(len(inputs))
        for i in range(0, len(inputs), _BATCH):
            window, at = np.nonzero(counted[i : i + _BATCH])
            hidden = self._hidden(inputs[i : i + _BATCH])[-1][window, at]
            group, member = np.divmod(targets[i : i + _BATCH][window, at], MEMBERS)
            logs = _log_share(hidden @ w["group"] + w["group_bias"], group)
            order = np.argsort(group, kind="stable")
            ends = np.cumsum(np.bincount(group, minlength=GROUPS)).tolist()
            for g, (a, b) in enumerate(zip([0, *ends], ends, strict=False)):
                if a < b:
                    own = order[a:b]
                    logs[own] += _log_share(hidden[own] @ w["member"][g] + w["member_bias"][g], member[own])
            found[i : i + _BATCH] = np.bincount(window, logs, len(inputs[i : i + _BATCH]))
        return found

    def _gradients(self, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        query, key, value, attention, hidden = self._hidden(inputs)
        window, at = np.nonzero(counted)
        flat, every = hidden[window, at], np.arange(len(at))
        group, member = np.divmod(targets[window, at], MEMBERS)
        d_group = _shares(flat @ w["group"] + w["group_bias"])
        d_group[every, group] -= 1
        d_group /= np.float32(max(1, len(at)))
        d_flat = d_group @ w["group"].T
        found = {"group": flat.T @ d_group, "group_bias": d_group.sum(0)}
        found |= {name: np.zeros_like(w[name]) for name in ("member", "member_bias")}
        order = np.argsort(group, kind="stable")
        ends = np.cumsum(np.bincount(group, minlength=GROUPS)).tolist()
        for g, (a, b) in enumerate(zip([0, *ends], ends, strict=False)):
            if a < b:
                own = order[a:b]
                d_member = _shares(flat[own] @ w["member"][g] + w["member_bias"][g])
                d_member[every[: b - a], member[own]] -= 1
                d_member /= np.float32(len(at))
                d_flat[own] += d_member @ w["member"][g].T
                found["member"][g], found["member_bias"][g] = flat[own].T @ d_member, d_member.sum(0)
        d_hidden = np.zeros_like(hidden)
        d_hidden[window, at] = d_flat
        d_scores = d_hidden @ value.transpose(0, 2, 1)
        d_scores -= (d_scores * attention).sum(-1, keepdims=True)
        d_scores *= attention
        back = d_scores.sum(0)
        found["distance"] = np.bincount(_BACK[_BACK >= 0], back[_BACK >= 0], WINDOW)
        gathered = [d_scores @ key, d_scores.transpose(0, 2, 1) @ query, attention.transpose(0, 2, 1) @ d_hidden, d_hidden]
        # Rows of the same class are added up side by side.
        classes = inputs.ravel().astype(np.uint16)
        order = np.argsort(classes, kind="stable")
        used, first = np.unique(classes[order], return_index=True)
        sums = np.add.reduceat(np.concatenate(gathered, axis=2).reshape(-1, 4 * DIMENSIONS)[order], first)
        for name, part in zip(("query", "key", "value", "own"), np.split(sums, 4, axis=1), strict=True):
            found[name] = np.zeros_like(w[name])
            found[name][used] = part
        return found

    def start(self, inputs: np.ndarray, targets: np.ndarray, counted: np.ndarray, steps: int = 700, size: int = 96) -> None:
        """Fit new weights to random batches of windows; ``counted`` marks the positions that are scored."""
        random, adam = np.random.default_rng(4), _Adam(self.weights)
        for step in range(1, steps + 1 if len(inputs) else 1):
            rows = random.integers(0, len(inputs), size)
            adam.step(self._gradients(inputs[rows], targets[rows], counted[rows]), 0.02 * (1 - step / (steps + 1)))

    def learn(self, parts: Iterable[tuple[np.ndarray, ...]]) -> int:
        """Go on from the present weights, once through all windows; returns how many targets counted."""
        random, adam, n = np.random.default_rng(5), _Adam(self.weights), 0
        for inputs, targets, counted in parts:
            order = random.permutation(len(inputs))
            for rows in np.array_split(order, -(-len(order) // _STEP)):
                adam.step(self._gradients(inputs[rows], targets[rows], counted[rows]), _RATE)
            n += int(counted.sum())
        return n


class _Adam:
    """Changes weights in place by the Adam rule."""

    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.weights, self.steps = weights, 0
        self.first = {name: np.zeros_like(x) for name, x in weights.items()}
        self.second = {name: np.zeros_like(x) for name, x in weights.items()}

    def step(self, gradients: dict[str, np.ndarray], rate: float) -> None:
        self.steps += 1
        for name, g in gradients.items():
            first, second = self.first[name], self.second[name]
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            change = first / (1 - 0.9**self.steps) / (np.sqrt(second / (1 - 0.99**self.steps)) + 1e-8)
            self.weights[name] -= (rate * change).astype(np.float32)


_BACK = np.arange(WINDOW)[:, None] - np.arange(WINDOW)[None, :]


def text_windows(
    classes: np.ndarray, bounds: np.ndarray, drawn: Callable[[int], np.ndarray] | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets, which positions count, and the text of each window.

    Text i is ``classes[bounds[i]:bounds[i + 1]]``; its first class is only context. Every other
    class is a target that counts in exactly one window. ``drawn`` may choose among n windows.
    """
    targets = np.diff(bounds) - 1
    count = 1 + np.maximum(0, -(-(targets - WINDOW) // SHIFT))
    text = np.repeat(np.arange(len(targets)), count)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    if drawn:
        chosen = drawn(len(text))
        text, nth = text[chosen], nth[chosen]
    at = nth[:, None] * SHIFT + np.arange(WINDOW)
    counted = (at < targets[text][:, None]) & ((nth == 0)[:, None] | (np.arange(WINDOW) >= WINDOW - SHIFT))
    at = np.minimum(at, targets[text][:, None] - 1) + bounds[text][:, None]
    return classes[at], classes[at + 1], counted, text

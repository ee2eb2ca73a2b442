"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads a batch of windows of word features, shaped (steps, windows, inputs);
feature 0 is 1 for a word and 0 for padding. It returns one logit per window.
"""

from __future__ import annotations

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def start(inputs: int, hidden: int, seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
    one = lambda: {"wx": draw(inputs, 3 * hidden), "wh": draw(hidden, 3 * hidden), "b": np.zeros(3 * hidden, np.float32)}
    return {**{f"{side}_{k}": v for side in ("f", "b") for k, v in one().items()},
            "attend": draw(2 * hidden), "out": draw(2 * hidden), "bias": np.zeros(1, np.float32)}


def _run(x: np.ndarray, p: dict[str, np.ndarray], side: str, keep: list | None) -> np.ndarray:
    """Hidden states of one direction, in the order of ``x``."""
    wx, wh, b = (p[f"{side}_{k}"] for k in ("wx", "wh", "b"))
    size = len(wh)
    h = np.zeros((x.shape[1], size), np.float32)
    states = np.empty((*x.shape[:2], size), np.float32)
    for t in range(len(x)) if side == "f" else range(len(x) - 1, -1, -1):
        fed, back = x[t] @ wx + b, h @ wh
        gates = _sigmoid(fed[:, :2 * size] + back[:, :2 * size])
        update, reset = gates[:, :size], gates[:, size:]
        new = np.tanh(fed[:, 2 * size:] + reset * back[:, 2 * size:])
        if keep is not None:
            keep.append((t, h, update, reset, new, back[:, 2 * size:]))
        h = new + update * (h - new)
        states[t] = h
    return states


def _pool(states: np.ndarray, x: np.ndarray, p: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    score = states @ p["attend"] - 1e4 * (1 - x[:, :, 0])
    share = np.exp(score - score.max(axis=0))
    share /= share.sum(axis=0)
    return share, np.einsum("tb,tbh->bh", share, states)


def logits(x: np.ndarray, p: dict[str, np.ndarray]) -> np.ndarray:
    states = np.concatenate((_run(x, p, "f", None), _run(x, p, "b", None)), axis=2)
    return _pool(states, x, p)[1] @ p["out"] + p["bias"]


def gradients(x: np.ndarray, y: np.ndarray, weight: np.ndarray, p: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Gradients of the weighted mean logistic loss."""
    kept = {"f": [], "b": []}
    states = np.concatenate([_run(x, p, side, kept[side]) for side in ("f", "b")], axis=2)
    share, pooled = _pool(states, x, p)
    error = ((_sigmoid(pooled @ p["out"] + p["bias"]) - y) * weight / weight.sum()).astype(np.float32)
    g = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
    d_pooled = error[:, None] * p["out"]
    d_share = np.einsum("tbh,bh->tb", states, d_pooled)
    d_score = share * (d_share - (share * d_share).sum(axis=0))
    g["attend"] = np.einsum("tb,tbh->h", d_score, states)
    d_states = share[:, :, None] * d_pooled + d_score[:, :, None] * p["attend"]
    size = states.shape[2] // 2
    for side, part in (("f", slice(0, size)), ("b", slice(size, None))):
        wh = p[f"{side}_wh"]
        gx, gh, gb = np.zeros_like(p[f"{side}_wx"]), np.zeros_like(wh), np.zeros_like(p[f"{side}_b"])
        dh = np.zeros((x.shape[1], size), np.float32)
        for t, before, update, reset, new, back in reversed(kept[side]):
            dh = dh + d_states[t][:, part]
            d_new = dh * (1 - update) * (1 - new * new)
            d_update = dh * (before - new) * update * (1 - update)
            d_reset = d_new * back * reset * (1 - reset)
            fed = np.concatenate((d_update, d_reset, d_new), axis=1)
            fed_back = np.concatenate((d_update, d_reset, d_new * reset), axis=1)
            gx += x[t].T @ fed
            gh += before.T @ fed_back
            gb += fed.sum(axis=0)
            dh = dh * update + fed_back @ wh.T
        g |= {f"{side}_wx": gx, f"{side}_wh": gh, f"{side}_b": gb}
    return g


def fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, hidden: int, steps: int = 300, batch: int = 256, rate: float = 0.02, seed: int = 0) -> dict[str, np.ndarray]:
    """Train on (steps, windows, inputs) with Adam, in ``steps`` batches and at a falling rate."""
    p = start(x.shape[2], hidden, seed)
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    rng = np.random.default_rng(seed)
    order = np.zeros(0, np.int64)
    for step in range(1, steps + 1):
        if len(order) < batch:
            order = np.concatenate((order, rng.permutation(len(y))))
        some, order = order[:batch], order[batch:]
        for k, g in gradients(x[:, some], y[some], weight[some], p).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.001 * (g * g - second[k])
            move = (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
            p[k] = (p[k] - rate * (1 - (step - 1) / steps) * move).astype(np.float32)
    return p

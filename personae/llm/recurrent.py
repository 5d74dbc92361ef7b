"""A gated recurrent language model in numpy.

The next word is predicted in two steps, first its class and then the word
within the class, so that a step costs two small softmaxes instead of one over
all words.  Frequent words have weights of their own.  All others are in class
0, at the leaves of a tree with ``LEVELS`` levels: a word is found by one small
softmax a level, and its weights are put together from those of its digits on
the way, so that the vocabulary can grow without an end.  Texts run
side by side in lanes; the state is carried from window to window until a
text ends, and gradients stop at the start of a window.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

STATE = 16
WINDOW = 32
LANES = 128
RATE = 0.1
LEVELS = 4
KEPT_BYTES = 31 << 20
CACHED = 1 << 13
SAFE_EXPONENT = 80  # the exponential of a 32-bit float is neither zero nor infinite up to here


class Shape(NamedTuple):
    """Words by falling count, the first word of each class after class 0, and the branches of a node in its tree.

    A number from ``words`` on is a leaf of the tree.
    """

    words: int
    firsts: tuple[int, ...]
    branches: int = 1

    @property
    def sizes(self) -> list[tuple[str, tuple[int, ...]]]:
        classes = len(self.firsts) + 1
        return [("inputs", (self.words + 1 + 2 * self.branches ** 2, 3 * STATE)), ("recurrent", (STATE, 3 * STATE)),
                ("classes", (STATE + 1, classes)), ("outputs", (STATE + 1, self.words)),
                ("levels", (LEVELS, STATE + 1, self.branches))]


def classes_of(counts: np.ndarray, classes: int, branches: int = 1) -> Shape:
    """Classes with about equal counts, so that frequent words have small ones."""
    share = (np.cumsum(counts) - counts) / max(1, counts.sum())
    firsts = np.minimum(np.searchsorted(share, np.arange(classes) / classes), len(counts) - 1)
    return Shape(len(counts), tuple(np.unique(firsts).tolist()), branches)


def tree_of(totals: np.ndarray, branches: int) -> list[np.ndarray]:
    """Logarithms of the counts below each branch, a row for each node, level by level."""
    return [np.log(totals.reshape(branches ** (level + 1), -1).sum(axis=1)).astype(np.float32).reshape(-1, branches)
            for level in range(LEVELS)]


def unpack(shape: Shape, flat: np.ndarray) -> dict[str, np.ndarray]:
    parts, at = {}, 0
    for name, size in shape.sizes:
        n = int(np.prod(size))
        parts[name] = flat[at:at + n].reshape(size)
        at += n
    return parts


def new_model(shape: Shape, counts: np.ndarray, unknown: int) -> np.ndarray:
    """Small random weights, and biases that give each word its share of the corpus."""
    flat = np.random.default_rng(0).normal(0, 0.1, sum(int(np.prod(s)) for _, s in shape.sizes)).astype(np.float32)
    p = unpack(shape, flat)
    p["outputs"][-1] = np.log(counts)
    p["classes"][-1] = np.log([max(1, unknown), *np.add.reduceat(counts, shape.firsts)])
    p["levels"][:, -1] = 0
    return flat


def lanes(texts: list[np.ndarray], width: int = LANES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, text numbers (-1: none) and active lanes by step; longer lanes come first.

    Within a lane texts stand in random order, or training would end on the
    short ones alone.
    """
    heap = [[] for _ in range(max(1, min(width, len(texts))))]
    loads = np.zeros(len(heap), np.int64)
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        lane = int(loads.argmin())
        heap[lane].append(i)
        loads[lane] += len(texts[i])
    for lane in heap:
        np.random.default_rng(len(lane)).shuffle(lane)
    order = np.argsort(-loads, kind="stable")
    words = np.zeros((int(loads.max()), len(heap)), np.int64)
    owner = np.full(words.shape, -1, np.int32)
    for column, lane in enumerate(order):
        if heap[lane]:
            words[:loads[lane], column] = np.concatenate([texts[i] for i in heap[lane]])
            owner[:loads[lane], column] = np.repeat(heap[lane], [len(texts[i]) for i in heap[lane]])
    return words, owner, (owner >= 0).sum(axis=1)


def _softmax_step(x: np.ndarray, weights: np.ndarray, target: np.ndarray,
                  grads: np.ndarray | None, prior: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probabilities of the targets, and the gradient for ``x`` when training.

    ``x`` has a row for each target; its last column is all ones, for the biases.
    """
    scores = x @ weights
    if prior is not None:
        scores += prior
    if max(scores.max(), -scores.min()) > SAFE_EXPONENT:
        scores -= scores.max(axis=1, keepdims=True)
    flat, width = scores.reshape(-1), scores.shape[1]
    at = np.arange(0, len(flat), width) + target
    picked = flat[at]
    np.exp(scores, out=scores)
    total = scores @ np.ones(width, np.float32)
    if grads is None:
        return picked - np.log(total), None
    scores *= (1 / total)[:, None]
    flat[at] -= 1
    grads += x.T @ scores
    return picked - np.log(total), scores @ weights[:-1].T


def _order(keys: np.ndarray) -> np.ndarray:
    """Stable order of keys from 0 on; numpy sorts short integers many times faster."""
    return np.argsort(keys.astype(np.min_scalar_type(int(keys.max(initial=0)))), kind="stable")


def _add_rows(total: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each column of ``values`` to its row of ``total``; rows may repeat."""
    for column, v in zip(total.T, values, strict=True):
        np.add.at(column, rows, v)


def _descend(flat: np.ndarray, grads: np.ndarray, squares: np.ndarray) -> None:
    """One step against ``grads``, in parts that stay in the processor's cache."""
    for start in range(0, len(flat), CACHED):
        part = slice(start, start + CACHED)
        squares[part] += grads[part] * grads[part]
        flat[part] -= RATE * grads[part] / np.sqrt(squares[part] + 1e-8)


def run_window(shape: Shape, tree: list[np.ndarray], p: dict, g: dict | None, state: np.ndarray, before: np.ndarray,
               words: np.ndarray, fresh: np.ndarray, live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One window of all active lanes: log-probabilities of ``words`` and the state after them.

    ``before`` is the word before each of ``words``, -1 where a text starts,
    which ``fresh`` marks too.  With ``g``, gradients of the summed loss are
    added to it.
    """
    steps, width = words.shape
    # The start of a text has the row after the words; a leaf has one row for
    # the upper half of its digits and one for the lower half.
    flat, pairs = before.ravel(), shape.branches ** 2
    leaves = np.flatnonzero(flat >= shape.words)
    upper, lower = np.divmod(flat[leaves] - shape.words, pairs)
    lower += shape.words + 1 + pairs
    places = np.where(flat < 0, shape.words, flat)
    places[leaves] = upper + shape.words + 1
    inputs = p["inputs"][places]
    inputs[leaves] += p["inputs"][lower]
    # Lanes come last from here on, so that each operation runs along them.
    inputs = np.ascontiguousarray(inputs.reshape(steps, width, -1).transpose(0, 2, 1))
    keep, starts = (~fresh).astype(np.float32), fresh.any(axis=1).tolist()
    old, new, n, a = (np.empty((steps, STATE, width), np.float32) for _ in range(4))
    gates = np.empty((steps, 2 * STATE, width), np.float32)
    z, r = gates[:, :STATE], gates[:, STATE:]
    for t in range(steps):
        np.multiply(state, keep[t], out=old[t])
        into = p["recurrent"].T @ old[t]
        # A sigmoid, as a hyperbolic tangent.
        np.add(inputs[t, :2 * STATE], into[:2 * STATE], out=gates[t])
        gates[t] *= 0.5
        np.tanh(gates[t], out=gates[t])
        gates[t] *= 0.5
        gates[t] += 0.5
        a[t] = into[2 * STATE:]
        np.tanh(inputs[t, 2 * STATE:] + r[t] * a[t], out=n[t])
        state = new[t]
        np.subtract(old[t], n[t], out=state)
        state *= z[t]
        state += n[t]
    # Words of one class stand together.
    at = np.flatnonzero(live.ravel())
    target = words.ravel()[at]
    label = np.where(target < shape.words, np.searchsorted(shape.firsts, target, side="right"), 0)
    order = _order(label)
    at, target, label = at[order], target[order], label[order]
    hidden = np.ones((len(at), STATE + 1), np.float32)
    hidden[:, :-1] = new.transpose(0, 2, 1).reshape(-1, STATE)[at]
    logp, back = _softmax_step(hidden, p["classes"], label, g and g["classes"])
    bounds = np.searchsorted(label, np.arange(len(shape.firsts) + 2))
    for c, (first, last) in enumerate(zip(shape.firsts, (*shape.firsts[1:], shape.words), strict=True), 1):
        rows = slice(bounds[c], bounds[c + 1])
        if rows.start < rows.stop and last - first > 1:
            more, dx = _softmax_step(hidden[rows], p["outputs"][:, first:last], target[rows] - first,
                                     g and g["outputs"][:, first:last])
            logp[rows] += more
            if g is not None:
                back[rows] += dx
    rows = slice(0, bounds[1])
    if rows.stop and shape.branches > 1:
        leaf = target[rows] - shape.words
        for level, prior in enumerate(tree):
            node, digit = np.divmod(leaf // shape.branches ** (LEVELS - 1 - level), shape.branches)
            more, dx = _softmax_step(hidden[rows], p["levels"][level], digit, g and g["levels"][level],
                                     prior[node])
            logp[rows] += more
            if g is not None:
                back[rows] += dx
    out = np.zeros(steps * width, np.float32)
    out[at] = logp
    if g is not None:
        dnew = np.zeros((steps * width, STATE), np.float32)
        dnew[at] = back
        dnew = np.ascontiguousarray(dnew.reshape(steps, width, STATE).transpose(0, 2, 1))
        to_n, to_z, to_r = (1 - z) * (1 - n * n), (old - n) * z * (1 - z), a * r * (1 - r)
        dinputs, dinto = np.empty((3 * STATE, steps, width), np.float32), np.empty_like(inputs)
        dh = np.zeros((STATE, width), np.float32)
        for t in reversed(range(steps)):
            d = np.add(dnew[t], dh, out=dnew[t])
            dn = np.multiply(d, to_n[t], out=dinputs[2 * STATE:, t])
            np.multiply(d, to_z[t], out=dinto[t, :STATE])
            np.multiply(dn, to_r[t], out=dinto[t, STATE:2 * STATE])
            np.multiply(dn, r[t], out=dinto[t, 2 * STATE:])
            d *= z[t]
            d += p["recurrent"] @ dinto[t]
            dh = np.multiply(d, keep[t], out=d) if starts[t] else d
        dinputs[:2 * STATE] = dinto[:, :2 * STATE].transpose(1, 0, 2)
        g["recurrent"] += (old @ dinto.transpose(0, 2, 1)).sum(axis=0)
        dinputs = dinputs.reshape(3 * STATE, -1)
        _add_rows(g["inputs"], places, dinputs)
        _add_rows(g["inputs"], lower, dinputs[:, leaves])
    return out.reshape(steps, width), state


def run_texts(shape: Shape, tree: list[np.ndarray], flat: np.ndarray, texts: list[np.ndarray],
              squares: np.ndarray | None = None) -> np.ndarray:
    """Natural log-probability of every text, each an array of word numbers.

    A word in the tree counts as its leaf.  With ``squares``, the running sums
    of squared gradients, ``flat`` is trained on the way.
    """
    found = np.zeros(len(texts))
    if not texts:
        return found
    # The allocator keeps freed memory up to twice the largest block it has
    # seen freed.  Without this one it would return and fetch every window's arrays.
    np.empty(KEPT_BYTES, np.uint8)
    words, owner, active = lanes(texts)
    fresh = np.diff(owner, axis=0, prepend=np.full((1, owner.shape[1]), -1)) != 0
    before = np.where(fresh, -1, np.vstack([words[:1], words[:-1]]))
    p, state = unpack(shape, flat), np.zeros((STATE, words.shape[1]), np.float32)
    # Scores do not depend on the length of a window, and long ones take less time.
    window = 4 * WINDOW if squares is None else WINDOW
    for start in range(0, len(words), window):
        part, width = slice(start, start + window), int(active[start])
        grads = None if squares is None else np.zeros_like(flat)
        logp, state = run_window(shape, tree, p, None if grads is None else unpack(shape, grads), state[:, :width],
                                 before[part, :width], words[part, :width], fresh[part, :width],
                                 owner[part, :width] >= 0)
        live = owner[part, :width]
        found += np.bincount(live[live >= 0], logp[live >= 0], minlength=len(texts))
        if grads is not None:
            grads /= WINDOW * words.shape[1]  # windows with few texts left count less
            _descend(flat, grads, squares)
    return found

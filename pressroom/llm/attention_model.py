"""A small causal self-attention language model in numpy.

The model predicts the next subword.  Counts of subword pairs over the whole
corpus give a first distribution, from the last subword alone.  Attention over
the subwords before it then shifts probability between classes of subwords:

    P(next | context) = P(next | last) * e(shift[class of next]) / Z

with Z summed over the classes, so that everything adds up to one.  ``e`` is
(1 + x/8)^8, an exponential in all that matters here, at a fifth of its cost.
The parameters are few enough to be trained in many tasks at once and averaged.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

WIDTH = 16
HIDDEN = 32
CLASSES = 32
# A window is CONTEXT subwords that were scored before and NEW ones that it scores.
CONTEXT = 16
NEW = 16
LENGTH = CONTEXT + NEW
# Windows per training step, at first and at most.
FIRST_BATCH, LAST_BATCH = 16, 256

# A class is never made less likely than by e(LEAST_SHIFT), so no probability becomes zero.
LEAST_SHIFT = -6.0

# Rows multiplied at once.
_PIECE = 256
_SCALE = WIDTH ** -0.5

Params = dict[str, np.ndarray]
_MASK = np.where(np.tril(np.ones((LENGTH, LENGTH), dtype=bool)), np.float32(0), np.float32(-1e9))  # e is 0 below -8
_BACK = np.maximum(np.arange(LENGTH)[:, None] - np.arange(LENGTH)[None, :], 0)  # steps back from row to column


def pair_distribution(pairs: np.ndarray, discount: float = 0.75) -> np.ndarray:
    """P(next | last) from a square table of counts, interpolated with how many subwords each follows."""
    seen = (pairs > 0).sum(axis=0) + 0.05
    lower = seen / seen.sum()
    total = np.maximum(pairs.sum(axis=1, keepdims=True), 1e-9)
    taken = np.where(pairs > 0, np.minimum(pairs, discount), 0).sum(axis=1, keepdims=True)
    known = (np.maximum(pairs - discount, 0) + taken * lower) / total
    return np.where(pairs.sum(axis=1, keepdims=True) > 0, known, lower)


def classes_of(pairs: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """A class for each subword and first embeddings, from what stands before and after it."""
    rng = np.random.default_rng(seed)
    profile = np.log1p(np.concatenate([pairs, pairs.T], axis=1).astype(np.float32))
    profile -= profile.mean(axis=1, keepdims=True)
    profile /= np.linalg.norm(profile, axis=1, keepdims=True) + 1e-6
    basis = np.linalg.qr(profile.T @ (profile @ (profile.T @ rng.standard_normal((len(profile), WIDTH + 8)).astype(np.float32))))[0]
    left, scale, _ = np.linalg.svd(profile @ basis, full_matrices=False)
    vectors = (left * scale)[:, :WIDTH]
    often = np.argsort(-pairs.sum(axis=0), kind="stable")
    centres = vectors[often[:CLASSES]].copy()
    for _ in range(12):
        near = np.argmax(vectors @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)
        for c in range(min(CLASSES, len(centres))):
            if (near == c).any():
                centres[c] = vectors[near == c].mean(axis=0)
    return near, (vectors / (vectors.std() + 1e-6) / 2).astype(np.float32)


def first_params(embeddings: np.ndarray, seed: int = 0) -> Params:
    rng = np.random.default_rng(seed)
    matrix = lambda a, b, scale=1.0: (rng.standard_normal((a, b)) * scale / np.sqrt(a)).astype(np.float32)
    return {"embed": embeddings, "query": matrix(WIDTH, WIDTH), "key": matrix(WIDTH, WIDTH), "value": matrix(WIDTH, WIDTH),
            "back": np.zeros(LENGTH, np.float32), "mix": matrix(3 * WIDTH, HIDDEN), "bias": np.zeros(HIDDEN, np.float32),
            "out": np.zeros((HIDDEN, CLASSES), np.float32)}


def windows(ids: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inputs, targets and a mask of the targets to score, for one text (its end included).

    Each target is scored in exactly one window; ``end`` stands before the
    text and fills up the last window.
    """
    n = max(1, -(-len(ids) // NEW))
    line = np.full(CONTEXT + 1 + n * NEW, end, dtype=ids.dtype)
    line[CONTEXT + 1:CONTEXT + 1 + len(ids)] = ids
    scored = np.zeros((n, LENGTH), dtype=bool)
    scored[:, CONTEXT:] = True
    scored[-1, LENGTH + len(ids) - n * NEW:] = False
    # Windows overlap in memory as they do in the text.
    x, y = (np.ndarray(scored.shape, line.dtype, line, at * line.itemsize, (NEW * line.itemsize, line.itemsize)) for at in (0, 1))
    return x, y, scored


def _eighth_power(x: np.ndarray) -> np.ndarray:
    y = np.square(x)
    np.square(y, out=y)
    return np.square(y, out=y)


def _at_least(x: np.ndarray, least: float) -> np.ndarray:
    """``x``, overwritten, with no value below ``least``: numpy is faster with a row of limits for each window than with a number."""
    rows = x.reshape(len(x), -1)
    np.maximum(rows, np.full(rows.shape[1], least, np.float32), out=rows)
    return x


def _flat(m: np.ndarray) -> np.ndarray:
    """One row for each position."""
    return m.reshape(-1, m.shape[-1])


def _pieces(m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows of ``m`` as a stack of pieces, which the processor multiplies faster than one tall matrix, and the rest."""
    rows = _flat(m)
    whole = len(rows) - len(rows) % _PIECE
    return rows[:whole].reshape(-1, _PIECE, rows.shape[1]), rows[whole:]


def _times(m: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``m @ weights``"""
    out, weights = np.empty((*m.shape[:-1], weights.shape[1]), np.float32), np.ascontiguousarray(weights)
    for part, into in zip(_pieces(m), _pieces(out)):
        np.matmul(part, weights, out=into)
    return out


def _of_weights(m: np.ndarray, d: np.ndarray) -> np.ndarray:
    """Gradient of the weights in ``m @ weights``, from that of the product."""
    (stack, rest), (d_stack, d_rest) = _pieces(m), _pieces(d)
    return (stack.transpose(0, 2, 1) @ d_stack).sum(axis=0) + rest.T @ d_rest


def projected(p: Params) -> Params:
    """What the linear layers make of each subword, so that a window only looks it up.

    ``last`` holds the query and what the hidden layer gets from the subword itself.  The query
    and ``back`` (a row for each key) give 1 + x/8 for attention x, of which e(x) is the eighth power.
    ``pair`` holds key, value and a one, whose weighted sum is the total of the weights.
    """
    now, before = p["mix"][:WIDTH], p["mix"][WIDTH:2 * WIDTH]
    last = _times(p["embed"], np.concatenate([p["query"] * np.float32(_SCALE / 8), now], axis=1))
    last[:, WIDTH:] += p["bias"]
    pair = np.ones((len(last), 2 * WIDTH + 1), np.float32)
    pair[:, :-1] = _times(p["embed"], np.concatenate([p["key"], p["value"]], axis=1))
    return {"last": last, "back": np.ascontiguousarray((1 + (p["back"][_BACK] + _MASK) / 8).T), "before": _times(p["embed"], before), "pair": pair}


def _forward(p: Params, table: Params, x: np.ndarray) -> tuple[np.ndarray, tuple]:
    """1 + shift/8 of each class at the positions from CONTEXT on, and what the backward pass needs.

    Attention has a row for each key and a column for each query.
    """
    last = table["last"].take(x[:, CONTEXT:], axis=0)
    pair = table["pair"].take(x, axis=0)
    k, v = pair[..., :WIDTH], pair[..., WIDTH:]
    slope = k @ np.ascontiguousarray(last[..., :WIDTH].transpose(0, 2, 1))
    slope += table["back"][:, CONTEXT:]
    np.clip(slope, np.float32(1e-3), np.float32(6), out=slope)  # x up to 40; 1e-3 to the eighth power is nothing, but can be divided by
    a = _eighth_power(slope)
    attended = a.transpose(0, 2, 1) @ v
    total = attended[..., WIDTH:] + np.float32(1e-9)
    attended = attended[..., :WIDTH] / total
    hidden = _times(attended, p["mix"][2 * WIDTH:])
    hidden += last[..., WIDTH:]
    hidden += table["before"].take(x[:, CONTEXT - 1:-1], axis=0)
    _at_least(hidden, 0)
    shift = _times(hidden, p["out"] * np.float32(1 / 8))
    shift += np.float32(1)
    return _at_least(shift, 1 + LEAST_SHIFT / 8), (last[..., :WIDTH], k, v, a, total, slope, attended, hidden)


class Scorer:
    """Fixed tables (pair distribution and classes) with the trained parameters."""

    def __init__(self, pairs: np.ndarray, of_class: np.ndarray):
        self.of_class = of_class
        distribution = pair_distribution(pairs.astype(np.float64))
        members = np.zeros((len(of_class), CLASSES))
        members[np.arange(len(of_class)), of_class] = 1
        self.by_class = (distribution @ members).astype(np.float32)
        self.log_pair = np.log(distribution).astype(np.float32)

    def log_probability(self, p: Params, table: Params, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each target from position CONTEXT on; ``table``: ``projected(p)``."""
        x = x.astype(np.intp)
        last, target = x[:, CONTEXT:].ravel(), y[:, CONTEXT:].ravel()
        weight = _flat(_eighth_power(_forward(p, table, x)[0]))
        chosen = weight[np.arange(len(weight)), self.of_class[target]]
        chosen /= np.einsum("tc,tc->t", weight, self.by_class.take(last, axis=0))
        return (self.log_pair[last, target] + np.log(chosen)).reshape(len(x), -1)

    def gradient(self, p: Params, x: np.ndarray, y: np.ndarray, scored: np.ndarray) -> Params:
        """Gradient of the mean negative log-probability of the scored targets, all from position CONTEXT on."""
        x = x.astype(np.intp)
        shift_slope, (q, k, v, a, total, slope, attended, hidden) = _forward(p, projected(p), x)
        share = scored[:, CONTEXT:].ravel() * np.float32(1 / max(np.count_nonzero(scored), 1))
        d = _eighth_power(shift_slope)
        rows = _flat(d)
        rows *= self.by_class.take(x[:, CONTEXT:].ravel(), axis=0)
        rows *= (share / (rows @ np.ones(CLASSES, np.float32)))[:, None]
        d.ravel()[np.arange(0, d.size, CLASSES) + self.of_class[y[:, CONTEXT:].ravel()]] -= share
        d /= shift_slope
        if shift_slope.min() <= 1 + LEAST_SHIFT / 8:
            d *= shift_slope > 1 + LEAST_SHIFT / 8
        now, before, mixed = p["mix"][:WIDTH], p["mix"][WIDTH:2 * WIDTH], p["mix"][2 * WIDTH:]
        dh = _times(d, p["out"].T)
        dh *= hidden > 0
        d_sums = np.empty((*total.shape[:2], WIDTH + 1), np.float32)  # of the values and of the ones
        d_attended = np.divide(_times(dh, mixed.T), total, out=d_sums[..., :WIDTH])
        np.negative(np.einsum("btc,btc->bt", d_attended, attended), out=d_sums[..., WIDTH])
        da = v @ np.ascontiguousarray(d_sums.transpose(0, 2, 1))
        da *= a
        da /= slope
        # The looked-up query is scaled, so its gradient and that of the key are scaled back.
        dq = da.transpose(0, 2, 1) @ k
        d_pair = np.empty((*x.shape, 2 * WIDTH), np.float32)
        np.matmul(da, q, out=d_pair[..., :WIDTH])
        np.matmul(a, d_attended, out=d_pair[..., WIDTH:])
        e, e_now, e_before = (p["embed"].take(at, axis=0) for at in (x, x[:, CONTEXT:], x[:, CONTEXT - 1:-1]))
        of_pair = _of_weights(e, d_pair)
        de = _times(d_pair, np.concatenate([p["key"] * np.float32(8), p["value"]], axis=1).T)
        de[:, CONTEXT:] += _times(dq, p["query"].T * np.float32(_SCALE))
        de[:, CONTEXT:] += _times(dh, now.T)
        de[:, CONTEXT - 1:-1] += _times(dh, before.T)
        # Summed column by column, so that the sums stay in the processor's nearest memory.
        of_embed = [np.bincount(x.ravel(), column, len(p["embed"])) for column in np.ascontiguousarray(_flat(de).T, np.float64)]
        return {"out": _of_weights(hidden, d), "bias": np.ones(len(_flat(dh)), np.float32) @ _flat(dh), "query": _of_weights(e_now, dq) * np.float32(_SCALE),
                "key": of_pair[:, :WIDTH] * np.float32(8), "value": of_pair[:, WIDTH:],
                "mix": np.concatenate([_of_weights(m, dh) for m in (e_now, e_before, attended)]),
                "back": np.bincount(_BACK[CONTEXT:].T.ravel(), da.sum(axis=0).ravel(), LENGTH).astype(np.float32),
                "embed": np.ascontiguousarray(np.array(of_embed, np.float32).T)}


def train(scorer: Scorer, p: Params, blocks: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]], rate: float = 4e-3) -> tuple[Params, int]:
    """One pass of Adam over all windows of the blocks, in the order given, and how many there were.

    Steps take more windows the more were seen, from ``FIRST_BATCH`` to
    ``LAST_BATCH``: late steps want a steadier gradient, not a new direction.
    """
    p = {k: v.copy() for k, v in p.items()}
    m, s = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    steps = seen = 0
    for x, y, scored in blocks:
        at = 0
        while at < len(x):
            part = slice(at, at + min(LAST_BATCH, FIRST_BATCH + seen // 64))
            gradient = scorer.gradient(p, x[part], y[part], scored[part])
            steps, seen, at = steps + 1, seen + len(x[part]), part.stop
            slower = rate * min(1, steps / 20) / np.sqrt(1 + steps / 100)
            for name, g in gradient.items():
                m[name] += 0.1 * (g - m[name])
                s[name] += 0.01 * (g * g - s[name])
                p[name] -= slower * m[name] / (1 - 0.9 ** steps) / (np.sqrt(s[name] / (1 - 0.99 ** steps)) + 1e-8)
    return p, seen

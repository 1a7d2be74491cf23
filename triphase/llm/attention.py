"""A small causal self-attention language model over subword ids, in numpy.

Texts are cut into blocks. A block's pieces attend to themselves, to earlier
pieces of their block and to the whole block before it, so windows of two
blocks overlap and each scores the pieces of its second half, once. A piece
has its own query, key, value and direct vector; the next one is predicted
class first and then within its class, which costs two small softmaxes
instead of one over the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK = 16
HEADS, KEY_SIZE, VALUE_SIZE = 2, 8, 32
_WIDTH = HEADS * VALUE_SIZE
_BOUND = 40  # of logits: far beyond what training reaches, and safe to take exponentials of
_CHUNK = 1024  # windows computed at once, so that they stay in the cache
_ADDED = 1 << 15  # numbers added up at once, for the same reason


class AttentionModel:
    """Weights for ``classes`` times ``per_class`` pieces; the last id starts and ends every text."""

    def __init__(self, classes: int, per_class: int, seed: int = 0):
        rng, pieces = np.random.default_rng(seed), classes * per_class
        self.classes, self.per_class, self.end = classes, per_class, pieces - 1
        shapes = {"query": (pieces, HEADS * KEY_SIZE), "key": (pieces, HEADS * KEY_SIZE), "value": (pieces, _WIDTH),
                  "direct": (pieces, _WIDTH), "to_class": (_WIDTH, classes), "to_piece": (classes, _WIDTH, per_class)}
        self.weights = {k: rng.normal(0, 0.2, v).astype(np.float32) for k, v in shapes.items()}
        # Each head starts out looking at another distance.
        distance = np.arange(BLOCK)[:, None] + BLOCK - np.arange(2 * BLOCK)
        near = -0.5 * np.abs(distance - np.arange(1, HEADS + 1)[:, None, None])
        self.weights |= {"distance": near.astype(np.float32), "class_bias": np.zeros(classes, np.float32),
                         "piece_bias": np.zeros((classes, per_class), np.float32)}
        self._visible = (distance >= 0).astype(np.float32)

    def pack(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def unpack(self, packed: np.ndarray) -> None:
        at = 0
        for name, w in self.weights.items():
            self.weights[name] = packed[at:at + w.size].reshape(w.shape).astype(np.float32)
            at += w.size

    @staticmethod
    def _heads(rows: np.ndarray) -> np.ndarray:
        return rows.reshape(*rows.shape[:2], HEADS, -1).transpose(0, 2, 1, 3)

    @staticmethod
    def _windows(rows: np.ndarray) -> np.ndarray:
        """Overlapping windows over one row per piece, split by head, without a copy."""
        (row, item), size = rows.strides, rows.shape[1] // HEADS
        return np.lib.stride_tricks.as_strided(rows, (len(rows) // BLOCK - 1, HEADS, 2 * BLOCK, size),
                                               (BLOCK * row, size * item, row, item))

    def _attend(self, pieces: np.ndarray, query: np.ndarray, key: np.ndarray, value: np.ndarray, first: np.ndarray):
        """Attention of ``pieces``, each window's second half, over the window; ``first`` windows have no first half."""
        share = query @ key.transpose(0, 1, 3, 2)
        share += self.weights["distance"]
        np.exp(np.clip(share, -_BOUND, _BOUND, out=share), out=share)
        share *= self._visible
        share[first, :, :, :BLOCK] = 0
        total = share @ np.ones((2 * BLOCK, 1), np.float32)
        hidden = (share @ value / total).transpose(0, 2, 1, 3).reshape(pieces.size, _WIDTH)
        hidden += self.weights["direct"][pieces.ravel()]
        return share, total, np.maximum(hidden, 0, out=hidden)

    def _by_class(self, targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        kind = (targets // self.per_class).astype(np.int16)
        order = np.argsort(kind, kind="stable")
        ends = np.cumsum(np.bincount(kind, minlength=self.classes)).tolist()
        for c, (a, b) in enumerate(zip([0, *ends], ends)):
            if b > a:
                yield c, order[a:b]

    @staticmethod
    def _softmax(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exponentials of the bounded logits, and their sum per row."""
        powers = np.exp(np.clip(logits, -_BOUND, _BOUND, out=logits), out=logits)
        return powers, powers @ np.ones(powers.shape[1], np.float32)

    def score(self, inputs: np.ndarray, first: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Log probabilities (natural) of ``targets``, one row per block, for blocks as ``cut_blocks`` gives them."""
        w, out = self.weights, np.empty(targets.shape, np.float32)
        for a in range(0, len(inputs), _CHUNK):
            own, now = targets[a:a + _CHUNK].ravel(), inputs[a:a + _CHUNK]
            span, rows = np.concatenate([inputs[a - 1], now.ravel()]), np.arange(len(own))
            hidden = self._attend(now, self._heads(w["query"][now]), self._windows(w["key"].take(span, 0)),
                                  self._windows(w["value"].take(span, 0)), first[a:a + _CHUNK])[-1]
            powers, total = self._softmax(hidden @ w["to_class"] + w["class_bias"])
            scores = np.log(powers[rows, own // self.per_class] / total)
            for c, at in self._by_class(own):
                powers, total = self._softmax(hidden.take(at, 0) @ w["to_piece"][c] + w["piece_bias"][c])
                scores[at] += np.log(powers[rows[:len(at)], own[at] % self.per_class] / total)
            out[a:a + _CHUNK] = scores.reshape(-1, BLOCK)
        return out

    def gradients(self, windows: np.ndarray, first: np.ndarray, targets: np.ndarray,
                  counted: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over the ``counted`` targets of windows of two blocks, and its gradient for each weight."""
        w, own, pieces = self.weights, targets.ravel(), windows[:, BLOCK:]
        weight, rows = (counted.ravel() / max(1, counted.sum())).astype(np.float32), np.arange(len(own))
        query, key, value = (self._heads(w[k].take(x, 0)) for k, x in (("query", pieces), ("key", windows), ("value", windows)))
        share, total, hidden = self._attend(pieces, query, key, value, first)
        share /= total

        def error(logits: np.ndarray, right: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
            powers, total = self._softmax(logits)
            powers /= total[:, None]
            hit = rows[:len(right)], right
            loss = -float((np.log(powers[hit]) * weight).sum())
            powers *= weight[:, None]
            powers[hit] -= weight
            return loss, powers

        loss, off = error(hidden @ w["to_class"] + w["class_bias"], own // self.per_class, weight)
        g = {"to_class": hidden.T @ off, "class_bias": off.sum(0), "to_piece": np.zeros_like(w["to_piece"]),
             "piece_bias": np.zeros_like(w["piece_bias"])}
        back = off @ w["to_class"].T
        for c, at in self._by_class(own):
            some = hidden.take(at, 0)
            more, off = error(some @ w["to_piece"][c] + w["piece_bias"][c], own[at] % self.per_class, weight[at])
            g["to_piece"][c], g["piece_bias"][c] = some.T @ off, off.sum(0)
            back[at] += off @ w["to_piece"][c].T
            loss += more
        back *= hidden > 0
        g["direct"] = self._summed(pieces, back[None, None])
        back = self._heads(back.reshape(*pieces.shape, _WIDTH))
        g["value"] = self._summed(windows, share.transpose(0, 1, 3, 2) @ back)
        off = back @ value.transpose(0, 1, 3, 2)
        off -= (share * off).sum(-1, keepdims=True)
        off *= share
        g["distance"] = off.sum(0)
        g["query"] = self._summed(pieces, off @ key)
        g["key"] = self._summed(windows, off.transpose(0, 1, 3, 2) @ query)
        return loss, g

    def _summed(self, pieces: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rows, by window, head and place in it, added up by their piece."""
        heads, places, size = rows.shape[1:]
        order = np.argsort(pieces.ravel(), kind="stable")
        found, start = np.unique(pieces.ravel()[order], return_index=True)
        rows, out = rows.reshape(-1, size), np.zeros((self.end + 1, heads, size), rows.dtype)
        order, ends = order + order // places * places * (heads - 1), np.r_[start, len(order)]
        cuts = np.unique(np.r_[np.searchsorted(start, np.arange(0, len(order), _ADDED // size)), len(start)])
        for a, b in zip(cuts, cuts[1:]):
            for h in range(heads):
                some = rows.take(order[ends[a]:ends[b]] + h * places, 0)
                out[found[a:b], h] = np.add.reduceat(some, start[a:b] - start[a])
        return out.reshape(self.end + 1, -1)

    def fit(self, windows: np.ndarray, first: np.ndarray, targets: np.ndarray, counted: np.ndarray,
            rate: float, batch: int = 64) -> None:
        """One pass of Adam over the windows, in their order, with the learning rate falling to a tenth."""
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for step, a in enumerate(range(0, len(windows), batch), 1):
            at = slice(a, a + batch)
            _, g = self.gradients(windows[at], first[at], targets[at], counted[at])
            own = rate * (1 - 0.9 * a / len(windows)) * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
            for k, x in g.items():
                mean[k] += np.float32(0.1) * (x - mean[k])
                square[k] += np.float32(0.01) * (x * x - square[k])
                self.weights[k] -= np.float32(own) * mean[k] / (np.sqrt(square[k]) + np.float32(1e-8))


def cut_blocks(pieces: np.ndarray, offsets: np.ndarray, end: int):
    """Blocks of the texts that ``offsets`` cut ``pieces`` into.

    Returns ``inputs``, ``first`` (blocks that start a text), ``targets``,
    ``counted`` (places that hold a target) and each text's first block. A
    text's targets are its pieces and ``end``; its inputs are ``end`` and its
    pieces. A window is a block and the one before it.
    """
    length = np.diff(offsets)
    starts = np.r_[0, np.cumsum(length // BLOCK + 1)]
    targets, counted = np.full(starts[-1] * BLOCK, end, np.int16), np.zeros(starts[-1] * BLOCK, bool)
    at = np.arange(len(pieces)) + np.repeat(starts[:-1] * BLOCK - offsets[:-1], length)
    targets[at], counted[at] = pieces, True
    counted[starts[:-1] * BLOCK + length] = True
    inputs, first = np.r_[np.int16(end), targets[:-1]], np.zeros(starts[-1], bool)
    inputs[starts[:-1] * BLOCK], first[starts[:-1]] = end, True
    return inputs.reshape(-1, BLOCK), first, targets.reshape(-1, BLOCK), counted.reshape(-1, BLOCK), starts

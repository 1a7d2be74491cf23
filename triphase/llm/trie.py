"""Byte tries of vocabulary pieces, laid out as arrays by depth for vectorized automata."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


class Trie:
    """A trie with one or more roots (nodes 0, 1, ...), each holding its own pieces.

    ``parent``, ``byte`` and ``depth`` describe each node; ``piece`` is the
    number of the piece that ends there, or -1.
    """

    def __init__(self, *roots: Sequence[tuple[bytes, int]]):
        children: dict[tuple[int, int], int] = {}
        parent, byte, depth, piece = [-1] * len(roots), [0] * len(roots), [0] * len(roots), [-1] * len(roots)
        for root, pieces in enumerate(roots):
            for text, number in pieces:
                node = root
                for b in text:
                    if (node, b) not in children:
                        children[node, b] = len(parent)
                        parent.append(node)
                        byte.append(b)
                        depth.append(depth[node] + 1)
                        piece.append(-1)
                    node = children[node, b]
                piece[node] = number
        self.parent, self.byte = np.array(parent), np.array(byte)
        self.depth, self.piece = np.array(depth), np.array(piece)

    def levels(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Nodes by ascending depth, and the nodes one level further down."""
        order = np.argsort(self.depth, kind="stable")
        cut = np.searchsorted(self.depth[order], np.arange(self.depth.max() + 3))
        for a, b, c in zip(cut, cut[1:], cut[2:]):
            yield order[a:b], order[b:c]

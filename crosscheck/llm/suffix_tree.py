"""Common-extension queries on sequences of numbers.

A suffix tree (Ukkonen, 1995) is built from left to right. A tour through its
leaves in symbol order notes the depth at which neighbouring leaves part, and
a table of minima over those depths gives the lowest common ancestor of any two
leaves, and with it their longest common extension, in constant time.
"""

from __future__ import annotations

import numpy as np


class CommonExtensions:
    """Longest common extensions to the right between positions of one sequence.

    ``rank[i]`` is the place of the suffix that starts at i among all suffixes
    in order; the end of the sequence sorts before every symbol.
    """

    def __init__(self, symbols: np.ndarray):
        leaves, partings = leaf_tour(*suffix_tree([*symbols.tolist(), -1]))
        self.rank = np.empty(len(leaves), np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.minima = [np.array(partings, np.int32)]
        width = 1
        while 2 * width <= len(leaves):
            row = self.minima[-1]
            self.minima.append(np.minimum(row[:-width], row[width:]))
            width *= 2

    def lengths(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols agree from a and from b on, for arrays of different positions."""
        ra, rb = self.rank[a], self.rank[b]
        first, last = np.minimum(ra, rb) + 1, np.maximum(ra, rb) + 1
        level = np.frexp(last - first)[1] - 1
        out = np.empty(len(first), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            row = self.minima[k]
            out[at] = np.minimum(row[first[at]], row[last[at] - (1 << k)])
        return out


def suffix_tree(text: list[int]) -> tuple[list[int], list[dict[int, int]]]:
    """Depths and children of the inner nodes of the suffix tree of a text whose last symbol occurs once.

    Children are found by the first symbol of their edge. A child below 0 is a
    leaf: the complement of its suffix's first position.
    """
    depth, first, link, below = [0], [0], [0], [{}]
    node = suffix = 0
    for i, symbol in enumerate(text):
        unlinked = 0
        while suffix <= i:
            above = depth[node]
            # text[suffix:i] leads to the node and from there on into one of its edges.
            into = i - suffix - above
            children = below[node]
            head = text[suffix + above]
            child = children.get(head)
            if child is None:
                children[head] = ~suffix
                if unlinked:
                    link[unlinked] = node
                    unlinked = 0
            else:
                if child >= 0 and depth[child] - above <= into:
                    node = child
                    continue
                next_symbol = text[(first[child] if child >= 0 else ~child) + above + into]
                if next_symbol == symbol:
                    if unlinked:
                        link[unlinked] = node
                    break
                inner = children[head] = len(depth)
                depth.append(above + into)
                first.append(suffix)
                link.append(0)
                below.append({next_symbol: child, symbol: ~suffix})
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
            suffix += 1
            node = link[node]
    return depth, below


def leaf_tour(depth: list[int], below: list[dict[int, int]]) -> tuple[list[int], list[int]]:
    """Suffixes in order, and for each the depth at which it parts from the one before."""
    leaves, partings = [], []
    stack = [(0, 0)]
    parting = None
    while stack:
        node, above = stack.pop()
        # The first node after a leaf hangs from the leaf's common ancestor with the next one.
        if parting is None:
            parting = above
        if node < 0:
            leaves.append(~node)
            partings.append(parting)
            parting = None
        else:
            children, at = below[node], depth[node]
            stack += [(children[symbol], at) for symbol in sorted(children, reverse=True)]
    return leaves, partings

"""Find the connected groups of similar sets with a prefix tree."""

from __future__ import annotations

import numpy as np


class _Node:
    __slots__ = ("tokens", "children", "ends", "smallest", "largest", "member", "mixed")

    def __init__(self, tokens: np.ndarray, size: int, member: int):
        self.tokens, self.children = tokens, {}
        self.ends = 0  # one more than the number of the set that ends here
        self.smallest = self.largest = size
        self.member, self.mixed = member, False


class SimilarSets:
    """Sets of token ranks, grouped by links of at least ``percent`` Jaccard similarity.

    Sets are stored in one order of tokens, frequent ones first, so similar sets
    share the beginning of their path. A search counts the overlap once for every
    shared stretch and leaves a subtree when the tokens that remain cannot reach
    the threshold, or when all its sets are already in the searcher's group.
    """

    def __init__(self, vocabulary: int, sets: int, percent: int):
        self._percent = percent
        self._root = _Node(np.empty(0, dtype=np.int64), 0, 0)
        self._inside = np.zeros(vocabulary, dtype=bool)
        self._parent = list(range(sets))

    def group(self, i: int) -> int:
        while self._parent[i] != i:
            self._parent[i] = self._parent[self._parent[i]]
            i = self._parent[i]
        return i

    def union(self, i: int, j: int) -> None:
        i, j = self.group(i), self.group(j)
        self._parent[max(i, j)] = min(i, j)

    def add(self, i: int, tokens: np.ndarray) -> None:
        """Link set ``i`` (ranks in rising order) with every group that has a similar set, then store it."""
        self._search(i, tokens)
        self._insert(i, tokens)

    def _search(self, i: int, tokens: np.ndarray) -> None:
        inside, p, size = self._inside, self._percent, len(tokens)
        inside[tokens] = True
        todo = [(child, 0, 0) for child in self._root.children.values()]
        while todo:
            node, overlap, depth = todo.pop()
            if not node.mixed and self.group(node.member) == self.group(i):
                continue
            overlap += int(np.count_nonzero(inside[node.tokens]))
            depth += len(node.tokens)
            if node.ends and 100 * overlap >= p * (size + depth - overlap):
                self.union(i, node.ends - 1)
            left = size - int(np.searchsorted(tokens, node.tokens[-1], side="right"))
            most = overlap + min(left, node.largest - depth)
            if (100 + p) * most < p * (size + node.smallest) or 100 * node.largest < p * size + (100 + p) * (depth - overlap):
                continue
            near = []
            for first, child in node.children.items():
                (near if inside[first] else todo).append((child, overlap, depth))
            todo.extend(near)
        inside[tokens] = False

    def _insert(self, i: int, tokens: np.ndarray) -> None:
        node, at, size = self._root, 0, len(tokens)
        while at < size:
            child = node.children.get(int(tokens[at]))
            if child is None:
                child = node.children[int(tokens[at])] = _Node(tokens[at:], size, i)
                child.ends = i + 1
                return
            shared = min(len(child.tokens), size - at)
            differ = np.flatnonzero(child.tokens[:shared] != tokens[at: at + shared])
            if len(differ):
                shared = int(differ[0])
            if shared < len(child.tokens):
                upper = _Node(child.tokens[:shared], child.smallest, child.member)
                upper.largest, upper.mixed = child.largest, child.mixed
                child.tokens = child.tokens[shared:]
                upper.children[int(child.tokens[0])] = child
                node.children[int(tokens[at])] = child = upper
            child.smallest, child.largest = min(child.smallest, size), max(child.largest, size)
            child.mixed = child.mixed or self.group(child.member) != self.group(i)
            at += shared
            node = child
        if node.ends:
            self.union(i, node.ends - 1)
        else:
            node.ends = i + 1


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set the index of the first set of its group.

    A set links with another when the intersection has at least ``percent``
    per cent of the union. Empty sets link with nothing.
    """
    groups = np.arange(len(sets))
    if len(sets) < 2:
        return groups
    sizes = np.array([len(s) for s in sets])
    _, rank_of, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_count = np.empty(len(counts), dtype=np.int64)
    by_count[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    ranks, shared = by_count[rank_of], counts[rank_of] > 1
    ends = np.cumsum(sizes)
    tree = SimilarSets(len(counts), len(sets), percent)
    for i, (size, end) in enumerate(zip(sizes, ends)):
        # A set with too few tokens that occur elsewhere has no partner.
        if size and 100 * np.count_nonzero(shared[end - size: end]) >= percent * size:
            tree.add(i, np.sort(ranks[end - size: end]))
    return np.array([tree.group(i) for i in range(len(sets))])

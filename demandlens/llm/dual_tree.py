"""Exact nearest entries of many points, by trees over both the points and the entries.

All coordinates are whole numbers, so every bound and distance is exact. A
tree halves its points level by level along the widest side of each node's
box. Nodes of both trees are compared in pairs: from the boxes follow the least
and the largest squared distance. An entry node that is farther than another
one at its farthest can't hold the nearest entry of any of the points. Where a
single entry remains, it takes the whole node at once, with the node's stored
sum. Only points of the last level with several entries left are compared one by one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF_POINTS = 32


@dataclass
class Tree:
    """``order`` puts the points in tree order. Level l has 2 ** l nodes of consecutive points.

    Per level: ``begins`` (with the end of the last node), the corners ``low``
    and ``high`` of the boxes, and the ``sums`` of the points.
    """

    order: np.ndarray
    points: np.ndarray
    begins: list[np.ndarray]
    low: list[np.ndarray]
    high: list[np.ndarray]
    sums: list[np.ndarray]


def build(points: np.ndarray, leaf: int = LEAF_POINTS) -> Tree:
    """A tree whose last nodes hold at most ``leaf`` of the given points, of which there is at least one."""
    tree = Tree(np.arange(len(points)), points, [], [], [], [])
    levels = max(0, int(np.ceil(np.log2(len(points) / leaf))))
    for level in range(levels + 1):
        begins = len(points) * np.arange(2**level + 1) // 2**level
        low, high = (f.reduceat(tree.points, begins[:-1]) for f in (np.minimum, np.maximum))
        for values, kept in zip((begins, low, high, np.add.reduceat(tree.points, begins[:-1])), (tree.begins, tree.low, tree.high, tree.sums), strict=True):
            kept.append(values)
        if level < levels:
            node = np.repeat(np.arange(2**level), np.diff(begins))
            widest = (high - low).argmax(axis=1)
            order = np.lexsort((tree.points[np.arange(len(points)), widest[node]], node))
            tree.order, tree.points = tree.order[order], tree.points[order]
    return tree


def _bounds(low_a: np.ndarray, high_a: np.ndarray, low_b: np.ndarray, high_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest squared distance between the points of two boxes each."""
    apart = np.maximum(np.maximum(low_a - high_b, low_b - high_a), 0)
    across = np.maximum(high_a - low_b, high_b - low_a)
    return (apart * apart).sum(axis=1), (across * across).sum(axis=1)


def _ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    ends = sizes.cumsum()
    return np.arange(sizes.sum()) + np.repeat(begins - (ends - sizes), sizes)


@dataclass
class Nearest:
    """What ``nearest`` found: the sum and number of points per entry and, if asked for, each point's entry."""

    sums: np.ndarray
    counts: np.ndarray
    entry: np.ndarray | None


def nearest(tree: Tree, entries: np.ndarray, each: bool = False) -> Nearest:
    """The nearest entry of every point of a tree; of equally near ones, that with the smallest index."""
    other = build(entries, leaf=1)
    found = Nearest(np.zeros_like(entries), np.zeros(len(entries), np.int64), np.zeros(len(tree.points), np.int64) if each else None)
    node, entry_node = np.zeros(1, np.int64), np.zeros(1, np.int64)
    level = entry_level = 0
    while len(node):
        least, largest = _bounds(tree.low[level][node], tree.high[level][node], other.low[entry_level][entry_node], other.high[entry_level][entry_node])
        first = np.flatnonzero(np.diff(node, prepend=-1))
        pairs = np.diff(first, append=len(node))
        near = least <= np.repeat(np.minimum.reduceat(largest, first), pairs)
        node, entry_node = node[near], entry_node[near]
        if entry_level == len(other.begins) - 1:
            first = np.flatnonzero(np.diff(node, prepend=-1))
            pairs = np.diff(first, append=len(node))
            alone = np.repeat(pairs == 1, pairs)
            entry = other.order[other.begins[-1][entry_node]]
            _take_nodes(tree, level, node[alone], entry[alone], found)
            node, entry_node, entry = node[~alone], entry_node[~alone], entry[~alone]
            if level == len(tree.begins) - 1:
                _take_points(tree, node, entry, entries, found)
                break
        node, entry_node, level, entry_level = _children(node, entry_node, level, entry_level, tree, other)
    if each:
        placed = np.empty_like(found.entry)
        placed[tree.order] = found.entry
        found.entry = placed
    return found


def _children(node: np.ndarray, entry_node: np.ndarray, level: int, entry_level: int, tree: Tree, other: Tree) -> tuple[np.ndarray, np.ndarray, int, int]:
    """All pairs of the nodes' children, in order of the points' nodes; last levels stay as they are."""
    if entry_level < len(other.begins) - 1:
        node, entry_node, entry_level = node.repeat(2), np.stack([2 * entry_node, 2 * entry_node + 1], axis=1).ravel(), entry_level + 1
        filled = other.begins[entry_level][entry_node] < other.begins[entry_level][entry_node + 1]
        node, entry_node = node[filled], entry_node[filled]
    if level < len(tree.begins) - 1:
        node, entry_node, level = np.concatenate([2 * node, 2 * node + 1]), np.tile(entry_node, 2), level + 1
        order = np.argsort(node, kind="stable")
        node, entry_node = node[order], entry_node[order]
    return node, entry_node, level, entry_level


def _take_nodes(tree: Tree, level: int, node: np.ndarray, entry: np.ndarray, found: Nearest) -> None:
    """Give whole nodes to their only remaining entry."""
    begins = tree.begins[level]
    sizes = begins[node + 1] - begins[node]
    np.add.at(found.sums, entry, tree.sums[level][node])
    np.add.at(found.counts, entry, sizes)
    if found.entry is not None:
        found.entry[_ranges(begins[node], sizes)] = np.repeat(entry, sizes)


def _take_points(tree: Tree, node: np.ndarray, entry: np.ndarray, entries: np.ndarray, found: Nearest) -> None:
    """Compare the points of the last nodes with the entries that remain for them, the first entry first."""
    begins = tree.begins[-1]
    sizes = begins[node + 1] - begins[node]
    least = np.full(len(tree.points), np.iinfo(np.int64).max)
    nearest = np.full(len(tree.points), -1)
    for number, values in enumerate(entries):
        own = entry == number
        point = _ranges(begins[node[own]], sizes[own])
        away = tree.points[point] - values
        distance = np.einsum("ij,ij->i", away, away)
        nearer = distance < least[point]
        least[point[nearer]] = distance[nearer]
        nearest[point[nearer]] = number
    for number in range(len(entries)):
        own = nearest == number
        found.sums[number] += tree.points[own].sum(axis=0)
        found.counts[number] += np.count_nonzero(own)
    if found.entry is not None:
        found.entry[nearest >= 0] = nearest[nearest >= 0]

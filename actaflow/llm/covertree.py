"""Cover trees of points, and the nearest of a few centres for all of them.

A node stands for a run of points near its own point.  Its children's points lie
further apart than half the node's radius, and every point is within that
distance of one of them.  If one centre is so much nearer to a node than all
others that no point of the node can prefer another, the whole run is
assigned at once, and cumulative sums give the sum of its points.
"""

from __future__ import annotations

import io
from dataclasses import dataclass

import numpy as np

#: Points of a node that is not split further.
LEAF = 16


@dataclass
class Tree:
    """``points`` in tree order, and the places ``order`` they had before.  Node
    i spans the points from ``start[i]`` to ``stop[i]``, all within
    ``radius[i]`` of the first.  Its children are the nodes from ``child[i]`` to
    ``child_stop[i]``, none in a leaf."""

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    child_stop: np.ndarray

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **vars(self))
        return out.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> Tree:
        return Tree(**np.load(io.BytesIO(data)))


def build(points: np.ndarray) -> Tree:
    """Tree of whole-number ``points``, one a row."""
    order = np.arange(len(points))
    place = points.astype(np.float64)
    far = float(np.sqrt(((place - place[0]) ** 2).sum(1).max())) if len(points) else 0.0
    start, stop, radius, child, child_stop = [0], [len(points)], [far], [0], [0]
    node = 0
    while node < len(start):  # children are put at the end, so all get their turn
        child[node] = len(start)
        if stop[node] - start[node] > LEAF and radius[node] > 0:
            rest, at, reach = order[start[node]:stop[node]].copy(), start[node], radius[node] / 2
            while len(rest):
                apart = np.sqrt(((place[rest] - place[rest[0]]) ** 2).sum(1))
                near = apart <= reach
                own = rest[near]
                order[at:at + len(own)] = own
                start.append(at)
                at += len(own)
                stop.append(at)
                radius.append(float(apart[near].max()))
                child.append(0)
                child_stop.append(0)
                rest = rest[~near]
        child_stop[node] = len(start)
        node += 1
    return Tree(points[order], order, *map(np.array, (start, stop, radius, child, child_stop)))


def _runs(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its stop."""
    size = stop - start
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _apart(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point to every centre."""
    out = np.zeros((len(points), len(centres)), np.int64)
    for i in range(points.shape[1]):
        out += (points[:, i, None] - centres[None, :, i]) ** 2
    return out


def assign(tree: Tree, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(nearest, sums, counts)``: for each point in tree order the index of its
    nearest centre, ties to the lower one; and of each centre the sum and the
    number of its points."""
    nearest = np.zeros(len(tree.points), np.int64)
    sums, counts = np.zeros(centres.shape, np.int64), np.zeros(len(centres), np.int64)
    upto = np.concatenate([np.zeros((1, tree.points.shape[1]), np.int64), np.cumsum(tree.points, axis=0)])
    nodes = np.zeros(1, np.int64) if len(tree.points) else np.zeros(0, np.int64)
    while len(nodes):
        start, stop = tree.start[nodes], tree.stop[nodes]
        apart = np.sqrt(_apart(tree.points[start], centres).astype(np.float64))
        best = apart.argmin(1)
        first = apart[np.arange(len(nodes)), best]
        apart[np.arange(len(nodes)), best] = np.inf
        # A hair more than the triangle inequality asks, for rounding.
        sure = first + 2 * tree.radius[nodes] < apart.min(1, initial=np.inf) * (1 - 1e-9)
        nearest[_runs(start[sure], stop[sure])] = np.repeat(best[sure], (stop - start)[sure])
        np.add.at(sums, best[sure], upto[stop[sure]] - upto[start[sure]])
        np.add.at(counts, best[sure], (stop - start)[sure])
        left = nodes[~sure]
        leaf = tree.child[left] == tree.child_stop[left]
        single = _runs(tree.start[left[leaf]], tree.stop[left[leaf]])
        nearest[single] = _apart(tree.points[single], centres).argmin(1)
        np.add.at(sums, nearest[single], tree.points[single])
        np.add.at(counts, nearest[single], 1)
        nodes = _runs(tree.child[left[~leaf]], tree.child_stop[left[~leaf]])
    return nearest, sums, counts

"""Set similarity join over one bounded tile of sets, using dual traversal of signature trees.

A leaf stores a set as a bitmap over the tokens that occur more than once in the tile. An internal node
stores the OR of its children's bitmaps and the range of their set sizes. A pair of nodes is pruned if
the upper bound on their overlap cannot meet the threshold, or if they are already in the same connected
component. A cluster of near-duplicates therefore costs about one comparison per member.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np


@dataclass(slots=True)
class Node:
    """A tree node. `reach` bounds the overlap of any set in its subtree. If `connected`, all are in `label`'s component."""

    bitmap: int
    smallest: int
    largest: int
    reach: int
    label: int
    connected: bool = True
    sets: int = 1
    children: tuple[Node, ...] = ()


def build_bitmaps(tokens: np.ndarray, offsets: np.ndarray) -> list[int]:
    """Encode each set as an integer bitmap, with one bit per token that also occurs in another set."""
    _, codes, counts = np.unique(tokens, return_inverse=True, return_counts=True)
    width = np.count_nonzero(counts > 1)
    bit_positions = np.where(counts > 1, np.cumsum(counts > 1) - 1, width)[codes]
    bitmaps = []
    for start, stop in zip(offsets[:-1], offsets[1:], strict=True):
        flags = np.zeros(width + 1, bool)
        flags[bit_positions[start:stop]] = True
        bitmaps.append(int.from_bytes(np.packbits(flags[:width]).tobytes(), "big"))
    return bitmaps


def build_tree(leaves: Sequence[Node]) -> Node:
    """Build a balanced tree in which sets of similar size and content are adjacent."""
    level = sorted(
        leaves,
        key=lambda leaf: ((leaf.smallest**4).bit_length(), leaf.bitmap, leaf.label),
    )
    while len(level) > 1:
        level = [*map(_merge_nodes, level[::2], level[1::2]), *level[len(level) & ~1 :]]
    return level[0]


def _merge_nodes(left: Node, right: Node) -> Node:
    size_range = min(left.smallest, right.smallest), max(left.largest, right.largest)
    reach = max(left.reach, right.reach)
    return Node(
        left.bitmap | right.bitmap,
        *size_range,
        reach,
        left.label,
        False,
        left.sets + right.sets,
        (left, right),
    )


class Traversal:
    """Collects `links` between labels that meet the threshold: all of them with `every_pair`, otherwise a spanning forest."""

    def __init__(self, threshold: Fraction, every_pair: bool = False) -> None:
        self._every_pair = every_pair
        self.links: list[tuple[int, int]] = []
        self.comparisons = 0
        self._part = threshold.numerator
        self._whole = threshold.denominator
        self._merged_into: dict[int, int] = {}

    def within(self, node: Node) -> None:
        """Self-join the sets of a tree."""
        if node.children:
            for child in node.children:
                self.within(child)
            self.between(*node.children)
            self._notice_connection(node)

    def between(self, node_a: Node, node_b: Node) -> None:
        """Join the sets of one tree with those of another."""
        if (
            node_a.connected
            and node_b.connected
            and self._class_of(node_a.label) == self._class_of(node_b.label)
        ):
            return
        if not self._may_link(node_a, node_b):
            return
        if node_a.sets < node_b.sets:
            node_a, node_b = node_b, node_a
        if node_a.children:
            for child in node_a.children:
                self.between(child, node_b)
            self._notice_connection(node_a)
        else:
            self.links.append(
                (min(node_a.label, node_b.label), max(node_a.label, node_b.label))
            )
            if not self._every_pair:
                self._merged_into[self._class_of(node_a.label)] = self._class_of(
                    node_b.label
                )

    def _may_link(self, node_a: Node, node_b: Node) -> bool:
        """Return whether the upper bound on the overlap meets the threshold. For two leaves, the bitmaps give the exact overlap."""
        self.comparisons += 1
        if self._whole * min(node_a.largest, node_b.largest) < self._part * max(
            node_a.smallest, node_b.smallest
        ):
            return False
        min_overlap = -(
            -self._part
            * (node_a.smallest + node_b.smallest)
            // (self._part + self._whole)
        )
        return (
            min(node_a.reach, node_b.reach) >= min_overlap
            and (node_a.bitmap & node_b.bitmap).bit_count() >= min_overlap
        )

    def _notice_connection(self, node: Node) -> None:
        left, right = node.children
        if left.connected and right.connected:
            node.connected = self._class_of(left.label) == self._class_of(right.label)

    def _class_of(self, label: int) -> int:
        parents = self._merged_into
        while label in parents:
            parents[label] = parents.get(parents[label], parents[label])
            label = parents[label]
        return label

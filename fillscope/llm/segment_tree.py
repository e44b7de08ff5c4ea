"""A segment tree of character and token counts over the spans of a single text."""

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

# Character and token counts for a span of complete pre-tokens.
Leaf = tuple[int, int]


class LeafSpan(NamedTuple):
    """A leaf's index and the character range it covers."""

    leaf: int
    start: int
    end: int


class SegmentTree(NamedTuple):
    """Subtree sums in heap order: the root is 1, and node ``i`` has children ``2i`` and ``2i + 1``.

    The second half of each list holds the leaves. Unused leaves are zero.
    """

    chars: list[int]
    tokens: list[int]

    @classmethod
    def of(cls, leaves: Sequence[Leaf]) -> "SegmentTree":
        """Build the smallest tree that holds ``leaves``."""
        return cls(
            _build_tree_array([chars for chars, _ in leaves]),
            _build_tree_array([tokens for _, tokens in leaves]),
        )

    @property
    def total_tokens(self) -> int:
        """The total number of tokens in the text."""
        return self.tokens[1]

    def locate(self, position: int) -> LeafSpan:
        """Return the leaf containing character ``position``, clamped to the bounds of the text."""
        capacity, node, start = len(self.chars) // 2, 1, 0
        position = max(min(position, self.chars[1] - 1), 0)
        while node < capacity:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return LeafSpan(node - capacity, start, start + self.chars[node])

    def replace(self, first: int, last: int, leaves: Sequence[Leaf]) -> None:
        """Replace the leaves from ``first`` to ``last`` (inclusive) with ``leaves``.

        Only their ancestors' sums are updated. If the new leaves need more slots, the tree is
        rebuilt from its stored counts. Preceding leaves keep their indices in either case.
        """
        capacity = len(self.chars) // 2
        num_slots = last - first + 1
        if len(leaves) > num_slots:
            old_leaves = list(zip(self.chars[capacity:], self.tokens[capacity:]))
            suffix = [leaf for leaf in old_leaves[last + 1 :] if any(leaf)]
            self.chars[:], self.tokens[:] = self.of(
                [*old_leaves[:first], *leaves, *suffix]
            )
            return
        padded = [*leaves, *[(0, 0)] * (num_slots - len(leaves))]
        for sums, values in zip(self, zip(*padded)):
            low, high = capacity + first, capacity + last
            sums[low : high + 1] = values
            while low > 1:
                low, high = low // 2, high // 2
                for node in range(low, high + 1):
                    sums[node] = sums[2 * node] + sums[2 * node + 1]


def _build_tree_array(leaves: list[int]) -> list[int]:
    capacity = 1 << max(len(leaves) - 1, 0).bit_length()
    level = nodes = leaves + [0] * (capacity - len(leaves))
    while len(level) > 1:
        level = list(map(sum, batched(level, 2)))
        nodes = level + nodes
    return [0, *nodes]

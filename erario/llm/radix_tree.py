"""An adaptive radix tree over byte strings (Leis, Kemper and Neumann, 2013).

Each node branches on one byte and uses the smallest of four layouts that fits its children. Paths are compressed:
nodes exist only where keys diverge or a key ends, and each node references one of its keys for its prefix bytes.
"""

from bisect import bisect
from collections.abc import Iterator


class SortedBranches:
    """Layout for up to 4 or 16 children, stored in parallel with their sorted key bytes."""

    __slots__ = ("capacity", "_bytes", "_children")

    def __init__(self, capacity: int = 4):
        self.capacity = capacity
        self._bytes = bytearray()
        self._children = []

    def __len__(self) -> int:
        return len(self._children)

    def get(self, byte: int) -> "Node | None":
        slot = self._bytes.find(byte)
        return self._children[slot] if slot >= 0 else None

    def add(self, byte: int, child: "Node") -> None:
        slot = bisect(self._bytes, byte)
        self._bytes.insert(slot, byte)
        self._children.insert(slot, child)

    def items(self) -> Iterator[tuple[int, "Node"]]:
        return zip(self._bytes, self._children)

    def next_layout(self) -> "SortedBranches | IndexedBranches":
        return SortedBranches(16) if self.capacity == 4 else Node48()


class Node48:
    """Layout for up to 48 children, with a lookup table from each byte to its 1-based child slot."""

    __slots__ = ("_slots", "_children")
    capacity = 48

    def __init__(self):
        self._slots = bytearray(256)
        self._children = [None]

    def __len__(self) -> int:
        return len(self._children) - 1

    def get(self, byte: int) -> "Node | None":
        return self._children[self._slots[byte]]

    def add(self, byte: int, child: "Node") -> None:
        self._slots[byte] = len(self._children)
        self._children.append(child)

    def items(self) -> Iterator[tuple[int, "Node"]]:
        return (
            (byte, self._children[slot])
            for byte, slot in enumerate(self._slots)
            if slot
        )

    def next_layout(self) -> "DirectBranches":
        return DirectBranches()


class DirectBranches:
    """Layout for up to 256 children, indexed directly by byte."""

    __slots__ = ("_children", "_count")
    capacity = 256

    def __init__(self):
        self._children, self._count = [None] * 256, 0

    def __len__(self) -> int:
        return self._count

    def get(self, byte: int) -> "Node | None":
        return self._children[byte]

    def add(self, byte: int, child: "Node") -> None:
        self._children[byte] = child
        self._count += 1

    def items(self) -> Iterator[tuple[int, "Node"]]:
        return ((byte, child) for byte, child in enumerate(self._children) if child)


class Node:
    """Subtree of the keys with prefix ``key[:depth]``. ``value`` belongs to the key that ends at this node, if any."""

    __slots__ = ("key", "depth", "value", "branches")

    def __init__(
        self, key: bytes = b"", depth: int = 0, value: object = None, branches=None
    ):
        self.key = key
        self.depth = depth
        self.value = value
        self.branches = branches

    def children(self) -> list["Node"]:
        """Return the child nodes, sorted by key byte."""
        return [child for _, child in self.branches.items()] if self.branches else []

    def insert(self, key: bytes, value: object) -> None:
        """Insert a key and its value into the tree rooted at this node."""
        node = self
        while node.depth < len(key):
            child = node.branches.get(key[node.depth]) if node.branches else None
            if child is None:
                child = Node(key, len(key))
                node._adopt(child)
            elif (
                prefix_length := common_prefix_length(
                    key, child.key, node.depth, child.depth
                )
            ) < child.depth:
                child._split(prefix_length)
            node = child
        node.value = value

    def _split(self, depth: int) -> None:
        """Split this node's compressed path at ``depth``, moving the remainder into a new child."""
        suffix_node = Node(self.key, self.depth, self.value, self.branches)
        self.depth, self.value, self.branches = depth, None, None
        self._adopt(suffix_node)

    def _adopt(self, child: "Node") -> None:
        if self.branches is None:
            self.branches = SortedBranches()
        elif len(self.branches) == self.branches.capacity:
            old_branches, self.branches = self.branches, self.branches.next_layout()
            for byte, sibling in old_branches.items():
                self.branches.add(byte, sibling)
        self.branches.add(child.key[self.depth], child)


def common_prefix_length(
    a: bytes, b: bytes, start: int = 0, end: int | None = None
) -> int:
    """Return the length of the common prefix, capped at ``end``. The first ``start`` bytes are assumed to match."""
    end = min(len(a), len(b), len(a) if end is None else end)
    diff_bits = int.from_bytes(a[start:end]) ^ int.from_bytes(b[start:end])
    return end - (diff_bits.bit_length() + 7) // 8

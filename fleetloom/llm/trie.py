"""A Patricia trie of complete byte strings that spills subtrees to stay within a memory budget."""

from collections.abc import Iterator
from typing import NamedTuple

_NODE_BYTES = 400


class TrieEntry(NamedTuple):
    """A key with its minimum `rank` and its occurrence count (`copies`)."""

    key: bytes
    rank: float
    copies: int


class _Node:
    __slots__ = ("label", "children", "rank", "copies", "weight")

    def __init__(self, label: bytes, weight: int = 0):
        self.label = label
        # Keyed by the first byte of the child's label. None marks a spilled subtree.
        self.children: dict[int, _Node | None] = {}
        self.rank = float("inf")
        self.copies = 0
        self.weight = weight


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length]) ^ int.from_bytes(right[:length])
    return length - (diff_bits.bit_length() + 7) // 8


def _iter_entries(root: _Node, prefix: bytes) -> Iterator[TrieEntry]:
    stack = [(root, prefix)]
    while stack:
        node, parent_key = stack.pop()
        key = parent_key + node.label
        if node.copies:
            yield TrieEntry(key, node.rank, node.copies)
        stack.extend((child, key) for child in node.children.values() if child)


class DedupTrie:
    """Deduplicates byte strings. An entry that has not been spilled aggregates every inserted occurrence of its key."""

    def __init__(self, budget_bytes: int):
        self._root = _Node(b"")
        self._budget_bytes = budget_bytes
        self._strings = 0

    def entries(self) -> Iterator[TrieEntry]:
        return _iter_entries(self._root, b"")

    def insert(self, entry: TrieEntry) -> list[TrieEntry]:
        """Insert or merge an entry and return any spilled entries, which must be merged downstream."""
        path = self._path_to(entry.key)
        if path is None:
            return [entry]
        terminal = path[-1]
        if not terminal.copies:
            self._strings += 1
            for node in path:
                node.weight += len(entry.key) + _NODE_BYTES
        terminal.rank = min(terminal.rank, entry.rank)
        terminal.copies += entry.copies
        spilled = []
        while self._root.weight > self._budget_bytes and self._strings > 1:
            spilled += self._spill_subtree()
        return spilled

    def _path_to(self, key: bytes) -> list[_Node] | None:
        """Return the path from the root to the key, creating nodes as needed, or None if its subtree was spilled."""
        path, offset = [self._root], 0
        while offset < len(key):
            children, byte = path[-1].children, key[offset]
            if byte not in children:
                children[byte] = _Node(key[offset:])
            child = children[byte]
            if child is None:
                return None
            if not key.startswith(child.label, offset):
                prefix_length = _common_prefix_length(
                    child.label, key[offset : offset + len(child.label)]
                )
                split_node = children[byte] = _Node(
                    child.label[:prefix_length], child.weight
                )
                child.label = child.label[prefix_length:]
                split_node.children[child.label[0]] = child
            path.append(children[byte])
            offset += len(path[-1].label)
        return path

    def _spill_subtree(self) -> list[TrieEntry]:
        """Evict the first subtree on the heaviest path that has at most half the total weight or is a leaf."""
        path = [self._root]
        while len(path) == 1 or (
            2 * path[-1].weight > self._root.weight and self._heaviest_child(path[-1])
        ):
            path.append(self._heaviest_child(path[-1]))
        subtree = path.pop()
        spilled = list(_iter_entries(subtree, b"".join(node.label for node in path)))
        path[-1].children[subtree.label[0]] = None
        for node in path:
            node.weight -= subtree.weight
        self._strings -= len(spilled)
        return spilled

    @staticmethod
    def _heaviest_child(node: _Node) -> _Node | None:
        non_empty_children = [
            child for child in node.children.values() if child and child.weight
        ]
        return max(non_empty_children, key=lambda child: child.weight, default=None)

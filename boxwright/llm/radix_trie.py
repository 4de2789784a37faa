"""A compressed trie of full texts, where each terminal node tracks the smallest row id inserted for its text."""

from collections import Counter
from collections.abc import Hashable, Iterator
from dataclasses import dataclass, field

# Approximate memory overhead per node, excluding its label.
NODE_BYTES = 400


@dataclass(slots=True)
class _Node:
    """A node with its incoming edge ``label``. On terminal nodes, ``holders`` counts the rows with ``first_id``."""

    label: bytes
    children: dict[int, "_Node"] = field(default_factory=dict)
    first_id: int | None = None
    holders: Counter | None = None


class RadixTrie:
    """A radix trie that stores common prefixes and duplicate texts only once."""

    def __init__(self) -> None:
        self._root = _Node(b"")
        self.n_bytes = 0

    def insert(
        self, text: bytes, row_id: int, row: Hashable, n_rows: int = 1
    ) -> dict[Hashable, int]:
        """Insert ``n_rows`` identical rows. Return the rows newly superseded by a smaller id, with their counts."""
        terminal, duplicates = self._terminal(text), {}
        if terminal.first_id is None or row_id < terminal.first_id:
            duplicates = terminal.holders or {}
            terminal.first_id, terminal.holders = row_id, Counter()
        elif row_id > terminal.first_id:
            return {row: n_rows}
        terminal.holders[row] += n_rows
        return duplicates

    def terminals(self) -> Iterator[tuple[bytes, int, dict[Hashable, int]]]:
        """Yield each distinct text in byte order, with its smallest id and the counts of the rows with that id."""
        stack = [(b"", self._root)]
        while stack:
            prefix, node = stack.pop()
            text = prefix + node.label
            if node.holders:
                yield text, node.first_id, node.holders
            stack += (
                (text, node.children[byte])
                for byte in sorted(node.children, reverse=True)
            )

    def _terminal(self, text: bytes) -> _Node:
        node, depth = self._root, 0
        while depth < len(text):
            child = node.children.get(text[depth])
            if child is None:
                child = _Node(text[depth:])
                self.n_bytes += NODE_BYTES + len(child.label)
            elif not text.startswith(child.label, depth):
                prefix_length = common_prefix_length(
                    child.label, text[depth : depth + len(child.label)]
                )
                prefix, child.label = (
                    child.label[:prefix_length],
                    child.label[prefix_length:],
                )
                child = _Node(prefix, {child.label[0]: child})
                self.n_bytes += NODE_BYTES
            node.children[text[depth]] = child
            node, depth = child, depth + len(child.label)
        return node


def common_prefix_length(left: bytes, right: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    min_length = min(len(left), len(right))
    window = 16
    while window < min_length and left[:window] == right[:window]:
        window *= 4
    window = min(window, min_length)
    differing_bits = int.from_bytes(left[:window]) ^ int.from_bytes(right[:window])
    return window - (differing_bits.bit_length() + 7) // 8

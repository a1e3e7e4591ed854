"""A compressed trie of byte strings that knows who came first with each string."""

from __future__ import annotations

from collections.abc import Iterator


class _Node:
    """An edge's bytes and what follows; ``n`` is above 0 where a string ends."""

    __slots__ = ("label", "children", "n", "owner", "ties")

    def __init__(self, label: bytes):
        self.label = label
        self.children: dict[int, _Node] = {}
        self.n = self.ties = 0
        self.owner = None

    def claim(self, owner: object, ties: int, n: int) -> None:
        """Count ``n`` more rows, of which ``ties`` have the smallest id ``owner``. Any id is smaller than None."""
        if self.n and owner == self.owner:
            self.ties += ties
        elif not self.n or self.owner is None or (owner is not None and owner < self.owner):
            self.owner, self.ties = owner, ties
        self.n += n


def common_length(label: bytes, text: bytes, at: int) -> int:
    """How many bytes ``label`` and ``text[at:]`` have in common at their start."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if label[low:middle] == text[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class RadixTrie:
    """Distinct byte strings with common beginnings stored once; ``held`` counts the stored bytes."""

    def __init__(self):
        self.root = _Node(b"")
        self.held = 0

    def insert(self, text: bytes, owner: object, ties: int = 1, n: int = 1) -> None:
        """Count ``n`` rows with this text, of which ``ties`` have the smallest id ``owner``."""
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                child = node.children[text[at]] = _Node(text[at:])
                self.held += len(child.label)
            elif not text.startswith(child.label, at):
                shared = common_length(child.label, text, at)
                fork = node.children[text[at]] = _Node(child.label[:shared])
                child.label = child.label[shared:]
                fork.children[child.label[0]] = child
                child = fork
            node = child
            at += len(child.label)
        node.claim(owner, ties, n)

    def take(self, leave: int = 0) -> Iterator[tuple[bytes, object, int, int]]:
        """(text, smallest id, rows with that id, rows) of whole subtrees, until ``leave`` bytes or fewer are held.

        The heaviest subtrees go first, one for each first byte. A string that
        returns after its subtree has gone is counted afresh, so add up what
        comes out for one string.
        """
        if self.root.n:
            yield b"", self.root.owner, self.root.ties, self.root.n
            self.root = _emptied(self.root)
        weights = {first: sum(len(n.label) for n, _ in _walk(child)) for first, child in self.root.children.items()}
        for first in sorted(weights, key=weights.__getitem__, reverse=True):
            if self.held <= leave:
                return
            for node, text in _walk(self.root.children.pop(first), texts=True):
                if node.n:
                    yield text, node.owner, node.ties, node.n
            self.held -= weights[first]


def _emptied(root: _Node) -> _Node:
    fresh = _Node(b"")
    fresh.children = root.children
    return fresh


def _walk(node: _Node, texts: bool = False) -> Iterator[tuple[_Node, bytes]]:
    """Every node below and including ``node``, with its whole text if ``texts``."""
    open_nodes = [(node, b"")]
    while open_nodes:
        node, before = open_nodes.pop()
        text = before + node.label if texts else b""
        yield node, text
        open_nodes += [(child, text) for child in node.children.values()]

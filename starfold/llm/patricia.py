"""A compressed radix trie over byte strings (Morrison 1968) with an id and a count per key."""

from collections.abc import Iterator
from os.path import commonprefix

Entry = tuple[bytes, int | None, int]

_NODE_BYTES = 300


class _TrieNode:
    __slots__ = ("children", "copies", "edge", "owner")

    def __init__(self, edge: bytes):
        self.edge = edge
        self.children: dict[int, _TrieNode] = {}
        self.owner: int | None = None
        self.copies = 0


class PatriciaTrie:
    """A trie whose terminal nodes store each key's minimum id and occurrence count."""

    def __init__(self):
        self._root = _TrieNode(b"")
        self.bytes_added = 0

    def insert(self, key: bytes, doc_id: int | None, count: int = 1) -> None:
        """Add ``count`` occurrences of ``key``. A non-null id takes precedence over a null id."""
        node, pos = self._root, 0
        while pos < len(key):
            child = node.children.get(key[pos])
            if child is None:
                child = node.children[key[pos]] = _TrieNode(key[pos:])
                self.bytes_added += len(child.edge) + _NODE_BYTES
            elif not key.startswith(child.edge, pos):
                split_node = _TrieNode(commonprefix([child.edge, key[pos:]]))
                child.edge = child.edge[len(split_node.edge) :]
                split_node.children[child.edge[0]] = child
                child = node.children[key[pos]] = split_node
            node, pos = child, pos + len(child.edge)
        if node.owner is None or (doc_id is not None and doc_id < node.owner):
            node.owner = doc_id
        node.copies += count

    def spill(self, keep: bytes | None = None) -> Iterator[Entry]:
        """Evict and yield all entries except those whose key starts with the prefix ``keep``."""
        root, self._root = self._root, _TrieNode(b"")
        stack = [(b"", root)]
        while stack:
            parent_path, node = stack.pop()
            path = parent_path + node.edge
            if keep is not None and path.startswith(keep):
                node.edge = path
                self._root.children[path[0]] = node
                continue
            if node.copies:
                yield path, node.owner, node.copies
            stack += [(path, child) for child in node.children.values()]
            node.children.clear()
        self.bytes_added = 0

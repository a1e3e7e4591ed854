"""Texts as lists of descriptors over buffers that never change."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence


class PieceTable:
    """A text made of pieces (buffer, start, end), counted in bytes.

    Cutting, adding and rearranging change descriptors only. The bytes are
    read once, when the text is hashed or written.
    """

    def __init__(self, *buffers: bytes):
        self.buffers = buffers
        self.pieces = [(0, 0, len(buffers[0]))]

    def cut(self, at: int) -> None:
        """Split the piece that holds byte ``at`` of the text; one side may be empty."""
        for i, (buffer, start, end) in enumerate(self.pieces):
            if at <= end - start:
                self.pieces[i : i + 1] = [(buffer, start, start + at), (buffer, start + at, end)]
                return
            at -= end - start
        raise IndexError("cut beyond the end of the text")

    def add(self, buffer: int) -> None:
        """Append a whole buffer."""
        self.pieces.append((buffer, 0, len(self.buffers[buffer])))

    def arrange(self, order: Sequence[int]) -> None:
        """Put piece ``order[i]`` in place i."""
        self.pieces = [self.pieces[i] for i in order]

    def undo(self, order: Sequence[int]) -> None:
        """Take back ``arrange(order)`` by its inverse permutation."""
        self.arrange(sorted(range(len(order)), key=order.__getitem__))

    def _views(self):
        views = [memoryview(b) for b in self.buffers]
        return (views[buffer][start:end] for buffer, start, end in self.pieces)

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for view in self._views():
            digest.update(view)
        return digest.hexdigest()

    def text(self) -> bytes:
        return b"".join(self._views())

"""A piece table: text represented as a list of descriptors over immutable buffers (Crowley, 1998).

Splitting and reordering change only the descriptors, so their cost is independent of the text length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class Piece(NamedTuple):
    """A span of ``length`` bytes at offset ``start`` in the buffer with index ``buffer``."""

    buffer: int
    start: int
    length: int


@dataclass(frozen=True)
class PieceTable:
    """The text formed by concatenating ``pieces`` in order."""

    buffers: tuple[bytes, ...]
    pieces: tuple[Piece, ...]

    @classmethod
    def of(cls, text: bytes) -> PieceTable:
        """Create a table that holds ``text`` as a single piece."""
        return cls((text,), (Piece(0, 0, len(text)),))

    def cut(self, *offsets: int) -> PieceTable:
        """Return the same text split at each byte offset. Splitting at an existing boundary adds an empty piece."""
        pieces = list(self.pieces)
        for offset in offsets:
            index, split_at = _locate(pieces, offset)
            buffer, start, length = pieces[index]
            pieces[index : index + 1] = Piece(buffer, start, split_at), Piece(
                buffer, start + split_at, length - split_at
            )
        return PieceTable(self.buffers, tuple(pieces))

    def select(self, indices: Sequence[int]) -> PieceTable:
        """Return a table of the pieces at ``indices``, in the given order."""
        return PieceTable(self.buffers, tuple(self.pieces[index] for index in indices))

    def __add__(self, other: PieceTable) -> PieceTable:
        reindexed = (
            Piece(buffer + len(self.buffers), start, length)
            for buffer, start, length in other.pieces
        )
        return PieceTable(self.buffers + other.buffers, (*self.pieces, *reindexed))

    def __iter__(self) -> Iterator[memoryview]:
        return (
            memoryview(self.buffers[buffer])[start : start + length]
            for buffer, start, length in self.pieces
        )

    def __bytes__(self) -> bytes:
        return b"".join(self)

    def sha256(self) -> str:
        """Return the SHA-256 hex digest, streaming from the buffers without materializing the text."""
        digest = hashlib.sha256()
        for view in self:
            digest.update(view)
        return digest.hexdigest()


def invert_permutation(permutation: Sequence[int]) -> list[int]:
    """Return the inverse of ``permutation``."""
    return sorted(range(len(permutation)), key=permutation.__getitem__)


def _locate(pieces: Sequence[Piece], offset: int) -> tuple[int, int]:
    bytes_seen = 0
    for index, piece in enumerate(pieces):
        if bytes_seen <= offset <= bytes_seen + piece.length:
            return index, offset - bytes_seen
        bytes_seen += piece.length
    raise IndexError(f"byte {offset} lies outside a text of {bytes_seen} bytes")

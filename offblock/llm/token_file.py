"""A file format for token ids, bit-packed at the smallest possible fixed width.

All numbers are little-endian. The file layout is:

- blocks of ``block_ids`` ids each (the last may have fewer), LSB first, padded to a byte boundary
- the byte offset of every block, then the end offset of the last (int64)
- the CRC-32 of every block (int64)
- the id of every document, ascending (int64)
- the offset of every document's first token, then the total token count (int64)
- the trailer: bits per id, ``block_ids``, block count, document count (int64), eight magic bytes
"""

import struct
import zlib
from array import array
from typing import BinaryIO

import numpy as np

from offblock.errors import OffblockError

BLOCK_IDS = 2**16

_MAGIC = b"OFFBITS1"
_TRAILER = struct.Struct("<4q8s")
# A group of eight ids is byte-aligned at any bit width.
_LANES = 8


class CorruptFileError(OffblockError):
    """Raised when a file is truncated, corrupted, or not a token file."""


def bits_for(largest_id: int) -> int:
    """Return the minimum bit width for ids from 0 to ``largest_id``."""
    return max(1, largest_id.bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids using ``bits`` bits each. Supports widths from 1 to 32."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"Id {ids.max()} does not fit in {bits} bits.")
    groups = np.pad(ids, (0, -len(ids) % _LANES)).astype(np.uint64).reshape(-1, _LANES)
    buffer = np.zeros((len(groups), bits + 8), np.uint8)
    for lane in range(_LANES):
        window, shift = _lane_window(buffer, lane, bits)
        window |= groups[:, lane] << shift
    return buffer[:, :bits].tobytes()[: -(-len(ids) * bits // 8)]


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Decode ``count`` ids from bytes produced by ``pack``."""
    groups = np.empty((-(-count // _LANES), _LANES), np.uint32)
    buffer = np.zeros((len(groups), bits + 8), np.uint8)
    padded = packed.ljust(len(groups) * bits, b"\0")
    buffer[:, :bits] = np.frombuffer(padded, np.uint8).reshape(-1, bits)
    for lane in range(_LANES):
        window, shift = _lane_window(buffer, lane, bits)
        groups[:, lane] = (window >> shift) & (2**bits - 1)
    return groups.ravel()[:count]


def _lane_window(buffer: np.ndarray, lane: int, bits: int) -> tuple[np.ndarray, int]:
    """Return a 64-bit view covering ``lane`` in each group, and the lane's bit offset within it."""
    first_byte, shift = divmod(lane * bits, 8)
    return buffer[:, first_byte : first_byte + 8].view("<u8")[:, 0], shift


class TokenFileWriter:
    """Streaming writer that keeps only the index and one partial block in memory."""

    def __init__(self, stream: BinaryIO, bits: int, block_ids: int = BLOCK_IDS):
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._unfinished = np.zeros(0, np.uint32)
        self._offsets = array("q", [0])
        self._checksums = array("q")
        self.doc_ids = array("q")
        self.bounds = array("q", [0])

    def add(self, doc_ids: np.ndarray, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Append documents, given their concatenated token ids and per-document lengths."""
        self.doc_ids.extend(doc_ids.tolist())
        self.bounds.extend((self.bounds[-1] + np.cumsum(lengths)).tolist())
        pending = np.concatenate([self._unfinished, ids])
        while len(pending) >= self._block_ids:
            self._write_block(pending[: self._block_ids])
            pending = pending[self._block_ids :]
        self._unfinished = pending

    def finish(self) -> None:
        """Flush the last block, then write the index and trailer."""
        if len(self._unfinished):
            self._write_block(self._unfinished)
        for section in (self._offsets, self._checksums, self.doc_ids, self.bounds):
            self._stream.write(np.array(section, "<i8").tobytes())
        counts = len(self._checksums), len(self.doc_ids)
        self._stream.write(_TRAILER.pack(self._bits, self._block_ids, *counts, _MAGIC))

    def _write_block(self, ids: np.ndarray) -> None:
        block = pack(ids, self._bits)
        self._stream.write(block)
        self._offsets.append(self._offsets[-1] + len(block))
        self._checksums.append(zlib.crc32(block))


class TokenFileReader:
    """Random-access reader that loads only the blocks overlapping the requested token range."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        trailer_start = stream.seek(0, 2) - _TRAILER.size
        trailer = (
            self._bytes(trailer_start, _TRAILER.size) if trailer_start >= 0 else b""
        )
        if not trailer.endswith(_MAGIC):
            raise CorruptFileError("The file does not end like a token file.")
        self.bits, self._block_ids, n_blocks, n_docs, _ = _TRAILER.unpack(trailer)
        ends = np.cumsum([n_blocks + 1, n_blocks, n_docs, n_docs + 1]).tolist()
        index = np.frombuffer(
            self._bytes(trailer_start - 8 * ends[-1], 8 * ends[-1]), "<i8"
        )
        self._offsets, self._checksums, self.doc_ids, self.bounds = np.split(
            index, ends[:-1]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, clamping the range to the file's bounds."""
        start, stop = max(start, 0), min(stop, int(self.bounds[-1]))
        if start >= stop:
            return np.zeros(0, np.uint32)
        first_block, offset = divmod(start, self._block_ids)
        blocks = [
            self._block(i) for i in range(first_block, -(-stop // self._block_ids))
        ]
        return np.concatenate(blocks)[offset : offset + stop - start]

    def _block(self, block_index: int) -> np.ndarray:
        start, end = self._offsets[block_index : block_index + 2].tolist()
        block = self._bytes(start, end - start)
        if zlib.crc32(block) != self._checksums[block_index]:
            raise CorruptFileError(f"Block {block_index} does not match its checksum.")
        count = min(
            self._block_ids, int(self.bounds[-1]) - block_index * self._block_ids
        )
        return unpack(block, self.bits, count)

    def _bytes(self, start: int, length: int) -> bytes:
        self._stream.seek(start)
        return self._stream.read(length)

"""Read and write BGZF (blocked gzip), whose members are at most 64 KiB and store their own size.

The format is defined in section 4.1 of the SAM specification. Any gzip reader can read it, but it
is also splittable: the members, called blocks, can be located and decompressed independently, so
many tasks can read one file in parallel.
"""

import struct
import zlib
from collections.abc import Iterator

import pyarrow as pa

MAX_BLOCK_BYTES = 2**16
MAX_TEXT_BYTES = 65_280
COMPRESSION_LEVEL = 1

_READ_AHEAD_BYTES = 2**20
_GZIP_WBITS = zlib.MAX_WBITS | 16

# A block's gzip header through the extra field length (XLEN), and the block size subfield prefix.
_MAGIC = b"\x1f\x8b\x08\x04"
_HEADER = _MAGIC + b"\x00\x00\x00\x00\x00\xff\x06\x00"
_SIZE_FIELD = b"BC\x02\x00"


def block(text: bytes, level: int = COMPRESSION_LEVEL) -> bytes:
    """Compress ``text`` into a single BGZF block."""
    compressed = zlib.compress(text, level, wbits=-zlib.MAX_WBITS)
    body = compressed + struct.pack("<II", zlib.crc32(text), len(text))
    block_size = len(_HEADER + _SIZE_FIELD) + 2 + len(body)
    return _HEADER + _SIZE_FIELD + struct.pack("<H", block_size - 1) + body


def compress_blocks(text: bytes, chunk_size: int = MAX_TEXT_BYTES) -> bytes:
    """Compress ``text`` into blocks of ``chunk_size`` input bytes each. The last may be shorter."""
    return b"".join(
        block(text[pos : pos + chunk_size]) for pos in range(0, len(text), chunk_size)
    )


EOF_BLOCK = block(b"")


class BlockReader:
    """Reads the lines that belong to one split (byte range) of an open gzip file.

    A split owns the members from its first block up to the next split's first block. As in Hadoop's
    TextInputFormat, it leaves its first line to the previous split and reads past its end to finish
    one more line. So a block is decompressed by its owner, and again only if such a line extends
    into it.
    """

    def __init__(self, source: pa.NativeFile):
        self._source, self._size = source, source.size()
        self._buffer, self._buffer_start = b"", 0

    def has_blocks(self) -> bool:
        return self._source.read_at(len(_MAGIC), 0) == _MAGIC and bool(
            self._block_size(0)
        )

    def owned_text(self, start: int, end: int) -> Iterator[tuple[int, bytes]]:
        """Yield the split's lines as ``(member offset, text fragment)`` pairs.

        Every non-empty member that the split owns is yielded, even if none of its text belongs to
        the split's lines.
        """
        offset = self._first_border(start, end) if start else 0
        skipping_first_line, in_split = start > 0, True
        while offset < self._size:
            in_split = in_split and not (offset >= end and self._is_border(offset))
            if skipping_first_line and not in_split:
                return
            member_offset = offset
            for text, offset in self._inflated(member_offset):
                if not text:
                    continue
                first_line_end = text.find(b"\n") + 1
                if skipping_first_line:
                    skipping_first_line = not first_line_end
                    yield member_offset, (
                        b"" if skipping_first_line else text[first_line_end:]
                    )
                elif in_split or not first_line_end:
                    yield member_offset, text
                else:
                    yield member_offset, text[:first_line_end]
                    return

    def _first_border(self, start: int, end: int) -> int:
        """Return the offset of the first block boundary in a split, or the file size if it has none."""
        for offset in range(start, end, MAX_BLOCK_BYTES):
            data = self._read(
                offset, min(MAX_BLOCK_BYTES, end - offset) + len(_MAGIC) - 1
            )
            pos = -1
            while (pos := data.find(_MAGIC, pos + 1)) >= 0:
                if self._is_border(offset + pos):
                    return offset + pos
        return self._size

    def _is_border(self, offset: int) -> bool:
        """Check whether ``offset`` is a block boundary.

        Valid headers must chain to EOF or for more than the maximum block size, which rules out
        false positives from header-like bytes inside a single block.
        """
        pos = offset
        while pos < self._size and pos - offset <= MAX_BLOCK_BYTES:
            if not (block_size := self._block_size(pos)):
                return False
            pos += block_size
        return pos <= self._size

    def _block_size(self, offset: int) -> int | None:
        header = self._read(offset, len(_HEADER))
        if not header.startswith(_MAGIC):
            return None
        extra = self._read(offset + len(header), int.from_bytes(header[-2:], "little"))
        while extra and not extra.startswith(_SIZE_FIELD):
            extra = extra[4 + int.from_bytes(extra[2:4], "little") :]
        return int.from_bytes(extra[4:6], "little") + 1 if extra else None

    def _inflated(self, member_offset: int) -> Iterator[tuple[bytes, int]]:
        """Decompress and validate a member, yielding its text and the file offset reached.

        A plain (non-BGZF) gzip member is yielded in chunks.
        """
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        block_size = self._block_size(member_offset)
        pos = member_offset
        while not decompressor.eof:
            if not (data := self._read(pos, block_size or MAX_BLOCK_BYTES)):
                raise EOFError(f"the member at byte {member_offset} is cut short")
            text = decompressor.decompress(data)
            pos += len(data) - len(decompressor.unused_data)
            if block_size and (
                pos != member_offset + block_size or not decompressor.eof
            ):
                raise OSError(
                    f"the block at byte {member_offset} does not have its stated size"
                )
            yield text, pos

    def _read(self, offset: int, n_bytes: int) -> bytes:
        end = min(offset + n_bytes, self._size)
        is_buffered = self._buffer_start <= offset and end <= self._buffer_start + len(
            self._buffer
        )
        if offset < end and not is_buffered:
            self._buffer = self._source.read_at(max(n_bytes, _READ_AHEAD_BYTES), offset)
            self._buffer_start = offset
        return self._buffer[offset - self._buffer_start : end - self._buffer_start]

"""Read and write the Zstandard seekable format.

A file consists of independent frames followed by a seek table of their sizes and checksums. The
seek table is a skippable frame, so any standard zstd tool can decompress the whole file.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from namepulse.llm.ragged import lengths_to_offsets

# Magic numbers and struct layouts of the seekable format.
_METADATA_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<III")
_FOOTER = struct.Struct("<IBI")


class CorruptFileError(OSError):
    """Raised when a file's seek table, frame sizes or checksums do not match its content."""


def _checksum(content) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


class Writer:
    def __init__(self, file: pa.NativeFile, level: int) -> None:
        self._file = file
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self.size = 0

    def _append(self, frame: bytes, content) -> None:
        self._file.write(frame)
        self._entries += _ENTRY.pack(
            len(frame), memoryview(content).nbytes, _checksum(content)
        )
        self.size += len(frame)

    def add(self, content) -> None:
        self._append(self._compressor.compress(content), content)

    def close(self, metadata: bytes) -> None:
        """Write ``metadata`` as a skippable frame, append the seek table and close the file."""
        self._append(
            _pack_skippable_frame(
                _METADATA_MAGIC, metadata + struct.pack("<I", _checksum(metadata))
            ),
            b"",
        )
        footer = _FOOTER.pack(
            len(self._entries) // _ENTRY.size, _CHECKSUM_FLAG, _SEEKABLE_MAGIC
        )
        self._file.write(
            _pack_skippable_frame(_SEEK_TABLE_MAGIC, bytes(self._entries) + footer)
        )
        self._file.close()


class Reader:
    """Loads the seek table and metadata (``note``) eagerly, and data frames on demand."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, max(table_end, 0)).ljust(_FOOTER.size)
        num_frames, flags, magic = _FOOTER.unpack(footer)
        table_start = table_end - num_frames * _ENTRY.size
        if (magic, flags) != (
            _SEEKABLE_MAGIC,
            _CHECKSUM_FLAG,
        ) or not 0 <= table_start < table_end:
            raise CorruptFileError("the file does not end with a seek table")
        seek_table = np.frombuffer(
            file.read_at(table_end - table_start, table_start), "<u4"
        )
        compressed_sizes, decompressed_sizes, self._checksums = (
            seek_table.reshape(-1, 3).astype(np.int64).T
        )
        self._offsets = lengths_to_offsets(compressed_sizes)
        self.sizes = decompressed_sizes[:-1]
        if self._offsets[-1] + _SKIPPABLE_HEADER.size != table_start:
            raise CorruptFileError(
                "the seek table does not add up to the size of the file"
            )
        metadata_payload = self._stored(num_frames - 1, num_frames)[
            _SKIPPABLE_HEADER.size :
        ]
        self.note = bytes(metadata_payload[:-4])
        if struct.pack("<I", _checksum(self.note)) != metadata_payload[-4:]:
            raise CorruptFileError("the file's note fails its checksum")

    def _stored(self, start_frame: int, stop_frame: int) -> memoryview:
        start, end = self._offsets[[start_frame, stop_frame]].tolist()
        return memoryview(self._file.read_at(end - start, start))

    def frames(self, start_frame: int, stop_frame: int) -> list[bytes]:
        """Fetch consecutive frames in a single read, then decompress and verify each one."""
        compressed = self._stored(start_frame, stop_frame)
        contents = []
        offsets = (
            self._offsets[start_frame : stop_frame + 1] - self._offsets[start_frame]
        ).tolist()
        for index, start, end in zip(
            range(start_frame, stop_frame), offsets, offsets[1:]
        ):
            try:
                content = self._decompressor.decompress(compressed[start:end])
            except zstandard.ZstdError as error:
                raise CorruptFileError(
                    f"frame {index} cannot be decompressed"
                ) from error
            if (len(content), _checksum(content)) != (
                self.sizes[index],
                self._checksums[index],
            ):
                raise CorruptFileError(f"frame {index} fails its checksum")
            contents.append(content)
        return contents

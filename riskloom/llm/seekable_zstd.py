"""Reader and writer for the Zstandard seekable format: independent frames plus a seek table.

The seek table is a skippable frame, so any Zstandard tool can decompress the file as one stream.
"""

import struct
from itertools import accumulate

import pyarrow as pa
import zstandard

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")


class FrameWriter:
    """Groups records into frames of about ``frame_bytes``. No record is split between frames."""

    def __init__(self, file: pa.NativeFile, frame_bytes: int, level: int) -> None:
        self._file, self._frame_bytes = file, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def append(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and its offset in the decompressed frame."""
        if len(self._pending) + len(record) > self._frame_bytes:
            self._close_frame()
        location = len(self._entries), len(self._pending)
        self._pending += record
        return location

    def finish(self) -> None:
        """Write the last frame and the seek table."""
        self._close_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._file.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _close_frame(self) -> None:
        if self._pending:
            frame = self._compressor.compress(self._pending)
            self._file.write(frame)
            self._entries.append(_ENTRY.pack(len(frame), len(self._pending)))
            self._pending = bytearray()


class FrameReader:
    """Reads records by frame index and offset, decompressing only the frames that contain them."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - _FOOTER.size
        num_frames, descriptor, magic = _FOOTER.unpack(
            file.read_at(_FOOTER.size, footer_offset)
        )
        if magic != _SEEKABLE_MAGIC or descriptor:
            raise ValueError("the file does not end in a plain seek table")
        seek_table = file.read_at(
            num_frames * _ENTRY.size, footer_offset - num_frames * _ENTRY.size
        )
        self._bounds = [
            0,
            *accumulate(
                compressed_size for compressed_size, _ in _ENTRY.iter_unpack(seek_table)
            ),
        ]
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        self._frame, self._contents = None, b""

    def read(self, frame_index: int, offset: int, length: int) -> bytes:
        """Read ``length`` bytes at ``offset`` in a frame. A corrupt frame fails its checksum."""
        if frame_index != self._frame:
            start, end = self._bounds[frame_index : frame_index + 2]
            self._contents = self._decompressor.decompress(
                self._file.read_at(end - start, start)
            )
            self._frame = frame_index
        return self._contents[offset : offset + length]

"""Read and write the Zstandard seekable format: independent frames, then a seek table that standard decoders skip."""

import struct
from typing import BinaryIO

import numpy as np
import zstandard

from ticketloom.llm.buffers import lengths_to_offsets

# Magic numbers for the skippable frame that contains the seek table, and for the seek table footer.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_FRAME_HEADER = _ENTRY = "<II"
_FOOTER = "<IBI"
_FOOTER_BYTES = struct.calcsize(_FOOTER)


class SeekableWriter:
    """Appends compressed frames to a stream. Call `finish` to write the seek table."""

    def __init__(self, sink: BinaryIO, level: int = 3):
        self._sink, self._entries = sink, []
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)

    def add_frame(self, content: bytes) -> int:
        """Write one frame and return its index."""
        frame = self._compressor.compress(content)
        self._sink.write(frame)
        self._entries.append(struct.pack(_ENTRY, len(frame), len(content)))
        return len(self._entries) - 1

    def finish(self) -> None:
        """Write the seek table."""
        seek_table = b"".join(self._entries) + struct.pack(
            _FOOTER, len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(
            struct.pack(_FRAME_HEADER, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )


class SeekableReader:
    """Provides random access to a file's frames using its seek table."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = source.seek(0, 2) - _FOOTER_BYTES
        footer = (
            self._read(footer_offset, _FOOTER_BYTES)
            if footer_offset > 0
            else bytes(_FOOTER_BYTES)
        )
        num_frames, flags, magic = struct.unpack(_FOOTER, footer)
        if magic != _SEEKABLE_MAGIC:
            raise ValueError(
                "The file does not end in a seek table; it may be cut off."
            )
        fields_per_entry = 3 if flags & _HAS_CHECKSUMS else 2
        seek_table = self._read(
            footer_offset - 4 * fields_per_entry * num_frames,
            4 * fields_per_entry * num_frames,
        )
        self._offsets = lengths_to_offsets(
            np.frombuffer(seek_table, "<u4")[::fields_per_entry]
        ).tolist()

    def __len__(self) -> int:
        return len(self._offsets) - 1

    def frame(self, index: int) -> bytes:
        """Return the decompressed content of one frame. Raises if a corrupt frame fails its checksum."""
        start, stop = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._read(start, stop - start))

    def _read(self, offset: int, size: int) -> bytes:
        self._source.seek(offset)
        return self._source.read(size)

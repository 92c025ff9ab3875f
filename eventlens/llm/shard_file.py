"""Read and write shard files of token ids in the Zstandard seekable format. All integers are little-endian.

    document frames   one independent zstandard frame per document, containing its token ids
    id frame          skippable: bytes per token id, count of leading null-id documents, checksum, document ids
    seek table        skippable: compressed size, decompressed size and checksum of each frame above, then a footer

Any zstandard tool can decompress a shard to the raw token ids. A reader that starts from the footer can
instead decompress and verify individual documents.
"""

import struct
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

# The magic numbers and the checksum flag of the seekable format, and the skippable magic number of the id frame.
SEEK_TABLE_MAGIC = 0x184D2A5E
FOOTER_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ID_FRAME_MAGIC = 0x184D2A50

_SKIPPABLE_HEADER = "<II"
_ID_HEADER = "<BII"
_ENTRY = "<III"
_FOOTER = "<IBI"
_READ_BYTES = 2**20


class CorruptShardError(ValueError):
    """Raised when a shard file is truncated or fails checksum validation."""


class ShardWriter:
    """Appends documents to ``sink``. Add null-id documents first, and call `finish` to make the file readable."""

    def __init__(self, sink: pa.NativeFile, id_bytes: int, level: int):
        self._sink, self._id_bytes = sink, id_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()
        self._doc_ids = bytearray()
        self._unnamed = 0

    def add(self, doc_id: int | None, token_ids: bytes) -> None:
        if doc_id is None:
            self._unnamed += 1
        else:
            self._doc_ids += struct.pack("<q", doc_id)
        self._write_frame(self._compressor.compress(token_ids), token_ids)

    def finish(self) -> None:
        header = struct.pack(
            _ID_HEADER,
            self._id_bytes,
            self._unnamed,
            _checksum(self._doc_ids, self._id_bytes),
        )
        self._write_frame(
            _build_skippable_frame(ID_FRAME_MAGIC, header + self._doc_ids), b""
        )
        footer = struct.pack(
            _FOOTER,
            len(self._entries) // struct.calcsize(_ENTRY),
            HAS_CHECKSUMS,
            FOOTER_MAGIC,
        )
        self._sink.write(
            _build_skippable_frame(SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write_frame(self, frame: bytes, content: bytes) -> None:
        self._sink.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(content), _checksum(content)
        )


class ShardReader:
    """Reads a shard via its seek table. Frame ``i`` holds document ``doc_ids[i]`` at token offset ``starts[i]``."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        compressed_sizes, decompressed_sizes, self._checksums = self._seek_table().T
        self._offsets = np.concatenate([[0], np.cumsum(compressed_sizes)]).tolist()
        content = self._bytes_of(len(compressed_sizes) - 1, len(compressed_sizes))[
            struct.calcsize(_SKIPPABLE_HEADER) :
        ]
        self._id_bytes, null_id_count, checksum = struct.unpack_from(
            _ID_HEADER, content
        )
        packed_ids = content[struct.calcsize(_ID_HEADER) :]
        if (
            _checksum(packed_ids, self._id_bytes) != checksum
            or null_id_count + len(packed_ids) // 8 != len(compressed_sizes) - 1
        ):
            raise CorruptShardError("the document ids are damaged")
        self.doc_ids: list[int | None] = [None] * null_id_count + np.frombuffer(
            packed_ids, "<i8"
        ).tolist()
        self.starts = (
            np.cumsum(decompressed_sizes) - decompressed_sizes
        ) // self._id_bytes

    def read(self, frames: Sequence[int]) -> Iterator[tuple[range, list[np.ndarray]]]:
        """Yield the token ids in ``frames`` (sorted ascending) as contiguous frame ranges, using one read per range."""
        for frame_range in self._runs(frames):
            data, base = (
                memoryview(self._bytes_of(frame_range.start, frame_range.stop)),
                self._offsets[frame_range.start],
            )
            buffers = (
                data[self._offsets[frame] - base : self._offsets[frame + 1] - base]
                for frame in frame_range
            )
            yield frame_range, list(map(self._decode, frame_range, buffers))

    def _seek_table(self) -> np.ndarray:
        footer_start = self._source.size() - struct.calcsize(_FOOTER)
        if footer_start < 0:
            raise CorruptShardError("the file is cut short")
        frame_count, flags, magic = struct.unpack(
            _FOOTER, self._source.read_at(struct.calcsize(_FOOTER), footer_start)
        )
        size = frame_count * struct.calcsize(_ENTRY)
        if (magic, flags) != (
            FOOTER_MAGIC,
            HAS_CHECKSUMS,
        ) or not 0 < size <= footer_start:
            raise CorruptShardError("the file does not end in a seek table")
        entries = (
            np.frombuffer(self._source.read_at(size, footer_start - size), "<u4")
            .reshape(-1, 3)
            .astype(np.int64)
        )
        if (
            entries[:, 0].sum() + struct.calcsize(_SKIPPABLE_HEADER) + size
            != footer_start
        ):
            raise CorruptShardError("the seek table does not fit the file")
        return entries

    def _runs(self, frames: Sequence[int]) -> Iterator[range]:
        frame_range = range(0)
        for frame in frames:
            if frame_range and (
                frame != frame_range.stop
                or self._offsets[frame] - self._offsets[frame_range.start] > _READ_BYTES
            ):
                yield frame_range
                frame_range = range(0)
            frame_range = range(frame_range.start if frame_range else frame, frame + 1)
        if frame_range:
            yield frame_range

    def _bytes_of(self, start_frame: int, end_frame: int) -> bytes:
        return self._source.read_at(
            self._offsets[end_frame] - self._offsets[start_frame],
            self._offsets[start_frame],
        )

    def _decode(self, frame: int, data: memoryview) -> np.ndarray:
        try:
            content = self._decompressor.decompress(data)
        except zstandard.ZstdError as error:
            raise CorruptShardError(f"frame {frame} cannot be decompressed") from error
        if _checksum(content) != self._checksums[frame]:
            raise CorruptShardError(f"frame {frame} does not match its checksum")
        return np.frombuffer(content, f"<u{self._id_bytes}")


def _checksum(content: bytes, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(content, seed) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_SKIPPABLE_HEADER, magic, len(content)) + content

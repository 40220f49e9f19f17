"""List the members of a ZIP or ZIP64 archive using a few byte-range reads."""

import struct
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Takes (offset, length) and returns that byte range, which is shorter only at end of file.
RangeReader = Callable[[int, int], bytes]

STORED, DEFLATED = 0, 8


class CorruptArchiveError(ValueError):
    """Raised when archive data does not conform to its format."""


class _RecordLayout(NamedTuple):
    mark: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple:
        if len(data) < offset + self.size or not data.startswith(self.mark, offset):
            raise CorruptArchiveError("a ZIP record is cut off or out of place")
        return struct.unpack_from(self.layout, data, offset)


# ZIP record signatures and struct layouts. Unused fields are skipped.
_EOCD = _RecordLayout(b"PK\x05\x06", "<4xH4xHIIH")
_ZIP64_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<16xI12xQQQ")
_DIRECTORY_ENTRY = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")
_ZIP64_FIELD, _IN_ZIP64_FIELD = 1, 0xFFFFFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11

_MAX_FIELD_BYTES = 0xFFFF
_MAX_ENTRY_BYTES = _DIRECTORY_ENTRY.size + 3 * _MAX_FIELD_BYTES
_DIRECTORY_BYTES_PER_READ = 4 << 20


class ZipMember(NamedTuple):
    """A central directory entry. ``size`` is the compressed size in bytes."""

    name: str
    method: int
    encrypted: bool
    size: int
    header_offset: int

    def data_offset(self, read_range: RangeReader) -> int:
        """Return the member's data offset. Reads the local header, whose fields may differ from the directory's."""
        name_length, extra_length = _LOCAL_HEADER.unpack(
            read_range(self.header_offset, _LOCAL_HEADER.size)
        )
        return self.header_offset + _LOCAL_HEADER.size + name_length + extra_length


def _locate_directory(read_range: RangeReader, file_size: int) -> tuple[int, int, int]:
    """Return the entry count, size and offset of the central directory."""
    tail_size = min(file_size, _ZIP64_LOCATOR.size + _EOCD.size + _MAX_FIELD_BYTES)
    tail = read_range(file_size - tail_size, tail_size)
    # The archive comment may also contain the signature; the real EOCD record is the one whose comment ends at EOF.
    cursor = max(len(tail) - _EOCD.size + len(_EOCD.mark), 0)
    while (cursor := tail.rfind(_EOCD.mark, 0, cursor)) >= 0:
        disk, *directory, comment_length = _EOCD.unpack(tail, cursor)
        if cursor + _EOCD.size + comment_length == len(tail):
            break
    else:
        raise CorruptArchiveError("it has no ZIP directory")
    if cursor >= _ZIP64_LOCATOR.size and tail.startswith(
        _ZIP64_LOCATOR.mark, cursor - _ZIP64_LOCATOR.size
    ):
        (offset,) = _ZIP64_LOCATOR.unpack(tail, cursor - _ZIP64_LOCATOR.size)
        disk, *directory = _ZIP64_EOCD.unpack(
            read_range(min(offset, file_size), _ZIP64_EOCD.size)
        )
    count, size, offset = directory
    if disk or offset + size > file_size:
        raise CorruptArchiveError("its ZIP directory lies outside the file")
    return count, size, offset


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace overflowed 32-bit values from the ZIP64 extra field, which stores only those values, in order."""
    if not (count := values.count(_IN_ZIP64_FIELD)):
        return values
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD and 8 * count <= min(length, len(extra) - 4):
            zip64_values = iter(struct.unpack_from(f"<{count}Q", extra, 4))
            return [
                next(zip64_values) if value == _IN_ZIP64_FIELD else value
                for value in values
            ]
        extra = extra[4 + length :]
    raise CorruptArchiveError("a ZIP entry lacks its ZIP64 field")


def members(read_range: RangeReader, file_size: int) -> Iterator[ZipMember]:
    """Yield the central directory entries, reading in chunks to support directories of any size."""
    count, size, position = _locate_directory(read_range, file_size)
    end, buffer, cursor = position + size, b"", 0
    for _ in range(count):
        if len(buffer) - cursor < _MAX_ENTRY_BYTES and position < end:
            read_size = min(_DIRECTORY_BYTES_PER_READ, end - position)
            buffer = buffer[cursor:] + read_range(position, read_size)
            cursor = 0
            position = position + read_size
        flags, method, compressed_size, uncompressed_size, *lengths, offset = (
            _DIRECTORY_ENTRY.unpack(buffer, cursor)
        )
        name_end = cursor + _DIRECTORY_ENTRY.size + lengths[0]
        name = buffer[cursor + _DIRECTORY_ENTRY.size : name_end].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437", "replace"
        )
        _, compressed_size, offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, offset],
            buffer[name_end : name_end + lengths[1]],
        )
        if offset + compressed_size > file_size:
            raise CorruptArchiveError(f"the member {name} lies outside the file")
        yield ZipMember(name, method, bool(flags & _ENCRYPTED), compressed_size, offset)
        cursor += _DIRECTORY_ENTRY.size + sum(lengths)

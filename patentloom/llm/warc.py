"""Parse and serialise WARC records, and format the CDXJ index lines that reference them."""

import json
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple, Self

from patentloom.llm.zip_directory import CorruptArchiveError

GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_STATUS_LINE = re.compile(r"HTTP/\S+ +([0-9]{3})")
_CHUNK_HEADER = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[^\n]*\n")
_URL_PATTERN = re.compile(
    r"https?://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]*)(:\d+)?/?([^#]*)"
)
_RECORD_TERMINATOR = b"\r\n\r\n"


def _parse_headers(data: bytes | bytearray) -> tuple[str, dict[str, str], int]:
    """Return a message's start line, its headers keyed by lowercase name, and its body offset."""
    separator = _BLANK_LINE.search(data)
    header_end, body_start = separator.span() if separator else (len(data), len(data))
    start_line, *lines = _HEADER_FOLD.sub(
        " ", data[:header_end].decode("utf-8", "replace")
    ).split("\n")
    fields = (line.partition(":") for line in lines)
    return (
        start_line,
        {name.lower(): value.strip() for name, _, value in fields},
        body_start,
    )


def _parse_record_header(data: bytes | bytearray) -> tuple[dict[str, str], int, int]:
    """Return the first record's header fields and the start and end offsets of its content block."""
    version, fields, start = _parse_headers(data)
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise CorruptArchiveError("no WARC record starts here")
    return fields, start, start + int(fields["content-length"])


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body, or return it unchanged if the crawler already decoded it but kept the header."""
    chunks, offset = [], 0
    while chunk_header := _CHUNK_HEADER.match(body, offset):
        if not (size := int(chunk_header[1], 16)):
            return b"".join(chunks)
        offset = min(chunk_header.end() + size, len(body))
        chunks.append(body[chunk_header.end() : offset])
    return body


def serialise_record(fields: dict[str, object], block: bytes) -> bytes:
    """Serialise a WARC 1.1 record, omitting fields whose value is None."""
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [
            f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode(),
            block,
            _RECORD_TERMINATOR,
        ]
    )


class Record(NamedTuple):
    """A parsed WARC record: its header fields, the HTTP status and headers if present, and the payload."""

    fields: dict[str, str]
    status: int | None
    http_fields: dict[str, str]
    payload: bytes

    @classmethod
    def parse(cls, data: bytes) -> Self:
        """Parse one record, either uncompressed or stored as a single gzip member."""
        data = (
            zlib.decompress(data, GZIP_WBITS) if data.startswith(_GZIP_MAGIC) else data
        )
        fields, start, end = _parse_record_header(data)
        if end > len(data):
            raise CorruptArchiveError("the record is cut off")
        block = data[start:end]
        if not fields.get("content-type", "").startswith("application/http"):
            return cls(fields, None, {}, block)
        start_line, http_fields, start = _parse_headers(block)
        status = _STATUS_LINE.match(start_line)
        is_chunked = "chunked" in http_fields.get("transfer-encoding", "").lower()
        payload = _decode_chunked_body(block[start:]) if is_chunked else block[start:]
        return cls(fields, status and int(status[1]), http_fields, payload)

    @property
    def url(self) -> str | None:
        """The target URI, without the angle brackets that some writers add."""
        target = self.fields.get("warc-target-uri")
        return target[1:-1] if target and target[0] + target[-1] == "<>" else target


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress concatenated deflate streams. ``wbits`` selects the container format, as in zlib."""
    decompressor = zlib.decompressobj(wbits)
    incomplete = False
    for chunk in chunks:
        while chunk:
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            incomplete = not decompressor.eof
            decompressor = decompressor if incomplete else zlib.decompressobj(wbits)
    if incomplete:
        raise CorruptArchiveError("compressed data is cut off")


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Yield the raw bytes of each record in a WARC file. Used for files that have no index."""
    buffer = bytearray()

    def read_next_chunk() -> bytes:
        if not (chunk := next(chunks, None)):
            raise CorruptArchiveError("the last record is cut off")
        buffer.extend(chunk)
        return chunk

    while buffer or (buffer := bytearray(next(chunks, b""))):
        if buffer[0] == _GZIP_MAGIC[0]:
            decompressor = zlib.decompressobj(GZIP_WBITS)
            decompressor.decompress(buffer)
            while not decompressor.eof:
                decompressor.decompress(read_next_chunk())
            length = len(buffer) - len(decompressor.unused_data)
        else:
            while not _BLANK_LINE.search(buffer):
                read_next_chunk()
            length = _parse_record_header(buffer)[2] + len(_RECORD_TERMINATOR)
            while len(buffer) < length:
                read_next_chunk()
        yield bytes(buffer[:length])
        del buffer[:length]


def url_sort_key(url: str) -> str:
    """Return a URL's SURT-style index key: lowercased, without scheme or fragment, and with host labels reversed."""
    url = url.lower().replace(" ", "%20")
    if not (url_match := _URL_PATTERN.match(url)):
        return url
    host, port, path_and_query = url_match.groups("")
    return f"{','.join(reversed(host.split('.')))}{port})/{path_and_query}"


def format_cdxj_line(url: str, date: str, **facts: object) -> str:
    """Format a capture's CDXJ line. ``filename``, ``offset`` and ``length`` in ``facts`` locate its record."""
    return f"{url_sort_key(url)} {re.sub('[^0-9]', '', date)[:14]} {json.dumps({'url': url, **facts})}"

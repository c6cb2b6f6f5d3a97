"""Serialize and parse WARC 1.1 records and archives that compress each record with a shared Zstandard dictionary."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping, Sequence

import zstandard

_HEADER, _HEADER_BYTES = "<II", 8
# Magic numbers for skippable frames, one of which identifies the archive's dictionary frame.
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D
_BLANK_LINE = b"\r\n\r\n"
_MIN_SAMPLES = 32
_READ_BYTES = 1 << 13


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its header fields, keyed by lowercase name, and its content block."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("a frame does not hold exactly one WARC record")
    return fields, body[:length]


def http_header(payload_bytes: int) -> bytes:
    """Build the HTTP 200 response header for an HTML payload of the given size."""
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def http_payload(block: bytes) -> bytes:
    """Return the body of an HTTP message."""
    return block.partition(_BLANK_LINE)[2]


def train_dictionary(records: Sequence[bytes], size: int, level: int) -> bytes:
    """Train a dictionary of at most ``size`` bytes, repeating records if there are too few for the trainer."""
    samples = list(records) * -(-_MIN_SAMPLES // len(records))
    size = max(min(size, sum(map(len, records)) // 16), 1024)
    return zstandard.train_dictionary(size, samples, k=512, d=8, level=level).as_bytes()


def skippable_header(length: int, magic: int = _SKIPPABLE_MAGICS[0]) -> bytes:
    """Build a frame header that tells a Zstandard reader to skip the next ``length`` bytes."""
    return struct.pack(_HEADER, magic, length)


def dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of an archive."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return skippable_header(len(compressed), DICTIONARY_MAGIC) + compressed


def read_frames(archive: memoryview) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and content of each record frame. Raise if the archive is corrupt."""
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    while offset < len(archive):
        frame_start = offset
        magic, length = struct.unpack(
            _HEADER, _read_exact(archive, offset, _HEADER_BYTES)
        )
        if magic in _SKIPPABLE_MAGICS:
            content = _read_exact(archive, offset + _HEADER_BYTES, length)
            offset += _HEADER_BYTES + length
            if magic == DICTIONARY_MAGIC and not frame_start:
                content = (
                    zstandard.decompress(content)
                    if content.startswith(zstandard.FRAME_HEADER)
                    else content
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(content)
                )
            continue
        frame_decoder = decompressor.decompressobj()
        parts = []
        while not frame_decoder.eof:
            data = _read_exact(
                archive, offset, max(min(_READ_BYTES, len(archive) - offset), 1)
            )
            parts.append(frame_decoder.decompress(data))
            offset += len(data) - len(frame_decoder.unused_data)
        yield frame_start, offset - frame_start, b"".join(parts)


def _read_exact(archive: memoryview, offset: int, length: int) -> bytes:
    if offset + length > len(archive):
        raise ValueError("the archive ends inside a frame")
    return bytes(archive[offset : offset + length])

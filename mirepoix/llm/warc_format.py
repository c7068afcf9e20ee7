"""Serialisation and parsing of WARC 1.1 records and their Zstandard container.

A ``.warc.zst`` file begins with a skippable frame that holds a compression dictionary. Each record is compressed in its
own frame, which allows random access by offset.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterable, Iterator, Mapping
from itertools import cycle, islice
from typing import BinaryIO

import zstandard

# Magic numbers for the skippable dictionary frame and for a standard Zstandard frame.
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
COMPRESSED_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)

_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_MIN_SAMPLES = 16
_MIN_SAMPLE_BYTES = 256


def digest(payload: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the conventional encoding for web archives."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_message(start_line: str, fields: Mapping[str, object], body: bytes) -> bytes:
    """Serialise a WARC or HTTP message: start line, header fields, blank line and body. Null fields are omitted."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + body


def parse_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = data.partition(_BLANK_LINE)
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def record(fields: Mapping[str, object], block: bytes) -> bytes:
    integrity_fields = {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    return (
        build_message("WARC/1.1", {**fields, **integrity_fields}, block) + _BLANK_LINE
    )


def parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    fields, body = parse_message(data)
    length = int(fields.get("content-length", -1))
    if not data.startswith(b"WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("A frame does not hold exactly one WARC record.")
    return fields, body[:length]


def collect_training_samples(records: Iterable[bytes], byte_budget: int) -> list[bytes]:
    """Split records into dictionary training samples, up to ``byte_budget`` bytes in total.

    The trainer needs a minimum number of samples, so they are repeated if there are too few.
    """
    chunk_size = max(byte_budget // _MIN_SAMPLES, _MIN_SAMPLE_BYTES)
    samples = []
    for chunk in (
        record[start : start + chunk_size]
        for record in records
        for start in range(0, len(record), chunk_size)
    ):
        byte_budget -= len(chunk)
        if samples and byte_budget < 0:
            break
        samples.append(chunk)
    return list(islice(cycle(samples), max(len(samples), _MIN_SAMPLES)))


def train_dictionary(
    samples: list[bytes], max_bytes: int, level: int
) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard compression dictionary on samples from :func:`collect_training_samples`."""
    dict_size = min(max_bytes, max(1024, sum(map(len, set(samples))) // 16))
    return zstandard.train_dictionary(
        dict_size, samples, k=256, d=8, split_point=1.0, level=level
    )


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    return DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(compressed)) + compressed


def open_container(stream: BinaryIO) -> zstandard.ZstdDecompressor:
    """Consume the dictionary frame, if present, and return a decompressor for the records."""
    if stream.read(4) != DICTIONARY_FRAME_MAGIC:
        stream.seek(0)
        return zstandard.ZstdDecompressor()
    dictionary = stream.read(*struct.unpack("<I", stream.read(4)))
    if dictionary.startswith(COMPRESSED_FRAME_MAGIC):
        dictionary = zstandard.ZstdDecompressor().decompress(dictionary)
    return zstandard.ZstdDecompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary)
    )


def read_frames(
    stream: BinaryIO, decompressor: zstandard.ZstdDecompressor
) -> Iterator[tuple[int, bytes]]:
    """Yield each frame's offset and content from the current stream position, holding one record in memory at once."""
    buffer = b""
    while buffer := buffer or stream.read(_READ_BYTES):
        offset = stream.tell() - len(buffer)
        frame_decoder = decompressor.decompressobj()
        parts = [frame_decoder.decompress(buffer)]
        while not frame_decoder.eof:
            if not (chunk := stream.read(_READ_BYTES)):
                raise EOFError(
                    f"The archive ends inside the record at offset {offset}."
                )
            parts.append(frame_decoder.decompress(chunk))
        buffer = frame_decoder.unused_data
        if content := b"".join(parts):
            yield offset, content

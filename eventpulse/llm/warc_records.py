"""Read and write single WARC (ISO 28500) records, uncompressed or as individual gzip members."""

import io
import re
import zlib
from typing import BinaryIO, NamedTuple

from pyarrow.fs import FileSystem

GZIP_MAGIC = b"\x1f\x8b\x08"
PLAIN_MAGIC = b"WARC/1."

_HEADER_TERMINATOR = b"\r\n\r\n"
_GZIP_WBITS = 31
_MAX_HEADER_BYTES = 1 << 20
_READ_CHUNK_BYTES = 4_096


class Record(NamedTuple):
    """A parsed WARC record. Header names are lowercased; `end` is the next record's offset."""

    headers: dict[str, str]
    block: bytes
    end: int

    @property
    def payload(self) -> bytes:
        """The block with any HTTP headers stripped. Content and transfer encodings remain."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_HEADER_TERMINATOR)[2]
        return self.block


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def open_archive(uri: str) -> BinaryIO:
    filesystem, path = locate(uri)
    return io.BufferedReader(filesystem.open_input_file(path), buffer_size=1 << 20)


def format_record(headers: dict[str, object], block: bytes, compress: bool) -> bytes:
    """Serialize a WARC record, omitting headers whose value is None."""
    fields = {**headers, "Content-Length": len(block)}
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode()
        + _HEADER_TERMINATOR
        + block
        + _HEADER_TERMINATOR
    )
    return zlib.compress(record, level=3, wbits=_GZIP_WBITS) if compress else record


def read_record(
    archive: BinaryIO, offset: int, with_block: bool = True
) -> Record | None:
    """Return the record at `offset`, or None if no complete record starts there."""
    archive.seek(offset)
    is_gzip = archive.read(len(GZIP_MAGIC)) == GZIP_MAGIC
    archive.seek(offset)
    try:
        return (
            _read_gzip_member(archive)
            if is_gzip
            else _read_uncompressed_record(archive, with_block)
        )
    except (zlib.error, ValueError):
        return None


def _read_uncompressed_record(archive: BinaryIO, with_block: bool) -> Record:
    headers, length = _read_headers(archive)
    start = archive.tell()
    if start + length > archive.raw.size():
        raise ValueError("the block ends beyond the file")
    block = archive.read(length) if with_block else b""
    archive.seek(start + length)
    if archive.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR:
        raise ValueError("the block is not followed by a blank line")
    return Record(headers, block, archive.tell())


def _read_gzip_member(archive: BinaryIO) -> Record:
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()

    def decompress_past(size: int) -> None:
        while (
            not decompressor.eof
            and len(content) <= size
            and (chunk := archive.read(_READ_CHUNK_BYTES))
        ):
            content.extend(decompressor.decompress(chunk))

    decompress_past(_MAX_HEADER_BYTES)
    start = content.index(_HEADER_TERMINATOR) + len(_HEADER_TERMINATOR)
    headers, length = _read_headers(io.BytesIO(content[:start]))
    decompress_past(start + length + len(_HEADER_TERMINATOR))
    if not decompressor.eof or content[start + length :] != _HEADER_TERMINATOR:
        raise ValueError("the member does not hold exactly one record")
    block = bytes(content[start : start + length])
    return Record(headers, block, archive.tell() - len(decompressor.unused_data))


def _read_headers(stream: BinaryIO) -> tuple[dict[str, str], int]:
    """Parse the headers up to the blank line and return them with the block's content length."""
    if stream.readline(len(b"WARC/1.1\r\n")) not in (b"WARC/1.0\r\n", b"WARC/1.1\r\n"):
        raise ValueError("no version line")
    headers = {}
    name = ""
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        if not line.endswith(b"\r\n"):
            raise ValueError("the header does not end")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            headers[name] += " " + text.strip()
        else:
            name, value = text.split(":", 1)
            name = name.lower()
            headers[name] = value.strip()
    if not headers.get("content-length", "").isdigit():
        raise ValueError("no length")
    return headers, int(headers["content-length"])

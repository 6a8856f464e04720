"""Finding and reading single records at byte offsets of an archive, inside a task."""

import io
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow.fs import FileSystem

_BLANK_LINE = b"\r\n\r\n"
_WARC_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSIONS = (b"WARC/1.0\r\n", b"WARC/1.1\r\n")
_FIELD_START = re.compile(rb"[!-9;-~]+:|[ \t]")
# No header has this many fields. Giving up here keeps a payload of endless look-alikes cheap to reject.
_MAX_HEADER_LINES = 1000
_BUFFER_BYTES = 1 << 20
_GZIP_CHUNK_BYTES = 1 << 13
GZIP_WBITS = zlib.MAX_WBITS | 16


def resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """The file system of an absolute path as Hadoop spells it, and the path within it."""
    return FileSystem.from_uri(quote(path, safe="/:@"))


class Archive:
    """An open archive. Whether its records are gzipped is told by its first bytes."""

    def __init__(self, path: str):
        system, inner = resolve_file_system(path)
        file = system.open_input_file(inner)
        self.size = file.size()
        self._gzipped = file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        self._stream = io.BufferedReader(file, _BUFFER_BYTES)

    def __enter__(self) -> "Archive":
        return self

    def __exit__(self, *failure: object) -> None:
        self._stream.close()

    def candidates(self, start: int, end: int) -> Iterator[tuple[int, int]]:
        """The offset and the successor's offset of everything in a range that looks like a whole record."""
        magic = _GZIP_MAGIC if self._gzipped else _WARC_MAGIC
        for block in range(start, end, _BUFFER_BYTES):
            self._stream.seek(block)
            data = self._stream.read(min(_BUFFER_BYTES, end - block) + len(magic) - 1)
            for offset in (
                block + found.start() for found in re.finditer(re.escape(magic), data)
            ):
                self._stream.seek(offset)
                if successor := (
                    self._end_of_member() if self._gzipped else self._end_of_record()
                ):
                    yield offset, successor

    def read(self, offset: int, successor: int) -> tuple[dict[str, str], bytes] | None:
        """A record's fields, under lower-case names, and its block. None if the bytes are not exactly one record."""
        self._stream.seek(offset)
        data = self._stream.read(successor - offset)
        record = io.BytesIO(
            zlib.decompress(data, GZIP_WBITS) if self._gzipped else data
        )
        fields, rest = _read_header(record), record.read()
        if not fields or rest[int(fields["content-length"]) :] != _BLANK_LINE:
            return None
        return fields, rest[: -len(_BLANK_LINE)]

    def _end_of_record(self) -> int | None:
        if not (fields := _read_header(self._stream)):
            return None
        self._stream.seek(
            min(self._stream.tell() + int(fields["content-length"]), self.size)
        )
        return (
            self._stream.tell()
            if self._stream.read(len(_BLANK_LINE)) == _BLANK_LINE
            else None
        )

    def _end_of_member(self) -> int | None:
        member = zlib.decompressobj(GZIP_WBITS)
        try:
            while not member.eof and (data := self._stream.read1(_GZIP_CHUNK_BYTES)):
                member.decompress(data)
        except zlib.error:
            return None
        return self._stream.tell() - len(member.unused_data) if member.eof else None


def _read_header(stream: io.BufferedIOBase) -> dict[str, str] | None:
    if stream.read(len(_VERSIONS[0])) not in _VERSIONS:
        return None
    fields, name = {}, ""
    for _ in range(_MAX_HEADER_LINES):
        line = stream.readline()
        if line == b"\r\n":
            return (
                fields
                if re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
                else None
            )
        if not _FIELD_START.match(line):
            return None
        value, joint = line.decode(errors="replace"), " "
        if not value[0].isspace():
            name, value = value.split(":", 1)
            name, joint = name.lower(), ", "
        fields[name] = joint.join(
            filter(None, [fields.get(name), value.strip(" \t\r\n")])
        )
    return None


def split_block(fields: dict[str, str], block: bytes) -> tuple[str | None, bytes]:
    """The HTTP header of a block, if it is an HTTP message, and the payload after it."""
    if not fields.get("content-type", "").lower().startswith("application/http"):
        return None, block
    header, _, payload = block.partition(_BLANK_LINE)
    return header.decode("latin-1"), payload

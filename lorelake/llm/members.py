"""Multi-member gzip files, written sequentially and read by byte range."""

import uuid
import zlib
from contextlib import AbstractContextManager
from typing import NamedTuple

from pyarrow import NativeFile, fs

_GZIP_WBITS = zlib.MAX_WBITS | 16
_MAX_OPEN_FILES = 64


class Location(NamedTuple):
    """The file path (relative to the archive root) and byte range of a gzip member."""

    filename: str
    offset: int
    length: int


class MemberWriter(AbstractContextManager):
    """Writes gzip members to a new, uniquely named file, so that attempts of the same task never collide."""

    def __init__(self, root: str, folder: str, suffix: str, compression_level: int = 3):
        filesystem, base_path = fs.FileSystem.from_uri(root)
        filesystem.create_dir(f"{base_path}/{folder}")
        self.filename = f"{folder}/{uuid.uuid4().hex}{suffix}"
        self.size = 0
        self._level = compression_level
        self._stream = filesystem.open_output_stream(
            f"{base_path}/{self.filename}", compression=None, buffer_size=1 << 20
        )

    def append(self, content: bytes) -> Location:
        length = self._stream.write(zlib.compress(content, self._level, _GZIP_WBITS))
        self.size += length
        return Location(self.filename, self.size - length, length)

    def __exit__(self, *exc_info) -> None:
        self._stream.close()


class MemberReader(AbstractContextManager):
    """Reads individual gzip members, keeping an LRU cache of open files."""

    def __init__(self, root: str):
        self._files, self._base = fs.FileSystem.from_uri(root)
        self._open: dict[str, NativeFile] = {}

    def read(self, location: Location) -> bytes:
        filename, offset, length = location
        stream = self._open.pop(filename, None) or self._files.open_input_file(
            f"{self._base}/{filename}"
        )
        self._open[filename] = stream
        if len(self._open) > _MAX_OPEN_FILES:
            self._open.pop(next(iter(self._open))).close()
        return zlib.decompress(stream.read_at(length, offset), _GZIP_WBITS)

    def __exit__(self, *exc_info) -> None:
        for stream in self._open.values():
            stream.close()

"""Multi-member gzip files with random access to each member by offset and length."""

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from topupwatch.storage import Folder

_COMPRESSION_LEVEL = 3
_BUFFER_BYTES = 2**20


def resolve_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert a Spark folder path to a URI that tasks can open with PyArrow."""
    return re.sub(r"\As3a:", "s3:", Folder(spark, folder).uri())


class MemberFile:
    """Writer for a multi-member gzip file that is renamed to its content hash once complete.

    A retried task therefore publishes the same file, and a failed task leaves at most an
    orphaned ``.open`` file.
    """

    def __init__(self, folder: str):
        self._files, self._folder = FileSystem.from_uri(folder)
        self._files.create_dir(self._folder)
        self._path = f"{self._folder}/{uuid.uuid4().hex}.open"
        self._stream = self._files.open_output_stream(
            self._path, compression=None, buffer_size=_BUFFER_BYTES
        )
        self._digest = hashlib.sha256()
        self.size = 0

    def append(self, content: bytes) -> tuple[int, int]:
        """Append a gzip member and return its offset and compressed length."""
        member = gzip.compress(content, _COMPRESSION_LEVEL, mtime=0)
        self._stream.write(member)
        self._digest.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def publish(self, suffix: str) -> str:
        """Close and rename the file, and return its final name relative to the folder."""
        self._stream.close()
        filename = f"{self._digest.hexdigest()[:32]}{suffix}"
        self._files.move(self._path, f"{self._folder}/{filename}")
        return filename


def read_members(
    folder: str, places: Iterable[tuple[str, int, int]]
) -> Iterator[bytes]:
    """Yield the decompressed member at each ``(filename, offset, length)``. Consecutive reads reuse the open file."""
    filesystem, path = FileSystem.from_uri(folder)
    for filename, file_locations in groupby(places, key=lambda location: location[0]):
        with filesystem.open_input_file(f"{path}/{filename}") as stream:
            for _, offset, length in file_locations:
                yield gzip.decompress(stream.read_at(length, offset))

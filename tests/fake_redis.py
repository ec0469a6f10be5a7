"""Fake Redis client that stores each hash field in a file so that state is shared across processes."""

from contextlib import nullcontext
from fnmatch import fnmatchcase
from pathlib import Path


def file_backed_redis(root: Path):
    """Return a ``connect`` function. The classes are nested so that Spark pickles them by value for executors."""
    root.mkdir()

    class Pipeline:
        def __init__(self):
            self._queued = []

        def hset(self, name, field, value):
            self._queued.append((root / name / field, value))

        def hdel(self, name, field):
            self._queued.append((root / name / field, None))

        def execute(self):
            for path, value in self._queued:
                path.parent.mkdir(exist_ok=True)
                if value is None:
                    path.unlink(missing_ok=True)
                else:
                    path.write_text(value)
            self._queued = []

    class Client:
        def pipeline(self, transaction):
            return Pipeline()

        def hgetall(self, name):
            return {path.name: path.read_text() for path in (root / name).glob("*")}

        def scan_iter(self, match, _type):
            return (
                path.name for path in root.iterdir() if fnmatchcase(path.name, match)
            )

    return lambda: nullcontext(Client())

"""Immutable versions of stored tables, switched in one step.

Data folders are written once and never changed. What makes up a table is
written down in a small version file: its folders, its columns and the loads
it has absorbed. A table is its highest version, so readers see a new one
whole or not at all, a writer that fails half-way leaves the table as it was,
and an earlier version can be brought back. One job writes a table at a time.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Version:
    """One state of a table.

    ``folders`` maps each data folder to the partition folders of it that
    still count, or to None if all do.
    """

    schema: str
    folders: dict[str, list[str] | None]
    loads: list[str] = field(default_factory=list)

    @property
    def columns(self) -> T.StructType:
        return T.StructType.fromJson(json.loads(self.schema))


class VersionFiles:
    """The version files of the tables under one root, in any store that Spark reaches."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm, self._conf = spark._jvm, spark._jsc.hadoopConfiguration()
        self.root = root

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def names(self, folder: str) -> list[str]:
        """Names in a folder; none if it does not exist."""
        path = self._path(folder)
        store = path.getFileSystem(self._conf)
        return [s.getPath().getName() for s in store.listStatus(path)] if store.exists(path) else []

    def state(self, path: str) -> str:
        """What tells one content of a file or folder from another: names, sizes and times of change."""
        at = self._path(path)
        store = at.getFileSystem(self._conf)
        found = store.listStatus(at) if store.exists(at) else []
        return " ".join(sorted(f"{s.getPath().getName()}:{s.getLen()}:{s.getModificationTime()}" for s in found))

    def _file(self, table: str, number: int) -> str:
        return f"{self.root}/{table}/_versions/{number:010d}"

    def numbers(self, table: str) -> list[int]:
        """Numbers of a table's versions, ascending."""
        return sorted(int(n) for n in self.names(f"{self.root}/{table}/_versions") if n.isdigit())

    def read(self, table: str, number: int) -> Version:
        path = self._path(self._file(table, number))
        stream = path.getFileSystem(self._conf).open(path)
        try:
            return Version(**json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def current(self, table: str) -> Version | None:
        numbers = self.numbers(table)
        return self.read(table, numbers[-1]) if numbers else None

    def commit(self, table: str, version: Version) -> None:
        """Make ``version`` the table's current one. The file appears under its name only once it is complete."""
        target = self._path(self._file(table, (self.numbers(table) or [0])[-1] + 1))
        store, draft = target.getFileSystem(self._conf), self._path(f"{target.getParent()}/draft-{uuid.uuid4().hex}")
        stream = store.create(draft, False)
        stream.write(bytearray(json.dumps(asdict(version)).encode()))
        stream.close()
        if store.exists(target) or not store.rename(draft, target):
            raise RuntimeError(f"another job has written {table} at the same time")

"""Warehouse tables: versions of Parquet folders under one root, readable by name from a catalog database.

Every write adds a new version of its table (see ``versions``). An append or a
merge of some partitions writes only what is new and refers to the earlier
folders for the rest. A version also lists the loads it has absorbed, so the
data of a load and the record of it appear together: an interrupted load
finishes only the tables it had not reached, and a load can be rolled back.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .versions import Version, VersionFiles

# Tables of one load may be written from several threads; catalog updates take turns.
_CATALOG_LOCK = threading.Lock()

PART_PREFIX = "_part_"
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
#: Most partition folders of a table, besides that of NULL. Mistyped ids add keys with every export, but no folders.
FOLDERS = 64


def partition_column(column: str) -> str:
    """The directory column that partitions a table by ``column`` (the data column itself stays)."""
    return PART_PREFIX + column


def partition_number(column: str) -> Column:
    """The partition of a row, by the remainder of its whole-number key, so that successive keys lie apart."""
    return F.pmod(F.col(column), F.lit(FOLDERS))


class Warehouse:
    """The tables of one warehouse, kept as Parquet under ``root``.

    A table listed in ``partitioned`` is stored in up to ``FOLDERS`` folders by
    its partition column, so a merge can rewrite only the partitions it touches.
    """

    # table name -> whole-number column that decides the partition of a row
    partitioned = {"fact_order_transaction": "event_id"}

    def __init__(self, spark: SparkSession, root: str, database: str = "ticket_warehouse"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self.versions = VersionFiles(spark, self.root)

    # -- locations and catalog -------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def qualified(self, name: str) -> str:
        return f"{self.database}.{name}"

    def _select(self, version: Version) -> str:
        """SQL that returns the rows of a version."""
        data = [f for f in version.columns if not f.name.startswith(PART_PREFIX)]
        columns = ", ".join(f"`{f.name}`" for f in data)
        folders = [folder if live is None else f"{folder}/{{{','.join(live)}}}" for folder, live in version.folders.items()]
        if not folders:
            return "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in data) + " WHERE false"
        return " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{folder}`" for folder in folders)

    def _commit(self, name: str, version: Version) -> DataFrame:
        """Switch a table, and its name, to a version and return its rows."""
        self.versions.commit(name, version)
        with _CATALOG_LOCK:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.database}")
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {self._select(version)}")
        return self.read(name)

    # -- reads -------------------------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self.versions.numbers(name))

    def read(self, name: str) -> DataFrame:
        table = self.read_with_partitions(name)
        return table.drop(*[c for c in table.columns if c.startswith(PART_PREFIX)])

    def read_with_partitions(self, name: str) -> DataFrame:
        """The table including its partition folder column, for filters that prune folders."""
        version = self.versions.current(name)
        if version is None:
            raise LookupError(f"no table {name} under {self.root}")
        reader = self.spark.read.schema(version.columns)
        whole = [folder for folder, live in version.folders.items() if live is None]
        if name in self.partitioned:
            parts = [reader.parquet(folder) for folder in whole]
        else:
            parts = [reader.parquet(*whole)] if whole else []
        parts += [self.spark.read.schema(version.columns).option("basePath", folder)
                  .parquet(*[f"{folder}/{part}" for part in live]) for folder, live in version.folders.items() if live]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], version.columns)

    # -- writes ------------------------------------------------------------------
    def _write(self, name: str, df: DataFrame) -> tuple[str, str, list[str]]:
        """Store rows in a new data folder; returns it, the columns as JSON and the folders of its partitions."""
        folder, column = f"{self.path(name)}/data-{uuid.uuid4().hex}", self.partitioned.get(name)
        if column is None:
            df.write.parquet(folder)
            return folder, df.schema.json(), []
        df = df.withColumn(partition_column(column), partition_number(column))
        # rows of a partition meet in a few tasks, else each task would add a file to every partition
        df.hint("rebalance", partition_column(column)).write.partitionBy(partition_column(column)).parquet(folder)
        return folder, df.schema.json(), [n for n in self.versions.names(folder) if n.startswith(PART_PREFIX)]

    def _after(self, name: str, load: str | None) -> list[str]:
        """The loads a table has absorbed once ``load`` is in."""
        version = self.versions.current(name)
        return [*(version.loads if version else []), *([load] if load else [])]

    def overwrite(self, name: str, df: DataFrame, loads: Sequence[str] = ()) -> DataFrame:
        """Replace a table with ``df``, which may be computed from it, and return the table as stored."""
        folder, schema, _ = self._write(name, df)
        return self._commit(name, Version(schema, {folder: None}, list(loads)))

    def merge(self, name: str, df: DataFrame, load: str | None = None) -> DataFrame:
        """Replace a table with what a load made of it; the loads it had absorbed before stay on record."""
        return self.overwrite(name, df, self._after(name, load))

    def overwrite_partitions(self, name: str, df: DataFrame, load: str | None = None, values: Sequence = ()) -> DataFrame:
        """Replace only the partitions ``df`` has rows for, and those of ``values``; other partitions stay as they are.

        ``df`` holds all rows that these partitions are to have.
        """
        before, loads = self.versions.current(name), self._after(name, load)
        folder, schema, fresh = self._write(name, df)
        replaced = {*fresh, *(f"{partition_column(self.partitioned[name])}={NULL_FOLDER if v is None else v % FOLDERS}"
                              for v in values)}
        folders: dict[str, list[str] | None] = {}
        for old, live in before.folders.items() if before else ():
            every = live if live is not None else [n for n in self.versions.names(old) if n.startswith(PART_PREFIX)]
            kept = [part for part in every if part not in replaced]
            if kept:
                folders[old] = kept
        return self._commit(name, Version(schema, folders | ({folder: None} if fresh else {}), loads))

    def append(self, name: str, df: DataFrame, load: str | None = None) -> DataFrame:
        """Add rows to a table, creating it if needed, and return the whole table."""
        before, loads = self.versions.current(name), self._after(name, load)
        folder, schema, _ = self._write(name, df)
        return self._commit(name, Version(schema, (before.folders if before else {}) | {folder: None}, loads))

    # -- loads -------------------------------------------------------------------
    def tables_loaded(self, load: str, names: Sequence[str]) -> set[str]:
        """Those of the named tables that have absorbed a load."""
        current = {name: self.versions.current(name) for name in names}
        return {name for name, version in current.items() if version and load in version.loads}

    def branch(self, name: str, source: Warehouse) -> DataFrame:
        """Take over a table of another warehouse with its history. No data are copied; later writes stay apart."""
        *earlier, last = [source.versions.read(name, n) for n in source.versions.numbers(name)]
        for version in earlier:
            self.versions.commit(name, version)
        return self._commit(name, last)

    def roll_back(self, name: str, load: str) -> DataFrame:
        """Bring back the table's rows from before a load; the load can then be run again."""
        for number in reversed(self.versions.numbers(name)):
            version = self.versions.read(name, number)
            if load not in version.loads:
                return self._commit(name, version)
        raise LookupError(f"{name} has no version from before load {load}")

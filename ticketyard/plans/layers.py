"""The warehouse built from a folder of exports, layer by layer, once per process.

``WarehouseBuild`` runs the same steps a scheduled load runs: bronze, clean
rows and quarantine, silver, the initial star from the first export, the merge
of the later export, and the gold tables. Queries that need a layer ask for
it; a layer already built in this process for the same exports and stamps is
reused instead of being rebuilt, unless the files of an export have changed. Every process builds in a folder of its own,
so jobs started side by side over the same exports never write into each
other's tables. Only state that must outlive a process (streaming checkpoints
with their tables, the ingest log) sits under a fixed folder, named after the
exports, the stamps and ``STATE_FORMAT``.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from ..operators.cleaning import clean_rows, project_silver, quarantined_rows, to_bronze
from ..session import RUN_ID, prepare_session, warehouse_root
from ..sources.exports import FIRST_EXPORT, LATER_EXPORT, read_export, table_path
from ..sources.versions import VersionFiles
from ..sources.warehouse import Warehouse
from . import star

LOAD_TS = "2026-01-01T00:00:00Z"
LOAD_TS2 = "2026-01-02T00:00:00Z"
EXPORTS = {"first": FIRST_EXPORT, "second": LATER_EXPORT}

_built: dict[tuple, list[str]] = {}


# Raised by hand when the layout of stored streaming or ingest state changes.
STATE_FORMAT = 5


class WarehouseBuild:
    """Layers of the warehouse over the exports in ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str | None = None,
                 load_ts: str = LOAD_TS, load_ts2: str = LOAD_TS2):
        self.spark = prepare_session(spark)
        self.data_dir = data_dir.rstrip("/")
        base = (root or warehouse_root(spark)).rstrip("/")
        files = VersionFiles(spark, base)
        exports = [files.state(table_path(self.data_dir, name)) for name in EXPORTS.values()]

        def digest(*parts: str) -> str:
            return hashlib.sha1("|".join([self.data_dir, load_ts, load_ts2, *parts]).encode()).hexdigest()[:10]
        self.root = f"{base}/run-{RUN_ID}/build-{digest(*exports)}"
        self.state_root = f"{base}/state-{digest(str(STATE_FORMAT))}"
        self.load_ts = load_ts
        self.load_ts2 = load_ts2

    def warehouse(self, stage: str) -> Warehouse:
        """Tables of one stage, with a catalog database of their own; a full refresh writes ``ticket_warehouse``."""
        database = "ticket_warehouse" if stage == "rebuild" else f"ticket_{re.sub(r'[^a-z0-9]', '_', stage.lower())}"
        return Warehouse(self.spark, f"{self.root}/{stage}", database)

    def state(self, name: str) -> Warehouse:
        """Tables and checkpoints that a later process resumes from."""
        return Warehouse(self.spark, f"{self.state_root}/{name}", f"ticket_{name.replace('-', '_')}")

    def _memo(self, stage: str):
        return (self.root, stage)

    # -- raw, bronze, clean, silver ---------------------------------------------
    def raw(self, which: str) -> DataFrame:
        return read_export(self.spark, self.data_dir, EXPORTS[which])

    def write_layers(self, wh: Warehouse, which: str) -> dict[str, DataFrame]:
        bronze = wh.overwrite(f"bronze_{which}", to_bronze(self.raw(which)))
        quarantine = wh.overwrite(f"quarantine_{which}", quarantined_rows(bronze))
        clean = wh.overwrite(f"clean_{which}", clean_rows(bronze))
        silver = wh.overwrite(f"silver_{which}", project_silver(clean))
        return {f"bronze_{which}": bronze, f"quarantine_{which}": quarantine,
                f"clean_{which}": clean, f"silver_{which}": silver}

    def _tables(self, stage: str, key: tuple) -> dict[str, DataFrame]:
        """Fresh reads of the tables a stage wrote, so a later rewrite is always seen."""
        wh = self.warehouse(stage)
        return {name: wh.read(name) for name in _built[key]}

    def layers(self, which: str) -> dict[str, DataFrame]:
        key = self._memo(f"layers-{which}")
        if key not in _built:
            _built[key] = list(self.write_layers(self.warehouse("layers"), which))
        return self._tables("layers", key)

    def both_layers(self) -> None:
        """Build the layers of both exports as concurrent jobs."""
        star.in_parallel({which: (lambda w=which: self.layers(w)) for which in EXPORTS
                          if self._memo(f"layers-{which}") not in _built})

    def clean(self, which: str) -> DataFrame:
        """Clean rows of an export: the stored ones if its layers are built, else cleaned while they are read."""
        if self._memo(f"layers-{which}") in _built:
            return self.layers(which)[f"clean_{which}"]
        return clean_rows(to_bronze(self.raw(which)))

    def quarantine(self, which: str) -> DataFrame:
        """Rows of an export that cleaning deletes: the stored ones if its layers are built, else found while reading."""
        if self._memo(f"layers-{which}") in _built:
            return self.layers(which)[f"quarantine_{which}"]
        return quarantined_rows(to_bronze(self.raw(which)))

    def silver(self, which: str) -> DataFrame:
        """Silver rows of an export, stored without the layers before them unless those are built."""
        name, key = f"silver_{which}", self._memo(f"silver-{which}")
        if self._memo(f"layers-{which}") in _built:
            return self.layers(which)[name]
        if key not in _built:
            self.warehouse("layers").overwrite(name, project_silver(self.clean(which)))
            _built[key] = [name]
        return self._tables("layers", key)[name]

    # -- star ----------------------------------------------------------------------
    def initial_star(self) -> dict[str, DataFrame]:
        key = self._memo("initial")
        if key not in _built:
            _built[key] = list(star.initial_load(self.warehouse("initial"), self.silver("first"), self.load_ts))
        return self._tables("initial", key)

    def merged_star(self) -> dict[str, DataFrame]:
        key = self._memo("merged")
        if key not in _built:
            wh = self.warehouse("merged")
            star.in_parallel({which: (lambda w=which: self.silver(w)) for which in EXPORTS})
            self.initial_star()
            for name in star.STAR_ORDER:
                wh.branch(name, self.warehouse("initial"))
            _built[key] = list(star.incremental_load(wh, self.silver("second"), self.load_ts2, batch_id="second"))
        return self._tables("merged", key)

    def gold(self) -> dict[str, DataFrame]:
        key = self._memo("gold")
        if key not in _built:
            tables = self.merged_star()
            wh = self.warehouse("merged")
            # readers get the totals as they are; only publishing fails on a failed check
            star.publish_gold(wh, tables, fail_on_error=False)
            _built[key] = list(star.GOLD_ORDER)
        return self._tables("merged", key)

    def publish_gold(self) -> DataFrame:
        """Rebuild the gold tables, keep them for later readers, and fail if a publication check fails."""
        tables = self.merged_star()
        report = star.publish_gold(self.warehouse("merged"), tables)
        _built[self._memo("gold")] = list(star.GOLD_ORDER)
        return report


def forget_builds() -> None:
    """Drop the in-process record of built layers, so the next request rebuilds them."""
    _built.clear()

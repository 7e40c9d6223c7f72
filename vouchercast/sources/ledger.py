"""Parquet tables with atomic, idempotent batch writes.

Every write goes to a new folder under ``data/`` and becomes visible only once a numbered commit
log entry under ``ledger/`` lists it. A failed job therefore leaves the table unchanged, and writes
never affect running readers. Nothing is deleted here; :meth:`LedgerTable.unused_folders`
lists the folders that can be cleaned up. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vouchercast.runtime.folders import Location
from vouchercast.runtime.frames import union_all
from vouchercast.runtime.workspace import materialise

# A keyed table is fully compacted once it has this many folders. An append-only table compacts
# this many folders of one generation, so a row is rewritten only a logarithmic number of times.
MAX_FOLDERS = 12
_COMPACTED_SUFFIX = "-merged"


class LedgerTable:
    """A table that appends each batch or, if it has a ``key``, upserts on that key.

    Each batch writes only its own rows; readers resolve the latest row for each key.
    With ``cluster_by``, a key column, each file covers a narrow range of that column. If
    ``partition_by`` is also set, each file belongs to a single partition.
    """

    def __init__(
        self,
        folder: Location,
        key: Sequence[str] = (),
        cluster_by: str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self.key = list(key)
        self._cluster_by = cluster_by
        self._partition_by = list(partition_by)
        self._seen_version = 0

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        return self._latest()["version"]

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self.version() > 0

    def deliveries(self) -> list[str]:
        """Return the IDs of the batches committed since the last overwrite, oldest first."""
        return list(self._latest()["deliveries"])

    def has_delivery(self, delivery: str, part: int = 0) -> bool:
        """Return whether the batch ID ``delivery`` has been committed up to ``part``."""
        return part <= self._latest()["deliveries"].get(delivery, -1)

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later writes do not change the returned DataFrame."""
        entry = self._latest()
        if not entry["version"]:
            raise FileNotFoundError(f"no table has been written to {self.folder.path}")
        if len(entry["folders"]) == 1 or not self.key:
            return self._read_folders(entry, entry["folders"])

        base_df, *update_dfs = (
            self._read_folders(entry, [name]) for name in entry["folders"]
        )
        updates_df = union_all(
            df.withColumn("_age", F.lit(-index)) for index, df in enumerate(update_dfs)
        )
        value_columns = [name for name in base_df.columns if name not in self.key]
        latest_exprs = [f"min_by({name}, _age) AS {name}" for name in value_columns]
        latest_df = updates_df.groupBy(*self.key).agg(*map(F.expr, latest_exprs))
        unchanged_df = base_df.join(updates_df.select(*self.key), self.key, "left_anti")
        return unchanged_df.unionByName(latest_df).select(*base_df.columns)

    def read_range_of(self, rows: DataFrame) -> DataFrame:
        """Read the table, filtered to the min/max range of ``rows`` on the clustering column."""
        stored_df = self.read()
        return (
            filter_to_range(stored_df, rows, self._cluster_by)
            if self._cluster_by
            else stored_df
        )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table and reset its batch history."""
        self._commit(self._latest(), rows, folders=[], deliveries={})

    def deliver(self, delivery: str, rows: DataFrame, part: int = 0) -> bool:
        """Upsert or append a batch. Return false, without writing, if it was already committed.

        A stream uses a single ``delivery`` ID and passes its ascending micro-batch IDs as ``part``.
        """
        if self.has_delivery(delivery, part):
            return False
        entry = self._latest()
        entry = self._commit(
            entry, rows, entry["folders"], entry["deliveries"] | {delivery: part}
        )
        if self.key and len(entry["folders"]) >= MAX_FOLDERS:
            self._commit(entry, self.read(), [], entry["deliveries"])
        while (
            not self.key
            and (generation := _get_compactable_generation(entry["folders"]))
            is not None
        ):
            retained = entry["folders"][:-MAX_FOLDERS]
            to_compact = entry["folders"][-MAX_FOLDERS:]
            compacted_df = self._read_folders(entry, to_compact).hint("rebalance")
            entry = self._commit(
                entry, compacted_df, retained, entry["deliveries"], generation + 1
            )
        return True

    def accumulate(self, delivery: str, sums: DataFrame) -> bool:
        """Add ``sums`` (one row per key) to the stored values, unless already committed."""
        if self.has_delivery(delivery):
            return False
        return self.deliver(delivery, self.added_to_stored(sums))

    def added_to_stored(self, sums: DataFrame) -> DataFrame:
        """Return ``sums`` (one row per key) plus the stored values for those keys only."""
        if not self.exists():
            return sums
        sums = materialise(sums)
        stored_df = self.read_range_of(sums).join(sums, self.key, "left_semi")
        sum_exprs = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in sums.schema
            if field.name not in self.key
        ]
        return sums.unionByName(stored_df).groupBy(*self.key).agg(*sum_exprs)

    def unused_folders(self) -> list[Location]:
        """List the superseded and uncommitted folders that the current version does not use."""
        active_folders = set(self._latest()["folders"])
        return [
            folder
            for folder in self.folder.glob("data/*")
            if folder.name not in active_folders
        ]

    def _read_folders(self, entry: dict, names: list[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(StructType.fromJson(entry["schema"]))
        return reader.parquet(*((self.folder / "data" / name).path for name in names))

    def _entry(self, version: int) -> Location:
        return self.folder / "ledger" / f"{version:08d}.json"

    def _latest(self) -> dict:
        """Return the latest commit entry. List the log once, then only probe for newer versions."""
        if not self._seen_version and (
            latest_file := self.folder.last("ledger/[0-9]*.json")
        ):
            self._seen_version = int(latest_file.name.removesuffix(".json"))
        version = self._seen_version
        while self._entry(version + 1).exists():
            self._seen_version = version = version + 1
        empty_entry = {"version": 0, "folders": [], "deliveries": {}}
        return self._entry(version).read_json() if version else empty_entry

    def _commit(
        self,
        previous_entry: dict,
        rows: DataFrame,
        folders: list[str],
        deliveries: dict[str, int],
        generation: int = 0,
    ) -> dict:
        version = previous_entry["version"] + 1
        folder_name = (
            f"{version:08d}-{uuid.uuid4().hex[:8]}{_COMPACTED_SUFFIX * generation}"
        )
        if self._cluster_by:
            sort_columns = dict.fromkeys(
                [*self._partition_by, self._cluster_by, *self.key]
            )
            rows = rows.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        rows.write.parquet(
            (self.folder / "data" / folder_name).path, partitionBy=self._partition_by
        )
        entry = {
            "version": version,
            "folders": [*folders, folder_name],
            "deliveries": deliveries,
            "schema": rows.schema.jsonValue(),
        }
        self._entry(version).publish_json(entry)
        return entry


def filter_to_range(stored_df: DataFrame, rows: DataFrame, column: str) -> DataFrame:
    """Filter to the min/max range of ``column`` in ``rows``, using literals to allow pushdown."""
    (bounds,) = rows.selectExpr(
        f"string(min({column}))", f"string(max({column}))"
    ).collect()
    lower, upper = (F.lit(bound).cast(rows.schema[column].dataType) for bound in bounds)
    return stored_df.where(F.col(column).between(lower, upper))


def _get_compactable_generation(folders: list[str]) -> int | None:
    """Return the generation of the newest ``MAX_FOLDERS`` folders, if they share one."""
    generations = {name.count(_COMPACTED_SUFFIX) for name in folders[-MAX_FOLDERS:]}
    return (
        generations.pop()
        if len(folders) >= MAX_FOLDERS and len(generations) == 1
        else None
    )

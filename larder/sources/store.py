"""A versioned store of immutable Parquet tables with atomic multi-table commits.

    tables/<table>/folder=<id>/   Parquet data: an initial load, or the rows changed by one transaction
    staged/<transaction>/         one manifest per table fully written by an uncommitted transaction
    versions/<n>.json             the folders that make up each table in version n
    expired/<n>.json              marks versions up to n as expired and no longer readable

Readers follow the latest version file, so they never see a partially written or uncommitted folder.
A transaction writes only the rows it changes, and stores rows that replace existing ones separately,
so readers only anti-join against those. A single writer is assumed; a concurrent one fails at commit.

Each table has logical partitions (`part`), such as days, derived from its key. Each range of partitions
(`span`) has its own subfolder, with files sorted by partition. A lookup therefore prunes the spans it
does not need, and uses Parquet page statistics to skip to the partitions within the rest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from larder.plans.scratch import observe_metrics
from larder.plans.sieve import split_by_bloom_filter
from larder.plans.sizes import fits_broadcast
from larder.sources import files

# A table with more folders than this is compacted by the next transaction that writes to it.
MAX_FOLDERS = 8
_PARTITIONS_PER_SPAN = 128


def partition_by_day(column: str) -> str:
    """Return the partition expression for a date key column. Dates about 180 years apart share a partition."""
    return f"pmod(unix_date({column}), 65536)"


def partition_by_hash(column: str) -> str:
    """Return a hash partition expression for a table whose key has no date."""
    return f"pmod(hash({column}), {2 * _PARTITIONS_PER_SPAN})"


@dataclass(frozen=True, eq=False)
class Table:
    """A stored table's definition. Rows are upserted by key; a table without a key is append-only.

    `part` is the SQL expression that assigns a row to a logical partition.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    part: str = "0"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    @property
    def values(self) -> list[str]:
        return [name for name in self.columns if name not in self.key]


class Store:
    """A snapshot of the tables under `path`. Opens at the latest version by default and advances as it commits."""

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        if version is None:
            version = self._last_in("versions")
        elif 0 < version <= self._last_in("expired"):
            raise LookupError(f"version {version} of {self.path} has expired")
        self.version = version
        empty_manifest = {"tables": {}, "changes": {}, "marks": {}}
        self._contents = (
            files.read_json(spark, self._version_file(version))
            if version
            else empty_manifest
        )

    def __contains__(self, table: Table) -> bool:
        """Return whether `table` has any rows."""
        return bool(self._folders(table))

    def __getitem__(self, table: Table) -> DataFrame:
        """Return the rows of `table`, or an empty DataFrame if it was never written."""
        return self._read(table, self._folders(table)).drop("change_type")

    def around(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read only the partitions of `table` that the materialized `rows` map to, which cover all matching keys."""
        if table not in self:
            return self[table]
        partitions = [
            row[0] for row in rows.selectExpr(table.part).distinct().collect()
        ]
        return self._read(table, self._folders(table), partitions).drop("change_type")

    def changes(self, table: Table) -> DataFrame:
        """Return the rows this version wrote to `table`, with their `change_type` if set."""
        folder = self._contents["changes"].get(table.name)
        return self._scan(table, [folder["path"]] if folder else [])

    def mark(self, name: str) -> Any:
        """Return a metadata value committed with the tables, such as a stream's last batch ID."""
        return self._contents["marks"].get(name)

    def update(self, name: str | None = None) -> StoreTransaction:
        """Begin a transaction. If `name` identifies its input, it resumes where an earlier attempt stopped."""
        return StoreTransaction(self, name or uuid.uuid4().hex)

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest `keep` versions and return the folders that only expired versions reference.

        Nothing is deleted here, since readers may still be running. The folders are safe to remove once they finish.
        """
        if keep < 1:
            raise ValueError("the newest version cannot expire")
        latest = self._last_in("versions")
        expired = self._last_in("expired")
        if latest - keep > expired:
            expired = latest - keep
            files.create_json(
                self.spark, f"{self.path}/expired/{expired:010d}.json", {}
            )
        unreferenced = self._used_by(range(1, expired + 1)) - self._used_by(
            range(expired + 1, latest + 1)
        )
        paths = (f"{self.path}/{path}" for path in sorted(unreferenced))
        return [path for path in paths if files.exists(self.spark, path)]

    def _used_by(self, versions: range) -> set[str]:
        paths = set()
        for manifest in (
            files.read_json(self.spark, self._version_file(version))
            for version in versions
        ):
            paths.update(
                folder["path"]
                for folder in chain(
                    manifest["changes"].values(), *manifest["tables"].values()
                )
            )
        return paths

    def _last_in(self, folder: str) -> int:
        names = files.list_names(self.spark, f"{self.path}/{folder}")
        return int(names[-1].removesuffix(".json")) if names else 0

    def _version_file(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"

    def _folders(self, table: Table) -> list[dict]:
        return self._contents["tables"].get(table.name, [])

    def _scan(
        self, table: Table, paths: list[str], partitions: Sequence[int] | None = None
    ) -> DataFrame:
        reader = self.spark.read.schema(
            f"{table.schema}, change_type string, part int, span int"
        )
        if paths:
            reader = reader.option("basePath", f"{self.path}/tables/{table.name}")
        df = reader.parquet(*(f"{self.path}/{path}" for path in paths))
        if partitions is not None:
            spans = {partition // _PARTITIONS_PER_SPAN for partition in partitions}
            df = df.filter(
                f"span IN ({_to_sql_list(spans)}) AND part IN ({_to_sql_list(partitions)})"
            )
        return df.select(*table.columns, "change_type")

    def _read(
        self, table: Table, folders: list[dict], partitions: Sequence[int] | None = None
    ) -> DataFrame:
        """Merge `folders` on read, dropping rows superseded by a later folder."""
        paths = [folder["path"] for folder in folders]
        if not any(folder["replacing"] for folder in folders[1:]):
            return self._scan(table, paths, partitions)
        dfs = []
        for index, path in enumerate(paths):
            df = self._scan(table, [path], partitions)
            if deltas := [
                folder for folder in folders[index + 1 :] if folder["replacing"]
            ]:
                updates = self._scan(
                    table,
                    [f"{folder['path']}/replaces=true" for folder in deltas],
                    partitions,
                )
                keys = updates.select(*table.key)
                if not fits_broadcast(keys):
                    df, unmatched = split_by_bloom_filter(
                        df,
                        keys,
                        table.key,
                        sum(folder["replacing"] for folder in deltas),
                    )
                    dfs.append(unmatched)
                df = df.join(keys, list(table.key), "left_anti").select(*df.columns)
            dfs.append(df)
        return reduce(DataFrame.union, dfs)

    def _write(self, table: Table, rows: DataFrame, on_top: bool) -> dict:
        """Write a new folder. With `on_top`, it is a delta whose rows may replace older ones unless marked 'created'."""
        path = f"tables/{table.name}/folder=_{uuid.uuid4().hex}"
        may_replace = on_top and bool(table.key) and bool(table.values)
        df = rows.selectExpr(
            "*",
            f"{may_replace} AND NOT change_type <=> 'created' AS replaces",
            f"{table.part} AS part",
            f"{table.part} DIV {_PARTITIONS_PER_SPAN} AS span",
        )
        df, observation = observe_metrics(df, replacing=count_if("replaces"))
        sorted_df = df.sortWithinPartitions("replaces", "span", "part")
        sorted_df.write.option("compression", "zstd").partitionBy(
            "replaces", "span"
        ).parquet(f"{self.path}/{path}")
        return {"path": path, **observation.get}


class StoreTransaction:
    """Changes to multiple tables that are committed atomically."""

    def __init__(self, store: Store, name: str):
        self.store = store
        self._receipts = f"{store.path}/staged/{store.version + 1:010d}-{name}"
        self._staged = {
            filename.removesuffix(".json"): files.read_json(
                store.spark, f"{self._receipts}/{filename}"
            )
            for filename in files.list_names(store.spark, self._receipts)
        }

    def __contains__(self, table: Table) -> bool:
        """Return whether `table` has been fully staged, by this attempt or an earlier one."""
        return table.name in self._staged

    def __getitem__(self, table: Table) -> DataFrame:
        """Return the rows that `table` will have after the commit."""
        if table not in self:
            return self.store[table]
        return self.store._read(table, self._staged[table.name]["folders"]).drop(
            "change_type"
        )

    def written(self, table: Table) -> DataFrame:
        """Return the rows this transaction has written to `table`."""
        return self.store._scan(
            table, [self._staged[table.name]["changes"]["path"]]
        ).drop("change_type")

    def write(self, table: Table, rows: DataFrame) -> None:
        """Stage `rows` as a delta to `table`, unless an earlier attempt already did.

        Keys must be unique in `rows`, and must not already exist if the table has only key columns. A
        `change_type` column is preserved; marking new keys as 'created' makes the table cheaper to read.
        """
        if table in self:
            return
        change_type = (
            "change_type"
            if "change_type" in rows.columns
            else "string(NULL) AS change_type"
        )
        folders = self.store._folders(table)
        delta = self.store._write(
            table, rows.selectExpr(*table.columns, change_type), on_top=bool(folders)
        )
        if delta["rows"]:
            folders = self._compacted(table, [*folders, delta])
        manifest = {"changes": delta, "folders": folders}
        files.create_json(
            self.store.spark, f"{self._receipts}/{table.name}.json", manifest
        )
        self._staged[table.name] = manifest

    def commit(self, marks: Mapping[str, Any] | None = None) -> None:
        """Publish the staged tables and the metadata in `marks` as the next version."""
        store = self.store
        manifest = {
            "tables": store._contents["tables"]
            | {name: staged["folders"] for name, staged in self._staged.items()},
            "changes": {
                name: staged["changes"] for name, staged in self._staged.items()
            },
            "marks": store._contents["marks"] | dict(marks or {}),
        }
        files.create_json(store.spark, store._version_file(store.version + 1), manifest)
        store.version, store._contents = store.version + 1, manifest

    def _compacted(self, table: Table, folders: list[dict]) -> list[dict]:
        """Above `MAX_FOLDERS`, compact the latest folders, including older ones only while they are not much larger."""
        if len(folders) <= MAX_FOLDERS:
            return folders
        start = len(folders) - 2
        while start and folders[start - 1]["rows"] <= 2 * sum(
            folder["rows"] for folder in folders[start:]
        ):
            start -= 1
        merged = self.store._read(table, folders[start:])
        return [*folders[:start], self.store._write(table, merged, on_top=start > 0)]


def _to_sql_list(values: Iterable[int]) -> str:
    return ", ".join(map(str, values)) or "NULL"

"""A versioned Parquet table store with atomic multi-table commits.

Spark writes each change to new folders, then a small version file lists the folders that make up
each table. Readers use the latest version file, so they never see a partial commit and a failed
job needs no rollback. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reelsmith.model import (
    CATALOG_SCHEMAS,
    Catalog,
    MissingTableError,
    Schema,
    conform_to_schema,
    schema_to_ddl,
    union_all,
)
from reelsmith.runtime import HIGH_COMPRESSION_CODEC, run_concurrently
from reelsmith.sources.filesystem import Location

# A table with this many folders is compacted into one on its next write.
MAX_FOLDERS = 32

Tables = Mapping[str, DataFrame]


class Batch(NamedTuple):
    """Identifies a batch, such as a streaming micro-batch, by its source and an increasing sequence number."""

    source: str
    number: int


@dataclass(frozen=True)
class Version:
    """A snapshot of a store: each table's schema and folders, and each source's last committed batch.

    Rows in a table's ``patches`` are upserts: each replaces any older row with the same key (the first column).
    """

    number: int = 0
    schemas: Mapping[str, Schema] = field(default_factory=dict)
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    patches: Mapping[str, list[str]] = field(default_factory=dict)
    batches: Mapping[str, int] = field(default_factory=dict)

    def includes(self, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed."""
        return (
            batch is not None
            and batch.source in self.batches
            and batch.number <= self.batches[batch.source]
        )


def _apply_patches(rows: DataFrame, patches: list[DataFrame]) -> DataFrame:
    if not patches:
        return rows
    key_column = rows.columns[0]
    patch_rows = union_all(
        patch.withColumn("_patch", lit(index)) for index, patch in enumerate(patches)
    )
    latest_rows = patch_rows.withColumn(
        "_newest", F.max("_patch").over(Window.partitionBy(key_column))
    ).filter("_patch = _newest")
    return rows.join(patch_rows, key_column, "left_anti").union(
        latest_rows.select(*rows.columns)
    )


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def _version_file(self, number: int) -> Location:
        return self.root / f"versions/{number:010d}.json"

    def current(self) -> Version:
        """Return the latest version. Numbers are contiguous, so an exponential search avoids listing the folder."""
        upper_bound = 1
        while self._version_file(upper_bound).exists():
            upper_bound *= 2
        number = bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._version_file(n).exists(),
        )
        return (
            Version(**json.loads(self._version_file(number).read_text()))
            if number
            else Version()
        )

    def create(self, schemas: Mapping[str, Schema]) -> TableStore:
        """Create any missing tables, leaving existing ones unchanged."""
        base_version = self.current()
        if not schemas.keys() <= base_version.schemas.keys():
            self.publish(
                replace(base_version, schemas={**schemas, **base_version.schemas})
            )
        return self

    def require(self, version: Version, tables) -> None:
        """Raise ``MissingTableError`` for the first table missing from the version."""
        for table in tables:
            if table not in version.schemas:
                raise MissingTableError(table, self.root.path)

    def _scan(self, schema: Schema, folders: list[str]) -> DataFrame:
        if not folders:
            return conform_to_schema(self.spark.range(0).drop("id").limit(0), schema)
        return self.spark.read.schema(schema_to_ddl(schema)).parquet(
            *(f"{self.root.path}/{folder}" for folder in folders)
        )

    def read(
        self, table: str, version: Version | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read a table as of the given version, defaulting to the latest.

        If ``keys`` (values of the first column) is given, rows are filtered to those keys before patches are applied.
        """
        version = version or self.current()
        self.require(version, [table])
        folder_groups = [
            version.folders.get(table, []),
            *([folder] for folder in version.patches.get(table, [])),
        ]
        scans = [
            self._scan(version.schemas[table], folders) for folders in folder_groups
        ]
        if keys is not None:
            scans = [rows.join(keys, rows.columns[0], "left_semi") for rows in scans]
        return _apply_patches(scans[0], scans[1:])

    def read_unpatched(self, table: str, version: Version) -> DataFrame:
        """Read all of a table's rows, including those superseded by patches. This requires no shuffle."""
        return self._scan(
            version.schemas[table],
            version.folders.get(table, []) + version.patches.get(table, []),
        )

    def catalog(self, version: Version | None = None) -> Catalog:
        """Return the seven catalog tables as of a single version."""
        version = version or self.current()
        self.require(version, CATALOG_SCHEMAS)
        return Catalog(partial(self.read, version=version))

    def write(
        self,
        base_version: Version,
        overwrite: Tables | None = None,
        append: Tables | None = None,
        upsert: Tables | None = None,
    ) -> Version:
        """Write changes on top of ``base_version``. They become visible only when the returned draft is published."""
        overwrite, append, upsert = overwrite or {}, append or {}, upsert or {}
        changes = {**overwrite, **append, **upsert}
        self.require(base_version, changes)
        attempt_id = f"v{base_version.number + 1}-{uuid.uuid4().hex[:12]}"
        folders = dict(base_version.folders)
        patches = dict(base_version.patches)

        def write_table(table: str) -> None:
            rows = conform_to_schema(changes[table], base_version.schemas[table])
            folder = f"{table}/{attempt_id}"
            if (
                table not in overwrite
                and len(folders.get(table, []) + patches.get(table, [])) < MAX_FOLDERS
            ):
                target_folders = patches if table in upsert else folders
                target_folders[table] = [*target_folders.get(table, []), folder]
            else:
                if table not in overwrite:
                    existing_rows = self.read(table, base_version)
                    rows = (
                        _apply_patches(existing_rows, [rows])
                        if table in upsert
                        else existing_rows.union(rows)
                    ).hint("rebalance")
                folders[table], patches[table] = [folder], []
            rows.write.parquet(
                f"{self.root.path}/{folder}", compression=HIGH_COMPRESSION_CODEC
            )

        run_concurrently(self.spark, (partial(write_table, table) for table in changes))
        return replace(base_version, folders=folders, patches=patches)

    def publish(self, draft: Version, batch: Batch | None = None) -> Version:
        """Publish a draft as the latest version. Fails if another version was published after the draft's base."""
        batches = (
            {**draft.batches, batch.source: batch.number} if batch else draft.batches
        )
        version = replace(draft, number=draft.number + 1, batches=batches)
        pending_file = self.root / f"versions/pending-{uuid.uuid4().hex}"
        pending_file.write_text(json.dumps(asdict(version), indent=1))
        pending_file.move_to(self._version_file(version.number))
        return version

    def commit(
        self, base_version: Version, batch: Batch | None = None, **changes: Tables
    ) -> Version:
        """Write changes with :meth:`write` and publish them."""
        return self.publish(self.write(base_version, **changes), batch)

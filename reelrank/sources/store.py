"""Versioned datasets, stored as numbered directories of Parquet tables.

    <root>/<dataset>/v000001/<table>.parquet/
    <root>/<dataset>/v000001/_COMPLETE

The commit marker is written last, and readers ignore versions without one. A version's tables are therefore
published atomically, and an interrupted run leaves the previous version current. Nothing is ever overwritten or
deleted; old versions are left to the owner's retention policy. Each dataset supports one writer at a time.

Each marker also lists the committed versions that contain each table, so readers need not scan older markers.
"""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelrank.concurrency import run_concurrently
from reelrank.sources import filesystem

COMMIT_MARKER = "_COMPLETE"


@dataclass(frozen=True)
class Version:
    """One version of a dataset: its tables, plus metadata (``notes``) stored in the commit marker.

    ``token`` identifies the version even if its directory is moved or its number is reused. ``manifest`` maps each
    table to the inclusive [first, last] ranges of consecutive versions that contain it, up to this version.
    """

    spark: SparkSession = field(repr=False)
    path: str = field(repr=False)
    number: int
    token: str
    notes: dict[str, Any] = field(default_factory=dict, repr=False)
    schemas: dict[str, dict] = field(default_factory=dict, repr=False)
    manifest: dict[str, list[list[int]]] = field(default_factory=dict, repr=False)

    @property
    def address(self) -> tuple[str, int]:
        """The (dataset, version number) pair used to reference this version from another version's metadata."""
        return self.path.split("/")[-2], self.number

    def table_path(self, table: str) -> str:
        return f"{self.path}/{table}.parquet"

    def write(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table and return a DataFrame that reads it back."""
        df.write.parquet(self.table_path(table), partitionBy=partition_by)
        self.schemas[table] = df.schema.jsonValue()
        return self.read(table)

    def write_and_free(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a table with ``write`` and clean up its shuffle files."""
        # Import locally: this class is serialized to tasks with models that reference it, and scratch state can't be pickled.
        from reelrank.sources.scratch import Checkpoints

        with Checkpoints(df.sparkSession).handed_over(df) as writer_df:
            return self.write(table, writer_df, partition_by)

    def write_all(self, **tables: DataFrame) -> None:
        """Write independent tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.write, table, df) for table, df in tables.items()),
        )

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(self.schemas[table])).parquet(
            self.table_path(table)
        )


@dataclass(frozen=True)
class Store:
    """The versioned datasets under one output directory."""

    spark: SparkSession
    root: str
    _last_numbers: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @contextmanager
    def publish(self, dataset: str, **notes: Any) -> Iterator[Version]:
        """Yield the next version for writing, and commit it only if the block exits without an error."""
        previous = self.current(dataset)
        number = self._last_number(dataset) + 1
        manifest = previous.manifest if previous else {}
        version = Version(
            self.spark,
            self._path(dataset, number),
            number,
            uuid.uuid4().hex,
            notes,
            manifest=manifest,
        )
        yield version
        for table in version.schemas:
            ranges = manifest.setdefault(table, [])
            ranges.append(
                [
                    (
                        ranges.pop()[0]
                        if ranges and ranges[-1][1] == number - 1
                        else number
                    ),
                    number,
                ]
            )
        marker = {
            "token": version.token,
            "notes": version.notes,
            "schemas": version.schemas,
            "manifest": manifest,
        }
        filesystem.create_text(
            self.spark, f"{version.path}/{COMMIT_MARKER}", json.dumps(marker)
        )

    def version(self, dataset: str, number: int) -> Version | None:
        """Return the given version, or None if it has not been committed."""
        path = self._path(dataset, number)
        if not filesystem.is_file(self.spark, f"{path}/{COMMIT_MARKER}"):
            return None
        marker = json.loads(filesystem.read_text(self.spark, f"{path}/{COMMIT_MARKER}"))
        return Version(self.spark, path, number, **marker)

    def history(self, dataset: str) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for number in range(self._last_number(dataset), 0, -1):
            if version := self.version(dataset, number):
                yield version

    def current(self, dataset: str) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.history(dataset), None)

    def require(self, dataset: str, number: int | None = None) -> Version:
        """Return the given committed version (the latest by default), or raise ``FileNotFoundError``."""
        version = (
            self.current(dataset) if number is None else self.version(dataset, number)
        )
        if version is None:
            version_label = "version" if number is None else f"version {number}"
            raise FileNotFoundError(
                f"{self.root} holds no complete {version_label} of {dataset}"
            )
        return version

    def read(self, dataset: str, table: str | None = None) -> DataFrame:
        """Read a table from the current version. ``table`` defaults to the dataset name."""
        return self.require(dataset).read(table or dataset)

    def read_appended(self, dataset: str, table: str) -> DataFrame | None:
        """Read an append-only table across all committed versions, or return None if no version contains it."""
        current = self.current(dataset)
        ranges = current.manifest.get(table) if current else None
        if not ranges:
            return None
        schema = StructType.fromJson(
            self.version(dataset, ranges[-1][1]).schemas[table]
        )
        folders = (
            self._path(dataset, number)
            for first, last in ranges
            for number in range(first, last + 1)
        )
        return self.spark.read.schema(schema).parquet(
            *(f"{folder}/{table}.parquet" for folder in folders)
        )

    def _path(self, dataset: str, number: int) -> str:
        return f"{self.root}/{dataset}/v{number:06d}"

    def _last_number(self, dataset: str) -> int:
        """Return the highest version number in use, probing from the cached one to avoid listing a stream's many versions."""
        number = self._last_numbers.get(dataset, 0)
        if not filesystem.exists(self.spark, self._path(dataset, number)):
            names = filesystem.list_names(self.spark, f"{self.root}/{dataset}")
            number = max(
                (int(name[1:]) for name in names if re.fullmatch(r"v[0-9]+", name)),
                default=0,
            )
        while filesystem.exists(self.spark, self._path(dataset, number + 1)):
            number += 1
        self._last_numbers[dataset] = number
        return number

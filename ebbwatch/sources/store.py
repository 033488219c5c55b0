"""Versioned output tables with atomic, crash-safe commits.

Spark's overwrite mode deletes the old files before the new ones are complete. Here every write goes
to a new `version=N` folder instead, and is committed by a small manifest listing the folders that
now make up the table. Incomplete writes are never visible, a job can read the table it is
overwriting, and nothing is deleted: `Store.superseded` lists the folders that are safe to clean up.

Concurrent writes to the same table are not supported.
"""

import json
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from ebbwatch.errors import MissingInputError
from ebbwatch.session import run_concurrently
from ebbwatch.sources.folders import Folder
from ebbwatch.sources.formats import FORMATS, make_reader, writer
from ebbwatch.sources.scratch import literal_frame

# Metadata tables that pin a `table_name` to a `table_version`, for reports and the next panel update respectively.
PUBLICATION = "publication"
PANEL_BUILDS = "_panel_builds"


@dataclass(frozen=True)
class _Manifest:
    file_format: str
    schema: dict
    folders: list[str]
    batch_no: int = -1


class Table:
    """A versioned table stored in its own folder."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        if file_format not in FORMATS:
            raise ValueError(
                f"The format must be one of {FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.file_format = file_format
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return self._highest(r"_manifest-(\d+)\.json")

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() > 0

    def read(self, version: int | None = None, first_part: int = 0) -> DataFrame:
        """Read a snapshot at `version`, by default the latest. Later writes do not affect the result."""
        manifest = self._manifest(version)
        if manifest is None:
            raise MissingInputError(f"No table has been written to {self.path}")
        schema = StructType.fromJson(manifest.schema)
        if not manifest.folders:
            return literal_frame(self.spark, [], schema)
        paths = [f"{self.path}/{folder}" for folder in manifest.folders[first_part:]]
        df = make_reader(self.spark, manifest.file_format, schema).load(
            paths, basePath=self.path
        )
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the committed data."""
        version = self._next_version()
        writer(df, self.file_format).save(f"{self.path}/version={version}")
        return self._commit(version, df, self.file_format, [f"version={version}"])

    def create(self, df: DataFrame) -> DataFrame:
        """Create the table from `df` if it does not exist, and return its contents."""
        return self.read() if self.exists() else self.replace(df)

    def append(self, df: DataFrame, batch_no: int = -1) -> DataFrame:
        """Append `df` as a new part and return the full table. A streaming `batch_no` is saved in the same commit."""
        version, (file_format, folders) = self._next_version(), self._layout()
        writer(df, file_format).save(f"{self.path}/version={version}")
        return self._commit(
            version, df, file_format, [*folders, f"version={version}"], batch_no
        )

    def last_batch(self) -> int:
        """Return the ID of the last appended micro-batch, or -1 if there is none."""
        manifest = self._manifest()
        return manifest.batch_no if manifest else -1

    def part_sizes(self) -> list[int]:
        """Return the size in bytes of each appended part, oldest first."""
        return [self._folder.size(folder) for folder in self._layout()[1]]

    def merge_parts(
        self, first_part: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the parts from `first_part` onward into one, applying `merge_fn` to their combined rows."""
        version, (file_format, folders) = self._next_version(), self._layout()
        merged_df = merge_fn(self.read(first_part=first_part))
        writer(merged_df, file_format).save(f"{self.path}/version={version}")
        self._commit(
            version,
            merged_df,
            file_format,
            [*folders[:first_part], f"version={version}"],
            self.last_batch(),
        )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert `df` on `keys`. This rewrites the whole table, so it is best suited to small tables."""
        if self.exists():
            unmatched_df = self.read().join(df.select(*keys), list(keys), "left_anti")
            df = df.unionByName(unmatched_df)
        return self.replace(df)

    def replace_day(self, df: DataFrame, partition_col: str, day: date) -> DataFrame:
        """Overwrite the partition `partition_col=day` with `df`, even if empty, and return that partition."""
        version, (file_format, folders) = self._next_version(), self._layout()
        partition = f"{partition_col}={day}"
        writer(df.drop(partition_col), file_format).save(
            f"{self.path}/version={version}/{partition}"
        )
        if partition_col not in df.columns:
            df = df.select(lit(day).alias(partition_col), "*")
        folders = [
            *_exclude_partitions(folders, [partition]),
            f"version={version}/{partition}",
        ]
        return self._commit(version, df, file_format, folders).filter(
            col(partition_col) == day
        )

    def replace_days(
        self, df: DataFrame, partition_col: str, days: Iterable[date] = ()
    ) -> DataFrame:
        """Overwrite the partitions present in `df`, and drop any partition in `days` for which `df` has no rows.

        Other partitions are left untouched. Returns the full table.
        """
        version, (file_format, folders) = self._next_version(), self._layout()
        # Rebalancing avoids many small files per day while still splitting days that are too large for one task.
        writer(df.hint("rebalance", partition_col), file_format).partitionBy(
            partition_col
        ).save(f"{self.path}/version={version}")
        new_partitions = [
            name
            for name in self._folder.names(f"version={version}")
            if name.startswith(partition_col)
        ]
        retained_folders = _exclude_partitions(
            folders, [*new_partitions, *(f"{partition_col}={day}" for day in days)]
        )
        return self._commit(
            version,
            df,
            file_format,
            retained_folders + [f"version={version}/{p}" for p in new_partitions],
        )

    def days(self) -> list[date]:
        """Return the partition dates in ascending order."""
        return sorted(self.day_versions())

    def day_versions(self) -> dict[date, int]:
        """Map each partition date to the version that last wrote it."""
        matches = (
            re.fullmatch(r"version=(\d+)/.*=(.*)", folder)
            for folder in self._layout()[1]
        )
        return {
            date.fromisoformat(match[2]): int(match[1]) for match in matches if match
        }

    def folders_outside(self, versions: Iterable[int]) -> list[str]:
        """Return the paths of version folders that none of the given versions references."""
        referenced = {
            part.partition("/")[0]
            for version in versions
            if version
            for part in self._manifest(version).folders
        }
        unreferenced = [
            name
            for name in self._folder.names()
            if name.startswith("version=") and name not in referenced
        ]
        return [f"{self.path}/{name}" for name in unreferenced]

    def _highest(self, pattern: str) -> int:
        matches = (re.fullmatch(pattern, name) for name in self._folder.names())
        return max((int(match[1]) for match in matches if match), default=0)

    def _next_version(self) -> int:
        return self._highest(r"(?:version=|_manifest-)(\d+)(?:\.json)?") + 1

    def _manifest(self, version: int | None = None) -> _Manifest | None:
        version = version or self.version()
        if not version:
            return None
        return _Manifest(
            **json.loads(self._folder.read_text(f"_manifest-{version}.json"))
        )

    def _layout(self) -> tuple[str, list[str]]:
        """Return the current file format and folders for an incremental write. A table never mixes formats."""
        manifest = self._manifest()
        return (
            (manifest.file_format, manifest.folders)
            if manifest
            else (self.file_format, [])
        )

    def _commit(
        self,
        version: int,
        df: DataFrame,
        file_format: str,
        folders: list[str],
        batch_no: int = -1,
    ) -> DataFrame:
        manifest = _Manifest(file_format, df.schema.jsonValue(), folders, batch_no)
        self._folder.create_text(
            f"_manifest-{version}.json", json.dumps(asdict(manifest))
        )
        return self.read(version)


@dataclass(frozen=True)
class Store:
    """A collection of named tables under a deployment's output folder."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def table(self, name: str, file_format: str | None = None) -> Table:
        """Return the named table, which may not exist yet. Tables with nested columns must specify Parquet."""
        return Table(self.spark, f"{self.path}/{name}", file_format or self.file_format)

    def read(self, name: str) -> DataFrame:
        """Read a table, raising `MissingInputError` if it does not exist."""
        return self.table(name).read()

    def read_optional(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it does not exist."""
        table = self.table(name)
        return table.read() if table.exists() else None

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and return the committed data keyed by table name."""
        writes = (partial(self.table(name).replace, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, *writes), strict=True))

    def superseded(self, name: str) -> list[str]:
        """Return a table's obsolete and uncommitted folders, which neither the latest nor any pinned version uses."""
        table = self.table(name)
        catalog_dfs = [
            catalog.read()
            for catalog in map(self.table, (PUBLICATION, PANEL_BUILDS))
            if catalog.exists()
        ]
        pinned_rows = [
            row
            for df in catalog_dfs
            for row in df.filter(df.table_name == name).collect()
        ]
        return table.folders_outside(
            [table.version(), *(row.table_version for row in pinned_rows)]
        )


def _exclude_partitions(folders: list[str], partitions: list[str]) -> list[str]:
    return [folder for folder in folders if folder.partition("/")[2] not in partitions]

"""A versioned table store with atomic multi-table commits.

A job writes its tables to new subfolders and then commits a small JSON manifest that lists them:

    <root>/<table>/<random name>/part-*.parquet
    <root>/_versions/<number>.json

Readers use the manifest with the highest version number. A job that fails before committing has no
visible effect. Files are never overwritten, so a reader's snapshot stays readable while the next
version is written. A store supports one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from peerbench.operators.frames import stack
from peerbench.operators.joins import lookup
from peerbench.operators.sieves import anti_join
from peerbench.operators.skew import HotKeys
from peerbench.parallel import map_concurrently
from peerbench.scratch import new_scratch_path
from peerbench.sources.csv_files import CSV_OPTIONS
from peerbench.sources.files import FileSystem, allocate_owned_folder

MAX_FOLDERS = 32
MAX_PATCHES = 8
MAX_PATCH_SHARE = 0.2

# IDs make up most of a model's size, and Snappy compresses them poorly.
_OPTIONS = {"parquet": {"compression": "zstd"}, "csv": CSV_OPTIONS}


@dataclass(frozen=True)
class TableFiles:
    """A table's manifest entry. Rows in `patches` replace earlier rows with the same `key`."""

    schema: dict
    format: str
    folders: list[str]
    key: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    deleted_flag: str | None = None


class Version(Mapping[str, DataFrame]):
    """A snapshot of the tables at one commit, with its metadata in `notes`. Version 0 is empty."""

    def __init__(
        self, store: "Store", number: int, tables: dict[str, TableFiles], notes: dict
    ):
        self.store = store
        self.number = number
        self.notes = notes
        self._tables = tables

    def __getitem__(self, name: str) -> DataFrame:
        df = self.with_deleted(name)
        deleted_flag = self._tables[name].deleted_flag
        return (
            df.filter(f"{deleted_flag} IS NOT TRUE").drop(deleted_flag)
            if deleted_flag
            else df
        )

    def with_deleted(self, name: str) -> DataFrame:
        """Read a table, including its tombstone rows."""
        table = self._tables[name]
        base_df = self._read(table, table.folders)
        if not table.patches:
            return base_df
        unpatched_df = anti_join(base_df, self._read(table, table.patches), table.key)
        return unpatched_df.unionByName(self._patched_rows(table))

    def __contains__(self, name: object) -> bool:
        return name in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def __len__(self) -> int:
        return len(self._tables)

    def folders(self, name: str) -> list[str]:
        """Return the paths of a table's base and patch folders in this version."""
        table = self._tables[name]
        return [
            f"{self.store.root}/{folder}" for folder in (*table.folders, *table.patches)
        ]

    def is_intact(self, name: str) -> bool:
        """Return whether the table is in this version and all of its folders still exist."""
        return name in self and all(map(self.store.files.exists, self.folders(name)))

    def _patched_rows(self, table: TableFiles) -> DataFrame:
        if len(table.patches) == 1:
            return self._read(table, table.patches)
        patches_df = stack(
            self._read(table, [folder]).withColumn("_patch", F.lit(patch_index))
            for patch_index, folder in enumerate(table.patches)
        )
        latest_df = patches_df.groupBy(table.key).agg(F.max("_patch").alias("_patch"))
        merged_df = lookup(
            patches_df, latest_df, latest_df.columns, "left_semi", HotKeys(patches_df)
        )
        return merged_df.drop("_patch")

    def _read(self, table: TableFiles, folders: list[str]) -> DataFrame:
        reader = self.store.spark.read.schema(StructType.fromJson(table.schema))
        paths = [f"{self.store.root}/{folder}" for folder in folders]
        return reader.load(paths, table.format, **_OPTIONS[table.format])


class DraftVersion(Version):
    """The next, uncommitted version of a store. Its changes are visible only to the writer."""

    def write(
        self,
        name: str,
        df: DataFrame,
        format: str = "parquet",
        partition_by: str | None = None,
    ) -> None:
        """Create or replace a table with `df`."""
        folder = self._save(name, df, format, partition_by)
        self._tables[name] = TableFiles(df.schema.jsonValue(), format, [folder])

    def write_by_date(
        self, name: str, date_col: str, partitions: Mapping[date, DataFrame]
    ) -> None:
        """Create or replace a table partitioned by `date_col`, from one DataFrame per date.

        This avoids the sort that `partition_by` triggers, which spills all of a large table.
        """
        path = allocate_owned_folder(f"{self.store.root}/{name}/")

        def write_partition(day: date) -> None:
            writer = partitions[day].drop(date_col).write.options(**_OPTIONS["parquet"])
            writer.parquet(f"{path}/{date_col}={day}")

        map_concurrently(self.store.spark, write_partition, partitions)
        schema = next(iter(partitions.values())).schema.jsonValue()
        folder = path.removeprefix(f"{self.store.root}/")
        self._tables[name] = TableFiles(schema, "parquet", [folder])

    def write_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or replace several tables concurrently."""
        map_concurrently(
            self.store.spark, lambda name: self.write(name, tables[name]), tables
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append `df` to a table, creating the table if it does not exist.

        Once a table exceeds `MAX_FOLDERS` folders, the smaller half is compacted into one.
        """
        table = self._tables.get(name) or TableFiles(
            df.schema.jsonValue(), "parquet", []
        )
        folders = [*table.folders, self._save(name, df, table.format)]
        if len(folders) > MAX_FOLDERS:
            folders.sort(
                key=lambda folder: -self.store.files.size(f"{self.store.root}/{folder}")
            )
            larger = folders[: MAX_FOLDERS // 2]
            smaller = folders[MAX_FOLDERS // 2 :]
            folders = [
                *larger,
                self._save(name, self._read(table, smaller), table.format),
            ]
        self._tables[name] = replace(table, folders=folders)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        deleted_flag: str | None = None,
    ) -> None:
        """Upsert `df` into a table, replacing all stored rows with a matching `key`.

        Only `df` is written, as a patch; patches are compacted periodically to keep reads fast.
        `df` may add columns, which are null for existing rows. A row whose `deleted_flag` column
        is true is stored as a tombstone and hidden from readers.
        """
        table = self._tables.get(name) or TableFiles({}, "parquet", [])
        folder = self._save(name, df, table.format)
        folders, patches = (
            (table.folders, [*table.patches, folder])
            if table.folders
            else ([folder], [])
        )
        self._tables[name] = TableFiles(
            df.schema.jsonValue(),
            table.format,
            folders,
            list(key),
            patches,
            deleted_flag,
        )
        if len(patches) > MAX_PATCHES:
            self._compact(name)

    def commit(self, **notes: object) -> Version:
        """Publish the draft. Raises `FileExistsError` if another job has committed meanwhile."""
        notes = {**self.notes, **notes}
        tables = {name: asdict(table) for name, table in self._tables.items()}
        path = self.store.version_path(self.number)
        temp_path = f"{path}.{uuid.uuid4().hex}.unfinished"
        self.store.files.write(
            temp_path, json.dumps({"tables": tables, "notes": notes}).encode()
        )
        self.store.files.move(temp_path, path)
        return Version(self.store, self.number, dict(self._tables), notes)

    def _compact(self, name: str) -> None:
        """Merge a table's patches, or rewrite it if they exceed `MAX_PATCH_SHARE` of its size."""
        table = self._tables[name]
        sizes = [self.store.files.size(folder) for folder in self.folders(name)]
        if sum(sizes[len(table.folders) :]) > MAX_PATCH_SHARE * sum(sizes):
            base_folder = self._save(name, self.with_deleted(name), table.format)
            self._tables[name] = replace(table, folders=[base_folder], patches=[])
        else:
            patch_folder = self._save(name, self._patched_rows(table), table.format)
            self._tables[name] = replace(table, patches=[patch_folder])

    def _save(
        self, name: str, df: DataFrame, format: str, partition_by: str | None = None
    ) -> str:
        path = allocate_owned_folder(f"{self.store.root}/{name}/")
        df.write.options(**_OPTIONS[format]).save(
            path, format, partitionBy=partition_by
        )
        return path.removeprefix(f"{self.store.root}/")


class Store:
    """A versioned table store at `root`. Stores with different `log` names can share tables."""

    def __init__(self, spark: SparkSession, root: str, log: str = "_versions"):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.files = FileSystem(spark, self.root)
        self._log = log

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "store"))

    def current(self) -> Version:
        """Return the latest committed version."""
        number = self._latest_number()
        if number == 0:
            return Version(self, 0, {}, {})
        manifest = json.loads(self.files.read(self.version_path(number)))
        tables = {
            name: TableFiles(**table) for name, table in manifest["tables"].items()
        }
        return Version(self, number, tables, manifest["notes"])

    def draft(self, base: Version | None = None) -> DraftVersion:
        """Start the next version, either empty or with the tables and notes of `base`."""
        if base is None:
            return DraftVersion(self, self._latest_number() + 1, {}, {})
        parent_number = base.number if base.store is self else self._latest_number()
        return DraftVersion(
            self, parent_number + 1, dict(base._tables), dict(base.notes)
        )

    def publish(self, tables: Mapping[str, DataFrame], **notes: object) -> Version:
        """Commit a new version that replaces the store's contents with `tables`."""
        draft = self.draft()
        draft.write_all(tables)
        return draft.commit(**notes)

    def superseded_folders(self) -> list[str]:
        """List the table folders that the current version does not reference.

        The store's owner may delete them once no job or reader of an older version is running.
        """
        current = self.current()
        referenced_folders = {
            folder for name in current for folder in current.folders(name)
        }
        data_folders = (
            folder
            for table_path in self.files.subfolders(self.root)
            for folder in self.files.subfolders(table_path)
            if re.search("/[0-9a-f]{32}$", folder)
        )
        return [folder for folder in data_folders if folder not in referenced_folders]

    def remove_superseded(self) -> list[str]:
        """Delete the superseded folders written by this process and return the remaining ones.

        Folders from earlier runs are never deleted here, because only their owner can know that no
        other process still reads them. Readers of older versions in this process must be finished.
        """
        return [
            path
            for path in self.superseded_folders()
            if not self.files.remove_if_own(path)
        ]

    def version_path(self, number: int) -> str:
        """Return the path of a version's manifest."""
        return f"{self.root}/{self._log}/{number:010d}.json"

    def _latest_number(self) -> int:
        # Versions are contiguous, so exponential search finds the latest without listing the log.
        number, step = 0, 1
        while step:
            if self.files.exists(self.version_path(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number

"""A file-based warehouse with atomic multi-table commits.

Each table write goes to a new, immutable folder. A small versioned manifest then lists the folders
that make up each table, and readers use the manifest with the highest release number:

    <root>/tables/<table>-<id>/part-*.parquet
    <root>/releases/0000000007.json

A job that is interrupted or fails validation publishes nothing, so the previous release stays readable
and the job is safe to retry. Only one writer per warehouse is supported at a time. This module never
deletes files; `Warehouse.expired` lists the paths that a retention job may remove.

A release also records its tables and views in the Spark catalog, and each subsequent publish
updates them to point to the new release's folders.
"""

import copy
import json
import logging
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from tillbook.schema import TABLES, Shop
from tillbook.sources import catalog
from tillbook.sources.folders import Folder, escape_glob
from tillbook.sources.formats import FORMATS, PARQUET, FileFormat

# DataFrames with this column are partitioned by it on write, so each partition can be replaced independently.
SUBFOLDER = "subfolder"
ORIGIN_METADATA_KEY = "origin"

_log = logging.getLogger(__name__)


def source_folder_column() -> Column:
    """Return each row's source folder in the form `Draft.take` expects. Requires a scan of a stored table."""
    return regexp_extract("_metadata.file_path", ".*/tables/(.+)/", 1)


@dataclass(frozen=True)
class StoredTable:
    folders: list[str]
    schema: dict
    format: str


@dataclass
class Release:
    """A consistent snapshot of a warehouse. `notes` holds the metadata that jobs need to resume.

    `databases` maps each catalog database to the names of its `tables` and the SQL definitions of its `views`.
    """

    spark: SparkSession
    root: str
    number: int = 0
    tables: dict[str, StoredTable] = field(default_factory=dict)
    notes: dict[str, object] = field(default_factory=dict)
    databases: dict[str, dict] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def folders(self, name: str) -> list[str]:
        """Return the table's folder paths for non-Spark readers, or an empty list for an unknown table."""
        relative_paths = self.tables[name].folders if name in self else []
        return [f"{self.root}/tables/{folder}" for folder in relative_paths]

    def location(self, name: str) -> str:
        """Return a single path for the table: its folder, or a glob that matches exactly its folders."""
        if len(self.folders(name)) < 2:
            return next(iter(self.folders(name)), f"{self.root}/no-rows")
        by_parent = defaultdict(list)
        for parent, _, child in (
            folder.partition("/") for folder in self.tables[name].folders
        ):
            by_parent[parent].append(child)
        patterns = (
            f"{parent}/{{{','.join(parts)}}}" if all(parts) else parent
            for parent, parts in by_parent.items()
        )
        return f"{escape_glob(self.root)}/tables/{{{','.join(patterns)}}}"

    def read(self, name: str) -> DataFrame:
        if name not in self:
            raise LookupError(
                f"{self.root} has no table {name!r}; it has {sorted(self.tables)}"
            )
        return self._scan(self.tables[name], self.folders(name))

    def read_or(self, name: str, fallback_df: DataFrame | None) -> DataFrame:
        """Read the table, or return `fallback_df` (if provided) when the table is not in this release."""
        return (
            fallback_df
            if fallback_df is not None and name not in self
            else self.read(name)
        )

    def read_shop(self, fallback: Shop | None = None) -> Shop:
        fallback_dfs = fallback.by_spec() if fallback else {}
        return Shop(
            *(self.read_or(spec.name, fallback_dfs.get(spec)) for spec in TABLES)
        )

    def _scan(self, table: StoredTable, folders: list[str]) -> DataFrame:
        reader = self.spark.read.format(table.format).options(
            **FORMATS[table.format].read_options
        )
        return reader.schema(StructType.fromJson(table.schema)).load(folders)


class Draft(Release):
    """An uncommitted release. The writing job can read and validate it, but other readers cannot see it."""

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: FileFormat = PARQUET,
    ) -> None:
        self.tables[name] = self._written(name, df, partition_by, file_format)

    def append(self, name: str, df: DataFrame) -> None:
        """Append to an unpartitioned Parquet table without rewriting existing data, creating it if needed.

        An existing table keeps its schema; columns missing from `df` are null in the appended rows.
        """
        existing = self.tables.get(name)
        appended = self._written(name, df, (), PARQUET)
        self.tables[name] = (
            replace(existing, folders=existing.folders + appended.folders)
            if existing
            else appended
        )

    def replace_all(self, table_dfs: Mapping[str, DataFrame]) -> None:
        """Replace several tables concurrently, so that straggler tasks do not leave the cluster idle."""
        self._side_by_side(self.replace, table_dfs)

    def append_all(self, table_dfs: Mapping[str, DataFrame]) -> None:
        self._side_by_side(self.append, table_dfs)

    def take(self, name: str, folders: Collection[str]) -> DataFrame:
        """Remove `folders` from the table in this draft and return their rows to be transformed and re-appended."""
        table = self.tables[name]
        self.tables[name] = replace(
            table, folders=[folder for folder in table.folders if folder not in folders]
        )
        return self._scan(table, [f"{self.root}/tables/{folder}" for folder in folders])

    def take_latest(self, name: str, num_appends: int) -> DataFrame:
        return self.take(name, self.tables[name].folders[-num_appends:])

    def split_off(
        self, name: str, subfolder: str, own_columns: Collection[str] = ()
    ) -> None:
        """Move a partition into its own table named `subfolder`, and drop `own_columns` from the source schema."""
        table = self.tables[name]
        moved_folders = [
            folder
            for folder in table.folders
            if folder.endswith(f"/{SUBFOLDER}={subfolder}")
        ]
        remaining_folders = [
            folder for folder in table.folders if folder not in moved_folders
        ]
        fields = [
            column
            for column in table.schema["fields"]
            if column["name"] not in own_columns
        ]
        self.tables[subfolder] = replace(table, folders=moved_folders)
        self.tables[name] = replace(
            table, folders=remaining_folders, schema=table.schema | {"fields": fields}
        )

    def drop(self, name: str) -> None:
        """Drop the table from this release if it exists."""
        self.tables.pop(name, None)

    def expose(
        self,
        database: str,
        tables: Collection[str],
        views: Mapping[str, str] | None = None,
    ) -> None:
        """Register Parquet tables and their views in the catalog `database` for this and later releases."""
        catalog_entries = self.databases.setdefault(
            database, {"tables": [], "views": {}}
        )
        catalog_entries["tables"] = sorted({*catalog_entries["tables"], *tables})
        catalog_entries["views"].update(views or {})

    def _written(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str],
        file_format: FileFormat,
    ) -> StoredTable:
        folder = f"{name}-{uuid.uuid4().hex}"
        path = f"{self.root}/tables/{folder}"
        has_subfolders = SUBFOLDER in df.columns
        writer = df.write.partitionBy(
            [SUBFOLDER] if has_subfolders else list(partition_by)
        )
        writer.format(file_format.name).options(**file_format.write_options).save(path)
        folders = (
            [f"{folder}/{child}" for child in Folder(self.spark, path).names()]
            if has_subfolders
            else [folder]
        )
        return StoredTable(
            folders, df.drop(SUBFOLDER).schema.jsonValue(), file_format.name
        )

    def _side_by_side(
        self,
        write_fn: Callable[[str, DataFrame], None],
        table_dfs: Mapping[str, DataFrame],
    ) -> None:
        with ThreadPoolExecutor() as pool:
            # Each thread inherits its own copy of the caller's job group, so cancelling the group stops every write.
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(write_fn), name, df)
                for name, df in table_dfs.items()
            ]
        for future in futures:
            future.result()


class Warehouse:
    """Manages the releases under `root`, which need not exist yet.

    `origin` is the fallback input folder for shop tables that have not been written to this warehouse.
    """

    def __init__(self, spark: SparkSession, root: str, origin: str | None = None):
        self.spark = spark
        self._origin = origin and Folder(spark, origin).path
        self._root = Folder(spark, root)
        self._releases = self._root / "releases"
        self._last_seen = 0
        self._in_catalog: dict[tuple[str, str], object] = {}
        self.root = self._root.path

    def current(self) -> Release:
        """Return the latest release, or an empty release for a new warehouse."""
        # Streaming jobs call this every micro-batch, so list releases only if there is no last-seen one to probe from.
        if _file_name(self._last_seen) not in self._releases:
            self._last_seen = max(self._numbers(), default=0)
        while _file_name(self._last_seen + 1) in self._releases:
            self._last_seen += 1
        return (
            self._load(self._last_seen)
            if self._last_seen
            else Release(self.spark, self.root)
        )

    def read(self, name: str) -> DataFrame:
        return self.current().read(name)

    @contextmanager
    def publishing(self) -> Iterator[Draft]:
        """Yield a draft based on the current release, and commit any changes unless the block raises."""
        base = self.current()
        initial_state = copy.deepcopy((base.tables, base.notes, base.databases))
        draft = Draft(self.spark, self.root, base.number + 1, *initial_state)
        yield draft
        if (draft.tables, draft.notes, draft.databases) != (
            base.tables,
            base.notes,
            base.databases,
        ):
            if self._origin not in (None, self.root):
                draft.notes.setdefault(ORIGIN_METADATA_KEY, self._origin)
            tables = {name: asdict(table) for name, table in draft.tables.items()}
            manifest_json = json.dumps(
                {"tables": tables, "notes": draft.notes, "databases": draft.databases}
            )
            self._releases.create_text(_file_name(draft.number), manifest_json)
            for name in sorted(
                name
                for name, table in draft.tables.items()
                if table != base.tables.get(name)
            ):
                _log.info(
                    "Release %d has %s at %s", draft.number, name, draft.location(name)
                )
        self._update_catalog(draft)

    def attach(self) -> None:
        """Register the current release's exposed tables and views in this session's catalog."""
        self._update_catalog(self.current())

    def expired(self, keep: int = 2) -> list[str]:
        """Return paths unreferenced by the last `keep` releases or the catalog. Call only when no job is writing."""
        if keep < 1:
            raise ValueError("the current release must be kept")
        # Sync the catalog first: a job interrupted right after committing leaves it one release behind.
        self.attach()
        release_numbers = self._numbers()
        tables_dir = self._root / "tables"
        retained = map(self._load, release_numbers[-keep:])
        referenced = {
            folder
            for release in retained
            for table in release.tables.values()
            for folder in table.folders
        }
        partitioned = {folder.partition("/")[0] for folder in referenced} - referenced
        candidates = [name for name in tables_dir.names() if name not in partitioned]
        candidates += [
            f"{parent}/{child}"
            for parent in sorted(partitioned)
            for child in (tables_dir / parent).names()
        ]
        expired_manifests = [
            f"{self._releases.path}/{_file_name(number)}"
            for number in release_numbers[:-keep]
        ]
        return expired_manifests + [
            f"{self.root}/tables/{folder}"
            for folder in candidates
            if folder not in referenced
        ]

    def _update_catalog(self, release: Release) -> None:
        for database, catalog_entries in release.databases.items():
            catalog.create_database(self.spark, database, f"{self.root}/database")
            for name in catalog_entries["tables"]:
                if self._in_catalog.get((database, name)) != (
                    table := release.tables[name]
                ):
                    schema = next(
                        (spec for spec in TABLES if spec.name == name),
                        StructType.fromJson(table.schema),
                    )
                    catalog.create_or_relocate_table(
                        self.spark, database, name, schema, release.location(name)
                    )
                    self._in_catalog[database, name] = table
            for name, definition in catalog_entries["views"].items():
                if self._in_catalog.get((database, name)) != definition:
                    catalog.publish_view(self.spark, database, name, definition)
                    self._in_catalog[database, name] = definition

    def _numbers(self) -> list[int]:
        return [int(name.removesuffix(".json")) for name in self._releases.names()]

    def _load(self, release_number: int) -> Release:
        manifest = json.loads(self._releases.read_text(_file_name(release_number)))
        tables = {
            name: StoredTable(**table) for name, table in manifest["tables"].items()
        }
        return Release(
            self.spark,
            self.root,
            release_number,
            tables,
            manifest["notes"],
            manifest.get("databases", {}),
        )


def _file_name(release_number: int) -> str:
    return f"{release_number:010d}.json"

"""Versioned table storage with atomic multi-table commits.

Overwriting a folder in place exposes partial writes to readers and loses the old data if the job fails. Spark therefore
always writes to new folders, and a small versioned manifest, written last, lists the folders of each table::

    <root>/<table>/<folder>/part-*.parquet
    <root>/_versions/0000000002.json

Readers use the latest manifest. Superseded folders stay on disk for readers that are still using them;
``Store.unused_folders`` lists them for a retention job. A store supports one writer at a time.
"""

import json
import re
import uuid
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from titlemart.sources.files import FileSystem, write_parquet

Writer = Callable[[DataFrame, str], None]

_FOLDER = re.compile(r"v-(?P<version>\d+)-[0-9a-f]{32}")
_MANIFEST = re.compile(r"\d{10}\.json")


class MissingTableError(LookupError):
    """Raised when a requested table has not been published."""


class Store:
    """A set of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, self.root)

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the latest version, isolated from later writes."""
        latest = (
            self.files.last_name(f"{self.root}/_versions", "*.json")
            if self.files.is_folder(self.root)
            else None
        )
        if latest is None:
            return Snapshot(self, {"version": 0, "tables": {}, "progress": {}})
        return self._snapshot(latest)

    def draft(self) -> "Draft":
        """Create a draft of the next version."""
        return self.snapshot().draft()

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List store-managed folders that no retained version references, for a retention job to delete.

        Excludes folders of a version that is still being written, and those needed to resume an interrupted load.
        """
        if keep_versions < 1:
            raise ValueError("The current version must be kept")
        retained = [
            self._snapshot(name) for name in self._manifest_names()[-keep_versions:]
        ]
        in_use = {
            folder
            for snapshot in retained
            for name in snapshot.names
            for folder in snapshot.folders(name)
        }
        in_use |= self._resumable_folders()
        latest = max((snapshot.version for snapshot in retained), default=0)
        table_paths = [
            f"{self.root}/{name}"
            for name in self.files.names(self.root)
            if not name.startswith("_")
        ]
        return [
            f"{path}/{name}"
            for path in table_paths
            for name in self.files.names(path)
            if (match := _FOLDER.fullmatch(name))
            and int(match["version"]) <= latest
            and f"{path}/{name}" not in in_use
        ]

    def unused_manifests(self, keep_versions: int = 1) -> list[str]:
        """List the manifest paths of all but the latest ``keep_versions`` versions."""
        return [
            f"{self.root}/_versions/{name}"
            for name in self._manifest_names()[:-keep_versions]
        ]

    def _manifest_names(self) -> list[str]:
        return [
            name
            for name in self.files.names(f"{self.root}/_versions")
            if _MANIFEST.fullmatch(name)
        ]

    def _snapshot(self, manifest_name: str) -> "Snapshot":
        return Snapshot(
            self,
            json.loads(self.files.read_text(f"{self.root}/_versions/{manifest_name}")),
        )

    def _resumable_folders(self) -> set[str]:
        loads = [
            f"{self.root}/_loads/{name}"
            for name in self.files.names(f"{self.root}/_loads")
        ]
        checkpoints = [
            f"{load}/{name}"
            for load in loads
            for name in self.files.names(load)
            if name.endswith(".json")
        ]
        entries = [
            json.loads(self.files.read_text(checkpoint_path))
            for checkpoint_path in checkpoints
        ]
        return {
            f"{self.root}/{folder}" for entry in entries for folder in entry["folders"]
        }


class Snapshot:
    """A view of a store's tables at one version."""

    def __init__(self, store: Store, manifest: dict) -> None:
        self.store = store
        self.version: int = manifest["version"]
        self._tables: dict[str, dict] = dict(manifest["tables"])
        self._progress: dict[str, int] = dict(manifest["progress"])

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def names(self) -> list[str]:
        """The table names, sorted."""
        return sorted(self._tables)

    @property
    def progress(self) -> dict[str, int]:
        """The last applied batch ID for each load or source."""
        return dict(self._progress)

    def folders(self, name: str) -> list[str]:
        """Return the folders that contain a table's data files."""
        if name not in self:
            raise MissingTableError(
                f"{self.store.root} has no published table named {name}"
            )
        return [
            f"{self.store.root}/{folder}" for folder in self._tables[name]["folders"]
        ]

    def size(self, name: str) -> int:
        """Return a table's size on disk in bytes."""
        return sum(self.store.files.size(folder) for folder in self.folders(name))

    def read(self, name: str) -> DataFrame:
        """Read a Parquet table."""
        return self._read(name, self.folders(name))

    def has_applied(self, source: str, batch_id: int = 0) -> bool:
        """Return whether a load, or a numbered batch from a source, has already been applied."""
        return self._progress.get(source, -1) >= batch_id

    def draft(self) -> "Draft":
        """Create a draft of the next version, based on this snapshot."""
        return Draft(self.store, {**self._manifest(), "version": self.version + 1})

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        return self.store.spark.read.schema(
            StructType.fromJson(self._tables[name]["schema"])
        ).parquet(*folders)

    def _manifest(self) -> dict:
        return {
            "version": self.version,
            "tables": self._tables,
            "progress": self._progress,
        }


class Draft(Snapshot):
    """An uncommitted version. It reads its own writes, which are invisible to other readers until ``publish``."""

    def write(self, name: str, df: DataFrame, writer: Writer = write_parquet) -> None:
        """Overwrite a table with ``df``, in the writer's file format."""
        folder = f"{name}/v-{self.version}-{uuid.uuid4().hex}"
        writer(df, f"{self.store.root}/{folder}")
        self._tables[name] = {"schema": df.schema.jsonValue(), "folders": [folder]}

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with ``df`` and read it back from storage."""
        self.write(name, df)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df`` to a table without rewriting existing files, and read back only the appended rows."""
        if name not in self:
            return self.replace(name, df)
        previous_entry = self._tables[name]
        expected_schema = StructType.fromJson(previous_entry["schema"]).simpleString()
        if df.schema.simpleString() != expected_schema:
            raise ValueError(
                f"{name} holds {expected_schema}, but the new rows are {df.schema.simpleString()}"
            )
        appended = self.replace(name, df)
        self._tables[name] = {
            **previous_entry,
            "folders": previous_entry["folders"] + self._tables[name]["folders"],
        }
        return appended

    def replace_once(
        self, name: str, load_id: str | None, build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        """Like ``replace``, but reuse the table if it is in this draft or an earlier run of ``load_id`` wrote it."""
        if name in self:
            return self.read(name)
        if load_id is None:
            return self.replace(name, build_df())
        checkpoint_path = (
            f"{self.store.root}/_loads/load-{quote(load_id, safe='')}/{name}.json"
        )
        if self.store.files.exists(checkpoint_path):
            self._tables[name] = json.loads(self.store.files.read_text(checkpoint_path))
        else:
            self.write(name, build_df())
            self.store.files.create_text(
                checkpoint_path, json.dumps(self._tables[name])
            )
        return self.read(name)

    def consolidate(self, name: str, max_folders: int) -> None:
        """Compact the smaller half of a Parquet table's folders into one if it has more than ``max_folders``."""
        if len(self.folders(name)) <= max_folders:
            return
        folders_by_size = sorted(
            self.folders(name), key=self.store.files.size, reverse=True
        )
        retained = [
            folder.removeprefix(f"{self.store.root}/")
            for folder in folders_by_size[: max_folders // 2]
        ]
        self.write(name, self._read(name, folders_by_size[len(retained) :]))
        self._tables[name]["folders"] += retained

    def drop(self, name: str) -> None:
        """Drop a table from this version."""
        self._tables.pop(name, None)

    def mark_applied(self, source: str, batch_id: int = 0) -> None:
        """Mark a load or batch as applied. The marker is committed with the tables, so retries are idempotent."""
        self._progress[source] = batch_id

    def start_over(self) -> None:
        """Clear all tables and load progress from this version."""
        self._tables.clear()
        self._progress.clear()

    def publish(self) -> Snapshot:
        """Commit this version. Raises ``FileExistsError`` if a concurrent writer committed first."""
        manifest = self._manifest()
        self.store.files.create_text(
            f"{self.store.root}/_versions/{self.version:010d}.json",
            json.dumps(manifest),
        )
        return Snapshot(self.store, manifest)


def is_table_folder(path: str) -> bool:
    """Return whether a path matches the naming pattern of a store's data folders."""
    return _FOLDER.fullmatch(path.rpartition("/")[2]) is not None


def save_table(df: DataFrame, root: str, name: str) -> DataFrame:
    """Create or overwrite one table in a store, publish it, and read it back."""
    draft = Store(df.sparkSession, root).draft()
    draft.write(name, df)
    return draft.publish().read(name)

"""Crash-safe replace, append and upsert on plain files.

Each write has a version number and goes to a new folder ``FIRST-LAST-ATTEMPT``, named for the
version range it contains. It is committed only once Spark writes its ``_SUCCESS`` marker. No rows
are overwritten or removed, so a failed run leaves the previous version readable and a running query
never loses its files. A table supports one writer at a time.

Before each write, a small pointer file records the new folder and the current ones, to avoid
listing the table's history. It is only an optimization: a full listing gives the same result.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tidegate.operators.buckets import (
    BUCKET_COLUMN,
    Keys,
    build_key_filter,
    add_bucket_column,
    build_bucket_filter,
)
from tidegate.operators.frames import with_columns, union_by_name
from tidegate.operators.keyed import upsert_rows, latest_per_key
from tidegate.schemas import Schema
from tidegate.sinks import folders

# Folder count above which a table that is read in every batch is partially compacted.
MAX_FOLDERS = 32

_POINTER_FILE = "_current"
_POINTER_END_MARKER = "end"
_FOLDER_NAME_PATTERN = re.compile(r"(\d{10})-(\d{10})-\w+")
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "ignoreNullFields": "false",
}


class _Folder(NamedTuple):
    """A folder holding versions ``first`` to ``last``. One that starts at 0 is a full snapshot."""

    first: int
    last: int
    path: str
    is_known_finished: bool = False


class _FolderTable:
    """Base class for snapshot, append and keyed tables.

    ``bucket_by`` names an integer or string lookup column. When set, full snapshots are partitioned
    by its bucket, and compacted folders are sorted by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        file_format: str = "parquet",
        max_folders: int | None = None,
        bucket_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.schema = schema
        self.bucket_by = bucket_by
        self._stored = schema
        self._format = file_format
        self._max_folders = max_folders

    def last_write(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return next((folder.last for folder in self._current()), 0)

    def exists(self) -> bool:
        return self.last_write() > 0

    def read(self, keys: Keys = None) -> DataFrame:
        """Read the current table, optionally filtered to the ``bucket_by`` values in ``keys``."""
        return self._combined(list(self._current()), keys)

    def require(self, keys: Keys = None) -> DataFrame:
        """Read another job's table, raising if it is missing so a wrong path cannot look empty."""
        if not self.exists():
            raise FileNotFoundError(f"there is no table at {self.location}")
        return self.read(keys)

    def current_folders(self) -> list[str]:
        """Return the folders that make up the current version, newest first."""
        return [folder.path for folder in self._current()]

    def superseded_folders(self) -> list[str]:
        """Return replaced and abandoned folders, which a retention policy may delete."""
        all_folders = self._folders()
        latest_version = self.last_write()
        older_paths = {
            folder.path for folder in all_folders if folder.last < latest_version
        }
        return sorted(older_paths - set(self.current_folders()))

    def compact(self) -> None:
        """Rewrite the table as one folder."""
        self._merge(list(self._current()))

    def _named(self, names: Sequence[str], committed: bool = False) -> list[_Folder]:
        matches = filter(None, map(_FOLDER_NAME_PATTERN.fullmatch, names))
        return [
            _Folder(int(m[1]), int(m[2]), f"{self.location}/{m[0]}", committed)
            for m in matches
        ]

    def _folders(self) -> list[_Folder]:
        all_folders = self._named(folders.children(self.spark, self.location))
        return sorted(all_folders, key=lambda folder: (-folder.last, folder.first))

    def _candidates(self) -> Iterator[_Folder]:
        """Yield the folders in a complete pointer file, then lazily fall back to a full listing."""
        names = folders.read_text_file(
            self.spark, f"{self.location}/{_POINTER_FILE}"
        ).split()
        if names[-1:] == [_POINTER_END_MARKER]:
            yield from self._named(names[:1]) + self._named(names[1:], True)
        yield from self._folders()

    def _current(self) -> Iterator[_Folder]:
        min_covered_version = float("inf")
        for folder in self._candidates():
            if folder.last < min_covered_version and (
                folder.is_known_finished
                or folders.exists(self.spark, f"{folder.path}/_SUCCESS")
            ):
                yield folder
                if (min_covered_version := folder.first) <= 1:
                    return

    def _scan(self, parts: Sequence[_Folder], keys: Keys = None) -> DataFrame:
        def load(paths: list[str], schema: Schema) -> DataFrame:
            return self.spark.read.load(paths, self._format, schema.ddl)

        delta_paths = [part.path for part in parts if part.first]
        dfs = [load(delta_paths, self._stored)] if delta_paths else []
        if len(delta_paths) < len(parts):
            base_df = load(
                [parts[-1].path], self._stored.plus(**{BUCKET_COLUMN: "int"})
            )
            dfs.append(
                (base_df.where(build_bucket_filter(keys)) if keys else base_df).drop(
                    BUCKET_COLUMN
                )
            )
        df = union_by_name(*dfs) if dfs else self._stored.empty(self.spark)
        return df if keys is None else df.where(build_key_filter(self.bucket_by, keys))

    def _combined(self, parts: Sequence[_Folder], keys: Keys = None) -> DataFrame:
        """Return the combined rows of consecutive folders."""
        return self._scan(parts, keys)

    def _write(self, df: DataFrame, first_version: int, last_version: int) -> DataFrame:
        if self.bucket_by and first_version == 1:
            first_version = 0
        path = f"{self.location}/{first_version:010d}-{last_version:010d}-{uuid.uuid4().hex[:8]}"
        recent_paths = (
            folder.path for folder in islice(self._current(), 2 * MAX_FOLDERS)
        )
        names = [
            entry.rpartition("/")[2]
            for entry in (path, *recent_paths, _POINTER_END_MARKER)
        ]
        folders.write_text_file(
            self.spark, f"{self.location}/{_POINTER_FILE}", "\n".join(names)
        )
        df = self._stored.conform(df)
        options = _WRITE_OPTIONS
        if self.bucket_by and not first_version:
            df = add_bucket_column(df, self.bucket_by)
            options = {**options, "partitionBy": BUCKET_COLUMN}
        elif self.bucket_by and first_version < last_version:
            df = df.sortWithinPartitions(self.bucket_by)
        df.write.save(path, self._format, **options)
        return self._scan([_Folder(first_version, last_version, path)])

    def _add(self, df: DataFrame) -> DataFrame:
        version = self.last_write() + 1
        written_df = self._write(df, version, version)
        parts = list(self._current()) if self._max_folders else []
        if parts and len(parts) > self._max_folders:
            self._merge(self._newest_run(parts))
        return written_df

    def _newest_run(self, parts: Sequence[_Folder]) -> Sequence[_Folder]:
        """Select the folders for size-tiered compaction.

        Take the newer half, then add older folders while each is no larger than all newer ones
        combined. A large folder is thus rewritten only once as much new data has accumulated.
        """
        sizes = [folders.size(self.spark, part.path) for part in parts]
        num_selected = len(parts) // 2 + 1
        while num_selected < len(parts) and sizes[num_selected] <= sum(
            sizes[:num_selected]
        ):
            num_selected += 1
        return parts[:num_selected]

    def _merge(self, parts: Sequence[_Folder]) -> None:
        if len(parts) > 1:
            self._write(self._combined(parts), parts[-1].first, parts[0].last)


class SnapshotTable(_FolderTable):
    """A table that is fully replaced on every run."""

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table contents with ``df`` and return the rows as stored."""
        return self._write(df, 0, self.last_write() + 1)


class AppendTable(_FolderTable):
    """An append-only table with immutable rows.

    Without ``max_folders`` there is no automatic compaction, so other tools can tail the folder.
    """

    def append(self, df: DataFrame) -> DataFrame:
        """Append ``df`` and return its rows as stored."""
        return self._add(df)

    def missing(self, df: DataFrame, predicate: str = "true") -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table.

        ``predicate`` must hold for every row of ``df``, for example its id range. It enables file
        skipping when scanning a large table.
        """
        join_keys = list(self.schema.key)
        return df.join(
            self.read().where(predicate).selectExpr(*join_keys), join_keys, "left_anti"
        )

    def append_missing(self, df: DataFrame, predicate: str = "true") -> DataFrame:
        """Append only rows with new keys, so that replays are idempotent."""
        return self.append(self.missing(df, predicate))

    def follow(
        self, changelog: ChangeLogTable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Transform and append the changelog rows that this table has not yet consumed.

        The table reuses the changelog's version numbers, so its own rows never need to be read.
        """
        synced_version = self.last_write()
        latest_version = changelog.last_write()
        if synced_version < latest_version:
            new_df = changelog.read().where(
                f"_write > {synced_version} AND _write <= {latest_version}"
            )
            self._write(transform(new_df), synced_version + 1, latest_version)


class ChangeLogTable(AppendTable):
    """An append table that tags rows with their version so that other tables can ``follow`` it."""

    def __init__(self, spark: SparkSession, location: str, schema: Schema) -> None:
        super().__init__(
            spark, location, schema.plus(_write="bigint"), max_folders=MAX_FOLDERS
        )

    def append(self, df: DataFrame) -> DataFrame:
        return super().append(with_columns(df, _write=str(self.last_write() + 1)))


class KeyedTable(_FolderTable):
    """A merge-on-read table with one row per key, maintained by upserts.

    An upsert writes only its own rows, which are merged at read time. The latest upsert of a key
    wins, unless the table has ``sequence`` columns (name to type): then the highest sequence wins
    regardless of arrival order, and an older change cannot restore a deleted key. All versions of
    a key must have the same ``bucket_by`` value.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: Schema,
        sequence: Mapping[str, str] | None = None,
        max_folders: int = MAX_FOLDERS,
        bucket_by: str | None = None,
    ) -> None:
        super().__init__(
            spark, location, schema, max_folders=max_folders, bucket_by=bucket_by
        )
        self._sequence = dict(sequence or {})
        self._stored = schema.plus(
            **self._sequence, _deleted="boolean", _write="bigint"
        )

    def read(self, keys: Keys = None) -> DataFrame:
        return self._visible(super().read(keys))

    def seed(self, df: DataFrame) -> None:
        """Initialize the table if it does not exist. Any change supersedes the seeded rows."""
        if not self.exists():
            self.replace(with_columns(df, **dict.fromkeys(self._sequence, "NULL")))

    def replace(self, df: DataFrame, deleted: str = "false") -> None:
        """Replace the table contents with ``df``, which must have unique keys."""
        self._write(self._stamp(df, deleted), 0, self.last_write() + 1)

    def upsert(self, df: DataFrame, deleted: str = "false") -> DataFrame:
        """Upsert ``df``, deleting the keys of rows that match the ``deleted`` condition.

        ``df`` must have unique keys. Returns the inserted and updated rows as stored.
        """
        return self._visible(self._add(self._stamp(df, deleted)))

    def preview(
        self, df: DataFrame, deleted: str = "false", keys: Keys = None
    ) -> DataFrame:
        """Return what ``read(keys)`` would give after ``upsert(df, deleted)``, without writing."""
        changes_df = self._stored.conform(self._stamp(df, deleted))
        return self._visible(self._apply(super().read(keys), changes_df))

    def revise(self, before: DataFrame, after: DataFrame) -> None:
        """Atomically replace the stored rows ``before`` with ``after``."""
        key = self.schema.key
        combined_df = union_by_name(
            with_columns(after, _stays="true"),
            before.selectExpr(*key, "false AS _stays"),
        )
        self.upsert(latest_per_key(combined_df, key, ["_stays"]), deleted="NOT _stays")

    def _stamp(self, df: DataFrame, deleted: str) -> DataFrame:
        return with_columns(df, _deleted=deleted, _write=str(self.last_write() + 1))

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.where("NOT _deleted").drop(*self._sequence, "_deleted", "_write")

    def _apply(self, current_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return upsert_rows(
            current_df, changes_df, self.schema.key, list(self._sequence)
        )

    def _combined(self, parts: Sequence[_Folder], keys: Keys = None) -> DataFrame:
        base, deltas = parts[-1:], parts[:-1]
        if not deltas:
            return self._scan(base, keys)
        changes_df = self._scan(deltas, keys)
        if len(deltas) > 1:
            changes_df = latest_per_key(
                changes_df, self.schema.key, [*self._sequence, "_write"]
            )
        return self._apply(self._scan(base, keys), changes_df)

"""Parquet tables with atomic commits.

Appending to or overwriting a plain Parquet folder is not atomic: a job that fails midway leaves missing or duplicate
rows. Here Spark writes each change to a new ``write=<id>`` folder, and a small commit file then lists the folders that
make up the table. Until that file exists readers see the previous version, and no file is ever modified or deleted.
Concurrency is optimistic: a commit fails if another writer has committed since this instance first read the table.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    trunc,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, StructType

from tillhouse.errors import (
    ConcurrentWriteError,
    MissingInputError,
    PartitionFilterError,
)
from tillhouse.functions.dates import utc_day
from tillhouse.sources import files
from tillhouse.sources.folders import PARQUET_OPTIONS, read_folders, write_folder
from tillhouse.sources.schemas import require_same_schema, evolve_schema

Partition = date | int | None
CommitMetadata = Mapping[str, Any]
Audit = Callable[[DataFrame], None]

# Commit metadata key for the table's lineage. Unlike other keys, it is not carried over to the next commit.
LINEAGE_KEY = "made_from"

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_WRITES_PER_COMPACTION = 8


@dataclass(frozen=True)
class Layout:
    """Partitioning by the UTC day or month of one column, and the sort order within each file.

    With ``buckets``, the table is hash-partitioned on the column instead, which suits lookups by key.
    ``derived`` maps derived columns to their expressions, so the writer can avoid shuffling them. It does not affect
    the output files and is not stored in the commit log.
    """

    partition_by: str | None = None
    monthly: bool = False
    cluster_by: Collection[str] = ()
    buckets: int | None = None
    derived: Mapping[str, Callable[[], Column]] = field(
        default_factory=dict, compare=False
    )

    def partition_value(self, schema: StructType) -> Column:
        """Return the expression for a row's partition value: its bucket, day or first day of the month.

        Sentinel timestamps outside the years 1 to 9999 are clamped to that range.
        """
        if self.buckets:
            return pmod(xxhash64(self.partition_by), lit(self.buckets)).cast("int")
        if self.folder_column(schema) == self.partition_by:
            return col(self.partition_by)
        day = (
            col(self.partition_by)
            if self._is_date(schema)
            else utc_day(self.partition_by)
        )
        min_date, max_date = (
            lit(str(bound)).cast("date") for bound in (date.min, date.max)
        )
        day = when(
            isnotnull(self.partition_by), greatest(min_date, least(max_date, day))
        )
        return trunc(day, "month") if self.monthly else day

    def folder_column(self, schema: StructType) -> str:
        """Return the partition column name used in folder paths."""
        if self.buckets:
            return "bucket"
        if self.monthly:
            return "month"
        return self.partition_by if self._is_date(schema) else "dt"

    def _is_date(self, schema: StructType) -> bool:
        return isinstance(schema[self.partition_by].dataType, DateType)


@dataclass(frozen=True)
class _Commit:
    schema: StructType
    layout: Layout
    folders: list[str] = field(default_factory=list)
    notes: CommitMetadata = field(default_factory=dict)


def _parse_partition(folder: str) -> Partition:
    value = folder.partition("/")[2].partition("=")[2]
    if value in ("", _NULL_PARTITION):
        return None
    return int(value) if value.isdigit() else date.fromisoformat(value)


def _get_compaction_level(folder: str) -> int:
    return int(folder.partition("/")[0].partition("-merged")[2] or 0)


class Table:
    """A table stored at ``path``. ``layout`` applies to the first write; later writes use the committed layout.

    Every commit can carry metadata in ``notes``, such as the source batch id. It is committed atomically with the rows,
    so jobs know where to resume. An ``audit`` validates the written rows before the commit and raises to reject them.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._first_layout = layout or Layout()
        self._seen_commit: int | None = None
        self._newest_commit = 0

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._last_commit() is not None

    def notes(self) -> CommitMetadata:
        """Return the commit metadata, with the latest value for each key."""
        commit = self._last_commit()
        return commit.notes if commit else {}

    def made_from(self) -> CommitMetadata:
        """Return the lineage recorded by the latest commit, or an empty mapping if there is none."""
        return self.notes().get(LINEAGE_KEY, {})

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions. Rows with a null date belong to partition ``None``."""
        return {_parse_partition(folder) for folder in self._current().folders}

    def partition_versions(self) -> dict[Partition, str]:
        """Return a version id for each partition, which changes on every write to it."""
        return {
            _parse_partition(folder): folder.partition("/")[0]
            for folder in self._current().folders
        }

    def partition_value(self) -> Column:
        """Return the expression that assigns a row to its partition."""
        commit = self._current()
        return (
            commit.layout.partition_value(commit.schema)
            if commit.layout.partition_by
            else lit(None).cast("date")
        )

    def partitions_of(self, df: DataFrame) -> set[Partition]:
        """Collect the distinct partition values of ``df``: at most one per calendar day or bucket."""
        return {
            row[0] for row in df.select(self.partition_value()).distinct().collect()
        }

    def gather(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by table partition, so that columns can be added before a ``gathered`` write."""
        return (
            df.withColumn("_partition", self.partition_value())
            .hint("rebalance", "_partition")
            .drop("_partition")
        )

    def file_counts(
        self, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, int]:
        """Count the data files in each of the given partitions (all partitions by default)."""
        df = self.read_all() if partitions is None else self.read_partitions(partitions)
        folders = (
            path.rpartition("/write=")[2].rpartition("/")[0] for path in df.inputFiles()
        )
        return dict(Counter(map(_parse_partition, folders)))

    def unused_folders(self) -> list[str]:
        """List aborted or fully superseded write folders, for a retention policy to delete while no job is running."""
        referenced = {folder.partition("/")[0] for folder in self._current().folders}
        return [
            f"{self.path}/{name}"
            for name in files.list_names(self.spark, self.path)
            if name not in referenced
        ]

    def read(
        self, first_day: date | None = None, last_day: date | None = None
    ) -> DataFrame:
        """Read the partitions in an inclusive date range, with the partition column. No other files are listed."""
        commit = self._current()
        if first_day is None or last_day is None or not commit.layout.partition_by:
            raise PartitionFilterError(
                f"Reading {self.path} by day needs partitions, a first day and a last day"
            )
        days = {
            day
            for day in map(_parse_partition, commit.folders)
            if day and first_day <= day <= last_day
        }
        return self._scan(
            commit,
            [folder for folder in commit.folders if _parse_partition(folder) in days],
            True,
        )

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions."""
        commit = self._current()
        return self._scan(
            commit,
            [
                folder
                for folder in commit.folders
                if _parse_partition(folder) in partitions
            ],
        )

    def read_all(self, with_folder_column: bool = False) -> DataFrame:
        """Explicitly scan the full table. Filters on the partition column still prune partitions."""
        commit = self._current()
        return self._scan(commit, commit.folders, with_folder_column)

    def create(self, schema: StructType, notes: CommitMetadata | None = None) -> Self:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(_Commit(schema, self._first_layout), [], notes)
        return self

    def append(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        add_columns: bool = False,
        instead_of: Collection[Partition] = (),
    ) -> DataFrame:
        """Append rows and return them as stored. The same commit drops existing rows in the ``instead_of`` partitions.

        ``add_columns`` enables schema evolution by name: new columns are added, and missing columns read as null.
        """
        base = self._base_for(df)
        if add_columns:
            base = replace(
                base,
                schema=evolve_schema(
                    base.schema, df.schema, f"The delivery to {self.path}"
                ),
            )
        else:
            require_same_schema(base.schema, df.schema, f"The delivery to {self.path}")
        new_folders = self._write(base, df)
        retained_folders = [
            folder
            for folder in base.folders
            if _parse_partition(folder) not in instead_of
        ]
        self._commit(base, retained_folders + new_folders, notes)
        return self._scan(base, new_folders)

    def merge_small_writes(self) -> None:
        """Compact every eight same-level writes to a partition, so ``n`` appends leave about log ``n`` folders."""
        base, tiers = self._current(), defaultdict(list)
        for folder in base.folders:
            tiers[_get_compaction_level(folder), _parse_partition(folder)].append(
                folder
            )
        to_compact = [
            folder
            for tier in tiers.values()
            if len(tier) >= _WRITES_PER_COMPACTION
            for folder in tier
        ]
        if to_compact:
            level = min(map(_get_compaction_level, to_compact))
            to_compact = {
                folder
                for folder in to_compact
                if _get_compaction_level(folder) == level
            }
            df = self._scan(base, sorted(to_compact)).hint("rebalance")
            new_folders = self._write(base, df, suffix=f"-merged{level + 1}")
            self._commit(
                base,
                [folder for folder in base.folders if folder not in to_compact]
                + new_folders,
                None,
            )

    def replace_all(
        self,
        df: DataFrame,
        notes: CommitMetadata | None = None,
        audit: Audit | None = None,
    ) -> None:
        """Overwrite the table's data and schema with those of ``df``."""
        base = replace(self._base_for(df), schema=df.schema)
        self._commit(base, self._write(base, df, audit), notes)

    def replace_partitions(
        self,
        df: DataFrame,
        partitions: Collection[Partition] = (),
        notes: CommitMetadata | None = None,
        audit: Audit | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others listed in ``partitions``.

        Set ``gathered`` to skip the shuffle when each task already holds rows for only a few table partitions.
        """
        base = self._base_for(df)
        require_same_schema(base.schema, df.schema, f"The delivery to {self.path}")
        new_folders = self._write(base, df, audit, gathered=gathered)
        replaced_partitions = {*partitions, *map(_parse_partition, new_folders)}
        retained_folders = [
            folder
            for folder in base.folders
            if _parse_partition(folder) not in replaced_partitions
        ]
        self._commit(base, retained_folders + new_folders, notes)

    def _write(
        self,
        base: _Commit,
        df: DataFrame,
        audit: Audit | None = None,
        suffix: str = "",
        gathered: bool = False,
    ) -> list[str]:
        layout = base.layout
        write_dir = f"write={uuid4().hex}{suffix}"
        target_path = f"{self.path}/{write_dir}"
        sort_cols = list(layout.cluster_by)
        if layout.partition_by:
            partition_col = layout.folder_column(base.schema)
            df = df.withColumn(partition_col, layout.partition_value(base.schema))
            derived = {
                name: derive() for name, derive in self._first_layout.derived.items()
            }
            write_folder(
                df,
                target_path,
                "parquet",
                PARQUET_OPTIONS,
                [partition_col],
                sort_cols,
                gathered,
                derived,
            )
            new_folders = [
                f"{write_dir}/{partition}"
                for partition in files.list_names(self.spark, target_path)
            ]
        else:
            write_folder(df, target_path, "parquet", PARQUET_OPTIONS, sort_by=sort_cols)
            new_folders = [write_dir]
        if audit:
            audit(self._scan(base, new_folders))
        return new_folders

    def _scan(
        self, commit: _Commit, folders: list[str], with_folder_column: bool = False
    ) -> DataFrame:
        schema = StructType([*commit.schema]).add("write", "string")
        hidden_cols = ["write"]
        if (
            commit.layout.partition_by
            and (column := commit.layout.folder_column(commit.schema))
            not in schema.names
        ):
            schema.add(column, "integer" if commit.layout.buckets else "date")
            hidden_cols += [] if with_folder_column else [column]
        paths = [f"{self.path}/{folder}" for folder in folders]
        df = read_folders(self.spark, paths, "parquet", schema, {"basePath": self.path})
        df = df.selectExpr(
            *(f"`{name}`" for name in schema.names if name not in hidden_cols)
        )
        # The limit tells the optimizer that there is nothing to read.
        return df if folders else df.limit(0)

    def _base_for(self, df: DataFrame) -> _Commit:
        return self._last_commit() or _Commit(df.schema, self._first_layout)

    def _current(self) -> _Commit:
        commit = self._last_commit()
        if commit is None:
            raise MissingInputError(f"There is no table at {self.path}")
        return commit

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _last_commit(self) -> _Commit | None:
        """Load the latest commit. Versions are contiguous, so exponential search avoids a directory listing."""
        stride = 1
        while stride:
            if files.exists(
                self.spark, self._commit_path(self._newest_commit + stride)
            ):
                self._newest_commit, stride = self._newest_commit + stride, stride * 2
            else:
                stride //= 2
        if self._seen_commit is None:
            self._seen_commit = self._newest_commit
        if not self._newest_commit:
            return None
        manifest = json.loads(
            files.read_text(self.spark, self._commit_path(self._newest_commit))
        )
        schema = StructType.fromJson(manifest["schema"])
        layout = Layout(**manifest["layout"])
        return _Commit(schema, layout, manifest["folders"], manifest["notes"])

    def _commit(
        self, base: _Commit, folders: list[str], notes: CommitMetadata | None
    ) -> None:
        inherited_metadata = {
            key: value for key, value in base.notes.items() if key != LINEAGE_KEY
        }
        manifest = {
            "schema": base.schema.jsonValue(),
            "layout": {
                name: value
                for name, value in asdict(base.layout).items()
                if name != "derived"
            },
            "folders": folders,
            "notes": {**inherited_metadata, **(notes or {})},
        }
        version = self._seen_commit + 1
        try:
            files.publish_text(
                self.spark, self._commit_path(version), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.path} was changed by another writer"
            ) from error
        self._seen_commit = version


class Snapshot(Table):
    """A table pinned to its current version, isolated from later commits.

    Writes to a snapshot are staged: they can be read back from it, but are not visible to other readers until
    ``publish`` is called.
    """

    def __init__(self, table: Table) -> None:
        super().__init__(table.spark, table.path, table._first_layout)
        self._table, self._state = table, table._current()
        self._new_notes: dict[str, Any] = {}

    def publish(self) -> None:
        """Replace the table's contents with the snapshot's in a single commit."""
        self._table._commit(self._state, self._state.folders, self._new_notes)

    def _last_commit(self) -> _Commit:
        return self._state

    def _commit(
        self, base: _Commit, folders: list[str], notes: CommitMetadata | None
    ) -> None:
        self._new_notes.update(notes or {})
        self._state = replace(
            base, folders=folders, notes={**base.notes, **self._new_notes}
        )

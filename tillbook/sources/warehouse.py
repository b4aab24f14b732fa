"""Parquet tables with atomic multi-table transactions.

Writes are copy-on-write: jobs only create new folders. A small versioned commit file lists the folders of each
table, and readers use the latest commit. Readers therefore never see partial writes, and a failed job leaves
existing tables intact. A large mutable table has one folder per hash bucket of its key, so an update reads
and rewrites only the affected buckets. A bulk update would affect every bucket, so bucketing is deferred
until the table's first small update.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import deepcopy
from functools import lru_cache, partial
from posixpath import basename, dirname

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, regexp_replace, xxhash64
from pyspark.sql.types import ArrayType, StringType

from tillbook.functions.columns import null_safe_key
from tillbook.operators.batches import Batch
from tillbook.schemas import Table
from tillbook.sources.files import Location, ManagedFolder
from tillbook.sources.scratch import PARQUET_CODEC, new_scratch_path

TOMBSTONE_COLUMN = "_removed"
# Target bucket size. A table is rebucketed once its buckets grow to twice this size.
BUCKET_BYTES = 64 * 2**20
# An update with more rows per bucket than this is treated as a bulk update.
BULK_ROWS_PER_BUCKET = 1024

_BUCKET, _PLACE = "_bucket", "_place"
_FILES_PER_FOLDER = 8
_EMPTY_COMMIT = {"tables": {}, "folders": {}, "buckets": {}, "notes": {}}
# By default Parquet first checks the row group size after 100 rows, too late when each row is a document page.
_WRITE_OPTIONS = {"parquet.page.size.row.check.min": "10"}
# Partition paths cannot distinguish "" from null, so escape empty and all-underscore values with an extra "_".
_TO_FOLDER_NAME = (r"\A(_*)\z", "_$1")
_FROM_FOLDER_NAME = (r"\A_(_*)\z", "$1")

# Temp view registry: (session, view name) -> (warehouse root, reader function).
_views: dict[
    tuple[SparkSession, str], tuple[str, Callable[["Snapshot"], DataFrame]]
] = {}


class WriteConflict(FileExistsError):
    """A concurrent job modified a table this transaction used. Nothing was committed, so it is safe to retry."""


class Snapshot:
    """The tables as of one commit, along with the job metadata committed in `notes`."""

    def __init__(self, warehouse: "Warehouse", commit: dict):
        self.spark = warehouse.spark
        self.folders: dict[str, list[str]] = commit["folders"]
        self.notes: dict = commit["notes"]
        self._definitions: dict[str, list] = commit["tables"]
        self._buckets: dict[str, int] = commit["buckets"]
        self._read_folders = warehouse.read_folders

    @property
    def tables(self) -> list[Table]:
        return [
            Table(name, ddl, *map(tuple, column_lists))
            for name, (ddl, *column_lists) in self._definitions.items()
        ]

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read the table without tombstones. If `near` is given, prune buckets that none of its rows hash to."""
        return (
            self.read_with_removed(table, near)
            .where(f"NOT {TOMBSTONE_COLUMN}")
            .drop(TOMBSTONE_COLUMN)
        )

    def read_with_removed(
        self, table: Table, near: DataFrame | None = None
    ) -> DataFrame:
        """Like `read`, but include tombstones: the last version of each deleted row, flagged by `_removed`."""
        if not self.has(table):
            raise LookupError(f"The warehouse has no table {table.name}.")
        return self._read_folders(table, *self._folders_near(table, near))

    def _folders_near(self, table: Table, rows: DataFrame | None) -> list[str]:
        folders = self.folders[table.name]
        buckets = self._buckets.get(table.name, 1)
        if rows is None or buckets == 1:
            return folders
        bucket_names = {
            f"{_BUCKET}={n}"
            for (n,) in rows.select(_bucket(table, buckets)).distinct().collect()
        }
        return [
            folder for folder in folders if folder.rpartition("/")[2] in bucket_names
        ]


class Transaction(Snapshot):
    """A snapshot that reads its own writes. Different tables may be written from different threads.

    The commit fails if another job has modified a table it read. Reads through `start` skip this conflict check.
    """

    def __init__(self, warehouse: "Warehouse", commit: dict, folder: ManagedFolder):
        super().__init__(warehouse, commit)
        self.start = Snapshot(warehouse, deepcopy(commit))
        self.relied_on: set[str] = set()
        self._folder = folder

    def has(self, table: Table) -> bool:
        self.relied_on.add(table.name)
        return super().has(table)

    def define(
        self, table: Table, folders: Sequence[str] = (), buckets: int = 1
    ) -> None:
        """Register the table over existing Parquet folders, or as an empty table. No data is copied."""
        column_lists = table.key, table.partition_by, table.bucket_by
        self._definitions[table.name] = [table.ddl, *map(list, column_lists)]
        self.folders[table.name], self._buckets[table.name] = list(folders), buckets

    def ensure(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self.define(table)

    def drop(self, table: Table) -> None:
        """Remove the table's metadata without deleting its data files."""
        for section in (self._definitions, self.folders, self._buckets):
            section.pop(table.name, None)

    def discard(self, table: Table) -> None:
        """Drop a staging table and delete the files this transaction wrote for it."""
        for subfolder in self._folder.children():
            if str(subfolder) in self.folders[table.name]:
                self._folder.remove_subfolder(subfolder.name)
        self.drop(table)

    def replace(self, table: Table, rows: DataFrame) -> None:
        self.define(table, self._write(table, _cast_to_schema(rows, table)))

    def replace_files(self, name: str) -> ManagedFolder:
        """Return an empty folder for non-table files, such as an export, replacing the previous one for `name`."""
        folder = ManagedFolder(self._folder, name)
        self.folders[name] = [str(folder)]
        return folder

    def append(self, table: Table, rows: DataFrame) -> None:
        """Add `rows` to an append-only table as a new folder."""
        self.define(
            table,
            [
                *self.folders.get(table.name, []),
                *self._write(table, _cast_to_schema(rows, table)),
            ],
        )

    def upsert(
        self, table: Table, rows: DataFrame, remove: Column | None = None, size: int = 0
    ) -> None:
        """Upsert `rows`, replacing all existing rows with the same key. Delete keys where `remove` is true.

        `rows` are written once, directly to new bucket folders, and unchanged rows are copied alongside them.
        A large table's unchanged rows are shuffled only if it needs more buckets or has too many files.
        `size` is the estimated number of changed rows. A bulk update of an unbucketed table shuffles only keys.
        """
        if not table.key:
            raise ValueError(f"{table.name} has no key to upsert by.")
        buckets = self._next_buckets(table, size)
        path = self._new_path(table)
        is_bulk = self._takes_in_bulk(table, size)
        skip_rebalance = is_bulk or _PLACE in rows.columns
        rows = _cast_to_schema(
            rows if remove is None else rows.withColumn(TOMBSTONE_COLUMN, remove), table
        )
        new_folders = _append_files(
            path, table, rows, buckets, rebalance=not skip_rebalance
        )
        affected_folders = self.folders[table.name]
        if same_bucketing := 1 < buckets == self._buckets.get(table.name, 1):
            bucket_names = {basename(folder) for folder in new_folders}
            affected_folders = [
                folder
                for folder in affected_folders
                if basename(folder) in bucket_names
            ]
        if affected_folders:
            key = null_safe_key(table.key).alias("_key")
            existing_df = self._read_folders(table, *affected_folders)
            upserted_keys = Batch.of(
                _read_folders(self.spark, table, *new_folders).select(key)
            )
            unchanged_df = upserted_keys.drop_from(
                existing_df.select("*", key), ["_key"]
            ).drop("_key")
            rebalance = _is_fragmented(existing_df) if same_bucketing else not is_bulk
            new_folders = _append_files(
                path, table, unchanged_df, buckets, rebalance=rebalance
            )
        self.define(
            table,
            [
                *sorted(set(self.folders[table.name]) - set(affected_folders)),
                *new_folders,
            ],
            buckets,
        )

    def group_by_key(self, table: Table, rows: DataFrame, size: int = 0) -> GroupedData:
        """Group by the table's key columns, partitioned by bucket, so upserting the result needs no shuffle."""
        if self._takes_in_bulk(table, size):
            return rows.repartition(*table.key).groupBy(*table.key)
        range_key = _bucket(table, self._next_buckets(table)) * 2**32 + F.hash(
            *table.key
        )
        return (
            rows.withColumn(_PLACE, range_key)
            .repartitionByRange(_PLACE)
            .groupBy(_PLACE, *table.key)
        )

    def spread(self, table: Table, size: int = 0) -> None:
        """Rebucket the table if it has outgrown its buckets, ahead of a lookup of about `size` rows."""
        if self._next_buckets(table, size) != self._buckets.get(table.name, 1):
            self.compact(table)

    def compact(self, table: Table) -> None:
        """Compact the table's files into a single folder, or into as many buckets as its size requires."""
        buckets = self._buckets_needed(table) if table.key else 1
        df = self.read_with_removed(table)
        self.define(
            table,
            _append_files(self._new_path(table), table, df, buckets, rebalance=True),
            buckets,
        )

    def _buckets_needed(self, table: Table) -> int:
        """Estimate the bucket count from the median size of a few folders, so a hot key does not skew it."""
        folders = self.folders[table.name]
        sizes = sorted(
            Location(self.spark, folder).size() for folder in folders[-9:]
        ) or [0]
        return max(sizes[(len(sizes) - 1) // 2] * len(folders) // BUCKET_BYTES, 1)

    def _takes_in_bulk(self, table: Table, size: int) -> bool:
        """Return whether the table is unbucketed and unpartitioned, and `size` rows would affect every bucket."""
        self.ensure(table)
        if (
            size <= BULK_ROWS_PER_BUCKET
            or table.partition_by
            or self._buckets.get(table.name, 1) > 1
        ):
            return False
        return size > BULK_ROWS_PER_BUCKET * self._buckets_needed(table)

    def _next_buckets(self, table: Table, size: int = 0) -> int:
        if self._takes_in_bulk(table, size):
            return 1
        required_buckets = self._buckets_needed(table)
        current_buckets = self._buckets.get(table.name, 1)
        return (
            required_buckets
            if required_buckets >= 2 * current_buckets
            else current_buckets
        )

    def _new_path(self, table: Table) -> Location:
        return self._folder / f"{table.name}-{uuid.uuid4().hex[:8]}"

    def _write(self, table: Table, rows: DataFrame) -> list[str]:
        return _append_files(
            self._new_path(table), table, rows, 1, rebalance=bool(table.partition_by)
        )


class Warehouse:
    """The tables stored under one root folder. Jobs that use different tables can write concurrently."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        # Committed folders are immutable, so their file listings are cached across micro-batches.
        self.read_folders = lru_cache(maxsize=32)(partial(_read_folders, spark))
        self._known_version = 0

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in scratch space."""
        return cls(spark, new_scratch_path(spark))

    def snapshot(self) -> Snapshot:
        return Snapshot(self, self._read_commit(self.version()))

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in the block atomically, rolling back on failure or conflict."""
        version = self.version()
        base_commit = self._read_commit(version)
        commit = deepcopy(base_commit)
        folder = ManagedFolder(self.root / "data", f"v{version + 1}")
        tx = Transaction(self, commit, folder)
        try:
            yield tx
        except BaseException:
            folder.remove()
            raise
        if commit == base_commit:
            folder.remove()
        elif not self._publish(base_commit, commit, tx.relied_on, str(folder)):
            folder.remove()
            raise WriteConflict(
                f"Another job has changed the same tables in {self.root}."
            )
        else:
            self.refresh_views()

    def expose(
        self, *tables: Table, **readers: Callable[[Snapshot], DataFrame]
    ) -> None:
        """Register Spark SQL temp views for `tables` by table name and for the results of `readers` by keyword.

        The views are refreshed after every commit this application makes under the same root.
        """
        readers = {
            **{table.name: partial(Snapshot.read, table=table) for table in tables},
            **readers,
        }
        _views.update(
            {
                (self.spark, name): (str(self.root), reader)
                for name, reader in readers.items()
            }
        )
        self.refresh_views()

    def refresh_views(self) -> None:
        """Refresh the views to the latest commit, including changes committed by other applications."""
        get_snapshot = lru_cache(
            lambda session: Warehouse(session, str(self.root)).snapshot()
        )
        for (session, name), (root, reader) in list(_views.items()):
            if (
                root == str(self.root)
                and session.sparkContext is self.spark.sparkContext
            ):
                try:
                    reader(get_snapshot(session)).createOrReplaceTempView(name)
                except LookupError:
                    session.catalog.dropTempView(name)

    def version(self) -> int:
        """Return the latest commit version, using exponential search to avoid listing a long commit log."""
        version, step = self._known_version, 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        self._known_version = version
        return version

    def superseded_folders(self, keep_versions: int = 2) -> list[str]:
        """List folders written by committed jobs that retained versions do not reference. Nothing is deleted."""
        commits = [self._read_commit(version + 1) for version in range(self.version())]
        retained_commits = commits[-max(keep_versions, 1) :]
        in_use = {
            path
            for commit in retained_commits
            for paths in commit["folders"].values()
            for path in paths
        }
        tx_folders = (Location(self.spark, commit["written"]) for commit in commits)
        bucket_parents = {path.rpartition(f"/{_BUCKET}=")[0] for path in in_use}
        tables = [child for folder in tx_folders for child in folder.children()]
        buckets = [
            path
            for table in tables
            if str(table) in bucket_parents
            for path in _list_bucket_folders(table)
        ]
        return sorted({*map(str, tables), *buckets} - in_use - bucket_parents)

    def _publish(
        self, before: dict, after: dict, read_set: set[str], written: str
    ) -> bool:
        """Commit the changes from `before` to `after` on top of concurrent commits. Return False on conflict."""
        changes = _diff_commits(before, after)
        read_write_set = read_set | {name for _, name in changes}
        while True:
            version = self.version()
            commit = self._read_commit(version)
            if any(name in read_write_set for _, name in _diff_commits(before, commit)):
                return False
            for section, name in changes:
                commit[section].pop(name, None)
                if name in after[section]:
                    commit[section][name] = after[section][name]
            try:
                (self.root / "commits").create_json(
                    f"{version + 1}.json", {**commit, "written": written}
                )
                return True
            except FileExistsError:
                if self.version() == version:
                    raise

    def _commit_file(self, version: int) -> Location:
        return self.root / f"commits/{version}.json"

    def _read_commit(self, version: int) -> dict:
        commit = (
            self._commit_file(version).read_json()
            if version
            else deepcopy(_EMPTY_COMMIT)
        )
        if "buckets" not in commit:
            raise ValueError(
                f"{self.root} was written by tillbook 0.1. Load its data into a new warehouse."
            )
        return commit


def _read_folders(spark: SparkSession, table: Table, *folders: str) -> DataFrame:
    reader = spark.read.schema(f"{table.ddl}, {TOMBSTONE_COLUMN} boolean")
    # Each bucket has its own partition folders, a layout that partition discovery would otherwise reject.
    df = reader.option("ignoreInvalidPartitionPaths", True).parquet(*folders)
    df = _replace_in_string_columns(df, table, *_FROM_FOLDER_NAME)
    return df.selectExpr(
        *table.columns, f"{TOMBSTONE_COLUMN} IS TRUE AS {TOMBSTONE_COLUMN}"
    )


def _append_files(
    path: Location, table: Table, rows: DataFrame, buckets: int, *, rebalance: bool
) -> list[str]:
    """Append `rows` under `path` and return all the table folders it now contains."""
    partition_by = list(table.partition_by)
    if buckets > 1:
        rows = rows.withColumn(_BUCKET, _bucket(table, buckets))
        partition_by = [_BUCKET, *partition_by]
    rows = _replace_in_string_columns(rows, table, *_TO_FOLDER_NAME)
    if rebalance:
        rows = rows.hint("rebalance", *partition_by)
    # Documents take up most of the storage. Stronger compression of flat tables would only add rows per bucket.
    codec = (
        PARQUET_CODEC
        if any(isinstance(field.dataType, ArrayType) for field in table.schema)
        else None
    )
    rows.write.options(**_WRITE_OPTIONS).parquet(
        str(path), "append", partition_by, compression=codec
    )
    return _list_bucket_folders(path) if buckets > 1 else [str(path)]


def _is_fragmented(df: DataFrame) -> bool:
    files = df.inputFiles()
    return len(files) > _FILES_PER_FOLDER * len(set(map(dirname, files)))


def _cast_to_schema(rows: DataFrame, table: Table) -> DataFrame:
    tombstone = (
        col(TOMBSTONE_COLUMN)
        if TOMBSTONE_COLUMN in rows.columns
        else lit(False).alias(TOMBSTONE_COLUMN)
    )
    return rows.select(
        *(col(field.name).cast(field.dataType) for field in table.schema), tombstone
    )


def _bucket(table: Table, buckets: int) -> Column:
    hash_columns = (
        F.expr(expr).cast("string") for expr in table.bucket_by or table.key
    )
    return pmod(xxhash64(*hash_columns), lit(buckets))


def _list_bucket_folders(written: Location) -> list[str]:
    return [
        str(child) for child in written.children() if child.name.startswith(_BUCKET)
    ]


def _replace_in_string_columns(
    rows: DataFrame, table: Table, pattern: str, replacement: str
) -> DataFrame:
    string_columns = (
        name
        for name in table.partition_by
        if isinstance(table.schema[name].dataType, StringType)
    )
    return rows.withColumns(
        {name: regexp_replace(name, pattern, replacement) for name in string_columns}
    )


def _diff_commits(before: dict, after: dict) -> set[tuple[str, str]]:
    """Return the (section, name) of every entry that differs between two commits."""
    return {
        (section, name)
        for section in _EMPTY_COMMIT
        for name in before[section].keys() | after[section].keys()
        if before[section].get(name) != after[section].get(name)
    }

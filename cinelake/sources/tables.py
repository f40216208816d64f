"""Versioned tables on plain Parquet that remain readable during writes.

Each write creates a new version directory and is committed once Spark writes ``_SUCCESS``::

    media/00000004-64-full/       full snapshot, hashed by key into 64 buckets
    media/00000005-64-changes/    change set from one upsert, with the same bucketing

A failed job leaves an uncommitted directory, which readers ignore. Concurrent writers are not
supported. Versions from earlier runs are never deleted here; ``superseded`` lists those that are
eligible for cleanup.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit

from cinelake.operators.frames import last_per_key
from cinelake.sources.buckets import read_bucketed, write_bucketed
from cinelake.sources.files import Location
from cinelake.sources.parquet import (
    build_range_filter,
    empty_dataframe,
    read_if_exists,
    read_parquet,
)

FULL, CHANGES = "full", "changes"
VERSION, DELETED = "_version", "_deleted"
VERSION_DIGITS = 8
BUCKET_BYTES = 256 * 2**20
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def list_versions(root: Location) -> list[str]:
    """List the version directories under ``root``, committed or not, oldest first."""
    return root.names("[0-9]" * VERSION_DIGITS + "-*")


def next_version(root: Location) -> str:
    """Return the next zero-padded version number under ``root``."""
    versions = list_versions(root)
    return f"{int(versions[-1][:VERSION_DIGITS]) + 1 if versions else 1:0{VERSION_DIGITS}d}"


class Table:
    """A table that is fully replaced on each write. It reads as empty before the first write."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.root = Location(spark, path)
        self.schema = schema
        self._written_here: set[str] = set()

    def exists(self) -> bool:
        return bool(self._current())

    def folder(self) -> str | None:
        """Return the path of the latest snapshot, for tools that read the files directly."""
        current = self._current()
        return self.root.child(current[0]).path if current else None

    def version(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        return max((int(name[:VERSION_DIGITS]) for name in self._current()), default=0)

    def read(self) -> DataFrame:
        path = self.folder()
        return self._load(path) if path else empty_dataframe(self.spark, self.schema)

    def replace(self, rows: DataFrame) -> None:
        writer = self._writer(rows).options(**SUCCESS_MARKER_OPTIONS)
        self._commit(FULL, lambda version_dir: writer.save(version_dir.path))

    def superseded(self) -> list[str]:
        """List the version directories that new readers no longer need."""
        current = self._current()
        return [name for name in list_versions(self.root) if name not in current]

    def _load(self, path: str) -> DataFrame:
        return read_parquet(self.spark, path, self.schema)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.format("parquet")

    def _current(self) -> list[str]:
        """List the latest committed snapshot, followed by the change sets committed after it."""
        current = []
        for name in reversed(list_versions(self.root)):
            if self.root.child(f"{name}/_SUCCESS").exists():
                current.insert(0, name)
                if name.endswith(FULL):
                    return current
        return []

    def _commit(self, suffix: str, write: Callable[[Location], None]) -> None:
        # Versions superseded by this commit are retained until the next one for in-flight readers.
        expired = self._written_here.intersection(self.superseded())
        name = f"{next_version(self.root)}-{suffix}"
        write(self.root.child(name))
        for expired_name in expired:
            self.root.child(expired_name).remove()
        self._written_here = (self._written_here - expired) | {name}


class KeyedTable(Table):
    """A merge-on-read table, unique on ``keys``, whose upsert cost scales with the upserted rows.

    ``merge_fn`` reduces rows to one per key. It must be associative and idempotent, so batching
    and duplicates do not affect the result. Without it, the last write wins. ``initial`` seeds
    the table and is persisted by the first write. With ``partition_col``, files are partitioned
    into one subdirectory per value of that column.

    The snapshot and its change sets share the same bucketing, so each task merges one bucket
    without shuffling stored rows. An upsert never rewrites the table; only ``compact`` does.
    """

    compact_share = 0.25
    max_change_sets = 32

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        initial: DataFrame | None = None,
        partition_col: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._custom_merge = merge_fn
        self._empty = empty_dataframe(spark, schema)
        self._initial = self._empty if initial is None else initial
        self._subfolders = {"collection": col(partition_col)} if partition_col else {}

    def read(self) -> DataFrame:
        base, changes = self._parts()
        if changes is None:
            return self._visible(base)
        changed_keys = changes.select(*self.keys).hint("shuffle_hash")
        if self._custom_merge:
            changes = changes.unionByName(
                base.join(changed_keys, self.keys, "left_semi")
            )
        unchanged = base.join(changed_keys, self.keys, "left_anti")
        return self._visible(unchanged.unionByName(self._merge(changes)))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, pruning the scan by key range."""
        keys = keys_df.select(*self.keys).dropna()
        current = self._current()
        stored = self._scan(current) if current else self._versioned(self._initial, 0)
        matched = stored.filter(build_range_filter(keys, scattered=True)).join(
            keys, self.keys, "left_semi"
        )
        return self._visible(self._merge(matched) if len(current) > 1 else matched)

    def upsert(self, rows: DataFrame, delete_where: Column | None = None) -> None:
        """Upsert ``rows`` into the table; rows matching ``delete_where`` delete their key."""
        if delete_where is not None and self._custom_merge:
            raise ValueError("A table with a merge of its own takes no deletes")
        changes = self._versioned(rows, int(next_version(self.root)), delete_where)
        if num_buckets := _bucket_count(self._current()):
            self._store(
                changes.repartition(num_buckets, *self.keys), CHANGES, num_buckets
            )
        else:
            num_buckets = self._buckets_for_size()
            combined = self._parts()[0].unionByName(changes)
            merged = self._merge(combined.repartition(num_buckets, *self.keys))
            self._store(self._visible(merged), FULL, num_buckets)

    def replace(self, rows: DataFrame) -> None:
        """Write ``rows`` (unique by key) as a snapshot, with a bucket count based on table size."""
        num_buckets = self._buckets_for_size()
        projected = rows.select(*self._empty.columns)
        self._store(projected.repartition(num_buckets, *self.keys), FULL, num_buckets)

    def compact(self) -> None:
        """Rewrite the current rows as a single snapshot."""
        if len(self._current()) != 1:
            self.replace(self.read())

    def compact_if_due(self) -> None:
        """Compact if changes exceed ``max_change_sets`` or the ``compact_share`` size threshold."""
        snapshot_size, *change_sizes = self._sizes() or [0]
        too_many_sets = len(change_sizes) > self.max_change_sets
        if too_many_sets or sum(change_sizes) > self.compact_share * max(
            snapshot_size, BUCKET_BYTES
        ):
            self.compact()

    def _sizes(self) -> list[int]:
        return [self.root.child(name).size() for name in self._current()]

    def _buckets_for_size(self) -> int:
        required_buckets = math.ceil(sum(self._sizes()) / BUCKET_BYTES)
        max_buckets = int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return min(
            max(required_buckets, self.spark.sparkContext.defaultParallelism),
            max_buckets,
        )

    def _parts(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the base snapshot and the rows upserted since, if any."""
        current = self._current()
        base = self._scan(current[:1]) if current else self._versioned(self._initial, 0)
        return base, self._scan(current[1:]) if current[1:] else None

    def _scan(self, versions: list[str]) -> DataFrame:
        pattern = f"{self.root.qualified}/{{{','.join(versions)}}}"
        schema = f"{self.schema}, {VERSION} int, {DELETED} boolean"
        if num_buckets := _bucket_count(versions):
            rows = read_bucketed(self.spark, pattern, schema, self.keys, num_buckets)
        else:
            rows = read_parquet(self.spark, pattern, schema)
        return rows.fillna({VERSION: 0, DELETED: False})

    def _store(self, df: DataFrame, kind: str, num_buckets: int) -> None:
        """Write ``df``, which must already be partitioned by bucket to get one file per bucket."""
        writer = self._writer(df.withColumns(self._subfolders)).partitionBy(
            *self._subfolders
        )
        writer.options(**SUCCESS_MARKER_OPTIONS)

        def write(version_dir: Location) -> None:
            write_bucketed(
                df.sparkSession, writer, version_dir.qualified, self.keys, num_buckets
            )

        self._commit(f"{num_buckets}-{kind}", write)

    def _versioned(
        self, rows: DataFrame, version: int, deleted: Column | None = None
    ) -> DataFrame:
        return rows.select(
            *[col(field.name).cast(field.dataType) for field in self._empty.schema],
            lit(version).alias(VERSION),
            (lit(False) if deleted is None else deleted.eqNullSafe(True)).alias(
                DELETED
            ),
        )

    def _merge(self, rows: DataFrame) -> DataFrame:
        if self._custom_merge:
            return self._versioned(self._custom_merge(rows.drop(VERSION, DELETED)), 0)
        return last_per_key(rows, self.keys, col(VERSION))

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~col(DELETED)).select(*self._empty.columns)


def save(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, path, rows.schema.toDDL())
    table.replace(rows)
    return table.read()


def read_table(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str]
) -> DataFrame:
    """Read a versioned table or plain Parquet. A missing table yields no rows."""
    if list_versions(Location(spark, path)):
        return KeyedTable(spark, path, schema, keys).read()
    return read_if_exists(spark, path, schema)


def _bucket_count(versions: Sequence[str]) -> int | None:
    """Return the bucket count shared by these versions, or None for unbucketed Parquet."""
    parts = versions[0].split("-") if versions else []
    return int(parts[1]) if len(parts) == 3 else None

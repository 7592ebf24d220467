"""Plain Parquet tables, and incremental tables that apply numbered change batches exactly once."""

import json
from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from propgraph import files
from propgraph.operators.frames import (
    conform_to_schema,
    explode_variants,
    create_local_df,
)
from propgraph.operators.joins import skew_join
from propgraph.operators.ordering import greatest_per_key

_SNAPSHOT = "snapshot"
_BATCH = "batch"
_BUCKET = "key_bucket"


def write_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``<folder>/<name>`` and return a DataFrame that reads it back."""
    path = files.join(folder, name)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class _TableState(NamedTuple):
    """A table version: its snapshot ``number``, the snapshot that wrote each bucket, and subsequent batches."""

    number: int
    n_buckets: int
    buckets: dict[int, int]
    batches: list[int]


class BatchTable:
    """A table updated in numbered batches. This base class appends them; subclasses merge by key.

    The table consists of its latest snapshot plus subsequent batches. A merge writes only the batch. Snapshots
    are hash-bucketed by ``key``, so a lookup reads only the buckets containing its keys. Every ``compact_every``
    batches are compacted into a new snapshot, which rewrites the affected buckets and references the rest.
    Without a key, the batches are compacted into one new bucket and no existing bucket is rewritten.

    A snapshot or batch is committed, and immutable, once its marker exists in ``_commits``. An interrupted
    merge therefore leaves the table unchanged, and a replayed merge is a no-op. Assumes a single writer at a time.

    Args:
        bucket_rows: target rows per bucket. The table is rebucketed once it needs over twice as many buckets.
        keep_history: if false, the writer deletes its own files once they are ``superseded``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str] = (),
        *,
        compact_every: int = 32,
        bucket_rows: int = 1_000_000,
        keep_history: bool = False,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.key = key
        self.compact_every = compact_every
        self.keep_history = keep_history
        self.bucket_rows = bucket_rows
        self._written: list[tuple[str, int]] = []

    def create(self, rows: DataFrame) -> None:
        """Write the initial snapshot, unless the table already has commits."""
        if not self._committed():
            self._commit_snapshot(
                0, conform_to_schema(rows, self.schema), self._buckets_for(rows), {}
            )

    def merge(self, changes: DataFrame, batch: int) -> None:
        """Apply batch number ``batch``, unless it was already applied. Batch numbers increase from 0."""
        if batch < self.next_batch():
            return
        self._reduce(conform_to_schema(changes, self.schema)).write.mode(
            "overwrite"
        ).parquet(self._path(_BATCH, batch))
        self._publish(_BATCH, batch, "")
        n_batches = len(self._layers().batches)
        if n_batches == 1 and not self.keep_history:
            self._prune()
        if n_batches >= self.compact_every:
            self.compact()

    def compact(self) -> None:
        """Compact all batches into a new snapshot, so that reads are a plain scan again."""
        state = self._layers()
        if not state.batches:
            return
        changes = self._scan(self._path(_BATCH, batch) for batch in state.batches)
        n_buckets = self._buckets_for(
            self._scan_buckets(state, state.buckets).union(changes)
        )
        if n_buckets > 2 * state.n_buckets:
            affected_buckets = set(state.buckets)
        else:
            n_buckets, affected_buckets = state.n_buckets, (
                self._buckets_of(changes, state) if self.key else set()
            )
        reused_buckets = {
            bucket: number
            for bucket, number in state.buckets.items()
            if bucket not in affected_buckets
        }
        merged_df = self._apply(self._scan_buckets(state, affected_buckets), changes)
        self._commit_snapshot(
            state.batches[-1] + 1, merged_df, n_buckets, reused_buckets
        )

    def next_batch(self) -> int:
        """Return the lowest batch number that the table would still apply."""
        return max(
            [0, *(number + (kind == _BATCH) for kind, number in self._committed())]
        )

    def read(
        self, before: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or those from ``before`` a batch, optionally for the distinct keys in ``only``."""
        state = self._layers(before)
        buckets = state.buckets if only is None else self._buckets_of(only, state)
        dfs = [
            self._scan_buckets(state, buckets),
            self._scan(self._path(_BATCH, batch) for batch in state.batches),
        ]
        if only is not None:
            dfs = [skew_join(df, only, self.key, "semi") for df in dfs]
        return self._apply(*dfs) if state.batches else dfs[0]

    def changes(self, batch: int) -> DataFrame:
        """Read the stored changes of an applied batch."""
        return self._scan([self._path(_BATCH, batch)])

    def superseded(self) -> list[str]:
        """List the commit markers, then the folders, that are no longer needed even to replay the last batch.

        A writer deletes only its own files, so files from earlier runs are left to a retention job.
        """
        state = self._layers(self.next_batch() - 1)
        markers = [
            self._path(*commit, "_commits")
            for commit in self._committed()
            if commit[1] < state.number
        ]
        folders = []
        for kind, number in _parse_snapshot_and_batch_names(
            files.list_directory(self.spark, self.folder)
        ):
            live = {
                bucket
                for bucket, snapshot in state.buckets.items()
                if (_SNAPSHOT, snapshot) == (kind, number)
            }
            if live:
                folders += [
                    self._bucket_path(number, b)
                    for b in self._buckets_in(number)
                    if b not in live
                ]
            elif number < state.number:
                folders.append(self._path(kind, number))
        return markers + folders

    def _reduce(self, changes: DataFrame) -> DataFrame:
        """Reduce the changes to the fewest rows that have the same effect."""
        return changes

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply the changes from any number of batches to a snapshot."""
        return snapshot.union(changes)

    def _layers(self, before: int | None = None) -> _TableState:
        """Resolve the table state, optionally ``before`` a batch. Snapshot n includes all batches below n."""
        limit = float("inf") if before is None else before
        commits = self._committed()
        snapshots = [
            number for kind, number in commits if kind == _SNAPSHOT and number <= limit
        ]
        base_snapshot = max(snapshots, default=0)
        batches = [
            number
            for kind, number in commits
            if kind == _BATCH and base_snapshot <= number < limit
        ]
        if not snapshots:
            return _TableState(base_snapshot, 1, {}, batches)
        metadata = json.loads(
            files.read_text(
                self.spark, self._path(_SNAPSHOT, base_snapshot, "_commits")
            )
        )
        return _TableState(
            base_snapshot, metadata["n_buckets"], dict(metadata["buckets"]), batches
        )

    def _committed(self) -> list[tuple[str, int]]:
        return _parse_snapshot_and_batch_names(
            files.list_directory(self.spark, files.join(self.folder, "_commits"))
        )

    def _path(self, kind: str, number: int, *parents: str) -> str:
        return files.join(self.folder, *parents, f"{kind}-{number:010d}")

    def _bucket_path(self, snapshot: int, bucket: int) -> str:
        return files.join(self._path(_SNAPSHOT, snapshot), f"{_BUCKET}={bucket}")

    def _bucket(self, n_buckets: int) -> Column:
        return pmod(xxhash64(*self.key), lit(n_buckets))

    def _buckets_for(self, rows: DataFrame) -> int:
        return 1 + rows.count() // self.bucket_rows if self.key else 1

    def _buckets_of(self, rows: DataFrame, state: _TableState) -> set[int]:
        """Return the snapshot buckets that the rows' keys hash to. Collects one id per bucket to the driver."""
        if state.n_buckets == 1:
            return {0}
        return {
            bucket
            for (bucket,) in rows.select(self._bucket(state.n_buckets))
            .distinct()
            .collect()
        }

    def _buckets_in(self, snapshot: int) -> list[int]:
        names = (
            name.partition("=")
            for name in files.list_directory(
                self.spark, self._path(_SNAPSHOT, snapshot)
            )
        )
        return [int(bucket) for prefix, _, bucket in names if prefix == _BUCKET]

    def _scan_buckets(self, state: _TableState, buckets: Collection[int]) -> DataFrame:
        return self._scan(
            self._bucket_path(snapshot, b)
            for b, snapshot in state.buckets.items()
            if b in buckets
        )

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        paths = list(paths)
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _commit_snapshot(
        self,
        number: int,
        rows: DataFrame,
        n_buckets: int,
        reused_buckets: dict[int, int],
    ) -> None:
        bucketed_df = rows.withColumn(
            _BUCKET, self._bucket(n_buckets) if self.key else lit(number)
        )
        if n_buckets > 1:
            bucketed_df = bucketed_df.hint("rebalance", _BUCKET)
        write_table(bucketed_df, self.folder, f"{_SNAPSHOT}-{number:010d}", [_BUCKET])
        buckets = reused_buckets | dict.fromkeys(self._buckets_in(number), number)
        self._publish(
            _SNAPSHOT,
            number,
            json.dumps({"n_buckets": n_buckets, "buckets": sorted(buckets.items())}),
        )

    def _publish(self, kind: str, number: int, text: str) -> None:
        files.publish_text(self.spark, self._path(kind, number, "_commits"), text)
        self._written.append((kind, number))

    def _prune(self) -> None:
        """Delete only the superseded commit markers and folders created by this writer."""
        owned = tuple(
            self._path(*commit, *parents)
            for commit in self._written
            for parents in ((), ("_commits",))
        )
        for path in self.superseded():
            if path.startswith(owned):
                fs, hadoop_path = files.resolve_hadoop_path(self.spark, path)
                fs.delete(hadoop_path, True)
        remaining = _parse_snapshot_and_batch_names(
            files.list_directory(self.spark, self.folder)
        )
        self._written = [commit for commit in self._written if commit in remaining]


class UpsertTable(BatchTable):
    """A table that upserts by key: the change ranked highest by ``order`` replaces all rows for that key.

    The result does not depend on which batch contains a change. Initial rows, whose ``order`` is null, may have
    duplicate keys. Deletes should be kept as tombstones, so that an older change cannot restore a deleted key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        order: Sequence[str],
        **options,
    ):
        super().__init__(spark, folder, schema, key, **options)
        self.order = order

    def differences(self, batch: int) -> DataFrame:
        """Return the rows that an applied batch retracted (``sign`` -1) and added (1). Assumes unique keys."""
        changes = self.changes(batch)
        row = struct(*changes.columns)
        rank = struct(*self.order)
        previous_df = self.read(before=batch, only=changes.select(*self.key))
        existing_df = previous_df.select(
            *self.key, row.alias("_held"), rank.alias("_held_rank")
        )
        upserts = changes.join(existing_df, list(self.key), "left").filter(
            col("_held").isNull() | (rank > col("_held_rank"))
        )
        deltas = explode_variants(
            upserts, {"row": "_held", "sign": lit(-1)}, {"row": row, "sign": lit(1)}
        )
        return deltas.filter(col("row").isNotNull()).select("row.*", "sign")

    def _reduce(self, changes: DataFrame) -> DataFrame:
        return greatest_per_key(changes, self.key, self.order)

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        changed_keys = changes.select(*self.key).distinct()
        matched_df = skew_join(
            snapshot.filter(col(self.order[0]).isNotNull()),
            changed_keys,
            self.key,
            "semi",
        )
        return skew_join(snapshot, changed_keys, self.key, "anti").union(
            self._reduce(changes.union(matched_df))
        )


class CounterTable(BatchTable):
    """A table of counts per key, updated by adding deltas. Keys whose counts are all zero are dropped."""

    def _reduce(self, changes: DataFrame) -> DataFrame:
        count_cols = [name for name in changes.columns if name not in self.key]
        totals = changes.groupBy(*self.key).agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
        return totals.filter(size(array_remove(array(*count_cols), 0)) > 0)

    def _apply(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        return self._reduce(snapshot.union(changes))


def _parse_snapshot_and_batch_names(names: Iterable[str]) -> list[tuple[str, int]]:
    """Parse snapshot and batch names into ``(kind, number)`` pairs, ignoring all other names."""
    parts = (name.partition("-") for name in names)
    return [
        (kind, int(number))
        for kind, _, number in parts
        if kind in (_SNAPSHOT, _BATCH) and number.isdigit()
    ]

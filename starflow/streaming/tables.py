"""Keyed tables maintained from micro-batches with plain Parquet writes.

Parquet has no ``MERGE``, so a keyed table is two folders:

* ``log``  -- every delivery's rows, already reduced per key (latest row,
  first row or one row per version), partitioned by delivery ``_batch`` and a
  key bucket ``_bucket = pmod(xxhash64(keys), buckets)``;
* ``data`` -- the table itself, partitioned by ``_bucket``.

A micro-batch (1) overwrites the log partitions of its deliveries and (2)
merges its rows into the buckets they fall into, which it overwrites in
``data`` (dynamic partition overwrite).  What a merge reads depends on the size
of those buckets, not on how many deliveries there have been.

A table created with ``on_demand=True`` has only its log until it is first
published (:meth:`KeyedTable.publish`): readers fold the log, and deliveries and
corrections shuffle and write no more than their own rows.  Once published, it
is merged like any other.

Rows are shuffled once by key where they are reduced, and written from there: a
task writes a file for each bucket that it has rows of.  Publishing shuffles only
rows whose key the log has more than once.  The first delivery of a
table is already reduced in the log and isn't shuffled again.

The log makes the past correctable.  A delivery that comes again -- after a
failure between or during the two writes, or with corrected rows -- replaces
its part of the log, and its buckets are recomputed from the whole log.  The
same way a delivery can be withdrawn (:meth:`KeyedTable.withdraw`) or some of
its rows amended (:meth:`KeyedTable.amend`).

Limits: one writer per table; a reader may see some buckets before others
while step (2) commits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starflow.sources.tables import (
    clear_partition, finish_replacement, overwrite_partitions, partition_values, path_exists, replace_partitions)
from starflow.operators.keyed import (
    HISTORY_COLUMNS, first_per_key, fold_repeated, keyed_rows, latest_per_key, repeated_keys, versions, with_validity)

BUCKET = "_bucket"
BATCH = "_batch"


@dataclass(frozen=True)
class MergeKind:
    """How a keyed table folds rows: per micro-batch, over its whole log and over one row per key."""
    reduce_batch: Callable[[DataFrame, Sequence[str], str], DataFrame]
    fold_log: Callable[[DataFrame, Sequence[str], str], DataFrame]
    fold_single: Callable[[DataFrame, str], DataFrame]
    single: bool = True              # a reduced delivery has one row per key


def _open_versions(rows: DataFrame, seq: str) -> DataFrame:
    """One row per key as current versions without an end."""
    return rows.select(
        *[F.col(c) for c in rows.columns],
        F.col(seq).alias("valid_from"),
        F.lit(None).cast(rows.schema[seq].dataType).alias("valid_to"),
        F.lit(True).alias("is_current"))


def _latest_log(log: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    return latest_per_key(log, keys, seq)


def _first_log(log: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    # First seen = earliest micro-batch, then least sequence within it.
    rest = [c for c in log.columns if c not in keys and c not in (BATCH, seq)]
    return first_per_key(log, keys, BATCH, ties=[seq, *rest])


def _first_history_log(log: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    return _open_versions(_first_log(log, keys, seq), seq)


def _history_log(log: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    return with_validity(versions(log.drop(BATCH), keys, seq), keys, seq)


LATEST = MergeKind(lambda df, k, s: latest_per_key(df, k, s), _latest_log, lambda df, s: df)
FIRST = MergeKind(lambda df, k, s: first_per_key(df, k, s), _first_log, lambda df, s: df)
FIRST_WITH_HISTORY = MergeKind(lambda df, k, s: first_per_key(df, k, s), _first_history_log, _open_versions)
HISTORY_KIND = MergeKind(lambda df, k, s: versions(df, k, s), _history_log, _open_versions, single=False)

KINDS = {"latest": LATEST, "first": FIRST_WITH_HISTORY, "first_plain": FIRST,
         "history": HISTORY_KIND}


class KeyedTable:
    """A table kept by key under ``path``; see the module notes for the layout."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], sequence: str,
                 kind: str = "latest", buckets: int = 16, schema: StructType | None = None,
                 on_demand: bool = False, single: bool = False, apart: bool = False):
        self.spark = spark
        self.schema = schema
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.sequence = sequence
        self.kind = KINDS[kind]
        self.buckets = buckets
        self.on_demand = on_demand
        # A reduced delivery has no key twice.
        self.single = single or self.kind.single
        # Keys that come twice in a delivery are looked for first, and only their rows are shuffled.
        # That reads a delivery twice, so it suits those that come from files.
        self.apart = apart

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    @property
    def data_path(self) -> str:
        return f"{self.path}/data"

    def bucket(self) -> F.Column:
        """The bucket of a row that has the key columns."""
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.keys]), F.lit(self.buckets)).cast("int")

    def apply(self, batch: DataFrame, batch_id: int, single: bool = False) -> None:
        """Merge one micro-batch; safe to call again with the same batch.

        Rows may name their delivery in a column ``_batch``; without it the whole
        batch is delivery ``batch_id``.  A delivery must come whole.  ``single``
        tells that it has no key twice, which saves a shuffle.
        """
        if BATCH in batch.columns:
            deliveries = [r[0] for r in batch.select(BATCH).distinct().collect()]
        else:
            deliveries = [batch_id]
            batch = batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
        known = set(partition_values(self.spark, self.log_path, BATCH))
        again = any(str(d) in known for d in deliveries)
        if self.apart and not single:
            keys = [*self.keys, BATCH]
            with repeated_keys(batch, keys) as repeated:
                rows = fold_repeated(batch, keys, repeated, lambda rows: self._reduced(rows, True), self._reduced)
                overwrite_partitions(rows, self.log_path, (BATCH, BUCKET))
        else:
            rows = self._reduced(batch, single)
            overwrite_partitions(rows, self.log_path, (BATCH, BUCKET))
        if not self.published():
            return
        alone = known <= {str(d) for d in deliveries} and len(deliveries) == 1
        self._rebuild(deliveries, rows.schema, again, alone and (single or self.kind.single))

    def _reduced(self, rows: DataFrame, single: bool = False) -> DataFrame:
        """One row per key (and version) of every delivery, with its bucket."""
        if single:
            reduced = keyed_rows(rows, [*self.keys, BATCH], self.sequence)
        else:
            reduced = self.kind.reduce_batch(rows, [*self.keys, BATCH], self.sequence)
        return reduced.select(*[c for c in reduced.columns if c not in (BATCH, BUCKET)],
                              self.bucket().alias(BUCKET), F.col(BATCH).cast("long").alias(BATCH))

    def _rebuild(self, deliveries: Sequence[int], schema: StructType, again: bool, single: bool) -> None:
        """Bring the buckets that these deliveries touch up to date; ``single``: the log has no key twice."""
        # The touched buckets are folders: at most ``buckets`` small integers.
        touched = {int(v) for d in deliveries for v in partition_values(
            self.spark, f"{self.log_path}/{BATCH}={d}", BUCKET)}
        if not touched:
            return
        log = self.spark.read.schema(schema).parquet(self.log_path).where(F.col(BUCKET).isin(*touched))
        if single:
            self._write(self.kind.fold_single(log, self.sequence))
            return
        if not again and self.exists():
            merged = self.spark.read.parquet(self.data_path).where(F.col(BUCKET).isin(*touched))
            log = (merged.drop(*HISTORY_COLUMNS).withColumn(BATCH, F.lit(-1).cast("long"))
                   .unionByName(log.where(F.col(BATCH).isin(*deliveries))))
        self._store(log)

    def _store(self, log: DataFrame) -> None:
        """Overwrite the buckets of ``log`` with what its rows fold to."""
        self._write(self.kind.fold_log(log, self.keys, self.sequence).withColumn(BUCKET, self.bucket()))

    def _write(self, folded: DataFrame) -> None:
        overwrite_partitions(self._columns(folded), self.data_path, (BUCKET,))

    def _columns(self, folded: DataFrame) -> DataFrame:
        return folded.select(*[c for c in folded.columns if c not in (BATCH, BUCKET)], BUCKET)

    def _deliveries(self) -> list[str]:
        """Deliveries that have rows in the log."""
        return [d for d in partition_values(self.spark, self.log_path, BATCH)
                if partition_values(self.spark, f"{self.log_path}/{BATCH}={d}", BUCKET)]

    def _unrepeated(self) -> bool:
        """Whether the log is known to have no key twice."""
        return self.single and len(self._deliveries()) == 1

    def _fold(self, log: DataFrame) -> DataFrame:
        if self.kind is LATEST:
            # Of equally late rows the last delivery's wins, so that readers shuffle only columns they need.
            return latest_per_key(log, self.keys, self.sequence, ties=[BATCH])
        return self.kind.fold_log(log, self.keys, self.sequence)

    def _folded(self) -> DataFrame:
        """The table as its whole log folds to, with buckets."""
        log = self.read_log()
        folded = self.kind.fold_single(log, self.sequence) if self._unrepeated() else self._fold(log)
        return self._columns(folded.withColumn(BUCKET, self.bucket()))

    def published(self) -> bool:
        """Whether ``data`` is kept up to date; a publication that was interrupted doesn't count."""
        return not self.on_demand or path_exists(self.spark, f"{self.data_path}/_SUCCESS")

    def publish(self) -> None:
        """Store the table itself, from now on kept up to date; nothing to do if it is or has no rows."""
        if self.published() or not self._deliveries():
            return
        if self._unrepeated():
            self._store_whole(self._folded())
            return
        log = self.read_log()
        with repeated_keys(log, self.keys) as repeated:
            folded = fold_repeated(log, self.keys, repeated, lambda rows: self.kind.fold_single(rows, self.sequence).drop(BATCH),
                                   lambda rows: self._fold(rows).drop(BATCH).withColumn(BUCKET, self.bucket()))
            self._store_whole(self._columns(folded))

    def _store_whole(self, rows: DataFrame) -> None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .option("compression", "zstd").partitionBy(BUCKET).parquet(self.data_path))

    def withdraw(self, delivery: int) -> None:
        """Make the table what it would be without a delivery; may be repeated."""
        folder = f"{self.log_path}/{BATCH}={delivery}"
        touched = {int(v) for v in partition_values(self.spark, folder, BUCKET)}
        if not touched:
            return
        if not self.published():
            if self._deliveries() != [str(delivery)]:
                clear_partition(self.spark, folder, BUCKET)
                return
            # An empty log no longer tells the columns; the published table does.
            self.publish()
        log = self.read_log().where(F.col(BUCKET).isin(*touched) & (F.col(BATCH) != delivery))
        left = {r[0] for r in log.select(BUCKET).distinct().collect()}
        if left:
            self._store(log)
        for bucket in touched - left:
            clear_partition(self.spark, f"{self.data_path}/{BUCKET}={bucket}")
        # Only now may the log forget the delivery: it tells a repetition what to do.
        clear_partition(self.spark, folder, BUCKET)

    def amend(self, rows: DataFrame) -> None:
        """Replace the log's rows of the same keys and deliveries (``_batch``) by ``rows``.

        Everything else stays, so history gains no version.  May be repeated.
        """
        rows = self._reduced(rows).persist()
        try:
            parts = [tuple(r) for r in rows.select(BATCH, BUCKET).distinct().collect()]
            if not parts:
                return
            log = self.read_log()
            deliveries, buckets = ({p[i] for p in parts} for i in (0, 1))
            touched = log.where(F.col(BATCH).isin(*deliveries) & F.col(BUCKET).isin(*buckets))
            others = touched.join(rows.select(*self.keys, BATCH), [*self.keys, BATCH], "left_anti")
            replace_partitions(self.spark, self.log_path, others.select(*log.columns).unionByName(rows), (BATCH, BUCKET))
            if self.published():
                self._store(self.read_log().where(F.col(BUCKET).isin(*buckets)))
        finally:
            rows.unpersist()

    def recover(self) -> None:
        """Finish an amendment that was interrupted."""
        if finish_replacement(self.spark, self.log_path, (BATCH, BUCKET)) and self.published():
            self._store(self.read_log())

    def exists(self) -> bool:
        """Whether the table has ever received rows."""
        if self.published():
            return path_exists(self.spark, self.data_path)
        return bool(self._deliveries())

    def read(self) -> DataFrame:
        """Current contents (without the bucket column).

        A table that has received no rows yet reads as empty when its schema
        is declared.
        """
        if self.schema is not None and not self.exists():
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.parquet(self.data_path) if self.published() else self._folded()
        return rows.drop(BUCKET)

    def read_log(self) -> DataFrame:
        """All deliveries' rows with their delivery (``_batch``) and bucket (``_bucket``)."""
        rows = self.spark.read.parquet(self.log_path)
        return rows.withColumn(BATCH, F.col(BATCH).cast("long"))

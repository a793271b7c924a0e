"""Keyed operators: latest row, first row and full history per business key.

These are the slowly-changing-dimension merges of the model, written as plain
DataFrame operations so that the same function reduces a whole table in a
batch job or one micro-batch inside ``foreachBatch``.

Ties.  Rows of one key that share the greatest (or least) sequence value are
ordered by the remaining columns in the same direction, NULLs last, so every
run keeps the same whole row.

Scale.  ``latest_per_key`` and ``first_per_key`` filter ``row_number() == 1``,
which Spark plans as a partial ``WindowGroupLimit`` before the shuffle: each
map task forwards at most one row per key, so a key holding a third of the
input costs no more shuffle than any other.  ``with_validity`` needs the next
version of every version; instead of one window over a whole key (one task
for a hot key) it works in time buckets per key and stitches bucket
boundaries with a small per-bucket table, so a hot key spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ("valid_from", "valid_to", "is_current")


def bookkeeping(df: DataFrame) -> list[str]:
    """Columns that a stored table's upkeep adds (such as the delivery); they start with ``_``."""
    return [c for c in df.columns if c.startswith("_")]


def _tie_order(df: DataFrame, keys: Sequence[str], sequence: str,
               ties: Sequence[str] | None, ascending: bool) -> list[Column]:
    rest = [c for c in (ties if ties is not None else df.columns)
            if c not in keys and c != sequence]
    def order(c: str) -> Column:
        return F.col(c).asc_nulls_last() if ascending else F.col(c).desc_nulls_last()
    return [order(sequence)] + [order(c) for c in rest]


def keyed_rows(df: DataFrame, keys: Sequence[str], sequence: str | None) -> DataFrame:
    """Rows without a NULL key part or NULL sequence, the only ones that a merge takes."""
    cond = F.lit(True)
    for c in list(keys) + ([sequence] if sequence else []):
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def _top_one(df: DataFrame, partition: Sequence[str], order: list[Column]) -> DataFrame:
    rn = "__rn"
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) == 1).drop(rn)


def latest_per_key(df: DataFrame, keys: Sequence[str], sequence: str,
                   ties: Sequence[str] | None = None) -> DataFrame:
    """Type 1 merge: one whole row per key, the greatest ``sequence`` winning.

    Rows with a NULL key part or NULL sequence are left out.  An older row
    changes nothing and replaying rows changes nothing.
    """
    keyed = keyed_rows(df, keys, sequence)
    return _top_one(keyed, keys, _tie_order(keyed, keys, sequence, ties, ascending=False))


def first_per_key(df: DataFrame, keys: Sequence[str], sequence: str,
                  ties: Sequence[str] | None = None) -> DataFrame:
    """First-seen filter: one whole row per key, the least ``sequence`` winning."""
    keyed = keyed_rows(df, keys, sequence)
    return _top_one(keyed, keys, _tie_order(keyed, keys, sequence, ties, ascending=True))


@contextmanager
def repeated_keys(df: DataFrame, keys: Sequence[str], most: int = 4_000_000) -> Iterator[DataFrame | None]:
    """Hashes of the keys that more than one row has; None if ``most`` are too few for them.

    Counting hashes shuffles a few bytes a row, see :func:`fold_repeated`.
    """
    found = (keyed_rows(df, keys, None).groupBy(F.xxhash64(*keys).alias("__key")).agg(F.count(F.lit(1)).alias("__rows"))
             .where("__rows > 1").select("__key").persist())
    try:
        yield found if found.count() <= most else None
    finally:
        found.unpersist()


def fold_repeated(df: DataFrame, keys: Sequence[str], repeated: DataFrame | None,
                  single: Callable[[DataFrame], DataFrame], fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``fold`` over the rows of repeated keys and ``single`` over all others, which need no shuffle.

    Two keys with one hash both count as repeated, which changes no result.
    """
    if repeated is None:
        return fold(df)
    here = F.xxhash64(*keys) == repeated["__key"]
    alone = single(df.join(F.broadcast(repeated), here, "left_anti"))
    if repeated.isEmpty():
        return alone
    return alone.unionByName(fold(df.join(F.broadcast(repeated), here, "left_semi")))


def one_per_key(df: DataFrame, keys: Sequence[str], ties: Sequence[str] | None = None) -> DataFrame:
    """One row per key with a repeatable survivor (greatest remaining columns)."""
    keyed = keyed_rows(df, keys, None)
    rest = [c for c in (ties if ties is not None else keyed.columns) if c not in keys]
    order = [F.col(c).desc_nulls_last() for c in rest] or [F.lit(1)]
    return _top_one(keyed, keys, order)


def versions(df: DataFrame, keys: Sequence[str], sequence: str,
             ties: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct (key, sequence): the versions of each key."""
    return latest_per_key(df, list(keys) + [sequence], sequence, ties)


def with_validity(versions_df: DataFrame, keys: Sequence[str], sequence: str,
                  bucket_seconds: int = 86_400) -> DataFrame:
    """Add half-open validity intervals to one-row-per-(key, sequence) input.

    ``valid_from`` is the version's sequence, ``valid_to`` the key's next
    greater sequence (NULL for the last) and ``is_current`` marks the last.
    The next sequence is found within (key, time bucket) windows; the last row
    of a bucket takes the first sequence of the key's next non-empty bucket
    from a table with one row per (key, bucket).
    """
    seq = F.col(sequence)
    bucket = "__bucket"
    nxt = "__next"
    nxt_head = "__next_head"
    micros = F.unix_micros(seq.cast("timestamp")) if _is_timestamp_like(versions_df, sequence) \
        else seq.cast("long")
    width = bucket_seconds * 1_000_000 if _is_timestamp_like(versions_df, sequence) else bucket_seconds
    v = versions_df.withColumn(bucket, F.floor(micros / F.lit(width)))
    inner = Window.partitionBy(*keys, bucket).orderBy(seq)
    v = v.withColumn(nxt, F.lead(seq).over(inner))
    heads = v.groupBy(*keys, bucket).agg(F.min(seq).alias("__head"))
    heads = heads.withColumn(
        nxt_head, F.lead("__head").over(Window.partitionBy(*keys).orderBy(bucket))
    ).select(*keys, bucket, nxt_head)
    joined = v.join(heads, on=[*keys, bucket], how="left")
    valid_to = F.coalesce(F.col(nxt), F.col(nxt_head))
    out_cols = [c for c in versions_df.columns if c not in HISTORY_COLUMNS]
    return joined.select(
        *[F.col(c) for c in out_cols],
        seq.alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def totals_before(events: DataFrame, keys: Sequence[str], at: str, measures: Sequence[str],
                  bucket_seconds: int = 86_400) -> DataFrame:
    """Sums of ``measures`` over each key's events strictly before every moment that has one.

    Returns a row per key and distinct ``at`` (a timestamp).  Sums run within
    (key, time bucket) and are carried on from a table with one row per bucket,
    so a key with very many events spreads over many tasks.
    """
    moments = events.groupBy(*keys, at).agg(*[F.sum(m).alias(m) for m in measures]).withColumn(
        "__bucket", F.floor(F.unix_seconds(at) / F.lit(bucket_seconds)))
    before = (Window.unboundedPreceding, -1)
    inner = Window.partitionBy(*keys, "__bucket").orderBy(at).rowsBetween(*before)
    outer = Window.partitionBy(*keys).orderBy("__bucket").rowsBetween(*before)
    within = moments.select(*keys, at, "__bucket", *[F.sum(m).over(inner).alias(m) for m in measures])
    carried = (moments.groupBy(*keys, "__bucket").agg(*[F.sum(m).alias(m) for m in measures])
               .select(*keys, "__bucket", *[F.sum(m).over(outer).alias(f"__{m}") for m in measures]))
    return within.join(carried, [*keys, "__bucket"]).select(
        *keys, at, *[(F.coalesce(m, F.lit(0)) + F.coalesce(f"__{m}", F.lit(0))).alias(m) for m in measures])


def _is_timestamp_like(df: DataFrame, name: str) -> bool:
    dtype = df.schema[name].dataType.typeName()
    return dtype in ("timestamp", "timestamp_ntz", "date")


def history(df: DataFrame, keys: Sequence[str], sequence: str,
            ties: Sequence[str] | None = None, bucket_seconds: int = 86_400) -> DataFrame:
    """Type 2 merge: every version of a key with ``[valid_from, valid_to)``.

    Each distinct (key, sequence) is a version even when other values repeat;
    a late older row splits the interval it falls in, because intervals are
    always recomputed from all versions.
    """
    return with_validity(versions(df, keys, sequence, ties), keys, sequence, bucket_seconds)


def first_seen_history(df: DataFrame, keys: Sequence[str], sequence: str,
                       ties: Sequence[str] | None = None) -> DataFrame:
    """History of a first-seen table: one open, current version per key."""
    first = first_per_key(df, keys, sequence, ties)
    return first.select(
        *[F.col(c) for c in first.columns],
        F.col(sequence).alias("valid_from"),
        F.lit(None).cast(first.schema[sequence].dataType).alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def lookup_left(df: DataFrame, lookup: DataFrame, on: Sequence[str] | Column) -> DataFrame:
    """Left lookup join: a miss gives NULLs, several matches repeat the row.

    No broadcast hint is given: with adaptive execution Spark broadcasts the
    lookup only when its measured size is under the broadcast threshold and
    otherwise keeps a sort-merge join, splitting skewed keys.
    """
    return df.join(lookup, on=on, how="left")


def lookup_unique(df: DataFrame, lookup: DataFrame, keys: Sequence[str],
                  ties: Sequence[str] | None = None) -> DataFrame:
    """Left lookup join against one row per key, so the row count is preserved."""
    return lookup_left(df, one_per_key(lookup, keys, ties), list(keys))

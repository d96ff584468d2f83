"""Type-2 history over batches of full-state extracts, and queries on it.

A snapshot row is one version of a key, valid over ``[valid_from, valid_to)``
with ``valid_to`` NULL while open. A batch opens a new version for a key that
has no open row or whose open row differs in a tracked column (NULL-safe:
NULL against a value is a change, NULL against NULL is not); the old row is
closed at the batch's stamp. Other columns are not tracked and keys missing
from a batch stay open.

Batches are applied set-wise rather than one at a time: the open row before a
key's first pending batch always equals that key's previously seen tracked
values, so a change is a difference from the previous row in a per-key window
ordered by stamp. Each key holds at most one row per batch, so the window's
partitions are bounded by the number of batches, however hot the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.dedupe import descending, first_per_key


def batch_stamps(batches: DataFrame, batch_col: str, loaded_col: str) -> DataFrame:
    """Each batch's stamp: its earliest load time."""
    return batches.groupBy(batch_col).agg(F.min(loaded_col).alias("_stamp"))


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def advance_snapshot(snapshot: DataFrame | None, batches: DataFrame, key: str,
                     tracked: Sequence[str], columns: Sequence[str], batch_col: str,
                     updated_col: str, tie_col: str, loaded_col: str) -> DataFrame:
    """Apply pending ``batches`` to ``snapshot`` and return the whole new snapshot.

    Per key, a batch keeps its row with the greatest ``updated_col``, ties to the
    smallest ``tie_col``. Rows with a NULL key are ignored. ``columns`` are
    carried into each version (from the row that opened it).
    """
    stamps = batch_stamps(batches, batch_col, loaded_col)
    rows = batches.where(F.col(key).isNotNull())
    per_batch = first_per_key(rows, [key, batch_col],
                              [*descending(rows, updated_col), F.col(tie_col)])
    events = per_batch.join(stamps, batch_col, "inner").select(
        *columns, F.col("_stamp"), F.lit(False).alias("_prior"))
    closed = None
    if snapshot is not None:
        open_rows = snapshot.where(F.col("valid_to").isNull())
        closed = snapshot.where(F.col("valid_to").isNotNull())
        events = events.unionByName(open_rows.select(
            *columns, F.col("valid_from").alias("_stamp"), F.lit(True).alias("_prior")))
    w = Window.partitionBy(key).orderBy("_stamp")
    changed = F.lit(False)
    for c in tracked:
        changed = changed | _differs(F.col(c), F.lag(c).over(w))
    flagged = events.withColumn(
        "_opens", F.col("_prior") | F.lag("_stamp").over(w).isNull() | changed)
    versions = flagged.where("_opens")
    wv = Window.partitionBy(key).orderBy("_stamp")
    new_snapshot = versions.select(
        *columns,
        F.col("_stamp").alias("valid_from"),
        F.lead("_stamp").over(wv).alias("valid_to"),
    )
    if closed is not None:
        new_snapshot = closed.select(*new_snapshot.columns).unionByName(new_snapshot)
    return new_snapshot


def undo_after(snapshot: DataFrame, stamp: Column) -> DataFrame:
    """The snapshot as it was at ``stamp``: later versions go, those closed later reopen.

    A version stored both open and closed, as between two steps of a write, is kept once.
    """
    return (snapshot.where(F.col("valid_from") <= stamp)
            .withColumn("valid_to", F.when(F.col("valid_to") <= stamp, F.col("valid_to")))
            .distinct())


def as_of(snapshot: DataFrame, at: Column) -> DataFrame:
    """The versions valid at ``at``: ``valid_from <= at < valid_to`` (open rows included)."""
    return snapshot.where((F.col("valid_from") <= at)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def history_by_version(snapshot: DataFrame, versions: DataFrame, key: str,
                       version_col: str) -> DataFrame:
    """Per version (``version_col``, ``_stamp``): keys inserted, updated and deleted.

    A key is inserted at the stamp of its first version; a closed version whose
    key reopens at the same stamp is an update; a close without a reopen is a
    delete. All three are counts from aggregates over the snapshot.
    """
    firsts = snapshot.groupBy(key).agg(F.min("valid_from").alias("_at")) \
        .groupBy("_at").agg(F.count(F.lit(1)).alias("inserted"))
    opened = snapshot.select(key, F.col("valid_from").alias("_at"))
    closes = snapshot.where(F.col("valid_to").isNotNull()).select(key, F.col("valid_to").alias("_at"))
    reopened = closes.join(opened, [key, "_at"], "left_semi")
    updated = reopened.groupBy("_at").agg(F.count(F.lit(1)).alias("updated"))
    deleted = closes.join(opened, [key, "_at"], "left_anti") \
        .groupBy("_at").agg(F.count(F.lit(1)).alias("deleted"))
    out = (versions.withColumnRenamed("_stamp", "_at")
           .join(firsts, "_at", "left").join(updated, "_at", "left").join(deleted, "_at", "left"))
    return out.select(
        F.col(version_col).cast("int").alias("version"),
        F.col("_at").alias("stamp"),
        F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"),
        F.coalesce("updated", F.lit(0)).cast("bigint").alias("updated"),
        F.coalesce("deleted", F.lit(0)).cast("bigint").alias("deleted"),
    )


def expire_history(snapshot: DataFrame, cutoff: Column) -> DataFrame:
    """Drop versions closed at or before ``cutoff``; open versions always stay."""
    return snapshot.where(F.col("valid_to").isNull() | (F.col("valid_to") > cutoff))

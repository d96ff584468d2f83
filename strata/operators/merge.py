"""Merges expressed as joins: upsert, conditional update, staged column updates.

Parquet tables cannot be updated in place, so each merge computes the whole
new table as a DataFrame (matched keys from one side, unmatched from the other)
and the caller publishes it as a new version. Keys compare with ``=``, so NULL
keys never match: NULL-key target rows stay and NULL-key source rows are added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedupe import first_per_key, descending


class DuplicateSourceKeys(ValueError):
    """Raised when a merge source holds a key more than once."""


def require_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Fail when a non-NULL key occurs twice in ``source`` (one aggregate, one row back)."""
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    dup = (source.where(not_null).groupBy(*keys).count().where(F.col("count") > 1)
           .select(*keys).take(1))
    if dup:
        raise DuplicateSourceKeys(f"merge source holds key {dup[0].asDict()} more than once")


def _join_cond(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k] == right[k]
        cond = c if cond is None else cond & c
    return cond


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 check_unique: bool = True) -> DataFrame:
    """Matched keys take every column from ``source``; new keys are inserted.

    Target columns missing from the source keep their value on update and are
    NULL on insert. Merging the same source twice gives the same table.
    """
    if check_unique:
        require_unique_keys(source, keys)
    src_keys = source.select(*keys).where(
        F.coalesce(*[F.col(k).isNotNull() for k in keys]))
    kept = target.join(src_keys, list(keys), "left_anti")
    missing = [c for c in target.columns if c not in source.columns]
    if not missing:
        return kept.unionByName(source.select(*target.columns))
    # Matched rows keep the target's value for columns the source lacks.
    t = target.alias("t")
    s = source.alias("s")
    matched = s.join(t, _join_cond(s, t, keys), "left").select(
        *[F.col(f"s.{c}") if c in source.columns else F.col(f"t.{c}") for c in target.columns])
    return kept.unionByName(matched)


def merge_when_changed(target: DataFrame, source: DataFrame, keys: Sequence[str],
                       compare: str, update: Sequence[str], insert: Sequence[str]) -> DataFrame:
    """Update ``update`` columns of matched rows only when ``compare`` differs.

    A NULL on either side of the comparison blocks the update. Source keys not
    in the target are inserted with the ``insert`` columns (others NULL).
    """
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    joined = t.join(s, _join_cond(t, s, keys), "full_outer")
    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    changed = F.coalesce(F.col(f"t.{compare}") != F.col(f"s.{compare}"), F.lit(False))
    cols = []
    for c in target.columns:
        if c in keys:
            value = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        elif c in update:
            value = (F.when(in_t & in_s & changed, F.col(f"s.{c}"))
                     .when(in_t, F.col(f"t.{c}"))
                     .otherwise(F.col(f"s.{c}") if c in insert else F.lit(None)))
        else:
            value = F.when(in_t, F.col(f"t.{c}")).otherwise(
                F.col(f"s.{c}") if c in insert else F.lit(None))
        cols.append(value.cast(target.schema[c].dataType).alias(c))
    # Rows present only in the source are inserted; rows of a target NULL key
    # never match and come through the full outer join unchanged.
    return joined.select(*cols)


def merge_columns(target: DataFrame, source: DataFrame, keys: Sequence[str],
                  update: Sequence[str], insert: Sequence[str]) -> DataFrame:
    """Matched keys update only ``update`` columns; new keys insert ``insert`` columns."""
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    joined = t.join(s, _join_cond(t, s, keys), "full_outer")
    in_t = F.col("t._in_t").isNotNull()
    in_s = F.col("s._in_s").isNotNull()
    cols = []
    for c in target.columns:
        if c in keys:
            value = F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        elif c in update:
            value = F.when(in_t & in_s, F.col(f"s.{c}")).when(in_t, F.col(f"t.{c}")).otherwise(
                F.col(f"s.{c}") if c in insert else F.lit(None))
        else:
            value = F.when(in_t, F.col(f"t.{c}")).otherwise(
                F.col(f"s.{c}") if c in insert else F.lit(None))
        cols.append(value.cast(target.schema[c].dataType).alias(c))
    return joined.select(*cols)


def fold_column_merges(target: DataFrame, batches: DataFrame, keys: Sequence[str],
                       batch_col: str, update: Sequence[str], insert: Sequence[str]) -> DataFrame:
    """Apply many batches of :func:`merge_columns` in ``batch_col`` order in one pass.

    Each batch holds at most one row per key. The result equals merging the
    batches one after another: a key's ``update`` columns come from its last
    batch, and a new key's other columns from the batch that inserted it (its
    first). Both picks come from one aggregate (``min`` and ``max`` of the
    batch-ordered row), so a key present in every batch is combined on the map
    side and the batches are shuffled once.
    """
    cols = batches.columns
    packed = F.struct(F.col(batch_col).alias("_b"), *[F.col(c).alias(c) for c in cols])
    ends = batches.groupBy(*keys).agg(F.min(packed).alias("_first"), F.max(packed).alias("_last"))
    per_key = ends.select(*[
        F.col("_last")[c].alias(c) if c in update or c in keys else F.col("_first")[c].alias(c)
        for c in cols])
    return merge_columns(target, per_key, keys, update, insert)


def upsert_latest(existing: DataFrame | None, incoming: DataFrame, keys: Sequence[str],
                  updated_at: str, arrival: Sequence[str]) -> DataFrame:
    """One row per key: the newest ``updated_at``; ties keep the row that came first.

    ``arrival`` orders rows that tie (for instance batch, then change id);
    existing rows come before every incoming one. NULL is a key like any other. The
    result does not depend on how often the same batch is folded in.
    """
    rows = incoming.withColumn("_existing", F.lit(1))
    if existing is not None:
        rows = existing.withColumn("_existing", F.lit(0)).unionByName(
            rows, allowMissingColumns=True)
    order = [*descending(rows, updated_at), F.col("_existing"), *[F.col(c) for c in arrival]]
    return first_per_key(rows, keys, order).drop("_existing")

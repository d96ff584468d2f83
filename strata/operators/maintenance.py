"""Table maintenance re-expressed as rewrites: update, delete, add columns,
compact and cluster. Each produces the new table; a :class:`~strata.lake.Lake`
publishes it as a new version so readers switch at once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.lake import Lake


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Assign columns on rows where ``predicate`` is true; other rows are unchanged."""
    cond = F.coalesce(predicate, F.lit(False))
    return df.select(*[
        F.when(cond, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c)
        if c in assignments else F.col(c) for c in df.columns])


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def add_columns(lake: Lake, table: str, columns: Mapping[str, str]) -> list[str]:
    """Add nullable columns to a stored table without rewriting its files.

    Existing rows read NULL in the new columns. Columns already present are
    left alone, so adding again never creates a second column. Returns the
    columns added.
    """
    present = {c.lower() for c in lake.read(table).columns}
    new = {name: dtype for name, dtype in columns.items() if name.lower() not in present}
    if new:
        spec = ", ".join(f"`{n}` {t}" for n, t in new.items())
        lake.spark.sql(f"ALTER TABLE {lake.qualified(table)} ADD COLUMNS ({spec})")
    return list(new)


def compact(lake: Lake, table: str, max_files: int) -> str:
    """Rewrite ``table`` into at most ``max_files`` files as a new version.

    Coalescing merges partitions without a shuffle. Returns the new folder.
    """
    return lake.publish(table, lake.read(table), max_files=max_files)


def cluster_rewrite(df: DataFrame, keys: Sequence[str], rows_per_file: int) -> DataFrame:
    """Range-partition on the leading key and sort each partition by all ``keys``.

    Each output file then holds a range of the leading key that no other file
    holds, so scans with predicates on it skip files by their statistics. The
    number of files follows from the number of rows. Only a value with more rows
    than a file should hold is cut further, by the other keys and the row's hash.
    """
    lead, *rest = keys
    counts = df.groupBy(lead).count()
    total = counts.agg(F.sum("count")).first()[0] or 0
    files = max(1, -(-total // rows_per_file))
    # At most one hot value for each file, so this side is small enough to broadcast.
    hot = counts.where(F.col("count") > rows_per_file).select(
        F.col(lead).alias("_lead"), F.lit(True).alias("_hot"))
    marked = df.join(F.broadcast(hot), F.col(lead).eqNullSafe(F.col("_lead")), "left")
    cuts = [F.when(F.col("_hot"), c) for c in (*map(F.col, rest), F.xxhash64(*df.columns))]
    return (marked.repartitionByRange(files, F.col(lead), *cuts)
            .sortWithinPartitions(*keys).select(*df.columns))

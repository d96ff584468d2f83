"""A table layout in which a filter on either of two columns skips most files.

Sorting by one column scatters the other over all files. Here both columns' ranks are
interleaved bit by bit into one key (a Z-order), and files hold ranges of that key, so each file
covers a narrow range of both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.lake import Lake


def rank_bounds(df: DataFrame, column: str, ranks: int) -> list:
    """The smallest value of each of about ``ranks`` ranges that hold similar numbers of rows."""
    values = df.select(column).where(F.col(column).isNotNull()).repartitionByRange(ranks, column)
    starts = values.groupBy(F.spark_partition_id()).agg(F.min(column).alias("start"))
    return sorted(r.start for r in starts.select("start").distinct().collect())[1:]


def _rank(column: str, bounds: list) -> Column:
    above = [F.coalesce((F.col(column) >= F.lit(b)).cast("int"), F.lit(0)) for b in bounds]
    return reduce(lambda a, b: a + b, above, F.lit(0))


def z_order(df: DataFrame, columns: tuple[str, str], files: int) -> DataFrame:
    """The rows in ``files`` partitions of similar size, each a range of both columns' interleaved ranks.

    NULL ranks lowest. A value that many rows share is divided by the other column, and then
    by a hash of the row.
    """
    bits = (files - 1).bit_length() // 2 + 2
    ranks = [_rank(c, rank_bounds(df, c, 1 << bits)) for c in columns]
    key = reduce(lambda a, b: a.bitwiseOR(b), [
        F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)).cast("long"), 2 * bit + 1 - place)
        for place, rank in enumerate(ranks) for bit in range(bits)])
    return (df.withColumn("_key", key).withColumn("_row", F.xxhash64(*df.columns))
            .repartitionByRange(files, "_key", "_row").sortWithinPartitions("_key").drop("_key", "_row"))


def tenths(lake: Lake, df: DataFrame, column: str) -> DataFrame:
    """The value ranges that hold each tenth of a column's sorted values, and their rows.

    Columns: ``tenth``, ``low``, ``high``, ``matched_rows``. Repeated values are counted, so one may
    be in several tenths. Values are counted first, then ordered in ranges whose totals
    place each value; no task holds more than one range.
    """
    counts = df.select(F.col(column).alias("value")).where("value IS NOT NULL").groupBy("value").count()
    ranges = lake.stage("value_counts", counts.repartitionByRange("value").withColumn("part", F.spark_partition_id())).read()
    totals = sorted(ranges.groupBy("part").agg(F.sum("count").alias("n")).collect(), key=lambda r: r.part)
    n = sum(r.n for r in totals)
    if not n:
        return df.sparkSession.createDataFrame([], f"tenth int, low {df.schema[column].dataType.simpleString()}, "
                                                   f"high {df.schema[column].dataType.simpleString()}, matched_rows long")
    before = {r.part: sum(x.n for x in totals[:k]) for k, r in enumerate(totals)}
    offset = F.element_at(F.create_map(*[F.lit(x).cast("long") for pair in before.items() for x in pair]),
                          F.col("part").cast("long"))
    last = F.sum("count").over(Window.partitionBy("part").orderBy("value")) + offset
    spans = [(k, (k - 1) * n // 10 + 1, k * n // 10) for k in range(1, 11)]
    places = F.explode(F.array(*[F.struct(F.lit(k).alias("tenth"), F.lit(a).cast("long").alias("a"),
                                          F.lit(b).cast("long").alias("b")) for k, a, b in spans if b >= a])).alias("t")
    placed = ranges.select("value", "count", last.alias("last"))
    held = placed.select("*", places).select("value", "count", "last", "t.*").where("last >= a AND last - count < b")
    # A range's ends may be values that reach beyond it: all their rows match.
    return held.groupBy("tenth").agg(F.min("value").alias("low"), F.max("value").alias("high"),
                                     F.sum("count").alias("matched_rows")).orderBy("tenth")


def files_read(stored: DataFrame, column: str, ranges: DataFrame) -> DataFrame:
    """``ranges`` with the number of files, and of those whose values overlap each range."""
    files = stored.groupBy(F.col("_metadata.file_path")).agg(F.min(column).alias("least"), F.max(column).alias("most"))
    spans = ranges.select(F.collect_list(F.struct("tenth", "low", "high", "matched_rows")).alias("spans")).first().spans
    total = files.agg(F.count("*"), *[F.count_if((F.col("least") <= F.lit(s.high)) & (F.col("most") >= F.lit(s.low)))
                                      for s in spans]).first()
    rows = [(column, s.tenth, str(s.low), str(s.high), s.matched_rows, total[0], total[k + 1]) for k, s in enumerate(spans)]
    return stored.sparkSession.createDataFrame(
        rows, "column_name string, tenth int, low string, high string, matched_rows long, files_total long, files_read long")

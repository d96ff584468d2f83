"""Tables on shared storage that are replaced by switching, never in place.

Parquet has no transaction log, and overwriting a folder that a job is also
reading can leave it empty. A :class:`Lake` therefore writes every new version
of a table to a fresh folder and then repoints an external catalog table at it
(``ALTER TABLE ... SET LOCATION``), a single metadata change. Readers see either
the old or the new version; a failed write leaves the previous one readable and
current. Appends add files to the current version.
"""

from __future__ import annotations

import re
import time
import uuid
from urllib.parse import unquote
from collections.abc import Collection, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Staged:
    """A written, not yet current, version of a table."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: tuple[str, ...] = ()

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)


_SAFE_VALUE = re.compile(r"^[A-Za-z0-9_.-]+$")


def _partition_spec(path: str) -> str:
    """``a=1/b=x`` as ``PARTITION (`a` = '1', `b` = 'x')``."""
    parts = [p.split("=", 1) for p in path.split("/")]
    inner = ", ".join(f"`{k}` = '{unquote(v)}'" for k, v in parts)
    return f"PARTITION ({inner})"


def new_version_id() -> str:
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Lake:
    """A folder of versioned Parquet tables registered in one catalog database."""

    def __init__(self, spark: SparkSession, root: str, database: str = "default"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        self._written: dict[str, str] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{self.root}/_db'")

    @classmethod
    def scoped(cls, spark: SparkSession, name: str, base: str | None = None) -> Lake:
        """A new, empty lake for one run, under ``base`` or the configured lake folder.

        The folder defaults to ``strata.lake.dir`` or else the session's
        warehouse folder; both name shared storage on a cluster.
        """
        if base is None:
            base = spark.conf.get("strata.lake.dir", None) or spark.conf.get(
                "spark.sql.warehouse.dir")
        base = base.rstrip("/")
        token = uuid.uuid4().hex[:10]
        return cls(spark, f"{base}/{name}-{token}", database=f"{name}_{token}")

    def location(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def current_location(self, table: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}").where(
            "col_name = 'Location'").select("data_type").take(1)
        return rows[0][0]

    def publish(self, table: str, df: DataFrame, partition_by: Sequence[str] = (),
                max_files: int | None = None) -> str:
        """Write ``df`` as a new version of ``table`` and switch readers to it.

        ``max_files`` bounds the number of data files by coalescing the final
        stage (no extra shuffle). Returns the new version's folder.
        """
        staged = self.stage(table, df, partition_by, max_files)
        self.switch(table, staged)
        return staged.path

    def stage(self, table: str, df: DataFrame, partition_by: Sequence[str] = (),
              max_files: int | None = None) -> Staged:
        """Write ``df`` as a new version of ``table`` without switching readers to it.

        The staged files can be read and checked with :meth:`Staged.read`
        before :meth:`switch` makes them current; an unswitched version is
        never read by anyone else.
        """
        path = self.location(table, new_version_id())
        self._written[path] = table
        out = df.coalesce(max_files) if max_files else df
        if partition_by and not max_files:
            # Even files per partition value: AQE splits hot values, merges small ones.
            out = out.hint("rebalance", *partition_by)
        writer = out.write.mode("errorifexists").format("parquet")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        return Staged(self.spark, path, df.schema, tuple(partition_by))

    def publish_all(self, tables: Mapping[str, DataFrame], parallelism: int = 4) -> None:
        """Publish independent tables: write them concurrently, then switch each.

        Spark runs jobs submitted from several threads at the same time, so
        small or skewed writes overlap instead of queueing; the catalog switches
        happen one after another once every write has succeeded, so a failed
        write switches nothing.
        """
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tables)))) as pool:
            futures = {name: pool.submit(self.stage, name, df) for name, df in tables.items()}
            staged = {name: f.result() for name, f in futures.items()}
        for name, version in staged.items():
            self.switch(name, version)

    def switch(self, table: str, staged: Staged) -> None:
        """Make a staged version the current version of ``table``."""
        like = self.spark.createDataFrame([], staged.schema)
        self._point(table, staged.path, like, staged.partition_by)

    def register(self, table: str, path: str, like: DataFrame) -> None:
        """Register an existing folder (for instance a stream's sink) as ``table``."""
        self._point(table, path, like, ())

    def partitions(self, table: str) -> list[str]:
        """The table's partitions as ``col=value`` paths (empty when unpartitioned)."""
        columns = self.spark.catalog.listColumns(f"{self.database}.{table}")
        if not any(c.isPartition for c in columns):
            return []
        return [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()]

    def replace_partitions(self, table: str, rows: DataFrame, column: str,
                           touched: Sequence[str]) -> str:
        """Rewrite only the ``touched`` partitions of ``table``, leaving the others in place.

        ``rows`` must hold the complete new content of the touched partitions of
        the text partition ``column``. It is written to a fresh folder; then each
        touched partition is repointed there (or added, or dropped when it has no
        rows left). Every switch is one catalog change, so a partition is never
        half written; untouched partitions are neither read nor rewritten.
        Returns the new folder.
        """
        bad = [v for v in touched if not _SAFE_VALUE.match(v)]
        if bad:
            raise ValueError(f"partition values must be plain text, got {bad[:3]}")
        path = self.location(table, new_version_id())
        (rows.hint("rebalance", column).write.mode("errorifexists").partitionBy(column)
         .parquet(path))
        # Read back with the rows' schema: no type inference on the partition values.
        written = {r[0] for r in self.spark.read.schema(rows.schema).parquet(path)
                   .select(column).distinct().collect()}
        present = {p.split("=", 1)[1] for p in self.partitions(table)}
        q = self.qualified(table)

        def spec(value: str) -> str:
            return f"PARTITION (`{column}` = '{value}')"

        # New partitions come first and the others in the order given, so a run that
        # stops in between leaves rows that move to a later partition twice, never nowhere.
        added = sorted((written & set(touched)) - present)
        if added:
            self.spark.sql(f"ALTER TABLE {q} ADD " + " ".join(
                f"{spec(v)} LOCATION '{path}/{column}={v}'" for v in added))
        for value in [v for v in touched if v in written and v in present]:
            self.spark.sql(f"ALTER TABLE {q} {spec(value)} SET LOCATION '{path}/{column}={value}'")
        dropped = sorted((present & set(touched)) - written)
        if dropped:
            self.spark.sql(f"ALTER TABLE {q} DROP IF EXISTS " + ", ".join(spec(v) for v in dropped))
        self.spark.sql(f"REFRESH TABLE {q}")
        return path

    def append(self, table: str, df: DataFrame) -> None:
        """Add ``df``'s rows to the current version of an unpartitioned ``table``.

        The table is created if missing.
        """
        if not self.exists(table):
            self.publish(table, df)
            return
        df.write.mode("append").format("parquet").save(self.current_location(table))
        self.spark.sql(f"REFRESH TABLE {self.qualified(table)}")

    def discard(self, tables: Collection[str], keep: Collection[str]) -> None:
        """Delete the version folders of ``tables`` that this object wrote, except ``keep``."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for path in [p for p, t in self._written.items() if t in tables and p not in keep]:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
            del self._written[path]

    def truncate(self, table: str) -> None:
        """Switch ``table`` to a new, empty version with the same columns."""
        current = self.read(table)
        self.publish(table, self.spark.createDataFrame([], current.schema))

    def _point(self, table: str, path: str, df: DataFrame, partition_by: Sequence[str]) -> None:
        q = self.qualified(table)
        if self.exists(table):
            same_schema = [(f.name, f.dataType) for f in self.read(table).schema] == [
                (f.name, f.dataType) for f in self._table_order(df, partition_by).schema]
            if same_schema:
                stale = self.partitions(table) if partition_by else []
                self.spark.sql(f"ALTER TABLE {q} SET LOCATION '{path}'")
                if partition_by:
                    # Partition entries keep their own folders; replace them all.
                    if stale:
                        specs = ", ".join(_partition_spec(p) for p in stale)
                        self.spark.sql(f"ALTER TABLE {q} DROP IF EXISTS {specs}")
                    self.spark.sql(f"ALTER TABLE {q} RECOVER PARTITIONS")
                self.spark.sql(f"REFRESH TABLE {q}")
                return
            self.spark.sql(f"DROP TABLE {q}")
        cols = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}"
            for f in self._table_order(df, partition_by).schema)
        part = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {q} ({cols}) USING parquet{part} LOCATION '{path}'")
        if partition_by:
            self.spark.sql(f"ALTER TABLE {q} RECOVER PARTITIONS")

    @staticmethod
    def _table_order(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        """Catalog column order: partition columns come last."""
        if not partition_by:
            return df
        rest = [c for c in df.columns if c not in partition_by]
        return df.select(*rest, *partition_by)

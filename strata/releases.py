"""Numbered releases of one or more tables that are published together.

A release exists once the log names it: its tables are written first, then one
log row adds them all, so a run that stops before that leaves readers with the
previous release. Earlier releases stay readable by their number until they are
removed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row

from strata.lake import Lake, Staged

_LOG = ("version int, published_at timestamp_ntz, paths map<string,string>, "
        "row_counts map<string,bigint>")


class ReleaseRemoved(LookupError):
    """Raised when a removed or unknown release is read."""


class Releases:
    """The releases of ``name`` in a lake."""

    def __init__(self, lake: Lake, name: str):
        self.lake = lake
        self.name = name
        self._log, self._gone = f"{name}_releases", f"{name}_removed"

    def published(self) -> list[Row]:
        """One row per release, oldest first: its number, time, folders and row counts."""
        if not self.lake.exists(self._log):
            return []
        return sorted(self.lake.read(self._log).collect(), key=lambda r: r.version)

    def removed(self) -> set[int]:
        """Numbers of the releases that a clean-up removed."""
        if not self.lake.exists(self._gone):
            return set()
        return {r.version for r in self.lake.read(self._gone).collect()}

    def publish(self, tables: Mapping[str, DataFrame | Staged], published_at: dt.datetime) -> int:
        """Write the tables not yet staged and make all the newest release; returns its number."""
        with ThreadPoolExecutor(max_workers=4) as pool:
            written = {t: pool.submit(self.lake.stage, f"{self.name}_{t}", df)
                       for t, df in tables.items() if not isinstance(df, Staged)}
            staged = {**tables, **{t: f.result() for t, f in written.items()}}
        log = self.published()
        version = log[-1].version + 1 if log else 1
        row = (version, published_at, {t: s.path for t, s in staged.items()},
               {t: s.read().count() for t, s in staged.items()})
        self.lake.append(self._log, self.lake.spark.createDataFrame([row], _LOG).coalesce(1))
        return version

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """A table as of a release, by default the newest."""
        log = {r.version: r for r in self.published()}
        version = max(log, default=0) if version is None else version
        if version not in log or version in self.removed():
            raise ReleaseRemoved(f"release {version} of {self.name} was removed or never published")
        return self.lake.spark.read.parquet(log[version].paths[table])

    def expire(self, now: dt.datetime, retention: dt.timedelta) -> None:
        """Remove releases replaced at least ``retention`` before ``now``; the newest stays.

        A removed release can't be read any more. Its files, and those of
        publications that failed, are deleted if this lake object wrote them; files
        of other runs are left to the storage's own clean-up.
        """
        log, gone = self.published(), self.removed()
        expired = [old for old, new in zip(log, log[1:])
                   if new.published_at <= now - retention and old.version not in gone]
        if expired:
            self.lake.append(self._gone, self.lake.spark.createDataFrame(
                [(r.version,) for r in expired], "version int").coalesce(1))
            gone = gone | {r.version for r in expired}
        kept = {path for r in log if r.version not in gone for path in r.paths.values()}
        tables = {f"{self.name}_{t}" for r in log for t in r.paths}
        self.lake.discard(tables, kept)

"""The claims API as a table: a filter on the claim date decides which date ranges are requested.

    spark.dataSource.register(claims_table(slices, fetch))
    spark.read.format("claims_api").load().where("claim_date >= '2025-01-01'")

Filters reach the source only if ``spark.sql.python.filterPushdown.enabled`` is true. Call
``load()`` for each query: Spark keeps the requested ranges with the loaded table. The API
lists claims by date range, so a claim that only a range outside the filter lists is not found.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from strata.sources.api import Fetch, fetch_until_good

CLAIMS = ("request_id bigint, claim_id string, policy_id string, claim_date date, claim_amount double, "
          "claim_type string, claim_status string")
_NUMBER = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*")

# Told about every requested slice: its first and last day, the attempts, and whether it succeeded.
Record = Callable[[dt.date, dt.date, int, bool], None]


def _text(value: object) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def _date(value: object) -> dt.date | None:
    if isinstance(value, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
        try:
            return dt.date.fromisoformat(value)
        except ValueError:
            pass
    return None


def _amount(value: object) -> float | None:
    if isinstance(value, str):
        return float(value) if _NUMBER.fullmatch(value) else None
    return float(value) if isinstance(value, int | float) and not isinstance(value, bool) else None


def listed_claims(request_id: int, body: str) -> Iterator[tuple]:
    """The claims that a response lists, as rows of the table."""
    content = json.loads(body)
    listed = content.get("claims") if isinstance(content, dict) else None
    for claim in listed if isinstance(listed, list) else []:
        claim = claim if isinstance(claim, dict) else {}
        yield (request_id, _text(claim.get("claim_id")), _text(claim.get("policy_id")), _date(claim.get("claim_date")),
               _amount(claim.get("claim_amount")), _text(claim.get("claim_type")), _text(claim.get("claim_status")))


class SliceReader(DataSourceReader):
    """One partition for each slice that shares a day with the query's filter."""

    def __init__(self, slices: Sequence[tuple[dt.date, dt.date]], fetch: Fetch, record: Record | None):
        self.slices, self.fetch, self.record = slices, fetch, record
        self.first, self.last = dt.date.min, dt.date.max

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if getattr(f, "attribute", None) == ("claim_date",):
                if isinstance(f, (EqualTo, GreaterThan, GreaterThanOrEqual)):
                    self.first = max(self.first, f.value)
                if isinstance(f, (EqualTo, LessThan, LessThanOrEqual)):
                    self.last = min(self.last, f.value)
            yield f  # Spark still applies every filter to the rows

    def partitions(self) -> list[InputPartition]:
        wanted = [s for s in self.slices if s[0] <= self.last and s[1] >= self.first]
        return [InputPartition(s) for s in wanted] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition.value is None:
            return
        request_id, _, body, attempts, succeeded = fetch_until_good(self.fetch, *partition.value)
        if self.record:
            self.record(*partition.value, attempts, succeeded)
        if succeeded:
            yield from listed_claims(request_id, body)


def claims_table(slices: Sequence[tuple[dt.date, dt.date]], fetch: Fetch, record: Record | None = None) -> type[DataSource]:
    """A data source named ``claims_api`` over the API's date ranges, to be registered with Spark."""
    class ClaimsApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return "claims_api"

        def schema(self) -> str:
            return CLAIMS

        def reader(self, schema) -> DataSourceReader:
            return SliceReader(slices, fetch, record)

    return ClaimsApi

"""The versioned table store, file sources, bulk loads, API parsing and streaming."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from strata.operators.maintenance import add_columns, cluster_rewrite, compact
from strata.sources.api_table import claims_table
from strata.sources.bulk import bulk_load_parquet, staged_rows
from pyspark.sql import types as T

from tests.helpers import bag


def test_publish_switches_and_failed_write_keeps_old(spark, lake):
    lake.publish("t", spark.range(3))
    first = lake.current_location("t")
    lake.publish("t", spark.range(5))
    assert lake.read("t").count() == 5 and lake.current_location("t") != first
    boom = spark.range(2).select(F.raise_error(F.lit("boom")).cast("long").alias("id"))
    with pytest.raises(Exception):
        lake.publish("t", boom)
    assert lake.read("t").count() == 5
    lake.truncate("t")
    assert lake.read("t").count() == 0


def test_add_columns_once_and_compact(spark, lake):
    lake.publish("d", spark.range(100).repartition(10))
    assert add_columns(lake, "d", {"risk_score": "DOUBLE"}) == ["risk_score"]
    assert add_columns(lake, "d", {"risk_score": "DOUBLE"}) == []
    df = lake.read("d")
    assert df.columns == ["id", "risk_score"] and df.where("risk_score is not null").count() == 0
    path = compact(lake, "d", 2)
    parts = [f for f in os.listdir(path.replace("file:", "")) if f.endswith(".parquet")]
    assert len(parts) <= 2 and lake.read("d").count() == 100


def test_cluster_rewrite_cuts_only_hot_values(spark, lake):
    rows = [(f"P{i % 40:02}", i) for i in range(400)] + [("P20", 5)] * 300 + [(None, 1)]
    out = cluster_rewrite(spark.createDataFrame(rows, "p string, d int"), ["p", "d"], 100)
    lake.publish("clustered", out)
    files = {}
    for r in lake.read("clustered").select("p", "d", F.input_file_name().alias("f")).collect():
        files.setdefault(r.f, []).append((r.p or "", r.d))
    holders = {}
    for name, held in files.items():
        assert held == sorted(held)
        for p, _ in held:
            holders.setdefault(p, set()).add(name)
    assert sum(map(len, files.values())) == len(rows)
    assert len(files) > 2 and {p for p, f in holders.items() if len(f) > 1} == {"P20"}


def test_bulk_load_each_file_once(spark, lake):
    prefix = lake.location("landing")
    spark.range(10).withColumn("g", F.col("id") % 2).repartition(2, "g").write.partitionBy("g").parquet(prefix)
    assert bulk_load_parquet(lake, prefix, "staging", ["id"]) == 10
    assert bulk_load_parquet(lake, prefix, "staging", ["id"]) == 0
    spark.range(100, 103).coalesce(1).write.mode("append").parquet(prefix + "/g=9")
    assert bulk_load_parquet(lake, prefix, "staging", ["id"]) == 3
    assert sorted(r.id for r in staged_rows(lake, "staging").collect()) == list(range(10)) + [100, 101, 102]


DAYS = [(dt.date(2024, 1, 1), dt.date(2024, 1, 2)), (dt.date(2024, 1, 3), dt.date(2024, 1, 3)),
        (dt.date(2024, 2, 1), dt.date(2024, 2, 9))]


def flaky_api(start, end, attempt):
    """A made-up API that answers properly at the second attempt, and never for the third of January."""
    if start.day == 3:
        return (attempt, 503, "unavailable") if attempt < 3 else None
    if attempt == 0:
        return 0, 200, '{"claims": [{"claim_id": "A1"'
    return 10 * start.month, 200, json.dumps({"claims": [
        {"claim_id": f"A{start.month}", "claim_date": str(start), "claim_amount": "1.5"},
        {"claim_id": 7, "claim_date": "2024-01-0x", "claim_amount": "n/a"}]})


EVERY_CLAIM = [(m * 10, claim, None, date, amount, None, None) for m in (1, 2)
               for claim, date, amount in ((f"A{m}", dt.date(2024, m, 1), 1.5), ("7", None, None))]


def test_api_table_requests_only_what_a_filter_needs(spark, lake):
    log = lake.location("requested").replace("file:", "")
    os.makedirs(log)

    def record(start, end, attempts, succeeded):
        open(f"{log}/{start}_{attempts}_{succeeded}", "w").close()

    spark.dataSource.register(claims_table(DAYS, flaky_api, record))
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    try:
        claims = spark.read.format("claims_api")
        assert bag(claims.load().where("claim_date BETWEEN '2024-01-03' AND '2024-02-05'").collect()) == bag(
            [r for r in EVERY_CLAIM if r[1] == "A2"])
        assert sorted(os.listdir(log)) == ["2024-01-03_3_False", "2024-02-01_2_True"]
        assert claims.load().where("claim_date > '2025-01-01'").count() == 0
        assert bag(claims.load().collect()) == bag(EVERY_CLAIM)
    finally:
        spark.conf.unset("spark.sql.python.filterPushdown.enabled")


def test_replace_partitions_with_numeric_looking_values(spark, lake):
    df = spark.createDataFrame([(1, "123"), (2, "456")], "id int, run string")
    lake.publish("runs", df, partition_by=("run",))
    lake.replace_partitions("runs", spark.createDataFrame([(3, "123")], "id int, run string"),
                            "run", ["123"])
    assert sorted((r.id, r.run) for r in lake.read("runs").collect()) == [(2, "456"), (3, "123")]
    lake.replace_partitions("runs", spark.createDataFrame([], "id int, run string"), "run", ["456"])
    assert [(r.id, r.run) for r in lake.read("runs").collect()] == [(3, "123")]

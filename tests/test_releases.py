"""Releases published together, replays and jobs that are run again after a stop."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from strata.plans import  replay
from strata.releases import ReleaseRemoved, Releases
from tests.test_claims_job import CLAIMS, PARAMS, RAW


def folder_of(frame):
    return os.path.dirname(frame.inputFiles()[0].replace("file://", ""))


def test_old_releases_are_read_by_number_until_removed(spark, lake):
    releases, day = Releases(lake, "r"), dt.datetime(2025, 3, 1)
    for n in (1, 2, 3):
        assert releases.publish({"t": spark.range(n)}, day + dt.timedelta(days=n)) == n
    assert [releases.read("t", n).count() for n in (1, 2, 3)] == [1, 2, 3]
    assert releases.read("t").count() == 3
    failed = lake.stage("r_t", spark.range(9))  # written, never published
    first, second = folder_of(releases.read("t", 1)), folder_of(releases.read("t", 2))
    for _ in range(2):
        releases.expire(day + dt.timedelta(days=4), dt.timedelta(days=2))
        assert releases.removed() == {1}
    assert not os.path.exists(first) and os.path.exists(second)
    assert not os.path.exists(failed.path.replace("file:", ""))
    assert [releases.read("t", n).count() for n in (2, 3)] == [2, 3]
    with pytest.raises(ReleaseRemoved, match="release 1 of r"):
        releases.read("t", 1)


def test_replay_stopped_midway_neither_loses_nor_repeats(spark, lake, monkeypatch):
    policies = spark.createDataFrame([("P1",), ("P2",), ("P404",)], "policy_id string")
    replay.first_pass(lake, spark.createDataFrame(CLAIMS, RAW), policies.where("policy_id = 'P1'"), PARAMS)
    publish = lake.publish

    def stop(table, *args, **kwargs):
        if table == "claims_quarantine":
            raise RuntimeError("stopped")
        return publish(table, *args, **kwargs)

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(lake, "publish", stop)
        replay.replay_orphans(lake, policies, PARAMS.run_ts)
    released = replay.replay_orphans(lake, policies, PARAMS.run_ts)
    assert sorted(r.claim_id for r in released.collect()) == ["B2", "C3"]
    assert replay.replay_orphans(lake, policies, PARAMS.run_ts).count() == 0
    assert sorted(r.claim_id for r in lake.read("claims_processed").collect()) == ["B2", "C1", "C2", "C3"]
    assert [r.claim_id for r in lake.read("claims_quarantine").collect()] == ["B1"]

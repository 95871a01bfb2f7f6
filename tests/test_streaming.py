"""The stream jobs give the batch results, whatever the stops and restarts."""

from __future__ import annotations

import os
import shutil
from datetime import datetime, timedelta

import pytest

from cartcast.operators.activity import user_day_activity
from cartcast.sources.actions import export_paths, ingest_action_log
from cartcast.streaming.cart_alerts import abandoned_carts, read_cart_alerts, start_cart_alerts
from cartcast.streaming.daily_activity import current_daily_activity, settled_before, start_daily_activity
from cartcast.streaming.ingest import read_ingested_log, read_ingested_quarantine, start_action_ingest
from tests.compare import norm


def _bag(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def _arrive(sf_dir, landing, name):
    os.makedirs(landing, exist_ok=True)
    shutil.copy(export_paths(sf_dir)[name], os.path.join(landing, f"{name}.parquet"))


@pytest.mark.parametrize("restart_each_file", [True, False])
def test_stream_ingest_equals_batch_ingest(spark, sf_small, scratch_dir, restart_each_file):
    landing, ckpt = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "ckpt")
    log_dir, q_dir = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "q")
    names = list(export_paths(sf_small))
    if restart_each_file:
        for name in names:
            _arrive(sf_small, landing, name)
            start_action_ingest(spark, landing, log_dir, q_dir, ckpt).awaitTermination()
        # A restart with nothing new must not change the log.
        start_action_ingest(spark, landing, log_dir, q_dir, ckpt).awaitTermination()
    else:
        for name in names:
            _arrive(sf_small, landing, name)
        start_action_ingest(spark, landing, log_dir, q_dir, ckpt).awaitTermination()
    batch = ingest_action_log(
        spark, export_paths(sf_small), os.path.join(scratch_dir, "blog"), os.path.join(scratch_dir, "bq")
    )
    assert _bag(read_ingested_log(spark, log_dir)) == _bag(batch)
    bq = spark.read.parquet(os.path.join(scratch_dir, "bq"))
    assert _bag(read_ingested_quarantine(spark, q_dir).select(*bq.columns)) == _bag(bq)


def test_replayed_batch_is_not_doubled(spark, sf_small, scratch_dir):
    # A crash after a batch's write but before its commit replays it with the same id.
    landing, ckpt = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "ckpt")
    log_dir, q_dir = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "q")
    _arrive(sf_small, landing, "actions_2016_02")
    start_action_ingest(spark, landing, log_dir, q_dir, ckpt).awaitTermination()
    first = read_ingested_log(spark, log_dir).count()
    commits = os.path.join(ckpt, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    # Forget the last commit: the next start replays that batch.
    os.rename(os.path.join(commits, str(last)), os.path.join(scratch_dir, "forgotten_commit"))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.rename(crc, os.path.join(scratch_dir, "forgotten_commit.crc"))
    start_action_ingest(spark, landing, log_dir, q_dir, ckpt).awaitTermination()
    assert read_ingested_log(spark, log_dir).count() == first


def test_daily_activity_stream_equals_batch(spark, sf_small, scratch_dir):
    landing, ckpt, parts = (os.path.join(scratch_dir, d) for d in ("landing", "ckpt", "parts"))
    for name in export_paths(sf_small):
        _arrive(sf_small, landing, name)
        start_daily_activity(spark, landing, parts, ckpt).awaitTermination()
    from cartcast.sources.actions import load_action_log

    expected = user_day_activity(load_action_log(spark, sf_small))
    got = current_daily_activity(spark, parts)
    assert _bag(got.select(*expected.columns)) == _bag(expected)
    late = got.where("event_date < '2016-02-01'").count()
    assert late > 0
    assert datetime(2016, 1, 30).date() <= got.agg({"event_date": "min"}).first()[0]
    latest = got.agg({"event_date": "max"}).first()[0]
    assert settled_before(spark, parts, lateness_days=3) == latest - timedelta(days=3)


def test_exports_stored_as_folders_are_streamed_whole(spark, sf_small, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _arrive(sf_small, landing, "actions_2016_02")
    for name in ("actions_2016_03", "actions_2016_04"):
        spark.read.parquet(export_paths(sf_small)[name]).repartition(3).write.parquet(os.path.join(landing, f"{name}.parquet"))
    log_dir, q_dir, ckpt = (os.path.join(scratch_dir, d) for d in ("log", "q", "ckpt"))
    for _ in range(2):  # the second start finds nothing new
        start_action_ingest(spark, landing, log_dir, q_dir, ckpt, max_files_per_trigger=4).awaitTermination()
    batch = ingest_action_log(spark, export_paths(sf_small), os.path.join(scratch_dir, "blog"), os.path.join(scratch_dir, "bq"))
    assert _bag(read_ingested_log(spark, log_dir)) == _bag(batch)
    sources = {r["source"] for r in read_ingested_quarantine(spark, q_dir).select("source").distinct().collect()}
    assert sources <= set(export_paths(sf_small))


def test_alerts_do_not_depend_on_restarts(spark, sf_small, scratch_dir):
    paths = list(export_paths(sf_small).values())
    once, often = (os.path.join(scratch_dir, d) for d in ("once", "often"))
    start_cart_alerts(spark, f"{sf_small}/actions_*.parquet", f"{once}/store", f"{once}/progress").awaitTermination()
    written = set()
    for path in [*paths, paths[-1]]:  # the last start finds nothing new
        start_cart_alerts(spark, path, f"{often}/store", f"{often}/progress").awaitTermination()
        now = _bag(read_cart_alerts(spark, f"{often}/store"))
        assert written <= set(now) and len(now) == len(set(now))
        written = set(now)
    assert written and _bag(read_cart_alerts(spark, f"{once}/store")) == sorted(written, key=repr)


def test_what_ends_the_wait_for_a_cart(spark):
    # Made up for the test: one item per case, all carted at noon on the first.
    noon = datetime(2016, 4, 1, 12)
    later = {1: [], 2: [(4, 24)], 3: [(4, 23)], 4: [(3, 0)], 5: [(2, 0)], 6: [(2, 5)]}
    rows = [(7, item, noon + timedelta(hours=h), kind) for item, events in later.items() for kind, h in [(2, 0), *events]]
    found = abandoned_carts(spark.createDataFrame(rows, "user_id bigint, sku_id bigint, time timestamp_ntz, type int")).collect()
    assert sorted((r.sku_id, r.cart_time) for r in found) == [(1, noon), (2, noon), (5, noon), (6, noon + timedelta(hours=5))]

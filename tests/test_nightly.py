"""The nightly forecast: reruns, single runs and later actions change no night, and what each night writes."""

from __future__ import annotations

import csv
import glob
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cartcast import queries
from cartcast.config import FORECAST_MODEL
from cartcast.plans import nightly
from cartcast.plans.features import counts_to_keep, user_features_at
from cartcast.plans.nightly import forecast_night, nightly_selections, run_nights, start_log
from cartcast.sources.actions import load_action_log, read_clean_log
from cartcast.sources.profiles import profiles_path, read_profiles

FIRST, SECOND = date(2016, 4, 12), date(2016, 4, 13)
NEW = FIRST - timedelta(days=1)
QUICK = replace(FORECAST_MODEL, max_iter=2)


def _submission(store: str, night: date) -> list[list[str]]:
    (path,) = glob.glob(f"{store}/submissions/{night}/*.csv")
    with open(path) as lines:
        return list(csv.reader(lines))


def test_nights_depend_on_their_past_alone(spark, sf_small, scratch_dir):
    log, profiles = load_action_log(spark, sf_small), read_profiles(spark, profiles_path(sf_small))
    whole, single = f"{scratch_dir}/whole", f"{scratch_dir}/single"
    start_log(log, whole, NEW)
    both = run_nights(spark, whole, log, profiles, [SECOND, FIRST], NEW, 50, QUICK).collect()
    assert {r.night for r in both} == {FIRST, SECOND}
    assert read_clean_log(spark, f"{whole}/log").count() == log.where(F.col("time") < F.lit(datetime(2016, 4, 13))).count()

    forecast_night(spark, whole, profiles, FIRST, 50, QUICK)  # again, now that the log holds a later day
    assert sorted(nightly_selections(spark, whole).collect()) == sorted(both)

    start_log(log, single, NEW)
    until_first = log.where(F.col("time") < F.lit(datetime(2016, 4, 12)))
    one = run_nights(spark, single, until_first, profiles, [FIRST], NEW, 50, QUICK).collect()
    assert sorted(one) == sorted(r for r in both if r.night == FIRST)
    assert sorted(run_nights(spark, single, log, profiles, [SECOND], FIRST, 50, QUICK).collect()) == sorted(both)


def test_a_night_does_not_read_the_log_again(spark, golden_log, golden_profiles, scratch_dir, monkeypatch):
    start_log(golden_log, scratch_dir, FIRST)
    monkeypatch.setattr(nightly, "read_clean_log", lambda *_: pytest.fail("the log was read"))
    forecast_night(spark, scratch_dir, golden_profiles, FIRST, 50, QUICK)
    assert nightly_selections(spark, scratch_dir).count() > 0


def test_kept_counts_give_the_features_of_the_log(golden_log):
    cutoffs = [datetime(2016, 4, 11), datetime(2016, 4, 9), datetime(2016, 2, 3)]
    kept = user_features_at(counts_to_keep(golden_log), cutoffs)
    expected = user_features_at(golden_log, cutoffs)
    assert sorted(map(str, kept.collect())) == sorted(map(str, expected.collect()))


def test_a_night_without_both_labels_selects_nobody(spark, golden_log, golden_profiles, scratch_dir):
    start_log(golden_log.where("type != 4"), scratch_dir, NEW)
    rows = run_nights(spark, scratch_dir, golden_log.where("type != 4"), golden_profiles, [FIRST], NEW)
    assert rows.count() == 0
    assert _submission(scratch_dir, FIRST) in ([], [["user_id", "sku_id"]])


def test_five_nights_over_the_live_feed(spark, sf_small, monkeypatch):
    stores = []
    run_store = queries._run_store
    monkeypatch.setattr(queries, "_run_store", lambda *a: stores.append(run_store(*a)) or stores[-1])
    rows = queries.nightly_forecast(spark, sf_small).collect()
    nights = sorted({r.night for r in rows})
    assert nights and set(nights) <= {FIRST + timedelta(days=i) for i in range(5)}
    chosen = {n: sorted((r for r in rows if r.night == n), key=lambda r: r.place) for n in nights}
    for night, users in chosen.items():
        assert [r.place for r in users] == list(range(1, min(1000, users[0].population) + 1))
        assert users == sorted(users, key=lambda r: (-r.prob, r.user_id)) and 0 <= users[-1].prob <= users[0].prob <= 1
        before = {r.user_id for r in chosen.get(night - timedelta(days=1), [])}
        assert all(r.is_new == (r.user_id not in before) for r in users)
        store = next(s for s in stores if "/nightly/" in s)
        assert _submission(store, night) == [["user_id", "sku_id"], *([str(r.user_id), "-1"] for r in users)]

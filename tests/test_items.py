"""The item forecast: candidates, ties, the measure, and that nothing from the cutoff on is known."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cartcast import queries
from cartcast.config import BACKTEST_MODEL
from cartcast.plans.items import best_items, candidate_pairs, f12_score, pair_features, score_pairs
from cartcast.plans.model import SingleClassError

CUTOFF = datetime(2016, 4, 11)


def test_features_of_pairs_do_not_know_the_future(spark, golden_log):
    past = golden_log.where(F.col("time") < F.lit(CUTOFF))
    rows = {(r.user_id, r.sku_id): r for r in candidate_pairs(golden_log, CUTOFF).collect()}
    assert rows == {(r.user_id, r.sku_id): r for r in candidate_pairs(past, CUTOFF).collect()}
    assert set(rows) == {(1, 10), (1, 11), (2, 10), (3, 12)}
    pair = rows[1, 11]
    assert (pair.type_1, pair.type_6, pair.last_1_days, pair.hours_since, pair.user_items, pair.item_users) == (1, 2, 3, 4, 2, 1)
    assert all(r[name] is not None for r in rows.values() for name in pair_features())


def test_best_items_and_their_measure(spark, golden_log):
    when = datetime(2016, 4, 10)
    pairs = spark.createDataFrame([(1, 11, 0.5, when), (1, 10, 0.5, when), (4, 12, 0.1, when), (4, 9, 0.9, CUTOFF)], "user_id long, sku_id long, prob double, last_time timestamp_ntz")
    selected = spark.createDataFrame([(1,), (4,), (7,)], "user_id long")
    assert sorted(map(tuple, best_items(selected, pairs).collect()), key=str) == [(1, 10, 0.5), (4, 9, 0.9), (7, -1, None)]
    row = f12_score(golden_log, selected, pairs, CUTOFF).first()
    assert (row.predicted, row.actual_pairs, row.pair_hits, row.last_item_hits) == (3, 2, 1, 1)
    assert row.f12 == pytest.approx(5 / 3 / 2 / (2 / 2 + 3 / 3))


def test_training_needs_both_labels(golden_log):
    with pytest.raises(SingleClassError):
        score_pairs(golden_log.where("type != 4"), CUTOFF, CUTOFF, BACKTEST_MODEL)

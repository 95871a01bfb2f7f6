"""Running sums, the selection curve and single-feature AUC against plain Python, and the feature history's laws."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cartcast import queries
from cartcast.operators.evaluation import feature_auc, selection_curve
from cartcast.operators.ordering import with_running_sums
from cartcast.plans.datasets import feature_history, model_table, named_features


def test_running_sums_over_many_ranges(spark):
    rng = random.Random(2)
    rows = [(i, rng.randrange(5), rng.choice([None, 0, 1, 3])) for i in range(500)]
    found = {r.id: (r.place, r.total) for r in with_running_sums(spark.createDataFrame(rows, "id int, a int, n int").withColumn("one", F.lit(1)), [F.desc("a"), "id"], {"place": "one", "total": "n"}).collect()}
    total = 0
    for place, (i, _, n) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])), 1):
        total += n or 0
        assert found[i] == (place, total)


def test_curve_without_buyers_or_scores(spark):
    scores, none = spark.createDataFrame([(1, 0.5), (2, 0.5)], "user_id long, prob double"), spark.createDataFrame([], "user_id long, prob double")
    assert [(r.k, r.user_id, r.hits, r.precision, r.recall, r.f11, r.best) for r in selection_curve(scores, none).orderBy("k").collect()] == [(1, 1, 0, 0, 0, 0, True), (2, 2, 0, 0, 0, 0, False)]
    assert selection_curve(none, scores).collect() == []


def plain_auc(rows, i):
    buyers, others = ([round(r[i], 9) for r in rows if r[0] == y and r[i] is not None] for y in (1, 0))
    wins = sum((b > o) + (b == o) / 2 for b in buyers for o in others)
    return len(buyers), len(others), wins / len(buyers) / len(others) if buyers and others else None


def test_auc_equals_all_pairs(spark):
    rng, inf = random.Random(4), float("inf")
    rows = [(int(rng.random() < 0.3), rng.choice([None, inf, 1.0, 1 + 1e-12, -2.0, 0.0, -0.0]), rng.random(), None, 5.0) for _ in range(150)]
    found = {r.feature: (r.buyers, r.others, r.auc) for r in feature_auc(spark.createDataFrame(rows, "label int, a double, b double, c double, d double"), ["b", "a", "d", "c"]).collect()}
    assert found == {name: pytest.approx(plain_auc(rows, i + 1)) for i, name in enumerate("abcd")}


def test_auc_of_the_training_table(spark, sf_small):
    found = {r.feature: r for r in queries.feature_auc(spark, sf_small).collect()}
    table = queries.training_set(spark, sf_small).collect()
    names = [p["name"] for p in table[0].features]
    assert set(found) == set(names) and len(found) == 206
    for i, name in enumerate(names):
        assert (found[name].buyers, found[name].others, found[name].auc) == pytest.approx(plain_auc([(r.label, r.features[i]["value"]) for r in table], 1)), name


def test_history_holds_the_table_of_each_cutoff(spark, golden_log, golden_profiles):
    cutoffs = [datetime(2016, 4, 11) - timedelta(days=5 * i) for i in range(3)]
    history = feature_history(golden_log, golden_profiles, cutoffs)
    for cutoff in cutoffs:
        mine = history.where(F.col("cutoff") == F.lit(cutoff.date())).drop("cutoff")
        alone = named_features(model_table(golden_log, golden_profiles, cutoff))
        assert sorted(map(repr, mine.select(*alone.columns).collect())) == sorted(map(repr, alone.collect()))

"""Hand-computed values on the golden log: window edges, NULL versus 0, ratios and selection."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from cartcast.config import model_feature_names
from cartcast.plans import datasets as ds
from cartcast.plans.features import Blocks, user_features
from cartcast.plans.model import class_weights
from tests.conftest import GOLDEN_CUTOFF, LOG_SCHEMA, parse_rows

T = GOLDEN_CUTOFF
INF = math.inf

# Expected values per user (1, 2, 3); None is NULL.
EXPECTED = {
    "user_action_1": (2, 0, 0),
    "user_action_4": (1, 0, 1),
    "user_action_6": (2, 0, 0),
    "user_action_1_ratio": (0.5, None, INF),
    "user_action_5_ratio": (INF, 0.0, INF),
    "user_active_days": (4, 2, 1),
    "user_buy_days": (1, None, 1),
    "user_active_last": (4, 0, 720),
    "user_buy_last": (60, None, 720),
    "user_action_6_avg": (1.0, 0.0, 0.0),
    "user_action_6_max": (2, 0, 0),
    "user_action_6_min": (0, 0, 0),
    "user_action_6_var": (2.0, None, None),
    "user_action_sum_avg": (3.0, 2.0, 1.0),
    "user_action_sum_var": (0.0, None, None),
    "user_all_cate_active_days": (4, 2, 1),
    "user_all_cate_buy_days": (2, None, 1),
    "user_all_cate_active_last": (0, 0, 720),
    "1_day_user_action_6": (2, 0, None),
    "1_day_user_active_hours": (2, 1, None),
    "1_day_user_product_nums": (1, 1, None),
    "2_day_user_buy_days": (None, None, None),
    "5_day_user_action_2": (1, 0, None),
    "5_day_user_active_days": (3, 2, None),
    "5_day_user_action_sum_avg": (2.5, 2.0, None),
    "5_day_user_action_sum_var": (0.5, None, None),
    "30_day_user_action_4": (1, 0, 1),
    "4_h_user_action_1": (0, 0, None),
    "4_h_user_action_6": (2, 0, None),
    "16_h_user_action_1": (1, 0, None),
    "16_h_user_active_hours": (2, 1, None),
}


@pytest.fixture(scope="module")
def features(golden_log):
    rows = user_features(golden_log, T, blocks=Blocks(label=True)).orderBy("user_id").collect()
    return {r["user_id"]: r for r in rows}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_feature_values(features, name):
    got = tuple(features[u][name] for u in (1, 2, 3))
    assert got == EXPECTED[name]


def test_population_and_labels(features, golden_log):
    assert sorted(u for u, r in features.items() if r["in_population"]) == [1, 2, 3]
    assert {u: r["label"] for u, r in features.items() if r["in_population"]} == {1: 1, 2: 0, 3: 0}
    assert sorted(r[0] for r in ds.population(golden_log, T).collect()) == [1, 2, 3]
    from cartcast.config import Config

    assert sorted(r[0] for r in ds.population(golden_log, T, Config(population_days=5)).collect()) == [1, 2]
    assert sorted(r[0] for r in ds.purchase_labels(golden_log, T).collect()) == [1, 4]
    truth = ds.purchase_truth(golden_log, T, T + timedelta(days=5))
    assert sorted(r[0] for r in truth.collect()) == [1, 4, 4]


def test_item_outside_window_changes_only_lifetime(spark, golden_log):
    extra = spark.createDataFrame(parse_rows("1,13,2016-02-15 12:00:00,1,8"), LOG_SCHEMA)
    before = user_features(golden_log, T).where("user_id = 1").first().asDict()
    after = user_features(golden_log.unionByName(extra), T).where("user_id = 1").first().asDict()
    assert after["user_action_sum_avg"] == pytest.approx(7 / 3)
    changed = {k for k in before if before[k] != after[k]}
    assert changed and all(not k[0].isdigit() for k in changed)


def test_training_table(golden_log, golden_profiles):
    table = ds.model_table(golden_log, golden_profiles, T).orderBy("user_id").collect()
    assert [r["user_id"] for r in table] == [1, 2, 3]
    assert table[0].asDict().keys() - {"user_id", "label"} == set(model_feature_names())
    one, two, three = (r.asDict() for r in table)
    assert (one["age_3"], one["user_lv_cd_5"], one["age_0"]) == (1, 1, 0)
    assert sum(two[f"age_{i}"] for i in range(7)) == 0 and two["user_lv_cd_1"] == 1
    assert all(three[c] is None for c in three if c.startswith(("age_", "user_lv_cd_")))
    assert "sex_0" not in one


def test_profile_codes(golden_profiles):
    rows = {r["user_id"]: r for r in ds.profile_features(golden_profiles).collect()}
    assert (rows[4]["age_0"], rows[4]["sex_2"], rows[4]["user_lv_cd_3"]) == (1, 1, 1)
    assert (rows[5]["age_6"], rows[5]["sex_1"], rows[5]["user_lv_cd_2"]) == (1, 1, 1)
    assert sum(v for k, v in rows[2].asDict().items() if k.startswith(("age_", "sex_"))) == 0


def test_class_weights(golden_log, golden_profiles):
    table = ds.model_table(golden_log, golden_profiles, T)
    weights = {r["user_id"]: r["weight"] for r in class_weights(table).collect()}
    assert weights == {1: 2 / 16 / 1, 2: 1.0, 3: 1.0}


def test_cutoff_must_be_midnight(golden_log):
    with pytest.raises(ValueError):
        user_features(golden_log, datetime(2016, 4, 11, 6))


def test_feature_vectors_keep_nan_and_infinity(golden_log, golden_profiles):
    table = ds.model_table(golden_log, golden_profiles, T)
    rows = {r["user_id"]: r for r in ds.feature_arrays(table).collect()}
    names = model_feature_names()
    three = dict(zip(names, rows[3]["features"]))
    assert len(rows[3]["features"]) == 206
    assert three["user_action_1_ratio"] == math.inf
    assert math.isnan(three["1_day_user_action_1"]) and math.isnan(three["age_0"])
    assert three["30_day_user_action_4"] == 1.0


def test_sentinel_stage_gives_finite_values(golden_log, golden_profiles):
    from cartcast.plans.model import LARGE, MISSING, filled_names, sentinel_fill

    table = ds.model_table(golden_log, golden_profiles, T)
    filled = sentinel_fill().transform(table)
    row = {r["user_id"]: r for r in filled.collect()}[3]
    names = model_feature_names()
    by_name = dict(zip(names, (row[f] for f in filled_names())))
    assert by_name["user_action_1_ratio"] == LARGE
    assert by_name["1_day_user_action_1"] == MISSING
    assert all(math.isfinite(v) for v in by_name.values())
    two = {r["user_id"]: r for r in filled.collect()}[2]
    assert dict(zip(names, (two[f] for f in filled_names())))["user_buy_last"] == LARGE

"""Laws of the feature plan on the small tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cartcast.config import DEFAULT, Config, block_columns, model_feature_names
from cartcast.plans import datasets as ds
from cartcast.plans.features import Blocks, user_features
from cartcast.sources.actions import load_action_log
from cartcast.sources.profiles import profiles_path, read_profiles
from tests.compare import norm

T = datetime(2016, 4, 11)


@pytest.fixture(scope="module")
def log(spark, sf_small):
    cached = load_action_log(spark, sf_small).cache()
    yield cached
    cached.unpersist()


def _rows(df, key=("user_id",)):
    return {tuple(r[k] for k in key): tuple(norm(x) for x in r) for r in df.collect()}


def test_events_after_cutoff_change_no_feature(log):
    cols = ["user_id", *[c for c in user_features(log, T).columns if c != "in_population"]]
    full = user_features(log, T).select(*cols)
    cut = user_features(log.where(F.col("time") < F.lit("2016-04-11 00:00:00").cast("timestamp_ntz")), T)
    assert _rows(full) == _rows(cut.select(*cols))


def test_counts_never_fall_as_windows_widen(log):
    feats = user_features(log, T).collect()
    days = sorted(DEFAULT.day_windows)
    hours = sorted(DEFAULT.hour_windows)
    for r in feats:
        for t in DEFAULT.action_types:
            seq = [r[f"{n}_day_user_action_{t}"] or 0 for n in days]
            assert seq == sorted(seq)
            hseq = [r[f"{n}_h_user_action_{t}"] or 0 for n in hours] + [r[f"1_day_user_action_{t}"] or 0]
            assert hseq == sorted(hseq)


@pytest.mark.parametrize("span", ["1_day", "5_day", "21_day", "30_day", "4_h", "16_h"])
def test_fused_equals_single_window(log, span):
    n, unit = span.split("_")
    n = int(n)
    if unit == "h":
        one = Config(hour_windows=(n,))
        blocks = Blocks(day_windows=False, lifetime=False, all_category=False)
    else:
        one = Config(day_windows=tuple(sorted({1, n})), detailed_day_windows=(n,) if n in (5, 30) else ())
        blocks = Blocks(hour_windows=False, lifetime=False, all_category=False)
    cols = ["user_id"] + [f"{span}_user_{c}" for c in block_columns(span, DEFAULT)]
    active = F.col(f"{span}_user_action_1").isNotNull()
    fused = user_features(log, T).where(active).select(*cols)
    single = user_features(log, T, one, blocks).where(active).select(*cols)
    assert fused.count() > 0
    assert _rows(fused) == _rows(single)


def test_row_order_and_partitioning_do_not_matter(log):
    shuffled = log.repartition(7, "sku_id").sortWithinPartitions(F.rand(3))
    assert _rows(user_features(log, T)) == _rows(user_features(shuffled, T))


def test_training_and_scoring_schemas_match(spark, sf_small, log):
    profiles = read_profiles(spark, profiles_path(sf_small))
    train = ds.model_table(log, profiles, T, labelled=True)
    score = ds.model_table(log, profiles, T + timedelta(days=5), labelled=False)
    assert train.columns[:-1] == score.columns == ["user_id", *model_feature_names()]
    assert len(model_feature_names()) == 206
    assert [f.dataType for f in train.schema.fields[:-1]] == [f.dataType for f in score.schema.fields]

"""The comparison and feature-profile reports."""

from __future__ import annotations

import math
from datetime import datetime

import pandas as pd
import pytest

from cartcast.config import model_feature_names
from cartcast.plans import datasets as ds
from cartcast.plans.jobs import compare_with_baseline

TRAIN_AT = datetime(2016, 4, 11)
SCORE_AT = datetime(2016, 4, 16)


def test_feature_profile_matches_a_direct_count(golden_log, golden_profiles):
    train = ds.model_table(golden_log, golden_profiles, TRAIN_AT)
    score = ds.model_table(golden_log, golden_profiles, SCORE_AT, labelled=False)
    got = {(r["table"], r["feature"]): r for r in ds.feature_profile({"training": train, "scoring": score}).collect()}
    assert len(got) == 2 * len(model_feature_names())
    for label, table in (("training", train), ("scoring", score)):
        frame = table.toPandas()
        for name in model_feature_names():
            col = pd.to_numeric(frame[name], errors="coerce").astype(float)
            finite = col[~col.isna() & ~col.isin([math.inf, -math.inf])]
            row = got[(label, name)]
            assert row["rows"] == len(col)
            assert row["non_null"] == int(col.notna().sum())
            assert row["infinite"] == int(col.isin([math.inf, -math.inf]).sum())
            if len(finite):
                assert row["mean"] == pytest.approx(finite.mean())
                assert (row["min"], row["max"]) == (finite.min(), finite.max())
            else:
                assert row["mean"] is None and row["min"] is None

"""Item features do not depend on the size of the ids or on how many windows and cutoffs share a plan."""

from dataclasses import replace
from datetime import timedelta

import pytest

from cartcast.config import DEFAULT
from cartcast.plans.features import Blocks, user_features, user_features_at
from tests.compare import spark_rows
from tests.conftest import GOLDEN_CUTOFF

OTHER_CUTOFF = GOLDEN_CUTOFF + timedelta(days=5)


@pytest.mark.parametrize("offset", [2**47, 2**62, -(2**62)])
def test_item_features_for_ids_of_any_size(spark, golden_log, offset):
    moved = golden_log.selectExpr("user_id", f"sku_id + {offset}L AS sku_id", "time", "type", "cate")
    assert spark_rows(user_features(moved, GOLDEN_CUTOFF)) == spark_rows(user_features(golden_log, GOLDEN_CUTOFF))


def test_two_cutoffs_with_eight_detailed_windows(spark, golden_log):
    cfg = replace(DEFAULT, detailed_day_windows=tuple(sorted(DEFAULT.day_windows))[1:])
    both = user_features_at(golden_log, [GOLDEN_CUTOFF, OTHER_CUTOFF], cfg, Blocks())
    for cutoff in (GOLDEN_CUTOFF, OTHER_CUTOFF):
        alone = user_features(golden_log, cutoff, cfg)
        assert spark_rows(both.where(f"cutoff = DATE'{cutoff.date()}'").drop("cutoff")) == spark_rows(alone)

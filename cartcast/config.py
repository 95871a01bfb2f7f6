"""Settings of the purchase-propensity jobs.

Everything the jobs would otherwise hard-code lives in one frozen object, so a
run is a function of its inputs and this configuration.  The defaults describe
the e-commerce behaviour logs the library was built for: category 8 is the
target category, action type 4 is a purchase, history starts on 2016-02-01 and
the model predicts purchases in the five days after a cutoff.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta


# Age-band labels of the profile table and their ordinal codes, in code order.
AGE_BANDS = ("-1", "15岁以下", "16-25岁", "26-35岁", "36-45岁", "46-55岁", "56岁以上")

# Action types: 1 browse, 2 add to cart, 3 remove from cart, 4 purchase, 5 follow, 6 click.
ACTION_TYPES = (1, 2, 3, 4, 5, 6)


@dataclass(frozen=True)
class Config:
    """Parameters shared by the feature, dataset and model jobs."""

    scope_category: int = 8
    purchase_type: int = 4
    action_types: tuple[int, ...] = ACTION_TYPES
    # Types whose count divides the purchase count in the conversion ratios.
    ratio_types: tuple[int, ...] = (1, 2, 5, 6)
    # Day windows [T - n days, T); the detailed ones also carry per-item statistics.
    day_windows: tuple[int, ...] = (1, 2, 3, 5, 7, 10, 15, 21, 30)
    detailed_day_windows: tuple[int, ...] = (5, 30)
    # Hour windows [T - n hours, T); each must fit in the last day.
    hour_windows: tuple[int, ...] = (4, 8, 16)
    history_start: datetime = datetime(2016, 2, 1)
    population_days: int = 30
    horizon_days: int = 5
    # Positives weigh 1 / class_ratio of the negatives in total.
    class_ratio: float = 16.0
    age_bands: tuple[str, ...] = AGE_BANDS
    sex_values: tuple[int, ...] = (0, 1, 2)
    level_values: tuple[int, ...] = (1, 2, 3, 4, 5)
    # Profile groups that are computed but left out of the model's features.
    dropped_profile_groups: tuple[str, ...] = ("sex",)

    def __post_init__(self) -> None:
        if any(n < 1 or n > 24 for n in self.hour_windows):
            raise ValueError("hour windows must lie within the last day (1 to 24 hours)")
        if not set(self.detailed_day_windows) <= set(self.day_windows):
            raise ValueError("detailed day windows must be day windows")
        if 1 not in self.day_windows:
            raise ValueError("the last-day window (1 day) is required")
        if self.purchase_type not in self.action_types:
            raise ValueError("the purchase type must be an action type")


DEFAULT = Config()

# Cutoffs of the program's two runs: the forecast trains at TRAIN_CUTOFF and
# scores at FORECAST_CUTOFF; the backtest trains at BACKTEST_TRAIN_CUTOFF and
# scores at BACKTEST_CUTOFF, evaluating the five days after it.
TRAIN_CUTOFF = datetime(2016, 4, 11)
FORECAST_CUTOFF = datetime(2016, 4, 16)
BACKTEST_TRAIN_CUTOFF = datetime(2016, 4, 4)
BACKTEST_CUTOFF = datetime(2016, 4, 9)
FORECAST_TOP_K = 1000
BACKTEST_TOP_K = 710


@dataclass(frozen=True)
class ModelParams:
    """Boosted-tree settings: depth and minimum child weight of each run."""

    max_depth: int = 3
    min_child_weight: float = 4.0
    seed: int = 0
    max_iter: int = 20
    step_size: float = 0.1
    extra: dict = field(default_factory=dict)


FORECAST_MODEL = ModelParams(max_depth=3, min_child_weight=4.0)
BACKTEST_MODEL = ModelParams(max_depth=5, min_child_weight=6.0)


def require_midnight(cutoff: datetime) -> datetime:
    """Validate a cutoff: the day-grain plan is exact only at midnight."""
    if (cutoff.hour, cutoff.minute, cutoff.second, cutoff.microsecond) != (0, 0, 0, 0):
        raise ValueError(f"cutoff {cutoff} must be a midnight")
    return cutoff


def days_before(cutoff: datetime, n: int) -> datetime:
    return cutoff - timedelta(days=n)


def hours_before(cutoff: datetime, n: int) -> datetime:
    return cutoff - timedelta(hours=n)


def days_after(cutoff: datetime, n: int) -> datetime:
    return cutoff + timedelta(days=n)


# ---------------------------------------------------------------------------
# Feature names
# ---------------------------------------------------------------------------

ITEM_MEASURES_SUFFIX = ("avg", "max", "min", "var")


def item_measures(cfg: Config = DEFAULT) -> list[str]:
    """The per-item counts that item statistics range over: each type, then the sum."""
    return [str(t) for t in cfg.action_types] + ["sum"]


def item_stat_columns(cfg: Config = DEFAULT, prefix: str = "action") -> list[str]:
    """`action_{m}_{s}` for each statistic s, each measure m in turn."""
    return [f"{prefix}_{m}_{s}" for s in ITEM_MEASURES_SUFFIX for m in item_measures(cfg)]


def span_names(cfg: Config = DEFAULT) -> list[str]:
    """Window labels in model order: day windows ascending, then hour windows."""
    return [f"{n}_day" for n in sorted(cfg.day_windows)] + [f"{n}_h" for n in sorted(cfg.hour_windows)]


def block_columns(span: str, cfg: Config = DEFAULT) -> list[str]:
    """Columns of one window block, without the `{span}_user_` prefix."""
    counts = [f"action_{t}" for t in cfg.action_types]
    n, unit = span.split("_")
    if unit == "h":
        return counts + ["active_hours"]
    if int(n) == 1:
        return counts + ["active_hours", "product_nums"]
    if int(n) in cfg.detailed_day_windows:
        return counts + item_stat_columns(cfg) + ["active_days", "buy_days"]
    return counts + ["active_days", "buy_days"]


def window_feature_names(cfg: Config = DEFAULT) -> list[str]:
    return [f"{span}_user_{c}" for span in span_names(cfg) for c in block_columns(span, cfg)]


def profile_feature_names(cfg: Config = DEFAULT, include_dropped: bool = False) -> list[str]:
    groups = {
        "age": [f"age_{i}" for i in range(len(cfg.age_bands))],
        "sex": [f"sex_{v}" for v in cfg.sex_values],
        "user_lv_cd": [f"user_lv_cd_{v}" for v in cfg.level_values],
    }
    return [
        name
        for group, names in groups.items()
        if include_dropped or group not in cfg.dropped_profile_groups
        for name in names
    ]


def lifetime_feature_names(cfg: Config = DEFAULT) -> list[str]:
    return (
        [f"user_action_{t}" for t in cfg.action_types]
        + [f"user_action_{t}_ratio" for t in cfg.ratio_types]
        + ["user_active_days", "user_buy_days", "user_active_last", "user_buy_last"]
        + item_stat_columns(cfg, prefix="user_action")
    )


ALL_CATEGORY_FEATURES = ["user_all_cate_active_days", "user_all_cate_buy_days", "user_all_cate_active_last"]


def model_feature_names(cfg: Config = DEFAULT) -> list[str]:
    """The model's features in matrix order: windows, profile, lifetime, all categories."""
    return (
        window_feature_names(cfg)
        + profile_feature_names(cfg)
        + lifetime_feature_names(cfg)
        + ALL_CATEGORY_FEATURES
    )


def feature_type(name: str) -> str:
    """Spark SQL type of a model feature: means, variances and ratios are doubles,
    profile indicators ints, and counts, days, hours and recencies bigints."""
    if name.endswith(("_avg", "_var", "_ratio")):
        return "double"
    if name.startswith(("age_", "sex_", "user_lv_cd_")):
        return "int"
    return "bigint"

"""DuckDB SQL stating what each job of `cartcast.queries` returns, by job name.

The statements read the raw tables registered as views under their own names.
Jobs whose output depends on a trained model or on a sketch's estimate have no
entry: their results are checked by properties instead.
"""

from cartcast.operators import oracle_sql as ops
from cartcast.plans import oracle_sql as plans
from cartcast.sources import oracle_sql as sources

ORACLE_SQL: dict[str, str] = {
    "slice_scope": ops.SLICE_SCOPE,
    "slice_all_categories": ops.SLICE_ALL_CATEGORIES,
    "filter_purchases": ops.FILTER_PURCHASES,
    "distinct_users": ops.DISTINCT_USERS,
    "action_counts": ops.ACTION_COUNTS,
    "item_action_counts": ops.ITEM_ACTION_COUNTS,
    "item_count_mean": ops.ITEM_COUNT_MEAN,
    "item_count_max": ops.ITEM_COUNT_MAX,
    "item_count_min": ops.ITEM_COUNT_MIN,
    "item_count_variance": ops.ITEM_COUNT_VARIANCE,
    "active_days": ops.ACTIVE_DAYS,
    "buy_days": ops.BUY_DAYS,
    "active_hours": ops.ACTIVE_HOURS,
    "distinct_items": ops.DISTINCT_ITEMS,
    "latest_event": ops.LATEST_EVENT,
    "activity_recency": ops.ACTIVITY_RECENCY,
    "purchase_recency": ops.PURCHASE_RECENCY,
    "conversion_ratios": ops.CONVERSION_RATIOS,
    "user_day_activity": ops.USER_DAY_ACTIVITY,
    "lifetime_features": plans.LIFETIME_FEATURES,
    "all_category_features": plans.ALL_CATEGORY_FEATURES_SQL,
    "day_window_features": plans.DAY_WINDOW_FEATURES,
    "last_day_features": plans.LAST_DAY_FEATURES,
    "hour_window_features": plans.HOUR_WINDOW_FEATURES,
    "day_window_item_features": plans.DAY_WINDOW_ITEM_FEATURES,
    "multi_window_features": plans.MULTI_WINDOW_FEATURES,
    "population": plans.POPULATION,
    "purchase_labels": plans.PURCHASE_LABELS,
    "purchase_truth": plans.PURCHASE_TRUTH,
    "attach_labels": plans.ATTACH_LABELS,
    "class_counts": plans.CLASS_COUNTS,
    "class_weights": plans.CLASS_WEIGHTS,
    "recode_age": plans.RECODE_AGE,
    "profile_features": plans.PROFILE_FEATURES,
    "five_day_slice": plans.FIVE_DAY_SLICE,
    "training_set": plans.TRAINING_SET,
    "scoring_set": plans.SCORING_SET,
    "backtest_training_set": plans.BACKTEST_TRAINING_SET,
    "backtest_scoring_set": plans.BACKTEST_SCORING_SET,
    "stage_counts": plans.STAGE_COUNTS,
    "population_coverage": plans.POPULATION_COVERAGE,
    "user_sessions": ops.USER_SESSIONS,
    "purchase_paths": ops.PURCHASE_PATHS,
    "related_items": ops.RELATED_ITEMS,
    "audit_exports": sources.EXPORT_AUDIT,
    "ingest_action_log": sources.CLEAN_LOG,
    "ingest_live_actions": sources.LIVE_ACTIONS,
    "live_buyer_alerts": sources.CART_ALERTS,
    "stream_ingest_actions": sources.CLEAN_LOG,
    "ingest_user_profiles": sources.PROFILES,
    "materialize_scope": sources.SCOPED_LOG,
    "snapshot_table": sources.TRUTH_SNAPSHOT,
    "streaming_daily_activity": ops.USER_DAY_ACTIVITY,
}

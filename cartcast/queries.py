"""Ready-to-run jobs over a data folder.

Each function takes a SparkSession and a folder holding the monthly action
exports (`actions_2016_02.parquet`, `actions_2016_03.parquet`,
`actions_2016_04.parquet`) and the profile table (`users.parquet`), and returns
a DataFrame.  They run the library at the program's own dates: the forecast
trains at 2016-04-11 and scores at 2016-04-16; the backtest trains at
2016-04-04 and scores at 2016-04-09.  Jobs that store tables write them under
the shared folder named by `spark.checkpoint.dir`.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.config import (
    ALL_CATEGORY_FEATURES,
    BACKTEST_CUTOFF,
    BACKTEST_MODEL,
    BACKTEST_TOP_K,
    BACKTEST_TRAIN_CUTOFF,
    DEFAULT,
    FORECAST_CUTOFF,
    FORECAST_MODEL,
    FORECAST_TOP_K,
    TRAIN_CUTOFF,
    Config,
    block_columns,
    item_stat_columns,
    lifetime_feature_names,
    model_feature_names,
    span_names,
)
from cartcast.operators import aggregates as agg
from cartcast.operators.activity import approx_daily_active_users as _approx_dau
from cartcast.operators.activity import user_day_activity as _user_day_activity
from cartcast.operators import journeys
from cartcast.operators.evaluation import feature_auc as _feature_auc
from cartcast.operators.evaluation import selection_curve as _selection_curve
from cartcast.operators.slices import filter_purchases as _filter_purchases
from cartcast.operators.slices import slice_all_categories as _slice_all_categories
from cartcast.operators.slices import slice_scope as _slice_scope
from cartcast.plans import datasets as ds
from cartcast.plans import items
from cartcast.plans import jobs
from cartcast.plans import model as mdl
from cartcast.plans import nightly
from cartcast.plans.features import Blocks, user_features
from cartcast.sources.actions import (
    export_paths,
    ingest_action_log as _ingest_action_log,
    load_action_log,
)
from cartcast.sources.actions import materialize_scope as _materialize_scope
from cartcast.sources.audit import audit_exports as _audit_exports
from cartcast.sources.live_feed import live_actions, merge_delivery
from cartcast.sources.profiles import ingest_user_profiles as _ingest_user_profiles
from cartcast.sources.profiles import profiles_path, read_profiles
from cartcast.sources.snapshots import read_snapshot, replace_window
from cartcast.streaming.cart_alerts import read_cart_alerts, start_cart_alerts
from cartcast.streaming.daily_activity import current_daily_activity, start_daily_activity
from cartcast.streaming.ingest import read_ingested_log, start_action_ingest

T = TRAIN_CUTOFF

_NO_BLOCKS = Blocks(day_windows=False, hour_windows=False, lifetime=False, all_category=False, population=False)
LIFETIME_ONLY = replace(_NO_BLOCKS, lifetime=True)
ALL_CATEGORY_ONLY = replace(_NO_BLOCKS, all_category=True)
DAY_WINDOWS_ONLY = replace(_NO_BLOCKS, day_windows=True)
HOUR_WINDOWS_ONLY = replace(_NO_BLOCKS, hour_windows=True)
WINDOWS_ONLY = replace(_NO_BLOCKS, day_windows=True, hour_windows=True, population=True)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_action_log(spark, data_dir)


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_profiles(spark, profiles_path(data_dir))


def _days_before(n: int, cutoff: datetime = T) -> datetime:
    return cutoff - timedelta(days=n)


def _last_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slice_scope(_log(spark, data_dir), _days_before(DEFAULT.population_days), T)


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slice_scope(_log(spark, data_dir), DEFAULT.history_start, T)


def _last_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return _slice_scope(_log(spark, data_dir), _days_before(1), T)


# ---------------------------------------------------------------------------
# Slices and simple aggregates
# ---------------------------------------------------------------------------


def slice_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope events of the 30 days before the training cutoff, without the category."""
    return _last_30_days(spark, data_dir)


def slice_all_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of every category from the history start to the training cutoff."""
    return _slice_all_categories(_log(spark, data_dir), DEFAULT.history_start, T)


def filter_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase event of the log, any category and time."""
    return _filter_purchases(_log(spark, data_dir))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user with at least one event in the clean log."""
    return agg.distinct_users(_log(spark, data_dir))


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope events per user and type in the 30 days before the training cutoff."""
    return agg.action_counts(_last_30_days(spark, data_dir))


def item_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope events per user, item and type (and in total) in the last 30 days."""
    return agg.item_action_counts(_last_30_days(spark, data_dir))


def item_count_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the mean over their items of the per-item counts, last 30 days."""
    return agg.item_count_stats(_last_30_days(spark, data_dir), ("avg",))


def item_count_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the maximum over their items of the per-item counts, last 30 days."""
    return agg.item_count_stats(_last_30_days(spark, data_dir), ("max",))


def item_count_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the minimum over their items of the per-item counts, last 30 days."""
    return agg.item_count_stats(_last_30_days(spark, data_dir), ("min",))


def item_count_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the sample variance over their items of the per-item counts, last 30 days."""
    return agg.item_count_stats(_last_30_days(spark, data_dir), ("var",))


def active_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct days with in-scope activity per user, last 30 days."""
    return agg.active_days(_last_30_days(spark, data_dir))


def buy_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct days with an in-scope purchase per active user (NULL for none), last 30 days."""
    return agg.buy_days(_last_30_days(spark, data_dir))


def active_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hours of the day with in-scope activity per user, last day."""
    return agg.active_hours(_last_day(spark, data_dir))


def distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items touched in scope per user, last day."""
    return agg.distinct_items(_last_day(spark, data_dir))


def latest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest in-scope event before the training cutoff."""
    return agg.latest_event(_history(spark, data_dir))


def activity_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole hours from each user's latest in-scope event to the training cutoff."""
    return agg.activity_recency(_history(spark, data_dir), T)


def purchase_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole hours from each active user's latest in-scope purchase to the training cutoff."""
    return agg.purchase_recency(_history(spark, data_dir), T)


def conversion_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope purchases per browse, cart, follow and click event over history."""
    return agg.conversion_ratios(_history(spark, data_dir))


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day: counts of each type over every category and in scope."""
    return _user_day_activity(_log(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct in-scope users and exact in-scope rows per day."""
    return _approx_dau(_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Feature blocks (the fused plan)
# ---------------------------------------------------------------------------


def _block_rows(feats: DataFrame, span: str, columns: list[str], prefix: str | None = None) -> DataFrame:
    p = prefix if prefix is not None else f"{span}_user_"
    return feats.where(F.col(f"{p}{columns[0]}").isNotNull()).select(
        "user_id", *[F.col(f"{p}{c}").alias(f"{p}{c}") for c in columns]
    )


def lifetime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 42 in-scope history features of every user active in scope before the training cutoff."""
    feats = user_features(_log(spark, data_dir), T, DEFAULT, LIFETIME_ONLY)
    return feats.where(F.col("user_active_days").isNotNull()).select("user_id", *lifetime_feature_names())


def all_category_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active days, buy days and recency over every category of history."""
    feats = user_features(_log(spark, data_dir), T, DEFAULT, ALL_CATEGORY_ONLY)
    return feats.where(F.col(ALL_CATEGORY_FEATURES[0]).isNotNull()).select("user_id", *ALL_CATEGORY_FEATURES)


_PLAIN_DAYS = tuple(n for n in DEFAULT.day_windows if n != 1 and n not in DEFAULT.detailed_day_windows)


def day_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type counts, active days and buy days over the plain day windows, side by side."""
    cfg = Config(day_windows=(1, *_PLAIN_DAYS), detailed_day_windows=())
    feats = user_features(_log(spark, data_dir), T, cfg, DAY_WINDOWS_ONLY)
    widest = max(_PLAIN_DAYS)
    cols = [f"{n}_day_user_{c}" for n in _PLAIN_DAYS for c in block_columns(f"{n}_day", cfg)]
    return feats.where(F.col(f"{widest}_day_user_active_days").isNotNull()).select("user_id", *cols)


def last_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type counts, active hours and distinct items over the last day."""
    cfg = Config(day_windows=(1,), detailed_day_windows=())
    feats = user_features(_log(spark, data_dir), T, cfg, DAY_WINDOWS_ONLY)
    return _block_rows(feats, "1_day", block_columns("1_day", cfg))


def hour_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type counts and active hours over the last 4, 8 and 16 hours, side by side."""
    feats = user_features(_log(spark, data_dir), T, DEFAULT, HOUR_WINDOWS_ONLY)
    widest = max(DEFAULT.hour_windows)
    cols = [f"{n}_h_user_{c}" for n in sorted(DEFAULT.hour_windows) for c in block_columns(f"{n}_h")]
    return feats.where(F.col(f"{widest}_h_user_active_hours").isNotNull()).select("user_id", *cols)


def _stacked_blocks(feats: DataFrame, spans: list[str], columns: list[str], cfg: Config = DEFAULT) -> DataFrame:
    """One row per user and window: each block's columns under plain names, NULL where a block lacks one.

    The blocks are unpivoted with one explode over an array of per-window
    structs, so the feature plan is computed once.
    """
    types = dict(feats.dtypes)

    def entry(span: str):
        have = set(block_columns(span, cfg))
        fields = [F.lit(span).alias("span")]
        for c in columns:
            src = f"{span}_user_{c}"
            if c in have:
                fields.append(F.col(src).alias(c))
            else:
                ref = next(f"{s}_user_{c}" for s in span_names(cfg) if c in block_columns(s, cfg))
                fields.append(F.lit(None).cast(types[ref]).alias(c))
        active = F.col(f"{span}_user_action_1").isNotNull()
        return F.when(active, F.struct(*fields))

    rows = feats.select("user_id", F.explode(F.array(*[entry(s) for s in spans])).alias("b"))
    return rows.where(F.col("b").isNotNull()).select("user_id", "b.*")


def _window_column_order(cfg: Config = DEFAULT) -> list[str]:
    counts = [f"action_{t}" for t in cfg.action_types]
    return counts + item_stat_columns(cfg) + ["active_days", "buy_days", "active_hours", "product_nums"]


def day_window_item_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The detailed 5- and 30-day blocks, one row per user and window."""
    cfg = Config(day_windows=(1, *DEFAULT.detailed_day_windows))
    feats = user_features(_log(spark, data_dir), T, cfg, DAY_WINDOWS_ONLY)
    spans = [f"{n}_day" for n in sorted(cfg.detailed_day_windows)]
    cols = [f"action_{t}" for t in cfg.action_types] + item_stat_columns(cfg) + ["active_days", "buy_days"]
    return _stacked_blocks(feats, spans, cols, cfg)


def multi_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All twelve window blocks for each population user, one row per user and window."""
    feats = user_features(_log(spark, data_dir), T, DEFAULT, WINDOWS_ONLY)
    feats = feats.where(F.col("in_population"))
    return _stacked_blocks(feats, span_names(), _window_column_order())


# ---------------------------------------------------------------------------
# Populations, labels and profiles
# ---------------------------------------------------------------------------


def population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active in scope in the 30 days before the training cutoff."""
    return ds.population(_log(spark, data_dir), T)


def purchase_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct in-scope buyers in the five days from the training cutoff, labelled 1."""
    return ds.purchase_labels(_log(spark, data_dir), T)


def purchase_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every in-scope purchase of the backtest's evaluation window."""
    return ds.purchase_truth(_log(spark, data_dir), BACKTEST_CUTOFF, BACKTEST_CUTOFF + timedelta(days=5))


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population users at the training cutoff, labelled 1 when they buy in the next five days."""
    log = _log(spark, data_dir)
    return ds.attach_labels(ds.population(log, T), ds.purchase_labels(log, T))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per label at the training cutoff."""
    return mdl.class_counts(attach_labels(spark, data_dir))


def recode_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal age code of every profile."""
    return ds.recode_age(_profiles(spark, data_dir))


def profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot age, sex and level indicators of every profile."""
    return ds.profile_features(_profiles(spark, data_dir))


def five_day_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population users with their last-five-day in-scope activity and their label."""
    return jobs.five_day_slice(_log(spark, data_dir), T)


# ---------------------------------------------------------------------------
# Model tables
# ---------------------------------------------------------------------------


def _run_store(spark: SparkSession, data_dir: str, kind: str) -> str:
    """A folder of its own for each run, so that runs over the same data do not replace each other's tables."""
    return ds.table_store(spark, data_dir, f"{kind}/{uuid.uuid4().hex}")


def _store(spark: SparkSession, data_dir: str) -> str:
    return _run_store(spark, data_dir, "model_tables")


def training_table(spark: SparkSession, data_dir: str, cutoff: datetime = T) -> DataFrame:
    """Build, store and reload the wide training table of a cutoff."""
    table = ds.model_table(_log(spark, data_dir), _profiles(spark, data_dir), cutoff)
    return ds.store_model_table(spark, table, _store(spark, data_dir), cutoff)


def scoring_table(spark: SparkSession, data_dir: str, cutoff: datetime = FORECAST_CUTOFF) -> DataFrame:
    """Build, store and reload the wide scoring table of a cutoff."""
    table = ds.model_table(_log(spark, data_dir), _profiles(spark, data_dir), cutoff, labelled=False)
    return ds.store_model_table(spark, table, _store(spark, data_dir), cutoff)


def _run_tables(spark: SparkSession, data_dir: str, train_cutoff: datetime, score_cutoff: datetime):
    """The training and scoring tables of one run, from one scan and one write."""
    return jobs.stored_model_tables(
        spark, _log(spark, data_dir), _profiles(spark, data_dir), train_cutoff, score_cutoff, _store(spark, data_dir)
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training table at the training cutoff, features as (name, value) pairs."""
    return ds.named_features(training_table(spark, data_dir, T))


def scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled scoring table at the forecast cutoff."""
    return ds.named_features(scoring_table(spark, data_dir, FORECAST_CUTOFF))


def backtest_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled training table at the backtest's training cutoff."""
    return ds.named_features(training_table(spark, data_dir, BACKTEST_TRAIN_CUTOFF))


def backtest_scoring_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unlabelled scoring table at the backtest's scoring cutoff."""
    return ds.named_features(scoring_table(spark, data_dir, BACKTEST_CUTOFF))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training row, its weight: 1 for negatives, N / 16 / P for positives."""
    return mdl.class_weights(training_table(spark, data_dir, T)).select("user_id", "label", "weight")


def feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training row's features as one array of doubles, id and label beside it."""
    return ds.feature_arrays(training_table(spark, data_dir, T))


# ---------------------------------------------------------------------------
# Model, selection and evaluation
# ---------------------------------------------------------------------------


def train_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the forecast's model, save it under the workspace and report its feature importances."""
    model = mdl.train_propensity_model(training_table(spark, data_dir, T), FORECAST_MODEL)
    path = _run_store(spark, data_dir, "models/forecast")
    model.write().overwrite().save(path)
    rows = [(i, n, float(v)) for i, (n, v) in enumerate(mdl.feature_importances(model))]
    return spark.createDataFrame(rows, "position int, feature string, importance double").withColumn(
        "model_path", F.lit(path)
    )


def score_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase probability of every scoring user at the forecast cutoff."""
    train, score = _run_tables(spark, data_dir, T, FORECAST_CUTOFF)
    return mdl.score_users(mdl.train_propensity_model(train, FORECAST_MODEL), score)


def _backtest_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    return ds.purchase_truth(_log(spark, data_dir), BACKTEST_CUTOFF, BACKTEST_CUTOFF + timedelta(days=5))


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train at 2016-04-04, score at 2016-04-09, keep the top 710 and measure F11; nothing is written."""
    train, score = jobs.checkpointed_model_tables(
        _log(spark, data_dir), _profiles(spark, data_dir), BACKTEST_TRAIN_CUTOFF, BACKTEST_CUTOFF
    )
    return jobs.backtest(train, score, _log(spark, data_dir), BACKTEST_CUTOFF, BACKTEST_TOP_K, BACKTEST_MODEL)


def forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train at 2016-04-11, score at 2016-04-16 and submit the 1,000 likeliest buyers as CSV."""
    train, score = _run_tables(spark, data_dir, T, FORECAST_CUTOFF)
    path = _run_store(spark, data_dir, "submissions/forecast")
    return jobs.forecast(train, score, FORECAST_TOP_K, FORECAST_MODEL, DEFAULT, path)


FIRST_LIVE_DAY = date(2016, 4, 11)


def nightly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users selected at each midnight from 2016-04-12 to 2016-04-16, as the live feed adds day after day to the stored log."""
    store = _run_store(spark, data_dir, "nightly")
    nightly.start_log(_log(spark, data_dir), store, FIRST_LIVE_DAY)
    actions = ingest_live_actions(spark, data_dir).where("usable").checkpoint()
    nights = [FIRST_LIVE_DAY + timedelta(days=n) for n in range(1, 6)]
    return nightly.run_nights(spark, store, actions, _profiles(spark, data_dir), nights, FIRST_LIVE_DAY)


def backtest_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest's F11 for the model and for the recent-cart baseline, one row each."""
    train, score = jobs.checkpointed_model_tables(
        _log(spark, data_dir), _profiles(spark, data_dir), BACKTEST_TRAIN_CUTOFF, BACKTEST_CUTOFF
    )
    return jobs.compare_with_baseline(
        train, score, _log(spark, data_dir), BACKTEST_CUTOFF, BACKTEST_TOP_K, BACKTEST_MODEL
    )


ROLLING_TRAIN_CUTOFFS = [datetime(2016, 4, 2), datetime(2016, 4, 4), datetime(2016, 4, 6)]


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest at training cutoffs 2016-04-02, 04-04 and 04-06 (scored five days later), one row each."""
    return jobs.rolling_backtest(
        _log(spark, data_dir), _profiles(spark, data_dir), ROLLING_TRAIN_CUTOFFS, BACKTEST_TOP_K, BACKTEST_MODEL
    )


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature: counts and range in the forecast's training and scoring tables."""
    train, score = _run_tables(spark, data_dir, T, FORECAST_CUTOFF)
    return ds.feature_profile({"training": train, "scoring": score})


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row report of the forecast run's sizes."""
    return jobs.stage_counts(_log(spark, data_dir), T, FORECAST_CUTOFF, FORECAST_TOP_K)


def selection_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """The backtest's hits, precision, recall and F11 at every selection size."""
    log = _log(spark, data_dir)
    train, score = jobs.checkpointed_model_tables(log, _profiles(spark, data_dir), BACKTEST_TRAIN_CUTOFF, BACKTEST_CUTOFF)
    _, scores = jobs.fit_and_score(train, score, BACKTEST_MODEL)
    return _selection_curve(scores, _backtest_truth(spark, data_dir))


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each of the 206 features alone tells buyers from other users at the training cutoff."""
    table = ds.model_table(_log(spark, data_dir), _profiles(spark, data_dir), T)
    return _feature_auc(table, model_feature_names(DEFAULT))


def feature_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table at every fifth midnight from 2016-03-02 to 2016-04-11."""
    cutoffs = [T - timedelta(days=DEFAULT.horizon_days * i) for i in range(8, -1, -1)]
    return ds.feature_history(ingest_action_log(spark, data_dir), _profiles(spark, data_dir), cutoffs)


# ---------------------------------------------------------------------------
# What users do before they buy
# ---------------------------------------------------------------------------


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's visits, with what was seen, carted and bought in each."""
    return journeys.user_sessions(_log(spark, data_dir))


def purchase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long buyers considered each purchase, and how many rival items they looked at."""
    return journeys.purchase_paths(_log(spark, data_dir))


def related_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, the ten others most wanted by the same users."""
    return journeys.related_items(_log(spark, data_dir))


# ---------------------------------------------------------------------------
# Stored tables
# ---------------------------------------------------------------------------


def audit_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, missing values, late and repeated rows and unknown users of each monthly export."""
    return _audit_exports(spark, export_paths(data_dir), _profiles(spark, data_dir))



def ingest_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the monthly exports and write the clean log partitioned by date, with a quarantine."""
    root = _run_store(spark, data_dir, "ingest")
    return _ingest_action_log(
        spark, export_paths(data_dir), os.path.join(root, "actions"), os.path.join(root, "quarantine")
    )


def ingest_live_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live feed with one row per action, however often each was logged."""
    store = _run_store(spark, data_dir, "live_feed")
    merge_delivery(spark.read.parquet(f"{data_dir}/live_actions.parquet"), store)
    return live_actions(spark, store)


def ingest_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the profile key and write the profile table."""
    out = _run_store(spark, data_dir, "profiles")
    return _ingest_user_profiles(spark, profiles_path(data_dir), out)


def materialize_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the in-scope log once, without the category, partitioned by date."""
    out = _run_store(spark, data_dir, "scope_log")
    return _materialize_scope(_log(spark, data_dir), out, DEFAULT.scope_category)


TRUTH_SNAPSHOT_SCHEMA = "window_end timestamp_ntz, user_id bigint, window_start timestamp_ntz"


def snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the purchase truth of two windows (the second twice) and return the whole snapshot."""
    log = _log(spark, data_dir)
    path = _run_store(spark, data_dir, "truth_snapshots")
    first = (BACKTEST_TRAIN_CUTOFF, BACKTEST_CUTOFF)
    second = (BACKTEST_CUTOFF, BACKTEST_CUTOFF + timedelta(days=5))
    for start, end in (first, second, second):
        truth = ds.purchase_truth(log, start, end).select(
            F.lit(end.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz").alias("window_end"),
            "user_id",
        )
        replace_window(truth, path, "window_start", start.strftime("%Y-%m-%d %H:%M:%S"))
    return read_snapshot(spark, path, TRUTH_SNAPSHOT_SCHEMA).select("window_start", "window_end", "user_id")


def population_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recall that no model can pass, at every cutoff with full windows on both sides."""
    return ds.population_coverage(_log(spark, data_dir), DEFAULT.history_start + timedelta(days=DEFAULT.population_days), T)


# ---------------------------------------------------------------------------
# Streams over the exports where they lie
# ---------------------------------------------------------------------------


def stream_ingest_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean log, ingested as a stream of the export files that have arrived."""
    root = _run_store(spark, data_dir, "ingest_stream")
    start_action_ingest(spark, f"{data_dir}/actions_*.parquet", f"{root}/log", f"{root}/quarantine", f"{root}/progress").awaitTermination()
    return read_ingested_log(spark, f"{root}/log")


def streaming_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user and day the counts of each action type, kept current by a stream of the export files."""
    root = _run_store(spark, data_dir, "daily_stream")
    start_daily_activity(spark, f"{data_dir}/actions_*.parquet", f"{root}/partials", f"{root}/progress").awaitTermination()
    return current_daily_activity(spark, f"{root}/partials")


def live_buyer_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items left in the cart for a day, found by a stream that is stopped and started again after each monthly export."""
    root = _run_store(spark, data_dir, "cart_alerts")
    for path in export_paths(data_dir).values():
        start_cart_alerts(spark, path, f"{root}/store", f"{root}/progress").awaitTermination()
    return read_cart_alerts(spark, f"{root}/store")

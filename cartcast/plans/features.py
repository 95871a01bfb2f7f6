"""The fused per-user feature plan.

All feature blocks of all cutoffs come from a single scan of the action log. A
window is a row until the very end, not a set of columns, so every aggregation
is narrow and compiled, however many windows and cutoffs there are:

1. Events are counted per user, day and in-scope item. This is the same for
   every cutoff. They are dealt by these three, so the events of a user with a
   huge share of them (a crawler) are spread over many tasks.
2. A small calendar lists the windows that hold each day. Joined with it, the
   daily counts add up per user, window and item, and then per user and window.
   Days and hours with activity are kept as bits, so they add up as well.
3. A user's windows are gathered into one map, and the blocks are read from it.

From step 2 on rows are dealt by user. In both steps the number of tasks follows
from the size of the log, so what a task holds does not grow with it, however
large the files are and however few partitions the session shuffles into. Days are exact
because a cutoff is a midnight; `require_midnight` enforces it.

Missing values follow the block semantics: a user without an in-scope event in
a window has NULL in every column of that window's block, and 0 for a type that
is absent from a window they were active in.  Buy days and purchase recency are
NULL for a user without a purchase; item statistics range over the items
touched inside the window.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartcast.config import (
    ALL_CATEGORY_FEATURES,
    DEFAULT,
    Config,
    item_measures,
    lifetime_feature_names,
    require_midnight,
)
from cartcast.functions.time import day, ts

# Names of the windows: a day window is its length in days, an hour window its
# negative length in hours, and these are the others.
LIFETIME, LABEL, ALL_CATEGORIES = 0, -100, -101

#: Events that one task counts by day; then events, counted once for each cutoff, whose daily counts one task adds up.
EVENTS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Blocks:
    """Which feature blocks to compute.  Windows come from the configuration."""

    day_windows: bool = True
    hour_windows: bool = True
    lifetime: bool = True
    all_category: bool = True
    label: bool = False
    population: bool = True


ALL_BLOCKS = Blocks()


def _c(name: str) -> Column:
    return F.col(name)


def scan_bounds(cutoff: datetime, cfg: Config, blocks: Blocks) -> tuple[datetime, datetime]:
    """The time range the plan reads: from the earliest window start to T (+ horizon)."""
    starts = [cutoff]
    if blocks.population:
        starts.append(cutoff - timedelta(days=cfg.population_days))
    if blocks.hour_windows:
        starts.append(cutoff - timedelta(days=1))
    if blocks.day_windows:
        starts.append(cutoff - timedelta(days=max(cfg.day_windows)))
    if blocks.lifetime or blocks.all_category:
        starts.append(cfg.history_start)
    end = cutoff + timedelta(days=cfg.horizon_days) if blocks.label else cutoff
    return min(starts), end


def _cutoff_list(cutoffs: datetime | Sequence[datetime]) -> list[datetime]:
    out = [cutoffs] if isinstance(cutoffs, datetime) else list(cutoffs)
    if not out:
        raise ValueError("at least one cutoff per plan")
    if len(set(out)) != len(out):
        raise ValueError("cutoffs must be distinct")
    return [require_midnight(t) for t in out]


def _calendar(times: Sequence[datetime], flags: Sequence[bool], cfg: Config, blocks: Blocks) -> list[str]:
    """Every window of every cutoff as an SQL row: cutoff index, window, first and last day, first
    hour of the day, whether it needs its items apart, and whether it starts with the history."""
    rows = []
    for c, (cutoff, labelled) in enumerate(zip(times, flags)):
        def add(window: int, start: datetime, end: datetime = cutoff, hour: int = 0, items: bool = False, history: bool = False) -> None:
            last = end - timedelta(days=1)
            if start.date() <= last.date():
                rows.append(f"({c}, {window}, DATE'{start:%Y-%m-%d}', DATE'{last:%Y-%m-%d}', {hour}, {items}, {history})")

        for n in sorted({cfg.population_days, *(cfg.day_windows if blocks.day_windows else ())}):
            add(n, cutoff - timedelta(days=n), items=blocks.day_windows and n in {1, *cfg.detailed_day_windows})
        for n in cfg.hour_windows if blocks.hour_windows else ():
            add(-n, cutoff - timedelta(days=1), hour=24 - n)
        if blocks.lifetime:
            add(LIFETIME, cfg.history_start, items=True, history=True)
        if blocks.all_category:
            add(ALL_CATEGORIES, cfg.history_start, history=True)
        if labelled:
            add(LABEL, cutoff, cutoff + timedelta(days=cfg.horizon_days))
    return rows


def daily_counts(log: DataFrame, times: Sequence[datetime] | None, tasks: int, cfg: Config, blocks: Blocks) -> DataFrame:
    """Events per user, day and in-scope item: a count for each type (`a1`, ...) and in total
    (`n`), and the latest time of all and of the purchases.

    The last day before a cutoff is counted hour by hour, and every day if `times` is None. `early` marks events before the history start.
    Events are dealt into `tasks` before they are counted: counts made while reading would take
    memory that grows with the files.
    """
    scope = F.coalesce(_c("cate") == F.lit(cfg.scope_category), F.lit(False))
    by_item = blocks.day_windows or blocks.lifetime
    by_hour = blocks.day_windows or blocks.hour_windows
    last_day = F.lit(True) if times is None else F.to_date("time").isin([(t - timedelta(days=1)).date() for t in times])
    keyed = log.select(
        "user_id", "type", "time", F.to_date("time").alias("day"), scope.alias("scope"),
        (F.when(scope, _c("sku_id").cast("bigint")) if by_item else F.lit(None).cast("bigint")).alias("sku"),
        (F.when(scope & last_day, F.hour("time")).otherwise(0) if by_hour else F.lit(0)).alias("hour"),
        (_c("time") < ts(cfg.history_start)).alias("early"),
    )
    return keyed.repartition(tasks, "user_id", "day", "sku").groupBy("user_id", "day", "scope", "sku", "hour", "early").agg(
        *(F.count_if(_c("type") == F.lit(t)).alias(f"a{t}") for t in cfg.action_types),
        F.count(F.lit(1)).alias("n"), F.max("time").alias("last"), F.max(F.when(_c("type") == F.lit(cfg.purchase_type), _c("time"))).alias("last_buy"),
    )


def tasks_for(events: int) -> int:
    """Into how many tasks so many events are dealt."""
    return max(1, -(-events // EVENTS_PER_TASK))


def counts_to_keep(log: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The daily counts of a log, good for any cutoff: `user_features_at` takes them in place of the log.

    They have several times fewer rows than the log, and those of a day depend on that day alone.
    """
    return daily_counts(log, None, tasks_for(log.count()), cfg, ALL_BLOCKS)


def kept_counts_schema(cfg: Config = DEFAULT) -> str:
    """Schema of stored `counts_to_keep`, partitioned by day."""
    counts = ", ".join(f"a{t} bigint" for t in cfg.action_types)
    return f"user_id bigint, scope boolean, sku bigint, hour int, early boolean, {counts}, n bigint, last timestamp_ntz, last_buy timestamp_ntz, day date"


def window_counts(
    log: DataFrame, times: Sequence[datetime], flags: Sequence[bool], cfg: Config = DEFAULT, blocks: Blocks = ALL_BLOCKS
) -> DataFrame:
    """One row per user, cutoff index `c` and window `w` with an event: counts, days, hours, latest times and item statistics.

    `log` may also be the log's `counts_to_keep`.
    """
    ranges = [scan_bounds(t, cfg, replace(blocks, label=f)) for t, f in zip(times, flags)]
    lo, hi = min(r[0] for r in ranges), max(r[1] for r in ranges)
    if "last_buy" in log.columns:
        daily = log.where((_c("day") >= day(lo)) & (_c("day") < day(hi)))
        if not blocks.all_category:
            daily = daily.where("scope")
        events = daily.agg(F.sum("n")).first()[0] or 0
    else:
        src = log
        if "event_date" in log.columns:
            # Partition pruning on the date-partitioned log; the time range below is exact.
            src = src.where((_c("event_date") >= day(lo)) & (_c("event_date") < day(hi)))
        src = src.where((_c("time") >= ts(lo)) & (_c("time") < ts(hi)))
        if not blocks.all_category:
            src = src.where(_c("cate") == F.lit(cfg.scope_category))
        events = src.count()
        daily = daily_counts(src, times, tasks_for(events), cfg, blocks)

    windows = log.sparkSession.sql(
        "SELECT c, w, from_hour, by_item, from_history, posexplode(sequence(first, last)) AS (place, day) "
        f"FROM VALUES {', '.join(_calendar(times, flags, cfg, blocks))} AS t(c, w, first, last, from_hour, by_item, from_history)"
    )
    held = daily.repartition(tasks_for(events * len(times)), "user_id").join(F.broadcast(windows), "day").where(
        f"(scope OR w = {ALL_CATEGORIES}) AND hour >= from_hour AND NOT (early AND from_history)"
    )
    # Bit `place % 64` of the word `place div 64` stands for a day of the window.
    words = range(((hi - lo).days + 1) // 64 + 1)
    known = " + ".join(f"a{t}" for t in cfg.action_types)
    active, bought = f"({known} > 0 OR w = {ALL_CATEGORIES})", f"a{cfg.purchase_type} > 0"
    sums = [f"a{t}" for t in cfg.action_types] + ["n"]
    per_item = held.groupBy("user_id", "c", "w", F.expr("CASE WHEN by_item THEN sku END AS sku")).agg(
        *(F.sum(m).alias(m) for m in sums), F.max("last").alias("last"), F.max("last_buy").alias("last_buy"),
        F.expr("bit_or(shiftleft(1, hour)) AS hours"),
        *(F.expr(f"bit_or(CASE WHEN {cond} AND place div 64 = {i} THEN shiftleft(1L, place % 64) ELSE 0L END) AS {name}{i}")
          for name, cond in (("days", active), ("buydays", bought)) for i in words),
    )
    stats = [(f"{m}_{s}", f"{fn}(CASE WHEN sku IS NOT NULL THEN {m} END)") for m in sums for s, fn in _STAT_FUNCTIONS]
    by_item = blocks.lifetime or (blocks.day_windows and cfg.detailed_day_windows)

    def days(name: str) -> str:
        return " + ".join(f"bit_count(bit_or({name}{i}))" for i in words)

    return per_item.groupBy("user_id", "c", "w").agg(
        *(F.sum(m).alias(m) for m in sums), F.max("last").alias("last"), F.max("last_buy").alias("last_buy"),
        F.expr("CAST(bit_count(bit_or(hours)) AS BIGINT) AS hours"),
        *(F.expr(f"CAST({days(name)} AS BIGINT) AS {name}") for name in ("days", "buydays")),
        F.count("sku").alias("items"), *(F.expr(f"{e} AS {name}") for name, e in stats if by_item),
    )


_STAT_FUNCTIONS = (("avg", "avg"), ("max", "max"), ("min", "min"), ("var", "var_samp"))


def _of(window: int, column: str) -> str:
    """A column of one of the user's windows; NULL if the user has no event in it."""
    return f"windows[{window}].{column}"


def _stat_pairs(w: int, prefix: str, cfg: Config) -> list[tuple[str, str]]:
    return [
        (f"{prefix}{m}_{s}", _of(w, f"{'n' if m == 'sum' else f'a{m}'}_{s}"))
        for s, _ in _STAT_FUNCTIONS for m in item_measures(cfg)
    ]


def _hours_since(window: int, column: str) -> str:
    """Whole hours from a time of one of the user's windows to the cutoff."""
    return f"timestampdiff(HOUR, {_of(window, column)}, CAST(cutoff AS TIMESTAMP_NTZ))"


def _masked(active: str, pairs: list[tuple[str, str]]) -> list[str]:
    """A block's columns, NULL throughout for a user without an event in its window."""
    return [f"CASE WHEN {active} THEN {expr} END AS `{name}`" for name, expr in pairs]


def _ratio(purchases: str, actions: str) -> str:
    """Purchases per action: +Infinity over zero actions with purchases, NULL for 0 / 0."""
    return (
        f"CASE WHEN {actions} > 0 THEN CAST({purchases} AS DOUBLE) / {actions} "
        f"WHEN {actions} = 0 AND {purchases} > 0 THEN CAST('Infinity' AS DOUBLE) END"
    )


def day_block_columns(cfg: Config = DEFAULT) -> list[str]:
    """`{n}_day_user_{column}` for every day window."""
    cols: list[str] = []
    for n in sorted(cfg.day_windows):
        p = f"{n}_day_user_"
        pairs = [(f"{p}action_{t}", _of(n, f"a{t}")) for t in cfg.action_types]
        if n == 1:
            pairs += [(f"{p}active_hours", _of(n, "hours")), (f"{p}product_nums", f"nullif({_of(n, 'items')}, 0)")]
        else:
            if n in cfg.detailed_day_windows:
                pairs += _stat_pairs(n, f"{p}action_", cfg)
            pairs += [(f"{p}active_days", _of(n, "days")), (f"{p}buy_days", f"nullif({_of(n, 'buydays')}, 0)")]
        cols += _masked(f"{_of(n, 'days')} > 0", pairs)
    return cols


def hour_block_columns(cfg: Config = DEFAULT) -> list[str]:
    """`{n}_h_user_{column}` for every hour window."""
    cols: list[str] = []
    for n in sorted(cfg.hour_windows):
        p = f"{n}_h_user_"
        pairs = [(f"{p}action_{t}", _of(-n, f"a{t}")) for t in cfg.action_types]
        pairs.append((f"{p}active_hours", _of(-n, "hours")))
        cols += _masked(f"{_of(-n, 'hours')} > 0", pairs)
    return cols


def lifetime_block_columns(cfg: Config = DEFAULT) -> list[str]:
    """The 42 in-scope history features over [history start, T)."""
    buys = _of(LIFETIME, f"a{cfg.purchase_type}")
    pairs = [(f"user_action_{t}", _of(LIFETIME, f"a{t}")) for t in cfg.action_types]
    pairs += [(f"user_action_{t}_ratio", _ratio(buys, _of(LIFETIME, f"a{t}"))) for t in cfg.ratio_types]
    pairs += [
        ("user_active_days", _of(LIFETIME, "days")),
        ("user_buy_days", f"nullif({_of(LIFETIME, 'buydays')}, 0)"),
        ("user_active_last", _hours_since(LIFETIME, "last")),
        ("user_buy_last", _hours_since(LIFETIME, "last_buy")),
    ]
    pairs += _stat_pairs(LIFETIME, "user_action_", cfg)
    assert [n for n, _ in pairs] == lifetime_feature_names(cfg)
    return _masked(f"{_of(LIFETIME, 'days')} > 0", pairs)


def all_category_block_columns(cfg: Config = DEFAULT) -> list[str]:
    """Active days, buy days and recency over every category of history."""
    pairs = [
        (ALL_CATEGORY_FEATURES[0], _of(ALL_CATEGORIES, "days")),
        (ALL_CATEGORY_FEATURES[1], f"nullif({_of(ALL_CATEGORIES, 'buydays')}, 0)"),
        (ALL_CATEGORY_FEATURES[2], _hours_since(ALL_CATEGORIES, "last")),
    ]
    return _masked(f"{_of(ALL_CATEGORIES, 'days')} > 0", pairs)


def user_features_at(
    log: DataFrame,
    cutoffs: Sequence[datetime],
    cfg: Config = DEFAULT,
    blocks: Blocks = ALL_BLOCKS,
    labelled: Sequence[bool] | None = None,
) -> DataFrame:
    """One row per user and cutoff, for every user with an event in one of that cutoff's windows.

    All cutoffs come from one scan of the log.  Carries `cutoff` (a date),
    `in_population` (an in-scope event in the `population_days` before the
    cutoff), the requested blocks, and `label` (an in-scope purchase in the
    horizon after the cutoff, 0 or 1) when `blocks.label` is set; the label is
    NULL for cutoffs that `labelled` marks False.
    """
    times = _cutoff_list(cutoffs)
    flags = list(labelled) if labelled is not None else [blocks.label] * len(times)
    counts = window_counts(log, times, flags, cfg, blocks)
    measured = F.struct(*(c for c in counts.columns if c not in ("user_id", "c", "w")))
    per_user = counts.groupBy("user_id", "c").agg(F.map_from_entries(F.collect_list(F.struct("w", measured))).alias("windows"))
    dates = ", ".join(f"DATE'{t.date().isoformat()}'" for t in times)
    per_user = per_user.selectExpr("user_id", "c", f"element_at(array({dates}), c + 1) AS cutoff", "windows")
    cols = ["user_id", "cutoff", f"coalesce({_of(cfg.population_days, 'days')} > 0, false) AS in_population"]
    if blocks.label:
        labelled_idx = ", ".join(str(i) for i, f in enumerate(flags) if f) or "-1"
        bought = f"coalesce({_of(LABEL, f'a{cfg.purchase_type}')} > 0, false)"
        cols.append(f"CASE WHEN c IN ({labelled_idx}) THEN CAST({bought} AS INT) END AS label")
    if blocks.day_windows:
        cols += day_block_columns(cfg)
    if blocks.hour_windows:
        cols += hour_block_columns(cfg)
    if blocks.lifetime:
        cols += lifetime_block_columns(cfg)
    if blocks.all_category:
        cols += all_category_block_columns(cfg)
    # One projection declared as SQL: a single parse instead of one call per column.
    return per_user.selectExpr(*cols)


def user_features(
    log: DataFrame,
    cutoff: datetime,
    cfg: Config = DEFAULT,
    blocks: Blocks = ALL_BLOCKS,
) -> DataFrame:
    """One row per user with an event in any window of one cutoff, and the requested blocks.

    Always carries `in_population` (an in-scope event in the `population_days`
    before the cutoff); `label` (an in-scope purchase in the horizon after the
    cutoff, 0 or 1) when `blocks.label` is set.
    """
    return user_features_at(log, [cutoff], cfg, blocks).drop("cutoff")

"""DuckDB SQL that states what the feature, dataset and run-report jobs return.

Every window block is computed on its own, from its own slice of the log, and
left-joined onto its users, so these statements share nothing with the fused
Spark plan they check.  Views: `actions_2016_02`, `actions_2016_03`,
`actions_2016_04` and `users`.
"""

from __future__ import annotations

from cartcast.config import (
    ALL_CATEGORY_FEATURES,
    AGE_BANDS,
    DEFAULT,
    block_columns,
    lifetime_feature_names,
    model_feature_names,
    span_names,
)
from cartcast.operators.oracle_sql import with_log

HISTORY_START = "2016-02-01"
MEASURES = [str(t) for t in range(1, 7)] + ["sum"]
STATS = [("avg", "AVG"), ("max", "MAX"), ("min", "MIN"), ("var", "VAR_SAMP")]


def _q(name: str) -> str:
    return f'"{name}"'


def _ts(cutoff: str, minus: str | None = None) -> str:
    return f"TIMESTAMP '{cutoff}'" + (f" - INTERVAL {minus}" if minus else "")


def _scope(start: str, end: str, all_categories: bool = False) -> str:
    cat = "" if all_categories else "cate = 8 AND "
    return f'(SELECT * FROM log WHERE {cat}"time" >= {start} AND "time" < {end})'


def _counts(prefix: str) -> list[str]:
    return [f'COUNT(*) FILTER (WHERE "type" = {t}) AS {_q(prefix + f"action_{t}")}' for t in range(1, 7)]


def _item_stats(src: str, prefix: str) -> str:
    """Per user, statistics over their items (with an id) of per-item counts."""
    per_item = ", ".join(
        [f'COUNT(*) FILTER (WHERE "type" = {t}) AS m{t}' for t in range(1, 7)] + ["COUNT(*) AS msum"]
    )
    cols = ", ".join(f"{fn}(m{m}) AS {_q(f'{prefix}action_{m}_{s}')}" for s, fn in STATS for m in MEASURES)
    return (
        f"(SELECT user_id, {cols} FROM (SELECT user_id, sku_id, {per_item} FROM {src} s "
        f"WHERE sku_id IS NOT NULL GROUP BY user_id, sku_id) GROUP BY user_id)"
    )


def day_block(cutoff: str, n: int, detailed: bool) -> str:
    """The n-day block: one row per user active in scope in [T - n days, T)."""
    src = _scope(_ts(cutoff, f"{n} DAY"), _ts(cutoff))
    p = f"{n}_day_user_"
    cols = _counts(p)
    if n == 1:
        cols += [
            f'COUNT(DISTINCT hour("time")) AS {_q(p + "active_hours")}',
            f'NULLIF(COUNT(DISTINCT sku_id), 0) AS {_q(p + "product_nums")}',
        ]
    else:
        cols += [
            f'COUNT(DISTINCT CAST("time" AS DATE)) AS {_q(p + "active_days")}',
            f'NULLIF(COUNT(DISTINCT CASE WHEN "type" = 4 THEN CAST("time" AS DATE) END), 0) AS {_q(p + "buy_days")}',
        ]
    base = f"(SELECT user_id, {', '.join(cols)} FROM {src} s GROUP BY user_id)"
    if not detailed:
        return base
    stats = _item_stats(src, p)
    stat_cols = ", ".join(f"st.{_q(f'{p}action_{m}_{s}')}" for s, _ in STATS for m in MEASURES)
    return f"(SELECT b.*, {stat_cols} FROM {base} b LEFT JOIN {stats} st ON b.user_id = st.user_id)"


def hour_block(cutoff: str, n: int) -> str:
    src = _scope(_ts(cutoff, f"{n} HOUR"), _ts(cutoff))
    p = f"{n}_h_user_"
    cols = _counts(p) + [f'COUNT(DISTINCT hour("time")) AS {_q(p + "active_hours")}']
    return f"(SELECT user_id, {', '.join(cols)} FROM {src} s GROUP BY user_id)"


def lifetime_block(cutoff: str) -> str:
    src = _scope(f"TIMESTAMP '{HISTORY_START}'", _ts(cutoff))
    counts = ", ".join(f'COUNT(*) FILTER (WHERE "type" = {t}) AS c{t}' for t in range(1, 7))
    base = f"""(SELECT user_id, {counts},
        COUNT(DISTINCT CAST("time" AS DATE)) AS days,
        NULLIF(COUNT(DISTINCT CASE WHEN "type" = 4 THEN CAST("time" AS DATE) END), 0) AS buydays,
        date_sub('hour', MAX("time"), {_ts(cutoff)}) AS last,
        date_sub('hour', MAX(CASE WHEN "type" = 4 THEN "time" END), {_ts(cutoff)}) AS buylast
        FROM {src} s GROUP BY user_id)"""
    ratios = [
        f"CASE WHEN b.c{t} > 0 THEN b.c4 / b.c{t} WHEN b.c4 > 0 THEN CAST('inf' AS DOUBLE) END"
        for t in (1, 2, 5, 6)
    ]
    values = (
        [f"b.c{t}" for t in range(1, 7)]
        + ratios
        + ["b.days", "b.buydays", "b.last", "b.buylast"]
        + [f"st.{_q(f'user_action_{m}_{s}')}" for s, _ in STATS for m in MEASURES]
    )
    cols = ", ".join(f"{v} AS {_q(n)}" for v, n in zip(values, lifetime_feature_names()))
    stats = _item_stats(src, "user_")
    return f"(SELECT b.user_id, {cols} FROM {base} b LEFT JOIN {stats} st ON b.user_id = st.user_id)"


def all_category_block(cutoff: str) -> str:
    src = _scope(f"TIMESTAMP '{HISTORY_START}'", _ts(cutoff), all_categories=True)
    a, b, c = ALL_CATEGORY_FEATURES
    return f"""(SELECT user_id,
        COUNT(DISTINCT CAST("time" AS DATE)) AS {a},
        NULLIF(COUNT(DISTINCT CASE WHEN "type" = 4 THEN CAST("time" AS DATE) END), 0) AS {b},
        date_sub('hour', MAX("time"), {_ts(cutoff)}) AS {c}
        FROM {src} s GROUP BY user_id)"""


def population_cte(cutoff: str) -> str:
    return f"pop AS (SELECT DISTINCT user_id FROM {_scope(_ts(cutoff, '30 DAY'), _ts(cutoff))} s)"


def labels_cte(cutoff: str) -> str:
    src = _scope(_ts(cutoff), f"{_ts(cutoff)} + INTERVAL 5 DAY")
    return f'lab AS (SELECT DISTINCT user_id, 1 AS label FROM {src} s WHERE "type" = 4)'


def _span_block(cutoff: str, span: str) -> str:
    n, unit = span.split("_")
    if unit == "h":
        return hour_block(cutoff, int(n))
    return day_block(cutoff, int(n), int(n) in DEFAULT.detailed_day_windows)


PROFILE_FEATURES = f"""SELECT user_id,
    {", ".join(f"CAST(COALESCE(age = '{band}', false) AS INTEGER) AS age_{i}" for i, band in enumerate(AGE_BANDS))},
    {", ".join(f"CAST(COALESCE(sex = {v}, false) AS INTEGER) AS sex_{v}" for v in (0, 1, 2))},
    {", ".join(f"CAST(COALESCE(user_lv_cd = {v}, false) AS INTEGER) AS user_lv_cd_{v}" for v in range(1, 6))}
FROM users"""

RECODE_AGE = f"""SELECT user_id, CAST(CASE age {" ".join(f"WHEN '{b}' THEN {i}" for i, b in enumerate(AGE_BANDS))}
    END AS INTEGER) AS age_code FROM users"""


def wide_model_table(cutoff: str, labelled: bool) -> str:
    """Population users with every feature by name (and the label)."""
    joins, cols = [], []
    for i, span in enumerate(span_names()):
        joins.append(f"LEFT JOIN {_span_block(cutoff, span)} b{i} ON p.user_id = b{i}.user_id")
        cols += [f"b{i}.{_q(f'{span}_user_{c}')}" for c in block_columns(span)]
    joins.append(f"LEFT JOIN ({PROFILE_FEATURES}) prof ON p.user_id = prof.user_id")
    cols += [f"prof.age_{i}" for i in range(7)] + [f"prof.user_lv_cd_{v}" for v in range(1, 6)]
    joins.append(f"LEFT JOIN {lifetime_block(cutoff)} life ON p.user_id = life.user_id")
    cols += [f"life.{_q(n)}" for n in lifetime_feature_names()]
    joins.append(f"LEFT JOIN {all_category_block(cutoff)} allc ON p.user_id = allc.user_id")
    cols += [f"allc.{n}" for n in ALL_CATEGORY_FEATURES]
    ctes = [population_cte(cutoff)]
    label = ""
    if labelled:
        ctes.append(labels_cte(cutoff))
        joins.append("LEFT JOIN lab ON p.user_id = lab.user_id")
        label = ", CAST(COALESCE(lab.label, 0) AS INTEGER) AS label"
    body = f"SELECT p.user_id, {', '.join(cols)}{label} FROM pop p {' '.join(joins)}"
    return with_log(body, *ctes)


def named_model_table(cutoff: str, labelled: bool) -> str:
    """The model table with its features as an ordered list of (name, value) structs."""
    pairs = ", ".join(f"{{'name': '{n}', 'value': CAST({_q(n)} AS DOUBLE)}}" for n in model_feature_names())
    label = ", label" if labelled else ""
    return f"SELECT user_id, [{pairs}] AS features{label} FROM ({wide_model_table(cutoff, labelled)})"


T = "2016-04-11"


def _block_rows(block: str, first: str, cols: list[str]) -> str:
    return with_log(f"SELECT user_id, {', '.join(_q(c) for c in cols)} FROM {block} b WHERE {_q(first)} IS NOT NULL")


LIFETIME_FEATURES = with_log(f"SELECT * FROM {lifetime_block(T)} b")
ALL_CATEGORY_FEATURES_SQL = with_log(f"SELECT * FROM {all_category_block(T)} b")
LAST_DAY_FEATURES = with_log(f"SELECT * FROM {day_block(T, 1, False)} b")


def _side_by_side(blocks: list[tuple[str, str]], users_start: str) -> str:
    users = f"(SELECT DISTINCT user_id FROM {_scope(users_start, _ts(T))} s) u"
    joins = " ".join(f"LEFT JOIN {b} j{i} ON u.user_id = j{i}.user_id" for i, (_, b) in enumerate(blocks))
    cols = [f"j{i}.{_q(f'{span}_user_{c}')}" for i, (span, _) in enumerate(blocks) for c in block_columns(span)]
    return with_log(f"SELECT u.user_id, {', '.join(cols)} FROM {users} {joins}")


PLAIN_DAYS = [n for n in DEFAULT.day_windows if n != 1 and n not in DEFAULT.detailed_day_windows]
DAY_WINDOW_FEATURES = _side_by_side(
    [(f"{n}_day", day_block(T, n, False)) for n in PLAIN_DAYS], _ts(T, f"{max(PLAIN_DAYS)} DAY")
)
HOUR_WINDOW_FEATURES = _side_by_side(
    [(f"{n}_h", hour_block(T, n)) for n in sorted(DEFAULT.hour_windows)],
    _ts(T, f"{max(DEFAULT.hour_windows)} HOUR"),
)

ALL_WINDOW_COLUMNS = (
    [f"action_{t}" for t in range(1, 7)]
    + [f"action_{m}_{s}" for s, _ in STATS for m in MEASURES]
    + ["active_days", "buy_days", "active_hours", "product_nums"]
)
_DOUBLE_COLS = {f"action_{m}_{s}" for s in ("avg", "var") for m in MEASURES}


def _stacked(spans: list[str], columns: list[str]) -> str:
    parts = []
    for span in spans:
        have = set(block_columns(span))
        cols = []
        for c in columns:
            if c in have:
                cols.append(f"{_q(f'{span}_user_{c}')} AS {c}")
            else:
                cols.append(f"CAST(NULL AS {'DOUBLE' if c in _DOUBLE_COLS else 'BIGINT'}) AS {c}")
        parts.append(f"SELECT user_id, '{span}' AS span, {', '.join(cols)} FROM {_span_block(T, span)} b")
    return with_log(" UNION ALL ".join(parts))


DAY_WINDOW_ITEM_FEATURES = _stacked(
    [f"{n}_day" for n in sorted(DEFAULT.detailed_day_windows)],
    [c for c in ALL_WINDOW_COLUMNS if c not in ("active_hours", "product_nums")],
)
MULTI_WINDOW_FEATURES = _stacked(span_names(), ALL_WINDOW_COLUMNS)

POPULATION = with_log("SELECT user_id FROM pop", population_cte(T))
PURCHASE_LABELS = with_log("SELECT user_id, CAST(label AS INTEGER) AS label FROM lab", labels_cte(T))
PURCHASE_TRUTH = with_log(
    f"""SELECT user_id FROM {_scope("TIMESTAMP '2016-04-09'", "TIMESTAMP '2016-04-14'")} s WHERE "type" = 4"""
)
ATTACH_LABELS = with_log(
    "SELECT p.user_id, CAST(COALESCE(l.label, 0) AS INTEGER) AS label FROM pop p LEFT JOIN lab l ON p.user_id = l.user_id",
    population_cte(T),
    labels_cte(T),
)
CLASS_COUNTS = with_log(
    """SELECT label, COUNT(*) AS "rows" FROM (
        SELECT CAST(COALESCE(l.label, 0) AS INTEGER) AS label FROM pop p LEFT JOIN lab l ON p.user_id = l.user_id)
    GROUP BY label""",
    population_cte(T),
    labels_cte(T),
)
CLASS_WEIGHTS = with_log(
    """SELECT user_id, label,
       CASE WHEN label = 1 THEN (SUM(1 - label) OVER ()) / 16.0 / (SUM(label) OVER ()) ELSE 1.0 END AS weight
    FROM (SELECT p.user_id, CAST(COALESCE(l.label, 0) AS INTEGER) AS label
          FROM pop p LEFT JOIN lab l ON p.user_id = l.user_id)""",
    population_cte(T),
    labels_cte(T),
)

FIVE_DAY_COLUMNS = [f"5_day_user_action_{t}" for t in range(1, 7)] + ["5_day_user_active_days", "5_day_user_buy_days"]
FIVE_DAY_SLICE = with_log(
    f"""SELECT p.user_id, {", ".join(f"b.{_q(c)}" for c in FIVE_DAY_COLUMNS)},
       CAST(COALESCE(l.label, 0) AS INTEGER) AS label
    FROM pop p LEFT JOIN {day_block(T, 5, False)} b ON p.user_id = b.user_id
    LEFT JOIN lab l ON p.user_id = l.user_id""",
    population_cte(T),
    labels_cte(T),
)

TRAINING_SET = named_model_table("2016-04-11", True)
SCORING_SET = named_model_table("2016-04-16", False)
BACKTEST_TRAINING_SET = named_model_table("2016-04-04", True)
BACKTEST_SCORING_SET = named_model_table("2016-04-09", False)

STAGE_COUNTS = with_log(
    f"""SELECT
      (SELECT COUNT(*) FROM {_scope(_ts(T), _ts(T) + " + INTERVAL 5 DAY")} s WHERE "type" = 4) AS label_purchase_events,
      (SELECT COUNT(DISTINCT user_id) FROM {_scope(_ts(T), _ts(T) + " + INTERVAL 5 DAY")} s WHERE "type" = 4) AS label_buyers,
      (SELECT COUNT(DISTINCT user_id) FROM {_scope(_ts(T, "30 DAY"), _ts(T))} s) AS training_population,
      (SELECT COUNT(DISTINCT user_id) FROM {_scope(_ts("2016-04-16", "30 DAY"), _ts("2016-04-16"))} s) AS scoring_population,
      LEAST(1000, (SELECT COUNT(DISTINCT user_id) FROM {_scope(_ts("2016-04-16", "30 DAY"), _ts("2016-04-16"))} s)) AS submission_rows"""
)

POPULATION_COVERAGE = with_log(
    f"""SELECT CAST(t AS DATE) AS cutoff, COUNT(*) FILTER (active) AS population, COUNT(*) FILTER (buys) AS buyers,
      COUNT(*) FILTER (active AND buys) AS covered_buyers,
      COALESCE(COUNT(*) FILTER (active AND buys) / NULLIF(COUNT(*) FILTER (buys), 0), 0.0) AS recall_ceiling
    FROM (SELECT t, user_id, BOOL_OR(time < t) AS active, BOOL_OR(time >= t AND "type" = 4) AS buys
      FROM generate_series(TIMESTAMP '2016-03-02', {_ts(T)}, INTERVAL 1 DAY) c(t)
      LEFT JOIN {_scope(_ts("2016-02-01"), _ts("2016-04-16"))} s ON time >= t - INTERVAL 30 DAY AND time < t + INTERVAL 5 DAY
      GROUP BY t, user_id) GROUP BY t"""
)

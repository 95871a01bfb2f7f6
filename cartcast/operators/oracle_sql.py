"""DuckDB SQL that states what the slice, aggregate, activity and selection jobs return.

Each statement reads the raw monthly exports and the profile table registered
as views under their own names (`actions_2016_02`, `actions_2016_03`,
`actions_2016_04`, `users`).  They are written independently of the Spark
plans, as a check on them.
"""

from __future__ import annotations

# The clean log: the three exports united by column name, ids as whole numbers,
# rows without a user or a time left out, repeats kept.
CLEAN_LOG_CTE = """
log AS (
    SELECT CAST(user_id AS BIGINT) AS user_id, sku_id, "time", "type", cate
    FROM actions_2016_02 WHERE user_id IS NOT NULL AND "time" IS NOT NULL
    UNION ALL
    SELECT CAST(user_id AS BIGINT) AS user_id, sku_id, "time", "type", cate
    FROM actions_2016_03 WHERE user_id IS NOT NULL AND "time" IS NOT NULL
    UNION ALL
    SELECT CAST(user_id AS BIGINT) AS user_id, sku_id, "time", "type", cate
    FROM actions_2016_04 WHERE user_id IS NOT NULL AND "time" IS NOT NULL
)"""


def with_log(body: str, *ctes: str) -> str:
    parts = [CLEAN_LOG_CTE.strip()] + [c.strip() for c in ctes]
    return "WITH " + ",\n".join(parts) + "\n" + body.strip()


def scope_window(name: str, start: str, end: str) -> str:
    """A CTE of in-scope events in [start, end)."""
    return (
        f"{name} AS (SELECT user_id, sku_id, \"time\", \"type\" FROM log WHERE cate = 8 "
        f"AND \"time\" >= TIMESTAMP '{start}' AND \"time\" < TIMESTAMP '{end}')"
    )


def type_counts(prefix: str = "user_action") -> str:
    return ", ".join(f'COUNT(*) FILTER (WHERE "type" = {t}) AS {prefix}_{t}' for t in range(1, 7))


LAST_30 = scope_window("w", "2016-03-12", "2016-04-11")
HISTORY = scope_window("w", "2016-02-01", "2016-04-11")
LAST_DAY = scope_window("w", "2016-04-10", "2016-04-11")

SLICE_SCOPE = with_log("SELECT * FROM w", LAST_30)

SLICE_ALL_CATEGORIES = with_log(
    """SELECT user_id, sku_id, "time", "type", cate FROM log
    WHERE "time" >= TIMESTAMP '2016-02-01' AND "time" < TIMESTAMP '2016-04-11'"""
)

FILTER_PURCHASES = with_log('SELECT user_id, sku_id, "time", cate FROM log WHERE "type" = 4')

DISTINCT_USERS = with_log("SELECT DISTINCT user_id FROM log")

ACTION_COUNTS = with_log(f"SELECT user_id, {type_counts()} FROM w GROUP BY user_id", LAST_30)

ITEM_COUNTS_CTE = (
    f"items AS (SELECT user_id, sku_id, {type_counts()}, COUNT(*) AS user_action_sum "
    "FROM w WHERE sku_id IS NOT NULL GROUP BY user_id, sku_id)"
)

ITEM_ACTION_COUNTS = with_log("SELECT * FROM items", LAST_30, ITEM_COUNTS_CTE)


def item_stat(stat: str, fn: str) -> str:
    measures = [str(t) for t in range(1, 7)] + ["sum"]
    cols = ", ".join(f"{fn}(user_action_{m}) AS user_action_{m}_{stat}" for m in measures)
    return with_log(f"SELECT user_id, {cols} FROM items GROUP BY user_id", LAST_30, ITEM_COUNTS_CTE)


ITEM_COUNT_MEAN = item_stat("avg", "AVG")
ITEM_COUNT_MAX = item_stat("max", "MAX")
ITEM_COUNT_MIN = item_stat("min", "MIN")
ITEM_COUNT_VARIANCE = item_stat("var", "VAR_SAMP")

ACTIVE_DAYS = with_log(
    'SELECT user_id, COUNT(DISTINCT CAST("time" AS DATE)) AS user_active_days FROM w GROUP BY user_id', LAST_30
)

BUY_DAYS = with_log(
    """SELECT user_id,
       NULLIF(COUNT(DISTINCT CASE WHEN "type" = 4 THEN CAST("time" AS DATE) END), 0) AS user_buy_days
    FROM w GROUP BY user_id""",
    LAST_30,
)

ACTIVE_HOURS = with_log(
    'SELECT user_id, COUNT(DISTINCT hour("time")) AS user_active_hours FROM w GROUP BY user_id', LAST_DAY
)

DISTINCT_ITEMS = with_log(
    "SELECT user_id, NULLIF(COUNT(DISTINCT sku_id), 0) AS user_product_nums FROM w GROUP BY user_id", LAST_DAY
)

LATEST_EVENT = with_log('SELECT user_id, MAX("time") AS last_time FROM w GROUP BY user_id', HISTORY)

# date_sub counts whole elapsed hours (rounded down), unlike date_diff.
ACTIVITY_RECENCY = with_log(
    """SELECT user_id, date_sub('hour', MAX("time"), TIMESTAMP '2016-04-11') AS user_active_last
    FROM w GROUP BY user_id""",
    HISTORY,
)

PURCHASE_RECENCY = with_log(
    """SELECT user_id,
       date_sub('hour', MAX(CASE WHEN "type" = 4 THEN "time" END), TIMESTAMP '2016-04-11') AS user_buy_last
    FROM w GROUP BY user_id""",
    HISTORY,
)


def ratio(t: int) -> str:
    return (
        f"CASE WHEN user_action_{t} > 0 THEN user_action_4 / user_action_{t} "
        f"WHEN user_action_4 > 0 THEN CAST('inf' AS DOUBLE) END AS user_action_{t}_ratio"
    )


CONVERSION_RATIOS = with_log(
    f"SELECT user_id, {', '.join(ratio(t) for t in (1, 2, 5, 6))} FROM c",
    HISTORY,
    f"c AS (SELECT user_id, {type_counts()} FROM w GROUP BY user_id)",
)


def daily_counts() -> str:
    all_counts = ", ".join(f'COUNT(*) FILTER (WHERE "type" = {t}) AS all_{t}' for t in range(1, 7))
    scope_counts = ", ".join(f'COUNT(*) FILTER (WHERE "type" = {t} AND cate = 8) AS scope_{t}' for t in range(1, 7))
    return f"{all_counts}, {scope_counts}"


USER_DAY_ACTIVITY = with_log(
    f'SELECT user_id, CAST("time" AS DATE) AS event_date, {daily_counts()} FROM log GROUP BY 1, 2'
)

# The recent-cart baseline score at a cutoff C, for the population of C.
def baseline_scores(cutoff: str) -> str:
    return f"""scores AS (
        SELECT user_id,
               COUNT(*) FILTER (WHERE "type" = 2 AND "time" >= TIMESTAMP '{cutoff}' - INTERVAL 5 DAY) AS c
        FROM log
        WHERE cate = 8 AND "time" >= TIMESTAMP '{cutoff}' - INTERVAL 30 DAY AND "time" < TIMESTAMP '{cutoff}'
        GROUP BY user_id),
    ranked AS (
        SELECT user_id, CAST(c AS DOUBLE) / (c + 1) AS prob,
               CAST(ROW_NUMBER() OVER (ORDER BY CAST(c AS DOUBLE) / (c + 1) DESC, user_id) AS INTEGER) AS rank
        FROM scores)"""


TOP_K_USERS = with_log("SELECT user_id, prob, rank FROM ranked WHERE rank <= 710", baseline_scores("2016-04-09"))

SUBMISSION = with_log(
    "SELECT user_id, CAST(-1 AS BIGINT) AS sku_id FROM ranked WHERE rank <= 1000", baseline_scores("2016-04-16")
)

BACKTEST_TRUTH = """truth AS (
    SELECT DISTINCT user_id FROM log
    WHERE cate = 8 AND "type" = 4
      AND "time" >= TIMESTAMP '2016-04-09' AND "time" < TIMESTAMP '2016-04-14')"""

MATCH_PREDICTIONS = with_log(
    """SELECT r.user_id, t.user_id IS NOT NULL AS hit
    FROM ranked r LEFT JOIN truth t ON r.user_id = t.user_id WHERE r.rank <= 710""",
    baseline_scores("2016-04-09"),
    BACKTEST_TRUTH,
)

F11_SCORE = with_log(
    """SELECT hits, predicted, actual,
       CASE WHEN hits > 0 THEN hits / predicted ELSE 0.0 END AS precision,
       CASE WHEN hits > 0 THEN hits / actual ELSE 0.0 END AS recall,
       CASE WHEN hits > 0 THEN 6.0 * (hits / predicted) * (hits / actual)
            / (5.0 * (hits / actual) + (hits / predicted)) ELSE 0.0 END AS f11
    FROM (SELECT
        (SELECT COUNT(*) FROM ranked r JOIN truth t ON r.user_id = t.user_id WHERE r.rank <= 710) AS hits,
        (SELECT COUNT(*) FROM ranked WHERE rank <= 710) AS predicted,
        (SELECT COUNT(*) FROM truth) AS actual)""",
    baseline_scores("2016-04-09"),
    BACKTEST_TRUTH,
)

_LOG = """log AS (
  SELECT CAST(user_id AS BIGINT) AS user_id, sku_id, time, type, cate FROM (
    SELECT user_id, sku_id, time, type, cate FROM actions_2016_02 UNION ALL
    SELECT user_id, sku_id, time, type, cate FROM actions_2016_03 UNION ALL
    SELECT user_id, sku_id, time, type, cate FROM actions_2016_04)
  WHERE user_id IS NOT NULL AND time IS NOT NULL)"""

USER_SESSIONS = f"""
WITH {_LOG}, marked AS (
  SELECT *, CASE WHEN time <= lag(time) OVER (PARTITION BY user_id ORDER BY time) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM log),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY time ROWS UNBOUNDED PRECEDING) AS visit FROM marked)
SELECT user_id, min(time) AS session_start, max(time) AS session_end, count(*) AS actions, count(*) FILTER (WHERE cate = 8) AS scope_actions,
  count(DISTINCT sku_id) AS items, count(*) FILTER (WHERE type = 2) AS carts, count(*) FILTER (WHERE type = 4) AS purchases
FROM numbered GROUP BY user_id, visit
"""

PURCHASE_PATHS = f"""
WITH {_LOG}, buys AS (SELECT DISTINCT user_id, sku_id, cate, time AS purchase_time FROM log WHERE type = 4 AND sku_id IS NOT NULL),
spans AS (SELECT *, (SELECT max(time) FROM log p WHERE p.type = 4 AND p.user_id = b.user_id AND p.sku_id = b.sku_id AND p.time < b.purchase_time) AS previous FROM buys b),
paths AS (
  SELECT s.user_id, s.sku_id, s.cate, s.purchase_time, min(l.time) AS first_time, count(*) FILTER (WHERE l.type IN (1, 6)) AS looks, count(*) FILTER (WHERE l.type = 2) AS carts
  FROM spans s LEFT JOIN log l ON l.user_id = s.user_id AND l.sku_id = s.sku_id AND l.time < s.purchase_time AND (s.previous IS NULL OR l.time > s.previous)
  GROUP BY ALL),
rivals AS (
  SELECT p.user_id, p.sku_id, p.cate, p.purchase_time, count(DISTINCT l.sku_id) AS rivals
  FROM paths p JOIN log l ON l.user_id = p.user_id AND l.cate = p.cate AND l.sku_id <> p.sku_id AND l.time >= p.first_time AND l.time < p.purchase_time
  GROUP BY ALL)
SELECT p.user_id, p.sku_id, p.cate, p.purchase_time, first_time, CAST(floor(epoch(p.purchase_time - first_time) / 3600) AS BIGINT) AS hours_to_buy,
  looks, carts, coalesce(rivals, 0) AS rivals
FROM paths p LEFT JOIN rivals r ON r.user_id = p.user_id AND r.sku_id = p.sku_id AND r.cate = p.cate AND r.purchase_time = p.purchase_time
"""

RELATED_ITEMS = f"""
WITH {_LOG}, wants AS (SELECT DISTINCT user_id, sku_id FROM log WHERE type IN (2, 4) AND sku_id IS NOT NULL),
sizes AS (SELECT sku_id, count(*) AS users FROM wants GROUP BY sku_id),
shared AS (SELECT a.sku_id, b.sku_id AS related_sku_id, count(*) AS shared_users FROM wants a JOIN wants b ON a.user_id = b.user_id AND a.sku_id <> b.sku_id GROUP BY ALL HAVING count(*) >= 2),
rated AS (SELECT s.*, shared_users / (a.users + b.users - shared_users) AS similarity FROM shared s JOIN sizes a ON a.sku_id = s.sku_id JOIN sizes b ON b.sku_id = s.related_sku_id),
placed AS (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY similarity DESC, related_sku_id) AS place FROM rated)
SELECT sku_id, place, related_sku_id, shared_users, similarity FROM placed WHERE place <= 10
"""

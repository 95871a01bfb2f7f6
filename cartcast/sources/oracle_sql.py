"""DuckDB SQL that states what the ingest and snapshot jobs store.

Views: `actions_2016_02`, `actions_2016_03`, `actions_2016_04` and `users`.
"""

from __future__ import annotations

from cartcast.operators.oracle_sql import with_log

# The clean log with each row's calendar date.
CLEAN_LOG = with_log('SELECT user_id, sku_id, "time", "type", cate, CAST("time" AS DATE) AS event_date FROM log')

PROFILES = "SELECT user_id, age, sex, user_lv_cd FROM users"

SCOPED_LOG = with_log(
    'SELECT user_id, sku_id, "time", "type", CAST("time" AS DATE) AS event_date FROM log WHERE cate = 8'
)


def _truth_window(start: str, end: str) -> str:
    return (
        f"SELECT TIMESTAMP '{start}' AS window_start, TIMESTAMP '{end}' AS window_end, user_id FROM log "
        f"WHERE cate = 8 AND \"type\" = 4 AND \"time\" >= TIMESTAMP '{start}' AND \"time\" < TIMESTAMP '{end}'"
    )


# Purchase truth of two windows, each stored once.
TRUTH_SNAPSHOT = with_log(
    _truth_window("2016-04-04", "2016-04-09") + " UNION ALL " + _truth_window("2016-04-09", "2016-04-14")
)

EXPORT_AUDIT = " UNION ALL ".join(
    f"""
SELECT '{name}' AS source, count(*) AS total_rows, count(*) FILTER (WHERE user_id IS NOT NULL AND time IS NOT NULL) AS usable_rows,
  count(*) FILTER (WHERE sku_id IS NULL) AS missing_items, count(*) FILTER (WHERE strftime(time, '%Y_%m') <> '{name[-7:]}') AS other_month_rows,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, sku_id, time, type, cate FROM {name})) AS repeated_rows, count(DISTINCT user_id) AS users,
  (SELECT count(DISTINCT user_id) FROM {name} WHERE user_id IS NOT NULL AND CAST(user_id AS BIGINT) NOT IN (SELECT user_id FROM users WHERE user_id IS NOT NULL)) AS users_without_profile
FROM {name}"""
    for name in ("actions_2016_02", "actions_2016_03", "actions_2016_04")
)

# Each action of the live feed once, with the latest value known for each column.
LIVE_ACTIONS = """
SELECT *, user_id IS NOT NULL AND time IS NOT NULL AS usable FROM (
  SELECT event_key, arg_max(user_id, arrival) FILTER (WHERE user_id IS NOT NULL) AS user_id, arg_max(sku_id, arrival) FILTER (WHERE sku_id IS NOT NULL) AS sku_id,
    arg_max(time, arrival) FILTER (WHERE time IS NOT NULL) AS time, arg_max(type, arrival) FILTER (WHERE type IS NOT NULL) AS type,
    arg_max(cate, arrival) FILTER (WHERE cate IS NOT NULL) AS cate, count(*) AS loggings
  FROM live_actions GROUP BY event_key)
"""

# Items neither bought, removed nor carted again within a day, up to three days before the end of the log.
CART_ALERTS = with_log(
    """
SELECT DISTINCT user_id, sku_id, time AS cart_time, time + INTERVAL 24 HOUR AS alert_time FROM scope AS cart
WHERE type = 2 AND time + INTERVAL 4 DAY <= (SELECT max(time) FROM log) AND NOT EXISTS (
  SELECT 1 FROM scope AS later WHERE later.user_id = cart.user_id AND later.sku_id = cart.sku_id AND later.time < cart.time + INTERVAL 24 HOUR
    AND (later.type IN (3, 4) AND later.time >= cart.time OR later.type = 2 AND later.time > cart.time))
""",
    "scope AS (SELECT * FROM log WHERE cate = 8 AND sku_id IS NOT NULL)",
)

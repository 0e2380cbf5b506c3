"""Reference SQL for the customer queries, over the same tables."""

_VALUES = """
WITH enabled AS (
    SELECT lower(tag_code) AS tag_code FROM tag_info JOIN task_info ON tag_task_id = task_info.id WHERE task_status = '1'
), stored AS (
    SELECT tag_code, dt, uid, max(tag_value) AS tag_value FROM tag_rows
    WHERE tag_code IN (SELECT tag_code FROM enabled) AND tag_value IS NOT NULL GROUP BY ALL
), days AS (SELECT dt, row_number() OVER (ORDER BY dt) AS number FROM (SELECT DISTINCT dt FROM tag_rows))
"""

TAG_HISTORY_INTERVALS_SQL = _VALUES + """
, runs AS (
    SELECT *, number - row_number() OVER (PARTITION BY tag_code, uid, tag_value ORDER BY number) AS run
    FROM stored JOIN days USING (dt)
)
SELECT tag_code, uid, tag_value, min(dt), max(dt), max(dt) = (SELECT max(dt) FROM days)
FROM runs GROUP BY tag_code, uid, tag_value, run
"""


def _as_of(code: str) -> str:
    return f"""(SELECT arg_max(tag_value, dt) FROM stored
        WHERE tag_code = '{code}' AND uid = CAST(o.user_id AS VARCHAR) AND dt < CAST(o.order_date AS VARCHAR))"""


ORDERS_WITH_TAGS_ASOF_SQL = _VALUES + f"""
, o AS (SELECT DISTINCT order_id, user_id, CAST(create_time AS DATE) AS order_date FROM trade_orders)
SELECT order_id, user_id, order_date, {_as_of("tg_base_gender")}, {_as_of("tg_order_spend_level")},
    {_as_of("tg_visit_active_days_7d")}
FROM o
"""

LOG_VISITS_SQL = """
WITH events AS (
    SELECT DISTINCT log_id, user_id, CASE WHEN user_id IS NULL THEN device_id END AS device_id, page_id, ts FROM behavior_log
), gaps AS (
    SELECT *, coalesce(ts > lag(ts) OVER w + INTERVAL 30 MINUTES, true) AS begins
    FROM events WINDOW w AS (PARTITION BY user_id, device_id ORDER BY ts, log_id)
), visits AS (
    SELECT *, count_if(begins) OVER (PARTITION BY user_id, device_id ORDER BY ts, log_id) AS visit FROM gaps
)
SELECT arg_min(log_id, (ts, log_id)), user_id, device_id, min(ts), max(ts), count(*),
    arg_min(page_id, (ts, log_id)), arg_max(page_id, (ts, log_id))
FROM visits GROUP BY user_id, device_id, visit
"""

RFM_SCORES_SQL = """
WITH orders AS (
    SELECT DISTINCT order_id, user_id, CAST(create_time AS DATE) AS day, total_amount FROM trade_orders
    WHERE CAST(create_time AS DATE) <= DATE '2026-02-28' AND order_status <> '1003'
), buyers AS (
    SELECT user_id, CAST(DATE '2026-02-28' - max(day) AS INT) AS recency_days, count(*) AS orders,
        CAST(sum(coalesce(total_amount, 0)) AS DECIMAL(26,2)) AS amount
    FROM orders GROUP BY user_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INT),
    CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INT),
    CAST(1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER () AS INT)
FROM buyers
"""

_CELLS = _VALUES + """
, users AS (
    SELECT DISTINCT uid FROM tag_rows WHERE dt = '2026-02-28' AND tag_code IN (SELECT tag_code FROM enabled)
), cells AS (
    SELECT uid, tag_code, coalesce(nullif(tag_value, ''), '0') AS tag_value
    FROM (users CROSS JOIN (SELECT DISTINCT tag_code FROM enabled)) LEFT JOIN (FROM stored WHERE dt = '2026-02-28') USING (uid, tag_code)
), audience AS (SELECT uid FROM cells WHERE tag_code = 'tg_order_spend_level' AND tag_value = 'High spender')
, sizes AS (SELECT (SELECT count(*) FROM audience) AS s, (SELECT count(*) FROM users) AS n)
, held AS (
    SELECT tag_code, tag_value, count_if(uid IN (FROM audience)) AS audience_users, count(*) AS profile_users
    FROM cells GROUP BY tag_code, tag_value
)
"""

AUDIENCE_INSIGHT_SQL = _CELLS + """
SELECT held.*, 100 * (audience_users / s) / (profile_users / n) FROM held, sizes
"""

AUDIENCE_LOOKALIKE_SQL = _CELLS + """
, scores AS (
    SELECT uid, round(sum(ln((audience_users + 1) / (profile_users * s / n + 1)) ORDER BY tag_code), 6) AS score
    FROM cells JOIN held USING (tag_code, tag_value), sizes
    WHERE tag_code <> 'tg_order_spend_level' AND uid NOT IN (FROM audience) GROUP BY uid
)
SELECT uid, score, row_number() OVER (ORDER BY score DESC, uid) <= s FROM scores, sizes
"""

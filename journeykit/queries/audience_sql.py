"""DuckDB reference SQL for the ``audience`` queries."""

from journeykit.queries.common_sql import (
    EXPORT_SESSIONS,
    LOG_EVENTS,
    LOG_FEATURES,
    count_of,
    ratio,
    utc,
)

_USER_COUNTS = f"""(
    SELECT user_id, {count_of("pv")} AS n_pv, {count_of("buy")} AS n_buys
    FROM behavior_log WHERE user_id IS NOT NULL GROUP BY user_id
)"""

SEGMENT_USERS = f"""
SELECT count(*) FILTER (n_pv > 0) AS n_viewers, count(*) FILTER (n_buys > 0) AS n_buyers,
       count(*) FILTER (n_buys >= 3) AS n_high_value, count(*) FILTER (n_pv > 0 AND n_buys = 0) AS n_lost,
       {ratio("100 * n_high_value", "n_viewers")} AS high_value_pct,
       {ratio("100 * n_lost", "n_viewers")} AS lost_pct
FROM {_USER_COUNTS}"""

HIGH_VALUE_USERS = f"SELECT user_id, n_buys FROM {_USER_COUNTS} WHERE n_buys >= 3"

LOST_USERS = f"SELECT user_id, n_pv FROM {_USER_COUNTS} WHERE n_pv > 0 AND n_buys = 0"

PURCHASE_HISTOGRAM = f"SELECT n_buys, count(*) AS n_users FROM {_USER_COUNTS} WHERE n_buys BETWEEN 1 AND 10 GROUP BY 1"

_VIEWER_METRICS = ("n_cart", "n_fav", "avg_session_len", "avg_session_duration_min")
_METRICS = (*_VIEWER_METRICS, "n_active_days", "n_sessions")

COHORT_MEANS = f"WITH {LOG_FEATURES}" + " UNION ALL ".join(f"""
SELECT '{name}' AS metric, avg({name}) FILTER (bought = 1) AS converted, avg({name}) FILTER (bought = 0) AS lost
FROM features""" for name in _METRICS)

COHORT_DISTRIBUTION = f"""
WITH {LOG_FEATURES},
measured AS (
    SELECT if(bought = 1, 'converted', 'lost') AS cohort, unnest({list(_METRICS)}) AS metric,
           unnest([{", ".join(_METRICS)}]) AS x
    FROM features
),
boxes AS (
    SELECT metric, cohort, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM measured GROUP BY ALL
),
fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM measured JOIN boxes USING (metric, cohort)
)
SELECT metric, cohort, count(*) AS n_users, q1, median, q3, min(x) FILTER (inside) AS whisker_low,
       max(x) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM fenced GROUP BY ALL"""

VIEWER_COHORT_MEANS = f"""
WITH {EXPORT_SESSIONS},
durations AS (
    SELECT visits.user_id, avg(duration_minutes) AS avg_session_duration_min
    FROM (SELECT DISTINCT user_id, session_id FROM tagged) AS visits JOIN sessions USING (session_id) GROUP BY 1
),
users AS (
    SELECT user_id, {count_of("pv")} AS n_pv, {count_of("cart")} AS n_cart, {count_of("fav")} AS n_fav,
           {count_of("buy")} AS n_buy, count(*) / count(DISTINCT session_id) AS avg_session_len
    FROM tagged GROUP BY 1
)""" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS metric, avg({name}) FILTER (n_buy > 0) AS converted,
       avg({name}) FILTER (n_buy = 0 AND n_pv > 0) AS lost
FROM users JOIN durations USING (user_id)""" for name in _VIEWER_METRICS
)

USER_RETENTION = f"""
WITH {LOG_EVENTS},
dated AS (SELECT user_id, {utc("epoch_s")}::DATE AS activity_date FROM ev),
joined AS (SELECT user_id, min(activity_date) AS cohort_date FROM dated GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM joined GROUP BY cohort_date)
SELECT cohort_date, activity_date, (activity_date - cohort_date)::INT AS days_since, cohort_size,
       count(DISTINCT user_id) AS n_active, n_active / cohort_size AS retention
FROM dated JOIN joined USING (user_id) JOIN sizes USING (cohort_date) GROUP BY 1, 2, 4"""

_LEAD_TIME_COLUMNS = ", ".join(
    f"(bought_s - min(epoch_s) FILTER (behavior_type = '{behavior}')) / 60 AS minutes_from_{behavior}"
    for behavior in ("pv", "fav", "cart")
)

PURCHASE_LEAD_TIMES = f"""
WITH {LOG_EVENTS},
buys AS (
    SELECT user_id, item_id, count(*) AS n_buys, min(epoch_s) AS bought_s,
           first(event_id ORDER BY epoch_s, event_id) AS buy_id
    FROM ev WHERE behavior_type = 'buy' AND item_id IS NOT NULL GROUP BY ALL
),
touches AS (
    SELECT ev.* FROM ev JOIN buys USING (user_id, item_id)
    WHERE behavior_type IN ('pv', 'fav', 'cart') AND (epoch_s < bought_s OR epoch_s = bought_s AND event_id < buy_id)
)
SELECT user_id, item_id, n_buys, {utc("bought_s")} AS bought_at, {_LEAD_TIME_COLUMNS},
       first(behavior_type ORDER BY epoch_s, event_id) AS first_touch, (bought_s - min(epoch_s)) / 60 AS lead_minutes
FROM buys LEFT JOIN touches USING (user_id, item_id) GROUP BY user_id, item_id, n_buys, bought_s"""

"""DuckDB SQL batch equivalents of the final tables produced by the ``live`` queries."""

from journeykit.queries.common_sql import count_of, session_ctes, utc
from journeykit.queries.ingestion_sql import INGEST_RAW_LOG

STREAM_RAW_FILES = INGEST_RAW_LOG

_DELIVERED = "(SELECT DISTINCT * FROM behavior_feed)"

_ON_TIME = f"""
ev AS (
    SELECT * FROM {_DELIVERED}
    WHERE user_id IS NOT NULL AND behavior_type IS NOT NULL
      AND arrived_at BETWEEN {utc("epoch_s")} AND {utc("epoch_s + 7200")}
)"""

_ON_TIME_OR_LATE = f"""
ev AS (
    SELECT *, arrived_at > {utc("epoch_s + 7200")} AS is_late FROM {_DELIVERED}
    WHERE user_id IS NOT NULL AND behavior_type IS NOT NULL AND arrived_at >= {utc("epoch_s")}
)"""

STREAM_EVENT_LEDGER = """
SELECT *, (epoch_us(arrived_at) - 1000000 * epoch_s) / 1000000 AS delay_seconds,
       CASE WHEN user_id IS NULL OR behavior_type IS NULL OR epoch_s IS NULL THEN 'incomplete'
            WHEN delay_seconds < 0 THEN 'early' WHEN delay_seconds > 7200 THEN 'late' ELSE 'accepted' END AS status
FROM (SELECT *, count(*) AS n_deliveries FROM behavior_feed GROUP BY ALL)"""

STREAM_LEFT_OUT_EVENTS = f"""
SELECT * EXCLUDE (n_deliveries, delay_seconds, status), status AS reason
FROM ({STREAM_EVENT_LEDGER}) WHERE status <> 'accepted'"""

STREAM_SESSIONS = f"""
WITH {_ON_TIME}, {session_ctes("ev")}
SELECT user_id, session_start, session_end, raw_length, has_buy, has_cart, has_fav, compressed_sequence
FROM sessions"""

REPAIR_LIVE_SESSIONS = f"""
WITH {_ON_TIME_OR_LATE}, {session_ctes("ev")}
SELECT user_id, session_start, session_end, raw_length, has_buy, has_cart, has_fav, compressed_sequence,
       session_id IN (SELECT session_id FROM tagged WHERE is_late) AS is_repaired
FROM sessions"""

_HOURLY_FUNNEL = f"""{session_ctes("ev")}
SELECT date_trunc('hour', session_start) AS hour_start, count(*) AS n_sessions,
       count(*) FILTER (has_cart) AS n_cart_sessions, count(*) FILTER (has_buy) AS n_buy_sessions,
       count(*) FILTER (loss_pattern = 'pure_pv') AS n_pure_pv,
       count(*) FILTER (loss_pattern = 'cart_abandoned') AS n_cart_abandoned,
       count(*) FILTER (loss_pattern = 'fav_only') AS n_fav_only
FROM sessions GROUP BY 1"""

STREAM_LOSS_PATTERNS = f"WITH {_ON_TIME}, {_HOURLY_FUNNEL}"

LIVE_FUNNEL_CORRECTIONS = f"""
FROM (
    SELECT hour_start, sum(sign * COLUMNS('^n_'))::BIGINT
    FROM (SELECT *, 1 AS sign FROM (WITH {_ON_TIME_OR_LATE}, {_HOURLY_FUNNEL})
          UNION ALL SELECT *, -1 FROM ({STREAM_LOSS_PATTERNS}))
    GROUP BY hour_start
)
WHERE [n_sessions, n_cart_sessions, n_buy_sessions, n_pure_pv, n_cart_abandoned, n_fav_only] <> [0, 0, 0, 0, 0, 0]"""

STREAM_CART_ABANDONMENT = f"""
WITH {_ON_TIME}
SELECT event_id, user_id, item_id, {utc("epoch_s")} AS carted_at
FROM ev AS cart
WHERE behavior_type = 'cart' AND item_id IS NOT NULL AND NOT EXISTS (
    FROM ev AS buy
    WHERE buy.behavior_type = 'buy' AND buy.user_id = cart.user_id AND buy.item_id = cart.item_id
      AND buy.epoch_s - cart.epoch_s BETWEEN 0 AND 1800
)"""

WITHDRAWN_CART_ALERTS = f"""
WITH {_ON_TIME_OR_LATE}
FROM ({STREAM_CART_ABANDONMENT}) AS alert
WHERE EXISTS (
    FROM ev AS buy
    WHERE buy.behavior_type = 'buy' AND buy.user_id = alert.user_id AND buy.item_id = alert.item_id
      AND buy.epoch_s - epoch(alert.carted_at) BETWEEN 0 AND 1800
)"""

STREAM_DAILY_EVENTS = f"""
SELECT {utc("epoch_s")}::DATE AS event_date, count(*) AS n_events, {count_of("pv")} AS n_pv,
       {count_of("cart")} AS n_cart, {count_of("fav")} AS n_fav, {count_of("buy")} AS n_buy
FROM {_DELIVERED} WHERE epoch_s IS NOT NULL GROUP BY 1"""

STREAM_USER_SEGMENTS = f"""
SELECT user_id, {count_of("pv")} AS n_pv, {count_of("buy")} AS n_buys,
       CASE WHEN n_buys >= 3 THEN 'high_value' WHEN n_buys > 0 THEN 'buyer'
            WHEN n_pv > 0 THEN 'lost' ELSE 'other' END AS segment
FROM {_DELIVERED} WHERE user_id IS NOT NULL GROUP BY 1"""

STREAM_DISTRIBUTION_CHECK = f"""
WITH {_ON_TIME}
SELECT date_trunc('hour', {utc("epoch_s - 3600 * hours_back")}) AS window_start, count(*) AS n_events,
       100 * {count_of("pv")} / n_events AS pv_pct, 100 * {count_of("cart")} / n_events AS cart_pct,
       100 * {count_of("fav")} / n_events AS fav_pct, 100 * {count_of("buy")} / n_events AS buy_pct,
       greatest(abs(pv_pct - 89.6), abs(cart_pct - 5.5), abs(fav_pct - 2.5), abs(buy_pct - 2.4)) > 1.5 + 1e-12
           AS deviates
FROM (SELECT *, unnest(range(6)) AS hours_back FROM ev) GROUP BY 1"""

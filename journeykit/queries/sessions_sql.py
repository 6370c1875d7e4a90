"""DuckDB SQL equivalents of the exact queries in ``sessions``."""

from journeykit.queries.common_sql import EXPORT_SESSIONS, FLAGS, LOG_SESSIONS, utc

SESSIONIZE_EVENTS = f"""
WITH {LOG_SESSIONS}
SELECT event_id, user_id, behavior_type, {utc("epoch_s")} AS ts, gap_s / 60 AS gap_minutes,
       coalesce(gap_s > 1800, true) AS new_session, session_id
FROM tagged"""

SESSION_SUMMARY = f"""
WITH {LOG_SESSIONS}
SELECT session_id, user_id, session_start, hour(session_start)::INT AS start_hour, has_buy, has_cart, has_fav,
       raw_length, duration_minutes, compressed_sequence, compressed_length
FROM sessions"""

SESSION_STATS = f"""
WITH {LOG_SESSIONS}
SELECT count(*) AS n_sessions, min(raw_length) AS min_length, avg(raw_length) AS mean_length,
       median(raw_length) AS median_length, max(raw_length) AS max_length,
       count(*) FILTER (has_cart) AS n_cart_sessions, count(*) FILTER (has_fav) AS n_fav_sessions,
       count(*) FILTER (has_buy) AS n_buy_sessions, avg(has_buy::INT) AS buy_share
FROM sessions"""

SESSION_INVARIANT_CHECKS = f"""
WITH {LOG_SESSIONS},
rules AS (
    SELECT 'compression_not_longer' AS rule, count(*) AS n_checked,
           count(*) FILTER (compressed_length > raw_length) AS n_violations
    FROM sessions
    UNION ALL
    SELECT 'non_buying_has_pattern', count(*), count(*) FILTER (loss_pattern IS NULL)
    FROM sessions WHERE NOT has_buy
)
SELECT *, n_violations = 0 AS passed FROM rules"""

SESSION_GAP_SENSITIVITY = f"WITH {LOG_SESSIONS}" + " UNION ALL ".join(f"""
SELECT {minutes} AS gap_minutes, count(*) AS n_sessions, count(*) FILTER (has_cart) AS n_cart_sessions,
       count(*) FILTER (has_buy) AS n_buy_sessions,
       count(*) FILTER (has_cart AND NOT has_buy) AS n_cart_abandoned,
       avg(n) AS avg_session_len, avg(seconds) / 60 AS avg_duration_min
FROM (
    SELECT count(*) AS n, max(epoch_s) - min(epoch_s) AS seconds, {FLAGS}
    FROM (SELECT *, count(*) FILTER (gap_s > {minutes} * 60)
                        OVER (PARTITION BY user_id ORDER BY epoch_s, event_id) AS session_no FROM gaps)
    GROUP BY user_id, session_no
)""" for minutes in (5, 15, 30, 60, 120))

GENERIC_EVENT_PATHS = """
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type) AS place
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
),
linked AS (
    SELECT *, coalesce(epoch_us(ts) - epoch_us(lag(ts) OVER w) > 720 * 60000000::BIGINT, true) AS opens,
           lag(event_type) OVER w AS previous
    FROM placed WINDOW w AS (PARTITION BY user_id ORDER BY place)
),
tagged AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY place) AS session_no FROM linked
)
SELECT printf('%d_%03d', user_id, session_no) AS session_id, user_id, min(ts) AS session_start,
       count(*) AS raw_length, (epoch_us(max(ts)) - epoch_us(min(ts))) / 60000000 AS duration_minutes,
       string_agg(event_type, '→' ORDER BY place) FILTER (opens OR previous <> event_type)
           AS compressed_sequence
FROM tagged GROUP BY user_id, session_no"""

EXPORT_SESSION_SEQUENCES = f"""
WITH {EXPORT_SESSIONS}
SELECT session_id, user_id, has_buy, has_cart, has_fav, raw_sequence, compressed_sequence, raw_length,
       compressed_length
FROM sessions"""

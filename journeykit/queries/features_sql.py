"""DuckDB SQL equivalents of the ``features`` queries."""

from journeykit.queries.common_sql import (
    ANCHOR,
    CUTOFF,
    EXPORT_SESSIONS,
    LABEL_END,
    LOG_EVENTS,
    LOG_FEATURES,
    LOG_SESSIONS,
    feature_ctes,
    session_ctes,
    utc,
)

BUILD_USER_TABLES = f"WITH {LOG_FEATURES} SELECT * FROM features"

FEATURES_AS_OF = f"""
WITH {LOG_SESSIONS}, {ANCHOR},
earlier AS (SELECT * FROM ev WHERE epoch_s <= {CUTOFF}),
begun AS (SELECT * FROM sessions WHERE first_s <= {CUTOFF}),
{feature_ctes("earlier", "begun")}
SELECT * EXCLUDE (bought) FROM features"""

STRICT_TIME_TRAINING_SET = f"""
WITH {LOG_EVENTS}, {ANCHOR},
earlier AS (SELECT * FROM ev WHERE epoch_s <= {CUTOFF}), {session_ctes("earlier")}, {feature_ctes("earlier")}
SELECT coalesce(COLUMNS(* EXCLUDE (bought)), 0),
       (user_id IN (SELECT user_id FROM ev
                    WHERE behavior_type = 'buy' AND epoch_s > {CUTOFF} AND epoch_s <= {LABEL_END}))::INT AS bought
FROM features"""

LEAK_FREE_FEATURE_MATRIX = f"""
WITH {LOG_EVENTS},
browsing AS (SELECT * FROM ev WHERE behavior_type <> 'buy'),
{session_ctes("browsing")}, {feature_ctes("browsing")}
SELECT user_id, coalesce(COLUMNS(* EXCLUDE (user_id, bought)), 0)::DOUBLE,
       (user_id IN (SELECT user_id FROM ev WHERE behavior_type = 'buy'))::INT AS bought
FROM features"""

SUPPLIED_SESSION_FEATURES = f"""
WITH {EXPORT_SESSIONS}
SELECT user_id, count(session_id) AS n_sessions, coalesce(avg(raw_length), 0) AS avg_session_len,
       coalesce(median(raw_length), 0) AS median_session_len,
       coalesce(avg(duration_minutes), 0) AS avg_session_duration_min,
       coalesce(max(duration_minutes), 0) AS max_session_duration_min
FROM (SELECT DISTINCT user_id FROM tagged) LEFT JOIN sessions USING (user_id) GROUP BY user_id"""

PURCHASE_LABELS = f"""
SELECT DISTINCT user_id, EXISTS (
    FROM behavior_log AS log
    WHERE log.user_id = user_panels.user_id AND behavior_type = 'buy'
      AND {utc("epoch_s")} BETWEEN TIMESTAMP '2025-03-10' AND TIMESTAMP '2025-03-13'
)::INT AS bought
FROM user_panels WHERE user_id IS NOT NULL"""

"""DuckDB SQL equivalents of the ``upkeep`` queries that need no fitted model, computed as full rebuilds."""

from journeykit.queries.common_sql import LOG_SESSIONS, feature_ctes, session_ctes

RESUME_AND_RERUN_STEPS = f"WITH {LOG_SESSIONS}" + " UNION ALL ".join(
    f"""
SELECT '{run_name}' AS run, {minutes} AS gap_minutes, count(*) AS n_events,
       count(DISTINCT (user_id, session_no)) AS n_sessions, count(DISTINCT user_id) AS n_users,
       count(DISTINCT (user_id, session_no)) FILTER (behavior_type = 'buy') AS n_buying_sessions,
       count(DISTINCT user_id) FILTER (behavior_type = 'buy') AS n_buyers
FROM (SELECT *, count(*) FILTER (gap_s > {minutes} * 60)
                    OVER (PARTITION BY user_id ORDER BY epoch_s, event_id) AS session_no FROM gaps)"""
    for run_name, minutes in (("resumed", 30), ("changed", 60))
)

MERGE_FEED_INTO_LOG = """
SELECT *, 'kept' AS origin FROM behavior_log ANTI JOIN behavior_feed USING (event_id)
UNION ALL
SELECT DISTINCT * EXCLUDE (arrived_at), if(event_id IN (SELECT event_id FROM behavior_log), 'replaced', 'inserted')
FROM behavior_feed"""

_MERGED_SESSIONS = f"""
ev AS (
    SELECT * FROM ({MERGE_FEED_INTO_LOG})
    WHERE user_id IS NOT NULL AND behavior_type IS NOT NULL AND epoch_s IS NOT NULL
), {session_ctes("ev")}"""

REFRESH_SESSIONS = f"""
WITH {_MERGED_SESSIONS}
SELECT session_id, user_id, session_start, session_end, raw_length, has_buy, has_cart, has_fav FROM sessions"""

REFRESH_USER_FEATURES = (
    f"WITH {_MERGED_SESSIONS}, {feature_ctes('ev')} SELECT * FROM features"
)

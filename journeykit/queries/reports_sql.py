"""DuckDB SQL equivalents of the exact queries in ``reports``."""

from journeykit.queries.audience_sql import COHORT_MEANS
from journeykit.queries.common_sql import (
    ANCHOR,
    CUTOFF,
    EXPORT_SESSIONS,
    LABEL_END,
    LOG_EVENTS,
    LOG_SESSIONS,
    ratio,
    utc,
)
from journeykit.queries.conversion_sql import (
    LOSS_DISTRIBUTION,
    SESSION_FUNNEL,
    USER_FUNNEL,
)
from journeykit.queries.journeys_sql import JOURNEY_TRANSITIONS, TOP_RAW_PATHS

BEHAVIOR_DISTRIBUTION = """
SELECT behavior_type, count(*) AS n_events, count(*) / sum(count(*)) OVER () AS share
FROM behavior_log WHERE behavior_type IN ('pv', 'cart', 'fav', 'buy') GROUP BY 1"""

WINDOW_ANCHOR = f"""
WITH {LOG_EVENTS}, {ANCHOR}
SELECT {utc("anchor_s")}::DATE AS anchor_date, {utc(CUTOFF)} AS feature_cutoff, {utc(LABEL_END)} AS label_end,
       (SELECT count(*) FROM ev WHERE epoch_s < anchor_s) AS n_before,
       (SELECT count(*) FROM ev WHERE epoch_s BETWEEN anchor_s AND {LABEL_END}) AS n_inside,
       (SELECT count(*) FROM ev WHERE epoch_s > {LABEL_END}) AS n_after
FROM anchor"""

DAILY_EVENTS = f"""
WITH {LOG_EVENTS}, {ANCHOR}
SELECT {utc("epoch_s")}::DATE AS event_date, count(*) AS n_events
FROM ev WHERE epoch_s >= (SELECT anchor_s FROM anchor) GROUP BY 1"""

OVERVIEW_KPIS = f"""
WITH {LOG_SESSIONS}
SELECT count(*) AS n_events, count(DISTINCT user_id) AS n_users, count(DISTINCT session_id) AS n_sessions,
       count(DISTINCT user_id) FILTER (behavior_type = 'buy') AS n_converted_users,
       count(DISTINCT session_id) FILTER (behavior_type = 'buy') AS n_converted_sessions,
       floor(100 * n_events / nullif(n_sessions, 0) + 0.5) / 100 AS avg_session_length,
       {utc("min(epoch_s)")}::DATE AS first_date, {utc("max(epoch_s)")}::DATE AS last_date
FROM tagged"""

CORE_SUMMARY = f"""
WITH {EXPORT_SESSIONS},
buyers AS (SELECT DISTINCT user_id FROM tagged WHERE behavior_type = 'buy'),
lost AS (SELECT user_id FROM tagged WHERE behavior_type = 'pv' EXCEPT FROM buyers)
SELECT (SELECT count(*) FROM tagged) AS n_events, count(*) AS n_sessions,
       (SELECT count(*) FROM buyers) AS n_buyers, (SELECT count(*) FROM lost) AS n_lost_users,
       count(*) FILTER (has_cart) AS n_cart_sessions, count(*) FILTER (has_buy) AS n_buy_sessions,
       {ratio("n_cart_sessions", "n_sessions")} AS cart_rate,
       {ratio("n_buy_sessions", "n_sessions")} AS buy_rate,
       {ratio("n_sessions - n_cart_sessions", "n_sessions")} AS pv_to_cart_loss,
       {ratio("n_cart_sessions - n_buy_sessions", "n_cart_sessions")} AS cart_to_buy_loss,
       count(*) FILTER (loss_pattern = 'pure_pv') AS n_pure_pv,
       count(*) FILTER (loss_pattern = 'cart_abandoned') AS n_cart_abandoned,
       count(*) FILTER (loss_pattern = 'fav_only') AS n_fav_only,
       {ratio("n_pure_pv", "n_sessions - n_buy_sessions")} AS pure_pv_share,
       {ratio("n_cart_abandoned", "n_sessions - n_buy_sessions")} AS cart_abandoned_share,
       {ratio("n_fav_only", "n_sessions - n_buy_sessions")} AS fav_only_share
FROM sessions"""


def _unpivot_sql(single_row_query: str) -> str:
    return f"(FROM (SELECT COLUMNS(*)::DOUBLE FROM ({single_row_query})) UNPIVOT INCLUDE NULLS (x FOR name IN (*)))"


_OVERVIEW_WITH_EPOCH_DAYS = f"""
SELECT * REPLACE (first_date - DATE '1970-01-01' AS first_date, last_date - DATE '1970-01-01' AS last_date)
FROM ({OVERVIEW_KPIS})"""


def _escape_node_sql(node: str) -> str:
    return rf"replace(replace({node}, '\', '\\'), '→', '\→')"


PUBLISH_ANALYSIS_METRICS = f"""
SELECT 'funnel' AS document, 'user.' || name AS metric, x AS value FROM {_unpivot_sql(USER_FUNNEL)}
UNION ALL SELECT 'funnel', 'session.' || name, x FROM {_unpivot_sql(SESSION_FUNNEL)}
UNION ALL SELECT 'loss_patterns', loss_pattern, n_sessions FROM ({LOSS_DISTRIBUTION})
UNION ALL SELECT 'loss_patterns', 'total_non_buying', pv - buy FROM ({SESSION_FUNNEL})
UNION ALL SELECT 'feature_compare', metric || unnest(['.converted', '.lost']), unnest([converted, lost])
          FROM ({COHORT_MEANS})
UNION ALL SELECT 'transitions', {_escape_node_sql("source")} || '→' || {_escape_node_sql("target")}, n_transitions
          FROM ({JOURNEY_TRANSITIONS})
UNION ALL SELECT 'overview', name, x FROM {_unpivot_sql(_OVERVIEW_WITH_EPOCH_DAYS)}"""

_STAGES = "unnest(['pv', 'cart', 'buy']), unnest([pv, cart, buy])"

REFRESH_DASHBOARD_TABLES = f"""
WITH {LOG_EVENTS}
SELECT 'behaviors' AS chart, behavior_type AS label, count(*) AS n
FROM ev WHERE behavior_type IN ('pv', 'cart', 'fav', 'buy') GROUP BY behavior_type
UNION ALL SELECT 'days', event_date::VARCHAR, n_events FROM ({DAILY_EVENTS})
UNION ALL SELECT 'user_funnel', {_STAGES} FROM ({USER_FUNNEL})
UNION ALL SELECT 'session_funnel', {_STAGES} FROM ({SESSION_FUNNEL})
UNION ALL SELECT 'paths', path, n_sessions FROM ({TOP_RAW_PATHS})"""

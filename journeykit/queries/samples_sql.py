"""DuckDB SQL equivalents of the queries in ``samples``."""

from journeykit.queries.common_sql import RAW_LINES, count_of, ratio


def _user_sample_sql(table: str) -> str:
    return f"""
SELECT * FROM {table} SEMI JOIN (
    SELECT user_id FROM (SELECT DISTINCT user_id FROM {table} WHERE user_id IS NOT NULL)
    QUALIFY row_number() OVER (ORDER BY md5('42:' || user_id)) <= least(5000, ceil(count(*) OVER () / 2))
) USING (user_id)"""


SAMPLE_COMPLETE_USERS = f"WITH {RAW_LINES} {_user_sample_sql('good')}"

HEAD_SAMPLE = "SELECT * FROM behavior_log ORDER BY event_id LIMIT 100000"


def _behavior_metrics_sql(table: str) -> str:
    shares = [
        ratio(f"100 * {count_of(behavior)}", "count(*)")
        for behavior in ("pv", "cart", "fav", "buy")
    ]
    return f"""
    SELECT unnest(['pv_share', 'cart_share', 'fav_share', 'buy_share', 'buy_per_pv']) AS metric,
           unnest([{", ".join(shares)}, {ratio(f"100 * {count_of('buy')}", count_of("pv"))}]) AS pct
    FROM {table}"""


def _sample_vs_full_sql(sample_query: str) -> str:
    return f"""
WITH sampled AS ({sample_query}), whole AS ({_behavior_metrics_sql("behavior_log")}), part AS ({_behavior_metrics_sql("sampled")})
SELECT metric, whole.pct AS full_pct, part.pct AS sample_pct, abs(whole.pct - part.pct) AS abs_diff
FROM whole JOIN part USING (metric)"""


HEAD_VS_FULL = _sample_vs_full_sql(HEAD_SAMPLE)

USER_SAMPLE_VS_FULL = _sample_vs_full_sql(_user_sample_sql("behavior_log"))

_PANEL_MEMBERS = "(SELECT DISTINCT panel, user_id AS member FROM user_panels)"

PANEL_HISTORIES = f"SELECT panel, behavior_log.* FROM {_PANEL_MEMBERS} JOIN behavior_log ON member = user_id"

PANEL_INTEGRITY = f"""
SELECT panel, count(DISTINCT member) AS n_listed, count(DISTINCT user_id) AS n_found,
       n_listed - n_found AS n_missing, count(event_id) AS n_events,
       n_events / nullif(n_found, 0) AS events_per_user, n_missing = 0 AS is_complete
FROM {_PANEL_MEMBERS} LEFT JOIN behavior_log ON member = user_id GROUP BY panel"""

_BEHAVIOR_COUNT_COLUMNS = f"""
count(behavior_type) AS n_total, unnest(['pv', 'cart', 'fav', 'buy']) AS behavior,
unnest([{count_of("pv")}, {count_of("cart")}, {count_of("fav")}, {count_of("buy")}]) AS n_events,
unnest([89.6, 5.5, 2.5, 2.4])::DOUBLE AS expected_pct"""

_DISTRIBUTION_CHECK_COLUMNS = f"""
behavior AS behavior_type, n_events, {ratio("100 * n_events", "n_total")} AS pct, expected_pct,
abs(pct - expected_pct) > 1.5 + 1e-12 AS deviates"""

DISTRIBUTION_CHECK = f"SELECT {_DISTRIBUTION_CHECK_COLUMNS} FROM (SELECT {_BEHAVIOR_COUNT_COLUMNS} FROM behavior_log)"

PANEL_DISTRIBUTION_CHECK = f"""
SELECT panel, {_DISTRIBUTION_CHECK_COLUMNS}
FROM (SELECT panel, {_BEHAVIOR_COUNT_COLUMNS} FROM {_PANEL_MEMBERS} LEFT JOIN behavior_log ON member = user_id GROUP BY panel)"""

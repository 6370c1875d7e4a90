"""DuckDB reference SQL for the ``conversion`` queries."""

from journeykit.queries.common_sql import LOG_EVENTS, LOG_SESSIONS, ratio, utc

_USERS_PER_STAGE = ", ".join(
    f"count(DISTINCT user_id) FILTER (behavior_type = '{stage}') AS {stage}"
    for stage in ("pv", "cart", "buy")
)
_RATES = f"""
{ratio("cart", "pv")} AS cart_rate_from_pv, {ratio("buy", "pv")} AS buy_rate_from_pv,
{ratio("buy", "cart")} AS cart_to_buy"""

USER_FUNNEL = f"WITH {LOG_EVENTS} SELECT count(DISTINCT user_id) AS n_users, {_USERS_PER_STAGE}, {_RATES} FROM ev"

SESSION_FUNNEL = f"""
WITH {LOG_SESSIONS}
SELECT count(*) AS pv, count(*) FILTER (has_cart) AS cart, count(*) FILTER (has_buy) AS buy, {_RATES},
       {ratio("pv - cart", "pv")} AS pv_to_cart_loss, {ratio("cart - buy", "cart")} AS cart_to_buy_loss
FROM sessions"""

FUNNEL_STAGES = f"""
WITH levels AS (
    SELECT 'user' AS level, pv, cart, buy FROM ({USER_FUNNEL})
    UNION ALL
    SELECT 'session', pv, cart, buy FROM ({SESSION_FUNNEL})
)
SELECT level, 'pv' AS stage, pv AS n, {ratio("pv", "pv")} AS share_of_first, NULL::DOUBLE AS share_of_previous
FROM levels
UNION ALL SELECT level, 'cart', cart, {ratio("cart", "pv")}, {ratio("cart", "pv")} FROM levels
UNION ALL SELECT level, 'buy', buy, {ratio("buy", "pv")}, {ratio("buy", "cart")} FROM levels"""

ORDERED_FUNNEL = f"WITH {LOG_SESSIONS}" + " UNION ALL ".join(
    f"""
SELECT '{level}' AS level, count(*) FILTER (word LIKE '%p%') AS n_pv,
       count(*) FILTER (regexp_matches(word, 'p.*c')) AS n_pv_cart,
       count(*) FILTER (regexp_matches(word, 'p.*c.*b')) AS n_pv_cart_buy,
       {ratio("n_pv_cart", "n_pv")} AS pv_to_cart, {ratio("n_pv_cart_buy", "n_pv_cart")} AS cart_to_buy
FROM (SELECT string_agg(behavior_type[1], '' ORDER BY epoch_s, event_id) AS word
      FROM tagged WHERE behavior_type IN ('pv', 'cart', 'buy') GROUP BY {level}_id)"""
    for level in ("user", "session")
)

CATEGORY_FUNNEL = f"""
WITH {LOG_EVENTS}
SELECT category_id, {_USERS_PER_STAGE},
       count(DISTINCT user_id) FILTER (behavior_type IN ('pv', 'buy')) - buy AS n_lost, {_RATES}
FROM ev WHERE category_id IS NOT NULL GROUP BY category_id"""

LOSS_PATTERNS = f"WITH {LOG_SESSIONS} SELECT session_id, user_id, has_buy, loss_pattern FROM sessions"

LOSS_DISTRIBUTION = f"""
WITH {LOG_SESSIONS}
SELECT loss_pattern, count(*) AS n_sessions, (sum(count(*)) OVER ())::BIGINT AS total_non_buying,
       n_sessions / total_non_buying AS share
FROM sessions WHERE NOT has_buy GROUP BY loss_pattern QUALIFY loss_pattern IS NOT NULL"""

HOURLY_SESSION_OUTCOMES = f"""
WITH {LOG_SESSIONS}
SELECT hour(session_start)::INT AS start_hour, count(*) AS n_sessions, count(*) FILTER (has_buy) AS n_buying,
       count(*) FILTER (loss_pattern = 'cart_abandoned') AS n_cart_abandoned,
       count(*) FILTER (loss_pattern = 'fav_only') AS n_fav_only,
       count(*) FILTER (loss_pattern = 'pure_pv') AS n_pure_pv,
       count(*) FILTER (NOT has_buy AND loss_pattern IS NULL) AS n_no_pattern, avg(has_buy::INT) AS buy_rate
FROM sessions GROUP BY 1"""

ABANDONED_CART_RECOVERY = f"""
WITH {LOG_SESSIONS},
carts AS (
    SELECT sessions.user_id, session_start, last_s, item_id, count(*) AS n_carts
    FROM tagged JOIN sessions USING (session_id)
    WHERE behavior_type = 'cart' AND item_id IS NOT NULL AND NOT has_buy GROUP BY ALL
)
SELECT carts.user_id, session_start, carts.item_id, n_carts, {utc("min(epoch_s)")} AS recovered_at,
       min(epoch_s - last_s) / 60 AS minutes_to_recovery
FROM carts LEFT JOIN (SELECT * FROM ev WHERE behavior_type = 'buy') AS buys
    ON buys.user_id = carts.user_id AND buys.item_id = carts.item_id AND epoch_s > last_s
GROUP BY ALL"""

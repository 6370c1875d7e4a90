"""Shared CTEs and expressions for the DuckDB reference SQL."""

LOG_EVENTS = """
ev AS (
    SELECT * FROM behavior_log
    WHERE user_id IS NOT NULL AND behavior_type IS NOT NULL AND epoch_s IS NOT NULL
)"""

FLAGS = """
    bool_or(behavior_type = 'buy') AS has_buy,
    bool_or(behavior_type = 'cart') AS has_cart,
    bool_or(behavior_type = 'fav') AS has_fav,
    CASE WHEN bool_or(behavior_type = 'buy') THEN NULL
         WHEN bool_or(behavior_type = 'cart') THEN 'cart_abandoned'
         WHEN bool_or(behavior_type = 'fav') THEN 'fav_only'
         WHEN bool_and(behavior_type = 'pv') THEN 'pure_pv' END AS loss_pattern"""


def utc(epoch_seconds: str) -> str:
    """Return SQL that converts Unix epoch seconds to a timestamp."""
    return f"make_timestamp(({epoch_seconds})::BIGINT * 1000000)"


def ratio(numerator: str, denominator: str) -> str:
    """Return SQL for a safe division that yields 0 when the denominator is zero."""
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def count_of(behavior: str) -> str:
    """Return a SQL aggregate that counts the rows with the given behaviour type."""
    return f"count(*) FILTER (behavior_type = '{behavior}')"


# Expects sessionized events in "tagged". Defines "steps" (adds lag/lead behaviours) and "sessions" (one row per session).
_STEPS_AND_SESSIONS = f"""
steps AS (
    SELECT *, lag(behavior_type) OVER w AS previous, lead(behavior_type) OVER w AS following,
           row_number() OVER w AS step_no
    FROM tagged WINDOW w AS (PARTITION BY session_id ORDER BY epoch_s, event_id)
),
sessions AS (
    SELECT session_id, arg_min(user_id, step_no) AS user_id,
           min(epoch_s) AS first_s, max(epoch_s) AS last_s,
           {utc("min(epoch_s)")} AS session_start, {utc("max(epoch_s)")} AS session_end,
           count(*) AS raw_length, (max(epoch_s) - min(epoch_s)) / 60 AS duration_minutes, {FLAGS},
           string_agg(behavior_type, '→' ORDER BY step_no) AS raw_sequence,
           string_agg(behavior_type, '→' ORDER BY step_no)
               FILTER (previous IS DISTINCT FROM behavior_type) AS compressed_sequence,
           count(*) FILTER (previous IS DISTINCT FROM behavior_type) AS compressed_length
    FROM steps GROUP BY session_id
)"""


def session_ctes(events_table: str) -> str:
    """Return the ``tagged``, ``steps`` and ``sessions`` CTEs, sessionizing on a 30-minute inactivity gap."""
    return f"""
gaps AS (
    SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s, event_id) AS gap_s
    FROM {events_table}
),
tagged AS (
    SELECT *, printf('%d_%03d', user_id, count(*) FILTER (gap_s IS NULL OR gap_s > 1800)
                  OVER (PARTITION BY user_id ORDER BY epoch_s, event_id)) AS session_id
    FROM gaps
), {_STEPS_AND_SESSIONS}"""


LOG_SESSIONS = f"{LOG_EVENTS}, {session_ctes('ev')}"

EXPORT_TIME = """
CASE WHEN strftime(try_strptime(event_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = event_time
          AND length(event_time) = 19 AND event_time >= '0001'
     THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END"""

EXPORT_SESSIONS = f"""
timed AS (SELECT *, row_no AS event_id, epoch({EXPORT_TIME})::BIGINT AS epoch_s FROM tagged_events),
tagged AS (
    SELECT * FROM timed
    WHERE user_id IS NOT NULL AND behavior_type IS NOT NULL AND session_id IS NOT NULL AND epoch_s IS NOT NULL
), {_STEPS_AND_SESSIONS}"""

# Start of the observation window for "ev", in Unix epoch seconds.
ANCHOR = """
anchor AS (SELECT (floor(quantile_cont(epoch_s, 0.01) / 86400) * 86400)::BIGINT AS anchor_s FROM ev)"""
CUTOFF = "(SELECT anchor_s + 7 * 86400 FROM anchor)"
LABEL_END = "(SELECT anchor_s + 10 * 86400 FROM anchor)"

# "judged" holds every raw line with its validation status; "good" holds the valid rows cast to their types.
RAW_LINES = """
fields AS (SELECT *, string_split(line_text, ',') AS f FROM raw_log_lines),
judged AS (
    SELECT *, CASE
        WHEN line_text IS NULL OR line_text = '' THEN 'blank'
        WHEN len(f) <> 5 THEN 'bad_fields'
        WHEN list_bool_and([regexp_full_match(x, '[+-]?[0-9]+') AND try_cast(x AS BIGINT) IS NOT NULL
                            FOR x IN [f[1], f[2], f[3], f[5]]]) THEN 'good'
        ELSE 'bad_number' END AS verdict
    FROM fields
),
good AS (
    SELECT try_cast(f[1] AS BIGINT) AS user_id, try_cast(f[2] AS BIGINT) AS item_id,
           try_cast(f[3] AS BIGINT) AS category_id, nullif(f[4], '') AS behavior_type,
           try_cast(f[5] AS BIGINT) AS epoch_s
    FROM judged WHERE verdict = 'good'
)"""


def feature_ctes(events_table: str, sessions_table: str = "sessions") -> str:
    """Return CTEs ending in ``features``, which holds the 23 features and the label for each user."""
    return f"""
by_event AS (
    SELECT user_id, count(*) FILTER (behavior_type <> 'buy') AS total_events,
           {count_of("pv")} AS n_pv, {count_of("cart")} AS n_cart, {count_of("fav")} AS n_fav,
           count(DISTINCT category_id) AS n_categories, count(DISTINCT item_id) AS n_items,
           count(DISTINCT {utc("epoch_s")}::DATE) AS n_active_days,
           avg((hour({utc("epoch_s")}) >= 18)::INT) AS evening_ratio,
           avg(pause_s) / 60 AS mean_inter_event_gap_min,
           (max(epoch_s) - min(epoch_s)) // 86400 + 1 AS activity_span_days,
           bool_or(behavior_type = 'buy')::INT AS bought
    FROM (SELECT *, epoch_s - lag(epoch_s) OVER (PARTITION BY user_id ORDER BY epoch_s) AS pause_s
          FROM {events_table})
    GROUP BY user_id
),
by_session AS (
    SELECT user_id, count(*) AS n_sessions, avg(raw_length) AS avg_session_len,
           median(raw_length) AS median_session_len, avg(duration_minutes) AS avg_session_duration_min,
           max(duration_minutes) AS max_session_duration_min
    FROM {sessions_table} GROUP BY user_id
),
by_category AS (
    SELECT user_id, max(n) / sum(n) AS top1_category_share
    FROM (SELECT user_id, count(*) AS n FROM {events_table} WHERE category_id IS NOT NULL
          GROUP BY user_id, category_id)
    GROUP BY user_id
),
features AS (
    SELECT user_id, total_events, n_pv, n_cart, n_fav, n_categories, n_items, n_active_days, evening_ratio,
           mean_inter_event_gap_min, n_sessions, avg_session_len, median_session_len,
           avg_session_duration_min, max_session_duration_min,
           n_cart / greatest(n_pv, 1) AS cart_rate, n_fav / greatest(n_pv, 1) AS fav_rate,
           (n_cart + n_fav) / nullif(total_events, 0) AS interaction_rate,
           n_sessions / n_active_days AS sessions_per_active_day,
           total_events / n_active_days AS avg_events_per_active_day, activity_span_days,
           n_items / n_sessions AS items_per_session, top1_category_share,
           (n_cart > 0 AND n_fav > 0)::INT AS has_cart_and_fav, bought
    FROM by_event JOIN by_session USING (user_id) LEFT JOIN by_category USING (user_id)
)"""


LOG_FEATURES = f"{LOG_SESSIONS}, {feature_ctes('ev')}"


def split_ctes(users_table: str) -> str:
    """Return CTEs ending in ``split``, a stratified split that adds ``is_test`` to the labelled users."""
    return f"""
sizes AS (SELECT count(*) AS n, (count(*) + 4) // 5 AS t, count(*) FILTER (bought = 1) AS buyers FROM {users_table}),
quota AS (SELECT t, coalesce((2 * t * buyers + n) // nullif(2 * n, 0), 0) AS test_buyers FROM sizes),
split AS (
    SELECT *, row_number() OVER (PARTITION BY bought ORDER BY md5('42:' || user_id))
              <= (SELECT if(bought = 1, test_buyers, t - test_buyers) FROM quota) AS is_test
    FROM {users_table}
)"""

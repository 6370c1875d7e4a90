"""DuckDB SQL equivalents of the ``journeys`` queries, except approximate counts and purchase probabilities."""

from journeykit.queries.common_sql import EXPORT_SESSIONS, LOG_SESSIONS


def _top_paths_sql(column: str, k: int) -> str:
    return f"""
WITH {LOG_SESSIONS}
SELECT {column} AS path, count(*) AS n_sessions,
       (row_number() OVER (ORDER BY count(*) DESC, {column}))::INT AS path_rank
FROM sessions GROUP BY {column} QUALIFY path_rank <= {k}"""


RAW_PATHS = f"WITH {LOG_SESSIONS} SELECT session_id, user_id, raw_sequence, raw_length FROM sessions"

TOP_RAW_PATHS = _top_paths_sql("raw_sequence", 20)

TOP_COMPRESSED_PATHS = _top_paths_sql("compressed_sequence", 10)

TOP_PATHS_BY_OUTCOME = f"""
WITH {LOG_SESSIONS},
counts AS (
    SELECT if(has_buy, 'bought', loss_pattern) AS outcome, compressed_sequence AS path, count(*) AS n_sessions
    FROM sessions WHERE outcome IS NOT NULL GROUP BY ALL
)
SELECT *, n_sessions / sum(n_sessions) OVER (PARTITION BY outcome) AS share,
       (row_number() OVER (PARTITION BY outcome ORDER BY n_sessions DESC, path))::INT AS path_rank
FROM counts QUALIFY path_rank <= 10"""


def _node_label_sql(behavior: str) -> str:
    return (
        f"if(ltrim({behavior}, '_') IN ('start', 'end'), '_' || {behavior}, {behavior})"
    )


JOURNEY_TRANSITIONS = f"""
WITH {LOG_SESSIONS},
moves AS (
    SELECT coalesce({_node_label_sql("previous")}, 'start') AS source, {_node_label_sql("behavior_type")} AS target
    FROM steps WHERE previous IS DISTINCT FROM behavior_type
    UNION ALL
    SELECT {_node_label_sql("behavior_type")}, 'end' FROM steps WHERE following IS NULL
)
SELECT source, target, count(*) AS n_transitions FROM moves GROUP BY ALL"""

_NODES = "['start', 'pv', 'cart', 'fav', 'buy', 'end']"

JOURNEY_LINKS = f"""
SELECT list_position({_NODES}, source) - 1 AS source_index, list_position({_NODES}, target) - 1 AS target_index,
       n_transitions, source_index IN (0, 5) OR target_index IN (0, 5) AS is_pseudo
FROM ({JOURNEY_TRANSITIONS}) WHERE source_index >= 0 AND target_index >= 0"""

BEHAVIOR_FLOW_LINKS = f"""
WITH {EXPORT_SESSIONS}
SELECT list_position(['pv', 'cart', 'fav', 'buy'], previous) - 1 AS source_index,
       list_position(['pv', 'cart', 'fav', 'buy'], behavior_type) - 1 AS target_index, count(*) AS n_moves
FROM steps WHERE source_index <> target_index GROUP BY ALL"""

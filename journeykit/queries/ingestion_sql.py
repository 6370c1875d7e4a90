"""DuckDB SQL equivalents of the ``ingestion`` queries."""

from journeykit.queries.common_sql import EXPORT_TIME, RAW_LINES, count_of, utc

INGEST_RAW_LOG = f"WITH {RAW_LINES} SELECT * FROM good"


def _repair_integer(field: str) -> str:
    is_integer = rf"regexp_full_match({field}, '[+-]?([0-9]+|[0-9]{{1,15}}\.0+)')"
    return f"if({is_integer}, try_cast(split_part({field}, '.', 1) AS BIGINT), NULL)"


_SALVAGE = rf"""{RAW_LINES},
separated AS (
    SELECT file_name, starts_with(line_text, chr(65279)) AS marked, line_text[if(marked, 2, 1):] AS unmarked,
           regexp_replace(unmarked, '[^,;|\t]', '', 'g') IN (';;;;', '||||', repeat(chr(9), 4)) AS foreign_separator,
           regexp_split_to_array(unmarked, if(foreign_separator, '[;|\t]', ',')) AS g
    FROM judged WHERE verdict LIKE 'bad%'
),
shaped AS (
    SELECT *, len(g) = 6 AND g[5] <> '' AND g[6] = '' AS trailing_comma,
           len(g) = 9 AND regexp_full_match(g[5] || ',' || g[9], '[0-9]{{11,}},[0-9]{{10}}')
               AND abs(try_cast(g[5][:10] AS BIGINT) - try_cast(g[9][:10] AS BIGINT)) <= 30 * 86400 AS glued
    FROM separated
),
records AS (
    SELECT *, unnest(CASE WHEN glued THEN [g[:4] || [g[5][:10]], [g[5][11:]] || g[6:]]
                          WHEN trailing_comma THEN [g[:5]] ELSE [g] END) AS r
    FROM shaped
),
trimmed AS (SELECT *, [trim(r[1], ' '), trim(r[2], ' '), trim(r[3], ' '), r[4], trim(r[5], ' ')] AS t FROM records),
typed AS (
    SELECT *, t[5] AS event_time, epoch({EXPORT_TIME})::BIGINT AS text_time,
           [x IN ('', 'NaN', 'nan', 'NULL', 'null', 'None', '\N') FOR x IN t] AS absent,
           {_repair_integer("t[1]")} AS user_id, {_repair_integer("t[2]")} AS item_id,
           {_repair_integer("t[3]")} AS category_id, nullif(r[4], '') AS behavior_type,
           coalesce({_repair_integer("t[5]")}, text_time) AS epoch_s
    FROM trimmed
),
salvage AS (
    SELECT user_id, item_id, category_id, behavior_type, epoch_s, file_name,
           concat_ws('+', if(marked, 'byte_order_mark', NULL), if(foreign_separator, 'separator', NULL),
                     if(trailing_comma, 'trailing_comma', NULL), if(glued, 'glued', NULL), if(t <> r, 'padding', NULL),
                     if(contains(t[1] || t[2] || t[3] || t[5], '.'), 'whole_decimal', NULL),
                     if(text_time IS NULL, NULL, 'text_time'), if(absent[2] OR absent[3], 'missing_id', NULL)
           ) AS repairs,
           CASE WHEN t[1] = 'user_id' THEN 'header' WHEN len(r) <> 5 THEN 'field_count'
                WHEN user_id IS NULL THEN 'user_id' WHEN item_id IS NULL AND NOT absent[2] THEN 'item_id'
                WHEN category_id IS NULL AND NOT absent[3] THEN 'category_id'
                WHEN epoch_s IS NULL THEN 'epoch_s' END AS fault
    FROM typed
)"""

SALVAGE_RAW_LINES = (
    f"WITH {_SALVAGE} SELECT * EXCLUDE (fault) FROM salvage WHERE fault IS NULL"
)

RAW_DAMAGE_REPORT = f"""
WITH {_SALVAGE}
SELECT file_name, coalesce(fault, repairs) AS damage, fault IS NULL AS saved, count(*) AS n_records,
       count(*) FILTER (fault IS NULL AND behavior_type = 'buy') AS n_buys_saved,
       count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share_of_damage
FROM salvage GROUP BY 1, 2, 3"""

VALIDATE_RAW_FILES = f"""
WITH {RAW_LINES}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (verdict = 'blank') AS n_blank,
       count(*) FILTER (verdict = 'bad_fields') AS n_bad_fields,
       count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
       count(*) FILTER (verdict = 'good') AS n_good,
       min(line_no) FILTER (verdict LIKE 'bad%') AS first_bad_line, first_bad_line IS NULL AS loadable
FROM judged GROUP BY file_name"""

DATASET_PROFILE = f"""
SELECT count(*) AS n_rows, {count_of("pv")} AS n_pv, {count_of("cart")} AS n_cart,
       {count_of("fav")} AS n_fav, {count_of("buy")} AS n_buy,
       count(*) FILTER (coalesce(behavior_type, '') NOT IN ('pv', 'cart', 'fav', 'buy')) AS n_other,
       count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items,
       count(DISTINCT category_id) AS n_categories,
       {utc("min(epoch_s)")} AS first_ts, {utc("max(epoch_s)")} AS last_ts
FROM behavior_log"""

COMPACT_LOG_EXPORT = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, min({name}) AS min_value, max({name}) AS max_value,
       CASE count({name}) WHEN count(try_cast({name} AS SMALLINT)) THEN 'smallint'
                          WHEN count(try_cast({name} AS INTEGER)) THEN 'int'
                          ELSE 'bigint' END AS narrow_type,
       count(*) AS n_rows, count({name}) AS n_values
FROM behavior_log""" for name in ("user_id", "item_id", "category_id"))

_IS_KNOWN = "coalesce(behavior_type IN ('pv', 'cart', 'fav', 'buy'), false) AS is_known"

NORMALIZE_EVENT_TIMES = f"""
SELECT 'log' AS origin, event_id AS row_id, user_id, behavior_type, {_IS_KNOWN}, {utc("epoch_s")} AS ts
FROM behavior_log
UNION ALL
SELECT 'export', row_no, user_id, behavior_type, {_IS_KNOWN}, {EXPORT_TIME} FROM tagged_events"""

EVENTS_IN_WINDOW = f"""
SELECT event_id, user_id, item_id, category_id, behavior_type, {utc("epoch_s")} AS ts
FROM behavior_log
WHERE behavior_type IN ('cart', 'fav', 'buy') AND ts BETWEEN TIMESTAMP '2025-03-08' AND TIMESTAMP '2025-03-10'"""

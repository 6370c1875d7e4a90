"""Brute-force DuckDB SQL reference implementations of the exact corpus queries, intended for small tables."""

# One row per word in "texts", with its position and the next three words.
_RUNS_CTE = """
runs AS (
    SELECT *, lead(w1) OVER onward AS w2, lead(w1, 2) OVER onward AS w3, lead(w1, 3) OVER onward AS w4
    FROM (SELECT row_no, unnest(words) AS w1, unnest(range(len(words))) AS place FROM texts)
    WINDOW onward AS (PARTITION BY row_no ORDER BY place))"""

DUPLICATE_GROUPS = rf"""
WITH RECURSIVE
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents),
{_RUNS_CTE},
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, concat_ws(' ', w1, w2, w3, w4) AS shingle FROM runs WHERE w4 IS NOT NULL OR place = 0),
sizes AS (SELECT row_no, count(shingle) AS size FROM texts LEFT JOIN shingles USING (row_no) GROUP BY row_no),
common AS (
    SELECT a.row_no AS a, b.row_no AS b, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.row_no <> b.row_no GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.row_no = a JOIN sizes y ON y.row_no = b
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)),
reached(row_no, doc_id) AS (
    SELECT row_no, doc_id FROM texts UNION SELECT a, doc_id FROM links JOIN reached ON row_no = b)
SELECT doc_id, size AS n_shingles,
       (SELECT min(doc_id) FROM reached WHERE reached.row_no = texts.row_no) AS component_id,
       (SELECT count(*) FROM links WHERE a = texts.row_no) AS n_links
FROM texts JOIN sizes USING (row_no)
"""

NEAREST_VECTORS = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0),
scores AS (
    SELECT q.row_no, q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

RULE_VERDICTS = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, source,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines,
           len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols
    FROM documents),
{_RUNS_CTE},
repeats AS (
    SELECT row_no, count(DISTINCT place + shift) AS covered
    FROM (FROM runs QUALIFY count(w3) OVER (PARTITION BY row_no, w1, w2, w3) > 1), range(3) shifts(shift)
    GROUP BY row_no),
measured AS (
    SELECT doc_id, source, len(words) AS n_words,
           coalesce(list_sum([length(w) FOR w IN words]), 0)::BIGINT AS word_chars, n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * word_chars OR 100 * n_dup_lines > 50 * len(lines) AS failed
    FROM texts LEFT JOIN repeats USING (row_no)),
hosts AS (
    SELECT source, count(*) AS n_docs, count_if(failed) AS n_failed
    FROM measured WHERE source IS NOT NULL GROUP BY source),
moments AS (
    SELECT avg(n_failed / n_docs) AS mean, avg(n_failed / n_docs) FILTER (n_docs > 1) AS mean_with_pairs,
           avg(n_failed * (n_failed - 1) / (n_docs * (n_docs - 1))) FILTER (n_docs > 1) AS both_fail
    FROM hosts),
beta AS (
    SELECT mean, both_fail - 2 * mean * mean_with_pairs + mean * mean AS spread,
           CASE WHEN spread IS NULL THEN 2 WHEN spread <= 0 THEN 1000
                ELSE least(greatest(mean * (1 - mean) / spread - 1, 2), 1000) END AS strength
    FROM moments),
rates AS (
    SELECT source, (n_failed + mean * strength) / (n_docs + strength) AS rate,
           2 * n_failed > n_docs AND rate - 2 * sqrt(rate * (1 - rate) / (n_docs + strength + 1)) > 0.5 AS rejected
    FROM hosts, beta)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND rejected IS NOT TRUE AS kept, rate AS host_failure_rate, rejected IS TRUE AS host_rejected
FROM measured LEFT JOIN rates USING (source)
"""

ARCHIVED_PAGES = """
WITH ranked AS (
    SELECT page_id, url, coalesce(html, '') AS content, unhex(sha1(content))::BIT::VARCHAR AS bits,
           row_number() OVER copies AS place, first_value(page_id) OVER copies AS original
    FROM (SELECT page_id, url, html FROM pages)
    WINDOW copies AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST, url NULLS FIRST))
SELECT page_id, strlen(content) AS payload_bytes,
       array_to_string(
           ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1] FOR i IN range(1, 160, 5)], '')
           AS payload_digest,
       if(place = 1, 'response', 'revisit') AS record_type, if(place > 1, original, NULL) AS refers_to,
       coalesce(nullif(url, ''), 'about:blank') AS url
FROM ranked
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT part, doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           list_distinct([
               if(len(words) < 200, 'A', NULL),
               if(100 * len(list_distinct(words)) < 50 * len(words), 'B', NULL),
               if(100 * len(regexp_extract_all(content, '[A-Z]')) > 2 * length(content), 'C', NULL),
               if(regexp_matches(content, '[#$%&*|]'), 'D', NULL),
               if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', NULL)]) AS fails
    FROM texts),
letters(letter) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
orders(names) AS (
    SELECT [letter] FROM letters
    UNION ALL SELECT list_append(names, letter) FROM orders JOIN letters ON NOT list_contains(names, letter)),
steps AS (SELECT names, unnest(range(1, 6))::INT AS step FROM orders WHERE len(names) = 5),
fates AS (
    SELECT *, list_has_any(fails, names[:step - 1]) AS gone, list_contains(fails, names[step]) AS failing
    FROM judged, steps),
counts AS (
    SELECT part, array_to_string(names, '') AS filter_order, step,
           count(*) FILTER (NOT gone AND NOT failing) AS kept, count(*) FILTER (NOT gone AND failing) AS removed,
           count(*) FILTER (gone AND failing) AS redundant, count(*) FILTER (fails = [names[step]]) AS unique_fails,
           count(*) FILTER (NOT gone AND failing AND good) AS good_lost,
           count(*) FILTER (NOT gone AND failing AND toxic) AS toxic_lost, names[step] AS letter
    FROM fates GROUP BY part, names, step)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley, letter AS filter
FROM counts
"""

TRAINING_TRIPLETS = """
WITH vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, label AS class,
           [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND label IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0),
scores AS MATERIALIZED (
    SELECT a.row_no AS anchor, a.vec_id AS anchor_id, c.row_no, c.vec_id, a.class = c.class AS alike,
           list_inner_product(a.vector, c.vector)::BIGINT AS score
    FROM vectors a JOIN vectors c ON a.vec_id <> c.vec_id WHERE a.vec_id % 50 = 0),
positives AS (
    FROM scores WHERE alike QUALIFY row_number() OVER (PARTITION BY anchor ORDER BY score DESC, vec_id) <= 5)
SELECT p.anchor_id, p.vec_id AS positive_id,
       (row_number() OVER (PARTITION BY p.anchor, p.row_no ORDER BY n.score DESC, n.vec_id))::INT AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n ON p.anchor = n.anchor
WHERE NOT n.alike AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""

"""DuckDB SQL equivalents of the ``modelling`` queries that do not require a fitted model."""

from journeykit.operators.features import FEATURES
from journeykit.queries.common_sql import (
    ANCHOR,
    CUTOFF,
    LABEL_END,
    LOG_EVENTS,
    LOG_FEATURES,
    feature_ctes,
    session_ctes,
    split_ctes,
    utc,
)
from journeykit.queries.features_sql import STRICT_TIME_TRAINING_SET

STRATIFIED_SPLIT = f"""
WITH {LOG_EVENTS},
users AS (SELECT user_id, bool_or(behavior_type = 'buy')::INT AS bought FROM ev GROUP BY user_id),
{split_ctes("users")}
SELECT * FROM split"""

TIME_SPLIT = f"""
WITH {LOG_EVENTS}, {ANCHOR},
users AS (
    SELECT user_id, {utc(CUTOFF)} AS feature_cutoff,
           bool_or(behavior_type = 'buy' AND epoch_s BETWEEN {CUTOFF} AND {LABEL_END})::INT AS bought
    FROM ev GROUP BY user_id HAVING min(epoch_s) <= {CUTOFF}
),
{split_ctes("users")}
SELECT * FROM split"""

_Z_SCORES = ",".join(
    f"""
    ({name} - (SELECT avg({name}) FROM training))
    / (SELECT if(min({name}) = max({name}), 1, stddev_pop({name})) FROM training) AS {name}"""
    for name in FEATURES
)

STANDARDIZE_FEATURES = f"""
WITH {LOG_FEATURES},
matrix AS (SELECT coalesce(COLUMNS(*), 0) FROM features), {split_ctes("matrix")},
training AS MATERIALIZED (SELECT * FROM split WHERE NOT is_test)
SELECT user_id, bought, is_test, {_Z_SCORES} FROM split"""

CLASS_WEIGHTS = f"""
WITH classes AS (
    SELECT bought, count(*) FILTER (NOT is_test) AS n_train, count(*) FILTER (is_test) AS n_test
    FROM (VALUES (0), (1)) AS labels (bought) LEFT JOIN ({STRATIFIED_SPLIT}) USING (bought) GROUP BY bought
)
SELECT *, n_test / nullif(sum(n_test) OVER (), 0) AS test_share,
       sum(n_train) OVER () / nullif(2 * n_train, 0) AS balanced_weight,
       if(bought = 0, 1, (sum(n_train) OVER () - n_train) / greatest(n_train, 1)) AS boosting_weight
FROM classes"""

_RECENT_FEATURES = f"""
WITH {LOG_EVENTS}, {ANCHOR},
recent AS (FROM ev WHERE epoch_s > {LABEL_END} - 7 * 86400 AND epoch_s <= {LABEL_END}),
{session_ctes("recent")}, {feature_ctes("recent")}
FROM features"""

_FEATURE_VALUES = f"""
unnest({list(FEATURES)}) AS feature, unnest([{", ".join(f"coalesce({name}, 0)::DOUBLE" for name in FEATURES)}]) AS x"""

FEATURE_DRIFT = f"""
WITH cells AS MATERIALIZED (
    SELECT true AS learned, {_FEATURE_VALUES} FROM ({STRICT_TIME_TRAINING_SET})
    UNION ALL SELECT false, {_FEATURE_VALUES} FROM ({_RECENT_FEATURES})
),
sides AS (
    SELECT feature, count(x) FILTER (learned) AS n_training, count(x) FILTER (NOT learned) AS n_current,
           avg(x) FILTER (learned) AS training_mean, avg(x) FILTER (NOT learned) AS current_mean,
           list(x ORDER BY x) FILTER (learned) AS ascending
    FROM unnest({list(FEATURES)}) AS names(feature) LEFT JOIN cells USING (feature) GROUP BY feature
),
deciles AS (SELECT feature, [ascending[(k * n_training + 9) // 10] FOR k IN range(1, 10)] AS edges FROM sides),
bins AS (
    SELECT feature, len([edge FOR edge IN edges IF x - edge > 1e-9]) AS bin,
           greatest(count(*) FILTER (learned) / nullif(max(n_training), 0), 0.0001) AS t,
           greatest(count(*) FILTER (NOT learned) / nullif(max(n_current), 0), 0.0001) AS c
    FROM cells JOIN deciles USING (feature) JOIN sides USING (feature) GROUP BY 1, 2
)
SELECT * EXCLUDE (ascending),
       if(least(n_training, n_current) > 0,
          (SELECT sum((c - t) * ln(c / t)) FROM bins WHERE bins.feature = sides.feature), NULL) AS psi
FROM sides"""

"""The run log jobs in DuckDB SQL."""

RUN_METRICS_FLATTENED = """
WITH RECURSIVE members AS (
    SELECT DISTINCT entry_id, run_id, NULL::VARCHAR AS metric, []::BIGINT[] AS place,
           try_cast(metrics_json AS JSON) AS content
    FROM run_logs
    UNION ALL
    SELECT entry_id, run_id, concat_ws('.', metric, member.key), list_append(place, member.id::BIGINT), member.value
    FROM members, json_each(content) member
    WHERE json_type(content) = 'OBJECT'
)
SELECT entry_id, metric, run_id, last(content::DOUBLE ORDER BY place) AS value
FROM members
WHERE metric IS NOT NULL AND json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
GROUP BY ALL
"""

RUN_METRICS_MERGED = f"""
SELECT run_id, metric, value, entry_id, count(*) OVER (PARTITION BY run_id, metric) AS versions
FROM ({RUN_METRICS_FLATTENED}) JOIN (SELECT DISTINCT entry_id, logged_at FROM run_logs) USING (entry_id)
QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY logged_at DESC, entry_id DESC) = 1
"""

RUN_SEARCH = f"""
WITH tagged AS (
    FROM run_logs WHERE tags IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, entry_id DESC) = 1
),
errors AS (
    SELECT run_id,
           coalesce(max(value) FILTER (metric = 'model.test_mae'),
                    max(value) FILTER (metric = 'DE.model.test_mae')) AS test_mae,
           coalesce(max(value) FILTER (metric = 'model.test_rmse'),
                    max(value) FILTER (metric = 'DE.model.test_rmse')) AS test_rmse
    FROM ({RUN_METRICS_MERGED}) GROUP BY run_id
)
SELECT run_id, row_number() OVER (ORDER BY created_at DESC, run_id) AS position, run_name, created_at,
       test_mae, test_rmse
FROM tagged
JOIN errors USING (run_id)
JOIN (
    SELECT run_id, make_timestamp(epoch_us(min(logged_at))) AS created_at FROM run_logs GROUP BY run_id
) USING (run_id)
WHERE tags.tuned = 'False' AND tags.wshop_cd = 'DE' AND test_mae <= 1316 AND test_rmse <= 3200
"""

RUN_METRIC_TABLES = f"""
SELECT run_id, pieces[1] AS wshop_cd, pieces[3] AS metric,
       max(value) FILTER (pieces[2] = 'expected_value') AS expected_value,
       max(value) FILTER (pieces[2] = 'baseline') AS baseline,
       max(value) FILTER (pieces[2] = 'manager') AS manager,
       max(value) FILTER (pieces[2] = 'model') AS model
FROM (SELECT run_id, value, string_split(metric, '.') AS pieces FROM ({RUN_METRICS_MERGED}))
WHERE len(pieces) = 3 AND NOT list_contains(pieces, '')
    AND pieces[2] IN ('expected_value', 'baseline', 'manager', 'model')
GROUP BY ALL
"""

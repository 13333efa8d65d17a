-- The rebuilt overview of the stored runs.
SELECT *, 100.0::DOUBLE * passed / rules AS success_percent, passed = rules AS success,
    row_number() OVER (PARTITION BY asset_name, suite_name ORDER BY run_at DESC, run_id DESC) = 1
        AS is_latest
FROM (
    SELECT asset_name, suite_name, run_id, min(run_at) AS run_at, count(*) AS rules,
        count(*) FILTER (success) AS passed, count(*) - count(unexpected_count) AS errored
    FROM (SELECT DISTINCT * FROM rule_results)
    GROUP BY ALL
)

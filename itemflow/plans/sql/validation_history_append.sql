-- The history after today's run on the catalog was stored, and stored again by a rerun.
-- uses: rule_suites_run
SELECT run_id, rule_id, strftime(run_at, '%Y%m%d-%H%M%S') AS run_name, suite_name, asset_name, run_at,
    element_count, missing_count, unexpected_count, success
FROM (
    SELECT DISTINCT * FROM rule_results
    UNION ALL BY NAME
    SELECT *, 'catalog_items' AS asset_name,
        (SELECT coalesce(max(run_id), 0) + 1 FROM rule_results) AS run_id,
        (SELECT coalesce(max(run_at) + INTERVAL 1 DAY, '2026-03-30') FROM rule_results) AS run_at
    FROM rule_suites_run
    WHERE suite_name = 'item_warning'
)

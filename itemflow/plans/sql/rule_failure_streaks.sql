-- The incidents in the validation history.
SELECT asset_name, rule_id, arg_min(run_id, place) AS first_run_id, min(run_at) AS failed_from,
    count(*) AS failed_runs, max(unexpected_count) AS worst_unexpected,
    last(next_run_at ORDER BY place) AS recovered_at
FROM (
    SELECT *, row_number() OVER runs AS place, lead(run_at) OVER runs AS next_run_at,
        count(*) FILTER (success) OVER runs AS successes_so_far
    FROM (SELECT DISTINCT * FROM rule_results)
    WINDOW runs AS (PARTITION BY asset_name, rule_id ORDER BY run_at, run_id)
)
WHERE NOT success
GROUP BY asset_name, rule_id, successes_so_far

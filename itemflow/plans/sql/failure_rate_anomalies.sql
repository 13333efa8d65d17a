-- The failure rates in the validation history, with the unusually high ones marked.
WITH rates AS (
    SELECT DISTINCT run_id, rule_id, asset_name,
        unexpected_count / (element_count - missing_count) AS failure_rate
    FROM rule_results
    WHERE element_count > missing_count AND unexpected_count IS NOT NULL
), usual AS (
    SELECT *, median(failure_rate) OVER (PARTITION BY asset_name, rule_id) AS usual_rate FROM rates
)
SELECT *,
    usual_rate + greatest(
        0.01, 5 * median(abs(failure_rate - usual_rate)) OVER (PARTITION BY asset_name, rule_id)
    ) AS alert_level,
    failure_rate > alert_level AS anomalous
FROM usual

-- The traffic and errors of the mixed log by day, kind and status.
-- uses: service_log_responses
SELECT (3 - bit_count(grouping(request_day, kind, status)))::INT AS depth, request_day, kind, status,
    count(*) AS requests, coalesce(sum(rows_changed), 0)::BIGINT AS rows_changed,
    count(*) FILTER (status IN ('rejected', 'not_found')) AS errors
FROM service_log_responses
JOIN (SELECT seq, received_at::DATE AS request_day FROM item_requests) USING (seq)
GROUP BY ROLLUP (request_day, kind, status)

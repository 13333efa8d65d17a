-- The service's response to every request of the mixed log.
-- uses: request_bodies, replayed_rows, replayed_overwrites
WITH addressed AS (
    SELECT seq, kind, r.* FROM item_requests JOIN replayed_rows r ON path_id = item_id
    WHERE kind IN ('get_id', 'delete') AND born_at IS NULL
    UNION ALL
    SELECT seq, kind, r.* FROM item_requests JOIN replayed_rows r ON path_name = r.item_name
    WHERE kind = 'get_name'
    UNION ALL
    SELECT seq, kind, r.* FROM item_requests q JOIN replayed_rows r ON q.item_name = r.item_name
    WHERE kind = 'update'
), present AS (
    FROM addressed WHERE coalesce(born_at < seq, true) AND coalesce(deleted_at >= seq, true)
), effects AS (
    SELECT born_at AS seq, 'inserted' AS status, count(*) AS rows_changed, min(item_id) AS item_id
    FROM replayed_rows WHERE born_at IS NOT NULL GROUP BY born_at
    UNION ALL
    SELECT seq, 'updated', count(*), min(item_id) FROM replayed_overwrites GROUP BY seq
    UNION ALL
    SELECT seq, 'deleted', 1, NULL FROM present WHERE kind = 'delete'
    UNION ALL
    SELECT seq, 'found', 0, min(item_id) FROM present WHERE kind LIKE 'get%' GROUP BY seq
), shown AS (
    SELECT e.seq, v.item_id, v.item_name, v.description, v.price, v.tax, v.tax_with_price
    FROM effects e
    ASOF JOIN (
        SELECT *, (SELECT min(seq) - 1 FROM item_requests) AS seq FROM replayed_rows
        UNION ALL BY NAME FROM replayed_overwrites
    ) v ON e.item_id = v.item_id AND e.seq >= v.seq
    WHERE e.seq NOT IN (SELECT seq FROM item_requests WHERE kind = 'bulk')
), rejected AS (
    SELECT seq FROM request_bodies
    WHERE refused OR kind = 'upsert' AND NOT insertable
        OR kind = 'update' AND NOT storable AND seq IN (SELECT seq FROM present)
    UNION
    SELECT seq FROM item_requests
    WHERE kind = 'update' AND (item_name IS NULL OR price IS NULL)
        OR kind = 'bulk' AND entries IS NULL
        OR kind NOT IN ('upsert', 'update', 'bulk', 'delete', 'get_id', 'get_name')
)
SELECT seq, kind, coalesce(status, if(seq IN (FROM rejected), 'rejected', 'not_found')) AS status,
    coalesce(rows_changed, 0) AS rows_changed, shown.* EXCLUDE (seq)
FROM item_requests LEFT JOIN effects USING (seq) LEFT JOIN shown USING (seq)

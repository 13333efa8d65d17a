-- The serving table after as many timed runs of the consumer as the topic takes.
-- uses: expensive_items
SELECT * FROM expensive_items
UNION ALL
SELECT * FROM serving_items ANTI JOIN expensive_items USING (item_id)

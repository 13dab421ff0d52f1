WITH RECURSIVE ids AS (
    SELECT id, first(sales ORDER BY load_date DESC, sales DESC) AS amount, min(ref_id) AS ref_id
    FROM curated_sales
    WHERE id IS NOT NULL
    GROUP BY id
),
descendants (original_id, id, depth) AS (
    SELECT id, id, 0 FROM ids WHERE ref_id IS NULL OR ref_id NOT IN (SELECT id FROM ids)
    UNION ALL
    SELECT original_id, ids.id, depth + 1 FROM descendants JOIN ids ON ids.ref_id = descendants.id
)
SELECT original_id,
       count(*) AS id_count,
       max(depth)::INT AS max_depth,
       sum(amount)::DECIMAL(22, 2) AS net_sales
FROM ids
LEFT JOIN descendants USING (id)
GROUP BY original_id

WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address
    FROM curated_sales
    WHERE customer_id IS NOT NULL AND lower(trim(email, ' ')) NOT IN ('', 'none@mail.example')
),
reached (customer_id, other) AS (
    SELECT DISTINCT customer_id, customer_id FROM curated_sales WHERE customer_id IS NOT NULL
    UNION
    SELECT reached.customer_id, sharer.customer_id
    FROM reached
    JOIN uses ON uses.customer_id = reached.other
    JOIN uses sharer ON sharer.address = uses.address
),
members AS (
    SELECT customer_id, min(other) AS group_id FROM reached GROUP BY customer_id
),
totals AS (
    SELECT group_id,
           count(DISTINCT customer_id) AS group_size,
           sum(sales)::DECIMAL(22, 2) AS group_sales
    FROM members
    JOIN curated_sales USING (customer_id)
    GROUP BY group_id
)
SELECT customer_id, group_id, group_size, group_sales
FROM members
JOIN totals USING (group_id)

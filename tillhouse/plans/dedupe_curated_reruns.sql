SELECT id, nullif(region, '') AS region, sales, customer_id, event_time,
       min(load_date) AS load_date,
       count(*) AS copies
FROM curated_sales
GROUP BY id, nullif(region, ''), sales, category, channel, product, quantity, customer_id, email,
         ref_id, event_time, note

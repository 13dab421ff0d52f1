SELECT id, region, sales, event_time, note
FROM curated_sales
WHERE region IN ('Norvane Reach', 'Isles/Outer', 'Tollow, Old Town', '01')

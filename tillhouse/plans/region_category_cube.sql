SELECT coalesce(nullif(concat_ws(
           ',',
           if(grouping(region) = 0, 'region', NULL),
           if(grouping(category) = 0, 'category', NULL),
           if(grouping(channel) = 0, 'channel', NULL)
       ), ''), 'all') AS grouped_by,
       region,
       category,
       channel,
       count(*) AS sale_count,
       sum(sales)::DECIMAL(22, 2) AS total_sales
FROM curated_sales
GROUP BY CUBE (region, category, channel)
HAVING count(*) > 0

SELECT source,
    timezone('UTC', time_bucket(INTERVAL 8 HOUR, timezone('UTC', scraped_at))) AS period_start,
    count(*) AS item_count, count(*) - count(${item}) AS unreadable_count,
    max(scraped_at) AS last_scraped_at
FROM (SELECT DISTINCT * FROM raw_items)
GROUP BY 1, 2

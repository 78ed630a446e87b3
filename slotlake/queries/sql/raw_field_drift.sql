WITH parsed AS (
    SELECT source, scraped_at, ${item} AS item, count(*) OVER (PARTITION BY source) AS total
    FROM schedule_snapshots
), members AS (SELECT *, unnest(list_distinct(json_keys(item))) AS field FROM parsed)
SELECT source, field, count(*) AS present, count(*) FILTER ((item ->> field) <> '') AS filled,
    total - count(*) AS absent, min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM members
GROUP BY source, field, total

WITH records AS (
    SELECT 'scrape_runs' AS table_name, source, started_at AS moment, to_json(t) AS cells
    FROM scrape_runs t
    UNION ALL
    SELECT 'schedule_snapshots', source, scraped_at, to_json(t) FROM schedule_snapshots t
    UNION ALL
    SELECT 'silver_classes', source, last_scraped_at, to_json(t) FROM silver_classes t
    UNION ALL
    SELECT 'silver_aggregation_log', source, started_at, to_json(t) FROM silver_aggregation_log t
)
SELECT table_name, source, count(*) AS row_count,
    sum(len(list_filter(json_type(cells, '$.*'), lambda kind: kind = 'NULL')))::BIGINT AS null_cells,
    min(moment) AS earliest, max(moment) AS latest
FROM records
GROUP BY table_name, source
